"""DataFrame -> DataFrame transformations. None of them writes."""
