"""Column expressions: cutoffs, settings, payload access and CSV cells."""
