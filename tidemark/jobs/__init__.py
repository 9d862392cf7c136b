"""Ready-to-run jobs over a folder of tables.

Each job takes a SparkSession and the folder holding ``<table>.parquet``
files, and returns a DataFrame.  Jobs that write create a fresh run folder
under the cluster's ``spark.checkpoint.dir`` and leave the input folder
untouched.
"""
