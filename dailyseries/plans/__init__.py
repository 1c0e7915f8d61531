"""Ready-to-run jobs and reports over a folder of stored tables.

Each function takes a SparkSession and the folder holding the tables
(``<name>.parquet``), plus keyword settings with the defaults of the standard
daily run, and returns a DataFrame.
"""
