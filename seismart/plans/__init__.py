"""Job definitions. Each job takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output take ``out_dir``. If it is omitted, they write to shared scratch space, which
lasts until the application ends. ``sql/`` holds the reference SQL queries used by the tests.
"""
