"""End-to-end jobs over a folder of named Parquet tables.

Every job takes ``(spark, tables_dir, ...)``, reads only the tables and
columns it needs, and returns its result as a DataFrame.  Jobs that publish
files take the output folder as an argument and write only when it is given.
"""
