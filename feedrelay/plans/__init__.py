"""The jobs: one function per report or run, from DataFrames to a DataFrame.

Each module also offers ``<name>_job(spark, tables_dir)`` forms that read the stored tables
with their declared schemas and call the DataFrame function.
"""
