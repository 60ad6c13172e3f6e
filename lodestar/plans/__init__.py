"""End-to-end jobs.

Each public function of the form ``name(spark, tables)`` reads the named Parquet
tables in the folder ``tables`` and returns the job's result as a DataFrame.
Functions named ``run_*`` are the deployable jobs: they take locations of raw
inputs and outputs as arguments and write their results.
"""
