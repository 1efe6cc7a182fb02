"""The fleet and catalog jobs.

Every job has a DataFrame-level builder (inputs in, DataFrame out) and a
table-level function ``name(spark, base_dir, ...)`` that reads the named input
tables from ``base_dir`` and returns the job's result.
"""
