"""Jobs: each builds one result from the project tables.

A job function ``name(df, ...)`` works on DataFrames; ``run_name(spark, folder)``
reads the tables it needs from ``folder`` and applies the job with its default
parameters.
"""
