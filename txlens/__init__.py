"""txlens: card-transaction fraud analytics on Spark.

Every public function either takes DataFrames and returns a lazy DataFrame, or
takes ``(spark, folder)`` and reads the project tables from ``folder``. Nothing is
collected to the driver except bounded results (one page, one model's terms,
per-partition counts).
"""

__version__ = "0.1.0"
