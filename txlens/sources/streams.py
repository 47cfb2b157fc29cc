"""Streaming sources: new Parquet files of a table as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txlens.sources.tables import table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def table_stream(
    spark: SparkSession, folder: str, name: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``, oldest first.

    A table stored as a directory of part files is watched as that directory; a
    table stored as a single file is watched through its folder, restricted to
    that file name. Each file is processed once; progress lives in the query's
    checkpoint, and ``max_files`` bounds the files per micro-batch.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(folder)
