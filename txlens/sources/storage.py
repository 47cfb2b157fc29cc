"""Writing results and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

RESULT_FORMATS = ("parquet", "csv", "json")


def write_result(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write result rows as files (Parquet, CSV with a header, or JSON lines).

    Each task writes its own part files, so the result never passes through the
    driver. The default mode refuses to overwrite an existing folder.
    """
    if fmt not in RESULT_FORMATS:
        raise ValueError(f"format must be one of {RESULT_FORMATS}, got {fmt!r}")
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
