"""Parsing raw uploaded CSV text, one row per line, with built-in Spark functions.

Each upload's line 1 is its header. Lines lose a leading byte-order mark and a
trailing carriage return. Fields are split on commas outside double quotes by a
tokenizer regular expression; a quoted field loses its quotes and ``""`` becomes
``"``; nothing is trimmed. Header names match case-insensitively after trimming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.functions.times import valid_time

# Business columns an upload may carry, by upper-case header name.
KNOWN_COLUMNS = ["TRANSACTION_ID", "TX_DATETIME", "CUSTOMER_ID", "TERMINAL_ID", "TX_AMOUNT", "TX_FRAUD"]
# Columns without which an upload is refused, in report order.
REQUIRED_COLUMNS = ["TRANSACTION_ID", "TX_DATETIME", "CUSTOMER_ID", "TX_AMOUNT"]

# One field: anything up to a comma outside double quotes, after a comma (one is
# prepended to the line). The possessive runs keep long quoted fields off the stack.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
# A field that is quoted as a whole; "" escapes a quote.
_QUOTED = r'\A"(?:[^"]++|"")*+"\z'
INTEGER_SHAPE = r"\A-?[0-9]+\z"
DECIMAL_SHAPE = r"\A-?[0-9]+(\.[0-9]+)?\z"


def clean_line(c: str | Column = "line") -> Column:
    line = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), r"\r\z", "")


def split_fields(cleaned: Column) -> Column:
    """Fields of a cleaned line, unquoted."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), cleaned), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(_QUOTED),
            F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def header_info(lines: DataFrame) -> DataFrame:
    """One row per upload with its header: names, positions of known columns, missing columns."""
    headers = lines.where(F.col("line_no") == 1).select(
        "upload_id", F.col("line").alias("header_line"), split_fields(clean_line("line")).alias("__raw_names")
    )
    names = F.transform(F.col("__raw_names"), lambda n: F.upper(F.trim(n)))
    headers = headers.withColumn("names", names)
    positions = {c: F.array_position(F.col("names"), c).cast("int") for c in KNOWN_COLUMNS}
    missing = F.filter(
        F.array(*[F.when(positions[c] == 0, F.lit(c)) for c in REQUIRED_COLUMNS]), lambda x: x.isNotNull()
    )
    return headers.select(
        "upload_id",
        "header_line",
        "names",
        F.col("__raw_names").alias("own_names"),
        F.size("names").alias("n_fields"),
        *[positions[c].alias(f"pos_{c}") for c in KNOWN_COLUMNS],
        missing.alias("missing"),
    )


def _field(c: str) -> Column:
    """Field of column ``c`` in the line (null when the header lacks it or it is empty)."""
    pos = F.col(f"pos_{c}")
    value = F.when(pos > 0, F.element_at(F.col("fields"), pos))
    return F.when(value != "", value)


def _is_integer(v: Column) -> Column:
    return v.rlike(INTEGER_SHAPE) & v.try_cast("bigint").isNotNull()


def parsed_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every non-empty data line of accepted and refused uploads, with its checks.

    Adds ``reason`` (null for a good line: 'field_count', 'bad_id', 'bad_time',
    'bad_amount' or 'bad_integer' otherwise) and the typed columns. ``own_names`` and
    ``fields`` are the header's names and the line's fields as the file has them.
    """
    headers = header_info(lines) if headers is None else headers
    data = lines.where(F.col("line_no") > 1).withColumn("__clean", clean_line("line")).where(F.col("__clean") != "")
    joined = data.join(headers.where(F.size("missing") == 0), "upload_id").withColumn(
        "fields", split_fields(F.col("__clean"))
    )
    tid, ts, amount = _field("TRANSACTION_ID"), _field("TX_DATETIME"), _field("TX_AMOUNT")
    ints = [_field(c) for c in ("CUSTOMER_ID", "TERMINAL_ID", "TX_FRAUD")]
    bad_int = F.lit(False)
    for v in ints:
        bad_int = bad_int | (v.isNotNull() & ~_is_integer(v))
    reason = (
        F.when(F.size("fields") != F.col("n_fields"), F.lit("field_count"))
        .when(~F.coalesce(_is_integer(tid), F.lit(False)), F.lit("bad_id"))
        .when(valid_time(ts).isNull(), F.lit("bad_time"))
        .when(amount.isNotNull() & ~amount.rlike(DECIMAL_SHAPE), F.lit("bad_amount"))
        .when(bad_int, F.lit("bad_integer"))
    )
    return joined.select(
        "upload_id",
        "line_no",
        "line",
        reason.alias("reason"),
        tid.try_cast("bigint").alias("transaction_id"),
        valid_time(ts).alias("tx_datetime"),
        ints[0].try_cast("bigint").alias("customer_id"),
        ints[1].try_cast("bigint").alias("terminal_id"),
        amount.try_cast("double").alias("tx_amount"),
        ints[2].try_cast("int").alias("tx_fraud"),
        "own_names",
        "fields",
    )


ROW_COLUMNS = [
    "upload_id",
    "line_no",
    "transaction_id",
    "tx_datetime",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_fraud",
]


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*ROW_COLUMNS)


def rejected_lines(lines: DataFrame, parsed: DataFrame, headers: DataFrame) -> DataFrame:
    refused = headers.where(F.size("missing") > 0).select(
        "upload_id", F.lit(1).cast("int").alias("line_no"), F.lit("missing_column").alias("reason"),
        F.col("header_line").alias("line"),
    )
    bad = parsed.where(F.col("reason").isNotNull()).select("upload_id", "line_no", "reason", "line")
    return refused.unionByName(bad)
