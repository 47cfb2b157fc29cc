"""Transaction time parsing and the model's time features.

A transaction time is valid only when its text is exactly ``yyyy-MM-dd HH:mm:ss``
(two-digit fields, no surrounding space, no fraction, no ``T``) and names a real
calendar second; it is read as UTC (the session time zone must be UTC). Anything
else, including empty text and null, has no time. The shape is checked with a
regular expression and the calendar with ``try_to_timestamp``, so an impossible
date such as 2025-02-30 yields null instead of an error under ANSI mode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
MONTH_FORMAT = "MM-yyyy"
_MONTH_PARAM = re.compile(r"^(\d{2})-(\d{4})$")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_time(c: str | Column = "tx_datetime") -> Column:
    """Timestamp of a valid time text, else null."""
    text = _col(c)
    return F.when(text.rlike(TIME_SHAPE), F.try_to_timestamp(text, F.lit(TIME_FORMAT)))


def is_valid_time(c: str | Column = "tx_datetime") -> Column:
    return valid_time(c).isNotNull()


def month_text(ts: str | Column) -> Column:
    """``MM-yyyy`` of a timestamp or date; null for null."""
    return F.date_format(_col(ts), MONTH_FORMAT)


def parse_month_param(tx_month: str) -> tuple[int, int]:
    """Validate an ``MM-yyyy`` month parameter; returns (year, month)."""
    m = _MONTH_PARAM.match(tx_month) if isinstance(tx_month, str) else None
    if not m or not 1 <= int(m.group(1)) <= 12:
        raise ValueError(f"tx_month must be MM-yyyy, got {tx_month!r}")
    return int(m.group(2)), int(m.group(1))


def in_month(tx_month: str, c: str | Column = "tx_datetime") -> Column:
    """Predicate: the raw time text is a valid time inside month ``MM-yyyy``.

    The prefix test (``yyyy-MM-``) is a plain string predicate that Parquet can
    use to skip row groups; the validity test then removes malformed texts.
    """
    year, month = parse_month_param(tx_month)
    text = _col(c)
    return text.startswith(f"{year:04d}-{month:02d}-") & is_valid_time(text)


def with_tx_time(df: DataFrame, src: str = "tx_datetime", name: str = "tx_time") -> DataFrame:
    return df.withColumn(name, valid_time(src))


def with_tx_date(df: DataFrame, src: str = "tx_datetime", name: str = "tx_date") -> DataFrame:
    return df.withColumn(name, valid_time(src).cast("date"))


def with_tx_month(df: DataFrame, src: str = "tx_datetime", name: str = "tx_month") -> DataFrame:
    return df.withColumn(name, month_text(valid_time(src)))


# The model's time inputs, by name: hour 0-23, weekday 1 = Sunday to 7 = Saturday,
# day of month, month number 1-12.
TIME_FEATURES = {
    "tx_hour": F.hour,
    "tx_day_of_week": F.dayofweek,
    "tx_day": F.dayofmonth,
    "tx_month_num": F.month,
}


def time_feature_columns(ts: str | Column) -> dict[str, Column]:
    t = _col(ts)
    return {name: fn(t).cast("int") for name, fn in TIME_FEATURES.items()}


def with_time_features(df: DataFrame, src: str = "tx_datetime") -> DataFrame:
    """Adds ``tx_hour``, ``tx_day_of_week``, ``tx_day``, ``tx_month_num`` (null without a valid time)."""
    return df.withColumns(time_feature_columns(valid_time(src)))
