"""Label names and percentage texts shown beside the fraud label charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_name(c: str | Column = "tx_fraud") -> Column:
    """'Not Fraud' for 0, 'Fraud' for 1, otherwise the value as text."""
    v = F.col(c) if isinstance(c, str) else c
    return F.when(v == 0, F.lit("Not Fraud")).when(v == 1, F.lit("Fraud")).otherwise(v.cast("string"))


def is_valid_label(c: str | Column = "tx_fraud") -> Column:
    v = F.col(c) if isinstance(c, str) else c
    return v.isin(0, 1)


def percent_text(n: str, total: str) -> Column:
    """``100 * n / total`` rounded half up to two decimals, then ``%``.

    Computed in integer arithmetic on the named columns so the rounding is exact:
    hundredths = (20000 * n + total) div (2 * total).
    """
    hundredths = F.expr(f"(20000 * CAST(`{n}` AS BIGINT) + `{total}`) div (2 * `{total}`)")
    return F.format_string("%d.%02d%%", (hundredths / 100).cast("long"), hundredths % 100)


def amount_is_number(c: str | Column = "tx_amount") -> Column:
    v = F.col(c) if isinstance(c, str) else c
    return v.isNotNull() & ~F.isnan(v)
