"""Shared pieces of the DuckDB SQL that restates what several jobs return.

The statements are used by the tests as an independent check of the Spark jobs.
"""

# Valid time of the raw text column tx_datetime as a UTC timestamp, else NULL.
VALID_TIME_SQL = (
    "timezone('UTC', CASE WHEN regexp_full_match(tx_datetime, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(tx_datetime, '%Y-%m-%d %H:%M:%S') END)"
)

# The same valid time without a zone, for calendar arithmetic (hour, weekday, date).
VALID_LOCAL_TIME_SQL = (
    "CASE WHEN regexp_full_match(tx_datetime, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(tx_datetime, '%Y-%m-%d %H:%M:%S') END"
)
