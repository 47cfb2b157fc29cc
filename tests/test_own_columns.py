"""Own columns of uploads. All lines are made up for the test."""

import datetime

import pytest

from txlens.plans import owncolumns
from txlens.sources.tables import read_table

HEADER = "﻿,Transaction_ID,TX_DATETIME,CUSTOMER_ID,TX_AMOUNT, Note ,Day,ok,big,none,rate,Note\r"
START = "0,7,2025-01-02 03:04:05,1,2"
LINES = [
    (1, 1, HEADER),
    (1, 2, f'{START},"a, ""b""",2024-02-29,TRUE,9223372036854775807,,1e3,5'),
    (1, 3, f"{START}.5,,,false,9223372036854775808,,-2,"),
    (1, 4, "no good line"),
    (2, 1, "transaction_id,tx_datetime,customer_id,tx_amount,Day"),
    (2, 2, "7,2025-01-02 03:04:05,,,2023-02-29"),
    (3, 1, "transaction_id,Day"),
    (3, 2, "1,2"),
]


def test_names_types_and_values(spark, scratch_dir):
    lines = spark.createDataFrame(LINES, "upload_id bigint, line_no int, line string")
    rows = owncolumns.own_columns(lines)
    found = {(r.upload_id, r.line_no): r for r in rows.collect()}
    assert sorted(found) == [(1, 2), (1, 3), (2, 2)]
    first = found[1, 2]
    assert first.names == ["Transaction_ID", "TX_DATETIME", "CUSTOMER_ID", "TX_AMOUNT", " Note ", "Day", "ok", "big", "none", "rate", "Note"]
    assert first.types == ["bigint", "timestamp", "bigint", "double", "string", "date", "boolean", "double", "string", "double", "bigint"]
    assert first["values"] == ["7", "2025-01-02 03:04:05", "1", "2", 'a, "b"', "2024-02-29", "TRUE", "9223372036854775807", None, "1e3", "5"]
    assert found[1, 3].types == first.types and found[1, 3]["values"][4:6] == [None, None]
    assert found[2, 2].types == ["bigint", "timestamp", "string", "string", "string"]

    owncolumns.store_own_columns(rows, f"{scratch_dir}/typed")
    stored = spark.read.parquet(f"{scratch_dir}/typed")
    forms = spark.createDataFrame([(1, 50, None)], "upload_id bigint, dataset_id bigint, submitted_at timestamp")
    opened = owncolumns.browse_own_columns(stored, forms, 50)
    assert [kind for _, kind in opened.dtypes[1:]] == first.types
    row = opened.where("line_no = 2").first()
    assert tuple(row) == (2, 7, datetime.datetime(2025, 1, 2, 3, 4, 5), 1, 2.0, 'a, "b"', datetime.date(2024, 2, 29), True, 9223372036854775807.0, None, 1000.0, 5)
    with pytest.raises(ValueError):
        owncolumns.browse_own_columns(stored, forms, 51)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_every_good_line_is_there(spark, folder, request):
    from txlens.plans.ingest import parse_uploads

    lines = read_table(spark, request.getfixturevalue(folder), "upload_lines")
    key = ["upload_id", "line_no"]
    got = owncolumns.run_upload_own_columns(spark, request.getfixturevalue(folder))
    assert sorted(got.select(key).collect()) == sorted(parse_uploads(lines)[0].select(key).collect())
    assert got.where("size(names) != size(values) OR size(names) != size(types)").isEmpty()
