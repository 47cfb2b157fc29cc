import csv

import pytest

from txlens.functions.model import load_model
from txlens.plans import ingest
from txlens.sources.tables import read_model_terms, read_table


def test_bad_values_harm_no_other_line(spark, sf0001):
    # Files made up for this test.
    files = [
        (1, '\ufeffNote, tx_amount ,TX_DATETIME,TX_AMOUNT\r\n\r\n"a, ""b""",12.5,2025-03-02 10:00:00,7\r\nx,1e3,2025-03-02 10:00:00\r\n'),
        (2, "TX_AMOUNT,TX_DATETIME\n5,2025-02-30 10:00:00\n5,2025-02-28 23:59:59,more\n,"),
        (3, "TX_AMOUNT"), (4, ""), (5, "A\nb"),
    ]
    model = load_model(read_model_terms(spark, sf0001), "amount_time_v1")
    got = {(r.file_id, r.row_no): r for r in ingest.score_files(spark.createDataFrame(files, "file_id bigint, content string"), model).collect()}
    assert sorted(got) == [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (5, 1)]
    assert got[1, 1]["names"] == ["Note", " tx_amount ", "TX_DATETIME", "TX_AMOUNT"]
    assert got[1, 1]["values"] == ['a, "b"', "12.5", "2025-03-02 10:00:00", "7"]
    assert (got[1, 1].tx_hour, got[1, 1].tx_day_of_week, got[1, 1].tx_day, got[1, 1].tx_month_num) == (10, 1, 2, 3)
    assert got[1, 2]["values"][3] is None and got[1, 2].tx_hour == 10
    assert {k for k, r in got.items() if r.fraud_probability is not None} == {(1, 1), (2, 2)}
    assert got[2, 3]["values"] == [None, None] and got[2, 1].tx_hour is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fields_match_a_csv_reader(spark, folder, request):
    folder = request.getfixturevalue(folder)
    want = {}
    for f in read_table(spark, folder, "prediction_files").collect():
        lines = [x for x in f.content.removeprefix("\ufeff").replace("\r\n", "\n").split("\n") if x]
        rows = [next(csv.reader([line])) for line in lines]
        for i, row in enumerate(rows[1:], 1):
            want[f.file_id, i] = [v or None for v in (row + [""] * len(rows[0]))[: len(rows[0])]]
    got = {(r.file_id, r.row_no): r["values"] for r in ingest.run_score_files(spark, folder).collect()}
    assert got == want
