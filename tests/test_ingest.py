"""Ingestion checked against a plain-Python parser of the same rules."""

import datetime
import math
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from txlens.functions.model import load_model
from txlens.plans import browse, catalog, ingest
from txlens.plans.scoring import with_score
from txlens.sources.tables import read_model_terms, read_table, read_transactions

REQUIRED = ["TRANSACTION_ID", "TX_DATETIME", "CUSTOMER_ID", "TX_AMOUNT"]
INT = re.compile(r"^-?[0-9]+$")
DEC = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def split(line):
    fields, cur, inq, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if inq:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                inq = False
            else:
                cur.append(ch)
        elif ch == '"':
            inq = True
        elif ch == ",":
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields


def clean(line):
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def is_int64(v):
    return bool(INT.match(v)) and -(2**63) <= int(v) < 2**63


def parse_time(v):
    if v is None or not TIME.match(v):
        return None
    try:
        return datetime.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def brute_force(folder):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT upload_id, line_no, line FROM read_parquet('{os.path.join(folder, 'upload_lines.parquet')}')"
    ).fetchall()
    uploads = {}
    for u, n, line in rows:
        uploads.setdefault(u, {})[n] = line
    good, rejects, headers = {}, {}, {}
    for u, lines in uploads.items():
        if 1 not in lines:
            continue
        names = [f.strip().upper() for f in split(clean(lines[1]))]
        missing = [c for c in REQUIRED if c not in names]
        n_data = sum(1 for n, line in lines.items() if n > 1 and line.rstrip("\r") != "")
        headers[u] = (tuple("_C0" if n == "" else n for n in names), "" in names, tuple(missing), not missing, n_data)
        if missing:
            rejects[(u, 1)] = ("missing_column", lines[1])
            continue
        pos = {c: names.index(c) for c in names if c}
        for n, line in lines.items():
            if n == 1:
                continue
            c = clean(line)
            if c == "":
                continue
            f = split(c)

            def get(col):
                if col not in pos:
                    return None
                v = f[pos[col]]
                return v if v != "" else None

            if len(f) != len(names):
                rejects[(u, n)] = ("field_count", line)
                continue
            tid = get("TRANSACTION_ID")
            if tid is None or not is_int64(tid):
                rejects[(u, n)] = ("bad_id", line)
                continue
            ts = parse_time(get("TX_DATETIME"))
            if ts is None:
                rejects[(u, n)] = ("bad_time", line)
                continue
            amt = get("TX_AMOUNT")
            if amt is not None and not DEC.match(amt):
                rejects[(u, n)] = ("bad_amount", line)
                continue
            ints = [get(k) for k in ("CUSTOMER_ID", "TERMINAL_ID", "TX_FRAUD")]
            if any(v is not None and not is_int64(v) for v in ints):
                rejects[(u, n)] = ("bad_integer", line)
                continue
            good[(u, n)] = (
                int(tid),
                ts,
                None if ints[0] is None else int(ints[0]),
                None if ints[1] is None else int(ints[1]),
                None if amt is None else float(amt),
                None if ints[2] is None else int(ints[2]),
            )
    return good, rejects, headers


def _check(spark, folder):
    good, rejects, headers = brute_force(folder)
    got_rows = {
        (r["upload_id"], r["line_no"]): (
            r["transaction_id"], r["tx_datetime"], r["customer_id"], r["terminal_id"], r["tx_amount"], r["tx_fraud"]
        )
        for r in ingest.run_ingest_uploads(spark, folder).collect()
    }
    assert got_rows.keys() == good.keys()
    for k, v in good.items():
        g = got_rows[k]
        assert g[0] == v[0] and g[2:4] == v[2:4] and g[5] == v[5], (k, g, v)
        assert g[1].replace(tzinfo=None) == v[1], (k, g, v)
        assert (g[4] is None and v[4] is None) or math.isclose(g[4], v[4]), (k, g, v)
    got_rejects = {(r["upload_id"], r["line_no"]): (r["reason"], r["line"]) for r in ingest.run_upload_rejects(spark, folder).collect()}
    assert got_rejects == rejects
    got_headers = {
        r["upload_id"]: (tuple(r["columns"]), r["has_index"], tuple(r["missing"]), r["accepted"], r["n_data_lines"])
        for r in ingest.run_upload_headers(spark, folder).collect()
    }
    assert got_headers == headers


def test_ingest_sf001(spark, sf001):
    _check(spark, sf001)


def test_ingest_odd(spark, odd):
    _check(spark, odd)


def test_stopped_load_counts_once(spark, sf0001, scratch_dir):
    lines, store = read_table(spark, sf0001, "upload_lines"), f"{scratch_dir}/uploads"
    rows, rejects = ingest.parse_uploads(lines)
    # What a load leaves behind that stops before its end.
    left = rows.limit(5).selectExpr("upload_id", "line_no", "'stopped' load", "true published", "'01-2025' tx_month")
    left.write.partitionBy("load", "published", "tx_month").parquet(f"{store}/rows")
    assert ingest.stored(spark, store, "rows").count() == 0
    for _ in range(2):
        ingest.ingest_uploads(lines, store)
        assert ingest.stored(spark, store, "rows").count() == rows.count()
        assert ingest.stored(spark, store, "rejects").count() == rejects.count()


def test_published_uploads_are_datasets(spark, sf001, scratch_dir, monkeypatch):
    """After stops and repeats, a new dataset is browsed, opened, scored, counted and purged like any other."""
    lines, forms, log = (read_table(spark, sf001, t) for t in ("upload_lines", "upload_forms", "dataset_log"))
    transactions, model = read_transactions(spark, sf001), load_model(read_model_terms(spark, sf001), "amount_time_v1")
    table, registry, store = "store_test_published", "registry_test_published", f"{scratch_dir}/uploads"
    catalog.store_by_month(transactions, table, f"{scratch_dir}/store")
    catalog.merge_into_catalog(log, registry, f"{scratch_dir}/registry")
    publish = lambda some: ingest.publish_uploads(some, forms, store, registry, table, model)
    with monkeypatch.context() as stopped:
        stopped.setattr(ingest, "publish_rows", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish(lines.where("upload_id % 2 = 0"))
    publish(lines)
    report = {r["upload_id"]: r for r in publish(lines).collect()}
    accepted = {r["upload_id"] for r in ingest.upload_headers(lines).where("accepted").collect()}
    names = {r["upload_id"]: (r["dataset_id"], r["file_name"]) for r in forms.collect() if r["upload_id"] in accepted}
    assert {u: (r["dataset_id"], r["file_name"]) for u, r in report.items()} == names
    published = spark.table(table)
    assert published.count() == transactions.count() + sum(r["n_rows"] for r in report.values())
    actions = ingest.stored(spark, store, "actions")
    assert actions.count() == len(names) == actions.select("log_id").distinct().count()
    assert actions.agg({"log_id": "min"}).first()[0] > log.agg({"log_id": "max"}).first()[0]

    largest = max(report.values(), key=lambda r: r["n_rows"])
    new, n = largest["dataset_id"], largest["n_rows"]
    assert n > 0 and browse.browse_count(published, new, None, None).first()["n"] == n
    whole_log = log.unionByName(actions.select(log.columns))
    opened = catalog.open_dataset(whole_log, published, new)
    month = opened.first()["tx_month"]
    assert opened.where("tx_time IS NOT NULL").count() == n and catalog.open_dataset(whole_log, published, new, month).count() > 0
    assert browse.browse_page(published, new, None, None, start=0).count() == min(n, 50)
    stats = catalog.dataset_catalog_stats(whole_log, published).where(F.col("dataset_id") == new).first()
    assert stats["n_rows"] == n and stats["first_time"] is not None
    scores = [r["fraud_probability"] for r in with_score(published.where(F.col("dataset_id") == new), model).collect() if r["fraud_probability"] is not None]
    assert len(scores) == largest["n_scored"] and math.isclose(100 * sum(scores) / len(scores), largest["fraud"])

    deleted = spark.createDataFrame([(10**6, new, "delete")], "log_id bigint, dataset_id bigint, action string")
    removed = catalog.purge_deleted_datasets(whole_log.unionByName(deleted, allowMissingColumns=True), published, table)
    assert removed.where(F.col("dataset_id") == new).first()["n_removed"] == n
    publish(lines)
    assert spark.table(table).where(F.col("dataset_id") == new).isEmpty()


def test_small_lines(spark):
    # Made-up upload lines covering quoting, a byte-order mark and each reject reason.
    lines = [
        (1, 1, "﻿,Transaction_Id ,TX_DATETIME,CUSTOMER_ID,TX_AMOUNT,TX_FRAUD\r"),
        (1, 2, '0,1,2025-01-05 10:00:00,"7",12.50,0\r'),
        (1, 3, "1,x,2025-01-05 10:00:00,7,1,0"),
        (1, 4, "2,3,2025-02-30 10:00:00,7,1,0"),
        (1, 5, '3,4,2025-01-05 10:00:00,7,"12,50",0'),
        (1, 6, "4,5,2025-01-05 10:00:00,7.5,1,0"),
        (1, 7, "5,6,2025-01-05 10:00:00,7,1"),
        (1, 8, "\r"),
        (1, 9, "6,7,2025-01-05 10:00:00,,,"),
        (2, 1, "TX_DATETIME,TX_AMOUNT"),
        (2, 2, "2025-01-05 10:00:00,1"),
    ]
    df = spark.createDataFrame(lines, "upload_id long, line_no int, line string")
    rows, rejects = ingest.parse_uploads(df)
    got = {r["line_no"]: r for r in rows.collect()}
    assert set(got) == {2, 9}
    assert got[2]["tx_amount"] == 12.5 and got[2]["customer_id"] == 7
    assert got[9]["tx_amount"] is None and got[9]["tx_fraud"] is None
    reasons = {(r["upload_id"], r["line_no"]): r["reason"] for r in rejects.collect()}
    assert reasons == {
        (1, 3): "bad_id",
        (1, 4): "bad_time",
        (1, 5): "bad_amount",
        (1, 6): "bad_integer",
        (1, 7): "field_count",
        (2, 1): "missing_column",
    }
