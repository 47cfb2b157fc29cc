
import pytest

from tests.compare import assert_same
from txlens.streaming import requests

CASES = [
    (requests.run_stream_request_store, requests.STREAM_REQUEST_STORE_SQL),
    (requests.run_stream_score_requests, requests.STREAM_SCORE_REQUESTS_SQL),
    (requests.run_stream_fraud_alerts, requests.STREAM_FRAUD_ALERTS_SQL),
    (requests.run_stream_late_records, requests.STREAM_LATE_RECORDS_SQL),
    (requests.run_stream_customer_risk, requests.STREAM_CUSTOMER_RISK_SQL),
    (requests.run_stream_hourly_volume, requests.STREAM_HOURLY_VOLUME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_minute_arrivals(spark, sf001):
    assert_same(requests.run_stream_minute_arrivals(spark, sf001), sf001, requests.STREAM_MINUTE_ARRIVALS_SQL)


def test_restart_neither_loses_nor_repeats(spark, sf0001, scratch_dir):
    """Feed the stream in two file drops with one checkpoint, then once more with nothing new."""
    from txlens.plans.scoring import first_deliveries
    from txlens.sources.tables import LIVE_REQUESTS_SCHEMA, read_table

    src = f"{scratch_dir}/src"
    all_rows = read_table(spark, sf0001, "live_requests")
    cut = all_rows.selectExpr("percentile_approx(received_at, 0.5)").first()[0]
    all_rows.where(all_rows.received_at < cut).coalesce(1).write.parquet(f"{src}/part_a")
    store, ck = f"{scratch_dir}/store", f"{scratch_dir}/ck"

    def land_src():
        stream = spark.readStream.schema(LIVE_REQUESTS_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        requests.land_requests(stream, store, ck)

    land_src()
    all_rows.where(all_rows.received_at >= cut).coalesce(1).write.parquet(f"{src}/part_b")
    land_src()
    land_src()
    got = requests.request_store(spark, store)
    want = first_deliveries(all_rows)
    cols = ["request_id", "transaction_id", "received_at", "customer_id", "tx_amount", "n_deliveries"]
    key = lambda rows: sorted((tuple(r) for r in rows), key=str)
    assert key(got.select(*cols).collect()) == key(want.select(*cols).collect())


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_table_stored_as_directory(spark, sf0001, scratch_dir):
    """A table written as a folder of part files streams like a single-file table."""
    from txlens.sources.tables import read_table

    folder = f"{scratch_dir}/tables"
    read_table(spark, sf0001, "live_requests").repartition(3).write.parquet(f"{folder}/live_requests.parquet")
    read_table(spark, sf0001, "model_terms").write.parquet(f"{folder}/model_terms.parquet")
    got = requests.run_stream_score_requests(spark, folder)
    want = requests.run_stream_score_requests(spark, sf0001)
    key = lambda rows: sorted((tuple(r) for r in rows), key=str)
    assert key(got.collect()) == key(want.collect())
