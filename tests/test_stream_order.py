"""Records that arrive out of order over several micro-batches."""

from datetime import datetime, timedelta, timezone

from txlens.plans.scoring import first_deliveries
from txlens.sources.tables import LIVE_REQUESTS_SCHEMA, read_table
from txlens.streaming import requests


def test_record_received_long_before_earlier_batches_is_kept(spark, scratch_dir):
    base = f"{scratch_dir}/run"
    for n, hour in enumerate([10, 14, 12]):
        row = f"bigint({n}) AS request_id, timestamp'2025-01-01 {hour}:00:00' AS received_at, bigint(1) AS transaction_id"
        rest = "'2025-01-01 10:00:00' AS tx_datetime, bigint(1) AS customer_id, bigint(1) AS terminal_id, 1.0D AS tx_amount, int(null) AS tx_fraud"
        spark.sql(f"SELECT {row}, {rest}").write.mode("append").parquet(f"{base}/in")
        requests.land_requests(spark.readStream.schema(LIVE_REQUESTS_SCHEMA).parquet(f"{base}/in"), f"{base}/store", f"{base}/ck1")
        requests.publish_first_deliveries(spark, f"{base}/store", f"{base}/firsts", f"{base}/ck2")
    assert sorted(r.request_id for r in spark.read.parquet(f"{base}/firsts").collect()) == [0, 1, 2]


def test_counts_over_several_batches_match_one(spark, sf0001, scratch_dir):
    """Counters add up to the same result in whatever batches and order the records come."""
    records = first_deliveries(read_table(spark, sf0001, "live_requests")).select(*[f.name for f in LIVE_REQUESTS_SCHEMA.fields])
    cases = [(requests.hourly_partials, requests.hourly_volume), (requests.minute_new_partials, lambda p: p.groupBy("minute_start").sum("n_new"))]
    for k, part in enumerate(records.randomSplit([1.0, 1.0, 1.0], seed=3)):
        part.coalesce(1).write.parquet(f"{scratch_dir}/src/{k}")
        for n, (partials, _) in enumerate(cases):
            stream = spark.readStream.schema(LIVE_REQUESTS_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/src")
            requests.write_partials(stream, partials, f"{scratch_dir}/{n}", f"{scratch_dir}/ck{n}")
    key = lambda df: sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())
    for n, (partials, total) in enumerate(cases):
        assert key(total(spark.read.parquet(f"{scratch_dir}/{n}"))) == key(total(partials(records)))


def test_repeats_within_the_horizon_are_dropped(spark, scratch_dir):
    minutes = [[(1, 0), (1, 0), (2, 5), (1, 60)], [(1, 110), (2, 66), (3, 100)], [(3, 101), (2, 300)]]
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    for k, batch in enumerate(minutes):
        rows = [(r, start + timedelta(minutes=m), 1, None, None, None, None, None) for r, m in batch]
        spark.createDataFrame(rows, LIVE_REQUESTS_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/src/{k}")
        stream = spark.readStream.schema(LIVE_REQUESTS_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/src")
        requests.land_within_horizon(stream, f"{scratch_dir}/out", f"{scratch_dir}/memory", f"{scratch_dir}/ck")
    got = spark.read.parquet(f"{scratch_dir}/out").selectExpr("request_id", f"(unix_seconds(received_at) - {int(start.timestamp())}) div 60 AS m")
    assert sorted(map(tuple, got.collect())) == [(1, 0), (2, 5), (2, 66), (2, 300), (3, 100)]
    assert spark.read.parquet(f"{scratch_dir}/memory/2").count() == 1


def test_hours_are_emitted_once_and_forgotten(spark, sf0001, scratch_dir):
    """In several micro-batches, each hour comes out of one of them, and only open hours are kept."""
    records = first_deliveries(read_table(spark, sf0001, "live_requests")).select(*[f.name for f in LIVE_REQUESTS_SCHEMA.fields])
    times = sorted(r.received_at for r in records.select("received_at").collect())
    cuts = [times[0], times[len(times) // 3], times[2 * len(times) // 3], times[-1] + timedelta(seconds=1)]
    for k, (start, end) in enumerate(zip(cuts, cuts[1:])):
        records.where((records.received_at >= start) & (records.received_at < end)).coalesce(1).write.parquet(f"{scratch_dir}/src/{k}")
        stream = spark.readStream.schema(LIVE_REQUESTS_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/src")
        requests.close_hours(stream, f"{scratch_dir}/hours", f"{scratch_dir}/ck")
        newest = max(t for t in times if t < end)
        left = {r.window_start for r in requests.open_hours(spark, f"{scratch_dir}/hours").collect()}
        assert all(hour + timedelta(hours=3) > newest for hour in left)
    closed = spark.read.parquet(f"{scratch_dir}/hours/closed")
    assert closed.select("batch_id").distinct().count() > 1
    found = closed.drop("batch_id").unionByName(requests.hourly_volume(requests.open_hours(spark, f"{scratch_dir}/hours")))
    key = lambda df: sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())
    assert key(found) == key(requests.hourly_volume(requests.hourly_partials(records)))
