import glob

import pytest

from tests.compare import assert_same, duck
from txlens.plans import catalog
from txlens.sources.tables import read_table, read_transactions


def test_catalog_matches_sql(spark, sf001):
    assert_same(catalog.run_dataset_catalog(spark, sf001), sf001, catalog.DATASET_CATALOG_SQL)
    assert_same(catalog.run_dataset_catalog_stats(spark, sf001), sf001, catalog.DATASET_CATALOG_STATS_SQL)


def test_catalog_odd(spark, odd):
    assert_same(catalog.run_dataset_catalog(spark, odd), odd, catalog.DATASET_CATALOG_SQL)
    assert_same(catalog.run_dataset_catalog_stats(spark, odd), odd, catalog.DATASET_CATALOG_STATS_SQL)


def test_merge_in_batches_and_replay(spark, sf001):
    log = read_table(spark, sf001, "dataset_log")
    full = catalog.merge_actions(catalog.empty_state(spark), log)
    state = catalog.empty_state(spark)
    for lo, hi in [(0, 10), (10, 30), (30, 10**9)]:
        batch = log.where((log.log_id > lo) & (log.log_id <= hi))
        state = catalog.merge_actions(state, batch)
    replayed = catalog.merge_actions(state, log)
    key = lambda rows: sorted(tuple(r) for r in rows)
    assert key(catalog.current_datasets(state).collect()) == key(catalog.current_datasets(full).collect())
    assert key(replayed.collect()) == key(state.collect())


def test_store_and_purge(spark, sf001, scratch_dir):
    tx = read_transactions(spark, sf001)
    counts = catalog.store_by_month(tx, "store_test_a", path=f"{scratch_dir}/store")
    assert_same(counts, sf001, catalog.STORE_BY_MONTH_SQL)
    desc = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE TABLE EXTENDED store_test_a").collect()}
    assert "partitioned" in desc.get("Comment", "")
    try:
        catalog.store_by_month(tx, "store_test_a", path=f"{scratch_dir}/store2")
        raise AssertionError("expected a failure on an existing table")
    except ValueError:
        pass
    df = spark.table("store_test_a").where("tx_month = '03-2025'")
    from tests.compare import plan_text

    assert "PartitionFilters: [isnotnull(tx_month" in plan_text(df)
    log = read_table(spark, sf001, "dataset_log")
    report = catalog.purge_deleted_datasets(log, tx, "store_test_a")
    assert_same(report, sf001, catalog.PURGE_DELETED_DATASETS_SQL)
    removed = {r["dataset_id"] for r in report.collect()}
    left = {r[0] for r in spark.table("store_test_a").select("dataset_id").distinct().collect()}
    assert not (removed & left)
    _, want = duck(sf001, "SELECT count(*) FROM card_transactions")
    n_removed = sum(r["n_removed"] for r in report.collect())
    assert spark.table("store_test_a").count() == want[0][0] - n_removed
    again = catalog.purge_deleted_datasets(log, tx, "store_test_a").collect()
    assert all(r["n_removed"] == 0 for r in again)


def test_catalog_table_merge_and_replay(spark, sf001, scratch_dir):
    log = read_table(spark, sf001, "dataset_log")
    first = log.where(log.log_id <= 25)
    catalog.merge_into_catalog(first, "registry_test", f"{scratch_dir}/registry")
    catalog.merge_into_catalog(log, "registry_test")
    again = catalog.merge_into_catalog(log, "registry_test")
    assert_same(again, sf001, catalog.DATASET_CATALOG_SQL)


def test_purge_leaves_other_months_alone(spark, scratch_dir):
    columns = "transaction_id long, dataset_id long, tx_datetime string"
    times = {1: "2025-01-05 10:00:00", 2: "2025-02-05 10:00:00", 3: "2025-03-05 10:00:00", 4: None}
    # Dataset 7 is alone in February, shares January and the rows without a time, and has none in March.
    rows = [(1, 7, times[1]), (2, 8, times[1]), (3, 7, times[2]), (4, 8, times[3]), (5, 7, times[4]), (6, 8, times[4])]
    catalog.store_by_month(spark.createDataFrame(rows, columns), "store_test_purge", path=f"{scratch_dir}/store")
    log = spark.createDataFrame(
        [(1, 7, "upload"), (2, 8, "upload"), (3, 7, "delete")], "log_id long, dataset_id long, action string"
    ).selectExpr("*", "timestamp'2026-01-01' at", "'a' file_name", "'' description", "'' file_path")
    march = lambda: set(glob.glob(f"{scratch_dir}/store/tx_month=03-2025/*/*"))
    before = march()
    for removed in (3, 0):
        report = catalog.purge_deleted_datasets(log, spark.table("store_test_purge"), "store_test_purge")
        assert [tuple(r) for r in report.collect()] == [(7, removed)]
        assert sorted(r[0] for r in spark.table("store_test_purge").select("transaction_id").collect()) == [2, 4, 6]
    assert march() == before != set()


def test_growth_and_open_dataset(spark, sf001, odd, scratch_dir):
    for folder in (sf001, odd):
        assert_same(catalog.run_dataset_growth(spark, folder), folder, catalog.DATASET_GROWTH_SQL)
    assert_same(catalog.run_open_dataset(spark, sf001), sf001, catalog.OPEN_DATASET_SQL)


def test_month_of_a_stored_dataset_reads_only_its_files(spark, sf001, scratch_dir):
    from tests.compare import plan_text
    from txlens.plans import browse

    tx, log = read_transactions(spark, sf001), read_table(spark, sf001, "dataset_log")
    catalog.store_by_month(tx, "store_test_months", path=f"{scratch_dir}/store")
    stored = spark.table("store_test_months")
    month = catalog.open_dataset(log, stored, 101, "03-2025")
    page = browse.browse_page(stored)
    assert all("PartitionFilters: [isnotnull(tx_month" in plan_text(df) for df in (month, page))
    assert month.count() == browse.browse_count(tx, 101, None, "03-2025").first()["n"]
    assert page.collect() == browse.browse_page(tx).collect()
    with pytest.raises(ValueError):
        catalog.open_dataset(log, stored, -1)
