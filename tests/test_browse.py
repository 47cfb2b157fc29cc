import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, plan_text
from txlens.plans import browse
from txlens.sources.tables import read_transactions


@pytest.mark.parametrize(
    "job,sql",
    [
        (browse.run_browse_page, browse.BROWSE_PAGE_SQL),
        (browse.run_browse_count, browse.BROWSE_COUNT_SQL),
        (browse.run_browse_distribution, browse.BROWSE_DISTRIBUTION_SQL),
        (browse.run_export_filtered_rows, browse.EXPORT_FILTERED_ROWS_SQL),
        (browse.run_customer_history, browse.CUSTOMER_HISTORY_SQL),
        (browse.run_tx_dates, browse.TX_DATES_SQL),
        (browse.run_invalid_times, browse.INVALID_TIMES_SQL),
    ],
)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


ODD_CASES = [
    (browse.run_browse_page, browse.BROWSE_PAGE_SQL),
    (browse.run_browse_count, browse.BROWSE_COUNT_SQL),
    (browse.run_browse_distribution, browse.BROWSE_DISTRIBUTION_SQL),
    (browse.run_export_filtered_rows, browse.EXPORT_FILTERED_ROWS_SQL),
    (browse.run_customer_history, browse.CUSTOMER_HISTORY_SQL),
    (browse.run_tx_dates, browse.TX_DATES_SQL),
    (browse.run_invalid_times, browse.INVALID_TIMES_SQL),
]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_bad_parameters_raise(spark, sf0001):
    df = read_transactions(spark, sf0001)
    with pytest.raises(ValueError):
        browse.browse_page(df, tx_month="1-2025")
    with pytest.raises(ValueError):
        browse.browse_page(df, customer_id="7")
    with pytest.raises(ValueError):
        browse.browse_count(df, tx_month="13-2025")


def test_pages_concatenate_to_export(spark, sf001):
    df = read_transactions(spark, sf001)
    full = browse.export_filtered_rows(df, dataset_id=101, customer_id=None, tx_month="03-2025")
    n = full.count()
    pages = [browse.browse_page(df, 101, None, "03-2025", start, 37) for start in range(0, n + 37, 37)]
    got = set()
    for p in pages:
        got |= {tuple(r) for r in p.collect()}
    want = {tuple(r) for r in full.collect()}
    assert got == want
    empty = browse.browse_page(df, 101, None, "03-2025", n, 10)
    assert empty.count() == 0


def test_deep_page_uses_distributed_numbering(spark, sf001, monkeypatch):
    from txlens.operators import ordering

    df = read_transactions(spark, sf001)
    shallow = browse.browse_page(df, None, None, None, 120, 30).collect()
    monkeypatch.setattr(ordering, "TOP_K_LIMIT", 10)
    deep = browse.browse_page(df, None, None, None, 120, 30).collect()
    assert [tuple(r) for r in shallow] == [tuple(r) for r in sorted(deep, key=lambda r: r["index"])]


def test_month_filter_reaches_scan(spark, sf001):
    df = browse.browse_page(read_transactions(spark, sf001))
    plan = plan_text(df)
    assert "StringStartsWith(tx_datetime,2025-03-)" in plan, plan
    assert "EqualTo(customer_id,9999999)" in plan
    assert "TakeOrderedAndProject" in plan


def test_distribution_small_rows(spark):
    rows = [(0,), (0,), (1,), (None,), (2,), (0,)]
    df = spark.createDataFrame(rows, "tx_fraud int")
    out = {r["tx_fraud"]: r for r in browse.fraud_distribution(df).collect()}
    assert out[0]["percent_text"] == "60.00%" and out[0]["position"] == 1
    assert out[2]["label_name"] == "2"
    assert abs(sum(r["percent"] for r in out.values()) - 100) < 1e-9
    assert browse.fraud_distribution(df.where(F.lit(False))).count() == 0
