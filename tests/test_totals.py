"""Kept browse totals against fresh counts, after repeated and stopped loads."""

import pytest

from tests.compare import assert_same, rows_of
from txlens.functions.times import month_text, valid_time
from txlens.plans import browse, catalog, ingest, totals
from txlens.sources.tables import read_table, read_transactions

ROWS = ["dataset_id", "tx_month", "customer_id", "tx_fraud"]


def counted(df):
    return sorted(rows_of(df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_totals_equal_a_fresh_count(spark, folder, request):
    path = request.getfixturevalue(folder)
    forms, log = read_table(spark, path, "upload_forms"), read_table(spark, path, "dataset_log")
    uploaded = ingest.parse_uploads(read_table(spark, path, "upload_lines"))[0].join(forms.select("upload_id", "dataset_id"), "upload_id")
    rows = read_transactions(spark, path).withColumn("tx_month", month_text(valid_time())).select(ROWS)
    rows = rows.unionByName(uploaded.withColumn("tx_month", month_text("tx_datetime")).select(ROWS))
    rows = rows.join(catalog.deleted_datasets(log), "dataset_id", "left_anti")
    assert counted(totals.run_browse_totals(spark, path)) == counted(rows.groupBy(ROWS).count())


def test_repeated_and_stopped_loads(spark, sf0001, scratch_dir, monkeypatch):
    transactions = read_transactions(spark, sf0001)
    lines, forms = read_table(spark, sf0001, "upload_lines"), read_table(spark, sf0001, "upload_forms")
    store = f"{scratch_dir}/totals"

    def stopped(*_):
        raise InterruptedError

    deleted = forms.select("dataset_id").limit(1)
    steps = [
        lambda: totals.start_totals(transactions, store),
        lambda: totals.add_uploads(lines, forms, store),
        lambda: totals.remove_datasets(deleted, store),
    ]
    for step in steps:
        before = counted(totals.browse_totals(spark, store))
        with monkeypatch.context() as patched:
            patched.setattr(totals, "finish_load", stopped)
            with pytest.raises(InterruptedError):
                step()
        assert counted(totals.browse_totals(spark, store)) == before
        step()
        after = counted(totals.browse_totals(spark, store))
        assert after != before
        step()
        assert counted(totals.browse_totals(spark, store)) == after
        if not before:
            assert_same(totals.browse_totals(spark, store), sf0001, totals.STORED_TOTALS_SQL)
    totals.add_uploads(lines, forms, store)
    assert counted(totals.browse_totals(spark, store)) == after


def test_browse_view_from_totals(spark, sf0001, scratch_dir):
    transactions = read_transactions(spark, sf0001)
    totals.start_totals(transactions, f"{scratch_dir}/totals")
    kept = totals.browse_totals(spark, f"{scratch_dir}/totals")
    customer = transactions.where("dataset_id = 101 AND customer_id IS NOT NULL").first().customer_id
    for chosen in [(101, None, None), (101, customer, None), (101, None, "03-2025"), (101, customer, "01-1999"), (-5, None, None)]:
        assert counted(totals.count_from_totals(kept, *chosen)) == counted(browse.browse_count(transactions, *chosen))
        assert counted(totals.distribution_from_totals(kept, *chosen)) == counted(browse.browse_distribution(transactions, *chosen))
