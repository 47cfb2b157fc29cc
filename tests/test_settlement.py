"""Settled transactions against their SQL, with the versions left for review."""

import pytest

from tests.compare import assert_same
from txlens.plans import settlement
from txlens.sources.tables import TRANSACTIONS_SCHEMA


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_settle_transactions(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same(settlement.run_settle_transactions(spark, path), path, settlement.SETTLE_TRANSACTIONS_SQL)


def test_competing_versions(spark):
    nan = float("nan")
    rows = [
        (1, 1, 5, "a", 1, 1, 1.0, 0, None), (1, 1, 9, "b", 1, 1, nan, 1, None),  # corrected further down
        (2, 1, 5, "a", 1, None, nan, 0, None), (2, 1, 5, "b", 1, 2, nan, 0, None), (2, 1, None, "c", 7, 7, 7.0, 1, 1),
        (3, 1, None, "a", 1, 1, 1.0, 0, 0), (3, 1, None, "a", 1, 1, 1.0, 0, 0),  # a repeat, not a version
    ]
    settled, review = settlement.settle_store(spark.createDataFrame(rows, TRANSACTIONS_SCHEMA))
    found = {r.transaction_id: r for r in settled.collect()}
    assert {t: (r.settled, r.n_versions, r.tx_datetime, r.terminal_id) for t, r in found.items()} == {
        1: (True, 2, "b", 1), 2: (False, 3, None, None), 3: (True, 1, "a", 1)
    }
    assert str(found[2].tx_amount) == "nan" and found[2].customer_id == 1
    assert sorted((r.transaction_id, r.tx_datetime) for r in review.collect()) == [(2, "a"), (2, "b")]
    assert settlement.settle_store(spark.createDataFrame([], TRANSACTIONS_SCHEMA))[0].count() == 0


def test_only_transactions_sent_again_are_compared(spark, monkeypatch):
    rows = [(t, 1, t, "a", 1, 1, float("nan"), 0, None) for t in range(50)]
    compared = []
    monkeypatch.setattr(settlement, "settle_transactions", lambda versions, settle=settlement.settle_transactions: compared.append(versions.count()) or settle(versions))
    settled, review = settlement.settle_store(spark.createDataFrame(rows * 2 + [(7, 1, 99, "b", 1, 1, 2.0, 1, None)], TRANSACTIONS_SCHEMA))
    assert compared == [2] and review.isEmpty()
    assert settled.count() == 50 and settled.where("n_versions = 2").first().tx_datetime == "b"
