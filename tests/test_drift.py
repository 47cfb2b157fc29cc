"""Input drift against its SQL and on small cases with known distances."""

import pytest

from tests.compare import assert_same
from txlens.plans import drift
from txlens.sources.tables import LIVE_REQUESTS_SCHEMA, TRANSACTIONS_SCHEMA


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_input_drift(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same(drift.run_input_drift(spark, path), path, drift.INPUT_DRIFT_SQL)


def test_known_distances(spark):
    import datetime

    at = lambda month: datetime.datetime(2025, month, 1, tzinfo=datetime.timezone.utc)
    sent = lambda i, month, amount, text: (i, at(month), 1, text, 1, 1, amount, None)
    live = [sent(1, 1, 1.0, None), sent(2, 1, 1.0, None), sent(3, 2, 9.0, "2025-02-01 10:00:00"), sent(4, 3, None, "bad"), sent(5, 3, float("nan"), None)]
    stored = [(i, 1, i, None, 1, 1, a, 0, 0) for i, a in enumerate([1.0, 1.0, 2.0, 3.0])]
    got = drift.input_drift(spark.createDataFrame(live, LIVE_REQUESTS_SCHEMA), spark.createDataFrame(stored, TRANSACTIONS_SCHEMA)).collect()
    found = {(r.received_month, r.input): (r.n_live, r.n_stored, r.drift) for r in got}
    assert len(got) == 9
    assert found["01-2025", "tx_amount"] == (2, 4, 0.5) and found["02-2025", "tx_amount"] == (1, 4, 1.0) and found["03-2025", "tx_amount"] == (0, 4, None)
    assert found["02-2025", "tx_hour"] == (1, 0, None) and found["01-2025", "tx_hour"] == (0, 0, None)
