import pytest

from tests.compare import duck
from txlens.plans import  sketches


def _exact(folder, sql):
    names, rows = duck(folder, sql)
    return {r[0]: dict(zip(names, r)) for r in rows}


def test_approx_customers_per_month(spark, sf001):
    from txlens.plans.sqlparts import VALID_LOCAL_TIME_SQL

    exact = _exact(
        sf001,
        f"SELECT strftime({VALID_LOCAL_TIME_SQL}, '%m-%Y') AS m, count(*) AS n, count(DISTINCT customer_id) AS c "
        f"FROM card_transactions WHERE customer_id IS NOT NULL AND ({VALID_LOCAL_TIME_SQL}) IS NOT NULL GROUP BY 1",
    )
    got = sketches.run_approx_customers_per_month(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r["tx_month"]]
        assert r["n_rows"] == e["n"]
        assert abs(r["n_customers"] - e["c"]) <= 0.05 * e["c"]


def test_quantiles_within_rank_bound(spark, sf001):
    names, rows = duck(
        sf001,
        "SELECT tx_fraud, list_sort(list(tx_amount)) FROM card_transactions "
        "WHERE tx_fraud IN (0, 1) AND tx_amount IS NOT NULL AND NOT isnan(tx_amount) GROUP BY 1",
    )
    amounts = {r[0]: r[1] for r in rows}
    for r in sketches.run_amount_quantiles_by_label(spark, sf001).collect():
        values = amounts[r["tx_fraud"]]
        n = len(values)
        assert r["n"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = r[name]
            assert v in values
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_median_per_customer_within_rank_bound(spark, sf001):
    names, rows = duck(
        sf001,
        "SELECT customer_id, list_sort(list(tx_amount)) FROM card_transactions "
        "WHERE customer_id IS NOT NULL AND tx_amount IS NOT NULL AND NOT isnan(tx_amount) GROUP BY 1",
    )
    amounts = {r[0]: r[1] for r in rows}
    got = sketches.run_approx_median_amount_per_customer(spark, sf001).collect()
    assert len(got) == len(amounts)
    for r in got:
        values = amounts[r["customer_id"]]
        n = len(values)
        assert r["n"] == n
        v = r["median_amount"]
        lo = values.index(v)
        hi = n - 1 - values[::-1].index(v)
        slack = max(1, 0.01 * n)
        assert lo - slack <= 0.5 * n <= hi + 1 + slack


def test_heavy_hitters(spark, sf001):
    names, rows = duck(
        sf001,
        "SELECT customer_id, count(*) AS n, sum(count(*)) OVER () AS total FROM card_transactions "
        "WHERE customer_id IS NOT NULL GROUP BY 1",
    )
    total = rows[0][2]
    got = {r["customer_id"]: r for r in sketches.run_heavy_hitter_customers(spark, sf001).collect()}
    for cid, n, _ in rows:
        if n >= 0.01 * total:
            assert cid in got and abs(got[cid]["n_tx"] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert cid not in got
    assert 9999999 in got


def test_sketches_on_odd_tables(spark, odd):
    test_approx_customers_per_month(spark, odd)
    test_quantiles_within_rank_bound(spark, odd)
    test_median_per_customer_within_rank_bound(spark, odd)
    test_heavy_hitters(spark, odd)
