"""Purchase points against their SQL, and fraud cases against a search of all pairs."""

import datetime
import math
import random

import pytest

from tests.compare import assert_same
from txlens.plans import investigation
from txlens.sources.tables import TRANSACTIONS_SCHEMA, read_transactions


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_common_purchase_points(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same(investigation.run_common_purchase_points(spark, path), path, investigation.COMMON_PURCHASE_POINTS_SQL)


def cases_by_pairs(frauds, seconds):
    """Cases of (transaction, time, customer, terminal, amount) rows, joined pair by pair."""
    case = list(range(len(frauds)))
    for i, (t, at, c, m, _) in enumerate(frauds):
        for j, (u, then, d, n, _) in enumerate(frauds[:i]):
            near = abs((at - then).total_seconds()) <= seconds
            if case[i] != case[j] and (t == u or near and (c is not None and c == d or m is not None and m == n)):
                old, new = case[i], case[j]
                case = [new if x == old else x for x in case]
    found = {}
    for x, row in zip(case, frauds):
        found.setdefault(x, []).append(row)
    return {
        min(r[0] for r in rows): (
            min(r[1] for r in rows), max(r[1] for r in rows), len(rows),
            len({r[2] for r in rows} - {None}), len({r[3] for r in rows} - {None}),
        )
        for rows in found.values()
    }


def frauds_of(transactions):
    """The different frauds with a valid time, as plain rows."""
    found = {}
    for r in transactions.where("tx_fraud = 1").collect():
        try:
            at = datetime.datetime.strptime(r.tx_datetime or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        if len(r.tx_datetime) == 19:
            found[str(r)] = (r.transaction_id, at, r.customer_id, r.terminal_id, r.tx_amount)
    return list(found.values())


def check_cases(transactions, hours):
    assigned = investigation.with_fraud_case(transactions, hours)
    got = {r.case_id: r for r in investigation.fraud_cases(assigned).collect()}
    frauds = frauds_of(transactions)
    plain = lambda r: (r.first_time, r.last_time, r.n_frauds, r.n_customers, r.n_terminals)
    assert {k: plain(r) for k, r in got.items()} == cases_by_pairs(frauds, hours * 3600)
    amounts = [a for *_, a in frauds if a is not None and not math.isnan(a)]
    assert math.isclose(sum(r.total_amount or 0 for r in got.values()), sum(amounts), abs_tol=1e-3)


def test_fraud_cases_of_tables(spark, sf0001, odd):
    for folder in (sf0001, odd):
        check_cases(read_transactions(spark, folder), 24)


def test_fraud_cases_with_a_busy_card(spark):
    rng = random.Random(3)
    start = datetime.datetime(2025, 1, 1)
    rows = []
    for i in range(400):
        at = start + datetime.timedelta(seconds=rng.choice([0, 1, 1800, 3600]) + 3600 * rng.randint(0, 400))
        card = rng.choice([1, None, *range(2, 60)]) if i % 3 else 1
        rows.append((rng.randint(1, 390), 1, i, str(at), card, rng.choice([None, *range(80)]), rng.choice([None, float("nan"), 2.5]), 1, 1))
    check_cases(spark.createDataFrame(rows + rows[:20], TRANSACTIONS_SCHEMA), 1)
    assert investigation.with_fraud_case(spark.createDataFrame([], TRANSACTIONS_SCHEMA)).count() == 0


def test_purchases_are_not_joined_with_frauds(spark, sf0001):
    plan = investigation.run_common_purchase_points(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 3 and "Join" not in plan
