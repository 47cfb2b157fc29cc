import pytest
from pyspark.sql import functions as F

from tests.compare import plan_text
from txlens.functions.model import load_model
from txlens.plans import scoring
from txlens.sources.tables import read_model_terms, read_transactions


def test_unknown_model_fails(spark, sf0001):
    with pytest.raises(ValueError):
        load_model(read_model_terms(spark, sf0001), "no_such_model")


def test_scoring_stays_in_jvm(spark, sf001):
    df = scoring.run_score_transactions(spark, sf001)
    plan = plan_text(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Exchange" not in plan


def test_feature_vectors_in_term_order(spark, sf001):
    model = load_model(read_model_terms(spark, sf001), "amount_time_v2")
    assert model.inputs == sorted(model.inputs)
    rows = scoring.feature_vectors(read_transactions(spark, sf001), model).limit(50).collect()
    terms = {t.name: t for t in model.terms}
    for r in rows:
        for name, x, s in zip(model.inputs, r["features"], r["scaled_features"]):
            assert abs(s - (x - terms[name].mean) / terms[name].std) < 1e-12


def test_prediction_at_exactly_half(spark):
    df = spark.createDataFrame([(0.5,), (0.5000001,), (None,)], "fraud_probability double")
    got = [r[0] for r in df.select(scoring.prediction()).collect()]
    assert got == [0.0, 1.0, None]


def test_top_risk_with_many_copies_at_the_top(spark, sf0001):
    """Copies of the riskiest row take one rank."""
    from pyspark.sql import functions as F

    from txlens.functions.model import LogisticModel, Term

    model = LogisticModel("m", 0.0, (Term("tx_amount", 0.0, 1e6, 1.0),))
    tx = read_transactions(spark, sf0001)
    hot = tx.where(F.col("tx_amount").isNotNull() & ~F.isnan("tx_amount")).orderBy(F.desc("tx_amount")).limit(1)
    copies = hot.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(500)))).select(*tx.columns)
    df = tx.unionByName(copies)
    got = [tuple(r) for r in scoring.top_risk_transactions(df, model, k=10).collect()]
    rows = [r for r in df.dropDuplicates().collect() if r["tx_amount"] is not None and r["tx_amount"] == r["tx_amount"]]
    rows.sort(key=lambda r: (-r["tx_amount"], r["transaction_id"], r["dataset_id"], r["tx_amount"]))
    want = [(r["transaction_id"], r["dataset_id"], r["customer_id"], r["tx_amount"]) for r in rows[:10]]
    assert [g[0] for g in got] == list(range(1, 11))
    assert [g[1:5] for g in got] == want
