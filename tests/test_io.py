import math

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from txlens.functions.model import load_model, with_class_percentages, with_fraud_probability
from txlens.operators.filters import drop_index_column, drop_model_columns, filter_customer, filter_month
from txlens.plans import scoring
from txlens.sources.storage import write_result
from txlens.sources.tables import TRANSACTIONS_SCHEMA, read_model_terms, read_transactions, read_transactions_csv

# Made-up transactions: customer 0, month edges, a leap day, a null label, time and customer.
SMALL_CSV = """,TRANSACTION_ID,TX_DATETIME,CUSTOMER_ID,TX_AMOUNT,TX_FRAUD
0,100,2025-01-01 00:00:00,0,10.00,0
1,101,2025-01-04 06:59:59,1,250.00,1
2,102,2025-01-15 12:30:00,1,40.00,0
3,103,2025-01-31 23:59:59,1,100.00,0
4,104,2025-02-01 00:00:00,1,300.00,1
5,105,2025-02-02 07:00:00,2,20.00,0
6,106,2024-01-15 09:00:00,2,60.00,0
7,107,2024-02-29 18:45:00,2,80.00,
8,108,,3,30.00,0
9,109,2025-01-20 03:00:00,,150.00,1
"""


@pytest.fixture()
def small_csv(scratch_dir):
    path = f"{scratch_dir}/small.csv"
    with open(path, "w") as fh:
        fh.write(SMALL_CSV)
    return path


def test_csv_reader_infers_types(spark, small_csv):
    df = read_transactions_csv(spark, small_csv)
    types = dict(df.dtypes)
    assert df.columns[0] == "_c0"
    assert types["TRANSACTION_ID"] == "int" and types["TX_AMOUNT"] == "double" and types["TX_FRAUD"] == "int"
    assert types["TX_DATETIME"] in ("timestamp", "timestamp_ntz")
    assert df.count() == 10
    assert "_c0" not in drop_index_column(df).columns


def test_filters_on_small_rows(spark, small_csv):
    raw = read_transactions_csv(spark, small_csv)
    df = raw.select(
        F.col("TRANSACTION_ID").alias("transaction_id"),
        F.date_format("TX_DATETIME", "yyyy-MM-dd HH:mm:ss").alias("tx_datetime"),
        F.col("CUSTOMER_ID").cast("long").alias("customer_id"),
    )
    ids = lambda d: sorted(r[0] for r in d.select("transaction_id").collect())
    assert ids(filter_customer(df, 0)) == [100]
    assert ids(filter_month(df, "01-2025")) == [100, 101, 102, 103, 109]
    assert ids(filter_month(filter_customer(df, 1), "01-2025")) == [101, 102, 103]
    with pytest.raises(ValueError):
        filter_month(df, "1-2025")


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_write_result_round_trip(spark, sf0001, scratch_dir, fmt):
    df = read_transactions(spark, sf0001).where(F.col("tx_amount").isNotNull() & ~F.isnan("tx_amount"))
    path = f"{scratch_dir}/out-{fmt}"
    write_result(df, path, fmt)
    back = spark.read.schema(TRANSACTIONS_SCHEMA).option("header", True).format(fmt).load(path)
    def key(rows):
        # CSV writes empty text and null alike, so compare them as equal there.
        norm = (lambda v: None if v == "" else v) if fmt == "csv" else (lambda v: v)
        return sorted((tuple(norm(v) for v in r) for r in rows), key=str)

    assert key(back.collect()) == key(df.collect())
    with pytest.raises(Exception):
        write_result(df, path, fmt)


def test_score_file(spark, sf0001, small_csv):
    model = load_model(read_model_terms(spark, sf0001), "amount_time_v1")
    out = {r["transaction_id"]: r for r in scoring.score_file(spark, small_csv, model).collect()}
    assert 108 not in out
    assert set(out) == {100, 101, 102, 103, 104, 105, 106, 107, 109}
    terms = {t.name: t for t in model.terms}
    z = model.intercept
    z += terms["tx_amount"].coefficient * (250.0 - terms["tx_amount"].mean) / terms["tx_amount"].std
    z += terms["tx_hour"].coefficient * (6 - terms["tx_hour"].mean) / terms["tx_hour"].std
    z += terms["tx_day_of_week"].coefficient * (7 - terms["tx_day_of_week"].mean) / terms["tx_day_of_week"].std
    assert math.isclose(out[101]["fraud_probability"], 1 / (1 + math.exp(-z)), rel_tol=1e-12)


def test_vector_helpers(spark):
    # Made-up labelled rows for a one-input MLlib model.
    rows = [(0.0, 1.0), (1.0, 3.0), (0.0, 2.0), (1.0, 2.5), (0.0, 0.5), (1.0, 1.5)]
    df = spark.createDataFrame(rows, "label double, x double")
    vec = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    scored = LogisticRegression().fit(vec).transform(vec)
    out = with_fraud_probability(with_class_percentages(scored)).collect()
    for r in out:
        assert math.isclose(r["not_fraud"] + r["fraud"], 100.0)
        assert math.isclose(r["fraud_probability"] * 100.0, r["fraud"])
    assert "probability" not in drop_model_columns(with_class_percentages(scored)).columns
