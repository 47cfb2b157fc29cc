from txlens.functions.times import with_time_features, with_tx_date, with_tx_month, with_tx_time


def test_time_helpers_on_small_rows(spark):
    # Made-up raw time texts: valid edges, a leap day, an impossible date and other shapes.
    rows = [
        (101, "2025-01-04 06:59:59"),
        (105, "2025-02-02 07:00:00"),
        (107, "2024-02-29 18:45:00"),
        (108, None),
        (109, "2025-02-30 10:00:00"),
        (110, " 2025-01-05 10:00:00"),
        (111, "2025-01-05T10:00:00"),
        (112, "2025-01-05 10:00:00.5"),
        (113, ""),
    ]
    df = spark.createDataFrame(rows, "transaction_id long, tx_datetime string")
    out = with_time_features(with_tx_month(with_tx_date(with_tx_time(df))))
    got = {r["transaction_id"]: r for r in out.collect()}
    feats = lambda r: (r["tx_hour"], r["tx_day_of_week"], r["tx_day"], r["tx_month_num"])
    assert feats(got[101]) == (6, 7, 4, 1)
    assert feats(got[105]) == (7, 1, 2, 2)
    assert got[107]["tx_month"] == "02-2024" and str(got[107]["tx_date"]) == "2024-02-29"
    for i in (108, 109, 110, 111, 112, 113):
        assert got[i]["tx_time"] is None and got[i]["tx_month"] is None and feats(got[i]) == (None,) * 4
