import datetime as dt

from candlewick.operators import dataset as ds


def test_walk_forward_folds_on_ten_dates(spark):
    dates = [(dt.date(2024, 1, 1) + dt.timedelta(days=i),) for i in range(10)]
    train = spark.createDataFrame(dates, "date date")
    b = {r["fold"]: r for r in ds.fold_bounds(train).collect()}
    def day(k):
        return dt.date(2024, 1, k)

    assert (b[0]["train_first"], b[0]["train_last"], b[0]["test_first"], b[0]["test_last"]) == (day(1), day(4), day(5), day(6))
    assert (b[1]["train_last"], b[1]["test_first"], b[1]["test_last"]) == (day(6), day(7), day(8))
    assert (b[2]["train_last"], b[2]["test_first"], b[2]["test_last"]) == (day(8), day(9), day(10))
    rows = ds.fold_rows(train, ds.fold_bounds(train)).groupBy("fold", "part").count().collect()
    counts = {(r["fold"], r["part"]): r["count"] for r in rows}
    assert counts[(0, "train")] == 4 and counts[(2, "test")] == 2


def test_no_folds_with_too_few_dates(spark):
    train = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 2),)], "date date")
    assert ds.fold_bounds(train).count() == 0


def test_split_and_balance(spark):
    rows = [("A", dt.date(2024, 12, 25), 1), ("A", dt.date(2024, 12, 26), 0), ("A", dt.date(2024, 12, 27), 0)]
    df = spark.createDataFrame(rows, "symbol string, date date, target int")
    s = {r["split"]: r for r in ds.split_summary(ds.with_split(df)).collect()}
    assert s["train"]["n_rows"] == 1 and s["test"]["n_rows"] == 2 and s["test"]["buy_rate"] == 0.0
    bal = {r["target"]: r for r in ds.label_balance(df).collect()}
    assert bal[0]["n_rows"] == 2 and round(bal[1]["buy_rate"], 6) == 0.333333
    w = ds.class_weights(df).first()
    assert (w["n_neg"], w["n_pos"], w["scale_pos_weight"]) == (2, 1, 2.0)
