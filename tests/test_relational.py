"""Generic relational helpers on a small made-up table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from signalgrade.operators import relational as R

D = dt.date


def test_windows_keys_and_ranked_lists(spark):
    rows = [("a", D(2024, 1, 1), 3.0, True), ("a", D(2024, 1, 20), None, True), ("a", D(2023, 12, 31), 1.0, None),
            (None, D(2024, 1, 15), 2.0, True), ("b", D(2024, 1, 30), 5.0, False), ("b", D(2024, 2, 1), 4.0, True)]
    df = spark.createDataFrame(rows, "k string, d date, v double, is_current boolean")
    as_of = D(2024, 1, 30)
    assert R.current_rows(df).count() == 4
    assert sorted(r.d for r in R.month_to_date(df, "d", as_of).collect()) == [
        D(2024, 1, 1), D(2024, 1, 15), D(2024, 1, 20), D(2024, 1, 30)]
    assert sorted(r.d for r in R.trailing_days(df, "d", 15, as_of).collect()) == [
        D(2024, 1, 15), D(2024, 1, 20), D(2024, 1, 30)]
    assert R.drop_missing(df, ["v", "is_current"]).count() == 4
    first = {r.k: r.d for r in R.first_per_key(df, ["k"], [F.col("d").desc()]).collect()}
    assert first == {"a": D(2024, 1, 20), None: D(2024, 1, 15), "b": D(2024, 2, 1)}
    top = R.first_k(R.drop_missing(df, ["v"]), ["k"], [F.col("v").asc()], 2)
    lists = {r.k: r.vs for r in R.collect_ranked(top, ["k"], "rank", F.col("v"), "vs").collect()}
    assert lists == {"a": [1.0, 3.0], None: [2.0], "b": [4.0, 5.0]}


def test_rows_are_spread_before_they_are_counted(spark):
    rows = [(1, "a", 0.0), (1, "a", -0.0), (1, None, float("nan")), (1, None, float("nan")), (2, "a", None)]
    df = spark.createDataFrame(rows, "id int, name string, v double")
    counts = R.row_counts(df, "n", part_rows=1)
    assert sorted((r.id, r.name or "", r.n) for r in counts.collect()) == [(1, "", 2), (1, "a", 2), (2, "a", 1)]
    assert counts.rdd.getNumPartitions() == 6
    plan = counts._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 1
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
