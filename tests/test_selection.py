"""Analyst rules, recommendations, numeric filters and correlation pruning."""

import datetime

from pyspark.sql import functions as F

from riskloom.operators import selection as SEL


def test_latest_rule_wins(spark):
    t1, t2 = datetime.datetime(2024, 1, 1), datetime.datetime(2024, 2, 1)
    rules = spark.createDataFrame([
        (1, " CC_Amt ", "exclude", "r", "a", t1), (2, "cc_amt", "include", "r", "a", t2),
        (3, "x", "exclude", "r", "a", t1), (4, "x", "include", "r", "a", t1)],
        "rule_id long, variable string, action string, reason string, set_by string, set_at timestamp")
    got = {r["column"]: r["action"] for r in SEL.latest_rules(rules).collect()}
    assert got == {"cc_amt": "include", "x": "include"}


def test_recommendation_levels_and_reasons(spark):
    df = spark.createDataFrame([
        ("a", 0.01, 10.0, 0.05, 0.1), ("b", 0.05, 30.0, 0.3, 0.1), ("c", 0.2, 25.0, 0.12, 0.85),
        ("d", 0.3, 5.0, None, None)], "v string, iv double, miss double, psi double, corr double")
    advice, reasons = SEL.recommend(F.col("iv"), F.col("miss"), F.col("psi"), F.col("corr"))
    got = {r["v"]: (r["a"], r["r"]) for r in df.select("v", advice.alias("a"), reasons.alias("r")).collect()}
    assert got["a"] == ("drop", "IV<0.02")
    assert got["b"] == ("drop", "PSI>0.25")
    assert got["c"] == ("review", "missing>20; PSI>0.10; corr>=0.80")
    assert got["d"] == ("keep", None)


def test_numeric_filter_lets_missing_pass(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 30.0), (3, None)], "id int, m double")
    assert sorted(r["id"] for r in SEL.numeric_filter(df, "m", "le", 20.0).collect()) == [1, 3]
    assert sorted(r["id"] for r in SEL.numeric_filter(df, "m", "gt", 20.0).collect()) == [2, 3]


def test_greedy_pruning_walks_by_iv():
    ranked = [("a", 0.5), ("b", 0.4), ("c", 0.3), ("d", 0.2)]
    corr = {("a", "b"): 0.9, ("a", "c"): 0.1, ("a", "d"): float("nan"), ("b", "c"): 0.95, ("c", "d"): -0.8}
    out = {v: (k, e) for v, _, k, e in SEL.greedy_prune(ranked, corr, 0.75)}
    assert out == {"a": (True, None), "b": (False, "a"), "c": (True, None), "d": (False, "c")}


def test_screening_with_rules(spark, sf001):
    from riskloom.plans.selection import active_variable_list, screening_with_rules
    s = {r["column"]: r["status"] for r in screening_with_rules(spark, sf001).collect()}
    assert s["fx_trx_amt"] == "high_missing"
    a = {r["column"]: (r["active"], r["reason"]) for r in active_variable_list(spark, sf001).collect()}
    assert a["fx_trx_amt"] == (False, "rule_exclude")
    assert "has_cc" not in a and "cust_id" not in a
