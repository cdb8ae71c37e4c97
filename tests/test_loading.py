"""File months, number coercion and the development-table join, on rows built here."""

import datetime
import os

import pytest

from riskloom.sources import coerce
from riskloom.sources.tables import file_month


def test_file_month_formats(spark):
    names = ["trx_2022_01.parquet", "TRX-2023-11.parquet", "own202305.parquet", "x_2022_13.parquet",
             "plain.parquet", None, "act_1999_00_late.parquet", "trx_2024_03_late.parquet"]
    got = dict(spark.createDataFrame([(n,) for n in names], "f string").select(
        "f", file_month("f").alias("m")).collect())
    assert got["trx_2022_01.parquet"] == datetime.datetime(2022, 1, 1)
    assert got["TRX-2023-11.parquet"] == datetime.datetime(2023, 11, 1)
    assert got["own202305.parquet"] == datetime.datetime(2023, 5, 1)
    assert got["trx_2024_03_late.parquet"] == datetime.datetime(2024, 3, 1)
    assert got["x_2022_13.parquet"] is None and got["plain.parquet"] is None
    assert got["act_1999_00_late.parquet"] is None and got[None] is None


def test_number_rules_choose_the_first_that_converts(spark):
    # made-up text columns, one per coercion rule
    rows = [
        ("12", "10.000,50", "$1000", "1,234,567", "abc", "1d", "1"),
        ("-3.5", "1234,56", "45%", "12,345", "12x", "12f", "2"),
        ("1e3", "-7,5", "€ 7", "1,000", "x", "3d", "3"),
        (None, "2.500", "£12", "9,999", "y", "4f", "4"),
        ("7", "1.234.567,8", "8 %", "100", "z", "5d", "5"),
        ("8", "3,25", "$ 9", "2,000", "w", "6f", "6"),
        ("9", "4.000", "10%", "3,000", "v", "7d", "7"),
        ("10", "5,5", "€11", "4,000", "u", "8f", "8"),
        ("11", "6.000,1", "12$", "5,000", "t", "9d", "no"),
        ("12", "7,25", "£13", "6,000", "s", "0f", "nine"),
    ]
    df = spark.createDataFrame(rows, "s_plain string, s_tr string, s_sym string, s_comma string, s_text string, "
                                     "s_suffix string, s_mixed string")
    conv = {c.column: c for c in coerce.plan_conversions(df)}
    assert conv["s_plain"].fix == "plain" and conv["s_plain"].converted == 9 and conv["s_plain"].failed == 0
    assert conv["s_tr"].fix == "turkish_decimal"
    assert conv["s_sym"].fix == "symbol_strip"
    assert conv["s_comma"].fix == "thousands_comma"
    assert "s_text" not in conv and "s_suffix" not in conv and "s_mixed" not in conv
    out = coerce.apply_conversions(df, list(conv.values())).collect()
    assert out[0]["s_tr"] == 10000.5 and out[2]["s_tr"] == -7.5
    assert out[0]["s_comma"] == 1234567.0 and out[1]["s_sym"] == 45.0
    assert out[0]["s_suffix"] == "1d"


def test_weighted_plan_equals_row_plan(spark):
    rows = [("12,5", 3), ("7", 1), ("x", 1), ("1.000,25", 5)]
    df = spark.createDataFrame(rows, "v string, w long")
    expanded = spark.createDataFrame([(v,) for v, w in rows for _ in range(w)], "v string")
    a = coerce.plan_conversions(df.select("v", "w"), weight="w")
    b = coerce.plan_conversions(expanded)
    assert a == b


def test_join_keeps_every_match_and_matches_null_keys(spark, tmp_path):
    from riskloom.plans.loading import join_development_table
    from riskloom.sources.tables import MONTHLY_SCHEMAS

    base = str(tmp_path)
    ts = datetime.datetime(2022, 2, 3)
    txn = [(1, 10, "trx_2022_01.parquet", ts) + (1.0,) * 1 + (1,) + (2.0, 2, 3.0, 4.0, 0.5, None, 100.0, 50.0, 0),
           (None, 11, "trx_2022_01.parquet", ts, float("nan"), 1, 2.0, 2, 3.0, 4.0, 0.5, None, 100.0, 50.0, 0),
           (2, 12, "trx_2022_02.parquet", ts, 5.0, 1, 2.0, 2, 3.0, 4.0, 0.5, None, 100.0, 50.0, 0)]
    act = [(1, "activity_2022_01.parquet", ts, 1, 1, 1, 1, 5, 1, 2),
           (1, "activity_2022_01.parquet", ts, 1, 1, 1, 1, 5, 1, 2),  # repeated delivery
           (None, "activity_2022_01.parquet", ts, 9, 9, 9, 9, 9, 0, 1)]
    own = [(2, "ownership_2022_02.parquet", ts, 1, 0, 0, 1, 0, 2)]
    prof = [(1, "F", "1980", "MASS", "City", "1.000", "X", "M", "2020-01-01", ts),
            (1, "F", "1980", "SME", "City", "2.000", "X", "M", "2020-01-01", ts)]
    spark.createDataFrame(txn, MONTHLY_SCHEMAS["monthly_txn"]).write.parquet(f"{base}/monthly_txn.parquet")
    spark.createDataFrame(act, MONTHLY_SCHEMAS["monthly_activity"]).write.parquet(f"{base}/monthly_activity.parquet")
    spark.createDataFrame(own, MONTHLY_SCHEMAS["monthly_ownership"]).write.parquet(
        f"{base}/monthly_ownership.parquet")
    spark.createDataFrame(prof, "cust_id long, gender string, birth_year string, segment string, city string, "
                                "income_text string, education string, marital_status string, open_date string, "
                                "updated_at timestamp").write.parquet(f"{base}/cust_profile.parquet")
    out = join_development_table(spark, base).collect()
    by_acct = {}
    for r in out:
        by_acct.setdefault(r["acct_id"], []).append(r)
    assert len(by_acct[10]) == 4  # 2 activity copies x 2 profile versions
    assert len(by_acct[11]) == 1 and by_acct[11][0]["mobile_login_cnt"] == 9  # null key met null key
    assert by_acct[11][0]["cc_trx_amt"] is None  # NaN read as missing
    assert len(by_acct[12]) == 1 and by_acct[12][0]["has_cc"] == 1
    assert {"src_file", "file_ts", "month_date", "segment", "updated_at"} <= set(out[0].asDict())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_job_writes_the_table(spark, data_root, folder):
    import os
    from riskloom.plans.loading import load_dev_table
    base = os.path.join(data_root, folder)
    t = load_dev_table(spark, base)
    n_txn = spark.read.parquet(os.path.join(base, "monthly_txn.parquet")).count()
    assert t.count() >= n_txn
    assert dict(t.dtypes)["month_date"] == "timestamp"


def test_join_tables_key_names_duplicates_and_errors(spark):
    from riskloom.operators.joins import JoinSpec, join_tables
    master = spark.createDataFrame([(1, "x", 10), (None, "y", 20), (2, "z", 30)], "k1 int, k2 string, a int")
    extra1 = spark.createDataFrame([(1, "x", 99, 5), (1, "x", 98, 6), (None, "y", 97, 7)],
                                   "k1 int, k2 string, a int, b int")
    extra2 = spark.createDataFrame([(2, "z", 1.5)], "key_a int, key_b string, c double")
    out = join_tables(master, "master", [JoinSpec(extra1, "extra1", ["k1", "k2"]),
                                          JoinSpec(extra2, "extra2", ["k1", "k2"], ["key_a", "key_b"])])
    assert out.columns == ["k1", "k2", "a", "b", "c"]
    rows = sorted((r["a"], r["b"], r["c"]) for r in out.collect())
    assert rows == [(10, 5, None), (10, 6, None), (20, 7, None), (30, None, 1.5)]
    inner = join_tables(master, "master", [JoinSpec(extra2, "extra2", ["k1", "k2"], ["key_a", "key_b"], "inner")])
    assert inner.count() == 1
    with pytest.raises(ValueError, match="extra2"):
        join_tables(master, "master", [JoinSpec(extra2, "extra2", ["k1"], ["nope"])])


def test_delimited_reader_separators(spark, tmp_path):
    from riskloom.sources.files import read_delimited
    path = tmp_path / "t.csv"
    # made-up file with a semicolon separator and one byte that is not UTF-8
    path.write_bytes("id;name;amt\n1;ab;2.5\n2;c\xe9;3\n".encode("utf-8")[:-6] + b"c\xff;3\n")
    df = read_delimited(spark, str(path), sep=";")
    assert df.columns == ["id", "name", "amt"]
    assert df.count() == 2
    with pytest.raises(ValueError):
        read_delimited(spark, str(path), sep=":")


def test_profile_text_is_converted_before_the_join(spark, data_root):
    from riskloom.plans.loading import transactions, typed_table

    base = os.path.join(data_root, "sf0.001")
    table, conversions = typed_table(spark, base, transactions(spark, base))
    lines = table._jdf.queryExecution().optimizedPlan().toString().splitlines()
    converts = [i for i, line in enumerate(lines) if "TRY" in line.upper() and any(f" AS {c.column}#" in line for c in conversions)]
    assert converts and min(converts) > min(i for i, line in enumerate(lines) if "Join" in line)
