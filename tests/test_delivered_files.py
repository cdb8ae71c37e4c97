"""Delimited files, published tables and the spread join. Rows and files here are made up for the tests, bad bytes included."""

import os

import pandas as pd
import pytest

from riskloom.operators import joins
from riskloom.plans import loading
from riskloom.sources import delimited, published


def test_files_are_read_by_their_own_header(spark):
    files = [
        ("a.csv", b'id;name;amt\n1;"x;y";2,5\n2;"say ""hi""";\n3; padded ;\xe2\x82A\n'),
        ("b.csv", b'name;id\r\nB\xfcy\xfck;4\r\n"";5\r\nlast;6'),
        ("a.csv", b"id;name;amt\n1;again;1\n"),  # sent twice
        ("c.csv", b""), ("d.csv", None), ("e.csv", b"id;name;amt"), ("f.csv", "﻿id;name\n7;\xdc\n".encode()),
    ]
    df = spark.createDataFrame(files, "file_name string, content binary")
    got = [tuple(r) for r in delimited.parse_files(df, ["id", "name", "amt"], keep=["file_name"]).collect()]
    assert sorted(got, key=str) == sorted([
        ("a.csv", "1", "x;y", "2,5"), ("a.csv", "2", 'say "hi"', None), ("a.csv", "3", " padded ", "��A"),
        ("b.csv", "4", "B�y�k", None), ("b.csv", "5", None, None), ("b.csv", "6", "last", None),
        ("a.csv", "1", "again", "1"), ("f.csv", "7", "\xdc", None)], key=str)
    with pytest.raises(ValueError):
        delimited.parse_files(df, ["id"], sep=":")


def test_files_longer_than_a_batch(spark, tmp_path):
    (tmp_path / "m_2022_01.csv").write_text("v|k\n" + "".join(f"x{i}|{i}\n" for i in range(40000)))
    got = delimited.read_files(spark, str(tmp_path), ["k"], sep="|")
    assert got.columns == ["file_name", "k"] and got.distinct().count() == got.count() == 40000


def test_the_last_whole_version_is_current(spark, tmp_path):
    path = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        published.read_published(spark, path, "t")
    first = published.publish(path, {"t": spark.range(3), "u": spark.range(1)})
    published.publish(path, {"t": spark.range(5), "u": spark.range(2)})
    assert published.read_published(spark, path, "t").count() == 5
    assert first["t"].count() == 3  # a reader of the earlier version can finish
    with pytest.raises(Exception):  # the second table fails after the first is written
        published.publish(path, {"t": spark.range(9), "u": spark.range(9).selectExpr("raise_error('stop') AS x")})
    assert [published.read_published(spark, path, n).count() for n in "tu"] == [5, 2]
    assert len(published.superseded(spark, path)) == 1


@pytest.mark.parametrize("how", ["left", "inner"])
def test_spread_join_equals_the_plain_join(spark, how):
    rows = [(1 if i % 3 else None, i, f"m{i}") for i in range(900)] + [(10 + i, i, None) for i in range(60)]
    master = spark.createDataFrame(rows, "k long, v long, t string")
    other = spark.createDataFrame([(1, "a"), (1, "b"), (None, "n"), (12, "c"), (999, "d")], "k long, w string")
    common = joins.common_keys(master, ["k"]).withColumn("id", joins.F.col("_key.k0"))
    assert {r["id"] for r in common.collect()} >= {1, None}
    plain = master.join(other.withColumnRenamed("k", "k2"), joins.F.expr("k <=> k2"), how).drop("k2")
    got = joins.spread_join(master, other, ["k"], common.drop("id"), how)
    assert got.columns == plain.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, plain.collect()))


def test_common_keys_lie_in_many_pieces(spark):
    master = spark.range(8000).selectExpr("if(id % 2 = 0, -1, id) AS k", "id AS v")
    pieces = joins.common_keys(master, ["k"]).collect()
    assert [(r["_key"]["k0"], r["_pieces"]) for r in pieces] == [(-1, 2000)]


def customer_months(base, master):
    """The joined table by pandas: every match on (customer, month) and on the customer, nulls matching nulls."""
    def read(name):
        df = pd.read_parquet(os.path.join(base, f"{name}.parquet"))
        df["cust_id"] = df["cust_id"].astype("Int64").fillna(-1)
        if "src_file" in df:
            parts = df["src_file"].str.extract(r"(\d{4})[_-]?(\d{2})")
            df["month"] = parts[0] + parts[1]
            df = df.drop(columns=["src_file", "file_ts"])
        return df

    keys = ["cust_id", "month"]
    out = master.merge(read("monthly_activity"), "left", keys).merge(read("monthly_ownership"), "left", keys)
    return out.merge(read("cust_profile"), "left", "cust_id")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_store_card_load(spark, data_root, folder):
    base, lines = os.path.join(data_root, folder), []
    for name, content in pd.read_parquet(os.path.join(base, "card_files.parquet"))[["file_name", "content"]].itertuples(index=False):
        head, *rows = [r.removesuffix("\r") for r in content.decode("latin-1").split("\n") if r]
        for row in rows:
            amount = row.split('"')[-1] if '"' in row else row  # the quoted store holds separators
            cells = dict(zip(reversed(head.split(";")), reversed(amount.split(";")))) | {"cust_id": row.split(";")[head.split(";").index("cust_id")]}
            lines.append((name, cells["spend"], cells["trx_cnt"], cells["cust_id"]))
    master = pd.DataFrame(lines, columns=["file_name", "spend", "trx_cnt", "cust"])
    master["cust_id"] = pd.to_numeric(master["cust"], errors="coerce").astype("Int64").fillna(-1)
    parts = master["file_name"].str.extract(r"(\d{4})[_-]?(\d{2})")
    master["month"] = parts[0] + parts[1]
    want = customer_months(base, master)
    table = loading.csv_monthly_load(spark, base)
    got = table.toPandas()
    assert list(got.columns[:8]) == ["file_name", "month_date", "cust_id", "card_no", "store", "spend", "trx_cnt", "refund_share"]
    assert [dict(table.dtypes)[c] for c in ("spend", "trx_cnt", "refund_share", "birth_year", "card_no", "city")] == ["double"] * 4 + ["string"] * 2
    assert len(got) == len(want)
    spend = pd.to_numeric(want["spend"].str.replace(".", "").str.replace(",", "."), errors="coerce")
    assert got["spend"].notna().sum() == spend.notna().sum() and abs(got["spend"].sum() - spend.sum()) < 1e-3
    assert got["trx_cnt"].sum() == pd.to_numeric(want["trx_cnt"]).sum()
    for column in ("mobile_login_cnt", "product_cnt", "days_since_login"):
        assert got[column].sum() == want[column].sum()
    assert got["city"].notna().sum() == want["city"].notna().sum()


def test_store_card_load_rates_the_rows_of_its_one_join(spark, data_root, monkeypatch):
    read, sources = loading.read_monthly, []
    monkeypatch.setattr(loading, "read_monthly", lambda spark, base, name: sources.append(name) or read(spark, base, name))
    table = loading.csv_monthly_load(spark, os.path.join(data_root, "odd"))  # null and repeated customers
    assert sorted(sources) == ["monthly_activity", "monthly_ownership"]
    report = published.read_published(spark, os.path.join(spark.conf.get("spark.checkpoint.dir"), "store_card_table"), "conversion_report").collect()
    assert {r["column"] for r in report} == {"spend", "trx_cnt", "refund_share", "birth_year"}
    assert [r["converted"] for r in report] == [table.where(f"{r['column']} is not null").count() for r in report]


def test_loads_replace_the_earlier_table(spark, data_root):
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "development_table")
    before = len(published.versions(spark, path))
    for folder in ("odd", "sf0.001"):
        table = loading.load_dev_table(spark, os.path.join(data_root, folder))
    assert len(published.versions(spark, path)) == before + 2
    assert published.read_published(spark, path, "table").count() == table.count()
    assert {"fix", "failed"} <= set(published.read_published(spark, path, "conversion_report").columns)
