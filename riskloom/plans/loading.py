"""Load jobs: monthly file sets, the customer extract, and the joined development table."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import columns as C
from riskloom.operators.joins import JoinSpec, common_keys, join_tables
from riskloom.session import materialize, work_dir
from riskloom.sources import coerce
from riskloom.sources.delimited import parse_files
from riskloom.sources.published import publish
from riskloom.sources.tables import MONTHLY_SOURCES, file_month, read_monthly, read_table

CARD_FIELDS = ["cust_id", "card_no", "store", "spend", "trx_cnt", "refund_share"]
PROFILE_TEXT = ["gender", "birth_year", "segment", "city", "income_text", "education", "marital_status", "open_date"]


def monthly_file_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every monthly source file with the month its name stands for, row counts and arrival times."""
    out = None
    for name, source in MONTHLY_SOURCES.items():
        df = read_monthly(spark, base_dir, name)
        g = df.groupBy("src_file").agg(F.count(F.lit(1)).cast("long").alias("rows"), F.min("file_ts").alias("first_ts"),
                                       F.max("file_ts").alias("last_ts"))
        g = g.select(F.lit(source).alias("source"), "src_file", file_month("src_file").alias("month_date"), "rows",
                     "first_ts", "last_ts", F.col("src_file").contains("_late").alias("is_late"))
        out = g if out is None else out.unionByName(g)
    return out


def coerce_number_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion report of the customer extract's text columns."""
    prof = read_table(spark, base_dir, "cust_profile")
    return coerce.conversion_report(spark, coerce.plan_conversions(prof))


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("month_date", file_month("src_file"))


def transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly transaction rows with their file's month."""
    txn = read_monthly(spark, base_dir, "monthly_txn")
    return txn.select(*txn.columns[:4], file_month("src_file").alias("month_date"), *txn.columns[4:])


def store_card_lines(spark: SparkSession, base_dir: str, sep: str = ";") -> DataFrame:
    """Every line of the delimited store-card files with its file's month; fields are text but for the customer."""
    lines = parse_files(read_table(spark, base_dir, "card_files"), CARD_FIELDS, sep, keep=["file_name"])
    whole = F.when(F.col("cust_id").rlike(r"^[+-]?\d+$"), F.col("cust_id").try_cast("long"))
    return lines.select("file_name", file_month("file_name").alias("month_date"), whole.alias("cust_id"), *CARD_FIELDS[1:])


def join_customer_months(spark: SparkSession, base_dir: str, master: DataFrame, conversions: Sequence[coerce.Conversion] = ()) -> DataFrame:
    """Monthly rows left-joined to activity and ownership on (customer, month), then to the profile.

    Keys match null-safely; repeated right rows multiply master rows, as
    nothing is deduplicated. Right-side columns already present are dropped.
    Customers with a large part of the rows are spread over many tasks. Text is
    converted before the join, once per profile and not once per month.
    """
    act = _keyed(read_monthly(spark, base_dir, "monthly_activity")).drop("src_file", "file_ts")
    own = _keyed(read_monthly(spark, base_dir, "monthly_ownership")).drop("src_file", "file_ts")
    prof = read_table(spark, base_dir, "cust_profile").select("cust_id", *PROFILE_TEXT, "updated_at")
    master, prof = (coerce.apply_conversions(df, conversions) for df in (master, prof))
    month_keys = ["cust_id", "month_date"]
    return C.clean_missing(join_tables(master, "the monthly rows", [
        JoinSpec(act, "monthly_activity", month_keys),
        JoinSpec(own, "monthly_ownership", month_keys),
        JoinSpec(prof, "cust_profile", ["cust_id"], common=common_keys(master, ["cust_id"])),
    ]))


def join_development_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions with the activity, ownership and profile of their customer and month; text as delivered."""
    return join_customer_months(spark, base_dir, transactions(spark, base_dir))


def profile_text_weights(spark: SparkSession, base_dir: str, master: DataFrame, joined: DataFrame | None = None) -> DataFrame:
    """Distinct profile text tuples with the number of joined rows that carry them.

    Counted in the ``joined`` table if it is written already, else computed from row counts
    per (customer, month), taken of all tables at once, so no row-level join is needed.
    """
    if joined is not None:
        return joined.groupBy(*PROFILE_TEXT).agg(F.count(F.lit(1)).alias("_rows"))
    tables = [master] + [_keyed(read_monthly(spark, base_dir, name)) for name in ("monthly_activity", "monthly_ownership")]
    names = [f"_n{i}" for i in range(len(tables))]
    keyed = [df.select("cust_id", "month_date", *[F.lit(int(df is t)).alias(n) for t, n in zip(tables, names)]) for df in tables]
    months = reduce(DataFrame.unionByName, keyed).groupBy("cust_id", "month_date").agg(*[F.sum(n).alias(n) for n in names])
    rows = reduce(mul, [F.greatest(n, F.lit(1)) for n in names[1:]], F.col(names[0]))  # a month without a match stays
    per_cust = months.where(F.col(names[0]) > 0).groupBy(F.col("cust_id").alias("_c")).agg(F.sum(rows).alias("_rows"))
    prof = read_table(spark, base_dir, "cust_profile").select("cust_id", *PROFILE_TEXT)
    j = prof.join(per_cust, prof["cust_id"].eqNullSafe(per_cust["_c"]))
    return j.groupBy(*PROFILE_TEXT).agg(F.sum("_rows").alias("_rows"))


def master_text_weights(joined: DataFrame, text: list[str]) -> DataFrame:
    """The master's text columns in the joined rows, each of which counts once."""
    return joined.select(*text, F.lit(1).alias("_rows"))


def typed_table(spark: SparkSession, base_dir: str, master: DataFrame, text: list[str] = ()) -> tuple[DataFrame, list[coerce.Conversion]]:
    """The joined table with number-like text as numbers, and what was converted.

    The rules count the rows of the joined table. ``text`` names text columns
    of the master to convert as well. They differ from row to row, so the
    table is then joined and written first, and its rows are rated themselves.
    """
    joined = materialize(join_customer_months(spark, base_dir, master)) if text else None
    conversions = coerce.plan_conversions(profile_text_weights(spark, base_dir, master, joined), weight="_rows")
    if joined is None:
        return join_customer_months(spark, base_dir, master, conversions), conversions
    conversions = coerce.plan_conversions(master_text_weights(joined, list(text)), weight="_rows") + conversions
    return coerce.apply_conversions(joined, conversions), conversions


def publish_load(spark: SparkSession, path: str, table: DataFrame, conversions: list[coerce.Conversion]) -> DataFrame:
    """Make a loaded table and its conversion report the current version below ``path``."""
    return publish(path, {"table": table, "conversion_report": coerce.conversion_report(spark, conversions)})["table"]


def load_dev_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole load job: join the monthly files and the customer extract, convert number-like text, replace the table."""
    table, conversions = typed_table(spark, base_dir, transactions(spark, base_dir))
    return publish_load(spark, os.path.join(work_dir(spark), "development_table"), table, conversions)


def csv_monthly_load(spark: SparkSession, base_dir: str, sep: str = ";") -> DataFrame:
    """Whole load job for delimited store-card files: their lines take the place of the transactions."""
    lines = materialize(store_card_lines(spark, base_dir, sep))
    table, conversions = typed_table(spark, base_dir, lines, CARD_FIELDS[1:])
    return publish_load(spark, os.path.join(work_dir(spark), "store_card_table"), table, conversions)


def approx_customers_per_month(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows per file month with HyperLogLog counts of distinct customers and accounts."""
    txn = read_monthly(spark, base_dir, "monthly_txn")
    return txn.groupBy(file_month("src_file").alias("month_date")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.approx_count_distinct("cust_id", rsd).cast("long").alias("customers_approx"),
        F.approx_count_distinct("acct_id", rsd).cast("long").alias("accounts_approx"))
