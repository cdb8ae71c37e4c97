"""Table readers.

Each table is one Parquet dataset below a base folder. Monthly file sets
carry the name of the file each row came from (``src_file``); its month is
read from that name, because file arrival times drift with late files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schemas of the monthly file sets, so a drifted file fails loudly
# instead of changing column types silently.
MONTHLY_SCHEMAS = {
    "monthly_txn": T.StructType([
        T.StructField("cust_id", T.LongType()), T.StructField("acct_id", T.LongType()),
        T.StructField("src_file", T.StringType()), T.StructField("file_ts", T.TimestampType()),
        T.StructField("cc_trx_amt", T.DoubleType()), T.StructField("cc_trx_cnt", T.IntegerType()),
        T.StructField("dc_trx_amt", T.DoubleType()), T.StructField("dc_trx_cnt", T.IntegerType()),
        T.StructField("eft_out_amt", T.DoubleType()), T.StructField("atm_wd_amt", T.DoubleType()),
        T.StructField("online_share", T.DoubleType()), T.StructField("fx_trx_amt", T.DoubleType()),
        T.StructField("cc_limit", T.DoubleType()), T.StructField("cc_balance", T.DoubleType()),
        T.StructField("max_dpd", T.IntegerType()),
    ]),
    "monthly_activity": T.StructType([
        T.StructField("cust_id", T.LongType()), T.StructField("src_file", T.StringType()),
        T.StructField("file_ts", T.TimestampType()), T.StructField("mobile_login_cnt", T.IntegerType()),
        T.StructField("web_login_cnt", T.IntegerType()), T.StructField("branch_visit_cnt", T.IntegerType()),
        T.StructField("call_center_cnt", T.IntegerType()), T.StructField("days_since_login", T.LongType()),
        T.StructField("salary_flag", T.ByteType()), T.StructField("active_products", T.ShortType()),
    ]),
    "monthly_ownership": T.StructType([
        T.StructField("cust_id", T.LongType()), T.StructField("src_file", T.StringType()),
        T.StructField("file_ts", T.TimestampType()), T.StructField("has_cc", T.ByteType()),
        T.StructField("has_loan", T.ByteType()), T.StructField("has_mortgage", T.ByteType()),
        T.StructField("has_deposit", T.ByteType()), T.StructField("has_invest", T.ByteType()),
        T.StructField("product_cnt", T.ShortType()),
    ]),
}

# Name of each monthly file set as reported by load checks.
MONTHLY_SOURCES = {"monthly_txn": "transaction", "monthly_activity": "activity", "monthly_ownership": "ownership"}

# Year, optional '_' or '-', month: the month stamp inside a monthly file name.
FILE_MONTH_PATTERN = r"(\d{4})[_-]?(\d{2})"

# Columns that identify a monthly row rather than describe the customer.
MONTHLY_KEY_COLUMNS = ("cust_id", "acct_id", "src_file", "file_ts")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_monthly(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A monthly file set read with its declared schema."""
    return spark.read.schema(MONTHLY_SCHEMAS[name]).parquet(table_path(base_dir, name))


def file_month(src_file: str | Column) -> Column:
    """First instant of the month named in a file name, null if none or not a month.

    One regular-expression match per row; the digits are then read by
    position, and an invalid month gives null instead of an error.
    """
    c = F.col(src_file) if isinstance(src_file, str) else src_file
    stamp = F.regexp_extract(c, FILE_MONTH_PATTERN, 0)
    year, month = F.substring(stamp, 1, 4).try_cast("int"), F.substring(stamp, -2, 2).try_cast("int")
    return F.try_make_timestamp(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def with_file_month(df: DataFrame, src_col: str = "src_file", out: str = "month_date") -> DataFrame:
    return df.withColumn(out, file_month(src_col))
