"""The development split: exact stratified test share, every row once, partition independent."""

import math
import os

import pandas as pd

from riskloom.plans.describe import assign_test_split


def test_stratified_test_share_is_exact(spark, sf001):
    ref = spark.read.parquet(os.path.join(sf001, "score_ref.parquet"))
    out = assign_test_split(ref).toPandas()
    assert len(out) == ref.count()
    pdf = ref.toPandas()
    pool = (pd.to_datetime(pdf["snapshot_date"]) < pd.Timestamp("2021-08-01")).fillna(False)
    total = math.ceil(0.2 * pool.sum())
    got = out[out["split"] == "TEST"]
    assert len(got) == total
    assert (out["split"] == "OOT").sum() == (~pool).sum()
    cls = pdf[pool]["default_flag"].astype("string").fillna("null").value_counts()
    quotas = {k: total * v / pool.sum() for k, v in cls.items()}
    alloc = {k: math.floor(q) for k, q in quotas.items()}
    for k in sorted(quotas, key=lambda k: (-(quotas[k] - alloc[k]), k))[: total - sum(alloc.values())]:
        alloc[k] += 1
    have = got["default_flag"].astype("string").fillna("null").value_counts().to_dict()
    assert {k: have.get(k, 0) for k in alloc} == alloc


def test_split_does_not_depend_on_partitioning(spark, sf001):
    ref = spark.read.parquet(os.path.join(sf001, "score_ref.parquet"))
    a = assign_test_split(ref.repartition(1))
    b = assign_test_split(ref.repartition(13))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
