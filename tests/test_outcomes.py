"""Monitoring results that are refreshed as outcomes become known."""

from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.plans import monitoring as MON
from riskloom.plans import outcomes as O
from riskloom.sources.tables import read_table

KEY = ["period", "rating"]
COUNTS = ["n", "n_bad", "n_total", "n_bad_total"]


def by_key(df):
    return df.toPandas().set_index(KEY).sort_index()


def test_each_month_is_counted_as_its_action_says(spark, sf001):
    got = by_key(O.monitoring_outcome_refresh(spark, sf001))
    full = by_key(MON.monitoring_cube(spark, sf001).filter("period <> 'REF'"))
    ref, live = read_table(spark, sf001, "score_ref"), read_table(spark, sf001, "score_live")
    early = by_key(MON.rating_cube_of(ref, live.filter("ingest_ts < timestamp'2024-07-01'")).filter("period <> 'REF'"))
    last = early.index.get_level_values("period").max()
    seen = set()
    for period, rows in got.groupby("period"):
        action = rows["action"].unique().tolist()
        expected = "added" if period > last else "recounted" if "2023-07" <= period <= "2023-12" else "kept"
        assert action == [expected] and len(rows) == 25
        assert (rows["is_mature"] == (period <= "2023-12")).all()
        want = (early if expected == "kept" else full).loc[[period], COUNTS].copy()
        if period > ("2023-06" if expected == "kept" else "2023-12"):
            want[["n_bad", "n_bad_total"]] = 0
        pd.testing.assert_frame_equal(rows[COUNTS], want, check_dtype=False)
        seen.add(expected)
    assert seen == {"added", "recounted", "kept"}


def test_repeated_refresh_keeps_everything_and_cubes_agree(spark, sf001, tmp_path):
    ref, live = read_table(spark, sf001, "score_ref"), read_table(spark, sf001, "score_live")
    path = str(tmp_path / "results")
    O.start(ref, live.filter("snapshot_date < '2023-10-01'"), path, replace(O.CFG, as_of="2024-03-31"))
    first = by_key(O.refresh(spark, ref, live, path))
    again = by_key(O.refresh(spark, ref, live, path))
    assert set(again["action"]) == {"kept"}
    pd.testing.assert_frame_equal(first[COUNTS], again[COUNTS])
    totals = O.read_published(spark, path, "variable_cube").filter("period <> 'REF'").groupBy("period", "variable").agg(F.sum("n_bad").alias("n_bad"))
    most = totals.groupBy("period").agg(F.max("n_bad").alias("n")).toPandas().set_index("period")["n"].sort_index()
    bads = first["n_bad_total"].groupby("period").first()
    assert list(most.index) == list(bads.index) and (most <= bads).all() and most.sum() > 0
    assert not O.read_published(spark, path, "migration_cube").toPandas().duplicated().any()


def test_first_run_without_live_rows_and_changed_columns(spark, sf001, tmp_path):
    ref, live = read_table(spark, sf001, "score_ref"), read_table(spark, sf001, "score_live")
    path = str(tmp_path / "results")
    O.start(ref, live.limit(0), path)
    with pytest.raises(ValueError, match="columns changed"):
        O.refresh(spark, ref, live.drop("pd"), path)
    got = O.refresh(spark, ref, live, path).toPandas()
    assert set(got["action"]) == {"added"}
    assert got.drop_duplicates("period")["n_total"].sum() == live.filter("snapshot_date is not null").count()
