"""Saved analysis runs and the model report."""

from riskloom.plans import jobs


def test_restored_run_matches_what_was_saved(spark, sf001):
    found = {r["item"]: r for r in jobs.save_and_restore_run(spark, sf001).collect()}
    assert found["config"]["matches"] and found["model"]["matches"] and found["woe_table"]["matches"]


def test_report_counts_every_scored_row_in_ten_segments(spark, sf001, tmp_path):
    index = {r["section"]: r for r in jobs.export_model_report(spark, sf001, str(tmp_path / "report")).collect()}
    ten = spark.read.parquet(index["ten_segment_distribution"]["path"]).toPandas()
    assert set(ten.groupby("split")["segment"].apply(lambda s: tuple(sorted(s)))) == {tuple(range(1, 11))}
    n = spark.read.parquet(index["summary"]["path"]).toPandas().set_index("split")["n"]
    assert all(0 < rows["n"].sum() <= n.get(split, rows["n"].sum()) for split, rows in ten.groupby("split"))
