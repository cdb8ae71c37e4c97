"""Jobs compared with their SQL statements run by DuckDB over the same tables."""

import pytest

from riskloom.plans import analysis, describe, monitoring, scoring
from tests.compare import assert_same, duck

CASES = {
    "target_stats": (describe.target_stats, describe.TARGET_STATS_SQL),
    "dev_preview_metrics": (describe.dev_preview_metrics, describe.DEV_PREVIEW_METRICS_SQL),
    "variable_over_time": (describe.variable_over_time, describe.VARIABLE_OVER_TIME_SQL),
    "adhoc_chart_aggregate": (describe.adhoc_chart_aggregate, describe.ADHOC_CHART_AGGREGATE_SQL),
    "chart_time_units": (describe.chart_time_units, describe.CHART_TIME_UNITS_SQL),
    "oot_month_candidates": (describe.oot_month_candidates, describe.OOT_MONTH_CANDIDATES_SQL),
    "segment_filter": (describe.segment_filter, describe.SEGMENT_FILTER_SQL),
    "category_capping": (describe.category_capping, describe.CATEGORY_CAPPING_SQL),
    "category_target_counts": (describe.category_target_counts, describe.CATEGORY_TARGET_COUNTS_SQL),
    "bad_rate_over_time": (describe.bad_rate_over_time, describe.BAD_RATE_OVER_TIME_SQL),
    "good_bad_describe": (describe.good_bad_describe, describe.GOOD_BAD_DESCRIBE_SQL),
    "auc_gini": (scoring.auc_gini, scoring.AUC_GINI_SQL),
    "confusion_metrics": (scoring.confusion_metrics, scoring.CONFUSION_METRICS_SQL),
    "ks_statistic": (scoring.ks_statistic, scoring.KS_STATISTIC_SQL),
    "master_scale_rating": (scoring.master_scale_rating, scoring.MASTER_SCALE_RATING_SQL),
    "ten_segment_rating": (scoring.ten_segment_rating, scoring.TEN_SEGMENT_RATING_SQL),
    "pd_to_rating": (monitoring.pd_to_rating, monitoring.PD_TO_RATING_SQL),
    "monitoring_cube": (monitoring.monitoring_cube, monitoring.MONITORING_FULL_RUN_SQL),
    "mon_hhi": (monitoring.mon_hhi, monitoring.MON_HHI_SQL),
    "maturity_flags": (monitoring.maturity_flags, monitoring.MATURITY_FLAGS_SQL),
    "cumulative_summary": (monitoring.cumulative_summary, monitoring.CUMULATIVE_SUMMARY_SQL),
    "mon_rating_psi": (monitoring.mon_rating_psi, monitoring.MON_RATING_PSI_SQL),
    "rating_distribution": (scoring.rating_distribution, scoring.RATING_DISTRIBUTION_SQL),
    "ten_segment_distribution": (scoring.ten_segment_distribution, scoring.TEN_SEGMENT_DISTRIBUTION_SQL),
    "hhi_table": (scoring.hhi_table, scoring.HHI_TABLE_SQL),
    "rank_deciles": (scoring.rank_deciles, scoring.RANK_DECILES_SQL),
    "load_quality_report": (describe.load_quality_report, describe.LOAD_QUALITY_REPORT_SQL),
    "outlier_bounds_summary": (analysis.outlier_bounds_summary, analysis.OUTLIER_BOUNDS_SUMMARY_SQL),
    "ref_vs_mon_rating_dist": (monitoring.ref_vs_mon_rating_dist, monitoring.REF_VS_MON_RATING_DIST_SQL),
    "mon_bad_rate": (monitoring.mon_bad_rate, monitoring.MON_BAD_RATE_SQL),
    "psi_discrete_values": (analysis.psi_discrete_values, analysis.PSI_DISCRETE_VALUES_SQL),
    "null_inventory": (describe.null_inventory, describe.NULL_INVENTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    import os
    base = os.path.join(data_root, folder)
    fn, sql = CASES[name]
    got = fn(spark, base).toPandas()
    assert_same(got, duck(base, sql, via_arrow=True))
    assert_same(got, duck(base, sql, via_arrow=False))
