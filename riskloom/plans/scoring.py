"""Evaluation of the delivered PD: discrimination per split, cutoffs and rating tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import constants as K
from riskloom.config import DevConfig
from riskloom.functions import columns as C
from riskloom.operators import evaluation as E
from riskloom.plans.development import tables, train_rows, with_split
from riskloom.sources.tables import read_table

CFG = DevConfig()
GRID = [round(k / 100, 2) for k in range(1, 100)]


def _split_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    ref, live = tables(spark, base_dir)
    return with_split(ref, live)


def auc_gini(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = E.score_counts(_split_rows(spark, base_dir), CFG.score, CFG.target)
    return E.auc(E.roc_curve(counts)).select("split", "n", "n_bad", "auc", "gini")


def ks_statistic(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = E.score_counts(_split_rows(spark, base_dir), CFG.score, CFG.target)
    return E.ks(E.roc_curve(counts))


def roc_points(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = E.score_counts(_split_rows(spark, base_dir), CFG.score, CFG.target)
    return E.roc_curve(counts).select("split", F.col("score").alias("threshold"), "fpr", "tpr")


def confusion_metrics(spark: SparkSession, base_dir: str, cutoff: float = 0.05) -> DataFrame:
    return E.confusion(_split_rows(spark, base_dir), CFG.score, CFG.target, cutoff)


def decision_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-F1 cutoff on the 0.01 grid and the clipped KS point, both on TRAIN rows."""
    ref, _ = tables(spark, base_dir)
    train = train_rows(ref)
    f1 = E.best_f1_cutoff(train, CFG.score, CFG.target, GRID)
    best = f1.orderBy(F.col("f1").desc(), F.col("cutoff")).limit(1).select(
        F.col("cutoff").alias("best_f1_cutoff"), F.col("f1").alias("best_f1"), F.lit(1).alias("_k"))
    ks = E.ks(E.roc_curve(E.score_counts(train.withColumn("split", F.lit("TRAIN")), CFG.score, CFG.target)))
    ks = ks.select(F.least(F.lit(0.99), F.greatest(F.lit(0.01), F.col("ks_score"))).alias("ks_cutoff"),
                   F.lit(1).alias("_k"))
    return best.join(ks, "_k", "left").select("best_f1_cutoff", "best_f1", "ks_cutoff")


def master_scale_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    live = read_table(spark, base_dir, "score_live")
    return live.select("cust_id", "snapshot_date", "ingest_ts", "pd", C.master_scale_rating("pd").alias("rating"))


def ten_segment_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    live = read_table(spark, base_dir, "score_live")
    return live.select("cust_id", "snapshot_date", "ingest_ts", "pd",
                       C.threshold_class("pd", K.TEN_SEGMENT_BOUNDS).alias("segment"))


def rank_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    live = read_table(spark, base_dir, "score_live")
    return E.rank_deciles(live, CFG.score, CFG.target, ["cust_id", "snapshot_date", "ingest_ts"])


def _rated(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _split_rows(spark, base_dir)
    return rows.select("split", C.master_scale_rating(CFG.score).alias("rating"),
                       F.coalesce(F.col(CFG.target).cast("int"), F.lit(0)).alias("_y")).filter(
        F.col("rating").isNotNull())


def rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.rating_distribution(_rated(spark, base_dir), ["split"]).drop("rated_rows")


def ten_segment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, bads and bad rate over the ten fixed PD segments per split; shares count a PD of 1 or more, too."""
    rows = _split_rows(spark, base_dir).select(
        "split", C.threshold_class(CFG.score, K.TEN_SEGMENT_BOUNDS).alias("rating"),
        F.coalesce(F.col(CFG.target).cast("int"), F.lit(0)).alias("_y")).filter(F.col("rating").isNotNull())
    segments = E.rating_distribution(rows, ["split"], len(K.TEN_SEGMENT_BOUNDS))
    return segments.drop("rated_rows").withColumnRenamed("rating", "segment")


def hhi_table(spark: SparkSession, base_dir: str) -> DataFrame:
    d = E.rating_distribution(_rated(spark, base_dir), ["split"])
    g = d.groupBy("split").agg(F.first("rated_rows").alias("n"),
                               F.sum(F.pow(F.col("n_pct") / 100.0, 2)).alias("hhi"))
    return g.select("split", F.col("n").cast("long"), "hhi", C.hhi_label(F.col("hhi")).alias("label"))


def rating_psi_report(spark: SparkSession, base_dir: str) -> DataFrame:
    d = E.rating_distribution(_rated(spark, base_dir), ["split"])
    p = d.filter(F.col("split") == "TRAIN").select("rating", (F.col("n_pct") / 100.0).alias("_p"))
    q = d.filter(F.col("split") == "OOT").select("rating", (F.col("n_pct") / 100.0).alias("_q"))
    floor = F.lit(K.PSI_FLOOR_REPORT)
    t = p.join(q, "rating", "full_outer").select(
        "rating", F.greatest(F.coalesce("_p", F.lit(0.0)), floor).alias("p"),
        F.greatest(F.coalesce("_q", F.lit(0.0)), floor).alias("q"))
    t = t.withColumn("psi_part", (F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p")))
    tot = t.agg(F.sum("psi_part").alias("psi_part")).select(
        F.lit(0).alias("rating"), F.lit(None).cast("double").alias("p"), F.lit(None).cast("double").alias("q"),
        "psi_part")
    return t.unionByName(tot)




# ---- SQL statements of the same results, for checking the jobs with an independent engine ----

_SPLIT_ROWS_SQL = """
s AS (SELECT CASE WHEN snapshot_date < DATE '2021-08-01' THEN 'TRAIN' ELSE 'OOT' END AS split, pd, default_flag AS y
      FROM score_ref
      UNION ALL SELECT 'OOT', pd, default_flag FROM score_live),
k AS (SELECT split, pd, y FROM s WHERE pd IS NOT NULL AND NOT isnan(pd::VARCHAR::DOUBLE) AND y IS NOT NULL)"""

AUC_GINI_SQL = "WITH" + _SPLIT_ROWS_SQL + """,
c AS (SELECT split, pd, count(*) FILTER (WHERE y = 1) AS nb, count(*) FILTER (WHERE y <> 1) AS ng FROM k GROUP BY 1, 2),
w AS (SELECT *, coalesce(sum(ng) OVER (PARTITION BY split ORDER BY pd ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             AS below FROM c)
SELECT split, sum(nb + ng) AS n, sum(nb) AS n_bad,
       sum(nb * (below + 0.5 * ng)) / nullif(sum(nb) * sum(ng), 0) AS auc,
       2 * sum(nb * (below + 0.5 * ng)) / nullif(sum(nb) * sum(ng), 0) - 1 AS gini
FROM w GROUP BY split
"""

CONFUSION_METRICS_SQL = "WITH" + _SPLIT_ROWS_SQL + """,
m AS (SELECT split, count(*) FILTER (WHERE pd >= 0.05 AND y = 1) AS tp, count(*) FILTER (WHERE pd >= 0.05 AND y <> 1) AS fp,
             count(*) FILTER (WHERE pd < 0.05 AND y <> 1) AS tn, count(*) FILTER (WHERE pd < 0.05 AND y = 1) AS fn
      FROM k GROUP BY split),
r AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM m)
SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM r
"""

KS_STATISTIC_SQL = "WITH" + _SPLIT_ROWS_SQL + """,
c AS (SELECT split, pd, count(*) FILTER (WHERE y = 1) AS nb, count(*) FILTER (WHERE y <> 1) AS ng FROM k GROUP BY 1, 2),
w AS (SELECT split, pd,
             sum(nb) OVER (PARTITION BY split ORDER BY pd DESC) / sum(nb) OVER (PARTITION BY split) AS tpr,
             sum(ng) OVER (PARTITION BY split ORDER BY pd DESC) / sum(ng) OVER (PARTITION BY split) AS fpr FROM c),
b AS (SELECT split, max(tpr - fpr) AS ks FROM w GROUP BY split)
SELECT b.split, b.ks, max(w.pd) AS ks_score FROM b JOIN w ON w.split = b.split AND w.tpr - w.fpr = b.ks GROUP BY 1, 2
"""

MASTER_SCALE_RATING_SQL = """
SELECT cust_id, snapshot_date, ingest_ts, pd,
       CASE WHEN pd IS NULL OR isnan(pd::VARCHAR::DOUBLE) THEN NULL
            ELSE len(list_filter([0.00032, 0.00044, 0.0006, 0.00083, 0.00114, 0.00156, 0.00215, 0.00297, 0.00409,
                                  0.00563, 0.00775, 0.01067, 0.0147, 0.02024, 0.02788, 0.03839, 0.05287, 0.0728,
                                  0.10026, 0.13807, 0.19014, 0.26185, 0.36059, 0.49659, 1.0], lambda t: t <= pd)) + 1
       END::INT AS rating
FROM score_live
"""

TEN_SEGMENT_RATING_SQL = """
SELECT cust_id, snapshot_date, ingest_ts, pd,
       CASE WHEN pd IS NULL OR isnan(pd::VARCHAR::DOUBLE) THEN NULL
            ELSE len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0], lambda t: t <= pd)) + 1 END::INT AS segment
FROM score_live
"""

_RATED_SQL = """
s AS (SELECT CASE WHEN snapshot_date < DATE '2021-08-01' THEN 'TRAIN' ELSE 'OOT' END AS split, pd,
             coalesce(default_flag, 0) AS y FROM score_ref
      UNION ALL SELECT 'OOT', pd, coalesce(default_flag, 0) FROM score_live),
r AS (SELECT split, y, len(list_filter([0.00032, 0.00044, 0.0006, 0.00083, 0.00114, 0.00156, 0.00215, 0.00297,
                                        0.00409, 0.00563, 0.00775, 0.01067, 0.0147, 0.02024, 0.02788, 0.03839,
                                        0.05287, 0.0728, 0.10026, 0.13807, 0.19014, 0.26185, 0.36059, 0.49659, 1.0],
                                       lambda t: t <= pd)) + 1 AS rating
      FROM s WHERE pd IS NOT NULL AND NOT isnan(pd::VARCHAR::DOUBLE)),
tot AS (SELECT split, count(*) AS rated FROM r GROUP BY split),
g AS (SELECT split, unnest(generate_series(1, 25)) AS rating FROM tot),
c AS (SELECT split, rating, count(*) AS n, sum(y) AS bad FROM r GROUP BY 1, 2),
dist AS (SELECT g.split, g.rating::INT AS rating, coalesce(c.n, 0) AS n, 100.0 * coalesce(c.n, 0) / tot.rated AS n_pct,
                coalesce(c.bad, 0) AS bad, coalesce(c.n, 0) - coalesce(c.bad, 0) AS good,
                coalesce(100.0 * c.bad / nullif(c.n, 0), 0) AS bad_rate_pct, tot.rated
         FROM g JOIN tot USING (split) LEFT JOIN c ON c.split = g.split AND c.rating = g.rating)"""

RATING_DISTRIBUTION_SQL = "WITH" + _RATED_SQL + """
SELECT split, rating, n, n_pct, bad, good, bad_rate_pct FROM dist
"""

TEN_SEGMENT_DISTRIBUTION_SQL = """
WITH s AS (SELECT CASE WHEN snapshot_date < DATE '2021-08-01' THEN 'TRAIN' ELSE 'OOT' END AS split, pd, default_flag FROM score_ref
           UNION ALL SELECT 'OOT', pd, default_flag FROM score_live),
r AS (SELECT split, coalesce(default_flag, 0) AS y,
             len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0], lambda t: t <= pd)) + 1 AS segment
      FROM s WHERE pd IS NOT NULL AND NOT isnan(pd::VARCHAR::DOUBLE)),
tot AS (SELECT split, count(*) AS rated FROM r GROUP BY split),
g AS (SELECT split, rated, unnest(generate_series(1, 10)) AS segment FROM tot)
SELECT g.split, g.segment::INT AS segment, count(r.y) AS n, 100.0 * count(r.y) / g.rated AS n_pct, coalesce(sum(r.y), 0)::BIGINT AS bad,
       (count(r.y) - coalesce(sum(r.y), 0))::BIGINT AS good, coalesce(100.0 * sum(r.y) / nullif(count(r.y), 0), 0) AS bad_rate_pct
FROM g LEFT JOIN r ON r.split = g.split AND r.segment = g.segment GROUP BY g.split, g.segment, g.rated
"""

HHI_TABLE_SQL = "WITH" + _RATED_SQL + """
SELECT split, any_value(rated) AS n, sum(power(n_pct / 100.0, 2)) AS hhi,
       CASE WHEN sum(power(n_pct / 100.0, 2)) < 0.06 THEN 'balanced'
            WHEN sum(power(n_pct / 100.0, 2)) < 0.10 THEN 'medium' ELSE 'concentrated' END AS label
FROM dist GROUP BY split
"""

RANK_DECILES_SQL = """
WITH r AS (SELECT coalesce(default_flag, 0) AS y,
                  row_number() OVER (ORDER BY pd, cust_id, snapshot_date, ingest_ts) AS pos, count(*) OVER () AS n
           FROM score_live WHERE pd IS NOT NULL AND NOT isnan(pd::VARCHAR::DOUBLE)),
d AS (SELECT least(10, greatest(1, ceil(10.0 * pos / n)))::INT AS decile, y, n FROM r),
g AS (SELECT unnest(generate_series(1, 10))::INT AS decile),
c AS (SELECT decile, count(*) AS n, sum(y) AS bad FROM d GROUP BY decile),
t AS (SELECT count(*) AS n_all, sum(y) AS bad_all FROM d)
SELECT g.decile, coalesce(c.n, 0) AS n, 100.0 * coalesce(c.n, 0) / t.n_all AS n_pct, coalesce(c.bad, 0) AS bad,
       coalesce(c.n, 0) - coalesce(c.bad, 0) AS good, 100.0 * c.bad / nullif(c.n, 0) AS bad_rate_pct,
       CASE WHEN t.bad_all > 0 THEN (c.bad / nullif(c.n, 0)) / (t.bad_all / t.n_all) END AS lift
FROM g CROSS JOIN t LEFT JOIN c USING (decile)
"""
