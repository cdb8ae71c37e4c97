"""Jobs on the joined development table, whose target is card ownership: screening of candidate variables,
bins of variables with special codes, and the model built from what passes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import constants as K
from riskloom.functions import columns as C
from riskloom.operators import binning as B
from riskloom.operators import column_counts as CC
from riskloom.operators import evaluation as E
from riskloom.operators import models as MD
from riskloom.operators import selection as SEL
from riskloom.operators import stats as ST
from riskloom.plans.development import woe_columns
from riskloom.plans.loading import transactions, typed_table
from riskloom.plans.models import MIN_TRAIN_ROWS, with_woe
from riskloom.session import materialize, work_dir
from riskloom.sources.published import publish
from riskloom.sources.tables import read_table

TARGET, DATE, SEGMENT = "has_cc", "month_date", "segment"
NO_CANDIDATES = ["cust_id", "acct_id", "src_file", "file_ts", DATE, "updated_at", SEGMENT, TARGET]
LEAST_IV = 0.02
MISSING_LIMIT = 0.60
PRUNE_AT = 0.60


def development_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The joined table, written once for the passes of one job."""
    return materialize(typed_table(spark, base_dir, transactions(spark, base_dir))[0])


def train_bins(rows: DataFrame, variables: list[str]) -> tuple[DataFrame, DataFrame]:
    """Decile bins of the variables on these rows, and their table."""
    return CC.fit_columns(rows, variables, TARGET)


def screened_candidates(table: DataFrame, rules: DataFrame) -> DataFrame:
    """(column, missing_pct, iv, status) per candidate; the first rule that hits gives the status.

    Missing share, constant columns and analysts' rules refer to all rows, the
    information value to those whose outcome is known.
    """
    names = [c for c in table.columns if c not in NO_CANDIDATES]
    numeric = C.numeric_columns(table, exclude=NO_CANDIDATES)
    counts = CC.range_counts(table, numeric, TARGET)
    seen = CC.column_figures(table, names, counts).withColumn("rows", F.lit(table.count()))
    _, bins = CC.fit_columns(table, numeric, TARGET, counts)
    iv = bins.where("bin = 'TOTAL'").select(F.col("variable").alias("column"), F.col("iv").alias("_iv"))
    t = seen.join(iv, "column", "left").join(SEL.latest_rules(rules).select("column", "action"), "column", "left")
    t = t.withColumns({"missing": 1 - F.try_divide("present", "rows"), "iv": F.when(F.col("present") > 0, F.col("_iv"))})
    status = (F.when(F.col("missing") > MISSING_LIMIT, "high_missing").when(~F.coalesce("varies", F.lit(False)), "constant")
              .when(F.col("iv") < LEAST_IV, "low_iv").when(F.col("action") == "exclude", "expert_excluded").otherwise("passed"))
    return t.select("column", (100.0 * F.col("missing")).alias("missing_pct"), "iv", status.alias("status"))


def dev_candidate_screening(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate of the development table with its missing share, information value and the rule that removes it."""
    table = typed_table(spark, base_dir, transactions(spark, base_dir))[0]
    read = [c for c in table.columns if c == TARGET or c not in NO_CANDIDATES]
    return screened_candidates(materialize(table.select(*read)), read_table(spark, base_dir, "var_rules"))


def special_variable_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two ordinary bins for each variable that often holds special codes; codes and missing values stay apart."""
    rows = development_table(spark, base_dir).where(F.col(TARGET).isNotNull())
    names = C.numeric_columns(rows, exclude=("cust_id", "acct_id", TARGET))
    shares = rows.agg(*[F.avg(F.coalesce(C.is_special(c), F.lit(False)).cast("double")).alias(c) for c in names]).first()
    often = [c for c in names if (shares[c] or 0) >= K.SPECIAL_SHARE]
    long = B.long_rows(rows, often, TARGET)
    bins = B.bins_from_edges(B.bin_stats(long), B.best_cuts(long))
    table = B.woe_table(B.assign_bins(long, bins), bins)
    bounds = [F.when(F.abs(c) < float("inf"), F.col(c)).alias(c) for c in ("lo", "hi")]
    return table.select("variable", "bin_ord", "bin", *bounds, "n", "n_good", "n_bad", "bad_rate", "woe", "iv")


def dev_model_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole model-building job: screen, bin and prune the candidates, fit the scorecard, and replace its outputs.

    Below the work folder's ``card_model`` it publishes the scored table,
    coefficients, bin definitions and discrimination per split.
    """
    table = development_table(spark, base_dir)
    screening = screened_candidates(table, read_table(spark, base_dir, "var_rules"))
    known = table.where(F.col(TARGET).isNotNull())
    months = sorted(r[0] for r in known.select(C.month_label(DATE)).distinct().collect() if r[0])
    start = F.to_timestamp(F.lit(months[int(0.8 * len(months))] + "-01" if months else None))
    known = known.withColumn("split", F.when(F.col(DATE) < start, "TRAIN").otherwise("OOT"))
    train = known.where("split = 'TRAIN'")
    if train.count() < MIN_TRAIN_ROWS:
        raise ValueError(f"at least {MIN_TRAIN_ROWS} TRAIN rows are needed to fit")

    numeric = C.numeric_columns(table)
    passed = sorted(r["column"] for r in screening.where("status = 'passed'").collect() if r["column"] in numeric)
    bins, woe_table = train_bins(train, passed)
    iv = {r["variable"]: r["iv"] for r in woe_table.where("bin = 'TOTAL'").collect()}
    codes = woe_columns(known, bins, woe_table, passed)
    coded = materialize(known.select("split", TARGET, *codes))  # all that the model reads, many times
    train, inputs = coded.where("split = 'TRAIN'"), {v: f"woe_{v}" for v in passed}
    r = {(a[4:], b[4:]): x for a, b, x in ST.correlation_long(train, list(inputs.values())).select("var1", "var2", "r").collect()}
    pruned = SEL.greedy_prune(sorted(iv.items(), key=lambda x: (-x[1], x[0])), r, PRUNE_AT)
    varies = MD.train_scaling(train, list(inputs.values()))
    chosen = [inputs[v] for v, _, kept, _ in pruned if kept and inputs[v] in varies]
    model = MD.fit_logit(train, chosen, TARGET)
    fitted = {term.removeprefix("woe_"): (coef, se, round(p, 4), weight) for term, _, coef, se, p, weight in MD.coefficient_rows(model, chosen)}

    terms = MD.terms_of(model, chosen)
    scored = known.select("*", *codes).withColumn("p", terms.probability())
    curve = E.roc_curve(E.score_counts(coded.withColumn("p", terms.probability()), "p", TARGET))
    publish(os.path.join(work_dir(spark), "card_model"), {
        "scored_table": scored, "terms": terms.table(spark), "bins": with_woe(bins, woe_table),
        "metrics": E.auc(curve).join(E.ks(curve), "split").select("split", "n", "auc", "gini", "ks")})
    nothing = (None,) * 4
    rows = [("const", None, None, True, *fitted["const"])]
    rows += [(v, x, by, v in fitted, *fitted.get(v, nothing)) for v, x, _, by in pruned]
    return spark.createDataFrame(rows, "term string, iv double, eliminated_by string, in_model boolean, coef double, "
                                       "std_err double, p_value double, weight_pct double")
