"""Model fitting on Spark ML: the logistic scorecard, tree ensembles and per-row attributions."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fit_logit(train: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Unpenalised maximum-likelihood logistic regression with a constant (IRLS on Spark)."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    glr = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="_features", labelCol=label,
                                      predictionCol="_p", maxIter=100, tol=1e-10, regParam=0.0)
    return Pipeline(stages=[assembler, glr]).fit(train.select(*features, F.col(label).cast("double").alias(label)))


def predict_logit(model: PipelineModel, df: DataFrame, out: str = "p") -> DataFrame:
    return model.transform(df).withColumnRenamed("_p", out).drop("_features")


def coefficient_rows(model: PipelineModel, features: Sequence[str]) -> list[tuple]:
    """(term, rank, coef, std_err, p_value, weight_pct): const first, then by |coef| descending."""
    glr = model.stages[-1]
    s = glr.summary
    se = list(s.coefficientStandardErrors)
    pv = list(s.pValues)
    coefs = [float(c) for c in glr.coefficients]
    total = sum(abs(c) for c in coefs)
    rows = [("const", 0, float(glr.intercept), se[-1], pv[-1], None)]
    order = sorted(range(len(coefs)), key=lambda i: (-abs(coefs[i]), features[i]))
    for rank, i in enumerate(order, start=1):
        rows.append((features[i], rank, coefs[i], se[i], pv[i], 100.0 * abs(coefs[i]) / total if total else None))
    return rows


@dataclass(frozen=True)
class LogitTerms:
    """A logistic model as plain numbers, so that it can be saved, read and applied without refitting.

    ``inputs`` are (name, coefficient, mean, scale): an input enters as (value - mean) / scale.
    """

    intercept: float
    inputs: tuple[tuple[str, float, float, float], ...]

    def probability(self, prefix: str = "") -> F.Column:
        """Predicted probability from the columns ``prefix`` + name."""
        total = F.lit(self.intercept)
        for name, coef, mean, scale in self.inputs:
            total = total + F.lit(coef) * ((F.col(f"{prefix}{name}") - F.lit(mean)) / F.lit(scale))
        return 1.0 / (1.0 + F.exp(-total))

    def table(self, spark) -> DataFrame:
        return spark.createDataFrame([("const", self.intercept, None, None), *self.inputs], "term string, coef double, mean double, scale double")

    @classmethod
    def load(cls, table: DataFrame) -> LogitTerms:
        rows = {r["term"]: (r["term"], r["coef"], r["mean"], r["scale"]) for r in table.collect()}  # one row per input
        return cls(rows.pop("const")[1], tuple(sorted(rows.values())))


def terms_of(model: PipelineModel, features: Sequence[str], scaling: dict[str, tuple[float, float]] | None = None) -> LogitTerms:
    glr = model.stages[-1]
    return LogitTerms(float(glr.intercept), tuple((n, float(c), *(scaling or {}).get(n, (0.0, 1.0))) for n, c in zip(features, glr.coefficients)))


def train_scaling(train: DataFrame, features: Sequence[str], prefix: str = "") -> dict[str, tuple[float, float]]:
    """Mean and standard deviation (divisor n) of each input that is not constant."""
    row = train.agg(*[f(F.col(f"{prefix}{c}").cast("double")).alias(f"{n}{c}") for c in features
                      for n, f in (("a", F.avg), ("s", F.stddev_pop), ("l", F.min), ("h", F.max))]).first()
    return {c: (row[f"a{c}"], row[f"s{c}"]) for c in features if row[f"l{c}"] is not None and row[f"l{c}"] < row[f"h{c}"]}


def fit_scaled_logit(train: DataFrame, features: Sequence[str], label: str, prefix: str = "") -> tuple[PipelineModel, dict]:
    """The logistic model on standardised inputs, and their scaling; constant inputs are left out."""
    scaling = train_scaling(train, features, prefix)
    if not scaling:
        raise ValueError("every input is constant")
    scaled = [((F.col(f"{prefix}{c}") - F.lit(m)) / F.lit(s)).alias(c) for c, (m, s) in scaling.items()]
    return fit_logit(train.select(label, *scaled), list(scaling), label), scaling


COEF_SCHEMA = "term string, rank int, coef double, std_err double, p_value double, weight_pct double"


def tree_pipeline(kind: str, numeric: Sequence[str], categorical: Sequence[str], label: str,
                  seed: int = 42) -> Pipeline:
    """Tree ensemble on numeric inputs plus indexed categories (unseen and missing get their own index)."""
    stages = [StringIndexer(inputCol=c, outputCol=f"_{c}_ix", handleInvalid="keep") for c in categorical]
    cols = [*numeric, *[f"_{c}_ix" for c in categorical]]
    stages.append(VectorAssembler(inputCols=cols, outputCol="_features"))
    if kind == "gbt":
        # shallow trees with a minimum leaf size: few defaults per leaf otherwise overfit
        est = GBTClassifier(featuresCol="_features", labelCol=label, maxIter=200, stepSize=0.05, maxDepth=2,
                            minInstancesPerNode=20, seed=seed, predictionCol="_pred").setProbabilityCol(
            "_prob").setRawPredictionCol("_raw")
    else:
        est = RandomForestClassifier(featuresCol="_features", labelCol=label, numTrees=100, maxDepth=4,
                                     featureSubsetStrategy="all", seed=seed, probabilityCol="_prob",
                                     rawPredictionCol="_raw", predictionCol="_pred")
    stages.append(est)
    return Pipeline(stages=stages)


def positive_probability(scored: DataFrame, out: str = "p") -> DataFrame:
    return scored.withColumn(out, vector_to_array("_prob")[1]).drop("_prob", "_raw", "_pred", "_features")


def tree_arrays(gbt_model) -> list[dict]:
    """Node arrays of every tree of a fitted boosted-tree model, with its weight.

    The model is bounded (trees x nodes), so its structure is read once on
    the driver and shipped to the tasks with the attribution function.
    """
    out = []
    for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights):
        feat, thr, left, right, value, rows, cats = [], [], [], [], [], [], {}

        def walk(node) -> int:
            idx = len(value)
            value.append(float(node.prediction()))
            rows.append(float(node.impurityStats().count()))
            feat.append(-1)
            thr.append(0.0)
            left.append(-1)
            right.append(-1)
            if node.getClass().getSimpleName() == "InternalNode":
                split = node.split()
                feat[idx] = int(split.featureIndex())
                if split.getClass().getSimpleName() == "ContinuousSplit":
                    thr[idx] = float(split.threshold())
                else:
                    cats[idx] = np.array(list(split.leftCategories()))
                left[idx] = walk(node.leftChild())
                right[idx] = walk(node.rightChild())
            return idx

        walk(tree._java_obj.rootNode())
        out.append({"w": float(weight), "f": np.array(feat), "t": np.array(thr), "l": np.array(left),
                    "r": np.array(right), "v": np.array(value), "n": np.array(rows), "c": cats})
    return out


def path_contributions(trees: list[dict], x: np.ndarray) -> np.ndarray:
    """Per-row, per-feature change of the ensemble margin along each decision path.

    For every split on the path the move from parent to child value is
    credited to the split feature; bias plus contributions equals the margin.
    """
    n, k = x.shape
    contrib = np.zeros((n, k))
    for t in trees:
        node = np.zeros(n, dtype=int)
        active = np.ones(n, dtype=bool)
        while active.any():
            f = t["f"][node]
            leaf = f < 0
            active &= ~leaf
            if not active.any():
                break
            idx = np.where(active)[0]
            fi = f[idx]
            go_left = x[idx, fi] <= t["t"][node[idx]]
            for split, left in t["c"].items():  # nodes that split by a set of categories
                here = node[idx] == split
                go_left[here] = np.isin(x[idx[here], fi[here]], left)
            child = np.where(go_left, t["l"][node[idx]], t["r"][node[idx]])
            delta = t["w"] * (t["v"][child] - t["v"][node[idx]])
            np.add.at(contrib, (idx, fi), delta)
            node[idx] = child
    return contrib


def tree_leaves(tree: dict) -> Iterator[tuple[float, dict[int, list[tuple[int, bool]]], dict[int, float]]]:
    """(value, splits, shares) of every leaf: the splits on its path by feature, and the product of the
    shares of training rows that went the path's way at each feature's splits."""
    waiting = [(0, {}, {})]
    while waiting:
        node, splits, shares = waiting.pop()
        f = int(tree["f"][node])
        if f < 0:
            yield tree["w"] * tree["v"][node], splits, shares
            continue
        for child, is_left in ((tree["l"][node], True), (tree["r"][node], False)):
            waiting.append((child, splits | {f: [*splits.get(f, []), (node, is_left)]},
                            shares | {f: shares.get(f, 1.0) * tree["n"][child] / tree["n"][node]}))


def shapley_values(trees: list[dict], x: np.ndarray) -> tuple[float, np.ndarray]:
    """The expected margin, and each row's exact Shapley value of every feature.

    The worth of a set of features is the margin expected when only they are
    known; splits on others follow the training rows. A leaf's worth is a
    product over the features on its path, so the average over all orders
    follows from the coefficients of one polynomial per feature.
    """
    base, phi = 0.0, np.zeros(x.shape)
    for tree in trees:
        goes_left = {}
        for node in np.flatnonzero(tree["f"] >= 0):
            value = x[:, tree["f"][node]]
            goes_left[node] = np.isin(value, tree["c"][node]) if node in tree["c"] else value <= tree["t"][node]
        for value, splits, shares in tree_leaves(tree):
            base += value * math.prod(shares.values())
            follows = {f: np.all([goes_left[n] == is_left for n, is_left in way], axis=0) for f, way in splits.items()}
            for f in splits:
                known = [np.ones(len(x))]  # weight of the sets of each size among the other features
                for g in splits.keys() - {f}:
                    known = [a * shares[g] + b * follows[g] for a, b in zip([*known, 0.0], [0.0, *known])]
                count = len(splits)
                orders = sum(w / (count * math.comb(count - 1, size)) for size, w in enumerate(known))
                phi[:, f] += value * (follows[f] - shares[f]) * orders
    return base, phi


def with_shapley(scored: DataFrame, trees: list[dict], names: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns of rows scored by a boosted-tree classifier, with base_value and phi_<name>.

    The classifier's log odds are twice the sum of its trees.
    """
    def explain(batches):
        for pdf in batches:
            base, phi = shapley_values(trees, np.vstack(pdf.pop("_x")) if len(pdf) else np.zeros((0, len(names))))
            pdf["base_value"] = 2 * base
            yield pdf.assign(**{f"phi_{n}": 2 * phi[:, i] for i, n in enumerate(names)})

    rows = scored.select(*keep, vector_to_array("_features").alias("_x"))
    schema = T.StructType([*rows.schema.fields[:-1], *[T.StructField(n, T.DoubleType()) for n in ("base_value", *(f"phi_{n}" for n in names))]])
    return rows.mapInPandas(explain, schema)


def attribution_summary(scored: DataFrame, trees: list[dict], names: Sequence[str], top: int = 20) -> DataFrame:
    """Mean absolute path contribution per input over the given rows, top ``top`` inputs."""
    k = len(names)
    schema = T.StructType([T.StructField(f"c{i}", T.DoubleType()) for i in range(k)])

    def contributions(batches):
        for pdf in batches:
            x = np.vstack(pdf["_x"].to_numpy()) if len(pdf) else np.zeros((0, k))
            c = np.abs(path_contributions(trees, x)) if len(pdf) else np.zeros((0, k))
            yield pd.DataFrame({f"c{i}": c[:, i] for i in range(k)})

    rows = scored.select(vector_to_array("_features").alias("_x"))
    per_row = rows.mapInPandas(contributions, schema)
    means = per_row.agg(*[F.avg(f"c{i}").alias(f"c{i}") for i in range(k)])
    long = means.select(F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"c{i}").alias("mean_abs"))
                                             for i, n in enumerate(names)])).alias("_s")).select("_s.*")
    return long.orderBy(F.col("mean_abs").desc(), "feature").limit(top)
