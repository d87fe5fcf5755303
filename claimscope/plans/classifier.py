"""Boosted-tree classifier over the anonymous case tables.

Workflow: derive date features, split 80/20 by class, weight the positive
class by the negative/positive ratio of the fit rows, tune MLlib
gradient-boosted trees (logistic loss) over a 48-setting grid by three-fold
mean ROC AUC, refit the best setting on all fit rows, evaluate on the
validation rows and label every training and scoring row.

The model's inputs are a fixed list of six features; the correlation screen
is a report only.  Missing feature values get a fixed value below any real
one inside the pipeline, so trees learn where missing rows go (as boosted
trees with native missing-value handling do) and a feature that is missing
everywhere cannot fail the fit.
The folds are stratified and stored as a fold column; the search fits each
fold's complement in parallel driver threads, each fit a series of
distributed jobs, and scores shorter tree counts from the leading trees of
the longest fit.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.columns import nan_to_null, strict_iso_date
from claimscope.operators.stratify import stratified_split_with_folds
from claimscope.sources.tables import CLASSIFIER_FEATURES

LABEL = "C"
ID = "Index"
SEED = 42

# Tuning grid: tree depth, learning rate, number of trees, row sample share and
# feature sample share, listed in the order that breaks ties.
GRID = {
    "max_depth": (3, 4, 5),
    "learning_rate": (0.1, 0.05),
    "n_trees": (100, 200),
    "row_sample": (0.8, 0.9),
    "feature_sample": (0.8, 0.9),
}
DEFAULT_SETTING = {"max_depth": 4, "learning_rate": 0.1, "n_trees": 100,
                   "row_sample": 0.8, "feature_sample": 0.8}


def grid_settings(grid: dict = GRID) -> list[dict]:
    """All settings of ``grid`` in tie-break order (first key outermost)."""
    names = list(grid)
    return [dict(zip(names, values)) for values in itertools.product(*grid.values())]


def feature_table(rows: DataFrame, features=CLASSIFIER_FEATURES) -> DataFrame:
    """Index, the model features as double (NaN and NULL as NULL) and the label."""
    cols = [F.col(ID).cast("long").alias(ID)] + [nan_to_null(c).alias(c) for c in features]
    if LABEL in rows.columns:
        cols.append(F.col(LABEL).cast("int").alias(LABEL))
    return rows.select(*cols)


def date_features(rows: DataFrame) -> DataFrame:
    """Lifetime in days F15 -> F16, F16 month and Monday-0 weekday, and two products."""
    f15 = strict_iso_date("F15", "F15")
    f16 = strict_iso_date("F16", "F16")
    days = F.datediff(f16, f15)
    return rows.withColumns({
        "F_Lifetime_Days": days,
        "F16_Month": F.month(f16),
        "F16_DayOfWeek": F.weekday(f16),
        "F4_x_Lifetime": nan_to_null("F4") * days,
        "F_Lifetime_Days_sq": days.cast("long") * days.cast("long"),
    })


DATE_FEATURES = ("F_Lifetime_Days", "F16_Month", "F16_DayOfWeek", "F4_x_Lifetime",
                 "F_Lifetime_Days_sq")


def split_rows(rows: DataFrame, validation_share: float = 0.2, folds: int = 3,
               seed: int = SEED) -> DataFrame:
    """Feature table plus ``split`` and ``fold`` (fold NULL on validation rows)."""
    return stratified_split_with_folds(feature_table(rows), ID, LABEL, validation_share,
                                       folds, seed)


def class_weight(fit_rows: DataFrame) -> DataFrame:
    """negatives, positives and positive_weight = negatives / positives; fails without positives."""
    counts = fit_rows.agg(F.count_if(F.col(LABEL) == 0).alias("negatives"),
                          F.count_if(F.col(LABEL) == 1).alias("positives"))
    return counts.select(
        "negatives", "positives",
        F.when(F.col("positives") > 0,
               F.col("negatives").cast("double") / F.col("positives").cast("double"))
        .otherwise(F.raise_error(F.lit("no positive rows to weight"))).cast("double")
        .alias("positive_weight"))


def with_weights(fit_rows: DataFrame) -> DataFrame:
    """Add ``weight``: the positive-class weight on positives, 1 on negatives."""
    w = class_weight(fit_rows).select("positive_weight").scalar()
    return fit_rows.withColumn(
        "weight", F.when(F.col(LABEL) == 1, w).otherwise(F.lit(1.0)).cast("double"))


# Missing feature values are replaced by a value below any real one, so every
# tree can send missing rows their own way at its lowest split.
MISSING_VALUE = -1.0e12


def _estimator(features=CLASSIFIER_FEATURES, seed: int = SEED):
    filled = ", ".join(f"coalesce(`{c}`, {MISSING_VALUE!r}) AS `{c}_filled`" for c in features)
    fill = SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__")
    assembler = VectorAssembler(inputCols=[f"{c}_filled" for c in features], outputCol="features")
    gbt = GBTClassifier(labelCol=LABEL, featuresCol="features", weightCol="weight",
                        lossType="logistic", seed=seed)
    return Pipeline(stages=[fill, assembler, gbt]), gbt


def _param_map(gbt: GBTClassifier, setting: dict) -> dict:
    return {gbt.maxDepth: int(setting["max_depth"]), gbt.stepSize: float(setting["learning_rate"]),
            gbt.maxIter: int(setting["n_trees"]),
            gbt.subsamplingRate: float(setting["row_sample"]),
            gbt.featureSubsetStrategy: str(setting["feature_sample"])}


def fit_boosted_trees(weighted_fit_rows: DataFrame, setting: dict = DEFAULT_SETTING,
                      features=CLASSIFIER_FEATURES, seed: int = SEED) -> PipelineModel:
    """Fit one setting on rows that carry a ``weight`` column."""
    pipeline, gbt = _estimator(features, seed)
    return pipeline.copy(_param_map(gbt, setting)).fit(weighted_fit_rows)


def positive_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Index, probability of class 1, and prediction = probability > 0.5."""
    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    return scored.select(F.col(ID), p.alias("probability"),
                         (p > 0.5).cast("int").alias("prediction"),
                         *([F.col(LABEL)] if LABEL in rows.columns else []))


def roc_auc(scored: DataFrame, score_col: str = "probability", label_col: str = LABEL) -> float:
    """Exact area under the ROC curve of a double score (no binning; ties as trapezoids)."""
    data = scored.select(array_to_vector(F.array(F.lit(0.0), F.col(score_col).cast("double")))
                         .alias("_raw"), F.col(label_col).cast("double").alias("_y"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="_raw", labelCol="_y",
                                       metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(data))


@dataclass
class TuningResult:
    """Outcome of the grid search: every setting's mean AUC and the refitted best model."""

    settings: list
    mean_auc: list
    best_index: int
    model: PipelineModel

    @property
    def best_setting(self) -> dict:
        return self.settings[self.best_index]

    @property
    def best_auc(self) -> float:
        return self.mean_auc[self.best_index]


def prefix_probabilities(model: PipelineModel, rows: DataFrame, sizes) -> DataFrame:
    """The label and the positive probability of the first ``n`` trees, as ``p<n>``.

    MLlib grows tree ``m`` of a boosted model from the trees before it with
    seed ``seed + m``, so the first ``n`` trees of a longer fit are exactly
    the model a fit with ``n`` trees returns.  One long fit therefore scores
    every shorter tree count of the grid.  The full length is read from the
    model itself; shorter prefixes sum the trees' weighted outputs.
    """
    *prep, boosted = model.stages
    trees, weights = boosted.trees, boosted.treeWeights
    wanted = sorted(set(int(n) for n in sizes))
    if wanted[-1] > len(trees):
        raise ValueError(f"model has {len(trees)} trees, {wanted[-1]} asked for")
    df = rows
    for stage in prep:
        df = stage.transform(df)
    shorter = [n for n in wanted if n < len(trees)]
    for i in range(max(shorter, default=0)):
        df = trees[i].setPredictionCol(f"_tree{i}").transform(df)
    out = [F.col(LABEL)]
    margin = None
    for i in range(max(shorter, default=0)):
        term = F.col(f"_tree{i}") * F.lit(float(weights[i]))
        margin = term if margin is None else margin + term
        if i + 1 in shorter:
            # logistic loss: probability = 1 / (1 + exp(-2 * margin))
            out.append((F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * margin))).alias(f"p{i + 1}"))
    if wanted[-1] == len(trees):
        df = boosted.transform(df)
        out.append(vector_to_array("probability")[1].alias(f"p{len(trees)}"))
    return df.select(*out)


def tune(weighted_fit_rows: DataFrame, grid: dict = GRID, features=CLASSIFIER_FEATURES,
         folds: int = 3, parallelism: int = 8, seed: int = SEED) -> TuningResult:
    """Grid search by mean ROC AUC over the ``fold`` column, then refit the best.

    Settings that differ only in the number of trees share one fit per fold:
    the longest is fitted and the shorter ones are scored from its leading
    trees (see ``prefix_probabilities``), which halves the trees grown for
    this grid without changing any score.  Fits run in parallel driver
    threads, each a series of distributed jobs; held-out rows are scored and
    ranked by Spark.  Ties go to the setting listed first in ``grid`` order.
    """
    pipeline, gbt = _estimator(features, seed)
    settings = grid_settings(grid)
    families: dict[tuple, list[int]] = {}
    for i, s in enumerate(settings):
        families.setdefault(tuple((k, v) for k, v in s.items() if k != "n_trees"), []).append(i)
    # deepest and longest fits first, so the slowest ones do not start last
    work = sorted(((fam, k) for fam in families for k in range(folds)),
                  key=lambda t: (-dict(t[0])["max_depth"], t[1]))
    auc: dict[tuple[int, int], float] = {}

    def run(item):
        fam, k = item
        members = families[fam]
        sizes = [int(settings[i]["n_trees"]) for i in members]
        longest = settings[members[sizes.index(max(sizes))]]
        train = weighted_fit_rows.where(F.col("fold") != k)
        held = weighted_fit_rows.where(F.col("fold") == k)
        model = pipeline.copy(_param_map(gbt, longest)).fit(train)
        scored = prefix_probabilities(model, held, sizes).persist()
        try:
            for i, n in zip(members, sizes):
                auc[(i, k)] = roc_auc(scored.select(LABEL, F.col(f"p{n}").alias("probability")))
        finally:
            scored.unpersist()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(run, work))
    metrics = [sum(auc[(i, k)] for k in range(folds)) / folds for i in range(len(settings))]
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    model = pipeline.copy(_param_map(gbt, settings[best])).fit(weighted_fit_rows)
    return TuningResult(settings, metrics, best, model)


def cv_results(spark, result: TuningResult) -> DataFrame:
    """One row per setting with its mean AUC and rank (1 = best, ties share a rank)."""
    rows = [(int(s["max_depth"]), float(s["learning_rate"]), int(s["n_trees"]),
             float(s["row_sample"]), float(s["feature_sample"]), auc)
            for s, auc in zip(result.settings, result.mean_auc)]
    df = spark.createDataFrame(rows, "max_depth int, learning_rate double, n_trees int, "
                                     "row_sample double, feature_sample double, mean_auc double")
    # a window over the small table of settings, not over data rows
    return df.withColumn("rank", F.rank().over(Window.orderBy(F.col("mean_auc").desc())).cast("int"))


def best_setting_row(spark, result: TuningResult) -> DataFrame:
    s = result.best_setting
    return spark.createDataFrame(
        [(int(s["max_depth"]), float(s["learning_rate"]), int(s["n_trees"]),
          float(s["row_sample"]), float(s["feature_sample"]), result.best_auc)],
        "max_depth int, learning_rate double, n_trees int, row_sample double, "
        "feature_sample double, cv_auc double")


def validation_metrics(scored: DataFrame, auc: float) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy and both averages.

    ``scored`` holds the true label and ``prediction``; undefined ratios are 0.
    The confusion counts are one aggregation; the rest is arithmetic on them.
    """
    y, p = F.col(LABEL), F.col("prediction")
    c = scored.agg(F.count_if((y == 1) & (p == 1)).alias("tp"),
                   F.count_if((y == 0) & (p == 1)).alias("fp"),
                   F.count_if((y == 1) & (p == 0)).alias("fn"),
                   F.count_if((y == 0) & (p == 0)).alias("tn"))

    def ratio(a, b):
        return F.when(b > 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))

    def f1(pr, rc):
        return F.when(pr + rc > 0, 2 * pr * rc / (pr + rc)).otherwise(F.lit(0.0))

    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    n = tp + fp + fn + tn
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    base = c.select(p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
                    p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
                    ratio(tp + tn, n).alias("acc"), n.alias("n"))
    w0 = F.col("s0").cast("double") / F.col("n")
    w1 = F.col("s1").cast("double") / F.col("n")
    def row(label, precision, recall, f1_score, support):
        return F.struct(F.lit(label).alias("label"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1_score.alias("f1"),
                        support.alias("support"))

    no_value = F.lit(None).cast("double")
    rows = base.select(F.explode(F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", no_value, no_value, F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", F.col("p0") * w0 + F.col("p1") * w1, F.col("r0") * w0 + F.col("r1") * w1,
            F.col("f0") * w0 + F.col("f1") * w1, F.col("n")),
    )).alias("m")).select("m.*")
    return rows.select("label", "precision", "recall", "f1", F.col("support").cast("long"),
                       F.lit(float(auc)).alias("roc_auc"))


def predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Index and Class (1 when the positive probability exceeds 0.5) for every row."""
    scored = positive_probability(model, feature_table(rows))
    return scored.select(ID, F.col("prediction").alias("Class"))
