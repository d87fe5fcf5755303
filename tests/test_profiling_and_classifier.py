import pytest

from claimscope.operators import profiling
from claimscope.operators.stratify import stratified_split_with_folds
from claimscope.plans import classifier as clf


def test_pairwise_correlation_skips_missing_pairs(spark):
    rows = [(1.0, 1.0, 5.0), (2.0, None, 5.0), (3.0, 2.0, 5.0), (None, 9.0, 5.0), (7.0, 3.0, 5.0)]
    df = spark.createDataFrame(rows, "x double, y double, k double")
    got = {(r["feature_a"], r["feature_b"]): r["corr"]
           for r in profiling.correlation_matrix(df).collect()}
    assert got[("x", "y")] == pytest.approx(0.9819805, abs=1e-7)
    assert got[("y", "x")] == got[("x", "y")]
    assert got[("x", "x")] == 1.0
    assert got[("k", "x")] is None and got[("k", "k")] is None
    picked = profiling.select_by_correlation(profiling.target_correlation(df, "y")).collect()
    assert [r["feature"] for r in picked] == ["y", "x"]


def test_null_counts_treat_nan_as_missing(spark):
    df = spark.createDataFrame([(float("nan"), "", None), (1.0, None, 2)], "a double, b string, c long")
    assert [tuple(r) for r in profiling.null_counts(df).collect()] == [("a", 1), ("b", 1), ("c", 1)]


def cases(spark, negatives=80, positives=20):
    rows = [(i, 0) for i in range(negatives)] + [(negatives + i, 1) for i in range(positives)]
    return spark.createDataFrame(rows, "Index long, C int")


def test_split_quotas_folds_and_weight(spark):
    split = stratified_split_with_folds(cases(spark), "Index", "C").collect()
    val = [r for r in split if r["split"] == "validation"]
    assert sum(r["C"] == 0 for r in val) == 16 and sum(r["C"] == 1 for r in val) == 4
    for label in (0, 1):
        sizes = [sum(1 for r in split if r["split"] == "train" and r["C"] == label and r["fold"] == f)
                 for f in range(3)]
        assert max(sizes) - min(sizes) <= 1
    fit = spark.createDataFrame([(r["Index"], r["C"]) for r in split if r["split"] == "train"],
                                "Index long, C int")
    assert clf.class_weight(fit).collect()[0]["positive_weight"] == 4.0


def test_split_does_not_depend_on_partitioning(spark):
    a = {r["Index"]: (r["split"], r["fold"]) for r in
         stratified_split_with_folds(cases(spark, 500, 130), "Index", "C").collect()}
    b = {r["Index"]: (r["split"], r["fold"]) for r in
         stratified_split_with_folds(cases(spark, 500, 130).repartition(7), "Index", "C").collect()}
    assert a == b


def test_class_weight_fails_without_positives(spark):
    with pytest.raises(Exception, match="no positive rows"):
        clf.class_weight(cases(spark, 10, 0)).collect()


def test_exact_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "C int, probability double")
    assert clf.roc_auc(df) == pytest.approx(0.875)


def test_metrics_from_predictions(spark):
    rows = [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] + [(0, 0)] * 5
    df = spark.createDataFrame(rows, "C int, prediction int")
    got = {r["label"]: r for r in clf.validation_metrics(df, 0.8).collect()}
    assert got["1"]["precision"] == 0.75 and got["1"]["recall"] == 0.75
    assert got["0"]["recall"] == pytest.approx(5 / 6) and got["accuracy"]["f1"] == 0.8
    assert got["accuracy"]["precision"] is None and got["weighted avg"]["support"] == 10
    assert all(r["roc_auc"] == 0.8 for r in got.values())


def test_boosted_trees_learn_a_planted_signal(spark):
    # invented cases: the label follows F1 + F19, with gaps in the features
    rows = []
    for i in range(400):
        f1, f19 = float(i % 50), float(i % 7)
        rows.append((i, None if i % 17 == 0 else f1, float(i % 13), 0.01 * (i % 5), None,
                     f19, float(i % 10), int(f1 + 3 * f19 > 40)))
    df = spark.createDataFrame(rows, "Index long, F1 double, F2 double, F3 double, F4 double, "
                                     "F19 double, F20 double, C int")
    fit = clf.with_weights(df)
    setting = dict(clf.DEFAULT_SETTING, n_trees=10)
    model = clf.fit_boosted_trees(fit, setting)
    scored = clf.positive_probability(model, df)
    assert scored.count() == 400
    assert clf.roc_auc(scored) > 0.9


def planted_cases(spark, n=300):
    # invented cases: the label follows F1 and F19 with some noise from F2
    rows = [(i, float(i % 50), float(i % 13), 0.01 * (i % 5), None, float(i % 7), float(i % 10),
             int(i % 50 + 3 * (i % 7) + (i % 13) // 6 > 40)) for i in range(n)]
    df = spark.createDataFrame(rows, "Index long, F1 double, F2 double, F3 double, F4 double, "
                                     "F19 double, F20 double, C int")
    return clf.with_weights(clf.split_rows(df).where("split = 'train'"))


def test_leading_trees_score_like_a_shorter_fit(spark):
    fit = planted_cases(spark)
    short = dict(clf.DEFAULT_SETTING, max_depth=3, n_trees=4)
    long_model = clf.fit_boosted_trees(fit, dict(short, n_trees=8))
    short_model = clf.fit_boosted_trees(fit, short)
    both = clf.prefix_probabilities(long_model, fit.orderBy("Index"), [4, 8]).collect()
    alone = clf.positive_probability(short_model, fit.orderBy("Index")).collect()
    full = clf.positive_probability(long_model, fit.orderBy("Index")).collect()
    assert len(both) == len(alone) == len(full) == fit.count()
    for b, a, f in zip(both, alone, full):
        assert b["p4"] == pytest.approx(a["probability"], abs=1e-12)
        assert b["p8"] == f["probability"]


def test_search_scores_equal_cross_validation(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator

    fit = planted_cases(spark).persist()
    grid = {"max_depth": (2, 3), "learning_rate": (0.1,), "n_trees": (3, 6),
            "row_sample": (0.8,), "feature_sample": (0.8,)}
    result = clf.tune(fit, grid, parallelism=2)
    pipeline, gbt = clf._estimator()
    maps = [clf._param_map(gbt, s) for s in clf.grid_settings(grid)]
    ev = BinaryClassificationEvaluator(labelCol="C", rawPredictionCol="probability",
                                       metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=maps, evaluator=ev,
                        numFolds=3, foldCol="fold").fit(fit)
    assert result.mean_auc == pytest.approx(list(cv.avgMetrics), abs=1e-12)
    assert result.best_index == max(range(len(maps)), key=lambda i: (cv.avgMetrics[i], -i))
    assert len(result.model.stages[-1].trees) == result.best_setting["n_trees"]


def test_split_does_not_depend_on_bucket_count(spark):
    from claimscope.operators.stratify import bucket_bits_for, class_ranks

    df = cases(spark, 700, 90)
    ranks = [{r["Index"]: r["_rank"] for r in class_ranks(df, "Index", "C", bucket_bits=b).collect()}
             for b in (1, 4, 12, 20)]
    assert all(r == ranks[0] for r in ranks)
    assert sorted(v for k, v in ranks[0].items() if k >= 700) == list(range(90))
    assert bucket_bits_for(0) == 12 and bucket_bits_for(10 ** 12) == 20
    assert bucket_bits_for(10 ** 30) == 32


def test_fingerprint_ignores_order_but_not_content(spark):
    rows = [(i, float(i) / 3, None if i % 4 else "x") for i in range(50)]
    schema = "Index long, v double, t string"
    a = profiling.rows_fingerprint(spark.createDataFrame(rows, schema))
    b = profiling.rows_fingerprint(spark.createDataFrame(rows[::-1], schema).repartition(5))
    changed = rows[:-1] + [(49, 49.5, None)]
    assert a == b
    assert a != profiling.rows_fingerprint(spark.createDataFrame(changed, schema))
    assert a != profiling.rows_fingerprint(spark.createDataFrame(rows[:-1], schema))


def test_fit_rows_from_text_copy_have_the_parquet_fingerprint(spark, tmp_path):
    import os

    from claimscope.sources.schemas import TRAINING_ROWS
    from claimscope.sources.tables import Book, read_table, typed_classifier_rows
    from book_testing import book_dir

    raw = Book(spark, book_dir("sf0.001")).training_rows
    text = os.path.join(str(tmp_path), "training_rows.tsv")
    raw.write.option("header", True).option("sep", "\t").csv(text)
    typed = typed_classifier_rows(read_table(spark, text, TRAINING_ROWS, "tsv"))

    def fit(rows):
        return clf.with_weights(clf.split_rows(rows).where("split = 'train'"))

    assert profiling.rows_fingerprint(fit(typed)) == profiling.rows_fingerprint(fit(raw))


def test_whole_run_writes_one_class_per_row_and_honest_metrics(spark, tmp_path):
    from claimscope import jobs
    from claimscope.sources.tables import Book
    from book_testing import book_dir

    book, folder = Book(spark, book_dir("sf0.001")), str(tmp_path)
    for name in ("training_rows", "scoring_rows"):
        book.raw(name).write.csv(f"{folder}/{name}.tsv", header=True, sep="\t")
    metrics = jobs.classifier_run(spark, f"{folder}/training_rows.tsv", f"{folder}/scoring_rows.tsv", f"{folder}/out")
    classes = {}
    for name in ("training", "scoring"):
        rows = spark.read.schema("i long, c int").csv(f"{folder}/out/{name}_predictions", sep="\t").collect()
        ids = [r.Index for r in book.raw(f"{name}_rows").select("Index").collect()]
        assert sorted(r.i for r in rows) == sorted(ids) and {r.c for r in rows} <= {0, 1}
        classes |= {r.i: r.c for r in rows} if name == "training" else {}
    held = clf.split_rows(book.training_rows).where("split = 'validation'").collect()
    found = {r.label: r for r in metrics.collect()}
    assert found["accuracy"].f1 == pytest.approx(sum(classes[r.Index] == r.C for r in held) / len(held))
    assert found["1"].support == sum(r.C for r in held) and 0 <= found["1"].roc_auc <= 1
