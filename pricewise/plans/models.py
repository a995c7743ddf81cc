"""Model preparation, training, tuning, scoring and evaluation jobs.

Population: records in scope under the default preset whose target is known
(censored rows are dropped before anything is fitted).  Splits and folds are
seeded hashes of the record id within each label.  Features known only after
release (votes at the snapshot inside some scores, ranks taken over the whole
catalog) leak later information into the release-day set; accuracy figures
must be read with that in mind.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.ml import evaluate as EV
from pricewise.ml import forest as FO
from pricewise.ml import prepare as PR
from pricewise.ml import train as TR
from pricewise.operators import features as FE
from pricewise.operators import targets as T
from pricewise.plans.context import CatalogContext
from pricewise.plans.records import in_scope, scope_condition
from pricewise.session import materialize, new_output_dir, source_key, stable_dir
from pricewise.sources.landing import path_exists

LABEL_50 = T.label_name(50, "1")
SEED = 42
WAIT_CLASSES = [label for _, label in T.WAIT_CLASSES] + [T.NEVER]


def _labels(ctx: CatalogContext) -> DataFrame:
    """In-scope (default preset) records with a known 50%-in-a-year label."""
    t = ctx.targets().select("record_id", F.col(LABEL_50).alias("label"), "base_price", T.days_col(50))
    return t.join(in_scope(ctx), "record_id", "left_semi").where(F.col("label").isNotNull())


def _split(ctx: CatalogContext) -> DataFrame:
    # ranking reads the labels several times, so they are derived once beforehand
    return PR.split_train_test(ctx.checkpoint(_labels(ctx).select("record_id", "label")), "label", SEED)


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded, label-stratified 80/20 split of the labelled in-scope records."""
    return _split(CatalogContext(spark, folder)).select("record_id", "label", "split")


def _train_folds(ctx: CatalogContext) -> DataFrame:
    train = _split(ctx).where(F.col("split") == "train").select("record_id", "label")
    return PR.assign_folds(train, "label", SEED)


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five shuffled, label-stratified folds over the training rows."""
    return _train_folds(CatalogContext(spark, folder)).select("record_id", "label", "fold")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights of the training rows."""
    train = _split(CatalogContext(spark, folder)).where(F.col("split") == "train")
    return PR.class_weights(train, "label").select(F.col("label").cast("int"), "rows", "weight")


CONTINUOUS = ["base_price", "download_size_gb", "hours_main_story", "pssstore_stars_rating", "metacritic_critic_score"]


def preprocessing_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Imputation, scaling and clipping statistics of continuous features, training rows only."""
    ctx = CatalogContext(spark, folder)
    train = _split(ctx).where(F.col("split") == "train").select("record_id")
    feats = (ctx.conformed("playtime", "reviews", "download_size", base_price=True)
             .withColumns(FE.size_feature_columns()).join(train, "record_id", "left_semi"))
    stats = PR.numeric_stats(feats, CONTINUOUS)
    rows = [(c, *[stats[c].get(k) for k in ("median", "mean", "std_pop", "min", "max", "q1", "q3", "lower", "upper")])
            for c in CONTINUOUS]
    return spark.createDataFrame(rows, "feature string, median double, mean double, std_pop double, min double, "
                                       "max double, q1 double, q3 double, lower double, upper double")


OUTLIER_FEATURES = ["base_price", "hours_main_story", "download_size_gb", "pssstore_stars_rating_count"]
OUTLIER_SCHEMA = ("feature string, stage string, min double, q1 double, median double, q3 double, max double, mean double, "
                  "std_pop double, lower double, upper double, outliers bigint, outlier_share double")


def outlier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Five-number summary, mean and spread before and after interquartile clipping."""
    ctx = CatalogContext(spark, folder)
    df = ctx.conformed("playtime", "reviews", "download_size", base_price=True).withColumns(FE.size_feature_columns())
    values = ctx.checkpoint(df.select(*[F.col(c).cast("double") for c in OUTLIER_FEATURES]))
    before = {c: s for c, s in PR.numeric_stats(values, OUTLIER_FEATURES).items() if s}
    if not before:
        return spark.createDataFrame([], OUTLIER_SCHEMA)
    bounds = {c: (F.lit(s["lower"]), F.lit(s["upper"])) for c, s in before.items()}
    after = PR.numeric_stats(values.select(*[F.when(F.col(c).isNotNull(), F.least(F.greatest(c, lower), upper)).alias(c)
                                             for c, (lower, upper) in bounds.items()]), list(before))
    outside = values.agg(*[F.count_if((F.col(c) < lower) | (F.col(c) > upper)).alias(c) for c, (lower, upper) in bounds.items()],
                         *[F.count(c).alias(f"{c}_n") for c in bounds]).first()
    rows = [(c, stage, *[stats[c][k] for k in ("min", "q1", "median", "q3", "max", "mean", "std_pop")], before[c]["lower"],
             before[c]["upper"], outside[c], outside[c] / outside[f"{c}_n"])
            for stage, stats in (("before", before), ("after", after)) for c in before]
    return spark.createDataFrame(rows, OUTLIER_SCHEMA)


def _stand_in(ctx: CatalogContext) -> DataFrame:
    df = _labels(ctx)
    return df.select("record_id", F.col("label").cast("int").alias("label"),
                     F.when(F.coalesce(F.col("base_price") >= 40, F.lit(False)), 1).otherwise(0).alias("prediction"))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support of a price-rule prediction of the 50% label."""
    return EV.classification_report(_stand_in(CatalogContext(spark, folder)), classes=["0", "1"])


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Actual against predicted counts of the price-rule prediction, with shares of each actual class."""
    return EV.confusion_matrix(_stand_in(CatalogContext(spark, folder)), [0, 1])


def _regression_stand_in(ctx: CatalogContext) -> DataFrame:
    d = ctx.discounts().where(F.col(T.days_col(50)).isNotNull())
    return d.select("record_id", F.col(T.days_col(50)).cast("double").alias("actual"),
                    F.coalesce(90 + 2 * F.col("base_price"), F.lit(180.0)).alias("predicted"))


def regression_report(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, RMSE and R² of a price-rule prediction of days to 50% off."""
    return EV.regression_report(_regression_stand_in(CatalogContext(spark, folder)))


def regression_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """The 50-bin residual histogram that goes with ``regression_report``."""
    return EV.residual_histogram(_regression_stand_in(CatalogContext(spark, folder)))


# ---- trained models ----

def _scoped_features(ctx: CatalogContext) -> DataFrame:
    return ctx.features.where(scope_condition("default", ctx.as_of))


def _with_split(ctx: CatalogContext, label: Column, known: Column | None = None) -> DataFrame:
    """In-scope feature rows whose label is known, with their split and (training rows) fold.

    The split and folds are taken from the rows' own labels, the same rows
    and labels ``split_train_test`` and ``stratified_folds`` rank.
    """
    df = _scoped_features(ctx).withColumn("label", label)
    df = ctx.checkpoint(df.where(F.col("label").isNotNull() if known is None else known))
    split = PR.split_train_test(df.select("record_id", "label"), "label", SEED)
    folds = PR.assign_folds(split.where(F.col("split") == "train").select("record_id", "label"), "label", SEED)
    return ctx.checkpoint(df.join(split.select("record_id", "split"), "record_id")
                          .join(folds.select("record_id", "fold"), "record_id", "left"))


def _binary_frame(ctx: CatalogContext) -> DataFrame:
    return _with_split(ctx, F.col(LABEL_50))


@dataclass
class Trained:
    """A tuned classifier, its rows with their split, and the scores of all candidates."""

    fitted: TR.FittedModel
    rows: DataFrame
    scores: list[dict]
    params: dict
    transform_features: Callable | None = None

    def predictions(self, split: str) -> DataFrame:
        """record_id, label and prediction of the rows of one split."""
        rows = self.rows.where(F.col("split") == split)
        pred = TR.predict(self.fitted, rows, ["record_id", "label"], self.transform_features)
        return pred if self.fitted.classes else pred.withColumns({c: F.col(c).cast("int") for c in ("label", "prediction")})

    def report(self) -> DataFrame:
        return EV.fit_report(self.predictions("train"), self.predictions("test"))


def _publish_report(ctx: CatalogContext, trained: Trained, name: str) -> None:
    """Write a model's test report to a new folder below ``reports/<name>``."""
    trained.report().write.parquet(new_output_dir(ctx.spark, f"reports/{name}"))


SMALL_FOREST_GRID = [{"num_trees": 100, "max_depth": 8, "min_leaf": 5}, {"num_trees": 100, "max_depth": 10, "min_leaf": 5}]


def _tuned_forest(df: DataFrame, feature_set: str, grid: list[dict], options: dict | None = None,
                  classes: list[str] | None = None) -> Trained:
    """The best class-balanced forest of ``grid`` by five-fold accuracy (weighted F1 for text classes), refitted."""
    roles, options = PR.FEATURE_SETS[feature_set], options or {}
    codes = {c: i for i, c in enumerate(classes)} if classes else None
    train = df.where(F.col("split") == "train")
    scores = FO.search(train, roles, grid, "label", options, label_codes=codes, score=FO.weighted_f1 if classes else FO.accuracy)
    best = min(scores, key=lambda s: (-s["mean_score"], s["num_trees"], s["max_depth"], s.get("min_split", 0), s["min_leaf"]))
    params = {k: best[k] for k in grid[0]}
    fitted = TR.fit_with_prep(train, roles, TR.rf_classifier, params, "label", options, label_codes=codes)
    return Trained(fitted, df, scores, params)


def _discount_forest(ctx: CatalogContext) -> Trained:
    return _tuned_forest(_binary_frame(ctx), "release_day", SMALL_FOREST_GRID)


def _wait_forest(ctx: CatalogContext, depth: int = 50, options: dict | None = None) -> Trained:
    wait = F.col(f"{T.days_col(depth)}_category")
    return _tuned_forest(_with_split(ctx, wait, known=wait.isin(*WAIT_CLASSES)), "engineered", SMALL_FOREST_GRID, options,
                         classes=WAIT_CLASSES)


def _model_folder(ctx: CatalogContext, name: str) -> str:
    return stable_dir(ctx.spark, f"models/{name}/{source_key(ctx.spark, ctx.inputs.folder)}")


def _save(ctx: CatalogContext, trained: Trained, name: str, path: str | None = None) -> str:
    path = path or f"{_model_folder(ctx, name)}/{uuid.uuid4().hex}"
    TR.save_fitted(trained.fitted, path)
    _publish_report(ctx, trained, name)
    return path


def _reloaded(ctx: CatalogContext, name: str, train: Callable[[CatalogContext], Trained]) -> TR.FittedModel:
    """The model of this crawl saved last; it is trained and saved first where there is none."""
    return TR.load_fitted(TR.latest_saved(_model_folder(ctx, name)) or _save(ctx, train(ctx), name))


def train_discount_classifier(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Class-balanced forest on the release-day features; test-set predictions.

    The model is saved for ``score_products``, with its test report.
    """
    ctx = CatalogContext(spark, folder)
    trained = _discount_forest(ctx)
    _save(ctx, trained, "discount_classifier", out_dir)
    return trained.predictions("test").select("record_id", "label", "prediction", F.col("_p1").alias("probability"))


FOREST_GRID = [{"num_trees": t, "max_depth": d, "min_split": s, "min_leaf": m}
               for t in (200, 300) for d in (8, 10, 12) for s in (10, 20) for m in (5, 10)]


def _searched_forest(ctx: CatalogContext, feature_set: str, grid: list[dict], name: str) -> Trained:
    """The best class-balanced forest of ``grid`` by five-fold accuracy, refitted and published.

    Ties go to the candidate with the smaller parameters.  The test report
    names them, and the importance of every input is kept for later jobs.
    """
    df, roles = _binary_frame(ctx), PR.FEATURE_SETS[feature_set]
    train = df.where(F.col("split") == "train")
    scores = FO.search(train, roles, grid, "label", {})
    best = min(scores, key=lambda s: (-s["mean_score"], *(s[k] for k in grid[0])))
    params = {k: best[k] for k in grid[0]}
    fitted = FO.fit_best(train, roles, params, "label", {})
    trained = Trained(fitted, df, scores, params)
    report = trained.report().withColumns({k: F.lit(str(v)) for k, v in params.items()})
    report.write.parquet(new_output_dir(ctx.spark, f"reports/{name}"))
    saved_at = time.time()
    importances = [(saved_at, feature, float(v)) for feature, v in zip(fitted.names, fitted.model.importances(len(fitted.names)))]
    (ctx.spark.createDataFrame(importances, "saved_at double, feature string, importance double").coalesce(1)
     .write.mode("append").parquet(f"{_model_folder(ctx, name)}/importances"))
    return trained


def _search_table(spark: SparkSession, trained: Trained, schema: str) -> DataFrame:
    """One row per candidate with its scores, the chosen one marked."""
    rows = [(*(s[k] for k in trained.params), s["mean_score"], s["std_score"], all(s[k] == v for k, v in trained.params.items()))
            for s in trained.scores]
    return spark.createDataFrame(rows, f"{schema}, mean_accuracy double, std_accuracy double, is_best boolean")


def grid_search_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold accuracy of the 24-candidate forest grid on the release-day features."""
    trained = _searched_forest(CatalogContext(spark, folder), "release_day", FOREST_GRID, "grid_search_forest")
    return _search_table(spark, trained, "num_trees int, max_depth int, min_split int, min_leaf int")


SAMPLED_FOREST_GRID = [
    {"num_trees": t, "max_depth": d, "min_split": s, "min_leaf": m, "max_features": f, "subsample": r}
    for t in (100, 150, 200) for d in (6, 8, 10) for s in (20, 30, 40) for m in (10, 15, 20)
    for f in ("sqrt", "log2", "0.6") for r in (0.7, 0.8, 0.9)]


def grid_search_sampled_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold accuracy of 729 forests that draw features and rows, on the engineered features."""
    trained = _searched_forest(CatalogContext(spark, folder), "engineered", SAMPLED_FOREST_GRID, "grid_search_sampled_forest")
    return _search_table(spark, trained, "num_trees int, max_depth int, min_split int, min_leaf int, max_features string, "
                                         "row_share double").drop("std_accuracy")


def feature_importance(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """The largest impurity importances of the forest that ``grid_search_forest`` chose, which is run first if it never was."""
    ctx = CatalogContext(spark, folder)
    path = f"{_model_folder(ctx, 'grid_search_forest')}/importances"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        _searched_forest(ctx, "release_day", FOREST_GRID, "grid_search_forest")
    saved = spark.read.parquet(path)
    latest = saved.where(F.col("saved_at") == saved.agg(F.max("saved_at")).first()[0])
    place = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
    return latest.select(place.alias("rank"), "feature", "importance").where(F.col("rank") <= k)


def _beside_forest(ctx: CatalogContext, trained: Trained) -> DataFrame:
    """A model's test report with ``forest_accuracy``, that of the saved discount classifier on the same test rows."""
    forest = Trained(_reloaded(ctx, "discount_classifier", _discount_forest), trained.rows, [], {})
    right = F.avg((F.col("label") == F.col("prediction")).cast("double"))
    return trained.report().withColumn("forest_accuracy", F.lit(forest.predictions("test").agg(right).first()[0]).cast("double"))


BOOSTING_SPACE = {"num_trees": [50, 100, 150, 200], "learning_rate": [0.01, 0.05, 0.1],
                  "max_depth": [2, 3, 4, 5], "subsample": [0.6, 0.7, 0.8]}


def _tuned_boosting(ctx: CatalogContext, candidates: int) -> Trained:
    df = _binary_frame(ctx)
    train, roles = df.where(F.col("split") == "train"), PR.FEATURE_SETS["release_day"]
    cands = [{**c, "validation_share": 0.1} for c in TR.sample_candidates(BOOSTING_SPACE, candidates, SEED)]
    scores = TR.cross_validate(train, roles, TR.gbt_classifier, cands, "label", {}, balanced=False)
    best = cands[max(range(len(scores)), key=lambda i: (scores[i]["mean_score"], -i))]
    fitted = TR.fit_with_prep(train, roles, TR.gbt_classifier, best, "label", {}, balanced=False)
    return Trained(fitted, df, scores, best)


def random_search_boosting(spark: SparkSession, folder: str, candidates: int = 50) -> DataFrame:
    """Seeded random search over boosted trees with 10% early-stopping holdout in every fit.

    The best candidate is fitted again on all training rows and its test report written, with the forest's accuracy.
    """
    ctx = CatalogContext(spark, folder)
    trained = _tuned_boosting(ctx, candidates)
    _beside_forest(ctx, trained).write.parquet(new_output_dir(spark, "reports/random_search_boosting"))
    rows = [(s["num_trees"], s["learning_rate"], s["max_depth"], s["subsample"], s["mean_score"],
             all(s[k] == v for k, v in trained.params.items())) for s in trained.scores]
    return spark.createDataFrame(rows, "num_trees int, learning_rate double, max_depth int, subsample double, "
                                       "mean_accuracy double, is_best boolean")


KERNEL_INPUT = {"scaler": "minmax", "clip": True, "encoder": "onehot"}
SVM_C = [0.1, 1.0, 10.0, 100.0]
SVM_GAMMA = ["scale", "auto", 0.001, 0.01, 0.1]


def _tuned_kernel_svm(ctx: CatalogContext) -> Trained:
    df = _binary_frame(ctx)
    train = df.where(F.col("split") == "train")
    roles = PR.FEATURE_SETS["engineered"]
    options = KERNEL_INPUT
    n = max(train.count(), 1)
    # every kernel width and C reads the same prepared rows
    prepared = [(ctx.checkpoint(tr), ctx.checkpoint(va)) for tr, va in TR.prepared_folds(train, roles, "label", options)]
    scores = []
    for gamma in SVM_GAMMA:
        # few solver steps rank the candidates; the best one is then fitted in full
        cands = [{"reg_param": 1.0 / (c * n), "C": c, "max_iter": 20} for c in SVM_C]
        found = TR.cross_validate(train, roles, TR.svm_classifier, cands, "label", options,
                                  transform_features=TR.rff_stage(gamma), prepared=prepared)
        scores += [{**s, "gamma": gamma} for s in found]
    best = max(scores, key=lambda s: s["mean_score"])
    hook = TR.rff_stage(best["gamma"])
    fitted = TR.fit_with_prep(train, roles, TR.svm_classifier, {"reg_param": best["reg_param"]}, "label", options,
                              transform_features=hook)
    return Trained(fitted, df, scores, {"C": best["C"], "gamma": best["gamma"]}, hook)


def kernel_svm_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced RBF-kernel SVM (random Fourier features + linear SVM) on engineered features; test-set predictions.

    The report written beside them names the best C and gamma, and the forest's accuracy.
    """
    ctx = CatalogContext(spark, folder)
    trained = _tuned_kernel_svm(ctx)
    report = _beside_forest(ctx, trained).withColumns({k: F.lit(str(v)) for k, v in trained.params.items()})
    report.write.parquet(new_output_dir(spark, "reports/kernel_svm_classifier"))
    return trained.predictions("test").select("record_id", "label", "prediction")


def train_wait_class_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced forest over the five wait classes to 50% off, tuned on weighted F1; saved with its test report."""
    ctx = CatalogContext(spark, folder)
    trained = _wait_forest(ctx)
    _save(ctx, trained, "wait_classifier")
    return trained.predictions("test").select("record_id", "label", "prediction")


def train_further_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Forests for 75% off within three years, 33% off within 0.6 years and the wait until 33% off; test-set predictions."""
    ctx = CatalogContext(spark, folder)
    options = {"clip": True}
    trained = {name: _tuned_forest(_with_split(ctx, F.col(name)), "engineered", SMALL_FOREST_GRID, options)
               for name in (T.label_name(75, "3"), T.label_name(33, "0_6"))}
    trained[f"{T.days_col(33)}_category"] = _wait_forest(ctx, 33, options)
    parts = []
    for name, model in trained.items():
        _publish_report(ctx, model, name)
        parts.append(model.predictions("test").select(F.lit(name).alias("target"), "record_id", F.col("label").cast("string"),
                                                      F.col("prediction").cast("string")))
    return reduce(DataFrame.unionByName, parts)


def evaluate_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Test scores and the gap between training and test accuracy of the forest, boosting, kernel and wait-class models."""
    ctx = CatalogContext(spark, folder)
    trained = {"forest": _discount_forest(ctx), "boosting": _tuned_boosting(ctx, 50), "svm": _tuned_kernel_svm(ctx),
               "wait_class": _wait_forest(ctx)}
    return reduce(DataFrame.unionByName, [model.report().select(F.lit(name).alias("model"), "*") for name, model in trained.items()])


def _days_predictions(ctx: CatalogContext) -> DataFrame:
    days = F.col(T.days_col(50)).cast("double")
    df = _scoped_features(ctx).withColumn("label", days).where(F.col("label").isNotNull())
    split = PR.split_train_test(df.select("record_id", "label"), "label", SEED, stratified=False)
    df = ctx.checkpoint(df.join(split.select("record_id", "split"), "record_id"))
    train, test = df.where(F.col("split") == "train"), df.where(F.col("split") == "test")
    roles = PR.FEATURE_SETS["engineered"]
    runs = {
        "linear_regression": (lambda p: LinearRegression(featuresCol="features", labelCol="_y", regParam=0.0),
                              {"scaler": "standard", "clip": True, "encoder": "onehot"}),
        "random_forest": (lambda p: RandomForestRegressor(featuresCol="features", labelCol="_y", numTrees=100, maxDepth=10,
                                                          featureSubsetStrategy="all", seed=SEED),
                          {"clip": True}),
    }
    out = None
    for name, (factory, options) in runs.items():
        fitted = TR.fit_with_prep(train, roles, factory, {}, "label", options, balanced=False)
        pred = TR.predict(fitted, test, ["record_id", "label"])
        part = pred.select(F.lit(name).alias("model"), "record_id", F.col("label").cast("int").alias("actual"),
                           F.col("prediction").alias("predicted"))
        out = part if out is None else out.unionByName(part)
    return ctx.checkpoint(out)


def _days_report(pred: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        EV.residual_report(pred.where(F.col("model") == name)).select(F.lit(name).alias("model"), "*")
        for name in ("linear_regression", "random_forest")])


def train_days_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares and a random forest for days to 50% off; test-set predictions of both, their error report written."""
    pred = _days_predictions(CatalogContext(spark, folder))
    _days_report(pred).write.parquet(new_output_dir(spark, "reports/days_regressors"))
    return pred


def evaluate_days_regressors(spark: SparkSession, folder: str) -> DataFrame:
    """Error metrics and 50-bin residual histogram of each regressor of ``train_days_regressor`` on its test rows."""
    return _days_report(_days_predictions(CatalogContext(spark, folder)))


def score_products(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Score every in-scope record with the saved discount classifier, labelled or not; the scores are written as a table."""
    ctx = CatalogContext(spark, folder)
    fitted = TR.load_fitted(model_dir) if model_dir else _reloaded(ctx, "discount_classifier", _discount_forest)
    pred = TR.predict(fitted, _scoped_features(ctx), ["record_id"])
    scores = pred.select("record_id", F.col("_p1").alias("probability"),
                         F.when(F.col("_p1") > 0.5, 1).otherwise(0).alias("prediction"))
    return materialize(spark, scores, "product_scores")


def recommend_waiting(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to buy or wait for 50% off, for every in-scope product whose first year has not decided it yet.

    Both saved models judge the same feature rows; missing features are
    imputed, so no product is left out.
    """
    ctx = CatalogContext(spark, folder)
    chance = _reloaded(ctx, "discount_classifier", _discount_forest)
    wait = _reloaded(ctx, "wait_classifier", _wait_forest)
    products = _scoped_features(ctx).where(F.col(LABEL_50).isNull())
    judged = TR.predict(chance, products, ["record_id", "game_name", "base_price"]).select(
        "record_id", "game_name", "base_price", F.col("_p1").alias("probability"))
    waits = TR.predict(wait, products, ["record_id"]).select("record_id", F.col("prediction").alias("wait_class"))
    half = F.col("base_price") * 0.5
    return judged.join(waits, "record_id").select(
        "record_id", "game_name", "base_price", "probability",
        F.when(F.col("probability") > 0.5, "wait").otherwise("buy").alias("advice"), "wait_class",
        half.alias("expected_price"), (F.col("base_price") - half).alias("saving"))


def compare_model_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and weighted scores across feature sets, scalers, clipping and encoders, and of other model families."""
    ctx = CatalogContext(spark, folder)
    df = _binary_frame(ctx)
    train, test = df.where(F.col("split") == "train"), df.where(F.col("split") == "test")
    params = SMALL_FOREST_GRID[0]
    variants = {
        "release_day": ("release_day", {}),
        "day_60": ("day_60", {}),
        "engineered": ("engineered", {}),
        "engineered_standard": ("engineered", {"scaler": "standard"}),
        "engineered_minmax": ("engineered", {"scaler": "minmax"}),
        "engineered_clipped": ("engineered", {"clip": True}),
        "engineered_clipped_onehot": ("engineered", {"clip": True, "encoder": "onehot"}),
    }
    preds = {}
    for name, (fs, options) in variants.items():
        fitted = TR.fit_with_prep(train, PR.FEATURE_SETS[fs], TR.rf_classifier, params, "label", options)
        preds[name] = TR.predict(fitted, test, ["record_id", "label"]).select(
            F.col("label").cast("int"), F.col("prediction").cast("int"))
    roles, hook = PR.FEATURE_SETS["engineered"], TR.rff_stage("scale")
    boosted = {"num_trees": 100, "learning_rate": 0.1, "max_depth": 4, "subsample": 0.8, "validation_share": 0.1}
    kernel = {"reg_param": 1.0 / max(train.count(), 1)}
    families = {
        "boosting": Trained(TR.fit_with_prep(train, roles, TR.gbt_classifier, boosted, "label", {}, balanced=False), df, [], boosted),
        "kernel_svm": Trained(TR.fit_with_prep(train, roles, TR.svm_classifier, kernel, "label", KERNEL_INPUT, transform_features=hook),
                              df, [], kernel, hook)}
    return EV.compare_runs(preds | {name: model.predictions("test").select("label", "prediction") for name, model in families.items()})


def prepare_design_matrix(spark: SparkSession, folder: str, feature_set: str = "engineered") -> DataFrame:
    """Model input by role for every labelled in-scope record, preprocessing fitted on training rows."""
    ctx = CatalogContext(spark, folder)
    df = _binary_frame(ctx)
    roles = PR.FEATURE_SETS[feature_set]
    prep = PR.fit_preprocessing(df.where(F.col("split") == "train"), roles, scaler="standard", clip=True)
    out, _ = PR.transform(df, prep, keep=["record_id", "label", "split"])
    return out
