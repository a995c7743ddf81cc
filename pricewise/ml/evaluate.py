"""Evaluation tables for any prediction table: reports, confusion matrices, regressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.functions.stats import scalars
from pricewise.operators.reports import histogram


def _div(a, b):
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def _row(i: int, name: str, p: str, r: str, f: str):
    return F.struct(F.lit(i).alias("_i"), F.lit(name).alias("class"), F.col(p).alias("precision"),
                    F.col(r).alias("recall"), F.col(f).alias("f1"), F.col("n").cast("bigint").alias("support"))


def classification_report(pred: DataFrame, label: str = "label", prediction: str = "prediction",
                          classes: Sequence | None = None) -> DataFrame:
    """Per class precision, recall, F1 and support; macro and weighted means; accuracy.

    Output columns: class, precision, recall, f1, support.  A 0/0 ratio is 0.
    """
    spark = pred.sparkSession
    cells = pred.groupBy(F.col(label).cast("string").alias("a"), F.col(prediction).cast("string").alias("p")).agg(
        F.count(F.lit(1)).alias("n"))
    if classes is None:
        classes = sorted({r["a"] for r in cells.select("a").distinct().collect()}
                         | {r["p"] for r in cells.select("p").distinct().collect()} - {None})
    classes = [str(c) for c in classes]
    frame = spark.createDataFrame([(c, i) for i, c in enumerate(classes)], "class string, _i int")
    tp = cells.where(F.col("a") == F.col("p")).select(F.col("a").alias("class"), F.col("n").alias("tp"))
    support = cells.groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("support"))
    predicted = cells.groupBy(F.col("p").alias("class")).agg(F.sum("n").alias("predicted"))
    per = (frame.join(tp, "class", "left").join(support, "class", "left").join(predicted, "class", "left")
           .fillna(0, ["tp", "support", "predicted"])
           .withColumn("precision", _div(F.col("tp"), F.col("predicted")))
           .withColumn("recall", _div(F.col("tp"), F.col("support")))
           .withColumn("f1", _div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))))
    total = per.agg(F.sum("support").alias("n"), F.sum("tp").alias("tp"),
                    F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                    _div(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
                    _div(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
                    _div(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"))
    rows = per.select("_i", "class", "precision", "recall", "f1", F.col("support").cast("bigint"))
    summary = total.select(F.inline(F.array(
        F.struct(F.lit(1000).alias("_i"), F.lit("accuracy").alias("class"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), _div(F.col("tp"), F.col("n")).alias("f1"),
                 F.col("n").cast("bigint").alias("support")),
        _row(1001, "macro avg", "mp", "mr", "mf"), _row(1002, "weighted avg", "wp", "wr", "wf"))))
    return rows.unionByName(summary).orderBy("_i").drop("_i")


def confusion_matrix(pred: DataFrame, classes: Sequence, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Count per (actual, predicted) over a fixed class list, with the share of the actual class."""
    spark = pred.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    counts = pred.groupBy(F.col(label).cast("int").alias("actual"), F.col(prediction).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    out = grid.join(counts, ["actual", "predicted"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    return out.withColumn("share", F.try_divide(F.col("count"), F.sum("count").over(Window.partitionBy("actual")).cast("double")))


def regression_report(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n, MAE, RMSE and R² (null when the actual values do not vary)."""
    r = F.col(actual) - F.col(predicted)
    total_ss = F.var_pop(actual) * F.count(F.lit(1))
    return pred.agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(r)).alias("mae"), F.sqrt(F.avg(r * r)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(r * r), total_ss)).alias("r2"))


def residual_histogram(pred: DataFrame, actual: str = "actual", predicted: str = "predicted", bins: int = 50) -> DataFrame:
    return histogram(pred.withColumn("_residual", F.col(actual) - F.col(predicted)), "residual", "_residual", bins)


OVERFITTING_GAP = 0.2


def fit_report(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test scores per class with the accuracy on training and test rows, and whether the gap between them is too wide.

    Both tables hold ``label`` and ``prediction``.
    """
    right = F.col("label").cast("string") == F.col("prediction").cast("string")
    shares = [rows.agg(F.avg(right.cast("double"))).first()[0] for rows in (train, test)]
    on_train, on_test = (F.lit(s).cast("double") for s in shares)
    return (classification_report(test).where(F.col("class") != "accuracy")
            .withColumns({"train_accuracy": on_train, "test_accuracy": on_test, "gap": on_train - on_test,
                          "overfitting": on_train - on_test > OVERFITTING_GAP}))


def residual_report(pred: DataFrame) -> DataFrame:
    """Residual histogram of ``actual`` and ``predicted``, each bin with the error metrics of all rows."""
    bins = residual_histogram(pred).select("bin", "lower", "upper", "count")
    return bins.withColumns(scalars(regression_report(pred)))


def compare_runs(preds: dict[str, DataFrame], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy and weighted precision, recall and F1 for several named runs."""
    spark: SparkSession | None = None
    out = None
    for name, pred in preds.items():
        spark = pred.sparkSession
        rep = classification_report(pred, label, prediction)
        row = rep.groupBy().agg(
            F.max(F.when(F.col("class") == "accuracy", F.col("f1"))).alias("accuracy"),
            F.max(F.when(F.col("class") == "weighted avg", F.col("precision"))).alias("weighted_precision"),
            F.max(F.when(F.col("class") == "weighted avg", F.col("recall"))).alias("weighted_recall"),
            F.max(F.when(F.col("class") == "weighted avg", F.col("f1"))).alias("weighted_f1")).withColumn("run", F.lit(name))
        out = row if out is None else out.unionByName(row)
    return out.select("run", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1")
