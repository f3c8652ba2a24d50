"""Model evaluation on scored tables (``label``, ``prediction``): all exact aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs: ``label, prediction, n``."""
    return scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))


def accuracy_and_mse(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``n, accuracy, mse``."""
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
        F.avg(F.pow(F.col(label) - F.col(prediction), 2)).alias("mse"),
    )


def class_precision_recall(spark: SparkSession, confusion: DataFrame, classes: Sequence[float]) -> DataFrame:
    """Precision and recall of every listed class (a zero denominator gives 0).

    Computed from the margins of the confusion matrix, so the input is at most classes² rows.
    """
    margins = confusion.select(
        F.explode(F.array(
            F.struct(F.col("label").alias("c"), F.col("n").alias("actual"), F.lit(0).cast("bigint").alias("predicted"),
                     F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).alias("correct")),
            F.struct(F.col("prediction").alias("c"), F.lit(0).cast("bigint").alias("actual"), F.col("n").alias("predicted"),
                     F.lit(0).cast("bigint").alias("correct")),
        )).alias("m")).select("m.*")
    per_class = margins.groupBy("c").agg(F.sum("actual").alias("actual"), F.sum("predicted").alias("predicted"),
                                         F.sum("correct").alias("correct"))
    all_classes = spark.createDataFrame([(float(c),) for c in classes], "c double")
    joined = all_classes.join(per_class, "c", "left")

    def ratio(num: str, den: str):
        return F.coalesce(F.try_divide(F.col(num).cast("double"), F.col(den)), F.lit(0.0))

    return joined.select(F.col("c").alias("label"),
                         F.coalesce(ratio("correct", "predicted"), F.lit(0.0)).alias("precision"),
                         F.coalesce(ratio("correct", "actual"), F.lit(0.0)).alias("recall"))


def class_priors(df: DataFrame, by: Sequence[str] = (), label: str = "label") -> DataFrame:
    """Share of each class within each group of ``by``: ``*by, label, n, p``."""
    keys = list(by) or ["_all"]
    base = df if by else df.withColumn("_all", F.lit(0))
    counts = base.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("_total"))
    return counts.join(totals, keys).select(*by, label, "n", (F.col("n") / F.col("_total")).alias("p"))


def random_guess_accuracy(train_priors: DataFrame, eval_priors: DataFrame, label: str = "label") -> DataFrame:
    """Accuracy of guessing with training frequencies: ``Σ p_train · p_eval`` paired by label."""
    a = train_priors.select(label, F.col("p").alias("p_a"))
    b = eval_priors.select(label, F.col("p").alias("p_b"))
    return a.join(b, label).agg(F.coalesce(F.sum(F.col("p_a") * F.col("p_b")), F.lit(0.0)).alias("accuracy"))
