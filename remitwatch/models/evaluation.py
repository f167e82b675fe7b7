"""Model evaluation: confusion matrices, F1 scores, cross-validation and flag rates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.numbers import coalesce_zero, rate, safe_ratio
from remitwatch.models.risk_forest import RiskForest
from remitwatch.operators.joins import union_all
from remitwatch.operators.ordering import add_global_row_number, row_number_by_label
from remitwatch.policy import RISK_LABELS
from remitwatch.session import run_concurrently
from remitwatch.sources.scratch import materialize, create_scratch_folder

FOLDS = 5

_COUNT_COLUMNS = ("support", "predicted_count", "correct_count")
_METRIC_COLUMNS = ("precision", "recall", "f1")


def flag_rate(
    scored: DataFrame, group_by: Sequence[Column | str] = (), *extra_aggs: Column
) -> DataFrame:
    """Return the payment count, outlier count and flag rate, overall or per group."""
    flagged_count = F.count_if("is_outlier")
    return scored.groupBy(*group_by).agg(
        F.count("*").alias("payment_count"),
        flagged_count.alias("flagged_count"),
        rate(flagged_count, F.count("*")).alias("flag_rate"),
        *extra_aggs,
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count vendors for each (``risk_label``, ``predicted_label``) pair, including pairs with no vendors."""
    actual = F.col("risk_label")
    predicted = F.col("predicted_label")
    cells = [
        F.struct(
            F.lit(true_label).alias("true_label"),
            F.lit(predicted_label).alias("predicted_label"),
            F.count_if((actual == true_label) & (predicted == predicted_label)).alias(
                "vendor_count"
            ),
            F.count_if(actual == true_label).alias("true_total"),
        )
        for true_label in RISK_LABELS
        for predicted_label in RISK_LABELS
    ]
    return predictions.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def per_class_metrics(confusion: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return counts, precision, recall and F1 for each class seen as a true or predicted label. 0/0 is treated as 0."""
    is_true = F.col("scope") == F.col("true_label")
    is_predicted = F.col("scope") == F.col("predicted_label")
    counts = [
        coalesce_zero(F.sum(F.when(condition, F.col("vendor_count")))).alias(name)
        for name, condition in zip(
            _COUNT_COLUMNS, (is_true, is_predicted, is_true & is_predicted), strict=True
        )
    ]
    support, predicted, correct = map(F.col, _COUNT_COLUMNS)
    divisors = (predicted, support, (support + predicted) / 2)
    return (
        confusion.filter(F.col("vendor_count") > 0)
        .withColumn(
            "scope",
            F.explode(F.array_distinct(F.array("true_label", "predicted_label"))),
        )
        .groupBy(*group_by, "scope")
        .agg(*counts)
        .withColumns(
            {
                name: coalesce_zero(safe_ratio(correct, divisor))
                for name, divisor in zip(_METRIC_COLUMNS, divisors, strict=True)
            }
        )
    )


def macro_f1(confusion: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the unweighted mean of the per-class F1 scores, which MLlib's evaluator does not provide."""
    return (
        per_class_metrics(confusion, group_by)
        .groupBy(*group_by)
        .agg(F.avg("f1").alias("f1_macro"))
    )


def classification_report(confusion: DataFrame) -> DataFrame:
    """Return ``per_class_metrics`` plus rows for the macro average, weighted average and accuracy."""
    aggregators = {
        "macro": F.avg,
        "weighted": lambda name: safe_ratio(
            F.sum(F.col(name) * F.col("support")), F.sum("support")
        ),
        "accuracy": lambda _: safe_ratio(F.sum("correct_count"), F.sum("support")),
    }
    overall = [
        F.struct(
            F.lit(scope).alias("scope"),
            *(coalesce_zero(F.sum(name)).alias(name) for name in _COUNT_COLUMNS),
            *(coalesce_zero(aggregate(name)).alias(name) for name in _METRIC_COLUMNS),
        )
        for scope, aggregate in aggregators.items()
    ]
    class_metrics = per_class_metrics(confusion)
    return class_metrics.unionByName(
        class_metrics.agg(F.array(*overall).alias("overall")).select(
            F.inline("overall")
        )
    )


def assign_stratified_folds(examples: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add a ``fold`` column, assigned round-robin within each class in vendor id order."""
    numbered = add_global_row_number(examples, ["risk_label", "vendor_id"], "fold")
    index_in_class = (
        row_number_by_label(numbered, "fold", "risk_label", RISK_LABELS) - 1
    )
    return numbered.withColumn("fold", (index_in_class % num_folds).cast("int"))


def cross_validate(
    examples: DataFrame, num_folds: int = FOLDS, parallel_fits: int | None = None
) -> DataFrame:
    """Run stratified k-fold cross-validation and return each fold's train and test sizes and macro F1.

    Each forest is fitted on the remaining folds with its own class weights. Every running fit caches its training set,
    so by default concurrency is limited by executor storage memory.
    """
    spark = examples.sparkSession
    with_folds = materialize(assign_stratified_folds(examples, num_folds))

    def evaluate_fold(fold: int) -> DataFrame:
        forest = RiskForest.fit(
            with_folds.filter(F.col("fold") != fold),
            create_scratch_folder(spark, "fold"),
        )
        confusion = confusion_matrix(
            forest.predict(with_folds.filter(F.col("fold") == fold))
        )
        return materialize(confusion.withColumn("fold", F.lit(fold)))

    total_count = with_folds.count()
    confusions = union_all(
        run_concurrently(
            spark,
            [partial(evaluate_fold, fold) for fold in range(num_folds)],
            parallel_fits,
        )
    )
    vendor_count = F.col("vendor_count")
    fold_sizes = confusions.groupBy("fold").agg(
        (total_count - F.sum(vendor_count)).alias("train_count"),
        F.sum(vendor_count).alias("test_count"),
        *(
            F.sum(F.when(F.col("true_label") == label, vendor_count)).alias(
                f"test_{label}"
            )
            for label in RISK_LABELS
        ),
    )
    scores = macro_f1(confusions, ["fold"])
    return fold_sizes.join(scores, "fold", "left").withColumn(
        "mean_f1_macro", scores.agg(F.avg("f1_macro")).scalar()
    )
