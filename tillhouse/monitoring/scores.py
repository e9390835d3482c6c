"""Evaluate the prediction scores in an inference log against ground-truth labels.

The log is first aggregated into a histogram per model, and nothing else is shuffled. Scores are
probabilities with four decimal places, so each model's histogram has at most 10,001 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc_nulls_last,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    row_number,
    sequence,
)
from pyspark.sql.types import DoubleType

from tillhouse.functions.statistics import safe_divide
from tillhouse.functions.totals import sum_if, sum_columns
from tillhouse.monitoring.classification import with_classification_metrics
from tillhouse.sources.schemas import with_columns

# Scores are clipped to [epsilon, 1 - epsilon] so one wrong prediction can't make log loss infinite.
LOG_LOSS_EPSILON = 1e-4


def score_histogram(inference_log: DataFrame) -> DataFrame:
    """Count labelled rows (`scored`) and `positives` per model and score."""
    return (
        _filter_labelled_scores(inference_log)
        .groupBy("model_id", "prediction_score")
        .agg(*_label_counts())
    )


def ranking_metrics(inference_log: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC, Brier score and log loss for each model."""
    score = col("prediction_score").cast("double")
    positives = col("positives")
    negatives = _negative_count()
    cumulative_window = Window.partitionBy("model_id").orderBy("prediction_score")
    negatives_below = F.sum(negatives).over(cumulative_window) - negatives / 2
    clipped_score = least(
        greatest(score, lit(LOG_LOSS_EPSILON)), lit(1 - LOG_LOSS_EPSILON)
    )

    def mean_loss(positive_loss: Column, negative_loss: Column) -> Column:
        return F.sum(positives * positive_loss + negatives * negative_loss) / F.sum(
            "scored"
        )

    num_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        score_histogram(inference_log)
        .withColumn("outranked", negatives_below)
        .groupBy("model_id")
        .agg(
            *sum_columns("scored", "positives"),
            safe_divide(F.sum(positives * col("outranked")), num_pairs).alias(
                "roc_auc"
            ),
            mean_loss((1 - score) ** 2, score**2).alias("brier"),
            mean_loss(-log(clipped_score), -log(1 - clipped_score)).alias("log_loss"),
        )
    )


def threshold_sweep(inference_log: DataFrame) -> DataFrame:
    """Compute classification metrics at thresholds 0%, 1%, ... 100% and flag each model's best F1.

    Scores strictly above the threshold are predicted positive.
    """
    # Bucket scores by the number of thresholds they exceed, giving at most 102 buckets per model.
    score_bucket = greatest(
        least(ceil(col("prediction_score") * 100), lit(101)), lit(0)
    )
    predicted_positive = col("threshold_pct") < col("exceeded")
    counts = (
        _filter_labelled_scores(inference_log)
        .groupBy("model_id", score_bucket.alias("exceeded"))
        .agg(*_label_counts())
        .withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy("model_id", "threshold_pct")
        .agg(
            sum_if(predicted_positive, "positives").alias("tp"),
            sum_if(predicted_positive, _negative_count()).alias("fp"),
            sum_if(~predicted_positive, "positives").alias("fn"),
            sum_if(~predicted_positive, _negative_count()).alias("tn"),
        )
    )
    f1_window = Window.partitionBy("model_id").orderBy(
        desc_nulls_last("f1"), "threshold_pct"
    )
    return with_classification_metrics(counts).select(
        *"model_id threshold_pct tp fp fn precision recall f1".split(),
        (row_number().over(f1_window) == 1).alias("is_best"),
    )


def calibration_map(inference_log: DataFrame) -> DataFrame:
    """Return the score histogram with a `calibrated` probability fitted by isotonic regression."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def pool_adjacent_violators(histogram):
        import pyarrow as pa

        histogram = histogram.sort_by("prediction_score")
        pools = []
        for positives, num_rows in zip(
            histogram["positives"].to_pylist(), histogram["scored"].to_pylist()
        ):
            num_scores = 1
            while pools and pools[-1][0] * num_rows >= positives * pools[-1][1]:
                prev_positives, prev_rows, prev_scores = pools.pop()
                positives, num_rows, num_scores = (
                    positives + prev_positives,
                    num_rows + prev_rows,
                    num_scores + prev_scores,
                )
            pools.append((positives, num_rows, num_scores))
        rates = [
            positives / num_rows
            for positives, num_rows, num_scores in pools
            for _ in range(num_scores)
        ]
        return histogram.append_column("calibrated", pa.array(rates, pa.float64()))

    histogram = score_histogram(inference_log)
    schema = with_columns(histogram.schema, calibrated=DoubleType())
    return histogram.groupBy("model_id").applyInArrow(pool_adjacent_violators, schema)


def _filter_labelled_scores(inference_log: DataFrame) -> DataFrame:
    return inference_log.filter(col("label").isin(0, 1) & isnotnull("prediction_score"))


def _label_counts() -> list[Column]:
    return [count("*").alias("scored"), F.sum("label").alias("positives")]


def _negative_count() -> Column:
    return col("scored") - col("positives")
