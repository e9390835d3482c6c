"""Queries that train, monitor and compare return models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillhouse.jobs.training import train_and_score
from tillhouse.monitoring import scores
from tillhouse.monitoring.definitions import INFERENCE_CORE_METRICS, INFERENCE_WINDOWS
from tillhouse.monitoring.window_monitor import WHOLE_TABLE, MetricConfig, WindowMonitor
from tillhouse.plans import return_model
from tillhouse.plans.predictions import return_predictions
from tillhouse.queries.common import clean_lines, stored
from tillhouse.sources.inputs import open_input, read_input
from tillhouse.sources.schemas import INFERENCE_LOG
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.streaming.late_labels import RevisedModelQuality
from tillhouse.streaming.live_metrics import build_live_model_quality

_WINDOW = ("granularity", "window_start", "model_id")


def return_inference_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 of return predictions over time.

    One row per model and hourly or daily window. The refresh also writes label and prediction drift.
    """
    predictions = stored(
        return_predictions(clean_lines(spark, data_dir)), "return_predictions"
    )
    monitor = _create_inference_monitor(spark, INFERENCE_CORE_METRICS)
    monitor.refresh(predictions)
    quality = monitor.profile_metrics.read().filter(col("column_name") == WHOLE_TABLE)
    return quality.select(*_WINDOW, *"tp fp tn fn accuracy precision recall f1".split())


def inference_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's score, prediction and label drift between consecutive windows.

    Scores can drift long before labels arrive to reveal a change in quality. Deltas compare means,
    and `score_ks` compares the full score distributions.
    """
    metric_config = MetricConfig(
        drift=("label", "prediction_label", "prediction_score")
    )
    monitor = _create_inference_monitor(spark, metric_config)
    monitor.absorb(read_input(spark, data_dir, "scoring_log"))

    def pivot_metric(metric: str, column: str) -> Column:
        return F.max(when(col("column_name") == column, col(metric)))

    return (
        monitor.drift_metrics.read()
        .groupBy(*_WINDOW, "prev_window_start", "count_delta")
        .agg(
            pivot_metric("mean_delta", column="label").alias("label_delta"),
            pivot_metric("mean_delta", column="prediction_label").alias(
                "prediction_delta"
            ),
            pivot_metric("mean_delta", column="prediction_score").alias("score_delta"),
            pivot_metric("ks", column="prediction_score").alias("score_ks"),
        )
    )


def stream_inference_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scoring log to compute confusion counts and quality metrics per model and window.

    Rows with an unknown label or prediction are `unjudged`. Late rows update their own hour and day.
    """
    live_quality = build_live_model_quality(
        spark, new_scratch_path(spark, "model_quality")
    )
    live_quality.update(open_input(spark, data_dir, "scoring_log"))
    return live_quality.read()


def inference_late_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's quality over time, revised with late labels from app orders.

    An order's latest logged status relabels all of its predictions in their original windows.
    """
    quality = RevisedModelQuality(spark, new_scratch_path(spark, "revised_quality"))
    quality.load_once(read_input(spark, data_dir, "scoring_log"))
    quality.update(open_input(spark, data_dir, "app_order_changes"))
    return quality.read()


def model_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well each logged model's scores rank and fit the true labels.

    Reports exact ROC AUC, Brier score and log loss, all of which are threshold-independent.
    """
    return scores.ranking_metrics(read_input(spark, data_dir, "scoring_log"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's precision, recall and F1 at every threshold and flag the best.

    Thresholds run from 0 to 100 percent. The best maximises F1; ties go to the lowest threshold.
    """
    return scores.threshold_sweep(read_input(spark, data_dir, "scoring_log"))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a monotonic map from scores to observed return rates for each logged model.

    The map is an isotonic regression of the labels, so calibrated scores estimate probabilities.
    """
    calibration_maps = scores.calibration_map(
        read_input(spark, data_dir, "scoring_log")
    )
    return stored(calibration_maps, "calibration_maps").read()


def return_model_train(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 1, 5)
) -> DataFrame:
    """Train on lines before `cutoff` and predict return probabilities for those at or after it.

    The model is saved and then reloaded for scoring. The output follows the inference log
    schema.
    """
    lines = clean_lines(spark, data_dir).select(*return_model.REQUIRED_LINE_COLUMNS)
    path = new_scratch_path(spark, "return_model")
    return train_and_score(stored(lines, "orders_silver").read(), cutoff, path)


def _create_inference_monitor(
    spark: SparkSession, cover: MetricConfig
) -> WindowMonitor:
    path = new_scratch_path(spark, "inference_monitor")
    return WindowMonitor(spark, path, INFERENCE_LOG, INFERENCE_WINDOWS, cover)
