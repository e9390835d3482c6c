"""Model quality metrics with late-arriving ground truth labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, desc, isnotnull, isnull

from tillhouse.functions.times import HOUR, window_start
from tillhouse.functions.totals import sum_if, sum_columns
from tillhouse.monitoring.classification import (
    CONFUSION_COLUMNS,
    confusion_counts,
    with_classification_metrics,
)
from tillhouse.monitoring.windows import explode_windows
from tillhouse.operators.keyed import top_per_key
from tillhouse.plans.app_orders import DELETE
from tillhouse.plans.silver import is_return
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import materialise
from tillhouse.sources.tables import AppendTable
from tillhouse.streaming.flows import Flow, Source

_WINDOW_KEY = ["granularity", "window_start", "model_id"]
_REVISION_COLUMNS = ("labels_added", "labels_changed")


class RevisedModelQuality:
    """Confusion counts per hour, day and model, updated with order outcomes from the app's CDC log.

    An order's outcome comes from its status with the highest `change_id`. Each micro-batch retracts
    the previous counts for its orders' predictions and adds them back under the new label, so only
    the affected windows are rewritten. Late outcomes are never dropped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.metrics = KeyedTable(spark, f"{path}/metrics", _WINDOW_KEY)
        self.outcomes = KeyedTable(
            spark, f"{path}/outcomes", ["order_id"], _get_latest_outcomes
        )
        self._scorings = AppendTable(spark, f"{path}/scorings")

    def load_once(self, inference_log: DataFrame) -> None:
        """Initialise prediction counts and metrics from an inference log and its labels, if absent."""
        hour = window_start(col("order_ts"), HOUR).alias("hour")
        predictions = inference_log.filter(isnotnull("order_ts"))
        predictions = predictions.groupBy(
            "order_id", hour, "model_id", "prediction_label", "label"
        )
        self._scorings.create_if_absent(predictions.agg(count("*").alias("scorings")))
        prediction_counts = self._scorings.read().withColumn("outcome", col("label"))
        self.metrics.create_if_absent(
            with_classification_metrics(
                _aggregate_confusion_counts(prediction_counts, col("scorings"))
            )
        )

    def update(self, change_log: Source) -> None:
        status_changes = change_log.stream().filter(
            isnotnull("order_status") & (col("change_op") != DELETE)
        )
        outcomes = status_changes.select(
            "order_id", "change_id", is_return().cast("int").alias("outcome")
        )
        Flow(outcomes, self.outcomes, self._apply).run()

    def read(self) -> DataFrame:
        """Return the metrics, with counts of the labels added and changed by outcomes."""
        metrics = self.metrics.read()
        return metrics.select(
            *metrics.drop(*_REVISION_COLUMNS).columns, *_REVISION_COLUMNS
        )

    def _apply(self, outcomes: DataFrame, version: int) -> None:
        outcomes = materialise(_get_latest_outcomes(outcomes), "outcomes")
        # Commit metrics first: they need the previous outcomes, and the outcomes commit ends the batch.
        if not self.metrics.has_version(version):
            deltas = materialise(self._deltas(outcomes), "revisions")
            affected_windows = (
                self.metrics.read(only=deltas).select(deltas.columns).union(deltas)
            )
            updated_counts = affected_windows.groupBy(_WINDOW_KEY).agg(
                *sum_columns(*CONFUSION_COLUMNS, *_REVISION_COLUMNS)
            )
            self.metrics.merge(with_classification_metrics(updated_counts), version)
        self.outcomes.merge(outcomes, version)

    def _deltas(self, outcomes: DataFrame) -> DataFrame:
        existing_outcomes = (
            self.outcomes.read(only=outcomes)
            if self.outcomes.versions()
            else outcomes.limit(0)
        )
        joined = outcomes.join(
            existing_outcomes.toDF("order_id", "known_at", "known"), "order_id", "left"
        )
        is_revision = (col("change_id") > col("known_at")) & (
            col("outcome") != col("known")
        )
        new_or_changed = joined.filter(isnull("known") | is_revision)
        signed_outcomes = new_or_changed.selectExpr(
            "order_id", "stack(2, 1, outcome, -1, known) AS (sign, outcome)"
        )
        affected_predictions = self._scorings.read().join(signed_outcomes, "order_id")
        affected_predictions = affected_predictions.withColumn(
            "outcome", coalesce("outcome", "label")
        )
        return _aggregate_confusion_counts(
            affected_predictions, col("sign") * col("scorings")
        )


def _get_latest_outcomes(outcomes: DataFrame) -> DataFrame:
    return top_per_key(outcomes, ["order_id"], [desc("change_id")])


def _aggregate_confusion_counts(predictions: DataFrame, weight: Column) -> DataFrame:
    windows = predictions.select("*", explode_windows(col("hour"))).groupBy(_WINDOW_KEY)
    return windows.agg(
        *confusion_counts("prediction_label", "outcome", weight),
        sum_if(isnull("label") & isnotnull("outcome"), weight).alias("labels_added"),
        sum_if(col("label") != col("outcome"), weight).alias("labels_changed"),
    )
