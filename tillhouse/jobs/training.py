"""Train and save the return classifier, and log its predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.times import time_literal
from tillhouse.plans import return_model
from tillhouse.plans.return_model import ReturnModel
from tillhouse.sources.tables import SnapshotTable


def save_model(model: ReturnModel, path: str) -> None:
    table = SnapshotTable(model.weights.sparkSession, path)
    table.replace(model.weights, note={"intercept": model.intercept})


def load_model(spark: SparkSession, path: str) -> ReturnModel:
    """Load the most recently saved model."""
    table = SnapshotTable(spark, path)
    return ReturnModel(table.note()["intercept"], table.read())


def train_and_score(lines_df: DataFrame, cutoff: datetime, path: str) -> DataFrame:
    """Train on cleaned order lines before `cutoff` and score later ones with the saved model.

    Writes the model to `<path>/model` and the inference log to `<path>/log`, and returns the log.
    """
    spark = lines_df.sparkSession
    before_cutoff = col("order_ts") < time_literal(cutoff)
    save_model(return_model.train(lines_df.filter(before_cutoff)), f"{path}/model")
    inference_log = SnapshotTable(spark, f"{path}/log")
    inference_log.replace(
        return_model.score(
            lines_df.filter(~before_cutoff), load_model(spark, f"{path}/model")
        )
    )
    return inference_log.read()
