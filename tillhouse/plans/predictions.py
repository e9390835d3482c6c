"""Product return predictions for clean order lines, in the inference log schema."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from tillhouse.plans.silver import is_return

BASELINE_MODEL_ID = "modelo_devolucion_v1"
DECISION_THRESHOLD = Decimal("0.5")

# Mock model parameters: the base score for a sale, the increment for a return, and the noise range.
BASE_SCORE = Decimal("0.08")
RETURN_BONUS = Decimal("0.55")
NOISE_WIDTH = Decimal("0.4")
NOISE_STEPS = 1000


def inference_log(lines: DataFrame, model_id: str, score: Column) -> DataFrame:
    """Build an inference log with each line's score, predicted class and ground-truth label."""
    scored_df = lines.select(
        "order_id",
        "order_ts",
        lit(model_id).alias("model_id"),
        is_return().cast("int").alias("label"),
        score.alias("prediction_score"),
    )
    is_predicted_return = col("prediction_score") > DECISION_THRESHOLD
    return scored_df.withColumn("prediction_label", is_predicted_return.cast("int"))


def return_predictions(lines: DataFrame) -> DataFrame:
    """Build the inference log of a mock model with good but imperfect scores for monitoring.

    The model deliberately leaks the true label and adds noise from a hash of the line id, so its
    scores are deterministic. For a trained model, see `return_model`.
    """
    noise = pmod(F.hash("order_id"), NOISE_STEPS) * (NOISE_WIDTH / NOISE_STEPS)
    min_score = BASE_SCORE - NOISE_WIDTH / 2
    score = when(is_return(), min_score + RETURN_BONUS).otherwise(min_score) + noise
    clipped_score = when(score < 0, 0).when(score > 1, 1).otherwise(score)
    return inference_log(lines, BASELINE_MODEL_ID, clipped_score.cast("decimal(19,4)"))
