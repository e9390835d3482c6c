"""A naive Bayes classifier that predicts returns from a line's category, channel and discount.

Training only aggregates counts, so it is deterministic and takes one pass with a tiny shuffle.
The model is a plain table of weights that sum to the log-odds.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    lit,
    log,
    when,
    zeroifnull,
)

from tillhouse.functions.rows import explode_variants
from tillhouse.functions.text import top_category
from tillhouse.operators.joins import left_join
from tillhouse.plans.predictions import inference_log
from tillhouse.plans.silver import is_return
from tillhouse.sources.scratch import materialise

MODEL_ID = "modelo_devolucion_v2"
REQUIRED_LINE_COLUMNS = tuple(
    "order_id order_ts order_status item_category sales_channel order_discount".split()
)

# Additive smoothing: each feature value gets this many pseudo-returns, plus pseudo-sales at the
# overall ratio, so that rare values stay close to the overall return rate.
PRIOR_RETURNS = 1.0


class ReturnModel(NamedTuple):
    """The prior log-odds of a return, and an additive `weight` per `feature` and `value`."""

    intercept: float
    weights: DataFrame


def features() -> dict[str, Column]:
    """Return the feature expressions, which use only data available at the time of sale."""
    return {
        "category": coalesce(top_category(col("item_category")), lit("")),
        "channel": coalesce("sales_channel", lit("")),
        "pricing": when(col("order_discount") > 0, "discounted").otherwise("full"),
    }


def train(lines: DataFrame) -> ReturnModel:
    feature_values = explode_variants(
        {"feature": lit(name), "value": value} for name, value in features().items()
    )
    counts = (
        lines.select(feature_values, is_return().alias("returned"))
        .groupBy("feature", "value")
        .agg(
            count_if("returned").alias("returns"),
            count_if(~col("returned")).alias("sales"),
        )
    )
    counts = materialise(counts, "feature-counts")
    # Each line is counted once per feature, which scales both totals and does not affect the odds.
    returns, sales = counts.agg(F.sum("returns"), F.sum("sales")).first()
    prior_odds = ((returns or 0) + 1) / ((sales or 0) + 1)
    value_odds = (col("returns") + PRIOR_RETURNS) / (
        col("sales") + PRIOR_RETURNS / prior_odds
    )
    weights = counts.select(
        "feature", "value", log(value_odds / prior_odds).alias("weight")
    )
    return ReturnModel(math.log(prior_odds), weights)


def score(lines: DataFrame, model: ReturnModel) -> DataFrame:
    """Score order lines and return the inference log. Unseen feature values get zero weight."""
    weights = {
        name: model.weights.filter(col("feature") == name)
        .select("value", "weight")
        .toDF(name, f"{name}_weight")
        for name in features()
    }
    lines_with_weights = left_join(
        lines.withColumns(features()), weights, "many_to_one"
    )
    log_odds = sum(
        (zeroifnull(f"{name}_weight") for name in weights), lit(model.intercept)
    )
    return inference_log(lines_with_weights, MODEL_ID, 1 / (1 + exp(-log_odds)))
