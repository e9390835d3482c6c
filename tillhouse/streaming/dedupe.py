"""Streaming deduplication of cleaned order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType

from tillhouse.functions.rows import FINGERPRINT_TYPE, fingerprint
from tillhouse.operators.joins import anti_join_known_keys
from tillhouse.plans.silver import clean_orders
from tillhouse.sources.daily_table import (
    DailyTable,
    to_day_partition,
    collect_distinct_days,
)
from tillhouse.sources.schemas import ORDERS_SILVER, with_columns
from tillhouse.sources.scratch import materialise
from tillhouse.streaming.flows import Flow, Source


class DeduplicatedLines:
    """A table of cleaned order lines without exact duplicates. Corrections differ and are kept.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the state. The table itself
    serves as the state: each batch is anti-joined with the stored fingerprints for its order days.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = with_columns(
            ORDERS_SILVER, day=IntegerType(), fingerprint=FINGERPRINT_TYPE
        )
        self.table = DailyTable(spark, path, schema)

    def update(self, raw_orders: Source) -> None:
        Flow(clean_orders(raw_orders.stream()), self.table, self._commit).run()

    def read(self) -> DataFrame:
        return self.table.read().select(*ORDERS_SILVER.names)

    def _commit(self, lines_df: DataFrame, version: int) -> None:
        dedup_columns = {
            "day": to_day_partition(col("order_ts")),
            "fingerprint": fingerprint(lines_df.columns),
        }
        deduped_df = lines_df.distinct().withColumns(dedup_columns)
        if self.table.versions():
            deduped_df = materialise(deduped_df, "new-lines")
            existing_df = self.table.on_days(collect_distinct_days(deduped_df))
            deduped_df = anti_join_known_keys(deduped_df, existing_df, "fingerprint")
        self.table.append(deduped_df, version)
