"""Readers for Parquet inputs delivered by upstream systems."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources import schemas
from tillhouse.sources.folders import Folder

INPUT_SCHEMAS = {
    "raw_orders": schemas.RAW_ORDERS,
    "raw_customers": schemas.RAW_CUSTOMERS,
    "raw_products": schemas.RAW_PRODUCTS,
    "app_orders": schemas.APP_ORDERS,
    "app_orders_prev": schemas.APP_ORDERS,
    "app_order_requests": schemas.APP_ORDER_REQUESTS,
    "app_order_changes": schemas.APP_ORDER_CHANGES,
    "product_corrections": schemas.PRODUCT_CORRECTIONS,
    "scoring_log": schemas.INFERENCE_LOG,
}

# By default a file stream skips files that are a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"

_MIN_BYTES_PER_TASK = 512 * 1024


@dataclass(frozen=True)
class ParquetInput:
    """A Parquet file or directory that supports batch and streaming reads.

    Each row group is read by one task, regardless of the number of cores. With `spread`, a single
    file with too few row groups is repartitioned, which speeds up expensive per-row processing.
    Directories and files with enough row groups are already read in parallel and are not
    repartitioned.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: StructType | None = None
    spread: bool = False

    def read(self) -> DataFrame:
        """Read all rows, inferring the schema if none is declared."""
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return self._spread(reader.parquet(f"{self.folder}/{self.name}"))

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream the input, processing each file once in the update that discovers it."""
        # A file stream requires a directory unless the path is a glob, which can also match a file.
        pattern = f"{self.folder}/{{{self.name}}}"
        schema = self.schema or self.read().schema
        return self._spread(stream_files(self.spark, pattern, schema, batch_bytes))

    def _spread(self, df: DataFrame) -> DataFrame:
        if not self.spread:
            return df
        folder = Folder(self.spark, self.folder)
        max_partitions = (folder.file_size(self.name) or 0) // _MIN_BYTES_PER_TASK
        num_partitions = min(self.spark.sparkContext.defaultParallelism, max_partitions)
        if num_partitions > 2 and num_partitions > 2 * folder.row_groups(self.name):
            return df.repartition(num_partitions)
        return df


def stream_files(
    spark: SparkSession,
    pattern: str,
    schema: StructType,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files matching `pattern`, including late-arriving files.

    `batch_bytes` limits the size of each micro-batch; remaining files go into later batches.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(pattern)


def open_input(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> ParquetInput:
    """Return the input for `<data_dir>/<name>.parquet`, with its declared schema if it has one."""
    return ParquetInput(
        spark, str(data_dir), f"{name}.parquet", INPUT_SCHEMAS.get(name), spread
    )


def read_input(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read the named input as a batch DataFrame; see `open_input`."""
    return open_input(spark, data_dir, name, spread).read()
