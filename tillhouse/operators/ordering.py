"""Row numbering and running totals that avoid windowing an entire group in a single task."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    from_json,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)

from tillhouse.sources.scratch import materialise

# monotonically_increasing_id stores the row position in these low bits and the partition id above.
_POSITION_BITS = 33
_NULL_BLOCK_ID = -(2**63)


class IndexedRows(NamedTuple):
    """Rows with an `idx` column that runs from 0 to `size` - 1."""

    rows: DataFrame
    size: int


def dense_index(df: DataFrame, order: Sequence[str]) -> IndexedRows:
    """Assign consecutive row indexes in ascending order, nulls first.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are
    collected, to compute the offsets. Ties get consecutive indexes in arbitrary order, so order
    by all columns if the result must be deterministic.

    The row order of `df` must be stable across task retries, as it is for file scans.
    """
    # Adding the source row id to the range key splits even a value that fills a third of the table.
    partitioned_df = df.withColumn("_origin", monotonically_increasing_id())
    partitioned_df = partitioned_df.repartitionByRange(
        *order, "_origin"
    ).sortWithinPartitions(*order)
    numbered_df = partitioned_df.select(
        monotonically_increasing_id().alias("_place"), *df.columns
    )
    # Each job resamples the range boundaries, so the ids must be materialised.
    numbered_df = materialise(numbered_df, "dense-index")

    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    sizes = dict(numbered_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[partition_id]
    index = offset + col("_place") % (1 << _POSITION_BITS)
    return IndexedRows(numbered_df.select(index.alias("idx"), *df.columns), offsets[-1])


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    block_width: float,
    measures: Mapping[str, Column],
    look_ahead: Sequence[str] = (),
) -> DataFrame:
    """Compute running totals per group, sorted by `order` with nulls first.

    Adds `<measure>_so_far`, which includes the current row, and `<measure>_total`. For each
    `look_ahead` column, adds its lead value as `next_<name>`. `order` must be numeric and unique
    within a group. Group columns must be non-null, and `look_ahead` columns may be null only in
    a group's first row. Null measures count as 0.

    Groups are split into blocks of `block_width` along `order`. A task processes either whole
    blocks or one summary row per block of a group, so this scales to very large groups.
    """
    block_keys = [*group, "_block"]
    block_id = coalesce(floor(col(order) / block_width), lit(_NULL_BLOCK_ID))
    # The block summaries, the per-block window and their join all reuse this shuffle.
    partitioned_df = df.withColumn("_block", block_id).repartition(*block_keys)

    amounts = {name: zeroifnull(measure) for name, measure in measures.items()}
    group_window = Window.partitionBy(*group).orderBy("_block")
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_summaries = partitioned_df.groupBy(*block_keys).agg(
        *(
            F.sum(F.sum(amounts[name])).over(preceding_frame).alias(f"_{name}_earlier")
            for name in amounts
        ),
        *(
            F.sum(F.sum(amounts[name])).over(full_frame).alias(f"{name}_total")
            for name in amounts
        ),
        *(
            lead(min_by(name, order)).over(group_window).alias(f"_{name}_next")
            for name in look_ahead
        ),
    )

    block_window = Window.partitionBy(*block_keys).orderBy(order)
    running_frame = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windowed_df = partitioned_df.select(
        "*",
        *(
            F.sum(amounts[name]).over(running_frame).alias(f"{name}_so_far")
            for name in amounts
        ),
        *(lead(name).over(block_window).alias(f"next_{name}") for name in look_ahead),
    )

    output_cols = []
    for name in amounts:
        running_total = col(f"{name}_so_far") + zeroifnull(f"_{name}_earlier")
        output_cols += [running_total.alias(f"{name}_so_far"), f"{name}_total"]
    for name in look_ahead:
        output_cols.append(
            coalesce(f"next_{name}", f"_{name}_next").alias(f"next_{name}")
        )
    return windowed_df.join(block_summaries, block_keys).select(
        *df.columns, *output_cols
    )
