"""Frequency stats: paired counts aggregated so that values with the same frequency share a row.

String profiles and drift depend on value frequencies rather than on the values themselves. Each
row records how many `values` have the counts `now` and `before`, whether they are null (`is_null`),
their `shortest`, `longest` and `total_length`, and for timestamps their `first_time` and
`last_time`. The empty string gets its own row. A million IDs that each occur once in a window thus
collapse to one row. Numeric counts are aggregated per window in the same way, but keep one row per
value.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    floor,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.rows import alias_columns
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialise

# Pickle this module into task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COUNTS_PER_SHARD = 400_000
# Each task processes windows in batches of roughly this many count rows.
_COPIES_AT_ONCE = 1 << 17
_SECONDS_PER_HOUR = 3600

_PAIRED_NUMBERS = (
    "column_name string, window_id long, value double, now long, before long"
)
_TALLIES = """
    column_name string, window_id long, now long, before long, is_null boolean, values long,
    shortest int, longest int, total_length long, first_time timestamp_ntz, last_time timestamp_ntz,
    value binary
"""
# Maps each value statistic to the ufunc that merges it across rows.
_TRAITS = {
    "values": np.add,
    "shortest": np.minimum,
    "longest": np.maximum,
    "total_length": np.add,
    "first_time": np.minimum,
    "last_time": np.maximum,
}


def to_frequency_stats(
    paired_counts: DataFrame, timestamp_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert paired counts to frequency stats with one row per value."""
    return paired_counts.withColumns(
        {
            "is_null": isnull("value"),
            "values": lit(1),
            **dict.fromkeys(("shortest", "longest", "total_length"), length("value")),
            **dict.fromkeys(
                ("first_time", "last_time"), _parse_timestamp(timestamp_cols)
            ),
        }
    )


def window_frequency_stats(
    counts: DataFrame,
    routes: DataFrame,
    timestamp_cols: Sequence[str] = (),
    top_values: int = 0,
) -> DataFrame:
    """Compute frequency stats per `window_id` and `column_name` from cell counts and their routes.

    Within each shard, a window's `top_values` most frequent values keep their own rows, with
    `value` populated.
    """

    def aggregate_shard(counts: pa.Table, cells: pa.Table) -> pa.Table:
        return _aggregate_shard(counts, cells, top_values)

    value = col("value")
    exprs = {
        "value": value.cast("binary"),
        "length": length(value),
        "time": _parse_timestamp(timestamp_cols),
    }
    stats = _cogroup_shards(counts, routes, value, alias_columns(exprs)).applyInArrow(
        aggregate_shard, _TALLIES
    )
    return stats.withColumn("value", value.cast("string"))


def window_numeric_counts(
    counts: DataFrame, routes: DataFrame, timestamp_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each numeric value's `now` and `before` counts per `window_id` and `column_name`.

    Values in `timestamp_cols` are converted to seconds since their route's `source_start`.
    """
    is_timestamp = col("column_name").isin(list(timestamp_cols))
    seconds = _epoch_seconds(col("value"))
    numeric_value = when(is_timestamp, seconds).otherwise(
        col("value").try_cast("double")
    )
    # Windows start on the hour, so timestamps with the same window offset land in the same shard.
    shard_key = when(is_timestamp, pmod(floor(seconds), _SECONDS_PER_HOUR)).otherwise(
        numeric_value
    )

    def pair_shard(counts: pa.Table, cells: pa.Table) -> pa.Table:
        return _pair_shard_counts(counts, cells, timestamp_cols)

    origin = _epoch_seconds(col("source_start")).alias("origin")
    shards = _cogroup_shards(
        counts, routes, shard_key, [numeric_value.alias("value")], [origin]
    )
    return shards.applyInArrow(pair_shard, _PAIRED_NUMBERS)


def _cogroup_shards(
    counts: DataFrame,
    routes: DataFrame,
    key: Column,
    count_cols: Sequence[Column],
    route_cols: Sequence[Column] = (),
) -> PandasCogroupedOps:
    """Hash-partition the counts of each column and period by `key` into shards of bounded size.

    Routes fan each count out up to a dozen times. Cogrouping a shard with its period's routes lets
    one task aggregate all windows without shuffling the expanded rows.
    """
    daily_sizes = counts.groupBy("day", "column_name").count()
    sizes = daily_sizes.join(routes.select("day", "period").distinct(), "day")
    period_size = F.sum("count").over(Window.partitionBy("period", "column_name"))
    sizes = sizes.withColumn("shards", ceil(period_size / _COUNTS_PER_SHARD)).drop(
        "count"
    )
    # Join counts to periods by day: a per-day lookup stays broadcastable far longer than a per-cell one.
    sizes = materialise(sizes, "shards")

    def group_by_shard(rows: DataFrame, shard_index: Column, *columns: Column | str):
        shard = xxhash64("period", "column_name", "number").alias("shard")
        rows = rows.withColumn("number", shard_index).select(shard, *columns)
        return rows.repartition(
            get_shuffle_partitions(rows.sparkSession), "shard"
        ).groupBy("shard")

    counts = counts.join(sizes, ["day", "column_name"])
    counts = group_by_shard(
        counts, pmod(xxhash64(key), "shards"), "cell_id", "n", *count_cols
    )
    targets = collect_list(struct("window_id", "is_now", *route_cols)).alias("targets")
    cells = routes.groupBy("period", col("cell_id").alias("source")).agg(targets)
    shard_indices = explode(sequence(lit(0), col("shards") - 1))
    cells = cells.join(sizes.drop("day").distinct(), "period")
    cells = group_by_shard(cells, shard_indices, "column_name", "source", "targets")
    return counts.cogroup(cells)


def _parse_timestamp(timestamp_cols: Sequence[str]) -> Column:
    return when(
        col("column_name").isin(list(timestamp_cols)),
        col("value").try_cast("timestamp_ntz"),
    )


def _epoch_seconds(time: Column) -> Column:
    """Convert a timezone-naive timestamp, or its string form, to epoch seconds."""
    elapsed = time.try_cast("timestamp_ntz") - lit("1970-01-01").cast("timestamp_ntz")
    return elapsed.cast("decimal(20,6)").cast("double")


class _ShardRoutes:
    """Cell-to-window routes for one shard. The counts must be sorted by `cell_ids`."""

    def __init__(self, cells: pa.Table, cell_ids: np.ndarray):
        targets = cells["targets"].combine_chunks()
        source_ids = cells["source"].to_numpy()[
            targets.value_parent_indices().to_numpy()
        ]
        self.targets = pa.Table.from_struct_array(targets.flatten())
        self.window_ids, self._window = np.unique(
            self.targets["window_id"], return_inverse=True
        )
        self._is_now = self.targets["is_now"].to_numpy()
        self._first = np.searchsorted(cell_ids, source_ids)
        self._size = np.searchsorted(cell_ids, source_ids, "right") - self._first

    def copies(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the route and row indices of the fanned-out counts, one batch of windows at a time."""
        active_routes = np.flatnonzero(self._size)
        if not len(active_routes):
            return
        batch_ids = (
            np.cumsum(np.bincount(self._window, self._size)).astype(np.int64)
            // _COPIES_AT_ONCE
        )
        order, starts = _group_by_keys(batch_ids[self._window[active_routes]])
        for routes in np.split(active_routes[order], starts[1:]):
            sizes = self._size[routes]
            offsets = np.repeat(self._first[routes] + sizes - np.cumsum(sizes), sizes)
            yield np.repeat(routes, sizes), offsets + np.arange(len(offsets))

    def paired(
        self, route_idx: np.ndarray, value: np.ndarray, n: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Sum counts by window and value, returning sorted (`window_ids` index, value, now, before)."""
        window_idx = self._window[route_idx]
        order, starts = _group_by_keys(window_idx, value)
        now = _run_sums((n * self._is_now[route_idx])[order], starts)
        first_idx = order[starts]
        return (
            window_idx[first_idx],
            value[first_idx],
            now,
            _run_sums(n[order], starts) - now,
        )


def _pair_shard_counts(
    counts: pa.Table, cells: pa.Table, timestamp_cols: Sequence[str]
) -> pa.Table:
    if not len(counts):
        return pa.table({})
    counts = counts.sort_by("cell_id")
    name = cells["column_name"][0]
    routes = _ShardRoutes(cells, counts["cell_id"].to_numpy())
    n = counts["n"].to_numpy()
    # Adding zero normalises -0.0 to 0.0.
    numbers = counts["value"].to_numpy() + 0.0
    is_null = counts["value"].is_null().to_numpy()
    origins = routes.targets["origin"].to_numpy()

    def pair_batch(route_idx: np.ndarray, row_idx: np.ndarray) -> pa.Table:
        values = (
            numbers[row_idx] - origins[route_idx]
            if name.as_py() in timestamp_cols
            else numbers[row_idx]
        )
        encoded = pa.array(values, mask=is_null[row_idx]).dictionary_encode(
            null_encoding="encode"
        )
        window_idx, value_codes, now, before = routes.paired(
            route_idx, encoded.indices.to_numpy(), n[row_idx]
        )
        return pa.table(
            {
                "column_name": pa.repeat(name, len(window_idx)),
                "window_id": routes.window_ids[window_idx],
                "value": encoded.dictionary.take(value_codes),
                "now": now,
                "before": before,
            }
        )

    return pa.concat_tables(
        [pair_batch(*batch) for batch in routes.copies()] or [pa.table({})]
    )


def _aggregate_shard(counts: pa.Table, cells: pa.Table, top_values: int) -> pa.Table:
    if not len(counts):
        return pa.table({})
    cell_ids, n, codes, values = _pooled_counts(counts, top_values)
    stat_codes, unique_stats = _factorize_value_stats(values)
    routes = _ShardRoutes(cells, cell_ids)
    length_sign = np.sign(unique_stats["longest"])

    def aggregate_batch(route_idx: np.ndarray, row_idx: np.ndarray) -> pa.Table:
        window_idx, value_codes, now, before = routes.paired(
            route_idx, codes[row_idx], n[row_idx]
        )
        group_codes = stat_codes[value_codes]
        top_idx = _top_k_per_window(
            window_idx, now * (length_sign[group_codes] >= 0), top_values
        )
        # Give each top-k value its own group code, numbered after the shared codes.
        group_codes[top_idx] = len(length_sign) + value_codes[top_idx]
        (window_idx, now, before, group_codes), weights = _count_unique_keys(
            window_idx, now, before, group_codes
        )
        top_codes = np.maximum(group_codes - len(length_sign), -1)
        group_codes = np.where(top_codes < 0, group_codes, stat_codes[top_codes])

        order, starts = _group_by_keys(
            window_idx, now, before, length_sign[group_codes], top_codes
        )
        first_idx = order[starts]
        return pa.table(
            {
                "column_name": pa.repeat(cells["column_name"][0], len(first_idx)),
                "window_id": routes.window_ids[window_idx[first_idx]],
                "now": now[first_idx],
                "before": before[first_idx],
                "is_null": length_sign[group_codes[first_idx]] < 0,
                **_merge_value_stats(
                    unique_stats, group_codes[order], starts, weights[order]
                ),
                "value": values["value"].take(
                    pa.array(top_codes[first_idx], mask=top_codes[first_idx] < 0)
                ),
            }
        )

    return pa.concat_tables(
        [aggregate_batch(*batch) for batch in routes.copies()] or [pa.table({})]
    )


def _pooled_counts(
    counts: pa.Table, top_values: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Table]:
    """Return the counts' cell IDs, `n` and value codes, sorted by cell, plus the stats of each code.

    Values that occur in only one cell, with the same count, share a frequency stats row in every
    window, so they are pooled under one code and one count. Only the first `top_values` of them can
    reach a window's top k, so those stay separate. Codes of unpooled values preserve value order.
    """
    codes, values = _dictionary_encode_values(counts)
    cell_ids = counts["cell_id"].to_numpy()
    n = counts["n"].to_numpy()
    lengths = values["length"].fill_null(-1).to_numpy()
    timestamps = (
        values["time"].cast(pa.int64()).fill_null(0).to_numpy().view("datetime64[us]")
    )
    stats = (
        np.ones(len(values), np.int64),
        lengths,
        lengths,
        lengths.astype(np.int64),
        timestamps,
        timestamps,
    )

    encoded = counts["cell_id"].combine_chunks().dictionary_encode()
    cell_ranks = (
        pc.rank(encoded.dictionary)
        .to_numpy()
        .astype(np.int64)[encoded.indices.to_numpy()]
    )
    poolable_idx = np.flatnonzero(((np.bincount(codes) == 1) & (lengths > 0))[codes])
    representatives = np.arange(len(values))
    if len(poolable_idx):
        poolable_idx = poolable_idx[_group_by_keys(codes[poolable_idx])[0]]
        order, starts = _group_by_keys(cell_ranks[poolable_idx], n[poolable_idx])
        member_codes = codes[poolable_idx[order]]
        pool_starts = np.repeat(
            starts + top_values, np.diff(starts, append=len(poolable_idx))
        )
        representatives[member_codes] = member_codes[
            np.minimum(np.arange(len(poolable_idx)), pool_starts)
        ]

    order, starts = _group_by_keys(representatives)
    pool_stats = _merge_value_stats(dict(zip(_TRAITS, stats)), order, starts)
    pool_stats["value"] = values["value"].take(order[starts])
    is_representative = representatives == np.arange(len(values))
    row_idx = np.flatnonzero(is_representative[codes])
    row_idx = row_idx[_group_by_keys(cell_ranks[row_idx])[0]]
    return (
        cell_ids[row_idx],
        n[row_idx],
        (np.cumsum(is_representative) - 1)[codes[row_idx]],
        pa.table(pool_stats),
    )


def _factorize_value_stats(
    values: pa.Table,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return a code per value, shared by values with identical stats, and the stats of each code."""
    stats = {name: values[name].to_numpy() for name in _TRAITS}
    order, starts = _group_by_keys(*(stat.astype(np.int64) for stat in stats.values()))
    stat_codes = np.empty(len(order), np.int64)
    stat_codes[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(order))
    )
    return stat_codes, {name: stat[order[starts]] for name, stat in stats.items()}


def _merge_value_stats(
    stats: dict[str, np.ndarray],
    rows: np.ndarray,
    starts: np.ndarray,
    weights: np.ndarray | int = 1,
) -> dict[str, np.ndarray]:
    """Merge the stats within each run of `rows`, multiplying additive stats by `weights`."""
    merged = {}
    for name, ufunc in _TRAITS.items():
        stat = stats[name][rows]
        merged[name] = ufunc.reduceat(
            stat * weights if ufunc is np.add else stat, starts
        )
    return merged


def _dictionary_encode_values(counts: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Dictionary-encode values in code point order, returning each row's code and one row per code."""
    encoded = counts["value"].combine_chunks().dictionary_encode(null_encoding="encode")
    ranks = pc.rank(encoded.dictionary).to_numpy().astype(np.int64) - 1
    codes = ranks[encoded.indices.to_numpy()]
    representative_idx = np.empty(len(ranks), np.int64)
    representative_idx[codes] = np.arange(len(codes))
    return codes, counts.take(representative_idx).combine_chunks()


def _run_sums(amounts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each run. Avoids `np.add.reduceat`, which is slow when most runs are short."""
    prefix_sums = np.cumsum(amounts)
    return np.diff(prefix_sums[starts[1:] - 1], prepend=0, append=prefix_sums[-1])


def _top_k_per_window(window: np.ndarray, count: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of the `k` highest positive counts per window. `window` must be sorted."""
    row_idx = np.flatnonzero(count > 0) if k else np.arange(0)
    if not len(row_idx):
        return row_idx
    starts = np.flatnonzero(np.diff(window[row_idx], prepend=-1))
    rank = np.arange(len(row_idx)) - np.repeat(
        starts, np.diff(starts, append=len(row_idx))
    )
    return row_idx[_group_by_keys(window[row_idx], -count[row_idx])[0][rank < k]]


def _group_by_keys(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of rows by integer keys, and each group's start offset in it."""
    packed, widths = _pack_and_sort_keys(*keys, np.arange(len(keys[0])))
    if packed is None:
        order = np.lexsort(keys[::-1])
        return order, _run_starts(*(key[order] for key in keys))
    return packed & ((1 << widths[-1]) - 1), _run_starts(packed >> widths[-1])


def _count_unique_keys(*keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct combinations of integer keys and their counts."""
    packed, widths = _pack_and_sort_keys(*keys)
    if packed is None:
        order, starts = _group_by_keys(*keys)
        unique_keys = [key[order[starts]] for key in keys]
    else:
        starts = _run_starts(packed)
        packed, shifts = packed[starts], sum(widths) - np.cumsum(widths)
        parts = (
            (packed >> shift) & ((1 << width) - 1)
            for shift, width in zip(shifts, widths)
        )
        unique_keys = [part + key.min() for part, key in zip(parts, keys)]
    return unique_keys, np.diff(starts, append=len(keys[0]))


def _pack_and_sort_keys(*keys: np.ndarray) -> tuple[np.ndarray | None, list[int]]:
    """Bit-pack each row's keys into an int64, returning the sorted array and each key's bit width.

    The array is None if the keys do not fit. Sorting packed integers is several times faster than
    a multi-key sort.
    """
    key_mins = [int(key.min()) for key in keys]
    widths = [
        (int(key.max()) - key_min).bit_length() for key, key_min in zip(keys, key_mins)
    ]
    if sum(widths) > 63:
        return None, widths
    packed = np.zeros(len(keys[0]), np.int64)
    for key, key_min, width in zip(keys, key_mins, widths):
        if width:
            packed <<= width
            packed |= key - key_min if key_min else key
    packed.sort()
    return packed, widths


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    is_start = np.zeros(len(keys[0]), bool)
    is_start[0] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)
