"""Approximate nearest neighbours by cosine similarity, using multiprobe cross-polytope LSH."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from tillhouse.llm.batches import Batches, Columns, group_bounds, map_batches, slices
from tillhouse.llm.cross_polytope import CrossPolytopeHash
from tillhouse.llm.frames import bounded_sample, materialise_and_clean_up
from tillhouse.llm.reranking import as_unit_vectors, rerank_tiles
from tillhouse.operators.keyed import top_per_key
from tillhouse.sources.scratch import materialise

# Buckets are grouped into cells of 64, so a query is shuffled once per cell, with a bitmask of
# the buckets it probes there.
_CELL_BITS = 6
_VALUES_PER_BATCH = 1 << 16
_PROBES_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class NeighbourIndex:
    """Materialised hash tables for finding the `count` nearest rows. Created by `build_index`.

    Queries have the same schema as the indexed vectors. Searches return `query_id`, a one-based
    `rank`, `vec_id` and `score`, the exact cosine similarity in double precision. Ties go to the
    smaller id, and a query never matches its own id.
    """

    rows: DataFrame
    entries: DataFrame
    hashing: CrossPolytopeHash
    count: int
    tile_rows: int

    def search(self, queries: DataFrame, probes: int) -> DataFrame:
        """Return the nearest rows from each query's top `probes` buckets in every table.

        Queries with too few candidates fall back to exact search.
        """
        queries = _prepare_vectors(queries)
        probe_fn = partial(_probe, hashing=self.hashing, probes=probes)
        query_probes = map_batches(queries, probe_fn, _entry_schema(queries))
        neighbours = materialise(self._nearest(query_probes), "nearest")
        complete_ids = neighbours.filter(col("rank") == self.count).select("query_id")
        fallback_queries = queries.join(
            complete_ids, queries.id == complete_ids.query_id, "left_anti"
        )
        if fallback_queries.isEmpty():
            return neighbours
        return neighbours.join(complete_ids, "query_id", "left_semi").union(
            self._exact(fallback_queries)
        )

    def search_exactly(self, queries: DataFrame) -> DataFrame:
        """Return the exact nearest rows, using a tiled brute-force search."""
        return self._exact(_prepare_vectors(queries))

    def probes_for(self, recall: float, sample_rows: int = 256) -> int:
        """Return the minimum probe count that achieves `recall` on a sample of the indexed rows.

        This is measured because clustered vectors need a few probes and uniform ones need hundreds.
        Only the sample and its neighbours' buckets are collected to the driver.
        """
        sample = materialise(bounded_sample(self.rows, sample_rows, "id"), "sample")
        ground_truth = self._exact(sample).join(
            sample.toDF("query_id", "query"), "query_id"
        )
        true_entries = self.entries.join(
            broadcast(ground_truth), self.entries.id == ground_truth.vec_id
        )
        true_entries = true_entries.select(
            "query_id", "vec_id", "cell", "buckets", "query"
        ).toArrow()
        if not len(true_entries):
            return 1
        true_entries = true_entries.sort_by(
            [(name, "ascending") for name in ("query_id", "vec_id", "cell")]
        )
        tables = self.hashing.tables
        table_size = 1 << self.hashing.bits
        bit = np.log2(true_entries["buckets"].to_numpy().view(np.uint64)).astype(
            np.int64
        )
        buckets = (
            (true_entries["cell"].to_numpy() << _CELL_BITS | bit) % table_size
        ).reshape(-1, tables)
        unit_vectors = as_unit_vectors(true_entries["query"].combine_chunks()[::tables])
        probe_counts = [
            _count_required_probes(self.hashing, *pair)
            for pair in zip(unit_vectors, buckets)
        ]
        return int(np.quantile(probe_counts, recall, method="higher"))

    def _exact(self, queries: DataFrame) -> DataFrame:
        num_cells = _cells_per_table(self.hashing)
        all_cells = explode(sequence(lit(0).cast("long"), lit(num_cells - 1))).alias(
            "cell"
        )
        probes = queries.select(all_cells, lit(-1).alias("buckets"), "id", "vector")
        return self._nearest(probes, col("cell") < num_cells)

    def _nearest(
        self, probes: DataFrame, entry_filter: Column | None = None
    ) -> DataFrame:
        entries = (
            self.entries if entry_filter is None else self.entries.filter(entry_filter)
        )
        combined = entries.withColumn("is_query", lit(False)).unionByName(
            materialise(probes, "probes").withColumn("is_query", lit(True))
        )
        rerank_fn = partial(rerank_tiles, count=self.count)
        candidates = map_batches(
            self._tiled(combined), rerank_fn, "query_id long, vec_id long, score double"
        )
        candidates = candidates.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(col("rank") <= self.count)

    def _tiled(self, combined: DataFrame) -> DataFrame:
        """Split skewed cells into a grid of tiles by salting both indexed rows and queries."""
        sides = {"row_part": ~col("is_query"), "query_part": col("is_query")}
        salt_counts = (
            ceil(count_if(sides[name]) / self.tile_rows).alias(name) for name in sides
        )
        skewed_cells = (
            combined.groupBy("cell").agg(*salt_counts).filter(greatest(*sides) > 1)
        )
        combined = combined.join(
            materialise(skewed_cells, "crowded-cells"), "cell", "left"
        )
        for name, is_salted_side in sides.items():
            num_salts = greatest(name, lit(1))
            salt = array(pmod(xxhash64("id"), num_salts))
            all_salts = sequence(lit(0), num_salts - 1)
            combined = combined.withColumn(
                name, explode(when(is_salted_side, salt).otherwise(all_salts))
            )
        tile_keys = ["cell", *sides]
        return combined.repartition(*tile_keys).sortWithinPartitions(
            *tile_keys, "is_query", "buckets"
        )


def build_index(
    vectors: DataFrame,
    count: int,
    tables: int = 12,
    bucket_rows: int = 16,
    tile_rows: int = 4096,
    seed: int = 0,
) -> NeighbourIndex:
    """Index every `embedding` in hash tables sized for about `bucket_rows` rows per bucket.

    Rows are skipped if their `vec_id` is null, or their vector is null, empty or zero, or has a
    null or non-finite component. Shorter vectors are treated as zero-padded. Rows are deduplicated
    by id, keeping the vector that sorts first. Empty input gives an index that returns no matches.
    """
    spark = vectors.sparkSession
    # Ties go to the smaller id, so further duplicates of a vector cannot appear in any result.
    rows = top_per_key(_prepare_vectors(vectors), ["vector"], [col("id")], count + 1)
    rows = materialise(rows, "vectors")
    row_count, dimensions = rows.agg(F.count("*"), F.max(size("vector"))).first()
    bits = max(_CELL_BITS, round(math.log2(max(row_count, 1) / bucket_rows)))
    hashing = CrossPolytopeHash(dimensions or 1, tables, bits, seed)

    schema = _entry_schema(rows)
    entries = map_batches(rows, partial(_probe, hashing=hashing, probes=None), schema)
    entries = materialise_and_clean_up(spark, "hash-tables", lambda: entries)
    return NeighbourIndex(rows, entries, hashing, count, tile_rows)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int, recall: float = 0.97
) -> DataFrame:
    """Index the vectors and search with a probe count calibrated to the target `recall`."""

    def search() -> DataFrame:
        index = build_index(vectors, count)
        return index.search(queries, index.probes_for(recall))

    return materialise_and_clean_up(vectors.sparkSession, "neighbours", search)


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding")
    # Spark orders NaN above infinity, and a null component makes the predicate null.
    is_finite = forall(vector, lambda component: F.abs(component) < math.inf)
    is_valid = (
        isnotnull("vec_id")
        & is_finite
        & exists(vector, lambda component: component != 0)
    )
    valid_rows = (
        vectors.filter(is_valid)
        .select(col("vec_id").cast("long"), vector)
        .toDF("id", "vector")
    )
    return top_per_key(valid_rows, ["id"], [col("vector")])


def _entry_schema(vectors: DataFrame) -> str:
    vector_type = vectors.schema["vector"].dataType.simpleString()
    return f"cell long, buckets long, id long, vector {vector_type}"


def _cells_per_table(hashing: CrossPolytopeHash) -> int:
    return 1 << (hashing.bits - _CELL_BITS)


def _probe(
    batches: Batches, hashing: CrossPolytopeHash, probes: int | None
) -> Iterator[Columns]:
    """Emit one row per vector and probed cell. Without `probes`, use the cells it hashes to."""
    vectors_per_batch = _PROBES_PER_BATCH // (hashing.tables * (probes or 1))
    max_values = min(_VALUES_PER_BATCH, vectors_per_batch * hashing.width)
    for batch in slices(batches, "vector", max(max_values, 1)):
        unit_vectors = as_unit_vectors(batch["vector"])
        buckets = (
            hashing.probes(unit_vectors, probes)
            if probes
            else hashing.buckets(unit_vectors)[..., None]
        )
        buckets = np.sort(buckets) + (
            np.arange(hashing.tables)[:, None] << hashing.bits
        )
        row = np.repeat(np.arange(len(batch)), buckets[0].size)
        cell, bit = np.divmod(buckets.ravel(), 1 << _CELL_BITS)
        starts = group_bounds(row, cell)[:-1]
        masks = np.bitwise_or.reduceat(1 << bit, starts)
        yield cell[starts], masks, batch["id"].take(row[starts]), batch["vector"].take(
            row[starts]
        )


def _count_required_probes(
    hashing: CrossPolytopeHash, unit_vector: np.ndarray, target_buckets: np.ndarray
) -> int:
    """Return how many probes a query needs to hit the target bucket of at least one table."""
    probes = 16
    while not any(
        hits := (hashing.probes(unit_vector[None], probes)[0].T == target_buckets).any(
            axis=1
        )
    ):
        probes *= 4
    return int(hits.argmax()) + 1
