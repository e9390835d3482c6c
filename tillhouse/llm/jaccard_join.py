"""Join documents on the Jaccard similarity of their word shingles and cluster near-duplicates."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.batches import map_batches, map_rows
from tillhouse.llm.frames import (
    with_carried_columns,
    deliver,
    row_key,
    materialise_and_clean_up,
    to_valid_utf8,
)
from tillhouse.llm.pair_tests import (
    BAND_VALUES,
    SimilarityConfig,
    prune_tiles,
    verify_tiles,
)
from tillhouse.llm.shingles import MINHASH_TYPE, compute_minhash_signatures
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import left_join
from tillhouse.sources.scratch import materialise


@dataclass(frozen=True)
class Tiling:
    """Target sizes for one side of a tile. These affect partitioning, not which links are found."""

    signatures: int = 1024
    texts: int = 512
    shingles: int = 400_000


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Cluster near-duplicates and return each document's `class_id`, `n_links` and `n_copies`.

    A class is a connected component of the similarity graph, identified by its smallest `doc_id`.
    `n_links` counts links to other documents, of which `n_copies` are exact duplicates (texts with
    the same shingles). Words are split on ASCII whitespace and compared in lower case.

    Texts are deduplicated first. Those that share a MinHash band become candidates, and pairs that
    pass Bayesian pruning are compared exactly, so there are no false positives. In a large candidate
    family, texts close to the pivot are linked by the triangle inequality without pairwise
    comparison. The rest of a bucket is processed in bounded tiles, whose count grows quadratically.

    A text shorter than one shingle is treated as a single shingle, so it links only to its
    duplicates. Null, empty and blank texts are duplicates of each other, as are repeated rows, which
    are all returned. Rows with a null `doc_id` are included, but `class_id` is null only if every
    member's id is null.
    """

    def build_classes() -> DataFrame:
        sketches = _build_sketches(docs, similarity)
        texts = materialise(
            _cluster_texts(docs, sketches, similarity, tiling), "classed-texts"
        )
        n_duplicates = col("copies") - 1
        members = sketches.select("doc_id", "digest")
        return left_join(members, {"digest": texts}, "many_to_one").select(
            "doc_id",
            col("head.doc_id").alias("class_id"),
            (col("links") + n_duplicates).alias("n_links"),
            n_duplicates.alias("n_copies"),
        )

    return materialise_and_clean_up(
        docs.sparkSession, "similarity-classes", build_classes
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Keep one full row with the smallest `doc_id` from each class in `similarity_classes`."""

    def select_representatives() -> DataFrame:
        texts = _cluster_texts(
            docs, _build_sketches(docs, similarity), similarity, tiling
        )
        return texts.filter(col("head.row") == col("first.row")).select("head.row")

    representatives = materialise_and_clean_up(
        docs.sparkSession, "class-heads", select_representatives
    )
    distinct_docs = with_carried_columns(docs, docs.columns, row=_row()).dropDuplicates(
        ["row"]
    )
    return deliver(distinct_docs.join(representatives, "row", "left_semi"))


def _row() -> Column:
    return row_key("doc_id", "text")


def _build_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    keyed = docs.select("doc_id", _row().alias("row"), "text")
    sketches = map_rows(
        with_carried_columns(keyed, ["doc_id", "row"], text=to_valid_utf8()),
        lambda batch: compute_minhash_signatures(
            batch["text"], similarity.shingle_words, similarity.hashes
        ),
        "size long, digest binary, signature binary",
    )
    return materialise(sketches.withColumn("digest", F.hex("digest")), "sketches")


def _cluster_texts(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig, tiling: Tiling
) -> DataFrame:
    """Cluster the distinct texts, returning one row per `digest`.

    Each row has the document count (`copies`), the lowest-id document (`first`), the link count
    (`links`) and the class representative (`head`).
    """
    first_doc = F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "row"))
    texts = sketches.groupBy("digest").agg(
        first_doc.alias("first"),
        count("*").alias("copies"),
        *(any_value(name).alias(name) for name in ("size", "signature")),
    )
    texts = materialise(
        texts.withColumn("node", monotonically_increasing_id()), "distinct-texts"
    )

    doc_texts = docs.select(
        _row().alias("row"), to_valid_utf8().alias("text")
    ).dropDuplicates(["row"])
    candidates = _find_candidates(texts, similarity, tiling).join(doc_texts, "row")
    candidates = _with_cliques(materialise(candidates, "candidates"), similarity)
    verified = _verify(_prune(candidates, similarity, tiling), similarity)
    edges = materialise(verified.union(_clique_links(candidates)), "links")

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    members = connected_components(
        edges.select(col("node").alias("a"), col("root").alias("b"))
    )
    representatives = (
        members.join(texts, "node")
        .groupBy("component")
        .agg(F.min("first").alias("head"))
    )
    assignments = left_join(
        members, {"component": representatives}, "many_to_one"
    ).join(link_counts, "node")
    defaults = {"head": coalesce("head", "first"), "links": zeroifnull("links")}
    clustered = texts.join(assignments, "node", "left").withColumns(defaults)
    return clustered.select("digest", "copies", "first", "links", "head")


def _find_candidates(
    texts: DataFrame, similarity: SimilarityConfig, tiling: Tiling
) -> DataFrame:
    """Return texts that share an LSH bucket, with their shared `buckets`, `family` and `block`.

    Verification compares pairs of blocks. Each family of similar texts is packed into few blocks,
    so a text is replicated to few tiles regardless of how many candidate matches it has.
    """
    band_bytes = BAND_VALUES * MINHASH_TYPE.itemsize
    bands = texts.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    )
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    entries = bands.select("node", "band", bucket.alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("n"), F.min("node").alias("lowest")
    )
    # Force a sort-merge join: Spark estimates one entry per text, not per band, and would broadcast.
    candidates = (
        entries.hint("merge")
        .join(buckets.filter(col("n") > 1), "bucket")
        .groupBy("node")
    )
    candidates = candidates.agg(
        collect_list(struct("band", "bucket")).alias("buckets"),
        F.min("lowest").alias("family"),
    )
    candidates = materialise(candidates.join(texts, "node"), "shared-buckets")

    blocks_needed = greatest(count("*") / tiling.texts, F.sum("size") / tiling.shingles)
    families = candidates.groupBy("family").agg(ceil(blocks_needed).alias("blocks"))
    block = (_first_block() + pmod(xxhash64("digest"), "blocks")).alias("block")
    return left_join(candidates, {"family": families}, "many_to_one", ["node"]).select(
        "node", "first.row", "copies", "signature", "buckets", "family", "blocks", block
    )


def _first_block() -> Column:
    """Return a family's first block id. Consecutive ids spread evenly over a bucket's partitions."""
    return shiftright(xxhash64("family"), 1)


def _with_cliques(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Set `clique` to the pivot's node id for texts close to the pivot of a large family.

    The pivot is the text whose `node` equals its `family`. Jaccard distance is a metric, so any two
    texts within half the maximum distance of the pivot are linked. This takes one comparison per
    text instead of one per pair.
    """
    large_families = candidates.filter(col("blocks") > 1).withColumn(
        "clique", col("node")
    )
    if large_families.isEmpty():
        return candidates.withColumn("clique", lit(None).cast("long"))
    is_pivot = col("node") == col("family")
    first_block = _first_block()
    family_blocks = sequence(first_block, first_block + col("blocks") - 1)
    pairing_columns = {
        "block": when(is_pivot, first_block - 1).otherwise(col("block")),
        "partners": when(is_pivot, family_blocks).otherwise(array(first_block - 1)),
    }
    strict_config = replace(similarity, threshold=(1 + similarity.threshold) / 2)
    matches = _verify(
        large_families.withColumns(pairing_columns), strict_config
    ).select("node", lit(True).alias("close"))
    flagged = candidates.join(
        materialise(matches.distinct(), "close-texts"), "node", "left"
    )
    return flagged.withColumn("clique", when(col("close"), col("family")))


def _clique_links(candidates: DataFrame) -> DataFrame:
    """Return the links within each clique, in the same format as `_verify`."""
    members = candidates.filter(isnotnull("clique")).select("node", "copies", "clique")
    sizes = members.groupBy("clique").agg(F.sum("copies").alias("documents"))
    members_with_size = left_join(members, {"clique": sizes}, "many_to_one")
    return members_with_size.select("node", col("documents") - col("copies"), "clique")


def _prune(
    candidates: DataFrame, similarity: SimilarityConfig, tiling: Tiling
) -> DataFrame:
    """Keep candidates with matches that pass pruning, listing those matches' blocks in `partners`.

    Large buckets are partitioned. The partitions of a bucket's largest clique are numbered last and
    compared only with partitions outside that clique.
    """
    entries = candidates.select(
        "node", "block", "clique", "signature", inline("buckets")
    )
    counts = entries.groupBy("bucket", "clique").agg(count("*").alias("n"))
    largest_clique = F.max(when(isnotnull("clique"), struct("n", "clique"))).alias(
        "main"
    )
    large_buckets = counts.groupBy("bucket").agg(F.sum("n").alias("n"), largest_clique)
    large_buckets = materialise(
        large_buckets.filter(col("n") > tiling.signatures), "large-buckets"
    )

    def count_partitions(texts: Column) -> Column:
        return ceil(coalesce(texts, lit(1)) / tiling.signatures)

    clique_size = zeroifnull("main.n")
    n_other_parts = count_partitions(col("n") - clique_size)
    n_clique_parts = count_partitions(clique_size)
    in_clique = col("clique") == col("main.clique")
    partition_columns = {
        "part": when(
            in_clique, n_other_parts + pmod("block", n_clique_parts)
        ).otherwise(pmod("block", n_other_parts)),
        "faced": when(in_clique, n_other_parts).otherwise(
            n_other_parts + n_clique_parts
        ),
    }
    entries = (
        entries.join(large_buckets, "bucket", "left")
        .withColumns(partition_columns)
        .filter(col("faced") > 0)
    )
    entries = entries.select(
        "bucket", "band", "node", "block", "signature", *partition_columns
    )
    tiles = _tiled(entries, "part", sequence(lit(0), col("faced") - 1), "bucket")

    prune_fn = partial(prune_tiles, least_agreements=similarity.least_agreements())
    partner_blocks = map_batches(tiles, prune_fn, "node long, partner long").groupBy(
        "node"
    )
    partner_blocks = partner_blocks.agg(collect_set("partner").alias("partners"))
    # Avoid a broadcast: near-duplicates compress so well that a small file may not fit in memory.
    return candidates.hint("merge").join(partner_blocks, "node")


def _verify(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Check the exact Jaccard similarity of texts that list each other's blocks in `partners`."""
    clique = coalesce("clique", "node").alias("clique")
    df = candidates.select("node", "block", "partners", clique, "copies", "text")
    tiles = _tiled(df, "block", col("partners")).drop("partners")
    verify_fn = partial(verify_tiles, similarity=similarity)
    return map_batches(tiles, verify_fn, "node long, links long, root long")


def _tiled(
    rows: DataFrame, side_column: str, other_sides: Column, *group_keys: str
) -> DataFrame:
    """Replicate each row to one `(low, high)` tile per pairing of `side_column` with `other_sides`."""
    exploded = rows.withColumn("other", explode(other_sides))
    exploded = exploded.withColumns(
        {"low": least(side_column, "other"), "high": greatest(side_column, "other")}
    )
    tile_keys = [*group_keys, "low", "high"]
    return exploded.repartition(*tile_keys).sortWithinPartitions(
        *tile_keys, side_column, "node"
    )
