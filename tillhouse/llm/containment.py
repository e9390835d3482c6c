"""Exact containment join using prefix, length and positional filters (Xiao et al., WWW 2008)."""

from __future__ import annotations

import math
from collections.abc import Sequence, Set
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    broadcast,
    col,
    collect_set,
    least,
    posexplode,
    size,
    sort_array,
    struct,
)

from tillhouse.llm.frames import create_local_df


def containment_join(
    tokens_df: DataFrame, templates: Sequence[Set[str]], threshold: float
) -> DataFrame:
    """Match each template to the blocks containing at least a `threshold` fraction of its tokens.

    `tokens_df` has `block` and `token` columns, may contain duplicates, and is scanned twice. The
    result has `block`, `template` (its index), `containment` and `shared` (the token intersection).
    Null tokens and empty templates never match.

    Tokens are ranked by ascending frequency across all blocks, and candidate pairs are generated
    by joining on prefix tokens only. Only the templates and their token frequencies are collected
    or broadcast, so that data does not grow with the number of blocks.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = tokens_df.sparkSession
    vocabulary = sorted(set().union(*templates))
    tokens_df = tokens_df.filter(col("token").isin(vocabulary))
    token_counts = dict(tokens_df.groupBy("token").count().collect())
    sorted_vocabulary = sorted(vocabulary, key=lambda token: token_counts.get(token, 0))
    token_ranks = {token: rank for rank, token in enumerate(sorted_vocabulary)}

    ranks_df = create_local_df(spark, token_ranks.items(), "token string, rank int")
    ranked_tokens = sort_array(collect_set(struct("rank", "token")))
    blocks = tokens_df.join(broadcast(ranks_df), "token").groupBy("block")
    blocks = blocks.agg(ranked_tokens["token"].alias("held"))

    prefix_entries = []
    for template_id, template in enumerate(templates):
        template_tokens = sorted(template, key=token_ranks.get)
        required_overlap = math.ceil(Fraction(str(threshold)) * len(template_tokens))
        for position, token in enumerate(
            template_tokens[: len(template_tokens) - required_overlap + 1]
        ):
            prefix_entries.append(
                (token, position, template_id, required_overlap, template_tokens)
            )
    index_schema = (
        "token string, wanted_at int, template int, needed int, wanted array<string>"
    )
    prefix_index_df = create_local_df(spark, prefix_entries, index_schema)

    block_tokens = col("held")
    template_tokens = col("wanted")
    required_overlap = col("needed")
    min_overlap = min((entry[3] for entry in prefix_entries), default=1)
    block_prefix = F.slice(block_tokens, 1, size(block_tokens) - min_overlap + 1)
    probes_df = blocks.filter(size(block_tokens) >= min_overlap)
    probes_df = probes_df.select(
        "*", posexplode(block_prefix).alias("held_at", "token")
    )

    length_filter = size(block_tokens) >= required_overlap
    max_overlap = least(
        size(block_tokens) - col("held_at"), size(template_tokens) - col("wanted_at")
    )
    # Verify each candidate pair only at its first shared token to avoid duplicates.
    has_earlier_match = arrays_overlap(
        F.slice(block_tokens, 1, "held_at"), F.slice(template_tokens, 1, "wanted_at")
    )
    containment = size("shared") / size(template_tokens)
    return (
        probes_df.join(broadcast(prefix_index_df), "token")
        .filter(length_filter & (max_overlap >= required_overlap) & ~has_earlier_match)
        .withColumn("shared", array_intersect(block_tokens, template_tokens))
        .filter(size("shared") >= required_overlap)
        .select("block", "template", containment.alias("containment"), "shared")
    )
