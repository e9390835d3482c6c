import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, random_text
from tests.support import assert_same_rows, explain_plan, run_sql, collect_sorted
from tillhouse.llm import jaccard_join
from tillhouse.llm.batches import flatten_bytes
from tillhouse.llm.jaccard_join import Tiling, similarity_classes
from tillhouse.llm.pair_tests import SimilarityConfig, prune_tiles
from tillhouse.llm.queries import near_duplicate_classes
from tillhouse.llm.shingles import MINHASH_TYPE, compute_minhash_signatures
from tillhouse.llm.sql import statement


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(statement("near_duplicate_classes"), corpus_dir)
    assert_same_rows(near_duplicate_classes(spark, corpus_dir).toArrow(), expected)


def test_tiling_hot_bucket_preserves_all_links(spark, tmp_path, without_broadcast):
    rng = random.Random(0)
    words = random_text(100).split()
    chain = random_text(400, "chain").split()

    def make_near_duplicate(doc_id: int) -> str:
        changed_positions = set(rng.sample(range(100), rng.randint(0, 2)))
        return " ".join(
            f"new{doc_id}" if n in changed_positions else word
            for n, word in enumerate(words)
        )

    threshold_words = random_text(104, "edge").split()
    texts = [
        *map(make_near_duplicate, range(150)),
        *(f"{random_text(150, 'tight')} {random_text(n % 30, n)}" for n in range(120)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 10)),
        *(" ".join(threshold_words[:length]) for length in (104, 84, 67)),
        *(random_text(50, seed) for seed in range(1, 100)),
    ]
    docs = documents(spark, enumerate(texts))
    docs.select("doc_id", "text").toPandas().to_parquet(tmp_path / "documents.parquet")
    result_df = similarity_classes(docs, tiling=Tiling(signatures=40, texts=16))
    assert_same_rows(
        result_df.toArrow(), run_sql(statement("near_duplicate_classes"), tmp_path)
    )


def test_highly_similar_hot_bucket_is_linked_without_pairwise_comparison(
    spark, monkeypatch
):
    def assert_no_candidates(batches, least_agreements):
        assert not any(map(len, batches))
        return []

    monkeypatch.setattr(jaccard_join, "prune_tiles", assert_no_candidates)
    base_text = random_text(200)
    docs = documents(
        spark, ((n, f"{base_text} {'x' * (n % 7)} {base_text}") for n in range(700))
    )
    result_df = similarity_classes(docs, tiling=Tiling(signatures=1, texts=2))
    assert collect_sorted(
        result_df.select("class_id", "n_links", "n_copies").distinct()
    ) == [(0, 699, 99)]


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    long_text = random_text(200_000)
    rows = [
        (7, long_text),
        (None, f"{long_text} end"),
        *2 * [(3, "twice")],
        (3, "same id"),
        (None, "alone"),
    ]
    assert collect_sorted(similarity_classes(documents(spark, rows))) == [
        (None, None, 0, 0),
        (None, 7, 1, 0),
        (3, 3, 0, 0),
        *2 * [(3, 3, 1, 1)],
        (7, 7, 1, 0),
    ]


def test_handles_empty_input(spark):
    assert similarity_classes(documents(spark, [])).isEmpty()


def test_minhash_agreement_estimates_jaccard_similarity():
    word_lists = [random_text(104, seed).split() for seed in range(200)]
    texts = pa.array(
        [" ".join(words[:length]) for words in word_lists for length in (104, 84)]
    )
    signatures = (
        flatten_bytes(compute_minhash_signatures(texts, 5, 128)[2])[0]
        .view(MINHASH_TYPE)
        .reshape(-1, 2, 128)
    )
    agreement = (signatures[:, 0] == signatures[:, 1]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / 128) ** 0.5, rel=0.25)


def test_pruning_false_negative_rate_is_negligible_at_threshold():
    probabilities = np.ones(1)
    for min_agreements in SimilarityConfig().least_agreements():
        for _ in range(16):
            probabilities = np.convolve(probabilities, [0.2, 0.8])
        probabilities[:min_agreements] = 0
    assert 1 - probabilities.sum() < 1e-5


def test_pruning_drops_candidate_sharing_only_one_band():
    signatures = (
        np.random.default_rng(0).integers(1 << 16, size=(3, 128)).astype(MINHASH_TYPE)
    )
    signatures[1, :110], signatures[2, :4] = signatures[0, :110], signatures[0, :4]
    constant_columns = dict.fromkeys(
        ("bucket", "low", "high", "part", "band"), [0, 0, 0]
    )
    node_columns = {
        "node": [0, 1, 2],
        "block": [10, 11, 12],
        "signature": list(map(bytes, signatures)),
    }
    tile = pa.record_batch(constant_columns | node_columns)
    [(nodes, blocks)] = prune_tiles([tile], SimilarityConfig().least_agreements())
    assert list(zip(nodes, blocks)) == [(0, 11), (1, 10)]


def test_band_entries_and_candidate_texts_are_not_broadcast(spark, monkeypatch):
    plans = {}
    original_materialise = jaccard_join.materialise

    def record_plan_and_materialise(df, label):
        plans[label] = explain_plan(df)
        return original_materialise(df, label)

    def get_broadcast_columns(label: str) -> set[str]:
        inputs = re.findall(r"\) BroadcastExchange\nInput.*", plans[label])
        return set(re.findall(r"(\w+)#", " ".join(inputs)))

    monkeypatch.setattr(jaccard_join, "materialise", record_plan_and_materialise)
    docs = documents(
        spark,
        enumerate(
            [random_text(100), f"{random_text(100)} more", random_text(100, "other")]
        ),
    )
    assert collect_sorted(similarity_classes(docs), "doc_id", "class_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]
    assert "band" not in get_broadcast_columns("shared-buckets")
    assert "text" not in get_broadcast_columns("links")
