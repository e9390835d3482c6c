import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, index_by_key, run_sql, collect_sorted
from tillhouse.llm.cross_polytope import CrossPolytopeHash, hadamard
from tillhouse.llm.neighbours import build_index, nearest_neighbours
from tillhouse.llm.queries import similar_vectors
from tillhouse.llm.sql import statement


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<double>", rows)
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = (-1.0) ** np.bitwise_count(np.bitwise_and.outer(range(16), range(16)))
    assert np.allclose(hadamard(np.eye(16)), matrix / 4)


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    hasher = CrossPolytopeHash(dimensions=20, tables=3, bits=9, seed=0)
    vectors = np.random.default_rng(0).normal(size=(10, 20))
    probes = hasher.probes(vectors, 1000)
    assert np.array_equal(probes[..., 0], hasher.buckets(vectors))
    assert np.array_equal(probes[..., :7], hasher.probes(vectors, 7))
    assert (np.sort(probes) == np.arange(512)).all()


def test_query_meets_recall_target_with_exact_scores(spark, corpus_dir):
    expected = index_by_key(
        run_sql(statement("nearest_vectors_exact"), corpus_dir), "query_id", "vec_id"
    )
    actual = index_by_key(
        similar_vectors(spark, corpus_dir).toArrow(), "query_id", "vec_id"
    )
    hits = expected.keys() & actual.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    for hit in hits:
        assert actual[hit]["score"] == pytest.approx(expected[hit]["score"], abs=1e-14)


def test_clustered_vectors_need_few_probes_and_hot_bucket_is_tiled(
    spark, without_broadcast
):
    rng = np.random.default_rng(0)
    cluster_ids = np.where(np.arange(3000) % 3, rng.integers(100, size=3000), 0)
    points = rng.normal(size=(100, 48))[cluster_ids] + 0.1 * rng.normal(size=(3000, 48))
    vectors_df = create_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(vectors_df, count=5, tables=4, tile_rows=200)
    probe_count = index.probes_for(0.95)
    assert probe_count <= 3

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected = {
        (n, neighbour)
        for n in range(0, 3000, 2)
        for neighbour in np.argsort(unit_vectors @ -unit_vectors[n])[1:6]
    }
    actual = collect_sorted(
        index.search(vectors_df.filter("vec_id % 2 = 0"), probe_count),
        "query_id",
        "vec_id",
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_handles_ties_duplicates_and_fewer_than_k_neighbours(spark):
    rows = [(3, [2.0]), (1, [1e300, 0.0]), *2 * [(2, [1e-300])], (4, [-1.0, 0.0])]
    rows += [(None, [1.0]), (5, [])]
    index = build_index(create_vectors_df(spark, [*rows, (6, [float("inf")])]), count=5)
    queries_df = create_vectors_df(spark, [(3, [2.0]), (9, None)])
    for result_df in (
        index.search(queries_df, probes=1),
        index.search_exactly(queries_df),
    ):
        assert collect_sorted(result_df) == [
            (3, 1, 1, 1.0),
            (3, 2, 2, 1.0),
            (3, 3, 4, -1.0),
        ]


def test_handles_empty_input(spark):
    assert nearest_neighbours(
        create_vectors_df(spark, []), create_vectors_df(spark, [(1, [1.0])]), 5
    ).isEmpty()
