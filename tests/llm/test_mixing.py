from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import documents
from tests.support import explain_plan, collect_sorted
from tillhouse.llm.mixing import allocate_with_caps, mix_sources
from tillhouse.llm.queries import source_mix, training_mix
from tillhouse.llm.shards import ShardPlan


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    weights = np.array([5.0, 2, 1, 0])
    caps = np.array([10, 50, 100, 100])
    assert allocate_with_caps(100, weights, caps).tolist() == [10, 50, 40, 0]
    assert allocate_with_caps(999, weights, caps).tolist() == [10, 50, 100, 0]


def test_shards_are_full_and_multinomial_and_use_each_block_once_per_epoch():
    sizes = np.array([400_003, 250_000, 0])
    quotas = np.array([800_006, 200_001, 0])
    plan = ShardPlan(sizes, quotas, block_words=10, shard_blocks=250, seed=1)
    filled_shards = [
        shard for group in range(plan.groups) for shard in plan.fill(group)
    ]
    shard, slot, source, epoch, block, words = np.hstack(filled_shards)
    assert np.bincount(source, words).tolist() == [800_006, 200_001]
    assert (
        len(set(zip(source, epoch, block))) == len(set(zip(shard, slot))) == len(shard)
    )
    assert set(np.bincount(shard)[:-1]) == {250}
    counts = np.bincount(shard, source)[:-1]
    assert counts.var() == pytest.approx(250 * 0.2 * 0.8, rel=0.25)
    assert abs(np.corrcoef(shard[source == 1], block[source == 1])[0, 1]) < 0.05


def test_sources_meet_targets_and_documents_are_sampled_at_most_twice(
    spark, corpus_dir
):
    usage = source_mix(spark, corpus_dir).toPandas()
    source_stats = usage.groupby("source", dropna=False).agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    sizes = source_stats["size"].to_numpy()
    weights = np.resize([5.0, 2, 1], len(source_stats))
    targets = allocate_with_caps(1.5 * sizes.sum(), weights, 2 * sizes)
    assert source_stats.target.tolist() == pytest.approx(targets)
    assert (source_stats["size"] == source_stats.source_size).all()
    assert (abs(source_stats.taken - source_stats.target) <= 0.5).all()
    assert (usage.taken <= 2 * usage["size"]).all()


def test_block_and_document_word_counts_match_reported_usage(spark):
    def make_text(doc_id: int, word_count: int) -> str:
        return " " + " \n".join(f"{doc_id}:{n}" for n in range(word_count))

    rows = [(n, make_text(n, 7 * n), "hot" if n % 3 else None) for n in range(30)]
    rows += [
        (30, make_text(30, 50_000), "hot"),
        (31, None, "hot"),
        (32, "unwanted", "other"),
    ]
    docs = documents(spark, rows)
    mix = mix_sources(
        docs, {"hot": 30, None: 1}, volume=0.9, block_words=16, shard_blocks=100
    )
    sampled_counts = +Counter(
        dict(collect_sorted(mix.usage(), col("doc_id").cast("string"), "taken"))
    )
    assert "32" not in sampled_counts and "BroadcastExchange" not in explain_plan(
        mix.excerpts
    )

    blocks = collect_sorted(mix.blocks(), "text")
    excerpts = collect_sorted(mix.documents(), "text", "doc_id")
    for texts in (blocks, excerpts):
        assert (
            Counter(word.split(":")[0] for row in texts for word in row[0].split())
            == sampled_counts
        )
    assert sum(len(block.split()) != 16 for (block,) in blocks) <= 4
    assert all(excerpt in rows[doc_id][1] for excerpt, doc_id in excerpts)

    repartitioned_mix = mix_sources(
        docs.repartition(5, "text"), {"hot": 30, None: 1}, 0.9, 2, 16, 100
    )
    assert collect_sorted(repartitioned_mix.usage()) == collect_sorted(mix.usage())


def test_handles_high_cardinality_sources(spark, without_broadcast):
    host_count = 100_001
    docs = spark.range(host_count).selectExpr(
        "id AS doc_id",
        "repeat('a ', int(1 + id % 23)) AS text",
        f"if(id < {host_count - 1}, format_string('%06d.example', id), NULL) AS source",
    )
    mix = training_mix(docs)
    usage = mix.usage().toPandas().sort_values("doc_id")
    sizes = 1 + np.arange(host_count) % 23
    weights = np.resize([5.0, 2, 1], host_count)
    targets = allocate_with_caps(1.5 * sizes.sum(), weights, 2 * sizes)
    assert np.array_equal(usage.target, targets) and np.array_equal(
        usage.taken, np.rint(targets)
    )
    positions = mix.excerpts.selectExpr("4096 * shard + slot AS place").toPandas().place
    assert np.array_equal(np.sort(positions), np.arange(len(positions)))


def test_allocates_targets_when_sources_reach_caps_almost_simultaneously(spark):
    weights = np.linspace(1, 1.005, 40)
    docs = documents(spark, [(n, 100 * "a ", f"{n:02}") for n in range(40)])
    mix = mix_sources(docs, lambda sources: dict(zip(sources, weights)), volume=1.999)
    targets = [target for _, target in collect_sorted(mix.usage(), "doc_id", "target")]
    assert targets == pytest.approx(
        allocate_with_caps(7996, weights, np.full(40, 200)), rel=1e-12
    )


def test_duplicate_rows_are_treated_as_separate_documents(spark):
    mix = mix_sources(documents(spark, 2 * [(None, "a b c", "s")]), {"s": 1}, volume=5)
    assert collect_sorted(mix.usage(), "doc_id", "size", "target", "taken") == 2 * [
        (None, 3, 12, 6)
    ]
    assert collect_sorted(mix.documents()) == 4 * [(None, "a b c")]


def test_handles_empty_input(spark):
    assert mix_sources(documents(spark, []), {}).usage().isEmpty()
