import re

import numpy as np
import pytest

from tests.llm.corpus import documents, random_text
from tests.support import (
    assert_same_rows,
    create_df,
    explain_plan,
    run_sql,
    collect_sorted,
)
from tillhouse.llm.quality import SIGNALS, fit_prior, evaluate_quality
from tillhouse.llm.queries import quality_verdicts
from tillhouse.llm.sql import statement


def test_query_matches_reference_sql(spark, corpus_dir):
    result_df = quality_verdicts(spark, corpus_dir)
    assert_same_rows(
        result_df.toArrow(), run_sql(statement("quality_verdicts"), corpus_dir)
    )
    assert not re.search("Python|Arrow", explain_plan(result_df))


def test_rejects_only_hosts_with_many_failures(spark, without_broadcast):
    counts_by_host = {f"good{n}": (38, 2) for n in range(30)}
    counts_by_host |= {"spam": (60, 540), "unlucky": (1, 2), None: (1, 50)}
    rows = [
        (text, host)
        for host, (pass_count, fail_count) in counts_by_host.items()
        for text in pass_count * [random_text(60)] + fail_count * ["buy"]
    ]
    docs = documents(spark, ((n, *row) for n, row in enumerate(rows)))
    evaluated_df = evaluate_quality(docs, keep=["source"])
    retained_counts = dict(
        collect_sorted(evaluated_df.filter("kept").groupBy("source").count())
    )
    assert retained_counts == {
        host: pass_count
        for host, (pass_count, _) in counts_by_host.items()
        if host != "spam"
    }
    assert evaluated_df.count() == len(rows)


def test_fit_prior_recovers_beta_parameters_of_host_failure_rates(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 3000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    counts_df = create_df(
        spark, "documents long, failures long", zip(sizes.tolist(), failures.tolist())
    )
    assert fit_prior(counts_df) == pytest.approx((2, 8), rel=0.15)


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    long_line = random_text(100_000)
    rows = [
        (1, f"{long_line}\n{long_line}"),
        (2, "x" * 1_000_000),
        (None, "a b c a b"),
        (None, "a b c a b"),
    ]
    assert collect_sorted(
        evaluate_quality(documents(spark, rows)), "doc_id", *SIGNALS, "kept"
    ) == [
        *2 * [(None, 5, 5, 0, 0, 0, 0, False)],
        (1, 200_000, 2 * len(long_line.replace(" ", "")), 0, 1, 200_000, 0, False),
        (2, 1, 1_000_000, 0, 0, 0, 0, False),
    ]


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
