import random
import re

import pytest

from tests.llm.corpus import documents, random_text
from tests.support import (
    assert_same_rows,
    create_df,
    explain_plan,
    run_sql,
    collect_sorted,
)
from tillhouse.llm.containment import containment_join
from tillhouse.llm.license_templates import TEMPLATES
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.queries import license_scan
from tillhouse.llm.sql import statement

REWORDED_BSD = """
 * REDISTRIBUTION and use in source and binary forms, with or without
 * change, are permitted provided that the following conditions are met:
"""


def test_phrases_match_reference_sql(spark, corpus_dir):
    expected = run_sql(statement("license_phrases"), corpus_dir)
    result_df = license_scan(spark, corpus_dir)
    actual = result_df.toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    for row in actual.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", explain_plan(result_df))


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(threshold)

    def sample_tokens(max_tokens: int) -> list[str]:
        return rng.choices("abcdefghijklmn", range(1, 15), k=rng.randint(0, max_tokens))

    templates = [set(sample_tokens(14)) for _ in range(25)]
    blocks = [sample_tokens(25) for _ in range(300)]
    expected = [
        (block_id, template_id, len(template & set(tokens)) / len(template))
        for block_id, tokens in enumerate(blocks)
        for template_id, template in enumerate(templates)
        if template
        and 10 * len(template & set(tokens)) >= round(10 * threshold) * len(template)
    ]
    rows = [
        (block_id, token)
        for block_id, tokens in enumerate(blocks)
        for token in [*tokens, None, "other"]
    ]
    joined_df = containment_join(
        create_df(spark, "block int, token string", rows), templates, threshold
    )
    assert collect_sorted(joined_df, "block", "template", "containment") == expected


def test_detects_every_notice_and_distinguishes_gpl_variants(spark):
    rows = [
        (n, f"{random_text(3 * n)}. {template.notice}. {random_text(40)}")
        for n, template in enumerate(TEMPLATES)
    ]
    result_df = scan_licenses(documents(spark, rows))
    for doc_id, labels, score in collect_sorted(result_df, "doc_id", "labels", "score"):
        assert TEMPLATES[doc_id].label in labels and score == 1
        assert len({"gpl", "lgpl", "agpl"} & set(labels)) <= 1


def test_handles_reworded_notices_long_texts_and_edge_cases(spark):
    rows = [
        (1, f"{random_text(200_000)} {REWORDED_BSD}"),
        (2, "Released under the BSD License"),
        (3, f"all rights {random_text(200)} rights reserved"),
        (4, None),
        *2 * [(None, "MIT license")],
    ]
    result_df = scan_licenses(documents(spark, rows), keep=["doc_id", "labels"])
    assert collect_sorted(result_df, "doc_id", "labels", "phrase_starts", "score") == [
        *2 * [(None, ["mit"], [0], 0)],
        (1, ["bsd"], [], 0.9),
        *((doc_id, [], [], 0) for doc_id in (2, 3, 4)),
    ]


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
