import string

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, random_text
from tests.support import collect_sorted
from tillhouse.sources.scratch import materialise

PASSAGE = random_text(60, "passage")


def run_stages(spark, docs) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialise(stage(spark, docs, ""), name)
    return results


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (1, random_text(200, 1), "a"),
        (2, random_text(200, 1) + " end", "b"),
        *2 * [(3, random_text(100, 3), None)],
        (4, f"{random_text(100, 4)}!{PASSAGE}", "a"),
        (5, f"{PASSAGE}?{random_text(100, 5)}", "b"),
        (None, random_text(100, 6), "a"),
        (7, None, "a"),
        (8, "", "b"),
        (9, 100 * "spam ", "b"),
        (10, random_text(100_000, 10), "c"),
    ]
    rows = documents(spark, rows)
    return rows.selectExpr("*", "bigint(length(text)) AS n_chars")


@pytest.fixture(scope="module")
def stages(spark, docs):
    return run_stages(spark, docs)


def test_all_stages_except_last_preserve_input_columns(docs, stages):
    for stage_df in list(stages.values())[:-1]:
        assert stage_df.dtypes == docs.dtypes
        assert stage_df.filter("n_chars != length(text)").isEmpty()
        assert stage_df.filter("kept != 'extra' OR document != 'extra'").isEmpty()


def test_each_stage_produces_expected_output(stages):
    def get_doc_ids(stage: str) -> list:
        return [doc_id for (doc_id,) in collect_sorted(stages[stage], "doc_id")]

    assert get_doc_ids("quality_rules") == [None, 1, 2, 3, 3, 4, 5, 10]
    assert (
        get_doc_ids("near_duplicates")
        == get_doc_ids("repeated_passages")
        == [None, 1, 3, 4, 5, 10]
    )
    texts = dict(collect_sorted(stages["repeated_passages"], "doc_id", "text"))
    assert texts[1] == random_text(200, 1)
    assert (texts[4], texts[5]) == (
        f"{random_text(100, 4)}!",
        f"?{random_text(100, 5)}",
    )

    word_count = sum(
        len(text.split()) for (text,) in collect_sorted(stages["source_mix"], "text")
    )
    assert word_count == pytest.approx(
        1.5 * sum(len(text.split()) for text in texts.values()), abs=2
    )
    assert get_doc_ids("source_mix").count(1) == 2 and get_doc_ids(
        "sentencepiece"
    ) == get_doc_ids("source_mix")
    assert stages["sentencepiece"].filter("NOT round_trip OR size(ids) = 0").isEmpty()


def test_removes_repeated_passages_over_fifty_words_regardless_of_word_length(spark):
    shortest_passage = " ".join(string.ascii_letters[:51])
    fifty_words = " ".join(map(str, range(50)))
    unspaced_passage = random_text(60).replace(" ", "")
    cases = [
        (f"één {shortest_passage} two", "één  two"),
        (f'three:"{shortest_passage}".', 'three:"".'),
        (f"{shortest_passage}\nfour {shortest_passage}", "\nfour "),
        (f"five {unspaced_passage}", "five "),
        (f"{unspaced_passage} six", " six"),
        *(
            (text, text)
            for text in (
                f"seven {fifty_words} eight",
                f"ten {fifty_words} eleven",
                "",
                None,
            )
        ),
    ]
    input_df = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    input_df = input_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    result_df = corpus_pipeline.cut_repeated_passages(spark, input_df, "")
    assert collect_sorted(result_df, "doc_id", "text") == [
        (n, expected) for n, (_, expected) in enumerate(cases)
    ]


def test_handles_empty_corpus(spark, docs, tmp_path):
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
