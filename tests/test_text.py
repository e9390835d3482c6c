"""Tests for text repair. All corrupted text here is synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from tests.support import apply, create_df, collect_sorted
from tillhouse.functions import text
from tillhouse.plans.text_audits import restore_lost_characters, inject_text_faults


def garbled(clean: str) -> str:
    return "".join(
        bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in clean.encode()
    )


def repaired(raw: str) -> str:
    if not re.search("[ÃÂ]|â[€‚]", raw):
        return raw
    try:
        return b"".join(
            c.encode("latin-1" if c < "Ā" else "cp1252") for c in raw
        ).decode()
    except UnicodeError:
        return raw


def reference_clean_name(raw: str) -> str:
    decoded = (
        raw.replace("&amp;", "&").replace("&aacute;", "á").replace("&eacute;", "é")
    )
    return re.sub(
        r"\s+", " ", repaired(decoded).replace("�", ""), flags=re.ASCII
    ).strip(" ")


@pytest.fixture(scope="module")
def random_texts() -> list[str]:
    fragments = [
        *"aZ ñÁÍÝàÃÂâ€—“”‚日😀\t\n\v\xa0\x81�&;",
        "&amp;",
        "&eacute;",
        "aacute;",
        "  ",
    ]
    rng = random.Random(7)
    texts = set()
    for _ in range(1500):
        sample = "".join(rng.choices(fragments, k=rng.randrange(7)))
        for _ in range(rng.randrange(4)):
            sample = garbled(sample)
        texts.update([sample, sample[:-1], sample + rng.choice(fragments)])
    return sorted(texts)


def test_garble_matches_python_codecs(spark, random_texts):
    assert apply(spark, text.garble, random_texts) == list(map(garbled, random_texts))


def test_repair_matches_python_codecs(spark, random_texts):
    assert apply(spark, text.repair_mojibake, random_texts) == list(
        map(repaired, random_texts)
    )


def test_name_cleaning_matches_python_reference(spark, random_texts):
    df = create_df(spark, "raw string", zip(random_texts)).repartition(2)
    actual = dict(text.with_clean_name(df, "raw", "name").collect())
    assert actual == {raw: reference_clean_name(raw) for raw in random_texts}


def test_garble_and_repair_round_trip(spark):
    clean = [
        "Jabón",
        "Edición — “x”",
        "Á Í Ý à",
        "日本 é",
        "€5",
        "ñ" * 5000,
        "plain",
        "",
        None,
    ]
    assert (
        apply(spark, lambda value: text.repair_mojibake(text.garble(value)), clean)
        == clean
    )


def test_repair_leaves_mojibake_false_positives_unchanged(spark):
    clean = ["CHÂTEAU", "SÃO PAULO", "JabÃ³n ó", "Ã³ 中", "Ã³ 😀"]
    assert apply(spark, text.repair_mojibake, clean) == clean


def test_repairs_all_mojibake_layers(spark):
    layers = ["ñ"]
    for _ in range(9):
        layers.append(garbled(layers[-1]))
    assert apply(spark, text.repair_all_layers, layers) == [
        ("ñ", count) for count in range(10)
    ]


def test_issue_type_and_flag_for_each_fault(spark):
    cases = [
        ("a� Ã &amp;  ", "ok", "caracter_reemplazo", True),
        ("CHÂTEAU &amp;", None, "mojibake", True),
        (" &ntilde;", "ok", "entidad_html", True),
        ("a  b", "ok", "espacios", True),
        (" a", "ok", "espacios", False),
        ("a \n", "ok", "limpio", False),
        ("&#225;\t\t", "ok", "limpio", False),
        ("a", "BaÃ±o", "limpio", True),
        (None, "BaÃ±o", "limpio", True),
        (None, "ok", "limpio", None),
        ("a", None, "limpio", None),
    ]
    df = create_df(spark, "name string, category string", cases)
    name, category = col("name"), col("category")
    result_df = df.select(
        "*", text.issue_type(name), text.has_text_issue(name, category)
    )
    assert set(result_df.collect()) == set(cases)


def test_injects_each_fault_class(spark):
    corrupted_df = inject_text_faults(
        create_df(spark, "title string", [("Té & ß",), (None,)]), "title"
    )
    assert [name for _, _, name in collect_sorted(corrupted_df)] == [
        *6 * [None],
        "TÃ© & ÃŸ",
        "T&eacute; &amp; ß &amp; Co.",
        "Arom�tico Té & ß",
        "   TÉ & SS   ",
        *2 * ["Té & ß"],
    ]


def test_lost_characters_are_restored_from_most_frequent_match(spark):
    names = ["a�o ñ� x�", "año año", "aéo", "ano", "aüo Ã", "ñú", "éú", "ñ😀"]
    report_df = restore_lost_characters(
        create_df(spark, "name string", zip(names)), "name"
    )
    assert collect_sorted(report_df) == [
        ("a�o", 1, 2, "año"),
        ("x�", 1, 0, None),
        ("ñ�", 1, 2, "ñú"),
    ]
