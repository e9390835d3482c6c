from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import settings

from tests.llm.corpus import random_text

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "a a a a",
    "line\n\nline\n \n \nline\r\nLINE",
    "MIT\nLicense, cc-by; İ CC BY apache licenses mit license",
    "日本語 😀 #$%",
    *2 * [random_text(120)],
]
EDGE_CASE_VECTORS = [
    None,
    64 * [0.0],
    *(63 * [1.0] + [last] for last in [None, float("nan"), *8 * [1]]),
]


@pytest.fixture(scope="session")
def corpus_dir(samples, tmp_path_factory) -> str:
    """Create a directory with the smallest sample corpus plus handwritten edge-case rows."""
    edge_case_rows = {
        "documents": [
            {"doc_id": -n, "text": text}
            for n, text in enumerate(EDGE_CASE_TEXTS, start=1)
        ],
        "embeddings": [
            {"vec_id": -50 * n, "embedding": v}
            for n, v in enumerate(EDGE_CASE_VECTORS, 1)
        ],
        "pages": [{"page_id": -1}, {"page_id": -2, "url": "nonsense", "html": ""}],
        "labels": [{"doc_id": -1}],
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in edge_case_rows.items():
        sample = pq.read_table(samples / "sf0.001" / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows, sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
