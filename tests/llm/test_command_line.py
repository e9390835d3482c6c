import pyarrow.parquet as pq

from tillhouse.llm.__main__ import QUERIES, main


def test_cli_writes_full_query_result(spark, setting, corpus_dir, path):
    setting("spark.sql.session.timeZone", "UTC")
    main(["piece_ids", "--data-dir", corpus_dir, "--output", path])
    document_count = pq.read_metadata(f"{corpus_dir}/documents.parquet").num_rows
    assert spark.read.parquet(path).count() == document_count
    assert len(QUERIES) == 10
