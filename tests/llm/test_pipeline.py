"""End-to-end pipeline tests. The injected toxic text and password are synthetic."""

import inspect

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sluiceway.llm import queries
from tests.support import read_dataset_rows, rows_of

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
]


def test_pipeline_retains_most_documents(spark, small_data):
    rows = rows_of(corpus_pipeline.run(spark, small_data).select("doc_id", "lossless"))
    toxic_ids = {
        row["doc_id"] for row in read_dataset_rows(small_data, "labels") if row["toxic"]
    }
    assert 0.6 < len(rows) / len(read_dataset_rows(small_data, "documents")) < 0.9
    assert len(toxic_ids & dict(rows).keys()) < 0.25 * len(toxic_ids)
    assert all(lossless for _, lossless in rows)


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda f: f.__name__
)
def test_empty_input_returns_no_rows(spark, small_data, tmp_path, query):
    for name in ("documents", "labels", "benchmark", "embeddings", "pages"):
        empty_table = pq.read_schema(f"{small_data}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
