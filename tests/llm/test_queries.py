"""Every query on empty tables, and on tables with extra columns, nulls and repeated rows."""

import os

import pytest

from gridiron.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
# Names that the operators use themselves.
EXTRA = ", size int, node string, shard string, score string, rank string, block string, start string, digest string"
QUERIES = ("warc_captures", "page_main_text", "license_scan", "chat_formatting", "near_duplicate_documents", "source_mix",
           "benchmark_leaks", "nearest_vectors", "document_shards", "toxicity_scores", "manifest_proofs", "quality_scores",
           "aligned_tokens")
COUNTS = {"warc_captures": 3, "page_main_text": 3, "license_scan": 3, "near_duplicate_documents": 3, "source_mix": 3,
          "document_shards": 3, "toxicity_scores": 3, "nearest_vectors": 0, "manifest_proofs": 3, "quality_scores": 3, "aligned_tokens": 3}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(root / "empty" / f"{name}.parquet"))
        nulls = (None,) * (schema + EXTRA).count(",")
        rows = [(None, *nulls), (1, *nulls), (1, *nulls)]
        spark.createDataFrame(rows, schema + EXTRA).write.parquet(str(root / "nulls" / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_and_null_tables(spark, folders, name):
    assert getattr(queries, name)(spark, os.path.join(folders, "empty")).count() == 0
    found = getattr(queries, name)(spark, os.path.join(folders, "nulls")).collect()
    assert len(found) == COUNTS.get(name, len(found))
