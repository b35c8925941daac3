"""The package's jobs and the pipeline over corpus tables without any rows."""

import pytest

import corpus_pipeline
from marketlens.llm import jobs

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars int",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
JOBS = [
    jobs.shard_documents, jobs.score_document_quality, jobs.encode_documents, jobs.nearest_embeddings, jobs.count_document_tokens, jobs.archive_pages,
    jobs.embedding_near_duplicates, jobs.simhash_near_duplicates, jobs.remove_repeated_document_passages, jobs.pack_documents,
    jobs.rearrange_documents, jobs.compress_embeddings, jobs.identify_languages, corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLES.items():
        rows = [(1, 1, 0)] if name == "labels" else []  # labels of documents that are gone
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty_tables, job):
    assert job(spark, empty_tables).count() == 0
