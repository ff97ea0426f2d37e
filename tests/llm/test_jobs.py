"""Test invariants shared by all corpus jobs and the pipeline that chains them."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tallyvault.llm.documents import read_corpus_table
from tallyvault.llm.tasks import CHUNK_BYTES
from tallyvault.sources.scratch import ScratchSpace
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text


@pytest.fixture(scope="module")
def empty_corpus(small_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "benchmark", "conversations", "embeddings"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet").slice(0, 0),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize("job", [corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_each_stage_transforms_rows_and_preserves_schema(
    spark, small_dir, sample_rows, scratch, merging_tokenizer
):
    benchmark_text = pq.read_table(f"{small_dir}/benchmark.parquet")["text"][0].as_py()
    positive_labels = (
        read_corpus_table(spark, small_dir, "labels")
        .filter("quality = 1")
        .orderBy("doc_id")
        .collect()
    )
    texts = [
        text
        for text in (dict(sample_rows)[row.doc_id] for row in positive_labels)
        if len(text) > 2000
    ]
    first, second, third = (" ".join(reversed(text.split(" "))) for text in texts[:3])
    # The spam text and the password are synthetic test data.
    injected_texts = [
        first,
        f"{first} again",
        f"{second} {benchmark_text}",
        f"{third} password={'z' * 14}",
        "BUY!! NOW!! " * 90,
    ]
    docs_df = make_documents_df(
        spark,
        sample_rows + EDGE_CASE_ROWS + list(enumerate(injected_texts, start=1000)),
    )
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))

    retained_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = scratch.store(stage(spark, docs_df, small_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        retained_by_stage.append(
            sorted(
                row.doc_id - 1000
                for row in docs_df.filter("doc_id BETWEEN 1000 AND 1004").collect()
            )
        )
    assert retained_by_stage == [[0, 1, 2, 3], [0, 2, 3], [0, 3], [0, 3]]
    assert docs_df.filter(length("text") != col("n_chars")).isEmpty()

    encoded_rows = corpus_pipeline.encode(spark, docs_df, small_dir).collect()
    assert len(encoded_rows) == docs_df.count() and all(
        row.is_lossless for row in encoded_rows
    )
    (redacted_token_ids,) = [
        row.token_ids for row in encoded_rows if row.doc_id == 1003
    ]
    assert (
        merging_tokenizer.decode(redacted_token_ids) == f"{third} password=[REDACTED]"
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_retains_edge_case_rows(spark, small_dir, name, stage):
    expected = (
        set(EDGE_CASE_ROWS)
        if stage is corpus_pipeline.keep_one_of_each_group
        else EDGE_CASE_ROWS
    )
    assert len(
        stage(spark, make_documents_df(spark, EDGE_CASE_ROWS), small_dir).collect()
    ) == len(expected)


@pytest.fixture(scope="module")
def long_corpus(spark, small_dir, tmp_path_factory) -> str:
    """Write two documents that exceed the chunk size and differ only in their suffix. The password is synthetic."""
    corpus_dir = tmp_path_factory.mktemp("long_corpus")
    body = ".\n".join(generate_text(seed, 130) for seed in range(1_000))
    benchmark_text = pq.read_table(f"{small_dir}/benchmark.parquet")["text"][0].as_py()
    rows = [
        (1, body),
        (2, f"{body}\n{benchmark_text}\nAll rights reserved. password={'z' * 14}"),
    ]
    assert len(body.encode()) > CHUNK_BYTES
    make_documents_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{small_dir}/{name}.parquet", corpus_dir)
    return str(corpus_dir)


def test_pipeline_stores_at_most_two_corpus_copies_at_once(
    spark, small_dir, tmp_path, monkeypatch
):
    original_store = ScratchSpace.store
    copy_counts = []

    def store_and_count(scratch, df):
        stored_df = original_store(scratch, df)
        files = [
            next(table.glob("*.parquet"))
            for table in tmp_path.glob("*/*")
            if (table / "_SUCCESS").exists()
        ]
        copy_counts.append(
            sum(
                bool({"text", "token_ids"} & set(pq.read_schema(file).names))
                for file in files
            )
        )
        return stored_df

    monkeypatch.setattr(
        "tallyvault.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    monkeypatch.setattr(ScratchSpace, "store", store_and_count)
    assert not corpus_pipeline.run(spark, small_dir).isEmpty()
    assert max(copy_counts) == 2 and len(list(tmp_path.iterdir())) == 1
