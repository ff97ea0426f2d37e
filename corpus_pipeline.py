"""Turn raw documents into token IDs: quality filtering, near-deduplication, decontamination, redaction and tokenization.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_TABLE

The input folder contains the `documents`, `labels` and `benchmark` tables. Each stage consumes the full output of
the previous one, and all but the last preserve their input columns, regardless of name. Every column is nullable:
null text is treated as empty, and a null ID is treated like any other ID. Text is never truncated, and empty
input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tallyvault.llm import decontamination, quality
from tallyvault.llm.documents import read_corpus_table
from tallyvault.llm.jobs import training_labels
from tallyvault.llm.near_duplicates import drop_near_duplicates
from tallyvault.llm.secret_scans import ScanLedger
from tallyvault.llm.tokenization import Tokenizer
from tallyvault.operators.joins import unique_column_name
from tallyvault.session import get_session
from tallyvault.sources.files import Location
from tallyvault.sources.scratch import ScratchSpace, run_stages
from tallyvault.sources.tables import publish_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled subset of `docs` and drop the documents it rejects.

    Duplicate rows are kept or dropped together. Nothing is dropped unless the training data contains both classes.
    """
    model = quality.train_classifier(
        quality.extract_document_features(docs), training_labels(spark, sf_dir)
    )
    return quality.filter_by_quality(docs, model) if model.knows_both_classes else docs


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. Texts with no words are not clustered."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark_items = decontamination.build_completion_items(
        read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark_items)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in `text` without dropping rows, and update `n_chars` where the length changes."""
    original_length_col = unique_column_name(docs, "length_before")
    masked_df = ScanLedger(ScratchSpace(spark)).redact(
        docs.withColumn(original_length_col, length("text"))
    )
    if "n_chars" in docs.columns:
        new_length = length("text").cast(docs.schema["n_chars"].dataType)
        length_changed = length("text") != col(original_length_col)
        masked_df = masked_df.withColumn(
            "n_chars", when(length_changed, new_length).otherwise(col("n_chars"))
        )
    return masked_df.drop(original_length_col)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `doc_id`, `n_tokens`, `token_ids` and `is_lossless` (whether the text round-trips)."""
    encoded_df = Tokenizer.load(spark).round_trip(docs)
    return encoded_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "is_lossless",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is materialized as Parquet in the shared folder and deleted once the next one is written.
    """
    stages = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_stages(read_corpus_table(spark, sf_dir), stages)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input_folder")
    parser.add_argument("output_table")
    arguments = parser.parse_args()
    session = get_session("corpus_pipeline")
    publish_table(
        Location(session, arguments.output_table), run(session, arguments.input_folder)
    )
