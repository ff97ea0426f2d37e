"""Corpus table reader and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tallyvault.sources.tables import table_path

ROW_KEY_DDL = "struct<doc_id: long, text_hash: long>"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all of its stored columns."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def row_key() -> Column:
    """Build a composite key of `doc_id` and text hash that identifies a document even if ids are null or duplicated."""
    return struct("doc_id", xxhash64(sanitize_text())).cast(ROW_KEY_DDL)


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `row_key`, `text` and `extra_cols`, to avoid name collisions with an operator's internal columns."""
    return docs.select(
        row_key().alias("row_key"), sanitize_text().alias("text"), *extra_cols
    )


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document is in `fold`, using the CRC-32 of its decimal `doc_id`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
