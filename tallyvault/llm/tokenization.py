"""Column functions that encode text to token ids and decode it again, using a fixed-size broadcast vocabulary.

Rows are processed independently, with no shuffle. Null text has no tokens, and a null id array decodes to an empty
string. Texts are never truncated. Duplicate rows produce identical results, other columns may have any name, and empty
input produces an empty result.
"""

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyvault.llm.byte_pairs import Vocabulary
from tallyvault.llm.documents import sanitize_text
from tallyvault.llm.tasks import map_chunks, apply_text_udf
from tallyvault.sources.shipping import ship_package


def _decode_batch(vocabulary: Vocabulary, id_lists: pa.Array) -> list[str]:
    return [
        vocabulary.decode(ids.values.fill_null(-1).to_numpy()) if ids.is_valid else ""
        for ids in id_lists
    ]


class Tokenizer:
    """Tokenizer backed by a vocabulary that is broadcast to the executors."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        ship_package(spark)
        self.shared: Broadcast[Vocabulary] = spark.sparkContext.broadcast(vocabulary)

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Tokenizer":
        return cls(spark, Vocabulary.load(path))

    def encode(self, text: Column) -> Column:
        broadcast_vocab = self.shared
        return apply_text_udf(
            lambda texts: broadcast_vocab.value.encode(texts), "array<int>", text
        )

    def decode(self, ids: Column) -> Column:
        """Decode each array of token ids to text, skipping null and unknown ids."""
        broadcast_vocab = self.shared

        def decode(id_lists: pa.Array) -> pa.Array:
            return pa.array(_decode_batch(broadcast_vocab.value, id_lists), pa.string())

        return arrow_udf(decode, "string")(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode each row, returning `doc_id`, `token_ids`, the `decoded` text and an `is_lossless` flag."""
        broadcast_vocab = self.shared

        def round_trip_chunk(chunk: pa.RecordBatch) -> dict:
            ids = broadcast_vocab.value.encode(chunk["text"])
            decoded = _decode_batch(broadcast_vocab.value, ids)
            is_lossless = [
                original == restored
                for original, restored in zip(chunk["text"].to_pylist(), decoded)
            ]
            return {
                "doc_id": chunk["doc_id"],
                "token_ids": ids,
                "decoded": decoded,
                "is_lossless": is_lossless,
            }

        schema = (
            "doc_id long, token_ids array<int>, decoded string, is_lossless boolean"
        )
        return map_chunks(
            docs.select("doc_id", sanitize_text().alias("text")),
            round_trip_chunk,
            schema,
        )
