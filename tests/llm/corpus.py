"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StringType

from tallyvault.schemas import build_schema
from tests.support import make_df

DOCUMENTS_SCHEMA = build_schema(doc_id=LongType(), text=StringType())

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key",
    "score",
    "blob",
    "secrets",
    "node",
    "kept",
    "words",
    "digest",
    "held_out",
    "rank",
    "_salt",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate `num_words` synthetic words. Each seed produces a different, reproducible sequence."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa bé dor fi gul ña po qua ri zen".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (-(2**62), None),
    (-1, ""),
    (900, " \t\r\n\x0b\x0c"),
    (901, "One"),
    (902, "ÉTÉ Été été K İ 😀😀 a b c \x00 \x1c d\x85e"),
    (903, "x" * 70_000),
    (904, generate_text(904, 30)),
    (904, generate_text(904, 30)),
    (905, generate_text(905, 12)),
    (905, generate_text(906, 12)),
    (None, generate_text(907, 25)),
    (2**62, "the " * 300),
]


def make_documents_df(spark, rows) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows, adding columns that collide with the operators' internal ones."""
    return (
        make_df(spark, rows, DOCUMENTS_SCHEMA)
        .repartition(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )
