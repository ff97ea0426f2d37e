import os

import pyarrow.parquet as pq
import pytest
import tokenizers

from tallyvault.llm.byte_pairs import DEFAULT_TOKENIZER
from tallyvault.llm.tokenization import Tokenizer


@pytest.fixture(scope="session")
def sample_rows(small_dir) -> list[tuple]:
    table = pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer.load(spark)


@pytest.fixture(scope="session")
def merging_tokenizer() -> tokenizers.Tokenizer:
    """Load a reference Hugging Face tokenizer that uses the same vocabulary and applies BPE merges sequentially."""
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
