import pyarrow.parquet as pq
import pytest

from tillworks.llm.queries import PACKING_TOKENIZER, TOKEN_FILE_TOKENIZER
from tillworks.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer():
    return resolve_tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return resolve_tokenizer_path(TOKEN_FILE_TOKENIZER)


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the sample corpus texts keyed by doc_id."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
