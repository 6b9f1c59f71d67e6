import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import batches
from tallyhouse.llm.byte_bpe import tokenizer_from_ranks
from tallyhouse.llm.jobs import BYTE_RANKS_FILE, WORD_TOKENIZER_FILE
from tallyhouse.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizer:
    return tokenizer_from_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE))


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER_FILE)))


@pytest.fixture
def small_slices(monkeypatch):
    """Lower ``SLICE_BYTES`` so that a text of a few thousand words exceeds one slice."""
    monkeypatch.setattr(batches, "SLICE_BYTES", 4_000)
