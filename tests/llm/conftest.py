import pytest

from tenderlens.llm.pieces import PieceTokenizer
from tenderlens.llm.queries import default_tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> PieceTokenizer:
    return default_tokenizer()
