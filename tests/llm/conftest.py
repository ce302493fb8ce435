import os

import pytest

from loanprism.llm import joins, queries


@pytest.fixture(params=["broadcast", "salted_shuffle"])
def both_join_plans(request, monkeypatch) -> None:
    """Run a test with both lookup strategies: a broadcast join and the salted shuffle join used for large corpora."""
    if request.param == "salted_shuffle":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


@pytest.fixture(scope="session")
def byte_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER)
