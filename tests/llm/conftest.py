from __future__ import annotations

import os

import pytest

from tillhouse.llm.tables import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
