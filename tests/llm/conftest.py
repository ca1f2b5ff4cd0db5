import os
from pathlib import Path

import pytest

from gradewell.llm.byte_bpe import ByteBpe
from tests.llm.corpora import SCHEMAS, tiktoken_encoding
from tests.support.checks import Tables


@pytest.fixture(scope="session")
def corpus():
    """A realistic corpus with duplicates, low-quality documents and labels."""
    return Tables(str(Path(os.environ["TEST_DATA_DIR"], "sf0.01")), SCHEMAS)


@pytest.fixture(scope="session")
def tokenizer():
    return ByteBpe.load()


@pytest.fixture(scope="session")
def expected_ids():
    return tiktoken_encoding("byte_bpe_50k.tiktoken").encode_ordinary
