import os

import pytest

from ledgerlake.llm.bpe import read_vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> bytes:
    return read_vocabulary()


@pytest.fixture(scope="session")
def tiny_root() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
