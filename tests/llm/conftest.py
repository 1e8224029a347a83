import os

import pytest


@pytest.fixture(scope="session")
def sample_corpus(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_path():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
