import os

import pytest

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="session")
def piece_model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()
