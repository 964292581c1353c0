import os
import random
from pathlib import Path

import pytest

from tallyhouse.llm.queries import TOKENIZER_NAME
from tests.llm.corpora import make_multi_partition_session


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture(scope="session")
def scattered(spark):
    return make_multi_partition_session(spark)


@pytest.fixture(scope="session")
def corpus_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.01"))


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}.",
            pytrace=False,
        )
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME))
