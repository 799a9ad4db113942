import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from orderloom.llm.bpe import BpeTokenizer
from orderloom.llm.jobs import TOKENIZER_FILE, load_tokenizer
from tests.llm.corpus import make_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd corpus"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(scope="session")
def tokenizer() -> BpeTokenizer:
    return load_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE))
