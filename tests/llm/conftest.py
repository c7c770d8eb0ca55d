import pytest
from tokenizers import Tokenizer

from riskloom.llm.vocabulary import parse_vocabulary, read_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="session")
def vocabulary():
    return parse_vocabulary(read_tokenizer())
