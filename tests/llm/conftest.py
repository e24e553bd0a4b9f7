import pytest
from tokenizers import Tokenizer

from fieldstream.llm.queries import BYTE_PAIR_FILE
from fieldstream.llm.vocabulary import Vocabulary, vocabulary_path


@pytest.fixture(scope="session")
def byte_pairs() -> Vocabulary:
    return Vocabulary.read(BYTE_PAIR_FILE)


@pytest.fixture(scope="session")
def library_ids():
    tokenizer = Tokenizer.from_file(str(vocabulary_path(BYTE_PAIR_FILE)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
