import pytest
from tokenizers import Tokenizer

from tests.support import rows
from tillwise.llm.tokens import tokenizer_path
from tillwise.sources.tables import read_table


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="session")
def sample_texts(spark, small_shop):
    return dict(rows(read_table(spark, small_shop, "documents"), "doc_id", "text"))


@pytest.fixture(scope="session")
def sample_ids(library, sample_texts):
    return {
        doc_id: library.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in sample_texts.items()
    }
