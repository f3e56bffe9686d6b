import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from aislerank.llm.vocabulary import DEFAULT_FILE, load_vocabulary
from tests.llm.corpora import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def sample_corpus(sample_shop):
    """Return the path to a 1,000-document corpus stored alongside the sample shop's tables."""
    return sample_shop


@pytest.fixture(scope="session")
def large_corpus(large_shop):
    return large_shop


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("awkward_corpus"), make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["awkward_corpus", "sample_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    """Load the same vocabulary file with `tokenizers` as an independent reference implementation."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE))
