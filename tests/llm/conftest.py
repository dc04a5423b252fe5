"""Data directory fixtures for the corpus tests."""

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def awkward_corpus_dir(tmp_path_factory):
    return corpus.write_tables(
        tmp_path_factory.mktemp("corpus"), **corpus.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return corpus.write_tables(tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="session", params=["shop_dir", "awkward_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
