import pytest

from tests.llm.samples import connect_to_corpus, write_edge_case_corpus


@pytest.fixture(scope="session")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def database(corpus):
    return connect_to_corpus(corpus)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_edge_case_corpus(tmp_path_factory.mktemp("corpus"))


@pytest.fixture(params=["corpus", "odd_corpus"])
def any_corpus(request) -> str:
    return request.getfixturevalue(request.param)
