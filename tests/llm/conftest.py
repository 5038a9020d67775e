import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def sample_corpus(sample_forum) -> str:
    return sample_forum


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    return corpora.write(
        tmp_path_factory.mktemp("awkward"), "documents", corpora.EDGE_CASE_DOCUMENTS
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in corpora.SCHEMAS:
        corpora.write(data_dir, name, [])
    return str(data_dir)


@pytest.fixture(params=["sample_corpus", "awkward_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
