"""Fixtures for the typical, edge-case and empty corpus directories."""

import pytest

from tests.llm.corpus import EDGE_CASE_ITEMS, EDGE_CASE_ROWS, write_corpus


@pytest.fixture(scope="session")
def typical_corpus(typical_dir) -> str:
    return typical_dir


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    labels = [
        (doc_id, i % 2, (None, 0, 1)[i % 3])
        for i, (doc_id, _) in enumerate(EDGE_CASE_ROWS)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS, EDGE_CASE_ITEMS, labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("none"), [], [], [])


@pytest.fixture(params=["typical", "odd", "empty"])
def corpus_dir(request) -> str:
    """Parametrize a test over the three corpus directories."""
    return request.getfixturevalue(f"{request.param}_corpus")
