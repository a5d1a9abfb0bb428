import pytest

from tests.llm.corpus import write_corpus, write_edge_case_corpus
from tidefit.llm import joins
from tidefit.session import run_concurrently


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture
def on_each_corpus(spark, small, odd_corpus, empty_corpus):
    """Return a function that runs a check concurrently on the typical, edge-case and empty corpora."""

    def run(check):
        run_concurrently(
            spark,
            lambda: check(small),
            lambda: check(odd_corpus),
            lambda: check(empty_corpus),
        )

    return run


@pytest.fixture
def without_broadcasts(monkeypatch, as_if_large):
    """Force the join strategies used for tables that are too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
