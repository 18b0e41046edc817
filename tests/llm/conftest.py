"""Fixtures that write text corpus tables to temporary source folders."""

import pytest
from hypothesis import settings

from tests.llm.corpus import CONFLICTING_COLUMNS, make_edge_case_corpus, write_corpus

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def odd_corpus_folder(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        CONFLICTING_COLUMNS,
        **make_edge_case_corpus()
    )


@pytest.fixture(scope="session")
def empty_corpus_folder(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
