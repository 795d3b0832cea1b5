"""Fixtures for the corpus operators. ``TOKENIZER_DIR`` is the directory of vocabulary files."""

from __future__ import annotations

import pytest

from tests.llm.corpora import make_dataset, make_edge_case_documents
from tests.support import NO_BROADCAST_CONF, Dataset, configured


@pytest.fixture(scope="session")
def corpus(tiny, tmp_path_factory) -> Dataset:
    """Return the smallest documents table extended with the edge-case documents."""
    return make_dataset(
        tmp_path_factory.mktemp("corpus"),
        tiny.rows("documents") + make_edge_case_documents(),
    )


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins to exercise the query plans used for large tables."""
    with configured(spark, NO_BROADCAST_CONF):
        yield
