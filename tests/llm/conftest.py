"""Sample corpus fixtures and cluster-like shuffle settings for every corpus test."""

import os

import pytest

from tests.llm.corpora import read_column_by_id


@pytest.fixture(autouse=True)
def like_a_cluster(many_tasks):
    """Shuffle even small inputs across multiple tasks."""


@pytest.fixture(scope="session")
def sample_corpus():
    """Return the path to the sample dataset of 1,000 documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(spark, sample_corpus):
    return read_column_by_id(spark, sample_corpus, "text")
