"""Fixtures for the corpus tests."""

from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import TEXT_SCHEMA
from tests.support.rows import keyed


@pytest.fixture
def random():
    return Random(5)


@pytest.fixture(scope="session")
def texts(table):
    """Return a factory that builds a document table from an id-to-text dict or (id, text) pairs."""

    def create_documents(rows, **options):
        return table(
            TEXT_SCHEMA, rows.items() if isinstance(rows, dict) else rows, **options
        )

    return create_documents


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet")


@pytest.fixture(scope="session")
def sample_texts(sample_documents):
    return keyed(sample_documents, "doc_id", "text")


@pytest.fixture(scope="session")
def sample_labels(sample_dir):
    return keyed(
        pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id", "quality", "toxic"
    )
