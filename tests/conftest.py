"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from sortyard.operators.cities import load_cities
from sortyard.schema import MESSAGE_SCHEMA
from sortyard.sources.tables import SCHEMAS
from tests.support import awkward
from tests.support.rows import CITY_LINES, message, write_rows
from tests.support.sessions import (
    LARGE_SCALE_CONFIG,
    create_local_session,
    new_session_with_config,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("scratch"))


@pytest.fixture(scope="session")
def huge(spark):
    """Return a Spark session that treats every input as too large for a single task."""
    return new_session_with_config(spark, LARGE_SCALE_CONFIG)


@pytest.fixture(scope="module")
def frequent_compaction():
    """Compact tables every second batch, so that tests trigger compaction with few batches."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("sortyard.sinks.tiered.FAN_IN", 2)
        yield


@pytest.fixture(scope="session")
def data_root():
    """Return the root folder of the sample tables, which has one subfolder per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory):
    """Return a factory for Parquet tables, with rows split round-robin across ``n_files``."""

    def create_table(schema, rows, n_files=1, session=spark):
        folder = tmp_path_factory.mktemp("table")
        rows = list(rows)
        for file_index in range(n_files):
            write_rows(folder, schema, rows[file_index::n_files])
        return session.read.schema(schema).parquet(str(folder))

    return create_table


@pytest.fixture(scope="session")
def messages(table):
    """Return a factory that builds a message table from payloads, using their indexes as ids."""
    return lambda payloads: table(
        MESSAGE_SCHEMA, (message(*pair) for pair in enumerate(payloads))
    )


@pytest.fixture(scope="session")
def city_lines(table):
    return table(SCHEMAS["city_lines"], enumerate(CITY_LINES))


@pytest.fixture(scope="session")
def cities(spark, city_lines):
    return load_cities(spark, lambda: city_lines)
