"""Check each built-in query against its reference SQL, where one is defined."""

import pytest

from sortyard.plans.catalogue import QUERIES
from sortyard.sources.tables import SCHEMAS
from tests.support.rows import write_rows
from tests.support.sessions import (
    LARGE_SCALE_CONFIG,
    selected_names,
    new_session_with_config,
    run_concurrently,
)
from tests.support.stated import REFERENCE_SQL, assert_matches_sql

# Batch queries that switch strategy when a lookup table or group is too large for one task.
SIZE_DEPENDENT_QUERIES = (
    "audit_table_delivery",
    "customer_location_history",
    "delivery_latency",
    "endpoint_outages",
    "expired_offset_ranges",
    "find_city_in_location",
    "late_messages",
    "match_city_aliases",
    "parse_exports",
    "publish_export_changes",
    "reconcile_exports_with_topic",
    "redeliver_failed_requests",
    "redrive_archived_alerts",
    "resolve_customer_states",
    "route_messages_strict",
    "sink_backlog",
)

# Other batch queries that have their own edge-case handling.
SIZE_INDEPENDENT_QUERIES = (
    "backfill_table_from_folder",
    "choose_export_files",
    "city_keys",
    "city_list_change_impact",
    "clean_customer_types",
    "compact_alert_archive",
    "compare_twin_sinks",
    "conflicting_customer_ids",
    "customers_by_state_and_city",
    "dedupe_stored_customers",
    "doubtful_city_keys",
    "export_header_drift",
    "field_quality_profile",
    "ingest_accounting",
    "ingest_exports_to_topic",
    "payload_schema_drift",
    "policy_disagreement",
    "reconcile_source_with_table",
)

# Queries that compute input statistics first, or that must return a row even for empty input.
EMPTY_INPUT_SENSITIVE_QUERIES = (
    "city_keys",
    "compact_alert_archive",
    "customers_by_state_and_city",
    "exports_to_all_destinations",
    "find_city_in_location",
    "revalidate_stored_customers",
    "upsert_accepted_customers",
)


def _run_selected_queries(spark, request, data_dir, large_scale_queries=()):
    def run_query(name):
        session = new_session_with_config(
            spark, LARGE_SCALE_CONFIG if name in large_scale_queries else {}
        )
        return QUERIES[name](session, str(data_dir)).toArrow()

    return run_concurrently(run_query, selected_names(request))


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", schema, [])
    return data_dir


@pytest.fixture(scope="module")
def on_sample(spark, request, data_root):
    return _run_selected_queries(spark, request, data_root / "sf0.001")


@pytest.fixture(scope="module")
def on_odd_rows(spark, request, awkward_dir):
    return _run_selected_queries(spark, request, awkward_dir, SIZE_DEPENDENT_QUERIES)


@pytest.fixture(scope="module")
def on_nothing(spark, request, empty_dir):
    return _run_selected_queries(spark, request, empty_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_reference_sql_on_sample_data(name, on_sample, data_root):
    assert_matches_sql(
        on_sample[name].result(), REFERENCE_SQL[name], data_root / "sf0.001"
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in REFERENCE_SQL]
)
def test_queries_without_reference_sql_return_rows(name, on_sample):
    assert on_sample[name].result().num_rows > 0


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES + SIZE_INDEPENDENT_QUERIES)
def test_matches_reference_sql_on_edge_cases_and_skewed_data(
    name, on_odd_rows, awkward_dir
):
    result = on_odd_rows[name].result()
    assert result.num_rows > 0
    assert_matches_sql(result, REFERENCE_SQL[name], awkward_dir)


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_QUERIES)
def test_matches_reference_sql_on_empty_tables(name, on_nothing, empty_dir):
    assert_matches_sql(on_nothing[name].result(), REFERENCE_SQL[name], empty_dir)
