"""Tests for city list loading, city matching, and the strict and total routing policies."""

import logging

import pytest

from sortyard.operators import routing
from sortyard.operators.cities import CityListReadError, load_cities, match_cities
from sortyard.schema import MESSAGE_SCHEMA
from sortyard.sources.text_files import TextFiles
from tests.support.cases import CASES, MESSAGES
from tests.support.rows import collect_multiset, keyed, collect_tuples

MESSAGE_IDS_BY_CASE = {name: message_id for message_id, name in enumerate(CASES)}


@pytest.fixture(scope="module")
def topic(table):
    return table(MESSAGE_SCHEMA, MESSAGES, n_files=2)


@pytest.fixture(scope="module")
def strict(topic, cities):
    return keyed(routing.route_strict(topic, cities), "message_id", "route", "reason")


@pytest.fixture(scope="module")
def total(topic, cities):
    return sorted(
        collect_tuples(
            routing.route_total(topic, cities), "message_id", "record_no", "route"
        )
    )


@pytest.mark.parametrize("name", CASES)
def test_both_policies_assign_expected_routes(name, strict, total):
    case = CASES[name]
    case_id = MESSAGE_IDS_BY_CASE[name]
    assert strict[case_id] == (case.route, case.reason)
    assert [
        route for message_id, _, route in total if message_id == case_id
    ] == case.total


def test_strict_routes_are_disjoint_and_cover_all_messages(topic, cities, strict):
    route_dfs = {
        "accepted": routing.accepted_messages(topic, cities),
        "alert": routing.filter_alert_messages(topic),
        "dropped": routing.dropped_messages(topic, cities),
    }
    actual = [
        (message_id, route)
        for route in route_dfs
        for (message_id,) in collect_tuples(route_dfs[route], "message_id")
    ]
    assert sorted(actual) == sorted(
        (message_id, route) for message_id, (route, _) in strict.items()
    )


def test_country_column_preserves_raw_location(topic, cities):
    countries = keyed(routing.accepted_messages(topic, cities), "message_id", "country")
    assert countries[MESSAGE_IDS_BY_CASE["case and spaces"]] == "  bOsToN "


@pytest.mark.parametrize("route", [routing.accepted_messages, routing.dropped_messages])
def test_routing_plan_parses_once_without_shuffles_or_python_udfs(
    route, topic, cities, capsys
):
    routing.as_customer(route(topic, cities)).explain()
    plan = capsys.readouterr().out
    assert (plan.count("from_json"), plan.count("BroadcastHashJoin")) == (1, 2)
    assert "ReadSchema: struct<payload:binary>" in plan
    assert not any(
        operator in plan
        for operator in ("hashpartitioning", "NestedLoop", "Python", "Arrow")
    )


def test_city_keys_are_deduplicated_and_counted(cities):
    assert cities.n_rows == 6
    assert keyed(cities.rows) == {
        "BOSTON": 1,
        "CITY": 1,
        "LYNCHBURG, MOORE": 1,
        "NEW YORK": 2,
        "PARIS": 1,
        "WASHINGTON": 0,
    }


def test_empty_city_key_matches_blank_but_not_missing_locations(spark, table):
    city_list = load_cities(
        spark, lambda: table("raw_line string", [("|XX",), ('"A|""B"""|YY',)])
    )
    expected = {
        " ": "whole",
        ",x": "first_token",
        'a|"b"': "whole",
        "": "missing",
        None: "missing",
    }
    matched_df = match_cities(
        table("location string", [(location,) for location in expected]), city_list
    )
    assert keyed(matched_df, "location", "match_kind") == expected


def test_load_cities_snapshots_file_and_logs_key_count(spark, tmp_path, caplog):
    cities_path = tmp_path / "cities.txt"
    cities_path.write_text("Boston|MA\r\n\r\nWashington|DC\r\n")
    with caplog.at_level(logging.INFO, "sortyard"):
        city_list = TextFiles(str(cities_path)).load_cities(
            spark, always_listed=["Boston", " lyon"]
        )
    cities_path.write_text("Paris|TX\n")
    assert keyed(city_list.rows) == {"BOSTON": 1, "WASHINGTON": 1, "LYON": 0}
    assert "loaded 3 city keys" in caplog.text


def test_unreadable_city_list_raises_if_required_and_otherwise_matches_nothing(
    spark, topic, tmp_path, caplog
):
    missing_source = TextFiles(str(tmp_path / "absent.txt"))
    with pytest.raises(CityListReadError):
        missing_source.load_cities(spark)
    empty_city_list = missing_source.load_cities(spark, required=False)
    assert "could not be read" in caplog.text
    assert collect_multiset(
        routing.route_total(topic, empty_city_list), "route"
    ).keys() == {("alert",)}
