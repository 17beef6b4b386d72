"""Tests that sketches, samples and forecasts stay within their error bounds."""

import math
from collections import Counter
from random import Random
from statistics import fmean

import pytest

from sortyard.jobs import traffic
from sortyard.jobs.rejections import sample_rejections
from sortyard.plans import operations
from sortyard.plans.messages_sql import STRICT_ROUTED
from sortyard.plans.sql_parts import utc_date
from sortyard.schema import MESSAGE_SCHEMA
from tests.support.rows import (
    at,
    collect_multiset,
    keyed,
    message,
    payload,
    collect_tuples,
)
from tests.support.stated import run_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


def test_approx_distinct_customers_is_within_five_percent(spark, data_dir):
    exact_sql = f"""
        SELECT route, {utc_date("sent_at")} AS day, count(*), count(DISTINCT nullif(id, ''))
        FROM ({STRICT_ROUTED}) GROUP BY GROUPING SETS ((route, day), (route))"""
    exact_counts = {
        row[:3]: row[3] for row in collect_tuples(run_sql(exact_sql, data_dir))
    }
    estimates = collect_tuples(operations.approx_distinct_customers(spark, data_dir))
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_finds_frequent_places_when_cardinality_exceeds_sketch_capacity(table, huge):
    counts = Counter({"HOT": 20_000, "": 500, "COMMON": 130, "RARE": 55})
    counts.update(f"PLACE {i}" for i in range(40_000))
    places = list(counts.elements())
    Random(6).shuffle(places)
    payloads = [payload(location=f" {place.lower()}, x") for place in places] + [
        b"{}",
        None,
    ]
    rows = [message(*pair) for pair in enumerate(payloads)]
    topic_df = table(MESSAGE_SCHEMA, rows, n_files=3, session=huge)
    frequent_places = keyed(traffic.find_frequent_places(topic_df))
    assert frequent_places.keys() == {"HOT", "", "COMMON"}
    for place, (estimate, n_total) in frequent_places.items():
        assert n_total == counts.total()
        assert abs(estimate - counts[place]) <= 0.001 * n_total


def test_topic_without_locations_has_no_frequent_places(messages):
    assert collect_tuples(traffic.find_frequent_places(messages([b"{}"]))) == []


def test_samples_are_uniform_stratified_and_deterministic(table, cities):
    unknown_city = payload(id="1", location="Lyon")
    no_id = payload(location="Paris")
    payloads = (
        [unknown_city] * 2000
        + [no_id] * 30
        + [None]
        + [payload(id="1", location="Paris")]
    )
    rows = [message(*pair) for pair in enumerate(payloads)]
    sample = sample_rejections(table(MESSAGE_SCHEMA, rows), cities).toArrow()
    assert collect_multiset(sample, "reason", "payload", "n_population") == {
        ("unknown_city", unknown_city, 2000): 200,
        ("no_id", no_id, 30): 30,
        ("blank", None, 1): 1,
    }
    assert 60 <= sum(message_id < 1000 for message_id in keyed(sample)) <= 140
    reordered_df = table(MESSAGE_SCHEMA, reversed(rows), n_files=5)
    assert collect_multiset(
        sample_rejections(reordered_df, cities)
    ) == collect_multiset(sample)


def test_forecast_matches_seasonal_pattern_and_ignores_future_data(table):
    def hourly_volume(hour):
        return (hour % 24 // 8 + 1) * (1 if hour // 24 % 7 >= 5 else 3)

    history = [
        at(hours=hour) for hour in range(-336, 0) for _ in range(hourly_volume(hour))
    ]
    future = [at(hours=1)] * 500 + [at(days=7)]
    topic_df = table(
        MESSAGE_SCHEMA,
        [message(n, None, sent_at) for n, sent_at in enumerate(history + future)],
    )
    forecast = traffic.forecast_week(topic_df, at(0)).toArrow()
    expected = {at(hours=hour): hourly_volume(hour) for hour in range(168)}
    assert keyed(forecast, "hour_start", "forecast") == pytest.approx(expected)
    assert +Counter(keyed(forecast, "hour_start", "n_messages")) == {at(hours=1): 500}


def test_forecast_is_zero_without_history(messages):
    assert collect_multiset(
        traffic.forecast_week(messages([b""]), at(0)), "forecast"
    ) == {(0.0,): 168}


def test_forecast_beats_mean_baseline_on_holdout_week(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    baseline_sql = f"""
        SELECT count(*) / ({operations.FORECAST_FROM.timestamp()} / 3600
                           - floor(epoch(min(sent_at)) / 3600))
        FROM topic_messages WHERE sent_at < TIMESTAMPTZ '{operations.FORECAST_FROM}'"""
    ((mean,),) = collect_tuples(run_sql(baseline_sql, data_dir))
    holdout = collect_tuples(
        operations.forecast_hourly_volume(spark, data_dir), "n_messages", "forecast"
    )
    assert all(0 <= forecast < math.inf for _, forecast in holdout)
    mse = fmean((count - forecast) ** 2 for count, forecast in holdout)
    assert mse <= 0.8 * fmean((count - mean) ** 2 for count, _ in holdout)
