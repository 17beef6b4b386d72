"""Tests that skew handling distributes hot keys across tasks without changing results."""

from collections import Counter
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from sortyard.operators.ordered import OrderedGroups
from sortyard.operators.skew import last_per_key, lookup_join
from sortyard.operators.staging import stage
from tests.support.rows import collect_multiset, keyed, collect_tuples

_EVENT_SCHEMA = "key string, position bigint, value bigint"


def _make_events():
    rng = Random(2)
    keys = rng.choices(
        ["hot"] * 30 + ["warm"] * 5 + list("abcdefghijklmnopqrstuvwxy"), k=240
    )
    return [(key, 2 * index - 99, rng.randrange(3)) for index, key in enumerate(keys)]


EVENTS = _make_events()
EVENTS_BY_KEY = {
    key: list(rows) for key, rows in groupby(sorted(EVENTS), lambda event: event[0])
}


@pytest.fixture(scope="module")
def events(table, huge):
    return table(_EVENT_SCHEMA, EVENTS, n_files=3, session=huge)


@pytest.fixture(scope="module")
def labels(table, huge):
    rows = [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    return stage(table("key string, label int", rows, session=huge))


@pytest.fixture(
    scope="module", params=[OrderedGroups.by_size, OrderedGroups.by_position]
)
def ordered(request, events):
    return request.param(events, ["key"], ["position"])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(events, labels, how):
    expected_df = events.join(labels.rows, "key", how)
    assert collect_multiset(
        lookup_join(events, labels, ["key"], how)
    ) == collect_multiset(expected_df)


def test_large_lookup_is_not_broadcast_and_hot_keys_span_partitions(
    events, labels, capsys
):
    joined_df = lookup_join(events, labels, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    partition_counts = Counter(
        partition_id
        for key, partition_id in collect_tuples(joined_df, "key", "task")
        if key == "hot"
    )
    assert max(partition_counts.values()) < partition_counts.total() / 2


def test_hot_key_is_split_across_blocks(ordered):
    block_counts = collect_multiset(ordered.cut.where("key = 'hot'"), "_block")
    assert block_counts.total() == len(EVENTS_BY_KEY["hot"])
    assert max(block_counts.values()) < block_counts.total() / 3


def test_window_aggregates_span_block_boundaries(ordered):
    aggregated = ordered.with_preceding(before=(F.sum, F.col("value"))).with_following(
        after=(F.min, F.col("position"))
    )
    expected = {}
    for rows in EVENTS_BY_KEY.values():
        _, positions, values = zip(*rows)
        expected.update(
            zip(positions, zip([None, *accumulate(values)], [*positions[1:], None]))
        )
    assert keyed(aggregated.rows, "position", "before", "after") == expected


def test_runs_of_equal_values_span_block_boundaries(ordered):
    expected = Counter()
    for key, rows in EVENTS_BY_KEY.items():
        runs = [list(run) for _, run in groupby(rows, lambda event: event[2])]
        for run_no, run in enumerate(runs, 1):
            next_position = runs[run_no][0][1] if run_no < len(runs) else None
            expected[key, run_no, len(run), run[0][1], run[-1][1], next_position] += 1
    boundary_cols = [
        F.col(f"{name}.position").alias(name) for name in ("first", "last", "next")
    ]
    assert (
        collect_multiset(
            ordered.runs("value").select("key", "run_no", "n_rows", *boundary_cols)
        )
        == expected
    )


def test_last_per_key_returns_latest_row_for_each_key(events):
    latest_df = last_per_key(events, ["key"], ["position"])
    assert sorted(collect_tuples(latest_df)) == [
        rows[-1] for rows in EVENTS_BY_KEY.values()
    ]
