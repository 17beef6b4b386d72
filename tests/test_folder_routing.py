"""Tests for routing to folder and topic sinks: output, shutdown, restart and replay."""

import base64
import json
import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sortyard.jobs.offsets import get_committed_positions
from sortyard.jobs.stores import reconcile_dual_writes
from sortyard.schema import FIELDS
from sortyard.sinks.folders import Folder
from sortyard.sources.tables import SCHEMAS
from sortyard.sources.text_files import TextFiles
from sortyard.sources.topics import FolderTopic
from sortyard.streaming.catch_up import _route_pending_messages, start_catch_up_stream
from sortyard.streaming.folder_routing import (
    replay_to_sinks,
    route_to_sinks,
    build_sinks,
    start_sink_streams,
)
from sortyard.streaming.running import (
    CONTINUOUSLY,
    UNTIL_CAUGHT_UP,
    CheckpointMismatch,
    Streams,
)
from sortyard.streaming.sink_contents import read_sinks
from tests.support.cases import CASES, MESSAGES, payloads_for_route
from tests.support.rows import (
    MONDAY,
    collect_multiset,
    deliver_messages,
    keyed,
    message,
    payload,
    collect_tuples,
)

N_ACCEPTED = len(payloads_for_route("accepted"))
N_ALERTS = len(payloads_for_route("alert"))


@pytest.fixture(scope="module")
def restarted(spark, cities, tmp_path_factory):
    """Run the job three times (two, one and zero batches); return the sinks and per-run counts."""
    root = tmp_path_factory.mktemp("routed")
    topic = FolderTopic(str(root / "raw"), files_per_batch=1)
    sinks = build_sinks(str(root))
    counts = []
    for batches in ([MESSAGES[0::3], MESSAGES[1::3]], [MESSAGES[2::3]], []):
        for batch in batches:
            deliver_messages(topic.path, *batch)
        counts.append(
            route_to_sinks(
                spark, topic, cities, sinks, str(root / "progress"), UNTIL_CAUGHT_UP
            )
        )
    return sinks, counts


@pytest.fixture
def topic(spark, tmp_path):
    deliver_messages(tmp_path / "raw", *MESSAGES)
    return FolderTopic(str(tmp_path / "raw"))


@pytest.fixture
def catch_up(spark, cities, table, tmp_path):
    """Provide a function that runs catch-up and returns the query, sink rows and new offsets."""

    def run(topic, offset_rows):
        sinks = build_sinks(str(tmp_path))
        new_log = Folder(str(tmp_path / "positions"))
        offset_log = table(SCHEMAS["sink_checkpoints"], offset_rows)
        checkpoint = f"{tmp_path}/progress"
        query = start_catch_up_stream(
            topic,
            cities,
            offset_log,
            sinks,
            new_log,
            checkpoint,
            UNTIL_CAUGHT_UP,
            ["message_id"],
        )
        query.awaitTermination()
        return (
            query,
            read_sinks(spark, sinks),
            new_log.read(spark, SCHEMAS["sink_checkpoints"]),
        )

    return run


def _read_json_lines(sink):
    files = Path(sink.path).glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def _snapshot_files(folder):
    return {file: file.read_bytes() for file in folder.rglob("*") if file.is_file()}


def test_restarts_do_not_lose_or_duplicate_records(spark, restarted):
    sinks, (first_counts, second_counts, idle_counts) = restarted
    expected = {
        "usa_folder": N_ACCEPTED,
        "usa_topic": N_ACCEPTED,
        "alerts_folder": N_ALERTS,
        "alerts_topic": N_ALERTS,
    }
    sinks_df = read_sinks(spark, sinks)
    assert keyed(sinks_df.groupBy("sink").count()) == expected
    assert Counter(first_counts) + Counter(second_counts) == expected
    assert not any(idle_counts.values())


def test_dual_write_reconciliation_reports_missing_and_duplicate_records(
    spark, restarted
):
    sinks, _ = restarted
    folders = (TextFiles(sinks[name].path) for name in ("usa_folder", "alerts_folder"))
    accepted_lines, alert_lines = (folder.archived_lines(spark) for folder in folders)
    accepted_df, alerts_df = (
        sinks[name].read(spark, "payload binary").withColumn("sink", F.lit(name))
        for name in ("usa_topic", "alerts_topic")
    )
    assert reconcile_dual_writes(
        accepted_lines, alert_lines, accepted_df.union(alerts_df)
    ).isEmpty()
    is_lost = F.col("payload") == b'{"id":"1","country":"New York"}'
    faulty_df = (
        accepted_df.where(~is_lost)
        .union(alerts_df)
        .union(alerts_df.where(F.col("payload") == b"{}"))
    )
    diff_df = reconcile_dual_writes(accepted_lines, alert_lines, faulty_df)
    assert keyed(diff_df, "route", "id", "payload", "n_in_folder", "n_in_topic") == {
        "accepted": ("1", None, 2, 0),
        "alert": (None, b"{}", 1, 2),
    }


def test_accepted_customers_are_written_as_json_without_nulls(spark, restarted):
    sinks, _ = restarted
    records = _read_json_lines(sinks["usa_folder"])
    assert {"id": "20", "age": "n/a", "country": "Boston"} in records
    assert records.count({"id": "1", "country": "New York"}) == 2
    forwarded = collect_multiset(sinks["usa_topic"].read(spark, "payload binary"))
    assert forwarded[(b'{"id":"","country":"Boston"}',)] == 1


@pytest.mark.parametrize(
    ("name", "members"),
    [
        ("cut off", {}),
        ("empty payload", {}),
        ("empty object", {"p": {}}),
        ("null location", {"p": {"id": "16"}, "id": "16"}),
        (
            "empty location",
            {
                "p": {"id": "15", "location": ""},
                "id": "15",
                "location": "",
                "country": "",
            },
        ),
    ],
)
def test_alert_folder_contains_json_envelopes(restarted, name, members):
    encoded_payload = base64.b64encode(CASES[name].payload).decode()
    assert {"value": encoded_payload, **members} in _read_json_lines(
        restarted[0]["alerts_folder"]
    )


def test_alert_topic_preserves_original_payload_bytes(spark, restarted):
    forwarded = collect_multiset(
        restarted[0]["alerts_topic"].read(spark, "payload binary")
    )
    assert forwarded == Counter(
        (raw_payload,) for raw_payload in payloads_for_route("alert")
    )


def test_job_terminates_when_any_sink_query_stops(spark, cities, topic, tmp_path):
    sinks = build_sinks(str(tmp_path), ["alerts_folder", "alerts_topic"])
    with Streams(CONTINUOUSLY) as streams:
        start_sink_streams(
            streams, topic.read_stream(spark), cities, sinks, str(tmp_path / "progress")
        )
        for query in streams.queries.values():
            query.processAllAvailable()
        streams.queries["alerts_topic"].stop()
        streams.wait()
    assert not streams.queries["alerts_folder"].isActive


def test_replay_requires_new_output_and_checkpoint_paths(
    spark, cities, topic, tmp_path
):
    def run(job, output_dir, checkpoint_dir):
        sinks = build_sinks(str(tmp_path / output_dir), ["usa_folder"])
        checkpoint = str(tmp_path / checkpoint_dir / "progress")
        return job(spark, topic, cities, sinks, checkpoint, UNTIL_CAUGHT_UP)[
            "usa_folder"
        ]

    assert run(route_to_sinks, "first", "first") == N_ACCEPTED
    snapshot = _snapshot_files(tmp_path / "first")
    with pytest.raises(CheckpointMismatch, match="holds earlier output"):
        run(replay_to_sinks, "first", "replay")
    with pytest.raises(CheckpointMismatch, match="needs new checkpoints"):
        run(replay_to_sinks, "replay", "first")
    assert run(replay_to_sinks, "replay", "replay") == N_ACCEPTED
    assert _snapshot_files(tmp_path / "first") == snapshot

    shutil.rmtree(tmp_path / "first" / "usa_folder")
    with pytest.raises(CheckpointMismatch, match="is gone"):
        run(route_to_sinks, "first", "first")


def test_unknown_sinks_are_rejected(spark, cities, topic, tmp_path):
    with pytest.raises(ValueError, match="usa_folder"):
        route_to_sinks(
            spark, topic, cities, {"other": Folder(str(tmp_path))}, str(tmp_path)
        )


def test_each_sink_catches_up_from_its_own_committed_offset(
    spark, cities, table, tmp_path
):
    topic = FolderTopic(str(tmp_path / "raw"))
    sinks = build_sinks(str(tmp_path))
    accepted = payload(id="1", location="Boston")
    alert = payload(id="2")
    deliver_messages(
        topic.path, *(message(n, alert if n % 2 else accepted) for n in range(10, 14))
    )
    offset_log = table(
        SCHEMAS["sink_checkpoints"],
        [
            (0, "usa_folder", 1, 12, MONDAY, True),
            (0, "usa_folder", 2, 14, MONDAY, False),
            (0, "usa_topic", 1, 3, MONDAY, True),
            (0, "alerts_folder", 5, 99, MONDAY, True),
        ],
    )
    new_log = Folder(str(tmp_path / "positions"))
    checkpoint = str(tmp_path / "progress")
    start_catch_up_stream(
        topic,
        cities,
        offset_log,
        sinks,
        new_log,
        checkpoint,
        UNTIL_CAUGHT_UP,
        ["msg_offset"],
    ).awaitTermination()
    assert sorted(collect_tuples(read_sinks(spark, sinks), "sink", "msg_offset")) == [
        ("alerts_topic", 11),
        ("alerts_topic", 13),
        ("usa_folder", 12),
        ("usa_topic", 10),
        ("usa_topic", 12),
    ]
    combined_log = offset_log.union(new_log.read(spark, SCHEMAS["sink_checkpoints"]))
    assert keyed(get_committed_positions(combined_log), "sink", "position") == {
        "usa_folder": 14,
        "usa_topic": 14,
        "alerts_folder": 99,
        "alerts_topic": 14,
    }


def test_catch_up_output_matches_full_routing_run(
    spark, cities, table, tmp_path, restarted
):
    topic = FolderTopic(str(tmp_path / "raw"))
    sinks = build_sinks(str(tmp_path))
    deliver_messages(topic.path, *MESSAGES[:16])
    route_to_sinks(
        spark, topic, cities, sinks, str(tmp_path / "routing"), UNTIL_CAUGHT_UP
    )
    deliver_messages(topic.path, *MESSAGES[16:])
    offset_rows = [(0, name, 0, MESSAGES[16][2], MONDAY, True) for name in sinks]
    offset_log = table(SCHEMAS["sink_checkpoints"], offset_rows)
    new_log = Folder(f"{tmp_path}/log")
    start_catch_up_stream(
        topic,
        cities,
        offset_log,
        sinks,
        new_log,
        str(tmp_path / "catching"),
        UNTIL_CAUGHT_UP,
    ).awaitTermination()
    baseline_sinks = restarted[0]
    assert collect_multiset(read_sinks(spark, sinks)) == collect_multiset(
        read_sinks(spark, baseline_sinks)
    )
    for name in ("usa_folder", "alerts_folder"):
        actual_lines, expected_lines = (
            collect_multiset(TextFiles(sink.path).archived_lines(spark), "raw_line")
            for sink in (sinks[name], baseline_sinks[name])
        )
        assert actual_lines == expected_lines and sinks[name].parts(spark)


def test_catch_up_reads_each_message_once(topic, catch_up):
    query, _, offsets_df = catch_up(topic, [])
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        MESSAGES
    )
    assert collect_multiset(offsets_df, "next_offset") == {(len(MESSAGES),): 4}


def test_offsets_advance_past_dropped_empty_and_duplicate_messages(catch_up, tmp_path):
    topic = FolderTopic(str(tmp_path / "raw"))
    accepted = payload(id="1", location="Boston")
    unlisted = payload(id="2", location="Lyon")
    payloads = [accepted, None, accepted, b"", payload(location="Boston")]
    deliver_messages(
        topic.path,
        *(message(*pair) for pair in enumerate(payloads)),
        message(2, accepted),
    )
    deliver_messages(topic.path, message(7, unlisted, partition=1))
    deliver_messages(topic.path, (9, 2, None, None, None, accepted))
    deliver_messages(topic.path)
    offset_rows = [
        (0, "usa_folder", 1, 1, MONDAY, True),
        (0, "usa_topic", 1, 3, MONDAY, True),
        (0, "alerts_folder", 1, 2, MONDAY, True),
        (0, "alerts_topic", 1, None, MONDAY, True),
        (None, None, 1, 99, MONDAY, True),
    ]
    _, delivered_df, offsets_df = catch_up(topic, offset_rows)
    assert collect_multiset(delivered_df, "sink", "message_id", "id", "payload") == {
        ("usa_folder", 2, "1", None): 2,
        ("usa_folder", 9, "1", None): 1,
        ("usa_topic", 9, "1", None): 1,
        ("alerts_folder", 3, None, b""): 1,
        ("alerts_topic", 1, None, None): 1,
        ("alerts_topic", 3, None, b""): 1,
    }
    assert collect_multiset(offsets_df, "partition_id", "next_offset") == {
        (0, 5): 4,
        (1, 8): 4,
        (2, 1): 4,
    }


def test_batch_retains_content_only_for_pending_messages(messages, cities):
    accepted = payload(id="1", location="Boston")
    alert = payload(id="2")
    batch_df = messages(
        [accepted, alert, accepted, alert, payload(id="3", location="Lyon")]
    )
    offset_cols = {"usa_folder": F.lit(2), "alerts_folder": F.lit(2)}
    routed_df = _route_pending_messages(
        batch_df.withColumns(offset_cols), cities, list(offset_cols)
    )
    content_by_id = keyed(routed_df, "message_id", *FIELDS, "payload")
    assert [any(content_by_id[message_id]) for message_id in range(5)] == [
        False,
        False,
        True,
        True,
        False,
    ]
