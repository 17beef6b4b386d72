"""Tests that streaming consumers produce the same result regardless of message arrival order.

Messages arrive out of event-time order in three micro-batches. The stream is stopped after each
one, and the second batch is reprocessed to simulate a crash just before its commit.
"""

from random import Random

import pytest

from sortyard.operators.cities import load_cities
from sortyard.plans.streams import SWITCH_AT
from sortyard.sinks.folders import Folder
from sortyard.sources.tables import DataFolder
from sortyard.sources.topics import FolderTopic
from sortyard.streaming.alert_resolution import AlertResolutionTable
from sortyard.streaming.customer_status import CustomerStatusTable
from sortyard.streaming.event_log import append_batch_to_log
from sortyard.streaming.monitors import ProducerSessions, RejectionRate, RouteCounts
from sortyard.streaming.repeats import DeduplicatingSink
from sortyard.streaming.running import UNTIL_CAUGHT_UP
from sortyard.streaming.side_outputs import (
    DailyCustomerTable,
    CityListCutover,
    Quarantine,
)
from sortyard.streaming.upsert import CurrentCustomers
from tests.support import awkward
from tests.support.rows import (
    at,
    collect_multiset,
    deliver_messages,
    keyed,
    message,
    payload,
    collect_tuples,
)
from tests.support.sessions import (
    LARGE_SCALE_CONFIG,
    selected_names,
    new_session_with_config,
    run_concurrently,
)
from tests.support.stated import REFERENCE_SQL, assert_matches_sql, run_sql
from tests.support.streams import delete_checkpoint_commit


def _make_current_customers(path, data):
    table = CurrentCustomers(path)
    table.create(data["stored_customers"])
    return table


# Consumer factories, keyed by the name of the reference SQL query for their expected output.
CONSUMERS_WITH_SQL = {
    "stream_alert_resolution": lambda path, _: AlertResolutionTable(path),
    "stream_customer_status": lambda path, _: CustomerStatusTable(path),
    "upsert_accepted_customers": _make_current_customers,
    "stream_route_counts": lambda path, _: RouteCounts(path),
    "stream_rejection_share": lambda path, _: RejectionRate(path),
    "stream_producer_runs": lambda path, _: ProducerSessions(path),
    "capture_dropped_messages": lambda path, _: Quarantine(path),
    "accepted_to_parquet": lambda path, _: DailyCustomerTable(path),
    "stream_city_list_switch": lambda path, data: CityListCutover(
        path, data.load_cities("city_lines_revised"), SWITCH_AT
    ),
}
CONSUMERS = {
    **CONSUMERS_WITH_SQL,
    "stream_drop_repeats": lambda path, _: DeduplicatingSink(path),
}
LARGE_SCALE_CONSUMERS = (
    "stream_alert_resolution",
    "stream_customer_status",
    "capture_dropped_messages",
)


@pytest.fixture(scope="module")
def followed(spark, request, awkward_dir, frequent_compaction, tmp_path_factory):
    rows = awkward.tables()["topic_messages"]
    root = tmp_path_factory.mktemp("followers")
    Random(1).shuffle(rows)

    def run_consumer(name):
        session = new_session_with_config(
            spark, LARGE_SCALE_CONFIG if name in LARGE_SCALE_CONSUMERS else {}
        )
        data = DataFolder(session, awkward_dir)
        topic = FolderTopic(str(root / name / "topic"))
        consumer = CONSUMERS[name](str(root / name / "output"), data)
        city_args = (
            [] if isinstance(consumer, ProducerSessions) else [data.load_cities()]
        )
        checkpoint = root / name / "checkpoint"
        for batch_id in range(3):
            deliver_messages(topic.path, *rows[batch_id::3])
            stream = topic.read_stream(session)
            consumer.start(
                stream, *city_args, str(checkpoint), UNTIL_CAUGHT_UP
            ).awaitTermination()
            if batch_id == 1:
                delete_checkpoint_commit(checkpoint, batch_id)
        return consumer.read(session).toArrow()

    return run_concurrently(run_consumer, selected_names(request))


@pytest.mark.parametrize("name", CONSUMERS_WITH_SQL)
def test_output_is_unaffected_by_restarts_and_arrival_order(
    name, followed, awkward_dir
):
    assert_matches_sql(followed[name].result(), REFERENCE_SQL[name], awkward_dir)


@pytest.mark.parametrize("name", ["stream_drop_repeats"])
def test_each_accepted_payload_is_forwarded_once(name, followed, awkward_dir):
    forwarded = followed[name].result()
    accepted = run_sql(
        f"""SELECT {", ".join(forwarded.column_names)}
            FROM ({REFERENCE_SQL["accepted_to_parquet"]}) JOIN topic_messages USING (message_id)""",
        awkward_dir,
    )
    assert forwarded.num_rows < accepted.num_rows
    assert keyed(forwarded).keys() == set(accepted["payload"].to_pylist())
    assert collect_multiset(forwarded) <= collect_multiset(accepted)


def test_daily_table_is_partitioned_by_date_and_ignores_uncommitted_files(
    spark, cities, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    table = DailyCustomerTable(str(tmp_path / "table"))
    accepted = payload(id="1", location="Boston")
    deliver_messages(
        topic.path, message(1, accepted, at(0)), message(2, accepted, at(-1))
    )
    stream = topic.read_stream(spark)
    table.start(
        stream, cities, str(tmp_path / "checkpoint"), UNTIL_CAUGHT_UP
    ).awaitTermination()
    partitions = sorted(
        folder.name for folder in (tmp_path / "table").glob("sent_date=*")
    )
    assert partitions == ["sent_date=2025-03-09", "sent_date=2025-03-10"]

    deliver_messages(tmp_path / "table" / partitions[0], message(3, accepted))
    assert keyed(table.read(spark)).keys() == {1, 2}


def test_quarantined_message_is_released_only_once(spark, cities, city_lines, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    quarantine = Quarantine(str(tmp_path / "dropped"))
    payloads = [payload(id="1", location="Lyon"), payload(location="Lyon")]
    deliver_messages(topic.path, *(message(*pair) for pair in enumerate(payloads)))
    stream = topic.read_stream(spark)
    checkpoint = str(tmp_path / "checkpoint")
    quarantine.start(stream, cities, checkpoint, UNTIL_CAUGHT_UP).awaitTermination()
    extended_cities = load_cities(spark, lambda: city_lines, ["Lyon"])
    sink = Folder(str(tmp_path / "ok"))
    assert [quarantine.release(spark, extended_cities, sink) for _ in range(2)] == [
        1,
        0,
    ]


def test_max_delay_excludes_late_messages_from_closed_windows(spark, cities, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    counts = RouteCounts(str(tmp_path / "counts"), max_delay="1 hour")
    for event_times in ([at(0), at(days=1)], [at(0), at(days=1)]):
        deliver_messages(
            topic.path, *(message(1, "{}", sent_at) for sent_at in event_times)
        )
        stream = topic.read_stream(spark)
        checkpoint = str(tmp_path / "checkpoint")
        counts.start(stream, cities, checkpoint, UNTIL_CAUGHT_UP).awaitTermination()
    assert keyed(counts.read(spark), "window_start", "n_alert") == {
        at(0): 1,
        at(days=1): 2,
    }


def test_late_message_prunes_log_scan_by_date_and_bucket(table, tmp_path):
    def append_events(batch_id, ids, day):
        events_df = table(
            "id string, sent_at timestamp", [(str(id_), at(days=day)) for id_ in ids]
        )
        return append_batch_to_log(
            str(tmp_path), events_df, batch_id, days_around=1
        ).earlier

    for day in range(12):
        append_events(day, range(20), day)
    history_df = append_events(12, [7], day=4)
    assert sorted(collect_tuples(history_df, "id", "sent_at")) == [
        ("7", at(days=day)) for day in (3, 4, 5)
    ]
    scan = history_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert "id_bucket" in scan.metadata().apply("PushedFilters")


def test_late_message_resolves_earlier_alerts_without_reopening_any(
    spark, cities, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    alerts = AlertResolutionTable(str(tmp_path / "alerts"))
    alert = payload(id="1")
    accepted = payload(id="1", location="Boston")
    on_time_batch = [
        (1, alert, -2),
        (2, alert, 47),
        (3, accepted, 49),
        (4, accepted, 500),
    ]
    for batch in (on_time_batch, [(5, accepted, 1)]):
        deliver_messages(
            topic.path, *(message(n, content, at(hours=h)) for n, content, h in batch)
        )
        stream = topic.read_stream(spark)
        checkpoint = str(tmp_path / "checkpoint")
        alerts.start(stream, cities, checkpoint, UNTIL_CAUGHT_UP).awaitTermination()
    assert keyed(alerts.read(spark), "message_id", "resolved_by") == {1: 5, 2: 3}
