"""Tests for Spark Kafka connector options and row mapping. No broker is used."""

import pytest
from pyspark.sql import functions as F

from sortyard.jobs.ingest import ingest_csv, publish_records
from sortyard.operators.staging import SPARK_EXCEPTIONS
from sortyard.schema import RECORD_SCHEMA
from sortyard.sinks.folders import Folder
from sortyard.sources.text_files import TextFiles
from sortyard.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    to_kafka,
    topic_at,
)
from sortyard.streaming.folder_routing import route_to_sinks
from sortyard.streaming.running import UNTIL_CAUGHT_UP, start_append_stream
from tests.support.connector import (
    KAFKA_ROW_SCHEMA,
    FakeKafkaConnector,
    read_topic_values,
)
from tests.support.rows import MONDAY, deliver_messages, message, collect_tuples


def test_read_options_start_at_earliest_offset_and_tolerate_data_loss():
    assert topic_at("kafka://a:9092,b:9092/raw?minPartitions=64").read_options == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "raw",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "100000000",
        "maxRecordsPerPartition": "500000",
        "minPartitions": "64",
    }


def test_write_options_include_topic_name():
    options = topic_at("kafka://a:9092/raw").write_options
    assert options == {"kafka.bootstrap.servers": "a:9092", "topic": "raw"}


def test_repr_omits_connector_options():
    # The password is a dummy value.
    assert "made-up" not in repr(
        topic_at("kafka://a:9092/raw?kafka.ssl.key.password=made-up")
    )


def test_non_kafka_uri_resolves_to_folder_topic():
    assert topic_at("hdfs:///topics/raw") == FolderTopic("hdfs:///topics/raw")


@pytest.mark.parametrize("address", ["kafka://a:9092", "kafka:///raw"])
def test_incomplete_kafka_uri_raises(address):
    with pytest.raises(ValueError, match="SERVERS/NAME"):
        topic_at(address)


def test_from_kafka_maps_rows_to_message_schema(table):
    headers = [("trace", b"x"), ("producer", b"shop")]
    kafka_df = table(
        KAFKA_ROW_SCHEMA,
        [(0, 2**33, MONDAY, b"{}", headers), (1, 2**33, MONDAY, None, None)],
    )
    first, second = collect_tuples(from_kafka(kafka_df))
    assert first[0] != second[0]
    assert first[1:] == (0, 2**33, MONDAY, "shop", b"{}")
    assert second[1:] == (1, 2**33, MONDAY, None, None)


def test_to_kafka_omits_key_and_maps_extra_columns_to_headers(table):
    df = table("line_no bigint, payload binary", [(7, b"\xff")])
    assert to_kafka(df).toArrow().to_pylist() == [
        {"value": b"\xff", "headers": [{"key": "line_no", "value": b"7"}]}
    ]
    assert collect_tuples(to_kafka(df.select("payload"))) == [(b"\xff", [])]


def test_routes_customers_between_topics_via_connector(spark, table, cities, tmp_path):
    spark.dataSource.register(FakeKafkaConnector)
    raw_topic, accepted_topic = (
        KafkaTopic(str(tmp_path), name, connector=FakeKafkaConnector.name())
        for name in ("raw", "usa")
    )
    customers = [
        ("1", None, None, None, None, "Boston"),
        ("2", None, None, None, None, "Lyon"),
    ]
    assert publish_records(table(RECORD_SCHEMA, customers), raw_topic) == 2
    sinks = {"usa_topic": accepted_topic}
    checkpoint = str(tmp_path / "progress")
    written_counts = route_to_sinks(
        spark, raw_topic, cities, sinks, checkpoint, UNTIL_CAUGHT_UP
    )
    assert written_counts == {"usa_topic": 1}
    assert read_topic_values(tmp_path / "usa") == [b'{"id":"1","country":"Boston"}']


def test_kafka_topic_supports_starting_offsets():
    options = topic_at("kafka://a:9092/raw").options_from({0: 7, 2: 2**33})
    assert options["startingOffsets"] == '{"raw": {"0": 7, "1": -2, "2": 8589934592}}'


def test_folder_topic_supports_starting_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "raw"))
    sink = Folder(str(tmp_path / "copy"))
    deliver_messages(
        topic.path, *(message(offset, "", partition=offset % 2) for offset in range(6))
    )
    stream_df = topic.read_stream(spark, {0: 4, 9: 1})
    start_append_stream(
        stream_df, sink, str(tmp_path / "progress"), UNTIL_CAUGHT_UP
    ).awaitTermination()
    assert sorted(collect_tuples(sink.read(spark, "msg_offset bigint"))) == [
        (1,),
        (3,),
        (4,),
        (5,),
    ]


def test_publishing_evaluates_input_once(spark, table, tmp_path):
    spark.dataSource.register(FakeKafkaConnector)
    n_evaluations = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda payload: n_evaluations.add(1) or payload, "binary")
    df = table("payload binary", [(b"a",), (b"b",)]).select(
        counting_udf("payload").alias("payload")
    )
    assert (
        KafkaTopic(str(tmp_path), "raw", connector=FakeKafkaConnector.name()).append(df)
        == 2
    )
    assert n_evaluations.value == 2


def test_oversized_message_is_quarantined_but_unreachable_broker_fails_job(
    spark, tmp_path
):
    spark.dataSource.register(FakeKafkaConnector)
    (tmp_path / "a.csv").write_text(f"id\n1\n{'x' * 500}\n3\n")
    quarantine = Folder(str(tmp_path / "aside"))
    kafka_options = {"kafka.max.request.size": "500"}

    def run_ingest(servers):
        topic = KafkaTopic(
            str(servers), "raw", kafka_options, FakeKafkaConnector.name()
        )
        return ingest_csv(
            spark, TextFiles(f"{tmp_path}/a.csv"), None, topic, ["line_no"], quarantine
        )

    with pytest.raises(SPARK_EXCEPTIONS):
        run_ingest(tmp_path / "absent")
    report = run_ingest(tmp_path)
    assert (report.n_published, report.n_refused) == (2, 1)
    assert read_topic_values(tmp_path / "raw") == [b'{"id":"1"}', b'{"id":"3"}']
    (quarantined_row,) = collect_tuples(
        quarantine.read(spark, "line_no bigint, payload binary, error string")
    )
    assert (
        quarantined_row[:2] == (3, b'{"id":"%s"}' % (b"x" * 500))
        and "the limit is 500" in quarantined_row[2]
    )
