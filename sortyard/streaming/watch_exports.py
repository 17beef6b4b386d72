"""Watch a folder and publish new CSV files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sortyard.jobs.ingest import publish_csv
from sortyard.operators.csv_records import read_csv_lines
from sortyard.settings import session_defaults, set_defaults
from sortyard.sources.text_files import SMALL_FILES_CONF, TextFiles, read_numbered_lines
from sortyard.sources.topics import Topic
from sortyard.streaming.running import (
    CONTINUOUSLY,
    Trigger,
    get_shared_part_name,
    start_foreach_batch,
)

# Unless this is set, Spark launches one listing task per file in every batch.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def start_export_stream(
    spark: SparkSession,
    source: TextFiles,
    topic: Topic,
    checkpoint: str,
    trigger: Trigger = CONTINUOUSLY,
) -> StreamingQuery:
    """Parse each new file using its own header and publish it with ``file_id`` and ``line_no``.

    Files must be added atomically. The checkpoint tracks processed files across restarts.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df, lines_df = read_numbered_lines(batch_df)
        csv_content = read_csv_lines(files_df.select("file_id"), lines_df)
        part_name = get_shared_part_name(batch_df.sparkSession, batch_id)
        publish_csv(csv_content, topic, beside=["file_id", "line_no"], part=part_name)

    set_defaults(
        spark,
        {_LISTING_PARALLELISM_KEY: spark.conf.get("spark.sql.shuffle.partitions")},
    )
    with session_defaults(spark, SMALL_FILES_CONF):
        return start_foreach_batch(
            source.watch(spark), publish_batch, None, checkpoint, trigger
        )
