"""Event history that lets streaming jobs handle late-arriving messages correctly.

A customer's history is unbounded, so it cannot be a single value in Spark's state store. It is
stored in a table instead, where the rows of a hot key are distributed like any others.
"""

from collections import defaultdict
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.functions.evaluation import any_of
from sortyard.functions.times import utc_date
from sortyard.sinks.folders import PART_COLUMN, format_part_name
from sortyard.sinks.tiered import TieredFolder

# Part of the storage layout: a log must be read with the bucket count it was written with.
_ID_BUCKETS = 1024

# A batch with more distinct dates than this is treated as a backlog and scans the whole log.
_MAX_DATES = 400


@dataclass(frozen=True)
class LoggedBatch:
    """The current batch's events and a superset of the related events from earlier batches."""

    fresh: DataFrame
    earlier: DataFrame


def append_batch_to_log(
    path: str, events: DataFrame, batch_no: int, days_around: int
) -> LoggedBatch:
    """Idempotently append ``events`` to the log at ``path`` and look up related earlier events.

    Events are logged with their ``sent_date``. An earlier event is related if it has the same ``id``
    as a new event and is dated within ``days_around`` days of it. Log files are sorted by date and
    ID hash bucket, so a late message only requires scanning the pages for its bucket and date range.
    """
    dated_events = events.withColumn("sent_date", utc_date("sent_at"))
    bucketed_events = dated_events.withColumns(
        {
            "id_bucket": F.pmod(F.hash("id"), F.lit(_ID_BUCKETS)),
            "batch_no": F.lit(batch_no),
        }
    )
    event_log = TieredFolder(
        path, bucketed_events.schema.toNullable().toDDL(), ["sent_date", "id_bucket"]
    )
    event_log.add(bucketed_events, batch_no)
    log_df = event_log.read(events.sparkSession)
    new_events = log_df.where(
        (F.col(PART_COLUMN) == format_part_name(batch_no))
        & (F.col("batch_no") == batch_no)
    )
    lookup_filter = (
        _build_lookup_filter(new_events, days_around) if batch_no > 0 else F.lit(False)
    )
    earlier_events = log_df.where((F.col("batch_no") < batch_no) & lookup_filter)
    return LoggedBatch(
        new_events.select(*dated_events.columns),
        earlier_events.select(*dated_events.columns),
    )


def _build_lookup_filter(new_events: DataFrame, days_around: int) -> Column:
    batch_buckets = (
        new_events.groupBy("sent_date")
        .agg(F.collect_set("id_bucket"))
        .take(_MAX_DATES + 1)
    )
    if len(batch_buckets) > _MAX_DATES:
        return F.lit(True)
    buckets_by_date: dict[date, set[int]] = defaultdict(set)
    for sent_date, buckets in batch_buckets:
        for day_offset in range(-days_around, days_around + 1):
            buckets_by_date[sent_date + timedelta(day_offset)].update(buckets)
    return any_of(
        [
            (F.col("sent_date") == day)
            & F.expr(f"id_bucket IN ({', '.join(map(str, buckets))})")
            for day, buckets in buckets_by_date.items()
        ]
    )
