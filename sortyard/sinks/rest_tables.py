"""A table sink that writes to a database through a REST endpoint and logs every request."""

import secrets
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard import storage
from sortyard.operators.packing import (
    BODY_BYTES,
    BODY_RECORDS,
    pack_bodies,
    unpack_bodies,
)
from sortyard.operators.staging import observe, stage
from sortyard.schema import CUSTOMER_COLUMNS, KEYED_CUSTOMER_SCHEMA, TABLES
from sortyard.settings import session_override
from sortyard.sinks.endpoint import (
    REQUEST_SCHEMA,
    Endpoint,
    Transport,
    dry_run,
    post_bodies,
)
from sortyard.sinks.folders import Folder
from sortyard.sinks.tables import Inserted, OnError

# Keep row groups small: the Parquet reader loads up to 4,096 rows of a row group at a time, which
# could be a gigabyte of request bodies.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(4 * 1024 * 1024)}

# Likewise, an Arrow batch sized for ordinary rows would load most of a task's bodies at once.
_SMALL_ARROW_BATCH_CONF = (
    "spark.sql.execution.arrow.maxBytesPerBatch",
    str(1024 * 1024),
)


def succeeded() -> Column:
    """Return whether ``http_status`` is 2xx. A null status (no response) counts as a failure."""
    return F.expr("coalesce(http_status BETWEEN 200 AND 299, false)")


@dataclass(frozen=True)
class RequestJournal:
    """A log of the requests and responses of all completed inserts, with one folder per table."""

    path: str

    def of_table(self, table: str) -> Folder:
        """Return the log folder for ``table``, which holds one part per insert."""
        return Folder(
            storage.join_path(self.path, table), write_options=_SMALL_ROW_GROUPS
        )

    def record(self, table: str, requests_df: DataFrame, part: str) -> Inserted:
        """Idempotently log the requests of insert ``part`` and count delivered and failed rows."""
        folder = self.of_table(table)
        if folder.has_part(requests_df.sparkSession, part):
            return Inserted()
        metrics = observe(
            requests_df, lambda df: folder.append(df, part), **_delivery_count_aggs()
        )
        return Inserted(metrics["n_delivered"] or 0, metrics["n_failed"] or 0)

    def requests(self, spark: SparkSession) -> DataFrame:
        """Return one row per logged request."""
        accepted_df, alerts_df = (
            self.of_table(table).read(spark, REQUEST_SCHEMA) for table in TABLES
        )
        return accepted_df.union(alerts_df)

    def delivered_records(self, spark: SparkSession) -> DataFrame:
        """Return the records of successful requests whose bodies were logged."""
        return unpack_bodies(self.requests(spark).where(succeeded()))

    def failed_records(self, spark: SparkSession) -> DataFrame:
        """Return the records of failed requests, ready to be retried."""
        return unpack_bodies(
            self.requests(spark).where(~succeeded()), KEYED_CUSTOMER_SCHEMA
        )

    def outcomes(self, spark: SparkSession) -> DataFrame:
        """Label each logged record ``stored`` or ``refused``, with the response for failures."""
        response_columns = ("http_status", "response_body")
        labeled_df = self.requests(spark).withColumns(
            {"outcome": F.when(succeeded(), "stored").otherwise("refused")}
            | {name: F.when(~succeeded(), F.col(name)) for name in response_columns}
        )
        records_df = unpack_bodies(labeled_df, keep=["outcome", *response_columns])
        return records_df.select(
            "target_table", "outcome", *CUSTOMER_COLUMNS, *response_columns
        )

    def totals(self, spark: SparkSession) -> DataFrame:
        """Return the ``n_delivered`` and ``n_failed`` row counts for each of the two tables."""
        table_names = F.explode(F.lit(list(TABLES))).alias("target_table")
        return (
            self.requests(spark)
            .unionByName(
                spark.range(1, numPartitions=1).select(table_names),
                allowMissingColumns=True,
            )
            .groupBy("target_table")
            .agg(
                *(
                    F.zeroifnull(total).alias(name)
                    for name, total in _delivery_count_aggs().items()
                )
            )
        )


@dataclass(frozen=True)
class RestTables:
    """Posts inserts from the executors, capping each body at ``body_records`` and ``body_bytes``.

    The request log (``journal``) keeps the bodies of failed requests so that their rows are not
    lost; with ``record_bodies`` it keeps all bodies. A completed insert is never resent. An
    interrupted insert is resent in full, so delivery is at-least-once, or exactly-once if the
    endpoint has a unique key. Every task posts its own bodies, unless ``max_connections`` limits
    concurrency to protect the endpoint.

    With ``isolate_refused``, one bad record does not fail its whole request: the other records are
    delivered, and the bad one is logged separately with the endpoint's error response.
    """

    endpoint: Endpoint
    journal: RequestJournal
    body_records: int = BODY_RECORDS
    keep_nulls: bool = False
    record_bodies: bool = False
    max_connections: int | None = None
    body_bytes: int = BODY_BYTES
    isolate_refused: bool = False

    @classmethod
    def recorder(cls, path: str, transport: Transport = dry_run) -> "RestTables":
        """Create a dry-run sink that gets responses from ``transport`` and logs to ``path``."""
        endpoint = Endpoint("https://dry-run.invalid", secrets.token_hex(), transport)
        return cls(endpoint, RequestJournal(path), record_bodies=True)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        """Batch records into request bodies, including the unique key if the tables have one."""
        columns = [*self.endpoint.unique_key, *CUSTOMER_COLUMNS]
        options = {"max_bytes": self.body_bytes, "keep_nulls": self.keep_nulls}
        return pack_bodies(records_df, self.body_records, columns, **options)

    def insert(
        self, table: str, prepared_df: DataFrame, part: str, on_error: OnError
    ) -> Inserted:
        """Post the bodies to ``table`` while writing the request log. Empty input sends nothing."""
        bodies_df = prepared_df
        if self.max_connections is not None:
            # Materialize first, or coalesce would also limit upstream parsing to these few tasks.
            with session_override(prepared_df.sparkSession, *_SMALL_ARROW_BATCH_CONF):
                bodies_df = stage(prepared_df).rows.coalesce(self.max_connections)
        requests_df = post_bodies(
            bodies_df,
            self.endpoint,
            stop_on_failure=on_error == OnError.STOP,
            isolate_refused=self.isolate_refused,
        )
        if not self.record_bodies:
            requests_df = requests_df.withColumn(
                "body", F.when(~succeeded(), F.col("body"))
            )
        with session_override(requests_df.sparkSession, *_SMALL_ARROW_BATCH_CONF):
            return self.journal.record(table, requests_df, part)

    def give_up(self, table: str, prepared_df: DataFrame, part: str) -> Inserted:
        """Log every body as failed with no response, since it is unknown which were delivered."""
        no_response_columns = {
            "url": F.lit(self.endpoint.url(table)),
            "http_status": F.expr("int(NULL)"),
        }
        with session_override(prepared_df.sparkSession, *_SMALL_ARROW_BATCH_CONF):
            return self.journal.record(
                table, prepared_df.withColumns(no_response_columns), part
            )

    def has_output(self, spark: SparkSession) -> bool:
        """Return whether any insert has completed."""
        return any(self.journal.of_table(table).has_output(spark) for table in TABLES)


def _delivery_count_aggs() -> dict[str, Column]:
    return {
        "n_delivered": F.sum(F.when(succeeded(), F.col("n_records"))),
        "n_failed": F.sum(F.when(~succeeded(), F.col("n_records"))),
    }
