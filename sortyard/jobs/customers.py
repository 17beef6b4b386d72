"""Maintenance and reporting jobs for the customer tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.functions import validation
from sortyard.functions.evaluation import evaluate_once
from sortyard.functions.text import empty_to_null, normalise
from sortyard.operators.cities import match_cities
from sortyard.operators.ordered import OrderedGroups
from sortyard.operators.parsing import parse_records
from sortyard.operators.routing import accepted_messages, with_country
from sortyard.operators.skew import last_per_key
from sortyard.operators.staging import Measured, observe
from sortyard.schema import CUSTOMER_COLUMNS, ROUTING_FIELDS

log = logging.getLogger(__name__)

# Maps each raw field to its typed column name and parser.
_TYPED_COLUMNS = {
    "id": ("customer_id", validation.customer_id),
    "age": ("age_years", validation.age_years),
    "email": ("clean_email", validation.email_address),
}


def clean_types(
    customers: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write customers with a valid id, age and email to a typed table, and quarantine the rest.

    Quarantined rows keep their raw values and list the invalid fields. Neither table may exist yet.
    Returns the typed columns read back from both tables, with an ``is_clean`` flag.
    """
    typed_columns = [name for name, _ in _TYPED_COLUMNS.values()]
    typed = customers.withColumns(
        {name: parse(field) for field, (name, parse) in _TYPED_COLUMNS.items()}
    )
    invalid_fields = F.array(
        *(F.when(F.isnull(name), field) for field, (name, _) in _TYPED_COLUMNS.items())
    )
    validated = typed.withColumn(
        "faults", evaluate_once(F.concat_ws(",", invalid_fields))
    )
    valid = validated.where(F.col("faults") == "").drop("faults", *_TYPED_COLUMNS)
    invalid = validated.where(F.col("faults") != "")
    return (
        _write_table(valid, clean_path)
        .select("record_id", *typed_columns, F.lit(True).alias("is_clean"))
        .union(
            _write_table(invalid, quarantine_path).select(
                "record_id", *typed_columns, F.lit(False)
            )
        )
    )


def deduplicate_customers(stored: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Deduplicate ``stored`` into a new table at ``path``, keeping the earliest copy of each row.

    Returns the new table, with ``n_copies`` per row, and the number of rows removed.
    """
    insertion_order = F.struct("inserted_at", "row_id")
    deduplicated = (
        stored.groupBy(*CUSTOMER_COLUMNS)
        .agg(F.min(insertion_order).alias("first"), F.count("*").alias("n_copies"))
        .select("first.row_id", "first.inserted_at", *CUSTOMER_COLUMNS, "n_copies")
    )
    duplicate_count = F.sum(F.col("n_copies") - 1)
    n_removed = (
        observe(deduplicated, lambda df: df.write.parquet(path), n=duplicate_count)["n"]
        or 0
    )
    log.info("removed %d repeated rows", n_removed)
    return stored.sparkSession.read.schema(deduplicated.schema).parquet(path), n_removed


def reconcile(source: DataFrame, stored: DataFrame, cities: Measured) -> DataFrame:
    """Compare the latest source and stored rows for each id, and return the discrepancies.

    The ``finding`` is ``missing`` (eligible but not stored), ``orphan`` (not in the source),
    ``ineligible`` (its location no longer matches) or ``stale`` (a field differs).
    """
    has_id = F.col("id") != ""
    values = F.struct(*CUSTOMER_COLUMNS)
    latest_source = match_cities(
        last_per_key(source.where(has_id), ["id"], ["record_id"]), cities
    )
    latest_source = with_country(latest_source).select(
        "id",
        "record_id",
        F.isnotnull("city_key").alias("eligible"),
        values.alias("entered"),
    )
    latest_stored = last_per_key(
        stored.where(has_id), ["id"], ["inserted_at", "row_id"]
    )
    finding = (
        F.when(F.isnull("record_id"), "orphan")
        .when(F.isnull("row_id"), F.when(F.col("eligible"), "missing"))
        .when(~F.col("eligible"), "ineligible")
        .when(F.col("entered") != F.col("held"), "stale")
    )
    return (
        latest_source.join(
            latest_stored.select("id", "row_id", values.alias("held")), "id", "full"
        )
        .select("id", finding.alias("finding"), "record_id", "row_id")
        .where(F.isnotnull("finding"))
    )


def find_ids_with_multiple_names(messages: DataFrame) -> DataFrame:
    """Return ids that appear with more than one full name, ignoring case and padding."""
    first_name = F.col("first_name")
    last_name = F.col("last_name")
    name_key = F.when(
        (first_name != "") & (last_name != ""),
        F.concat_ws(":", F.length(first_name), first_name, last_name),
    )
    # Unpivot each record into a name row and an email row, so one shuffle counts both.
    unpivoted = (
        parse_records(messages, ["id", "first_name", "last_name", "email"])
        .where(F.col("id") != "")
        .withColumns(
            {field: normalise(field) for field in ("first_name", "last_name", "email")}
        )
        .select("id", name_key.alias("name"), empty_to_null("email").alias("email"))
        .selectExpr("id", "stack(2, true, name, false, email) AS (is_name, value)")
    )
    is_name = F.col("is_name")
    has_value = F.isnotnull("value")
    return (
        unpivoted.groupBy("id", "is_name", "value")
        .count()
        .groupBy("id")
        .agg(
            F.count_if(is_name & has_value).alias("n_names"),
            F.count_if(~is_name & has_value).alias("n_emails"),
            F.sum(F.when(is_name, F.col("count"))).alias("n_records"),
        )
        .where(F.col("n_names") > 1)
    )


def build_location_history(messages: DataFrame, cities: Measured) -> DataFrame:
    """Build an SCD Type 2 history of each customer's city, with versions numbered from 1."""
    location_events = (
        accepted_messages(messages, cities, ROUTING_FIELDS)
        .where(F.col("id") != "")
        .select("id", "sent_at", "message_id", "city_key")
    )
    versions = OrderedGroups.by_size(
        location_events, ["id"], ["sent_at", "message_id"]
    ).runs("city_key")
    return versions.select(
        "id",
        F.col("run_no").cast("int").alias("version_no"),
        "city_key",
        F.col("first.sent_at").alias("valid_from"),
        F.col("next.sent_at").alias("valid_to"),
        F.col("n_rows").alias("n_messages"),
    )


def _write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
