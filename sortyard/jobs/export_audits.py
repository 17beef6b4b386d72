"""Check that the CSV exports match what consumers expect and were published to the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.operators.parsing import parse_records
from sortyard.operators.skew import lookup_join
from sortyard.operators.staging import stage
from sortyard.schema import FIELDS
from sortyard.sinks.folders import Sink
from sortyard.sources.exports import ExportCatalogue


def count_selected_file_lines(exports: ExportCatalogue) -> DataFrame:
    """Return the selected file for each export, with its ``origin`` and line count."""
    line_counts = exports.lines.groupBy("file_id").agg(F.count("*").alias("n_lines"))
    with_counts = ExportCatalogue(
        exports.files.join(line_counts, "file_id", "left"), exports.lines
    )
    return with_counts.choices().select(
        "export_id", "file_id", "origin", F.zeroifnull("n_lines").alias("n_lines")
    )


def audit_record_counts(exports: ExportCatalogue, quarantine: Sink) -> DataFrame:
    """Count each export's records by outcome, and write non-UTF-8 records to ``quarantine``."""
    records = exports.read(exports.chosen_files(), "export_id").records
    is_published = F.col("is_utf8")
    skipped = records.where(~is_published).select("file_id", "line_no", "raw_record")
    quarantine.append(skipped.hint("rebalance"))
    column_count_diff = F.when(is_published, F.size("cells") - F.size("header"))
    return (
        records.select("export_id", "is_utf8", column_count_diff.alias("surplus"))
        .unionByName(exports.files.select("export_id"), allowMissingColumns=True)
        .groupBy("export_id")
        .agg(
            F.count("is_utf8").alias("n_records"),
            F.count_if(is_published).alias("n_published"),
            F.count_if(~is_published).alias("n_skipped"),
            F.count_if(F.col("surplus") < 0).alias("n_short"),
            F.count_if(F.col("surplus") > 0).alias("n_surplus"),
        )
    )


def find_header_issues(exports: ExportCatalogue) -> DataFrame:
    """Return the ``missing``, ``repeated`` and ``unknown`` columns of each readable file.

    ``n_records`` is the number of valid records in the affected file.
    """
    content = exports.read(exports.readable_files())
    column_name = F.col("column_name")
    n_occurrences = F.size("header") - F.size(F.array_remove("header", column_name))
    issue = (
        F.when(~column_name.isin(*FIELDS), "unknown")
        .when(n_occurrences == 0, "missing")
        .when(n_occurrences > 1, "repeated")
    )
    all_column_names = F.explode(F.array_union("header", F.lit(list(FIELDS))))
    issues = (
        content.headers.withColumn("column_name", all_column_names)
        .select("file_id", column_name, issue.alias("issue"))
        .where(F.isnotnull("issue"))
    )
    record_counts = content.valid_records.groupBy("file_id").agg(
        F.count("*").alias("n_records")
    )
    return issues.join(record_counts, "file_id", "left").fillna({"n_records": 0})


def find_missing_from_topic(exports: ExportCatalogue, messages: DataFrame) -> DataFrame:
    """Return exported records with no exact match in ``messages``, with an ``id_on_topic`` flag."""
    # The hash comes first in the join key only because it sorts much faster than the full record.
    join_key = {"hash": F.xxhash64(*FIELDS), "record": F.struct(*FIELDS)}
    topic_records = stage(parse_records(messages).select(*FIELDS).distinct())
    content = exports.read(exports.chosen_files(), "export_id")
    exported = stage(content.customers("file_id", "line_no", "export_id")).rows
    topic_keys = topic_records.select(
        *(value.alias(name) for name, value in join_key.items())
    )
    unmatched = lookup_join(
        exported.withColumns(join_key), topic_keys, list(join_key), "left_anti"
    )
    missing = stage(unmatched.select("file_id", "line_no", "export_id", "id"))
    topic_ids = topic_records.rows.where(F.col("id") != "").select(
        "id", F.lit(True).alias("id_on_topic")
    )
    return (
        lookup_join(missing.rows, stage(topic_ids.distinct()), ["id"])
        .select(*missing.rows.columns, "id_on_topic")
        .fillna({"id_on_topic": False})
    )
