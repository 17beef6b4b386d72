"""Parse CSV records from a DataFrame of file lines, using each file's own header.

No file is collected into a single task. Nearly every line is a complete record and is parsed
without a shuffle. The few lines with an unpaired quote mark the boundaries of multiline records,
and only those records and the headers are shuffled.

A cell may span any number of lines. A quote is considered stray if the lines between it and a
closing quote are malformed; those lines are then parsed as separate records, never concatenated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.functions import delimited
from sortyard.functions.delimited import split_cells
from sortyard.functions.evaluation import evaluate_once
from sortyard.functions.payloads import payload_text
from sortyard.operators.ordered import OrderedGroups
from sortyard.operators.skew import (
    broadcast_if_small,
    materialize_if_shuffled,
    lookup_join,
    is_broadcastable,
)
from sortyard.operators.staging import Measured, stage
from sortyard.schema import FIELDS

_SPAN_KEY = ["file_id", "first_line"]


@dataclass(frozen=True)
class CsvContent:
    """The parsed headers and records of a set of CSV files.

    ``headers`` has one row per non-empty file: the file's metadata columns, the ``header`` array,
    and ``places``, which maps each column name to the index of its last occurrence. ``records``
    adds ``line_no`` (the record's first line), ``raw_record``, ``is_utf8`` and the ``cells`` array.
    """

    headers: DataFrame
    records: DataFrame

    @property
    def valid_records(self) -> DataFrame:
        """The records that are valid UTF-8."""
        return self.records.where("is_utf8")

    def customers(self, *keep: str) -> DataFrame:
        """Select ``keep`` and the six customer fields of each valid record; missing cells are null."""
        field_exprs = [f"get(cells, places['{name}']) AS {name}" for name in FIELDS]
        return self.valid_records.selectExpr(*keep, *field_exprs)

    def messages(self, *keep: str) -> DataFrame:
        """Select ``keep`` and a JSON ``payload`` of each valid record, keyed by header name."""
        cells_by_name = F.transform_values(
            "places", lambda _, index: F.get("cells", index)
        )
        records_df = self.valid_records.withColumn(
            "cells", evaluate_once(F.col("cells"))
        )
        return records_df.select(
            *keep, F.to_json(cells_by_name).cast("binary").alias("payload")
        )


def read_csv_lines(files_df: DataFrame, lines_df: DataFrame) -> CsvContent:
    """Parse the files in ``files_df`` (one row per ``file_id``) from their lines.

    ``lines_df`` has the columns ``file_id``, ``line_no`` and ``raw_line``.
    """
    single_line_df, span_lines_df = _split_lines_by_span(
        lines_df, _find_record_spans(lines_df)
    )
    headers = stage(
        files_df.join(
            _parse_headers(_concat_span_lines(span_lines_df.where("is_header"))),
            "file_id",
        )
    )
    text = F.col("raw_record").cast("string")
    records_df = (
        single_line_df.select(
            "file_id", "line_no", F.col("raw_line").alias("raw_record")
        )
        .union(_concat_span_lines(span_lines_df.where("NOT is_header")))
        .where(text != "")
    )
    parsed_df = _join_headers(records_df, headers, lines_df).withColumns(
        {"is_utf8": F.is_valid_utf8(text), "cells": split_cells(text)}
    )
    return CsvContent(headers.rows, parsed_df)


def _split_lines_by_span(
    lines_df: DataFrame, spans: Measured
) -> tuple[DataFrame, DataFrame]:
    """Separate single-line records from the lines of headers and multiline records."""
    joined_df = _join_spans(lines_df, spans)
    is_inner = (F.col("line_no") > F.col("first_line")) & (
        F.col("line_no") < F.col("last_line")
    )
    is_malformed = is_inner & ~delimited.can_continue_cell(
        F.col("raw_line").cast("string")
    )
    single_line_df = joined_df.where(F.isnull("first_line"))
    span_lines = stage(
        joined_df.where(F.isnotnull("first_line")),
        any_malformed=F.bool_or(is_malformed),
    )
    if not span_lines.metrics["any_malformed"]:
        return single_line_df, span_lines.rows
    malformed_spans_df = span_lines.rows.where(is_malformed).select(
        *_SPAN_KEY, F.lit(True).alias("is_stray")
    )
    flagged_df = lookup_join(
        span_lines.rows, stage(malformed_spans_df.distinct()), _SPAN_KEY
    )
    in_span = F.expr("is_stray IS NULL OR (is_header AND line_no = first_line)")
    return single_line_df.unionByName(
        flagged_df.where(~in_span).drop("is_stray")
    ), flagged_df.where(in_span)


def _concat_span_lines(span_lines_df: DataFrame) -> DataFrame:
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "raw_line")))[
        "raw_line"
    ]
    raw_record = F.array_join(sorted_lines.cast("array<string>"), "\n").cast("binary")
    return span_lines_df.groupBy(*_SPAN_KEY).agg(raw_record.alias("raw_record"))


def _join_headers(
    records_df: DataFrame, headers: Measured, lines_df: DataFrame
) -> DataFrame:
    """Join each record to its file's header.

    Many files share a few layouts, so above the broadcast threshold the headers are deduplicated
    and each layout is broadcast only once.
    """
    if is_broadcastable(headers):
        return lookup_join(records_df, headers, ["file_id"], "inner")
    hashed_headers_df = headers.rows.withColumn("layout", F.xxhash64("header"))
    files = stage(hashed_headers_df.drop("header", "places"))
    layouts = stage(
        hashed_headers_df.select("layout", "header", "places").dropDuplicates(
            ["layout"]
        )
    )
    if not is_broadcastable(layouts):
        return lookup_join(
            records_df, headers, ["file_id"], "inner", keys_from=lines_df
        )
    file_records_df = lookup_join(
        records_df, files, ["file_id"], "inner", keys_from=lines_df
    )
    return lookup_join(file_records_df, layouts, ["layout"], "inner").drop("layout")


def _parse_headers(records_df: DataFrame) -> DataFrame:
    text = F.regexp_replace(payload_text(F.col("raw_record")), r"\A\x{FEFF}", "")
    header = F.when(text != "", split_cells(text)).otherwise(F.array())

    def last_index_of(name: Column) -> Column:
        return (F.size("header") - F.array_position(F.reverse("header"), name)).cast(
            "int"
        )

    names = F.array_distinct("header")
    index_by_name = F.map_from_arrays(names, F.transform(names, last_index_of))
    return records_df.select("file_id", header.alias("header")).withColumn(
        "places", index_by_name
    )


def _find_record_spans(lines_df: DataFrame) -> Measured:
    """Find the ``first_line`` and ``last_line`` of each header and each multiline record."""
    is_marker = F.isnotnull("mark")
    line_no = F.col("line_no")
    # A marker that can only open or only close a cell resets the quote state. Later markers
    # alternate between opening and closing, so a stray quote has no effect past the next reset.
    marker_no = F.zeroifnull("n_before") + 1
    closed_at = F.when(~F.col("mark.may_open"), marker_no).when(
        ~F.col("mark.may_close"), marker_no - 1
    )
    markers = (
        OrderedGroups.by_size(
            _find_boundary_markers(lines_df), ["file_id"], ["line_no"]
        )
        .with_preceding(
            n_before=(F.sum, is_marker.cast("int")),
            opened_at=(F.max, F.when(is_marker, line_no)),
            top_line=(F.min, line_no),
        )
        .with_preceding(closed_at=(F.max, closed_at))
    )
    closes_span = F.col("mark.may_close") & (
        (marker_no - F.zeroifnull("closed_at")) % 2 == 0
    )
    is_first_line = F.isnull("top_line")
    spans_df = (
        markers.rows.where(is_first_line | closes_span)
        .groupBy("file_id", F.coalesce("opened_at", line_no).alias("first_line"))
        .agg(
            F.max(line_no).alias("last_line"),
            F.bool_or(is_first_line).alias("is_header"),
        )
    )
    return stage(spans_df, average=F.avg(F.col("last_line") - F.col("first_line")))


def _find_boundary_markers(lines_df: DataFrame) -> DataFrame:
    """In one pass, ``mark`` lines with an unpaired quote and find each file's first unmarked line."""
    text = F.col("raw_line").cast("string")
    marker = F.struct(
        "line_no",
        delimited.leaves_cell_open(text).alias("may_open"),
        delimited.can_end_record(text).alias("may_close"),
    )
    marked_df = lines_df.withColumn(
        "mark", F.when(delimited.has_unpaired_quote(text), marker)
    )
    return marked_df.groupBy("file_id", "mark").agg(F.min("line_no").alias("line_no"))


def _join_spans(lines_df: DataFrame, spans: Measured) -> DataFrame:
    """Left join each line to the span that contains it, using a range join bucketed by line number."""
    # Buckets are wider than the average span, so spans overlap at most three buckets on average.
    bucket_bits = int(spans.metrics["average"] or 0).bit_length()
    buckets = F.sequence(
        F.shiftright("first_line", bucket_bits), F.shiftright("last_line", bucket_bits)
    )
    bucketed_spans_df = spans.rows.withColumnRenamed("file_id", "span_file").withColumn(
        "bucket", F.explode(buckets)
    )
    join_condition = (
        (F.col("file_id") == F.col("span_file"))
        & (F.shiftright("line_no", bucket_bits) == F.col("bucket"))
        & F.col("line_no").between(F.col("first_line"), F.col("last_line"))
    )
    lookup = Measured(bucketed_spans_df, 3 * spans.n_rows, 3 * spans.n_bytes)
    joined_df = lines_df.join(broadcast_if_small(lookup), join_condition, "left")
    return materialize_if_shuffled(joined_df.drop("span_file", "bucket"), lookup)
