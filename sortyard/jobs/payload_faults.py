"""Payload diagnostics: schema drift, truncated messages, and clusters of corrupt payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.functions.evaluation import evaluate_once
from sortyard.functions.payloads import (
    normalize_json_text,
    json_type,
    prefix_json_strings,
    parse_object,
    parse_value,
    payload_text,
    strip_string_prefix,
)
from sortyard.functions.salvage import repair_truncated_object
from sortyard.functions.text import WHITE_SPACE, strip
from sortyard.jobs.archive import decode_envelopes
from sortyard.operators.parsing import parse_messages
from sortyard.operators.skew import lookup_join
from sortyard.operators.staging import stage
from sortyard.schema import FIELDS, RECORD_SCHEMA

# Text is classified as a delimited record if one of these splits it into at least four fields.
_DELIMITERS = {"semicolon": ";", "pipe": "|", "tab": "\t", "comma": ","}


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count each producer's top-level keys by JSON type, with first and last seen timestamps."""
    text = normalize_json_text(F.col("payload"))
    keys = F.map_keys("members")
    members = F.when(
        text.startswith("{"),
        F.from_json(prefix_json_strings(text), "map<string, string>"),
    )
    # The parser retains duplicate keys, but only the last occurrence counts.
    is_last = F.col("place") == F.size(keys) - F.array_position(
        F.reverse(keys), F.col("name")
    )
    is_expected = F.col("member_name").isin(*FIELDS) & F.col("json_type").isin(
        "string", "null"
    )
    return (
        messages.select("producer", "sent_at", evaluate_once(members).alias("members"))
        .withColumn("names_differ", F.size(F.array_distinct(keys)) == F.size(keys))
        .select("*", F.posexplode("members").alias("place", "name", "value"))
        .where(F.col("names_differ") | is_last)
        .groupBy("producer", "name", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("n_messages"),
            F.min("sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
        )
        .withColumn("name", strip_string_prefix(F.col("name")))
        .withColumnRenamed("name", "member_name")
        .withColumn("is_expected", is_expected)
    )


def recover_truncated_fields(messages: DataFrame) -> DataFrame:
    """Recover the complete fields of each truncated JSON object. Partial values are left null."""
    text = F.ltrim(payload_text(F.col("payload")), F.lit(WHITE_SPACE))
    return (
        _filter_corrupt(messages)
        .where(text.startswith("{"))
        .select("message_id", repair_truncated_object(text).alias("closed"))
        .select(
            "message_id",
            F.inline(F.array(parse_object(F.col("closed"), RECORD_SCHEMA))),
        )
        .dropna(how="all", subset=list(FIELDS))
    )


def cluster_corrupt_payloads(messages: DataFrame, archive: DataFrame) -> DataFrame:
    """Cluster corrupt topic and archive payloads, returning counts and an example per cluster.

    Clusters are keyed by ``fault``, inferred from the payload's structure. Free text is also keyed
    by ``template``, which masks numbers as ``#`` and words that vary within the cluster as ``*``.
    """
    live = messages.select("payload", F.lit(True).alias("is_live"))
    archived = decode_envelopes(archive).select(
        "payload", F.lit(False).alias("is_live")
    )
    is_free_text = F.col("fault").isin("markup", "plain_text")
    distinct_payloads = stage(
        _filter_corrupt(live.union(archived))
        .groupBy("payload")
        .agg(F.count("*").alias("n_payloads"), F.count_if("is_live").alias("n_live"))
        .withColumn("text", strip(payload_text(F.col("payload"))))
        .withColumn("fault", _classify_fault())
        .withColumn(
            "wording", F.when(is_free_text, F.regexp_replace("text", r"\d+", "#"))
        )
        .drop("payload")
    ).rows
    free_text_payloads = distinct_payloads.where(is_free_text)
    templates = stage(
        _extract_templates(free_text_payloads.select("wording").distinct())
    )
    return (
        lookup_join(free_text_payloads, templates, ["wording"])
        .unionByName(distinct_payloads.where(~is_free_text), allowMissingColumns=True)
        .groupBy("fault", "template")
        .agg(
            F.sum("n_payloads").alias("n_payloads"),
            F.sum("n_live").alias("n_live"),
            F.sum(F.col("n_payloads") - F.col("n_live")).alias("n_archived"),
            F.count("*").alias("n_distinct"),
            F.min_by("text", F.xxhash64("text")).alias("example"),
        )
    )


def _filter_corrupt(messages: DataFrame) -> DataFrame:
    return parse_messages(messages, ["id"]).where(F.col("status") == "corrupt")


def _classify_fault() -> Column:
    text = F.col("text")
    is_json = F.isnotnull(parse_value(text, "string")) | (text == "null")
    fault = (
        F.when(text.startswith("{") & text.endswith("}"), "malformed_object")
        .when(text.startswith("{"), "cut_object")
        .when(text.startswith("[") & is_json, "array_of_records")
        .when(text.rlike(r"\A\[\s*(?:\{|\z)"), "cut_array")
        .when(~F.is_valid_utf8(F.col("payload").cast("string")), "binary_data")
        .when(text.rlike(r'\A"\s*[{\[]'), "json_inside_string")
        .when(is_json, "bare_scalar")
        .when(text.startswith("<"), "markup")
    )
    for name, delimiter in _DELIMITERS.items():
        n_delimiters = F.length(text) - F.length(F.replace(text, F.lit(delimiter)))
        fault = fault.when(n_delimiters >= 3, f"{name}_delimited")
    return fault.otherwise("plain_text")


def _extract_templates(texts: DataFrame) -> DataFrame:
    """Derive a ``template`` for each distinct ``wording`` by masking its variable tokens.

    Texts are grouped by token count (``shape``). A token's support is the number of texts in the
    group that have it at the same position. A token is variable if its support is less than half
    the median support of the words in its text. Duplicates and other groups do not affect this.
    """
    tokens = F.regexp_extract_all("wording", F.lit(r"\p{L}+|\P{L}+"), F.lit(0))
    texts_with_id = stage(
        texts.withColumn("wording_no", F.monotonically_increasing_id())
    ).rows
    exploded_tokens = (
        texts_with_id.withColumn("tokens", evaluate_once(tokens))
        .withColumn("shape", F.size("tokens"))
        .select("wording_no", "shape", F.posexplode("tokens").alias("place", "token"))
    )
    join_keys = ["shape", "place", "token"]
    token_supports = stage(
        exploded_tokens.groupBy(*join_keys).agg(F.count("*").alias("support"))
    )
    is_word = F.col("token").rlike(r"\A\p{L}")
    word_supports = F.sort_array(F.collect_list(F.when(is_word, F.col("support"))))
    tokens_by_text = (
        lookup_join(exploded_tokens, token_supports, join_keys)
        .groupBy("wording_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "token", "support"))).alias(
                "tokens"
            ),
            F.get(word_supports, F.shiftright(F.size(word_supports), 1)).alias("usual"),
        )
    )
    masked = F.expr(
        "transform(tokens, own -> if(2 * own.support < usual, '*', own.token))"
    )
    template = F.regexp_replace(F.array_join(masked, ""), r"\*(?: ?\*)++", "*")
    return tokens_by_text.join(texts_with_id, "wording_no").select(
        "wording", template.alias("template")
    )
