"""Heuristic text quality filters that need no labels and use only built-in Spark functions.

A document fails if it is too short, too repetitive, or if its character-class or common-word
histogram is too far from the reference for its language, measured by Jensen-Shannon distance.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortyard.functions.evaluation import evaluate_once
from sortyard.llm.columns import WORD, sanitized_text, split_words
from sortyard.operators.skew import lookup_join
from sortyard.operators.staging import Measured, stage

SYMBOLS = "[#*$%&|<>]"

# Uppercase letters, digits, sentence punctuation and symbols. Three more classes are derived:
# lowercase or caseless letters, whitespace, and all other characters.
_CHARACTER_CLASSES = (r"\p{Lu}", r"\p{N}", r"[.,;:!?。、，]", SYMBOLS)
_PLAIN = r"[\p{Ll}\p{Lo}\p{M}\x20\x09-\x0D]+"

_BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Proportions are quantized to this many steps to bound the aggregation state of the exact median.
_SHARE_STEPS = 2000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`check_quality`.

    The top ``n_common_words`` of a language are binned by frequency rank into bins of size 1, 2, 4
    and so on, which keeps the bin counts roughly equal. One extra bin holds all other words.

    Distances range from 0 to 1. Short texts deviate from the reference through sampling noise, so
    each squared threshold is raised by ``noise_allowance`` times the expected divergence at that
    length, and distance checks are skipped below ``min_compared_words``. A language only gets a
    reference if its documents that pass the base rules total at least ``min_reference_words``.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    n_common_words: int = 31
    max_character_distance: float = 0.18
    max_word_distance: float = 0.24
    noise_allowance: float = 1.5
    min_compared_words: int = 40
    min_reference_words: int = 1_000


def check_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics for each row and check them against references built from ``docs``.

    Returns ``doc_id`` with:

    - ``n_words``, ``word_chars`` and ``n_symbols`` (see ``SYMBOLS``);
    - ``n_dup_lines``: the number of lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by n-grams that repeat within the text;
    - ``base_failed``: whether the text is too short or has too many repeated words;
    - ``kept``: whether it passes both the base rules and the distance checks;
    - ``character_distance`` and ``word_distance``: null if the language has no reference.

    The reference for each ``lang`` is the length-weighted median proportion of each bin, so it is
    robust to junk as long as junk is a minority. A null ``lang`` has no reference, and a null text
    has zero words. Duplicate rows are counted and evaluated separately. Other columns are ignored.
    """
    texts_df = docs.select(
        "doc_id", "lang", evaluate_once(sanitized_text()).alias("text")
    )
    profiles_df = stage(
        _compute_text_profiles(texts_df, _find_common_words(texts_df, rules), rules)
    ).rows
    scored_df = lookup_join(
        profiles_df, _compute_reference_histograms(profiles_df, rules), ["lang"]
    )
    thresholds = {
        "character": rules.max_character_distance,
        "word": rules.max_word_distance,
    }
    is_outlier = F.lit(False)
    for kind, threshold in thresholds.items():
        counts = F.col(f"{kind}_counts")
        distance_col = f"{kind}_distance"
        scored_df = scored_df.withColumn(
            distance_col, js_distance(counts, F.col(f"{kind}_reference"))
        )
        noise = F.try_divide(F.size(counts) - 1, 8 * math.log(2) * F.col("n_words"))
        is_outlier |= (
            F.col(distance_col) ** 2 > threshold**2 + rules.noise_allowance * noise
        )
    is_rejected = (
        F.col("n_words") >= rules.min_compared_words
    ) & is_outlier.eqNullSafe(True)
    is_kept = (~F.col("base_failed") & ~is_rejected).alias("kept")
    distance_cols = [f"{kind}_distance" for kind in thresholds]
    return scored_df.select(
        "doc_id", *_BASE_COLUMNS, "base_failed", is_kept, *distance_cols
    )


def js_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) of two histograms; null if either is null or empty."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        _normalize_histogram(left),
        _normalize_histogram(right),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return F.sqrt(F.abs(_array_sum(terms) / 2))


def _find_common_words(texts_df: DataFrame, rules: QualityRules) -> Measured:
    """Return each language's top alphabetic words as ``common``, most frequent first."""
    counts_df = (
        texts_df.where("lang IS NOT NULL")
        .select("lang", F.explode(split_words(F.col("text"))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    # As a sort key the regex runs once per distinct word; a filter would run on every occurrence.
    is_alphabetic = F.col("word").rlike(r"^[\p{L}\p{M}]+$")
    rank_window = Window.partitionBy("lang").orderBy(
        is_alphabetic.desc(), F.desc("count"), "word"
    )
    ranked_df = counts_df.withColumn("rank", F.row_number().over(rank_window))
    top_words_df = ranked_df.where(F.col("rank") <= rules.n_common_words)
    common_words = F.sort_array(
        F.collect_list(F.when(is_alphabetic, F.struct("rank", "word")))
    )["word"]
    return stage(top_words_df.groupBy("lang").agg(common_words.alias("common")))


def _compute_text_profiles(
    texts_df: DataFrame, common_words: Measured, rules: QualityRules
) -> DataFrame:
    """Compute each text's base metrics and its two histograms within its current partition."""
    text = F.col("text")
    words = F.col("words")
    non_plain_chars = F.col("marks")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    ranks = F.array_remove(
        F.transform(words, lambda word: F.array_position("common", word)), 0
    )
    bins = F.transform(ranks, lambda rank: F.floor(F.log2(rank + 0.5)))
    parsed_df = (
        lookup_join(texts_df, common_words, ["lang"])
        .withColumn("words", evaluate_once(split_words(text)))
        .withColumn("marks", evaluate_once(F.regexp_replace(text, _PLAIN, "")))
        .withColumn("lines", evaluate_once(lines))
        .withColumn("bins", evaluate_once(bins))
    )
    class_counts = [
        F.regexp_count(non_plain_chars, F.lit(pattern))
        for pattern in _CHARACTER_CLASSES
    ]
    bin_counts = F.transform(
        F.sequence(
            F.lit(0), F.lit(rules.n_common_words.bit_length() - 1).cast("bigint")
        ),
        lambda bin_index: F.size("bins") - F.size(F.array_remove("bins", bin_index)),
    )
    metrics_df = parsed_df.select(
        "doc_id",
        "lang",
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("bigint")
        .alias("n_dup_lines"),
        _count_repeated_words(words, rules.repeat_window).alias("n_repeat_words"),
        F.length(text).alias("n_chars"),
        F.length(non_plain_chars).alias("n_marks"),
        F.array(*class_counts).alias("class_counts"),
        F.array_append(bin_counts, F.size(words) - F.size("bins")).alias("word_counts"),
    )
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    n_non_plain = F.col("n_marks")
    derived_class_counts = F.array(
        word_chars - n_non_plain,
        F.col("n_chars") - word_chars,
        n_non_plain - _array_sum(F.col("class_counts")),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    return metrics_df.withColumns(
        {
            "n_symbols": F.col("class_counts")[_CHARACTER_CLASSES.index(SYMBOLS)].cast(
                "bigint"
            ),
            "base_failed": (n_words < rules.min_words) | is_repetitive,
            "character_counts": F.concat("class_counts", derived_class_counts).cast(
                "array<int>"
            ),
        }
    ).drop("n_chars", "n_marks", "class_counts")


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count the ``words`` covered by an n-gram of length ``window`` that occurs more than once.

    Sorting the n-grams makes duplicates adjacent. Most texts have no duplicates, so the n-gram
    hashes are checked first to skip the sort.
    """
    n_windows = F.size(words) - window + 1
    starts = F.sequence(F.lit(1), n_windows)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, window))
    )

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(" ", F.slice(words, start, window))
        return F.struct(ngram.alias("passage"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["passage"].isin(
                *(F.get(ngrams, i + offset)["passage"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_words_until_next(start: Column, i: Column) -> Column:
            # The last n-gram has no successor; least() ignores the resulting null.
            return F.least(F.get(duplicate_starts, i + 1) - start, F.lit(window))

        return _array_sum(F.transform(duplicate_starts, count_words_until_next))

    count = _let(
        _let(F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    has_no_duplicates = (n_windows < 2) | (
        F.size(F.array_distinct(hashes)) == n_windows
    )
    return F.when(has_no_duplicates, 0).otherwise(count).cast("bigint")


def _compute_reference_histograms(
    profiles_df: DataFrame, rules: QualityRules
) -> Measured:
    """Compute the median histograms for each language that has enough text."""
    medians_df = (
        profiles_df.where("lang IS NOT NULL AND n_words > 0 AND NOT base_failed")
        .unpivot(
            ["lang", "n_words"], ["character_counts", "word_counts"], "kind", "counts"
        )
        .select(
            "*",
            F.posexplode(_normalize_histogram(F.col("counts"))).alias("bin", "share"),
        )
        .groupBy(
            "lang", "kind", "bin", F.round(F.col("share") * _SHARE_STEPS).alias("steps")
        )
        .agg(F.sum("n_words").alias("n_words"))
        .groupBy("lang", "kind", "bin")
        .agg(
            F.percentile("steps", 0.5, F.col("n_words")).alias("median"),
            F.sum("n_words").alias("n_words"),
        )
        .where(F.col("n_words") >= rules.min_reference_words)
    )

    def collect_reference(kind: str) -> Column:
        bin_median = F.when(
            F.col("kind") == f"{kind}_counts", F.struct("bin", "median")
        )
        return F.sort_array(F.collect_list(bin_median))["median"].alias(
            f"{kind}_reference"
        )

    return stage(
        medians_df.groupBy("lang").agg(
            collect_reference("character"), collect_reference("word")
        )
    )


def _normalize_histogram(counts: Column) -> Column:
    return _let(
        _array_sum(counts),
        lambda total: F.transform(counts, lambda n: F.try_divide(n, total)),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]
