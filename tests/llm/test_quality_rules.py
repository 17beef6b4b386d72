"""Tests for the quality rules, with base metrics checked against a Python reference implementation."""

import math
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from sortyard.llm.quality_rules import check_quality, js_distance
from sortyard.llm.queries import document_rule_verdicts
from tests.llm import plain
from tests.llm.corpora import LANGUAGES, TEXT_SCHEMA, prose
from tests.support.rows import collect_multiset, keyed, collect_tuples

_TEXT_WITH_LANGUAGE_SCHEMA = f"{TEXT_SCHEMA}, lang string"


def test_jensen_shannon_distances(table):
    pairs = [
        ([1, 3], [2, 6]),
        ([5, 0], [0, 1]),
        ([1, 1], [1, 0]),
        ([0, 0], [1, 1]),
        ([1, 1], None),
    ]
    df = table(
        "i int, a array<int>, b array<int>",
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    distances = keyed(df.select("i", js_distance(F.col("a"), F.col("b"))))
    partial_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert distances == {
        0: 0,
        1: 1,
        2: pytest.approx(partial_overlap_distance),
        3: None,
        4: None,
    }


def test_sample_corpus_matches_reference_and_labels(
    spark, sample_dir, sample_texts, sample_labels
):
    actual = keyed(document_rule_verdicts(spark, sample_dir))
    assert {i: row[:6] for i, row in actual.items()} == {
        i: plain.base_quality_metrics(text) for i, text in sample_texts.items()
    }
    kept_by_id = {
        i: kept
        for i, (*_, base_failed, kept, _, _) in actual.items()
        if not base_failed
    }
    labelled_results = [
        (sample_labels[i][0], kept_by_id[i])
        for i in kept_by_id.keys() & sample_labels.keys()
    ]
    assert fmean(kept for quality, kept in labelled_results if quality) > 0.99
    assert fmean(kept for quality, kept in labelled_results if not quality) < 0.15


def test_base_metrics_match_reference_for_repetitive_and_edge_case_texts(table, random):
    fragments = ["a", "a", "a", "a", "é#", " ", "\n", "\r\n", "\x0b", "\xa0", "😀|"]
    generated_texts = [
        " ".join(random.choices(fragments, k=random.randrange(120))) for _ in range(300)
    ]
    long_text = prose(random, 50_000)
    rows = [
        *enumerate(generated_texts),
        (None, None),
        (-1, ""),
        (-1, ""),
        (-2, f"{long_text}\n{long_text[:9000]}"),
    ]
    docs = table(
        f"{_TEXT_WITH_LANGUAGE_SCHEMA}, words int, kept int",
        [(*row, None, 1, 2) for row in rows],
    )
    actual = [row[:7] for row in collect_tuples(check_quality(docs))]
    expected = [(doc_id, *plain.base_quality_metrics(text)) for doc_id, text in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_compares_text_to_language_profile_only_when_both_have_enough_data(
    table, huge, random
):
    rows = [
        (i, prose(random, 150, LANGUAGES[i % 3]), LANGUAGES[i % 3]) for i in range(90)
    ]
    uppercase_text = prose(random, 400).upper()
    expected_kept = {
        (100, uppercase_text, "aa"): False,
        (101, prose(random, 400, "bb"), "aa"): False,
        (102, " ".join(str(random.random()) for _ in range(200)), "cc"): False,
        (103, " ".join(uppercase_text.split()[:30]), "aa"): True,
        (104, uppercase_text, None): True,
        (105, uppercase_text, "rare"): True,
        (106, prose(random, 19), "aa"): False,
    }
    docs = table(
        _TEXT_WITH_LANGUAGE_SCHEMA, [*rows, *expected_kept], n_files=2, session=huge
    )
    actual = collect_multiset(check_quality(docs), "doc_id", "kept")
    assert set(actual) == {
        (row[0], expected_kept.get(row, True)) for row in [*rows, *expected_kept]
    }


def test_handles_empty_input(table):
    assert collect_tuples(check_quality(table(_TEXT_WITH_LANGUAGE_SCHEMA, []))) == []
