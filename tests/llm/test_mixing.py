"""Tests for resampling sources to match their target mixture weights."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sortyard.llm.mixing import Mix, round_robin_weights, weights_by_name
from sortyard.llm.queries import source_mix
from tests.llm import plain
from tests.llm.corpora import TEXT_SCHEMA
from tests.support.rows import collect_multiset, keyed, collect_tuples

_TEXT_WITH_SOURCE_SCHEMA = f"{TEXT_SCHEMA}, source string"


def test_sample_corpus_matches_reference(
    spark, sample_dir, sample_documents, sample_texts
):
    source_by_id = keyed(sample_documents, "doc_id", "source")
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, text in sample_texts.items():
        source_sizes[source_by_id[doc_id]] += len(plain.words(text))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted(source_sizes))}
    targets = plain.allocate_by_weight(
        source_sizes.total(), source_sizes, weights, max_repeats=3
    )
    mix_df = source_mix(spark, sample_dir)
    for doc_id, (size, source_size, target, sampled_size, copies) in keyed(
        mix_df
    ).items():
        source = source_by_id[doc_id]
        assert (size, source_size) == (
            len(plain.words(sample_texts[doc_id])),
            source_sizes[source],
        )
        assert (
            target == pytest.approx(targets[source]) and sampled_size == size * copies
        )
        assert abs(copies - target / source_size) < 1
        sampled_sizes[source] += sampled_size
    assert sampled_sizes == pytest.approx(targets, rel=0.1)
    assert "Python" not in mix_df._jdf.queryExecution().executedPlan().toString()


def test_redistributes_shortfall_from_small_sources(table, huge):
    n_documents = {"B": 900, "a": 10, "b": 100, "é": 200, "😀": 95, None: 3}
    sources = [source for source, n in n_documents.items() for _ in range(n)]
    rows = [(doc_id, "two words", source) for doc_id, source in enumerate(sources)]
    source_sizes = {source: 2 * n for source, n in n_documents.items()}
    targets = plain.allocate_by_weight(
        2 * len(rows), source_sizes, dict(zip(source_sizes, [1, 2, 3] * 2)), 3
    )
    results = []
    for docs in table(_TEXT_WITH_SOURCE_SCHEMA, rows), table(
        _TEXT_WITH_SOURCE_SCHEMA, rows, n_files=4, session=huge
    ):
        mix = Mix.plan(docs, round_robin_weights(1, 2, 3))
        assert dict(
            collect_tuples(mix.with_copies(docs), "source", "target")
        ) == pytest.approx(targets)
        results.append(collect_multiset(mix.apply(docs)))
    sampled_counts = Counter(source for *_, source in results[0].elements())
    assert {source: 2 * n for source, n in sampled_counts.items()} == pytest.approx(
        targets, rel=0.02
    )
    assert results[0] == results[1] and max(results[0].values()) == 3


def test_stochastic_rounding_is_unbiased_and_independent_across_seeds(table):
    docs = table(
        _TEXT_WITH_SOURCE_SCHEMA, [(doc_id, "w", "web") for doc_id in range(8000)]
    )
    mixes = (Mix.plan(docs, F.lit(1), budget=1.25, seeds=[seed]) for seed in (1, 2))
    first, second = (keyed(mix.with_copies(docs), "doc_id", "copies") for mix in mixes)
    outcomes = Counter((first[doc_id], second[doc_id]) for doc_id in range(8000))
    expected = {(1, 1): 4500, (1, 2): 1500, (2, 1): 1500, (2, 2): 500}
    assert outcomes == pytest.approx(expected, rel=0.15)


def test_handles_edge_case_rows(table):
    rows = [
        (1, None, "wordless"),
        (2, "a b", "unwanted"),
        (None, "w " * 200_000, None),
        (3, "", ""),
        (4, "x", ""),
        (4, "x", ""),
    ]
    docs = table(
        f"{_TEXT_WITH_SOURCE_SCHEMA}, copies string, `rate.1` int",
        [(*row, "own", 7) for row in rows],
    )
    mix = Mix.plan(
        docs, weights_by_name({"wordless": 1, None: 1, "": 2}), budget=9, max_repeats=2
    )
    assert mix.apply(docs).columns == docs.columns
    assert collect_multiset(mix.apply(docs)) == Counter(
        (*row, "own", 7) for row in rows[2:] * 2
    )
    assert (
        collect_tuples(
            mix.apply(table(_TEXT_WITH_SOURCE_SCHEMA, [(9, "x", "unknown")]))
        )
        == []
    )


def test_handles_empty_input(table):
    docs = table(_TEXT_WITH_SOURCE_SCHEMA, [])
    assert collect_tuples(Mix.plan(docs, round_robin_weights(1)).apply(docs)) == []
