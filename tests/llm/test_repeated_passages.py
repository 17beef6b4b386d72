"""Tests for repeated passage removal against a Python reference that tracks every n-gram."""

import hashlib
from random import Random

import numpy as np
import pytest

from sortyard.llm import repeated_passages
from sortyard.llm.arrays import mix64
from sortyard.llm.queries import documents_without_repeats
from sortyard.llm.queries_sql import DOCUMENTS_WITHOUT_REPEATS
from sortyard.llm.recompression import Segments, Symbols
from sortyard.llm.repeated_passages import remove_repeated_passages
from tests.llm import plain
from tests.llm.corpora import TEXT_SCHEMA, replace_random_words, prose
from tests.support.rows import collect_multiset, keyed, collect_tuples
from tests.support.stated import assert_matches_sql


@pytest.mark.parametrize(
    ("n_kinds", "window"), [(2, 1), (2, 8), (2, 20), (5, 20), (900, 50)]
)
def test_equal_windows_have_equal_anchors(n_kinds, window):
    random = Random(window)
    passages = [random.choices(range(n_kinds), k=3 * window) for _ in range(4)]
    words = []
    for _ in range(200):
        words += random.choice(passages)[
            random.randrange(window) : -random.randint(1, window)
        ]
    starts = np.arange(len(words) - window + 1)
    segments = Segments.anchored(mix64(np.array(words) + 1), starts, window)
    anchors = np.repeat(segments.anchors, segments.n_windows).tolist()
    windows = plain.ngrams(words, window)
    assert (
        len(set(zip(windows, anchors, strict=True))) == len(set(windows)) < len(windows)
    )


def test_recompression_yields_far_fewer_symbols_and_segments_than_words():
    word_hashes = mix64(np.arange(20_000))
    assert len(Symbols.of(word_hashes, context_words=25).names) < len(word_hashes) / 3
    assert (
        len(Segments.anchored(word_hashes, np.arange(len(word_hashes) - 19), 20).starts)
        < len(word_hashes) / 5
    )


def test_sample_corpus_matches_reference(spark, sample_dir, sample_texts):
    expected = {}
    for doc_id, remaining_words in plain.remove_repeated_ngrams(
        sample_texts, 20
    ).items():
        n_words = len(plain.words(sample_texts[doc_id]))
        digest = hashlib.sha256(" ".join(remaining_words).encode()).hexdigest()
        expected[doc_id] = n_words, n_words - len(remaining_words), digest
    result = documents_without_repeats(spark, sample_dir).toArrow()
    assert_matches_sql(result, DOCUMENTS_WITHOUT_REPEATS, sample_dir)
    assert keyed(result) == expected


@pytest.mark.parametrize("window", [3, 20, 50])
def test_shared_edited_and_periodic_passages_match_reference(
    texts, huge, random, monkeypatch, window
):
    monkeypatch.setattr(repeated_passages, "_FOLD_BYTES", 2_000)
    passage = prose(random, 120).split()
    text_generators = [
        lambda: " ".join(passage[random.randrange(60) : random.randrange(60, 121)]),
        lambda: replace_random_words(random, " ".join(passage), 2),
        lambda: " ".join(random.choices("ab", k=80)),
        lambda: " ".join(passage[: random.randint(1, 4)] * random.randint(1, 70)),
        lambda: prose(random, random.randrange(40)),
    ]
    docs = {
        doc_id: " ".join(
            generate() for generate in random.choices(text_generators, k=3)
        )
        for doc_id in random.sample(range(-1000, 1000), 300)
    }
    result = remove_repeated_passages(texts(docs, n_files=4, session=huge), window)
    remaining_words = {
        doc_id: plain.words(text)
        for doc_id, text in collect_tuples(result, "doc_id", "text")
    }
    assert remaining_words == plain.remove_repeated_ngrams(docs, window)


def test_preserves_whitespace_and_extra_columns_and_reports_removed_ranges(table):
    rows = [(1, "a b c", "x", 7), (2, " start\n\na  b\tc end\na b c\n", "y", 8)]
    result = remove_repeated_passages(
        table(f"{TEXT_SCHEMA}, place string, n_words int", rows), window=3
    )
    assert result.columns == [
        "doc_id",
        "place",
        "text",
        "n_words",
        "n_removed",
        "removed",
    ]
    assert keyed(result) == {
        1: ("x", "a b c", 3, 0, []),
        2: (
            "y",
            " start\n\nend\n",
            8,
            6,
            [{"start": 1, "end": 4}, {"start": 5, "end": 8}],
        ),
    }


def test_handles_edge_case_rows(texts, random):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        (None, "x y z"),
        (1, None),
        (2, " "),
        (3, "x y z"),
        (3, "x y z"),
        (4, long_text),
        (5, long_text),
    ]
    rows += [(6, "p q r s"), (6, "p q r t")]
    assert collect_multiset(
        remove_repeated_passages(texts(rows), 3), "doc_id", "n_words", "n_removed"
    ) == {
        (None, 3, 3): 1,
        (1, 0, 0): 1,
        (2, 0, 0): 1,
        (3, 3, 0): 2,
        (4, 200_000, 0): 1,
        (5, 200_000, 200_000): 1,
        (6, 4, 0): 1,
        (6, 4, 3): 1,
    }


def test_handles_empty_input(texts):
    assert collect_tuples(remove_repeated_passages(texts({}))) == []
