"""Tests for near-duplicate detection against an all-pairs Python reference implementation."""

import numpy as np
import pyarrow as pa
import pytest

from sortyard.llm import minhash, near_duplicates
from sortyard.llm.minhash import SimilarityTest
from sortyard.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from sortyard.llm.queries import near_duplicate_documents
from sortyard.llm.queries_sql import NEAR_DUPLICATE_DOCUMENTS
from tests.llm import plain
from tests.llm.corpora import TEXT_SCHEMA, replace_random_words, prose
from tests.support.rows import collect_multiset, keyed, collect_tuples
from tests.support.stated import assert_matches_sql


def _make_numbered_words(prefix, n_words):
    return " ".join(f"{prefix}{number}" for number in range(n_words))


def _candidate_pair_rate(n_shared, n_own):
    """Return the fraction of 300 set pairs that pass the MinHash similarity test.

    The sets in each pair have ``n_shared`` elements in common and ``n_own`` unique elements each.
    """
    pair_texts = [
        f"{_make_numbered_words(f'{pair}s', n_shared)} {_make_numbered_words(f'{pair}{side}', n_own)}"
        for pair in range(300)
        for side in "ab"
    ]
    signatures = minhash.compute_signatures(
        *minhash.compute_shingle_sets(pa.array(pair_texts), 1)
    )
    left_indices = np.arange(0, len(pair_texts), 2)
    return (
        len(
            SimilarityTest.of(0.8, 1e-6).survivors(
                signatures, left_indices, left_indices + 1
            )[0]
        )
        / 300
    )


def test_posterior_prunes_dissimilar_pairs_and_keeps_pairs_at_threshold():
    assert _candidate_pair_rate(n_shared=80, n_own=10) == 1
    assert _candidate_pair_rate(n_shared=45, n_own=28) == 0


def test_higher_miss_probability_prunes_more_aggressively():
    strict = SimilarityTest.of(0.8, 1e-9)
    lax = SimilarityTest.of(0.8, 1e-2)
    assert lax.band_hashes > strict.band_hashes
    assert all(np.greater(lax.least_matches, strict.least_matches))
    with pytest.raises(ValueError):
        SimilarityTest.of(0.01, 1e-9)


def test_sample_corpus_matches_reference(spark, sample_dir, sample_texts):
    components = plain.near_duplicate_components(sample_texts, 85)
    assert len(set(components.values())) < 0.95 * len(components)
    result = near_duplicate_documents(spark, sample_dir).toArrow()
    assert_matches_sql(result, NEAR_DUPLICATE_DOCUMENTS, sample_dir)
    assert keyed(result) == {
        doc_id: (
            len(plain.shingles(text)),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, text in sample_texts.items()
    }


def test_skewed_buckets_preserve_components_regardless_of_leader(
    texts, huge, random, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 20_000)
    original = prose(random, 160)
    distant_variants = [replace_random_words(random, original, 5) for _ in range(40)]
    variant_duplicates = [
        replace_random_words(random, variant, 1) for variant in distant_variants[10:]
    ]
    near_copies = [
        replace_random_words(random, original, random.randint(0, 2)) for _ in range(80)
    ]
    chain = [prose(random, 160)]
    for _ in range(25):
        chain.append(replace_random_words(random, chain[-1], 2))
    docs = dict(
        enumerate(distant_variants + variant_duplicates + near_copies + chain[::-1])
    )
    result = find_near_duplicate_groups(
        texts(docs, n_files=3, session=huge), threshold=0.85
    )
    assert keyed(result, "doc_id", "component_id") == plain.near_duplicate_components(
        docs, 85
    )


def test_comparison_count_is_linear_for_templated_pages_and_near_duplicates(
    spark, texts, random, monkeypatch
):
    n_compared = spark.sparkContext.accumulator(0)
    original_survivors = SimilarityTest.survivors

    def counting_survivors(self, signatures, a, b):
        n_compared.add(len(a))
        return original_survivors(self, signatures, a, b)

    monkeypatch.setattr(SimilarityTest, "survivors", counting_survivors)
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 10_000)
    template = prose(random, 200)
    original = prose(random, 160)
    pages = [
        f"{template} {_make_numbered_words(f'{page}x', 22)}" for page in range(400)
    ]
    near_copies = [replace_random_words(random, original, 2) for _ in range(400)]
    docs = dict(enumerate([*pages, *near_copies, original]))
    result = find_near_duplicate_groups(texts(docs), threshold=0.85)
    assert keyed(result, "doc_id", "component_id") == {i: min(i, 400) for i in docs}
    max_comparisons = SimilarityTest.of(0.85, 1e-6).n_bands * len(docs)
    assert len(docs) <= n_compared.value <= max_comparisons


def test_handles_edge_case_rows_and_threshold_boundary(texts, random):
    long_text = prose(random, 150_000)
    rows = [
        (1, None),
        (2, " \n"),
        (3, ""),
        (4, "Two WORDS"),
        (5, "two\twords "),
        (6, "É"),
        (7, "é"),
        (None, "two words"),
        (8, long_text),
        (9, long_text + " more"),
        (10, _make_numbered_words("at", 24)),
        (11, _make_numbered_words("at", 20)),
        (12, _make_numbered_words("below", 24)),
        (13, _make_numbered_words("below", 19)),
        (14, "one id"),
        (14, "one id"),
        (14, "two words"),
    ]
    assert collect_multiset(
        find_near_duplicate_groups(texts(rows)), "doc_id", "component_id", "kept"
    ) == {
        **{
            (doc_id, doc_id, True): 1
            for doc_id in (1, 2, 3, 4, 6, 7, None, 8, 10, 12, 13)
        },
        **{(doc_id, doc_id - 1, False): 1 for doc_id in (5, 9, 11)},
        (14, 4, False): 3,
    }


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(table):
    rows = [
        (2, "a b", "x", 1),
        (1, "A b", "y", 2),
        (1, "A b", "y", 2),
        (None, "a b", None, 3),
    ]
    docs = table(f"{TEXT_SCHEMA}, kept string, row int", [*rows, (3, None, "z", 4)])
    assert collect_multiset(drop_near_duplicates(docs)) == {
        rows[1]: 1,
        rows[3]: 1,
        (3, None, "z", 4): 1,
    }


def test_handles_empty_input(texts):
    assert collect_tuples(drop_near_duplicates(texts({}))) == []
