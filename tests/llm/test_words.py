"""Splitting, hashing and batching texts inside a task."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sortyard.llm.batches import iter_group_batches, rebatch_by_size
from sortyard.llm.words import Words
from tests.llm import plain

_TEXTS_STRATEGY = st.lists(
    st.text("ab \t\n\x0b\r\x00\x1c\xa0é語", max_size=60), max_size=6
)


@settings(deadline=None)
@given(_TEXTS_STRATEGY)
def test_words_are_found_and_hashed_alike_wherever_they_stand(texts):
    words = Words.of(pa.array(["cut off", *texts])[1:])
    found = [
        words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)
    ]
    assert [found[a:b] for a, b in pairwise(words.bounds)] == list(
        map(plain.words, texts)
    )
    hashes = words.hashes().tolist()
    assert len(set(zip(found, hashes))) == len(set(found)) == len(set(hashes))


def test_every_byte_of_a_long_word_counts():
    variants = ["x" * place + "y" + "x" * (99 - place) for place in range(100)]
    assert len(set(Words.of(pa.array(variants)).hashes())) == 100


def test_groups_and_stretches_do_not_depend_on_the_batches():
    rows = pa.table(
        {"key": [1, 1, 1, 2, 3, 3], "cell": ["aaa", "b", "cccc", "", "dd", "eee"]}
    )
    for size in (1, 2, 6):
        batches = rows.to_batches(size)
        assert [len(group) for group in iter_group_batches(batches, "key")] == [3, 1, 2]
        assert [len(stretch) for stretch in rebatch_by_size(batches, "cell", 4)] == [
            2,
            1,
            3,
        ]
