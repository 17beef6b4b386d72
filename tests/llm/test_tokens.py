"""Tests for tokenization, sequence packing and token files, using full-text encoding as the reference."""

import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from sortyard.llm import tokenizing, varbytes
from sortyard.llm.queries import packed_pieces, token_file_contents
from sortyard.llm.sequence_packing import (
    SplitPenalties,
    choose_split_points,
    pack_sequences,
)
from sortyard.llm.token_files import read_token_files, write_token_files
from sortyard.llm.tokenizing import Encoder, Vocabulary, vocabulary_path
from tests.llm import plain
from tests.llm.corpora import TEXT_SCHEMA, prose
from tests.support.rows import collect_multiset, keyed, collect_tuples

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"

_EDGE_CASE_FRAGMENTS = [
    *"aZé語😀Σİ1.,'!| \t\n\r\x0b\x1c\x85\xa0 　́",
    "'s",
    "<|endoftext|>",
]


@cache
def _load_tokenizer(name):
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def _load_encoder(name):
    return Encoder(_load_tokenizer(name).to_str())


def _ids(name, text):
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def _encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def _make_edge_case_rows(random):
    rows = [(1, None), (2, ""), (3, "twice"), (3, "twice"), (4, prose(random, 40_000))]
    return [(-5, "x" * 30_000), *rows, (None, "no id")]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, vocabulary_path(BYTES), end_id=50256)


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=20).map("".join),
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    assert _load_encoder(name).cuts_texts
    assert _encode_to_lists(_load_encoder(name), texts) == [
        _ids(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_encodes_all_vocabulary_words(name):
    text = " ".join(
        re.findall("[a-z]+", " ".join(sorted(_load_tokenizer(name).get_vocab())))
    )
    assert _encode_to_lists(_load_encoder(name), [text]) == [_ids(name, text)]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_length_changing_normalization_preserves_text_boundaries(name, random):
    characters = [*map(chr, range(0x900)), *"İȺKẞ\u0301" * 100]
    texts = [f" a{character}" for character in characters]
    texts += [" " + "".join(random.choices(characters, k=3)) for _ in range(5000)]
    assert _encode_to_lists(_load_encoder(name), texts) == [
        _ids(name, text) for text in texts
    ]


@pytest.mark.parametrize("limit", ["_REMEMBERED_CHUNKS", "_REMEMBERED_BYTES"])
def test_full_cache_does_not_change_token_ids(random, monkeypatch, limit):
    monkeypatch.setattr(tokenizing, limit, 20)
    encoder = Encoder(_load_tokenizer(BYTES).to_str())
    for text in (prose(random, 200) for _ in range(3)):
        assert encoder.cuts_texts and _encode_to_lists(encoder, [text]) == [
            _ids(BYTES, text)
        ]


def test_hash_collisions_do_not_change_token_ids(random, monkeypatch):
    monkeypatch.setattr(
        tokenizing, "span_hashes", lambda _, starts, ends: np.uint64(ends - starts)
    )
    encoder = Encoder(_load_tokenizer(BYTES).to_str())
    for text in (prose(random, 200) for _ in range(3)):
        assert encoder.cuts_texts and _encode_to_lists(encoder, [text]) == [
            _ids(BYTES, text)
        ]


def test_falls_back_to_full_text_encoding_when_chunking_is_unsafe():
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTES))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert _encode_to_lists(Encoder(tokenizer.to_str()), ["a.b"]) == [
        tokenizer.encode("a.b").ids
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(st.integers(1, 25), st.sampled_from([0, 1, 3])),
        min_size=1,
        max_size=12,
    ),
    st.integers(1, 12),
    st.integers(3, 30),
)
def test_split_points_minimize_cost(sentences, capacity, default_penalty):
    lengths, penalties = zip(*sentences)
    penalty_by_offset = dict(zip(accumulate(lengths), penalties))

    def split_cost(end):
        return capacity + penalty_by_offset.get(end, default_penalty)

    min_costs = [0]
    for end in range(1, sum(lengths) + 1):
        min_costs.append(min(min_costs[-capacity:]) + split_cost(end))
    ends = choose_split_points(penalty_by_offset.items(), capacity, default_penalty)
    assert all(0 < end - start <= capacity for start, end in pairwise([0, *ends]))
    assert (ends[-1], sum(map(split_cost, ends))) == (sum(lengths), min_costs[-1])


def test_sample_corpus_packing_is_lossless_ordered_and_dense(
    spark, sample_dir, sample_texts
):
    ids = {doc_id: [*_ids(BYTES, text), 0] for doc_id, text in sample_texts.items()}
    pieces = sorted(collect_tuples(packed_pieces(spark, sample_dir)))
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, crc32, doc_tokens, sequence_id, offset in pieces:
        assert (start, offset) == (doc_lengths[doc_id], sequence_lengths[sequence_id])
        assert doc_tokens == len(ids[doc_id])
        assert crc32 == plain.ids_crc32(ids[doc_id][start : start + length])
        doc_lengths[doc_id] += length
        sequence_lengths[sequence_id] += length
    assert doc_lengths == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert list(sequence_lengths) == sorted(sequence_lengths)
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.98 * 1024 * len(sequence_lengths)


def test_high_truncation_penalty_splits_at_sentence_boundaries_for_any_partitioning(
    texts, vocabulary, random
):
    docs = {doc_id: prose(random, 300) for doc_id in range(40)}
    options = {
        "capacity": 512,
        "penalties": SplitPenalties(1, 10_000),
        "shard_tokens": 5_000,
    }
    single_file_result, multi_file_result = (
        pack_sequences(texts(docs, n_files=n), vocabulary, **options).toArrow()
        for n in (1, 5)
    )
    assert collect_multiset(single_file_result) == collect_multiset(multi_file_result)
    assert (
        len(
            {
                sequence_id >> 32
                for (sequence_id,) in collect_tuples(single_file_result, "sequence_id")
            }
        )
        > 2
    )
    last_ids = {
        np.frombuffer(ids, "<u4")[-1]
        for (ids,) in collect_tuples(single_file_result, "token_ids")
    }
    assert last_ids <= {50256, *_ids(BYTES, "."), *_ids(BYTES, "\n")}


def test_packing_handles_edge_case_rows(table, vocabulary, random):
    rows = _make_edge_case_rows(random)
    docs = table(
        f"{TEXT_SCHEMA}, start string, shard string",
        [(*row, "x", "y") for row in rows[::-1]],
    )
    pieces = pack_sequences(docs, vocabulary, capacity=64)
    actual = defaultdict(list)
    expected = defaultdict(list)
    for doc_id, ids in collect_tuples(
        pieces.orderBy("sequence_id", "offset"), "doc_id", "token_ids"
    ):
        actual[doc_id] += np.frombuffer(ids, "<u4").tolist()
    for doc_id, text in rows:
        expected[doc_id] += [*_ids(BYTES, text), 50256]
    assert list(actual.items()) == list(expected.items())


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_varbyte_encoding_round_trips(values):
    control, data = varbytes.encode(np.array(values, np.uint32))
    assert varbytes.decode(control, data, len(values)).tolist() == values


def test_varbyte_encoding_layout():
    control, data = varbytes.encode(np.array([255, 256, 65_536, 2**24, 7]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [255, 0, 1, 0, 0, 1, 0, 0, 0, 1, 7, 0, 0, 0]


def test_sample_corpus_round_trips_through_token_files(spark, sample_dir, sample_texts):
    expected, start = {}, 0
    for doc_id in sorted(sample_texts):
        ids = [*_ids(WORDS, sample_texts[doc_id]), 1]
        expected[doc_id] = start, len(ids), plain.ids_crc32(ids)
        start += len(ids)
    assert keyed(token_file_contents(spark, sample_dir)) == expected


def test_token_files_store_edge_case_rows_in_order_and_rank_ids_by_frequency(
    spark, table, vocabulary, random, tmp_path
):
    *rows, null_id_row = _make_edge_case_rows(random)
    rows += [*((doc_id, prose(random, 400)) for doc_id in range(10, 40)), null_id_row]
    docs = table(
        f"{TEXT_SCHEMA}, ids string", [(*row, "x") for row in rows[::-1]], n_files=3
    )
    output_dir = str(tmp_path / "token files")
    write_token_files(docs, output_dir, vocabulary, shard_tokens=5_000)
    actual = read_token_files(spark, output_dir).toArrow().sort_by("start").to_pydict()
    ids = [[*_ids(BYTES, text), 50256] for _, text in rows]
    assert actual["doc_id"] == [doc_id for doc_id, _ in rows]
    assert actual["start"] == [0, *accumulate(map(len, ids[:-1]))]
    assert [
        np.frombuffer(token_bytes, "<u4").tolist()
        for token_bytes in actual["token_ids"]
    ] == ids
    counts = Counter(sum(ids, []))
    shards = list(Path(output_dir).glob("shard-*.bin"))
    counts_by_rank = [
        counts[token] for token in np.fromfile(f"{output_dir}/ranks.bin", "<u4")
    ]
    assert counts_by_rank == sorted(counts_by_rank, reverse=True)
    assert (
        len(shards) > 3
        and sum(file.stat().st_size for file in shards) < 1.3 * counts.total()
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, vocabulary)


def test_handles_empty_input(spark, texts, vocabulary, tmp_path):
    assert collect_tuples(pack_sequences(texts({}), vocabulary)) == []
    write_token_files(texts({}), str(tmp_path), vocabulary)
    assert collect_tuples(read_token_files(spark, str(tmp_path))) == []
