"""Integration tests for the corpus pipeline. All texts and credentials are synthetic."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sortyard.llm.tables import SCHEMAS
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    insulting,
    junk,
    prose,
)
from tests.support.rows import collect_multiset, keyed, collect_tuples, write_rows

_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a labelled test corpus and return its directory.

    IDs start at 0 for clean documents, 200 for junk, 300 for toxic text and 400 for near duplicates.
    """
    random = Random(4)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {i: prose(random, random.randint(100, 200)) for i in range(160)}
    texts[7] += ' password = "correct-horse-battery"'
    texts |= {200 + i: junk(random, 120) for i in range(60)}
    texts |= {300 + i: insulting(random, 120) for i in range(40)}
    texts |= {
        400 + i: replace_random_words(random, texts[i // 2], i % 2) for i in range(10)
    }
    rows = [
        (i, text, "aa", "books" if i % 4 else "web", len(text))
        for i, text in texts.items()
    ]
    labels = [(i, int(i // 100 != 2), int(i // 100 == 3)) for i in texts if i % 5]
    write_rows(corpus_dir / "documents.parquet", DOCUMENT_SCHEMA, rows)
    write_rows(corpus_dir / "labels.parquet", SCHEMAS["labels"], labels)
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, data_dir, tmp_path):
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    stage_outputs = [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(output.column_names == _COLUMNS for output in stage_outputs)
    filtered, deduplicated, redacted = (
        keyed(rows, "doc_id", "text", "n_chars") for rows in stage_outputs[:3]
    )
    assert filtered.keys() == {*range(160), *range(400, 410)}
    assert deduplicated == {i: filtered[i] for i in range(160)}
    redacted_text = deduplicated[7][0].replace("correct-horse-battery", "[REDACTED]")
    assert redacted == deduplicated | {7: (redacted_text, len(redacted_text))}
    word_counts = Counter()
    for source, text in collect_tuples(stage_outputs[3], "source", "text"):
        word_counts[source] += len(text.split())
    assert word_counts["web"] == pytest.approx(2 * word_counts["books"], rel=0.05)
    assert collect_multiset(packed_df.where("start = 0"), "doc_id") == collect_multiset(
        stage_outputs[3], "doc_id"
    )


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.keep_clean, {None: 1, 903: 2, 904: 1}),
        (corpus_pipeline.keep_first_copies, {None: 1, 901: 1, 902: 1, 903: 1, 904: 1}),
        (corpus_pipeline.redact_secrets, {None: 1, 901: 1, 902: 1, 903: 2, 904: 1}),
        (corpus_pipeline.mix_sources, {None: 1, 901: 1, 902: 1, 903: 2, 904: 1}),
        (corpus_pipeline.pack, {None: 1, 901: 1, 902: 1, 903: 2, 904: 1}),
    ],
)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, table, data_dir, stage, expected
):
    texts = [
        (None, "a"),
        (901, None),
        (902, ""),
        (903, "b"),
        (903, "b"),
        (904, "c " * 300_000),
    ]
    docs = table(
        f"{DOCUMENT_SCHEMA}, kept int, row int, copies int, secrets int, signature int, ids int",
        [(*row, None, None, None, *range(6)) for row in texts],
    )
    result = stage(spark, docs, data_dir)
    if stage is corpus_pipeline.pack:
        result = result.where("start = 0")
    else:
        assert result.dtypes == docs.dtypes
        assert {row[5:] for row in collect_tuples(result)} == {tuple(range(6))}
    assert collect_multiset(result, "doc_id") == {
        (doc_id,): n for doc_id, n in expected.items()
    }


def test_handles_empty_input(spark, tmp_path):
    for name in ("documents", "labels"):
        write_rows(tmp_path / f"{name}.parquet", SCHEMAS[name], [])
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
