"""Tests for the language ID and quality classifiers on held-out texts."""

from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from sortyard.llm.language_id import fit_language_model
from sortyard.llm.quality_model import fit_quality_model, grades_from_labels
from sortyard.llm.queries import document_grades, document_languages
from sortyard.llm.sampling import LabelledTexts, SampleLimits, fit_on_sample
from sortyard.llm.tables import SCHEMAS, read_table
from tests.llm.corpora import LANGUAGES, TEXT_SCHEMA, insulting, junk, prose
from tests.support.rows import collect_multiset, keyed, collect_tuples

_RATING_SCHEMA = "doc_id bigint, grade int"
_GENERATORS_BY_GRADE = {1: junk, 3: insulting, 5: prose}


@pytest.fixture(scope="module")
def language_model(table):
    random = Random(1)
    languages = enumerate(random.choices(LANGUAGES, [20, 2, 1], k=600))
    rows = [
        (i, prose(random, random.randint(1, 60), lang), lang) for i, lang in languages
    ]
    edge_case_rows = [
        (None, "x", "zz"),
        (-1, None, "zz"),
        (-2, "12", "zz"),
        (-3, "x", None),
        *rows[:9],
    ]
    return fit_language_model(
        table(f"{TEXT_SCHEMA}, lang string", rows + edge_case_rows)
    )


@pytest.fixture(scope="module")
def quality_model(table, texts):
    random = Random(2)
    grades = list(
        enumerate(random.choices(list(_GENERATORS_BY_GRADE), [1, 1, 3], k=400))
    )
    docs = [
        (i, _GENERATORS_BY_GRADE[grade](random, random.randint(30, 200)))
        for i, grade in grades
    ]
    ratings = table(
        _RATING_SCHEMA, [*grades, (None, 1), (0, None), (9999, 4), (-1, 1), *grades[:9]]
    )
    return fit_quality_model(texts([*docs, (-1, None), *docs[:9]]), ratings)


def test_sampling_respects_limits_and_oversamples_rare_labels(table):
    rows = [(i, "x" * 100, "rare" if i < 40 else "common") for i in range(2000)]
    docs = table(f"{TEXT_SCHEMA}, label string", [*rows, *rows[:50]], n_files=3)

    def draw_sample(limits):
        return LabelledTexts(**fit_on_sample(lambda sample: sample, docs, docs, limits))

    sample = draw_sample(SampleLimits(max_rows=60))
    assert len(sample.texts) == 60 and min(np.bincount(sample.classes)) >= 20
    assert sample.weights[sample.classes == 1].sum() == pytest.approx(40 / 2000)
    assert len(draw_sample(SampleLimits(max_bytes=2550)).texts) == 25


def test_language_id_is_accurate_and_calibrated_on_held_out_documents(
    spark, sample_dir, sample_documents
):
    true_langs = keyed(sample_documents, "doc_id", "lang")
    rows = collect_tuples(document_languages(spark, sample_dir))
    held_out = [
        (true_langs[i] == lang, score)
        for i, is_held_out, lang, score, _ in rows
        if is_held_out
    ]
    accuracy, confidence = map(fmean, zip(*held_out))
    assert len(rows) == len(true_langs) and 0.15 < len(held_out) / len(rows) < 0.25
    assert accuracy >= 0.98 and confidence == pytest.approx(accuracy, abs=0.03)


def test_language_id_learns_rare_languages_and_uses_full_text(
    language_model, texts, random
):
    docs = {i: prose(random, 12, LANGUAGES[i % 3]) for i in range(90)}
    docs[91] = f"{prose(random, 20_000, 'aa')} {prose(random, 120_000, 'bb')}"
    predictions = keyed(
        language_model.identify(texts(docs)), "doc_id", "lang_pred", "rejected"
    )
    assert predictions == {i: (LANGUAGES[i % 3], False) for i in docs}


def test_language_id_rejects_texts_without_letters_or_in_unknown_script(
    language_model, table
):
    rows = [(1, None), (2, ""), (2, ""), (None, "12 + 3 ²"), (3, "語")]
    predictions = language_model.identify(
        table(f"{TEXT_SCHEMA}, SCORE string", [(*row, "x") for row in rows])
    )
    assert predictions.columns == ["doc_id", "text", "lang_pred", "score", "rejected"]
    outcome_counts = collect_multiset(
        predictions.selectExpr("lang_pred = 'und'", "score = 0", "rejected")
    )
    assert outcome_counts == {(True, True, True): 4, (False, False, True): 1}


def test_language_id_returns_undetermined_without_training_data(table, texts):
    model = fit_language_model(table(f"{TEXT_SCHEMA}, lang string", []))
    assert collect_tuples(model.identify(texts({1: "words"}))) == [
        (1, "words", "und", 0.0, True)
    ]
    assert collect_tuples(model.identify(texts({}))) == []


def test_quality_model_grades_unseen_texts_and_applies_min_grade(
    quality_model, texts, random
):
    grades = dict(enumerate(list(_GENERATORS_BY_GRADE) * 30))
    docs = texts(
        {i: _GENERATORS_BY_GRADE[grade](random, 100) for i, grade in grades.items()}
    )
    assert list(quality_model.grades) == [1, 3, 5] and all(
        np.diff(quality_model.thresholds) > 0
    )
    for min_grade in (3, 5):
        graded = keyed(
            quality_model.grade(docs, min_grade), "doc_id", "expected_grade", "kept"
        )
        assert fmean(abs(graded[i][0] - grade) for i, grade in grades.items()) < 0.2
        assert (
            fmean(graded[i][1] == (grade >= min_grade) for i, grade in grades.items())
            >= 0.97
        )


def test_quality_model_handles_edge_case_rows(quality_model, table, random):
    long_text = prose(random, 150_000)
    rows = [(1, None), (2, " "), (None, long_text), (3, long_text), (3, long_text)]
    graded = quality_model.grade(
        table(f"{TEXT_SCHEMA}, kept string", [(*row, "x") for row in rows]), 3
    )
    assert collect_multiset(
        graded.select("doc_id", F.isnull("expected_grade"), "kept")
    ) == {
        (1, True, False): 1,
        (2, True, False): 1,
        (None, False, True): 1,
        (3, False, True): 2,
    }


def test_quality_model_keeps_all_texts_with_no_ratings_or_single_grade(table, texts):
    docs = texts({1: "words"})
    unrated_model = fit_quality_model(docs, table(_RATING_SCHEMA, []))
    assert collect_tuples(unrated_model.grade(docs, 2)) == [
        (1, "words", None, None, True)
    ]
    assert collect_tuples(unrated_model.grade(texts({}), 2)) == []
    single_grade_model = fit_quality_model(docs, table(_RATING_SCHEMA, [(1, 2)]))
    assert collect_tuples(single_grade_model.grade(docs, 2)) == [
        (1, "words", 2.0, 1.0, True)
    ]


def test_maps_labels_to_grades(table):
    labels = [(0, 0, None), (1, 0, 1), (2, 1, 1), (3, 1, 0), (4, None, 0), (5, 1, None)]
    grades = keyed(grades_from_labels(table(SCHEMAS["labels"], labels)))
    assert grades == {0: 0, 1: 0, 2: 1, 3: 2, 4: None, 5: None}


def test_quality_filter_matches_sample_labels(spark, sample_dir, sample_labels):
    kept_by_id = keyed(document_grades(spark, sample_dir), "doc_id", "kept")
    assert (
        fmean(
            kept_by_id[i] == (labels == (1, 0)) for i, labels in sample_labels.items()
        )
        >= 0.98
    )


def test_quality_filter_keeps_clean_held_out_documents(spark, data_root):
    docs = read_table(spark, str(data_root / "sf0.1"), "documents")
    ratings = grades_from_labels(read_table(spark, str(data_root / "sf0.1"), "labels"))
    model = fit_quality_model(docs, ratings.where("doc_id % 4 != 0"))
    held_out = model.grade(
        docs.join(ratings.where("doc_id % 4 = 0"), "doc_id"), least_grade=2
    )
    keep_rates = keyed(held_out.groupBy("grade").agg(F.avg(F.col("kept").cast("int"))))
    assert keep_rates[0] < 0.03 and keep_rates[1] < 0.35 and keep_rates[2] > 0.98
