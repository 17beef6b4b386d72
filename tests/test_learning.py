"""Tests for the location classifier. All location data is synthetic."""

from itertools import product
from statistics import fmean

from sortyard.jobs.domestic_model import DomesticModel
from sortyard.plans.locations import learn_domestic_locations
from tests.support.rows import keyed, collect_tuples

_VERDICT_SCHEMA = "location string, is_domestic boolean"


def test_balanced_accuracy_on_holdout_week(spark, data_root):
    scored = collect_tuples(learn_domestic_locations(spark, str(data_root / "sf0.01")))
    assert all(
        0 <= score <= 1 and prediction == (score >= 0.5)
        for _, _, score, prediction in scored
    )
    recalls = [
        fmean(
            prediction == label
            for _, actual, _, prediction in scored
            if actual is label
        )
        for label in (True, False)
    ]
    assert fmean(recalls) >= 0.85


def test_saved_model_scores_unseen_locations(spark, table, city_lines, tmp_path):
    towns = ["Boston", "New York", "Millbrook", "Stonefield"]
    training_rows = [
        (f"{town}, {state}", True) for town, state in product(towns, ["NY", "MA"])
    ]
    training_rows += [
        (f"{town}, {country}", False)
        for town, country in product(towns, ["Zembla", "Orsinia"])
    ]
    training_rows += [(None, False), ("Paris", None)]
    DomesticModel.train(
        table(_VERDICT_SCHEMA, training_rows), city_lines, str(tmp_path)
    )
    unseen_rows = [("paris, TX",), ("Paris, Zembla",), (None,), ("",), ("x" * 50_000,)]
    scored_df = DomesticModel.load(spark, str(tmp_path)).score(
        table("location string", unseen_rows)
    )
    scores = keyed(scored_df, "location", "score")
    assert scores["Paris, Zembla"] < 0.5 < scores["paris, TX"]
    assert scores[None] == scores[""]
