"""Tests for fuzzy matching and connected components against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from sortyard.jobs.identity import resolve_identities
from sortyard.jobs.locations import cluster_spellings, suggest_spellings
from sortyard.operators.cities import load_cities
from tests.support.plain import connected_components, edit_distance
from tests.support.rows import keyed

_LETTERS = "ABÉ😀"
_LOCATION_SCHEMA = "record_id bigint, location string"


@pytest.fixture(params=["spark", "huge"])
def session(request):
    return request.getfixturevalue(request.param)


def _random_word(rng, length):
    return "".join(rng.choices(_LETTERS, k=length))


def _add_typos(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        n_deleted, n_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        text = text[:pos] + _random_word(rng, n_inserted) + text[pos + n_deleted :]
    return text


def test_suggest_spellings_finds_all_cities_within_edit_distance_two(spark, table):
    rng = Random(3)
    names = sorted(
        {"WASHINGTON", *(_random_word(rng, rng.randint(1, 16)) for _ in range(50))}
    )
    spellings = [_add_typos(rng, name, rng.randint(1, 3)) for name in names * 12]
    spellings += ["A" * 3000, "Z", "", None]
    lines_df = table("raw_line string", [(name,) for name in [*names, " "]])
    cities = load_cities(spark, lambda: lines_df)
    expected = {}
    for token, count in Counter(
        text for text in spellings if text and text not in names
    ).items():
        ranked = sorted((edit_distance(token, name), name) for name in names)
        min_distance, nearest = ranked[0]
        n_nearest = sum(distance == min_distance for distance, _ in ranked)
        suggestion = (
            (nearest, min_distance, n_nearest) if min_distance <= 2 else (None, None, 0)
        )
        expected[token] = (count, *suggestion)
    assert (
        keyed(suggest_spellings(table(_LOCATION_SCHEMA, enumerate(spellings)), cities))
        == expected
    )


def test_spellings_are_clustered_transitively_by_edit_distance_one(
    session, table, cities
):
    rng = Random(4)
    words = [_random_word(rng, length) for length in (1, 2, 5, 9, 31, 32, 33, 64, 70)]
    spellings = [_add_typos(rng, word, rng.randrange(3)) for word in words * 9]
    spellings += [
        words[-1][:pos] + words[-1][pos + 1 :] for pos in (0, 31, 32, 63, 64, 69)
    ]
    spellings += [words[-2] + "A", words[-2], words[-1]]
    counts = Counter(filter(None, spellings))
    candidates = [
        (a, b) for a, b in combinations(counts, 2) if abs(len(a) - len(b)) <= 1
    ]
    expected = {}
    for cluster in connected_components(
        counts, (pair for pair in candidates if edit_distance(*pair) == 1)
    ):
        canonical = min(cluster, key=lambda token: (-counts[token], token))
        total = sum(counts[token] for token in cluster)
        expected |= {token: (counts[token], canonical, total) for token in cluster}
    locations_df = table(
        _LOCATION_SCHEMA, enumerate([*spellings, "Boston", " ", None]), session=session
    )
    assert keyed(cluster_spellings(locations_df, cities)) == expected


def test_identities_are_resolved_transitively_by_id_and_email(session, table):
    chain = [(f"c{i // 2}", f"{(i + 1) // 2}@example.com") for i in range(60)]
    placeholder_ids = [("0", f"p{i % 20}@example.com") for i in range(40)]
    edge_cases = [
        (None, None),
        (None, None),
        ("", " "),
        ("", " "),
        ("X", None),
        (None, "X"),
        ("x", ""),
    ]
    email_variants = [
        (None, " P1@Example.com\t"),
        (None, "q@example.com"),
        ("q", "Q@example.com"),
    ]
    customers = chain + placeholder_ids + edge_cases + email_variants
    Random(5).shuffle(customers)
    match_keys = [(id_, (email or "").upper().strip()) for id_, email in customers]
    edges = [
        (a, b)
        for a, b in combinations(range(len(match_keys)), 2)
        if any(
            left and left == right for left, right in zip(match_keys[a], match_keys[b])
        )
    ]
    components = connected_components(range(len(customers)), edges)
    rows = [(record_id, *customer) for record_id, customer in enumerate(customers)]
    records_df = table(
        "record_id bigint, id string, email string", rows, n_files=2, session=session
    )
    assert keyed(resolve_identities(records_df)) == {
        record_id: (min(component), len(component))
        for component in components
        for record_id in component
    }
