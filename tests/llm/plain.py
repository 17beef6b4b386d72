"""Brute-force reference implementations of the corpus operators, in plain Python."""

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ngrams(tokens: Sequence[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


def shingles(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_ASCII_LOWER))
    return set(ngrams(tokens, min(n, len(tokens)))) if tokens else set()


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def near_duplicate_components(
    texts: Mapping[int, str | None], min_jaccard_pct: int
) -> dict[int, int]:
    shingle_sets = {}
    inverted_index = defaultdict(list)
    edges = []
    for doc_id, text in texts.items():
        doc_shingles = shingle_sets[doc_id] = shingles(text)
        for other_id, n_shared in Counter(
            other_id for s in doc_shingles for other_id in inverted_index[s]
        ).items():
            if 100 * n_shared >= min_jaccard_pct * (
                len(doc_shingles) + len(shingle_sets[other_id]) - n_shared
            ):
                edges.append((doc_id, other_id))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return connected_components(texts, edges)


def cosine_adjacency_matrix(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return a boolean matrix of distinct row pairs with cosine similarity >= ``threshold``."""
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def remove_repeated_ngrams(
    texts: Mapping[int, str | None], n: int
) -> dict[int, list[str]]:
    seen, tokens_by_doc = set(), {}
    for doc_id in sorted(texts):
        tokens, removed_indexes = words(texts[doc_id]), set()
        for start, ngram in enumerate(ngrams(tokens, n)):
            if ngram in seen:
                removed_indexes.update(range(start, start + n))
            seen.add(ngram)
        tokens_by_doc[doc_id] = [
            token for i, token in enumerate(tokens) if i not in removed_indexes
        ]
    return tokens_by_doc


def base_quality_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(ngrams(tokens, 8))
    repeat_starts = [
        i for i, ngram in enumerate(ngrams(tokens, 8)) if ngram_counts[ngram] > 1
    ]
    n_repeated = len({start + i for start in repeat_starts for i in range(8)})
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeated,
        len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens),
    )


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = (
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    matches_by_kind = [
        (
            "assign",
            [
                m
                for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
                if len(m[2]) >= 8
            ],
        ),
        (
            "access",
            [m for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16],
        ),
        ("hex", [m for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]),
    ]
    spans = [
        (kind, *match.span()) for kind, matches in matches_by_kind for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def allocate_by_weight(
    total: float, sizes: Mapping, weights: Mapping, max_repeats: int
) -> dict:
    """Allocate ``total`` across sources by weight, redistributing any excess over a source's cap."""
    capped: dict = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        remaining = total - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        over_cap = [
            source
            for source in uncapped_weights
            if targets[source] > max_repeats * sizes[source]
        ]
        if not over_cap:
            return capped | targets
        capped |= {source: max_repeats * sizes[source] for source in over_cap}


def ids_crc32(ids: Sequence[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())
