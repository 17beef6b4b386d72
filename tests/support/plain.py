"""Brute-force reference implementations of the library's rules in pure Python, without Spark."""

import json
from collections.abc import Hashable, Iterable

from sortyard.schema import FIELDS

NULL_FIELDS = (None,) * len(FIELDS)


def fields_of(members: dict) -> tuple:
    """Extract the six customer fields from a JSON object."""
    return tuple(_as_text(members.get(name)) for name in FIELDS)


def parse_message(payload: bytes | None) -> tuple:
    """Return a payload's parse status followed by its six fields."""
    text = (payload or b"").decode(errors="replace")
    if not text.strip(" \t\r\n"):
        return "blank", *NULL_FIELDS
    value = _try_parse_json(text)
    return (
        ("parsed", *fields_of(value))
        if isinstance(value, dict)
        else ("corrupt", *NULL_FIELDS)
    )


def parse_records(payload: bytes | None) -> list[tuple]:
    """Return the six fields of each record in a payload."""
    status, *fields = parse_message(payload)
    if status == "blank":
        return []
    value = _try_parse_json(payload.decode(errors="replace"))
    return list(map(fields_of, value)) if isinstance(value, list) else [tuple(fields)]


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between ``a`` and ``b``."""
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components of the undirected graph of ``nodes`` and ``edges``."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def _try_parse_json(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return None


def _as_text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value
    compact = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    # Inside nested values, Spark serializes characters above U+FFFF as escaped surrogate pairs.
    return "".join(
        json.dumps(char)[1:-1].upper().replace("U", "u") if ord(char) > 0xFFFF else char
        for char in compact
    )
