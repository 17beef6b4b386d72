"""Synthetic payloads and their expected routes under both policies, given ``CITY_LINES``."""

from typing import NamedTuple

from tests.support.rows import message, payload


class RoutingCase(NamedTuple):
    """A payload, its strict-policy route and reason, and each record's total-policy route."""

    payload: bytes | None
    route: str
    reason: str
    total: list[str]


_ACCEPTED = "accepted", "ok", ["accepted"]
_UNKNOWN_CITY = "dropped", "unknown_city", ["alert"]
_NO_LOCATION = "alert", "no_location", ["alert"]

CASES = {
    "exact": RoutingCase(payload(id="1", location="New York"), *_ACCEPTED),
    "repeated": RoutingCase(payload(id="1", location="New York"), *_ACCEPTED),
    "case and spaces": RoutingCase(payload(id="2", location="  bOsToN "), *_ACCEPTED),
    "tab and no-break space": RoutingCase(
        payload(id="3", location="\tBoston "), *_ACCEPTED
    ),
    "before the comma": RoutingCase(
        payload(id="4", location="New York , NY, US"), *_ACCEPTED
    ),
    "always listed": RoutingCase(
        payload(id="5", location="Washington, DC"), *_ACCEPTED
    ),
    "foreign namesake": RoutingCase(
        payload(id="6", location="Paris, France"), *_ACCEPTED
    ),
    "key with a comma": RoutingCase(
        payload(id="7", location="Lynchburg, Moore"), *_ACCEPTED
    ),
    "header of the list": RoutingCase(payload(id="8", location="city"), *_ACCEPTED),
    "empty id": RoutingCase(payload(id="", location="Boston"), *_ACCEPTED),
    "unchecked age": RoutingCase(
        payload(id=20, age="n/a", location="Boston", x=1), *_ACCEPTED
    ),
    "unlisted": RoutingCase(payload(id="9", location="Lyon"), *_UNKNOWN_CITY),
    "unlisted without id": RoutingCase(payload(location="Lyon"), *_UNKNOWN_CITY),
    "after the comma": RoutingCase(
        payload(id="10", location="Harlem, New York"), *_UNKNOWN_CITY
    ),
    "longer name": RoutingCase(
        payload(id="11", location="New York City"), *_UNKNOWN_CITY
    ),
    "alias": RoutingCase(payload(id="12", location="NYC"), *_UNKNOWN_CITY),
    "white space": RoutingCase(payload(id="13", location="   "), *_UNKNOWN_CITY),
    "leading comma": RoutingCase(payload(id="14", location=",Boston"), *_UNKNOWN_CITY),
    "no id": RoutingCase(payload(location="Boston"), "dropped", "no_id", ["accepted"]),
    "empty location": RoutingCase(payload(id="15", location=""), *_NO_LOCATION),
    "null location": RoutingCase(payload(id="16", location=None), *_NO_LOCATION),
    "capitalised member": RoutingCase(
        payload(id="17", Location="Boston"), *_NO_LOCATION
    ),
    "empty object": RoutingCase(b"{}", *_NO_LOCATION),
    "cut off": RoutingCase(
        b'{"id":"21","location":"Boston"', "alert", "corrupt", ["alert"]
    ),
    "not json": RoutingCase(b"not \xff json", "alert", "corrupt", ["alert"]),
    "array": RoutingCase(
        b'[{"location":"Paris"},{"id":"22"}]', "alert", "corrupt", ["accepted", "alert"]
    ),
    "empty payload": RoutingCase(b"", "alert", "blank", []),
    "null payload": RoutingCase(None, "alert", "blank", []),
}

MESSAGES = [
    message(message_id, case.payload) for message_id, case in enumerate(CASES.values())
]


def payloads_for_route(route: str) -> list[bytes | None]:
    """Return the payloads that the strict policy assigns to ``route``."""
    return [case.payload for case in CASES.values() if case.route == route]


def count_records_for_route(route: str) -> int:
    """Count the records that the total policy assigns to ``route``."""
    return sum(case.total.count(route) for case in CASES.values())
