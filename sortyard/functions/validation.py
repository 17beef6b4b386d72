"""Parse customer string fields into typed values. Invalid input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortyard.functions.text import strip

MAX_AGE = 120

_SPACE = r"\s\x1c-\x1f"
_DOMAIN_LABEL = rf"[^@.{_SPACE}]++"
_EMAIL = rf"(?U)\A[^@{_SPACE}]++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++\z"


def customer_id(text: Column | str) -> Column:
    """Parse a customer id of 1 to 18 digits as a bigint."""
    return _extract_digits(text, 18).cast("bigint")


def age_years(text: Column | str) -> Column:
    """Parse an age of 1 to 3 digits as an int, or return null if it exceeds ``MAX_AGE``."""
    age = _extract_digits(text, 3).cast("int")
    return F.when(age <= MAX_AGE, age)


def email_address(text: Column | str) -> Column:
    """Return the lower-cased address if it matches ``name@domain.suffix`` with no inner whitespace."""
    address = strip(text)
    return F.when(address.rlike(_EMAIL), F.lower(address))


def _extract_digits(text: Column | str, max_digits: int) -> Column:
    digits = strip(text)
    return F.when(digits.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), digits)
