"""Text normalisation, applied consistently to both sides of every comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode spaces, tabs and line breaks. Spark's built-in trim removes only the ASCII space.
WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalise(text: Column | str) -> Column:
    """Upper-case and strip ``text``, preserving inner whitespace and accents."""
    return strip(F.upper(text))


def first_token(text: Column | str) -> Column:
    """Return the normalised text before the first comma, or all of it if there is no comma."""
    return normalise(F.substring_index(text, ",", 1))


def is_missing(text: Column | str) -> Column:
    """Return whether ``text`` is null or empty. Whitespace-only text does not count as missing."""
    return F.coalesce(text, F.lit("")) == ""


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))
