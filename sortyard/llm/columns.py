"""Column expressions shared by the corpus operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

_MAX_DOC_ID = 2**63 - 1


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def document_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def split_words(text: Column) -> Column:
    """Split ``text`` into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def document_sort_keys() -> list[Column]:
    """Return the sort keys ``place`` (id, nulls last) and ``tie`` (text hash as a tiebreaker)."""
    id_nulls_last = F.coalesce(document_id(), F.lit(_MAX_DOC_ID))
    return [id_nulls_last.alias("place"), F.hash("text").alias("tie")]


def uniform(*seeds: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by ``seeds``."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(2**53)


def quote_identifier(name: str) -> str:
    """Quote a column name so that any dots and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quoted_columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the quoted column names of ``df`` that are not in ``excluded``, ignoring case."""
    excluded_lower = {name.lower() for name in excluded}
    return [
        quote_identifier(name)
        for name in df.columns
        if name.lower() not in excluded_lower
    ]
