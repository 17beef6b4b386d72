"""Parsing of delimited text with double-quoted cells.

Spark's CSV reader converts empty cells to nulls and applies a single header to all files. Both
affect how a record is routed, so cells are split with column expressions instead. A quote is
special only at the start of a cell; anywhere else it is a literal character.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_VALID_CELL = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'


def split_cells(record: Column, separator: str = ",") -> Column:
    """Split ``record`` into an array of unquoted cells. Empty cells become empty strings."""
    escaped_sep = re.escape(separator)
    cell_pattern = rf'{escaped_sep}((?:"{_QUOTED_TEXT}"?)?+[^{escaped_sep}]*+)'
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(separator), record), F.lit(cell_pattern), 1
    )
    return F.when(record.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(record, escaped_sep)
    )


def has_unpaired_quote(line: Column) -> Column:
    """Return whether ``line`` has an odd number of quotes, as when it opens or closes a cell."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def leaves_cell_open(line: Column) -> Column:
    """Return whether a CSV record that starts with ``line`` continues on the next line."""
    complete_cell_pattern = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,'
    return line.rlike(rf'\A\x{{FEFF}}?+(?:{complete_cell_pattern})*+"{_QUOTED_TEXT}\z')


def can_continue_cell(line: Column) -> Column:
    """Return whether ``line`` is well-formed when it both starts and ends inside a quoted cell."""
    return F.concat(F.lit('"'), line).rlike(rf'\A(?:{_VALID_CELL},)*+"{_QUOTED_TEXT}\z')


def can_end_record(line: Column) -> Column:
    """Return whether ``line`` validly ends a record when it starts inside a quoted cell."""
    return F.concat(F.lit('"'), line).rlike(rf"\A(?:{_VALID_CELL},)*+{_VALID_CELL}\z")


def _unquote(cell: Column) -> Column:
    inner_text = cell.substr(F.lit(2), F.length(cell) - 2)
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    return (
        F.when(~cell.startswith('"'), cell)
        .when(cell.endswith('"') & ~inner_text.contains('"'), inner_text)
        .otherwise(F.concat(unescaped, F.regexp_extract(cell, pattern, 2)))
    )
