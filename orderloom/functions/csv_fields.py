"""Split the text of one CSV record into an array of its fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, split, when

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'


def split_header(header: Column | str, sep: str = ",") -> Column:
    """Split unquoted text on every separator."""
    return split(header, _escape_separator(sep))


def split_fields(record: Column, sep: str = ",") -> Column:
    """Return a record's fields without their enclosing quotes, or null if its quoting is malformed.

    A field must either contain no double quotes or be fully quoted with inner quotes doubled.
    Unlike `from_csv`, which silently repairs invalid quoting, this detects malformed records.
    """
    sep_regex = _escape_separator(sep)
    field_regex = rf'(?:"{_QUOTED_CONTENT}"|[^"{sep_regex}]*+)'
    extract_regex = rf'{sep_regex}"?+((?<="){_QUOTED_CONTENT}|[^{sep_regex}]*+)'
    fields = regexp_extract_all(concat(lit(sep), record), lit(extract_regex), 1)
    unquoted = when(~record.contains('"'), split_header(record, sep))
    return unquoted.when(
        record.rlike(rf"\A{field_regex}(?:{sep_regex}{field_regex})*+\z"), fields
    )


def unescape_field(field: Column) -> Column:
    """Unescape doubled quotes in a field from `split_fields`; an empty field becomes null."""
    return when(field != "", replace(field, lit('""'), lit('"')))


def _escape_separator(sep: str) -> str:
    return sep if sep.isalnum() else f"\\{sep}"
