"""Column expressions for plain text and binary message data."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD and null with an empty string."""
    return F.coalesce(F.make_valid_utf8(data.cast("string")), F.lit(""))


def byte_count(data: Column) -> Column:
    """Return the byte length of binary data or UTF-8 text, or 0 for null."""
    return F.coalesce(F.octet_length(data), F.lit(0)).cast("bigint")


def has_content(text: Column) -> Column:
    """Return whether the text contains anything other than spaces, tabs and line breaks (false for null)."""
    return F.coalesce(text.rlike(r"[^ \t\r\n]"), F.lit(False))


def root_upper(text: Column) -> Column:
    """Convert to uppercase using full Unicode case mapping, regardless of the executor's locale."""
    return F.upper(F.collate(text, "UNICODE")).cast("binary").cast("string")


def lower_locale_independent(text: Column) -> Column:
    """Convert to lowercase using full Unicode case mapping, regardless of the executor's locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("binary").cast("string")


def split_once(text: Column, separator: str) -> tuple[Column, Column]:
    """Split on the first separator into (prefix, suffix). The suffix is null if the separator is absent."""
    position = F.instr(text, separator)
    suffix = F.when(position > 0, F.substr(text, position + len(separator)))
    return F.substring_index(text, separator, 1), suffix


def folder_name(value: Column) -> Column:
    """Return a filesystem-safe directory name that is unique to the value.

    Values that are already safe are unchanged. Others become a sanitized prefix followed by a hash.
    """
    prefix = F.substring(F.regexp_replace(value, r"[^A-Za-z0-9._-]", "_"), 1, 60)
    hashed_name = F.concat(prefix, F.lit("~"), F.substring(F.sha2(value, 256), 1, 24))
    return F.when(value.rlike(r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,99}\z"), value).otherwise(
        hashed_name
    )
