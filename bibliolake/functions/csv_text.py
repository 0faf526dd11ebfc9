"""Parsing of CSV records and CSV file names.

Spark's CSV reader accepts unclosed quotes, skips empty records and cannot report which field is
invalid. Records are therefore split here, following the rules of a relational bulk load: double
quotes enclose text, a doubled quote is a literal quote, and a backslash is not an escape character.
"""

from __future__ import annotations

import re

_FILE_EXTENSION = ".csv.gz"
_SHARD_SUFFIX_PATTERN = "_[0-9]*$"

_FIELD_AND_COMMA_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'
_QUOTED_TEXT_PATTERN = r'"((?:[^"]++|"")*+)"'


def table_key_of(file_name: str) -> str:
    """Derive the table name from a file name, e.g. ``works_ids`` from ``works_ids_12.csv.gz``."""
    return re.sub(_SHARD_SUFFIX_PATTERN, "", file_name.replace(_FILE_EXTENSION, ""))


def table_key(file_name: str) -> str:
    """Return the SQL equivalent of `table_key_of`."""
    return f"regexp_replace(replace({file_name}, '{_FILE_EXTENSION}'), '{_SHARD_SUFFIX_PATTERN}', '')"


def strip_carriage_return(record: str) -> str:
    """Strip the trailing carriage return left when a CRLF file is split on line feeds."""
    return (
        rf"if(endswith({record}, '\r'), left({record}, length({record}) - 1), {record})"
    )


def split_fields(record: str) -> str:
    """Split a record into unquoted fields, or return null if it has an unclosed quote."""
    unquoted = (
        f"""replace(regexp_replace(raw, '{_QUOTED_TEXT_PATTERN}', '$1'), '""', '"')"""
    )
    n_quotes = f"""(octet_length({record}) - octet_length(replace({record}, '"')))"""
    return f"""
        CASE WHEN NOT contains({record}, '"') THEN split({record}, ',')
             WHEN {n_quotes} % 2 = 0 THEN transform(
                 regexp_extract_all(concat({record}, ','), '{_FIELD_AND_COMMA_PATTERN}', 1),
                 raw -> if(contains(raw, '"'), {unquoted}, raw)) END"""
