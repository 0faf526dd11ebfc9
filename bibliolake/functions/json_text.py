"""Strict JSON parsing, and JSON serialization of list columns."""

from __future__ import annotations

import secrets
from collections.abc import Collection, Sequence

from bibliolake.functions.text import quoted, quoted_list

# Randomized per process so that it cannot collide with the input data.
_ENVELOPE_KEY = f"envelope_{secrets.token_hex(12)}"
_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'unreadable')"
)
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?(?=[\s,}\]])"

# Matches a key with its colon, a string, a number or literal, or a punctuation character.
_JSON_TOKEN_PATTERN = rf"{_JSON_STRING_PATTERN}(?:\s*+:)?|[-+.\w]++|\S"

# Matches numbers whose formatting survives a round trip through a Java integer or double.
_ROUND_TRIP_NUMBER_PATTERN = (
    r"(?:0|-?[1-9]\d*+|-?(?!0\.000)\d{1,7}\.(?:0|\d{0,7}[1-9]))(?=[\s,}\]])"
)


def quote_lossy_numbers(
    text: str, keys: Collection[str], list_keys: Collection[str]
) -> str:
    """Quote the numbers in ``text`` that parsing would reformat, such as 1.10.

    Applies to the values of ``keys`` and the elements of ``list_keys``, at any depth. Valid JSON
    stays valid and invalid JSON stays invalid. Such numbers are rare, so a cheap pre-check anchored
    on colons lets most inputs skip the rewrite.
    """

    def any_of(names: Collection[str]) -> str:
        return "(?:" + "|".join(rf"\Q{name}\E" for name in names) + ")"

    lossy_number = rf"(?=[-\d])(?!{_ROUND_TRIP_NUMBER_PATTERN}){_JSON_NUMBER_PATTERN}"
    detect_patterns = [rf"\s*+{lossy_number}"]
    replace_patterns = [rf'("{any_of(keys)}"\s*+:\s*+)({lossy_number})']
    if list_keys:
        to_next_number = rf"(?:{_JSON_STRING_PATTERN}|[\s,a-z])*+"
        array_start = rf'"{any_of(list_keys)}"\s*+:\s*+\['
        after_key = rf'(?=\s*+\[)(?<={any_of(list_keys)}"\s?:)\s*+\['
        detect_patterns.append(
            rf"{after_key}(?:{_JSON_STRING_PATTERN}|[\s,a-z]|{_ROUND_TRIP_NUMBER_PATTERN})*+{lossy_number}"
        )
        replace_patterns.append(
            rf"((?:{array_start}|\G(?!\A)){to_next_number})({_JSON_NUMBER_PATTERN})"
        )
    with_quotes = text
    for pattern in replace_patterns:
        with_quotes = f"""regexp_replace({with_quotes}, {quoted(pattern)}, '$1"$2"')"""
    detect_regex = quoted(f":(?:{'|'.join(detect_patterns)})")
    return f"if({text} RLIKE {detect_regex} AND is_valid_utf8({text}), {with_quotes}, {text})"


def mask_oversized_integers(text: str) -> str:
    """Replace each digit sequence outside strings that may overflow 64 bits with 1."""
    overflow_pattern = (
        rf'\G((?:{_JSON_STRING_PATTERN}|[^"\d]++|\d{{1,18}}+(?!\d))*+)\d{{19,}}+'
    )
    return rf"if({text} RLIKE r'\d{{19}}', regexp_replace({text}, r'{overflow_pattern}', r'$1\1'), {text})"


def parse_enveloped(text: str, value_type: str) -> str:
    """Parse ``text`` as one JSON value, for use with `is_parse_valid` and `get_parsed_value`.

    On its own, ``from_json`` stops after the first value and ignores trailing content. Here the
    text is wrapped in an envelope whose end marker parses correctly only if the text is exactly
    one value. This gives a strict parse in a single pass. Invalid UTF-8 bytes also fail the parse
    instead of being replaced.
    """
    prefix = f'{{"{_ENVELOPE_KEY}":{{"value":'
    suffix = f',"{_ENVELOPE_KEY}":null}}}}'
    schema = f"{_ENVELOPE_KEY} map<string, {value_type}>, unreadable string"
    enveloped = f"concat('{prefix}', try_validate_utf8({text}), '{suffix}')"
    return f"from_json({enveloped}, '{schema}', {_STRICT_OPTIONS})"


def is_parse_valid(parsed: str) -> str:
    """Check whether the input to `parse_enveloped` was exactly one value of the expected type."""
    is_intact = (
        f"map_keys({parsed}.{_ENVELOPE_KEY}) <=> array('value', '{_ENVELOPE_KEY}')"
    )
    return f"({parsed}.unreadable IS NULL AND {is_intact})"


def get_parsed_value(parsed: str) -> str:
    """Extract the value from a `parse_enveloped` result."""
    return f"{parsed}.{_ENVELOPE_KEY}.value"


def is_json(text: str) -> str:
    """Check whether ``text`` is exactly one standard JSON value."""
    return f"exists(array({parse_enveloped(text, 'string')}), tried -> {is_parse_valid('tried')})"


def replace_json_field(text: str, key: str, value: str) -> str:
    """Replace the top-level scalar at ``key`` in the JSON object ``text`` with the string ``value``.

    Everything else is preserved verbatim, including nested fields with the same name.
    """
    field_pattern = rf'"{key}"\s*+:\s*+(?:{_JSON_STRING_PATTERN}|[-+.\w]++)'
    tokens = f"regexp_extract_all({text}, r'(?s){field_pattern}|{_JSON_STRING_PATTERN}|.', 0)"
    replacement = f"regexp_extract(to_json(map('{key}', {value})), '(?s)^.(.*).$', 1)"
    is_target_field = f"done.depth = 1 AND token RLIKE r'^{field_pattern}'"
    next_state = f"""named_struct(
        'depth', done.depth + int(token = '{{') - int(token = '}}'),
        'text', done.text || if({is_target_field}, {replacement}, token))"""
    initial_state = "named_struct('depth', 0, 'text', '')"
    return f"aggregate({tokens}, {initial_state}, (done, token) -> {next_state}).text"


def extract_raw_object(value: str, line: str, path: Sequence[str]) -> str:
    """Restore the source tokens of ``value``, an object read as a string from ``path`` in ``line``.

    Only whitespace between tokens is removed. Non-object values are returned unchanged.
    """
    token_expr = r"regexp_replace(written, r'\s+:$', ':')"
    return f"if(startswith({value}, '{{'), {_restore_source_tokens(value, line, path, token_expr)}, {value})"


def extract_raw_array(value: str, line: str, path: Sequence[str]) -> str:
    """Like `extract_raw_object` for an array, except that strings lose unnecessary escapes."""
    number_pattern = r"-?(?:Infinity|\d++(?:\.\d++)?(?:[eE][-+]?\d++)?)"
    has_number = rf"""{value} RLIKE r'[\[,:]"?{number_pattern}"?[,\]}}]'"""
    token_expr = r"if(written RLIKE r'^[-\d]', written, read)"
    return f"if({has_number}, {_restore_source_tokens(value, line, path, token_expr)}, {value})"


def _restore_source_tokens(
    value: str, line: str, path: Sequence[str], token_expr: str
) -> str:
    """Rebuild ``value`` by applying ``token_expr`` to each pair of parsed and source tokens.

    The expression refers to the parsed token as ``read`` and the source token as ``written``.
    Spark's parser reformats JSON that it reads as a string but preserves the token count, so the
    value's source span is that many tokens of the line, starting after the last key at ``path``.
    """
    path_keys = f"array({quoted_list(path)})"
    is_key = (
        f"endswith(token, ':') AND done.depth <= least(done.matched + 1, {len(path)})"
    )
    matches_path = (
        f"json_object_keys('{{' || token || '0}}')[0] = {path_keys}[done.depth - 1]"
    )
    next_state = f"""named_struct(
        'place', done.place + 1,
        'depth', done.depth + int(token IN ('{{', '[')) - int(token IN ('}}', ']')),
        'matched', if({is_key}, done.depth - 1 + int({matches_path}), done.matched),
        'start', if(
            {is_key} AND done.depth = {len(path)} AND {matches_path}, done.place + 1, done.start))"""
    initial_state = (
        "named_struct('place', 1, 'depth', 0, 'matched', 0, 'start', int(NULL))"
    )
    start = f"aggregate(tokens, {initial_state}, (done, token) -> {next_state}).start"
    parsed_tokens, source_tokens = (
        f"regexp_extract_all({text}, r'{_JSON_TOKEN_PATTERN}', 0)"
        for text in (value, line)
    )
    span = f"transform(array({source_tokens}), tokens -> slice(tokens, {start}, size({parsed_tokens})))"
    restored = f"array_join(zip_with({parsed_tokens}, span, (read, written) -> {token_expr}), '')"
    return f"transform({span}, span -> if(get(span, 0) IN ('{{', '['), {restored}, {value}))[0]"


def json_text(compact: str) -> str:
    """Format a compact JSON array as ``["Zoë", "Z"]``; a null input gives the string ``null``."""
    return _add_separator_spaces(_unescape_astral(compact))


def ascii_json_text(compact: str) -> str:
    """Like `json_text`, but escape every UTF-16 code unit above ``~``."""
    hex_units = _lower_hex("hex(encode(token, 'UTF-16BE'))")
    escaped = _rewrite_tokens(
        compact,
        tokens=r"(?s)\\u....|\\.|.",
        token_sql=(
            rf"CASE WHEN startswith(token, r'\u') THEN {_lower_hex('token')}"
            rf" WHEN token > '~' THEN regexp_replace({hex_units}, '....', r'\\u$0')"
            " ELSE token END"
        ),
    )
    return _add_separator_spaces(
        rf"if({compact} RLIKE r'[^ -~]|\\u', {escaped}, {compact})"
    )


def _unescape_astral(compact: str) -> str:
    """Decode the surrogate pair escapes that Spark emits when it reads JSON as a string.

    Control character escapes must remain, and are lowercased.
    """
    unescaped = _rewrite_tokens(
        compact,
        tokens=r"\\uD[89AB]..\\uD[C-F]..|\\u....|\\.?|[^\\]+",
        token_sql=(
            r"CASE WHEN NOT startswith(token, r'\u') THEN token"
            r" WHEN length(token) = 12 THEN decode(unhex(replace(token, r'\u')), 'UTF-16BE')"
            f" ELSE {_lower_hex('token')} END"
        ),
    )
    return rf"if(contains({compact}, r'\u'), {unescaped}, {compact})"


def _rewrite_tokens(text: str, tokens: str, token_sql: str) -> str:
    matches = f"regexp_extract_all({text}, r'{tokens}', 0)"
    return f"array_join(transform({matches}, token -> {token_sql}), '')"


def _lower_hex(text: str) -> str:
    return f"translate({text}, 'ABCDEF', 'abcdef')"


def _add_separator_spaces(compact: str) -> str:
    up_to_separator = rf'\G(?:{_JSON_STRING_PATTERN}|[^",:]++)*+[,:]'
    return f"coalesce(regexp_replace({compact}, r'{up_to_separator}', '$0 '), 'null')"
