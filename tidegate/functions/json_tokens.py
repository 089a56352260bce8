"""Strict, type-aware JSON parsing with a single `from_json` call per document.

With a string schema, `from_json` returns any value as text, so `7` and `"7"` are indistinguishable.
Inserting a space marker after every quote preserves the type: outside a string the space is
ignored, and every string now starts with one. A value parsed this way is called a *token*:

    JSON     "7"     7      1.0      true      [1, "a"]      null or absent
    token    ' 7'    '7'    '1.0'    'true'    '[1," a"]'    NULL

Its first character identifies its JSON type. This module converts tokens back to text and JSON.

`from_json` would convert a float to a double and reformat it, so floats are also quoted, without
the marker, to preserve their literals. It also rejects keys longer than 50,000 characters, but
accepts string values of that length. A member with a long key is therefore parsed as two synthetic
members, holding the key and then the value, whose own keys have no marker.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidegate.functions.sql_text import (
    Sql,
    evaluate_once,
    let,
    quote_literal,
    quote_literals,
)

# Tokens for false, "", [] and {}.
_EMPTY_TOKENS = ("false", " ", "[]", "{}")

# `from_json` ignores trailing content, so each document is parsed as the first item of an array that
# must end with this sentinel. Its key has no space marker, so input data cannot forge it.
_SENTINEL_ITEM = '{"end":""}'

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'corrupt',
    'maxNumLen', '2147483647',
    'maxNestingDepth', '2147483647',
    'maxStringLen', '2147483647')"""

# A Unicode-escaped quote, and a pattern matching it after an even number of backslashes.
_ESCAPED_QUOTE = "\\u0022"
_ESCAPED_QUOTE_PATTERN = r"(?<!\\)((?:\\\\)*+)\\u0022"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# A cheap pre-check for floats, then an exact pattern capturing the prefix and next unquoted float.
_MAYBE_FLOAT_PATTERN = r"[:,\[]\s*+-?\d++[.eE]"
_NEXT_FLOAT_PATTERN = (
    rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)

# A pattern capturing the prefix and next long key, then the keys of its two synthetic members.
_MAX_SHORT_KEY_CHARS = 20_000
_NEXT_LONG_KEY_PATTERN = (
    rf'\G((?:[^"]++|{_STRING_PATTERN}(?!\s*+:)|"(?:[^"\\]|\\.){{0,{_MAX_SHORT_KEY_CHARS}}}+")*+)'
    rf"({_STRING_PATTERN})"
)
_LONG_KEY, _ITS_VALUE = "long_key", "its_value"

# Float quotes and synthetic keys inserted into arrays and objects. Group 1 is the original text.
_INSERTED_MARKERS_PATTERN = rf'"(-?\d[^"]*+)"|"{_LONG_KEY}":|,"{_ITS_VALUE}"'

# An escaped surrogate in double-encoded JSON.
_SURROGATE_PATTERN = r"(?<!\\)((?:\\{4})*+)\\(\\uD[89A-F])"


def parse_object(df: DataFrame, json_col: str, fields: Sequence[str]) -> DataFrame:
    """Parse the JSON in `json_col`, adding the columns `members` and `json_type`.

    `members` is a struct with a token for each of `fields`, using the last value of a duplicate
    key; it is null unless the text is exactly one object. `json_type` is the document's type, and
    is null unless the text is exactly one standard JSON value.
    """
    marked_schema, plain_schema = (
        _struct_schema([*(marker + name for name in fields), "end"])
        for marker in (" ", "")
    )
    is_valid_object = _is_fully_parsed("as_object", "get(as_object.items, 1).end = ''")
    members = (
        f"if({is_valid_object}, cast(get(as_object.items, 0) AS {plain_schema}), NULL)"
    )
    return (
        df.selectExpr(
            "*",
            f"{_parse(json_col, marked_schema)} AS as_object",
            f"if(startswith({json_col}, '{{'), NULL, {_document_type(json_col)}) AS other_type",
        )
        .selectExpr("*", f"{evaluate_once(members)} AS members")
        .selectExpr(
            "* EXCEPT (as_object, other_type)",
            "if(members IS NULL, other_type, 'object') AS json_type",
        )
    )


def explode_members(df: DataFrame, json_col: str) -> DataFrame:
    """Explode each JSON object in `json_col` into one row per top-level key, dropping other rows.

    Adds `key`, its `token` (the last one for a duplicate key) and `closes_object`, which is true on
    exactly one row per object. An empty object produces one row with a null key.
    """
    is_valid_object = _is_fully_parsed("parsed", "parsed.items[1]['end'] = ''")
    entries = evaluate_once(
        f"if({is_valid_object}, {_entries('parsed.items[0]')}, NULL)"
    )
    return (
        df.selectExpr("*", f"{_parse(json_col, 'map<string, string>')} AS parsed")
        .selectExpr("*", f"{entries} AS entries")
        .where("entries IS NOT NULL")
        .selectExpr("*", "posexplode_outer(entries) AS (place, entry)")
        .selectExpr(
            *df.columns,
            f"{string_value('entry.key')} AS key",
            "entry.value AS token",
            "coalesce(place = size(entries) - 1, true) AS closes_object",
        )
    )


def from_json(text: Sql, schema: str) -> Sql:
    """Call Spark's `from_json`, accepting only standard JSON and lifting all configurable limits."""
    return f"from_json({text}, '{schema}', {_STRICT_JSON_OPTIONS})"


def missing_members(text: Sql, fields: Sequence[str]) -> Sql:
    """Return the `fields` missing from the JSON object `text`. Explicit nulls count as present."""
    # Replacing null with true keeps the JSON valid, so only missing fields parse as null.
    without_nulls = _split_long_keys(f"replace({text}, 'null', 'true')")
    members = from_json(without_nulls, ", ".join(f"{name} string" for name in fields))
    missing_names = ", ".join(
        f"if(members.{name} IS NULL, '{name}', NULL)" for name in fields
    )
    return let("members", members, f"array_compact(array({missing_names}))")


def get_member(token: Sql, key: str) -> Sql:
    """Extract the token for `key` from an object token."""
    members = from_json(token, f"` {key}` string")
    return f"if({is_object(token)}, {members}.` {key}`, NULL)"


def json_type(token: Sql) -> Sql:
    """Classify a token as null, string, object, array, boolean, integer or float.

    A float is a number with a fraction or exponent.
    """
    return f"""CASE
        WHEN {token} IS NULL THEN 'null'
        WHEN {is_string(token)} THEN 'string'
        WHEN {is_object(token)} THEN 'object'
        WHEN startswith({token}, '[') THEN 'array'
        WHEN {token} IN ('true', 'false') THEN 'boolean'
        WHEN {is_integer(token)} THEN 'integer'
        ELSE 'float' END"""


def is_string(token: Sql) -> Sql:
    """Check whether the value is a JSON string."""
    return f"startswith({token}, ' ')"


def is_object(token: Sql) -> Sql:
    """Check whether the value is a JSON object."""
    return f"startswith({token}, '{{')"


def is_integer(token: Sql) -> Sql:
    """Check whether the value is a number of any size without a fraction or exponent."""
    return f"(trim(LEADING '-0123456789' FROM {token}) = '')"


def is_empty(token: Sql) -> Sql:
    """Check whether the value is missing, null, false, zero, "", [] or {}."""
    is_zero = f"{number_value(token)} <=> 0D"
    return f"({token} IS NULL OR {token} IN ({quote_literals(_EMPTY_TOKENS)}) OR {is_zero})"


def string_value(token: Sql) -> Sql:
    """Decode a JSON string, returning null for any other type."""
    return f"if({is_string(token)}, {decode_string(token)}, NULL)"


def number_value(token: Sql) -> Sql:
    """Cast a JSON number to a double, returning null for any other type."""
    return f"if({_is_number(token)}, try_cast({token} AS double), NULL)"


def decode_string(token: Sql) -> Sql:
    """Decode a token that is known to be a JSON string."""
    return _strip_markers(f"string(substr(binary({token}), 2))")


def json_text(token: Sql) -> Sql:
    """Serialize any token as compact JSON without escaping non-ASCII characters."""
    return f"""CASE
        WHEN {token} IS NULL THEN 'null'
        WHEN {is_string(token)} THEN btrim(to_json(array({decode_string(token)})), '[]')
        ELSE {non_string_json(token)} END"""


def non_string_json(token: Sql) -> Sql:
    """Serialize a number, boolean, array or object as compact JSON, with non-ASCII unescaped."""
    # `from_json` escapes characters above U+FFFF inside nested values; unescape only those.
    unescaped = f"regexp_replace(to_json(array(json)), {quote_literal(_SURROGATE_PATTERN)}, '$1$2')"
    restored = f"if(contains(json, 'uD'), get_json_object({unescaped}, '$[0]'), json)"
    cleaned = (
        f"regexp_replace({token}, {quote_literal(_INSERTED_MARKERS_PATTERN)}, '$1')"
    )
    return let("json", _strip_markers(cleaned), restored)


def string_map(token: Sql) -> Sql:
    """Convert an object token to a map, decoding strings and keeping other values as JSON text.

    Duplicate keys keep their last value. A non-object token produces an empty map.
    """
    members = from_json(
        f"if({is_object(token)}, {token}, '{{}}')", "map<string, string>"
    )
    key = decode_string("member.key")
    value = "member.value"
    text = f"if({is_string(value)}, {decode_string(value)}, {non_string_json(value)})"
    return f"map_from_entries(transform({_entries(members)}, member -> struct({key}, {text})))"


def _parse(text: Sql, item_type: str) -> Sql:
    """Insert string markers and parse the document and the sentinel as a two-item array."""
    quote_replacement = quote_literal(r'$1\\"')
    normalized = f"""if(
        contains({text}, {quote_literal(_ESCAPED_QUOTE)}),
        regexp_replace({text}, {quote_literal(_ESCAPED_QUOTE_PATTERN)}, {quote_replacement}),
        {text})"""
    marked = f"""replace({normalized}, '"', '" ')"""
    quoted_floats = (
        f"""regexp_replace({marked}, {quote_literal(_NEXT_FLOAT_PATTERN)}, '$1"$2"')"""
    )
    preprocessed = f"""if(
        octet_length({text}) > {_MAX_SHORT_KEY_CHARS} OR {text} RLIKE {quote_literal(_MAYBE_FLOAT_PATTERN)},
        {_split_long_keys(quoted_floats)},
        {marked})"""
    wrapped = f"""concat('{{"items":[', {preprocessed}, ',{_SENTINEL_ITEM}]}}')"""
    return from_json(wrapped, f"items array<{item_type}>, corrupt string")


def _split_long_keys(text: Sql) -> Sql:
    replacement = quote_literal(f'$1"{_LONG_KEY}":$2,"{_ITS_VALUE}"')
    return f"regexp_replace({text}, {quote_literal(_NEXT_LONG_KEY_PATTERN)}, {replacement})"


def _entries(members: Sql) -> Sql:
    """Return a token map's entries, restoring long keys and keeping the last entry per key."""
    merged = f"""filter(
        transform(parts, (part, place) -> named_struct(
            'key', if(part.key = '{_ITS_VALUE}', parts[place - 1].value, part.key),
            'value', part.value)),
        part -> part.key != '{_LONG_KEY}')"""
    restored = f"if(array_contains(parts.key, '{_LONG_KEY}'), {merged}, parts)"
    is_last = "place = size(sent) - array_position(reverse(sent.key), one.key)"
    deduplicated = f"""if(
        size(array_distinct(sent.key)) < size(sent),
        filter(sent, (one, place) -> {is_last}),
        sent)"""
    return let("sent", let("parts", f"map_entries({members})", restored), deduplicated)


def _is_number(token: Sql) -> Sql:
    """Check whether the token is a number, the only type starting with a minus sign or digit."""
    return f"({token} >= '-' AND {token} < ':')"


def _strip_markers(text: Sql) -> Sql:
    return f"""replace({text}, '" ', '"')"""


def _document_type(text: Sql) -> Sql:
    is_valid = _is_fully_parsed("parsed", f"parsed.items[1] = '{_SENTINEL_ITEM}'")
    root_type = json_type("parsed.items[0]")
    return let("parsed", _parse(text, "string"), f"if({is_valid}, {root_type}, NULL)")


def _struct_schema(names: Sequence[str]) -> str:
    return f"struct<{', '.join(f'`{name}`: string' for name in names)}>"


def _is_fully_parsed(parsed: Sql, has_sentinel: Sql) -> Sql:
    return f"if({parsed}.corrupt IS NULL AND size({parsed}.items) = 2, {has_sentinel}, false)"
