"""Decode payload bytes that may not be valid UTF-8."""

from tidegate.functions.sql_text import Sql

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}"


def decode_leniently(payload: Sql) -> Sql:
    """Decode the payload, replacing each maximal ill-formed byte sequence with one U+FFFD."""
    return f"make_valid_utf8(string({payload}))"


def decode_strictly(payload: Sql) -> Sql:
    """Decode the payload, returning null if it is not valid UTF-8."""
    return f"try_validate_utf8(string({payload}))"


def count_decode_errors(payload: Sql) -> Sql:
    """Count the U+FFFD characters inserted by lenient decoding, excluding existing ones."""
    decoded_count = _count_replacements(decode_leniently(payload))
    original_count = _count_replacements(f"string({payload})")
    return f"int({decoded_count} - {original_count})"


def _count_replacements(text: Sql) -> Sql:
    replacement_bytes = (
        f"octet_length({text}) - octet_length(replace({text}, '{_REPLACEMENT}'))"
    )
    return f"({replacement_bytes}) div {len(_REPLACEMENT.encode())}"
