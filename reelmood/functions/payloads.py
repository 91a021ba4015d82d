"""Parse genre names from label payloads.

A payload is a pickled list of names, written as a bytes literal. Payloads are untrusted, so they
are validated against the expected byte layout and are never unpickled. Bytes are handled as
Latin-1 text, one character per byte.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmood.functions.arrays import bind_once
from reelmood.schemas import UNKNOWN_GENRE

UNKNOWN_GENRES = (UNKNOWN_GENRE,)

_BASE64_LITERAL_PATTERN = r"\Ab'([A-Za-z0-9+/]*={0,2})'\z"
_ESCAPED_LITERAL_PATTERN = r"\Ab'([ -~]*)'\z"
_ESCAPE_OR_TEXT_PATTERN = r"\\x[0-9a-fA-F]{2}|\\[tnr'\\]|[^\\]+|\\"
_NAMED_ESCAPES = {r"\t": "\t", r"\n": "\n", r"\r": "\r", r"\'": "'", "\\\\": "\\"}

# Headers of a list in pickle protocols 2 and 3.
_PICKLE_LIST_HEADERS = ("\x80\x02]q\x00", "\x80\x03]q\x00")
# Item layout: X, little-endian length, name, q, memo index; followed by another item or the end.
_PICKLE_ITEM_PATTERN = r"(?s)X...\x00[A-Za-z -]*q.(?=X...\x00|[ae]\.\z)"
_ITEM_PREFIX, _ITEM_SUFFIX = 5, 2


def base64_names(payload: Column) -> Column:
    """Parse the names from a `b'<base64>'` payload, or return null if it is malformed."""
    encoded = F.regexp_extract(payload, _BASE64_LITERAL_PATTERN, 1)
    dump = F.when(F.length(encoded) % 4 == 0, F.try_to_binary(encoded, F.lit("base64")))
    return bind_once(F.decode(dump, "ISO-8859-1"), _parse_pickled_names)


def escaped_names(payload: Column) -> Column:
    """Parse the names from a backslash-escaped payload, or return null if it is malformed."""
    escaped = F.regexp_extract(payload, _ESCAPED_LITERAL_PATTERN, 1)
    tokens = F.regexp_extract_all(escaped, F.lit(_ESCAPE_OR_TEXT_PATTERN), 0)
    return bind_once(
        F.array_join(F.transform(tokens, _unescape), ""), _parse_pickled_names
    )


def payload_state(payload: Column, names: Column) -> Column:
    """Return the parse status of a payload: missing, unreadable, empty or ok."""
    return (
        F.when(payload.isNull(), "missing")
        .when(names.isNull(), "unreadable")
        .when(F.size(names) == 0, "empty")
        .otherwise("ok")
    )


def genres_or_fallback(
    names: Column,
    on_empty: Sequence[str] = UNKNOWN_GENRES,
    on_error: Sequence[str] = UNKNOWN_GENRES,
) -> Column:
    """Return `names`, falling back to `on_empty` if empty or `on_error` if null (unparseable)."""
    empty_fallback, error_fallback = (
        F.lit(list(genres)) for genres in (on_empty, on_error)
    )
    return (
        F.when(names.isNull(), error_fallback)
        .when(F.size(names) == 0, empty_fallback)
        .otherwise(names)
    )


def _unescape(piece: Column) -> Column:
    char_code = F.conv(F.substring(piece, 3, 2), 16, 10).try_cast("int")
    character = F.when(piece.startswith(r"\x"), F.char(char_code))
    for escape, replacement in _NAMED_ESCAPES.items():
        character = character.when(piece == escape, replacement)
    return character.otherwise(piece)


def _parse_pickled_names(dump: Column) -> Column:
    """Parse the names from a pickled list, or return null if it does not round-trip exactly."""

    def validate_and_extract(items: Column) -> Column:
        joined_items = F.array_join(items, "")
        expected_body = (
            F.when(F.size(items) == 0, ".")
            .when(F.size(items) == 1, F.concat(joined_items, F.lit("a.")))
            .otherwise(F.concat(F.lit("("), joined_items, F.lit("e.")))
        )
        header_length = len(_PICKLE_LIST_HEADERS[0])
        is_well_formed = F.substring(dump, 1, header_length).isin(
            *_PICKLE_LIST_HEADERS
        ) & (F.substr(dump, F.lit(header_length + 1)) == expected_body)
        return F.when(
            is_well_formed & F.forall(items, _has_valid_length_prefix),
            F.transform(items, _item_name),
        )

    return bind_once(
        F.regexp_extract_all(dump, F.lit(_PICKLE_ITEM_PATTERN), 0), validate_and_extract
    )


def _name_length(item: Column) -> Column:
    return F.length(item) - (_ITEM_PREFIX + _ITEM_SUFFIX)


def _item_name(item: Column) -> Column:
    return F.substr(item, F.lit(_ITEM_PREFIX + 1), _name_length(item))


def _has_valid_length_prefix(item: Column) -> Column:
    low_byte, mid_byte, high_byte = (
        F.ascii(F.substring(item, pos, 1)) for pos in (2, 3, 4)
    )
    return low_byte + 256 * (mid_byte + 256 * high_byte) == _name_length(item)
