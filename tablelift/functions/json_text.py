"""Encode and classify the JSON scalars stored as text in the defaults table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelift.functions.strings import replace_all

# Escape sequences from RFC 8259, section 7. The backslash comes first to avoid double escaping.
_COMMON_ESCAPES = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r", "\t": "\\t"}
_RARE_ESCAPES = {
    **{
        chr(code): f"\\u{code:04x}"
        for code in range(0x20)
        if chr(code) not in _COMMON_ESCAPES
    },
    "\b": "\\b",
    "\f": "\\f",
}

# Scalar grammar from RFC 8259. Possessive quantifiers avoid a backtracking stack on long inputs.
_SCALAR_PATTERNS = {
    "null": r"null",
    "boolean": r"true|false",
    "number": r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?",
    "string": r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"',
}
_WHITESPACE_PATTERN = r"[ \t\n\r]*+"

_UNQUOTED_TYPES = r"^(boolean|tinyint|smallint|int|bigint|float|double|decimal.*)$"


def to_json_scalar(value: Column) -> Column:
    """Encode a scalar as JSON text. The result is never SQL NULL.

    Booleans and finite numbers are unquoted, NULL becomes `null`, and anything else becomes a
    quoted string with non-ASCII characters left unescaped.
    """
    text = value.cast("string")
    escaped = replace_all(text, _COMMON_ESCAPES)
    has_rare_control_chars = text.rlike(r"[\x00-\x08\x0b\x0c\x0e-\x1f]")
    escaped = F.when(
        has_rare_control_chars, replace_all(escaped, _RARE_ESCAPES)
    ).otherwise(escaped)
    is_unquoted = F.typeof(value).rlike(_UNQUOTED_TYPES) & ~text.isin(
        "NaN", "Infinity", "-Infinity"
    )
    return (
        F.when(value.isNull(), "null")
        .when(is_unquoted, text)
        .otherwise(F.concat(F.lit('"'), escaped, F.lit('"')))
    )


def json_scalar_kind(text: Column) -> Column:
    """Classify text as a JSON `null`, `boolean`, `number` or `string`.

    Return SQL NULL unless the entire text is one strictly valid JSON scalar. Arrays and objects
    therefore yield NULL.
    """
    return F.coalesce(
        *[
            F.when(
                text.rlike(
                    rf"\A{_WHITESPACE_PATTERN}(?:{pattern}){_WHITESPACE_PATTERN}\z"
                ),
                kind,
            )
            for kind, pattern in _SCALAR_PATTERNS.items()
        ]
    )
