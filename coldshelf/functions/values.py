"""Parse, validate and mask string config values. Parsers return null on invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    btrim,
    coalesce,
    from_json,
    length,
    lit,
    regexp_replace,
    replace,
    unbase64,
    when,
)

ASCII_WHITESPACE = " \t\n\r\v\f"

# Accepted string representations of true and false.
TRUE_WORDS = ("t", "true", "y", "yes", "on", "1")
FALSE_WORDS = ("f", "false", "n", "no", "off", "0", "")

# A value is replaced with MASK if its key contains any of these keywords.
SENSITIVE_KEYWORDS = ("secret", "password", "passwd", "pwd", "token")
MASK = "******"

# An object-store bucket name: 3 to 63 allowed characters, not formatted as an IPv4 address.
BUCKET_NAME_PATTERN = r"(?![0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$)[a-z0-9.-]{3,63}"

INTEGER_PATTERN = r"[+-]?[0-9]+"
FLOAT_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
BASE64_PATTERN = r"[A-Za-z0-9+/]*+={0,2}"
URL_PASSWORD_PATTERN = r"\A([A-Za-z][A-Za-z0-9+.-]*://[^:/?#]*:)[^/?#]*@"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Avoids '$', which allows a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(ASCII_WHITESPACE))


def as_bool(text: Column) -> Column:
    """Parse a boolean, ignoring ASCII case. Null is treated as false."""
    trimmed = trim_whitespace(coalesce(text, lit("")))
    is_true = is_full_match(trimmed, "(?i)" + "|".join(TRUE_WORDS))
    is_false = is_full_match(trimmed, "(?i)" + "|".join(FALSE_WORDS))
    return when(is_true, True).when(is_false, False)


def as_int(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign."""
    trimmed = trim_whitespace(text)
    return when(is_full_match(trimmed, INTEGER_PATTERN), trimmed.try_cast("long"))


def as_float(text: Column) -> Column:
    """Parse a finite double from decimal or scientific notation."""
    trimmed = trim_whitespace(text)
    number = when(is_full_match(trimmed, FLOAT_PATTERN), trimmed.try_cast("double"))
    return when(F.abs(number) < float("inf"), number)


def as_list(text: Column) -> Column:
    """Parse a JSON array as ``array<string>``."""
    return when(trim_whitespace(text).startswith("["), from_json(text, "array<string>"))


def as_map(text: Column) -> Column:
    """Parse a JSON object as ``map<string,string>``."""
    return when(
        trim_whitespace(text).startswith("{"), from_json(text, "map<string,string>")
    )


def to_base64(text: Column) -> Column:
    """Base64-encode the UTF-8 bytes, removing the line breaks Spark adds to long output."""
    return replace(base64(text.cast("binary")), lit("\r\n"))


def from_base64(text: Column) -> Column:
    """Decode padded standard Base64, validating first because Spark skips invalid characters."""
    is_valid = is_full_match(text, BASE64_PATTERN) & (length(text) % 4 == 0)
    return unbase64(when(is_valid, text))


def mask_rule(key: Column, value: Column) -> Column:
    """Return the masking rule: 'key' (sensitive key), 'url' (password in a URL) or 'none'."""
    is_sensitive = key.rlike("(?i)" + "|".join(SENSITIVE_KEYWORDS))
    return (
        when(is_sensitive, "key")
        .when(value.rlike(URL_PASSWORD_PATTERN), "url")
        .otherwise("none")
    )


def mask_value(key: Column, value: Column) -> Column:
    """Mask the whole value if its key is sensitive; otherwise mask only a URL password."""
    password_masked = regexp_replace(value, URL_PASSWORD_PATTERN, f"$1{MASK}@")
    return when(mask_rule(key, value) == "key", MASK).otherwise(password_masked)


def is_bucket_name(name: Column) -> Column:
    """Return true for a valid bucket name and false otherwise, including for null."""
    return coalesce(is_full_match(name, BUCKET_NAME_PATTERN), lit(False))
