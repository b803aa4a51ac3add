"""Base64 and UTF-8 expressions.

Spark's ``base64`` wraps lines at 76 characters and ``unbase64`` tolerates
spaces, so the alphabet and layout are checked with regular expressions first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Looks like Base64: only the alphabet and '=', length a multiple of four.
LOOKS_BASE64 = r"^[A-Za-z0-9+/=]+\z"
# Valid standard Base64: groups of four, then an optional final group with correct or absent padding.
VALID_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?\z"
# Characters outside printable ASCII (U+0020 to U+007E).
NON_PRINTABLE = r"[^\x{20}-\x{7E}]"


def utf8_text(b: Column) -> Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(b.cast("string"))


def base64_encode(text: Column) -> Column:
    """Standard Base64 of the text's UTF-8 bytes on one line."""
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), r"[\r\n]", "")


def looks_base64(text: Column) -> Column:
    """Non-empty, length a multiple of four, every character in the Base64 alphabet or '='."""
    return F.coalesce(
        (F.length(text) > 0) & (F.length(text) % 4 == 0) & text.rlike(LOOKS_BASE64), F.lit(False))


def is_valid_base64(text: Column) -> Column:
    """Standard alphabet, no line breaks or spaces, '=' padding absent or correct and only at the end."""
    return F.coalesce(text.rlike(VALID_BASE64), F.lit(False))


def base64_decode_text(text: Column) -> Column:
    """Decoded UTF-8 text of valid Base64, else null."""
    return F.when(is_valid_base64(text), utf8_text(F.unbase64(text)))


def decode_or_pass(text: Column) -> Column:
    """Decoded text when the value is valid Base64, else the value unchanged."""
    return F.when(is_valid_base64(text), utf8_text(F.unbase64(text))).otherwise(text)


def printable_payload(text: Column) -> Column:
    """Printable ASCII of a Base64-looking value ('' if it fails to decode); others pass through."""
    decoded = F.regexp_replace(utf8_text(F.unbase64(text)), NON_PRINTABLE, "")
    return (F.when(looks_base64(text) & is_valid_base64(text), decoded)
            .when(looks_base64(text), F.lit(""))
            .otherwise(text))
