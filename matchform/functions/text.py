"""String expressions for names, page markup and Windows-1252 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space: spaces, tabs, line breaks, U+00A0 and the like.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def utrim(c: Column) -> Column:
    """Remove Unicode white space at both ends; ``trim`` leaves tabs and U+00A0."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def starts_with_word(c: Column) -> Column:
    """True when the first character is a Unicode letter, digit or underscore."""
    return c.rlike(r"(?U)^\w")


def strip_tags(c: Column) -> Column:
    """Remove every markup tag, keeping the text between tags as written."""
    return F.when(c.contains("<"), F.regexp_replace(c, r"<[^>]*>", "")).otherwise(c)


# Character references that are decoded, and the code points of the named ones
_REFERENCE = r"&(#0*[0-9]{1,7}|#[xX]0*[0-9A-Fa-f]{1,6}|lt|gt|quot|nbsp|amp);"
_NAMED = {"lt": 0x3C, "gt": 0x3E, "quot": 0x22, "nbsp": 0xA0, "amp": 0x26}


def _decode_first(piece: Column) -> Column:
    """``piece`` with the reference at its start decoded; one that names no character stays."""
    name = F.regexp_extract(piece, "^" + _REFERENCE, 1)
    code = F.when(name.rlike("^#[xX]"), F.conv(F.substring(name, 3, 99), 16, 10)).when(
        name.startswith("#"), F.substring(name, 2, 99))
    for known, point in _NAMED.items():
        code = code.when(name == known, F.lit(str(point)))
    code = code.cast("int")
    is_character = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    return F.when(is_character, F.concat(char, F.regexp_replace(piece, "^&[^;]*;", ""))).otherwise(piece)


def decode_entities(c: Column) -> Column:
    """Decode ``&lt;``, ``&gt;``, ``&quot;``, ``&nbsp;`` (as U+00A0), ``&amp;`` and numeric references.

    One pass from left to right, so what a reference yields is not read again:
    ``&amp;lt;`` gives ``&lt;``.
    """
    pieces = F.split(c, f"(?={_REFERENCE})")
    out = F.array_join(F.transform(pieces, _decode_first), "")
    return F.when(c.contains("&"), out).otherwise(c)


def markup_text(c: Column) -> Column:
    """Text of a markup fragment: tags removed, entities decoded, spaces kept."""
    return decode_entities(strip_tags(c))


# Windows-1252 assigns printable characters to bytes 0x80-0x9F, where
# ISO-8859-1 has control codes. These are the 27 assigned bytes and their
# characters, in byte order (0x81, 0x8D, 0x8F, 0x90 and 0x9D are unassigned).
_CP1252_BYTES = (
    "\u0080\u0082\u0083\u0084\u0085\u0086\u0087\u0088\u0089\u008a\u008b\u008c\u008e"
    "\u0091\u0092\u0093\u0094\u0095\u0096\u0097\u0098\u0099\u009a\u009b\u009c\u009e\u009f"
)
_CP1252_CHARS = (
    "€‚ƒ„…†‡ˆ‰Š‹ŒŽ"
    "‘’“”•–—˜™š›œžŸ"
)


def decode_cp1252(binary: Column) -> Column:
    """Decode Windows-1252 bytes to text without a Python round trip.

    ISO-8859-1 maps every byte to the code point of the same number, so
    decoding with it and translating the 27 bytes where Windows-1252 differs
    gives the Windows-1252 text (Spark rejects that charset name by default).
    """
    return F.translate(F.decode(binary, "ISO-8859-1"), _CP1252_BYTES, _CP1252_CHARS)
