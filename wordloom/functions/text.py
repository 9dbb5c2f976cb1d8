"""Column expressions for text: decoding, lines, words, tokens and trims.

Everything here is a built-in Spark SQL expression, so it runs inside the
JVM's generated code with no Python in the hot path.

Word splitting follows the rules of a Java ``Pattern.split`` on one
separator character:

- an empty string gives one empty word ``[""]``;
- trailing separators give nothing, so a string of only separators gives ``[]``;
- leading and doubled separators give empty words.

``F.split`` alone keeps trailing empty words, so the trailing run is removed
first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's ``\s`` class: space, tab, LF, VT, FF and CR.  No-break spaces and
# other Unicode spaces do not separate tokens.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"

# Line ends of a line reader: CRLF, CR or LF.
LINE_BREAK = r"\r\n|\r|\n"

# Characters U+0000 to U+0020, removed from both ends by a whole-file trim.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(raw: Column | str) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(_col(raw).cast("string"))


def has_invalid_utf8(raw: Column | str) -> Column:
    """True when the bytes are not valid UTF-8."""
    return ~F.is_valid_utf8(_col(raw).cast("string"))


def split_lines(text: Column | str) -> Column:
    """Lines of a text as a line reader presents them.

    Breaks at CRLF, CR or LF; a final line break adds no empty line; an empty
    text has no lines; a text of only a line break has one empty line.
    """
    t = _col(text)
    body = F.regexp_replace(t, rf"(?:{LINE_BREAK})\z", "")
    return F.when(t.isNull(), F.lit(None)).when(
        F.length(t) == 0, F.array().cast("array<string>")
    ).otherwise(F.split(body, LINE_BREAK, -1))


def split_on_space(line: Column | str) -> Column:
    """Words of one line at each single space U+0020 (see module doc)."""
    s = _col(line)
    kept = F.rtrim(s)  # rtrim without a character set removes only U+0020
    return (
        F.when(s.isNull(), F.lit(None))
        .when(s == "", F.array(F.lit("")))
        .when(kept == "", F.array().cast("array<string>"))
        .otherwise(F.split(kept, " ", -1))
    )


def split_on_whitespace(text: Column | str) -> Column:
    """Tokens at each single whitespace character (see ``WHITESPACE_CLASS``)."""
    s = _col(text)
    kept = F.regexp_replace(s, rf"(?<!{WHITESPACE_CLASS}){WHITESPACE_CLASS}+\z", "")
    return (
        F.when(s.isNull(), F.lit(None))
        .when(s == "", F.array(F.lit("")))
        .when(kept == "", F.array().cast("array<string>"))
        .otherwise(F.split(kept, WHITESPACE_CLASS, -1))
    )


def lowercase(text: Column | str) -> Column:
    """Locale-independent Unicode lower-casing (Spark's ICU root mapping)."""
    return F.lower(_col(text))


def tokenize(text: Column | str) -> Column:
    """Lower-case, then split at each whitespace character."""
    return split_on_whitespace(lowercase(text))


def trim_control(text: Column | str) -> Column:
    """Remove U+0000..U+0020 from both ends, as Java's ``String.trim``."""
    return F.btrim(_col(text), F.lit(CONTROL_AND_SPACE))


def base_name(path: Column | str) -> Column:
    """Last segment of a path, extension kept, exactly as written."""
    return F.substring_index(_col(path), "/", -1)


def count_words_in_lines(lines: Column | str) -> Column:
    """Number of single-space words over an array of lines, within the row."""
    return F.aggregate(
        _col(lines), F.lit(0).cast("long"), lambda acc, ln: acc + F.size(split_on_space(ln))
    )


def count_empty_words_in_lines(lines: Column | str) -> Column:
    """Number of empty single-space words over an array of lines."""
    return F.aggregate(
        _col(lines),
        F.lit(0).cast("long"),
        lambda acc, ln: acc + F.size(F.filter(split_on_space(ln), lambda w: w == "")),
    )
