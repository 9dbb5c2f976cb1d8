"""Small exact cases for the line, word, token, trim and name rules."""

from __future__ import annotations
from wordloom.functions.text import (
    base_name,
    decode_utf8,
    split_lines,
    split_on_space,
    tokenize,
    trim_control,
)


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_split_on_space_edge_cases(spark):
    cases = {
        "": [""],
        " ": [],
        "   ": [],
        " a  B ": ["", "a", "", "B"],
        "a\tb": ["a\tb"],
        "Red fox red fox ": ["Red", "fox", "red", "fox"],
        "  red fox,": ["", "", "red", "fox,"],
    }
    for text, want in cases.items():
        assert _one(spark, split_on_space("s"), text) == want, repr(text)
    assert _one(spark, split_on_space("s"), None) is None


def test_tokenize_matches_whitespace_rules(spark):
    cases = {
        "a\tb": ["a", "b"],
        " a  B ": ["", "a", "", "b"],
        "Hi, there!": ["hi,", "there!"],
        "a \nb": ["a", "", "b"],
        "": [""],
        " \t\n": [],
        "x y": ["x y"],
        "İ": ["i̇"],
    }
    for text, want in cases.items():
        assert _one(spark, tokenize("s"), text) == want, repr(text)


def test_split_lines(spark):
    cases = {
        "": [],
        "\n": [""],
        "a": ["a"],
        "a\n": ["a"],
        "a\r\nb\rc\nd": ["a", "b", "c", "d"],
        "a\n\n": ["a", ""],
        "a\r\n": ["a"],
    }
    for text, want in cases.items():
        assert _one(spark, split_lines("s"), text) == want, repr(text)


def test_trim_and_decode(spark):
    assert _one(spark, trim_control("s"), " \na\n ") == "a"
    assert _one(spark, trim_control("s"), " a ") == " a "
    assert _one(spark, trim_control("s"), "\x00\x01 a b\x1f") == "a b"
    bad = bytearray(b"ab\xffc\xe2\x82")
    got = _one(spark, decode_utf8("b"), bad, "b binary")
    assert got == bytes(bad).decode("utf-8", "replace")


def test_base_name_keeps_literal_characters(spark):
    path = "file:/data/x/batch-001/a b+c%é.txt"
    assert _one(spark, base_name("s"), path) == "a b+c%é.txt"


def test_lowercase_follows_unicode_default_mapping(spark):
    from wordloom.functions.text import lowercase

    cases = ["İstanbul", "ΟΔΟΣ", "ΣΑΣ ΟΔΟΣ.", "ÀÉÎ", "Straße", "ǅ", "🙂 ABC", "Ⅻ", None]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r.l for r in df.select(lowercase("s").alias("l")).collect()]
    assert got == [c.lower() if c is not None else None for c in cases]
