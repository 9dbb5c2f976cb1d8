"""Column expressions shared by every job."""

from wordloom.functions.text import (
    base_name,
    count_empty_words_in_lines,
    count_words_in_lines,
    decode_utf8,
    has_invalid_utf8,
    lowercase,
    split_lines,
    split_on_space,
    split_on_whitespace,
    tokenize,
    trim_control,
)
from wordloom.functions.vectors import sparse_entries, vector_element

__all__ = [
    "base_name",
    "count_empty_words_in_lines",
    "count_words_in_lines",
    "decode_utf8",
    "has_invalid_utf8",
    "lowercase",
    "sparse_entries",
    "split_lines",
    "split_on_space",
    "split_on_whitespace",
    "tokenize",
    "trim_control",
    "vector_element",
]
