"""Column expressions shared by the operators: text splitting and strict parsing."""

from sparkworks.functions.parsing import ascii_bigint, finite_double, split_fields
from sparkworks.functions.text import (
    BATCH_STOP_WORDS,
    SENTENCE_SPLIT_PATTERN,
    STREAM_STOP_WORDS,
    TITLE_DELIMITERS,
    TITLE_SPLIT_PATTERN,
    delimiter_pattern,
    has_visible,
    normalized_sentence_words,
    sentence_pieces,
    strip_control,
    title_words,
)

__all__ = [
    "ascii_bigint", "finite_double", "split_fields", "BATCH_STOP_WORDS",
    "SENTENCE_SPLIT_PATTERN", "STREAM_STOP_WORDS", "TITLE_DELIMITERS",
    "TITLE_SPLIT_PATTERN", "delimiter_pattern", "has_visible",
    "normalized_sentence_words", "sentence_pieces", "strip_control", "title_words",
]
