"""Column expressions for splitting and normalising text.

All of these are built-in Spark expressions (``split``, ``transform``,
``filter``, ``lower``, ``regexp_replace``), so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title delimiters: space, tab, CR, LF and , ; . ? ! - : @ [ ] ( ) { } _ * /
# A run of them separates two words; digits, apostrophes, `|` and `&` stay.
TITLE_DELIMITERS = " \t\r\n,;.?!-:@[](){}_*/"
TITLE_SPLIT_PATTERN = r"[ \t\r\n,;.?!\-:@\[\](){}_*/]+"

# Sentence splitter of the stream jobs: ASCII whitespace, digits and
# ~`!@#$%^&*()+=_:;'",.<>?/\[]{}.  Hyphen and `|` do not split.
SENTENCE_SPLIT_PATTERN = r"""[ \t\n\x0B\f\r0-9~`!@#$%^&*()+=_:;'",.<>?/\\\[\]{}]+"""

# Runs of ASCII whitespace (space, tab, LF, VT, FF, CR) in adjacency lines.
ASCII_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]+"

# Characters up to U+0020, the set a Java-style trim removes.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"
_VISIBLE_CHAR = r"[^\x00-\x20]"

# The built-in English stop list of the batch word jobs, 127 words, in order.
BATCH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can",
    "will", "just", "don", "should", "now",
)

# The common words the stream normaliser drops, 51 entries in order; the lone
# space can never match a split piece.
STREAM_STOP_WORDS = (
    "the", "be", "a", "an", "and", "of", "to", "in", "am", "is", "are", "at", "not", "that",
    "have", "i", "it", "for", "on", "with", "he", "she", "as", "you", "do", "this", "but",
    "his", "by", "from", "they", "we", "her", "or", "will", "my", "one", "all", "s", "if",
    "any", "our", "may", "your", "these", "d", " ", "me", "so", "what", "him",
)


def delimiter_pattern(delimiters: str | Iterable[str]) -> str:
    """Regex matching a run of any of the given characters.

    Each character is written as a ``\\x{...}`` code point, so characters that
    are special inside a character class (``]``, ``^``, ``-``, ``\\``, ``&``)
    need no escaping.
    """
    chars = sorted(set("".join(delimiters)))
    if not chars:
        raise ValueError("the delimiter set is empty")
    return "[" + "".join(f"\\x{{{ord(c):X}}}" for c in chars) + "]+"


def strip_control(col: Column) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.regexp_replace(col, _EDGE_CONTROL, "")


def has_visible(col: Column) -> Column:
    """True when the text holds a character above U+0020 (NULL stays NULL)."""
    return col.rlike(_VISIBLE_CHAR)


def title_words(text: Column, pattern: str = TITLE_SPLIT_PATTERN,
                stop_words: Iterable[str] | None = BATCH_STOP_WORDS) -> Column:
    """Array of normalised words of a title.

    Split on runs of delimiters, lower-case, strip control characters, drop
    empty pieces and, when a literal list is given, drop stop words.  NULL text
    gives NULL, which ``explode`` turns into no rows.
    """
    words = F.transform(F.split(text, pattern), lambda p: strip_control(F.lower(p)))
    if stop_words:
        stops = sorted(set(stop_words))
        return F.filter(words, lambda w: (w != F.lit("")) & ~w.isin(stops))
    return F.filter(words, lambda w: w != F.lit(""))


def sentence_pieces(text: Column) -> Column:
    """Array of the non-empty pieces of a sentence, case kept."""
    return F.filter(F.split(text, SENTENCE_SPLIT_PATTERN), lambda p: p != F.lit(""))


def normalized_sentence_words(text: Column,
                              stop_words: Iterable[str] = STREAM_STOP_WORDS) -> Column:
    """Lower-cased sentence pieces less the stream stop words (no trimming)."""
    stops = sorted(set(stop_words))
    lowered = F.transform(sentence_pieces(text), lambda p: F.lower(p))
    return F.filter(lowered, lambda w: ~w.isin(stops))
