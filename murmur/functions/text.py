"""Tokenisers and text cleaners as Spark ``Column`` expressions.

The jobs use five different tokenisers on purpose; each gives different words and serves one
family of results. All of them are built-in regex and higher-order array functions, so they run
inside the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.split() treats as whitespace: ASCII whitespace, the four information
# separators, NEL, NBSP and the Unicode space separators, line and paragraph separators.
WHITESPACE = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c\\x1d\\x1e\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]+"
)

# ASCII punctuation (the POSIX class) and the cent sign: deleted before word tokenising.
PUNCTUATION = "[\\p{Punct}¢]"

# A kept word of the strict tokeniser: ASCII letters and digits with at least one letter.
ASCII_WORD = "^[0-9]*[a-z][a-z0-9]*$"

# Whole non-ASCII runs and whole digit runs between Unicode word boundaries.
LOOSE_DROP = "(?U)\\b[^\\x00-\\x7F]+\\b|\\b\\d+\\b"

# Everything except ASCII letters and ASCII whitespace (space, \t, \n, \x0b, \x0c, \r).
NON_LETTER = "[^A-Za-z \\t\\n\\x0b\\x0c\\r]"

# Tweet tokeniser: links, emoticons, hashtags and handles, words with inner ' or -, then any
# other single non-space character; first alternative wins at each position.
TWEET_TOKEN = "(?U)https?://\\S+|[:;=]-?[()DPp]|[#@]\\w+|\\w+(?:['-]\\w+)*|\\S"

# Line breaks that end a stream record.
LINE_BREAK = "\\r\\n|\\r|\\n"


def _empty() -> Column:
    return F.array().cast("array<string>")


def split_whitespace(c: Column) -> Column:
    """Words between runs of whitespace, empty strings dropped; null gives an empty list."""
    parts = F.split(c, WHITESPACE)
    return F.coalesce(F.filter(parts, lambda x: x != ""), _empty())


def strip_punctuation(c: Column) -> Column:
    """`.` becomes a space; ASCII punctuation and `¢` are deleted; then lower-case."""
    return F.lower(F.regexp_replace(F.translate(c, ".", " "), PUNCTUATION, ""))


def ascii_tokens(c: Column) -> Column:
    """Strict words of a tip: ASCII letters and digits with a letter, in text order."""
    return F.filter(split_whitespace(strip_punctuation(c)), lambda x: x.rlike(ASCII_WORD))


def loose_tokens(c: Column) -> Column:
    """Loose words of a tip: accented words kept, whole digit and non-ASCII runs removed."""
    return split_whitespace(F.regexp_replace(strip_punctuation(c), LOOSE_DROP, " "))


def ngrams(tokens: Column, n: int) -> Column:
    """Runs of ``n`` consecutive tokens joined by one space; max(0, w - n + 1) of them.

    Pass a column reference, not a tokeniser expression: the lambda reads ``tokens`` once per
    position, and an expression there would be evaluated again each time.
    """
    if n == 1:
        return tokens
    size = F.size(tokens)
    grams = F.transform(F.sequence(F.lit(1), size - (n - 1)),
                        lambda i: F.array_join(F.slice(tokens, i, n), " "))
    return F.when(size >= n, grams).otherwise(_empty())


def letters_only(c: Column) -> Column:
    """Keep only ASCII letters and ASCII whitespace, then lower-case (`café` gives `caf`)."""
    return F.lower(F.regexp_replace(c, NON_LETTER, ""))


def letter_runs(cleaned: Column) -> Column:
    """Maximal runs of letters of a cleaned text."""
    return F.coalesce(F.regexp_extract_all(cleaned, F.lit("[a-z]+"), 0), _empty())


def tweet_tokens(c: Column) -> Column:
    """Tweet tokens in order, case kept: links, emoticons, #tags, @handles, words, symbols."""
    return F.coalesce(F.regexp_extract_all(c, F.lit(TWEET_TOKEN), 0), _empty())


def text_lines(c: Column) -> Column:
    """Lines of a text split at CRLF, CR or LF; empty lines (also a trailing one) are kept."""
    return F.split(c, LINE_BREAK)


def space_tokens(c: Column) -> Column:
    """Tokens of a record split on single spaces only, as the hashtag counters see them."""
    return F.split(c, " ")


def open_hashtags(c: Column) -> Column:
    """Tokens containing `#` anywhere, case and glued punctuation kept (`a#b` counts)."""
    return F.filter(space_tokens(c), lambda x: x.contains("#"))


def word_hashtags(c: Column) -> Column:
    """Whitespace tokens starting with `#` and longer than one character, lower-cased."""
    return F.transform(
        F.filter(split_whitespace(c), lambda x: x.startswith("#") & (F.length(x) > 1)),
        lambda x: F.lower(x))
