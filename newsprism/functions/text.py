"""Column expressions for the text stages.

Everything here is a built-in Spark expression, so it runs inside the JVM and
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum text length, in code points, for an article to be enriched (strictly more).
MIN_TEXT_LENGTH = 15

# Whitespace as the sentence rules understand it: space, tab, line feed, vertical
# tab, form feed and carriage return. The no-break space is not whitespace here.
WHITESPACE = " \t\n\u000b\f\r"
WS_CLASS = r"[ \t\n\x0B\f\r]"
NON_WS_CLASS = r"[^ \t\n\x0B\f\r]"

# The whitespace character after "." or "?", unless the text before it ends like "Dr."
# (ASCII capital, ASCII small letter, dot) or like "z.B." (word character, dot, word
# character, dot or question mark). Boundary patterns match the whitespace first and
# look back from there, so that all other characters are passed over at once.
_AFTER_SENTENCE = (
    rf"(?<=[.?]{WS_CLASS})(?<![A-Z][a-z][.]{WS_CLASS})(?<![A-Za-z0-9_][.][A-Za-z0-9_][.?]{WS_CLASS})"
)
SUMMARY_BOUNDARY = WS_CLASS + _AFTER_SENTENCE

# Boundaries of the sentences fed to the text stages: the summary boundaries, one
# whitespace character after "!", and every line feed or carriage return.
SENTENCE_BOUNDARY = rf"{WS_CLASS}(?:{_AFTER_SENTENCE}|(?<=!{WS_CLASS})|(?<=[\n\r]))"

# A token: a run of letters, marks and digits, where single hyphens join runs
# ("U-Bahn"), or any other single character that is neither whitespace nor a
# Unicode separator.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:-[\p{L}\p{M}\p{N}]+)*|[^\p{L}\p{M}\p{N}\p{Z} \t\n\x0B\f\r]"

# Characters a normalized token keeps: Unicode letters and combining marks.
NOT_LETTER_OR_MARK = r"[^\p{L}\p{M}]"

# Punctuation deleted from summary sentences before they are cut into words.
SUMMARY_DELETED_MARKS = "[,.!?;-]"


def char_count(text: Column | str) -> Column:
    """Length in Unicode code points, untrimmed."""
    return F.char_length(text)


def is_eligible(text: Column | str = "text") -> Column:
    """True when the text is not null and longer than the minimum length."""
    c = F.col(text) if isinstance(text, str) else text
    return c.isNotNull() & (F.char_length(c) > F.lit(MIN_TEXT_LENGTH))


def trim_whitespace(c: Column) -> Column:
    """Trim the sentence-rule whitespace (not the no-break space) from both ends."""
    return F.btrim(c, F.lit(WHITESPACE))


def sentence_pieces(text: Column) -> Column:
    """Trimmed, non-empty sentences of a text, as an array in text order."""
    pieces = F.split(text, SENTENCE_BOUNDARY, -1)
    return F.filter(F.transform(pieces, trim_whitespace), lambda s: s != F.lit(""))


def summary_pieces(text: Column) -> Column:
    """Raw summary pieces of a text, before the final empty piece is dropped."""
    return F.split(text, SUMMARY_BOUNDARY, -1)


def drop_final_empty(pieces: Column) -> Column:
    """Drop the last piece when it is empty (a text ending in ". ").

    Between two boundaries there is always at least one character, so only the
    last piece can be empty. `pieces` should be a column reference, so that the
    split is evaluated once.
    """
    n = F.size(pieces)
    return F.when((n > 0) & (F.element_at(pieces, -1) == F.lit("")), F.slice(pieces, 1, n - 1)).otherwise(pieces)


def token_array(sentence: Column) -> Column:
    """Tokens of a sentence, left to right."""
    return F.regexp_extract_all(sentence, F.lit(TOKEN_PATTERN), 0)


def token_count(text: Column | str) -> Column:
    """Tokens of a whole text. No token holds whitespace, so cutting sentences first would not change it."""
    return F.regexp_count(text, F.lit(TOKEN_PATTERN))


def normalize_token(token: Column) -> Column:
    """Keep only letters and marks; case is kept."""
    return F.regexp_replace(token, NOT_LETTER_OR_MARK, "")


def summary_words(sentence: Column, lower: bool = False) -> Column:
    """Words of a summary sentence after deleting , . ! ? ; and -; in lower case if `lower`."""
    stripped = F.regexp_replace(sentence, SUMMARY_DELETED_MARKS, "")
    return F.regexp_extract_all(F.lower(stripped) if lower else stripped, F.lit(NON_WS_CLASS + "+"), 0)


def lower_words(words: Column) -> Column:
    """Unicode lower case of every element of an array of strings."""
    return F.transform(words, F.lower)
