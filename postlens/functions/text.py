"""Tokenization expressions for post text. The three variants differ intentionally.

* *Words* are unnormalized and used for word counts.
* *Tokens* are the model inputs.
* *Terms* are non-empty tokens, used for language analysis.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regexes, \s matches the space and U+0009 to U+000D, but not no-break or ideographic spaces.
_SEPARATOR = r"\s"
_SEPARATORS = " \t\n\v\f\r"
_BLANK = r"\A\s*+\z"
_HASHTAG = r"(?<!\S)#[\p{L}\p{M}\p{N}_]+"
_TAG_OR_LINK = r"(?<!\S)(?:[#@]|\S*?://)\S*+"


def lower_case(text: str | Column) -> Column:
    """Lowercase text with the locale-independent Unicode root collation. Plain ``lower`` uses the executor's locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def is_blank(text: str) -> Column:
    """Return true if the text is empty or contains only ASCII whitespace. Null input returns null."""
    return F.col(text).rlike(_BLANK)


def words(text: str = "text") -> Column:
    """Split text on single spaces, preserving case, punctuation and empty strings. Null input returns null."""
    return F.split(text, " ")


def tokens(text: str = "text") -> Column:
    """Lowercase text and split it on ASCII whitespace, dropping trailing empty tokens.

    Matches ``pyspark.ml.feature.Tokenizer``, except that null text is treated as empty instead of
    raising an error. Empty text yields one empty token, and whitespace-only text yields none.
    """
    non_null_text = F.coalesce(text, F.lit(""))
    token_array = F.split(
        F.rtrim(lower_case(non_null_text), F.lit(_SEPARATORS)), _SEPARATOR
    )
    return F.when((F.col(text) != "") & is_blank(text), F.array()).otherwise(
        token_array
    )


def terms(text: str = "text") -> Column:
    """Lowercase text and split it on ASCII whitespace, dropping all empty tokens. Null input returns null."""
    return F.array_remove(F.split(lower_case(text), _SEPARATOR), "")


def distinct_terms(text: str = "text") -> Column:
    """Return the distinct terms in the text."""
    return F.array_distinct(terms(text))


def hashtags(text: str = "text") -> Column:
    """Extract distinct hashtags, defined as a '#' at the start of a term followed by word characters."""
    matches = F.regexp_extract_all(lower_case(text), F.lit(_HASHTAG), 0)
    return F.when(F.col(text).contains("#"), F.array_distinct(matches))


def letters(text: str = "text") -> Column:
    """Extract all letters outside hashtags, mentions and links. Null input returns null."""
    return F.regexp_extract_all(
        F.regexp_replace(text, _TAG_OR_LINK, ""), F.lit(r"\p{L}"), 0
    )


def script_of(char_col: str) -> Column:
    """Return a character's Unicode script name. Aggregate by character first, as each call uses Java reflection."""
    return F.initcap(
        F.java_method(
            F.lit("java.lang.Character$UnicodeScript"), F.lit("of"), F.ascii(char_col)
        )
    )


def adjacent_pairs(array_col: str) -> Column:
    """Return consecutive element pairs (bigrams) as an array of two-field structs."""
    n_pairs = F.greatest(F.size(array_col) - 1, F.lit(0))
    return F.arrays_zip(F.slice(array_col, 1, n_pairs), F.slice(array_col, 2, n_pairs))
