"""Tokenization and n-gram extraction for free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_LETTER_CHAR_CLASS = r"\p{L}\p{M}"


def words(text: Column) -> Column:
    """Tokenize text into lowercase sequences of letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{_LETTER_CHAR_CLASS}]+"), 0)


def phrases(text: Column, stop_words: Sequence[str]) -> Column:
    """Extract distinct n-grams of one to three words that neither start nor end with a stop word.

    N-grams never span punctuation, numbers or line breaks.
    """
    delimited_text = F.regexp_replace(
        F.lower(text), f"[^{_LETTER_CHAR_CLASS} ]+", " . "
    )
    wrapped_tokens = F.array(F.split(F.trim(delimited_text), " +"))

    def is_content_word(token: Column) -> Column:
        return (F.length(token) > 1) & ~token.isin(*stop_words)

    def get_ngrams_at(tokens: Column, first: Column, index: Column) -> Column:
        second = F.get(tokens, index + 1)
        third = F.get(tokens, index + 2)
        bigram = F.when(is_content_word(second), F.concat_ws(" ", first, second))
        trigram = F.when(
            (second != ".") & is_content_word(third),
            F.concat_ws(" ", first, second, third),
        )
        return F.when(
            is_content_word(first), F.array(first, bigram, trigram)
        ).otherwise(F.array())

    # The outer transform runs once to bind the token array to a lambda variable, so the text is only split once.
    ngrams = F.transform(
        wrapped_tokens,
        lambda tokens: F.flatten(
            F.transform(tokens, lambda t, i: get_ngrams_at(tokens, t, i))
        ),
    )
    return F.array_distinct(F.array_compact(F.get(ngrams, 0)))
