"""Text normalisation, tokenisation and word n-grams."""

import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_KEYWORD_LENGTH = 4

# The code points with the Unicode White_Space property.
WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODES))

# Java matches an enumerated character class with one table lookup, but tests ranges one by one.
_NOT_PLAIN_TEXT = f"[^{string.ascii_letters}{string.digits}{string.whitespace}]"


def coalesce_to_empty_array(texts: Column | str) -> Column:
    """Replace a null string array with an empty array."""
    return F.coalesce(texts, F.array().cast("array<string>"))


def trim_white_space(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_text(text: Column | str) -> Column:
    """Keep only ASCII letters, digits and whitespace, and lowercase the result.

    Accented characters are dropped rather than folded to ASCII.
    """
    return F.lower(F.regexp_replace(text, _NOT_PLAIN_TEXT, ""))


def body_or_title(body: Column, title: Column) -> Column:
    """Return the body, falling back to the title if the body is null or empty."""
    return F.when(F.octet_length(body) > 0, body).otherwise(title)


def words(text: Column | str, stop_words: Collection[str] = ()) -> Column:
    """Tokenise cleaned text in order and drop stop words. Null input returns an empty array."""
    return coalesce_to_empty_array(
        F.filter(F.split(text, r"\s+"), lambda word: ~word.isin("", *stop_words))
    )


def ngrams(tokens: Column, n: int) -> Column:
    """Return all n-grams of ``n`` consecutive tokens, each joined by single spaces."""

    def build_ngram(last_token: Column, start: Column) -> Column:
        return F.concat_ws(
            " ", *(tokens[start + offset] for offset in range(n - 1)), last_token
        )

    return F.transform(F.slice(tokens, n, F.size(tokens)), build_ngram)


def grams(tokens: Column) -> Column:
    """Return all unigrams, bigrams and trigrams."""
    return F.concat(tokens, ngrams(tokens, 2), ngrams(tokens, 3))


def distinct_ngrams(tokens: Column) -> Column:
    """Return the distinct unigrams, bigrams and trigrams."""
    return F.array_distinct(grams(tokens))


def filter_keywords(
    keywords: Column | str, generic_words: Collection[str] = ()
) -> Column:
    """Drop keywords that are too short, are all digits, or contain one of the generic words."""

    def is_valid_keyword(keyword: Column) -> Column:
        is_valid = (F.length(keyword) >= MIN_KEYWORD_LENGTH) & ~keyword.rlike(
            "^[0-9]+$"
        )
        if generic_words:
            is_valid &= ~F.arrays_overlap(
                F.split(keyword, " "), F.lit(list(generic_words))
            )
        return is_valid

    return F.filter(keywords, is_valid_keyword)
