"""License detection using a positional index of rare words.

The index stores the positions of each template's words with the highest inverse document frequency
(IDF). Each indexed word in a document votes for a template start position. Alignments with at least
two votes are scored, and are accepted only if the template's key phrases are present.

The index size depends on the templates rather than the corpus, so it is embedded in the query plan
as a literal and the scan is a single projection of built-in functions.
"""

import math
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asklake.functions.evaluation import bind
from asklake.llm.corpus import text_or_empty
from asklake.llm.expressions import typed_literal, find_indices, with_struct_fields
from asklake.llm.license_templates import (
    FAMILY_PHRASES,
    LICENSE_WORD_PATTERN,
    TEMPLATES,
    LicenseTemplate,
)

# Index the rarer half of each template's words, but at least this many.
MIN_INDEXED_WORDS = 3
# Number of words a notice may extend beyond its template at either end.
SLACK_WORDS = 6

POSTINGS_TYPE = "map<string, array<struct<template int, position int>>>"
NOTICES_TYPE = (
    "array<struct<label string, length int, phrases array<string>, "
    "shares array<struct<word string, share double>>>>"
)


@dataclass(frozen=True)
class LicenseIndex:
    """License templates and the inverse document frequency of each of their words."""

    templates: Sequence[LicenseTemplate]
    idf: Mapping[str, float]

    def postings(self) -> dict[str, list[dict]]:
        """Map each indexed word to the templates and positions where it occurs."""
        postings = defaultdict(list)
        for template_id, template in enumerate(self.templates):
            ranked = sorted(
                set(template.words), key=lambda word: (-self.idf[word], word)
            )
            indexed = set(ranked[: max(MIN_INDEXED_WORDS, len(ranked) // 2)])
            # Every match contains the key phrases, so index their rarest words to catch reworded notices.
            for phrase in template.key_phrases:
                indexed.update([word for word in ranked if word in phrase.split()][:2])
            for position, word in enumerate(template.words):
                if word in indexed:
                    postings[word].append(
                        {"template": template_id, "position": position}
                    )
        return postings

    def notices(self) -> list[dict]:
        """Return each template's label, length, key phrases and normalized word weights."""
        notices = []
        for template in self.templates:
            weights = {word: self.idf[word] for word in template.words}
            total = sum(weights.values())
            notices.append(
                {
                    "label": template.label,
                    "length": len(template.words),
                    "phrases": [f" {phrase} " for phrase in template.key_phrases],
                    "shares": [
                        {"word": word, "share": weights[word] / total}
                        for word in weights
                    ],
                }
            )
        return notices


def build_license_index(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> LicenseIndex:
    """Compute the corpus IDF of each template word, collecting one row per word to the driver."""
    vocabulary = sorted({word for template in templates for word in template.words})
    matched_words = F.array_intersect(
        _tokenize(), typed_literal(vocabulary, "array<string>")
    )
    # Words are never empty, so an empty-string sentinel counts the documents in the same pass.
    occurrences = docs.select(
        F.explode(F.array_append(matched_words, "")).alias("word")
    )
    doc_freqs = dict(occurrences.groupBy("word").count().collect())
    n_docs = doc_freqs.get("", 0)
    idf = {
        word: math.log1p((n_docs + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }
    return LicenseIndex(templates, idf)


def find_licenses(
    docs: DataFrame, index: LicenseIndex, min_score: float = 0.6
) -> DataFrame:
    """Add ``n_words``, ``mentions`` and ``notices`` columns. Positions are zero-based word offsets.

    ``mentions`` lists ``label, start`` for each occurrence of a ``FAMILY_PHRASES`` entry. ``notices``
    lists ``label, start, score`` for each template match. The score is the IDF-weighted fraction of
    the template's words that matched, and must be at least ``min_score``. Case and ASCII
    punctuation are ignored.

    Each row is scanned independently and in full, so duplicate rows get the same results regardless
    of id. Null or empty text yields zero words and empty arrays. Existing columns with these names
    are replaced.
    """
    postings = index.postings()
    lookup_words = sorted(
        {*postings, *(phrase.split()[0] for phrase in FAMILY_PHRASES)}
    )

    def scan(words: Column) -> Column:
        def build_result(hits: Column) -> Column:
            candidates = _find_candidate_alignments(
                words, hits, typed_literal(postings, POSTINGS_TYPE)
            )
            notices = typed_literal(index.notices(), NOTICES_TYPE)

            def score_candidate(candidate: Column) -> Column:
                return bind(
                    notices[candidate["template"]],
                    partial(_score_alignment, words, candidate["start"]),
                )

            scored = F.transform(candidates, score_candidate)
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                _find_mentions(words, hits).alias("mentions"),
                F.filter(scored, lambda notice: notice["score"] >= min_score).alias(
                    "notices"
                ),
            )

        return bind(
            find_indices(words, lambda word: word.isin(lookup_words)), build_result
        )

    return with_struct_fields(docs, bind(_tokenize(), scan))


def _tokenize() -> Column:
    lowered = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(LICENSE_WORD_PATTERN), 0)


def _find_mentions(words: Column, hits: Column) -> Column:
    def match_phrase(position: Column) -> Column:
        labels = (
            F.when(
                F.slice(words, position + 1, len(phrase.split()))
                == F.lit(phrase.split()),
                label,
            )
            for phrase, label in FAMILY_PHRASES.items()
        )
        return F.struct(
            F.coalesce(*labels).alias("label"), position.cast("long").alias("start")
        )

    return F.filter(
        F.transform(hits, match_phrase), lambda mention: mention["label"].isNotNull()
    )


def _find_candidate_alignments(words: Column, hits: Column, postings: Column) -> Column:
    """Return the distinct ``start, template`` pairs with votes from at least two indexed words."""

    def get_votes(position: Column) -> Column:
        return F.transform(
            F.try_element_at(postings, words[position]),
            lambda posting: F.struct(
                (position - posting["position"]).alias("start"),
                posting["template"].alias("template"),
            ),
        )

    def find_repeated_votes(sorted_votes: Column) -> Column:
        def is_second_occurrence(vote: Column, i: Column) -> Column:
            return (vote == F.get(sorted_votes, i - 1)) & ~vote.eqNullSafe(
                F.get(sorted_votes, i - 2)
            )

        return F.filter(sorted_votes, is_second_occurrence)

    return bind(
        F.sort_array(F.flatten(F.array_compact(F.transform(hits, get_votes)))),
        find_repeated_votes,
    )


def _score_alignment(words: Column, start: Column, notice: Column) -> Column:
    """Return ``label, start, score`` for a template aligned at ``start``.

    The score is null if any key phrase is missing.
    """
    window_start = F.greatest(start - SLACK_WORDS, F.lit(0))

    def score_window(window: Column) -> Column:
        window_text = F.concat(F.lit(" "), F.array_join(window, " "), F.lit(" "))
        matched = F.filter(
            notice["shares"], lambda entry: F.array_contains(window, entry["word"])
        )
        score = F.aggregate(
            matched, F.lit(0.0), lambda total, entry: total + entry["share"]
        )
        has_phrases = F.forall(
            notice["phrases"], lambda phrase: F.contains(window_text, phrase)
        )
        return F.when(has_phrases, F.round(score, 6))

    window = F.slice(
        words, window_start + 1, start + notice["length"] + SLACK_WORDS - window_start
    )
    return F.struct(
        notice["label"].alias("label"),
        F.greatest(start, F.lit(0)).cast("long").alias("start"),
        bind(window, score_window).alias("score"),
    )
