import hashlib
import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from asklake.llm import anchors, queries
from asklake.llm.substring_dedup import remove_repeated_passages
from asklake.llm.suffix_array import compute_lcp_array, sort_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    documents,
    generate_prose,
    run_query_on_texts,
    words_of,
)

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=80
).map(bytes)


def brute_force(texts: list, window: int) -> list[tuple[int, list, bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    ngrams_by_doc = [
        [raw[pos : pos + window] for pos in range(len(raw) - window + 1)]
        for raw in encoded_texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = []
    for data, ngrams in zip(encoded_texts, ngrams_by_doc):
        is_removed = np.zeros(len(data), bool)
        for pos, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                is_removed[pos : pos + window] = True
        boundaries = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
        kept_bytes = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        results.append(
            (len(data), list(zip(boundaries[::2], boundaries[1::2])), kept_bytes)
        )
    return results


def count_words_in_repeats(texts: list, ngram_size: int) -> list[int]:
    ngrams_by_doc = [
        list(zip(*(words[i:] for i in range(ngram_size))))
        for words in map(words_of, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        len(
            {
                pos + i
                for pos, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for i in range(ngram_size)
            }
        )
        for ngrams in ngrams_by_doc
    ]


@given(SMALL_ALPHABET_BYTES, st.sampled_from([1, 3, 100]))
def test_suffix_array_is_sorted_and_lcp_array_is_correct(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = sort_suffixes(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def test_anchor_runs_cover_each_window_once_and_equal_windows_share_anchor(monkeypatch):
    monkeypatch.setattr(anchors, "WINDOWS_AT_ONCE", 37)
    rng = random.Random(0)
    texts = [bytes(rng.choices(b"aab", k=rng.randrange(70))) for _ in range(60)] + [
        b"a" * 99
    ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    covered_windows, anchor_by_ngram = [], {}
    for batch in anchors.find_anchor_runs(data, offsets, 9, 3):
        for row, start, num_windows, anchor, is_periodic in zip(*batch):
            ngrams = [
                texts[row][pos : pos + 9] for pos in range(start, start + num_windows)
            ]
            assert all(
                anchor_by_ngram.setdefault(ngram, anchor) == anchor for ngram in ngrams
            )
            assert num_windows <= 9 and (is_periodic or len(set(ngrams)) == num_windows)
            covered_windows += [(row, pos) for pos in range(start, start + num_windows)]
    assert covered_windows == [
        (row, pos) for row, text in enumerate(texts) for pos in range(len(text) - 8)
    ]


def test_repeated_passages_report_matches_brute_force(spark, tmp_path):
    passage = generate_prose(0, 90)
    ascii_text = "".join(random.Random(0).choices("abcdefgh", k=1_200))
    texts = [
        f"{generate_prose(i, i)} {passage} {generate_prose(-i - 100, 30)}"
        for i in range(1, 40)
    ]
    texts += [
        f"<{ascii_text[:400]}>",
        f"[{ascii_text[:400]}]",
        f"<{ascii_text[400:799]}>",
        f"[{ascii_text[400:799]}]",
    ]
    texts += [
        ascii_text[800:],
        ascii_text[800:1_000],
        ascii_text[1_000:],
        "x" * 400,
        "y" * 401,
        "字é" * 900,
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_prose(50, 20_000)} {generate_prose(50, 70)}",
    ]
    result_df = queries.repeated_passages(
        spark, write_data_folder(documents(spark, texts), tmp_path)
    )
    assert [row[1:] for row in sorted(result_df.collect())] == [
        (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            num_words,
        )
        for (size, spans, kept_bytes), num_words in zip(
            brute_force(texts, 400), count_words_in_repeats(texts, 51)
        )
    ]


def test_reports_passage_over_50_words_even_if_too_short_to_remove(spark, tmp_path):
    over_limit = [f"a{i}" for i in range(51)]
    at_limit = [f"b{i}" for i in range(50)]
    passages = [
        " ".join(over_limit),
        " \n".join(over_limit),
        " ".join(at_limit),
        " ".join(at_limit),
        "",
    ]
    texts = [
        f"{generate_prose(i, 60)} <{i} {passage} {i}>"
        for i, passage in enumerate(passages)
    ]
    texts += [" ".join(over_limit[:25]), " ".join(over_limit[25:])]
    rows = run_query_on_texts(spark, queries.repeated_passages, texts, tmp_path)
    assert [row.n_passage_words for row in rows] == [51, 51, 0, 0, 0, 0, 0]
    assert [row.n_removed for row in rows] == [0] * len(texts)


def test_word_counts_are_exact_when_anchors_are_split(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(40))) for _ in range(100)]
    texts += [
        f"{generate_prose(1, 6)} {i} {generate_prose(2, 7)}" for i in range(300)
    ] + ["z " * 6, "y " * 7]
    result_df = remove_repeated_passages(
        documents(spark, texts), lane_excerpts=32, passage_words=6
    )
    assert [
        row.n_passage_words for row in sorted(result_df.collect())
    ] == count_words_in_repeats(texts, 6)


@pytest.mark.parametrize("lane_excerpts", [8, 10_000])
def test_splitting_skewed_anchors_does_not_change_results(spark, lane_excerpts):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)]
    texts += [f"{i % 70} the one common passage {rng.randrange(99)}" for i in range(80)]
    result_df = remove_repeated_passages(documents(spark, texts), 14, lane_excerpts)
    assert [row[5:] for row in sorted(result_df.collect())] == brute_force(texts, 14)


def test_removes_text_of_duplicate_rows_but_not_rows_sharing_only_an_id(spark):
    texts = [
        generate_prose(1, 99),
        generate_prose(1, 99),
        generate_prose(2, 99),
        generate_prose(3, 99),
        generate_prose(4, 99),
    ]
    rows = remove_repeated_passages(
        documents(spark, texts, [1, 1, 1, None, None])
    ).collect()
    assert sorted(row.kept_bytes.decode() for row in rows) == sorted(
        ["", "", *texts[2:]]
    )
