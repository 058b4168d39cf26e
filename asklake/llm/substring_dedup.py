"""Exact substring deduplication using suffix arrays (based on Lee et al., 2022).

A single suffix array would be many times larger than the corpus, so it is partitioned by content.
Identical windows always have the same anchor, and windows with the same anchor are shuffled to the
same task as text excerpts. Excerpts with a unique anchor are filtered out first. Each task runs a
two-stage suffix sort and finds duplicates from the longest common prefix (LCP) array.

Hot anchors are salted (the ``lane`` column). Each salt bucket finds its own duplicates and forwards
one copy of each window to the next round, where longer anchors partition the excerpts more finely.
Hashes are used only for partitioning; matching compares bytes, so the result is exact.

To find passages by word count, the same search runs on texts in which each word has been replaced
by a fixed-length hash.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asklake.functions.hashing import lane
from asklake.llm.anchors import AnchorRuns, find_anchor_runs
from asklake.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    iter_chunk_bounds,
    concat_ranges,
    split_bytes,
    rebatch_by_group,
)
from asklake.llm.corpus import text_or_empty
from asklake.llm.expressions import flatten_row_and_result
from asklake.llm.shingles import mix
from asklake.llm.suffix_array import compute_lcp_array, leading_bytes, sort_suffixes
from asklake.operators.skew import join_summary
from asklake.runtime.scratch import materialize, materialize_result
from asklake.runtime.session import get_parallelism

EXCERPTS_PER_SALT = 1_024
BLOCK_BYTES = 512 * 1024
ROWS_PER_BATCH = 8_192
WORD_HASH_BYTES = 5
# Anchor length as a fraction of the window in the first rounds. Later rounds use the full window.
ANCHOR_FRACTIONS = (0.32, 0.92)

# A passage is identified by its document key and its start offset within the document.
DOCUMENT_KEY = ["id_hash", "text_hash"]
PASSAGE_KEY = [*DOCUMENT_KEY, "offset"]
PASSAGE_FIELDS = "id_hash long, text_hash long, offset long"
CUT_RESULT_TYPE = "struct<n_bytes long, removed array<struct<start long, end long>>, kept_bytes binary>"
SPAN_LIST_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 400,
    lane_excerpts: int = EXCERPTS_PER_SALT,
    passage_words: int | None = None,
) -> DataFrame:
    """Deduplicate the UTF-8 bytes of ``text``, adding ``n_bytes``, ``removed`` and ``kept_bytes``.

    A byte is removed if it is part of a ``window``-byte substring that also occurs at another
    position, in the same or a different text. All occurrences are removed. ``removed`` lists the
    ``start, end`` of the merged spans. ``kept_bytes`` is binary because a span boundary may fall
    inside a multi-byte character.

    If ``passage_words`` is set, a second search adds ``n_passage_words``: the number of words
    covered by a repeated sequence of that many words, ignoring whitespace differences. This reports
    passages too short in bytes to be removed and does not affect what is removed.

    Every row is a separate document, with or without an id, so duplicate rows match each other.
    Null text is treated as empty, and text shorter than the window is kept intact. Existing columns
    with the output names are overwritten.
    """
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    text_bytes = F.coalesce("row.text", F.lit("")).cast("binary")
    whole = keyed.select(
        *DOCUMENT_KEY, F.lit(0).cast("long").alias("offset"), text_bytes.alias("bytes")
    )
    repeats = materialize_result(
        docs.sparkSession, lambda: _find_repeats(whole, window, lane_excerpts)
    )
    dedup_result = F.arrow_udf(_remove_repeats, CUT_RESULT_TYPE)(text_bytes, "repeats")
    joined = keyed.join(repeats, DOCUMENT_KEY, "left")
    if passage_words is not None:
        count_words = partial(
            _count_repeated_words, whole, passage_words, lane_excerpts
        )
        joined = joined.join(
            materialize_result(docs.sparkSession, count_words), DOCUMENT_KEY, "left"
        )
        dedup_result = dedup_result.withField(
            "n_passage_words", F.ifnull(F.col("words"), F.lit(0))
        )
    return flatten_row_and_result(joined.select("row", dedup_result.alias("result")))


def _count_repeated_words(
    whole: DataFrame, passage_words: int, lane_excerpts: int
) -> DataFrame:
    """Count ``words`` in repeated sequences of ``passage_words``, for each document with repeats."""

    def accumulate_span(acc: Column, span: Column) -> Column:
        # A match may extend partway into the hash of a different word, so count only full hashes.
        start = F.greatest(F.ceil(span["offset"] / WORD_HASH_BYTES), acc["end"])
        end = F.greatest(F.floor(span["end"] / WORD_HASH_BYTES), start)
        return F.struct((acc["words"] + end - start).alias("words"), end.alias("end"))

    hashed = materialize(
        whole.mapInArrow(_hash_words, f"{PASSAGE_FIELDS}, bytes binary")
    )
    repeats = _find_repeats(hashed, passage_words * WORD_HASH_BYTES, lane_excerpts)
    initial = F.struct(F.lit(0), F.lit(0)).cast("struct<words long, end long>")
    return repeats.select(
        *DOCUMENT_KEY,
        F.aggregate("repeats", initial, accumulate_span)["words"].alias("words"),
    )


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in iter_chunk_bounds(
            flatten_bytes(batch["bytes"])[1], BLOCK_BYTES
        ):
            chunk = batch[start:stop]
            hashes, offsets = _word_hashes(*flatten_bytes(chunk["bytes"]))
            data = hashes.view(np.uint8).reshape(-1, 8)[:, :WORD_HASH_BYTES].ravel()
            hashed = split_bytes(data, offsets * WORD_HASH_BYTES)
            yield chunk.select(PASSAGE_KEY).append_column(
                "bytes", hashed.cast(pa.binary())
            )


def _word_hashes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes for the texts delimited by ``offsets``, plus per-text offsets into them."""
    is_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_boundary = np.diff(is_word, prepend=False, append=False)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(is_word[boundaries[:-1]])
    starts = boundaries[word_indices]
    ends = boundaries[word_indices + 1]

    # Read each word in 8-byte chunks and hash each chunk with its distance from the word's end.
    n_chunks = (ends - starts + 7) // 8
    chunk_starts = concat_ranges(starts, n_chunks, 8)
    distances = (np.repeat(ends, n_chunks) - chunk_starts).astype(np.uint64)
    values = leading_bytes(data)[chunk_starts] >> 8 * (8 - np.minimum(distances, 8))
    hashes = np.add.reduceat(
        mix(mix(values) + distances), lengths_to_offsets(n_chunks)[:-1]
    )
    return hashes, np.searchsorted(starts, offsets)


def _find_repeats(passages: DataFrame, window: int, lane_excerpts: int) -> DataFrame:
    """Return sorted, possibly overlapping ``offset, end`` spans for each document with repeats."""
    spans = []
    for fraction in chain(ANCHOR_FRACTIONS, repeat(1)):
        search = partial(
            _run_search_round,
            passages,
            window,
            max(1, int(fraction * window)),
            lane_excerpts,
        )
        round_result = materialize_result(passages.sparkSession, search)
        spans.append(round_result.filter(F.col("end").isNotNull()))
        passages = round_result.filter(F.col("end").isNull()).select(
            *PASSAGE_KEY, "bytes"
        )
        if passages.isEmpty():
            break
    sorted_spans = F.sort_array(F.collect_set(F.struct("offset", "end"))).alias(
        "repeats"
    )
    return reduce(DataFrame.union, spans).groupBy(*DOCUMENT_KEY).agg(sorted_spans)


def _run_search_round(
    passages: DataFrame, window: int, anchor_bytes: int, lane_excerpts: int
) -> DataFrame:
    """Run one round. Rows with ``end`` are repeats; rows with ``bytes`` feed the next round."""
    anchor_runs = materialize(
        passages.mapInArrow(
            partial(_list_anchor_runs, window=window, anchor_bytes=anchor_bytes),
            f"{PASSAGE_FIELDS}, start long, windows long, anchor long, is_periodic boolean",
        )
    )
    occurrences = F.sum(1 + F.col("is_periodic").cast("int")).alias("members")
    repeated_anchors = (
        anchor_runs.groupBy("anchor").agg(occurrences).filter(F.col("members") > 1)
    )
    n_salts = F.ceil(F.col("members") / max(lane_excerpts, 4))
    # Salt 0 is reserved for unsalted anchors.
    salt = (
        F.when(n_salts > 1, lane([*PASSAGE_KEY, "start"], n_salts) + 1)
        .otherwise(0)
        .alias("lane")
    )
    candidate_runs = (
        join_summary(anchor_runs, repeated_anchors, ["anchor"])
        .groupBy(*PASSAGE_KEY)
        .agg(
            F.collect_set(F.struct("start", "windows", "anchor", salt)).alias("wanted")
        )
    )
    return (
        passages.join(materialize(candidate_runs), PASSAGE_KEY)
        .mapInArrow(
            partial(_extract_excerpts, window=window),
            f"{PASSAGE_FIELDS}, anchor long, lane int, bytes binary",
        )
        .repartition(get_parallelism(passages.sparkSession), "anchor", "lane")
        .sortWithinPartitions("anchor", "lane")
        .mapInArrow(
            partial(_match_excerpts, window=window),
            f"{PASSAGE_FIELDS}, end long, bytes binary",
        )
    )


def _list_anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = find_anchor_runs(*flatten_bytes(batch["bytes"]), window, anchor_bytes)
        for chunk_group in batched(chunks, 16):
            run_columns = AnchorRuns(*map(np.concatenate, zip(*chunk_group)))._asdict()
            rows = run_columns.pop("row")
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows) for name in PASSAGE_KEY},
                    **run_columns,
                }
            )


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["bytes"])
        all_runs = batch["wanted"].flatten()
        all_rows = np.repeat(
            np.arange(len(batch)), batch["wanted"].value_lengths().to_numpy()
        )
        for chunk_start in range(0, len(all_rows), ROWS_PER_BATCH):
            chunk = slice(chunk_start, chunk_start + ROWS_PER_BATCH)
            runs, rows = all_runs[chunk], all_rows[chunk]
            starts = runs.field("start").to_numpy()
            lengths = runs.field("windows").to_numpy() + window - 1
            yield pa.record_batch(
                {
                    **_passage_key_columns(batch, rows, starts),
                    "anchor": runs.field("anchor"),
                    "lane": runs.field("lane"),
                    "bytes": _slice_bytes(data, offsets[rows] + starts, lengths),
                }
            )


def _match_excerpts(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for excerpts, bounds in rebatch_by_group(batches, ["anchor", "lane"]):
        # Skip the suffix sort for unsalted anchors whose excerpts all have an exact duplicate.
        codes = excerpts["bytes"].dictionary_encode().indices.to_numpy()
        needs_sort = (np.bincount(codes)[codes] == 1) | (
            excerpts["lane"].to_numpy() > 0
        )
        needs_sort = np.repeat(
            np.logical_or.reduceat(needs_sort, bounds[:-1]), np.diff(bounds)
        )
        rows = np.flatnonzero(~needs_sort)
        lengths = np.diff(flatten_bytes(excerpts["bytes"])[1])[rows]
        yield _build_spans_batch(excerpts, rows, np.zeros_like(rows), lengths)

        excerpts = excerpts.filter(needs_sort)
        bounds = np.unique(lengths_to_offsets(needs_sort)[bounds])
        for start, stop in iter_chunk_bounds(
            flatten_bytes(excerpts["bytes"])[1][bounds], BLOCK_BYTES
        ):
            yield from _match_block(excerpts[bounds[start] : bounds[stop]], window)


def _match_block(excerpts: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Find repeats using one suffix array over the distinct excerpts of complete salt buckets."""
    dict_encoded = excerpts["bytes"].dictionary_encode()
    codes = dict_encoded.indices.to_numpy()
    data, offsets = flatten_bytes(dict_encoded.dictionary)
    code_by_offset = np.repeat(
        np.arange(len(dict_encoded.dictionary)), np.diff(offsets)
    )

    suffixes = sort_suffixes(data, window)
    suffixes = suffixes[suffixes + window <= offsets[1:][code_by_offset[suffixes]]]
    equals_next = compute_lcp_array(data, suffixes, window) == window
    equals_previous = np.append(False, equals_next)
    in_duplicate_excerpt = (np.bincount(codes) > 1)[code_by_offset[suffixes]]

    def get_covering_spans(
        starts: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows containing these windows, with each covering span's start and length."""
        min_start = np.full(len(offsets), len(data))
        max_start = np.full(len(offsets), -1)
        np.minimum.at(min_start, code_by_offset[starts], starts)
        np.maximum.at(max_start, code_by_offset[starts], starts)
        rows = rows[max_start[codes[rows]] >= 0]
        return (
            rows,
            (min_start - offsets)[codes[rows]],
            (max_start - min_start)[codes[rows]] + window,
        )

    # All windows in an excerpt overlap, so its repeated bytes form one contiguous span.
    is_repeated = equals_previous | np.append(equals_next, False) | in_duplicate_excerpt
    yield _build_spans_batch(
        excerpts, *get_covering_spans(suffixes[is_repeated], np.arange(len(excerpts)))
    )

    _, rows = np.unique(codes, return_index=True)
    rows = rows[excerpts["lane"].to_numpy()[rows] > 0]
    if len(rows):
        rows, starts, lengths = get_covering_spans(suffixes[~equals_previous], rows)
        next_round_bytes = _slice_bytes(data, offsets[codes[rows]] + starts, lengths)
        key_columns = _passage_key_columns(excerpts, rows, starts)
        nulls = pa.nulls(len(rows), pa.int64())
        yield pa.record_batch({**key_columns, "end": nulls, "bytes": next_round_bytes})


def _build_spans_batch(
    excerpts: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    key_columns = _passage_key_columns(excerpts, rows, starts)
    nulls = pa.nulls(len(rows), pa.binary())
    return pa.record_batch(
        {**key_columns, "end": key_columns["offset"] + lengths, "bytes": nulls}
    )


def _passage_key_columns(
    passages: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray
) -> dict:
    document_keys = {name: passages[name].take(rows) for name in DOCUMENT_KEY}
    return {**document_keys, "offset": passages["offset"].to_numpy()[rows] + starts}


def _slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    view = memoryview(data)
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    return pa.array([bytes(view[start:end]) for start, end in bounds], pa.binary())


def _remove_repeats(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    contents = texts.to_pylist()
    sizes = pa.array(map(len, contents), pa.int64())
    removed_spans = [[] for _ in contents]
    for row in np.flatnonzero(repeats.is_valid()).tolist():
        starts, ends = (field.to_numpy() for field in repeats[row].values.flatten())
        running_max_end = np.maximum.accumulate(ends)
        is_gap = starts[1:] > running_max_end[:-1]
        starts = starts[np.append(True, is_gap)]
        ends = running_max_end[np.append(is_gap, True)]
        removed_spans[row] = list(zip(starts.tolist(), ends.tolist()))
        kept_spans = zip([0, *ends], [*starts, len(contents[row])])
        contents[row] = b"".join(contents[row][start:end] for start, end in kept_spans)
    columns = [
        sizes,
        pa.array(removed_spans, SPAN_LIST_ARROW_TYPE),
        pa.array(contents, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["n_bytes", "removed", "kept_bytes"])
