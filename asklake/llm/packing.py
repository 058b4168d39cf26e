"""Order-preserving packing of documents into training windows using dynamic programming.

The corpus is treated as a single token stream ordered by ``doc_id``. A window may end at a document
boundary at no cost, or at a sentence boundary with a penalty, and cuts are chosen to minimize
padding plus penalties. The cost is linear in the position of the previous cut, so a monotonic queue
computes each transition in constant time.

For parallelism, the stream is split into runs of a few megabytes, each solved exactly and
independently. This adds about half a window of padding per run, under 0.1% at the default sizes.
"""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asklake.llm.batches import concat_ranges, split_bytes, rebatch_by_group
from asklake.llm.corpus import text_or_empty
from asklake.llm.tokenizing import EncodedTexts, distribute_encoder
from asklake.operators.ranking import collect_in_order, with_running_offset
from asklake.runtime.scratch import materialize, scratch_scope
from asklake.runtime.session import get_parallelism

RUN_BYTES = 4 * 1024**2
# Limits the number of shard boundaries sent to each task. Larger shards contain multiple runs.
MAX_SHARDS = 2**18
RUN_BITS, WINDOW_BITS = 14, 30

# Shard on both columns so the texts of a skewed id don't all end up in one task.
STREAM_ORDER = ["place", "tie"]

ID_BYTES = 4
PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


@dataclass(frozen=True)
class Windows:
    """Window size, end-of-document token id, and cut penalties measured in padding tokens.

    ``forced_penalty`` applies to mid-sentence cuts, which are only considered in sentences long
    enough for such a cut to reduce the cost.
    """

    size: int = 2048
    end_id: int = 1
    sentence_penalty: int = 16
    forced_penalty: int = 128


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    config: Windows = Windows(),
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """Pack documents into windows and return one row per piece, using the ``PIECES`` schema.

    ``start`` is the piece's token offset in its document, and ``offset`` is its token offset in the
    window. ``ids`` holds the token ids as little-endian uint32 values. Sequence ids increase in
    stream order but are not consecutive. The result doesn't depend on the input partitioning.

    Each row is treated as a document, so duplicate rows are packed separately. A hash of the text
    breaks ties between equal ids and orders rows with a null id. Null or empty text yields only the
    end-of-document token, and long text spans as many windows as needed. Other columns are ignored.
    """
    encoder = distribute_encoder(docs.sparkSession, tokenizer_file)
    stream = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty())).alias(
            "place"
        ),
        F.xxhash64(text_or_empty()).alias("tie"),
    )
    size = F.octet_length("text").cast("long") + 1
    with scratch_scope(docs.sparkSession):
        sizes = materialize(stream.select(*STREAM_ORDER, size.alias("size")))
        shard_starts = _compute_shard_boundaries(sizes, run_bytes)

    shard_window = Window.partitionBy("shard").orderBy(*STREAM_ORDER)
    preceding_rows = shard_window.rowsBetween(Window.unboundedPreceding, -1)
    run_in_shard = F.floor(
        F.ifnull(F.sum(size).over(preceding_rows), F.lit(0)) / run_bytes
    )
    runs = (
        stream.withColumn("shard", _shard_number(shard_starts))
        .repartitionById(
            min(len(shard_starts) or 1, get_parallelism(docs.sparkSession)), "shard"
        )
        .withColumn(
            "run", F.shiftleft(F.col("shard").cast("long"), RUN_BITS) + run_in_shard
        )
        .sortWithinPartitions("shard", *STREAM_ORDER)
        .select("run", "doc_id", "text")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, ["run"]):
            for start, end in pairwise(bounds):
                run = batch[start:end]
                yield _build_pieces_batch(run, encoder().encode(run["text"]), config)

    return runs.mapInArrow(pack, PIECES)


def assemble_sequences(pieces: DataFrame, config: Windows = Windows()) -> DataFrame:
    """Return ``sequence_id, length, doc_ids, ids``, with ``ids`` zero-padded to the window size."""
    parts = collect_in_order(F.col("ids"), "offset")
    ids = F.aggregate(parts, F.lit(b""), lambda acc, part: F.concat(acc, part))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        collect_in_order(F.col("doc_id"), "offset").alias("doc_ids"),
        F.rpad(ids, ID_BYTES * config.size, F.lit(b"\0")).alias("ids"),
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], size: int
) -> list[int]:
    """Return the cut positions that minimize padding plus penalties, including both endpoints.

    Adjacent positions must be at most ``size`` apart.
    """
    # Each window is charged its full size. The total exceeds the padding by a constant, so the
    # optimum is the same.
    costs = [0]
    predecessors = [0]
    reachable = deque([0])
    for cut in range(1, len(positions)):
        while positions[cut] - positions[reachable[0]] > size:
            reachable.popleft()
        cost = costs[reachable[0]] + size + penalties[cut]
        costs.append(cost)
        predecessors.append(reachable[0])
        while reachable and costs[reachable[-1]] >= cost:
            reachable.pop()
        reachable.append(cut)

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[cut] for cut in reversed(path)]


def _compute_shard_boundaries(sizes: DataFrame, run_bytes: int) -> np.ndarray:
    """Return sort keys that split the stream into at most ``MAX_SHARDS`` shards of similar byte size."""
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 1
    shard_bytes = run_bytes * math.ceil(total_bytes / (run_bytes * MAX_SHARDS))
    sizes_by_key = sizes.groupBy(*STREAM_ORDER).agg(F.sum("size").alias("size"))
    shard_starts = (
        with_running_offset(sizes_by_key, STREAM_ORDER, F.col("size"), "before")
        .groupBy(F.floor(F.col("before") / shard_bytes))
        .agg(F.min(F.struct(*STREAM_ORDER)).alias("start"))
    )
    return np.sort(_encode_sort_keys(*shard_starts.select("start.*").toArrow().columns))


def _shard_number(shard_starts: np.ndarray) -> Column:
    @F.arrow_udf("int")
    def shard_number(keys: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(shard_starts, _encode_sort_keys(keys, tiebreakers), "right")
            - 1,
            pa.int32(),
        )

    return shard_number(*STREAM_ORDER)


def _encode_sort_keys(keys: pa.Array, tiebreakers: pa.Array) -> np.ndarray:
    """Encode each pair as an order-preserving 16-byte key: big-endian, with the sign bits flipped."""
    pairs = (
        np.column_stack([keys.to_numpy(), tiebreakers.to_numpy()])
        ^ np.iinfo(np.int64).min
    )
    return pairs.astype(">i8").view("S16").ravel()


def _compute_window_bounds(
    doc_ends: np.ndarray, sentence_ends: np.ndarray, config: Windows
) -> np.ndarray:
    is_boundary = np.zeros(doc_ends[-1] + 1, bool)
    is_boundary[0] = is_boundary[doc_ends] = is_boundary[sentence_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    gaps = np.diff(boundaries)
    step = max(1, config.size // 256)
    is_long = gaps > min(config.forced_penalty, config.size)
    forced_cuts = concat_ranges(
        boundaries[:-1][is_long] + step, (gaps[is_long] - 1) // step, step
    )

    positions = np.sort(np.concatenate([boundaries, forced_cuts]))
    penalties = np.full(len(positions), config.sentence_penalty)
    penalties[np.searchsorted(positions, forced_cuts)] = config.forced_penalty
    penalties[np.searchsorted(positions, doc_ends)] = 0
    return np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), config.size)
    )


def _build_pieces_batch(
    run: pa.RecordBatch, encoded: EncodedTexts, config: Windows
) -> pa.RecordBatch:
    ids = np.insert(encoded.ids, encoded.text_ends, config.end_id).astype(
        "<u4", copy=False
    )
    doc_bounds = np.append(0, encoded.text_ends + np.arange(1, len(run) + 1))
    n_end_tokens = np.searchsorted(encoded.text_ends, encoded.sentence_ends, "right")
    window_bounds = _compute_window_bounds(
        doc_bounds[1:], encoded.sentence_ends + n_end_tokens, config
    )

    bounds = np.union1d(doc_bounds, window_bounds)
    doc_index = np.searchsorted(doc_bounds, bounds[:-1], "right") - 1
    window_index = np.searchsorted(window_bounds, bounds[:-1], "right") - 1
    return pa.record_batch(
        {
            "doc_id": run["doc_id"].take(doc_index),
            "start": bounds[:-1] - doc_bounds[doc_index],
            "length": np.diff(bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_index],
            "sequence_id": (run["run"][0].as_py() << WINDOW_BITS) + window_index,
            "offset": bounds[:-1] - window_bounds[window_index],
            "ids": split_bytes(ids.view(np.uint8), ID_BYTES * bounds).cast(pa.binary()),
        }
    )
