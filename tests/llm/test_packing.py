import random
import zlib
from collections import Counter
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from asklake.llm import packing, queries
from asklake.llm.packing import (
    Windows,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from asklake.llm.tokenizing import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    documents,
    generate_prose,
)
from tests.support.plans import max_partition_fraction


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def collect_in_stream_order(pieces_df) -> list:
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


@pytest.mark.parametrize("seed", range(30))
def test_optimal_cuts_minimize_cost(seed):
    rng, window_size = random.Random(seed), 10
    positions = [0, *accumulate(rng.randint(1, window_size) for _ in range(11))]
    penalties = dict(zip(positions, rng.choices([0, 2, 7], k=len(positions))))

    def compute_cost(cuts) -> float:
        paddings = [window_size - (end - start) for start, end in pairwise(cuts)]
        return (
            sum(paddings) + sum(map(penalties.get, cuts[1:]))
            if min(paddings) >= 0
            else np.inf
        )

    candidates = (
        cuts for count in range(11) for cuts in combinations(positions[1:-1], count)
    )
    optimal_cuts = find_optimal_cuts(positions, list(penalties.values()), window_size)
    assert (optimal_cuts[0], optimal_cuts[-1]) == (0, positions[-1])
    assert compute_cost(optimal_cuts) == min(
        compute_cost([0, *cuts, positions[-1]]) for cuts in candidates
    )


def test_pieces_cover_token_stream_in_order_with_low_padding(spark, tmp_path, ids_of):
    texts = [generate_prose(seed, seed * 7 % 500) for seed in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 30_000),
        "endless " * 9_000,
        "字" * 5_000,
    ]
    pieces_df = queries.packed_pieces(
        spark, write_data_folder(documents(spark, texts), tmp_path)
    )
    expected = list(map(ids_of, texts))
    doc_offsets = Counter()
    seq_lengths = Counter()
    last_doc_id = 0
    for piece in collect_in_stream_order(pieces_df):
        token_ids = expected[piece.doc_id]
        piece_tokens = np.array(
            token_ids[piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            seq_lengths[piece.sequence_id],
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_tokens),
            len(token_ids),
        )
        assert piece.length > 0 and piece.doc_id >= last_doc_id
        doc_offsets[piece.doc_id] += piece.length
        seq_lengths[piece.sequence_id] += piece.length
        last_doc_id = piece.doc_id
    assert doc_offsets == dict(enumerate(map(len, expected)))
    assert max(
        seq_lengths.values()
    ) <= 2048 and seq_lengths.total() >= 0.98 * 2048 * len(seq_lengths)


def test_windows_prefer_document_then_sentence_boundaries(
    spark, tokenizer_file, ids_of
):
    texts = ["a b c d e f g", "a b c. d e f.\ng h i j k"]
    pieces_df = pack_documents(
        documents(spark, texts), tokenizer_file, Windows(10, 1, 2, 50)
    )
    assert [piece[:3] for piece in collect_in_stream_order(pieces_df)] == [
        (0, 0, 8),
        (1, 0, 8),
        (1, 8, 6),
    ]
    first_sequence = min(assemble_sequences(pieces_df, Windows(10)).collect())
    assert np.frombuffer(first_sequence.ids, "<u4").tolist() == [
        *ids_of(texts[0]),
        0,
        0,
    ]


def test_packing_runs_preserve_order_regardless_of_partitioning(
    spark, tokenizer_file, ids_of, monkeypatch
):
    monkeypatch.setattr(packing, "MAX_SHARDS", 4)
    doc_ids = sorted(random.Random(0).sample(range(-(2**61), 2**61), 120))
    texts = [generate_prose(seed, 40) for seed in range(120)]
    docs_df = documents(spark, texts, doc_ids)
    pieces, repartitioned_pieces = (
        collect_in_stream_order(
            pack_documents(df, tokenizer_file, Windows(64), run_bytes=3_000)
        )
        for df in (docs_df, docs_df.repartition(7))
    )
    stream = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4")
    assert pieces == repartitioned_pieces and stream.tolist() == [
        id_ for text in texts for id_ in ids_of(text)
    ]
    assert len({piece.sequence_id >> packing.WINDOW_BITS for piece in pieces}) > 10


def test_packs_duplicate_and_null_id_rows(spark, tokenizer_file):
    docs_df = documents(spark, ["a b", "a b", "c", None], [7, 7, None, None])
    pieces = pack_documents(docs_df, tokenizer_file).collect()
    piece_counts = Counter(piece[:3] for piece in pieces)
    assert piece_counts == {(7, 0, 3): 2, (None, 0, 2): 1, (None, 0, 1): 1}


def test_skewed_doc_id_is_spread_across_partitions(spark, tokenizer_file, ids_of):
    texts = [generate_prose(seed, 40) for seed in range(240)]
    docs_df = documents(spark, texts, [7] * 200 + list(range(-20, 20)))
    pieces_df = pack_documents(docs_df, tokenizer_file, run_bytes=3_000)
    assert max_partition_fraction(pieces_df) < 0.25
    packed_token_ids = [
        np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces_df.collect()
    ]
    assert sorted(packed_token_ids) == sorted(map(ids_of, texts))
