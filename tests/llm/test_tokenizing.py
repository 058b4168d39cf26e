import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from asklake.llm import queries, tokenizing
from asklake.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, run_query_on_texts

TEXT_FRAGMENTS = [
    *"a B é 字 😀 1 . ! ' 's 'll ΟΣ я ▁ <s> <|endoftext|> <|startoftext|>".split(),
    *[" "] * 6,
    *"\n\n\t\r\x00\x1c\x7f\x85  　́",
]


def generate_edge_case_texts(count: int) -> list:
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(count)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *texts,
        "x" * 3_000,
        " " * 3_000,
        generate_prose(0, 2_000),
        None,
    ]


def get_reference_token_ids(name: str, texts: list) -> list[list[int]]:
    path, texts = str(tokenizer_path(name)), [text or "" for text in texts]
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(texts)
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("batch_bytes", [50, 10**6])
@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splitting_preserves_token_ids(name, batch_bytes, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 50_000)
    path = tokenizer_path(name)
    texts = generate_edge_case_texts(2_000)
    encoder = Encoder(path.read_bytes(), path.suffix, batch_bytes)
    expected = get_reference_token_ids(name, texts)
    assert encoder.count(pa.array(texts)).tolist() == list(map(len, expected))
    ids, ends, _ = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [ids[start:end].tolist() for start, end in zip([0, *ends], ends)] == expected


def test_texts_are_not_split_when_tokenizer_has_no_safe_boundaries():
    tokenizer = Tokenizer.from_file(str(tokenizer_path("byte_bpe_50k.json")))
    tokenizer.normalizer = normalizers.Prepend("once ")
    text = generate_prose(1, 300)
    counts = Encoder(tokenizer.to_str().encode(), ".json", 50).count(pa.array([text]))
    assert counts.tolist() == [len(tokenizer.encode(text))]


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match=".txt"):
        Encoder(b"", ".txt")


def test_token_counts_match_reference_tokenizer(spark, tmp_path):
    texts = [
        *generate_edge_case_texts(200),
        " a" * 512,
        " a" * 513,
        (generate_prose(2, 5_000) + "\n") * 120,
    ]
    actual = run_query_on_texts(spark, queries.token_counts, texts, tmp_path)
    expected = zip(texts, get_reference_token_ids(queries.COUNTING_TOKENIZER, texts))
    assert len(texts[-1]) > tokenizing.BATCH_BYTES
    assert [row[1:] for row in actual] == [
        (len((text or "").encode()), len(ids), len(ids) > 512) for text, ids in expected
    ]
