"""Batch encoding with a pretrained tokenizer, for use inside Arrow UDFs.

Texts are batched by byte size rather than row count, so a long text can span several batches. Texts
are split only at safe boundaries: before a separator between two visible characters, where the
tokenizer would start a new token anyway. The same boundaries split each batch into words. Most
words recur, so their token ids are cached and only cache misses are sent to the tokenizer.
"""

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from asklake.llm.batches import flatten_bytes, lengths_to_offsets, split_bytes

BATCH_BYTES = 4 * 1024**2
WORDS_PER_CALL = 512
WORD_MARK = " ^"
REMEMBERED_BYTES = 48 * 1024**2
MAX_MODEL_BYTES = 64 * 1024**2

ID_LIST = pa.list_(pa.uint32())
REMEMBERED = pa.schema({"word": pa.large_binary(), "ids": ID_LIST})

# Each tokenizer uses the first separator set that splits PROBE without changing its token ids.
SEPARATOR_CHOICES = (b" \n", b" ", b"")
PROBE = (
    " It's a test,  isn't it?\nYes:\n\n12 345 of the café ÉTÉ\tx\ny (a) .  b 字 e ́ "
)


class EncodedTexts(NamedTuple):
    """Concatenated token ids of several texts, with text and sentence end offsets."""

    ids: np.ndarray
    text_ends: np.ndarray
    sentence_ends: np.ndarray


class Encoder:
    """Wraps a ``tokenizers`` (``.json``) or ``sentencepiece`` (``.model``) file; adds no tokens."""

    def __init__(self, model: bytes, suffix: str, batch_bytes: int = BATCH_BYTES):
        self._batch_bytes = batch_bytes
        self._remembered = REMEMBERED.empty_table()
        if suffix == ".json":
            # Disable tokenizer parallelism because Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(model)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = lambda texts: [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            self._implied_lead = ""
            added_tokens = [
                token.content for token in tokenizer.get_added_tokens_decoder().values()
            ]
        elif suffix == ".model":
            processor = SentencePieceProcessor(model_proto=model)
            self._encode = lambda texts: processor.encode(texts, num_threads=1)
            self._implied_lead, added_tokens = " ", []
        else:
            raise ValueError(
                f"A tokenizer file ends in .json or .model, not {suffix!r}."
            )
        self._choose_separators(" a ".join([*added_tokens, PROBE]))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        data, offsets = self._flatten(texts)
        counts = np.zeros(len(texts), np.int64)
        for bounds, ids, indices in self._batches(data, offsets):
            token_offsets = lengths_to_offsets(ids.value_lengths().to_numpy()[indices])
            counts += np.diff(
                token_offsets[np.searchsorted(bounds, offsets.clip(max=bounds[-1]))]
            )
        return counts

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode texts as token ids. Sentences end at a boundary after ``.!?`` or before a newline."""
        data, offsets = self._flatten(texts)
        word_ends = [np.zeros(1, np.int64)]
        word_tokens = [pa.array([], ID_LIST)]
        for bounds, ids, indices in self._batches(data, offsets):
            word_ends.append(bounds[1:])
            word_tokens.append(ids.take(indices))
        bounds = np.concatenate(word_ends)
        word_tokens = pa.concat_arrays(word_tokens)
        token_offsets = word_tokens.offsets.to_numpy().astype(np.int64)
        inner_bounds = bounds[1:-1]
        is_sentence_end = np.isin(data[inner_bounds - 1], list(b".!?")) | (
            data[inner_bounds] == ord("\n")
        )
        text_ends = token_offsets[np.searchsorted(bounds, offsets[1:])]
        return EncodedTexts(
            word_tokens.flatten().to_numpy(),
            text_ends,
            token_offsets[1:-1][is_sentence_end],
        )

    def _choose_separators(self, probe: str) -> None:
        for separators in SEPARATOR_CHOICES:
            self._separators = separators
            if self.encode(pa.array([probe])).ids.tolist() == self._encode([probe])[0]:
                return

    def _flatten(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flatten texts to bytes, adding any implicit prefix space so first words match the rest."""
        if self._implied_lead:
            prefixed = pc.utf8_replace_slice(texts, 0, 0, self._implied_lead)
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return flatten_bytes(texts)

    def _batches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.ListArray, np.ndarray]]:
        """Yield each batch's word offsets, token id lookup table, and per-word table indices."""
        start = 0
        while start < len(data):
            stop = self._next_boundary(
                data, offsets, min(start + self._batch_bytes, len(data))
            )
            is_boundary = self._boundaries(data[start:stop])
            text_bounds = offsets[(start < offsets) & (offsets <= stop)] - start
            is_boundary[text_bounds - 1] = False
            is_boundary[text_bounds] = is_boundary[0] = is_boundary[-1] = True
            bounds = np.flatnonzero(is_boundary)
            yield start + bounds, *self._look_up(split_bytes(data[start:stop], bounds))
            # Python workers are reused, and Arrow's pool would otherwise retain its peak memory.
            pa.default_memory_pool().release_unused()
            start = stop

    def _next_boundary(
        self, data: np.ndarray, offsets: np.ndarray, position: int
    ) -> int:
        text_end = int(offsets[np.searchsorted(offsets, position)])
        if not self._separators:
            return text_end
        boundary_pattern = re.compile(rb"[!-~](?=[%b][!-\xff])" % self._separators)
        match = boundary_pattern.search(data, position, text_end)
        return match.end() if match else text_end

    def _boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points. Outside ASCII, only two-byte letters count as visible."""
        is_safe = np.zeros(len(data) + 1, bool)
        for separator in self._separators:
            is_safe[2 : len(data) - 1] |= data[2:-1] == separator
        is_ascii = (data[1:-2] > 0x20) & (data[1:-2] < 0x7F)
        is_letter = (data[:-3] >= 0xC3) & (data[:-3] <= 0xDF)
        is_safe[2 : len(data) - 1] &= (is_ascii | is_letter) & (data[3:] > 0x20)
        return is_safe

    def _look_up(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        dict_encoded = words.dictionary_encode()
        positions = pc.index_in(self._remembered["word"], dict_encoded.dictionary)
        cache_hits = positions.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(dict_encoded.dictionary)), cache_hits)
        indices = np.empty(len(dict_encoded.dictionary), np.int32)
        indices[np.concatenate([cache_hits, cache_misses])] = np.arange(len(indices))

        new_words = dict_encoded.dictionary.take(cache_misses)
        new_ids = self._encode_words(new_words.cast(pa.large_string()))
        cached_ids = self._remembered["ids"].filter(positions.is_valid())
        updated_cache = pa.concat_tables(
            [self._remembered, pa.table({"word": new_words, "ids": new_ids})]
        )
        if len(new_words) and updated_cache.nbytes <= REMEMBERED_BYTES:
            self._remembered = updated_cache
        return (
            pa.concat_arrays([*cached_ids.chunks, new_ids]),
            indices[dict_encoded.indices.to_numpy()],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, concatenating those that have a safe boundary at both ends."""
        is_plain = np.zeros(len(words), bool)
        if self._separators:
            plain_pattern = f"^[{self._separators.decode()}][!-~À-\u07ff]+$"
            is_plain = pc.match_substring_regex(words, plain_pattern).to_numpy(
                zero_copy_only=False
            )
        chunks = [pa.array([], ID_LIST)]
        for mask, encode in [
            (~is_plain, self._encode_apart),
            (is_plain, self._encode_in_a_row),
        ]:
            selected_words = words.filter(mask)
            for start in range(0, len(selected_words), WORDS_PER_CALL):
                chunks.append(
                    encode(selected_words[start : start + WORDS_PER_CALL].to_pylist())
                )
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _encode_apart(self, words: list[str]) -> pa.ListArray:
        texts = [word.removeprefix(self._implied_lead) for word in words]
        return pa.array(self._encode(texts), ID_LIST)

    def _encode_in_a_row(self, words: list[str]) -> pa.ListArray:
        """Encode words as one delimited string, about twice as fast as encoding them separately."""
        joined_ids, delimiter_ids = self._encode_apart(
            [WORD_MARK.join([*words, ""]), WORD_MARK]
        )
        ids = joined_ids.values.to_numpy()
        delimiter_positions = np.flatnonzero(ids == ids[-1])
        if len(delimiter_ids) != 1 or len(delimiter_positions) != len(words):
            return self._encode_apart(words)
        word_ends = delimiter_positions - np.arange(len(delimiter_positions))
        return pa.ListArray.from_arrays(
            np.append(0, word_ends), np.delete(ids, delimiter_positions)
        )


def tokenizer_path(name: str) -> Path:
    """Resolve a file name against the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def distribute_encoder(spark: SparkSession, path: str | Path) -> Callable[[], Encoder]:
    """Broadcast a local tokenizer file and return a function that tasks call to get an encoder."""
    path = Path(path)
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is larger than {MAX_MODEL_BYTES} bytes.")
    model_broadcast = spark.sparkContext.broadcast(
        {"model": path.read_bytes(), "suffix": path.suffix}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so the encoder and its word cache persist too.
        worker_state = model_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(
                worker_state["model"], worker_state["suffix"]
            )
        return worker_state["encoder"]

    return get_encoder
