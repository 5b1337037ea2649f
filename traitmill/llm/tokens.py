"""Batch tokenization using a vocabulary file from the `tokenizers` library."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from traitmill.llm.words import RaggedArray, to_string_array, raw_bytes, string_hashes

CHUNK_BYTES = 1 << 21
TEXTS_PER_BATCH = 2048

# Size limit and number of hash table slots for the encoded word cache.
CACHE_BYTES = 48 << 20
CACHE_SLOTS = 1 << 23

# Text is split before a space if the next character's first byte rules out whitespace, and
# before a period or comma that follows an ASCII letter.
_IS_VISIBLE_BYTE = np.array(
    [byte > 32 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)
_IS_LETTER_BYTE = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PROBE_TEXT = "It's  one of the 1,024 tests,\n \tisn't it?! Ça  va …\n\n  in New York, U.S.A., etc. "


def load_vocabulary(path: str, tokenizer_dir: str | None = None) -> str:
    """Read a tokenizer's JSON file.

    Relative paths are resolved against `tokenizer_dir`, falling back to `$TOKENIZER_DIR`.
    """
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_text(encoding="utf-8")


class Encoder:
    """Tokenizer wrapper that caches token ids per word. Special tokens are not added.

    Most tokenizers never merge across word boundaries, so a text's ids are the concatenated ids of
    its words, and most words are cache hits. If a probe text shows that word-level encoding gives
    different ids, the encoder falls back to encoding whole texts.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._slots = np.zeros(CACHE_SLOTS, np.int32)
        self._words = pa.array([""])
        self._ids = self._encode_each(self._words)
        probe = pa.array([_PROBE_TEXT])
        self._splits = np.array_equal(
            self._by_words(probe).values, self._encode_each(probe).values
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as unsigned 32-bit token ids."""
        if self._splits:
            return self._by_words(texts)
        token_ids = self._encode_each(texts)
        return RaggedArray(token_ids.values.to_numpy(), token_ids.offsets.to_numpy())

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.to_numpy(zero_copy_only=False).tolist()
        id_batches = []
        for start in range(0, len(texts), TEXTS_PER_BATCH):
            batch = texts[start : start + TEXTS_PER_BATCH]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_batches.append(
                pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
                )
            )
        return pa.chunked_array(id_batches, pa.list_(pa.uint32())).combine_chunks()

    def _by_words(self, texts: pa.Array) -> RaggedArray:
        data, bounds = raw_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = _IS_VISIBLE_BYTE[data[spaces + 1]]
        is_boundary[bounds - 1] = False
        punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_boundary[punctuation] = _IS_LETTER_BYTE[data[punctuation - 1]]
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)

        dict_encoded = pc.dictionary_encode(to_string_array(data, word_bounds))
        token_ids = self._ids_of(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        return RaggedArray(
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(word_bounds, bounds)],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding only cache misses.

        Entries are located by hash, then compared with the word to guard against collisions.
        """
        slots = (string_hashes(words) % CACHE_SLOTS).view(np.int64)
        entries = self._slots[slots]
        cache_misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        entries[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        token_ids = pa.concat_arrays([self._ids, self._encode_each(new_words)])
        # Frequent words tend to be cached early, so nothing is evicted once the cache is full.
        if token_ids.nbytes + self._words.nbytes + new_words.nbytes <= CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                token_ids,
            )
            self._slots[slots[cache_misses]] = entries[cache_misses]
        return token_ids.take(entries)


def worker_encoder(spark: SparkSession, vocabulary: str) -> Callable[[], Encoder]:
    """Return a getter for a per-worker encoder, so its cache is reused across a stage's tasks."""
    # A worker retains its copy of a broadcast value for as long as its tasks keep using it.
    broadcast_state = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            # Each task has one core, so extra tokenizer threads would only add contention.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["vocabulary"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder
