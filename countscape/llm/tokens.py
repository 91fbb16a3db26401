"""Encode text as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from countscape.llm.corpus import decoded

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 48 * 1024 * 1024

# Each `Encoder.encode` call scans the whole word cache; pass about this much text to amortize it.
CHUNK_BYTES = 8 * 1024 * 1024

_PROBE_TEXT = "It's two  lines,\nof 12 words... été, or so.".encode()
_PERIOD_AFTER_LETTER = re.compile(rb"\.(?<=[A-Za-z]\.)")
_COMMA_AFTER_LETTER = re.compile(rb",(?<=[A-Za-z],)")


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoder:
    """A tokenizer for use inside tasks. Each Python worker loads it once, with its word cache."""

    shared: Broadcast
    by_word: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str, by_word: bool = False) -> Encoder:
        """Load a vocabulary file on the driver and broadcast it, so executors need no local copy.

        `by_word` caches the ids of each word, which is several times faster. It raises ValueError
        unless the tokenizer drops whitespace and splits letters from punctuation.
        """
        broadcast = spark.sparkContext.broadcast((Tokenizer.from_file(path), {}))
        encoder = cls(broadcast, by_word)
        if not np.array_equal(
            encoder.encode([_PROBE_TEXT]), cls(broadcast, False).encode([_PROBE_TEXT])
        ):
            raise ValueError(f"{path} gives other ids word by word")
        return encoder

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text, without adding special tokens."""
        id_lists = self._join_words(texts) if self.by_word else self._tokenize(texts)
        # Arrow would otherwise retain its hash table's memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        ids = id_lists.values.to_numpy().astype(ID_TYPE, copy=False)
        return [ids[start:end] for start, end in pairwise(id_lists.offsets.to_pylist())]

    def _join_words(self, texts: list[bytes]) -> pa.ListArray:
        spaced = (_PERIOD_AFTER_LETTER.sub(b" .", text) for text in texts)
        spaced = (_COMMA_AFTER_LETTER.sub(b" ,", text) for text in spaced)
        words = pc.ascii_split_whitespace(
            pa.array(spaced, pa.binary()).view(pa.string())
        )
        id_lists = self._look_up(words.values.view(pa.binary()))
        return pa.ListArray.from_arrays(
            id_lists.offsets.take(words.offsets), id_lists.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, appending new words to the cache's two parallel arrays."""
        cache = self.shared.value[1]
        cached_words, ids = cache.pop("entries", None) or (
            words[:0],
            self._tokenize([]),
        )
        encoded = pa.concat_arrays([cached_words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [ids, self._tokenize(encoded.dictionary[len(cached_words) :].to_pylist())]
        )
        if encoded.dictionary.nbytes + ids.nbytes <= CACHE_BYTES:
            cache["entries"] = encoded.dictionary, ids
        return ids.take(encoded.indices[len(cached_words) :])

    def _tokenize(self, texts: list[bytes]) -> pa.ListArray:
        tokenizer = self.shared.value[0]
        model = tokenizer.model

        def encode_text(text: bytes) -> list[int]:
            # Fast path: a-z words skip normalization and pre-tokenization, the costliest steps.
            if self.by_word and text.isalpha() and text.islower():
                return [token.id for token in model.tokenize(text.decode())]
            return tokenizer.encode(decoded(text), add_special_tokens=False).ids

        return pa.array(map(encode_text, texts), pa.list_(pa.uint32()))
