"""A bounded-size Bloom filter that drops most non-matching rows before a join's shuffle.

The filter has no false negatives, and the exact join that follows removes false positives.
Exceeding its capacity raises the false positive rate but does not change the join result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

MIN_WORDS = 1 << 16
MAX_WORDS = 1 << 20

# Each key sets four bits in one 64-bit word. The low bits of its hash select the bit positions,
# and the remaining bits select the word.
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter of `n_words` words. `words` has a (word, bits) row per nonzero word."""

    words: DataFrame
    n_words: int

    @classmethod
    def of(cls, keys: DataFrame, key_hash: Column, n_keys: int) -> BloomFilter:
        """Build a filter from the 64-bit `key_hash` of each of the `n_keys` rows."""
        n_words = min(max(n_keys // 4, MIN_WORDS), MAX_WORDS)
        keys_by_word = keys.groupBy(_word(key_hash, n_words).alias("word"))
        return cls(keys_by_word.agg(bit_or(_bit_mask(key_hash)).alias("bits")), n_words)

    def keep(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return rows whose key might be present, broadcasting the filter to avoid a shuffle."""
        words = self.words.toDF("_word", "_bits")
        mask = _bit_mask(col("_hash"))
        join_condition = (col("_word") == _word(col("_hash"), self.n_words)) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        hashed = df.withColumn("_hash", key_hash)
        return hashed.join(broadcast(words), join_condition).select(*df.columns)

    def to_numpy(self) -> np.ndarray:
        """Collect the filter into an array of at most 8 MiB, for `might_contain` on executors."""
        indices, bits = (column.to_numpy() for column in self.words.toArrow().columns)
        words = np.zeros(self.n_words, np.uint64)
        words[indices] = bits.view(np.uint64)
        return words


def might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test unsigned `hashes` for possible membership in a filter exported by `to_numpy`."""
    probed_words = words[(hashes >> _WORD_SHIFT) % len(words)]
    bit_tests = (probed_words >> (hashes >> shift & 63) for shift in _BIT_SHIFTS)
    return (reduce(np.bitwise_and, bit_tests) & 1).astype(bool)


def _word(key_hash: Column, n_words: int) -> Column:
    return shiftrightunsigned(key_hash, _WORD_SHIFT) % n_words


def _bit_mask(key_hash: Column) -> Column:
    one = lit(1).cast("bigint")
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS
    )
    bits = (call_function("shiftleft", one, position) for position in positions)
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
