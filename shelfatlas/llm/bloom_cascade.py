"""Bloom filter cascade for exact set membership without a join, given a fully known key universe.

The first Bloom filter stores the member keys. The second stores the first filter's false positives from the
universe, the third stores the members that pass the second, and so on until a filter has no false positives
(Larisch et al., 2017). A key is a member if it passes an odd number of consecutive filters, starting from the first.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfatlas.storage.scratch import checkpoint

# This many hash functions gives a false positive rate of 1 in 16.
_MIN_HASHES = 4


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter's hash parameters and bit array, stored as a constant column of 64-bit ``words``."""

    seed: int
    n_hashes: int
    n_words: int
    words: Column

    @classmethod
    def of(
        cls, keys_df: DataFrame, n_keys: int, n_hashes: int, seed: int
    ) -> "BloomFilter":
        """Build a filter from the ``key`` column. Executors set the bits; only the aggregated words are collected."""
        n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)
        bits_df = keys_df.select(
            F.explode(_bit_positions(F.col("key"), seed, n_hashes, n_words)).alias(
                "bit"
            )
        )
        words = dict(
            bits_df.groupBy(F.expr("bit div 64"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
            .collect()
        )
        # Send the words to the JVM as a single string, which Catalyst constant-folds into an array literal.
        serialized_words = ",".join(
            str(words.get(index, 0)) for index in range(n_words)
        )
        return cls(
            seed,
            n_hashes,
            n_words,
            F.split(F.lit(serialized_words), ",").cast("array<bigint>"),
        )

    def passes(self, key: Column) -> Column:
        bits = _bit_positions(key, self.seed, self.n_hashes, self.n_words)
        return F.forall(
            bits,
            lambda bit: F.getbit(
                F.get(self.words, F.shiftright(bit, 6).cast("int")), bit % 64
            )
            == 1,
        )


def _bit_positions(key: Column, seed: int, n_hashes: int, n_words: int) -> Column:
    hash_indices = F.sequence(F.lit(1), F.lit(n_hashes))
    return F.transform(
        hash_indices,
        lambda index: F.pmod(F.xxhash64(F.lit(seed), index, key), F.lit(64 * n_words)),
    )


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters whose levels alternate between member keys and false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, keys_df: DataFrame, universe_df: DataFrame) -> "BloomCascade":
        """Build a cascade that distinguishes the ``key`` values in ``keys_df`` from all others in ``universe_df``.

        Both inputs may contain duplicates. The first filter is sized to produce no more false positives than there
        are members, so the cascade grows linearly with the member count and only logarithmically with the universe.
        Only keys that pass that filter are shuffled. The cascade is sent to every task and takes under ten bytes
        per member for a universe of trillions, so the caller must bound the number of members.
        """
        members_df = checkpoint(keys_df.select("key").distinct())
        n_members = members_df.count()
        if not n_members:
            return cls(())
        n_universe = universe_df.agg(F.approx_count_distinct("key")).first()[0]
        n_hashes = max(_MIN_HASHES, math.ceil(math.log2(1 + n_universe / n_members)))
        levels = [BloomFilter.of(members_df, n_members, n_hashes, seed=0)]

        candidates_df = universe_df.filter(levels[0].passes(F.col("key"))).select(
            "key", F.lit(False).alias("listed")
        )
        labelled_df = candidates_df.union(members_df.withColumn("listed", F.lit(True)))
        unresolved_df = checkpoint(
            labelled_df.groupBy("key").agg(F.max("listed").alias("listed"))
        )
        while n_false_positives := (
            false_positives_df := unresolved_df.filter(
                F.col("listed") == (len(levels) % 2 == 0)
            )
        ).count():
            levels.append(
                BloomFilter.of(
                    false_positives_df, n_false_positives, _MIN_HASHES, seed=len(levels)
                )
            )
            unresolved_df = unresolved_df.filter(levels[-1].passes(F.col("key")))
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether the key is a member. The result is exact only for members and keys in the universe."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member
