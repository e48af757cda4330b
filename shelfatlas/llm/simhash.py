"""SimHash fingerprinting and Hamming radius search, using only built-in DataFrame functions."""

import json
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.columns import ColumnOrName, as_column
from shelfatlas.llm.batches import null_to_empty
from shelfatlas.operators.joins import with_group_aggregates
from shelfatlas.storage.scratch import store

FINGERPRINT_BITS = 64

# A term is a run of letters, marks and digits, or a single character of a script that is written without spaces.
_TERM_PATTERN = r"[\p{IsHan}\p{IsHiragana}]|[\p{L}\p{M}\p{N}&&[^぀-ゟ一-鿿]]+"

_MAX_WEIGHT = 16


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """Return the ``keys`` and 64-bit SimHash ``fingerprint`` of each document.

    For each bit, every distinct term in the lowercased text adds its weight if its hash has that bit set, and
    subtracts it otherwise. The fingerprint bit is set if the sum is positive. Terms are weighted by length, capped
    at 16, because long words are rarer and more informative. A fingerprint therefore depends only on its text and
    is comparable across corpora.

    Texts are never truncated. Null text or text without terms gets fingerprint 0, and a tied bit is 0. Rows are
    deduplicated by keys and text, including null keys. Other columns are ignored, and empty input returns an empty
    result.
    """
    content = null_to_empty(text)
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = docs.select(
        *(F.col(key).alias(name) for key, name in zip(keys, key_aliases)),
        content.alias("text"),
    )
    terms = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_TERM_PATTERN), 0)
    )
    weighted_terms = (
        texts.select(
            *key_aliases, F.xxhash64("text").alias("version"), terms.alias("terms")
        )
        .select(*key_aliases, "version", F.explode_outer("terms").alias("term"))
        .selectExpr(
            "*",
            "xxhash64(term) AS hash",
            f"least(nvl(length(term), 0), {_MAX_WEIGHT}) AS weight",
        )
    )
    # Each sum packs the weights for two bits into its 32-bit halves. Terms are partially aggregated before the shuffle.
    half = FINGERPRINT_BITS // 2
    weight_sums = weighted_terms.groupBy(*key_aliases, "version").agg(
        F.sum("weight").alias("total"),
        *(
            F.expr(f"sum((hash >> {bit} & {1 << half | 1}L) * weight) AS for_{bit}")
            for bit in range(half)
        ),
    )
    bit_weights = [
        f"(for_{bit % half} >> {bit // half * half} & {(1 << half) - 1}L)"
        for bit in range(FINGERPRINT_BITS)
    ]
    fingerprint = " | ".join(
        f"(bigint(2 * {weight} > total) << {bit})"
        for bit, weight in enumerate(bit_weights)
    )
    return weight_sums.select(*key_aliases, F.expr(fingerprint)).toDF(
        *keys, "fingerprint"
    )


def distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(as_column(a).bitwiseXOR(as_column(b)))


def hamming_similarity(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - distance(a, b) / FINGERPRINT_BITS


def neighbours(
    fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6, tile_size: int = 512
) -> DataFrame:
    """Return each distinct non-null ``fingerprint`` with its ``n_rows`` and its neighbours (``near``), sorted ascending.

    The bits are split into ``n_blocks`` blocks. Fingerprints within ``radius`` differ in at most ``radius`` blocks,
    so they share a bucket in the hash table keyed on the others (Manku, Jain and Das Sarma, 2007). More blocks mean
    more tables with smaller buckets; the defaults suit billions of fingerprints.

    Fingerprints are deduplicated before indexing. Skewed buckets are split into tiles of about ``tile_size``; tile
    pairs are compared in separate tasks, which emit only matches. A neighbour list is bounded by the size of the
    Hamming ball, 43,744 values at radius 3.
    """
    if not 0 <= radius < n_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"The radius must be less than n_blocks, which is at most {FINGERPRINT_BITS}."
        )
    counts = store(
        fingerprints.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.count("*").alias("n_rows"))
    )
    tables = _block_tables(radius, n_blocks)
    entries = counts.select(
        "fingerprint", F.posexplode(tables["mask"]).alias("table", "mask")
    ).selectExpr("fingerprint", "table", "fingerprint & mask AS bucket")
    bucket_keys = ["table", "bucket"]
    tiles = (
        with_group_aggregates(entries, bucket_keys, having="n_rows > 1")
        .withColumn("n_tiles", F.ceil(F.col("n_rows") / tile_size))
        .groupBy(
            *bucket_keys,
            "n_tiles",
            F.pmod(F.xxhash64("fingerprint"), "n_tiles").alias("tile"),
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
    )
    other_tiles = tiles.selectExpr(
        *bucket_keys, "other_tile AS tile", "tile AS other_tile", "members AS others"
    )

    def is_match(other: Column) -> Column:
        """Check that the pair is within the radius and does not share a bucket in an earlier table."""
        diff_bits = F.col("fingerprint").bitwiseXOR(other)
        is_new_pair = F.forall(
            F.get(tables["skipped"], "table"),
            lambda block_mask: diff_bits.bitwiseAND(block_mask) != 0,
        )
        return F.bit_count(diff_bits).between(1, radius) & is_new_pair

    matches = (
        tiles.join(other_tiles, [*bucket_keys, "tile", "other_tile"])
        .select("table", "others", F.explode("members").alias("fingerprint"))
        .groupBy("fingerprint")
        .agg(
            F.sort_array(F.flatten(F.collect_list(F.filter("others", is_match)))).alias(
                "near"
            )
        )
    )
    return counts.join(matches, "fingerprint", "left").withColumn(
        "near", F.coalesce("near", F.array())
    )


def _block_tables(radius: int, n_blocks: int) -> Column:
    """Return each hash table's key ``mask`` and the masks of the blocks ``skipped`` below its highest key block."""
    bounds = [FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]

    def build_mask(*blocks: int) -> int:
        bits = sum((1 << bounds[block + 1]) - (1 << bounds[block]) for block in blocks)
        return int.from_bytes(bits.to_bytes(FINGERPRINT_BITS // 8), signed=True)

    tables = [
        {
            "mask": build_mask(*key_blocks),
            "skipped": [
                build_mask(block)
                for block in range(key_blocks[-1])
                if block not in key_blocks
            ],
        }
        for key_blocks in combinations(range(n_blocks), n_blocks - radius)
    ]
    return F.from_json(
        F.lit(json.dumps(tables)), "array<struct<mask: bigint, skipped: array<bigint>>>"
    )
