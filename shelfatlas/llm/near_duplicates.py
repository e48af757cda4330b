"""Near-duplicate detection using MinHash LSH, with a star graph of candidate edges per bucket.

1. Sketch every text in one pass. Documents with identical word sequences are collapsed to one representative.
2. Bucket representatives whose signatures match in a band. Each member is compared only with the bucket's
   centre, using the full shingle sets, so a bucket of n documents needs n - 1 comparisons.
3. Two members can be similar even if neither is similar to the centre. For buckets that still span multiple
   components, exact prefix filtering on the rarest shingles finds all remaining edges.
4. Compute the connected components of the edges to get the duplicate groups.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfatlas.llm.batches import map_values, encode_utf8
from shelfatlas.llm.minhash import MinHasher, shingle_hashes, shingles
from shelfatlas.operators.components import with_connected_components
from shelfatlas.operators.joins import Lookup, salted_join, with_group_aggregates
from shelfatlas.storage.scratch import checkpoint, store, temporary_tables


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose ``shingle_words``-word shingles have Jaccard similarity >= ``threshold``.

    LSH misses a pair with similarity s with probability about (1 - s ** band_rows) ** n_bands. With the defaults,
    this false negative rate is 3e-6 at the threshold and 2e-9 at 0.85. A lower threshold needs fewer rows per band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 42
    band_rows: int = 6

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold still match."""
        return Fraction(str(self.threshold)).as_integer_ratio()


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the group) and ``kept`` for each row.

    Text is split on ASCII whitespace, ASCII-lowercased and never truncated. Text shorter than the shingle width
    forms a single shingle. Rows with null or blank text, or with a null id, match nothing and are always kept;
    a null id also gives a null component. Rows that share an id are treated as one document and are kept or dropped
    together. Other columns are ignored, and empty input returns an empty result.
    """
    texts = docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), encode_utf8(text).alias("data")
    )
    sketch_col = map_values(
        F.col("data"),
        lambda: MinHasher(
            similarity.shingle_words, similarity.n_bands, similarity.band_rows
        ).sketch,
        "struct<n_shingles: bigint, digest: binary, buckets: array<bigint>>",
    )
    with temporary_tables():
        sketches_df = store(
            texts.select("doc_id", sketch_col.alias("sketch")).select(
                "doc_id", "sketch.*"
            )
        )
        edges_df = _build_similarity_edges(
            sketches_df.filter("doc_id IS NOT NULL AND n_shingles > 0"),
            texts,
            similarity,
        )
        shingle_counts_df = checkpoint(sketches_df.select("doc_id", "n_shingles"))
        components_df = with_connected_components(
            shingle_counts_df.filter("doc_id IS NOT NULL"), edges_df, "doc_id"
        )
    return components_df.unionByName(
        shingle_counts_df.filter("doc_id IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` marks as kept, with all their columns."""
    groups_df = find_near_duplicate_groups(docs, similarity, doc_id, text)
    duplicate_ids = Lookup(
        groups_df.filter(~F.col("kept")).select(F.col("doc_id").alias(doc_id)), [doc_id]
    )
    return duplicate_ids.join_even(docs, "left_anti").to(docs.schema)


def _build_similarity_edges(
    sketches_df: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build enough edges (``a``, ``b``) between similar documents to connect every similar pair that shares a bucket."""
    exact_edges_df = _build_exact_duplicate_edges(sketches_df)
    members_df = _get_bucket_members(
        sketches_df.join(
            exact_edges_df.selectExpr("a AS doc_id", "digest"),
            ["doc_id", "digest"],
            "anti",
        )
    )
    texts = store(
        Lookup(members_df.select("doc_id").distinct(), ["doc_id"]).join_even(
            texts, "left_semi"
        )
    )
    centre_pairs_df = _pair_with_bucket_centres(members_df)
    star_edges_df = store(
        _confirmed(
            centre_pairs_df.selectExpr("doc_id AS a", "centre AS b"), texts, similarity
        )
    )
    remaining_edges_df = _confirmed(
        _find_cross_component_pairs(
            _find_unresolved_candidates(centre_pairs_df, star_edges_df, texts),
            similarity,
        ),
        texts,
        similarity,
    )
    return (
        exact_edges_df.select("a", "b").union(star_edges_df).union(remaining_edges_df)
    )


def _build_exact_duplicate_edges(sketches_df: DataFrame) -> DataFrame:
    """Build an edge from each document ``a`` to the lowest-id document ``b`` with the same word ``digest``."""
    digests_df = sketches_df.selectExpr("doc_id AS a", "digest")
    return store(
        with_group_aggregates(
            digests_df, ["digest"], F.min("a").alias("b"), having="n_rows > 1"
        ).filter("a != b")
    )


def _get_bucket_members(sketches_df: DataFrame) -> DataFrame:
    """Return the members of each non-singleton ``bucket``. ``company`` sums those buckets' sizes per document."""
    exploded_df = sketches_df.select("doc_id", F.explode("buckets").alias("bucket"))
    members_df = with_group_aggregates(exploded_df, ["bucket"], having="n_rows > 1")
    total_bucket_size = F.sum("n_rows").over(Window.partitionBy("doc_id"))
    return store(
        members_df.select("bucket", "doc_id", total_bucket_size.alias("company"))
    )


def _pair_with_bucket_centres(members_df: DataFrame) -> DataFrame:
    """Pair each bucket member with the bucket's ``centre``, excluding self-pairs.

    The centre is the member with the highest total bucket size (``company``). This tends to be the original, which
    matches more of its edited copies than they match each other. Most bands pick it, so most edges deduplicate.
    """
    with_centre_df = with_group_aggregates(
        members_df,
        ["bucket"],
        F.max(F.struct("company", "doc_id"))["doc_id"].alias("centre"),
    )
    return store(
        with_centre_df.filter("doc_id != centre").select("bucket", "doc_id", "centre")
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold. ``b`` may be a skewed key."""
    numerator, denominator = similarity.ratio

    def meets_threshold(pair: dict[str, bytes]) -> bool:
        shingles_a, shingles_b = (
            shingles(data, similarity.shingle_words) for data in pair.values()
        )
        n_common = len(shingles_a & shingles_b)
        return n_common > 0 and denominator * n_common >= numerator * (
            len(shingles_a) + len(shingles_b) - n_common
        )

    pairs = store(pairs.distinct())
    with_first_text_df = pairs.join(
        texts.selectExpr("doc_id AS a", "data AS first"), "a"
    )
    key_counts_df = pairs.selectExpr("b", "1 AS n_rows")
    text_pairs_df = salted_join(
        with_first_text_df,
        texts.selectExpr("doc_id AS b", "data AS second"),
        ["b"],
        counts=key_counts_df,
    )
    return text_pairs_df.filter(
        map_values(F.struct("first", "second"), lambda: meets_threshold, "boolean")
    ).select("a", "b")


def _find_unresolved_candidates(
    centre_pairs_df: DataFrame, edges_df: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return texts, with their ``component``, that share a bucket with a component they have not been compared to."""
    members_df = centre_pairs_df.join(
        with_connected_components(
            texts.select("doc_id").distinct(), edges_df, "doc_id"
        ),
        "doc_id",
    )
    unresolved_df = with_group_aggregates(
        members_df, ["bucket"], _has_multiple_components(), having="is_mixed"
    )
    return store(
        texts.join(unresolved_df.select("doc_id", "component").distinct(), "doc_id")
    )


def _has_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("is_mixed")


def _find_cross_component_pairs(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate candidate pairs (``a``, ``b``) across components, including every pair that meets the threshold.

    Such a pair can only share shingles that occur in multiple components. With each document's shingles sorted
    rarest first, both documents must have enough remaining at their first shared shingle to reach the threshold,
    which bounds the other's size (Xiao et al., 2008). The join key is therefore shingle and size. Only documents
    outside a shingle's largest component probe for matches, which avoids a self-join of a large component.
    """
    numerator, denominator = similarity.ratio
    suffix_window = Window.partitionBy("doc_id").orderBy(F.desc("n_rows"), "shingle")
    prefixes_df = store(
        _find_shared_shingles(texts, similarity.shingle_words)
        .withColumn("n_left", F.count("*").over(suffix_window))
        .withColumn(
            "max_size",
            F.expr(f"n_left * {numerator + denominator} div {numerator} - size"),
        )
        .filter("max_size >= n_left")
        .selectExpr(
            "shingle",
            "doc_id",
            "component",
            "size",
            "max_size",
            "component != largest AS seeks",
        )
    )
    sizes_df = prefixes_df.groupBy("shingle").agg(F.collect_set("size").alias("sizes"))
    probes_df = store(
        salted_join(prefixes_df.filter("seeks"), sizes_df, ["shingle"]).selectExpr(
            "shingle",
            "(doc_id, component, size) AS seeker",
            f"explode(filter(sizes, n -> n <= max_size AND n * {denominator} >= size * {numerator})) AS size",
        )
    )
    return (
        salted_join(prefixes_df, probes_df, ["shingle", "size"])
        .filter(
            "seeker.size <= max_size AND component != seeker.component AND (NOT seeks OR doc_id < seeker.doc_id)"
        )
        .selectExpr("doc_id AS a", "seeker.doc_id AS b")
    )


def _find_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per document and ``shingle`` shared with another component, along with the document's ``size``."""

    def compute_signed_hashes(data: bytes) -> np.ndarray:
        return shingle_hashes(data, width).astype(np.int64)

    hashes_col = map_values(
        F.col("data"), lambda: compute_signed_hashes, "array<bigint>"
    )
    shingle_sets_df = store(
        with_group_aggregates(texts, ["component"])
        .withColumn("shingles", hashes_col)
        .drop("data")
    )
    exploded_df = shingle_sets_df.selectExpr(
        "doc_id",
        "component",
        "n_rows AS n_members",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    largest_component = F.max_by("component", "n_members").alias("largest")
    return with_group_aggregates(
        exploded_df,
        ["shingle"],
        largest_component,
        _has_multiple_components(),
        having="is_mixed",
    )
