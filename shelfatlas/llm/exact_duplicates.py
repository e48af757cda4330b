"""Exact deduplication: group documents by a 128-bit content hash, then verify matches by comparing bytes.

Only hashes are counted across the full corpus. Content is compared only when its hash occurs more than once, using
partial aggregation to merge duplicates before the shuffle, so no single task receives all rows of a large group.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.columns import ColumnOrName
from shelfatlas.llm.batches import null_to_empty
from shelfatlas.operators.joins import Lookup, salted_join
from shelfatlas.storage.scratch import store

ContentHash = Callable[[Column], Column]


def remove_whitespace(text: ColumnOrName) -> Column:
    """Remove all ASCII whitespace from the text, treating null as an empty string."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)),
        " \t\n\v\f\r",
        null_to_empty(text),
    )


def hash_128(content: Column) -> Column:
    return F.unhex(F.md5(content))


def find_exact_duplicate_groups(
    docs: DataFrame,
    content: ColumnOrName = "text",
    preference: Column | None = None,
    doc_id: str = "doc_id",
    content_hash: ContentHash = hash_128,
    **extra_columns: Callable[[Column], Column],
) -> DataFrame:
    """Group rows by identical content and return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each row.

    Each group keeps the row with the lowest ``preference``, breaking ties by lowest id; nulls sort last in both.
    ``extra_columns`` maps additional output column names to functions of the content.

    Content is compared in full regardless of length, and null is treated as empty. Identical rows each count toward
    ``group_size`` and get the same ``kept`` flag; :func:`drop_exact_duplicates` keeps only one of them. Other columns
    are ignored, and empty input returns an empty result.
    """
    ranked_df = docs.select(
        F.col(doc_id), _dedup_sort_key(preference, doc_id), null_to_empty(content)
    ).toDF("doc_id", "rank", "content")
    ranked_df = ranked_df.withColumns(
        {name: column_fn(F.col("content")) for name, column_fn in extra_columns.items()}
    )
    unique_df, candidates_df = _split_by_hash_uniqueness(
        ranked_df, "content", content_hash
    )
    candidates_df = store(candidates_df)
    groups_df = candidates_df.groupBy("content").agg(
        F.min("rank")["id"].alias("keep_id"), F.count("*").alias("group_size")
    )
    unique_df = unique_df.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    result_df = salted_join(candidates_df, groups_df, ["content"]).unionByName(
        unique_df
    )
    return result_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.expr("doc_id <=> keep_id AS kept"),
        *extra_columns,
    )


def drop_exact_duplicates(
    docs: DataFrame,
    content: ColumnOrName = "text",
    preference: Column | None = None,
    doc_id: str = "doc_id",
    content_hash: ContentHash = hash_128,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group defined by :func:`find_exact_duplicate_groups`."""
    unique_df, candidates_df = _split_by_hash_uniqueness(docs, content, content_hash)
    ranked_df = candidates_df.select(
        F.struct("*"), _dedup_sort_key(preference, doc_id), null_to_empty(content)
    ).toDF("row", "rank", "content")
    return unique_df.union(
        ranked_df.groupBy("content")
        .agg(F.min_by("row", "rank").alias("row"))
        .select("row.*")
    )


def _dedup_sort_key(preference: Column | None, doc_id: str) -> Column:
    """Build the sort key for a duplicate group. The row with the lowest key is kept."""
    preference = F.lit(0) if preference is None else preference
    return F.struct(
        preference.isNull(),
        preference.alias("preference"),
        F.isnull(doc_id),
        F.col(doc_id).alias("id"),
    )


def _split_by_hash_uniqueness(
    docs: DataFrame, content: ColumnOrName, content_hash: ContentHash
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those with a unique hash and duplicate candidates that still need a byte comparison."""
    hashed_df = docs.select(
        F.struct("*").alias("row"), content_hash(null_to_empty(content)).alias("hash")
    )
    duplicate_hashes = Lookup(
        hashed_df.groupBy("hash")
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1"),
        ["hash"],
    )
    hashed_df = duplicate_hashes.join(hashed_df, "left", counts=duplicate_hashes.rows)
    return hashed_df.filter("n_rows IS NULL").select("row.*"), hashed_df.filter(
        "n_rows IS NOT NULL"
    ).select("row.*")
