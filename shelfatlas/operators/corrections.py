"""Upserts of incoming records, which insert new observations or update existing ones with the same ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.text import is_number
from shelfatlas.operators.partitioning import split_hot_keys
from shelfatlas.storage.scratch import store


def filter_valid_changes(records: DataFrame) -> DataFrame:
    """Keep the typed records that have an ID, a received timestamp and a numeric price."""
    return records.filter(
        F.isnotnull("obs_id")
        & F.isnotnull("received_at")
        & is_number("normalized_price")
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per ID by ``received_at``, breaking ties by last file name and line number."""
    latest = F.max_by(F.struct("*"), F.struct("received_at", "file_name", "line_no"))
    return changes.groupBy("obs_id").agg(latest.alias("change")).select("change.*")


def upsert_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``target``, returning one row per ID with its ``merge_action``.

    A change replaces a target row whose ``received_at`` is earlier or null. A single aggregation merges and
    deduplicates both inputs, with one shuffle and no join. It sorts entire rows, so the input is first repartitioned
    according to its row count. Only hot keys are pre-aggregated before the shuffle.
    """
    columns = target.columns
    changes = store(changes.select(*columns, "file_name", "line_no"))
    versions = target.withColumn("is_stored", F.lit(True)).unionByName(
        changes.withColumn("is_stored", F.lit(False)), allowMissingColumns=True
    )
    regular_rows, hot_rows = split_hot_keys(versions, "obs_id")
    merged = _winners(regular_rows, columns)
    return (
        merged
        if hot_rows is None
        else merged.unionByName(_winners(hot_rows.distinct(), columns))
    )


def _winners(versions: DataFrame, columns: list[str]) -> DataFrame:
    precedence = F.struct("received_at", "is_stored", "file_name", "line_no")
    merged = versions.groupBy("obs_id").agg(
        F.max_by(F.struct(*columns, "is_stored"), precedence).alias("winner"),
        F.bool_or("is_stored").alias("existed"),
    )
    action = "CASE WHEN winner.is_stored THEN 'kept' WHEN existed THEN 'updated' ELSE 'inserted' END AS merge_action"
    return merged.selectExpr("winner.*", action).drop("is_stored")
