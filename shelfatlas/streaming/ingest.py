"""Streaming jobs that ingest observations and append them to tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfatlas.operators.cleaning import price_rejection_reason, priced
from shelfatlas.operators.prices import ITEM_KEYS, join_bundles
from shelfatlas.operators.text_match import assign_zone
from shelfatlas.plans.stages import Study
from shelfatlas.sources.deliveries import parse_delivered_records
from shelfatlas.sources.tables import OBSERVATION_COLUMNS, Inputs
from shelfatlas.storage.batch_tables import AppendTable, MergeTable
from shelfatlas.storage.scratch import checkpoint
from shelfatlas.streaming.workspace import TriggerOptions, Workspace

_RECORD_SCHEMA = "file_name string, line_no bigint, " + ", ".join(
    f"{name} string" for name in OBSERVATION_COLUMNS
)
_ENRICHED_SCHEMA = "obs_id bigint, bundle string, zipcode bigint, spec_uuid string, normalized_size_units string, price double"


def stream_delivery_ingest(
    spark: SparkSession,
    inputs: Inputs,
    workspace: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Route delivered records to the workspace's ``accepted`` and ``quarantine`` tables, and return counts by file.

    All lines of a delivery must arrive in one micro-batch, because parsing needs the header; otherwise the query fails.
    """
    job_workspace = Workspace(spark, workspace, pace)
    accepted = AppendTable(job_workspace / "accepted", _RECORD_SCHEMA)
    quarantine = AppendTable(
        job_workspace / "quarantine", f"{_RECORD_SCHEMA}, reason string"
    )
    files = AppendTable(job_workspace / "files", "file_name string")

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        files.append(batch_id, _validated_file_names(lines))
        records = checkpoint(
            parse_delivered_records(lines).withColumn(
                "reason", price_rejection_reason()
            )
        )
        accepted.append(batch_id, records.filter("reason IS NULL"))
        quarantine.append(batch_id, records.filter("reason IS NOT NULL"))

    job_workspace.run(job_workspace.read(inputs, "observation_lines"), ingest_batch)

    outcomes = (
        accepted.read()
        .selectExpr("file_name", "'accepted' AS outcome")
        .union(quarantine.read().select("file_name", "reason"))
        .union(files.read().selectExpr("file_name", "NULL"))
    )
    counts = (
        F.count_if(F.col("outcome") == name).alias(f"n_{name}")
        for name in ("accepted", "shifted", "bad_price")
    )
    return outcomes.groupBy("file_name").agg(*counts)


def _validated_file_names(lines: DataFrame) -> DataFrame:
    """Return the batch's file names. A missing header raises an error, as the file's records would be lost."""
    error_expr = "raise_error(concat(file_name, ' arrived without its header'))"
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_no").alias("first_line_no")
    )
    return first_lines.selectExpr(
        f"if(first_line_no = 0, file_name, {error_expr}) AS file_name"
    )


def stream_enrich_observations(
    spark: SparkSession,
    inputs: Inputs,
    workspace: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Append deduplicated observations, with ZIP and bundles, to the workspace's ``enriched`` table and return it.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state. Processed IDs are
    kept sorted and compacted in the ``seen`` table, and each batch reads only the key ranges covering its own IDs.
    """
    study = Study(spark, inputs)
    centroids = checkpoint(study.centroids)
    job_workspace = Workspace(spark, workspace, pace)
    enriched = AppendTable(job_workspace / "enriched", _ENRICHED_SCHEMA)
    seen_ids = MergeTable(
        job_workspace / "seen", "obs_id bigint", DataFrame.distinct, sorted_by="obs_id"
    )

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        geocoded_df = assign_zone(batch_df, centroids).filter("zipcode IS NOT NULL")
        enriched_df = (
            join_bundles(geocoded_df, study.bundles)
            .filter("bundle IS NOT NULL")
            .to(enriched.schema)
            .distinct()
        )
        if batch_id:
            seen_ids.upsert(
                batch_id - 1, enriched.read(first_batch=seen_ids.next_batch())
            )
            enriched_df = checkpoint(enriched_df)
            enriched_df = enriched_df.join(
                seen_ids.read_keys(enriched_df), "obs_id", "left_anti"
            )
        enriched.append(batch_id, enriched_df)

    stream = priced(job_workspace.read(inputs, "observations"))
    job_workspace.run(
        stream.select("obs_id", "loc_lat", "loc_long", *ITEM_KEYS, "price"),
        enrich_batch,
    )
    return enriched.read()
