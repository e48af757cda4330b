"""Streaming jobs that incrementally maintain price statistics.

Uploads can arrive days late and none may be dropped, so there is no watermark. Each micro-batch is reduced to
partial aggregates that can be merged in any order, and these are upserted into a table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfatlas.functions.calendar import week_start
from shelfatlas.operators import prices
from shelfatlas.operators.cleaning import priced
from shelfatlas.operators.correlation import correlate
from shelfatlas.operators.prices import (
    CELL_KEYS,
    CELL_SCHEMA,
    ITEM_KEYS,
    PRICE_GROUP_KEYS,
    UNIT_COLUMN,
)
from shelfatlas.operators.text_match import aggregate_by_position
from shelfatlas.plans.stages import DEFAULT_STATE, Study
from shelfatlas.sources.sinks import publish_view
from shelfatlas.sources.tables import Inputs
from shelfatlas.storage.batch_tables import AppendTable, MergeTable
from shelfatlas.storage.scratch import checkpoint
from shelfatlas.streaming.workspace import TriggerOptions, Workspace

_PRICE_COLUMNS = ["loc_lat", "loc_long", *ITEM_KEYS, "price"]


def stream_price_income_correlation(
    spark: SparkSession,
    inputs: Inputs,
    state: str = DEFAULT_STATE,
    workspace: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain each bundle's price-income correlation over all observations and return the latest coefficients.

    After each micro-batch, the coefficients are written to the workspace's ``coefficients`` table and published as
    ``current_correlation``. Price totals are the only state; mean prices and food metrics are recomputed from them.
    """
    study = Study(spark, inputs, state)
    study.pin_zones()
    job_workspace = Workspace(spark, workspace, pace)
    totals = MergeTable(
        job_workspace / "totals",
        prices.TOTALS_SCHEMA,
        lambda df: prices.merge_totals(df, CELL_KEYS),
    )
    coefficients = AppendTable(
        job_workspace / "coefficients",
        "bundle string, n_zones bigint, pearson_r double",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.upsert(batch_id, study.totals_of(batch_df))
        coefficients.append(
            batch_id, correlate(study.with_income(prices.price_index(totals.read())))
        )
        publish_view(coefficients.read_latest(), "current_correlation")

    job_workspace.run(
        priced(job_workspace.read(inputs, "observations")).select(*_PRICE_COLUMNS),
        process_batch,
    )
    return publish_view(coefficients.read_latest(), "current_correlation")


def stream_weekly_prices(
    spark: SparkSession,
    inputs: Inputs,
    workspace: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain price statistics by observation week, ZIP, bundle and unit. Late-arriving data updates past weeks.

    Weeks start on Monday. ``n_late`` counts the prices that were received after their week had ended.
    """
    study = Study(spark, inputs)
    centroids = checkpoint(study.centroids)
    group_keys = ["week_start", *CELL_KEYS]
    merge_functions = {
        "n_prices": F.sum,
        "price_sum": F.sum,
        "n_late": F.sum,
        "min_price": F.min,
        "max_price": F.max,
    }
    job_workspace = Workspace(spark, workspace, pace)
    weekly_stats = MergeTable(
        job_workspace / "weeks",
        f"week_start date, {CELL_SCHEMA}, "
        "n_prices bigint, price_sum double, n_late bigint, min_price double, max_price double",
        lambda df: df.groupBy(*group_keys).agg(
            *(merge(name).alias(name) for name, merge in merge_functions.items())
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_stats = aggregate_by_position(
            prices.join_price_groups(batch_df, study.bundles),
            centroids,
            ["week_start", *PRICE_GROUP_KEYS],
            F.count("*").alias("n_prices"),
            F.sum("price").alias("price_sum"),
            F.count_if(F.datediff("received_on", "week_start") >= 7).alias("n_late"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        weekly_stats.upsert(batch_id, batch_stats)

    observations = priced(job_workspace.read(inputs, "observations")).filter(
        "observed_at IS NOT NULL"
    )
    date_columns = [
        week_start("observed_at").alias("week_start"),
        F.col("received_at").cast("date").alias("received_on"),
    ]
    job_workspace.run(
        observations.select(*_PRICE_COLUMNS, *date_columns), process_batch
    )
    return weekly_stats.read().selectExpr(
        *group_keys,
        "n_prices",
        "n_late",
        "price_sum / n_prices AS avg_price",
        "min_price",
        "max_price",
    )


def stream_latest_shelf_price(
    spark: SparkSession,
    inputs: Inputs,
    workspace: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain the latest observed price per shop and product, breaking timestamp ties by the highest ``obs_id``."""
    key_columns = ["place_id", *ITEM_KEYS]
    value_columns = ["observed_at", "obs_id", "price"]
    job_workspace = Workspace(spark, workspace, pace)
    latest_prices = MergeTable(
        job_workspace / "shelves",
        f"place_id bigint, spec_uuid string, {UNIT_COLUMN} string, obs_id bigint, observed_at timestamp_ntz, price double",
        lambda df: df.groupBy(*key_columns)
        .agg(F.max(F.struct(*value_columns)).alias("latest"))
        .select(*key_columns, "latest.*"),
    )
    observations = (
        priced(job_workspace.read(inputs, "observations"))
        .select(*key_columns, *value_columns)
        .dropna()
    )
    job_workspace.run(
        observations,
        lambda batch_df, batch_id: latest_prices.upsert(batch_id, batch_df),
    )
    return latest_prices.read()
