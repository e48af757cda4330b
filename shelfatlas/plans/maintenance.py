"""Jobs that update stored results with later deliveries of new and corrected observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfatlas.functions.text import number
from shelfatlas.operators import corrections, prices
from shelfatlas.operators.prices import CELL_KEYS, CELL_SCHEMA, ITEM_KEYS, UNIT_COLUMN
from shelfatlas.operators.text_match import assign_zone
from shelfatlas.plans.stages import Study
from shelfatlas.sources.deliveries import parse_delivered_records, typed_records
from shelfatlas.sources.tables import Inputs, load_table
from shelfatlas.storage.batch_tables import MergeTable
from shelfatlas.storage.folders import Folder
from shelfatlas.storage.scratch import checkpoint, scratch_path

_INDEX_INPUT_COLUMNS = [
    "obs_id",
    "received_at",
    "loc_lat",
    "loc_long",
    *ITEM_KEYS,
    "normalized_price",
]

# An observation's contribution to the index. The ledger stores the current one and the one its last update retracted.
_CONTRIBUTION_TYPE = (
    f"struct<zipcode: bigint, spec_uuid: string, {UNIT_COLUMN}: string, price: double>"
)
_LEDGER_SCHEMA = f"obs_id bigint, received_at timestamp_ntz, version int, added {_CONTRIBUTION_TYPE}, withdrawn {_CONTRIBUTION_TYPE}"

_EXACT_SUM_TYPE = "decimal(38, 17)"
_PART_SCHEMAS = {
    "totals": f"{CELL_SCHEMA}, exponent int, n_prices bigint, price_sum {_EXACT_SUM_TYPE}, price_magnitude {_EXACT_SUM_TYPE}",
    "index": "zipcode bigint, bundle string, n_prices bigint, food_metric double",
}


def _parse_valid_changes(observation_lines: DataFrame) -> DataFrame:
    return corrections.filter_valid_changes(
        typed_records(parse_delivered_records(observation_lines))
    )


def merge_observation_deliveries(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Upsert deliveries into the observations, write the result to the new folder ``output`` and return its main columns.

    The folder is published only after the write completes, so an interrupted run is safe to retry.
    """
    merged = corrections.upsert_changes(
        load_table(spark, inputs, "observations"),
        _parse_valid_changes(load_table(spark, inputs, "observation_lines")),
    )
    folder = Folder(spark, output or scratch_path(spark, "observations"))
    with folder.publishing() as path:
        merged.write.parquet(path)
    return (
        spark.read.schema(merged.schema)
        .parquet(folder.path)
        .select(
            "obs_id",
            "merge_action",
            "received_at",
            "loc_lat",
            "loc_long",
            "normalized_price",
            UNIT_COLUMN,
            "spec_uuid",
        )
    )


class StoredPriceIndex:
    """A ZIP price index stored in a folder and updated incrementally, without rescanning the observations.

    A ``ledger``, sorted by ID, stores each observation's contribution. An update looks up only the changed IDs and
    upserts them into the ledger, then publishes a new version of the ``index`` and its underlying price ``totals``.
    If a run stops between these steps, the next run completes it. ``inputs`` supplies the taxonomy, the zone list
    and the gazetteer; if these change, build a new index.
    """

    def __init__(self, spark: SparkSession, inputs: Inputs, path: str):
        self._study = Study(spark, inputs)
        self._folder = Folder(spark, path)
        self._ledger = MergeTable(
            self._folder / "ledger", _LEDGER_SCHEMA, _latest_entries, sorted_by="obs_id"
        )

    def exists(self) -> bool:
        return self._n_versions() > 0

    def read(self) -> DataFrame:
        """Return the latest published version of the index."""
        self._require_built()
        return self._part("index", self._version(self._n_versions() - 1).path)

    def build(self, observations: DataFrame) -> None:
        """Build the initial version, deduplicating observations by ID."""
        if self.exists():
            raise FileExistsError(f"{self._folder.path} holds an index already.")
        self._record(
            0,
            observations.select(
                *_INDEX_INPUT_COLUMNS,
                F.lit(None).cast(_CONTRIBUTION_TYPE).alias("withdrawn"),
            ),
        )

    def apply(self, observation_lines: DataFrame) -> None:
        """Apply the deliveries and publish a new version if anything changed."""
        self._require_built()
        self._publish_recorded()
        changes = _parse_valid_changes(observation_lines).select(
            *_INDEX_INPUT_COLUMNS, "file_name", "line_no"
        )
        changes = checkpoint(corrections.get_latest_changes(changes))
        existing = self._ledger.read_keys(changes).selectExpr(
            "obs_id", "received_at AS stored_at", "added AS withdrawn"
        )
        is_new_or_updated = "stored_at IS NULL OR stored_at < received_at"
        upserts = checkpoint(
            changes.join(existing, "obs_id", "left").filter(is_new_or_updated)
        )
        if not upserts.isEmpty():
            self._record(self._n_versions(), upserts)

    def _require_built(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"No index has been built in {self._folder.path}.")

    def _n_versions(self) -> int:
        return sum(name.startswith("version-") for name in self._folder.names())

    def _version(self, number: int) -> Folder:
        return self._folder / f"version-{number:06d}"

    def _part(self, table_name: str, path: str) -> DataFrame:
        return self._study.spark.read.schema(_PART_SCHEMAS[table_name]).parquet(
            f"{path}/{table_name}"
        )

    def _record(self, version: int, observations: DataFrame) -> None:
        """Upsert the observations into the ledger and publish the new version.

        Entries without a ZIP or price do not contribute to the index, but are kept to detect stale corrections.
        """
        contribution = F.struct(
            "zipcode", *ITEM_KEYS, number("normalized_price").alias("price")
        )
        entries = assign_zone(observations, self._study.centroids)
        self._ledger.upsert(
            version,
            entries.withColumns({"version": F.lit(version), "added": contribution}),
        )
        self._publish_recorded()

    def _publish_recorded(self) -> None:
        """Publish the ledger's latest version if it is not already published."""
        version = self._n_versions()
        if version == self._ledger.next_batch():
            return
        entries = self._ledger.read(where=F.col("version") == version)
        deltas = entries.selectExpr(
            "stack(2, 1, added, -1, withdrawn) AS (sign, row)"
        ).select("sign", "row.*")
        terms = _to_decimal_terms(
            prices.join_price_groups(
                deltas.dropna(subset=["zipcode", "price"]), self._study.bundles
            )
        )
        if version:
            terms = terms.unionByName(
                self._part("totals", self._version(version - 1).path)
            )
        with self._version(version).publishing() as path:
            prices.merge_totals(terms, [*CELL_KEYS, "exponent"]).filter(
                "n_prices > 0"
            ).write.parquet(f"{path}/totals")
            rescaled = {
                name: F.expr(f"double({name}) * pow(10, exponent)")
                for name in ("price_sum", "price_magnitude")
            }
            prices.price_index(
                self._part("totals", path).withColumns(rescaled)
            ).write.parquet(f"{path}/index")


def _latest_entries(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy("obs_id")
        .agg(F.max_by(F.struct("*"), "version").alias("entry"))
        .select("entry.*")
    )


def _to_decimal_terms(deltas: DataFrame) -> DataFrame:
    """Convert each price, multiplied by its ``sign``, to decimal totals with a base-10 ``exponent``.

    Subtracting a price from a floating-point sum would leave rounding error, or lose the other prices entirely if
    it was very large. Decimals with the same exponent sum exactly, so a retraction need not reread other prices.
    """
    exponent = (
        "int(greatest(-300, nvl(floor(log10(abs(price)) / 4) * 4, 0))) AS exponent"
    )
    return deltas.selectExpr(
        "*", exponent, "price / pow(10, exponent) AS digits"
    ).selectExpr(
        *CELL_KEYS,
        "exponent",
        "bigint(sign) AS n_prices",
        f"cast(sign * digits AS {_EXACT_SUM_TYPE}) AS price_sum",
        f"cast(sign * abs(digits) AS {_EXACT_SUM_TYPE}) AS price_magnitude",
    )


def incremental_zone_price_index(
    spark: SparkSession, inputs: Inputs, folder: str | None = None
) -> DataFrame:
    """Apply the deliveries to the price index stored in ``folder``, and return the index.

    If the folder has no index yet, one is first built from the observations.
    """
    index = StoredPriceIndex(spark, inputs, folder or scratch_path(spark, "index"))
    if not index.exists():
        index.build(load_table(spark, inputs, "observations"))
    index.apply(load_table(spark, inputs, "observation_lines"))
    return index.read()
