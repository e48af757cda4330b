"""Pipeline stages shared by the jobs. Each is built lazily and loads only the inputs it needs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfatlas.functions.text import whole_number
from shelfatlas.operators import cleaning, income, prices, rings, text_match
from shelfatlas.operators.joins import Lookup
from shelfatlas.sources import boundaries, zones
from shelfatlas.sources.income import income_records
from shelfatlas.sources.tables import Inputs, load_table
from shelfatlas.storage.scratch import checkpoint

DEFAULT_STATE = "CA"


@dataclass
class Study:
    """The price-income analysis pipeline, from raw inputs to one data point per ZIP and bundle."""

    spark: SparkSession
    inputs: Inputs
    state: str = DEFAULT_STATE
    # Bundles are independent, so a single-bundle run filters out the others before aggregating.
    only_bundle: str | None = None

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.inputs, name)

    def pin_zones(self) -> None:
        """Checkpoint centroids and income so that a stream does not re-parse their files for every micro-batch."""
        self.centroids, self.state_income = checkpoint(self.centroids), checkpoint(
            self.state_income
        )

    @cached_property
    def listed_zones(self) -> DataFrame:
        return zones.listed_zones(self.table("zone_lines"))

    @cached_property
    def places(self) -> DataFrame:
        return zones.places(self.table("gazetteer"))

    @cached_property
    def centroids(self) -> DataFrame:
        return text_match.zone_centroids(self.listed_zones, self.places)

    @cached_property
    def income_records(self) -> DataFrame:
        return income_records(self.table("income_lines"))

    @cached_property
    def state_records(self) -> DataFrame:
        """Valid income records for the selected state."""
        return income.filter_valid_records(self.income_records, self.state)

    @cached_property
    def income_by_state(self) -> DataFrame:
        """Income metrics per ``state`` and ZIP, for every state in the records."""
        return income.weighted_income(
            income.filter_valid_records(self.income_records), ["state", "zipcode"]
        )

    @cached_property
    def state_income(self) -> DataFrame:
        """Income metrics per ZIP in the selected state."""
        return income.weighted_income(self.state_records)

    @cached_property
    def zone_income(self) -> DataFrame:
        """Income metrics per listed ZIP in the selected state."""
        return income.restrict_to_zones(self.state_income, self.listed_zones)

    @cached_property
    def bundles(self) -> Lookup:
        taxonomy = self.table("taxonomy")
        if self.only_bundle is not None:
            taxonomy = taxonomy.filter(taxonomy["bundle"] == self.only_bundle)
        return prices.product_bundles(taxonomy)

    @cached_property
    def priced(self) -> DataFrame:
        """Observations that have a ``price``."""
        return cleaning.priced(self.table("observations"))

    @cached_property
    def assigned(self) -> DataFrame:
        """Priced observations with a ``zipcode`` assigned by text matching, or null if unmatched."""
        return cleaning.priced(
            text_match.assign_zone(self.table("observations"), self.centroids)
        )

    @cached_property
    def located(self) -> DataFrame:
        """Priced observations that matched a ZIP."""
        return self.assigned.filter("zipcode IS NOT NULL")

    @cached_property
    def bundled(self) -> DataFrame:
        """ZIP-matched observations joined to their product's ``bundle``, one row per matching taxonomy row."""
        return prices.join_bundles(self.located, self.bundles)

    @cached_property
    def located_prices(self) -> prices.LocatedPrices:
        """ZIP-matched observations with a non-null bundle and unit, together with their totals."""
        return prices.LocatedPrices(
            prices.join_price_groups(self.priced, self.bundles), self.centroids
        )

    @cached_property
    def relative_prices(self) -> DataFrame:
        return prices.relative_prices(self.located_prices)

    @cached_property
    def income_price_pairs(self) -> DataFrame:
        row_counts = prices.totals_to_row_counts(self.located_prices.totals)
        return income.join_with_prices(
            self.state_records, self.relative_prices, row_counts
        )

    def totals_of(
        self, observations: DataFrame, extra_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate priced observations into totals per ZIP, bundle, unit and any ``extra_keys``."""
        joined = prices.join_price_groups(observations, self.bundles)
        return prices.zone_totals(
            joined, self.centroids, [*prices.PRICE_GROUP_KEYS, *extra_keys]
        )

    def index_of(self, observations: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        """Compute the price index of priced observations, using separate mean prices for each ``scope`` group."""
        return prices.price_index(
            checkpoint(self.totals_of(observations, scope)), scope=scope
        )

    @cached_property
    def totals(self) -> DataFrame:
        """Price totals per ZIP, bundle and unit. This is the only stage of the main analysis that scans observations."""
        return checkpoint(self.totals_of(self.priced))

    @cached_property
    def price_index(self) -> DataFrame:
        return prices.price_index(self.totals)

    def with_income(self, price_index: DataFrame) -> DataFrame:
        """Join income metrics to a price index (already limited to listed ZIPs), dropping ZIPs without income data."""
        return price_index.join(self.state_income, "zipcode")

    @cached_property
    def points(self) -> DataFrame:
        """The food metric and income metrics for each ZIP and bundle that has both."""
        return self.with_income(self.price_index)


@dataclass
class Boundaries:
    """Named polygons from the boundary files, represented as ring pieces (see :mod:`shelfatlas.sources.boundaries`)."""

    spark: SparkSession
    inputs: Inputs

    @cached_property
    def names(self) -> DataFrame:
        return boundaries.polygon_names(
            load_table(self.spark, self.inputs, "boundary_name_lines")
        )

    @cached_property
    def pieces(self) -> DataFrame:
        """Ring pieces with their polygon's ``name``, also parsed into ``zipcode`` if it is an integer."""
        polygon_names = self.names.withColumn("zipcode", whole_number("name"))
        return boundaries.ring_pieces(
            load_table(self.spark, self.inputs, "boundary_ring_lines"), polygon_names
        )

    @cached_property
    def zone_pieces(self) -> DataFrame:
        """Ring pieces of the polygons whose name is a ZIP code."""
        return self.pieces.filter("zipcode IS NOT NULL")

    @cached_property
    def neighbours(self) -> DataFrame:
        return rings.find_shared_borders(self.zone_pieces)
