"""Jobs that each parse one kind of raw input into a typed table."""

from pyspark.sql import DataFrame, SparkSession

from shelfatlas.operators.prices import UNIT_COLUMN
from shelfatlas.operators.rings import POLYGON_KEYS, assemble_polygons
from shelfatlas.plans.stages import Boundaries, Study
from shelfatlas.sources import deliveries
from shelfatlas.sources import zone_values as value_files
from shelfatlas.sources.tables import Inputs, load_table


def income_records(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Parse the income files into typed records, one per non-header line."""
    return Study(spark, inputs).income_records


def zone_centroids(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each listed ZIP with its centroid and the two tokens used to match observations to it."""
    return Study(spark, inputs).centroids


def clean_observations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return observations with a numeric price, which excludes rows with shifted columns."""
    return Study(spark, inputs).priced.select(
        "obs_id",
        "loc_lat",
        "loc_long",
        "size",
        "size_units",
        "price",
        UNIT_COLUMN,
        "spec_uuid",
        "spec_product",
    )


def observation_csv_load(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Parse the delivered CSV files into string columns, using each file's own header."""
    return deliveries.parse_delivered_records(
        load_table(spark, inputs, "observation_lines")
    )


def new_delivery_lines(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Deduplicate overlapping deliveries by dropping lines that appear in an earlier file."""
    return deliveries.deduplicate_lines_across_files(
        load_table(spark, inputs, "observation_lines")
    )


def zone_values(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each ZIP's value from the value files, keeping the last if there are several."""
    return value_files.zone_values(load_table(spark, inputs, "zone_value_lines"))


def boundary_names(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the name of each map polygon."""
    return Boundaries(spark, inputs).names


def boundary_polygons(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each named polygon with its outer ring and holes, keeping vertices in file order."""
    polygons = assemble_polygons(Boundaries(spark, inputs).pieces, ["name"])
    return polygons.select(*POLYGON_KEYS, "name", "polygon", "exclusions")
