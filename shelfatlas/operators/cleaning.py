"""Clean price observations, whose numeric fields all arrive as strings."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.columns import evaluate_once
from shelfatlas.functions.text import is_number, number
from shelfatlas.operators.joins import join_lookup

# An unquoted comma in a shop name shifts these fields one column right, leaving a unit (usually grams) as the price.
SHIFTED_PRICE = "g"
_SHIFTED_COLUMNS = [
    "loc_lat",
    "loc_long",
    "size",
    "size_units",
    "normalized_price",
    "normalized_size_units",
    "spec_uuid",
    "spec_product",
]


def price_rejection_reason() -> Column:
    """Return the rejection reason for ``normalized_price``: 'shifted', 'bad_price', or null if it is valid."""
    raw_price = F.col("normalized_price")
    return (
        F.when(raw_price == SHIFTED_PRICE, "shifted")
        .when(is_number(raw_price), F.lit(None))
        .otherwise("bad_price")
    )


def priced(observations: DataFrame) -> DataFrame:
    """Keep observations whose price is a finite number and add the parsed value as ``price``."""
    raw_price = F.col("normalized_price")
    return observations.filter(is_number(raw_price)).withColumn(
        "price", raw_price.try_cast("double")
    )


def with_coordinates(observations: DataFrame) -> DataFrame:
    """Add numeric ``lon`` and ``lat`` columns; each is null if its source string cannot be parsed."""
    position = F.struct(number("loc_long").alias("lon"), number("loc_lat").alias("lat"))
    return observations.withColumn("position", evaluate_once(position)).select(
        *observations.columns, "position.*"
    )


def repair_shifted(observations: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the column-shifted observations with their fields realigned.

    A row is shifted if its unit is numeric and its price is not. The shift drops the trailing product name,
    so it is looked up in the taxonomy.
    """
    shifted = observations.filter(
        is_number("normalized_size_units") & F.isnotnull(price_rejection_reason())
    )
    realigned = shifted.selectExpr(
        "obs_id",
        "concat(coalesce(place_name, ''), ',', coalesce(loc_lat, '')) AS place_name",
        *(
            f"{source_col} AS {target_col}"
            for target_col, source_col in pairwise(_SHIFTED_COLUMNS)
        ),
    )
    products = taxonomy.groupBy(F.col("uuid").alias("spec_uuid")).agg(
        F.min("product").alias("spec_product")
    )
    return join_lookup(realigned, products, ["spec_uuid"], "left").select(
        "obs_id", "place_name", *_SHIFTED_COLUMNS
    )
