"""ZIP price levels controlling for product mix: a least-squares fit of ``ln price = ZIP effect + item effect``.

Given the ZIP effects, the optimal item effects are simple means. Substituting them leaves a linear system in
the ZIP effects alone, which is solved by preconditioned conjugate gradients. Its matrix would have an entry for
every pair of ZIPs that share an item, so it is never materialized: a matrix-vector product takes two aggregations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.operators.components import with_connected_components
from shelfatlas.operators.joins import Lookup, join_lookup
from shelfatlas.operators.prices import ITEM_KEYS
from shelfatlas.storage.scratch import IterationTable, store

# Convergence threshold on the largest absolute preconditioned residual of any ZIP.
_TOLERANCE = 1e-10


def estimate_zone_price_levels(observations: DataFrame) -> DataFrame:
    """Return ``(zipcode, component, n_prices, price_level)`` from observations with a ZIP and a positive price.

    ZIPs are comparable only if they are connected through shared items. Each connected ``component`` is
    identified by its lowest ZIP, and its price levels are normalized to a geometric mean of 1.
    """
    cells = _cells(observations)
    edges = cells.selectExpr("zipcode AS a", "anchor_zipcode AS b").distinct()
    effects = with_connected_components(
        _solve(_NormalEquations(cells)), edges, "zipcode", mean_effect=F.avg("effect")
    )
    return effects.selectExpr(
        "zipcode", "component", "n_prices", "exp(effect - mean_effect) AS price_level"
    )


def _cells(observations: DataFrame) -> DataFrame:
    """Aggregate prices by ZIP and item.

    Each row has the price count ``n``, its ``share`` of the item's total count, the mean log price ``value``,
    and ``anchor_zipcode``, the ZIP with the most prices for the item.
    """
    cells = store(
        observations.groupBy("zipcode", *ITEM_KEYS).agg(
            F.count("*").alias("n"), F.avg(F.ln("price")).alias("value")
        )
    )
    items = cells.groupBy(*ITEM_KEYS).agg(
        F.sum("n").alias("item_n"), F.max_by("zipcode", "n").alias("anchor_zipcode")
    )
    cells = join_lookup(
        cells, items.withColumn("item", F.monotonically_increasing_id()), ITEM_KEYS
    )
    return store(
        cells.selectExpr(
            "zipcode", "item", "anchor_zipcode", "n", "n / item_n AS share", "value"
        )
    )


def _item_means(cells: DataFrame) -> DataFrame:
    """Compute each item's mean ``value`` as ``anchor`` (the value in its anchor ZIP) plus an ``offset``.

    The split avoids catastrophic cancellation when one ZIP has nearly all of an item's prices. Its deviation from
    the mean would otherwise be mostly rounding error, which its count would amplify into an inconsistent system.
    """
    anchor = "max(value) FILTER (WHERE zipcode = anchor_zipcode)"
    share = "if(zipcode = anchor_zipcode, 0, share)"
    return cells.groupBy("item").agg(
        F.expr(anchor).alias("anchor"),
        F.expr(f"sum({share} * value) - sum({share}) * {anchor}").alias("offset"),
    )


class _NormalEquations:
    """Normal equations: in each ZIP, item-demeaned effects and item-demeaned log prices have equal weighted sums."""

    _EXCESS = "sum(n * (value - anchor - offset))"

    def __init__(self, cells: DataFrame):
        self._cells = cells.drop("value")
        self._items = Lookup(_item_means(cells), ["item"])
        agg_exprs = [
            "sum(n) AS n_prices",
            "sum(n * (1 - share)) AS diagonal",
            f"{self._EXCESS} AS right_side",
        ]
        self._zones = Lookup(
            self._items.join(cells).groupBy("zipcode").agg(*map(F.expr, agg_exprs)),
            ["zipcode"],
        )
        self.equations = self._zones.rows

    def with_image(self, state: DataFrame) -> DataFrame:
        """Add ``image``, the product of the system matrix and the ``direction`` vector."""
        cells = self._zones.refilled(
            state.selectExpr("zipcode", "direction AS value")
        ).join(self._cells)
        with_means = self._items.refilled(_item_means(cells)).join(cells)
        return state.join(
            with_means.groupBy("zipcode").agg(F.expr(self._EXCESS).alias("image")),
            "zipcode",
        )


def _solve(system: _NormalEquations) -> DataFrame:
    """Solve for each ZIP's ``effect``. Each iteration writes the vectors and computes dot products in one pass."""
    # A ZIP with no shared items has an all-zero equation, so its scale is 0 and its effect stays 0.
    state = system.equations.selectExpr(
        "zipcode",
        "n_prices",
        "coalesce(try_divide(1, diagonal), 0) AS scale",
        "0D AS effect",
        "right_side AS residual",
        "scale * right_side AS direction",
    )
    metric_exprs = {
        "rr": "sum(scale * residual * residual)",
        "ri": "sum(scale * residual * image)",
        "ii": "sum(scale * image * image)",
        "di": "sum(direction * image)",
        "largest_move": "coalesce(max(abs(scale * residual)), 0)",
    }
    metric_cols = {name: F.expr(sql) for name, sql in metric_exprs.items()}
    state_table = IterationTable()
    # Exact arithmetic would need at most one iteration per ZIP; well-connected data needs about ten in total.
    for _ in range(2 * state.count() + 50):
        state, metrics = state_table.replace_measured(
            system.with_image(state), **metric_cols
        )
        if metrics["largest_move"] <= _TOLERANCE:
            return state.select("zipcode", "n_prices", "effect")
        alpha = metrics["rr"] / metrics["di"]
        beta = (
            metrics["rr"] - 2 * alpha * metrics["ri"] + alpha * alpha * metrics["ii"]
        ) / metrics["rr"]
        residual = F.col("residual") - alpha * F.col("image")
        state = state.withColumns(
            {
                "effect": F.col("effect") + alpha * F.col("direction"),
                "residual": residual,
                "direction": F.col("scale") * residual + beta * F.col("direction"),
            }
        ).drop("image")
    raise RuntimeError("The ZIP effects did not converge.")
