"""Check jobs against hand-computed results that are independent of their implementations and SQL definitions.

Each case lists a job's expected rows for the worked example; some override input tables. Malformed lines are synthetic.
"""

import math
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import numpy as np
import pytest

from shelfatlas.catalog import JOBS
from tests.helpers import (
    assert_rows_equal,
    box,
    make_inputs,
    numbered_lines,
    make_observation,
    settings,
    make_sheet,
)
from tests.worked_example import (
    COEFFICIENTS,
    PRICE_INDEX,
    MAP_ROWS,
    MEAT,
    POLYGONS,
    ROWS,
    WEIGHTED_INCOME,
)

VEGETABLES = "vegetables"
KM_PER_DEGREE = 6371 * math.pi / 180
SHOPS = {
    92101: ("32.7211", "-117.1633"),
    92102: ("32.7811", "-117.1633"),
    92103: ("32.8511", "-117.2133"),
}
POINTS = [
    (zone, bundle, WEIGHTED_INCOME[zone], metric)
    for zone, bundle, _, metric in PRICE_INDEX
    if zone != 92105
]
INCOME_RECORDS = {
    92101: [(30.0, 50.0), (10.0, 250.0)],
    92102: [(10.0, 100.0), (10.0, 300.0)],
    92103: [(5.0, 300.0)],
}

# (ZIP, bundle, mean price for the bundle and unit, relative price) for the first eleven observations.
RELATIVE_PRICES = [
    *((zone, VEGETABLES, 4.0, metric) for zone, _, _, metric in PRICE_INDEX[:4]),
    *((zone, MEAT, 4.0, metric) for zone, _, _, metric in PRICE_INDEX[4:7]),
    (92102, MEAT, 50.0, 1.0),
    (92101, "dairy", 5.0, 1.0),
    (92101, "fruit", 7.0, 1.0),
    (92103, "fruit", 7.0, 1.0),
]


class Case(NamedTuple):
    expected: list
    columns: str = "*"
    tables: dict = {}
    parameters: dict = {}
    where: str = "true"


def carrot_observations(*specs: tuple) -> dict:
    """Build per-gram carrot observations from (ZIP, price, optional column overrides) tuples."""
    rows = []
    for obs_id, (zone, price, *overrides) in enumerate(specs):
        location = dict(zip(["loc_lat", "loc_long"], SHOPS.get(zone, ())))
        product = {
            "spec_uuid": "v",
            "normalized_size_units": "g",
            "normalized_price": str(price),
        }
        rows.append(make_observation(obs_id, **(location | product | dict(*overrides))))
    return {"observations": rows}


def visit_fields(month: int, place_id: int = 1) -> dict:
    return {"observed_at": datetime(2024, month, 28), "place_id": place_id}


def weighted_correlation(x, y, weights) -> float:
    (var_x, cov_xy), (_, var_y) = np.cov(x, y, aweights=weights)
    return float(cov_xy / math.sqrt(var_x * var_y))


def two_sheets(first: list, second: list) -> dict:
    return {
        name: rows + make_sheet("second", second)[name]
        for name, rows in make_sheet("first", first).items()
    }


STEP_CASES = {
    "header_lines": Case(
        [("income_lines", 0), ("zone_lines", 0)], "source_table line_no"
    ),
    "data_lines": Case(
        [("income_lines", n) for n in range(1, 9)]
        + [("zone_lines", 0), ("zone_lines", 2)],
        "source_table line_no",
        {
            "zone_lines": numbered_lines(
                {"zones": ["92101", "92102,my zipcode", "92101"]}
            )
        },
    ),
    "state_income_records": Case(
        [(92101, 99.0, 999.0)], "zipcode returns agi", parameters={"state": "NV"}
    ),
    "listed_income_records": Case([(n,) for n in range(1, 7)], "line_no"),
    "weighted_income_by_state": Case(
        [
            ("CA", *pair)
            for pair in (WEIGHTED_INCOME | {92104: 400.0, 90001: 700.0}).items()
        ]
        + [("NV", 92101, 999.0)],
        "state zipcode weighted_agi",
    ),
    "unshifted_observations": Case(
        [(n,) for n in range(17) if n not in (11, 12)], "obs_id"
    ),
    "located_observations": Case(
        [(n, row[0]) for n, row in enumerate(RELATIVE_PRICES)]
        + [(13, 92101), (14, 92101)],
        "obs_id zipcode",
    ),
    "observation_bundles": Case(
        [(n, row[1]) for n, row in enumerate(RELATIVE_PRICES)]
        + [(8, "dairy"), (13, VEGETABLES), (14, None)],
        "obs_id bundle",
        {
            "taxonomy": [
                *ROWS["taxonomy"],
                ("d", "milk", "dairy"),
                ("x", "unsorted", None),
            ]
        },
    ),
    "prices_beside_means": Case(
        [(n, row[2]) for n, row in enumerate(RELATIVE_PRICES)], "obs_id avg_nprice"
    ),
    "income_pair_sums": Case(
        [(92102, VEGETABLES, 2, 20.0, 4000.0), (92102, MEAT, 4, 40.0, 8000.0)],
        where="zipcode = 92102",
    ),
    "income_price_pairs": Case(
        [
            (n, zone, bundle, returns, agi, returns * agi, ratio)
            for n, (zone, bundle, _, ratio) in enumerate(RELATIVE_PRICES)
            for returns, agi in INCOME_RECORDS.get(zone, [])
        ]
    ),
    "taxonomy_bundles": Case(
        [("a",), ("A",), ("",), (None,)],
        tables={"taxonomy": [("v", "x", b) for b in ("a", "a", "A", "", None)]},
    ),
    "polygons_in_view": Case(
        [(name, *POLYGONS[name]) for name in ("92101", "92103")],
        "name min_lon min_lat max_lon max_lat",
        parameters={"viewport": (-120, -117.25, 30, 32.8)},
    ),
    "polygon_shades": Case(
        [("92101", 0.25), ("92103", 0.75), ("92105", 0.5), ("lake", 0.0)],
        "zipcode shade",
    ),
    "largest_zone_value": Case([(40.0,)]),
}

TWO_CITIES = {
    "gazetteer": [
        (z, "Hilltop" if z > "92102" else city, *rest)
        for z, city, *rest in ROWS["gazetteer"]
    ]
}

CORRELATION_CASES = {
    "city_correlation": Case(
        [("Bayside", 2, 1.0), ("Hilltop", 1, None)],
        "city n_zones pearson_r",
        TWO_CITIES,
        where="bundle = 'vegetables'",
    ),
    "state_correlation": Case(
        [("CA", *row) for row in COEFFICIENTS]
        + [("NV", r[0], 1, None) for r in COEFFICIENTS]
    ),
    "product_correlation": Case(
        [("v", "g", 3, 3, 0.5), ("m", "g", 3, 3, -1.0), ("f", "g", 2, 2, None)]
        + [(*item, 1, 1, None) for item in [("m", "piece"), ("d", "ml"), ("x", "g")]]
    ),
    "monthly_correlation": Case(
        [
            (date(2024, 1, 1), VEGETABLES, 2, 1.0),
            (date(2024, 2, 1), VEGETABLES, 2, -1.0),
        ],
        tables=carrot_observations(
            (92101, 1, visit_fields(1)),
            (92102, 2, visit_fields(1)),
            (92101, 90, visit_fields(2)),
            (92103, 9, visit_fields(2)),
            (92103, 1),
        ),
    ),
    # The price ranks are 1.5, 1.5 and 3.
    "rank_correlation": Case(
        [(VEGETABLES, 3, math.sqrt(0.75))],
        tables=carrot_observations((92101, 1), (92102, 1), (92103, 500)),
    ),
    "median_price_correlation": Case(
        [(VEGETABLES, 3, 0.5)],
        tables=carrot_observations(
            *((92101, p) for p in (1, 1, 999)), (92102, 2), (92102, 4), (92103, 2)
        ),
    ),
    "correlation_sensitivity": Case(
        [
            (
                MEAT,
                measure,
                weighting,
                3,
                weighted_correlation(incomes, [1.5, 1, 0.5], weights),
            )
            for measure, incomes in {
                "weighted_agi": [100, 200, 300],
                "agi_per_return": [7.5, 20, 60],
            }.items()
            for weighting, weights in {
                "equal": [1, 1, 1],
                "prices": [1, 2, 1],
                "returns": [40, 20, 5],
            }.items()
        ],
        where="bundle LIKE '%meat%'",
    ),
    # The second shop has no centroid within the search radius, and the first polygon contains the first two shops.
    "correlation_by_match_method": Case(
        [("text", *row) for row in COEFFICIENTS]
        + [("nearest", VEGETABLES, 2, 1.0), ("polygon", VEGETABLES, 2, None)]
        + [
            (method, *row)
            for method in ("nearest", "polygon")
            for row in [(MEAT, 2, -1.0), *COEFFICIENTS[2:]]
        ]
    ),
    "correlation_by_cleaning_step": Case(
        [
            ("as_received", 2, -1.0),
            ("copies_removed", 2, -1.0),
            ("shifts_repaired", 3, weighted_correlation([1, 2, 3], [50, 3, 2], None)),
            ("outliers_removed", 3, 0.5),
        ],
        "step n_zones pearson_r",
        {
            "observations": carrot_observations((92101, 1), (92101, 99), (92102, 3))[
                "observations"
            ]
            * 2
            + carrot_observations((92101, 1))["observations"]
            + [(9, None, None, None, "A", "B", *SHOPS[92103], "1", "g", "2", "g", "v")]
        },
    ),
    "column_correlations": Case(
        [
            ("n_prices", 4, None),
            (
                "sum_returns",
                3,
                weighted_correlation([0.25, 0.75, 0.5], [40, 20, 5], None),
            ),
            ("weighted_agi", 3, 0.5),
            (
                "zone_value",
                3,
                weighted_correlation([0.25, 0.5, 2.5], [10, 30, 20], None),
            ),
        ],
        "column_b n_rows pearson_r",
        where="bundle = 'vegetables' AND column_a = 'food_metric'",
    ),
}

QUALITY_CASES = {
    "new_delivery_lines": Case(
        [("B", 0, "h"), ("B", 1, "x"), ("B", 2, "x"), ("a", 2, "X"), ("a", 3, "X")],
        tables={
            "observation_lines": numbered_lines(
                {"a": ["h", "x", "X", "X"], "B": ["h", "x", "x"], "c": ["X"]}
            )
        },
    ),
    "rejected_input_lines": Case(
        [
            ("i", 0, "blank"),
            ("i", 1, "field_count"),
            ("i", 2, "bad_zip"),
            ("i", 3, "bad_number"),
            ("z", 1, "bad_zip"),
        ]
        + [("v", 1, "field_count"), ("v", 2, "bad_zip"), ("v", 3, "bad_number")],
        "file_name line_no reason",
        {
            "income_lines": numbered_lines(
                {"i": [" ", ",CA,1", ",CA,x,,1,,,,,,,1", ",CA,1,,**,,,,,,,1", "A00100"]}
            ),
            "zone_lines": numbered_lines({"z": ["zipcode", "9210x", "92101"]}),
            "zone_value_lines": numbered_lines(
                {"v": ["any", "1,2,3", ",2", "1,nan", '"1","2"']}
            ),
        },
    ),
    "repair_shifted_rows": Case(
        [(1, "Corner, Inc", "32.7", "-117.1", "2", "kg", "0.5", "g", "v", "carrot")],
        tables={
            "observations": [
                (
                    1,
                    None,
                    None,
                    5,
                    "Corner",
                    " Inc",
                    "32.7",
                    "-117.1",
                    "2",
                    "kg",
                    "0.5",
                    "g",
                    "v",
                )
            ]
            + ROWS["observations"][2:]
        },
    ),
    "product_taxonomy_audit": Case(
        [
            ("v", 1, 1, 9, "ok"),
            ("m", 2, 2, 4, "conflict"),
            ("d", 2, 1, 1, "repeated"),
            ("f", 1, 1, 2, "ok"),
        ]
        + [
            ("x", 0, 0, 1, "unknown"),
            ("n", 1, 0, 0, "no_bundle"),
            ("u", 1, 1, 0, "unobserved"),
        ],
        tables={
            "taxonomy": ROWS["taxonomy"]
            + [("m", "", "a"), ("d", "", "dairy"), ("n", "", None), ("u", "", "a")]
        },
    ),
    "bundle_catalog": Case(
        [(bundle, 1, n_zones, True) for bundle, n_zones, _ in COEFFICIENTS]
        + [("", 2, 0, False)],
        tables={
            "taxonomy": ROWS["taxonomy"]
            + [(uuid, "junk", "") for uuid in ("a", "a", "b", None)]
        },
    ),
    "zone_match_conflicts": Case([(92101, 92102, 6, False)]),
    "zone_match_agreement": Case(
        [(92101, 6, 9, 6, 1.0, 6 / 9), (92102, 3, 0, 0, 0.0, None)]
        + [(92103, 3, 3, 3, 1.0, 1.0), (92105, 1, 1, 1, 1.0, 1.0)]
    ),
    "zone_coverage": Case(
        [
            (92101, True, True, 6, 0, 4, 0),
            (92102, True, True, 3, 0, 2, 2),
            (92103, True, True, 3, 0, 3, 1),
        ]
        + [(92104, False, True, 0, 0, 0, 4), (92105, True, False, 1, 0, 1, 3)]
    ),
    "price_outliers": Case(
        [(4, "v", "g", 100.0, 3.0, 1.0, 0.6745 * 97)],
        tables=carrot_observations(*((None, price) for price in (1, 2, 3, 4, 100))),
    ),
    "double_submissions": Case(
        [(1, 2, 0, 1.0, 2.0)],
        "place_id n_ids first_obs_id min_price max_price",
        carrot_observations(
            (None, 1, visit_fields(1)),
            (None, 2, visit_fields(1)),
            (None, 3, visit_fields(2)),
            (None, 4, visit_fields(1, place_id=2)),
        ),
    ),
    "shop_zones": Case(
        [(1, 92103, 2, 1, 3), (2, None, 0, 0, 1)],
        tables=carrot_observations(
            *((zone, 1, visit_fields(1)) for zone in (92101, 92103, 92103, 0, 0, 0)),
            (0, 1, visit_fields(1, place_id=2)),
        ),
    ),
    # The southern square is in both sheets, once with reversed winding order. The duplicate must not bias the centroid.
    "centroid_offsets": Case(
        [(1.5, 0.5, 0.0)],
        "round(polygon_lat,3) polygon_lon round(offset_km)",
        {
            "gazetteer": [("92101", None, None, 1.5, 0.5)],
            **two_sheets(
                [("92101", box(0, 0, 1, 1)), ("92101", box(0, 2, 1, 3))],
                [("92101", box(0, 0, 1, 1)[::-1])],
            ),
        },
        where="zipcode = 92101",
    ),
}

REPORT_CASES = {
    "bundle_metric_maps": Case(
        [
            ("92101", 100.0, 0.25, 1 / 3, 1 / 3),
            ("92103", 300.0, 0.5, 1.0, 2 / 3),
            ("92105", 0.0, 0.0, 0.0, 0.0),
        ],
        "name weighted_agi food_metric agi_shade food_shade",
        where="bundle = 'vegetables'",
    ),
    # The observation priced at 9 with no ZIP is included here, so the mean vegetable price is 5.
    "price_heat_grid": Case(
        [(0, -118, 32, 4, 0.8), (0, -100, 40, 1, 1.8)]
        + [(2, -469, 130, 1, 0.2), (2, -469, 131, 3, 1.0), (2, -400, 160, 1, 1.8)],
        "zoom cell_x cell_y n_prices food_metric",
        parameters={"zooms": (0, 2)},
        where="bundle = 'vegetables'",
    ),
    "price_spatial_autocorrelation": Case(
        [
            (VEGETABLES, 4, 2, 2 * -0.375 / 3.125),
            (MEAT, 3, 1, -1.5),
            ("dairy", 1, 0, None),
            ("fruit", 2, 1, None),
        ]
    ),
    "income_quintile_prices": Case(
        [
            (bundle, {92101: 1, 92102: 2, 92103: 4}[zone], 1, income, metric)
            for zone, bundle, income, metric in POINTS
        ]
    ),
    "food_affordability": Case(
        [
            (zone, n_bundles, basket, income, basket * (1000 / 65) / income)
            for zone, n_bundles, basket, income in [
                (92101, 4, 10 / 11, 7.5),
                (92102, 2, 7 / 8, 20.0),
            ]
        ],
        where="zipcode < 92103",
    ),
    "zone_price_extremes": Case(
        [
            (VEGETABLES, "dearest", 92105),
            (VEGETABLES, "cheapest", 92101),
            (MEAT, "cheapest", 92103),
        ]
        + [(MEAT, "dearest", 92101)]
        + [
            (bundle, side, 92101)
            for bundle in ("dairy", "fruit")
            for side in ("dearest", "cheapest")
        ],
        "bundle side zipcode",
        parameters={"k": 1, "min_prices": 1},
    ),
    "regional_price_rollup": Case(
        [
            ("city", "CA", "Bayside", 3, 2, 1, 3.5 / 3),
            ("city", "CA", "Hilltop", 1, 1, 1, 0.5),
        ]
        + [
            ("state", "CA", "(all)", 4, 3, 1, 1.0),
            ("total", "(all)", "(all)", 4, 3, 1, 1.0),
        ],
        "area_level state city n_prices n_zones n_products food_metric",
        TWO_CITIES,
        where="bundle LIKE '%meat%'",
    ),
    "package_variant_prices": Case(
        [("v", "g", 1.0, "kg", 2, 5.0, 1.25), ("v", "g", 5.0, "kg", 1, 2.0, 0.5)],
        tables=carrot_observations(
            *(
                (None, p, {"size": size, "size_units": "kg"})
                for p, size in [(4, "1"), (6, "1.0"), (2, "5"), (9, "0")]
            )
        ),
    ),
    # March has no data, so the chained index excludes the February-to-April doubling. Taxonomy rows are duplicated.
    "bundle_inflation": Case(
        [(2, 1, 1.0, 1, 1.0), (5, 1, 1.5, 4, 1.5), (6, 1, 2.0, 4, 3.0)],
        "month(month_start) n_shelves price_change month(base_month) price_level",
        {
            **carrot_observations(
                *(
                    (None, price, visit_fields(month))
                    for month, price in {1: 1, 2: 1, 4: 2, 5: 3, 6: 6}.items()
                )
            ),
            "taxonomy": ROWS["taxonomy"] * 2,
        },
    ),
    # Shops 1 and 2 both resolve to latitude 0.02, the median of their observations.
    "food_access": Case(
        [
            (92101, VEGETABLES, 2, 1, 0.02 * KM_PER_DEGREE, 100.0),
            (92105, VEGETABLES, 0, 3, 59 * KM_PER_DEGREE, None),
        ],
        tables={
            "gazetteer": [
                ("92101", None, None, 0.0, 0.0),
                ("92105", None, None, 60.0, 0.0),
            ],
            **carrot_observations(
                *(
                    (None, 1, {"place_id": shop, "loc_lat": lat, "loc_long": "0"})
                    for shop, lat in [
                        (1, "0.01"),
                        (1, "0.03"),
                        (2, "0"),
                        (2, "0.02"),
                        (2, "80"),
                        (3, "1"),
                        (3, "91"),
                    ]
                )
            ),
        },
    ),
    # Carrots cost 1 and 4 and ribs 10 and 40, so the second ZIP's index is 4x the first's regardless of other products.
    "product_adjusted_zone_index": Case(
        [(92101, 92101, 2, 0.5), (92102, 92101, 3, 2.0), (92103, 92103, 1, 1.0)],
        tables=carrot_observations(
            (92101, 1),
            (92102, 4),
            *(
                (zone, price, {"spec_uuid": "m"})
                for zone, price in [(92101, 10), (92102, 40)]
            ),
            *(
                (zone, 777, {"spec_uuid": uuid})
                for zone, uuid in [(92102, "d"), (92103, "f")]
            ),
        ),
    ),
    # The best-fit line for vegetables passes 0.05 above the outer points and 0.325 below the middle one.
    "robust_trend_lines": Case(
        [(VEGETABLES, 3, 0.00125, 0.175, 0.03), (MEAT, 3, -0.005, 2.0, 0.0)],
        "bundle n_zones round(slope,8) round(intercept,6) round(huber_loss,9)",
    ),
    "bootstrap_correlation_interval": Case(
        [(*row, None, None) for row in COEFFICIENTS]
    ),
}

CASES = STEP_CASES | CORRELATION_CASES | QUALITY_CASES | REPORT_CASES


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[str, Future]]:
    """Run the selected cases concurrently, since each job uses only one core on inputs this small."""

    def run_case(name: str) -> list:
        case = CASES[name]
        result_df = JOBS[name](
            spark, make_inputs(spark, ROWS | MAP_ROWS | case.tables), **case.parameters
        )
        return result_df.where(case.where).selectExpr(*case.columns.split()).collect()

    case_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_case, name) for name in case_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_rows(results, name):
    assert_rows_equal(results[name].result(), CASES[name].expected)


def test_bundle_pair_correlation_aggregates_across_arrow_batches(spark):
    undefined_pairs = [(MEAT, "dairy", 1), (MEAT, "fruit", 2), ("dairy", "fruit", 1)]
    undefined_pairs += [("dairy", VEGETABLES, 1), ("fruit", VEGETABLES, 2)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        pairs_df = JOBS["bundle_pair_correlation"](spark, make_inputs(spark, ROWS))
        assert_rows_equal(
            pairs_df,
            [(MEAT, VEGETABLES, 3, -0.5), *((*pair, None) for pair in undefined_pairs)],
        )


def test_completed_index_preserves_observed_values_and_imputes_missing(spark):
    rows = JOBS["complete_zone_price_index"](spark, make_inputs(spark, ROWS)).collect()
    assert_rows_equal(
        [
            (r.zipcode, r.bundle, r.n_prices, r.food_metric)
            for r in rows
            if not r.is_predicted
        ],
        PRICE_INDEX,
    )
    assert len({(row.zipcode, row.bundle) for row in rows}) == len(rows) == 5 * 4
    assert all(
        row.n_prices == 0 and 0.25 <= row.food_metric <= 2.5
        for row in rows
        if row.is_predicted
    )


def test_price_segments_converge_and_explain_sample_variance(spark, sample):
    price_index = JOBS["zone_price_index"](spark, sample).toPandas()
    profiles = price_index.pivot(
        index="zipcode", columns="bundle", values="food_metric"
    ).fillna(1.0)
    assignments = (
        JOBS["zone_price_segments"](spark, sample)
        .toPandas()
        .set_index("zipcode")
        .loc[profiles.index]
    )
    cluster_centers = profiles.groupby(assignments["segment"]).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - cluster_centers, axis=2)
    assert list(assignments["segment"].unique()) == [1, 2, 3, 4, 5]
    assert assignments["distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(assignments)), assignments["segment"] - 1]
    )
    assert (distances.argmin(axis=1) + 1 == assignments["segment"]).mean() >= 0.98
    assert (assignments["distance"] ** 2).sum() <= 0.95 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
