"""A small study dataset with hand-computed expected results.

Weighted income is 100, 200 and 300 in ZIPs 92101, 92102 and 92103. ZIP 92105 has no income data, but its price of 10
raises the mean vegetable price from 2 to 4. The last six observations are dropped, each for a different reason.
"""

from tests.helpers import box, numbered_lines, make_observation, make_sheet

_PRICES = [
    ("32.7211", "-117.1633", "1", "g", "v"),
    ("32.7811", "-117.1633", "3", "g", "v"),
    ("32.8511", "-117.2133", "2", "g", "v"),
    ("32.9311", "-117.0433", "10", "g", "v"),
    ("32.7211", "-117.1633", "6", "g", "m"),
    ("32.7811", "-117.1633", "4", "g", "m"),
    ("32.8511", "-117.2133", "2", "g", "m"),
    ("32.7811", "-117.1633", "50", "piece", "m"),
    ("32.7211", "-117.1633", "5", "ml", "d"),
    ("32.7211", "-117.1633", "7", "g", "f"),
    ("32.8511", "-117.2133", "7", "g", "f"),
    ("32.7211", "-117.1633", "g", "g", "v"),
    ("32.7211", "-117.1633", None, "g", "v"),
    ("32.7211", "-117.1633", "9", None, "v"),
    ("32.7211", "-117.1633", "9", "g", "x"),
    (None, "-117.1633", "9", "g", "v"),
    ("40.0000", "-100.0000", "9", "g", "v"),
]
_PRICE_COLUMNS = [
    "loc_lat",
    "loc_long",
    "normalized_price",
    "normalized_size_units",
    "spec_uuid",
]

_INCOME = [
    ("CA", 92101, 30, 50),
    ("CA", 92101, 10, 250),
    ("CA", 92102, 10, 100),
    ("CA", 92102, 10, 300),
    ("CA", 92103, 5, 300),
    ("CA", 92104, 1, 400),
    ("CA", 90001, 7, 700),
    ("NV", 92101, 99, 999),
]

MEAT = ' "red", meat '

ROWS = {
    "observations": [
        make_observation(i, **dict(zip(_PRICE_COLUMNS, row)))
        for i, row in enumerate(_PRICES)
    ],
    "taxonomy": [
        ("v", "carrot", "vegetables"),
        ("m", "ribs", MEAT),
        ("d", "milk", "dairy"),
        ("f", "apple", "fruit"),
    ],
    "gazetteer": [
        ("92101", "Bayside", "CA", 32.719, -117.162),
        ("92102", "Bayside", "CA", 32.702, -117.158),
        ("92103", "Bayside", "CA", 32.851, -117.213),
        ("92105", "Bayside", "CA", 32.931, -117.041),
    ],
    "zone_lines": numbered_lines(
        {"zones.csv": ["zipcode", *map(str, range(92101, 92106))]}
    ),
    "income_lines": numbered_lines(
        {
            "income.csv": [
                ",STATE,zipcode,,N1,,,,,,,A00100",
                *(",{},{},,{},,,,,,,{}".format(*row) for row in _INCOME),
            ]
        }
    ),
}

COEFFICIENTS = [
    ("vegetables", 3, 0.5),
    (MEAT, 3, -1.0),
    ("dairy", 1, None),
    ("fruit", 2, None),
]

# Expected (zipcode, bundle, n_prices, food_metric) rows.
PRICE_INDEX = [
    (92101, "vegetables", 1, 0.25),
    (92102, "vegetables", 1, 0.75),
    (92103, "vegetables", 1, 0.5),
    (92105, "vegetables", 1, 2.5),
    (92101, MEAT, 1, 1.5),
    (92102, MEAT, 2, 1.0),
    (92103, MEAT, 1, 0.5),
    (92101, "dairy", 1, 1.0),
    (92101, "fruit", 1, 1.0),
    (92103, "fruit", 1, 1.0),
]
WEIGHTED_INCOME = {92101: 100.0, 92102: 200.0, 92103: 300.0}

# Three adjacent ZIPs from south to north. The first also contains the shop that text matching assigns to 92102.
POLYGONS = {
    "92101": (-117.25, 32.7, -117.0, 32.8),
    "92103": (-117.25, 32.8, -117.0, 32.9),
    "92105": (-117.25, 32.9, -117.0, 33.0),
    "lake": (0.0, 0.0, 1.0, 1.0),
}
MAP_ROWS = {
    **make_sheet("bay", [(name, box(*bounds)) for name, bounds in POLYGONS.items()]),
    "zone_value_lines": numbered_lines(
        {"values.csv": ["zip,value", "92101,10", "92103,30", "92105,20", "99999,40"]}
    ),
}
