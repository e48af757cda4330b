"""Edge-case rows for every input table. All rows are synthetic test data, including the corrupted text."""

from datetime import datetime
from itertools import count

from tests.helpers import box, numbered_lines, make_observation, make_sheet

_ids = count(1)


def _make_observation(lat, lon, price, product="odd-1", unit="g", **overrides) -> tuple:
    defaults = {
        "observed_at": datetime(2024, 3, 31, 23, 59, 59),
        "place_id": 1,
        "size": "1",
        "size_units": "kg",
    }
    return make_observation(
        next(_ids),
        loc_lat=lat,
        loc_long=lon,
        normalized_price=price,
        normalized_size_units=unit,
        spec_uuid=product,
        **{**defaults, **overrides},
    )


def _income_line(state, zipcode, n_returns, agi) -> str:
    return f"6,{state},{zipcode},1,{n_returns},,,,,,,{agi}"


_OBSERVATIONS = [
    *[_make_observation("7.251", "3.1", "2")] * 3,
    _make_observation("7.2534", "3.1", "7", received_at=datetime(2024, 4, 1)),
    _make_observation(
        "7.2534",
        "3.1",
        "1",
        received_at=datetime(2024, 3, 31, 23, 59, 59, 999999),
        size=" 1.0 ",
    ),
    _make_observation("-47.25N", "113.19", " +3. ", observed_at=None),
    _make_observation("1.2.7.25", "9.93.1", "\t4e0\v", place_id=None),
    _make_observation("47.2599 40.5", "-100.0 23.1", ".5", size="0"),
    _make_observation("40.5", "-100.001", "6", size="big"),
    _make_observation("40.5999", " -100.09 ", "-1"),
    _make_observation("41.1311", "-100.1351", "11"),
    _make_observation("41.1311", "-100.1351", "900", observed_at=datetime(2024, 4, 1)),
    _make_observation("41.125", "-100.125", "5"),
    *(
        _make_observation("40.5", "-100.0", text)
        for text in ("1e999", "1f", "0x10", "\u0663", "1_0", "NaN", "1 2")
    ),
    *(_make_observation("40.5", "-100.0", text) for text in ("", "+", ".", None)),
    *(
        _make_observation(lat, lon, "2")
        for lat, lon in [(None, "3.1"), ("7.25", None), ("", "")]
    ),
    *(
        _make_observation(lat, lon, "2")
        for lat, lon in [("1e300", "-1e300"), ("90", "180")]
    ),
    *(
        _make_observation("7.25", "3.1", price, "odd-cancelling")
        for price in ("2.5", "-2.5")
    ),
    *(
        _make_observation(lat, "-100.0", "3", uuid)
        for lat in ("40.5", "55")
        for uuid in ("odd-2", "odd-3", "ODD-1", "", None)
    ),
    _make_observation("7.25", "3.1", "8", "odd-2"),
    _make_observation("40.5", "-100.0", "3", unit=None),
    _make_observation("40.5", "-100.0", "3", unit=""),
    _make_observation(None, "40.5", None, "g", " 1.5 ", spec_product="odd-1"),
    *(
        _make_observation("-0.001", lon, "1")
        for lon in ("-0.001", "0.001", "179.999", "-180")
        for _ in range(3)
    ),
]

_DELIVERY_HEADER = 'normalized_price,"obs_id",note,received_at,loc_lat,loc_long,spec_uuid,normalized_size_units'

_RAW_NAMES = ['\t""7" ', "", '" a "', "", "", "", "8", "", "b", "", "", "", "7", ""]
_RAW_OUTLINES = [
    "1 1",
    "-99999",
    "7 x y",
    "2 2",
    "-99999",
    "8 0 0",
    "-99999",
    "3 3 3 3",
    "7 0 0",
    "nan 1",
    "4 4",
]
_SHEETS = [
    make_sheet(
        "odd_east",
        [
            ("700001", box(3.05, 7.2, 3.2, 7.3), [], box(3.09, 7.2505, 3.11, 7.2515)),
            ("0700002", box(3.2, 7.2, 3.3, 7.3)[::-1]),
            ("700003", box(3.09, 7.2505, 3.11, 7.2515)[:-1]),
            ("700004", box(-120, 5, 10, 45)),
            ("bow tie", [(-116, 33), (-115, 34), (-115, 33), (-116, 34), (-116, 33)]),
            (
                "touching",
                [
                    (-114, 33.1),
                    (-113.7, 33.4),
                    (-113.7, 33.5),
                    (-113.9, 33.2),
                    (-114, 33.5),
                    (-114, 33.1),
                ],
            ),
            ("", []),
            ("line", [(0, 0), (1, 1), (0, 0)]),
            ("700005", box(-0.0, 0, 1, 1)),
            ("700006", box(-1, 0, 0.0, 1)),
        ],
    ),
    make_sheet("odd_copy", [("700001", box(3.05, 7.2, 3.2, 7.3))]),
    {
        "boundary_name_lines": numbered_lines({"odd": _RAW_NAMES}),
        "boundary_ring_lines": numbered_lines({"odd": _RAW_OUTLINES}),
    },
]

EDGE_CASE_ROWS = {
    "observations": _OBSERVATIONS,
    "taxonomy": [
        ("odd-1", "first", ' say "hi", twice '),
        ("odd-1", None, ' say "hi", twice '),
        ("odd-2", "second", ""),
        ("odd-2", "second", "back\\slash\nand break"),
        ("odd-2", "second", "vegetables"),
        ("odd-3", "third", None),
        ("odd-cancelling", "fourth", "cancelling"),
        (None, "fifth", "orphan"),
        ("", "sixth", "\U0001f34e"),
        ("", "sixth", "\uff21"),
    ],
    "gazetteer": [
        ("700001", "Twin", "CA", 7.245, 3.1),
        ("700002", "Twin", "CA", 47.25, 113.19),
        ("700003", "Twin", "NV", 40.5, -100.001),
        ("700004", None, "CA", 40.5, -100.001),
        ("0700005", "(all)", None, 41.125, -100.125),
        ("700006", "Nowhere", "CA", float("nan"), 1.0),
        ("700007", "Nowhere", "CA", 1.0, float("inf")),
    ],
    "zone_lines": numbered_lines(
        {
            "odd.csv": [
                "700001",
                " 700002 ,a",
                "+700003,b",
                "700004,",
                "700005",
                "700005",
                "700006",
                "700007",
            ],
            "odd_junk.csv": ["\t", "7e5", "9" * 20],
        }
    ),
    "income_lines": numbered_lines(
        {
            "odd.csv": [
                *[_income_line("CA", 700001, 10, 500)] * 2,
                _income_line("CA", " 0700003 ", "1e1", -20),
                _income_line("NV", 700003, 5, 70),
                _income_line("CA", 700005, -4, 100),
                _income_line("CA", 700004, 0, 100),
                _income_line("", 700001, 1, 1),
                _income_line("CA", "700001.0", 1, 1),
                _income_line("CA", 700001, "inf", 1),
                "a00100 is no header",
                " ",
            ]
        }
    ),
    "zone_value_lines": numbered_lines(
        {
            "odd_a.csv": [
                "700001,1",
                "700001,2",
                '"7,0",3',
                '"",4',
                "700002,5,",
                '0700002," 6 "',
                "700003,0",
            ],
            "odd_B.csv": ["zip,value", "700001,9", "700003,oops", "bow tie,-7", "  "],
        }
    ),
    "observation_lines": numbered_lines(
        {
            "odd_1.csv": [
                _DELIVERY_HEADER,
                '9,1,"a, ""b""",2025-01-01 00:00:00,40.5,-100.0,odd-1,g,beyond',
                "9,2,,2024-04-01 00:00:00.000,40.5,-100.0,odd-1,g",
                '8, 3 ,,2024-04-01 00:00:00,"",,odd-1',
                "7,900,,2025-02-30 00:00:00,7.25,3.1,odd-1,g",
                "7,901,,2025-01-01T00:00:00,7.25,3.1,odd-1,g",
                "7,902,,2025-01-01 00:00:00,7.25,3.1,odd-1,g",
                "7,903,,2025-01-01 00:00:00,7.25,3.1,odd-2,g",
                "",
                _DELIVERY_HEADER,
                " ",
                "g",
            ],
            "odd_2.csv": [
                _DELIVERY_HEADER,
                "6,902,,2025-01-01 00:00:00,7.25,3.1,odd-1,g",
                " ",
                "new",
                "new",
            ],
            "odd_3.csv": [_DELIVERY_HEADER],
            "odd_4.csv": ["", "1,2"],
        }
    ),
    **{name: [row for part in _SHEETS for row in part[name]] for name in _SHEETS[0]},
}
