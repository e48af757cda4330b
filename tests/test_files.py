"""Tests for raw file I/O and the CLI commands that use it."""

import csv
import gzip
from pathlib import Path

import pytest

from shelfatlas.catalog import JOBS
from shelfatlas.cli import main
from shelfatlas.plans.maps import zone_value_map, zone_value_map_from_files
from shelfatlas.sources.files import read_csv, read_csv_table, read_lines
from shelfatlas.sources.sinks import save_csv, save_lines
from shelfatlas.sources.tables import OBSERVATION_COLUMNS
from tests.helpers import (
    assert_rows_equal,
    box,
    make_df,
    make_inputs,
    numbered_lines,
    settings,
    make_sheet,
    table,
    write_tables,
)
from tests.worked_example import COEFFICIENTS, MAP_ROWS, POLYGONS, ROWS


@pytest.fixture
def small_splits(spark):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        yield


def write_lines(path: Path, rows: list[tuple]) -> str:
    path.write_text("".join(f"{line}\n" for *_, line in rows), encoding="utf-8")
    return str(path)


def write_csv(path: Path, header, rows) -> str:
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)


def test_read_lines_numbers_lines_across_file_splits(spark, tmp_path, small_splits):
    files = {
        "long.txt": ["é" * (n % 9) for n in range(900)],
        "crlf.txt": ["a", "", "b"],
        "packed.txt.gz": ["x", "y"],
    }
    (tmp_path / "long.txt").write_text("\n".join(files["long.txt"]), encoding="utf-8")
    (tmp_path / "crlf.txt").write_bytes(b"a\r\n\r\nb\r\n")
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"x\ny\n"))
    assert_rows_equal(read_lines(spark, str(tmp_path)), numbered_lines(files))


def test_read_lines_returns_file_names_relative_to_input_folder(spark, tmp_path):
    (tmp_path / "in put" / "deep").mkdir(parents=True)
    name = "é 100%+.txt"
    (tmp_path / "in put" / "deep" / name).write_text("x")
    for path, prefix in {
        "in put": "deep/",
        "in put/d*/*": "deep/",
        f"in put/deep/{name}": "",
    }.items():
        assert_rows_equal(
            read_lines(spark, f"{tmp_path}/{path}"), [(prefix + name, 0, "x")]
        )


def test_read_lines_raises_on_data_file_spark_would_skip(spark, tmp_path):
    (tmp_path / "sheets").mkdir()
    for name in ("_SUCCESS", "south.dat", "sheets/_north.dat"):
        (tmp_path / name).write_text("x")
    (tmp_path / ".keep").touch()
    with pytest.raises(ValueError, match="_north.dat"):
        read_lines(spark, str(tmp_path))


def test_save_lines_round_trips_through_part_files(spark, tmp_path):
    rows = numbered_lines(
        {
            "_big a/b%20:c.txt": [str(n) * (n % 3) for n in range(500)],
            "small": ["", "x"],
        }
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        save_lines(
            table(spark, "income_lines", rows).repartition(3), f"{tmp_path}/lines"
        )
    assert len(list(tmp_path.glob("lines/*big*/part-*"))) > 4
    assert_rows_equal(read_lines(spark, f"{tmp_path}/lines"), rows)


def test_read_csv_table_treats_only_unquoted_empty_fields_as_null(spark, tmp_path):
    (tmp_path / "products.csv").write_text('uuid,bundle\na,\nb,""\nc," x, ""y"" "\n')
    assert_rows_equal(
        read_csv_table(spark, str(tmp_path)),
        [("a", None), ("b", ""), ("c", ' x, "y" ')],
    )


def test_read_csv_resolves_columns_from_each_file_header(spark, tmp_path, small_splits):
    write_csv(
        tmp_path / "one.csv",
        ["a", "b"],
        [(n, f'"{n}", ') for n in range(400)] + [("a", "b")],
    )
    write_csv(tmp_path / "two.csv", ["extra", "b", "a"], [("x", "", "first")])
    write_csv(tmp_path / "three.csv", ["b"], [("alone",)])
    expected = [(str(n), f'"{n}", ') for n in range(400)] + [
        ("first", None),
        (None, "alone"),
    ]
    assert_rows_equal(read_csv(spark, str(tmp_path), ["a", "b"]), expected)


def test_save_csv_round_trips_values(spark):
    labels = [
        "",
        " ",
        "a,b",
        '"',
        '""',
        "\\",
        'a\\"',
        "#c",
        " d ",
        "e\nf",
        "g\r\nh",
        "null",
        "\ufeffi",
        None,
    ]
    rows = [
        (label, n, None if n % 2 else 0.1 + n * 1e-17) for n, label in enumerate(labels)
    ]
    assert_rows_equal(
        save_csv(make_df(spark, "label string, n bigint, r double", rows)),
        rows,
        tolerance=0,
    )


@pytest.fixture
def raw_files(tmp_path) -> list[str]:
    """Write the worked example to files and return the CLI options that point to them."""
    paths = {
        "observations": write_csv(
            tmp_path / "prices.csv", OBSERVATION_COLUMNS, ROWS["observations"]
        ),
        "taxonomy": write_csv(
            tmp_path / "products.csv", ["uuid", "product", "bundle"], ROWS["taxonomy"]
        ),
        "zones": write_lines(tmp_path / "zones.csv", ROWS["zone_lines"]),
        "income": write_lines(tmp_path / "income.csv", ROWS["income_lines"]),
        "gazetteer": f"{write_tables(tmp_path, ROWS)}/gazetteer.parquet",
    }
    return [f"--{name}={path}" for name, path in paths.items()]


def write_sheet(folder: Path, rows: dict) -> str:
    folder.mkdir(exist_ok=True)
    for name, suffix in {
        "boundary_name_lines": "a.dat",
        "boundary_ring_lines": ".dat",
    }.items():
        write_lines(folder / f"{rows[name][0][0]}{suffix}", rows[name])
    return str(folder)


def read_saved_csv(spark, folder: Path, schema: str):
    return spark.read.csv(str(folder), schema, header=True, escape='"')


def test_study_command_writes_coefficients_from_raw_files(spark, tmp_path, raw_files):
    main(["study", *raw_files, f"--output={tmp_path}/out"])
    assert_rows_equal(
        read_saved_csv(spark, tmp_path / "out", "bundle string, n bigint, r double"),
        COEFFICIENTS,
    )


def test_report_command_writes_all_study_outputs(spark, tmp_path, raw_files):
    sheets_dir = write_sheet(tmp_path / "sheets", MAP_ROWS)
    output_dir = tmp_path / "out"
    main(
        [
            "report",
            *raw_files,
            f"--boundaries={sheets_dir}",
            "--bundle=fruit",
            f"--output={output_dir}",
        ]
    )
    assert_rows_equal(
        read_saved_csv(
            spark, output_dir / "coefficients", "bundle string, n bigint, r double"
        ),
        COEFFICIENTS,
    )
    points_df = read_saved_csv(
        spark, output_dir / "points", "z int, x double, y double"
    )
    assert_rows_equal(points_df, [(92101, 100.0, 1.0), (92103, 300.0, 1.0)])
    assert_rows_equal(
        read_saved_csv(spark, output_dir / "values", "z string, x double"),
        [("92101", 100.0), ("92103", 300.0)],
    )
    shades_df = spark.read.parquet(str(output_dir / "map")).select("zipcode", "shade")
    assert_rows_equal(shades_df, [("92101", 1 / 3), ("92103", 1.0), ("92105", 0.0)])


def test_run_and_sql_commands_accept_raw_files(spark, tmp_path, raw_files):
    main(
        [
            "run",
            "bundle_scatter_points",
            *raw_files,
            "--set",
            "bundle=dairy",
            f"--output={tmp_path}/points",
        ]
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/points"), [(92101, 100.0, 1.0)])
    row_counts = {
        "taxonomy": 4,
        "observation_csv_load": 17,
        "bundled_observations": 12,
        "income_price_pairs": 17,
    }
    query = " UNION ALL ".join(
        f"SELECT '{name}' AS name, count(*) AS n FROM {name}" for name in row_counts
    )
    main(["sql", query, *raw_files, f"--output={tmp_path}/sizes"])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/sizes"), row_counts.items())
    with pytest.raises(SystemExit, match="either --inputs"):
        main(["sql", query])


def test_jobs_with_persistent_output_require_and_write_to_a_folder(
    spark, tmp_path, raw_files
):
    required_options = {
        "stream_weekly_prices": "workspace",
        "incremental_zone_price_index": "folder",
        "rejected_input_lines": "quarantine",
        "sorted_bundle_table": "--output",
    }
    for job, option in required_options.items():
        with pytest.raises(SystemExit, match=f"{option}.FOLDER"):
            main(["run", job, *raw_files])
    main(["run", "sorted_bundle_table", *raw_files, f"--output={tmp_path}/sorted"])
    assert spark.read.parquet(f"{tmp_path}/sorted").columns == [
        "sort_position",
        "bundle",
        "zone",
    ]


def test_map_from_files_matches_map_from_tables(spark, tmp_path):
    rows = {
        **MAP_ROWS,
        **make_sheet(
            "san diego", [(name, box(*bounds)) for name, bounds in POLYGONS.items()]
        ),
    }
    values_path = write_lines(tmp_path / "values.csv", rows["zone_value_lines"])
    map_df = zone_value_map_from_files(
        spark, boundaries=write_sheet(tmp_path / "my sheets", rows), values=values_path
    )
    assert_rows_equal(map_df, zone_value_map(spark, make_inputs(spark, rows)))
    assert {row.stem for row in map_df.collect()} == {"san diego"}


def test_map_command_pairs_sheet_files_when_stem_ends_in_a(spark, tmp_path):
    sheets = {
        "sierra": [("1", box(0, 0, 1, 1)), ("3", box(8, 8, 9, 9))],
        "coast": [("2", box(2, 2, 3, 3))],
    }
    for stem, polygons in sheets.items():
        write_sheet(tmp_path / "sheets", make_sheet(stem, polygons))
    values_path = write_csv(
        tmp_path / "values.csv", ["zip", "value"], [(1, 10), (1, 20), (99, 40)]
    )
    viewport = ["--viewport", "-1", "2", "-1", "2"]
    main(
        [
            "map",
            f"--boundaries={tmp_path}/sheets",
            f"--values={values_path}",
            *viewport,
            f"--output={tmp_path}/map",
        ]
    )
    map_df = spark.read.parquet(f"{tmp_path}/map")
    shades_df = map_df.selectExpr("stem", "zipcode", "size(polygon)", "shade")
    assert_rows_equal(shades_df, [("sierra", "1", 5, 0.5), ("coast", "2", 5, 0.0)])


def test_run_and_sql_commands_forward_parameters(spark, tmp_path, capsys):
    inputs_arg = f"--inputs={write_tables(tmp_path, ROWS)}"
    main(
        [
            "run",
            "frequent_products",
            inputs_arg,
            "--set",
            "min_share=0.5",
            f"--output={tmp_path}/frequent",
        ]
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/frequent"), [("v", 9, 17)])
    query = "SELECT weighted_agi FROM zone_bundle_table WHERE bundle = :b"
    main(["sql", query, inputs_arg, "--set", "b=dairy", "--state=NV"])
    assert "999.0" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="min_share"):
        main(["run", "frequent_products", inputs_arg, "--set", "share=0.5"])
    with pytest.raises(SystemExit, match="must be a number"):
        main(["run", "frequent_products", inputs_arg, "--set", "min_share=half"])
    with pytest.raises(SystemExit, match="exists already"):
        main(["run", "frequent_products", inputs_arg, f"--output={tmp_path}/frequent"])


def test_jobs_command_lists_all_jobs(capsys):
    main(["jobs"])
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)
