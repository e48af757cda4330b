"""Analyse the correlation between retail prices and income across ZIP codes."""

import argparse
import inspect
import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfatlas.catalog import JOBS
from shelfatlas.operators.rings import Viewport
from shelfatlas.plans.maps import CALIFORNIA, study_report, zone_value_map_from_files
from shelfatlas.plans.stages import DEFAULT_STATE
from shelfatlas.plans.study import correlation_from_files, query_stages
from shelfatlas.session import build_session
from shelfatlas.sources.files import RawFiles
from shelfatlas.sources.sinks import save_csv, save_table
from shelfatlas.sources.tables import Inputs
from shelfatlas.storage.folders import Folder

_MAX_DISPLAY_ROWS = 40
_WRITERS = {"parquet": save_table, "csv": save_csv}

_RAW_FILES = {
    "observations": "CSV files of price observations",
    "taxonomy": "CSV files that give each product's bundle",
    "zones": "text files that list the ZIP codes to study",
    "income": "text files of tax returns by ZIP code",
    "gazetteer": "Parquet table of ZIP centroids",
    "boundaries": "pairs of files <stem>.dat and <stem>a.dat",
    "values": "CSV files of ZIP code and value",
}
_STUDY_FILES = ["observations", "taxonomy", "zones", "income", "gazetteer"]

# Job parameters that specify a directory whose contents must persist after the run.
_PERSISTENT_DIR_ARGS = ("workspace", "folder", "quarantine", "output")


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfatlas", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    study_parser = add_command("study", _study)
    _add_raw_file_arguments(study_parser, _STUDY_FILES, required=True)
    study_parser.add_argument(
        "--output", required=True, help="new folder for the coefficients, as CSV"
    )

    report_parser = add_command("report", _handle_report)
    _add_raw_file_arguments(report_parser, [*_STUDY_FILES, "boundaries"], required=True)
    report_parser.add_argument(
        "--bundle",
        default="vegetables",
        help="the bundle whose points and map are saved",
    )
    report_parser.add_argument(
        "--output",
        required=True,
        help="new folder for the coefficients, points, values and map",
    )

    map_parser = add_command("map", _handle_map)
    _add_raw_file_arguments(map_parser, ["boundaries", "values"], required=True)

    run_parser = add_command("run", _handle_run)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that the command 'jobs' lists"
    )

    sql_parser = add_command("sql", _handle_sql)
    sql_parser.add_argument(
        "statement", help="SQL, with :name for each --set parameter"
    )

    for subparser in (study_parser, report_parser, sql_parser):
        subparser.add_argument(
            "--state",
            default=DEFAULT_STATE,
            help="the state whose income records count",
        )
    for subparser in (report_parser, map_parser):
        subparser.add_argument(
            "--viewport",
            nargs=4,
            type=float,
            default=CALIFORNIA,
            metavar=Viewport._fields,
        )
    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "--inputs",
            help="folder of the input tables, as <table>.parquet; or give the raw files",
        )
        _add_raw_file_arguments(subparser, _RAW_FILES, required=False)
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            type=_parse_key_value,
            metavar="NAME=VALUE",
        )
    for subparser in (map_parser, run_parser, sql_parser):
        subparser.add_argument(
            "--output",
            help="new folder for the result; by default its first rows are shown",
        )
        subparser.add_argument(
            "--format",
            choices=_WRITERS,
            default="parquet",
            help="unless the job has its own",
        )

    add_command("jobs", _handle_jobs)
    return parser


def _add_raw_file_arguments(
    parser: argparse.ArgumentParser, names: Iterable[str], required: bool
) -> None:
    for name in names:
        parser.add_argument(f"--{name}", required=required, help=_RAW_FILES[name])


def _get_raw_paths(arguments: argparse.Namespace) -> dict[str, str]:
    return {
        name: path
        for name, path in vars(arguments).items()
        if name in _RAW_FILES and path
    }


def _resolve_inputs(spark: SparkSession, arguments: argparse.Namespace) -> Inputs:
    paths = _get_raw_paths(arguments)
    if bool(paths) == bool(arguments.inputs):
        raise SystemExit("Give either --inputs or the paths of the raw files.")
    return arguments.inputs or RawFiles(spark, **paths)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got '{text}'")
    return key, value


def _create_spark_session(arguments: argparse.Namespace) -> SparkSession:
    """Get or create the Spark session, failing fast if the output directory already exists."""
    spark = SparkSession.getActiveSession() or build_session(arguments.master)
    if arguments.output and Folder(spark, arguments.output).exists():
        raise SystemExit(f"{arguments.output} exists already; name a new folder.")
    return spark


def _write_or_show_result(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        _WRITERS[arguments.format](result_df, arguments.output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS)


def _study(arguments: argparse.Namespace) -> None:
    """Run the full study on the raw files and save the correlation coefficients."""
    paths = _get_raw_paths(arguments)
    coefficients_df = correlation_from_files(
        _create_spark_session(arguments),
        **paths,
        state=arguments.state,
        output=arguments.output,
    )
    coefficients_df.orderBy("bundle").show(_MAX_DISPLAY_ROWS, truncate=False)


def _handle_report(arguments: argparse.Namespace) -> None:
    """Read the raw files and save the coefficients, plus the scatter points and income map for one bundle."""
    spark = _create_spark_session(arguments)
    report_options = {
        name: getattr(arguments, name)
        for name in ("bundle", "state", "viewport", "output")
    }
    study_report(
        spark,
        RawFiles(spark, staged=False, **_get_raw_paths(arguments)),
        **report_options,
    ).show(_MAX_DISPLAY_ROWS)


def _handle_map(arguments: argparse.Namespace) -> None:
    """Build ZIP code choropleth polygons from the raw boundary and value files."""
    polygons_df = zone_value_map_from_files(
        _create_spark_session(arguments),
        **_get_raw_paths(arguments),
        viewport=arguments.viewport,
    )
    _write_or_show_result(polygons_df, arguments)


def _handle_run(arguments: argparse.Namespace) -> None:
    """Run a job on input tables or raw files. Non-string parameters are parsed as JSON."""
    job = JOBS[arguments.job]
    accepted_params = dict(list(inspect.signature(job).parameters.items())[2:])
    job_kwargs = {}
    for name, value in arguments.set:
        if name not in accepted_params:
            raise SystemExit(
                f"{arguments.job} has no parameter '{name}'; it has: {', '.join(accepted_params) or 'none'}"
            )
        try:
            job_kwargs[name] = (
                value
                if accepted_params[name].annotation in (str, str | None)
                else json.loads(value)
            )
        except json.JSONDecodeError:
            raise SystemExit(
                f"{name} must be a number or a JSON list, not '{value}'"
            ) from None
    job_writes_output = "output" in accepted_params
    if job_writes_output:
        job_kwargs["output"] = arguments.output
    for name in _PERSISTENT_DIR_ARGS:
        if name in accepted_params and not job_kwargs.get(name):
            option = "--output " if name == "output" else f"--set {name}="
            raise SystemExit(
                f"{arguments.job} keeps its results in a folder; name it with {option}FOLDER"
            )
    spark = _create_spark_session(arguments)
    result_df = job(spark, _resolve_inputs(spark, arguments), **job_kwargs)
    if job_writes_output:
        result_df.show(_MAX_DISPLAY_ROWS)
    else:
        _write_or_show_result(result_df, arguments)


def _handle_sql(arguments: argparse.Namespace) -> None:
    """Run a SQL query on the study tables (such as zone_bundle_table) built from input tables or raw files."""
    spark = _create_spark_session(arguments)
    result_df = query_stages(
        spark,
        _resolve_inputs(spark, arguments),
        arguments.statement,
        dict(arguments.set),
        arguments.state,
    )
    _write_or_show_result(result_df, arguments)


def _handle_jobs(arguments: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
