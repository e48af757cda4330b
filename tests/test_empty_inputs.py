"""Test that iterative and model-fitting jobs terminate cleanly on empty input."""

from concurrent.futures import ThreadPoolExecutor

from shelfatlas.catalog import JOBS
from shelfatlas.definitions import list_definition_names
from shelfatlas.plans.quality import OUTCOMES
from tests.helpers import assert_rows_equal, write_tables


def test_jobs_without_sql_definition_return_no_rows(spark, tmp_path):
    empty_inputs = write_tables(tmp_path, {})
    names = [name for name in JOBS if name not in list_definition_names()]
    with ThreadPoolExecutor(4) as pool:
        results = dict(
            zip(
                names,
                pool.map(lambda name: JOBS[name](spark, empty_inputs).collect(), names),
            )
        )
    assert results == {name: [] for name in names}


def test_reports_with_fixed_rows_return_zero_counts(spark, tmp_path):
    empty_inputs = write_tables(tmp_path, {})
    assert_rows_equal(JOBS["correlation_signs"](spark, empty_inputs), [(0, 0, 0, 0)])
    assert_rows_equal(
        JOBS["token_precision_sweep"](spark, empty_inputs),
        [(decimals, 0, 0, 0, 0) for decimals in range(1, 5)],
    )
    steps = [
        (step_no, outcome, 0, None) for step_no, outcome in enumerate(OUTCOMES, start=1)
    ]
    assert_rows_equal(JOBS["observation_loss_funnel"](spark, empty_inputs), steps)
