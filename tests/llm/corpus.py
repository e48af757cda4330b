"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfatlas.llm.tables import SCHEMAS
from tests.helpers import assert_rows_equal, make_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "_key _n_salts _salt a b block bucket content count data hash id key n_rows name number rank row slot weight"
).split()


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return make_df(spark, "doc_id bigint, text string", rows).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)]


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(words(rng, n_words, alphabet))


def sample_texts(data_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def assert_matches_sql(
    result: DataFrame, sql: str, tables: dict[str, DataFrame]
) -> None:
    assert tables.keys() <= SCHEMAS.keys()
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        expected = connection.sql(sql).to_arrow_table()
    assert result.columns == expected.column_names
    assert_rows_equal(result, expected.to_pylist())


def final_plan(df: DataFrame) -> str:
    """Collect ``df`` and return the physical plan that was executed."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = final_plan(df)
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
