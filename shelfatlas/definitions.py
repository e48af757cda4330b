"""Reference SQL definitions of the job results, in the DuckDB dialect.

The definitions live in the ``sql`` directories next to the jobs and are written for clarity, not performance.
The tests validate each job against its definition. A definition can reference the input tables and other
definitions by name, and can call the macros below.
"""

import re
from functools import cache
from pathlib import Path

_MACROS = {
    "NUMBER": r"""(CASE WHEN regexp_full_match({0}, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
        AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END)""",
    "WHOLE_NUMBER": r"(CASE WHEN regexp_full_match({0}, '[\s\v]*[+-]?\d+[\s\v]*') THEN try_cast({0} AS BIGINT) END)",
    "PEARSON": "(CASE WHEN max({0}) - min({0}) >= 1e-9 AND max({1}) - min({1}) >= 1e-9 THEN corr({0}, {1}) END)",
    "CSV_FIELDS": """list_transform(regexp_extract_all({0} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)""",
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\(([^()]*)\)")
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def list_definition_names() -> list[str]:
    """Return the sorted names of all definitions, including intermediate results."""
    return sorted(_load_sql_statements())


def get_definition_sql(name: str) -> str:
    """Return a self-contained query for the named definition."""
    return expand_query(f"SELECT * FROM {name}")


def expand_query(query: str) -> str:
    """Prepend the definitions that the query depends on as CTEs, and expand all macros."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(statement):
            if name in _load_sql_statements() and name not in dependencies:
                collect_dependencies(_load_sql_statements()[name])
                dependencies[name] = _load_sql_statements()[name]

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS (\n{statement})"
        for name, statement in {**dependencies, "result": f"{query}\n"}.items()
    )
    full_query = f"WITH {ctes}\nSELECT * FROM result"
    return _MACRO_CALL_PATTERN.sub(
        lambda match: _MACROS[match[1]].format(*match[2].split(", ")), full_query
    )
