"""URL allowlist and blocklist filtering with a Bloom filter cascade, which avoids joining or shuffling pages."""

import json
import math
import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfatlas.llm.batches import null_to_empty
from shelfatlas.llm.bloom_cascade import BloomCascade
from shelfatlas.storage.scratch import IterationTable

VERDICTS = ("allow", "block")

# Captures the host (group 1) and path (group 2) of a URL.
_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"

# Each URL needs one lookup per rule shape, i.e. per distinct (verdict, host label count, path length).
_MAX_SHAPES = 10_000


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few ``(verdict, host, path)`` rules. Read large rule lists from files instead."""
    records = [
        dict(zip(("verdict", "host", "path"), rule, strict=True)) for rule in rules
    ]
    rule_array = F.from_json(
        F.lit(json.dumps(records)),
        "array<struct<verdict: string, host: string, path: string>>",
    )
    return spark.range(1).select(F.inline(rule_array))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = "allow",
    cascade_rules: int = 4_000_000,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs
    from there to the next ``?`` or ``#``. ``rules`` has the columns ``verdict`` (allow or block), ``host`` and
    ``path``. A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    matching rule applies; ties prefer the longer host, then block over allow. If no rule matches, ``rule`` is null
    and the verdict is ``default``. Rule lists larger than ``cascade_rules`` are split into batches of about that
    size, with one pass per batch.

    A URL that is null or has no ``://`` gets an empty host and path. A null rule path is treated as empty, rules
    without a host are ignored, and an unknown verdict raises ``ValueError``. Duplicate rules count once; duplicate
    pages are kept. Existing columns with the four output names are overwritten. Either input may be empty.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}.")
    rules = rules.filter(F.col("host") != "").select(
        "verdict",
        _ascii_lower(F.col("host")).alias("host"),
        null_to_empty("path").alias("path"),
    )
    host, path = (
        F.regexp_extract(null_to_empty(url_col), _URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    pages = pages.withColumns({"host": _ascii_lower(host), "path": path})

    candidates = _candidate_rules(rules)
    rule_keys = rules.select(_rule_key(F.struct("*")).alias("key"))
    candidate_keys = pages.select(
        F.explode(F.transform(candidates, _rule_key)).alias("key")
    )
    n_batches = max(1, math.ceil(rules.count() / cascade_rules))
    pages_table = IterationTable()
    pages = pages.withColumn("rule", F.lit(None))
    best_rule = F.col("rule")
    for batch_id in range(n_batches):
        cascade = BloomCascade.of(
            rule_keys.filter(F.pmod(F.xxhash64("key"), F.lit(n_batches)) == batch_id),
            candidate_keys,
        )
        pages = pages_table.replace(pages) if batch_id else pages
        pages = pages.withColumn(
            "rule", F.greatest(best_rule, _best_matching_rule(candidates, cascade))
        )
    return pages.withColumns(
        {
            "rule": F.concat(best_rule["host"], best_rule["path"]),
            "verdict": F.coalesce(best_rule["verdict"], F.lit(default)),
        }
    )


def _best_matching_rule(candidates: Column, cascade: BloomCascade) -> Column:
    return F.array_max(
        F.transform(
            F.filter(candidates, lambda rule: cascade.contains(_rule_key(rule))),
            _rule_with_priority,
        )
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _candidate_rules(rules: DataFrame) -> Column:
    """Build an array of the rules that would match a row's ``host`` and ``path``, one per distinct rule shape."""
    shapes = rules.selectExpr(
        "verdict", "size(split(host, '[.]')) AS n_labels", "length(path) AS n_chars"
    )
    shapes = [
        shape.asDict() for shape in shapes.distinct().limit(_MAX_SHAPES + 1).collect()
    ]
    if len(shapes) > _MAX_SHAPES:
        raise ValueError(f"The rules come in more than {_MAX_SHAPES} shapes.")
    if unknown_verdicts := {shape["verdict"] for shape in shapes} - set(VERDICTS):
        raise ValueError(f"Unknown verdicts in the rules: {unknown_verdicts}.")
    return F.transform(
        F.from_json(
            F.lit(json.dumps(shapes)),
            "array<struct<verdict: string, n_labels: int, n_chars: int>>",
        ),
        lambda shape: F.struct(
            shape["verdict"].alias("verdict"),
            F.call_function(
                "substring_index", F.col("host"), F.lit("."), -shape["n_labels"]
            ).alias("host"),
            F.left("path", shape["n_chars"]).alias("path"),
        ),
    )


def _rule_key(rule: Column) -> Column:
    """Serialize a rule to a lookup key. ``#`` is a safe delimiter because no URL host or path contains it."""
    return F.concat_ws("#", rule["verdict"], rule["host"], rule["path"])


def _rule_with_priority(rule: Column) -> Column:
    """Prepend sort keys to the rule struct so that the highest-priority rule compares greatest."""
    return F.struct(
        (F.length(rule["host"]) + F.length(rule["path"])).alias("length"),
        F.length(rule["host"]).alias("host_length"),
        *(rule[name].alias(name) for name in ("verdict", "host", "path")),
    )
