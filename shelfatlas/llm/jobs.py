"""Corpus-wide reports, one per operator, with per-row results and digests in place of long outputs.

Reports that can be expressed in plain SQL are preceded by an equivalent DuckDB query.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfatlas.llm.batches import null_to_empty
from shelfatlas.llm.exact_duplicates import (
    find_exact_duplicate_groups,
    remove_whitespace,
)
from shelfatlas.llm.language import LanguageModel
from shelfatlas.llm.mixing import mix_sources
from shelfatlas.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from shelfatlas.llm.repeated_passages import remove_repeated_passages
from shelfatlas.llm.secret_scan import RULES, scan_secrets
from shelfatlas.llm.tables import load_corpus_table
from shelfatlas.llm.tokenizer import Tokenizer
from shelfatlas.llm.url_filter import apply_url_rules, create_rule_table
from shelfatlas.sources.tables import Inputs

# Default URL rules, as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def repeated_passage_report(
    spark: SparkSession, inputs: Inputs, min_length: int = 50
) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the remaining content."""
    return remove_repeated_passages(
        load_corpus_table(spark, inputs, "documents"), min_length
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def url_verdicts(
    spark: SparkSession, inputs: Inputs, rules: str | None = None
) -> DataFrame:
    """Report each page's allow/block verdict and matching rule. ``rules`` is a Parquet path to override the defaults."""
    rules_df = (
        spark.read.parquet(rules) if rules else create_rule_table(spark, URL_RULES)
    )
    return apply_url_rules(load_corpus_table(spark, inputs, "pages"), rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def token_round_trip(
    spark: SparkSession, inputs: Inputs, ranks: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of the token ids and the decoded text."""
    tokenizer = Tokenizer.from_file(ranks)

    def summarize_tokens(token_ids: pa.ListScalar, text: str) -> dict:
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (token_ids.values.to_numpy().astype("<u4"), text.encode())
        )
        return dict(
            zip(
                ("n_tokens", "ids_sha256", "decoded_sha256"), (len(token_ids), *digests)
            )
        )

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def summarize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = tokenizer.decoder()
        return (
            pa.array(map(summarize_tokens, batch, decode(batch))) for batch in batches
        )

    docs = load_corpus_table(spark, inputs, "documents")
    return docs.select(
        "doc_id", summarize_batches(tokenizer.encode("text")).alias("tokens")
    ).select("doc_id", "tokens.*")


def language_predictions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    docs = load_corpus_table(spark, inputs, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    )
    model = LanguageModel.fit(docs.filter(~F.col("held_out")))
    predictions_df = docs.select(
        "doc_id", "held_out", model.predict("text").alias("guess")
    )
    return predictions_df.select("doc_id", "held_out", "guess.*")


def near_duplicate_report(
    spark: SparkSession, inputs: Inputs, shingle_words: int = 2
) -> DataFrame:
    """Report each document's near-duplicate group (using word bigrams by default) and whether it is kept."""
    return find_near_duplicate_groups(
        load_corpus_table(spark, inputs, "documents"), SimilarityConfig(shingle_words)
    )


def secret_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the secrets in each document: counts and a digest of rule-based matches, plus all detected spans."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(load_corpus_table(spark, inputs, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULES
        ),
        F.sha2(format_spans(filter_spans_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM texts
"""


def exact_duplicate_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring whitespace. The longest text in each group is kept."""
    return find_exact_duplicate_groups(
        load_corpus_table(spark, inputs, "documents"),
        remove_whitespace("text"),
        preference=-F.length(null_to_empty("text")),
        text_sha256=lambda content: F.sha2(content, 256),
    )


def source_mix(spark: SparkSession, inputs: Inputs, seed: int = 0) -> DataFrame:
    """Report each document's position in a training order that downsamples the largest sources; null if excluded."""
    return mix_sources(
        load_corpus_table(spark, inputs, "documents").select("doc_id", "source"),
        seed=seed,
    )
