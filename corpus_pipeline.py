"""Pipeline that converts raw documents into a tokenized training corpus.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage except
the last returns a subset of its input rows with all columns preserved, regardless of column names. Texts are never
truncated, nulls in columns that a stage does not use are passed through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfatlas.llm.batches import null_to_empty
from shelfatlas.llm.exact_duplicates import drop_exact_duplicates, remove_whitespace
from shelfatlas.llm.language import LanguageModel
from shelfatlas.llm.mixing import mix_sources
from shelfatlas.llm.near_duplicates import drop_near_duplicates
from shelfatlas.llm.tables import load_corpus_table
from shelfatlas.llm.tokenizer import Tokenizer
from shelfatlas.session import build_session
from shelfatlas.storage.scratch import store


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the labelled languages, including ties.

    Texts that are null, empty or contain no letters are also dropped. Rows with a null ``lang`` are excluded from
    training but still classified, and duplicate rows are kept or dropped together. If no rows are labelled, every
    text containing a letter is kept.
    """
    return docs.filter(~LanguageModel.fit(docs).predict("text")["rejected"])


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by lowest id (nulls last).

    Null text is treated as empty, so null, empty and blank texts collapse to one row. Identical rows are also
    deduplicated.
    """
    return drop_exact_duplicates(
        docs, remove_whitespace("text"), preference=-F.length(null_to_empty("text"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each cluster of texts that share 80% of their 5-word shingles.

    Rows with a null id, null text or no words are always kept. Rows with the same id are treated as one document
    and are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources and interleave all sources so that each output file has the target mix.

    A null source is treated as a separate source. Duplicate rows and null ids or texts get no special handling.
    """
    positioned_df = mix_sources(
        docs.select("doc_id", "source", F.struct("*").alias("document"))
    )
    return (
        positioned_df.filter("position IS NOT NULL")
        .orderBy("position")
        .select("document.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, overwriting any existing columns with those names.

    Null or empty text produces no tokens.
    """
    encoded_df = docs.withColumn("token_ids", Tokenizer.from_file().encode("text"))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint")).drop(
        "text"
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to the token ids of a training corpus."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
