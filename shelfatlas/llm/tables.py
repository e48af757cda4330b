"""The corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from shelfatlas.sources.tables import Inputs, resolve_input

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load_corpus_table(spark: SparkSession, inputs: Inputs, table: str) -> DataFrame:
    """Read a corpus table from Parquet with its declared schema, or return the supplied DataFrame as is."""
    source = resolve_input(inputs, table)
    return (
        source
        if isinstance(source, DataFrame)
        else spark.read.schema(SCHEMAS[table]).parquet(source)
    )
