"""Saving results. No writer replaces or deletes anything: an output path that exists already is an error."""

from pyspark.sql import DataFrame

from shelfatlas.storage.scratch import scratch_path

# RFC 4180 quoting, preserving leading and trailing whitespace.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default Spark also reads a quoted empty field as null. A custom null marker preserves it as an empty string.
UNUSED_NULL_MARKER = "\0null\0"


def save_csv(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write CSV with a header to ``path`` (default: a scratch path), and return the rows read back."""
    spark = rows.sparkSession
    path = path or scratch_path(spark, "csv")
    rows.write.options(**CSV_DIALECT).csv(path)
    reader = spark.read.schema(rows.schema).options(**CSV_DIALECT)
    return reader.csv(path, multiLine=True, nullValue=UNUSED_NULL_MARKER)


def save_table(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write Parquet to ``path`` (default: a scratch path), and return the rows read back."""
    spark = rows.sparkSession
    path = path or scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def save_lines(lines: DataFrame, path: str) -> None:
    """Write ``(file_name, line_no, line)`` as text for the file readers, splitting large files into ordered parts."""
    sorted_lines = lines.orderBy("file_name", "line_no").select("file_name", "line")
    sorted_lines.write.option("maxRecordsPerFile", 0).partitionBy("file_name").text(
        path
    )


def publish_view(rows: DataFrame, name: str) -> DataFrame:
    """Register the DataFrame as a temporary view called ``name``, and return it."""
    rows.createOrReplaceTempView(name)
    return rows
