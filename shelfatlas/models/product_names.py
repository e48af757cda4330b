"""Classify products into bundles by name using naive Bayes."""

import unicodedata

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps accented Latin letters to their base letters.
_ACCENT_FOLDING_MAP = {
    letter: parts[0]
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if len(parts := unicodedata.normalize("NFD", letter)) > 1
}

# Sentinel token appended to every name so that the vocabulary is never empty.
_ANY_PRODUCT = "#"


def tokenize_name(name_col: str) -> Column:
    """Split a name into word tokens, normalizing case, accents and Unicode form, and append the sentinel token."""
    normalized = F.translate(
        F.lower(F.upper(name_col)),
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    tokens = F.regexp_extract_all(
        F.regexp_replace(normalized, r"\p{M}", ""), F.lit(r"\p{L}+"), 0
    )
    return F.array_append(tokens, _ANY_PRODUCT)


def classify_names(train_df: DataFrame, products: DataFrame) -> DataFrame:
    """Learn ``bundle`` from ``name`` and add ``predicted_bundle`` to ``products`` (null without training data)."""
    classes = sorted(train_df.agg(F.collect_set("bundle")).first()[0])
    if not classes:
        return products.withColumn("predicted_bundle", F.lit(None).cast("string"))
    label = F.array_position(F.lit(classes), F.col("bundle")) - 1
    examples = train_df.select(
        tokenize_name("name").alias("words"), label.alias("label")
    )
    stages = [
        CountVectorizer(inputCol="words", outputCol="features", binary=True),
        NaiveBayes(smoothing=0.1),
    ]
    predictions = (
        Pipeline(stages=stages)
        .fit(examples)
        .transform(products.withColumn("words", tokenize_name("name")))
    )
    bundle = F.get(F.lit(classes), F.col("prediction").cast("int"))
    return predictions.select(*products.columns, bundle.alias("predicted_bundle"))
