"""Bounded stratified sampling of labelled examples for fitting small models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.operators.ordering import top_k_per_group
from shelfatlas.storage.scratch import checkpoint


def sample_per_label(
    examples: DataFrame, n_samples: int, max_labels: int
) -> dict[str | None, list[str]]:
    """Return the ``n_samples`` distinct values with the lowest hashes for each ``label``, including null.

    Labels are ordered by descending approximate distinct count. The sample is independent of row order and
    duplicates. Values are counted first, so only the few below a hash threshold are shuffled, regardless of label
    size. Raises ``ValueError`` if there are more than ``max_labels`` labels.
    """
    counts = checkpoint(
        examples.groupBy("label")
        .agg(F.approx_count_distinct("value"))
        .toDF("counted", "n_values")
    )
    labels = [
        row.counted
        for row in counts.orderBy(F.desc("n_values"), "counted").head(max_labels + 1)
    ]
    if len(labels) > max_labels:
        raise ValueError(f"The examples have more than {max_labels} labels.")
    hash_fraction = F.shiftrightunsigned(F.xxhash64("value"), 11) / 2.0**53
    candidates = examples.join(F.broadcast(counts), F.expr("label <=> counted"))
    candidates = (
        candidates.filter(hash_fraction * F.col("n_values") < 2 * n_samples + 50)
        .select("label", "value")
        .distinct()
    )
    sample = top_k_per_group(candidates, ["label"], [hash_fraction, "value"], n_samples)
    values_by_label = dict(
        sample.groupBy("label")
        .agg(F.expr("sort_array(collect_list((place, value))).value"))
        .collect()
    )
    return {label: values_by_label[label] for label in labels}
