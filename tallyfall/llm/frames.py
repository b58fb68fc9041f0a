"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfall.errors import ConfigurationError

MAX_CLASSES = 1_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in the open interval (0, 1), deterministic across reruns and executor loss."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    balanced: bool = False,
) -> DataFrame:
    """Return a hash-based sample of at most ``max_rows`` labelled documents as ``doc_id, label, text``.

    If ``balanced``, every class gets an equal quota. Null IDs and labels are dropped, and rows are deduplicated by
    ID and label, keeping the minimum text. IDs are sampled first so that only the sampled texts are shuffled.
    """
    valid_labels = labels.select("doc_id", F.col(label).alias("label")).dropna()
    class_counts = (
        valid_labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ConfigurationError(
            f"{label} has more than {MAX_CLASSES} different values"
        )

    rate = F.lit(max_rows / max(1, sum(count for _, count in class_counts)))
    if balanced and class_counts:
        rates = (
            F.lit(x)
            for value, count in class_counts
            for x in (value, max_rows / len(class_counts) / count)
        )
        rate = F.create_map(*rates)[F.col("label")]
    draw = uniform("doc_id", F.lit("sample"))
    sampled_ids = (
        valid_labels.where(draw < rate)
        .distinct()
        .orderBy(draw / rate, "label")
        .limit(max_rows)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
