"""Selection of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from tripworks.llm.frames import broadcast_if_small, column
from tripworks.sources import scratch


def in_fold(id_column: str, n_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo `n_folds` equals `fold`. False for a null id."""
    return (crc32(column(id_column).cast("string")) % n_folds).eqNullSafe(fold)


def consistent_labels(
    labels: DataFrame, label_column: str, id_column: str
) -> DataFrame:
    """Return one 0/1 `label` per `id`, dropping nulls, invalid labels and ids with conflicts."""
    parsed_labels = labels.select(
        column(id_column).alias("id"),
        column(label_column).try_cast("int").alias("label"),
    )
    return (
        parsed_labels.filter(col("id").isNotNull() & col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return `text` and `label` for the documents matching up to `max_labels` sampled ids.

    `labels` is the output of `consistent_labels`. Ids are sampled deterministically by hash.
    """
    sampled_labels = scratch.materialize(
        labels.orderBy(xxhash64("id"), "id").limit(max_labels)
    )
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    return texts.join(broadcast_if_small(sampled_labels), "id").select("text", "label")
