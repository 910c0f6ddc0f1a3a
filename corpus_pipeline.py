"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the Spark session, the previous stage's output, and the dataset directory, which
contains `documents`, `labels` and `benchmark`. All stages accept duplicate IDs and nulls in any
column, return empty output for empty input, and pass extra columns through.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tripworks.llm import decontamination, minhash, mixing, pii, queries, toxicity
from tripworks.session import build_session
from tripworks.sources import scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the dataset's confirmed toxic examples."""
    return toxicity.remove_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return minhash.remove_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.remove_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` where the text changed."""
    original_col = scratch.new_name("original")
    redacted_df = pii.redact_pii(docs.withColumn(original_col, col("text")))
    length = when(col("text") != col(original_col), F.length("text")).otherwise(
        col("n_chars")
    )
    return redacted_df.withColumn("n_chars", length).drop(original_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights; `epoch` indexes each document's copies."""
    weights = mixing.cycled_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(
        docs, weights, mixing.word_count(), mixing.prose_quality()
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    state = scratch.IterationState(spark)
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = state.advance(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write a data set's training mix to a new folder, and delete the intermediate results."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder to write the mix to, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch.cleaned_up(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
