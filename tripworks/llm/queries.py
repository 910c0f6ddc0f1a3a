"""Corpus jobs for a dataset with `documents`, `labels`, `benchmark` and `embeddings` tables."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    greatest,
    sha2,
    size,
    sort_array,
    transform,
)

from tripworks.llm import (
    decontamination,
    embeddings,
    licenses,
    minhash,
    mixing,
    pii,
    quality,
    secret_scan,
    token_counts,
    toxicity,
)
from tripworks.llm.labels import in_fold
from tripworks.sources import scratch
from tripworks.sources.dataset import get_table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (1, 2, 3)

# (number of folds, held-out fold) for each classifier.
QUALITY_FOLD = (4, 2)
TOXICITY_FOLD = (5, 0)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the dataset."""
    return spark.read.parquet(get_table_path(data_dir, table))


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different values."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.flag_contaminated(
        docs, read(spark, data_dir, "benchmark")
    ).drop("text")


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count the bytes and tokens in each document. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts_df = token_counts.count_tokens(
        read(spark, data_dir, "documents"), tokenizer_path
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def score_document_quality(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Score each document's quality with a model trained on 75% of the labels."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold("doc_id", *QUALITY_FOLD)
    model = quality.fit_quality_model(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(quality.score_quality(docs, model), held_out, threshold)


def score_document_toxicity(
    spark: SparkSession, data_dir: str, *, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the documents."""
    model = train_toxicity_model(spark, data_dir)
    scored_df = toxicity.score_toxicity(read(spark, data_dir, "documents"), model)
    return _select_predictions(scored_df, in_fold("doc_id", *TOXICITY_FOLD), threshold)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the documents and labels outside its held-out fold."""
    is_training = ~in_fold("doc_id", *TOXICITY_FOLD)
    docs, labels = (read(spark, data_dir, table) for table in ("documents", "labels"))
    return toxicity.fit_from_labels(
        docs.filter(is_training), labels.filter(is_training)
    )


def report_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest for the four core PII types."""
    spans_df = pii.detect_pii(read(spark, data_dir, "documents"))
    return _summarize_spans(
        spans_df, [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]
    )


def report_leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest for the rule-based matches."""
    docs = read(spark, data_dir, "documents")
    model = secret_scan.fit_secret_model(secret_scan.build_training_samples(docs))
    spans_df = secret_scan.find_secrets(docs, model)
    return _summarize_spans(spans_df, [rule.kind for rule in secret_scan.RULES])


def label_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions or whose notices it contains.

    The base columns cover the four core phrases. The score is the highest notice containment, or
    1 if a license is mentioned by its full name.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    core_mentions = F.filter(
        "mentions", lambda m: m["label"].isin(*licenses.CORE_PHRASES.values())
    )
    has_mention = (size("mentions") > 0).cast("double")
    return licenses.scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(core_mentions).cast("long").alias("n_base"),
        array_min(core_mentions["word"]).cast("long").alias("first_word"),
        array_max(core_mentions["word"]).cast("long").alias("last_word"),
        format_labels(core_mentions["label"]).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        greatest(array_max("notices.containment"), has_mention).alias("score"),
    )


def find_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share 75% of their five-word shingles."""
    groups_df = minhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups_df.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def find_near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with the same label and a cosine similarity of at least 0.98."""
    vectors_df = read(spark, data_dir, "embeddings")
    groups_df = embeddings.similar_vector_groups(vectors_df, label_column="label")
    return groups_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix the size of the corpus, assigning source weights 1, 2 and 3 round-robin."""
    metrics = (
        mixing.word_count().alias("size"),
        mixing.prose_quality().alias("quality"),
    )
    docs = read(spark, data_dir, "documents").select("doc_id", "source", *metrics)
    metrics_df = scratch.materialize(docs)
    weights = mixing.cycled_weights(metrics_df, SOURCE_WEIGHTS)
    plan_df = mixing.plan_mix(metrics_df, weights, col("size"), col("quality"))
    size_in_mix = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", size_in_mix, "source", "copies"
    )


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _summarize_spans(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Count and hash the spans of the given kinds, and serialize all spans as `kind:start:end`."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return spans_df.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
