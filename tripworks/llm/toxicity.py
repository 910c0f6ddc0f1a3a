"""Toxicity scoring with a classifier that needs labelled toxic examples but no negative examples.

A text's terms are its words and their stems. Terms that are significantly more frequent in the
positive examples than in the full corpus become the features of a linear model, which is trained
with non-negative positive-unlabelled (PU) learning.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, log, xxhash64

from tripworks.llm.boosting import sigmoid
from tripworks.llm.frames import (
    column,
    distinct_texts,
    semi_join_lookup,
    sample_texts,
    add_package_to_worker_path,
)
from tripworks.llm.labels import consistent_labels
from tripworks.llm.positive_unlabelled import (
    OptimizerConfig,
    SparseMatrix,
    fit_positive_unlabelled,
)
from tripworks.llm.texts import (
    Texts,
    to_list_array,
    to_struct_array,
    iter_blocks,
    map_texts,
    mix64,
    concat_ranges,
    count_unique,
    sanitize_utf8,
)
from tripworks.sources import scratch

THRESHOLD = 0.5
MAX_POSITIVES = 10_000
MAX_UNLABELLED = 30_000
MAX_TERMS = 2_000
PASSAGE_WORDS = 400

_SMOOTHING_WORDS = 100
_STEM_LENGTHS = (4, 5, 6, 7, 8)
_BLOCKS_PER_SUM = 16
# Feature selection thresholds: the number of positives containing the term, its precision gain as
# a fraction of the gap between the prior and 1, and its log-likelihood ratio against the corpus.
_MIN_POSITIVE_COUNT = 2
_MIN_PRECISION = 0.4
_MIN_EVIDENCE = 4.0


@dataclass(frozen=True)
class TermOccurrences:
    """Term matches in a batch: word positions (`places`), term IDs (`numbers`) and text `lengths`."""

    places: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    term_count: int

    def features(self) -> SparseMatrix:
        """Build the document-term matrix, with sublinear term frequency and length normalization."""
        text_idx = np.repeat(np.arange(len(self.lengths)), self.lengths)[self.places]
        packed_keys, counts = count_unique(text_idx << 32 | self.numbers)
        rows = packed_keys >> 32
        relative_lengths = (self.lengths[rows] + _SMOOTHING_WORDS) / PASSAGE_WORDS
        values = np.log1p(counts) / relative_lengths**0.25
        return SparseMatrix(
            rows, packed_keys & 0xFFFFFFFF, values, (len(self.lengths), self.term_count)
        )


@dataclass(frozen=True)
class Vocabulary:
    """Maps term hashes to term IDs."""

    terms: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.terms)

    def find(self, texts: Texts) -> TermOccurrences:
        """Find all occurrences of vocabulary terms in a batch of texts."""
        positions, terms, word_counts = _extract_terms(texts)
        term_ids = self._index.get_indexer(terms)
        return TermOccurrences(
            positions[term_ids >= 0],
            term_ids[term_ids >= 0],
            word_counts,
            len(self.terms),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with one weight per vocabulary term."""

    lexicon: Vocabulary
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the maximum toxicity score over the full text and each of its passages."""
        return map_texts(text, self._scores, "double")

    def _scores(self, texts: Texts) -> pa.Array:
        doc_terms = self.lexicon.find(texts)
        num_passages = -(-doc_terms.lengths // PASSAGE_WORDS)
        text_idx = np.repeat(np.arange(len(texts)), num_passages)
        passage_lengths = (
            doc_terms.lengths[text_idx]
            + concat_ranges(np.zeros_like(num_passages), num_passages)
        ) // num_passages[text_idx]
        margins = doc_terms.features().times(self.weights)
        passage_terms = replace(doc_terms, lengths=passage_lengths)
        np.maximum.at(margins, text_idx, passage_terms.features().times(self.weights))
        return pa.array(sigmoid(margins + self.bias))


def fit_toxicity_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    text_column: str = "text",
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
    max_terms: int = MAX_TERMS,
    optimizer_config: OptimizerConfig = OptimizerConfig(),
) -> ToxicityModel:
    """Train on toxic texts and an unlabelled corpus whose estimated toxic fraction is `prior`.

    Texts are deduplicated throughout, so `prior` is a fraction of distinct texts.
    Up to `max_terms` features are selected using counts over the full unlabelled corpus. Weights
    are fitted on at most `max_positives` and `max_unlabelled` distinct texts. Null texts are
    ignored. If either input has no texts, the model predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    with scratch.held_briefly(
        sample_texts(positives, text_column, max_positives)
    ) as positive_sample:
        corpus = distinct_texts(unlabelled, text_column)
        vocabulary = _select_informative_terms(
            positive_sample, corpus, prior, max_terms
        )
        samples = (
            positive_sample,
            sample_texts(unlabelled, text_column, max_unlabelled),
        )
        features, is_positive = _collect_training_features(vocabulary, *samples)
    return ToxicityModel(
        vocabulary,
        *fit_positive_unlabelled(features, is_positive, prior, optimizer_config),
    )


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Run `fit_toxicity_model` with documents labelled 1 as positives and all `docs` as unlabelled.

    Negative labels are only used to estimate the prior, so the labelled documents should be a
    representative sample. Null and conflicting labels are ignored. With no positive labels, no text
    reaches `THRESHOLD`. Duplicate texts count once, and are toxic if any duplicate is labelled 1.
    """
    valid_labels = scratch.materialize(
        consistent_labels(labels, label_column, id_column)
    )
    corpus = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    text_hashes = corpus.dropna().select("id", xxhash64("text").alias("hash"))
    text_labels = (
        text_hashes.join(valid_labels, "id")
        .groupBy("hash")
        .agg(F.max("label").alias("label"))
    )
    num_toxic, num_labelled = text_labels.agg(
        count_if(col("label") == 1), count("*")
    ).first()
    positives = semi_join_lookup(
        corpus, valid_labels.where("label = 1"), {"id": col("id")}
    )
    prior = (num_toxic + 0.1) / (num_labelled + 1)
    return fit_toxicity_model(
        positives, corpus, prior, "text", max_positives, max_unlabelled
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a `score` column, from 0 (clean) to 1 (toxic), that depends only on the row's text.

    Null and empty texts get the model's lowest score, and long texts are never truncated. All rows,
    including duplicates, and all other columns are preserved; an existing `score` is overwritten.
    """
    return docs.withColumn("score", model.score(column(text_column)))


def remove_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows, unchanged, whose `score_toxicity` score is below `threshold`."""
    return docs.where(model.score(column(text_column)) < threshold)


def _extract_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word position and hash of each word and stem, plus each text's word count."""
    lowercased = texts.lower()
    words = lowercased.terms()
    positions = [np.arange(len(words.starts))]
    terms = [lowercased.hashes(words)]
    for stem_length in _STEM_LENGTHS:
        eligible_idx = np.flatnonzero(words.lengths >= stem_length)
        positions.append(eligible_idx)
        terms.append(mix64(lowercased.heads(words.starts[eligible_idx], stem_length)))
    return np.concatenate(positions), np.concatenate(terms).view(np.int64), words.counts


def _select_informative_terms(
    positives: DataFrame, corpus: DataFrame, prior: float, max_terms: int
) -> Vocabulary:
    """Select the terms most overrepresented in the positives, ranked by log-likelihood ratio."""
    positive_freqs = (
        _partial_document_frequencies(positives)
        .groupBy("term")
        .agg(F.sum("count").alias("seen"))
    )
    with scratch.held_briefly(
        positive_freqs.where(col("seen") >= _MIN_POSITIVE_COUNT)
    ) as candidates:
        partial_freqs = semi_join_lookup(
            _partial_document_frequencies(corpus), candidates, {"term": col("term")}
        )
        corpus_freqs = scratch.materialize(
            partial_freqs.groupBy("term").agg(F.sum("count").alias("held"))
        )
        corpus_size = (
            corpus_freqs.where("term IS NULL").agg(F.sum("held")).first()[0] or 1
        )
        observed = col("seen")
        expected = coalesce("held", lit(1)) * (positives.count() / corpus_size)
        precision = prior * observed / expected
        log_likelihood_ratio = observed * log(observed / expected) - (
            observed - expected
        )
        informative_terms = (
            candidates.dropna()
            .join(corpus_freqs, "term", "left")
            .where(precision >= prior + _MIN_PRECISION * (1 - prior))
            .where(log_likelihood_ratio >= _MIN_EVIDENCE)
        )
        top_terms = (
            informative_terms.orderBy(log_likelihood_ratio.desc(), "term")
            .limit(max_terms)
            .select("term")
        )
        return Vocabulary(top_terms.toArrow()["term"].to_numpy())


def _partial_document_frequencies(docs: DataFrame) -> DataFrame:
    """Return per-batch document frequencies as (`term`, `count`); a null term counts all texts."""

    def count_block_terms(block: Texts) -> pa.Table:
        positions, terms, word_counts = _extract_terms(block)
        term_ids, unique_terms = pd.factorize(terms)
        text_idx = np.repeat(np.arange(len(block)), word_counts)[positions]
        doc_freqs = np.bincount(count_unique(text_idx << 32 | term_ids)[0] & 0xFFFFFFFF)
        terms_with_null = pa.concat_arrays(
            [pa.array(unique_terms), pa.nulls(1, pa.int64())]
        )
        return pa.table(
            {"term": terms_with_null, "count": np.append(doc_freqs, len(block))}
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = (
            count_block_terms(block)
            for batch in batches
            for block in iter_blocks(batch["text"])
        )
        for table_group in batched(tables, _BLOCKS_PER_SUM):
            grouped = pa.concat_tables(table_group).group_by("term", use_threads=False)
            partial_sums = grouped.aggregate([("count", "sum")])
            yield from partial_sums.rename_columns({"count_sum": "count"}).to_batches()

    add_package_to_worker_path(docs.sparkSession)
    texts = docs.select(sanitize_utf8(col("text")).alias("text"))
    return texts.mapInArrow(aggregate_partition, "term long, count long")


def _collect_training_features(
    vocabulary: Vocabulary, positives: DataFrame, unlabelled: DataFrame
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect features and labels for both bounded samples to the driver in deterministic order."""

    def extract_features(texts: Texts) -> pa.Array:
        matrix = vocabulary.find(texts).features()
        entries = to_struct_array(
            number=matrix.columns.astype(np.int32), value=matrix.values.astype("f4")
        )
        return to_list_array(entries, np.bincount(matrix.rows, minlength=len(texts)))

    training_docs = positives.withColumn("is_positive", lit(True)).union(
        unlabelled.withColumn("is_positive", lit(False))
    )
    features_col = map_texts(
        col("text"), extract_features, "array<struct<number: int, value: float>>"
    )
    table = training_docs.select(
        "is_positive", xxhash64("text").alias("draw"), features_col.alias("entries")
    )
    table = table.toArrow().sort_by(
        [("is_positive", "ascending"), ("draw", "ascending")]
    )
    entry_lists = table["entries"].combine_chunks()
    term_ids, values = (field.to_numpy() for field in entry_lists.flatten().flatten())
    rows = pc.list_parent_indices(entry_lists).to_numpy()
    features = SparseMatrix(
        rows, term_ids.astype(np.int64), values, (len(table), len(vocabulary.terms))
    )
    return features, table["is_positive"].to_numpy()
