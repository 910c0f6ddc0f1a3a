"""Score document quality with boosted trees over features computed from the full text."""

from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tripworks.llm.boosting import BoostingConfig, Forest, fit_forest
from tripworks.llm.frames import column
from tripworks.llm.labels import consistent_labels, labelled_texts
from tripworks.llm.texts import (
    ByteSpans,
    Texts,
    to_list_array,
    byte_set,
    map_texts,
    count_unique,
    hash_ngrams,
)

MAX_TRAINING_ROWS = 40_000

FEATURE_NAMES = (
    "log_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "exclamation_share",
    "capitalized_word_share",
    "shouted_word_share",
    "symbol_word_share",
    "sentence_end_share",
    "stuttered_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_phrase_share",
    "words_per_line",
    "unfinished_line_share",
    "repeated_line_share",
)

_UPPERCASE = byte_set(ascii_uppercase.encode())
_DIGITS = byte_set(digits.encode())
_SYMBOLS = byte_set(set(punctuation.encode()) - set(b".,;:!?'\"()-"))
_EXCLAMATIONS = byte_set(b"!?")
_SENTENCE_ENDS = byte_set(b'.!?"')
_NON_NEWLINE = byte_set(set(range(256)) - set(b"\r\n"))
_NGRAM_SIZE = 5
_HASH_BITS = np.uint64(40)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit a binary (0/1) classifier on the text features of at most `max_training_rows` documents.

    Null and conflicting labels are ignored, and training rows are deduplicated. With no labelled
    documents, the model scores every text as 0.5.
    """

    def featurize(texts: Texts) -> pa.Array:
        return to_list_array(
            extract_features(texts).ravel(), np.full(len(texts), len(FEATURE_NAMES))
        )

    valid_labels_df = consistent_labels(labels, label_column, id_column)
    sample = (
        labelled_texts(docs, valid_labels_df, max_training_rows, id_column, text_column)
        .select(
            map_texts(col("text"), featurize, "array<double>").alias("values"), "label"
        )
        .distinct()
        .orderBy(xxhash64("values", "label"))
        .limit(max_training_rows)
        .toArrow()
    )
    features = (
        sample["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_forest(features, sample["label"].to_numpy(), boosting)


def score_quality(
    docs: DataFrame, model: Forest, text_column: str = "text"
) -> DataFrame:
    """Add a `score` column with the probability of label 1, based only on the text.

    Null text is scored as empty, and long text is never truncated. All rows, including duplicates,
    and other columns are preserved; an existing `score` column is overwritten.
    """

    def score_batch(texts: Texts) -> pa.Array:
        return pa.array(model.probabilities(extract_features(texts)))

    return docs.withColumn(
        "score", map_texts(column(text_column), score_batch, "double")
    )


def extract_features(texts: Texts) -> np.ndarray:
    """Return one feature vector per text, in `FEATURE_NAMES` order. Empty text yields all zeros."""
    words = texts.words()
    lines = texts.runs(texts.mark(_NON_NEWLINE))
    byte_lengths = np.maximum(np.diff(texts.offsets) - 1, 1)

    def byte_fraction(mask: np.ndarray) -> np.ndarray:
        return (
            np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets)) / byte_lengths
        )

    is_upper, is_symbol, is_terminator = map(
        texts.mark, (_UPPERCASE, _SYMBOLS, _SENTENCE_ENDS)
    )
    word_ends = words.starts + words.lengths - 1
    hashes = texts.hashes(words)
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    repeated_word_ratio, top_word_ratio = _repetition_ratios(
        hashes, words.owners, len(texts)
    )
    ngram_starts, ngrams = hash_ngrams(hashes, words.owners, _NGRAM_SIZE)
    features = {
        "log_words": np.log1p(words.counts),
        "mean_word_length": _mean_per_text(words, words.lengths),
        "short_word_share": _mean_per_text(words, words.lengths <= 3),
        "long_word_share": _mean_per_text(words, words.lengths >= 20),
        "capital_share": byte_fraction(is_upper),
        "digit_share": byte_fraction(texts.mark(_DIGITS)),
        "symbol_share": byte_fraction(is_symbol),
        "exclamation_share": byte_fraction(texts.mark(_EXCLAMATIONS)),
        "capitalized_word_share": _mean_per_text(words, is_upper[words.starts]),
        "shouted_word_share": _mean_per_text(words, is_upper[words.starts + 1]),
        "symbol_word_share": _mean_per_text(
            words, is_symbol[words.starts] | is_symbol[word_ends]
        ),
        "sentence_end_share": _mean_per_text(words, is_terminator[word_ends]),
        "stuttered_word_share": _mean_per_text(words, repeats_previous),
        "repeated_word_share": repeated_word_ratio,
        "top_word_share": top_word_ratio,
        "repeated_phrase_share": _repetition_ratios(
            ngrams, words.owners[ngram_starts], len(texts)
        )[0],
        "words_per_line": words.counts / np.maximum(lines.counts, 1),
        "unfinished_line_share": _mean_per_text(
            lines, ~is_terminator[lines.starts + lines.lengths - 1]
        ),
        "repeated_line_share": _repetition_ratios(
            texts.hashes(lines), lines.owners, len(texts)
        )[0],
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def _mean_per_text(spans: ByteSpans, values: np.ndarray) -> np.ndarray:
    """Return the mean of the per-span values for each text."""
    running_totals = np.append(0, np.cumsum(values))[np.cumsum(spans.counts)]
    return np.diff(running_totals, prepend=0) / np.maximum(spans.counts, 1)


def _repetition_ratios(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return each text's duplicate-item ratio and the relative frequency of its top item."""
    keys, counts = count_unique(
        text_ids.view(np.uint64) << _HASH_BITS | hashes >> (64 - _HASH_BITS)
    )
    key_text_ids = (keys >> _HASH_BITS).view(np.int64)
    item_counts = np.bincount(text_ids, minlength=num_texts)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, key_text_ids, counts)
    duplicate_counts = item_counts - np.bincount(key_text_ids, minlength=num_texts)
    return np.array([duplicate_counts, max_counts]) / np.maximum(item_counts, 1)
