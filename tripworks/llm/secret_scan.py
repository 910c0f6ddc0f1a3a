"""Detect passwords, keys and tokens in text.

Regex rules match secrets with a known format. All other tokens are scored by the log-likelihood
ratio of two character-level Markov models: one for random strings and one for ordinary words and
identifiers. Tokens of any length are scored and classified by this ratio alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
)

from tripworks.functions.macro import let, literal, quoted
from tripworks.llm import spans
from tripworks.llm.frames import column, sample_texts, add_package_to_worker_path
from tripworks.llm.texts import (
    Texts,
    to_list_array,
    to_struct_array,
    iter_blocks,
    byte_set,
    map_texts,
)
from tripworks.sources import scratch

MIN_BITS = 20.0
MAX_TRAINING_TEXTS = 2_000
RANDOM_SAMPLES = 20_000


@dataclass(frozen=True)
class SecretRule:
    """A regex rule whose capture `group` holds a secret of at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}+"),
    SecretRule("hex", r"[0-9a-f]{24,}+"),
)
_RANDOM_KIND = "random"

# Common key encodings: hex, base32, base36, base62, and standard and URL-safe base64.
_KEY_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    ascii_lowercase + digits,
    ascii_letters + digits,
    ascii_letters + digits + "+/",
    ascii_letters + digits + "-_",
)

# The model vocabulary. State 0 represents out-of-vocabulary characters and the start of a string.
_TOKEN_CHARS = (ascii_letters + digits + "+/_-").encode()
_NUM_STATES = len(_TOKEN_CHARS) + 1
_BYTE_TO_STATE = bytes(_TOKEN_CHARS.find(value) + 1 for value in range(256))
_TOKEN_BYTES = byte_set(_TOKEN_CHARS)
_UTF8_CONTINUATION = byte_set(range(0x80, 0xC0))
_PRIOR_COUNT = 50.0
_PROBABILITY_FLOOR_WEIGHT = 0.05


@dataclass(frozen=True)
class SecretModel:
    """Secret-to-ordinary log-likelihood ratios (bits) for each character given the previous two."""

    log_ratios: np.ndarray

    def bits(self, values: pa.Array) -> np.ndarray:
        """Return each string's log-likelihood ratio: positive if it is more likely random."""
        scores = []
        for block in iter_blocks(values):
            text_ids, trigrams = _extract_trigrams(block)
            scores.append(np.bincount(text_ids, self.log_ratios[trigrams], len(block)))
        return np.concatenate(scores, dtype=np.float64)

    def random_spans(self, text: Column, min_bits: float) -> Column:
        """Return spans of tokens scoring at least `min_bits`, including up to two trailing `=`."""

        def find_spans(texts: Texts) -> pa.Array:
            tokens = texts.runs(texts.mark(_TOKEN_BYTES))
            ratios = self.log_ratios[_extract_trigrams(texts)[1]].astype(np.float64)
            bits = np.add.reduceat(ratios, np.cumsum(tokens.lengths) - tokens.lengths)
            match_indices = np.flatnonzero(bits >= min_bits)
            text_ids = tokens.owners[match_indices]
            starts = tokens.starts[match_indices]
            ends = starts + tokens.lengths[match_indices]
            for _ in range(2):
                ends += texts.codes[ends] == ord("=")
            offsets = np.stack([texts.offsets[text_ids], starts, ends])
            offsets -= np.searchsorted(
                np.flatnonzero(texts.mark(_UTF8_CONTINUATION)), offsets
            )
            start, end = (offsets[1:] - offsets[0]).astype(np.int32)
            kinds = pa.repeat(_RANDOM_KIND, len(match_indices))
            matches = to_struct_array(
                kind=kinds, start=start, end=end, bits=bits[match_indices]
            )
            return to_list_array(matches, np.bincount(text_ids, minlength=len(texts)))

        span_schema = "kind: string, start: int, end: int, bits: double"
        return map_texts(text, find_spans, f"array<struct<{span_schema}>>")


def build_training_samples(
    docs: DataFrame,
    text_column: str = "text",
    max_texts: int = MAX_TRAINING_TEXTS,
    random_samples: int = RANDOM_SAMPLES,
) -> DataFrame:
    """Build (`value`, `is_secret`) training samples from an unlabelled corpus.

    Positives are the `RULES` matches in at most `max_texts` texts, plus `random_samples` strings
    generated from common key alphabets. Negatives are the remaining words in those texts, both on
    their own and combined into synthetic identifiers and paths.
    """
    texts_df = scratch.materialize(sample_texts(docs, text_column, max_texts))
    secrets_df = texts_df.select(
        explode(_match_rules("text", RULES)["secret"]).alias("value")
    )
    secrets_df = secrets_df.union(
        _generate_random_strings(docs.sparkSession, random_samples)
    )
    return secrets_df.withColumn("is_secret", lit(True)).union(
        _build_negative_samples(texts_df).withColumn("is_secret", lit(False))
    )


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov models from the trigram counts of all (`value`, `is_secret`) samples.

    Samples with nulls are dropped. If either class has no samples, every string scores 0 bits.
    """
    add_package_to_worker_path(samples.sparkSession)
    valid_df = samples.select("value", col("is_secret").cast("boolean")).dropna()
    partial_counts_df = valid_df.mapInArrow(_count_trigrams, "cell long, count long")
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.bincount(
        totals["cell"].to_numpy(), totals["count"].to_numpy(), 2 * _NUM_STATES**3
    )
    non_secret, secret = counts.reshape(2, _NUM_STATES, _NUM_STATES, _NUM_STATES)
    if not (non_secret.any() and secret.any()):
        return SecretModel(np.zeros(_NUM_STATES**3, np.float32))
    ratios = _next_char_probabilities(secret) / _next_char_probabilities(non_secret)
    return SecretModel(np.log2(ratios).astype(np.float32).ravel())


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_column: str = "text",
    min_bits: float = MIN_BITS,
) -> DataFrame:
    """Add a `spans` column with the `kind`, `start`, `end` and `bits` of each secret.

    Spans are ordered by start, with rule matches first on ties. `RULES` matches are always
    included. Any other token, however short, is reported as `random` if it scores at least
    `min_bits`. Null or empty text has no spans, and long text is never truncated. All rows,
    including duplicates, and other columns are preserved; an existing `spans` column is
    overwritten.
    """
    add_package_to_worker_path(docs.sparkSession)

    def score_lists(lists: pa.Array) -> pa.Array:
        return to_list_array(
            model.bits(lists.flatten()), pc.list_value_length(lists).to_numpy()
        )

    matches_col, bits_col, random_col = map(
        scratch.new_name, ("proposed", "bits", "random")
    )
    rule_spans = f"""zip_with({matches_col}, {bits_col}, (span, bits) ->
        named_struct('kind', span.kind, 'start', span.start, 'end', span.end, 'bits', bits))"""
    all_spans = f"concat({rule_spans}, {random_col})"
    is_secret = (
        f"place.span.kind != {literal(_RANDOM_KIND)} OR place.span.end > place.covered"
    )
    filtered_spans = (
        f"filter({spans.in_reading_order.sql(all_spans)}, place -> {is_secret})"
    )
    sort_fields = f"place.span.start, place.span.kind = {literal(_RANDOM_KIND)}, place.span AS span"
    sorted_spans = (
        f"sort_array(transform({filtered_spans}, place -> struct({sort_fields}))).span"
    )
    return (
        docs.withColumn(matches_col, _match_rules(quoted(text_column), RULES))
        .withColumn(
            bits_col,
            arrow_udf(score_lists, "array<double>")(col(matches_col)["secret"]),
        )
        .withColumn(random_col, model.random_spans(column(text_column), min_bits))
        .withColumn("spans", expr(sorted_spans))
        .drop(matches_col, bits_col, random_col)
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_column: str = "text",
    min_bits: float = MIN_BITS,
) -> DataFrame:
    """Replace `find_secrets` matches with placeholders such as `[HEX]`, preserving other data."""
    packed_df = docs.select(
        struct("*").alias("doc"), expr(f"{quoted(text_column)} AS text")
    )
    redacted_doc = col("doc").withField(
        quoted(text_column), spans.redacted("text", "spans")
    )
    spans_df = find_secrets(packed_df, model, "text", min_bits)
    return spans_df.select(redacted_doc.alias("doc")).select("doc.*")


def _match_rules(text: str, rules: tuple[SecretRule, ...]) -> Column:
    """Return the spans that match the rules, each with its extracted `secret`."""

    def match_rule(rule: SecretRule) -> str:
        secret = f"regexp_extract(hit.value, {literal(rule.pattern)}, {rule.group})"
        matches = f"""transform({spans.matches.sql("content", rule.pattern)}, hit -> named_struct(
            'kind', {literal(rule.kind)}, 'start', hit.start, 'end', hit.end,
            'secret', {secret}))"""
        return f"filter({matches}, span -> length(span.secret) >= {rule.min_length})"

    return let(
        "content",
        f"coalesce({text}, '')",
        f"concat({', '.join(map(match_rule, rules))})",
    )


def _generate_random_strings(spark: SparkSession, count: int) -> DataFrame:
    alphabet = lit(list(_KEY_ALPHABETS))[(col("id") % len(_KEY_ALPHABETS)).cast("int")]
    random_char = "substring(alphabet, CAST(pmod(xxhash64(id, i), length(alphabet)) AS INT) + 1, 1)"
    random_string = (
        f"array_join(transform(sequence(1, 32), i -> {random_char}), '') AS value"
    )
    return spark.range(count).withColumn("alphabet", alphabet).selectExpr(random_string)


def _build_negative_samples(texts_df: DataFrame) -> DataFrame:
    """Return the words outside rule matches, plus a synthetic identifier for every three words."""
    combined_pattern = "|".join(f"(?:{rule.pattern})" for rule in RULES)
    clean_text = regexp_replace("text", combined_pattern, " ")
    word_regex = r"(?<![A-Za-z0-9+/])(?:[A-Z]?[a-z]++|[A-Z]++)(?![A-Za-z0-9+/])"
    identifier = let.sql(
        "parts",
        "slice(words, i + 1, 3)",
        """CASE pmod(hash(parts), 7)
            WHEN 0 THEN array_join(parts, '_')
            WHEN 1 THEN array_join(parts, '-')
            WHEN 2 THEN array_join(parts, '/')
            WHEN 3 THEN upper(array_join(parts, '_'))
            WHEN 4 THEN concat(array_join(parts, '_'), '_', pmod(hash(parts, i), 3000))
            WHEN 5 THEN concat(word, pmod(hash(parts, i), 300), initcap(element_at(parts, -1)))
            ELSE concat(word, replace(initcap(array_join(slice(parts, 2, 2), ' ')), ' ', ''))
        END""",
    )
    words_df = texts_df.select(
        regexp_extract_all(clean_text, lit(word_regex), 0).alias("words")
    )
    identifiers = f"transform(words, (word, i) -> IF(i % 3 = 0, {identifier}, NULL))"
    return words_df.selectExpr(
        f"explode(concat(words, array_compact({identifiers}))) AS value"
    )


def _extract_trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and trigram ID for each in-vocabulary character."""
    padded = bytes(2) + texts.data.translate(_BYTE_TO_STATE)
    states = np.frombuffer(padded, np.uint8).astype(np.int64)
    first = states[:-2]
    second = states[1:-1]
    third = states[2:]
    trigrams = (first * (second > 0) * _NUM_STATES + second) * _NUM_STATES + third
    text_ids = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    return text_ids[third > 0], trigrams[third > 0]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, _NUM_STATES**3), np.int64)
    for batch in batches:
        for label, mask in enumerate(
            (pc.invert(batch["is_secret"]), batch["is_secret"])
        ):
            for block in iter_blocks(batch["value"].filter(mask)):
                np.add.at(counts[label], _extract_trigrams(block)[1], 1)
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": nonzero_indices, "count": counts.ravel()[nonzero_indices]}
    )


def _next_char_probabilities(trigram_counts: np.ndarray) -> np.ndarray:
    """Estimate next-character probabilities with interpolated n-gram smoothing and a floor."""
    probabilities = np.full(_NUM_STATES, 1 / _NUM_STATES)
    for counts in (trigram_counts.sum((0, 1)), trigram_counts.sum(0), trigram_counts):
        context_counts = counts.sum(-1, keepdims=True)
        probabilities = (counts + _PRIOR_COUNT * probabilities) / (
            context_counts + _PRIOR_COUNT
        )
    return (
        1 - _PROBABILITY_FLOOR_WEIGHT
    ) * probabilities + _PROBABILITY_FLOOR_WEIGHT / _NUM_STATES
