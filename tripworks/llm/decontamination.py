"""Detect benchmark contamination in a corpus, even with substituted numbers, names or units.

Documents and benchmark items are split into windows (n-grams) of template tokens and joined on the
window hash. A fixed-size Bloom filter prunes nearly all corpus windows before the join. Aligned
windows are merged into passages. A passage matches only if its slots are consistent: where the item
repeats a value the passage must too, and distinct names must stay distinct.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    inline_outer,
    lit,
    min_by,
    size,
    struct,
    xxhash64,
)

from tripworks.llm.frames import column, join_lookup, unlisted
from tripworks.llm.templates import TokenKind, Tokens, tokenize_literal_and_template
from tripworks.llm.texts import (
    Texts,
    to_list_array,
    to_struct_array,
    map_texts,
    concat_ranges,
    make_range_hasher,
    hash_ngrams,
)
from tripworks.sources import scratch

_WINDOW = """array<struct<
    is_literal: boolean, hash: long, position: long, length: long,
    kinds: array<byte>, values: array<long>>>"""

# The Bloom filter has 2^20 64-bit words. Each hash maps to one word and three bits within it.
_FILTER_MASK = (1 << 20) - 1
_FILTER_SHIFTS = (20, 26, 32)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Either one consistent passage must match `min_tokens` consecutive item tokens, or all consistent
    passages together must cover a `min_coverage` fraction of the item. A passage is consistent if
    at least a `min_consistency` fraction of its slots agree. Items shorter than `window` must match
    in full, and those below `min_item_tokens` are too short to distinguish from chance matches.
    Where a template is mostly slots, its windows are widened until they contain half a `window` of
    non-slot words, or the whole item. Items with no non-slot words are only matched literally.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.5
    min_consistency: float = 0.9
    min_item_tokens: int = 5


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return one row per distinct document text and benchmark item it contains.

    The columns are `text_key`, `item_id`, `matched_tokens`, `coverage` (of the item) and
    `reparameterized` (whether any slot has a different value). Items are deduplicated by text,
    keeping the minimum id.
    """
    items = benchmark.groupBy(column(item_text_column).alias("text")).agg(
        F.min(column(item_id_column)).alias("item_id")
    )
    item = struct("item_id", xxhash64("text").alias("key")).alias("item")
    item_windows = scratch.materialize(
        items.select(item, inline(_item_windows(matching)))
    )
    widths = [
        row[0]
        for row in item_windows.select(size("kinds")).distinct().collect()
        if row[0]
    ]
    bits = docs.sparkSession.sparkContext.broadcast(_bit_filter(item_windows))

    texts = docs.select(column(text_column).alias("text"))
    # Use inline_outer so Spark doesn't recompute the windows to filter out empty arrays.
    exploded_windows = inline_outer(_candidate_windows(bits, widths, matching.window))
    candidates = texts.select(text_key("text").alias("text_key"), exploded_windows)
    doc_windows = candidates.dropna(subset="hash").selectExpr(
        "text_key", "is_literal", "hash", "position AS found_at", "values AS found"
    )
    matches = doc_windows.distinct().join(item_windows, ["is_literal", "hash"])
    return _filter_by_coverage(_merge_into_passages(matches), matching)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Add `contaminated`, `n_items` and the `find_leaks` metrics of the highest-coverage item.

    Ties are broken by minimum item id. Null and empty texts are clean, as is every text if the
    benchmark is empty. Texts are never truncated. All rows, including duplicates, are preserved
    with their other columns; existing columns with the same names as the added ones are replaced.
    """
    leaks = find_leaks(docs, benchmark, text_column, matching=matching)
    metrics = struct("item_id", "matched_tokens", "coverage", "reparameterized")
    leaks_per_text = leaks.groupBy("text_key").agg(
        count("*").alias("n_items"),
        min_by(metrics, struct(-col("coverage"), metrics)).alias("best"),
    )
    summary = leaks_per_text.select(
        "text_key", lit(True).alias("contaminated"), "n_items", "best.*"
    )
    flagged_docs = join_lookup(
        docs, scratch.materialize(summary), {"text_key": text_key(text_column)}
    )
    defaults = {
        "contaminated": False,
        "n_items": 0,
        "matched_tokens": 0,
        "coverage": 0.0,
    }
    return flagged_docs.withColumns(
        {name: coalesce(name, lit(defaults[name])) for name in defaults}
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag and return the rest unchanged."""
    leaks = find_leaks(docs, benchmark, text_column, matching=matching)
    contaminated_keys = scratch.materialize(leaks.select("text_key").distinct())
    return unlisted(docs, contaminated_keys, {"text_key": text_key(text_column)})


def text_key(text_column: str) -> Column:
    """Return a 128-bit content hash, so duplicate texts are evaluated once regardless of their ids."""
    hashes = (xxhash64(lit(salt), column(text_column)).alias(salt) for salt in "ab")
    return struct(*hashes)


def _item_windows(matching: MatchConfig) -> Column:
    def extract_windows(texts: Texts) -> pa.Array:
        batches = []
        for is_literal, tokens in zip(
            (True, False), tokenize_literal_and_template(texts), strict=True
        ):
            lengths = np.bincount(tokens.owners)
            word_prefix_sums = np.append(0, np.cumsum(tokens.kinds == TokenKind.WORD))
            for width in range(
                min(matching.min_item_tokens, matching.window), matching.window + 1
            ):
                starts, hashes = hash_ngrams(tokens.canonical, tokens.owners, width)
                is_valid = (
                    np.minimum(lengths[tokens.owners[starts]], matching.window) == width
                )
                is_valid &= (
                    2 * (word_prefix_sums[starts + width] - word_prefix_sums[starts])
                    >= width
                )
                batches.append(
                    _build_window_structs(
                        tokens, is_literal, starts[is_valid], hashes[is_valid], width
                    )
                )
            starts, widths = _wide_windows(tokens, matching)
            hashes = make_range_hasher(tokens.canonical)(starts, widths)
            for width in np.unique(np.minimum(widths, matching.window)):
                ngram_starts, ngram_hashes = hash_ngrams(
                    tokens.canonical, tokens.owners, width
                )
                hashes[widths == width] = ngram_hashes[
                    np.searchsorted(ngram_starts, starts[widths == width])
                ]
                if width == matching.window:
                    # Zero-width entries register the prefixes of wide windows in the Bloom filter.
                    wide_starts = starts[widths > width]
                    prefix_hashes = ~ngram_hashes[
                        np.searchsorted(ngram_starts, wide_starts)
                    ]
                    batches.append(
                        _build_window_structs(
                            tokens, is_literal, wide_starts, prefix_hashes, 0
                        )
                    )
            batches.append(
                _build_window_structs(tokens, is_literal, starts, hashes, widths)
            )
        return _group_windows_by_text(batches, len(texts))

    return map_texts(col("text"), extract_windows, _WINDOW)


def _wide_windows(
    tokens: Tokens, matching: MatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and widths of the windows for spans that are mostly slots.

    Each window covers just enough non-slot words, or extends from those words to the start or end
    of its item. An item with too few such words becomes a single window.
    """
    min_words = -(-matching.window // 2)
    windows = set()
    for start, end in pairwise([0, *np.cumsum(np.bincount(tokens.owners))]):
        word_offsets = start + np.flatnonzero(tokens.kinds[start:end] == TokenKind.WORD)
        if len(word_offsets) >= min_words:
            starts = np.r_[
                start,
                word_offsets[: len(word_offsets) - min_words + 1],
                word_offsets[-min_words],
            ]
            widths = (
                np.r_[
                    word_offsets[min_words - 1] + 1,
                    word_offsets[min_words - 1 :] + 1,
                    end,
                ]
                - starts
            )
            is_wide = widths > matching.window
            windows.update(zip(starts[is_wide], widths[is_wide], strict=True))
        elif (
            0 < 2 * len(word_offsets) < end - start
            and end - start >= matching.min_item_tokens
        ):
            windows.add((start, end - start))
    return tuple(np.array(sorted(windows), np.int64).reshape(-1, 2).T)


def _bit_filter(item_windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the window hashes. A larger benchmark only adds false positives."""
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {n}) & 63))" for n in _FILTER_SHIFTS
    )
    word_index = col("hash").bitwiseAND(_FILTER_MASK).alias("word")
    nonzero_words = (
        item_windows.groupBy(word_index)
        .agg(expr(f"bit_or({bitmask_sql}) AS bits"))
        .toArrow()
    )
    bits = np.zeros(_FILTER_MASK + 1, np.int64)
    bits[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bits


def _candidate_windows(
    bits: Broadcast, widths: Sequence[int], window_size: int
) -> Column:
    """Return the windows of each text that pass the Bloom filter.

    Windows wider than `window_size` are checked only where their prefix passes the filter.
    """
    narrow_widths = [width for width in widths if width < window_size]
    wide_widths = [width for width in widths if width > window_size]

    def probe_filter(hashes: np.ndarray) -> np.ndarray:
        words = bits.value[hashes & _FILTER_MASK]
        hits = np.flatnonzero(words)
        for shift in _FILTER_SHIFTS:
            hits = hits[words[hits] >> (hashes[hits] >> shift & 63) & 1 == 1]
        return hits

    def iter_wide_windows(
        tokens: Tokens, prefix_starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        hash_ranges = make_range_hasher(tokens.canonical)
        max_widths = (
            np.searchsorted(tokens.owners, tokens.owners[prefix_starts], "right")
            - prefix_starts
        )
        for width in wide_widths:
            starts = prefix_starts[max_widths >= width]
            hashes = hash_ranges(starts, width)
            if len(hits := probe_filter(hashes.view(np.int64))):
                yield _build_window_structs(
                    tokens, False, starts[hits], hashes[hits], width
                )

    def extract_windows(texts: Texts) -> pa.Array:
        batches = []
        for is_literal, tokens in zip(
            (True, False), tokenize_literal_and_template(texts), strict=True
        ):
            for width in (*narrow_widths, window_size):
                starts, hashes = hash_ngrams(tokens.canonical, tokens.owners, width)
                hits = probe_filter(hashes.view(np.int64))
                batches.append(
                    _build_window_structs(
                        tokens, is_literal, starts[hits], hashes[hits], width
                    )
                )
            if wide_widths and not is_literal:
                batches += iter_wide_windows(
                    tokens, starts[probe_filter(~hashes.view(np.int64))]
                )
        return _group_windows_by_text(batches, len(texts))

    return map_texts(col("text"), extract_windows, _WINDOW)


def _build_window_structs(
    tokens: Tokens,
    is_literal: bool,
    starts: np.ndarray,
    hashes: np.ndarray,
    width: np.ndarray | int,
) -> tuple[np.ndarray, pa.Array]:
    """Return the text index of each window, and the windows as an Arrow struct array."""
    text_indices = tokens.owners[starts]
    text_starts = np.searchsorted(tokens.owners, text_indices)
    widths = np.full(len(starts), width)
    token_indices = concat_ranges(starts, widths)
    return text_indices, to_struct_array(
        is_literal=np.full(len(starts), is_literal),
        hash=hashes.view(np.int64),
        position=starts - text_starts,
        length=np.searchsorted(tokens.owners, text_indices, "right") - text_starts,
        kinds=to_list_array(tokens.kinds[token_indices].view(np.int8), widths),
        values=to_list_array(
            tokens.values[token_indices].view(np.int64)
            * (tokens.kinds[token_indices] > 0),
            widths,
        ),
    )


def _group_windows_by_text(
    batches: list[tuple[np.ndarray, pa.Array]], num_texts: int
) -> pa.Array:
    text_indices = np.concatenate([text_indices for text_indices, _ in batches])
    structs = pa.concat_arrays([structs for _, structs in batches])
    return to_list_array(
        structs.take(np.argsort(text_indices)),
        np.bincount(text_indices, minlength=num_texts),
    )


def _merge_into_passages(matches: DataFrame) -> DataFrame:
    """Merge windows with the same alignment offset into passages, each no longer than its item."""
    tokens_sql = """transform(kinds, (kind, i) ->
        named_struct('place', position + i, 'kind', kind, 'given', values[i], 'found', found[i]))"""
    passages = matches.groupBy(
        "text_key", "item", "is_literal", "length", col("found_at") - col("position")
    ).agg(expr(f"array_distinct(flatten(collect_list({tokens_sql}))) AS tokens"))

    def count_distinct(slots: str, fields: str) -> str:
        return f"size(array_distinct(transform({slots}, slot -> struct({fields}))))"

    def count_conflicts(slots: str, side: str) -> str:
        binding_count_sql = count_distinct(slots, "slot.kind, slot.given, slot.found")
        return (
            f"{binding_count_sql} - {count_distinct(slots, f'slot.kind, slot.{side}')}"
        )

    slot_kinds = ", ".join(
        str(kind.value) for kind in (TokenKind.NUMBER, TokenKind.NAME, TokenKind.UNIT)
    )
    conflicts_sql = (
        f"{count_conflicts('slots', 'given')} + {count_conflicts('names', 'found')}"
    )
    return passages.selectExpr(
        "*",
        f"filter(tokens, token -> token.kind IN ({slot_kinds})) AS slots",
        f"filter(tokens, token -> token.kind = {TokenKind.NAME.value}) AS names",
    ).selectExpr(
        "text_key",
        "item",
        "is_literal",
        "length",
        "sort_array(tokens.place) AS places",
        "exists(slots, slot -> slot.given != slot.found) AS reparameterized",
        f"1 - ({conflicts_sql}) / greatest(size(slots), 1) AS consistency",
    )


def _filter_by_coverage(passages: DataFrame, matching: MatchConfig) -> DataFrame:
    """Aggregate consistent passages and keep the best qualifying match, literal or template."""
    end_offset = matching.min_tokens - 1
    run_starts = F.filter(
        "places", lambda pos, i: get("places", i + end_offset) == pos + end_offset
    )
    coverage_df = (
        passages.filter(col("consistency") >= matching.min_consistency)
        .drop("consistency")
        .distinct()
        .groupBy("text_key", "item", "is_literal", "length")
        .agg(
            expr(
                "bigint(size(array_distinct(flatten(collect_set(places))))) AS matched_tokens"
            ),
            bool_or(size(run_starts) > 0).alias("has_long_run"),
            bool_or("reparameterized").alias("reparameterized"),
        )
        .withColumn("coverage", col("matched_tokens") / col("length"))
    )
    metrics = struct("coverage", "is_literal", "matched_tokens", "reparameterized")
    return (
        coverage_df.filter(
            col("has_long_run") | (col("coverage") >= matching.min_coverage)
        )
        .groupBy("text_key", "item")
        .agg(F.max(metrics).alias("best"))
        .select(
            "text_key",
            "item.item_id",
            "best.matched_tokens",
            "best.coverage",
            "best.reparameterized",
        )
    )
