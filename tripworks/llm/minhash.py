"""Near-duplicate document detection using a multi-index Hamming join of b-bit MinHash signatures.

1. Compute each text's signature in a single scan, and deduplicate identical shingle sets.
2. Split signatures into chunks. By the pigeonhole principle, two sufficiently close signatures have
   a chunk with few mismatches, so they share one of the keys that omit those positions.
3. Compare signatures that share a key, and cluster those within the distance threshold.
4. Verify the links within each cluster against the full shingle sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    lit,
    min_by,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tripworks.llm.frames import column, semi_join_lookup, unlisted
from tripworks.llm.linking import BLOCK_BYTES, Similar, spanning_links
from tripworks.llm.texts import (
    Texts,
    to_list_array,
    to_struct_array,
    iter_blocks,
    map_texts,
    mix64,
    concat_ranges,
    sanitize_utf8,
    hash_ngrams,
)
from tripworks.operators.combine import join_aggregate
from tripworks.operators.components import connected_components
from tripworks.sources import scratch

_MAX_LISTED_MEMBERS = 256


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and the signature parameters used to generate candidates.

    A signature has `chunks` * `chunk_symbols` symbols of `bits` bits each. Every pair that differs
    in at most `max_distance` symbols is found. With the defaults that is 47 of 120, which a pair
    exceeds with a probability of 1 in 5,000 at a Jaccard similarity of 0.75, and 1 in 2 million at
    0.8. A lower `similarity` requires shorter chunks or more `chunk_errors`.
    """

    shingle_words: int = 5
    similarity: float = 0.75
    bits: int = 16
    chunks: int = 24
    chunk_symbols: int = 5
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if (
            self.bits not in (8, 16, 32)
            or not 0 <= self.chunk_errors < self.chunk_symbols
        ):
            raise ValueError(
                "a symbol has 8, 16 or 32 bits, and a chunk more symbols than errors"
            )

    @property
    def symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance that guarantees a chunk with at most `chunk_errors`."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def shingle_sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the count per text."""
        lowercased = texts.lower_ascii()
        words = lowercased.words()
        # Pad short texts to one shingle, which then represents their entire word sequence.
        lengths = np.where(
            words.counts, np.maximum(words.counts, self.shingle_words), 0
        )
        padded = np.zeros(lengths.sum(), np.uint64)
        padded[concat_ranges(np.cumsum(lengths) - lengths, words.counts)] = (
            lowercased.hashes(words)
        )
        text_indices = np.repeat(np.arange(len(texts)), lengths)
        starts, shingles = hash_ngrams(padded, text_indices, self.shingle_words)
        text_indices = text_indices[starts]
        is_first = np.diff(text_indices, prepend=-1) > 0
        for text_shingles in np.split(shingles, np.flatnonzero(is_first)):
            text_shingles.sort()
        is_first[1:] |= shingles[1:] != shingles[:-1]
        return shingles[is_first], np.bincount(
            text_indices[is_first], minlength=len(texts)
        )

    def sketches(self, texts: Texts) -> pa.Array:
        """Return each text's shingle count, 128-bit shingle set fingerprint and signature."""
        shingles, sizes = self.shingle_sets(texts)
        has_shingles = sizes > 0
        starts = (np.cumsum(sizes) - sizes)[has_shingles]
        fingerprints = np.zeros((len(texts), 2), np.uint64)
        for half, values in enumerate((shingles, mix64(shingles))):
            fingerprints[has_shingles, half] = np.add.reduceat(values, starts)

        seeds = mix64(np.arange(1, self.symbols + 1, dtype=np.uint64))
        shingles32 = shingles.astype(np.uint32)
        permuted = np.empty_like(shingles32)
        min_hashes = np.zeros((len(texts), self.symbols), np.uint64)
        for symbol, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            np.multiply(shingles32, multiplier, out=permuted)
            min_hashes[has_shingles, symbol] = np.minimum.reduceat(permuted, starts)
        signatures = mix64(min_hashes + seeds).astype(self._symbol_type)
        return to_struct_array(
            n_shingles=sizes,
            fingerprint=_as_binary(fingerprints),
            signature=_as_binary(signatures),
        )

    def chunk_keys(self, signatures: pa.Array) -> pa.Array:
        """Return a bucket key for each chunk and each combination of symbols allowed to differ."""
        symbols = self._unpacked(signatures)
        keys = mix64(np.arange(1, len(self._key_symbols) + 1, dtype=np.uint64))
        for positions in self._key_symbols.T:
            keys = mix64(keys + symbols[:, positions])
        return to_list_array(
            keys.ravel().view(np.int64), np.full(len(symbols), keys.shape[1])
        )

    def compare_signatures(self, signatures: pa.Array) -> Similar:
        """Build a predicate that checks whether the Hamming distance is at most `max_distance`."""
        symbols = self._unpacked(signatures)
        return (
            lambda query, candidates: (symbols[candidates] != symbols[query]).sum(1)
            <= self.max_distance
        )

    def compare_texts(self, texts: pa.Array) -> Similar:
        """Build a predicate that checks for an exact Jaccard index of at least `similarity`."""
        shingles, sizes = map(
            np.concatenate, zip(*map(self.shingle_sets, iter_blocks(texts)))
        )
        shingle_ids = np.unique(shingles, return_inverse=True)[1]
        starts = np.cumsum(sizes) - sizes
        in_query = np.zeros(len(shingle_ids), np.uint8)
        numerator, denominator = (
            Fraction(str(self.similarity)).limit_denominator().as_integer_ratio()
        )

        def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
            query_shingles = shingle_ids[starts[query] : starts[query] + sizes[query]]
            in_query[query_shingles] = 1
            hits = np.append(
                in_query[
                    shingle_ids[concat_ranges(starts[candidates], sizes[candidates])]
                ],
                np.uint8(0),
            )
            in_query[query_shingles] = 0
            intersection = np.add.reduceat(
                hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
            )
            union = sizes[query] + sizes[candidates] - intersection
            return (sizes[candidates] > 0) & (
                denominator * intersection >= numerator * union
            )

        return is_similar

    @property
    def _symbol_type(self) -> str:
        return f"<u{self.bits // 8}"

    @cached_property
    def _key_symbols(self) -> np.ndarray:
        key_length = self.chunk_symbols - self.chunk_errors
        chunks = np.arange(self.symbols).reshape(self.chunks, -1)
        return np.array(
            [
                positions
                for chunk in chunks
                for positions in combinations(chunk, key_length)
            ]
        )

    def _unpacked(self, signatures: pa.Array) -> np.ndarray:
        packed = b"".join(signatures.to_numpy(zero_copy_only=False))
        return np.frombuffer(packed, self._symbol_type).reshape(-1, self.symbols)


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    minhash: MinHash = MinHash(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's integer id, `n_shingles` and `component_id` (its component's minimum id).

    Text is split on ASCII whitespace, with only A to Z lowercased. A text shorter than a shingle
    counts as one shingle, and long texts are never truncated. A null text or one with no words has
    no links. Neither does a row with a null id, whose component is null. Rows that share an id are
    treated as one document with all of their texts, and each gets an output row. Other columns are
    ignored.
    """
    texts = docs.select(
        column(id_column).cast("long").alias("node"),
        sanitize_utf8(column(text_column)).alias("payload"),
    )
    sketch_type = "struct<n_shingles: long, fingerprint: binary, signature: binary>"
    sketch = map_texts(col("payload"), minhash.sketches, sketch_type).alias("sketch")
    sketched = texts.select("node", octet_length("payload").alias("bytes"), sketch)
    sketches = scratch.materialize(sketched.select("node", "bytes", "sketch.*"))

    valid_sketches = sketches.filter("node IS NOT NULL AND n_shingles > 0")
    deduplicated = scratch.materialize(
        valid_sketches.groupBy("fingerprint", "signature").agg(
            F.min("node").alias("node"), F.max("bytes").alias("bytes")
        )
    )
    clusters = signature_clusters(
        deduplicated.select("node", "signature"), minhash, block_bytes
    )
    members = clusters.join(
        deduplicated.groupBy("node").agg(F.sum("bytes").alias("bytes")), "node"
    )
    verified_edges = spanning_links(members, texts, minhash.compare_texts, block_bytes)

    representatives = deduplicated.select("fingerprint", col("node").alias("target"))
    duplicate_edges = join_aggregate(
        valid_sketches.select("fingerprint", "node"), representatives, ["fingerprint"]
    )
    roots = connected_components(
        verified_edges.union(duplicate_edges.select("node", "target"))
    )
    return sketches.join(roots, "node", "left").select(
        col("node").alias(id_column),
        "n_shingles",
        coalesce("root", "node").alias("component_id"),
    )


def remove_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Keep one unchanged row per `near_duplicate_groups` component, plus all rows with a null id.

    The row with the minimum id is kept, with ties broken by the text that sorts first.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, minhash)
    rows_per_id = (
        groups.toDF("id", "n_shingles", "first").dropna().groupBy("id", "first").count()
    )
    duplicate_ids = scratch.materialize(rows_per_id.filter("id != first OR count > 1"))
    join_keys = {"id": column(id_column).cast("long")}
    tied_rows = semi_join_lookup(
        docs, duplicate_ids.filter("id = first").select("id"), join_keys
    )
    first_row = min_by(struct("*"), struct(column(text_column))).alias("row")
    deduplicated = (
        tied_rows.groupBy(join_keys["id"].alias("id")).agg(first_row).select("row.*")
    )
    return unlisted(docs, duplicate_ids.select("id"), join_keys).union(deduplicated)


def signature_clusters(
    signatures: DataFrame, minhash: MinHash, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the `group` of each `node` whose `signature` is within `max_distance` of another."""
    keys = arrow_udf(lambda batch: minhash.chunk_keys(batch), "array<long>")(
        "signature"
    )
    postings = signatures.select("node", explode_outer(keys).alias("key"))
    shared_keys = postings.groupBy("key").count().filter("count > 1")
    # Near duplicates share most of their keys, so merge buckets with identical members.
    n_shards = ceil(col("count") / _MAX_LISTED_MEMBERS)
    buckets = (
        join_aggregate(postings, shared_keys.hint("shuffle_hash"), ["key"])
        .groupBy("key", "count", pmod(xxhash64("node"), n_shards))
        .agg(sort_array(collect_set("node")).alias("nodes"))
    )
    group = when(n_shards == 1, xxhash64("nodes")).otherwise(col("key")).alias("group")
    members = buckets.select(group, "nodes").select(
        "group", explode("nodes").alias("node")
    )
    sized_members = members.distinct().withColumn(
        "bytes", lit(minhash.symbols * minhash.bits // 8)
    )
    with scratch.held_briefly(sized_members) as stored_members:
        payloads = signatures.withColumnRenamed("signature", "payload")
        edges = spanning_links(
            stored_members, payloads, minhash.compare_signatures, block_bytes
        )
    clusters = connected_components(edges)
    return clusters.selectExpr(
        "root AS group", "explode(array(node, root)) AS node"
    ).distinct()


def _as_binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())
