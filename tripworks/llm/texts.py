"""Batches of texts stored as byte arrays, for vectorized tokenization and hashing with NumPy."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from string import ascii_letters, digits
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tripworks.llm.frames import add_package_to_worker_path

# Small enough for a block's per-word arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 1 << 64))
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def byte_set(byte_values: Iterable[int]) -> bytes:
    """Build a 256-entry membership lookup table for `Texts.mark`."""
    byte_values = set(byte_values)
    return bytes(value in byte_values for value in range(256))


def _build_two_byte_lowercase_table() -> np.ndarray:
    """Map two-byte code points (below U+0800) to lowercase where the UTF-8 length is unchanged."""
    table = np.arange(0x800, dtype=np.uint16)
    for code_point in range(0x80, 0x800):
        lowercased = chr(code_point).lower()
        if len(lowercased) == 1 and 0x80 <= ord(lowercased) < 0x800:
            table[code_point] = ord(lowercased)
    return table


_NON_WHITESPACE = byte_set(set(range(256)) - set(b" \t\n\v\f\r"))
_ALPHANUMERIC = byte_set([*(ascii_letters + digits).encode(), *range(0x80, 0x100)])
_TWO_BYTE_LEAD = byte_set(range(0xC2, 0xE0))
_TWO_BYTE_LOWER = _build_two_byte_lowercase_table()
_PUNCTUATION_LEAD = byte_set(b"\xc2\xe2\xe3")
_THREE_OR_FOUR_BYTE_LEAD = byte_set(range(0xE0, 0xF5))

# Half-open code point ranges, in ascending order.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x10A0),  # Thai, Lao, Tibetan, Myanmar
    (0x1780, 0x1800),  # Khmer
    (0x3040, 0x3130),  # Kana, Bopomofo
    (0x31A0, 0x3200),  # Kana and Bopomofo extensions
    (0x3400, 0xA4D0),  # Han, Yi
    (0xF900, 0xFB00),  # Han compatibility ideographs
    (0xFF66, 0xFFA0),  # Half-width Kana
    (0x20000, 0x40000),  # Supplementary Han
)
_FULLWIDTH_PUNCTUATION_RANGES = (
    (0xFF01, 0xFF10),
    (0xFF1A, 0xFF21),
    (0xFF3B, 0xFF41),
    (0xFF5B, 0xFF66),
)


@dataclass(frozen=True)
class ByteSpans:
    """Byte spans, such as words, ordered by source text."""

    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts in one contiguous buffer, each followed by a separator byte."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], separator: bytes = b"\n") -> Self:
        """Build a batch from a list of encoded texts."""
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return cls(separator.join([*texts, b""]), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start : end - 1] for start, end in pairwise(self.offsets))

    @cached_property
    def codes(self) -> np.ndarray:
        """A uint8 view of the buffer."""
        return np.frombuffer(self.data, np.uint8)

    @cached_property
    def _eight_bytes_from(self) -> np.ndarray:
        return np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

    def mark(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a `byte_set`."""
        return np.frombuffer(self.data.translate(lookup_table), bool)

    def lower_ascii(self) -> "Texts":
        """Lowercase ASCII letters only."""
        return Texts(self.data.lower(), self.offsets)

    def lower(self) -> "Texts":
        """Lowercase Latin, Greek, Cyrillic and Armenian letters, preserving byte offsets."""
        codes = self.lower_ascii().codes.copy()
        lead_idx = np.flatnonzero(self.mark(_TWO_BYTE_LEAD))
        code_points = (codes[lead_idx].astype(np.int64) & 0x1F) << 6 | codes[
            lead_idx + 1
        ] & 0x3F
        codes[lead_idx] = 0xC0 | _TWO_BYTE_LOWER[code_points] >> 6
        codes[lead_idx + 1] = 0x80 | _TWO_BYTE_LOWER[code_points] & 0x3F
        return Texts(codes.tobytes(), self.offsets)

    def runs(self, mask: np.ndarray) -> ByteSpans:
        """Return the maximal spans where `mask` is true. It must be false at separator bytes."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[::2].copy()
        return ByteSpans(
            starts, edges[1::2] - starts, np.diff(np.searchsorted(starts, self.offsets))
        )

    def words(self) -> ByteSpans:
        """Split on ASCII whitespace."""
        return self.runs(self.mark(_NON_WHITESPACE))

    def terms(self) -> ByteSpans:
        """Split on whitespace and punctuation.

        Non-ASCII delimiters are U+0080 to U+00BF and U+2000 to U+303F, which cover typographic
        spaces, quotes, dashes and symbols.
        """
        return self.runs(self._in_terms())

    def terms_or_characters(self) -> ByteSpans:
        """Like `terms`, but also split on full-width punctuation and unspaced scripts by character."""
        term_mask = self._in_terms()
        lead_idx = np.flatnonzero(self.mark(_THREE_OR_FOUR_BYTE_LEAD))
        lead_bits, *trail_bits = (
            self.codes[lead_idx + i].astype(np.int64) & 0x3F for i in range(4)
        )
        char_lengths = 3 + (lead_bits >= 0x30)
        code_points = (lead_bits & 0x0F) << 12 | trail_bits[0] << 6 | trail_bits[1]
        code_points = np.where(
            char_lengths == 4, code_points << 6 | trail_bits[2], code_points
        )
        is_unspaced, is_punct = (
            np.searchsorted(np.ravel(bounds), code_points, "right") % 2 == 1
            for bounds in (_UNSPACED_SCRIPT_RANGES, _FULLWIDTH_PUNCTUATION_RANGES)
        )
        term_mask[
            concat_ranges(
                lead_idx[is_unspaced | is_punct], char_lengths[is_unspaced | is_punct]
            )
        ] = False
        word_spans = self.runs(term_mask)
        insert_idx = np.searchsorted(word_spans.starts, lead_idx[is_unspaced])
        starts = np.insert(word_spans.starts, insert_idx, lead_idx[is_unspaced])
        lengths = np.insert(word_spans.lengths, insert_idx, char_lengths[is_unspaced])
        return ByteSpans(
            starts, lengths, np.diff(np.searchsorted(starts, self.offsets))
        )

    def _in_terms(self) -> np.ndarray:
        term_mask = self.mark(_ALPHANUMERIC).copy()
        lead_idx = np.flatnonzero(self.mark(_PUNCTUATION_LEAD))
        lead_idx = lead_idx[
            (self.codes[lead_idx] != 0xE3) | (self.codes[lead_idx + 1] == 0x80)
        ]
        term_mask[lead_idx] = term_mask[lead_idx + 1] = False
        term_mask[lead_idx[self.codes[lead_idx] != 0xC2] + 2] = False
        return term_mask

    def heads(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return each span's prefix of up to eight bytes, packed into a uint64."""
        return self._eight_bytes_from[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, spans: ByteSpans) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each span."""
        hashes = mix64(
            mix64(self.heads(spans.starts, spans.lengths))
            + spans.lengths.view(np.uint64)
        )
        long_idx = np.flatnonzero(spans.lengths > 8)
        extra_chunks = (spans.lengths[long_idx] - 1) // 8
        span_idx = np.repeat(long_idx, extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        chunks = self.heads(
            spans.starts[span_idx] + chunk_offsets,
            spans.lengths[span_idx] - chunk_offsets,
        )
        np.add.at(
            hashes,
            span_idx,
            mix64(mix64(chunks) + chunk_offsets.view(np.uint64) * _HASH_MULTIPLIER),
        )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def hash_ngrams(
    hashes: np.ndarray, text_idx: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every n-gram that lies within a single text."""
    num_windows = max(len(hashes) - ngram_size + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, ngram_size):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += hashes[offset : offset + num_windows]
    starts = np.flatnonzero(text_idx[:num_windows] == text_idx[ngram_size - 1 :])
    return starts, mix64(window_hashes[starts])


def make_range_hasher(
    hashes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """Return a function of `(starts, lengths)` that hashes each range in constant time."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), _HASH_MULTIPLIER)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(hashes), _HASH_MULTIPLIER_INVERSE))
    return lambda starts, lengths: mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def count_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and their counts."""
    return np.unique(keys, return_counts=True)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and per-list lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Split an array into one or more blocks of whole texts, treating nulls as empty strings."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_idx = np.flatnonzero(np.diff(end_offsets // block_bytes)) + 1
    for start, end in pairwise([0, *split_idx, len(texts)]):
        yield Texts.of(
            [text or b"" for text in texts[start:end].cast(pa.binary()).to_pylist()]
        )


def sanitize_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD, since `Texts` requires valid UTF-8."""
    return make_valid_utf8(text.cast("string"))


def map_texts(
    text: Column,
    func: Callable[[Texts], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` block by block in an Arrow UDF, producing one `return_type` value per text."""
    add_package_to_worker_path(SparkSession.active())

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for block in iter_blocks(texts, block_bytes)]
        )

    return arrow_udf(apply_to_blocks, return_type)(sanitize_utf8(text))
