"""Exact token counts for a byte-level BPE tokenizer, computed with finite-state transducers."""

import json
import re
from collections.abc import Sequence
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from tripworks.llm.frames import column
from tripworks.llm.texts import Texts, map_texts
from tripworks.llm.transducers import (
    END_BYTE,
    MAX_STATES,
    BpeTokenCounter,
    PreTokenizer,
)

# The transducers vectorize over a block's chunks and pre-tokens, which pays off from about this size.
_BLOCK_BYTES = 1 << 20

_SUPPORTED_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class CompiledTokenizer:
    """A count-only tokenizer. Each Python worker lazily compiles transitions in its own copy."""

    def __init__(
        self,
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Sequence[str] = (),
        max_states: int = MAX_STATES,
    ) -> None:
        self._splitter = PreTokenizer()
        self._counter = BpeTokenCounter(merges, max_states)
        longest_first = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or END_BYTE)

    @classmethod
    def from_file(cls, path: str, max_states: int = MAX_STATES) -> Self:
        """Compile a `tokenizers` JSON file, rejecting configurations that would be miscounted."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
        if (
            model["type"] != "BPE"
            or config["normalizer"]
            or any(
                pre_tokenizer.get(option) != value
                for option, value in _SUPPORTED_PRE_TOKENIZER.items()
            )
            or any(model.get(option) for option in _MODEL_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in _ADDED_TOKEN_OPTIONS
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        byte_decoder = _build_byte_decoder()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            tuple(token.translate(byte_decoder).encode("latin-1") for token in pair)
            for pair in pairs
        ]
        return cls(merges, [token["content"] for token in added_tokens], max_states)

    def count(self, texts: Texts) -> np.ndarray:
        """Return the token count for each text."""
        # A special token ends the preceding text and counts as one token, exactly like END_BYTE.
        terminated = Texts.of(
            [self._special.sub(END_BYTE, text) for text in texts], END_BYTE
        )
        starts = self._splitter.piece_starts(terminated.codes)
        counts = self._counter.count(
            terminated.codes, starts, np.append(starts[1:], len(terminated.data))
        )
        return (
            np.add.reduceat(counts, np.searchsorted(starts, terminated.offsets[:-1]))
            - 1
        )


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` columns, matching `tokenizers` with `add_special_tokens=False`.

    A special token within a text counts as one token. Null and empty texts have zero bytes and
    tokens, and long texts are never truncated. All rows, including duplicates, and all other
    columns are preserved; existing `n_bytes` and `n_tokens` columns are overwritten. No shuffle is
    needed, and the tokenizer file is read only on the driver.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        CompiledTokenizer.from_file(tokenizer_file)
    )

    def count_block_tokens(texts: Texts) -> pa.Array:
        return pa.array(broadcast_tokenizer.value.count(texts))

    text = coalesce(column(text_column), lit(""))
    token_count = map_texts(text, count_block_tokens, "long", _BLOCK_BYTES)
    return docs.withColumns(
        {"n_bytes": octet_length(text).cast("long"), "n_tokens": token_count}
    )


def _build_byte_decoder() -> dict[int, int]:
    """Map the vocabulary's placeholder code points back to the unprintable bytes they encode."""
    unprintable_bytes = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return dict(enumerate(unprintable_bytes, start=0x100))
