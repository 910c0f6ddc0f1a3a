"""Normalize texts into templates, with typed placeholders for numbers, names, units and pronouns.

"Tom walks 3.5 km, then he rests" and "Ana Ruiz walks twelve miles, then she rests" both become
"NAME walks NUMBER UNIT then PRONOUN rests". The replaced words are kept as slot values.
"""

from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np
import pandas as pd

from tripworks.llm.texts import Texts, mix64


class TokenKind(IntEnum):
    """Token category. Every kind except `WORD` is a template slot."""

    WORD = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3
    PRONOUN = 4


# English words by token kind. Units are only recognized after a number. The WORD entries are common
# sentence starters, which would otherwise be misclassified as names when capitalized.
_LEXICON = {
    TokenKind.NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen
        fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
        eighty ninety hundred thousand million billion dozen half""",
    TokenKind.UNIT: """mm cm m km meter meters metre metres centimeters centimetres kilometer kilometers
        kilometre kilometres inch inches ft foot feet yard yards mile miles mph kph
        mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
        ml l liter liters litre litres cup cups gallon gallons
        second seconds minute minutes hour hours day days week weeks month months year years
        cent cents dollar dollars euro euros yen percent degree degrees""",
    TokenKind.PRONOUN: "he she they him her them his hers their theirs himself herself themselves",
    TokenKind.WORD: """a after all an and are as at before but by calculate compute does each every find
        for from given how i if in is it of on so suppose that the then there these this to we what
        when where which while who why with you""",
}


@dataclass(frozen=True)
class Tokens:
    """Parallel arrays holding each token's text index, `TokenKind` and content hash."""

    owners: np.ndarray
    kinds: np.ndarray
    values: np.ndarray

    @property
    def canonical(self) -> np.ndarray:
        """Token hashes, with each slot replaced by the placeholder hash for its kind."""
        placeholders = mix64(np.arange(len(TokenKind), dtype=np.uint64))
        return np.where(
            self.kinds == TokenKind.WORD, self.values, placeholders[self.kinds]
        )


def tokenize_literal_and_template(texts: Texts) -> tuple[Tokens, Tokens]:
    """Return the literal and template tokenizations, both ignoring case and punctuation.

    Names are detected by capitalization, so the literal tokens are needed to match lowercased
    duplicates. In scripts written without spaces, each character is treated as a word.
    """
    lowercased = texts.lower()
    words = lowercased.terms_or_characters()
    word_hashes = lowercased.hashes(words)
    starts = words.starts
    last_offsets = words.starts + words.lengths - 1
    first_bytes = lowercased.codes[starts]

    is_upper = lowercased.codes != texts.codes
    is_capitalized = is_upper[starts] | (first_bytes >= 0x80) & is_upper[starts + 1]
    kinds = (is_capitalized & ~is_upper[last_offsets]) * np.uint8(TokenKind.NAME)
    kinds[(first_bytes >= ord("0")) & (first_bytes <= ord("9"))] = TokenKind.NUMBER
    lexicon_index, lexicon_kinds = _build_lexicon_index()
    lexicon_ids = lexicon_index.get_indexer(word_hashes)
    matched_idx = np.flatnonzero(lexicon_ids >= 0)
    kinds[matched_idx] = lexicon_kinds[lexicon_ids[matched_idx]]

    unit_idx = np.flatnonzero(kinds == TokenKind.UNIT)
    follows_number = (kinds[unit_idx - 1] == TokenKind.NUMBER) & _is_joined(
        lowercased, starts, last_offsets, unit_idx, b" -"
    )
    kinds[unit_idx[~follows_number]] = TokenKind.WORD

    # Merge multi-word values such as "1,250.50", "twenty-one" and "Ana Ruiz" into one slot each.
    same_kind_idx = (
        np.flatnonzero((kinds[1:] == kinds[:-1]) & (kinds[1:] != TokenKind.WORD)) + 1
    )
    is_head = np.ones(len(kinds), bool)
    for kind, separators in ((TokenKind.NUMBER, b".,/:- "), (TokenKind.NAME, b"- ")):
        candidate_idx = same_kind_idx[kinds[same_kind_idx] == kind]
        is_head[candidate_idx] = ~_is_joined(
            lowercased, starts, last_offsets, candidate_idx, separators
        )
    head_idx = np.flatnonzero(is_head)
    tail_idx = np.flatnonzero(~is_head)
    slot_idx = tail_idx - np.arange(1, len(tail_idx) + 1)
    merged_hashes = word_hashes[head_idx]
    np.add.at(
        merged_hashes,
        slot_idx,
        mix64(word_hashes[tail_idx] + (tail_idx - head_idx[slot_idx]).view(np.uint64)),
    )
    literal_tokens = Tokens(words.owners, np.zeros_like(kinds), word_hashes)
    return literal_tokens, Tokens(
        words.owners[head_idx], kinds[head_idx], merged_hashes
    )


def _is_joined(
    texts: Texts,
    starts: np.ndarray,
    last_offsets: np.ndarray,
    word_idx: np.ndarray,
    separators: bytes,
) -> np.ndarray:
    """Check whether each selected word is joined to the previous word by one `separators` byte."""
    is_adjacent = starts[word_idx] - last_offsets[word_idx - 1] == 2
    return is_adjacent & np.isin(texts.codes[starts[word_idx] - 1], list(separators))


@cache
def _build_lexicon_index() -> tuple[pd.Index, np.ndarray]:
    texts = Texts.of([words.encode() for words in _LEXICON.values()])
    words = texts.terms()
    return (
        pd.Index(texts.hashes(words)),
        np.array(list(_LEXICON), np.uint8)[words.owners],
    )
