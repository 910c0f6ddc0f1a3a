"""Detect and redact personally identifiable information (PII) using only SQL functions.

A regular expression finds candidate spans, a checksum or range check validates them, and context
words raise or lower their score. The job is a single scan without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripworks.functions.macro import Macro, let, literal, quoted
from tripworks.llm import spans

MIN_SCORE = 0.5
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    `check` is a SQL predicate on `hit.value`, the matched text. A validated span starts at `score`,
    gains `CONTEXT_BONUS` near a word in `hints` and loses `CONTEXT_PENALTY` near a word in
    `doubts`. Both are regex alternations, matched case-insensitively as whole words.
    """

    kind: str
    pattern: str
    check: str
    score: float
    hints: str
    doubts: str = "order|invoice|serial|tracking|isbn|sku"


def _on_digits(condition: str) -> str:
    return let.sql("digits", "regexp_replace(hit.value, '[^0-9]', '')", condition)


def _mod10_checksum(term: str) -> str:
    """Build a mod-10 check that sums `term` over each `digit` and its `place` from the right."""
    summand = let.sql("digit", "ascii(substring(digits, -place, 1)) - 48", term)
    total = f"aggregate(sequence(1, length(digits)), 0, (total, place) -> total + {summand})"
    return f"{total} % 10 = 0"


_LUHN = _mod10_checksum("IF(place % 2 = 1, digit, 2 * digit - IF(digit > 4, 9, 0))")
_ROUTING_CHECKSUM = _mod10_checksum("digit * array(3, 1, 7)[place % 3]")
_OCTETS = "forall(split(hit.value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))"
_MOD_97 = let.sql(
    "code",
    "replace(hit.value, ' ', '')",
    """length(code) BETWEEN 15 AND 34 AND 1 = aggregate(
        regexp_extract_all(concat(substring(code, 5), left(code, 4)), '.', 0), 0,
        (rest, sign) -> (rest * IF(sign < 'A', 10, 100) + CAST(conv(sign, 36, 10) AS INT)) % 97)""",
)
_PHONE_CONTEXT_WORDS = (
    "phone|telephone|tel|mobile|cell|fax|call|telefon|teléfono|téléphone"
)

# Quantifiers are possessive and matches are anchored to the start of a run. This gives the same
# matches as the plain patterns without overflowing the stack or rescanning long runs.
EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    check="true",
    score=0.8,
    hints="e-?mail|contact|write|correo|courriel|kontakt",
    doubts="example|sample|placeholder",
)
IP_ADDRESS = Recognizer(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    check=_OCTETS,
    score=0.7,
    hints="ip|address|host|server|client|login",
    doubts="version|release|build|section",
)
CARD = Recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    check=_on_digits(f"length(digits) BETWEEN 13 AND 19 AND {_LUHN}"),
    score=0.7,
    hints="card|credit|debit|visa|mastercard|amex|tarjeta|carte|kreditkarte",
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    check=_on_digits("length(digits) BETWEEN 9 AND 15"),
    score=0.7,
    hints=_PHONE_CONTEXT_WORDS,
)
IBAN = Recognizer(
    "iban",
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
    check=_MOD_97,
    score=0.8,
    hints="iban|account|bank|transfer|konto|cuenta|compte",
)
# These three patterns are prone to false positives, so they reach `MIN_SCORE` only near a hint.
SOCIAL_SECURITY_NUMBER = Recognizer(
    "ssn",
    r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
    check="NOT hit.value RLIKE '^(000|666|9)|-00-|-0000$'",
    score=0.4,
    hints="ssn|social security|taxpayer",
)
ROUTING_NUMBER = Recognizer(
    "routing",
    r"[0-9](?<![\w-].)[0-9]{8}(?![\w-])",
    check=_on_digits(_ROUTING_CHECKSUM),
    score=0.3,
    hints="routing|aba|bank",
)
LOCAL_PHONE = Recognizer(
    "local_phone",
    r"[(0-9](?<![\w+(-].)(?<![0-9] .)[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{4}(?![\w-])",
    check="true",
    score=0.3,
    hints=_PHONE_CONTEXT_WORDS,
)

CORE_RECOGNIZERS = (EMAIL, IP_ADDRESS, CARD, PHONE)
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    IBAN,
    SOCIAL_SECURITY_NUMBER,
    ROUTING_NUMBER,
    LOCAL_PHONE,
)


def detect_pii(
    docs: DataFrame,
    text_column: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a `spans` column with the `kind`, `start`, `end` and `score` of each PII match.

    Spans are ordered by recognizer, then by start. Spans of the same kind never overlap, and
    substrings of a candidate that fails validation are not retried. Null or empty text has no
    spans, and long text is never truncated. All rows, including duplicates, and other columns are
    preserved; an existing `spans` column is overwritten.
    """
    return docs.withColumn(
        "spans", _pii_spans_sql(quoted(text_column), recognizers, min_score)
    )


def redact_pii(
    docs: DataFrame,
    text_column: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace the spans found by `detect_pii` with placeholders such as `[EMAIL]`.

    Overlapping spans share one placeholder. Null text stays null, and all rows and other columns
    are preserved.
    """
    text = quoted(text_column)
    pii_spans = _pii_spans_sql.sql(text, recognizers, min_score)
    return docs.withColumn(text_column, spans.redacted(text, pii_spans))


@Macro
def _pii_spans_sql(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> str:
    validated = ", ".join(
        _validated_spans_sql("content", recognizer) for recognizer in recognizers
    )
    filtered = f"filter(concat({validated}), span -> span.score >= {min_score}D)"
    return let.sql("content", f"coalesce({text}, '')", filtered)


def _validated_spans_sql(text: str, recognizer: Recognizer) -> str:
    def score_context(words: str, adjustment: float) -> str:
        return f"IF(hit.context RLIKE {literal(rf'(?iU)\b(?:{words})\b')}, {adjustment}D, 0D)"

    bonus = score_context(recognizer.hints, CONTEXT_BONUS)
    penalty = score_context(recognizer.doubts, CONTEXT_PENALTY)
    return f"""transform(
        filter({spans.matches.sql(text, recognizer.pattern)}, hit -> {recognizer.check}),
        hit -> named_struct(
            'kind', {literal(recognizer.kind)}, 'start', hit.start, 'end', hit.end,
            'score', round(least({recognizer.score}D + {bonus} - {penalty}, 1D), 2)))"""
