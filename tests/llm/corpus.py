"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripworks.session import create_local_dataframe

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id key row doc node root label size count score spans words hit content payload hash item "
    "text_key target copies epoch quality first n_tokens contaminated odd.name"
).split()

_SYLLABLES = "ba de fi go lu ma ne po ri su ta ve wo zé kü".split()


def prose(seed: int, length: int = 60) -> str:
    """Generate `length` words of synthetic prose, deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    ]
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, length, 9)
    )
    return " ".join(sentences)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (`doc_id`, `text`) or (`doc_id`, `text`, `source`) tuples."""

    def build_row(
        doc_id: int | None, text: str | None, source: str | None = "web"
    ) -> tuple:
        return doc_id, text, "en", source, len(text or "")

    return create_local_dataframe(
        spark, [build_row(*row) for row in rows], DOCUMENT_COLUMNS
    )


def documents_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build documents using each text's index as its ID."""
    return documents(spark, enumerate(texts))


def edge_case_documents(spark: SparkSession, injected_text: str) -> DataFrame:
    """Build documents with null, empty and blank text, plus `injected_text` with null and duplicate IDs.

    Document 5 is very long and ends with `injected_text`. All rows include `CONFLICTING_COLUMNS`.
    """
    rows = [(1, None, None), (2, ""), (3, " \n\t")]
    rows += [(4, injected_text), (4, injected_text), (None, injected_text, None)]
    return with_conflicting_columns(
        documents(spark, [*rows, (5, f"{prose(5, 200_000)} {injected_text}")])
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any `CONFLICTING_COLUMNS` missing from the DataFrame."""
    extra_columns = (
        lit("own").alias(name) for name in CONFLICTING_COLUMNS if name not in df.columns
    )
    return df.select("*", *extra_columns)


def collect_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, sorted by ID (the first column) with nulls last."""
    return [
        row[column]
        for row in sorted(df.collect(), key=lambda r: (r[0] is None, r[0] or 0))
    ]


def collect_spans_by_id(df: DataFrame) -> list[list[tuple]]:
    """Collect each row's spans as (kind, start, end) tuples, with rows sorted by ID."""
    return [[span[:3] for span in spans] for spans in collect_by_id(df, "spans")]
