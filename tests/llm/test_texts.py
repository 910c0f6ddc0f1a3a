"""Tests for batched text tokenization and hashing, lookup joins and text sampling."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.builders import collect_row_counts, column, get_physical_plan, values
from tests.llm.corpus import documents_from_texts
from tripworks.llm import frames
from tripworks.llm.texts import ByteSpans, Texts, iter_blocks
from tripworks.session import configured


def extract_runs(texts: Texts, spans: ByteSpans) -> list[bytes]:
    return [
        texts.data[start : start + length]
        for start, length in zip(spans.starts, spans.lengths, strict=True)
    ]


@given(st.lists(st.text("ab\0é \n\t\xa0", max_size=40)))
@settings(database=None, deadline=None)
def test_word_hashes_are_consistent_and_do_not_collide(strings):
    texts = Texts.of([string.encode() for string in strings])
    words = texts.words()
    expected = [re.findall(rb"[^ \t\n]+", text) for text in texts]
    assert extract_runs(texts, words) == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    word_hashes = set(
        zip(extract_runs(texts, words), texts.hashes(words).tolist(), strict=True)
    )
    assert (
        len(word_hashes)
        == len(dict(word_hashes))
        == len(set(dict(word_hashes).values()))
    )


def test_terms_are_lowercased_and_split_on_unicode_punctuation():
    texts = Texts.of(["«ÉCOLE»—Мир’s\xa03€ 漢字。x".encode()]).lower()
    terms = [term.decode() for term in extract_runs(texts, texts.terms())]
    assert terms == ["école", "мир", "s", "3", "漢字", "x"]


def test_blocks_preserve_text_boundaries_and_order():
    texts = ["abc", None, "d" * 50, "", "ef"]
    blocks = list(iter_blocks(pa.array(texts), block_bytes=4))
    assert len(blocks) > 1
    assert [text.decode() for block in blocks for text in block] == [
        text or "" for text in texts
    ]


def test_lookup_above_broadcast_limit_uses_shuffle_join_with_same_result(
    spark, monkeypatch
):
    df = column(spark, "int", 1, 2, None)
    lookup_df = column(spark, "int", 2, None).withColumn("found", lit(True))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for broadcast_limit in (2, 1):
            monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_limit)
            joined_df = frames.join_lookup(df, lookup_df, {"v": col("v")})
            assert ("Broadcast" in get_physical_plan(joined_df)) == (
                broadcast_limit == 2
            )
            assert collect_row_counts(joined_df) == {
                (1, None): 1,
                (2, True): 1,
                (None, True): 1,
            }


def test_sample_is_deduplicated_and_independent_of_partitioning(spark):
    docs = documents_from_texts(spark, [None, *["copy"] * 100, *map(str, range(20))])
    sample = values(frames.sample_texts(docs, "text", 10))
    assert len(sample) == len(set(sample)) == 10
    assert set(values(frames.sample_texts(docs.repartition(3), "text", 10))) == set(
        sample
    )
