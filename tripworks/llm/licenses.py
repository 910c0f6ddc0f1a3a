"""License notice detection with an exact set-similarity join, using only Spark SQL functions.

Texts are split into overlapping blocks so that any passage as long as the longest template fits
entirely in one block. A block matches a template if it contains a given fraction of the template's
distinct words. Words are ordered by ascending corpus frequency, and the prefix, length and
positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008),
prune nearly all pairs with no false negatives.
"""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
)

from tripworks.functions.macro import let, literal
from tripworks.llm.frames import column
from tripworks.sources import scratch

MIN_CONTAINMENT = 0.9
MAX_TEMPLATE_WORDS = 200_000

# Phrases that identify a license wherever their words appear consecutively.
CORE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
PHRASES = {
    **CORE_PHRASES,
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
}

# Each license's standard notice or opening text, plus common short forms.
TEMPLATES = {
    "agpl": ("under the terms of the GNU Affero General Public License",),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD Clause",
    ),
    "cc-by": (
        "licensed under a Creative Commons Attribution License",
        "Licensed under CC BY 4.0",
    ),
    "cc-by-nc": (
        "Creative Commons Attribution-NonCommercial",
        "Licensed under CC BY-NC",
    ),
    "cc-by-nd": ("Creative Commons Attribution-NoDerivatives",),
    "cc-by-sa": ("Creative Commons Attribution-ShareAlike",),
    "cc0": ("CC0 1.0 Universal Public Domain Dedication",),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        "licensed under the GNU General Public License",
        "SPDX-License-Identifier: GPL",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "lgpl": ("under the terms of the GNU Lesser General Public License",),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        "Released under the MIT License",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "proprietary": ("All rights reserved",),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return each row's id, `n_words`, `mentions` and `notices`.

    `mentions` holds the `word` offset and `label` of each occurrence of one of the `phrases`.
    `notices` holds the starting `word`, `label` and `containment` of each block-template match.
    Both are sorted. A word is a run of digits, case-insensitive ASCII letters and non-ASCII
    characters.

    Null or empty text yields zero words and two empty arrays. Long texts are never truncated. Rows
    with null or duplicate ids are scanned independently. Other columns are ignored. Templates are
    sent to every task, so they are limited to `MAX_TEMPLATE_WORDS` words in total.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    template_words = [
        (label, _tokenize(text)) for label, texts in templates.items() for text in texts
    ]
    lengths = [len(words) for _, words in template_words]
    if not lengths or not all(lengths) or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"each template needs a word, and all may have {MAX_TEMPLATE_WORDS}"
        )
    vocabulary = {word for _, words in template_words for word in words}

    text = translate(
        coalesce(column(text_column), lit("")), ascii_uppercase, ascii_lowercase
    )
    tokenized_docs = docs.select(
        column(id_column).alias("id"),
        regexp_extract_all(text, lit(_WORD), 0).alias("words"),
    )
    profiles = scratch.materialize(
        tokenized_docs.select(
            "id",
            monotonically_increasing_id().alias("row"),
            size("words").cast("long").alias("n_words"),
            _find_mentions(phrases).alias("mentions"),
            _blocks(vocabulary, max(lengths)).alias("blocks"),
        )
    )
    word_order = _order_by_block_frequency(profiles, vocabulary)
    matches = _containment_join(
        _ranked_blocks(profiles, word_order),
        _template_prefixes(
            docs.sparkSession, template_words, word_order, min_containment
        ),
    )
    notice = struct((col("block") * max(lengths)).alias("word"), "label", "containment")
    notices = matches.groupBy("row").agg(
        sort_array(collect_set(notice)).alias("notices")
    )
    return profiles.join(notices, "row", "left").select(
        col("id").alias(id_column),
        "n_words",
        "mentions",
        coalesce("notices", array()).alias("notices"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD, text.encode().lower().decode())


def _to_sql_list(words: Iterable[str]) -> str:
    return ", ".join(map(literal, words))


def _find_mentions(phrases: Mapping[str, str]) -> Column:
    """Return the start offset and label of each phrase occurrence in `words`."""
    empty_array = "CAST(array() AS ARRAY<STRUCT<word: INT, label: STRING>>)"
    phrase_exprs = [empty_array]
    for phrase, label in phrases.items():
        tokens = _tokenize(phrase)
        first_token = literal(tokens[0])
        is_match = f"word = {first_token} AND slice(words, i + 1, {len(tokens)}) = array({_to_sql_list(tokens)})"
        mention = (
            f"IF({is_match}, named_struct('word', i, 'label', {literal(label)}), NULL)"
        )
        mentions = f"array_compact(transform(words, (word, i) -> {mention}))"
        has_all_tokens = " AND ".join(
            f"array_contains(words, {literal(word)})" for word in tokens
        )
        phrase_exprs.append(f"IF({has_all_tokens}, {mentions}, {empty_array})")
    return expr(f"sort_array(concat({', '.join(phrase_exprs)}))")


def _blocks(vocabulary: set[str], stride: int) -> Column:
    """Return the distinct template words in each sliding window of two strides over `words`."""
    vocab_words = f"""filter(
        array_distinct(slice(words, k * {stride} + 1, {stride})),
        word -> word IN ({_to_sql_list(sorted(vocabulary))}))"""
    last_index = f"greatest(CAST((size(words) - 1) DIV {stride} AS INT), 1)"
    strides = f"transform(sequence(0, {last_index}), k -> {vocab_words})"
    window = "array_union(strides[k - 1], strides[k])"
    return let(
        "strides", strides, f"transform(sequence(1, size(strides) - 1), k -> {window})"
    )


def _order_by_block_frequency(profiles: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort template words by the number of corpus blocks that contain them, rarest first."""
    occurrences = profiles.select(explode(flatten("blocks")).alias("word"))
    counts = dict(occurrences.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _ranked_blocks(profiles: DataFrame, word_order: Sequence[str]) -> DataFrame:
    """Return each non-empty block with its word `ranks` in ascending order."""
    # Search the most frequent words first, so that most lookups end within a few steps.
    rank = f"{len(word_order)} - CAST(array_position(array({_to_sql_list(word_order[::-1])}), word) AS INT)"
    blocks = profiles.select("row", posexplode("blocks").alias("block", "words"))
    return blocks.filter(size("words") > 0).selectExpr(
        "row",
        "block",
        f"explode(array(sort_array(transform(words, word -> {rank})))) AS ranks",
    )


def _template_prefixes(
    spark: SparkSession,
    templates: Sequence[tuple[str, list[str]]],
    word_order: Sequence[str],
    min_containment: float,
) -> DataFrame:
    """Index each template by its k + 1 rarest words, where a match may be missing k words."""
    rank_by_word = {word: rank for rank, word in enumerate(word_order)}
    rows = []
    for label, words in templates:
        ranks = sorted({rank_by_word[word] for word in words})
        required_overlap = math.ceil(round(min_containment * len(ranks), 9))
        rows.append(
            f"({literal(label)}, array({', '.join(map(str, ranks))}), {required_overlap})"
        )
    table = spark.sql(
        f"SELECT * FROM VALUES {', '.join(rows)} AS t(label, wanted, needed)"
    )
    return table.selectExpr(
        "*", "explode(slice(wanted, 1, size(wanted) - needed + 1)) AS rank"
    )


def _containment_join(blocks: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return matching block-template pairs, emitting each only for its rarest shared word."""
    min_overlap = prefixes.agg(F.min("needed")).first()[0]
    prefix = F.slice("ranks", 1, greatest(size("ranks") - min_overlap + 1, lit(0)))
    probes = blocks.select("*", posexplode(prefix).alias("position", "rank"))
    length_filter = size("ranks") >= col("needed")
    positional_filter = size("ranks") - col("position") >= col("needed")
    overlap = array_intersect("ranks", "wanted")
    return (
        probes.join(broadcast(prefixes), "rank")
        .filter(length_filter & positional_filter)
        .filter((size(overlap) >= col("needed")) & (array_min(overlap) == col("rank")))
        .select(
            "row",
            "block",
            "label",
            (size(overlap) / size("wanted")).alias("containment"),
        )
    )
