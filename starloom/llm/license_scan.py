"""Detect license names and notices by diagonal voting, using only DataFrame operations.

Each k-word n-gram in a document is hashed and joined to the template n-grams with the same hash.
Each hit votes for its diagonal: the document position minus the template position. An exact copy
has all its votes on one diagonal, while each inserted or deleted word shifts subsequent votes to
an adjacent one. Nearby diagonals are therefore merged, and each merged span is verified word by
word.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from starloom.llm.documents import fingerprint, sanitized_text
from starloom.operators.frames import alias_columns, union_all
from starloom.operators.joins import lookup_join

# Words are separated by non-alphanumeric ASCII characters. These are listed individually because
# Java matches such a character class with a table lookup, whereas ranges need a chain of calls.
SEPARATORS = (
    "[" + "".join(f"\\x{n:02x}" for n in range(128) if not chr(n).isalnum()) + "]+"
)
MAX_TEMPLATE_CHARS = 5_000_000


class Template(NamedTuple):
    label: str
    text: str


# Base names of four license families.
LICENSE_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# License variant names and the standard notices used to apply public licenses to a work.
LICENSE_NOTICES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache", "Licensed under the Apache License, Version 2.0"),
    Template(
        "apache", "you may not use this file except in compliance with the License"
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("gfdl", "GNU Free Documentation License"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template("mpl", "Mozilla Public License"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_DOCUMENT_KEYS = ["doc_id", "fingerprint"]
_TEMPLATE_KEYS = ["template", "length", "k"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = (*LICENSE_NAMES, *LICENSE_NOTICES),
    ngram_size: int = 3,
    max_drift: int = 4,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Scan each row's full text, ignoring case, and return ``doc_id``, ``n_words`` and ``matches``.

    Each match contains the zero-based ``first_word`` and ``last_word``, the ``template`` index,
    the ``label`` and the ``coverage``: the number of words matched in order, divided by the longer
    of the template and span lengths. Coverage is 1 only for exact copies, each of which is reported
    as a separate match. Diagonals up to ``max_drift`` words apart are merged. A template shorter
    than ``ngram_size`` words is treated as a single n-gram.

    Null and empty texts have no words and no matches. Every input row produces an output row,
    including duplicates and rows with null ids. Other columns are ignored. The total template size
    is limited because the templates are broadcast.
    """
    lengths = [
        sum(map(bool, re.split(SEPARATORS, template.text))) for template in templates
    ]
    if not lengths or min(ngram_size, *lengths) < 1:
        raise ValueError(
            "there must be a template, and each template and gram needs a word"
        )
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARS} characters"
        )
    ngram_sizes = sorted({min(ngram_size, length) for length in lengths})
    texts = docs.select(
        "doc_id", fingerprint().alias("fingerprint"), sanitized_text().alias("text")
    )
    template_ngrams = _extract_template_ngrams(
        docs.sparkSession, templates, lengths, ngram_sizes
    )
    hits = _extract_ngrams(texts, _DOCUMENT_KEYS, ngram_sizes).join(
        broadcast(template_ngrams), "hash"
    )
    spans = _verify_matches(_merge_diagonals(_count_diagonal_votes(hits), max_drift))
    label = lit([template.label for template in templates])[col("template")].alias(
        "label"
    )
    match = struct("first_word", "last_word", "template", label, "coverage")
    matches_df = (
        spans.filter(col("coverage") >= min_coverage)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(sort_array(collect_list(match)).alias("matches"))
    )
    n_words = size(_tokenize()).cast("long").alias("n_words")
    return lookup_join(
        texts.select(*_DOCUMENT_KEYS, n_words), matches_df, _DOCUMENT_KEYS, "left"
    ).select("doc_id", "n_words", coalesce("matches", array()).alias("matches"))


def _tokenize() -> Column:
    return array_remove(split(lower("text"), SEPARATORS), "")


def _extract_ngrams(
    texts: DataFrame, keys: Sequence[str], ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return one row per word and n-gram size: start ``position``, words (``run``) and ``hash``."""
    word_fields = [f"word_{offset}" for offset in range(max(ngram_sizes))]
    shifted_words = [
        F.slice("words", offset + 1, size("words")).alias(name)
        for offset, name in enumerate(word_fields)
    ]
    hashes = [
        xxhash64(lit(k), *[f"run.{name}" for name in word_fields[:k]])
        for k in ngram_sizes
    ]
    return (
        texts.select(*keys, _tokenize().alias("words"))
        .select(*keys, posexplode(arrays_zip(*shifted_words)).alias("position", "run"))
        .select(*keys, "position", "run", explode(array(*hashes)).alias("hash"))
    )


def _ngram_text() -> Column:
    return expr("array_join(slice(array(run.*), 1, k), ' ')")


def _extract_template_ngrams(
    spark: SparkSession,
    templates: Sequence[Template],
    lengths: list[int],
    ngram_sizes: Sequence[int],
) -> DataFrame:
    exploded_templates = posexplode(lit([template.text for template in templates]))
    texts = spark.range(0, 1, 1, 1).select(exploded_templates.alias("template", "text"))
    length = lit(lengths)[col("template")]
    texts = texts.withColumns(
        {"length": length, "k": least(length, lit(max(ngram_sizes)))}
    )
    ngram_dfs = [
        _extract_ngrams(texts.filter(col("k") == k), _TEMPLATE_KEYS, [k])
        for k in ngram_sizes
    ]
    columns = [
        *_TEMPLATE_KEYS,
        "hash",
        *alias_columns(place="position", expected=_ngram_text()),
    ]
    return union_all(
        df.filter("position + k <= length").select(*columns) for df in ngram_dfs
    )


def _count_diagonal_votes(hits: DataFrame) -> DataFrame:
    """Collect the votes for each diagonal, with at most one vote per template n-gram."""
    vote = struct(
        "position", "place", (_ngram_text() == col("expected")).alias("agrees")
    )
    diagonal = (col("position") - col("place")).alias("diagonal")
    return hits.groupBy(*_DOCUMENT_KEYS, *_TEMPLATE_KEYS, diagonal).agg(
        collect_set(vote).alias("votes")
    )


def _merge_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge the votes of nearby diagonals into spans, keeping fully matched diagonals separate."""
    window = Window.partitionBy(*_DOCUMENT_KEYS, "template", "complete").orderBy(
        "diagonal"
    )
    gap = col("diagonal") - lag("diagonal").over(window)
    return (
        diagonals.withColumn("complete", expr("size(votes) = length - k + 1"))
        .withColumn("opens", col("complete") | (gap > max_drift))
        .withColumn("span", count_if("opens").over(window))
        .groupBy(*_DOCUMENT_KEYS, *_TEMPLATE_KEYS, "complete", "span")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


def _verify_matches(spans: DataFrame) -> DataFrame:
    """Drop hash collisions and compute coverage from the votes that are in order in both texts."""
    k = col("k")

    def make_chain(
        position: Column, template_position: Column, word_count: Column
    ) -> Column:
        return struct(
            *alias_columns(position=position, place=template_position, words=word_count)
        )

    def extend_chain(acc: Column, vote: Column) -> Column:
        added_words = least(
            k, vote["position"] - acc["position"], vote["place"] - acc["place"]
        )
        extended = make_chain(
            vote["position"], vote["place"], acc["words"] + added_words
        )
        return when(added_words > 0, extended).otherwise(acc)

    chained_df = spans.withColumn(
        "votes", F.filter("votes", lambda vote: vote["agrees"])
    ).withColumn("chain", aggregate("votes", make_chain(-k, -k, lit(0)), extend_chain))
    first = get("votes", 0)["position"]
    last = col("chain.position") + k - 1
    coverage = col("chain.words") / greatest("length", last - first + 1)
    return chained_df.select(
        *_DOCUMENT_KEYS,
        "template",
        *alias_columns(
            first_word=first.cast("long"),
            last_word=last.cast("long"),
            coverage=coverage,
        ),
    )
