"""Helpers for small test corpora. All text, insults and credentials in these tests are synthetic."""

import hashlib
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.frames import create_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ba be di do ku ka lo mi nu ra so te"

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "content",
        "count",
        "decoded",
        "digest",
        "fingerprint",
        "group",
        "hash",
        "identity",
        "kept",
    ),
    *(
        "key",
        "label",
        "lang_pred",
        "n_tokens",
        "node",
        "row",
        "salt",
        "score",
        "secrets",
        "seed",
    ),
    *("size", "spans", "target", "token_ids", "toxic", "vector", "words", "with.dot"),
)

EDGE_CASE_TEXTS = (
    *(None, "", " ", "\t\n\x0b\x0c\r", "a", "\x00", "12 345.6", " a  b \n\n c "),
    *("it's I'LL they've 'x", "\N{BYTE ORDER MARK}\N{REPLACEMENT CHARACTER}"),
    *(
        "naïve café",
        "e\N{COMBINING ACUTE ACCENT}",
        "İstanbul \N{KELVIN SIGN}",
        "日本語のテキスト",
    ),
    *("😀👩‍👩‍👧 𝔘", "a\N{NO-BREAK SPACE}b\x85c\x1cd", "<|endoftext|> x<|endoftext|>"),
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return documents_with_ids(spark, enumerate(texts))


def documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of (ID, text) pairs plus ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        create_dataframe(spark, "doc_id bigint, text string", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def records(df: DataFrame, *columns: str) -> list[dict]:
    """Collect rows as dicts, sorted by the first column with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    return table.sort_by(table.column_names[0]).to_pylist()


def random_text(rng: Random, n_words: int, syllables: str = SYLLABLES) -> str:
    choices = syllables.split()
    words = (rng.choices(choices, k=rng.randint(2, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
