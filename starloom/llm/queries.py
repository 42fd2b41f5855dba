"""Queries that run each operator with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and
``embeddings`` (vec_id, embedding). Tokenizer files are read from ``TOKENIZER_DIR`` by default.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from starloom.llm import bpe, license_scan, secret_scan
from starloom.llm.embedding_dedup import find_similar_vectors
from starloom.llm.exact_dedup import find_exact_duplicates
from starloom.llm.language import fit_language_model, identify_languages
from starloom.llm.minhash import MinHash
from starloom.llm.mixing import MixConfig, plan_repetitions
from starloom.llm.near_dedup import find_near_duplicates
from starloom.llm.token_counts import count_tokens
from starloom.llm.toxicity import fit_toxicity, score_toxicity
from starloom.operators.frames import alias_columns
from starloom.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TRAINING_MIX = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning token id and text checksums for auditing."""
    docs = read_table(spark, folder, "documents")
    round_tripped = bpe.round_trip(docs, tokenizer_path(RANK_FILE, tokenizer_dir))
    return round_tripped.select(
        "doc_id",
        *alias_columns(
            n_tokens=size("token_ids").cast("long"),
            ids_sha256=sha2(
                array_join(col("token_ids").cast("array<string>"), " "), 256
            ),
            decoded_sha256=sha2("decoded", 256),
        ),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _assign_fold(5) == 0
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    n_spans = size("spans").cast("long").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    docs = read_table(spark, folder, "documents")
    counts = count_tokens(docs, tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out 25% of the labels from training."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = _assign_fold(4) == 2
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    plan = plan_repetitions(read_table(spark, folder, "documents"), TRAINING_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "repetitions"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect credentials using the fixed rules and formats learned from their matches."""
    docs = read_table(spark, folder, "documents")
    formats = secret_scan.fit_formats(secret_scan.label_by_rules(docs))

    def count_findings(kind: str) -> Column:
        return size(F.filter("secrets", lambda finding: finding["kind"] == kind)).cast(
            "long"
        )

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    rule_findings = F.filter(
        "secrets", lambda finding: finding["kind"] != secret_scan.LEARNED
    )
    return secret_scan.scan_secrets(docs, formats).select(
        "doc_id",
        *[
            count_findings(rule.kind).alias(f"n_{rule.kind}")
            for rule in secret_scan.RULES
        ],
        *alias_columns(
            base_sha256=sha2(format_spans(rule_findings), 256),
            spans=format_spans(col("secrets")),
        ),
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the license names and license notices it contains."""
    license_names = license_scan.LICENSE_NAMES
    scanned = license_scan.scan_licenses(
        read_table(spark, folder, "documents"),
        (*license_names, *license_scan.LICENSE_NOTICES),
    )
    exact_matches = F.filter(
        "matches", lambda m: (m["template"] < len(license_names)) & (m["coverage"] == 1)
    )

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    return scanned.withColumn("names", exact_matches).select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_base=size("names").cast("long"),
            first_word=array_min("names.first_word"),
            last_word=array_max("names.first_word"),
            base_labels=format_labels("names"),
            labels=format_labels("matches"),
            score=zeroifnull(array_max("matches.coverage")),
        ),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    duplicates = find_exact_duplicates(read_table(spark, folder, "documents"))
    return duplicates.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents transitively by Jaccard similarity >= 0.85 on three-word shingles."""
    docs = read_table(spark, folder, "documents")
    return find_near_duplicates(docs, MinHash(shingle_words=3, similarity=0.85)).drop(
        "fingerprint"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vectors transitively by cosine similarity >= 0.9, and count their edges."""
    return find_similar_vectors(read_table(spark, folder, "embeddings"), cosine=0.9)


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
