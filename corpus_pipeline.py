"""Prepare training tokens from raw documents: filter toxicity, deduplicate, mix sources, tokenize.

Each stage takes a session, the previous stage's output, and the input table directory. Every stage
treats null text as empty, processes text without truncation, and returns no rows for empty input.
All stages except the last preserve their input columns, including any extra ones, and leave the
values unchanged.

    spark-submit corpus_pipeline.py TABLES OUTPUT [--stages WAREHOUSE]
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    size,
    zeroifnull,
)

from starloom.llm import bpe
from starloom.llm.exact_dedup import drop_exact_duplicates
from starloom.llm.minhash import MinHash
from starloom.llm.mixing import mix_sources
from starloom.llm.near_dedup import drop_near_duplicates
from starloom.llm.queries import RANK_FILE, TRAINING_MIX, tokenizer_path
from starloom.llm.toxicity import drop_toxic, fit_toxicity
from starloom.operators.frames import alias_columns, union_all
from starloom.session import build_session
from starloom.sources.tables import read_table
from starloom.storage.scratch import Scratch, scratch_scope
from starloom.storage.warehouse import Version, Warehouse


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Scores depend only on the text, so duplicate rows get the same result and null ids are safe.
    If no training document is labelled toxic, all rows are kept.
    """
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(*training_tables))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, then the smallest id.

    Null ids sort last. Identical rows collapse to one row, as do all rows with blank text.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component.

    Documents are connected if they share at least 80% of their five-word shingles. Null ids sort
    last, and identical rows collapse to one. Distinct rows with blank text are all kept.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, similarity=0.8))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times to match each source's target share of words.

    Upsampled rows keep their id. Null counts as a separate source, and sources with no words are
    dropped.
    """
    return mix_sources(docs, TRAINING_MIX)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode to the input text).

    All rows are kept. Existing columns with these names are overwritten; ``decoded`` is dropped.
    """
    encoded_df = bpe.round_trip(docs, tokenizer_path(RANK_FILE))
    token_metrics = {
        "n_tokens": size("token_ids").cast("long"),
        "lossless": col("decoded") == coalesce("text", lit("")),
    }
    return encoded_df.withColumns(token_metrics).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_to_weights),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in shared storage.

    A stage's temporary tables are released when it finishes. Intermediate outputs are released at
    the end of the run, leaving only the final one.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_scratch = Scratch(spark)
    with Scratch(spark) as intermediate_scratch:
        for stage_number, (_, stage) in enumerate(STAGES, start=1):
            scratch = (
                output_scratch if stage_number == len(STAGES) else intermediate_scratch
            )
            with scratch_scope(spark):
                docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs


def resume_pipeline(warehouse: Warehouse, sf_dir: str) -> Version:
    """Run the stages not yet in the warehouse, publishing each as a table named after the stage.

    An interrupted run loses only its current stage. The warehouse is tied to its original input
    directory, whose tables must not change between runs; any other directory is rejected.
    """
    spark = warehouse.spark
    version = warehouse.current()
    source_dir = sf_dir.rstrip("/")
    if version.number and version.loads != [source_dir]:
        raise ValueError(
            f"{warehouse.root} was not begun with the documents of {source_dir}"
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in version:
            draft = version.draft()
            draft.loads = [source_dir]
            with scratch_scope(spark):
                draft.replace(name, stage(spark, docs, sf_dir))
            version = draft.commit()
        docs = version.read(name)
    return version


def compute_stage_metrics(version: Version, sf_dir: str) -> DataFrame:
    """Return ``n_rows`` and ``n_bytes`` per source for the input (step 0) and each stage output."""
    stage_dfs = {"input": read_table(version.spark, sf_dir, "documents")}
    stage_dfs |= version.read_all([name for name, _ in STAGES if name in version])
    agg_exprs = alias_columns(
        n_rows=count("*"), n_bytes=zeroifnull(F.sum(octet_length("text")))
    )
    return union_all(
        df.groupBy("source")
        .agg(*agg_exprs)
        .select(*alias_columns(step=lit(step), stage=lit(name)), "*")
        for step, (name, df) in enumerate(stage_dfs.items())
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    parser.add_argument(
        "--stages", help="warehouse that keeps every stage, so that a run resumes"
    )
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        if args.stages:
            version = resume_pipeline(Warehouse(spark, args.stages), args.tables)
            metrics_by_stage = compute_stage_metrics(version, args.tables).groupBy(
                "step", "stage"
            )
            metrics_by_stage.sum("n_rows", "n_bytes").orderBy("step").show()
            tokens_df = version.read(STAGES[-1][0])
        else:
            tokens_df = run(spark, args.tables)
        tokens_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
