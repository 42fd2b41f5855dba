"""Mix sources according to target weights, with a cap on the number of epochs per source.

Targets are computed by capped water-filling. Each source is repeated for as many full epochs as
fit its target, and a seeded random sample fills the remainder. The few documents long enough to
skew the total are sampled first, sequentially. The rest fill the remaining quota using a hash
cutoff. The plan therefore has one row per source, and no task ever holds an entire large source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.llm.documents import WHITESPACE_CHARS, sanitized_text
from starloom.operators.frames import case_when, alias_columns, total
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import number_rows
from starloom.storage.scratch import Scratch, materialize

_DRAW_BITS, _BAND_BITS = 62, 12
# A document is long if it exceeds 1/N of its source's size, so a source has fewer than N of them.
_LONG_DOCS_PER_SOURCE = 1024


@dataclass(frozen=True)
class MixConfig:
    """Settings for how much to sample from each source. Sizes are measured in words.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence
    assigned round-robin to the sources in code point order, nulls last. The total target is
    ``volume`` times the corpus size, and each source is capped at ``max_epochs`` times its own
    size. If the caps are too low to reach the total, every source with a nonzero weight
    contributes its maximum.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(self.volume, self.max_epochs, *weights) < 0:
            raise ValueError(
                "a mix needs weights, and none of its numbers can be negative"
            )


def plan_repetitions(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times each row appears in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``,
    ``repetitions`` and ``taken`` (the words contributed). Each source is within half a document of
    its target, with shorter documents offsetting the error from longer ones where possible.

    Null texts have size 0, and a null source is treated like any other. Sources without words
    contribute nothing. Rows with the same id, text and source are all counted, but are sampled
    together as one document. Other columns are ignored, and the result is deterministic regardless
    of partitioning.
    """
    doc_sizes = materialize(_compute_document_sizes(docs))
    planned_docs = lookup_join(doc_sizes, _plan_sources(doc_sizes, config), "source")
    repetition_columns = alias_columns(
        repetitions=_repetitions(), taken=_repetitions() * col("size")
    )
    return planned_docs.select(
        "doc_id", "source", "size", "source_size", "target", *repetition_columns
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row according to ``plan_repetitions``, preserving all of its columns."""
    with Scratch(docs.sparkSession) as scratch:
        plan = _plan_sources(scratch.keep(_compute_document_sizes(docs)), config)
    keyed_docs = docs.select(struct("*").alias("row"), *_key_columns())
    copies = array_repeat("row", _repetitions().cast("int"))
    return lookup_join(keyed_docs, plan, "source").select(inline(copies))


def compute_words_per_weight(
    sources: DataFrame, volume: float, max_epochs: float
) -> float:
    """Return the words per unit of ``weight`` at which the capped sources fill the target volume.

    Each iteration caps the sources that exceed their capacity and redistributes the remainder among
    the others. The water-filling level never decreases, so capped sources stay capped, and the loop
    ends when no new source is capped.
    """
    capacity = max_epochs * col("source_size")
    level = 0.0
    previous_n_capped = None
    while True:
        is_capped = level * col("weight") > capacity
        corpus_size, n_capped, capped_words, uncapped_weight = sources.agg(
            total("source_size"),
            count_if(is_capped),
            total(when(is_capped, capacity)),
            total(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == previous_n_capped or not uncapped_weight:
            return level
        level = max(level, (volume * corpus_size - capped_words) / uncapped_weight)
        previous_n_capped = n_capped


def _key_columns() -> list[Column]:
    identity = xxhash64(col("doc_id").cast("long"), sanitized_text())
    return alias_columns(source=col("source").cast("string"), identity=identity)


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    word_count = regexp_count(sanitized_text(), lit(f"[^{WHITESPACE_CHARS}]+")).cast(
        "long"
    )
    return docs.select("doc_id", word_count.alias("size"), *_key_columns())


def _sampling_hash(seed: Column) -> Column:
    return shiftrightunsigned(xxhash64(seed, "identity"), 64 - _DRAW_BITS)


def _repetitions() -> Column:
    sample_hash = _sampling_hash(col("seed"))
    is_long, is_chosen = (
        array_contains(column, sample_hash) for column in ("long", "chosen")
    )
    has_extra_copy = when(is_long, is_chosen).otherwise(sample_hash < col("cutoff"))
    return col("epochs") + has_extra_copy.cast("long")


def _plan_sources(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, full epochs and the hashes that get an extra repetition.

    A ``long`` document gets one if its sampling hash is in ``chosen``. Any other document gets one
    if its hash is below ``cutoff``.
    """
    seed = lit(config.seed).cast("long")
    with Scratch(doc_sizes.sparkSession) as scratch:
        targets = _compute_source_targets(doc_sizes, config, scratch)
        hashed_docs = lookup_join(
            doc_sizes, targets.select("source", "source_size"), "source"
        )
        hashed_docs = hashed_docs.withColumn("draw", _sampling_hash(seed))
        is_long = col("size") * _LONG_DOCS_PER_SOURCE > col("source_size")
        sources = scratch.keep(
            _sample_long_documents(hashed_docs.filter(is_long), targets)
        )

        band = shiftright("draw", _DRAW_BITS - _BAND_BITS)
        short_docs = hashed_docs.filter(~is_long).withColumn("band", band)
        bands = short_docs.groupBy("source", "band").agg(F.sum("size").alias("size"))
        quotas = sources.select("source", "quota").filter("quota > 0")
        cutoff_bands = scratch.keep(_find_cutoff_bands(bands, quotas))
        plan = lookup_join(
            sources, _compute_cutoffs(short_docs, cutoff_bands), "source", "left"
        )
        default_cutoff = when(col("quota") > 0, 2**_DRAW_BITS).otherwise(0)
        cutoff = coalesce("cutoff", default_cutoff)
        return materialize(plan.withColumns({"cutoff": cutoff, "seed": seed}))


def _compute_source_targets(
    doc_sizes: DataFrame, config: MixConfig, scratch: Scratch
) -> DataFrame:
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = scratch.keep(_with_weights(scratch.keep(source_sizes), config.weights))
    words_per_weight = compute_words_per_weight(
        sources, config.volume, config.max_epochs
    )
    target = least(
        words_per_weight * col("weight"), float(config.max_epochs) * col("source_size")
    )
    epochs = zeroifnull(floor(try_divide(target, col("source_size"))))
    return sources.select(
        "source", "source_size", *alias_columns(target=target, epochs=epochs)
    )


def _with_weights(
    source_sizes: DataFrame, weights: Mapping | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            (col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
        ]
        return source_sizes.withColumn("weight", case_when(cases, 0.0))
    weight_cycle = lit([float(weight) for weight in weights])
    ranked_sources = number_rows(
        source_sizes, [asc_nulls_last("source")], "place", start=0
    )
    return ranked_sources.withColumn(
        "weight", weight_cycle[(col("place") % len(weights)).cast("int")]
    )


def _sample_long_documents(long_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's ``long`` document hashes, the ``chosen`` subset and the remaining ``quota``.

    Uses selection sampling, longest document first: the selection probability is the remaining
    quota divided by the unprocessed word count. If either outcome would make the quota unreachable,
    the one with the smaller error is chosen instead.
    """

    def make_state(quota: Column, remaining_words: Column, chosen: Column) -> Column:
        return struct(
            *alias_columns(quota=quota, undecided=remaining_words, chosen=chosen)
        )

    def sample_document(acc: Column, document: Column) -> Column:
        quota = acc["quota"]
        size = document["size"]
        sample_hash = document["draw"]
        remaining_words = acc["undecided"] - size
        excess, shortfall = (
            greatest(error, lit(0)) for error in (size - quota, quota - remaining_words)
        )
        is_randomly_selected = sample_hash / 2**_DRAW_BITS * acc["undecided"] < quota
        is_selected = when(excess == shortfall, is_randomly_selected).otherwise(
            excess < shortfall
        )
        selected_state = make_state(
            quota - size, remaining_words, array_append(acc["chosen"], sample_hash)
        )
        return when(is_selected, selected_state).otherwise(
            make_state(quota, remaining_words, acc["chosen"])
        )

    documents = long_docs.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    docs_by_source = documents.groupBy("source").agg(
        collect_list(struct("size", "draw")).alias("long")
    )
    longest_first = sort_array(coalesce("long", array()), asc=False)
    empty_array = array().cast("array<bigint>")
    initial_state = make_state(
        expr("target - epochs * source_size"), col("source_size"), empty_array
    )
    return (
        lookup_join(targets, docs_by_source, "source", "left")
        .withColumn("after", aggregate(longest_first, initial_state, sample_document))
        .select(
            *targets.columns,
            col("long.draw").alias("long"),
            "after.chosen",
            "after.quota",
        )
    )


def _preceding_word_count(order_column: str) -> Column:
    return F.sum("size").over(Window.partitionBy("source").orderBy(order_column)) - col(
        "size"
    )


def _find_cutoff_bands(bands: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the hash band (one of 4096) where each source reaches its quota, and the remainder."""
    return (
        lookup_join(
            bands.withColumn("before", _preceding_word_count("band")), quotas, "source"
        )
        .filter("before <= quota AND quota < before + size")
        .selectExpr("source", "band", "quota - before AS quota")
    )


def _compute_cutoffs(hashed_docs: DataFrame, cutoff_bands: DataFrame) -> DataFrame:
    """Compute the hash cutoff that best meets each source's quota, sorting only its cutoff band."""
    band_docs = (
        lookup_join(hashed_docs, cutoff_bands, ["source", "band"])
        .groupBy("source", "quota", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "fits", _preceding_word_count("draw") + col("size") / 2 <= col("quota")
        )
    )
    cutoff = coalesce(F.max(when(col("fits"), col("draw"))) + 1, F.min("draw"))
    return band_docs.groupBy("source").agg(cutoff.alias("cutoff"))
