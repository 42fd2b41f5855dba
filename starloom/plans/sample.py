"""Sample a star schema for development while preserving all of its constraints."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, xxhash64

from starloom.operators.constraints import get_referenced_keys
from starloom.operators.joins import adaptive_lookup_join
from starloom.operators.star import Star
from starloom.plans.publish import publish_verified
from starloom.storage.scratch import Scratch
from starloom.storage.warehouse import Version, Warehouse

_SAMPLE_BUCKETS = 1_000_000


def publish_sample(
    star: Star, warehouse: Warehouse, dimension: str, fraction: float, seed: int = 0
) -> Version:
    """Publish a ``fraction`` of one dimension's rows, all their facts, and those facts' parents.

    Rows are sampled by a seeded hash of their key, so the sample does not depend on row order and
    the facts can be filtered with the same predicate before any join.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be from 0 to 1, not {fraction}")
    spec, fact = star.spec, star.spec.fact
    (fk,) = fact.links_to(dimension)

    def is_sampled(columns: tuple[str, ...]) -> Column:
        key_hash = xxhash64(lit(seed), *[col(name).cast("string") for name in columns])
        return pmod(key_hash, lit(_SAMPLE_BUCKETS)) < fraction * _SAMPLE_BUCKETS

    with Scratch(warehouse.spark) as scratch:
        facts_df = scratch.keep(star.facts().filter(is_sampled(fk.columns)))
        tables = {fact.name: facts_df}
        for parent in spec.tables:
            if parent.name == dimension:
                key_columns = parent.primary_key.columns
                tables[dimension] = star.dimension(dimension).filter(
                    is_sampled(key_columns)
                )
            elif parent != fact:
                keys_df = get_referenced_keys(facts_df, fact, parent).distinct()
                parent_df = star.dimension(parent.name)
                tables[parent.name] = adaptive_lookup_join(
                    parent_df, keys_df, keys_df.columns, "left_semi"
                )
        return publish_verified(warehouse, spec, tables)
