"""Exact and approximate profiling queries for newly imported tables."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import discovery, profiling, sketches
from starloom.operators.frames import union_with_label
from starloom.operators.suggestions import suggest_constraints
from starloom.parallel import parallel_map
from starloom.queries.inputs import (
    published_star,
    raw_tables,
    repartitioned_facts,
    typed_table,
    typed_tables,
)
from starloom.specs.model import ForeignKey
from starloom.specs.retail import (
    DATE_COLUMNS,
    DIMENSIONS,
    FACTS,
    KEYS,
    LABEL_COLUMNS,
    RETAIL,
)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, distinct values, top value and quality issues for every raw table column."""
    return profiling.column_profile(raw_tables(spark, folder))


def id_shape_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the formats in the eight ID columns and count rows with a valid key per format."""
    profiles = {}
    for name, raw_df in raw_tables(spark, folder).items():
        id_fields = [field for field in RETAIL[name].fields if field.id_rule]
        column_profiles = {
            field.name: profiling.id_format_profile(raw_df, field)
            for field in id_fields
        }
        profiles[name] = union_with_label(column_profiles, "column_name")
    return union_with_label(profiles, "table_name")


def label_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Map case or whitespace variants that would split report groups to their canonical label."""
    columns = [(table.name, column) for table, column in LABEL_COLUMNS]
    return profiling.spelling_variants(raw_tables(spark, folder, DIMENSIONS), columns)


def date_order_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each date column's field order and count the values that could be misparsed."""
    raw_dfs = raw_tables(spark, folder, [table for table, _ in DATE_COLUMNS])
    profiles = {
        column: profiling.date_order_profile(raw_dfs[table.name], column)
        for table, column in DATE_COLUMNS
    }
    return union_with_label(profiles, "column_name")


def foreign_key_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Infer candidate foreign keys from the values in the raw tables' string columns."""
    return discovery.discover_foreign_keys(raw_tables(spark, folder))


def candidate_key_search(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each combination of the fact table's four keys as a candidate primary key."""
    return discovery.profile_candidate_keys(repartitioned_facts(spark, folder), KEYS)


def link_fanout_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report each dimension's unreferenced rows and its typical and maximum fan-out to facts."""
    return discovery.profile_foreign_key_fanout(published_star(spark, folder))


def constraint_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest not-null, range, allowed-value, pattern and default rules that fit most rows."""
    return suggest_constraints(typed_tables(spark, folder), KEYS)


def approx_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct key count on each side of every foreign key, and in their union."""
    tables = typed_tables(spark, folder)
    estimates = {}
    for table in DIMENSIONS:
        sides = {"fact": tables[FACTS.name], "dimension": tables[table.name]}
        estimates[table.key_column] = sketches.distinct_estimates(
            sides, table.key_column, "either"
        )
    return union_with_label(estimates, "column_name")


def approx_cluster_bounds(
    spark: SparkSession, folder: str, ranges: int = 32
) -> DataFrame:
    """Estimate the bounds of evenly sized range partitions for each fact table key."""
    facts_df = typed_table(spark, folder, FACTS)
    return union_with_label(
        {key: sketches.range_bounds(facts_df, key, ranges) for key in KEYS},
        "column_name",
    )


def approx_hot_keys(
    spark: SparkSession, folder: str, share: float = 0.005
) -> DataFrame:
    """Find fact table keys that are frequent enough to skew a join or a clustered write."""
    facts_df = typed_table(spark, folder, FACTS)
    return union_with_label(
        {key: sketches.hot_keys(facts_df, key, share) for key in KEYS}, "column_name"
    )


def approx_orphan_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphan keys in the fact table, using bitmaps of dimension keys to avoid a shuffle."""
    tables = typed_tables(spark, folder)
    foreign_keys = FACTS.foreign_keys

    def find_orphans(foreign_key: ForeignKey) -> tuple[str, DataFrame]:
        orphans_df = sketches.find_orphan_keys(
            tables[FACTS.name], tables[foreign_key.parent], *foreign_key.columns
        )
        return foreign_key.name, orphans_df

    return union_with_label(
        dict(parallel_map(spark, find_orphans, foreign_keys)), "constraint_name"
    )
