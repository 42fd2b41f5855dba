"""Query interface for the published star schema, backed by stored or raw tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import DataFrame

from starloom.operators.cleaning import fill_defaults, cast_to_schema
from starloom.operators.constraints import filter_unique_keys
from starloom.operators.frames import has_fixed_width, quoted
from starloom.operators.joins import bitmap_contains, fits_bitmap, adaptive_lookup_join
from starloom.operators.screening import validate_tables
from starloom.parallel import parallel_map
from starloom.specs.model import ForeignKey, SchemaSpec
from starloom.storage.warehouse import Version


@dataclass(frozen=True)
class Star:
    """A fact table and the dimensions it references.

    If ``enforced`` is false, the tables are typed but still contain rows with invalid keys. These
    are filtered out at read time, by the same joins that fetch the dimension columns.
    """

    spec: SchemaSpec
    tables: Mapping[str, DataFrame]
    enforced: bool = True

    @classmethod
    def stored(cls, version: Version, spec: SchemaSpec) -> Star:
        return cls(spec, version.read_all(spec.table_names))

    @classmethod
    def from_raw(cls, raw_tables: Mapping[str, DataFrame], spec: SchemaSpec) -> Star:
        """Build a star from the rows that a load would publish, without writing anything."""
        if not _has_only_key_constraints(spec):
            results = validate_tables(raw_tables, spec)
            return cls(
                spec, {name: result.accepted() for name, result in results.items()}
            )
        tables = {
            table.name: cast_to_schema(
                fill_defaults(raw_tables[table.name], table), table, spec.date_order
            )
            for table in spec.tables
        }
        return cls(spec, tables, enforced=False)

    def dimension(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Return a dimension's published rows, with all columns or just its key and ``columns``."""
        if name == self.spec.fact.name:
            raise ValueError(f"{name} is the fact table; read it with facts()")
        df = self.tables[name]
        key_cols = self.spec[name].primary_key.columns
        if columns is not None:
            df = df.selectExpr(*map(quoted, [*key_cols, *columns]))
        return df if self.enforced else filter_unique_keys(df, key_cols)

    def facts(self, *columns: str) -> DataFrame:
        """Return the published fact rows with the requested dimension columns appended."""
        fact = self.spec.fact
        df = self.tables[fact.name]
        fact_cols = df.columns
        aliases_by_fk = {}
        for fk, aliases in zip(fact.foreign_keys, self._dimension_columns()):
            requested = {
                name: alias for name, alias in aliases.items() if alias in columns
            }
            if requested or not self.enforced:
                aliases_by_fk[fk] = requested

        def load_dimension(fk: ForeignKey) -> DataFrame:
            dim_df = self.dimension(fk.parent, list(aliases_by_fk[fk]))
            return dim_df.toDF(*fk.columns, *aliases_by_fk[fk].values())

        dimensions = dict(
            zip(
                aliases_by_fk,
                parallel_map(df.sparkSession, load_dimension, aliases_by_fk),
            )
        )
        required_fks = [
            fk for fk in aliases_by_fk if set(fk.columns) <= set(fact.required)
        ]
        filter_fks = [fk for fk in required_fks if not aliases_by_fk[fk]]
        for fk in compress(
            filter_fks, parallel_map(df.sparkSession, self._fits_bitmap, filter_fks)
        ):
            flagged_df = bitmap_contains(df, dimensions.pop(fk), "_published")
            df = flagged_df.filter("_published").drop("_published")
        for fk in self._join_order(dimensions):
            join_type = "inner" if fk in required_fks else "left"
            df = adaptive_lookup_join(
                df, dimensions[fk], fk.columns, join_type, self.enforced
            )
        return df.selectExpr(*map(quoted, [*fact_cols, *columns]))

    def wide(self) -> DataFrame:
        """Return the published fact rows denormalized with all dimension columns."""
        return self.facts(
            *[
                alias
                for aliases in self._dimension_columns()
                for alias in aliases.values()
            ]
        )

    def _join_order(
        self, dimensions: Mapping[ForeignKey, DataFrame]
    ) -> list[ForeignKey]:
        """Order the joins: fixed-width dimensions first, then the rest by descending row count.

        Columns added by a join are carried through every later shuffle. A small dimension's strings
        are duplicated most across fact rows, and its join is the least likely to need a shuffle.
        """
        var_width_fks = [
            fk for fk, dim_df in dimensions.items() if not has_fixed_width(dim_df)
        ]
        if len(var_width_fks) > 1:
            spark = dimensions[var_width_fks[0]].sparkSession
            row_counts = parallel_map(
                spark, lambda fk: self.tables[fk.parent].count(), var_width_fks
            )
            var_width_fks = sorted(
                var_width_fks,
                key=dict(zip(var_width_fks, row_counts)).get,
                reverse=True,
            )
        return [fk for fk in dimensions if fk not in var_width_fks] + var_width_fks

    def _fits_bitmap(self, fk: ForeignKey) -> bool:
        key_cols = self.spec[fk.parent].primary_key.columns
        keys_df = (
            self.tables[fk.parent].selectExpr(*map(quoted, key_cols)).toDF(*fk.columns)
        )
        return fits_bitmap(self.tables[self.spec.fact.name], keys_df)

    def _dimension_columns(self) -> list[dict[str, str]]:
        """For each foreign key, map the dimension's non-key columns to their output aliases.

        Conflicting names are prefixed with the dimension name, or with the foreign key name if the
        fact table references that dimension more than once.
        """
        foreign_keys = self.spec.fact.foreign_keys
        attribute_cols = []
        for fk in foreign_keys:
            key_cols = self.spec[fk.parent].primary_key.columns
            attribute_cols.append(
                [
                    name
                    for name in self.tables[fk.parent].columns
                    if name not in key_cols
                ]
            )
        name_counts = Counter(
            sum(attribute_cols, self.tables[self.spec.fact.name].columns)
        )
        reference_counts = Counter(fk.parent for fk in foreign_keys)
        prefixes = [
            fk.parent if reference_counts[fk.parent] == 1 else fk.name
            for fk in foreign_keys
        ]
        return [
            {
                name: name if name_counts[name] == 1 else f"{prefix}_{name}"
                for name in names
            }
            for prefix, names in zip(prefixes, attribute_cols)
        ]


def _has_only_key_constraints(spec: SchemaSpec) -> bool:
    """Check whether only primary keys and the fact table's required foreign keys can reject rows."""
    for table in spec.tables:
        keys = [*table.unique_keys, *table.foreign_keys]
        if table.checks or table.uniques or (table.foreign_keys and table != spec.fact):
            return False
        if set(table.required) != {name for key in keys for name in key.columns}:
            return False
    return True
