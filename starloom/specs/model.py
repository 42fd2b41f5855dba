"""Schema specification model. Jobs take a spec instead of hard-coding table or column names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from graphlib import CycleError, TopologicalSorter
from typing import Any, ClassVar

from starloom.functions.dates import DATE_ORDERS
from starloom.functions.keys import DropPrefix, IdRule, RemoveToken

INTEGER_TYPES = ("tinyint", "smallint", "int", "integer", "bigint", "long")


@dataclass(frozen=True)
class Field:
    """A column definition. String input is converted to ``type``; other types pass through."""

    name: str
    type: str = "string"
    id_rule: IdRule | None = None
    required: bool = False
    default: str | int | float | bool | None = None

    def __post_init__(self) -> None:
        if self.type != self.type.strip().lower():
            raise ValueError(
                f"write the type of {self.name} in lower case, as Spark does"
            )
        if self.id_rule and self.type not in INTEGER_TYPES:
            raise ValueError(f"{self.name} has an id rule, so it needs an integer type")


@dataclass(frozen=True)
class Constraint:
    """A named constraint on columns of a table."""

    kind: ClassVar[str]
    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class NotNull(Constraint):
    """The column must be non-null after type conversion."""

    kind = "NOT_NULL"

    @classmethod
    def on(cls, column: str) -> NotNull:
        return cls(f"nn_{column}", (column,))


@dataclass(frozen=True)
class PrimaryKey(Constraint):
    """The columns must be non-null and uniquely identify a row."""

    kind = "PRIMARY_KEY_CONSTRAINT"


@dataclass(frozen=True)
class Unique(Constraint):
    """The columns must form a unique key. Nulls compare equal, so only one null is allowed."""

    kind = "UNIQUE_CONSTRAINT"


@dataclass(frozen=True)
class ForeignKey(Constraint):
    """The columns must match the primary key of a ``parent`` row, unless any of them is null."""

    kind = "FOREIGN_KEY_CONSTRAINT"
    parent: str


@dataclass(frozen=True)
class Check(Constraint):
    """The Spark SQL expression ``rule`` must evaluate to true or null."""

    kind = "CHECK_CONSTRAINT"
    rule: str


@dataclass(frozen=True)
class Default(Constraint):
    """The column takes its default value when a load omits it. No row can violate this."""

    kind = "DEFAULT_CONSTRAINT"


_CONSTRAINT_ATTRIBUTES = {
    ForeignKey: "foreign_keys",
    Unique: "uniques",
    Check: "checks",
}


@dataclass(frozen=True)
class Index:
    """A named sort order in which a table is stored."""

    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Columns not listed in ``fields`` pass through every job unchanged."""

    name: str
    fields: tuple[Field, ...] = ()
    primary_key: PrimaryKey | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()
    uniques: tuple[Unique, ...] = ()
    checks: tuple[Check, ...] = ()
    index: Index | None = None

    @property
    def column_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        """The non-nullable columns: primary key columns and fields marked ``required``."""
        key_columns = self.primary_key.columns if self.primary_key else ()
        return list(
            dict.fromkeys([*key_columns, *(f.name for f in self.fields if f.required)])
        )

    @property
    def unique_keys(self) -> list[Constraint]:
        return (
            [self.primary_key, *self.uniques]
            if self.primary_key
            else list(self.uniques)
        )

    @property
    def clustering(self) -> Index | None:
        """The clustering order: the declared index, falling back to the primary key."""
        if self.index or not self.primary_key:
            return self.index
        return Index(self.primary_key.name, self.primary_key.columns)

    @property
    def order(self) -> tuple[str, ...]:
        return self.clustering.columns if self.clustering else ()

    @property
    def key_column(self) -> str:
        """The primary key column, for jobs that require a single-column key."""
        if not self.primary_key or len(self.primary_key.columns) != 1:
            raise ValueError(f"{self.name} has no primary key of one column")
        return self.primary_key.columns[0]

    @property
    def constraints(self) -> list[Constraint]:
        not_nulls = [NotNull.on(name) for name in self.required]
        default_columns = [
            field.name for field in self.fields if field.default is not None
        ]
        defaults = [Default(f"df_{name}", (name,)) for name in default_columns]
        return [
            *not_nulls,
            *self.unique_keys,
            *self.foreign_keys,
            *self.checks,
            *defaults,
        ]

    def field(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    def links_to(self, parent: str) -> list[ForeignKey]:
        return [fk for fk in self.foreign_keys if fk.parent == parent]

    def with_defaults(self, **defaults: str | int | float | bool) -> TableSpec:
        updated = {
            name: replace(self.field(name), default=v) for name, v in defaults.items()
        }
        return replace(self, fields=tuple(updated.get(f.name, f) for f in self.fields))

    def with_constraint(self, constraint: Constraint) -> TableSpec:
        """Return the table spec with ``constraint`` added, unless it is already present.

        ``Default`` constraints are ignored because they do not restrict rows.
        """
        if constraint in self.constraints or isinstance(constraint, Default):
            return self
        if isinstance(constraint, NotNull):
            fields = {field.name: field for field in self.fields}
            for name in constraint.columns:
                fields[name] = replace(fields.get(name, Field(name)), required=True)
            return replace(self, fields=tuple(fields.values()))
        if isinstance(constraint, PrimaryKey):
            if self.primary_key:
                raise ValueError(
                    f"{self.name} has the primary key {self.primary_key.name} already"
                )
            return replace(self, primary_key=constraint)
        attr = _CONSTRAINT_ATTRIBUTES[type(constraint)]
        return replace(self, **{attr: (*getattr(self, attr), constraint)})

    def without_constraint(self, name: str) -> TableSpec:
        remaining = {
            attr: tuple(
                constraint
                for constraint in getattr(self, attr)
                if constraint.name != name
            )
            for attr in _CONSTRAINT_ATTRIBUTES.values()
        }
        fields = tuple(
            (
                replace(field, required=False)
                if NotNull.on(field.name).name == name
                else field
            )
            for field in self.fields
        )
        pk = (
            None
            if self.primary_key and self.primary_key.name == name
            else self.primary_key
        )
        updated = replace(self, fields=fields, primary_key=pk, **remaining)
        if updated.constraints == self.constraints:
            raise ValueError(f"{self.name} has no constraint {name} that can be lifted")
        return updated


@dataclass(frozen=True)
class SchemaSpec:
    """Tables related by foreign keys in a star, snowflake or any other acyclic schema."""

    name: str
    tables: tuple[TableSpec, ...]
    date_order: str = "dmy"

    def __post_init__(self) -> None:
        if self.date_order not in DATE_ORDERS:
            raise ValueError(
                f"date_order must be one of {DATE_ORDERS}, not {self.date_order!r}"
            )
        if len(set(self.table_names)) < len(self.tables):
            raise ValueError(f"{self.name} describes a table twice")
        for table in self.tables:
            if len({c.name for c in table.constraints}) < len(table.constraints):
                raise ValueError(f"{table.name} has two constraints of one name")
            for fk in table.foreign_keys:
                if fk.parent not in self.table_names:
                    raise ValueError(
                        f"{fk.name} points to the unknown table {fk.parent}"
                    )
                parent_key = self[fk.parent].primary_key
                if not parent_key or len(parent_key.columns) != len(fk.columns):
                    raise ValueError(
                        f"{fk.name} does not fit a primary key of {fk.parent}"
                    )
        self.levels()

    def __getitem__(self, name: str) -> TableSpec:
        return {table.name: table for table in self.tables}[name]

    @property
    def table_names(self) -> list[str]:
        return [table.name for table in self.tables]

    @property
    def constraints(self) -> list[tuple[str, Constraint]]:
        """All constraints, as ``(table_name, constraint)`` pairs."""
        return [(table.name, c) for table in self.tables for c in table.constraints]

    @property
    def fact(self) -> TableSpec:
        """The fact table for star schema jobs: the only table that no foreign key references."""
        unreferenced = [table for table in self.tables if not self.links_to(table.name)]
        if len(unreferenced) != 1:
            raise ValueError(
                f"{self.name} has {len(unreferenced)} tables that nothing points to"
            )
        return unreferenced[0]

    def levels(self) -> list[list[TableSpec]]:
        """Group tables in topological order, so each level references only earlier levels."""
        parents = {t.name: [fk.parent for fk in t.foreign_keys] for t in self.tables}
        sorter = TopologicalSorter(parents)
        try:
            sorter.prepare()
        except CycleError as error:
            raise ValueError(
                f"foreign keys form a cycle: {' -> '.join(error.args[1])}"
            ) from None
        levels = []
        while ready := sorted(sorter.get_ready()):
            levels.append([self[name] for name in ready])
            sorter.done(*ready)
        return levels

    def links_to(self, parent: str) -> list[tuple[TableSpec, ForeignKey]]:
        """Return a ``(child_table, foreign_key)`` pair for each reference to ``parent``."""
        return [(table, fk) for table in self.tables for fk in table.links_to(parent)]

    def only(self, *names: str) -> SchemaSpec:
        return replace(self, tables=tuple(self[name] for name in names))

    def with_constraints(
        self, constraints: Iterable[tuple[str, Constraint]]
    ) -> SchemaSpec:
        """Return the schema with ``constraints`` added, creating specs for undeclared tables."""
        tables = {table.name: table for table in self.tables}
        for name, constraint in constraints:
            tables[name] = tables.get(name, TableSpec(name)).with_constraint(constraint)
        return replace(self, tables=tuple(tables.values()))

    def without_constraint(self, table_name: str, name: str) -> SchemaSpec:
        updated = self[table_name].without_constraint(name)
        tables = tuple(
            updated if table.name == table_name else table for table in self.tables
        )
        return replace(self, tables=tables)

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, description: Mapping[str, Any]) -> SchemaSpec:
        """Build a spec from a dict, such as parsed JSON. See ``wholesale.json`` for an example."""
        tables = tuple(_table_from_dict(table) for table in description["tables"])
        return cls(**{**description, "tables": tables})


def _table_from_dict(description: Mapping[str, Any]) -> TableSpec:
    def deserialize(spec_class: type, entry: Mapping[str, Any]) -> Any:
        return spec_class(**{**entry, "columns": tuple(entry["columns"])})

    kwargs = {
        **description,
        "fields": tuple(map(_field_from_dict, description.get("fields", ()))),
    }
    for attr, spec_class in (("primary_key", PrimaryKey), ("index", Index)):
        if kwargs.get(attr):
            kwargs[attr] = deserialize(spec_class, kwargs[attr])
    for spec_class, attr in _CONSTRAINT_ATTRIBUTES.items():
        kwargs[attr] = tuple(
            deserialize(spec_class, entry) for entry in kwargs.get(attr, ())
        )
    return TableSpec(**kwargs)


def _field_from_dict(description: Mapping[str, Any]) -> Field:
    id_rule = description.get("id_rule")
    if id_rule:
        id_rule = (
            RemoveToken(**id_rule) if "token" in id_rule else DropPrefix(**id_rule)
        )
    return Field(**{**description, "id_rule": id_rule})
