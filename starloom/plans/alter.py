"""Add or drop constraints on existing tables."""

from collections.abc import Sequence
from typing import NamedTuple

from starloom.operators.constraints import audit
from starloom.specs.model import Constraint, ForeignKey, NotNull, PrimaryKey
from starloom.storage.warehouse import Version, Warehouse


class AlterResult(NamedTuple):
    table_name: str
    constraint: Constraint
    violating_rows: int
    accepted: bool


def add_constraints(
    warehouse: Warehouse, requests: Sequence[tuple[str, Constraint]]
) -> list[AlterResult]:
    """Validate (table, constraint) pairs against existing rows and register those that pass.

    No rows are modified. A foreign key also requires a primary key on its parent, either already
    registered or added in this call. Registered constraints are enforced on all subsequent writes,
    regardless of what the writing job declares.
    """
    if not requests:
        return []
    for _, constraint in requests:
        if isinstance(constraint, NotNull) and constraint != NotNull.on(
            constraint.columns[0]
        ):
            raise ValueError(f"make {constraint.name} with NotNull.on(column)")
    draft = warehouse.current().draft()
    candidate_spec = draft.spec.with_constraints(requests)
    audit_rows = audit(
        draft.read_all(candidate_spec.table_names), candidate_spec, only=requests
    ).collect()
    violations = {
        (row.table_name, row.constraint_name): row.violating_rows for row in audit_rows
    }
    satisfied = [
        (name, rule) for name, rule in requests if not violations[name, rule.name]
    ]
    all_constraints = draft.spec.constraints + satisfied
    tables_with_pk = {
        name for name, rule in all_constraints if isinstance(rule, PrimaryKey)
    }
    accepted = [
        (name, rule)
        for name, rule in satisfied
        if not isinstance(rule, ForeignKey) or rule.parent in tables_with_pk
    ]
    if (spec := draft.spec.with_constraints(accepted)) != draft.spec:
        draft.declare(spec).commit(enforced=spec)
    return [
        AlterResult(name, rule, violations[name, rule.name], (name, rule) in accepted)
        for name, rule in requests
    ]


def drop_constraint(
    warehouse: Warehouse, table_name: str, constraint_name: str
) -> Version:
    """Drop a constraint. A primary key cannot be dropped while a foreign key references it."""
    draft = warehouse.current().draft()
    draft.spec = draft.spec.without_constraint(table_name, constraint_name)
    return draft.commit()
