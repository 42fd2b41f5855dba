"""Turn raw extracts into a typed, validated and clustered star schema with Spark."""

from starloom.errors import ConcurrentChange, ConstraintsBroken, DataRefused
from starloom.functions.keys import DropPrefix, RemoveToken
from starloom.operators.constraints import audit
from starloom.operators.star import Star
from starloom.plans.alter import add_constraints, drop_constraint
from starloom.plans.append import append_messages
from starloom.plans.archive import archive_rows
from starloom.plans.increment import load_batch
from starloom.plans.masters import merge_duplicate_keys
from starloom.plans.merge import merge_changes
from starloom.plans.prepare import (
    Load,
    prepare,
    prepare_csv,
    prepare_folder,
    prepare_large_csv,
    prepare_workbooks,
)
from starloom.plans.publish import recluster, rewrite, update
from starloom.plans.replay import replay_quarantine
from starloom.session import build_session
from starloom.specs.model import (
    Check,
    Field,
    ForeignKey,
    Index,
    NotNull,
    PrimaryKey,
    SchemaSpec,
    TableSpec,
    Unique,
)
from starloom.specs.retail import RETAIL
from starloom.storage.cleanup import clean_up
from starloom.storage.scratch import scratch_scope
from starloom.storage.warehouse import Version, Warehouse

__all__ = [
    "RETAIL",
    "Check",
    "ConcurrentChange",
    "ConstraintsBroken",
    "DataRefused",
    "DropPrefix",
    "Field",
    "ForeignKey",
    "Index",
    "Load",
    "NotNull",
    "PrimaryKey",
    "RemoveToken",
    "SchemaSpec",
    "Star",
    "TableSpec",
    "Unique",
    "Version",
    "Warehouse",
    "add_constraints",
    "append_messages",
    "archive_rows",
    "audit",
    "build_session",
    "clean_up",
    "drop_constraint",
    "load_batch",
    "merge_changes",
    "merge_duplicate_keys",
    "prepare",
    "prepare_csv",
    "prepare_folder",
    "prepare_large_csv",
    "prepare_workbooks",
    "recluster",
    "replay_quarantine",
    "rewrite",
    "scratch_scope",
    "update",
]
