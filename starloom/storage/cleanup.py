"""Retire old versions and find folders orphaned by retired versions or abandoned writes.

A directory listing or manifest alone never triggers a deletion. A folder is deleted only if the
current process wrote it, as in a long-running stream or job. Folders from earlier runs are
reported so the storage owner can delete them.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from starloom.storage import files
from starloom.storage.warehouse import StoredTable, Warehouse, remove_if_written_here

_DATA_FOLDER = re.compile(r"\d{6,}-[0-9a-f]{32}")


class UnusedFolder(NamedTuple):
    """A folder that is not referenced by any retained version or resumable load."""

    table_name: str
    path: str
    bytes: int
    removed: bool


def clean_up(warehouse: Warehouse, keep_versions: int) -> list[UnusedFolder]:
    """Retire all but the latest versions and delete unused folders written by this process.

    This must run as the warehouse's only writer, since it treats in-progress drafts as abandoned.
    Versions are retired before any deletion, so an interruption leaves none partially readable.
    """
    if keep_versions < 1:
        raise ValueError("the current version is always kept")
    readable_versions = warehouse.readable_versions()
    for number in readable_versions[:-keep_versions]:
        warehouse.retire(number)
    unused = []
    for folder in unused_folders(warehouse):
        path = warehouse.path(folder)
        size_bytes = files.total_bytes(warehouse.spark, path)
        removed = remove_if_written_here(warehouse.spark, path)
        unused.append(
            UnusedFolder(folder.rpartition("/")[0], path, size_bytes, removed)
        )
    return unused


def unused_folders(warehouse: Warehouse) -> list[str]:
    """Return the data folders not referenced by any readable version or resumable load."""
    versions = [warehouse.version(number) for number in warehouse.readable_versions()]
    tables = [table for version in versions for table in version.tables.values()]
    referenced = set()
    for table in [*tables, *_tables_of_stopped_loads(warehouse)]:
        for folder, bucket in table["folders"].items():
            referenced.add(folder if bucket is None else folder.rpartition("/")[0])
        referenced.update(
            stats.get("listing") for stats in table.get("notes", {}).values()
        )
    return [folder for folder in _data_folders(warehouse) if folder not in referenced]


def _tables_of_stopped_loads(warehouse: Warehouse) -> Iterator[StoredTable]:
    spark = warehouse.spark
    published_ids = warehouse.current().loads
    for load_id in set(files.child_folders(spark, warehouse.path("_loads"))) - set(
        published_ids
    ):
        for mode in files.child_folders(spark, warehouse.path(f"_loads/{load_id}")):
            checkpoint_folder = warehouse.path(f"_loads/{load_id}/{mode}")
            names = files.child_names(spark, checkpoint_folder)
            for name in [] if "_refusal.json" in names else names:
                if name.endswith(".json"):
                    yield from files.read_json(
                        spark, f"{checkpoint_folder}/{name}"
                    ).values()


def _data_folders(warehouse: Warehouse, parent: str = "") -> Iterator[str]:
    names = files.child_folders(warehouse.spark, warehouse.path(parent))
    if parent and "_versions" in names:
        return
    for name in sorted(names):
        if _DATA_FOLDER.fullmatch(name):
            yield parent + name
        elif not name.startswith(("_", ".")):
            yield from _data_folders(warehouse, f"{parent}{name}/")
