"""Table store maintenance. Loads, builds and streams never trigger it; schedule it between their runs."""

import re
from collections.abc import Iterable

from tallyhouse.session import run_for_each
from tallyhouse.storage.files import Location
from tallyhouse.storage.store import TableStore

# A data directory is named after the version that wrote it, plus a random suffix.
_FOLDER_NAME_PATTERN = re.compile(r"v(\d+)-[0-9a-f]{12}$")


def compact_tables(store: TableStore, names: Iterable[str] | None = None) -> list[str]:
    """Compact the named tables (default: all) into one directory each and return the names of those rewritten.

    Upserted tables are sorted by key, so that later selective key lookups can skip most files.
    """
    with store.transaction() as transaction:

        def compact_table(name: str) -> None:
            df = transaction.read(name)
            key = transaction.table(name).key
            transaction.replace(name, df.orderBy(*key) if key else df)

        fragmented = [
            name
            for name in (transaction if names is None else names)
            if len(transaction.folders(name)) > 1
        ]
        run_for_each(store.spark, fragmented, compact_table)
    return fragmented


def find_superseded_folders(store: TableStore, kept_versions: int = 1) -> list[str]:
    """Return data directories unreferenced by the last `kept_versions` versions, for a retention policy to delete.

    Directories of a version that is still being written are never included.
    """
    if kept_versions < 1:
        raise ValueError("The latest version must be kept.")
    retained = store.last_snapshots(kept_versions)
    active_folders = [
        folder
        for snapshot in retained
        for table in snapshot
        for folder in snapshot.folders(table)
    ]
    referenced = {name for folder in active_folders for name in folder.split("/")}
    latest = retained[-1].version if retained else 0
    folders = {
        path: _FOLDER_NAME_PATTERN.search(path)
        for path in Location(store.spark, store.root).matching("*/*/v*")
    }
    return [
        path
        for path, match in folders.items()
        if match and int(match[1]) <= latest and match[0] not in referenced
    ]
