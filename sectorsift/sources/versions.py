"""Versioned directories that are replaced atomically, so readers always see a consistent snapshot.

A directory's top-level content is version 0. Each later version is written to a new subdirectory of
``_versions`` and committed by a ledger entry. A writer that crashes before committing has no
visible effect. Superseded versions are retained for readers that are still using them.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from sectorsift.sources import filesystem
from sectorsift.sources.ledger import Ledger

_VERSIONS_DIR = "_versions"


@dataclass(frozen=True)
class Version:
    """A snapshot of ``folder`` stored at ``path``, with provenance metadata in ``note``."""

    folder: str
    number: int
    path: str
    note: Mapping[str, Any]


def get_current_version(spark: SparkSession, folder: str) -> Version:
    """Return the latest committed version."""
    ledger = Ledger(spark, f"{folder}/{_VERSIONS_DIR}")
    if not (version_number := len(ledger)):
        return Version(folder, 0, folder, {})
    entry = ledger.read(version_number)
    return Version(
        folder,
        version_number,
        f"{folder}/{_VERSIONS_DIR}/{entry['name']}",
        entry["note"],
    )


@contextmanager
def replacing(spark: SparkSession, old: Version, **note: Any) -> Iterator[str]:
    """Yield the output path for the version after ``old`` and commit that version on success.

    Raises:
        FileExistsError: If a concurrent run has already replaced ``old``.
    """
    dir_name = uuid.uuid4().hex
    yield f"{old.folder}/{_VERSIONS_DIR}/{dir_name}"
    Ledger(spark, f"{old.folder}/{_VERSIONS_DIR}").add(
        old.number + 1, {"name": dir_name, "note": note}
    )


def is_unused(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` is missing, is empty or contains only uncommitted versions."""
    names = set(filesystem.names_in(spark, folder)) - {_VERSIONS_DIR}
    return not names and not get_current_version(spark, folder).number


def superseded(spark: SparkSession, folder: str) -> list[str]:
    """List old and uncommitted version paths that can be deleted once no job uses ``folder``."""
    current_version = get_current_version(spark, folder)
    root_names = filesystem.names_in(spark, folder) if current_version.number else []
    version_names = filesystem.names_in(spark, f"{folder}/{_VERSIONS_DIR}")
    paths = [f"{folder}/{name}" for name in root_names if name != _VERSIONS_DIR]
    paths += [
        f"{folder}/{_VERSIONS_DIR}/{name}"
        for name in version_names
        if not name.endswith(".json")
    ]
    return [path for path in paths if path != current_version.path]
