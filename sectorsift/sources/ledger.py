"""Append-only logs of job progress that let a later run resume safely."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sectorsift.sources import filesystem


class Ledger:
    """A directory of immutable, atomically written JSON entries, numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def __len__(self) -> int:
        names = filesystem.names_in(self._spark, self._folder)
        return sum(name.endswith(".json") for name in names)

    def read(self, entry_number: int) -> dict[str, Any]:
        """Return the entry with the given number."""
        return json.loads(filesystem.read_text(self._spark, self._path(entry_number)))

    def add(self, entry_number: int, entry: Mapping[str, Any]) -> None:
        """Append an entry with the given number.

        Raises:
            FileExistsError: If a concurrent run has already written ``entry_number``.
        """
        filesystem.write_new_text(
            self._spark, self._path(entry_number), json.dumps(entry)
        )

    def _path(self, entry_number: int) -> str:
        return f"{self._folder}/{entry_number:06}.json"


def json_round_trip(metadata: Mapping[str, Any]) -> dict[str, Any]:
    """Round-trip ``metadata`` through JSON so that it can be compared with a ledger entry."""
    return json.loads(json.dumps(metadata))


def begin_attempt(spark: SparkSession, folder: str, metadata: Mapping[str, Any]) -> int:
    """Record a new attempt for the job working in ``folder`` and return the attempt number.

    Raises:
        ValueError: If ``metadata``, such as settings or input, differs from the first attempt.
    """
    attempts = Ledger(spark, f"{folder}/attempts")
    if n_attempts := len(attempts):
        initial = attempts.read(1)
        current = json_round_trip(metadata)
        if changed_keys := [
            key for key in initial | current if initial.get(key) != current.get(key)
        ]:
            raise ValueError(
                f"The work in {folder} was begun with other {' and '.join(changed_keys)}"
            )
    attempts.add(n_attempts + 1, metadata)
    return n_attempts + 1


def has_attempts(spark: SparkSession, folder: str) -> bool:
    """Return whether ``begin_attempt`` has recorded any attempt for ``folder``."""
    return len(Ledger(spark, f"{folder}/attempts")) > 0


def rows_checksum(*columns: str) -> Column:
    """Aggregate rows into an order-independent checksum of the row count and summed row hashes."""
    hash_sum = F.sum(F.xxhash64(*columns).cast("decimal(28)"))
    return F.concat_ws(" rows, ", F.count("*"), hash_sum)
