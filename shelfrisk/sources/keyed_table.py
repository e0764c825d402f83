"""Merge-on-read upserts on plain Parquet directories."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, lit

from shelfrisk.operators.duplicates import dedup_by_keys
from shelfrisk.operators.joins import fits_broadcast, join_null_safe
from shelfrisk.sources.files import read_parquet, write_to_new_path
from shelfrisk.sources.folders import list_directory, is_write_complete

_VERSION_DIR_PATTERN = re.compile(r"(\d{10})-since-(\d{10})")


class _Version(NamedTuple):
    """A version directory covering all writes from `since` through `number`, inclusive."""

    path: str
    number: int
    since: int


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer Parquet table with one current row per key.

    Each upsert writes only its own rows to a new version directory, and reads resolve the latest version
    of each key. A version is visible only once its write completes, so upserts are atomic; they are also
    idempotent. When there are more than `max_folders` active versions, the newest ones are compacted.

    Deduplication keeps the row with the greatest `newest_by` values, breaking ties by the latest write.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    max_folders: int = 16

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._current_versions())

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If `only` is given, filter to its keys first to avoid deduplicating the rest."""
        versions = self._current_versions()
        if not versions:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        if only is not None:
            requested_keys = only.select(*self.keys).distinct()
            return self._newest(
                join_null_safe(
                    self._rows(versions), requested_keys, self.keys, "left_semi"
                )
            )
        return self._resolve(versions)

    def ledger(self) -> DataFrame | None:
        """Return the latest metadata table committed with an upsert, such as a list of processed inputs, if any."""
        for version in reversed(self._current_versions()):
            if is_write_complete(self.spark, f"{version.path}/ledger"):
                return read_parquet(self.spark, f"{version.path}/ledger")
        return None

    def upsert(self, df: DataFrame, ledger: DataFrame | None = None) -> None:
        """Upsert `df`, which must have unique keys. The rows and `ledger` are committed atomically."""
        self._write(df, ledger)
        versions = self._current_versions()
        if len(versions) > self.max_folders:
            # Defer compacting an older version until later ones total at least its size, so small upserts stay cheap.
            sizes = [self._rows([version]).count() for version in versions]
            start = next(
                (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
                len(sizes) - 2,
            )
            self._write(
                self._resolve(versions[start:]), self.ledger(), versions[start].since
            )

    def superseded_folders(self) -> list[str]:
        """List directories superseded by compaction or left by incomplete writes, which a retention job may delete."""
        active = self._current_versions()
        older = [
            version
            for version in self._versions()
            if active and version.number < active[-1].number
        ]
        return [version.path for version in older if version not in active]

    def _resolve(self, versions: Sequence[_Version]) -> DataFrame:
        """Merge `versions` to one row per key. If the updates fit a broadcast, unchanged base rows are not shuffled."""
        base = self._rows(versions[:1])
        if len(versions) == 1:
            return base.drop("_version")
        updates = self._rows(versions[1:])
        if not fits_broadcast(updates):
            return self._newest(base.unionByName(updates))
        updated_keys = broadcast(updates.select(*self.keys))
        matched, unmatched = (
            join_null_safe(base, updated_keys, self.keys, how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched.drop("_version").unionByName(
            self._newest(matched.unionByName(updates))
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return dedup_by_keys(
            df, self.keys, [desc(name) for name in (*self.newest_by, "_version")]
        ).drop("_version")

    def _rows(self, versions: Sequence[_Version]) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{version.path}/rows" for version in versions)
        )

    def _versions(self) -> list[_Version]:
        matches = filter(
            None,
            map(_VERSION_DIR_PATTERN.fullmatch, list_directory(self.spark, self.path)),
        )
        return [
            _Version(f"{self.path}/{match[0]}", int(match[1]), int(match[2]))
            for match in matches
        ]

    def _current_versions(self) -> list[_Version]:
        """Return the committed versions not superseded by compaction, oldest first."""
        active, covered_since = [], math.inf
        for version in reversed(self._versions()):
            if version.number < covered_since and is_write_complete(
                self.spark, f"{version.path}/rows"
            ):
                active.insert(0, version)
                covered_since = version.since
        return active

    def _write(
        self, df: DataFrame, ledger: DataFrame | None, since: int | None = None
    ) -> None:
        next_version = (
            max((version.number for version in self._versions()), default=0) + 1
        )
        version_dir = (
            f"{self.path}/{next_version:010d}-since-{since or next_version:010d}"
        )
        if ledger is not None:
            write_to_new_path(ledger, f"{version_dir}/ledger", "parquet")
        write_to_new_path(
            df.withColumn("_version", lit(next_version)),
            f"{version_dir}/rows",
            "parquet",
        )
