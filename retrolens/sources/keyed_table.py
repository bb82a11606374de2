"""Merge-on-read upserts on plain Parquet: each batch is a version directory, and reads keep the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from retrolens.workspace import list_matching_paths

# Versions that are a multiple of this are full snapshots, so reads never need to scan earlier versions.
FULL_VERSION_EVERY = 32


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table with one row per key. Supports only one writer at a time.

    The cost of an upsert usually scales with the number of changed rows rather than the table size. An upsert
    never modifies earlier versions and is invisible to readers until committed, so an interrupted job loses no data.

    If ``retained_versions`` is set, that many of the latest versions stay readable, and older ones are deleted once
    a full snapshot supersedes them. Only versions created by this instance are deleted, never those of a previous run.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    retained_versions: int | None = None
    _created: list[int] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if self.retained_versions is not None and self.retained_versions < 2:
            raise ValueError(
                "Retain at least 2 versions: a batch that is run again needs the one before it."
            )

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        success_markers = list_matching_paths(
            self.spark, self.folder, "version=*/_SUCCESS"
        )
        return sorted(
            int(marker.split("/")[-2].removeprefix("version="))
            for marker in success_markers
        )

    def upsert(self, changes_df: DataFrame, version: int | None = None) -> int:
        """Write ``changes_df`` as ``version`` (by default the next one). A retried batch overwrites its own rows."""
        committed_versions = self.versions()
        if version is None:
            version = max(committed_versions, default=-1) + 1
        if committed_versions and version < committed_versions[-1]:
            raise ValueError(
                f"{self.folder} is at version {committed_versions[-1]}, past {version}; did another job write it?"
            )
        prior_versions = [v for v in committed_versions if v < version]
        if prior_versions and version % FULL_VERSION_EVERY == 0:
            changes_df = self._newest(
                self._history(prior_versions).unionByName(
                    changes_df.withColumn("version", lit(version))
                )
            )
        is_new = not list_matching_paths(self.spark, self.folder, f"version={version}")
        changes_df.write.parquet(self._path(version), mode="overwrite")
        if is_new:
            self._created.append(version)
        if self.retained_versions:
            self._remove_superseded([*prior_versions, version])
        return version

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state as of version ``as_of``."""
        committed_versions = self.versions()
        versions = [v for v in committed_versions if as_of is None or v <= as_of]
        if not versions:
            raise FileNotFoundError(
                f"No complete version of a table is stored at {self.folder}."
            )
        if as_of is not None and versions[-1] < as_of < committed_versions[-1]:
            raise FileNotFoundError(
                f"Version {as_of} of the table at {self.folder} is not retained."
            )
        if versions[-1] % FULL_VERSION_EVERY == 0:
            return self.spark.read.parquet(self._path(versions[-1]))
        return self._newest(self._history(versions))

    def _remove_superseded(self, versions: Sequence[int]) -> None:
        min_required_version = _latest_snapshot_version(
            versions[: 1 - self.retained_versions]
        )
        while self._created and self._created[0] < min_required_version:
            expired_path = self.spark._jvm.org.apache.hadoop.fs.Path(
                self._path(self._created.pop(0))
            )
            expired_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(
                expired_path, True
            )

    def _history(self, versions: Sequence[int]) -> DataFrame:
        """Read the latest snapshot in ``versions`` and all later deltas, including the ``version`` partition column."""
        paths = [
            self._path(v) for v in versions if v >= _latest_snapshot_version(versions)
        ]
        return self.spark.read.option("basePath", self.folder).parquet(*paths)

    def _newest(self, history_df: DataFrame) -> DataFrame:
        columns = history_df.drop("version").columns
        latest_exprs = [
            max_by(name, "version").alias(name)
            for name in columns
            if name not in self.keys
        ]
        return history_df.groupBy(*self.keys).agg(*latest_exprs).select(*columns)

    def _path(self, version: int) -> str:
        return f"{self.folder}/version={version}"


def _latest_snapshot_version(versions: Sequence[int]) -> int:
    return max((v for v in versions if v % FULL_VERSION_EVERY == 0), default=0)
