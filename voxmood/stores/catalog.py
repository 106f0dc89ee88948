"""Catalog of immutable, versioned data assets, entities, feature sets and models."""

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, regexp_extract

from voxmood.functions.named_values import to_name_value_pairs, get_named_value
from voxmood.functions.times import timestamp_literal, utc_now
from voxmood.functions.versions import (
    VERSION_PATTERN,
    first_version,
    increment_version,
    parse_version,
)
from voxmood.operators.versions import ENTRY_KEY, first_free_versions
from voxmood.sources import files
from voxmood.sources.snapshots import Snapshot, SnapshotTable
from voxmood.sources.tables import SCHEMAS, save_table, create_small_dataframe

LATEST = "latest"

_SCHEMA = SCHEMAS["asset_catalog"]


class VersionExistsError(ValueError):
    """Raised when the same name and version is registered more than once."""


class AssetNotFoundError(LookupError):
    """Raised when the requested name or version is not in the catalog."""


@dataclass(frozen=True)
class Entry:
    """Catalog metadata for one version of a named asset."""

    kind: str
    name: str
    version: str
    path: str | None = None
    asset_type: str | None = None
    description: str | None = None
    stage: str | None = None
    index_columns: Sequence[Mapping[str, str]] | None = None
    entities: Sequence[str] | None = None
    tags: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def from_row(cls, row: Row) -> "Entry":
        values = row.asDict(recursive=True)
        del values["created_at"]
        tags = {tag["name"]: tag["value"] for tag in values.pop("tags") or () if tag}
        return cls(**values, tags=tags)


def job_tags(job_id: str | None) -> dict[str, str]:
    """Return the tags that ``Catalog.registered_by`` uses to find a job's entries."""
    return {} if job_id is None else {"job_id": job_id}


class Catalog:
    """Asset catalog that stores its metadata and published data under ``root``.

    Data is written to a new folder before its catalog row is committed. Readers locate data only
    through the catalog, so they never see a partially written version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.resolve_path(spark, root)
        self._table = SnapshotTable(spark, f"{root}/catalog", _SCHEMA)

    def entries(self, kind: str | None = None, name: str | None = None) -> DataFrame:
        """Return the catalog entries, optionally filtered by kind and name."""
        df = self._table.read()
        for column, value in {"kind": kind, "name": name}.items():
            if value is not None:
                df = df.where(col(column) == value)
        return df

    def adopt(self, entries_df: DataFrame) -> "Catalog":
        """Import missing entries from another catalog to continue its version history."""
        snapshot = self._table.snapshot()
        if snapshot.number:
            entries_df = entries_df.join(
                self._table.read(snapshot), list(ENTRY_KEY), "left_anti"
            )
        self._table.write(entries_df, snapshot)
        return self

    def register(self, *entries: Entry) -> None:
        """Register the entries atomically, failing if any of their versions already exists."""
        keys = [(entry.kind, entry.name, entry.version) for entry in entries]
        if len(set(keys)) < len(keys):
            raise VersionExistsError("two of the entries claim the same version")
        rows = (
            vars(entry) | {"tags": to_name_value_pairs(entry.tags)} for entry in entries
        )
        self.register_all(create_small_dataframe(self.spark, rows, _SCHEMA))

    def register_all(self, entries_df: DataFrame) -> None:
        """Atomically register a DataFrame of distinct versions. Catalog columns may be omitted."""

        def prepare_entries(snapshot: Snapshot) -> DataFrame:
            existing_df = self._table.read(snapshot)
            conflicts_df = existing_df.select(*ENTRY_KEY).join(
                entries_df, list(ENTRY_KEY), "left_semi"
            )
            if conflict := conflicts_df.first():
                raise VersionExistsError(
                    "{} {!r} already has version {}".format(*conflict)
                )
            aligned_df = existing_df.limit(0).unionByName(
                entries_df, allowMissingColumns=True
            )
            return aligned_df.withColumn("created_at", timestamp_literal(utc_now()))

        self._table.update(prepare_entries)

    def _newest(self, kind: str, name: str) -> DataFrame:
        parsed_version = parse_version(col("version"))
        valid_df = self.entries(kind, name).where(parsed_version.isNotNull())
        return valid_df.orderBy(parsed_version.desc(), desc("version")).limit(1)

    def resolve(self, kind: str, name: str, version: str = LATEST) -> Entry:
        """Return the entry for ``version``, defaulting to the numerically highest version."""
        if version == LATEST:
            row = self._newest(kind, name).first()
        else:
            row = self.entries(kind, name).where(col("version") == version).first()
        if row is None:
            raise AssetNotFoundError(
                f"there is no {kind} {name!r} with version {version}"
            )
        return Entry.from_row(row)

    def registered_by(self, job_id: str | None, kind: str, name: str) -> Entry | None:
        """Return the job's existing entry for ``name``, if any, so a restart can skip the work."""
        if job_id is None:
            return None
        row = (
            self.entries(kind, name)
            .where(get_named_value(col("tags"), "job_id") == job_id)
            .first()
        )
        return row and Entry.from_row(row)

    def next_version(self, kind: str, name: str) -> str:
        incremented_version = increment_version(col("kind"), col("version"))
        row = self._newest(kind, name).select(incremented_version).first()
        return row[0] if row else first_version(kind)

    def first_free_version(self, feature_set: str) -> str:
        row = first_free_versions(self.entries("feature_set", feature_set)).first()
        return row.free_version if row else first_version("feature_set")

    def claim_version(self, kind: str, name: str, version: str | None) -> str:
        """Return ``version`` after checking it is valid and unused, or the next version if None."""
        if version is None:
            return self.next_version(kind, name)
        if not re.fullmatch(VERSION_PATTERN, version):
            raise ValueError(f"{version!r} is not a version such as v1.0.0 or 1")
        if not self.entries(kind, name).where(col("version") == version).isEmpty():
            raise VersionExistsError(f"{kind} {name!r} already has version {version}")
        return version

    def new_folder(self, kind: str, name: str) -> str:
        """Return a unique folder path for a single attempt at writing an asset."""
        return f"{self.root}/{kind}/{re.sub(r'[^A-Za-z0-9]+', '-', name)}/{uuid.uuid4().hex}"

    def publish_version(
        self,
        df: DataFrame,
        name: str,
        version: str | None = None,
        description: str | None = None,
        tags: Mapping[str, Any] | None = None,
    ) -> Entry:
        """Write and register ``df`` as a data asset version, defaulting to the next version."""
        version = self.claim_version("data", name, version)
        path = f"{self.new_folder('data', name)}/version={version}"
        save_table(df, path)
        entry = Entry(
            "data", name, version, path, "uri_folder", description, tags=tags or {}
        )
        self.register(entry)
        return entry

    def publish_versions(
        self, df: DataFrame, name: str, descriptions: Mapping[str, str]
    ) -> None:
        """Publish multiple versions in one write and one commit, partitioned by ``version``.

        ``descriptions`` must map every version in ``df`` to its description.
        """
        if not descriptions:
            return
        folder = self.new_folder("data", name)
        save_table(df.hint("rebalance", "version"), folder, partition_by=["version"])
        self.register(
            *(
                Entry(
                    "data",
                    name,
                    version,
                    f"{folder}/version={version}",
                    "uri_folder",
                    description,
                )
                for version, description in descriptions.items()
            )
        )

    def read(self, entry: Entry) -> DataFrame:
        return self.spark.read.parquet(entry.path)

    def read_version(self, name: str, version: str = LATEST) -> DataFrame:
        """Read one version of a data asset."""
        return self.read(self.resolve("data", name, version))

    def read_all_versions(self, name: str) -> DataFrame:
        """Read all versions of a data asset in a single scan, adding a ``version`` column."""
        paths = [
            entry.path for entry in self.entries("data", name).select("path").collect()
        ]
        if not paths:
            raise AssetNotFoundError(f"there is no data {name!r}")
        version = regexp_extract("_metadata.file_path", r"/version=([^/]+)/[^/]+$", 1)
        return self.spark.read.parquet(*paths).withColumn("version", version)
