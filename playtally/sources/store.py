"""A versioned table store with atomic multi-table commits, backed by manifest files.

Overwriting a table in place deletes the old data before the new data is complete, and cannot keep
multiple tables consistent with their progress metadata. Instead, each run writes to its own
directory and then commits a numbered manifest that lists the current directories::

    root/_manifests/00000002.json
    root/v00000002-5f1c9a7e/daily/part-00000-....json

Readers use the latest manifest, so uncommitted writes are never visible. This module never deletes
data; ``superseded`` lists the paths that a retention job can remove. A store supports only one
writer at a time.
"""

import json
import re
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.errors import PlaytallyError, CorruptManifestError
from playtally.session import run_concurrently
from playtally.sources import files

_MANIFEST_NAME = re.compile(r"(\d{8})\.json")
_VERSION_NAME = re.compile(r"v(\d{8})-[0-9a-f]{8}")


def _partition_value(folder: str) -> str:
    """Return the value of a ``column=value`` path, or an empty string if it is unpartitioned."""
    return folder.partition("=")[2]


class TableStore:
    """The latest committed tables under ``root``, plus this instance's uncommitted writes.

    ``notes`` is a small JSON metadata record committed with the tables, such as the shards merged
    so far. If ``disposable`` is set, a corrupt manifest is treated as an empty store instead of
    raising an error, which is useful for caches.
    """

    def __init__(self, spark: SparkSession, root: str, *, disposable: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.notes: dict = {}
        self._tables: dict[str, dict] = {}
        self._start_after(max(self._committed(), default=0))
        if self.version:
            manifest_path = self.manifest_location(self.version)
            try:
                manifest = json.loads(files.read_text(spark, manifest_path))
                self.notes = dict(manifest["notes"])
                self._tables = dict(manifest["tables"])
            except (Py4JJavaError, ValueError, KeyError, TypeError) as error:
                if not disposable:
                    raise CorruptManifestError(
                        f"Cannot read the manifest {manifest_path}"
                    ) from error

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        """The table names, sorted."""
        return sorted(self._tables)

    def manifest_location(self, version: int) -> str:
        """Return the manifest path for ``version``."""
        return f"{self.root}/_manifests/{version:08d}.json"

    def locations(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a table's data directories, for tools that read the files directly."""
        return [
            f"{self.root}/{folder}"
            for folder in self._tables[name]["folders"]
            if partitions is None or _partition_value(folder) in partitions
        ]

    def folder_counts(self, name: str) -> Counter[str]:
        """Return the number of directories in each partition of a table."""
        return Counter(map(_partition_value, self._folders(name)))

    def new_partitions(self, name: str) -> list[str]:
        """Return the partitions of a table that were written to since the last commit."""
        return [
            _partition_value(path)
            for path in self._folders(name)
            if path.startswith(self._draft)
        ]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table with its stored schema, limiting file listing to ``partitions`` if given."""
        if name not in self:
            raise PlaytallyError(f"There is no table {name!r} under {self.root}")
        metadata = self._tables[name]
        paths = self.locations(name, partitions)
        schema = StructType.fromJson(metadata["schema"])
        if not paths:
            return self.spark.read.schema(schema).parquet()
        reader = self.spark.read.format(metadata["format"]).schema(schema)
        if not metadata["partition_by"]:
            return reader.load(paths)
        df = reader.load(paths, basePath=self.root, ignoreInvalidPartitionPaths=True)
        # Spark reads an empty partition value back as null.
        return df.fillna("", subset=metadata["partition_by"]).select(schema.names)

    def write(
        self,
        tables: Mapping[str, DataFrame],
        file_format: str = "parquet",
        folders_by: Sequence[str] = (),
    ) -> None:
        """Overwrite entire tables, optionally partitioned by the ``folders_by`` columns."""
        self._save(tables, file_format, folders_by)
        for name, df in tables.items():
            self._register(name, df, [f"{self._draft}/{name}"], file_format)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a Parquet table and return them, read back from storage."""
        self._save({name: df})
        self._register(name, df, [*self._folders(name), f"{self._draft}/{name}"])
        return self.spark.read.schema(df.schema).parquet(self.locations(name)[-1])

    def append_partitions(
        self, name: str, df: DataFrame, column: str, replacing: Collection[str] = ()
    ) -> None:
        """Append to a table partitioned by ``column``, which holds plain strings such as dates.

        Existing rows in the ``replacing`` partitions are dropped, even if no new rows replace them.
        """
        self._save({name: df}, folders_by=[column])
        retained_paths = [
            path
            for path in self._folders(name)
            if _partition_value(path) not in replacing
        ]
        new_paths = [
            f"{self._draft}/{name}/{child}"
            for child in self._draft_partitions(name, column)
        ]
        self._register(name, df, retained_paths + new_paths, partition_by=column)

    def replace_partitions(self, tables: Mapping[str, DataFrame], column: str) -> None:
        """Overwrite partitions of Parquet tables partitioned by a non-null string ``column``.

        A partition present in any of the new tables is overwritten in all of them. For example,
        reloading a shard that no longer has rejected rows also clears its old rejected rows.
        """
        self._save(tables, folders_by=[column])
        written_partitions = {
            name: self._draft_partitions(name, column) for name in tables
        }
        replaced_partitions = set().union(*written_partitions.values())
        for name, df in tables.items():
            retained_paths = [
                path
                for path in self._folders(name)
                if path.rpartition("/")[2] not in replaced_partitions
            ]
            new_paths = [
                f"{self._draft}/{name}/{child}" for child in written_partitions[name]
            ]
            self._register(name, df, retained_paths + new_paths, partition_by=column)

    def keep_only(self, names: Collection[str]) -> None:
        """Exclude all tables except ``names`` from the next commit."""
        self._tables = {
            name: metadata for name, metadata in self._tables.items() if name in names
        }

    def commit(self, **notes: object) -> None:
        """Commit this instance's pending writes, along with ``notes`` and a commit timestamp."""
        self.notes.update(notes, committed_at=datetime.now(UTC).isoformat())
        manifest = {"notes": self.notes, "tables": self._tables}
        manifest_path = self.manifest_location(self.version + 1)
        files.create_text(self.spark, manifest_path, json.dumps(manifest))
        self._start_after(self.version + 1)

    def unused_folders(self, drafts: bool = True) -> list[str]:
        """Return unreferenced directories, including the next version's if ``drafts`` is set."""
        referenced_paths = {
            path for name in self._tables for path in self.locations(name)
        }

        def find_unreferenced(folder: str) -> list[str]:
            if not any(path.startswith(f"{folder}/") for path in referenced_paths):
                return [] if folder in referenced_paths else [folder]
            names = (
                name
                for name in files.list_names(self.spark, folder)
                if name != "_SUCCESS"
            )
            return [
                path for name in names for path in find_unreferenced(f"{folder}/{name}")
            ]

        matches = map(_VERSION_NAME.fullmatch, files.list_names(self.spark, self.root))
        version_dirs = (
            match[0]
            for match in matches
            if match and (drafts or int(match[1]) <= self.version)
        )
        return [
            path
            for name in version_dirs
            for path in find_unreferenced(f"{self.root}/{name}")
        ]

    def superseded(self) -> list[str]:
        """Return the obsolete directories and manifests left by earlier or aborted runs."""
        manifest_paths = [
            self.manifest_location(n) for n in self._committed() if n < self.version
        ]
        return self.unused_folders(drafts=False) + manifest_paths

    def _committed(self) -> list[int]:
        names = files.list_names(self.spark, f"{self.root}/_manifests")
        return [
            int(match[1]) for match in map(_MANIFEST_NAME.fullmatch, names) if match
        ]

    def _start_after(self, version: int) -> None:
        self.version = version
        self._draft = f"v{version + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _draft_location(self, name: str) -> str:
        return f"{self.root}/{self._draft}/{name}"

    def _draft_partitions(self, name: str, column: str) -> list[str]:
        children = files.list_names(self.spark, self._draft_location(name))
        return [child for child in children if child.startswith(f"{column}=")]

    def _folders(self, name: str) -> list[str]:
        return self._tables[name]["folders"] if name in self else []

    def _save(
        self,
        tables: Mapping[str, DataFrame],
        file_format: str = "parquet",
        folders_by: Sequence[str] = (),
    ) -> None:
        def write_table(name: str) -> None:
            writer = (
                tables[name]
                .write.option("ignoreNullFields", False)
                .partitionBy(*folders_by)
            )
            writer.save(self._draft_location(name), file_format)

        run_concurrently(self.spark, [partial(write_table, name) for name in tables])

    def _register(
        self,
        name: str,
        df: DataFrame,
        folders: list[str],
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> None:
        self._tables[name] = {
            "folders": folders,
            "format": file_format,
            "partition_by": partition_by,
            "schema": df.schema.toNullable().jsonValue(),
        }


def replace_table(root: str, name: str, df: DataFrame) -> DataFrame:
    """Overwrite one Parquet table under ``root`` and return it, read back from storage."""
    store = TableStore(df.sparkSession, root)
    store.write({name: df})
    store.commit()
    return store.read(name)
