"""Versioned tables with atomic commits, following the write-audit-publish pattern.

Spark cannot merge into Parquet or swap a directory atomically, so data files are immutable.
Each write goes to a new subdirectory, and publishing adds a small manifest listing the paths in
that version. Readers use the latest manifest. A table supports only one writer at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.operators import merge
from tillstar.operators.dedupe import deduplicate, require_unique
from tillstar.operators.joins import matching, union_all
from tillstar.operators.pruning import build_key_filter
from tillstar.sources.files import Folder, ManagedFolder
from tillstar.sources.scratch import materialized

_VERSIONS_DIR = "_versions"
# Every change writes new files and old ones are retained, so use a high-compression codec.
_WRITE_OPTIONS = {"parquet": {"compression": "zstd"}}


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: StructType = field(default_factory=StructType)
    paths: Sequence[str] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)


class StoredTable:
    """A directory-backed table. Writes return a ``Draft`` that is invisible until published."""

    def __init__(
        self, spark: SparkSession, location: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._file_format = file_format

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.folder.has(_version_file(1))

    def create(self, schema: StructType, **properties: Any) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(_Version(1, schema), properties)

    def version(self) -> int:
        """Return the latest version, or 0. Uses exponential search to avoid a directory listing."""

        def is_missing(version_number: int) -> bool:
            return not self.folder.has(_version_file(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read a snapshot of the latest or given version. Later writes do not affect it."""
        return self._read(self._existing(version_number))

    def select_statement(self, version_number: int | None = None) -> str:
        """Return a Spark SQL query equivalent to ``read`` that does not require this library."""
        version = self._existing(version_number)
        if not version.paths:
            null_columns = (
                f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
                for column in version.schema
            )
            return f"SELECT {', '.join(null_columns)} WHERE false"
        path_glob = self.folder.path_of("{" + ",".join(version.paths) + "}")
        return f"SELECT * FROM {self._file_format}.`{path_glob}`"

    def properties(self) -> Mapping[str, Any]:
        """Return the table properties of the latest version."""
        return self._latest().properties

    def replace(self, df: DataFrame) -> Draft:
        """Stage a full overwrite of the table."""
        return self._draft(self._latest(), [], df)

    def append(self, df: DataFrame) -> Draft:
        """Stage an append without rewriting existing rows, creating the table if needed."""
        base = self._latest()
        if not base.number:
            return self.replace(df)
        return self._draft(base, base.paths, _align_to_schema(df, base.schema))

    def rewrite(
        self,
        keys: DataFrame | Sequence[DataFrame],
        transform: Callable[[DataFrame], DataFrame],
    ) -> Draft:
        """Stage a copy-on-write update, applying ``transform`` to files containing any of the keys.

        Multiple key DataFrames may use different columns. The file lookup scans only those columns,
        in row groups that may contain the keys. Other files are reused, so write volume scales with
        the size of the change rather than the size of the table.
        """
        base = self._existing()
        file_col = F.substring_index("_metadata.file_path", "/", -2).alias("_file")

        def find_matching_files(keys_df: DataFrame) -> DataFrame:
            target_df = (
                self._read(base)
                .select(*keys_df.columns, file_col)
                .filter(build_key_filter(keys_df))
            )
            return matching(target_df, keys_df).select("_file")

        files_df = union_all(
            map(find_matching_files, [keys] if isinstance(keys, DataFrame) else keys)
        )
        affected_files = {row[0] for row in files_df.distinct().collect()}
        updated_df = transform(
            self._read(_Version(schema=base.schema, paths=sorted(affected_files)))
        )
        return self._draft(
            base,
            self._without(base.paths, affected_files),
            _align_to_schema(updated_df, base.schema),
        )

    def upsert(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        update_columns: Sequence[str] | None = None,
        add_columns: Sequence[str] = (),
        order: str | None = None,
    ) -> Draft:
        """Stage an upsert with ``merge.upsert`` semantics, creating the table if needed.

        The source is deduplicated by key, keeping the row with the highest ``order`` value. Without
        ``order``, duplicate keys raise ``ValueError``, so no key is ever stored twice.
        """
        merge.require_columns(source_df, [*keys, *([order] if order else [])])
        with materialized(
            deduplicate(source_df, keys, order) if order else source_df
        ) as updates_df:
            if not order:
                require_unique(updates_df, keys)
            if not self.exists():
                return self.replace(updates_df.repartitionByRange(*keys))
            return self.rewrite(
                updates_df.select(*keys),
                lambda target_df: merge.upsert(
                    target_df, updates_df, keys, update_columns, add_columns
                ),
            )

    def resume(self, record: Mapping[str, Any]) -> Draft | None:
        """Restore a draft from ``Draft.record`` output. The draft may already be published.

        Return ``None`` if the table has changed in any other way or staged files are missing.
        """
        schema = StructType.fromJson(record["schema"])
        version = _Version(record["number"], schema, record["paths"], self.properties())
        draft = Draft(self, version, None)
        is_current = self.version() == version.number - 1 or draft.is_published()
        return draft if is_current and draft.record() == record else None

    def unused_paths(self, retained_versions: Iterable[int] = ()) -> list[str]:
        """List paths not used by the latest or retained versions, for a retention job to delete."""
        used_paths = {
            path
            for number in (None, *retained_versions)
            for path in self._existing(number).paths
        }
        partially_used_dirs = {
            path.partition("/")[0] for path in used_paths if "/" in path
        } - used_paths
        existing_paths = self._expand(self.folder.names(), partially_used_dirs)
        return [
            self.folder.path_of(path)
            for path in existing_paths
            if path not in used_paths
        ]

    def _latest(self) -> _Version:
        return self._existing() if self.exists() else _Version()

    def _existing(self, version_number: int | None = None) -> _Version:
        version_number = version_number or self.version()
        if not version_number:
            raise FileNotFoundError(self.folder.path)
        manifest = self.folder.read_json(_version_file(version_number))
        return _Version(
            **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )

    def _read(self, version: _Version) -> DataFrame:
        reader = self.spark.read.format(self._file_format).schema(version.schema)
        return reader.load([self.folder.path_of(path) for path in version.paths])

    def _expand(self, paths: Sequence[str], subdirs: set[str]) -> list[str]:
        """Return the paths with the given subdirectories expanded into individual files."""
        files = [
            f"{name}/{file}"
            for name in sorted(subdirs)
            for file in self.folder.names(name)
        ]
        return [path for path in paths if path not in subdirs] + files

    def _without(self, paths: Sequence[str], excluded_files: set[str]) -> list[str]:
        subdirs = {file.partition("/")[0] for file in excluded_files}.intersection(
            paths
        )
        return [
            path for path in self._expand(paths, subdirs) if path not in excluded_files
        ]

    def _draft(
        self, base: _Version, retained_paths: Sequence[str], df: DataFrame
    ) -> Draft:
        data_dir = ManagedFolder(self.folder, "data")
        options = _WRITE_OPTIONS.get(self._file_format, {})
        df.write.format(self._file_format).save(data_dir.path, **options)
        version = _Version(
            base.number + 1,
            df.schema,
            [*retained_paths, data_dir.name],
            base.properties,
        )
        return Draft(self, version, data_dir)

    def _publish(self, version: _Version, properties: Mapping[str, Any]) -> None:
        manifest = {
            "number": version.number,
            "schema": version.schema.jsonValue(),
            "paths": list(version.paths),
            "properties": {**version.properties, **properties},
        }
        self.folder.create_json(_version_file(version.number), manifest)


@dataclass(frozen=True)
class Draft:
    """A staged table version that is fully written but not yet visible to readers."""

    _table: StoredTable
    _version: _Version
    _written: ManagedFolder | None

    @property
    def version(self) -> int:
        """The table's version number once this draft is published."""
        return self._version.number

    def read(self) -> DataFrame:
        """Read the full table as it would be after publishing."""
        return self._table._read(self._version)

    def read_written(self) -> DataFrame:
        """Read only the files written by this draft, excluding those reused from its base."""
        new_paths = self._version.paths[-1:]
        return self._table._read(_Version(schema=self._version.schema, paths=new_paths))

    def record(self) -> dict[str, Any]:
        """Serialize the draft so another process can restore it with ``StoredTable.resume``."""
        return {
            "number": self.version,
            "schema": self._version.schema.jsonValue(),
            "paths": list(self._version.paths),
            "files_written": len(self._table.folder.names(self._version.paths[-1])),
        }

    def is_published(self) -> bool:
        """Return whether this draft is the table's latest version."""
        latest = self._table._latest()
        return (latest.number, latest.paths) == (self.version, self._version.paths)

    def publish(self, **properties: Any) -> None:
        """Commit the draft. Fails if the table has changed since the draft was staged."""
        self._table._publish(self._version, properties)

    def discard(self) -> None:
        """Delete the staged files of an abandoned draft. This is a no-op for resumed drafts."""
        if self._written:
            self._written.remove()


def _version_file(version_number: int) -> str:
    return f"{_VERSIONS_DIR}/{version_number:012d}.json"


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns in schema order and check their types, which must match across all files."""
    aligned_df = df.select(*schema.names)
    if aligned_df.schema.simpleString() != schema.simpleString():
        raise ValueError(
            f"expected {schema.simpleString()}, got {aligned_df.schema.simpleString()}"
        )
    return aligned_df
