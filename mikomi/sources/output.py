"""Versioned table storage in an output directory.

Each write goes to a new numbered directory, such as ``<root>/<table>/v000001``, and is committed
by a ``_SUCCESS`` marker. Readers use the latest committed version. A rerun therefore replaces a
table atomically, a failed write leaves the previous version in place, and old versions are never
deleted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mikomi.errors import MissingInputError
from mikomi.session import run_concurrently, new_scratch_path, spread
from mikomi.sources import folders

_SUCCESS_MARKER = "_SUCCESS"
_CHANGES = "-changes"
_MERGED_CHANGES = "-merged-changes"
_VERSION_PATTERN = re.compile(rf"v([0-9]+)({_CHANGES}|{_MERGED_CHANGES})?")

# Standard UTF-8 CSV: embedded quotes are doubled and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a null marker that never occurs so that quoted empty strings are not read as null.
_CSV_READ_OPTIONS = {
    "nullValue": "\0",
    "multiLine": True,
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.csv",
}


@dataclass(frozen=True)
class Output:
    """A directory of named, versioned tables."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Output:
        """Create a store at a new path under the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, purpose))

    def has(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return any(self.versions(name))

    def versions(self, name: str) -> Iterator[str]:
        """Yield the paths of the table's committed versions, newest first."""
        for _, path in sorted(self._started(name), reverse=True):
            if folders.exists(self.spark, f"{path}/{_SUCCESS_MARKER}"):
                yield path

    def current(self, name: str) -> str:
        """Return the path of the table's latest committed version."""
        path = next(self.versions(name), None)
        if path is None:
            raise MissingInputError(
                f"{self.root}/{name}", "Run the job that publishes it first."
            )
        return path

    @contextmanager
    def new_version(self, name: str, suffix: str = "") -> Iterator[str]:
        """Yield the path for a new version and commit it if the block exits without an error."""
        next_version = (
            max((version for version, _ in self._started(name)), default=0) + 1
        )
        path = f"{self.root}/{name}/v{next_version:06d}{suffix}"
        yield path
        folders.touch(self.spark, f"{path}/{_SUCCESS_MARKER}")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back, which also truncates its lineage."""
        with self.new_version(name) as path:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table written by :meth:`write`."""
        return self.spark.read.parquet(self.current(name))

    def read_parts(self, name: str, schema: StructType) -> DataFrame:
        """Read the latest version of every ``<name>/<part>`` table into one DataFrame."""
        parts = folders.list_dir(self.spark, f"{self.root}/{name}")
        latest_paths = (next(self.versions(f"{name}/{part}"), None) for part in parts)
        return self.spark.read.schema(schema).parquet(*filter(None, latest_paths))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as CSV files with a header."""
        with self.new_version(name) as path:
            df.write.options(**_CSV_OPTIONS).csv(path)

    def read_csv(self, name: str, schema: str) -> DataFrame:
        """Read all CSV files in the table's latest version, applying ``schema`` by position."""
        reader = self.spark.read.schema(schema).options(
            **_CSV_OPTIONS, **_CSV_READ_OPTIONS
        )
        return reader.csv(self.current(name))

    def write_csv_per_key(
        self, name: str, df: DataFrame, key_col: str, sort_col: str
    ) -> None:
        """Write one CSV file per ``key_col`` value, sorted by ``sort_col``, omitting both columns.

        Files are partitioned as ``files/series=<label>``. Labels are sanitized for the file system,
        so a Parquet ``index`` maps them to the original keys. Use for coarse keys with few rows.
        """
        labelled_df = df.withColumn(
            "series", _partition_label(self.spark, F.col(key_col))
        )
        sorted_df = spread(labelled_df, "series").sortWithinPartitions(
            "series", sort_col
        )
        csv_writer = (
            sorted_df.drop(key_col, sort_col)
            .write.partitionBy("series")
            .options(**_CSV_OPTIONS)
        )
        index_writer = labelled_df.select("series", key_col).distinct().write
        with self.new_version(name) as path:
            writes = [
                lambda: csv_writer.csv(f"{path}/files"),
                lambda: index_writer.parquet(f"{path}/index"),
            ]
            run_concurrently(self.spark, writes)

    def read_csv_per_key(self, name: str, schema: str) -> DataFrame:
        """Read the output of :meth:`write_csv_per_key`, restoring each row's original key."""
        partition_dir = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
        index_df = self.spark.read.parquet(f"{self.current(name)}/index")
        keys_df = index_df.withColumn("series", F.substring_index("series", "_", -1))
        csv_df = self.read_csv(name, schema).withColumn(
            "series", F.substring_index(partition_dir, "_", -1)
        )
        return keys_df.join(csv_df, "series").drop("series")

    def _started(self, name: str) -> list[tuple[int, str]]:
        table_dir = f"{self.root}/{name}"
        matches = map(
            _VERSION_PATTERN.fullmatch, folders.list_dir(self.spark, table_dir)
        )
        return [
            (int(match[1]), f"{table_dir}/{match[0]}") for match in matches if match
        ]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table with one row per key and support for upserts.

    An upsert writes only the changed rows as a delta version, which readers merge with the latest
    full snapshot. Upserts are idempotent. To keep reads cheap, deltas are compacted into one once
    there are ``max_changes`` of them. Compaction rewrites the snapshot only if the deltas have
    reached a quarter of its size.

    A ``sorted`` table is range-partitioned by key across its files, so a filter on the first key
    column can skip irrelevant files.
    """

    output: Output
    name: str
    keys: Sequence[str]
    schema: StructType | str
    max_changes: int = 16
    sorted: bool = False

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.output.has(self.name)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new full snapshot and read it back."""
        return self.output.write(self.name, self._arranged(df))

    def upsert(self, changes_df: DataFrame) -> DataFrame:
        """Insert or replace one row per key, and return ``changes_df`` read back from storage.

        Extra columns, such as a change reason, are allowed but do not become part of the table.
        """
        with self.output.new_version(
            self.name, _CHANGES if self.exists() else ""
        ) as path:
            self._arranged(changes_df).write.parquet(path)
        self._compact()
        return self.output.spark.read.schema(changes_df.schema).parquet(path)

    def read(self) -> DataFrame:
        """Read the table's current state. Later writes do not affect the returned DataFrame."""
        if not (version_paths := self._live_versions()):
            return self.output.spark.read.schema(self.schema).parquet()
        *delta_dfs, snapshot_df = map(self._open, version_paths)
        if not delta_dfs:
            return snapshot_df
        changed_keys_df = reduce(DataFrame.unionByName, delta_dfs).select(*self.keys)
        unchanged_df = snapshot_df.join(changed_keys_df, list(self.keys), "left_anti")
        return self._newest(delta_dfs).unionByName(unchanged_df)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.orderBy(*self.keys) if self.sorted else df

    def _open(self, version_path: str) -> DataFrame:
        return self.output.spark.read.schema(self.schema).parquet(version_path)

    def _newest(self, delta_dfs: list[DataFrame]) -> DataFrame:
        ranked_dfs = (
            df.withColumn("_age", F.lit(age)) for age, df in enumerate(delta_dfs)
        )
        return (
            reduce(DataFrame.unionByName, ranked_dfs)
            .withColumn("_newest", F.min("_age").over(Window.partitionBy(*self.keys)))
            .filter(F.col("_age") == F.col("_newest"))
            .drop("_age", "_newest")
        )

    def _compact(self) -> None:
        *delta_paths, snapshot_path = self._live_versions()
        if len(delta_paths) < self.max_changes:
            return
        get_size = partial(folders.size, self.output.spark)
        if 4 * sum(map(get_size, delta_paths)) >= get_size(snapshot_path):
            self.replace(self.read())
            return
        merged_df = self._arranged(self._newest(list(map(self._open, delta_paths))))
        with self.output.new_version(self.name, _MERGED_CHANGES) as path:
            merged_df.write.parquet(path)

    def _live_versions(self) -> list[str]:
        """Return the paths of deltas not yet superseded, newest first, then the latest snapshot."""
        delta_paths = []
        for path in self.output.versions(self.name):
            if not path.endswith(_CHANGES):
                return [*delta_paths, path]
            if not delta_paths or not delta_paths[-1].endswith(_MERGED_CHANGES):
                delta_paths.append(path)
        return delta_paths


def _partition_label(spark: SparkSession, key_col: Column) -> Column:
    """Build a readable label, with a hash to distinguish keys differing in case or punctuation."""
    unsafe_pattern = (
        r"[^\p{L}\p{N}]+" if folders.supports_unicode_paths(spark) else "[^A-Za-z0-9]+"
    )
    sanitized_key = F.substring(F.regexp_replace(key_col, unsafe_pattern, "_"), 1, 40)
    return F.concat(sanitized_key, F.lit("_"), F.substring(F.sha2(key_col, 256), 1, 20))
