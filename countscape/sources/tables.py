"""Versioned Parquet tables with commit messages and a commit history.

Every write goes to a new folder under `data/`. It becomes visible only when a JSON commit record
under `history/` references it, so readers never see a failed or interrupted write, and earlier
versions stay readable. Nothing is ever deleted. A table supports one writer at a time.

Commit records reference folders, never files. An append adds a folder; an upsert rewrites the
whole table to a new one (copy-on-write), so every read is a plain scan.
"""

from __future__ import annotations

import json
import logging
import math
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, fields, replace
from datetime import datetime, timezone
from itertools import count
from posixpath import basename

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, StructType

from countscape.functions.names import quoted
from countscape.operators.joins import join_lookup
from countscape.session import materialize
from countscape.sources import catalog
from countscape.sources.storage import Storage

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024

MAX_FILTER_KEYS = 1000

# Keep row groups small: readers decode up to 4,096 rows at once, and a row can be a whole sample.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 10,
}

# Id lookups skip long-format row groups by dictionary, and packed samples by this Bloom filter.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#id": True,
    "parquet.bloom.filter.max.bytes": 4096,
}

HISTORY_SCHEMA = """
    version int, operation string, message string, committed_at timestamp_ntz,
    rows_written bigint, n_files bigint, n_bytes bigint, inputs map<string, bigint>
"""


@dataclass(frozen=True)
class Part:
    """A data folder with its file count and total size."""

    path: str
    n_files: int
    n_bytes: int


@dataclass(frozen=True, kw_only=True)
class Content:
    """Written data that a version can reference, with its schema as JSON.

    `added` lists the folders with rows new since the previous version; None for a full overwrite.
    """

    parts: list[Part]
    schema: str
    rows_written: int | None
    added: list[str] | None = None

    @property
    def paths(self) -> list[str]:
        return [part.path for part in self.parts]


@dataclass(frozen=True, kw_only=True)
class Version(Content):
    """A commit record in a table's history.

    `inputs` maps each source to the last table version or micro-batch id consumed from it.
    A restarted job uses it to skip work that is already committed.
    """

    version: int
    operation: str
    message: str | None
    committed_at: str
    n_files: int
    n_bytes: int
    inputs: dict[str, int]


class Table:
    """A versioned table in `folder`. With a `catalog_name`, each commit registers it for SQL."""

    def __init__(
        self, spark: SparkSession, folder: str, catalog_name: str | None = None
    ):
        self.spark = spark
        self.catalog_name = catalog_name
        self._storage = Storage(spark)
        self.folder = self._storage.qualify(folder)

    @property
    def name(self) -> str:
        return basename(self.folder)

    @property
    def source_name(self) -> str:
        """The LAYER/NAME key that identifies this table in the `inputs` of downstream tables."""
        return "/".join(self.folder.split("/")[-2:])

    def latest(self) -> Version | None:
        """Return the latest version, or None before the first commit."""

        # Versions are contiguous, so binary search avoids listing a stream's many commit records.
        def is_missing(number: int) -> bool:
            return not self._storage.exists(self._record_path(number))

        upper_bound = next(2**power for power in count() if is_missing(2**power - 1))
        n_versions = bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        return self._load(self._record_path(n_versions - 1)) if n_versions else None

    def version(self, number: int | None = None) -> Version:
        """Return the given version (the latest by default); raise `LookupError` if it is missing."""
        if number is None:
            version = self.latest()
        else:
            record_path = self._record_path(number)
            version = (
                self._load(record_path) if self._storage.exists(record_path) else None
            )
        if version is None:
            version_label = (
                "committed version" if number is None else f"version {number}"
            )
            raise LookupError(f"{self.folder} has no {version_label}")
        return version

    def consumed(self, source: str) -> int:
        """Return the last version or micro-batch id consumed from `source`, or -1 if none."""
        latest = self.latest()
        return latest.inputs.get(source, -1) if latest else -1

    def has_consumed(self, inputs: dict[str, int]) -> bool:
        """Return whether all these source versions or micro-batches have already been consumed."""
        return all(self.consumed(source) >= offset for source, offset in inputs.items())

    def read(self, version: int | None = None) -> DataFrame:
        return self._rows(self.version(version))

    def added_after(self, version: int) -> DataFrame | None:
        """Return the rows added after `version`, or None if the table has since been overwritten.

        Deletes made by `replace` are not reported.
        """
        latest = self.version()
        later_commits = [
            self.version(number) for number in range(version + 1, latest.version + 1)
        ]
        if any(commit.added is None for commit in later_commits):
            return None
        return self._scan(
            [path for commit in later_commits for path in commit.added], latest.schema
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching the single-column `keys_df`. Small key sets use filter pushdown."""
        keys_df, n_keys = materialize(keys_df.dropna().distinct())
        if n_keys > MAX_FILTER_KEYS:
            return join_lookup(self.read(), keys_df, keys_df.columns, "left_semi")
        return self.read().filter(
            col(*keys_df.columns).isin([key for (key,) in keys_df.collect()])
        )

    def history(self) -> DataFrame:
        return self.spark.read.schema(HISTORY_SCHEMA).json(f"{self.folder}/history")

    def new_data_folder(self) -> str:
        return f"{self.folder}/data/{uuid.uuid4().hex}"

    def describe(
        self, path: str, schema: StructType, n_rows: int | None = None
    ) -> Content:
        """Build a single-part `Content` for the data at `path`."""
        part = Part(self._storage.qualify(path), *self._storage.measure(path))
        return Content(parts=[part], schema=schema.json(), rows_written=n_rows)

    def stage(self, df: DataFrame) -> Content:
        """Write `df` to a new data folder that is invisible to readers until committed."""
        folder = self.new_data_folder()
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("n_rows"))
        has_arrays = any(isinstance(field.dataType, ArrayType) for field in df.schema)
        observed_df.write.options(
            **_ROW_GROUP_OPTIONS, **(_BLOOM_FILTER_OPTIONS if has_arrays else {})
        ).parquet(folder)
        return self.describe(folder, df.schema, observation.get["n_rows"])

    def commit(
        self,
        content: Content,
        operation: str,
        base: Version | None,
        message: str | None = None,
        inputs: dict[str, int] | None = None,
    ) -> Version:
        """Commit `content` as the version after `base`; fail on a concurrent write conflict."""
        now = (
            datetime.now(timezone.utc)
            .replace(tzinfo=None)
            .isoformat(timespec="microseconds")
        )
        version = Version(
            version=base.version + 1 if base else 0,
            operation=operation,
            message=message,
            committed_at=max(now, base.committed_at) if base else now,
            n_files=sum(part.n_files for part in content.parts),
            n_bytes=sum(part.n_bytes for part in content.parts),
            inputs={**(base.inputs if base else {}), **(inputs or {})},
            **{field.name: getattr(content, field.name) for field in fields(Content)},
        )
        self._storage.create_text(
            self._record_path(version.version), json.dumps(asdict(version))
        )
        log.info(
            "Committed %s version %d (%s)", self.source_name, version.version, operation
        )
        if self.catalog_name:
            self.register()
        return version

    def overwrite(
        self,
        df: DataFrame,
        message: str | None = None,
        inputs: dict[str, int] | None = None,
    ) -> Version:
        base = self.latest()
        return self.commit(self.stage(df), "overwrite", base, message, inputs)

    def adopt(
        self, path: str, schema: StructType, message: str | None = None
    ) -> Version:
        """Commit external Parquet data as the table's content without copying it."""
        return self.commit(self.describe(path, schema), "adopt", self.latest(), message)

    def append(
        self,
        df: DataFrame,
        message: str | None = None,
        inputs: dict[str, int] | None = None,
    ) -> Version:
        base = self.latest()
        if base is None:
            return self.commit(self.stage(df), "append", base, message, inputs)
        staged = self.stage(self._conform(df, base))
        return self.commit(
            _append_content(base, staged), "append", base, message, inputs
        )

    def upsert(
        self,
        df: DataFrame,
        key: str,
        message: str | None = None,
        inputs: dict[str, int] | None = None,
    ) -> Version:
        """Insert all rows of `df`, replacing existing rows that match on a non-null `key`."""
        base = self.latest()
        if base is None:
            return self.commit(self.stage(df), "upsert", base, message, inputs)
        staged = self.stage(self._conform(df, base))
        keys_df = self._rows(staged).select(key)
        return self.commit(
            self._swap(base, keys_df, staged), "upsert", base, message, inputs
        )

    def replace(
        self,
        keys_df: DataFrame,
        df: DataFrame,
        message: str | None = None,
        inputs: dict[str, int] | None = None,
    ) -> Version:
        """Delete the rows matching the single-column `keys_df` and insert `df` in one commit."""
        base = self.version()
        staged = self.stage(self._conform(df, base))
        return self.commit(
            self._swap(base, keys_df, staged), "replace", base, message, inputs
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> Version:
        """Compact folders whose files average at most half the target size, without a shuffle."""
        base = self.version()
        small_parts = [
            part
            for part in base.parts
            if part.n_bytes <= part.n_files * target_bytes / 2
        ]
        large_parts = [part for part in base.parts if part not in small_parts]
        n_files = max(
            1, math.ceil(sum(part.n_bytes for part in small_parts) / target_bytes)
        )
        content: Content = replace(base, rows_written=0)
        if sum(part.n_files for part in small_parts) > n_files:
            compacted = self.stage(
                self._rows(replace(base, parts=small_parts)).coalesce(n_files)
            )
            content = (
                _append_content(replace(base, parts=large_parts), compacted)
                if large_parts
                else compacted
            )
        return self.commit(replace(content, added=[]), "compact", base)

    def register(self) -> None:
        """Register the latest version under `catalog_name`. Needed in a session with a new catalog."""
        latest = self.version()
        if len(latest.parts) == 1:
            schema = _parse_schema(latest.schema)
            catalog.register_table(
                self.spark, self.catalog_name, latest.paths[0], schema
            )
        else:
            catalog.register_view(
                self.spark, self.catalog_name, _build_union_sql(latest)
            )

    def analyze(self) -> None:
        """Compute the catalog statistics that the optimizer uses to plan joins on this table."""
        catalog.analyze(self.spark, self.catalog_name)

    def _swap(self, base: Version, keys_df: DataFrame, staged: Content) -> Content:
        """Stage a rewrite of `base` that drops rows matching `keys_df` and adds the `staged` rows."""
        (key,) = keys_df.columns
        unmatched_df = join_lookup(
            self._rows(base), keys_df.distinct(), key, "left_anti"
        )
        return replace(
            self.stage(self._rows(staged).unionByName(unmatched_df)), added=staged.paths
        )

    def _rows(self, content: Content) -> DataFrame:
        return self._scan(content.paths, content.schema)

    def _conform(self, df: DataFrame, base: Version) -> DataFrame:
        schema = _parse_schema(base.schema)
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in schema
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"{self.folder} has columns {expected_dtypes}, not {dict(df.dtypes)}"
            )
        return df.select(*map(quoted, expected_dtypes))

    def _scan(self, paths: Sequence[str], schema: str) -> DataFrame:
        reader = self.spark.read.schema(_parse_schema(schema))
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _record_path(self, number: int) -> str:
        return f"{self.folder}/history/{number:010d}.json"

    def _load(self, record_path: str) -> Version:
        record = json.loads(self._storage.read_text(record_path))
        return Version(**record | {"parts": [Part(**part) for part in record["parts"]]})


def get_current_versions(sources: Iterable[Table]) -> dict[str, int]:
    """Return the current version of each source table, for use as a commit's `inputs`."""
    return {table.source_name: table.version().version for table in sources}


def _append_content(base: Version, staged: Content) -> Content:
    """Return the content of `base` with the `staged` parts appended."""
    parts = [*base.parts, *staged.parts]
    return replace(
        base, parts=parts, rows_written=staged.rows_written, added=staged.paths
    )


def _build_union_sql(content: Content) -> str:
    """Build the UNION ALL query for a view over multiple data folders."""
    columns = ", ".join(map(quoted, _parse_schema(content.schema).names))
    scans = (f"SELECT {columns} FROM parquet.{quoted(path)}" for path in content.paths)
    return " UNION ALL ".join(scans)


def _parse_schema(schema: str) -> StructType:
    return StructType.fromJson(json.loads(schema)).toNullable()
