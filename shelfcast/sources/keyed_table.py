"""Upserts into plain Parquet, which does not support ``MERGE``.

Data files are immutable. Each write adds new files and then publishes a numbered commit listing
all active files, so readers always see a consistent snapshot.

Upserts are merge-on-read: a merge writes only its changes, and readers apply them by broadcasting
the changed keys. Once those keys exceed the broadcast limit, the changes are compacted, rewriting
only the affected files. Reads therefore never shuffle the base rows, and compaction shuffles only
those that may have a changed key. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, xxhash64

from shelfcast.functions.columns import all_not_null, expr_map, aliased_exprs
from shelfcast.operators.joins import (
    ROW_BYTES_EXPR,
    get_broadcast_limit,
    join_lookup,
    split_by_bloom_filter,
)
from shelfcast.sources import files

_BUCKET = "_bucket"
# Row group size limits scan parallelism, since a row group cannot be split across tasks.
_ROW_GROUP_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class _Commit:
    """Metadata for one table snapshot. Paths are relative to the table folder."""

    number: int
    schema: str
    buckets: int
    data_files: Sequence[str] = ()
    # Uncompacted change sets, the size of their keys, and the latest merge's change set.
    changes: Sequence[str] = ()
    key_bytes: int = 0
    merged: str | None = None
    notes: Mapping[str, object] = field(default_factory=dict)


class KeyedTable:
    """A table that supports upserts by key. Keys may be non-unique or null.

    If ``bucket_by`` (a subset of the keys) is set, rows are hash-bucketed on those columns, so
    selective lookups read only a few files. A new table has one bucket per shuffle partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
        merges_per_rewrite: int = 16,
    ) -> None:
        self.keys = tuple(keys)
        self.path = files.join_path(folder, name)
        self._spark = spark
        self._bucket_by = tuple(bucket_by)
        self._merges_per_rewrite = merges_per_rewrite

    def version(self) -> int:
        """Return the latest commit number, or -1 if there are no commits.

        Commit numbers are contiguous, so no directory listing is needed.
        """
        number, step = -1, 1
        while step:
            if files.exists(self._spark, self._commit_path(number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        return number

    def exists(self, before: int | None = None) -> bool:
        """Return whether any commit exists, optionally only those numbered below ``before``."""
        return before != 0 and files.exists(self._spark, self._commit_path(0))

    def notes(self) -> Mapping[str, object]:
        """Return the writer-supplied metadata from the latest commit."""
        return self._last().notes

    def annotate(self, **notes: object) -> None:
        """Record ``notes`` in a metadata-only commit."""
        commit = self._last()
        self._publish(
            replace(commit, number=commit.number + 1, notes={**commit.notes, **notes})
        )

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding commit number ``before``.

        Later writes do not affect the result. Passing ``near`` enables bucket pruning: only rows
        matching its ``bucket_by`` values are guaranteed to be returned.
        """
        commit = self._last(before)
        base_df = self._scan(commit.schema, self._files_near(commit, near))
        if not commit.changes:
            return base_df
        changed_keys_df = broadcast(
            self._changes(commit, commit.changes).select(*self.keys)
        )
        unchanged_df = self._join_on_keys(base_df, changed_keys_df, "left_anti")
        return unchanged_df.unionByName(self._latest_rows(commit))

    def replace(
        self,
        df: DataFrame,
        check: Callable[[DataFrame], object] | None = None,
        **notes: object,
    ) -> None:
        """Overwrite the table with ``df``, aborting if ``check`` raises on the written rows."""
        self._add(self._blank(self.version() + 1, df), df, check, notes)

    def append(
        self,
        df: DataFrame,
        check: Callable[[DataFrame], object] | None = None,
        **notes: object,
    ) -> None:
        """Append ``df`` without deduplicating, aborting if ``check`` raises on the written rows."""
        commit = self._folded(self._last())
        self._add(replace(commit, number=commit.number + 1), df, check, notes)

    def merge(
        self,
        df: DataFrame,
        deletes_df: DataFrame | None = None,
        commit: int | None = None,
    ) -> DataFrame:
        """Delete existing rows whose keys appear in ``df`` or ``deletes_df``, then insert ``df``.

        Streaming jobs pass their batch ID as ``commit`` to make batch replays idempotent.
        Returns ``df`` read back from the commit, so callers can reuse it without recomputation.
        """
        number = self.version() + 1
        if commit is not None and commit < number:
            # Spark expects every micro-batch of a stateful stream to be fully consumed.
            df.write.format("noop").save(mode="append")
            existing_commit = self._load(commit)
            return _added_rows(self._changes(existing_commit, [existing_commit.merged]))
        if commit not in (None, number):
            raise ValueError(
                f"{self.path} has missed the commits from {number} to {commit - 1}"
            )

        snapshot = (
            replace(self._last(), number=number) if number else self._blank(0, df)
        )
        changes_df = df.withColumns(expr_map(_removed="false"))
        if deletes_df is not None and number:
            tombstones_df = deletes_df.selectExpr(*self.keys, "true AS _removed")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        name = _unique_folder_name(number, "changes")
        changes_df.withColumn("_commit", lit(number).cast("long")).write.parquet(
            self._inside(name)
        )
        written_df = self._changes(snapshot, [name])

        key_bytes = (
            written_df.select(*self.keys)
            .selectExpr(f"sum({ROW_BYTES_EXPR})")
            .first()[0]
            or 0
        )
        snapshot = replace(
            snapshot,
            changes=[*snapshot.changes, name],
            key_bytes=snapshot.key_bytes + key_bytes,
            merged=name,
        )
        exceeds_merge_limit = len(snapshot.changes) > self._merges_per_rewrite
        if exceeds_merge_limit or snapshot.key_bytes > get_broadcast_limit(self._spark):
            snapshot = self._folded(snapshot)
        self._publish(snapshot)
        return _added_rows(written_df)

    def superseded(self) -> list[str]:
        """List folders not needed by new reads or batch replays, which can be vacuumed later."""
        version = self.version()
        recent_commits = [
            self._load(number) for number in (version - 1, version) if number >= 0
        ]
        paths = [
            path
            for c in recent_commits
            for path in (*c.data_files, *c.changes, c.merged or "")
        ]
        referenced_names = {path.partition("/")[0] for path in paths}
        names = (
            path.rpartition("/")[2]
            for path in files.find(self._spark, self.path, "[0-9]*")
        )
        older_names = (name for name in names if int(name.partition("-")[0]) < version)
        return [
            self._inside(name) for name in older_names if name not in referenced_names
        ]

    def _add(
        self, commit: _Commit, df: DataFrame, check: Callable | None, notes: dict
    ) -> None:
        new_files = self._write_files(commit, df)
        if check:
            check(self._scan(commit.schema, new_files))
        data_files = [*commit.data_files, *new_files]
        self._publish(
            replace(commit, data_files=data_files, notes={**commit.notes, **notes})
        )

    def _folded(self, commit: _Commit) -> _Commit:
        """Compact pending changes, rewriting only affected files, and return the updated commit."""
        if not commit.changes:
            return commit
        changed_keys_df = self._changes(commit, commit.changes).select(*self.keys)
        affected_files, df = self._files_near(
            commit, changed_keys_df
        ), self._latest_rows(commit)
        if affected_files and not self._bucket_by:
            base_keys_df = self._scan(commit.schema, affected_files).select(
                *self.keys, "_metadata.file_name"
            )
            matched_files_df = (
                self._filter_by_keys(base_keys_df, changed_keys_df, "left_semi")
                .select("file_name")
                .distinct()
            )
            file_names = {name for (name,) in matched_files_df.collect()}
            affected_files = [
                path for path in affected_files if path.rpartition("/")[2] in file_names
            ]
        if affected_files and not self._bucket_by:
            # Sort new rows so each file covers a narrow key range and the next compaction can skip
            # most files. Base rows are copied in their existing order.
            df = df.orderBy(*self.keys, xxhash64(*_scalar_columns(df)))
        if affected_files:
            base_df = self._scan(commit.schema, affected_files)
            df = self._filter_by_keys(
                base_df, changed_keys_df, "left_anti"
            ).unionByName(df)
        data_files = sorted(
            {*commit.data_files} - {*affected_files}
        ) + self._write_files(commit, df)
        return replace(commit, data_files=data_files, changes=(), key_bytes=0)

    def _filter_by_keys(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """Semi or anti join on ``keys``. Null-key rows are joined only if ``keys`` has nulls."""
        has_non_null_key = expr(all_not_null(*self.keys))
        candidates_df, unmatched_df = split_by_bloom_filter(
            df.filter(has_non_null_key), keys
        )
        non_null_df = join_lookup(candidates_df, keys, self.keys, how)
        if how == "left_anti":
            non_null_df = unmatched_df.unionByName(non_null_df)
        null_key_rows_df = df.filter(~has_non_null_key)
        null_keys_df = keys.filter(~has_non_null_key)
        if not null_keys_df.isEmpty():
            return non_null_df.unionByName(
                self._join_on_keys(null_key_rows_df, null_keys_df, how)
            )
        return (
            non_null_df.unionByName(null_key_rows_df)
            if how == "left_anti"
            else non_null_df
        )

    def _join_on_keys(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """Apply a null-safe semi or anti join on all columns of ``keys``."""
        condition = " AND ".join(f"{name} <=> _other_{name}" for name in keys.columns)
        return df.join(
            keys.toDF(*(f"_other_{name}" for name in keys.columns)),
            expr(condition),
            how,
        )

    def _latest_rows(self, commit: _Commit) -> DataFrame:
        """Return each key's rows from its latest pending merge, excluding tombstones."""
        changes_df = self._changes(commit, commit.changes)
        if len(commit.changes) > 1:
            latest_df = changes_df.groupBy(*self.keys).agg(
                *aliased_exprs(_commit="max(_commit)")
            )
            changes_df = self._join_on_keys(changes_df, latest_df, "left_semi")
        return _added_rows(changes_df)

    def _files_near(self, commit: _Commit, near: DataFrame | None) -> Sequence[str]:
        if near is None or not self._bucket_by or not commit.data_files:
            return commit.data_files
        buckets = near.selectExpr(self._bucket(commit)).distinct().collect()
        bucket_folders = {f"{_BUCKET}={bucket}" for (bucket,) in buckets}
        return [
            path for path in commit.data_files if path.split("/")[1] in bucket_folders
        ]

    def _write_files(self, commit: _Commit, df: DataFrame) -> list[str]:
        name = _unique_folder_name(commit.number, "rows")
        glob_parts = ["part-*"]
        if self._bucket_by:
            bucketed_df = df.withColumn(_BUCKET, expr(self._bucket(commit)))
            bucketed_df.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(
                self._inside(name)
            )
            glob_parts.insert(0, f"{_BUCKET}=*")
        else:
            df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
                self._inside(name)
            )
        written_files = files.find(
            self._spark, self._inside(name), "/".join(glob_parts)
        )
        return [name + path.rpartition(name)[2] for path in written_files]

    def _bucket(self, commit: _Commit) -> str:
        return f"pmod(xxhash64({', '.join(self._bucket_by)}), {commit.buckets:d})"

    def _scan(self, schema: str, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(*map(self._inside, paths))

    def _changes(self, commit: _Commit, paths: Sequence[str]) -> DataFrame:
        return self._scan(f"{commit.schema}, _removed boolean, _commit long", paths)

    def _blank(self, number: int, template_df: DataFrame) -> _Commit:
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in template_df.dtypes)
        return _Commit(
            number, schema, int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def _last(self, before: int | None = None) -> _Commit:
        number = self.version() if before is None else min(self.version(), before - 1)
        if number < 0:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return self._load(number)

    def _load(self, number: int) -> _Commit:
        return _Commit(
            **json.loads(files.read_text(self._spark, self._commit_path(number)))
        )

    def _publish(self, commit: _Commit) -> None:
        commit_json = json.dumps(asdict(commit))
        files.write_text_atomically(
            self._spark, self._commit_path(commit.number), commit_json
        )

    def _commit_path(self, number: int) -> str:
        return files.join_path(self.path, "_commits", f"{number:010d}.json")

    def _inside(self, name: str) -> str:
        return files.join_path(self.path, name)


def _unique_folder_name(number: int, kind: str) -> str:
    """Generate a folder name that is unique across retries of the same commit."""
    return f"{number:010d}-{kind}-{uuid.uuid4().hex[:12]}"


def _scalar_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if "<" not in dtype]


def _added_rows(changes: DataFrame) -> DataFrame:
    return changes.filter("NOT _removed").drop("_commit", "_removed")
