"""Incrementally updated tables, used for streaming state and as upsert targets.

`foreachBatch` may run a batch twice, and Parquet does not support merges. Each batch therefore writes to a new
directory, which is committed by a marker file, and writes with an already committed label are skipped. Reads return
the latest version of each key. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable
from functools import reduce
from math import ceil
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from reelrank.layouts import Layout
from reelrank.operators.joins import KeyFilter, bucket_id
from reelrank.operators.ranking import first_per_group
from reelrank.session import create_literal_table
from reelrank.sources.folders import Folder, digest
from reelrank.sources.tables import LONG_ROW_OPTIONS, conform_to_layout

MAX_LIVE_WRITES = 16
BYTES_PER_BUCKET = 16 << 20

_COMMITS_DIR = "_commits"
# Lookups read entire pages and dictionaries, so sorted files use small pages and no dictionary encoding.
_LOOKUP_OPTIONS = {
    "parquet.page.size": str(16 << 10),
    "parquet.page.row.count.limit": "512",
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


class _Commit(NamedTuple):
    """A committed write covering commit numbers `since` through `number`. A full snapshot starts at 0."""

    number: int
    since: int
    buckets: int
    token: str
    label: str

    @property
    def marker(self) -> str:
        return f"{_COMMITS_DIR}/{self.number:010d}-{self.since}-{self.buckets}-{self.token}-{quote(self.label, safe='')}"

    @property
    def folder(self) -> str:
        return f"{self.number:010d}-{self.token}-{self.buckets}"


class StateTable:
    """A table stored as one directory per batch. Large directories are bucketed by the first lookup column."""

    def __init__(self, folder: Folder, layout: Layout):
        self.layout = layout
        self._folder = folder
        self._made_here: list[_Commit] = []
        self._listed: dict[_Commit, DataFrame] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._writes())

    def version(self) -> str:
        """Return a version string that changes with every commit."""
        return digest(self._writes()[-1:])

    def labels(self) -> list[str]:
        """Return the committed labels, oldest first."""
        return [commit.label for commit in self._writes() if commit.label]

    def paths(self) -> list[str]:
        """Return the live data directories, oldest first. A retention policy may delete the others."""
        return [self._path(commit) for commit in self._live()]

    def written(self, label: str) -> DataFrame | None:
        """Return the rows committed under `label`, or None if there is no such commit."""
        return next(
            (
                self._scan([commit])
                for commit in self._writes()
                if label and commit.label == label
            ),
            None,
        )

    def read(
        self, key_filter: KeyFilter | None = None, missing_ok: bool = False
    ) -> DataFrame:
        """Return the current rows. A `key_filter` prunes buckets and pages that cannot contain its keys."""
        if live_commits := self._live():
            return self._combine(live_commits, key_filter)
        if not missing_ok:
            raise FileNotFoundError(f"Nothing has been written to {self._folder.path}")
        return create_literal_table(self._folder.spark, [], self.layout.schema)

    def versions(self, key_filter: KeyFilter) -> DataFrame:
        """Like `read`, but include older versions of each key. Avoids a shuffle when duplicates are acceptable."""
        return self._scan(self._live(), key_filter)

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with `rows` and return the stored rows."""
        return self._commit(rows, label, since=0)

    def upsert(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Upsert `rows` (one per key) unless `label` is already committed. Return the rows stored for that label."""
        return self._commit(rows, label)

    append = upsert

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str,
        key_filter: KeyFilter | None = None,
    ) -> DataFrame:
        """Apply `merge_fn` to `rows` plus the existing rows with the same keys, and upsert the result once per label.

        Pass `key_filter` if the values of the first key column in `rows` are already known.
        """
        key_cols = list(self.layout.key)
        existing = self.read(
            key_filter or KeyFilter(rows, key_cols[0]), missing_ok=True
        )
        if len(key_cols) > 1:
            existing = existing.join(
                rows.select(*key_cols).distinct(), key_cols, "left_semi"
            )
        return self.upsert(
            merge_fn(existing.unionByName(rows, allowMissingColumns=True)), label
        )

    def maintain(self, max_live: int = MAX_LIVE_WRITES) -> None:
        """Compact recent commits if this writer left more than `max_live` live, and vacuum its own superseded commits.

        An older commit is included only if it is at most twice the size of the newer ones combined, so a large base is
        rarely rewritten. A superseded commit is retained for `max_live` more writes, by which time no reader needs it
        and no stream will retry its label.
        """
        live_commits = self._live() if self._made_here else []
        if len(live_commits) > max_live:
            sizes = [self._folder.size(commit.folder) for commit in live_commits]
            start = min(len(live_commits) // 2, len(live_commits) - 2)
            while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            self._commit(
                self._combine(live_commits[start:]), "", since=live_commits[start].since
            )
        if len(self._made_here) > max_live:
            retained = self._live(before=self._made_here[-max_live].number)
            for commit in [
                commit
                for commit in self._made_here[:-max_live]
                if commit not in retained
            ]:
                self._folder.remove(commit.marker)
                self._folder.remove(commit.folder)
                self._made_here.remove(commit)
                self._listed.pop(commit, None)

    def _writes(self) -> list[_Commit]:
        fields = (marker.split("-", 4) for marker in self._folder.names(_COMMITS_DIR))
        return [
            _Commit(*map(int, numbers), token, unquote(label))
            for *numbers, token, label in fields
        ]

    def _live(self, before: float = float("inf")) -> list[_Commit]:
        live_commits = []
        for commit in reversed(self._writes()):
            if commit.number < before:
                live_commits.insert(0, commit)
                before = commit.since
        return live_commits

    def _path(self, commit: _Commit) -> str:
        return f"{self._folder.path}/{commit.folder}"

    def _scan(
        self,
        commits: list[_Commit],
        key_filter: KeyFilter | None = None,
        *extra_exprs: str,
    ) -> DataFrame:
        def read_commits(*subset: _Commit) -> DataFrame:
            return self._folder.spark.read.schema(self.layout.schema).parquet(
                *map(self._path, subset)
            )

        unbucketed = [commit for commit in commits if commit.buckets == 1]
        scans = [read_commits(*unbucketed)] if unbucketed else []
        for commit in (commit for commit in commits if commit.buckets > 1):
            # Committed directories are immutable, so their buckets only need to be listed once.
            df = self._listed[commit] = self._listed.get(commit) or read_commits(commit)
            prunable = key_filter and key_filter.key == self.layout.lookup[0]
            scans.append(
                df.where(key_filter.in_buckets("bucket", commit.buckets))
                if prunable
                else df
            )
        df = reduce(
            DataFrame.union,
            (scan.selectExpr("*", *extra_exprs).drop("bucket") for scan in scans),
        )
        return key_filter(df) if key_filter else df

    def _combine(
        self, commits: list[_Commit], key_filter: KeyFilter | None = None
    ) -> DataFrame:
        key_cols = list(self.layout.key)
        if len(commits) == 1 or not key_cols:
            return self._scan(commits, key_filter)

        def scan_with_file_path(subset: list[_Commit]) -> DataFrame:
            return self._scan(subset, key_filter, "_metadata.file_path AS _written")

        def get_latest_per_key(rows: DataFrame) -> DataFrame:
            return first_per_group(
                rows,
                key_cols,
                [desc(column) for column in (*self.layout.newest, "_written")],
            )

        if key_filter:
            return get_latest_per_key(scan_with_file_path(commits)).drop("_written")
        # The oldest commit usually holds most of the table, so skip deduplication for its unchanged keys.
        base = scan_with_file_path(commits[:1])
        changes = scan_with_file_path(commits[1:])
        changed_keys = changes.select(*key_cols)
        if self.layout.newest:
            changes = changes.unionByName(
                base.join(changed_keys, key_cols, "left_semi")
            )
        return (
            get_latest_per_key(changes)
            .unionByName(base.join(changed_keys, key_cols, "left_anti"))
            .drop("_written")
        )

    def _commit(
        self, rows: DataFrame, label: str, since: int | None = None
    ) -> DataFrame:
        commits = self._writes()
        commit = next(
            (commit for commit in commits if label and commit.label == label), None
        )
        if commit is None:
            number = commits[-1].number + 1 if commits else 0
            commit = self._save(
                rows,
                _Commit(
                    number,
                    number if since is None else since,
                    1,
                    uuid.uuid4().hex[:8],
                    label,
                ),
            )
            self._folder.write(commit.marker)
            self._made_here.append(commit)
        return self._scan([commit])

    def _save(self, rows: DataFrame, commit: _Commit) -> _Commit:
        """Write the commit's data. Its size is only known after writing, so large outputs are rewritten in buckets."""
        lookup_cols = self.layout.lookup
        options = (_LOOKUP_OPTIONS if lookup_cols else {}) | (
            LONG_ROW_OPTIONS if self.layout.long_rows else {}
        )
        rows = conform_to_layout(rows, self.layout)
        (
            rows.sortWithinPartitions(*lookup_cols) if lookup_cols else rows
        ).write.options(**options).parquet(self._path(commit))
        if (
            not lookup_cols
            or (
                num_buckets := ceil(self._folder.size(commit.folder) / BYTES_PER_BUCKET)
            )
            <= 1
        ):
            return commit
        bucketed_commit = commit._replace(buckets=num_buckets)
        # Unlike a plain repartition, a rebalance splits buckets skewed by a hot key.
        bucketed_df = (
            self._scan([commit])
            .withColumn("bucket", bucket_id(lookup_cols[0], num_buckets))
            .hint("rebalance", "bucket")
        )
        writer = bucketed_df.sortWithinPartitions(
            "bucket", *lookup_cols
        ).write.partitionBy("bucket")
        writer.options(**options).parquet(self._path(bucketed_commit))
        self._folder.remove(commit.folder)
        return bucketed_commit
