"""Result stores: output directories whose named Parquet tables are updated in atomic commits.

Each run or micro-batch writes to its own directory, and then creates an empty commit marker::

    <store>/00000007-3fa2c1d0/<table>/part-*.parquet
    <store>/_commits/00000007-3fa2c1d0

Readers only see commits that have a marker, so an interrupted run is never visible and a completed
run supersedes the previous one. Nothing is overwritten or deleted, and no atomic rename is
required, so this is safe on object stores. A store supports one writer at a time.

A commit's manifest lists the directories that make up each table, so it can reuse data from earlier
commits. An append-only table consists of segments, and small ones are compacted as they accumulate.
A keyed table is hash-bucketed, and an upsert reads and rewrites only the affected buckets. Unless
those hold few rows, each bucket is merged separately, so only the changes are shuffled.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wreckon.operators.skew import MAX_BROADCAST_ROWS
from wreckon.runtime import (
    run_in_parallel,
    materialize,
    new_scratch_path,
    scratch_scope,
    create_local_df,
)
from wreckon.sources.folders import Folder

# Number of same-tier segments that are compacted into one segment of the next tier. Tiered
# compaction keeps write amplification logarithmic.
SEGMENTS_PER_TIER = 6

# Target bucket capacity. Buckets start about half full, and a table is rebucketed once it exceeds capacity.
BUCKET_ROWS = 500_000
MIN_BUCKETS = 8
MAX_BUCKETS = 1 << 16

_MAX_MERGES_AT_ONCE = 256
_COMMITS_DIR = "_commits"
_MANIFEST = "_tables.json"
_BUCKET_COLUMN = "key_bucket"
_BATCH_MARKER = "-batch"


class TableNotPublishedError(LookupError):
    """Raised when the requested table has not been published to the store."""


class TablePart(NamedTuple):
    """A directory of table data: a full table, an appended segment of a given ``tier``, or one ``bucket``."""

    commit: str
    tier: int | None = None
    bucket: int | None = None
    rows: int | None = None


class TableState(NamedTuple):
    """A table's schema and storage layout as of one commit. Keyed tables also set ``keys`` and ``buckets``."""

    schema: dict
    parts: Sequence[TablePart]
    partition_by: Sequence[str] = ()
    keys: Sequence[str] = ()
    buckets: int = 0

    def bucket_of_row(self) -> Column:
        schema = StructType.fromJson(self.schema)
        return F.pmod(
            F.xxhash64(*[F.col(key).cast(schema[key].dataType) for key in self.keys]),
            F.lit(self.buckets),
        )

    def buckets_of(self, df: DataFrame) -> dict[int, int]:
        """Return the number of rows in ``df`` that hash to each bucket, omitting buckets with none."""
        return dict(df.groupBy(self.bucket_of_row()).count().collect())

    def only(self, bucket_ids: Collection[int]) -> TableState:
        return self._replace(
            parts=[part for part in self.parts if part.bucket in bucket_ids]
        )


def _to_nullable_schema_json(df: DataFrame) -> dict:
    return df.schema.toNullable().jsonValue()


def _rebalance_by_bucket(df: DataFrame, state: TableState) -> DataFrame:
    return df.withColumn(_BUCKET_COLUMN, state.bucket_of_row()).hint(
        "rebalance", _BUCKET_COLUMN
    )


def _join_on_keys(
    df: DataFrame, keys_df: DataFrame, key_count: int, how: str
) -> DataFrame:
    return df.join(
        F.broadcast(keys_df) if key_count <= MAX_BROADCAST_ROWS else keys_df,
        keys_df.columns,
        how,
    )


class Commit:
    """A snapshot of a store's tables, written by one run or by the micro-batch whose ID is ``batch``."""

    def __init__(self, store: ResultStore, name: str):
        self.store = store
        self.name = name
        self.number = int(name.partition("-")[0])
        self.batch = (
            int(name.partition(_BATCH_MARKER)[2]) if _BATCH_MARKER in name else None
        )

    @cached_property
    def tables(self) -> dict[str, TableState]:
        """The state of each table, by name."""
        manifest = json.loads(self.store.folder.read(f"{self.name}/{_MANIFEST}"))
        return {
            table: TableState(
                **state | {"parts": [TablePart(*part) for part in state["parts"]]}
            )
            for table, state in manifest.items()
        }

    def _state(self, table: str) -> TableState:
        if table not in self.tables:
            raise TableNotPublishedError(
                f"No table {table!r}; there are: {', '.join(sorted(self.tables))}"
            )
        return self.tables[table]

    def _path(self, table: str, part: TablePart) -> str:
        table_dir = f"{self.store.folder.path}/{part.commit}/{table}"
        return (
            table_dir
            if part.bucket is None
            else f"{table_dir}/{_BUCKET_COLUMN}={part.bucket}"
        )

    def _scan(self, state: TableState, *tables: str) -> DataFrame:
        spark = self.store.spark
        schema = StructType.fromJson(state.schema)
        paths = [self._path(table, part) for part in state.parts for table in tables]
        if not paths:
            return create_local_df(spark, [], schema)
        # Spark's partition discovery only works under a single root path.
        path_groups = [[path] for path in paths] if state.partition_by else [paths]
        return reduce(
            DataFrame.union,
            [
                spark.read.schema(schema).parquet(*group).to(schema)
                for group in path_groups
            ],
        )

    def read(self, table: str, *sibling_tables: str) -> DataFrame:
        """Read a table, unioned with any ``sibling_tables`` written with the same schema and layout."""
        return self._scan(self._state(table), table, *sibling_tables)

    def look_up(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows of a keyed table that match the materialized ``keys_df``, reading only their buckets."""
        state = self._state(table)
        bucket_counts = state.buckets_of(keys_df)
        df = self._scan(state.only(bucket_counts), table)
        return _join_on_keys(
            df, keys_df.select(*state.keys), sum(bucket_counts.values()), "left_semi"
        )


class PendingCommit(Commit):
    """An in-progress commit that is not yet visible to readers of the store."""

    def __init__(self, store: ResultStore, batch_id: int | None):
        suffix = "" if batch_id is None else f"{_BATCH_MARKER}{batch_id}"
        super().__init__(
            store, f"{store.next_number:08d}-{uuid.uuid4().hex[:8]}{suffix}"
        )
        self.tables = {}

    def _save(self, table: str, df: DataFrame, partition_by: Sequence[str]) -> str:
        path = self._path(table, TablePart(self.name))
        df.write.parquet(path, partitionBy=list(partition_by) or None)
        return path

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a full table and return a DataFrame that reads it back."""
        self._save(table, df, partition_by)
        self.tables[table] = TableState(
            _to_nullable_schema_json(df), [TablePart(self.name)], partition_by
        )
        return self.read(table)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables in parallel and return DataFrames that read them back."""
        writes = [partial(self.write, table, df) for table, df in tables.items()]
        return dict(
            zip(tables, run_in_parallel(self.store.spark, *writes), strict=True)
        )

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a table, which a batch run may have written. Columns missing on either side are null."""
        state = self.store.tables().get(table) or TableState(
            _to_nullable_schema_json(df), [], partition_by
        )
        df = self._scan(state._replace(parts=[]), table).unionByName(
            df, allowMissingColumns=True
        )
        retained_parts, tier, max_per_tier = list(state.parts), 0, SEGMENTS_PER_TIER - 1
        while [part.tier for part in retained_parts[-max_per_tier:]] == [
            tier
        ] * max_per_tier:
            retained_parts, tier = retained_parts[:-max_per_tier], tier + 1
        state = state._replace(schema=_to_nullable_schema_json(df))
        if to_compact := state.parts[len(retained_parts) :]:
            df = df.union(self._scan(state._replace(parts=to_compact), table)).hint(
                "rebalance", *state.partition_by
            )
        self._save(table, df, state.partition_by)
        self.tables[table] = state._replace(
            parts=[*retained_parts, TablePart(self.name, tier)]
        )

    def _list_buckets(self, table: str, state: TableState) -> None:
        """Register the table with the parts in ``state`` plus the buckets written by this commit."""
        schema = StructType.fromJson(state.schema).add(_BUCKET_COLUMN, "long")
        written_df = self.store.spark.read.schema(schema).parquet(
            self._path(table, TablePart(self.name))
        )
        bucket_counts = written_df.groupBy(_BUCKET_COLUMN).count().collect()
        new_parts = [
            TablePart(self.name, bucket=bucket, rows=row_count)
            for bucket, row_count in bucket_counts
        ]
        self.tables[table] = state._replace(parts=[*state.parts, *new_parts])

    def _merge_buckets(
        self,
        table: str,
        state: TableState,
        changes: DataFrame,
        bucket_ids: Collection[int],
    ) -> None:
        """Merge ``changes`` into the given buckets, rewriting each bucket in its own task."""
        spark = self.store.spark
        staging_path = new_scratch_path(spark, "changes")
        _rebalance_by_bucket(changes, state).write.parquet(
            staging_path, partitionBy=_BUCKET_COLUMN
        )

        def merge_bucket(bucket: int) -> None:
            old_df = self._scan(state.only([bucket]), table).coalesce(1)
            new_df = (
                spark.read.schema(changes.schema)
                .parquet(f"{staging_path}/{_BUCKET_COLUMN}={bucket}")
                .coalesce(1)
            )
            # Single-partition inputs join without a shuffle. An anti join would be pushed below the coalesce.
            changed_keys = new_df.select(
                *state.keys, F.lit(True).alias("_changed")
            ).hint("shuffle_hash")
            unchanged_df = (
                old_df.join(changed_keys, list(state.keys), "left")
                .filter(F.col("_changed").isNull())
                .select(old_df.columns)
            )
            unchanged_df.unionByName(new_df).coalesce(1).write.parquet(
                self._path(table, TablePart(self.name, bucket=bucket))
            )

        max_concurrency = min(
            spark.sparkContext.defaultParallelism, _MAX_MERGES_AT_ONCE
        )
        run_in_parallel(
            spark,
            *[partial(merge_bucket, bucket) for bucket in bucket_ids],
            at_once=max_concurrency,
        )

    def write_keyed(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        about_rows: int,
        bucket_transform: Callable[[DataFrame, str], DataFrame] | None = None,
    ) -> DataFrame:
        """Write a full table bucketed by ``keys`` and return a DataFrame that reads it back.

        ``about_rows`` is the estimated row count, which determines the number of buckets.
        ``bucket_transform`` is a final transformation that reuses the bucketing shuffle. It receives
        the shuffled rows and the name of their bucket column, which it must preserve.
        """
        num_buckets = min(
            max(2 * about_rows // BUCKET_ROWS + 1, MIN_BUCKETS), MAX_BUCKETS
        )
        state = TableState(
            _to_nullable_schema_json(df), [], keys=keys, buckets=num_buckets
        )
        if bucket_transform is None:
            df = _rebalance_by_bucket(df, state)
        else:
            bucketed_df = df.withColumn(
                _BUCKET_COLUMN, state.bucket_of_row().cast("int")
            )
            df = bucket_transform(
                bucketed_df.repartitionById(num_buckets, _BUCKET_COLUMN), _BUCKET_COLUMN
            )
        self._save(table, df, [_BUCKET_COLUMN])
        self._list_buckets(
            table,
            state._replace(schema=_to_nullable_schema_json(df.drop(_BUCKET_COLUMN))),
        )
        return self.read(table)

    def upsert(self, table: str, changes: DataFrame, keys: Sequence[str]) -> None:
        """Upsert the materialized ``changes`` by ``keys``, which must be unique and non-null.

        Only the affected buckets are rewritten, unless the table has doubled in size since it was bucketed.
        """
        state = self.store.tables().get(table)
        if state is None:
            self.write_keyed(table, changes, keys, changes.count())
            return
        affected_buckets = state.buckets_of(changes)
        max_row_count = sum(part.rows for part in state.parts) + sum(
            affected_buckets.values()
        )
        needs_rebucketing = (
            state.buckets < MAX_BUCKETS and max_row_count > state.buckets * BUCKET_ROWS
        )
        old_df = self._scan(
            state if needs_rebucketing else state.only(affected_buckets), table
        )
        merged_df = _join_on_keys(
            old_df, changes.select(*keys), sum(affected_buckets.values()), "left_anti"
        ).unionByName(changes)
        if needs_rebucketing:
            self.write_keyed(
                table, merged_df.select(old_df.columns), keys, max_row_count
            )
            return
        if sum(part.rows for part in state.only(affected_buckets).parts) > BUCKET_ROWS:
            self._merge_buckets(table, state, changes, affected_buckets)
        else:
            self._save(table, _rebalance_by_bucket(merged_df, state), [_BUCKET_COLUMN])
        self._list_buckets(
            table, state.only(range(state.buckets) - affected_buckets.keys())
        )

    def add_up(self, table: str, totals: DataFrame, keys: Sequence[str]) -> None:
        """Add ``totals`` to the running totals in a keyed table, matching rows on ``keys``."""
        totals = materialize(totals)
        if table in self.store.tables():
            sum_exprs = [
                F.sum(name).alias(name) for name in totals.columns if name not in keys
            ]
            combined_df = totals.unionByName(self.store.latest.look_up(table, totals))
            totals = materialize(combined_df.groupBy(*keys).agg(*sum_exprs))
        self.upsert(table, totals, keys)

    def keep(self, table: str) -> None:
        """Carry a table forward unchanged from the latest commit."""
        self.tables[table] = self.store.tables()[table]


class ResultStore:
    """An output directory as of when it was opened, plus any commits published through this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.commits = sorted(
            (Commit(self, name) for name in self.folder.names(_COMMITS_DIR)),
            key=lambda c: c.number,
        )

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> ResultStore:
        """Create a temporary store that lasts for the lifetime of the application."""
        return cls(spark, new_scratch_path(spark, purpose))

    @property
    def next_number(self) -> int:
        """The sequence number of the next commit, starting at 0."""
        return self.commits[-1].number + 1 if self.commits else 0

    @property
    def last_batch(self) -> int:
        """The ID of the last published micro-batch, or -1 if there is none."""
        return next(
            (
                commit.batch
                for commit in reversed(self.commits)
                if commit.batch is not None
            ),
            -1,
        )

    @property
    def latest(self) -> Commit:
        """The latest published commit."""
        if not self.commits:
            raise TableNotPublishedError(
                f"Nothing has been published to {self.folder.path}"
            )
        return self.commits[-1]

    def tables(self) -> dict[str, TableState]:
        """Return the current state of each table, by name."""
        return self.latest.tables if self.commits else {}

    def read(self, table: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.latest.read(table)

    @contextmanager
    def publish(self, batch_id: int | None = None) -> Iterator[PendingCommit]:
        """Yield a pending commit, and publish its tables atomically if the block exits without error."""
        pending = PendingCommit(self, batch_id)
        yield pending
        manifest = {table: state._asdict() for table, state in pending.tables.items()}
        self.folder.create(f"{pending.name}/{_MANIFEST}", json.dumps(manifest))
        self.folder.create(f"{_COMMITS_DIR}/{pending.name}")
        if self.commits:
            # A stream can run for months, so only the latest manifest is kept in memory.
            self.commits[-1] = Commit(self, self.latest.name)
        self.commits.append(pending)

    @contextmanager
    def run(self, batch_id: int | None = None) -> Iterator[PendingCommit]:
        """Wrap a whole job in ``publish``, and delete the scratch tables created in the block on exit."""
        with scratch_scope(self.spark), self.publish(batch_id) as pending:
            yield pending
