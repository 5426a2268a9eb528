"""Upserts on plain Parquet, for stores that hold one current row per key."""

import json
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, struct
from pyspark.sql.types import StructType

from fleetwake.functions.clock import as_utc, instant, utc_date
from fleetwake.operators.sequences import top_n_per_key
from fleetwake.schemas import BIGINT, extend_schema
from fleetwake.sources import storage
from fleetwake.workspace import broadcast_if_small, materialize

_VERSIONS_DIR = "_versions"
_NULL_DATE_PARTITION = "unknown"
_LOAD_NAME_PATTERN = re.compile(r"(\d{12})-[0-9a-f]{32}")

# Below this many loads, merging on read is cheaper than compacting.
_LOADS_PER_MERGE = 4

# Maps each date ("" if the table is unpartitioned) to {load name: size in bytes}, oldest first.
_Loads = dict[str, dict[str, int]]


class _Version(NamedTuple):
    number: int
    tags: list[str]
    loads: _Loads


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``, updated by upserts that are idempotent per tag.

    An upsert writes its rows as a new load, then commits atomically by writing a manifest of the
    current loads. Compaction only merges loads of similar size, and only in the date partitions
    that the upsert affected. Dates come from ``time_column``, which is part of the key. The latest
    upsert of a key wins or, if ``version`` is set, the earliest row with the highest version.

    Only one job may write at a time. Its own files are deleted ``kept_versions`` upserts after they
    are superseded; stale files from earlier runs are listed by ``superseded_paths``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    version: str | None = None
    time_column: str | None = None
    kept_versions: int = 60
    _retiring: deque = field(
        default_factory=deque, init=False, repr=False, compare=False
    )

    def tags(self) -> list[str]:
        """Return the tags of the last ``kept_versions`` upserts, oldest first."""
        return self._current().tags

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current rows, or the snapshot preceding the upsert tagged ``before``."""
        loads = self._current(before).loads
        return self._merged(self._scan(loads), loads)

    def read_dates_of(self, df: DataFrame, where: Column | str = "true") -> DataFrame:
        """Read the current rows for the dates that match the ``time_column`` values in ``df``.

        ``where`` is applied before deduplication, so once it is true for a key it must stay true.
        """
        loads = self._on_dates_of(df, self._current().loads)
        return self._merged(self._scan(loads).filter(where), loads)

    def read_keys_of(self, df: DataFrame, before: str | None = None) -> DataFrame:
        """Read only the keys in ``df``, without scanning other dates or shuffling other keys."""
        loads = self._on_dates_of(df, self._current(before).loads)
        stored = self._scan(loads)
        if loads:
            keys = broadcast_if_small(
                df.select(struct(*self.key).alias("_key")).distinct()
            )
            stored = stored.join(keys, struct(*self.key) == col("_key"), "left_semi")
        return self._merged(stored, loads)

    def upsert(self, df: DataFrame, tag: str) -> None:
        """Upsert ``df``, whose keys must be unique. No-op if ``tag`` was recently committed."""
        current = self._current()
        if tag in current.tags:
            return
        added = self._write(df.withColumn("_upsert", lit(current.number + 1)), current)
        updated = {
            date: current.loads.get(date, {}) | load for date, load in added.items()
        }
        to_compact = {
            date: selected
            for date, loads in updated.items()
            if (selected := _select_loads_to_compact(loads))
        }
        compacted = (
            self._write(self._winners(self._scan(to_compact)), current)
            if to_compact
            else {}
        )
        for date, selected in to_compact.items():
            remaining = {
                name: size
                for name, size in updated[date].items()
                if name not in selected
            }
            updated[date] = remaining | compacted[date]
        self._commit(current, tag, current.loads | updated, added)

    def replace(self, df: DataFrame, tag: str) -> None:
        """Overwrite the whole table with ``df``, which may be derived from this table."""
        current = self._current()
        if tag not in current.tags:
            loads = self._write(
                df.withColumn("_upsert", lit(current.number + 1)), current
            )
            self._commit(current, tag, loads, loads)

    def replace_from(self, start: datetime, df: DataFrame, tag: str) -> None:
        """Overwrite all rows at or after ``start`` with ``df``, which must have no earlier rows.

        Earlier date partitions and the null partition are neither read nor rewritten.
        """
        current = self._current()
        start_date = as_utc(start).date().isoformat()
        if tag in current.tags:
            return
        partitions = current.loads.items()
        unchanged = {
            date: loads
            for date, loads in partitions
            if date < start_date or date == _NULL_DATE_PARTITION
        }
        boundary = {date: loads for date, loads in partitions if date == start_date}
        retained = self._merged(self._scan(boundary), boundary).filter(
            col(self.time_column) < instant(start)
        )
        df = retained.unionByName(df.select(*self.schema.names))
        added = self._write(df.withColumn("_upsert", lit(current.number + 1)), current)
        self._commit(current, tag, unchanged | added, added)

    def accumulate(
        self,
        changes: DataFrame,
        aggregations: Mapping[str, Callable[[str], Column]],
        tag: str,
    ) -> None:
        """Merge ``changes`` into the stored rows by key, using one aggregation per column."""

        def aggregate_by_key(df: DataFrame) -> DataFrame:
            agg_exprs = [
                aggregate(name).alias(name) for name, aggregate in aggregations.items()
            ]
            return df.groupBy(*self.key).agg(*agg_exprs)

        totals = aggregate_by_key(changes)
        if self.tags():
            batch_totals = materialize(totals)
            totals = aggregate_by_key(
                self.read_keys_of(batch_totals).unionByName(batch_totals)
            )
        self.upsert(totals, tag)

    def superseded_paths(self) -> list[str]:
        """List paths for cleanup: those not needed by readers or by a replay of the last upsert."""
        numbers = self._numbers()
        in_use = set().union(
            *(self._paths_of(self._version(number)) for number in numbers[-2:])
        )
        matches = map(
            _LOAD_NAME_PATTERN.fullmatch,
            storage.list_child_names(self.spark, self.path),
        )
        latest_number = max(numbers, default=-1)
        load_paths = (
            f"{self.path}/{m[0]}" for m in matches if m and int(m[1]) <= latest_number
        )
        return sorted({*load_paths, *map(self._file_of, numbers)} - in_use)

    @cached_property
    def _own_files(self) -> storage.WrittenFileTracker:
        return storage.WrittenFileTracker(self.spark)

    def _numbers(self) -> list[int]:
        names = storage.list_child_names(self.spark, f"{self.path}/{_VERSIONS_DIR}")
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _file_of(self, number: int) -> str:
        return f"{self.path}/{_VERSIONS_DIR}/{number:012d}.json"

    def _folder_of(self, load: str, date: str) -> str:
        return f"{self.path}/{load}/date={date}" if date else f"{self.path}/{load}"

    def _paths_of(self, version: _Version) -> set[str]:
        paths = {
            self._folder_of(name, "")
            for names in version.loads.values()
            for name in names
        }
        return paths | {self._file_of(version.number)}

    def _version(self, number: int) -> _Version:
        if not number:
            return _Version(0, [], {})
        return _Version(
            **json.loads(storage.read_text(self.spark, self._file_of(number)))
        )

    def _current(self, before: str | None = None) -> _Version:
        latest = self._version(max(self._numbers(), default=0))
        if before not in latest.tags:
            return latest
        return self._version(
            latest.number - len(latest.tags) + latest.tags.index(before)
        )

    def _commit(self, old: _Version, tag: str, loads: _Loads, added: _Loads) -> None:
        new = _Version(old.number + 1, [*old.tags, tag][-self.kept_versions :], loads)
        manifest = json.dumps(new._asdict())
        if (
            storage.write_if_absent(self.spark, self._file_of(new.number), manifest)
            != manifest
        ):
            raise RuntimeError(f"Another job is writing to {self.path}.")
        self._own_files.note(self._file_of(new.number))
        in_use = self._paths_of(old) | self._paths_of(new._replace(loads=added))
        self._retiring.append(in_use - self._paths_of(new))
        if len(self._retiring) > self.kept_versions:
            self._own_files.remove(self._retiring.popleft())

    def _write(self, df: DataFrame, current: _Version) -> _Loads:
        name = f"{current.number + 1:012d}-{uuid.uuid4().hex}"
        folder, dates = self._folder_of(name, ""), [""]
        df = df.select(*self.schema.names, col("_upsert").cast("long"))
        if self.time_column:
            df.withColumn("date", self._date()).write.parquet(
                folder, partitionBy="date"
            )
            children = storage.list_child_names(self.spark, folder)
            dates = [
                child.removeprefix("date=")
                for child in children
                if child.startswith("date=")
            ]
        else:
            df.write.parquet(folder)
        self._own_files.note(folder)
        if not dates:
            self._own_files.remove([folder])
        return {
            date: {name: storage.size_in_bytes(self.spark, self._folder_of(name, date))}
            for date in dates
        }

    def _date(self) -> Column:
        return coalesce(
            utc_date(self.time_column).cast("string"), lit(_NULL_DATE_PARTITION)
        )

    def _on_dates_of(self, df: DataFrame, loads: _Loads) -> _Loads:
        if not (self.time_column and loads):
            return loads
        dates = df.select(self._date()).distinct().collect()
        return {date: loads[date] for [date] in dates if date in loads}

    def _scan(self, loads: Mapping[str, Iterable[str]]) -> DataFrame:
        folders = [
            self._folder_of(name, date)
            for date, names in loads.items()
            for name in names
        ]
        return storage.read_folders(
            self.spark, folders, extend_schema(self.schema, _upsert=BIGINT)
        )

    def _winners(self, stored: DataFrame) -> DataFrame:
        precedence = (
            [desc(self.version), "_upsert"] if self.version else [desc("_upsert")]
        )
        return top_n_per_key(stored, self.key, precedence)

    def _merged(self, stored: DataFrame, loads: _Loads) -> DataFrame:
        may_have_duplicates = any(len(names) > 1 for names in loads.values())
        return (self._winners(stored) if may_have_duplicates else stored).drop(
            "_upsert"
        )


def _select_loads_to_compact(loads: dict[str, int]) -> dict[str, int]:
    """Select loads newest first, stopping at one over twice the total size selected so far.

    Return an empty dict if fewer than ``_LOADS_PER_MERGE`` loads qualify.
    """
    selected: dict[str, int] = {}
    for name, size in reversed(loads.items()):
        if selected and size > 2 * sum(selected.values()):
            break
        selected[name] = size
    return selected if len(selected) >= _LOADS_PER_MERGE else {}
