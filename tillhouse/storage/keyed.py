"""Keyed tables that support upserts."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import null_safe_join, prune_by_keys
from tillhouse.storage.locations import Location
from tillhouse.storage.scratch import cached
from tillhouse.storage.versions import StoredTable, Version, VersionedStore

_BASE = "base"
_DELTAS = "deltas"
_CHANGED_KEYS = "changed_keys"
_MAX_DELTA_FOLDERS = 16


class KeyedTable:
    """A merge-on-read table in which each merge writes only the changed keys.

    The `base` is range-partitioned by key, with a partition count that scales with its size. Each merge
    appends its new rows to `deltas` and logs the changed keys with the update ID; readers resolve
    each key to its latest update. Once the deltas are larger than the base, both are compacted into a
    new base, so the amortized cost of a merge is proportional to the data it changes.
    """

    def __init__(self, location: Location, key: str, schema: str):
        self.store = VersionedStore(location)
        self._key = key
        self._schema = StructType.fromDDL(schema)

    def read(self) -> DataFrame:
        return self._resolved(self._tables(self.store.current()))

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        update_id: int,
    ) -> None:
        """Upsert the keys in `changes_df`, replacing their rows with `merge_fn(existing rows, changes_df)`.

        Update IDs must be monotonically increasing. The ID is committed together with the rows,
        so an update that has already been applied is detected and skipped.
        """
        version = self.store.current()
        if update_id <= version.notes.get("update", -1):
            return
        tables = self._tables(version)
        if not tables[_BASE].parts:
            self.store.publish(
                version,
                self._as_base(merge_fn(tables[_BASE].read(), changes_df)),
                update=update_id,
            )
            return

        with cached(changes_df):
            keys = self._stage(
                _CHANGED_KEYS, changes_df.select(self._key).distinct(), update_id
            )
            changed_keys_df = keys.read().select(self._key)
            pruned_df = prune_by_keys(
                self._resolved(tables), changed_keys_df, self._key
            )
            matched_df = null_safe_join(
                pruned_df, changed_keys_df, [self._key], "left_semi"
            )
            delta = self._stage(
                _DELTAS, merge_fn(matched_df, changes_df).to(self._schema), update_id
            )
        tables |= {
            _DELTAS: tables[_DELTAS].extended(delta),
            _CHANGED_KEYS: tables[_CHANGED_KEYS].extended(keys),
        }
        self.store.publish(version, self._compacted(tables), update=update_id)

    def _tables(self, version: Version) -> dict[str, StoredTable]:
        return self._empty_tables() | dict(version.tables)

    def _empty_tables(self) -> dict[str, StoredTable]:
        schemas = {
            _BASE: self._schema,
            _DELTAS: StructType(list(self._schema)).add("_update", "long"),
            _CHANGED_KEYS: StructType([self._schema[self._key]]).add("_update", "long"),
        }
        return {
            name: StoredTable(self.store.location, schema)
            for name, schema in schemas.items()
        }

    def _stage(self, name: str, df: DataFrame, update_id: int) -> StoredTable:
        return self.store.stage(
            name, df.withColumn("_update", F.lit(update_id).cast("long"))
        )

    def _resolved(self, tables: Mapping[str, StoredTable]) -> DataFrame:
        base_df = tables[_BASE].read()
        if not tables[_DELTAS].parts:
            return base_df
        changed_keys_df = tables[_CHANGED_KEYS].read()
        latest_updates_df = changed_keys_df.groupBy(self._key).agg(
            F.max("_update").alias("_update")
        )
        current_df = null_safe_join(
            tables[_DELTAS].read(),
            latest_updates_df,
            [self._key, "_update"],
            "left_semi",
        )
        return null_safe_join(base_df, changed_keys_df, [self._key], "left_anti").union(
            current_df.drop("_update")
        )

    def _as_base(self, df: DataFrame) -> dict[str, StoredTable]:
        with cached(df.to(self._schema)) as typed_df:
            return self._empty_tables() | {
                _BASE: self.store.stage(_BASE, typed_df.orderBy(self._key))
            }

    def _compacted(self, tables: dict[str, StoredTable]) -> dict[str, StoredTable]:
        """Compact as needed. The size check excludes the newest delta to avoid writing a merge's rows twice."""
        if (
            sum(folder.size_bytes() for folder in tables[_DELTAS].folders()[:-1])
            > tables[_BASE].size_bytes()
        ):
            return self._as_base(self._resolved(tables))
        return {
            name: self.store.compact(name, table, _MAX_DELTA_FOLDERS)
            for name, table in tables.items()
        }
