"""Deterministic stream deduplication by key, with unbounded key retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import load_day
from tillhouse.model.entities import Entity
from tillhouse.operators.expectations import is_accepted
from tillhouse.operators.joins import prune_by_keys
from tillhouse.operators.keysets import (
    intersect_key_sets,
    split_by_key_set,
    build_key_set,
    find_duplicate_key_candidates,
)
from tillhouse.operators.portions import with_small_tasks
from tillhouse.operators.refining import clean_rows, first_arrivals
from tillhouse.parallel import run_concurrently
from tillhouse.storage.appends import AppendTable
from tillhouse.storage.locations import Location
from tillhouse.storage.scratch import materialize
from tillhouse.storage.streams import SPLIT_BYTES


class FirstArrivalLog:
    """Stores the first record received for each key in a stream, cleaned and with its `load_day`.

    Streaming `dropDuplicates` keeps an arbitrary row per key within a micro-batch and sends
    all duplicates of a hot key to one task. This class keeps the earliest row and drops duplicates
    before the shuffle. Each micro-batch is checked against history using packed key sets, so
    stored rows are never shuffled. Rows whose keys are known to be new and unique also skip the
    shuffle. The remaining rows are sorted, with a task count that scales with micro-batch size.
    """

    def __init__(self, entity: Entity, location: Location):
        self.entity = entity
        self.table = AppendTable(
            location / "rows",
            f"{entity.subject}: each key's first arrival, before the rules.",
        )
        self._keys = AppendTable(location / "keys", "The keys of each append, packed.")

    def record(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the earliest record for each key not seen in a previous micro-batch."""
        if not self.table.has(batch_id):
            new_df = self._unseen(batch_df).withColumn("load_day", load_day())
            # A micro-batch does not expose its input files, so estimate its size as one split per partition.
            self.table.append(
                with_small_tasks(new_df, batch_df.rdd.getNumPartitions() * SPLIT_BYTES),
                batch_id,
            )
        return self.table.read([batch_id])

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record the micro-batch and return its new rows that pass the silver data quality rules."""
        return self.record(batch_df, batch_id).filter(is_accepted(self.entity.rules))

    def admitted_before(self, batch_id: int) -> DataFrame:
        """Return the rows accepted in previous micro-batches."""
        return self.table.read(self.table.labels_except(batch_id)).filter(
            is_accepted(self.entity.rules)
        )

    def _unseen(self, batch_df: DataFrame) -> DataFrame:
        # Treat null as a key value. Encoding it explicitly, rather than joining on <=>, lets the
        # window and the join share one shuffle.
        key = self.entity.key
        null_safe_keys = {"_key": F.coalesce(key, F.lit(0)), "_keyless": F.isnull(key)}
        seen_keys = self._seen_keys(batch_df) if self.table.labels() else None
        candidate_keys = find_duplicate_key_candidates(batch_df, key)
        candidates_df, unique_df = split_by_key_set(
            batch_df,
            (
                candidate_keys
                if seen_keys is None
                else candidate_keys.union(build_key_set(seen_keys, key))
            ),
            key,
        )
        deduped_df = first_arrivals(
            clean_rows(candidates_df, self.entity).withColumns(null_safe_keys),
            *null_safe_keys,
        )
        if seen_keys is not None:
            deduped_df = deduped_df.join(
                seen_keys.withColumns(null_safe_keys).select(*null_safe_keys),
                list(null_safe_keys),
                "left_anti",
            )
        return clean_rows(unique_df, self.entity).unionByName(
            deduped_df.drop(*null_safe_keys)
        )

    def _seen_keys(self, batch_df: DataFrame) -> DataFrame:
        """Return the keys in the micro-batch that already exist in the table."""
        key = self.entity.key
        batch_keys, stored_keys = run_concurrently(
            batch_df.sparkSession,
            lambda: materialize(build_key_set(batch_df, key)),
            self._stored_keys,
        )
        return intersect_key_sets(
            prune_by_keys(stored_keys, batch_keys, "word"), batch_keys, key
        )

    def _stored_keys(self) -> DataFrame:
        """Return the key set for the whole table. Each append's key set is built once, on first use."""
        for label in set(self.table.labels()) - set(self._keys.labels()):
            self._keys.append(
                build_key_set(self.table.read([label]), self.entity.key), label
            )
        return self._keys.read()
