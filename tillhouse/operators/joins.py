"""Join helpers that preserve parallelism when join keys are skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Broadcast limit for 64-bit keys with one numeric value each: a hash table of roughly 100 MB.
MAX_BROADCAST_KEYS = 2_000_000


def prepare_skew_join(df: DataFrame, *keys: str) -> DataFrame:
    """Hide the existing partitioning on `keys` so a shuffle join can split hot keys. The data is unchanged.

    Adaptive query execution (AQE) only splits a skewed partition when both sides of the join come
    directly from a shuffle. A side that was just deduplicated or aggregated by the key reuses
    that partitioning instead, which silently disables skew handling. Recomputing the key
    hides the old partitioning. A side that is small enough is still broadcast.
    """
    # Catalyst folds simpler identity expressions, such as `key + 0`, back into the original column.
    return df.withColumns({key: F.greatest(key, key) for key in keys})


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Perform a skew-tolerant many-to-one join against a lookup table with one row per key."""
    keys = [on] if isinstance(on, str) else on
    return df.join(prepare_skew_join(lookup, *keys), keys, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, so null keys match each other as they do in a group by."""
    aliases = {key: f"_group_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def prune_by_keys(
    history: DataFrame,
    incoming: DataFrame,
    key: str,
    max_words: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Prune a stored table to a superset of the rows whose key, including null, appears in `incoming`.

    This avoids shuffling the full history on each update. The incoming key range is pushed down to
    the Parquet scan, and since IDs mostly increase over time, old files are skipped. The keys are also
    broadcast as a bitmap of at most `max_words` 64-bit words, regardless of key count. Consecutive
    IDs share a word. Hash collisions between words can produce false positives.
    """
    value = F.col(key)
    low, high, null_count = incoming.agg(
        F.min(key), F.max(key), F.count_if(value.isNull())
    ).first()
    int_key = (
        value
        if isinstance(history.schema[key].dataType, IntegralType)
        else F.xxhash64(value)
    )
    word = F.pmod(F.xxhash64(F.shiftright(int_key.cast("long"), 6)), F.lit(max_words))
    bit = F.pmod(int_key, F.lit(64))
    bit_positions = incoming.dropna(subset=key).select(
        word.alias("_word"), bit.alias("_bit")
    )
    bitmap = bit_positions.groupBy("_word").agg(
        F.expr("bit_or(shiftleft(1L, int(_bit))) AS _bits")
    )
    is_set = (word == F.col("_word")) & (F.getbit("_bits", bit.cast("int")) == 1)
    pruned_df = history.filter(value.between(F.lit(low), F.lit(high))).join(
        F.broadcast(bitmap), is_set, "left_semi"
    )
    return pruned_df.union(history.filter(value.isNull())) if null_count else pruned_df
