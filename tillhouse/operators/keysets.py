"""Exact sets of integer keys, stored as bitmaps with one 64-bit word per row.

Sequential IDs compress 64-fold before any shuffle. Sparse IDs take one row each,
the same as without a bitmap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import zero_if_null
from tillhouse.operators.joins import MAX_BROADCAST_KEYS, null_safe_join


def build_key_set(df: DataFrame, key: str, *group_cols: str) -> DataFrame:
    """Build a bitmap of the keys in each group.

    `word` indexes a block of 64 keys and `bits` marks those present. A null key has a null `word`.
    """
    bits = F.expr(f"bit_or(shiftleft(1L, int(coalesce({key}, 0) & 63))) AS bits")
    return df.groupBy(*group_cols, F.shiftright(key, 6).alias("word")).agg(bits)


def intersect_key_sets(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the intersection of two key sets, unpacked into a column named `key`."""
    return (
        null_safe_join(left, right.withColumnRenamed("bits", "other_bits"), ["word"])
        .selectExpr("word", "bits & other_bits AS bits")
        .filter("bits != 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(bits, bit) = 1")
        .selectExpr(f"shiftleft(word, 6) | bit AS {key}")
    )


def find_duplicate_key_candidates(df: DataFrame, key: str) -> DataFrame:
    """Return a key set containing every duplicate key, possibly with false positives. Null is treated as 0.

    XOR parity detects keys that occur twice. If that does not account for the row count of a byte in a word, all
    keys present in that byte are included, so a key with more copies adds at most seven false positives.
    """
    bit_index = f"int(coalesce({key}, 0) & 63)"
    bit_mask = F.expr(f"shiftleft(1L, {bit_index})")
    row_counts, candidate_masks = [], []
    for byte in range(8):
        present, even = (
            f"({bits} & shiftleft(255L, {8 * byte}))" for bits in ("present", "even")
        )
        row_counts.append(
            F.expr(f"count_if(shiftright({bit_index}, 3) = {byte}) AS copies_{byte}")
        )
        candidate_masks.append(
            f"if(copies_{byte} = bit_count({present}) + bit_count({even}), {even}, {present})"
        )
    return (
        df.groupBy(F.shiftright(zero_if_null(key), 6).alias("word"))
        .agg(
            *row_counts,
            F.bit_or(bit_mask).alias("present"),
            F.bit_xor(bit_mask).alias("odd"),
        )
        .withColumn("even", F.expr("present & ~odd"))
        .selectExpr("word", f"{' | '.join(candidate_masks)} AS bits")
        .filter("bits != 0")
    )


def split_by_key_set(
    df: DataFrame, key_set: DataFrame, key: str, max_words: int = MAX_BROADCAST_KEYS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches against a key set, without shuffling it.

    The set is broadcast as at most `max_words` words. Hash collisions only add false positives to the first result.
    """

    def hash_to_slot(word: Column) -> Column:
        return F.pmod(F.xxhash64(word.cast("long")), F.lit(max_words))

    bitmap = F.broadcast(
        key_set.groupBy(hash_to_slot(zero_if_null("word")).alias("_slot")).agg(
            F.bit_or("bits").alias("_bits")
        )
    )
    in_slot = hash_to_slot(F.shiftright(zero_if_null(key), 6)) == F.col("_slot")
    is_set = in_slot & F.expr(f"getbit(_bits, int(coalesce({key}, 0) & 63)) = 1")
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")
