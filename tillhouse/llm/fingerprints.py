"""Document fingerprints using consistent weighted sampling, built only from Spark SQL functions.

Implements Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).
For each sample and term, r and c are drawn from Gamma(2, 1) and b from Uniform(0, 1), seeded by the
term's hash. A term with weight w then has the rank

    ln a = ln c - r * (floor(ln w / r + b) - b + 1)

and the sample is the minimum-rank term, together with that floor value. Two documents match on a sample
with probability equal to their generalised Jaccard similarity: the sum of per-term minimum weights divided
by the sum of per-term maximum weights. The rank depends only on the sample, so it is used as its identifier.
"""

from __future__ import annotations

import random
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGITS_PER_SAMPLE = 4
# The minimum `a` is exponential with rate equal to the total weight. It exceeds 20x its mean with probability ~2e-9.
_CONTENDING_MEANS = 20


def compute_weighted_fingerprints(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64
) -> DataFrame:
    """Return each document's `keys` and the `fingerprint` of its `text`, with four hex digits per sample.

    Terms are lower-cased, whitespace-delimited words, weighted by term frequency. Null, empty and
    blank texts get the same fingerprint. Rows with equal keys, including nulls, are treated as one
    document in which each term takes its maximum weight, so duplicate rows have no effect.
    Other columns are ignored. Terms are counted within each row and are never shuffled.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    terms = _compute_term_weights(
        documents.select(*keys, "text").toDF(*key_aliases, "text"), key_aliases
    )
    rng = random.Random(0)
    min_ranks = [
        F.expr(f"min({_build_rank_sql(rng.getrandbits(63))}) AS rank_{sample}")
        for sample in range(samples)
    ]
    hex_digits = [
        f"right(hex(xxhash64(rank_{sample}) | -65536), {_DIGITS_PER_SAMPLE})"
        for sample in range(samples)
    ]
    fingerprint = F.expr(f"lower(concat({', '.join(hex_digits)}))")
    return (
        terms.groupBy(*key_aliases)
        .agg(*min_ranks)
        .select(*key_aliases, fingerprint)
        .toDF(*keys, "fingerprint")
    )


def likeness(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    left, right = (
        F.regexp_extract_all(column, F.lit("." * _DIGITS_PER_SAMPLE), 0)
        for column in (left, right)
    )
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a == b),
        F.struct(F.lit(0).alias("equal"), F.lit(0).alias("all")),
        lambda acc, is_match: F.struct(
            (acc.equal + is_match.cast("int")).alias("equal"),
            (acc.all + 1).alias("all"),
        ),
        lambda acc: F.try_divide(acc.equal, acc.all),
    )


def _compute_term_weights(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per distinct word by run-length encoding the sorted word hashes. Blank text has one empty word."""
    words = F.split(
        F.lower(F.btrim(F.coalesce("text", F.lit("")), F.lit(string.whitespace))),
        r"\s+",
    )
    hashed = documents.select(
        *keys,
        F.sort_array(F.transform(words, lambda word: F.xxhash64(word))).alias("words"),
    )
    run_starts = "filter(transform(words, (word, i) -> IF(i = 0 OR word != words[i - 1], i, -1)), i -> i >= 0)"
    # Use an outer explode: for an inner one, Catalyst would add a filter that re-sorts the array for every word.
    runs = hashed.selectExpr("*", f"{run_starts} AS starts").selectExpr(
        "*", "posexplode_outer(starts) AS (run, start)"
    )
    weight = "double(coalesce(get(starts, run + 1), size(words)) - start)"
    # These values are never null. Coalescing marks them non-nullable, so codegen skips the per-sample null checks.
    return runs.selectExpr(
        *keys,
        "coalesce(words[start], 0) AS term",
        f"coalesce(IF({weight} = 1, 0D, ln({weight})), 0D) AS log_weight",
        f"coalesce({_CONTENDING_MEANS} * {weight} / size(words), 0D) AS contention",
    )


def _build_rank_sql(seed: int) -> str:
    """Build the SQL for `ln a`. It evaluates to null when a logarithm-free bound rules the term out as the minimum."""

    def build_uniform_sql(bit_offset: int, num_bits: int) -> str:
        return f"(((shiftright(xxhash64(term ^ {seed}L), {bit_offset}) & {2**num_bits - 1}) + 0.5D) * {2.0**-num_bits!r}D)"

    # The negative log of the product of two uniform variates is Gamma(2, 1).
    exp_minus_r = f"({build_uniform_sql(0, 15)} * {build_uniform_sql(15, 15)})"
    exp_minus_c = f"({build_uniform_sql(30, 12)} * {build_uniform_sql(42, 12)})"
    r = f"(-ln({exp_minus_r}))"
    c = f"(-ln({exp_minus_c}))"
    b = build_uniform_sql(54, 10)
    step = f"IF(log_weight = 0, 0, floor(log_weight / {r} + {b}))"
    # a * w >= c * exp(-r) >= (1 - exp(-c)) * exp(-r)
    is_candidate = f"(1 - {exp_minus_c}) * {exp_minus_r} < contention"
    return f"IF({is_candidate}, ln({c}) - {r} * ({step} - {b} + 1), NULL)"
