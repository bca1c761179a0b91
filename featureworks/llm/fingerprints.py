"""Fingerprints of texts that add up: a homomorphic hash of the multiset of paragraphs.

Every paragraph (line) has a vector of whole numbers, and a text's fingerprint is the sum of its
paragraphs' vectors, each number modulo a power of two. The order of paragraphs therefore does not
matter, and paragraphs can be added to or taken from a fingerprint without the rest of the text.

The vector has two parts. The first 8 numbers (modulo 2**32) are the SHA-256 of the paragraph, so
different texts practically never agree. The other 128 (modulo 2**24) add +1 or -1 for each pair of
neighbouring words, by a bit of the pair's hash. Their product tells how much two texts share, within
about 0.09.

Only Spark SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT, SIGNS = 8, 128
EXACT_RANGE, SIGN_RANGE = 1 << 32, 1 << 24


def _wrapped(value: Column) -> Column:
    """A number modulo 2**24, as the one nearest to 0."""
    return (F.pmod(value + F.lit(SIGN_RANGE // 2), F.lit(SIGN_RANGE)) - F.lit(SIGN_RANGE // 2)).cast("int")


def text_fingerprints(texts: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    """One row per ``keys`` with ``exact`` (array of long) and ``signs`` (array of int), the two parts of its fingerprint.

    Rows of equal keys are taken together, as one text with the paragraphs of all; null is a key like others. Null
    texts count as empty, and an empty text as one empty paragraph. Other columns are ignored.
    ``signs`` are right as long as no pair of words occurs over 8 million times in a text.
    """
    own = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    paragraphs = texts.select(*own, F.explode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("_p"))
    group = [f"_k{i}" for i in range(len(keys))]
    pairs = F.zip_with("_words", F.slice("_words", 2, F.size("_words")), lambda word, following: F.xxhash64(word, following))
    hashed = paragraphs.select(*group, F.sha2("_p", 256).alias("_sha"), F.split("_p", " ").alias("_words")).select(*group, "_sha", pairs.alias("_pairs"))
    # One row per word; the first of a paragraph also brings the paragraph's own hash.
    rows = hashed.select(*group, "_sha", F.posexplode("_pairs").alias("_at", "_a")).withColumn("_b", F.xxhash64("_a"))
    digits = lambda i: F.conv(F.substring("_sha", 8 * i + 1, 8), 16, 10).cast("long")
    exact = [F.sum(F.when(F.col("_at") == 0, digits(i))).alias(f"_e{i}") for i in range(EXACT)]
    # Two counts share a sum: bit j of the hash in its lower half and bit j + 32 in its upper half.
    both = F.lit((1 << 32) + 1)
    counts = [F.sum(F.shiftrightunsigned(h, j).bitwiseAND(both)).alias(f"_{h[1]}{j}") for h in ("_a", "_b") for j in range(32)]
    sums = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), *exact, *counts)
    ones = lambda c: (F.col(c).bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(c, 32))
    signs = [_wrapped(2 * one - F.col("_n")) for h in "ab" for j in range(32) for one in ones(f"_{h}{j}")]
    return sums.select(
        *[F.col(f"_k{i}").alias(k) for i, k in enumerate(keys)],
        F.array(*[F.pmod(F.col(f"_e{i}"), F.lit(EXACT_RANGE)) for i in range(EXACT)]).alias("exact"),
        F.array(*signs).alias("signs"),
    )


def combined(exact: tuple[Column, Column], signs: tuple[Column, Column], remove: bool = False) -> tuple[Column, Column]:
    """The fingerprint of two texts' paragraphs together, or with ``remove`` of the first without the second's."""
    way = F.lit(-1 if remove else 1)
    return (F.zip_with(*exact, lambda a, b: F.pmod(a + way * b, F.lit(EXACT_RANGE))),
            F.zip_with(*signs, lambda a, b: _wrapped(a.cast("long") + way * b)))


def as_text(exact: Column, signs: Column) -> Column:
    """A fingerprint as hexadecimal digits: 8 for each of the first numbers, 6 for each of the others."""
    digits = lambda values, n, size: F.array_join(F.transform(values, lambda v: F.lpad(F.lower(F.hex(F.pmod(v.cast("long"), F.lit(size)))), n, "0")), "")
    return F.concat(digits(exact, 8, EXACT_RANGE), digits(signs, 6, SIGN_RANGE))


def likeness(a: Column, b: Column) -> Column:
    """How much two texts share, from 0 to 1, by the ``signs`` of their fingerprints; 1 for equal ones."""
    product = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda s, v: s + v)
    size = F.sqrt(product(a, a)) * F.sqrt(product(b, b))
    return F.when(a == b, 1.0).when(size > 0, F.greatest(F.least(product(a, b) / size, F.lit(1.0)), F.lit(0.0))).otherwise(0.0)
