"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur. Each of ``SAMPLES``
hash functions gives a word gamma-distributed numbers that depend on the word
alone; together with its weight they yield a value, and the word with the least
value is the sample (Ioffe's improved consistent weighted sampling). Two texts
agree in one sample with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
DIGITS = 8  # hexadecimal digits kept of each sample


def word_weights(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``term`` (a word's 64-bit hash) and ``weight`` (its count). A
    text without words has one empty word, so it gets a fingerprint as well.

    Words are counted within their row, as runs of equal hashes in order, so no
    table of all words of many texts is ever held or spilled."""
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    words = F.when(F.size(words) > 0, words).otherwise(F.array(F.lit("")))
    hashed = texts.select(*keys, F.sort_array(F.transform(words, lambda word: F.xxhash64(word))).alias("_terms"))
    starts = F.filter(F.sequence(F.lit(0), F.size("_terms") - 1),
                      lambda i: ~F.get("_terms", i).eqNullSafe(F.get("_terms", i - 1)))
    runs = F.transform("_starts", lambda start, k: F.struct(
        F.get("_terms", start).alias("term"),
        (F.coalesce(F.get("_starts", k + 1), F.size("_terms")) - start).alias("weight")))
    return hashed.withColumn("_starts", starts).select(*keys, F.inline(runs))


def _uniforms(term: Column, number: int) -> list[Column]:
    """Two independent numbers within (0, 1), 32 bits each, from one hash."""
    bits = F.xxhash64(term, F.lit(number))
    return [(half + 0.5) * 2.0**-32 for half in (F.shiftrightunsigned(bits, 32), bits.bitwiseAND(F.lit((1 << 32) - 1)))]


def sample_value(term: Column, weight: Column, number: int) -> Column:
    """The word's value under one hash function.

    The sampling draws two gamma numbers, a step and a scale, and a uniform shift, and
    rounds the logarithm of the weight down to a level of the shifted steps. The shift cuts a
    gamma-distributed step into two independent exponential numbers, ``-log(u1)`` and
    ``-log(u2)``, so the value is ``scale * u2 * (u1 * u2) ** level``. Below a weight of
    ``1 / u2`` the level is 0, and the scale takes the only logarithm.
    """
    (u1, u2), (u3, u4) = _uniforms(term, 2 * number), _uniforms(term, 2 * number + 1)
    first = -F.log(u3 * u4) * u2
    level = F.floor((F.log(weight) - F.log(u1)) / -F.log(u1 * u2))
    return F.when(weight * u2 < 1.0, first).otherwise(first * F.pow(u1 * u2, level))


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the ``fingerprint`` of each row's ``text``.

    ``keys`` must tell the rows apart. If ``texts`` is already partitioned by some of the keys, nothing is shuffled.
    Equal texts have equal fingerprints; a null text counts as empty.
    """
    weights = word_weights(texts, keys)
    least = weights.groupBy(*keys).agg(*[
        F.min(sample_value(F.col("term"), F.col("weight"), k)).alias(f"sample_{k}") for k in range(SAMPLES)])
    # A sample's value identifies its word and weight, so its hash stands for both.
    digits = [F.lpad(F.right(F.hex(F.xxhash64(f"sample_{k}")), F.lit(DIGITS)), DIGITS, "0") for k in range(SAMPLES)]
    return least.select(*keys, F.concat(*digits).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """The share of samples on which two fingerprints agree, 0 to 1."""
    agree = F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda k: F.substring(one, k * DIGITS + 1, F.lit(DIGITS))
                     == F.substring(other, k * DIGITS + 1, F.lit(DIGITS)))
    return F.size(agree) / F.lit(float(SAMPLES))
