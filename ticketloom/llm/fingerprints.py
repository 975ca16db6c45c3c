"""Document fingerprints using consistent weighted sampling (Ioffe, 2010) in pure Spark SQL.

For each sample, a term's hash yields two Gamma(2, 1) variates and one uniform variate. These
quantize the weight axis into steps and assign each step a value. The document's sample is the term
and step with the minimum value. The probability that two documents match on a sample equals their
generalised Jaccard similarity: the sum of per-term minimum weights over the sum of maximum weights.
"""

import math
from bisect import bisect
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.numeric import as_column

N_SAMPLES = 64

# Hex digits per sample. Distinct samples collide with probability 1 / 65,536.
_DIGITS = 4
# Samples computed per aggregation row. Larger values make the generated code slow to compile.
_BAND_SAMPLES = 16
# Each hash is split into two uniform variates and an index into the gamma quantile table.
_V_BITS, _U_BITS, _GAMMA_BITS = 32, 23, 9
# A term is a run of letters, marks and digits, or a single Chinese or Japanese character.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}&&[^" + _CJK_RANGES + "]]+|[" + _CJK_RANGES + "]"


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), *, n_samples: int = N_SAMPLES
) -> DataFrame:
    """Return each row's ``keys`` and the ``fingerprint`` of its ``text``.

    Terms are the lowercased words of the untruncated text, weighted by term frequency. A text with
    no words is treated as a single term, and null is treated as empty. Fingerprints depend only on
    the text, so equal texts have equal fingerprints in any corpus. Null keys and duplicate rows are
    preserved, extra columns are ignored, and empty input returns no rows.

    Terms are counted within each row and samples are aggregated map-side, so neither texts nor
    terms are shuffled.
    """
    key_aliases = [f"key{i}" for i in range(len(keys))]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = (
        docs.select(*keys, text)
        .toDF(*key_aliases, "text")
        .withColumn("version", F.xxhash64("text"))
    )
    terms = _compute_term_frequencies(texts, [*key_aliases, "version"])
    fingerprints = _compute_weighted_minhash(
        terms, [*key_aliases, "version"], n_samples
    )
    with_duplicates = fingerprints.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return with_duplicates.select(*key_aliases, "fingerprint").toDF(
        *keys, "fingerprint"
    )


def fingerprint_terms(
    terms: DataFrame, keys: Sequence[str] = ("doc_id",), *, n_samples: int = N_SAMPLES
) -> DataFrame:
    """Compute one ``fingerprint`` per value of ``keys`` from rows of ``term`` and ``weight``.

    Use this for custom weights such as TF-IDF. Duplicate terms use their maximum weight. Null terms
    and weights that are not positive and finite are ignored.
    """
    key_aliases = [f"key{i}" for i in range(len(keys))]
    weight = F.col("weight").cast("double")
    is_valid = F.col("term").isNotNull() & (weight > 0) & (weight < float("inf"))
    hashed = terms.select(
        *keys, F.xxhash64("term"), F.when(is_valid, weight), F.lit(False)
    )
    fingerprints = _compute_weighted_minhash(
        hashed.toDF(*key_aliases, "term", "weight", "is_first"), key_aliases, n_samples
    )
    return fingerprints.drop("copies").toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null.

    This estimates the generalised Jaccard similarity ``J`` with variance ``J (1 - J) / samples``.
    """
    left, right = as_column(left).cast("binary"), as_column(right).cast("binary")
    starts = F.sequence(F.lit(1), F.length(left), F.lit(_DIGITS))
    matches = F.filter(
        starts,
        lambda pos: F.substring(left, pos, _DIGITS) == F.substring(right, pos, _DIGITS),
    )
    return F.array_size(matches) * _DIGITS / F.length(right)


def _compute_term_frequencies(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per distinct ``term`` hash in each text, with its count as ``weight``."""
    words = texts.select(
        *keys, "text", F.regexp_extract_all(F.lower("text"), F.lit(_TERM_PATTERN), 0)
    )
    hashed = words.toDF(*keys, "text", "words").selectExpr(
        *keys,
        "transform(if(size(words) > 0, words, array(text)), word -> xxhash64(word)) AS terms",
    )
    # Exploding a single-element array makes Spark run the sort in generated code, and only once.
    sorted_terms = hashed.selectExpr(
        *keys, "explode(array(terms)) AS terms"
    ).selectExpr(*keys, "explode(array(sort_array(terms))) AS terms")
    run_ends_sql = (
        "filter(sequence(1, size(terms)), at -> NOT terms[at - 1] <=> get(terms, at))"
    )
    runs = sorted_terms.withColumn("ends", F.expr(run_ends_sql))
    return runs.selectExpr("*", "posexplode_outer(ends) AS (run, end)").selectExpr(
        *keys,
        "terms[end - 1] AS term",
        "double(end - coalesce(get(ends, run - 1), 0)) AS weight",
        "run = 0 AS is_first",
    )


def _compute_weighted_minhash(
    terms: DataFrame, keys: Sequence[str], n_samples: int
) -> DataFrame:
    """Aggregate by ``keys`` into a ``fingerprint`` and ``copies``, the count of ``is_first`` rows.

    A sample's minimum value identifies its term and step, so only the hash of that value is stored.
    """
    if n_samples < 1:
        raise ValueError("n_samples must be positive")
    minima_sql = ", ".join(
        f"min({_sample_value_sql(i)})" for i in range(min(n_samples, _BAND_SAMPLES))
    )
    bands = F.explode(F.sequence(F.lit(0), F.lit(n_samples - 1), F.lit(_BAND_SAMPLES)))
    by_band = terms.withColumn("band", bands).groupBy(*keys, "band")
    band_minima = by_band.agg(
        F.expr(f"array({minima_sql}) AS least"), F.count_if("is_first").alias("copies")
    )
    digits_sql = (
        f"transform(least, x -> right(lpad(hex(xxhash64(x)), 16, '0'), {_DIGITS}))"
    )
    sorted_bands_sql = f"sort_array(collect_list(struct(band, array_join({digits_sql}, '') AS digits))).digits"
    return band_minima.groupBy(*keys).agg(
        F.expr(
            f"lower(left(array_join({sorted_bands_sql}, ''), {n_samples * _DIGITS})) AS fingerprint"
        ),
        F.max("copies").alias("copies"),
    )


def _sample_value_sql(sample_idx: int) -> str:
    """Build SQL for Ioffe's ``c / (y * exp(r))``, an exponential variate with rate ``weight``.

    With ``r = -ln(u * v)``, the offset ``-ln(u) / r`` is uniform and independent of ``r``. Step 0
    then spans ``u`` to ``1 / v``, and each subsequent step multiplies the value by ``u * v``.
    Logarithms are slow in Spark, so ``c`` comes from a lookup table and the most common steps are
    resolved with comparisons.
    """
    hash_sql = f"xxhash64(term ^ (band | {sample_idx}))"
    v, u = (
        f"((double(shiftrightunsigned({hash_sql}, {shift}) & {2**width - 1}L) + 0.5D) * {2.0**-width}D)"
        for shift, width in ((_GAMMA_BITS + _U_BITS, _V_BITS), (_GAMMA_BITS, _U_BITS))
    )
    quantiles_sql = (
        f"CAST(split('{' '.join(map(str, gamma_quantiles()))}', ' ') AS array<double>)"
    )
    return f"""{quantiles_sql}[int({hash_sql} & {2**_GAMMA_BITS - 1})] * {v} * CASE
        WHEN weight * {v} < 1 AND weight >= {u} THEN 1D
        WHEN weight > 1 AND weight * {v} * {u} * {v} < 1 THEN {u} * {v}
        ELSE pow({u} * {v}, floor(ln(weight / {u}) / -ln({u} * {v})))
    END"""


@cache
def gamma_quantiles() -> tuple[float, ...]:
    """Return evenly spaced quantiles of Gamma(2, 1), to four decimal places."""

    def gamma_cdf(scaled_x: int) -> float:
        return 1 - (1 + scaled_x / 1e4) * math.exp(-scaled_x / 1e4)

    probabilities = ((i + 0.5) / 2**_GAMMA_BITS for i in range(2**_GAMMA_BITS))
    return tuple(bisect(range(10**6), p, key=gamma_cdf) / 1e4 for p in probabilities)
