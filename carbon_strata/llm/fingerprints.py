"""Document fingerprints via consistent weighted sampling (Ioffe, 2010), using only Spark SQL functions.

A document is a bag of lowercase words weighted by term frequency. Each sample derives two Gamma(2, 1)
values and one uniform value per word from the word's hash, and selects the word and quantised weight
with the lowest score. The probability that two documents match in a sample is their generalised Jaccard
similarity: the sum of the minimum weights divided by the sum of the maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbon_strata.llm.words import WORD

SAMPLES = 64
DIGITS_PER_SAMPLE = 4
# The minimum score times the document's total weight follows a standard exponential distribution. It
# exceeds this cutoff about once in a million samples, less often than two samples' digits collide.
_HOPELESS_SCORE = 14


def fingerprint_documents(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = SAMPLES
) -> DataFrame:
    """Return each row's ``keys`` and the ``fingerprint`` of its ``text``, with four hex digits per sample.

    Words are counted within each row and samples are aggregated map-side, so only complete signatures
    are shuffled. Texts with the same term frequencies share a fingerprint, as do all null, empty and
    blank texts. Long texts are not truncated. Rows with null or duplicate keys are all preserved, and
    an empty corpus returns no rows.
    """
    if samples < 1:
        raise ValueError("a fingerprint needs at least one sample")
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = docs.select(
        *keys, F.coalesce(F.col("text").cast("string"), F.lit(""))
    ).toDF(*key_aliases, "text")
    # A score identifies its word and quantised weight, so each sample only needs to keep the minimum score.
    min_scores = [
        F.expr(f"min({_sample_score_sql(sample)}) AS sample_{sample}")
        for sample in range(samples)
    ]
    row_count = F.expr("count_if(nvl(place, 0) = 0) AS copies")
    signatures = (
        _weighted_terms(texts, key_aliases)
        .groupBy(*key_aliases, "text_hash")
        .agg(row_count, *min_scores)
    )
    scores_sql = ", ".join(f"sample_{sample}" for sample in range(samples))
    digits_sql = f"transform(array({scores_sql}), score -> right(lpad(hex(xxhash64(score)), 16, '0'), {DIGITS_PER_SAMPLE}))"
    fingerprints = signatures.selectExpr(
        *key_aliases,
        f"lower(array_join({digits_sql}, '')) AS fingerprint",
        "int(copies) AS copies",
    )
    exploded = fingerprints.withColumn(
        "copies", F.explode(F.array_repeat(F.lit(0), "copies"))
    )
    return exploded.drop("copies").toDF(*keys, "fingerprint")


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate similarity as the fraction of samples in which two fingerprints match."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(DIGITS_PER_SAMPLE))
    left, right, width = (
        left.cast("binary"),
        right.cast("binary"),
        F.lit(DIGITS_PER_SAMPLE),
    )
    matches = F.filter(
        starts, lambda start: left.substr(start, width) == right.substr(start, width)
    )
    return F.size(matches) / F.size(starts)


def _weighted_terms(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run-length encode each text's sorted word hashes into one row per term, or one null-term row if it has none."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0)
    hashes = F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))
    hashed_texts = texts.select(
        *keys, F.xxhash64("text").alias("text_hash"), hashes.alias("hashes")
    )
    run_ends_sql = "filter(transform(hashes, (hash, at) -> if(hash <=> get(hashes, at + 1), 0, at + 1)), at -> at > 0)"
    runs = hashed_texts.withColumn("ends", F.expr(run_ends_sql)).selectExpr(
        "*", "posexplode_outer(ends) AS (place, run_end)"
    )
    terms = runs.selectExpr(
        "*",
        "get(hashes, run_end - 1) AS term",
        "run_end - nvl(get(ends, place - 1), 0) AS weight",
    )
    cutoff_sql = f"{_HOPELESS_SCORE}D * weight / greatest(size(hashes), 1)"
    return terms.selectExpr(
        *keys,
        "text_hash",
        "place",
        "term",
        "ln(weight) AS log_weight",
        f"{cutoff_sql} AS reach",
    )


def _sample_score_sql(sample: int) -> str:
    """Build the SQL for a term's score in one sample, which is null if a logarithm-free lower bound prunes it.

    The score is at least ``c * exp(-r) / weight``, and ``c`` is at least ``1 - exp(-c)``.
    """

    def product_of_uniforms(draw: int) -> str:
        bits = f"xxhash64({3 * sample + draw}, term)"
        return f"((shiftrightunsigned({bits}, 32) + 0.5D) * (({bits} & 4294967295) + 0.5D) * {2.0**-64!r}D)"

    exp_minus_r = product_of_uniforms(0)
    exp_minus_c = product_of_uniforms(1)
    r = f"(-ln({exp_minus_r}))"
    c = f"(-ln({exp_minus_c}))"
    beta = f"(shiftrightunsigned(xxhash64({3 * sample + 2}, term), 11) * {2.0**-53!r}D)"
    step = f"if(log_weight = 0, 0, floor(log_weight / {r} + {beta}))"
    return f"if((1 - {exp_minus_c}) * {exp_minus_r} < reach, float({c} * exp({r} * ({beta} - {step} - 1))), NULL)"
