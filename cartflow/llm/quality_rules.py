"""Quality rules with cutoffs calibrated to bound the false rejection rate in every stratum.

Uses Learn then Test (Angelopoulos et al., 2021). A third of the labels is used to propose a cutoff for each rule.
These define increasingly strict rule sets, indexed by ``rung``, from rejecting nothing up to the proposed cutoffs.
The remaining labels are the holdout: each stratum gets the strictest rule set whose false rejection rate is
certified by an exact binomial test. The rule sets are nested, so no multiple-testing correction is needed within
a stratum; a Bonferroni correction is applied across strata.

Implemented entirely with built-in DataFrame functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.algorithms.joins import skew_safe_join
from cartflow.llm.columns import WORD_PATTERN, let, text_or_empty, split_words
from cartflow.sources.scratch import materialize, materialize_with_metrics

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_echoes",
)

# Each rule is a (numerator, denominator) pair and rejects a document when the ratio exceeds its cutoff.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_phrases": ("n_repeat_words", "n_words"),
    "echoed_words": ("n_echoes", "n_words"),
}

_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 5
_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20

_LEVELS = 100
_STRICTNESS_STEPS = 10


def with_quality_counts(docs: DataFrame) -> DataFrame:
    """Add or overwrite the ``COUNT_COLUMNS``, computed over the full ``text``. All counts are zero for null text.

    ``word_chars`` counts code points in words. ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once.
    ``n_echoes`` counts words equal to the previous word.
    """
    text = text_or_empty()

    def compute_counts(words: Column, lines: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(_SYMBOL)),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated(words),
            F.size(lines),
            F.regexp_count(text, F.lit(r"\p{Lu}")),
            F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1))),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(COUNT_COLUMNS, values)
            )
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Emit the counts through a generator (inline) so they are computed once, however often later filters use them.
    return docs.drop(*COUNT_COLUMNS).select(
        "*",
        F.inline(
            F.zip_with(F.array(split_words(text)), F.array(lines), compute_counts)
        ),
    )


def _count_repeated(words: Column) -> Column:
    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_entries, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        newly_covered = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(newly_covered, F.lit(0), lambda acc, count: acc + count)

    def count_repeated_words(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            let(let(F.sort_array(entries), find_duplicate_starts), count_covered_words)
        )

    positions = F.sequence(F.lit(1), F.size(words) - _WINDOW_WORDS + 1)
    ngrams = F.transform(
        positions,
        lambda position: F.array_join(F.slice(words, position, _WINDOW_WORDS), " "),
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS, let(ngrams, count_repeated_words)
    ).otherwise(0)


def _fails_base_rules() -> Column:
    """Flag documents with too few words or too many in repeated n-grams. These base rules need no labels."""
    n_words = F.col("n_words")
    return (n_words < _MIN_WORDS) | (
        100 * F.col("n_repeat_words") > _MAX_REPEAT_PERCENT * n_words
    )


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))


def _violated_rules(cutoffs: dict[str, float], strictness: Column) -> Column:
    """Return the names of the rules a document violates.

    Effective cutoffs decrease geometrically from 1 at strictness 0 to ``cutoffs`` at maximum strictness.
    """
    violations = (
        F.when(
            _rule_ratio(rule) > F.pow(F.lit(cutoff), strictness / _STRICTNESS_STEPS),
            rule,
        )
        for rule, cutoff in cutoffs.items()
    )
    return F.array_compact(F.array(*violations).cast("array<string>"))


def _stratum_key(stratum_col: str) -> Column:
    """Build a null-safe join key by wrapping the column in a struct, where nulls compare equal."""
    return F.struct(F.col(stratum_col).alias("value"))


@dataclass(frozen=True)
class Calibration:
    """The proposed cutoffs, plus ``rung``, ``good``, ``rejected`` and ``p_value`` for each certified stratum."""

    stratum: str
    proposal: dict[str, float]
    certified: DataFrame


def calibrate(
    counts_df: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> Calibration:
    """Calibrate cutoffs using all ``labels`` (``doc_id``; ``label`` 1 for good, 0 for bad; nulls are ignored).

    With the given confidence, simultaneously across all strata, the calibrated rules reject at most
    ``max_false_rejection`` of the good documents that pass the base rules. Strata with no labels, or too few to
    certify this, use only the base rules. Null is its own stratum, and duplicate rows are counted once.
    """
    doc_labels_df = (
        labels.dropna(subset="label")
        .groupBy("doc_id")
        .agg(F.max(F.col("label").cast("int") == 1).alias("good"))
    )
    examples_df = counts_df.select(
        "doc_id", _stratum_key(stratum_col).alias("stratum"), *COUNT_COLUMNS
    ).distinct()
    examples_df = materialize(
        examples_df.join(doc_labels_df, "doc_id").filter(
            ~(F.col("good") & _fails_base_rules())
        )
    )
    is_train = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    cutoffs = _propose_cutoffs(
        examples_df.filter(is_train), cost_of_good=1 / max_false_rejection
    )

    rejections = (
        F.count_if(F.size(_violated_rules(cutoffs, F.lit(strictness))) > 0)
        for strictness in range(_STRICTNESS_STEPS + 1)
    )
    holdout = examples_df.filter(~is_train & F.col("good")).groupBy("stratum")
    stats_df = holdout.agg(
        F.count("*").alias("good"), F.array(*rejections).alias("rejections")
    )
    stats_df, metrics = materialize_with_metrics(stats_df, strata=F.count("*"))
    tests_df = stats_df.select(
        "stratum", "good", F.posexplode("rejections").alias("rung", "rejected")
    )
    tests_df = tests_df.withColumn(
        "p_value",
        binomial_p_value(F.col("rejected"), F.col("good"), max_false_rejection),
    )
    # Rejections and p-values are non-decreasing in strictness, so every step below the highest passing one also passes.
    passed = tests_df.filter(
        F.col("p_value") <= (1 - confidence) / max(metrics["strata"], 1)
    ).groupBy("stratum")
    certified_df = passed.agg(
        *(F.max(name).alias(name) for name in ("rung", "good", "rejected", "p_value"))
    )
    return Calibration(stratum_col, cutoffs, materialize(certified_df))


def _propose_cutoffs(train_df: DataFrame, cost_of_good: float) -> dict[str, float]:
    """Return the median gain-maximising cutoff for each rule, omitting rules with no positive gain.

    Rejecting a bad document gains 1, and rejecting a good one costs ``cost_of_good`` (rounded).
    """
    levels = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.ceil(_rule_ratio(rule) * _LEVELS).alias("level"),
        )
        for rule in RULES
    )
    gain = F.when(F.col("good"), -round(cost_of_good)).otherwise(1).alias("gain")
    histogram_df = (
        train_df.select(F.inline(F.array(*levels)), gain)
        .groupBy("rule", "level")
        .agg(F.sum("gain").alias("gain"))
    )
    exceeded_cutoffs = F.explode(F.sequence(F.lit(1), F.col("level") - 1))
    gains = (
        histogram_df.filter("level > 1")
        .withColumn("cutoff", exceeded_cutoffs)
        .groupBy("rule", "cutoff")
    )
    gains = gains.agg(F.sum("gain").alias("gain")).withColumn(
        "best", F.max("gain").over(Window.partitionBy("rule"))
    )
    best_cutoffs = dict(
        gains.filter("gain = best AND gain > 0")
        .groupBy("rule")
        .agg(F.median("cutoff"))
        .collect()
    )
    return {
        rule: best_cutoffs[rule] / _LEVELS for rule in RULES if rule in best_cutoffs
    }


def binomial_p_value(events: Column, trials: Column, rate: float) -> Column:
    """Return the exact lower-tail binomial p-value, or 1 if the observed rate exceeds ``rate``.

    Terms more than ten standard deviations below ``events`` are negligible at double precision.
    """
    log_pmf = (
        _log_factorial(trials)
        - _log_factorial(events)
        - _log_factorial(trials - events)
    )
    log_pmf += events * math.log(rate) + (trials - events) * math.log1p(-rate)
    lower_bound = F.greatest(F.lit(0), events - F.ceil(10 * F.sqrt(trials * rate)) - 50)
    cdf_to_pmf_ratio = F.aggregate(
        F.sequence(lower_bound, events.cast("long")),
        F.lit(0.0),
        lambda acc, k: 1 + acc * k * (1 - rate) / ((trials - k + 1) * rate),
    )
    return F.when(events <= trials * rate, F.exp(log_pmf) * cdf_to_pmf_ratio).otherwise(
        1.0
    )


def _log_factorial(count: Column) -> Column:
    """Return ``log(count!)``, using Stirling's series above 20, where it is accurate to double precision."""
    n = count.cast("double")
    stirling = (
        (n + 0.5) * F.log(n)
        - n
        + math.log(math.tau) / 2
        + 1 / (12 * n)
        - 1 / (360 * n**3)
        + 1 / (1260 * n**5)
    )
    return F.when(count <= 20, F.log(F.factorial(count.cast("int")))).otherwise(
        stirling
    )


def apply_quality_rules(counts_df: DataFrame, calibration: Calibration) -> DataFrame:
    """Add or overwrite ``base_failed``, ``kept`` and ``broken_rules`` on documents that have quality counts.

    Rows are evaluated independently. A ratio equal to its cutoff passes.
    """
    row_struct = F.struct("*").alias("row")
    df = counts_df.drop("base_failed", "kept", "broken_rules")
    df = df.select(
        row_struct, _stratum_key(calibration.stratum).alias("stratum"), *COUNT_COLUMNS
    )
    df = skew_safe_join(
        df, calibration.certified.select("stratum", "rung"), ["stratum"]
    )
    violations = _violated_rules(calibration.proposal, F.coalesce("rung", F.lit(0)))
    passes_rules = ~_fails_base_rules() & (F.size(violations) == 0)
    return df.select(
        "row.*",
        _fails_base_rules().alias("base_failed"),
        passes_rules.alias("kept"),
        violations.alias("broken_rules"),
    )
