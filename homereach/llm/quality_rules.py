"""Text quality filters with statistically certified cutoffs, using only built-in Spark functions.

A rule rejects a text when its metric, such as symbols per word, exceeds a cutoff. Candidate cutoffs
are fitted on a training split of the labelled texts. The holdout split then determines how far to
relax them for each stratum: a slack factor is used only if an exact binomial test shows that the
stratum's false rejection rate (the fraction of good texts rejected) is within a given bound. Slack
factors are tested from loosest to strictest until one fails, and the significance level is
Bonferroni-corrected so that the guarantee holds for all strata simultaneously (Angelopoulos et al.,
"Learn then Test", 2021).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homereach.llm.expressions import let, sanitize_text
from homereach.operators.joins import skew_join
from homereach.workspace import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_COUNT_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
}
_FEWEST_WORDS, _MOST_REPEATED_PERCENT = 50, 50

# Each rule's metric is a ratio of two counts, given as (numerator, denominator). Higher is worse.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "long_words": ("word_chars", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_phrases": ("n_repeat_words", "n_words"),
}

# Candidate multipliers for relaxing the proposed cutoffs in a stratum.
SLACKS = (1.0, 1.1, 1.25, 1.5, 2.0, 3.0, 5.0, 10.0)

_PROPOSAL_FOLDS = 4
_STEPS_PER_DOUBLING = 8
_LOWEST_STEP = -56
_HIGHEST_STEP = 56
_COST_OF_A_GOOD_TEXT, _LEAST_GAIN = 5, 2


@dataclass(frozen=True)
class Cutoffs:
    """The proposed cutoff for each selected rule, and the slack factor for each stratum.

    ``strata`` has the columns ``stratum``, ``slack`` (null if no factor could be certified),
    ``good`` (the number of good holdout texts tested) and ``pooled`` (whether the stratum was
    pooled with other small strata).
    """

    proposed: dict[str, float]
    strata: DataFrame


def compute_text_stats(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Materialize ``doc_id``, ``stratum``, a text hash and text statistics for each row.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words covered by a trigram that occurs more than
    once. All counts are 0 for null or empty text. ``base_failed`` flags texts that fail regardless
    of the labels: those with fewer than 50 words, or with more than half of their words repeated.
    """

    def build_stats_struct(text: Column, words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
        counts = {
            name: F.regexp_count(text, F.lit(pattern))
            for name, pattern in _COUNT_PATTERNS.items()
        }
        counts |= {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_lines": F.size(lines),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def compute_stats(text: Column) -> Column:
        return let(
            F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
            lambda words: build_stats_struct(text, words),
        )

    stats_df = docs.select(
        *_row_key(stratum_col),
        F.inline(F.transform(F.array(sanitize_text()), compute_stats)),
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > _MOST_REPEATED_PERCENT * n_words
    return materialize(
        stats_df.withColumn("base_failed", (n_words < _FEWEST_WORDS) | is_repetitive)
    )


def fit_cutoffs(
    stats_df: DataFrame,
    labels: DataFrame,
    risk: float = 0.05,
    significance: float = 0.05,
) -> Cutoffs:
    """Fit cutoffs using all ``labels`` (doc_id, quality as 0 or 1; nulls are ignored).

    With probability at least ``1 - significance``, no stratum has a false rejection rate above
    ``risk`` among good texts that pass the base checks. Duplicate texts count as one observation.
    Null is treated as a regular stratum. Strata with too few labels to ever pass a test are pooled,
    and the guarantee then applies to the pool as a whole.
    """
    labels_df = labels.select(
        "doc_id", (F.col("quality").cast("int") == 1).alias("good")
    ).dropna()
    eligible_df = stats_df.filter("NOT base_failed")
    labelled_df = materialize(
        eligible_df.join(labels_df.distinct(), "doc_id").drop("doc_id").distinct()
    )
    is_train = F.pmod("text_hash", F.lit(_PROPOSAL_FOLDS)) == 0
    proposed = _propose_cutoffs(labelled_df.filter(is_train))
    holdout_df = labelled_df.filter(~is_train & F.col("good"))
    severities_df = holdout_df.select(
        "stratum", _most_severe_rule(proposed)["severity"].alias("severity")
    )
    return Cutoffs(
        proposed, materialize(certify_cutoffs(severities_df, risk, significance))
    )


def certify_cutoffs(
    holdout_df: DataFrame, risk: float, significance: float
) -> DataFrame:
    """Build `Cutoffs.strata` from the ``stratum`` and ``severity`` of good holdout texts.

    A text's severity is the minimum slack at which it passes every rule.
    """
    candidates_df = holdout_df.withColumn("slack", F.explode(F.lit(list(SLACKS))))
    counts_df = materialize(
        candidates_df.groupBy("stratum", "slack").agg(
            F.count("*").alias("good"),
            F.count_if(F.expr("severity > slack")).alias("lost"),
        )
    )
    is_first_slack = F.col("slack") == SLACKS[0]
    n_strata = max(counts_df.filter(is_first_slack).count(), 1)
    is_pooled = F.col("good") < math.log(significance / n_strata) / math.log1p(-risk)
    group_key = F.struct(
        is_pooled.alias("pooled"), F.when(~is_pooled, F.col("stratum")).alias("stratum")
    )
    members_df = counts_df.withColumn("group", group_key)
    corrected_level = significance / max(
        members_df.select("group").distinct().count(), 1
    )

    totals_df = members_df.groupBy("group", "slack").agg(
        *(F.sum(c).alias(c) for c in ("good", "lost"))
    )
    n_rejected, n_good = F.col("lost"), F.col("good")
    passes_test = F.when(
        n_rejected < n_good * risk,
        binomial_tail(n_rejected, n_good, risk) <= corrected_level,
    ).otherwise(False)
    slack_window = Window.partitionBy("group").orderBy(F.desc("slack"))
    tested_df = totals_df.withColumn("certified", F.min(passes_test).over(slack_window))
    group_slacks_df = tested_df.groupBy("group").agg(
        F.min(F.when(F.col("certified"), F.col("slack"))).alias("slack"),
        F.max(n_good).alias("good"),
    )
    strata_df = skew_join(
        members_df.filter(is_first_slack).select("stratum", "group"),
        group_slacks_df,
        ["group"],
    )
    return strata_df.select("stratum", "slack", "good", "group.pooled")


def apply_cutoffs(stats_df: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Add a ``kept`` flag and ``failed_rule``, the most severely violated rule, if any.

    A metric equal to its cutoff passes. Only the base checks apply in strata with no labels or no
    certified slack. Duplicate rows are preserved and get the same result.
    """
    slacks_df = cutoffs.strata.select("stratum", "slack")
    joined_df = skew_join(stats_df, slacks_df, ["stratum"], "left", match_nulls=True)
    worst = _most_severe_rule(cutoffs.proposed)
    flagged_df = joined_df.withColumn(
        "failed_rule", F.when(worst.severity > F.col("slack"), worst.rule)
    )
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & F.isnull("failed_rule")
    ).drop("slack")


def drop_rejected(
    docs: DataFrame, results_df: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Return the rows of ``docs`` that `apply_cutoffs` did not reject, unchanged."""
    join_key = F.struct("doc_id", "stratum", "text_hash")
    rejected_df = results_df.filter("NOT kept").select(join_key.alias("key")).distinct()
    keyed_df = docs.select(
        F.struct(*_row_key(stratum_col)).alias("key"), F.struct("*").alias("row")
    )
    return skew_join(keyed_df, rejected_df, ["key"], "left_anti").select("row.*")


def binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """Compute the exact binomial CDF, P(X <= successes), summing the terms in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        ratio = F.try_divide(trials - k + 1, k) * (rate / (1 - rate))
        log_pmf = acc.term + F.log(ratio)
        log_cdf = F.greatest(acc.total, log_pmf) + F.log1p(
            F.exp(-F.abs(acc.total - log_pmf))
        )
        updated = F.struct(log_pmf.alias("term"), log_cdf.alias("total"))
        return F.when(k == 0, acc).otherwise(updated)

    log_pmf_zero = trials * math.log1p(-rate)
    initial = F.struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total"))
    return F.exp(
        F.aggregate(F.sequence(F.lit(0), successes), initial, add_term)["total"]
    )


def _row_key(stratum_col: str) -> list[Column]:
    return [
        F.col("doc_id"),
        F.col(stratum_col).cast("string").alias("stratum"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
    ]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent."""
    n_trigrams = F.size(words) - 2

    def build_trigram(idx: Column) -> Column:
        phrase = F.concat_ws(" ", *(F.get(words, idx + offset) for offset in range(3)))
        return F.struct(phrase.alias("phrase"), idx.alias("at"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def get_word_positions(idx: Column) -> Column:
            starts = [F.get(sorted_trigrams, idx + offset)["at"] for offset in (0, 1)]
            return F.array(*(start + offset for start in starts for offset in range(3)))

        duplicate_indices = F.filter(
            F.sequence(F.lit(0), n_trigrams - 2),
            lambda idx: F.get(sorted_trigrams, idx)["phrase"]
            == F.get(sorted_trigrams, idx + 1)["phrase"],
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    trigrams = F.transform(F.sequence(F.lit(0), n_trigrams - 1), build_trigram)
    return F.when(
        n_trigrams >= 2, let(F.sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def _signal(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _most_severe_rule(proposed: dict[str, float]) -> Column:
    """Return the ``rule`` with the highest metric-to-cutoff ratio, and that ratio as ``severity``."""
    severities = [(F.lit(0.0), "")] + [
        (_signal(r) / cutoff, r) for r, cutoff in proposed.items()
    ]
    return F.array_max(
        F.array(
            *(
                F.struct(s.alias("severity"), F.lit(r).alias("rule"))
                for s, r in severities
            )
        )
    )


def _propose_cutoffs(labelled_df: DataFrame) -> dict[str, float]:
    """Select each rule's cutoff to maximize bad texts rejected, minus a penalty for good ones.

    Metrics are bucketed on a fixed geometric grid. Ties are broken by taking the median cutoff.
    Rules that do not reach the minimum gain are omitted.
    """

    def bucketize(rule: str) -> Column:
        raw_bucket = F.ceil(F.log2(_signal(rule)) * _STEPS_PER_DOUBLING)
        return F.least(
            F.greatest(raw_bucket, F.lit(_LOWEST_STEP)), F.lit(_HIGHEST_STEP)
        )

    buckets_df = labelled_df.select(
        "good", *(bucketize(rule).alias(rule) for rule in RULES)
    )
    gain = F.sum(F.when(F.col("good"), -_COST_OF_A_GOOD_TEXT).otherwise(1))
    histogram_df = (
        buckets_df.unpivot("good", list(RULES), "rule", "step")
        .groupBy("rule", "step")
        .agg(gain)
    )
    histogram, proposed = histogram_df.collect(), {}
    for rule in RULES:
        gains = {
            cutoff: sum(
                net_gain
                for name, bucket, net_gain in histogram
                if name == rule and bucket > cutoff
            )
            for cutoff in range(_LOWEST_STEP, _HIGHEST_STEP)
        }
        if (max_gain := max(gains.values())) >= _LEAST_GAIN:
            best_cutoffs = [
                cutoff for cutoff, net_gain in gains.items() if net_gain == max_gain
            ]
            proposed[rule] = 2 ** (
                best_cutoffs[len(best_cutoffs) // 2] / _STEPS_PER_DOUBLING
            )
    return proposed
