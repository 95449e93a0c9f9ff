"""Quality rules with thresholds calibrated to bound the false rejection rate.

The rules and their candidate cutoffs are fixed in advance, so all labelled documents are a holdout.
Suppose that each of r rules rejects fewer than k of a stratum's n good holdout documents. Then the
probability that their combined false rejection rate in that stratum exceeds `risk` is at most
P(Binomial(n, risk) < r * k), for any distribution (Wald, "An Extension of Wilks' Method for Setting
Tolerance Limits", 1943). This exact tail bound holds for all rules and cutoffs simultaneously, and
a Bonferroni correction extends it to all strata. Among the cutoffs within the bound, each rule uses
the one that best separates the labels, so it doesn't reject good documents unnecessarily.

Uses only built-in DataFrame functions; no rows are transferred to Python.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import listed, stored
from tillhouse.llm.signals import ratio, text_signals
from tillhouse.operators.joins import broadcast_if_small, lookup_join

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
CUTOFFS_PER_RULE = 64


@dataclass(frozen=True)
class Rule:
    """A threshold on the ratio of two signals, with candidate cutoffs from `strict` to `lenient`."""

    part: str
    whole: str
    strict: float
    lenient: float

    def cutoffs_passed(self) -> Column:
        """Count the evenly spaced cutoffs that a text exceeds, starting from the strictest."""
        scaled_ratio = (ratio(self.part, self.whole) - self.strict) / (
            self.lenient - self.strict
        )
        n_exceeded = F.ceil(scaled_ratio * (CUTOFFS_PER_RULE - 1))
        return F.least(F.greatest(n_exceeded, F.lit(0)), F.lit(CUTOFFS_PER_RULE))

    def cutoff(self, step: Column) -> Column:
        return self.strict + (self.lenient - self.strict) * (step - 1) / (
            CUTOFFS_PER_RULE - 1
        )


RULES = {
    "symbols": Rule("n_symbols", "n_words", 0.02, 1.0),
    "non_letters": Rule("n_non_letters", "word_chars", 0.2, 0.8),
    "capitals": Rule("n_capitals", "word_chars", 0.2, 0.9),
    "repeated_lines": Rule("n_dup_lines", "n_lines", 0.2, 0.9),
    "long_words": Rule("word_chars", "n_words", 7.0, 20.0),
}


@dataclass(frozen=True)
class CalibrationConfig:
    """Limits each stratum's false rejection rate to `risk` at the given `confidence` level."""

    risk: float = 0.05
    confidence: float = 0.95
    strata: Sequence[str] = ("lang",)


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    config: CalibrationConfig = CalibrationConfig(),
    rules: Mapping[str, Rule] = RULES,
) -> DataFrame:
    """Return each row's `doc_id`, `stratum`, signals, `base_failed`, `failed_rules` and `kept`.

    A text fails the base rules if it is null, empty, under 20 words long or has over 30% of its
    words in repeated n-grams. The false rejection bound does not cover the base rules.

    `labels` has `doc_id` and `quality` (1 is good). Null ids and labels are ignored, duplicate
    texts count once, and a text is good if any of its labels is 1. Null is a regular stratum.
    Strata with too few labels to satisfy the bound are pooled for calibration; if the pool is still
    too small, only the base rules apply. Returns one row per input row and ignores other columns.
    """
    key_columns = (
        "doc_id",
        _stratum_key(config).alias("stratum"),
        F.xxhash64("text").alias("text_hash"),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    signals = stored(text_signals(documents, *key_columns), "signals").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )
    steps = F.map_from_entries(F.collect_list(F.struct("rule", "step"))).alias("steps")
    cutoffs = calibrate(signals.filter(~F.col("base_failed")), labels, config, rules)
    cutoffs = broadcast_if_small(
        stored(cutoffs.groupBy("stratum").agg(steps), "cutoffs")
    )
    failed = (
        F.when(rule.cutoffs_passed() >= F.col("steps")[name], name)
        for name, rule in rules.items()
    )
    return (
        signals.join(cutoffs, "stratum", "left")
        .select(
            *signals.columns, F.array_compact(F.array(*failed)).alias("failed_rules")
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CalibrationConfig = CalibrationConfig(),
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, preserving all columns."""
    rejected = apply_quality_rules(documents, labels, config).filter(~F.col("kept"))
    join_key = F.struct("doc_id", "stratum", "text_hash").alias("key")
    rejected_keys = stored(rejected.select(join_key), "rejects")
    stratum = _stratum_key(config).alias("stratum")
    text_hash = F.xxhash64("text").alias("text_hash")
    return listed(
        documents, F.struct("doc_id", stratum, text_hash), rejected_keys, "left_anti"
    )


def calibrate(
    signals: DataFrame,
    labels: DataFrame,
    config: CalibrationConfig,
    rules: Mapping[str, Rule] = RULES,
) -> DataFrame:
    """Select a `cutoff` and its index `step` for each `rule` and `stratum`.

    Within the false rejection bound, the cutoff maximises the gain on the holdout: bad texts
    rejected minus good texts rejected. A rule is omitted where no such cutoff has a positive gain.
    If adjacent cutoffs reject the same texts, the middle one is used for a margin on both sides.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    rule_steps = F.array(
        *(F.struct(F.lit(name), rule.cutoffs_passed()) for name, rule in rules.items())
    )
    holdout = (
        signals.join(valid_labels, "doc_id")
        .groupBy("stratum", "text_hash", rule_steps.alias("passed"))
        .agg(F.max(F.col("quality") == 1).alias("is_good"))
        .select("stratum", "is_good", F.inline("passed").alias("rule", "step"))
    )
    count_exprs = F.count_if("is_good").alias("good"), F.count_if(
        ~F.col("is_good")
    ).alias("bad")
    counts = stored(
        holdout.groupBy("stratum", "rule", "step").agg(*count_exprs), "holdout"
    )
    pools = stored(_calibration_pools(signals, counts, config, len(rules)), "pools")

    step_window = Window.partitionBy("pool", "rule").orderBy(F.desc("step"))
    good_rejected, bad_rejected = (
        F.sum(name).over(step_window) for name in ("good", "bad")
    )
    midpoint = F.ceil((F.col("step") + F.lead("step", 1, 0).over(step_window) + 1) / 2)
    best_steps = (
        lookup_join(counts, pools, ["stratum"])
        .groupBy("pool", "allowance", "rule", "step")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .withColumns(
            {
                "lost": good_rejected,
                "gain": bad_rejected - good_rejected,
                "middle": midpoint,
            }
        )
        .filter("step > 0 AND gain > 0 AND lost < allowance")
        .groupBy("pool", "rule")
        .agg(F.max(F.struct("gain", "middle"))["middle"].alias("step"))
    )
    cutoffs = (
        F.when(F.col("rule") == name, rule.cutoff(F.col("step")))
        for name, rule in rules.items()
    )
    return lookup_join(pools, best_steps, ["pool"]).select(
        "stratum", "rule", "step", F.coalesce(*cutoffs).alias("cutoff")
    )


def binomial_critical_values(
    trials: DataFrame, chance: float, doubt: float
) -> DataFrame:
    """For each distinct `n`, return the largest `k` with P(Binomial(n, chance) < k) <= `doubt`.

    `chance` is the success probability and `doubt` is the significance level. The PMF is computed
    from the ratios of consecutive terms. Terms more than 12 standard deviations plus 50 from the
    mean are negligible in double precision, so a billion trials need under 200,000 rows.
    """
    n, k = F.col("n"), F.col("k")
    half_width = 12 * F.sqrt(n * chance * (1 - chance)) + 50
    min_k = F.greatest(F.floor(n * chance - half_width), F.lit(0))
    outcomes = F.sequence(min_k, F.least(F.ceil(n * chance + half_width), n))
    full_window = Window.partitionBy(n)
    running_window = Window.partitionBy(n).orderBy(k)
    log_ratio = F.when(
        k > min_k, F.log((n - k + 1) / k * chance / (1 - chance))
    ).otherwise(0.0)
    return (
        trials.select(n)
        .distinct()
        .withColumn("k", F.explode(outcomes))
        .withColumn("log_term", F.sum(log_ratio).over(running_window))
        .withColumn(
            "term", F.exp(F.col("log_term") - F.max("log_term").over(full_window))
        )
        .withColumn(
            "tail", F.sum("term").over(running_window) / F.sum("term").over(full_window)
        )
        .groupBy(n)
        .agg(F.min(F.when(F.col("tail") > doubt, k)).alias("k"))
    )


def _calibration_pools(
    signals: DataFrame, counts: DataFrame, config: CalibrationConfig, n_rules: int
) -> DataFrame:
    """Assign each `stratum` a `pool`, in which a rule must reject under `allowance` good texts."""
    zero_counts = signals.select("stratum", F.lit(0).cast("long").alias("good"))
    sizes = counts.select("stratum", "good").union(zero_counts).groupBy("stratum")
    sizes = stored(sizes.agg(F.floor(F.sum("good") / n_rules).alias("n")), "strata")
    # Bonferroni correction: the number of labelled strata bounds the number of labelled pools.
    alpha = (1 - config.confidence) / max(sizes.filter("n > 0").count(), 1)

    stratum_limits = lookup_join(
        sizes, binomial_critical_values(sizes, config.risk, alpha), ["n"]
    )
    pool = (
        F.when(F.col("k") >= n_rules, F.col("stratum")).otherwise("rest").alias("pool")
    )
    members = stored(stratum_limits.select("stratum", pool, "n"), "strata")
    pools = members.groupBy("pool").agg(F.sum("n").alias("n"))
    pool_limits = lookup_join(
        pools, binomial_critical_values(pools, config.risk, alpha), ["n"]
    )
    pool_limits = pool_limits.select(
        "pool", F.floor(F.col("k") / n_rules).alias("allowance")
    )
    return lookup_join(members.drop("n"), pool_limits, ["pool"])


def _stratum_key(config: CalibrationConfig) -> Column:
    return F.to_json(F.array(*(F.col(name).cast("string") for name in config.strata)))
