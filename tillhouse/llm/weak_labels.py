"""A weakly supervised quality classifier trained on overlapping, sometimes conflicting heuristics.

Each labeller votes good or bad on a text, or abstains. Spark counts the vote patterns over the
whole corpus, and expectation-maximisation (Dawid and Skene, 1979) uses these counts to estimate
each labeller's confusion matrix, and so its accuracy. The posterior of a text's vote pattern is its
soft label. A hashed linear scorer is trained on the soft labels and is the only model used to score
the corpus.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import sliced_udf, sanitise_text
from tillhouse.llm.frames import fit_on_sample
from tillhouse.llm.hashed_scorer import HashedScorer
from tillhouse.llm.signals import ratio, text_signals
from tillhouse.sources.scratch import create_scratch_folder, materialize_to_parquet

log = logging.getLogger(__name__)

BAD, GOOD, ABSTAIN = range(3)
# Vote patterns are collected to the driver, and there can be up to 3 ** MAX_LABELLERS of them.
MAX_LABELLERS = 12
# Prior pseudo-counts for each labeller's votes: correct, incorrect, abstained.
PRIOR_VOTES = (4.0, 0.5, 1.0)
EM_ITERATIONS = 200

Labeller = Callable[[], Column]
Range = tuple[float, float]


def vote(good: Column, bad: Column) -> Column:
    """Build a labeller's vote from two conditions on the columns of `text_signals`."""
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def _ratio_labeller(
    numerator: str, denominator: str, good: Range, fair: Range
) -> Labeller:
    """Build a labeller that votes good if the ratio is within `good` and bad if outside `fair`."""
    return lambda: vote(
        ratio(numerator, denominator).between(*good),
        ~ratio(numerator, denominator).between(*fair),
    )


def _combine_labellers(*labellers: Labeller) -> Labeller:
    """Build a labeller that votes bad if any of `labellers` does, and good if all vote good."""

    def combined_vote() -> Column:
        votes = F.array(*(labeller() for labeller in labellers))
        return vote(~F.array_contains(votes, ABSTAIN), F.array_contains(votes, BAD))

    return combined_vote


_SYMBOL_LABELLER = _ratio_labeller(
    "n_symbols", "n_words", good=(0, 0.02), fair=(0, 0.1)
)
_NON_LETTER_LABELLER = _ratio_labeller(
    "n_non_letters", "word_chars", good=(0, 0.08), fair=(0, 0.25)
)
_UPPERCASE_LABELLER = _ratio_labeller(
    "n_capitals", "word_chars", good=(0, 0.1), fair=(0, 0.3)
)
_WORD_LENGTH_LABELLER = _ratio_labeller(
    "word_chars", "n_words", good=(4, 6.5), fair=(3, 7.5)
)
_SENTENCE_LABELLER = _ratio_labeller(
    "n_stops", "n_words", good=(0.03, 0.25), fair=(0.01, 0.5)
)
_LEXICAL_DIVERSITY_LABELLER = _ratio_labeller(
    "n_distinct_words", "n_words", good=(0.4, 1), fair=(0.15, 1)
)
_DUPLICATE_LINE_LABELLER = _ratio_labeller(
    "n_dup_lines", "n_lines", good=(0, 0.2), fair=(0, 0.35)
)
_REPETITION_LABELLER = _ratio_labeller(
    "n_repeat_words", "n_words", good=(0, 0.15), fair=(0, 0.4)
)

# Checks are combined because a labeller for a single defect would be outvoted by those that miss it.
LABELLERS: dict[str, Labeller] = {
    "length": lambda: vote(F.col("n_words") >= 50, F.col("n_words") < 20),
    "characters": _combine_labellers(_NON_LETTER_LABELLER, _UPPERCASE_LABELLER),
    "word_length": _WORD_LENGTH_LABELLER,
    "repetition": _combine_labellers(_DUPLICATE_LINE_LABELLER, _REPETITION_LABELLER),
    "spam": _combine_labellers(_SYMBOL_LABELLER, _REPETITION_LABELLER),
    "prose": _combine_labellers(_SENTENCE_LABELLER, _NON_LETTER_LABELLER),
    "wording": _combine_labellers(
        _LEXICAL_DIVERSITY_LABELLER, _SYMBOL_LABELLER, _UPPERCASE_LABELLER
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """The class prior `good_share` and the vote probabilities `chances[labeller, true_label, vote]`."""

    good_share: float
    chances: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Estimate the model parameters from the vote `patterns` and their `counts`.

        EM starts by labelling a text bad if it has any bad vote, since one defect disqualifies it.
        """
        one_hot_votes = np.eye(3)[patterns]
        correct, incorrect, abstained = PRIOR_VOTES
        prior = np.array(
            [[correct, incorrect, abstained], [incorrect, correct, abstained]]
        )
        prob_good = (patterns != BAD).all(axis=1).astype(float)
        for _ in range(EM_ITERATIONS):
            class_counts = np.stack([1 - prob_good, prob_good]) * counts
            vote_counts = np.einsum("tp,plv->ltv", class_counts, one_hot_votes) + prior
            good_share = (class_counts[GOOD].sum() + 1) / (counts.sum() + 2)
            model = cls(
                good_share, vote_counts / vote_counts.sum(axis=2, keepdims=True)
            )
            logits = model.prior_log_odds + np.einsum(
                "plv,lv->p", one_hot_votes, model.log_odds
            )
            prev_prob_good = prob_good
            prob_good = 1 / (1 + np.exp(-logits))
            if np.allclose(prev_prob_good, prob_good, atol=1e-7):
                break
        return model

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def log_odds(self) -> np.ndarray:
        """The log-likelihood ratio of good to bad for each labeller and vote."""
        return np.log(self.chances[:, GOOD] / self.chances[:, BAD])

    @property
    def accuracies(self) -> np.ndarray:
        """Each labeller's estimated accuracy, excluding abstentions."""
        joint = self.chances[:, :, :ABSTAIN] * [
            [1 - self.good_share],
            [self.good_share],
        ]
        return np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a text is good, given its array of votes."""
        vote_log_odds = (
            F.lit(log_odds.tolist())[votes[i]]
            for i, log_odds in enumerate(self.log_odds)
        )
        return 1 / (1 + F.exp(-sum(vote_log_odds, F.lit(self.prior_log_odds))))


def fit_quality(
    documents: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    max_documents: int = 8_000,
    max_bytes: int = 12 * 2**20,
) -> tuple[LabelModel, HashedScorer]:
    """Fit the label model on all `documents` and the scorer on a sample capped by count and bytes.

    Null texts are treated as empty. Texts are deduplicated before votes are counted, so that a large
    group of duplicates isn't mistaken for a class. Rows without a `doc_id` contribute to the label
    model but aren't sampled.
    """
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(f"at most {MAX_LABELLERS} labellers can be combined")
    signals = text_signals(documents, "doc_id", F.xxhash64("text").alias("text_hash"))
    votes = F.array(*(labeller() for labeller in labellers.values())).alias("votes")
    with create_scratch_folder(documents.sparkSession, "votes") as folder:
        unique_texts = materialize_to_parquet(signals, folder).groupBy(
            "text_hash", votes
        )
        unique_texts = materialize_to_parquet(
            unique_texts.agg(F.min("doc_id").alias("doc_id")), folder
        )
        pattern_counts = (
            unique_texts.groupBy("votes").count().orderBy("votes").toArrow()
        )
        patterns = pattern_counts["votes"].combine_chunks().flatten().to_numpy()
        model = LabelModel.fit(
            patterns.reshape(-1, len(labellers)), pattern_counts["count"].to_numpy()
        )
        for name, accuracy in zip(labellers, model.accuracies):
            log.info("labeller %s has an accuracy of %.3f", name, accuracy)
        targets = unique_texts.select(
            "doc_id", model.posterior(F.col("votes")).alias("target")
        )
        good_share = model.good_share

        def fit_scorer(sample: pa.Array, posteriors: np.ndarray) -> dict:
            return vars(HashedScorer.fit(sample, posteriors, good_share))

        parameters = fit_on_sample(
            fit_scorer, documents, targets, max_documents, max_bytes
        )
    return model, HashedScorer(**parameters)


def score_quality(
    documents: DataFrame, scorer: HashedScorer, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the probability that the full `text` is good, and `kept` (`score >= threshold`).

    A null text, or one without words, scores 0. The row count is preserved. Other columns pass
    through, except that existing `score` and `kept` columns are overwritten.
    """
    score = sliced_udf(scorer.scores, "double")(sanitise_text("text"))
    return documents.withColumn("score", score).withColumn(
        "kept", F.col("score") >= threshold
    )
