"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner et al., NeurIPS 2016).

Each rule labels a text as good or bad, or abstains. Expectation-maximisation (EM) estimates each
rule's accuracy on good and bad texts from the agreement between rules, without ground-truth labels.
Texts are filtered on the posterior probability given all votes, so one unreliable rule cannot
reject a text on its own.

Signals are computed in one pass with built-in functions, and the texts are never shuffled. Fitting
needs only the count of each vote pattern: at most 3 ** len(rules) rows for any corpus.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.llm.frames import (
    column,
    temp_column_name,
    let,
    read_table,
    sanitize_text,
    with_struct_fields,
)
from stumpline.sources.workspace import write_scratch

GOOD, ABSTAIN, BAD = 1, 0, -1

# Thresholds for the base check, which rule votes cannot override.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

REPORTED_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
# Matches the space after a word not ending in a letter or digit, ignoring closing punctuation.
_MALFORMED_WORD_END_PATTERN = (
    r""" (?<![a-z] )(?<![\p{L}\p{M}\p{N}]["')\p{Pf}]?[.,;:!?]?["')\p{Pf}]? )"""
)

# Priors for the label model, and their weight as a pseudo-count of texts.
_ASSUMED_GOOD_SHARE = 0.8
_ASSUMED_RIGHT_ON_GOOD = 0.99
_ASSUMED_RIGHT_ON_BAD = 0.3
_PRIOR_WEIGHT = 20
_MAX_STEPS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class QualityRule:
    """A labelling rule that compares ``signal / per`` with inclusive ``good`` and ``bad`` thresholds.

    It abstains when the ratio is between the thresholds or the ``per`` signal is zero.
    """

    name: str
    signal: str
    per: str
    good: float
    bad: float

    def vote(self, signals: Column) -> Column:
        """Return ``GOOD``, ``ABSTAIN`` or ``BAD`` for each row."""
        ratio = F.try_divide(signals[self.signal], signals[self.per])
        if self.good < self.bad:
            is_good = ratio <= self.good
            is_bad = ratio >= self.bad
        else:
            is_good = ratio >= self.good
            is_bad = ratio <= self.bad
        return F.when(is_good, GOOD).when(is_bad, BAD).otherwise(ABSTAIN)


PROSE_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", good=0.02, bad=0.2),
    QualityRule("punctuation", "n_punctuation", "word_chars", good=0.08, bad=0.22),
    QualityRule("digits", "n_digits", "word_chars", good=0.1, bad=0.5),
    QualityRule("odd_words", "n_odd_words", "n_words", good=0.15, bad=0.3),
    QualityRule("capitals", "n_capitals", "word_chars", good=0.1, bad=0.3),
    QualityRule("exclamations", "n_exclamations", "n_words", good=0.05, bad=0.25),
    QualityRule("long_words", "word_chars", "n_words", good=7, bad=12),
    QualityRule("few_sentences", "n_sentence_ends", "n_words", good=0.02, bad=0.002),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", good=0.1, bad=0.5),
    QualityRule("repeated_passages", "n_repeat_words", "n_words", good=0.1, bad=0.3),
    QualityRule("repeated_phrases", "n_repeat_triples", "n_words", good=0.15, bad=0.35),
    QualityRule("stutter", "n_stutters", "n_words", good=0.05, bad=0.25),
)


def _window_starts(values: Column, length: int) -> Column:
    count = F.size(values) - (length - 1)
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array())


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(values, lambda bound: F.size(bound) - F.size(F.array_distinct(bound)))


def _count_repeated_windows(hashes: Column, length: int) -> Column:
    def hash_window(start: Column) -> Column:
        return F.xxhash64(F.slice(hashes, start, length))

    return _count_duplicates(F.transform(_window_starts(hashes, length), hash_window))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by any window that occurs more than once.

    Sorting makes duplicate windows adjacent, which keeps the cost near linear for long texts.
    """

    def build_window(start: Column) -> Column:
        text = F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return F.struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["text"].isin(
                F.get(windows, i - 1)["text"], F.get(windows, i + 1)["text"]
            )

        return F.sort_array(F.filter(windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return F.least(F.lit(REPEAT_WINDOW), F.get(starts, i + 1) - start)

        return F.aggregate(
            F.transform(starts, non_overlapping_length), F.lit(0), lambda a, b: a + b
        )

    windows = F.sort_array(
        F.transform(_window_starts(words, REPEAT_WINDOW), build_window)
    )
    return let(let(windows, find_duplicate_starts), count_covered_words)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def compute_text_signals(text: Column) -> Column:
    """Return a struct of the counts available to quality rules. ``text`` must not be null."""

    def build_signals(words: Column, hashes: Column, parts: Column) -> Column:
        # Cheap pre-check: a repeated window implies repeated trigrams and a repeated window hash.
        may_repeat = (parts["triples"] > REPEAT_WINDOW - 3) & (
            _count_repeated_windows(hashes, REPEAT_WINDOW) > 0
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(parts["spaced"]) - F.size(words),
            "n_symbols": _count_matches(parts["marks"], "[#*$%&|<>]"),
            "n_punctuation": _count_matches(parts["marks"], r"[^\p{L}\p{M}\p{N}\s]"),
            "n_digits": _count_matches(parts["marks"], r"\p{N}"),
            "n_capitals": _count_matches(parts["marks"], r"\p{Lu}"),
            "n_exclamations": _count_matches(parts["marks"], "!"),
            "n_sentence_ends": _count_matches(parts["marks"], "[.!?。]"),
            "n_odd_words": _count_matches(parts["spaced"], _MALFORMED_WORD_END_PATTERN),
            "n_lines": F.size(parts["lines"]),
            "n_dup_lines": _count_duplicates(parts["lines"]),
            "n_repeat_words": F.when(
                may_repeat, _count_words_in_repeated_windows(words)
            ).otherwise(0),
            "n_repeat_triples": parts["triples"],
            "n_stutters": F.size(
                F.filter(hashes, lambda word, i: word == F.get(hashes, i + 1))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def with_hashes(words: Column, hashes: Column) -> Column:
        parts = F.struct(
            F.array_join(F.array_append(words, ""), " ").alias("spaced"),
            # Strip spaces and a-z so that the character counts scan a much shorter string.
            F.regexp_replace(text, "[a-z ]+", "").alias("marks"),
            F.filter(
                F.split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN)
            ).alias("lines"),
            _count_repeated_windows(hashes, 3).alias("triples"),
        )
        return let(parts, lambda bound: build_signals(words, hashes, bound))

    def with_words(words: Column) -> Column:
        hashes = F.transform(words, lambda word: F.xxhash64(word))
        return let(hashes, lambda bound: with_hashes(words, bound))

    return let(
        F.regexp_extract_all(text, F.lit(f"{_WORD_CHAR_PATTERN}+"), 0), with_words
    )


def _smoothed_rate(successes: float, trials: float, prior: float) -> float:
    return (successes + prior * _PRIOR_WEIGHT) / (trials + _PRIOR_WEIGHT)


@dataclass(frozen=True)
class RuleAccuracy:
    """A rule's accuracy on good texts and on bad texts, excluding abstentions."""

    on_good: float = _ASSUMED_RIGHT_ON_GOOD
    on_bad: float = _ASSUMED_RIGHT_ON_BAD

    def evidence(self, vote: int) -> float:
        """Return the vote's log-likelihood ratio, or 0 if the rule is no better than chance."""
        if vote == ABSTAIN or self.on_good + self.on_bad <= 1:
            return 0.0
        if vote == GOOD:
            return math.log(self.on_good / (1 - self.on_bad))
        return math.log((1 - self.on_good) / self.on_bad)


@dataclass(frozen=True)
class LabelModel:
    """Class prior and per-rule accuracies. Assumes votes are independent given the true label."""

    good_share: float
    accuracies: tuple[RuleAccuracy, ...]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> "LabelModel":
        """Fit the model with EM, given the number of texts with each vote pattern."""
        model = cls(_ASSUMED_GOOD_SHARE, (RuleAccuracy(),) * n_rules)
        sorted_counts = sorted(pattern_counts.items())
        for _ in range(_MAX_STEPS):
            previous = model
            model = model._improved(sorted_counts)
            if math.dist(previous._parameters(), model._parameters()) < _TOLERANCE:
                break
        return model

    def _parameters(self) -> list[float]:
        return [
            self.good_share,
            *(p for a in self.accuracies for p in (a.on_good, a.on_bad)),
        ]

    def _improved(
        self, pattern_counts: Sequence[tuple[tuple[int, ...], int]]
    ) -> "LabelModel":
        good_counts = [
            count * self.probability(votes) for votes, count in pattern_counts
        ]
        bad_counts = [
            count - n_good for (_, count), n_good in zip(pattern_counts, good_counts)
        ]

        def estimate_accuracy(
            rule_idx: int, expected_counts: list[float], label: int, prior: float
        ) -> float:
            vote_counts = dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0)
            for (votes, _), count in zip(pattern_counts, expected_counts):
                vote_counts[votes[rule_idx]] += count
            return _smoothed_rate(
                vote_counts[label], vote_counts[GOOD] + vote_counts[BAD], prior
            )

        accuracies = tuple(
            RuleAccuracy(
                estimate_accuracy(rule_idx, good_counts, GOOD, _ASSUMED_RIGHT_ON_GOOD),
                estimate_accuracy(rule_idx, bad_counts, BAD, _ASSUMED_RIGHT_ON_BAD),
            )
            for rule_idx in range(len(self.accuracies))
        )
        return LabelModel(
            _smoothed_rate(
                sum(good_counts), sum(good_counts + bad_counts), _ASSUMED_GOOD_SHARE
            ),
            accuracies,
        )

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a text is good, given its votes."""
        evidence = sum(
            accuracy.evidence(vote) for accuracy, vote in zip(self.accuracies, votes)
        )
        return 1 / (1 + math.exp(-self._prior_log_odds() - evidence))

    def posterior(self, votes: Column) -> Column:
        """Compute ``probability`` as a Spark expression over a column of vote arrays."""
        log_odds = F.lit(self._prior_log_odds())
        for rule_idx, accuracy in enumerate(self.accuracies):
            evidence_by_vote = F.lit(
                [accuracy.evidence(vote) for vote in (BAD, ABSTAIN, GOOD)]
            )
            log_odds += evidence_by_vote[votes[rule_idx] - BAD]
        return 1 / (1 + F.exp(-log_odds))


def _evaluate_quality(
    docs: DataFrame,
    keep_cols: Sequence[str],
    text: str,
    rules: Sequence[QualityRule],
    min_probability: float,
) -> tuple[DataFrame, Column]:
    """Return a materialised DataFrame of ``keep_cols`` and signals, and the result struct column."""

    def with_votes(signals: Column) -> Column:
        votes = F.array(*(rule.vote(signals) for rule in rules)).cast("array<int>")
        reported = (signals[signal].alias(signal) for signal in REPORTED_SIGNALS)
        return F.struct(*reported, votes.alias("votes"))

    signals_col = temp_column_name()
    signals_expr = let(compute_text_signals(sanitize_text(text)), with_votes).alias(
        signals_col
    )
    signals_df = write_scratch(
        docs.select(*map(column, keep_cols), signals_expr), "quality-signals"
    )
    signals = F.col(signals_col)
    votes = F.col(signals_col)["votes"]
    pattern_counts = {
        tuple(pattern): n for pattern, n in signals_df.groupBy(votes).count().collect()
    }
    probability = LabelModel.fit(pattern_counts, len(rules)).posterior(votes)

    base_failed = (signals["n_words"] < MIN_WORDS) | (
        100 * signals["n_repeat_words"] > MAX_REPEATED_PERCENT * signals["n_words"]
    )
    failed_rules = (F.when(votes[i] == BAD, rule.name) for i, rule in enumerate(rules))
    return signals_df, F.struct(
        *(signals[signal].alias(signal) for signal in REPORTED_SIGNALS),
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= min_probability)).alias("kept"),
        probability.alias("quality_probability"),
        F.concat_ws(",", *failed_rules).alias("objections"),
    )


def score_quality(
    docs: DataFrame,
    keep_cols: Sequence[str] = ("doc_id",),
    text: str = "text",
    rules: Sequence[QualityRule] = PROSE_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``keep_cols``, the reported signals and the quality result for each input row.

    ``base_failed`` flags texts that are too short or too repetitive; the others are ``kept`` if
    their ``quality_probability`` is at least ``min_probability``. ``objections`` lists the rules
    that voted ``BAD``.

    A null or empty text has no words and fails the base check. Long texts are not truncated.
    Duplicate rows each count towards the fit and get the same result. ``keep_cols`` may contain
    nulls, and are overwritten by result columns of the same name. Empty input returns no rows.
    """
    signals_df, result = _evaluate_quality(
        docs, keep_cols, text, rules, min_probability
    )
    return with_struct_fields(signals_df, result).drop(signals_df.columns[-1])


def keep_good_quality(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[QualityRule] = PROSE_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with all columns unchanged."""
    signals_df, result = _evaluate_quality(
        docs, docs.columns, text, rules, min_probability
    )
    return signals_df.filter(result["kept"]).drop(signals_df.columns[-1])


def quality_votes_query(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality signals, probability of being good and ``kept`` flag."""
    return score_quality(read_table(spark, corpus_dir, "documents"))
