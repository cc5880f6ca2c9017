"""Test quality signals against brute force, and the label model against known accuracies."""

import random
from collections import Counter

import pytest

from stumpline.llm import quality
from stumpline.llm.frames import read_table
from stumpline.llm.quality import ABSTAIN, BAD, GOOD, LabelModel
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    split_on_whitespace,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, collect_tuples


def reference_signals(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def make_numbered_words(count: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_signals_match_brute_force(spark):
    rng = random.Random(1)
    texts = [make_numbered_words(19), make_numbered_words(20), "a " * 8, "a " * 9]
    texts += ["x\nx\n x\n\n\n \n \nx\r\nx", "<a>|#$ %"]
    # Boundary cases for the 30% repetition threshold: 30 of 100 words, then 30 of 99.
    texts += [
        f"{make_numbered_words(15)} {make_numbered_words(num_unique, 'r')} {make_numbered_words(15)}"
        for num_unique in (70, 69)
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], k=length))
        for length in range(5, 90, 4)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]

    scored_df = quality.score_quality(
        add_conflicting_columns(documents(spark, rows), "n_words kept votes")
    )

    signals_df = scored_df.select("doc_id", *quality.REPORTED_SIGNALS, "base_failed")
    assert_same_rows(
        signals_df, [(doc_id, *reference_signals(text)) for doc_id, text in rows]
    )
    assert scored_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_expectation_maximization_recovers_accuracies():
    rng = random.Random(2)
    true_accuracies = [(0.95, 0.9), (0.9, 0.6), (0.7, 0.8), (0.99, 0.4), (0.5, 0.5)]

    def sample_votes(label: int) -> tuple[int, ...]:
        is_correct = (
            rng.random() < accuracy[label == BAD] for accuracy in true_accuracies
        )
        return tuple(
            ABSTAIN if rng.random() < 0.2 else label if ok else -label
            for ok in is_correct
        )

    pattern_counts = Counter(
        sample_votes(GOOD if rng.random() < 0.7 else BAD) for _ in range(60_000)
    )
    model = LabelModel.fit(pattern_counts, len(true_accuracies))

    assert model.good_share == pytest.approx(0.7, abs=0.02)
    for actual, expected in zip(model.accuracies, true_accuracies):
        assert (actual.on_good, actual.on_bad) == pytest.approx(expected, abs=0.03)
    assert model.probability((ABSTAIN,) * 5) == pytest.approx(model.good_share)
    # One strong GOOD vote outweighs two weak BAD votes, and likewise with the labels swapped.
    assert model.probability((GOOD, ABSTAIN, BAD, ABSTAIN, BAD)) > 0.5
    assert model.probability((ABSTAIN, ABSTAIN, GOOD, BAD, GOOD)) < 0.5


def test_drops_low_quality_text_but_tolerates_single_bad_vote(spark):
    clean = [generate_text(seed, 30 + 7 * seed) for seed in range(40)]
    unpunctuated = generate_text(50, 80).replace(".", "")
    # Deliberately corrupted synthetic text.
    words = generate_text(51, 60).split()
    corrupted = [
        " ".join(f"{word}###" for word in words),
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:8] for _ in range(6)),
    ]
    docs = add_conflicting_columns(
        documents(spark, list(enumerate([*clean, unpunctuated, *corrupted]))), "kept"
    )

    filtered_df = quality.keep_good_quality(docs)

    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df, collect_tuples(docs.filter("doc_id <= 40")))
    scored_row = quality.score_quality(docs).filter("doc_id = 40").first()
    assert (scored_row.kept, scored_row.objections) == (True, "few_sentences")


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    scored_df = quality.quality_votes_query(spark, sample_dir).filter("NOT base_failed")
    labelled_df = scored_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    confusion_matrix = Counter(collect_tuples(labelled_df.select("quality", "kept")))
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]


def test_text_signals_avoid_python_udfs_and_shuffles(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    plan = physical_plan(docs.select(quality.compute_text_signals(docs.text)))
    assert "Python" not in plan and "Exchange" not in plan


def test_handles_empty_input(spark):
    assert quality.score_quality(documents(spark, [])).isEmpty()
