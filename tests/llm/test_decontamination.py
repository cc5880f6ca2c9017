"""Test block-max WAND against brute-force scoring, and leak detection on synthetic documents."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from stumpline.llm import decontamination
from stumpline.llm.bm25 import Bm25Index
from stumpline.llm.decontamination import LeakSearchConfig, drop_leaks, find_leaks
from stumpline.llm.frames import read_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    make_dataframe,
    physical_plan,
    make_records,
    collect_tuples,
)

ITEM_SCHEMA = "item_id bigint, question string, answer string"
QUESTION = generate_text(201, 24)
ANSWER = generate_text(202, 20)
LONG_QUESTION = generate_text(203, 300)
ITEMS = make_records(
    "item_id question answer",
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, LONG_QUESTION, None),
    (3, "Ka", "ro"),
    (4, None, None),
    (None, "Which river is the longest?", "Nile"),
    *((n, generate_text(n, 15), generate_text(-n, 3)) for n in range(300, 330)),
)


def brute_force_scores(entries: list[list[int]], queries: list[list[int]]) -> dict:
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)
    scores = {}
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * (term_freq / (term_freq + length_norm))
            for term, term_freq in Counter(entry).items()
        }
        max_score = sum(weights.values())
        for i, query in enumerate(queries):
            scores[i, entry_id] = (
                sum(weights[term] for term in weights.keys() & query) / max_score
            )
    return scores


def term_occurrences(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.array([(i, term) for i, text in enumerate(texts) for term in text]).T
    )


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("min_score", [0.05, 0.41, 0.9])
def test_wand_matches_brute_force_above_threshold(block_size, min_score):
    rng = np.random.default_rng(5)
    texts = [(rng.zipf(1.3, rng.integers(1, 30)) % 60).tolist() for _ in range(260)]
    entries = [*texts[:120], list(range(60))]
    queries = texts[100:]
    query_ids, terms = term_occurrences(queries)
    index = Bm25Index.build(*term_occurrences(entries), block_size)

    # Use widely spaced query IDs to force multiple search passes.
    hits = list(index.search(query_ids * 100, terms, min_score))

    expected = {
        key: s
        for key, s in brute_force_scores(entries, queries).items()
        if s >= min_score
    }
    assert len(hits) == len(expected) >= 20
    actual = {(query_id // 100, entry_id): score for query_id, entry_id, score in hits}
    assert actual == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(max_index_bytes=3_000)]
)
def test_detects_injected_leaks_and_keeps_clean_documents(spark, search):
    item_text = f"{QUESTION} {ANSWER}"
    edited_words = f"{QUESTION} {ANSWER}".split()
    edited_words[7] = edited_words[30] = "changed"
    both_parts = "question and answer"
    leak_cases = [
        (f"{generate_text(n, n + 1)} {item_text} {generate_text(1, 50)}", 1, both_parts)
        for n in range(70)
    ]
    leak_cases += [
        (item_text.upper().replace(" ", " —\n"), 1, both_parts),
        (" ".join(edited_words), 1, both_parts),
        (f"{LONG_TEXT} {item_text}", 1, both_parts),
        (f"{generate_text(2, 99)} {QUESTION}", 1, "question"),
        (f"{ANSWER} {generate_text(3, 99)}", 1, "answer"),
        (f"{generate_text(4, 5)} {LONG_QUESTION}", 2, "question"),
        ("So which river is the longest - Nile!", None, both_parts),
    ]
    clean_texts = [
        " ".join(sorted(item_text.split())),
        " ".join(item_text.split()[:7]),
        "Ka ro",
        generate_text(5, 3000),
    ]
    clean_rows = [*enumerate(clean_texts, 500), *EDGE_CASE_DOCUMENTS]
    leak_rows = [(doc_id, text) for doc_id, (text, *_) in enumerate(leak_cases)]
    docs = add_conflicting_columns(
        documents(spark, leak_rows + leak_rows[:1] + clean_rows), "item_id score"
    )
    items = make_dataframe(spark, ITEM_SCHEMA, ITEMS)

    leaks_df = find_leaks(docs, items, search=search)
    clean_df = drop_leaks(docs, items, search=search)

    expected = [
        (doc_id, item_id, part) for doc_id, (_, item_id, part) in enumerate(leak_cases)
    ]
    assert_same_rows(
        leaks_df.select("doc_id", "item_id", "leaked"), expected + expected[:1]
    )
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_finds_all_verbatim_copies_in_sample_in_one_pass(spark, sample_dir):
    docs = collect_tuples(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    items = collect_tuples(read_table(spark, sample_dir, "benchmark"))
    copies = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, passage in items
        if passage in text
    }

    leaks_df = decontamination.benchmark_leaks_query(spark, sample_dir)

    actual = set(collect_tuples(leaks_df.select("doc_id", "item_id")))
    assert copies and copies <= actual and len(actual) <= 1.2 * len(copies)
    plan = physical_plan(leaks_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_split_uses_last_sentence_as_answer(spark):
    records = make_records(
        "item_id text", (1, "Look. Why?  Since 1.5."), (2, "Just one."), (3, None)
    )
    split_df = decontamination.split_questions_and_answers(
        make_dataframe(spark, "item_id int, text string", records)
    )
    assert collect_tuples(split_df) == [
        (1, "Look. Why? ", "Since 1.5."),
        (2, "Just one.", ""),
        (3, "", ""),
    ]


def test_handles_empty_inputs(spark):
    assert find_leaks(
        documents(spark, []), make_dataframe(spark, ITEM_SCHEMA, ITEMS)
    ).isEmpty()
    docs = documents(spark, [(1, QUESTION), (2, "")])
    assert drop_leaks(docs, make_dataframe(spark, ITEM_SCHEMA, [])).count() == 2


def test_sharding_benchmark_index_preserves_scores(spark):
    items = documents(spark, [(n, generate_text(n, 50)) for n in range(40)]).toDF(
        "item_id", "text"
    )
    items = decontamination.split_questions_and_answers(items)
    # Drop every seventh word so that each score depends on the term weights.
    partial_copies = [
        [w for i, w in enumerate(generate_text(n, 50).split()) if i % 7]
        for n in range(40)
    ]
    docs = documents(
        spark, [(n, " ".join(words)) for n, words in enumerate(partial_copies)]
    )

    expected = collect_tuples(find_leaks(docs, items))
    sharded_df = find_leaks(docs, items, search=LeakSearchConfig(max_index_bytes=3_000))

    assert len(expected) == 40 and all(
        0.4 < score < 0.9 for _, _, score, *_ in expected
    )
    assert_same_rows(sharded_df, expected)


def word_ngrams(text: str, n: int) -> list[tuple]:
    words = re.findall(r"\w+", text.lower())
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def is_contaminated(text: str, question: str, answer: str) -> bool:
    item_text = f"{question} {answer}"
    doc_ngrams = set(word_ngrams(text, 4))
    if set(word_ngrams(item_text, 13)) & set(word_ngrams(text, 13)):
        return True
    covered = {
        i + n
        for i, ngram in enumerate(word_ngrams(item_text, 4))
        if ngram in doc_ngrams
        for n in range(4)
    }
    answer_start = len(question.split())
    end = len(item_text.split())
    spans = [span for span in (range(answer_start), range(answer_start, end)) if span]
    return len(covered) >= min(8, end) and any(
        2 * len(covered & {*s}) >= len(s) for s in spans
    )


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(part_words=2, max_index_bytes=3_000)],
)
def test_retrieval_matches_all_pairs_verification(spark, search):
    qa_pairs = [
        (generate_text(400 + n, n), generate_text(500 + n, 33 - n))
        for n in range(4, 30)
    ]
    texts = [
        f"{generate_text(n, n + 1)} {part}"
        for n, pair in enumerate(qa_pairs)
        for part in pair
    ]
    # Space the shingles far enough apart that no passage contains two of them.
    texts += [
        " ".join(" ".join(ngram) + " gap" * 70 for ngram in word_ngrams(q, 4)[::6])
        for q, _ in qa_pairs
    ]
    items = make_records(
        "item_id question answer", *((n, *pair) for n, pair in enumerate(qa_pairs))
    )
    docs = documents(spark, list(enumerate(texts)))

    leaks_df = find_leaks(
        docs, make_dataframe(spark, ITEM_SCHEMA, items), search=search
    )

    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, pair in enumerate(qa_pairs)
        if is_contaminated(text, *pair)
    ]
    assert 60 <= len(expected) < len(texts)
    assert_same_rows(leaks_df.select("doc_id", "item_id"), expected)


def test_detects_verbatim_excerpt_of_long_item(spark):
    answer = generate_text(604, 100)
    words = f"{LONG_QUESTION} {answer}".split()
    excerpts = [words[i : i + 13] for i in range(388)] + [words[:149]]
    leak_rows = [
        (i, f"{generate_text(6, i % 70 + 1)} x {' '.join(excerpt)}")
        for i, excerpt in enumerate(excerpts)
    ]
    # Not leaks: 12 consecutive words, and all shingles of a longer excerpt split into two pieces.
    clean_rows = [
        (500, " ".join(words[:12])),
        (501, " ".join([*words[:12], "x", *words[9:21]])),
    ]
    docs = documents(spark, leak_rows + clean_rows)
    items = make_dataframe(
        spark,
        ITEM_SCHEMA,
        make_records("item_id question answer", (1, LONG_QUESTION, answer)),
    )

    expected = [(i, "answer" if 294 <= i < 388 else "question") for i, _ in leak_rows]
    assert_same_rows(find_leaks(docs, items).select("doc_id", "leaked"), expected)
    assert_same_rows(drop_leaks(docs, items), clean_rows)
