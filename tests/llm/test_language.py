"""Test language identification on synthetic languages and held-out sample documents."""

import zlib

import pyarrow as pa
import pytest

from stumpline.llm import language
from stumpline.llm.arrays import CharNormalizer
from stumpline.llm.frames import read_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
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

# Use 11 languages so that the language bitmask spans more than one byte.
SYNTHETIC_LANGUAGES = {"ka": SYLLABLES, "el": "αλ βη γο δι εν ζω".split()} | {
    f"x{n}": [chr(0x4E00 + 20 * n + k) + chr(0x4E0A + 20 * n + k) for k in range(6)]
    for n in range(9)
}


def labelled(spark, rows: list[tuple]):
    return make_dataframe(
        spark, "text string, lang string", make_records("text lang", *rows)
    ).coalesce(2)


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (generate_text(1, 3_000, syllables), lang)
        for lang, syllables in SYNTHETIC_LANGUAGES.items()
    ]
    rows += [
        (None, "ka"),
        ("123", "digits"),
        ("qwxy jhf " * 99, None),
        (generate_text(2, 20), "el"),
    ] * 2
    return language.train_language_filters(
        add_conflicting_columns(labelled(spark, rows), "key number")
    )


def test_identify_language_handles_edge_cases(spark, filters):
    rows = [
        (n, generate_text(3, 6, syllables).upper())
        for n, syllables in enumerate(SYNTHETIC_LANGUAGES.values())
    ]
    # The second language becomes dominant only after several hundred thousand characters.
    rows.append(
        (
            20,
            generate_text(4, 60_000, SYNTHETIC_LANGUAGES["el"])
            + generate_text(4, 90_000),
        )
    )
    docs = add_conflicting_columns(
        documents(spark, rows + EDGE_CASE_DOCUMENTS), "score LANG_PRED"
    )

    result_df = language.identify_language(docs, filters)

    predictions = collect_tuples(result_df.select("doc_id", "lang_pred", "score"))
    assert sorted(filters.languages) == sorted(SYNTHETIC_LANGUAGES)
    assert (
        len(result_df.columns) == len(docs.columns) and len(predictions) == docs.count()
    )
    assert [lang for _, lang, _ in predictions[:12]] == [*SYNTHETIC_LANGUAGES, "ka"]
    undetermined = [
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    ]
    assert undetermined == [(901, 0), (902, 0), (903, 0), (907, 0), (None, 0)]
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_drops_unknown_languages_in_one_pass(spark, filters):
    expected = [
        (1, generate_text(5, 30)),
        (2, generate_text(5, 30) + generate_text(5, 30, SYNTHETIC_LANGUAGES["el"])),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*expected, (3, "qwxy jhf " * 9), (4, None)]), "score"
    )
    filtered_df = language.keep_known_languages(docs, filters)
    assert (
        filtered_df.columns == docs.columns
        and physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert_same_rows(filtered_df.select("doc_id", "text"), expected)


def test_scores_correct_for_bloom_filter_false_positives(spark):
    large_alphabet = [chr(0x4E00 + n) for n in range(300)]
    rows = [
        (generate_text(6, 3_500, large_alphabet), "rich"),
        (generate_text(6, 500, SYNTHETIC_LANGUAGES["el"]), "el"),
    ]
    undersized_filters = language.train_language_filters(
        labelled(spark, rows), slot_bits=13, probes=1
    )
    unseen_alphabet = [chr(0xAC00 + n) for n in range(300)]
    text = f"{generate_text(7, 4_000, unseen_alphabet)} {generate_text(7, 500, SYNTHETIC_LANGUAGES['el'])}"

    predictions, scores = undersized_filters.identify(
        pa.array([text]), CharNormalizer(digits=False)
    )

    assert (
        dict(
            zip(undersized_filters.languages, undersized_filters.false_positive_rates)
        )["rich"]
        > 0.5
    )
    assert predictions == ["el"] and scores[0] == pytest.approx(0.2, abs=0.04)


def test_ties_prefer_more_training_text_then_alphabetical_order(spark):
    rows = [("same words", lang) for lang in ("a", "c", "c", "b", "b")]
    tied_filters = language.train_language_filters(labelled(spark, rows))
    assert tied_filters.identify(
        pa.array(["same words"]), CharNormalizer(digits=False)
    )[0] == ["b"]


def test_held_out_accuracy(spark, sample_dir):
    labels = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = language.languages_query(spark, sample_dir).join(labels, "doc_id").collect()
    assert len(rows) == labels.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) > 0.98 * len(is_correct) > 0


def test_handles_empty_inputs_and_rejects_too_many_languages(spark, filters):
    empty_filters = language.train_language_filters(labelled(spark, []))
    result_df = language.identify_language(
        documents(spark, [(1, "words")]), empty_filters
    )
    assert collect_tuples(result_df) == [(1, "words", "und", 0.0)]
    assert language.identify_language(documents(spark, []), filters).isEmpty()
    with pytest.raises(ValueError, match="256"):
        language.train_language_filters(
            labelled(spark, [("a", str(n)) for n in range(257)])
        )
