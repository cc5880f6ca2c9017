"""Test license detection on synthetic documents with injected notices."""

import pytest

from stumpline.llm import licenses
from stumpline.llm.frames import read_table
from stumpline.llm.licenses import COMMON_NOTICES, LicenseTemplate, scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, collect_tuples


def test_num_bands_is_minimal_for_target_probability():
    num_bands = licenses.compute_num_bands(0.9999)
    assert 1 - (8 / 9) ** num_bands >= 0.9999 > 1 - (8 / 9) ** (num_bands - 1)


def test_each_notice_matches_only_its_own_license_at_every_offset(spark):
    cases = [
        (f"{'word ' * prefix_len}{template.notice}{' word' * suffix_len}", template)
        for template in COMMON_NOTICES
        for prefix_len in range(4)
        for suffix_len in (0, 1, 5)
    ]
    matches_df = scan_licenses(
        documents(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    )
    expected = [(i, t.license, t.terms, 1.0) for i, (_, t) in enumerate(cases)]
    assert_same_rows(matches_df.drop("near_word"), expected)


def test_containment_is_exact_and_local(spark):
    notice = "one two three four five six seven eight nine ten eleven"
    templates = [
        LicenseTemplate("Count", "any", notice),
        LicenseTemplate("Short", "any", "All rights reserved"),
    ]
    rows = [
        (1, notice.upper().replace(" ", ",\n * ")),
        (2, notice.replace("six", "SEX")),
        (3, notice.replace("six", "six and")),
        (4, notice.replace("six seven", "gone")),
        (5, f"all rights {generate_text(1, 30)} rights reserved"),
        (6, f"{LONG_TEXT} All rights reserved. {notice}"),
        (7, "All rights reserved. " * 2_000),
        *[(8, "all rights reserved")] * 2,
        (None, "all rights reserved"),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows + EDGE_CASE_DOCUMENTS), "license words start template"
    )

    matches_df = scan_licenses(docs, templates=templates)

    assert_same_rows(
        matches_df.select("doc_id", "license", "containment"),
        [(1, "Count", 1.0), (2, "Count", 0.8), (3, "Count", 0.9), (6, "Count", 1.0)]
        + [(doc_id, "Short", 1.0) for doc_id in (6, 7, 8, None)],
    )


def test_ties_prefer_longer_template_then_reverse_alphabetical_order(spark):
    templates = [LicenseTemplate(name, "any", "a b c d") for name in "AB"]
    templates.append(LicenseTemplate("C", "any", "a b c"))
    matches_df = scan_licenses(documents(spark, [(1, "a b c d")]), templates=templates)
    assert collect_tuples(matches_df) == [(1, "B", "any", 1.0, 0)]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_shuffle_join_fallback_handles_skewed_notices(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 5)} All rights reserved.")
        for doc_id in range(60)
    ]
    docs = documents(
        spark, [*rows, (60, "Apache License, Version 2.0"), (61, generate_text(61, 30))]
    )

    matches_df = scan_licenses(docs, max_broadcast_bytes=0)

    expected = [(doc_id, "All-Rights-Reserved") for doc_id, _ in rows]
    assert "Broadcast" not in physical_plan(matches_df)
    assert_same_rows(
        matches_df.select("doc_id", "license"), [*expected, (60, "Apache-2.0")]
    )


def test_matches_substring_search_on_sample(spark, sample_dir):
    docs = collect_tuples(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = {
        (doc_id, t.license)
        for doc_id, text in docs
        for t in COMMON_NOTICES
        if t.notice in text
    }
    matches_df = licenses.licenses_query(spark, sample_dir)
    assert expected and "Python" not in physical_plan(matches_df)
    assert_same_rows(matches_df.select("doc_id", "license"), expected)


def test_handles_empty_inputs_and_rejects_short_template(spark):
    docs = documents(spark, [(1, "All rights reserved")])
    assert scan_licenses(documents(spark, [])).isEmpty()
    assert scan_licenses(docs, templates=[]).isEmpty()
    with pytest.raises(ValueError, match="three words"):
        scan_licenses(
            docs, templates=[LicenseTemplate("MIT", "permissive", "MIT License")]
        )
