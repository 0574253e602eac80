import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    thorough_settings,
    prose,
    with_conflicting_columns,
)
from tests.support import rows
from tillwise.llm import queries
from tillwise.llm.automaton import SuffixAutomaton
from tillwise.llm.license_texts import BASE_LICENSE_PHRASES, LICENSE_NOTICES
from tillwise.llm.licenses import LicenseTemplate, scan_licenses

BASE_COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels")
NOTICE_BY_LABEL = {label: text for text, label in LICENSE_NOTICES.items()}


def reference_license_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (i, label)
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    offsets = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(offsets, default=None),
        max(offsets, default=None),
        labels,
    )


def run_license_scan(spark, texts, *columns):
    return [
        row[1:]
        for row in rows(scan_licenses(documents(spark, texts)), "doc_id", *columns)
    ]


@thorough_settings
@given(st.lists(st.text("ab", max_size=12), max_size=4), st.text("abc", max_size=30))
def test_matching_statistics_and_occurrences_match_brute_force(templates, text):
    automaton = SuffixAutomaton(templates)
    occurrences_by_end = {
        end: automaton.occurrences(state, length, 1)
        for end, length, state in automaton.matching_statistics(text)
    }
    for end in range(1, len(text) + 1):
        assert occurrences_by_end.get(end, {}) == {
            (template_id, template_end): length
            for template_id, template in enumerate(templates)
            for template_end in range(len(template) + 1)
            for length in range(1, end + 1)
            if template[:template_end].endswith(text[end - length : end])
        }


def test_finds_base_phrases_in_edge_case_texts_with_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC BY-NC, cc_by_nc; under the under the MIT\nlicense. Apache License, Version 2.0",
        "cc by ncé, cc\u00a0by nc, apache license version 20, under the mit licenses",
        NOTICE_BY_LABEL["apache-2"],
        "cc by nc " * 5000,
    ]
    result_df = scan_licenses(
        with_conflicting_columns(documents(spark, texts), "labels", "spans", "score")
    )
    assert rows(result_df, "doc_id", *BASE_COLUMNS) == [
        (k, *reference_license_scan(t)) for k, t in enumerate(texts)
    ]


def test_each_notice_matches_only_its_own_label(spark):
    texts = [f"{prose(1)} {text} {prose(2)}" for text in NOTICE_BY_LABEL.values()]
    assert run_license_scan(spark, texts, "labels", "score") == [
        (label, 1.0) for label in NOTICE_BY_LABEL
    ]


def test_edited_notice_matches_as_single_span(spark):
    edited = (
        NOTICE_BY_LABEL["mit"]
        .replace("this software", "the Kite toolkit")
        .replace("merge, ", "")
    )
    [(labels, score, [span])] = run_license_scan(
        spark, [f"a b {edited} c"], "labels", "score", "spans"
    )
    assert labels == "mit" and 0.9 < score < 1
    assert (span["start"], span["end"]) == (2, 2 + reference_license_scan(edited)[0])


def test_out_of_order_or_distant_fragments_are_not_labelled(spark):
    words = NOTICE_BY_LABEL["mit"].split()
    chunks = [" ".join(words[i : i + 20]) for i in range(0, len(words), 20)]
    texts = [
        " ".join(reversed(chunks)),
        f" {prose(1, 50)} ".join(chunks),
        chunks[0],
        prose(1),
        None,
    ]
    actual = run_license_scan(spark, texts, "labels", "score")
    assert all(labels == "" and 0 < score < 0.5 for labels, score in actual[:3])
    assert actual[3:] == [("", 0.0)] * 2


def test_detects_multiple_and_repeated_licenses_in_one_document(spark):
    text = (
        NOTICE_BY_LABEL["gpl-2"] + NOTICE_BY_LABEL["isc"]
    ) * 100 + " All rights reserved. CC BY-NC"
    [(labels, base_labels, spans)] = run_license_scan(
        spark, [text], "labels", "base_labels", "spans"
    )
    assert (labels, base_labels, len(spans)) == (
        "all-rights-reserved,cc-by-nc,gpl-2,isc",
        "cc-by-nc",
        202,
    )


def test_supports_custom_templates(spark):
    docs = documents(spark, ["Strictly PRIVATE.", "public"])
    result_df = scan_licenses(docs, [LicenseTemplate("secret", "private")])
    assert rows(result_df, "labels") == [("",), ("secret",)]
    with pytest.raises(ValueError, match="at least one word"):
        scan_licenses(docs, [LicenseTemplate("none", "...")])


def test_handles_empty_input(spark):
    assert run_license_scan(spark, [], "labels") == []


def test_query_finds_base_phrases(spark, small_shop, sample_texts):
    actual = rows(queries.document_licenses(spark, small_shop))
    assert [row[:6] for row in actual] == [
        (k, *reference_license_scan(t)) for k, t in sample_texts.items()
    ]
    assert any(base_labels for *_, base_labels, _, _ in actual)
    assert all(
        {*base_labels.split(",")} <= {"", *labels.split(",")}
        for *_, base_labels, labels, _ in actual
    )
