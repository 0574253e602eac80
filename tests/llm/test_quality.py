from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import evaluate, quick_settings, rows
from tillwise.llm import quality, queries
from tillwise.sources.tables import create_small_df

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_quality_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def assert_signals_match_reference(spark, texts):
    result_df = quality.apply_rules(
        with_conflicting_columns(documents(spark, texts), "n_words", "base_failed")
    )
    expected = [
        (key, *reference_quality_signals(text)) for key, text in enumerate(texts)
    ]
    assert rows(result_df, "doc_id", *SIGNALS) == expected


def test_signals_for_edge_case_texts_with_conflicting_columns(spark):
    assert_signals_match_reference(
        spark, [*EDGE_CASE_TEXTS, "a\n \n \na\r\na\n", "a a a a a a", "#*$%&|<>é"]
    )


@quick_settings
@given(st.lists(st.text("aé# \n", max_size=200), min_size=40, max_size=40))
def test_signals_for_generated_texts(spark, texts):
    assert_signals_match_reference(spark, texts)


def test_rule_threshold_boundaries(spark):
    repetitive_text = f"a b c d e {prose(1, 39)} a b c d e"
    cases = {
        prose(1, 9): (True, True),
        prose(1, 10): (False, False),
        repetitive_text: (True, True),
        f"{repetitive_text} more": (False, False),
        prose(1, 10) + "###": (False, False),
        prose(1, 10) + "####": (False, True),
        prose(1) + "\nmenu" * 3: (False, False),
        prose(1) + "\nmenu" * 4: (False, True),
    }
    result_df = quality.apply_rules(documents(spark, list(cases)))
    actual = rows(result_df, "doc_id", "base_failed", "rule_failed")
    assert [row[1:] for row in actual] == list(cases.values())


def test_drops_spam_host_but_keeps_small_sample_host(any_session):
    failures = {"spam": (54, 60), "unlucky": (2, 3), None: (9, 10)}
    failures |= {f"host{n}": (n % 4, 20) for n in range(30)}
    records = [
        (None, "junk" if n < failed else prose(n, 20), host)
        for host, (failed, total) in failures.items()
        for n in range(total)
    ]
    docs = with_conflicting_columns(
        create_small_df(any_session, records, SOURCE_DOCUMENT_SCHEMA),
        "kept",
        "rule_failed",
    )
    evaluated_df = quality.evaluate_documents(docs)
    expected = {
        h: total - failed for h, (failed, total) in failures.items() if h != "spam"
    }
    assert (
        Counter(host for (host,) in rows(evaluated_df.filter("kept"), "host"))
        == expected
    )
    rates = dict(rows(evaluated_df, "host", "host_failure_rate"))
    assert rates[None] is None and rates["host0"] > 0
    assert rates["host3"] < rates["unlucky"] < 0.5 < rates["spam"] < 0.9

    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(host for (host,) in rows(filtered_df, "source")) == expected


def test_fit_prior_recovers_beta_parameters_from_counts(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 5000)
    counts = zip(sizes.tolist(), rng.binomial(sizes, rng.beta(4, 16, 5000)).tolist())
    prior = quality.fit_prior(
        create_small_df(spark, counts, "host_docs long, host_failures long")
    )
    assert prior == pytest.approx((0.2, 20), rel=0.2)


def test_single_host_uses_only_document_rules(spark):
    docs = create_small_df(
        spark, [(1, prose(1), "a"), *[(2, None, "a")] * 9], SOURCE_DOCUMENT_SCHEMA
    )
    assert rows(quality.evaluate_documents(docs), "doc_id", "kept") == [
        (1, True),
        *[(2, False)] * 9,
    ]


def test_empty_input(spark):
    docs = create_small_df(spark, [], SOURCE_DOCUMENT_SCHEMA)
    assert (
        rows(quality.evaluate_documents(docs))
        == rows(quality.filter_by_quality(docs))
        == []
    )


def test_extracts_domain_from_url(spark):
    urls = [
        "https://WWW.Example.org:80/a?b",
        "http://blog.example.org",
        "no address",
        None,
    ]
    expected = ["example.org", "blog.example.org", None, None]
    assert evaluate(spark, quality.domain_of, urls) == expected


def test_query_computes_signals_for_every_document(spark, small_shop, sample_texts):
    actual = rows(
        queries.document_quality(spark, small_shop), "doc_id", *SIGNALS, "kept"
    )
    expected = [
        (key, *reference_quality_signals(text)) for key, text in sample_texts.items()
    ]
    assert [row[:-1] for row in actual] == expected
    assert not any(failed and kept for *_, failed, kept in actual)
    assert sum(kept for *_, kept in actual) > 0.75 * len(actual)
