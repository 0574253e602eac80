import math
import zlib
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import rows
from tillwise.llm import queries
from tillwise.llm.language import (
    identify_language,
    filter_by_language_score,
    learn_languages,
)
from tillwise.sources.tables import read_table, replace_table, create_small_df

TRAINING_SAMPLES = [
    (
        "en",
        "The children were walking through the shining morning, and the birds were singing.",
    ),
    ("en", "What would they think of the weather without their thick coats? Die hard!"),
    ("de", "Die Kinder gingen durch den schönen Morgen, und die Vögel sangen."),
    ("de", "Die Zeitung schreibt über die Regierung und die Wirtschaft."),
    ("ru", "Дети шли через сад, и птицы пели."),
    ("fr", None),
    (None, "zzz zzz zzz"),
]


@pytest.fixture(scope="module")
def model(spark):
    return learn_languages(
        create_small_df(spark, TRAINING_SAMPLES, "lang string, text string")
    )


def features(word, n):
    padded = f" {word} " if n > 1 else word
    return [padded[i : i + n] for i in range(len(padded) - n + 1)] if n else [word]


def reference_identify_language(text, languages):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())

    counts = {(lang, n): Counter() for lang in languages for n in range(5)}
    for (lang, n), counter in counts.items():
        for word in (
            w
            for label, sample in TRAINING_SAMPLES
            if label == lang
            for w in tokenize(sample)
        ):
            counter.update(features(word, n))

    def score_word(lang, word):
        for n in (0, 4, 3, 2, 1):
            in_vocab = [
                f for f in features(word, n) if any(counts[x, n][f] for x in languages)
            ]
            freqs = [counts[lang, n][f] / counts[lang, n].total() for f in in_vocab]
            if in_vocab:
                return sum(math.log(2 * freq / 5e-6) for freq in freqs if freq) / len(
                    in_vocab
                )

    scores = {
        lang: sum(score_word(lang, word) for word in tokenize(text))
        for lang in languages
    }
    best_lang = max(scores, key=scores.get)
    temperature = math.sqrt(len(tokenize(text)))
    return best_lang, 1 / sum(
        math.exp((score - scores[best_lang]) / temperature) for score in scores.values()
    )


def test_known_words_and_ngram_backoff_match_reference(spark, model):
    texts = [
        "DIE",
        "the birds",
        "thinking",
        "Schreibung",
        "птичка",
        "xöx",
        "die the und-and",
    ]
    actual = rows(
        identify_language(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [lang for _, lang, _ in actual[:6]] == ["de", "en", "en", "de", "ru", "de"]
    for doc_id, lang, score in actual:
        expected = reference_identify_language(texts[doc_id], model.languages)
        assert (lang, score) == (expected[0], pytest.approx(expected[1], abs=1e-5))


def test_model_lists_non_empty_languages_by_descending_size(model):
    assert model.languages == ["en", "de", "ru"]


def test_unknown_script_defaults_to_first_language_with_zero_score(spark, model):
    result_df = identify_language(documents(spark, ["日本語"]), model)
    assert rows(result_df, "lang_pred", "score") == [("en", 0.0)]


@pytest.mark.parametrize("partitions", [1, 8])
def test_handles_edge_case_texts_and_conflicting_columns(spark, model, partitions):
    texts = [*EDGE_CASE_TEXTS, "\u0301 ²"]
    docs = with_conflicting_columns(
        documents(spark, texts), "score", "lang_pred"
    ).coalesce(partitions)
    actual = rows(identify_language(docs, model), "doc_id", "lang_pred", "score")
    assert [
        doc_id for doc_id, lang, score in actual if (lang, score) == ("und", 0)
    ] == [0, 1, 2, 6, 11]
    assert len(actual) == len(texts) and all(0 <= score <= 1 for _, _, score in actual)


def test_filter_returns_matching_rows_unchanged(spark, model):
    texts = ["the birds were singing", None, "42", "日本語"]
    docs = with_conflicting_columns(documents(spark, texts), "score", "lang_pred")
    assert rows(filter_by_language_score(docs.union(docs), model)) == rows(docs)[:1] * 2


def test_handles_empty_training_set(spark):
    empty_model = learn_languages(
        create_small_df(spark, [], "lang string, text string")
    )
    docs = documents(spark, ["some words", "42"])
    assert (
        rows(identify_language(docs, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert rows(filter_by_language_score(docs, empty_model)) == [(0, "some words")]
    assert rows(identify_language(documents(spark, []), empty_model)) == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="raise min_frequency"):
        learn_languages(
            create_small_df(spark, TRAINING_SAMPLES, "lang string, text string"),
            max_cells=100,
        )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_shop, tmp_path
):
    docs = read_table(spark, medium_shop, "documents")
    true_labels = dict(rows(docs, "doc_id", "lang"))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_lang = F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(
        F.col("lang")
    )
    replace_table(docs.withColumn("lang", masked_lang), str(tmp_path), "documents")
    actual = rows(queries.document_languages(spark, str(tmp_path)))
    assert len(actual) == len(true_labels)
    assert {
        doc_id for doc_id, is_held_out, _, _ in actual if is_held_out
    } == held_out_ids
    n_correct = sum(
        lang == true_labels[doc_id]
        for doc_id, is_held_out, lang, _ in actual
        if is_held_out
    )
    assert n_correct >= 0.97 * len(held_out_ids)
    assert "xx" not in {lang for _, _, lang, _ in actual}
