import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, prose, unpacked, with_conflicting_columns
from tests.support import rows, stopping_at
from tillwise.sources.tables import read_table, replace_table, create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_filters_at_each_stage_and_resumes_after_crash(
    spark, library, tmp_path
):
    clean = {key: prose(key, 300) for key in range(30)} | {30: prose(30, 3000)}
    no_language = dict(enumerate([None, "", "1 2 3 4 5 6 7 8 9 10 11 12"], 100))
    low_quality = {200: "too short", 201: "a b c d e " * 20, 202: EDGE_CASE_TEXTS[-1]}
    duplicates = {300: clean[1], 301: clean[2].upper(), 302: f"{clean[3]} and so on"}
    texts = clean | no_language | low_quality | duplicates
    records = [
        (key, text, "en" if key % 3 else None, "web" if key % 5 else None, None)
        for key, text in texts.items()
    ]
    docs = with_conflicting_columns(
        create_small_df(spark, records + records[:1], DOCUMENT_SCHEMA),
        "score",
        "kept",
        "ids",
    )
    replace_table(docs, folder := str(tmp_path), "documents")

    with stopping_at(corpus_pipeline, "pack_documents"):
        corpus_pipeline.run(spark, folder, output := f"{folder}/stages")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "near_duplicates", None)
        segments = rows(
            corpus_pipeline.run(spark, folder, output), "doc_id", "start", "ids"
        )

    expected_keys = [
        [0, *clean, *low_quality, *duplicates],
        [0, *clean, *duplicates],
        [*clean],
    ]
    originals = {row[0]: row for row in rows(docs)}
    for (name, _), keys in zip(corpus_pipeline.STAGES, expected_keys):
        stage_df = read_table(spark, output, name)
        assert stage_df.columns == docs.columns
        assert rows(stage_df) == [originals[key] for key in keys]
    for key, text in clean.items():
        ids = unpacked(b"".join(ids for doc_id, _, ids in segments if doc_id == key))
        assert ids == [*library.encode(text, add_special_tokens=False).ids, 1]
    assert {key for key, _, _ in segments} == set(clean)


def test_empty_input(spark, tmp_path):
    replace_table(
        create_small_df(spark, [], DOCUMENT_SCHEMA), str(tmp_path), "documents"
    )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
