import random
import zlib
from collections import defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    unpacked,
    with_conflicting_columns,
)
from tests.support import rows
from tillwise.llm import queries
from tillwise.llm.packing import (
    SequenceLimits,
    explode_segments,
    pack_documents,
    pack_instructions,
    pack_sequences,
)
from tillwise.llm.tokens import pack_ids, tokenizer_path
from tillwise.sources.tables import create_small_df

EXAMPLE_SCHEMA = "doc_id long, ids binary, answer binary"


def make_examples_df(spark, *shapes):
    """Build one example per (prompt length, answer length), with loss on answer tokens only."""
    records = [
        (key, pack_ids(range(1, prompt + answer + 1)), bytes(prompt) + b"\1" * answer)
        for key, (prompt, answer) in enumerate(shapes)
    ]
    return create_small_df(spark, records, EXAMPLE_SCHEMA).coalesce(1)


def collect_segments(sequences):
    return [
        [(s.key, s.start, s.length) for s in row.segments]
        for row in sequences.collect()
    ]


def assert_complete_and_contiguous(segments, ids_by_key):
    """Assert that segments cover all tokens without gaps or overlaps; return sequence lengths."""
    covered = defaultdict(int)
    seq_lengths = defaultdict(int)
    for key, start, length, checksum, total, _, _ in sorted(segments):
        assert (start, total) == (covered[key], len(ids_by_key[key])) and length > 0
        assert checksum == zlib.crc32(pack_ids(ids_by_key[key][start : start + length]))
        covered[key] += length
    assert covered == {key: len(ids) for key, ids in ids_by_key.items()}
    for _, _, length, _, _, seq_id, offset in sorted(
        segments, key=lambda segment: segment[5:]
    ):
        assert offset == seq_lengths[seq_id]
        seq_lengths[seq_id] += length
    assert max(seq_lengths.values()) <= 2048
    return list(seq_lengths.values())


def test_dot_product_heuristic_pairs_long_answers_with_long_prompts(spark):
    df = make_examples_df(spark, (1, 4), (1, 4), (4, 1), (4, 1))
    packed = pack_sequences(df, SequenceLimits(10, 4, 5), loss_mask="answer")
    is_long_answer = [
        [key < 2 for key, _, _ in sequence] for sequence in collect_segments(packed)
    ]
    assert is_long_answer == [[True, False], [True, False]]


@pytest.mark.parametrize("max_gap", [None, 0])
def test_respects_all_limits_and_packs_each_token_once(spark, max_gap):
    rng = random.Random(1)
    shapes = [
        (rng.choice([0, 2, 30, 150]), rng.choice([1, 3, 20, 90])) for _ in range(1500)
    ]
    df = make_examples_df(spark, *shapes)
    packed = pack_sequences(df, SequenceLimits(100, 5, 40), max_gap, loss_mask="answer")
    tokens = defaultdict(list)
    split_counts = defaultdict(int)
    for row in packed.collect():
        ids, length = unpacked(row.ids), row.n_tokens
        assert length == sum(segment.length for segment in row.segments) <= 100
        assert len(row.segments) <= 5 and row.n_loss_tokens == sum(row.loss_mask) <= 40
        assert (
            len(ids)
            == len(row.loss_mask)
            == (length if length.bit_count() == 1 else 100)
        )
        assert not any(ids[length:]) and not any(row.loss_mask[length:])
        for segment in row.segments:
            tokens[segment.key] += list(zip(ids, row.loss_mask))[segment.offset :][
                : segment.length
            ]
            split_counts[segment.key] += segment.start > 0
    for key, (prompt, answer) in enumerate(shapes):
        assert sorted(tokens[key]) == [
            (n + 1, n >= prompt) for n in range(prompt + answer)
        ]
        if max_gap is None:
            assert bool(split_counts[key]) == (prompt + answer > 100 or answer > 40)


def test_splits_examples_to_fill_gaps_only_when_max_gap_is_set(spark):
    df = make_examples_df(spark, *[(0, 6)] * 5)
    assert rows(pack_sequences(df, SequenceLimits(10)), "n_tokens") == [(6,)] * 5
    assert (
        rows(pack_sequences(df, SequenceLimits(10), max_gap=1), "n_tokens")
        == [(10,)] * 3
    )


def test_handles_nulls_duplicates_and_short_masks(spark):
    records = [(1, None, None), (2, b"", b""), (None, pack_ids([5, 6]), b"\0")]
    df = create_small_df(
        spark, [*records, *[(3, pack_ids([7]), None)] * 2], EXAMPLE_SCHEMA
    )
    packed = pack_sequences(
        with_conflicting_columns(df, "segments").coalesce(1), loss_mask="answer"
    )
    assert collect_segments(packed) == [[(None, 0, 2), (3, 0, 1), (3, 0, 1)]]
    assert rows(packed, "ids", "loss_mask") == [(pack_ids([5, 6, 7, 7]), b"\0\1\1\1")]


def test_packing_is_independent_of_input_order(spark):
    df = make_examples_df(spark, *[(0, 1 + n % 7) for n in range(50)])
    reversed_df = df.sortWithinPartitions(-df.doc_id).limit(50)
    expected, actual = (
        collect_segments(pack_sequences(input_df, SequenceLimits(16)))
        for input_df in (df, reversed_df)
    )
    assert expected == actual


def test_packs_edge_case_texts_with_conflicting_columns(spark, library):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "ids", "start", "sequence_id"
    ).coalesce(2)
    segments = rows(
        explode_segments(pack_documents(docs, tokenizer_path())).drop("ids")
    )
    encoded = (
        library.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    )
    assert_complete_and_contiguous(
        segments, {key: [*ids, 1] for key, ids in enumerate(encoded)}
    )


def test_instruction_loss_mask_covers_only_responses(spark, library):
    # Synthetic prompts and responses.
    records = [
        (1, "name a colour", "blue"),
        (2, None, "red or green"),
        (3, "say nothing", None),
    ]
    pairs = create_small_df(
        spark, records, "doc_id long, prompt string, response string"
    ).coalesce(1)
    packed = pack_instructions(
        with_conflicting_columns(pairs, "ids"),
        tokenizer_path(),
        SequenceLimits(8, 2, 4),
    )
    loss_tokens = [
        [
            library.id_to_token(id_)
            for id_, has_loss in zip(unpacked(ids), mask)
            if has_loss
        ]
        for ids, mask in rows(packed, "ids", "loss_mask")
    ]
    assert sorted(loss_tokens) == [
        ["blue</w>", '"', '"'],
        ["red</w>", "or</w>", "green</w>", '"'],
    ]


def test_empty_input(spark):
    assert (
        rows(explode_segments(pack_documents(documents(spark, []), tokenizer_path())))
        == []
    )


def test_limits_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        SequenceLimits(loss_tokens=0)


def test_query_packs_all_tokens_with_little_padding(spark, small_shop, sample_ids):
    segments = rows(queries.packed_segments(spark, small_shop))
    lengths = assert_complete_and_contiguous(
        segments, {k: [*ids, 1] for k, ids in sample_ids.items()}
    )
    assert sum(lengths) > 0.98 * 2048 * len(lengths)
