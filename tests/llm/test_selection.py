import pytest

from tests.llm.support import documents
from tests.support import rows
from tillwise.llm import selection


@pytest.mark.parametrize(
    ("limit", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_broadcasts_keys_only_within_threshold(
    scattered, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(selection, "BROADCAST_KEYS", limit)
    docs = documents(scattered, list("abcd"))
    keys = scattered.range(1, 3)
    matched_df = selection.semi_join_keys(docs, docs.doc_id, keys.union(keys))
    assert rows(matched_df) == [(1, "b"), (2, "c")]
    assert rows(selection.anti_join_keys(docs, docs.doc_id, keys)) == [
        (0, "a"),
        (3, "d"),
    ]
    matched_df.explain()
    assert join in capsys.readouterr().out
