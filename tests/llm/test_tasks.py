import mmap
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import sort_rows, rows, settings_changed
from tillwise.llm.tasks import map_batches, map_rows, with_computed
from tillwise.sources.tables import create_small_df

SCHEMA = "n long, flag boolean, data binary, text string, day date"
NON_NULL_ROWS = [
    (2**63 - 1, True, b"\0a\0", "é\0", date(2024, 2, 29)),
    (-(2**63), False, b"", "", date(1970, 1, 1)),
]


@pytest.mark.parametrize(
    "records",
    [NON_NULL_ROWS, [*NON_NULL_ROWS, (None,) * 5]],
    ids=["filled", "with nulls"],
)
def test_map_rows_preserves_values(spark, records):
    single_batch_df = create_small_df(spark, records, SCHEMA).coalesce(1)
    assert rows(map_rows(single_batch_df, iter, SCHEMA)) == sort_rows(records)


def test_map_batches_processes_all_rows_in_size_limited_batches(spark):
    texts = spark.range(4000, numPartitions=1).select(
        F.lpad(F.col("id").cast("string"), 5000, "x")
    )
    stats = map_batches(
        texts, lambda batch: [([len(batch)], [batch.nbytes])], "n long, size long"
    )
    counts, sizes = zip(*rows(stats))
    assert sum(counts) == 4000
    assert max(sizes) < 3 << 20


@pytest.mark.parametrize("helper", ["with_computed", "map_batches", "map_rows"])
def test_worker_releases_memory_between_batches(spark, helper):
    retained = []
    schema = "id long, before long, during long"

    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    def allocate(row_id):
        rss_before = get_rss_bytes()
        buffers = [(np.ones(4096), pa.repeat(1, 4096)) for _ in range(2048)]
        retained.append(buffers[::64])
        return row_id, rss_before, get_rss_bytes()

    ids = spark.range(2, numPartitions=1)
    rss_by_helper = {
        "with_computed": with_computed(ids, allocate, ["id"], schema),
        "map_batches": map_batches(
            ids, lambda batch: [zip(allocate(batch[0].as_py()))], schema
        ),
        "map_rows": map_rows(
            ids, lambda records: (allocate(*row) for row in records), schema
        ),
    }
    with settings_changed(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        (_, _, rss_during_first), (_, rss_before_second, _) = rows(
            rss_by_helper[helper]
        )
    assert rss_during_first - rss_before_second > 100 << 20
