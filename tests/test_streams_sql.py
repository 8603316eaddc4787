"""Claims streams compared with SQL, and their restart behaviour."""

from __future__ import annotations

import pytest


def test_upsert_log_keeps_the_newest_row_per_key(spark, tmp_path):
    from claimsight.streaming.sinks import FULL_BATCH_EVERY, read_upsert_log, write_upserts
    path, newest = str(tmp_path / "log"), {}
    for batch_id in range(FULL_BATCH_EVERY + 2):
        changed = {None if batch_id % 4 == 0 else f"key{batch_id % 4}": batch_id, f"only{batch_id}": batch_id}
        newest |= changed
        frame = spark.createDataFrame(list(changed.items()), "name string, n int")
        write_upserts(frame, path, batch_id, ["name"])
        assert dict(map(tuple, read_upsert_log(spark, path, frame.schema, ["name"]).collect())) == newest
