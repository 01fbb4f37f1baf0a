"""The request time gate: batch walk and stateful stream against a
plain-Python gate."""

from __future__ import annotations

import datetime as dt
import json
import os

from tests.compare import data_dir
from tokenflow.plans.requests import gate_inputs, ttl_passes
from tokenflow.schemas import TABLES
from tokenflow.streaming.time_gate import gate_batch, read_passed, start_time_gate, ttl_gate

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)


def request_record(offset, minutes, address, attempt=1, topic="address_request", partition=0):
    """A landed request record; the envelope values are made up for the test."""
    data = {"address": address, "chain": "ethereum", "attempt": attempt, "nextPage": "2",
            "dataProvider": {"source": "s", "provider": "p", "name": "n", "defaultPage": "0"}}
    value = json.dumps({"header": {"trackingId": f"t{offset}", "eventId": f"e{offset}"}, "data": data})
    return (topic, partition, offset, address, value, T0 + dt.timedelta(minutes=minutes))


def records_frame(spark, rows):
    return spark.createDataFrame(rows, TABLES["topic_records"])


def python_gate(rows):
    """Per (topic, key) in arrival order: pass when nothing passed yet or the
    window elapsed since the last pass."""
    last, passed = {}, set()
    for r in sorted(rows, key=lambda r: (r["arrived_at"], r["partition"], r["offset"])):
        k = (r["topic"], r["gate_key"])
        if k not in last or (r["arrived_at"] - last[k]).total_seconds() >= r["ttl_seconds"]:
            last[k] = r["arrived_at"]
            passed.add((r["topic"], r["partition"], r["offset"]))
    return passed


def ids(df):
    return {(r["topic"], r["partition"], r["offset"]) for r in df.collect()}


def test_repeats_do_not_extend_the_window(spark):
    minutes = [0, 4, 6, 8, 30, 31]
    rows = [request_record(i, m, "0xabc") for i, m in enumerate(minutes)]
    # Another attempt is another key; it passes on its own.
    rows.append(request_record(10, 5, "0xabc", attempt=2))
    got = ids(ttl_passes(gate_inputs(records_frame(spark, rows))))
    assert got == {("address_request", 0, o) for o in (0, 2, 4, 10)}


def test_batch_gate_matches_python_on_tables(spark):
    folder = data_dir("sf0.001")
    records = spark.read.parquet(os.path.join(folder, "topic_records.parquet"))
    gated = [r.asDict() for r in gate_inputs(records).collect()]
    assert gated
    assert ids(ttl_passes(gate_inputs(records))) == python_gate(gated)


def test_stream_across_batches_and_restart_matches_batch(spark, tmp_path):
    folder = data_dir("sf0.001")
    records = spark.read.parquet(os.path.join(folder, "topic_records.parquet"))
    # Land the table as three files in arrival order, to be read one per batch.
    landed = tmp_path / "landed"
    bounds = records.selectExpr(
        "percentile_approx(arrived_at, array(0.33, 0.66)) AS q"
    ).first()["q"]
    parts = [
        records.where(records.arrived_at <= bounds[0]),
        records.where((records.arrived_at > bounds[0]) & (records.arrived_at <= bounds[1])),
        records.where(records.arrived_at > bounds[1]),
    ]
    root = str(tmp_path / "gate")
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(str(landed / "topic_records.parquet"))
        # A new query each time: state and progress come back from the checkpoint.
        query = start_time_gate(spark, str(landed), root, max_files_per_trigger=1)
        query.awaitTermination()
    got = read_passed(spark, root)
    assert got.count() == got.distinct().count()
    assert ids(got) == ids(ttl_passes(gate_inputs(records)))


def test_bursts_gaps_and_equal_times_match_python(spark):
    import random

    rng = random.Random(5)
    rows, offset = [], 0
    for key, n, spread in (("hot", 3000, 6 * 3600), ("sparse", 40, 30 * 24 * 3600), ("pair", 2, 600)):
        for _ in range(n):
            seconds = rng.randrange(spread)
            if rng.random() < 0.2:
                seconds -= seconds % 300  # exactly on bucket edges
            rows.append({"topic": "address_request", "gate_key": key, "partition": rng.randrange(3),
                         "offset": offset, "arrived_at": T0 + dt.timedelta(seconds=seconds), "ttl_seconds": 300})
            offset += 1
    # Arrivals exactly one window apart, and equal arrival times.
    for i, s in enumerate((0, 300, 300, 600, 899, 1199, 1200)):
        rows.append({"topic": "address_request", "gate_key": "edges", "partition": 0, "offset": 100000 + i,
                     "arrived_at": T0 + dt.timedelta(seconds=s), "ttl_seconds": 300})
    gated = spark.createDataFrame(
        [(r["topic"], r["gate_key"], r["partition"], r["offset"], r["arrived_at"], r["ttl_seconds"]) for r in rows],
        "topic string, gate_key string, partition int, offset long, arrived_at timestamp, ttl_seconds int",
    )
    assert ids(ttl_passes(gated)) == python_gate(rows)


def test_streamed_job_gives_the_batch_result(spark):
    from tests.compare import assert_same
    from tokenflow.plans.requests_sql import TTL_GATE_SQL

    for name in ("odd", "sf0.001"):
        assert_same(ttl_gate(spark, data_dir(name)), TTL_GATE_SQL, data_dir(name))


def test_a_batch_written_again_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "gate")
    first = [request_record(i, m, "0xabc") for i, m in enumerate((0, 4, 6))]
    # The window of the pass at minute 6 ends at 11; a late one from minute 1 stays suppressed.
    second = [request_record(10 + i, m, "0xabc") for i, m in enumerate((8, 10.9, 11, 1))]
    second.append(request_record(20, 7, "0xdef"))
    for batch_id, rows in ((0, first), (1, second), (1, second)):
        gate_batch(root, gate_inputs(records_frame(spark, rows)), batch_id)
    assert ids(read_passed(spark, root)) == {("address_request", 0, o) for o in (0, 2, 12, 20)}


def test_one_busy_window_passes_only_its_first_record(spark):
    gated = spark.range(20000).selectExpr(
        "'address_request' AS topic", "'busy' AS gate_key", "0 AS partition", "id AS offset",
        "timestamp_micros(1709251200000000 + id * 14999) AS arrived_at", "300 AS ttl_seconds",
    )
    assert ids(ttl_passes(gated)) == {("address_request", 0, 0)}
