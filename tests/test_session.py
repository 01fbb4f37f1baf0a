"""Session helpers: partition sizing and the shared work folder."""

from __future__ import annotations

from tokenflow.session import fresh_subdir, shared_work_dir, shuffle_partitions_for


def test_shuffle_partitions_grow_with_input():
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(10 * 1024**2) == 8
    assert shuffle_partitions_for(100 * 10**12) == -(-100 * 10**12 // (2 * 1024**3))
    assert shuffle_partitions_for(10**15) > shuffle_partitions_for(10**14)


def test_work_folders_come_from_the_session(spark):
    base = shared_work_dir(spark)
    assert base and base == shared_work_dir(spark)
    a, b = fresh_subdir(spark, "job"), fresh_subdir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)
