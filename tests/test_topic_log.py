"""Published batches: repeated, failed and simultaneous attempts."""

from __future__ import annotations

import os

import pytest

from tokenflow.streaming.topic_log import TopicLog


def records(spark, *keys):
    return spark.createDataFrame([("wallets", k, f'{{"id":"{k}"}}') for k in keys], "topic string, key string, value string")


def keys(df):
    return sorted(row["key"] for row in df.collect())


def test_a_batch_is_published_once(spark, tmp_path):
    log = TopicLog(spark, str(tmp_path / "topics"))
    assert log.read().count() == 0 and not log.holds("one")
    log.publish(records(spark, "a", "b"), "one")
    log.publish(records(spark, "a", "b"), "one")
    log.publish(records(spark, "c"), "two")
    log.publish(records(spark), "nothing")
    assert keys(log.read()) == ["a", "b", "c"]
    assert keys(log.read("one")) == ["a", "b"]
    assert log.holds("nothing") and log.read("nothing").count() == 0
    assert log.read("one").columns == ["topic", "key", "value"]


def test_an_attempt_that_failed_on_the_way_is_not_read(spark, tmp_path):
    log = TopicLog(spark, str(tmp_path / "topics"))
    # Some records were written, but the attempt never reached the log.
    records(spark, "a").write.partitionBy("topic").json(os.path.join(log.root, "records", "attempt=broken"))
    assert log.read().count() == 0
    failing = records(spark, "a", "b").selectExpr("topic", "key", "raise_error('lost') AS value")
    with pytest.raises(Exception, match="lost"):
        log.publish(failing, "one")
    assert not log.holds("one")
    log.publish(records(spark, "a", "b"), "one")
    assert keys(log.read()) == ["a", "b"]


def test_of_two_attempts_at_the_same_time_one_counts(spark, tmp_path):
    first, second = (TopicLog(spark, str(tmp_path / "topics")) for _ in range(2))
    # Both see an empty log before either writes to it.
    second.holds = lambda batch: False
    first.publish(records(spark, "a", "b"), "one")
    second.publish(records(spark, "a", "b"), "one")
    assert keys(first.read()) == ["a", "b"]
