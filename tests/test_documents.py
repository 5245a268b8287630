"""Writes to the stored reading collection, on small rows made up for the tests."""

from __future__ import annotations

import posixpath

from millrace.plans import documents


def test_streamed_messages_equal_the_batch_ones(spark, odd):
    streamed = documents.reading_json_stream(spark, odd)
    assert {r.topic for r in streamed.select("topic").distinct().collect()} == {documents.REPUBLISH_TOPIC}
    rows = lambda df: sorted(map(tuple, df.select("_id", "key", "value").collect()), key=str)
    assert rows(streamed) == rows(documents.reading_json_republish(spark, odd))
