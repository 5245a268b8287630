"""Connector option builders (the connectors themselves are not installed here) and
the file-backed equivalents: topic folders, CSV payloads, previews."""

from __future__ import annotations

import posixpath

import pytest
from pyspark.sql import functions as F

from millrace import schemas
from millrace.functions import payloads
from millrace.sources import documents, messages


def test_kafka_options_pattern_and_topics():
    o = messages.kafka_options("b:9092", pattern=schemas.SENSOR_TOPIC_PATTERN, min_partitions=64)
    assert o == {"kafka.bootstrap.servers": "b:9092", "startingOffsets": "earliest", "failOnDataLoss": "true",
                 "subscribePattern": "topic-machine[0-9]+", "minPartitions": "64"}
    assert messages.kafka_options("b:9092", topics=["a", "b"])["subscribe"] == "a,b"
    with pytest.raises(ValueError):
        messages.kafka_options("b:9092")


def test_document_connector_options():
    o = documents.mongo_update_options("mongodb://h", "industry", "iot")
    assert o["operationType"] == "update" and o["ordered"] == "false" and o["collection"] == "iot"
    assert documents.cassandra_options("ks", "readings") == {"keyspace": "ks", "table": "readings"}


def test_decode_csv_payload(spark):
    df = spark.createDataFrame([("2024-03-05 10:00:00,m1,51.5",), ("x,m2,hot",)], "v string")
    out = df.select(payloads.decode_csv(F.col("v"), "ts string, machine_name string, temp double").alias("r")).collect()
    assert (out[0].r.machine_name, out[0].r.temp) == ("m1", 51.5) and out[1].r.temp is None
