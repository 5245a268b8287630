"""Session helpers: the shared working folder and spreading of narrow scans."""

from __future__ import annotations

from millrace import session


def test_shared_dir_is_the_checkpoint_dir(spark):
    d = session.shared_dir(spark)
    assert d == spark.sparkContext.getCheckpointDir()
    a, b = session.job_dir(spark, "x"), session.job_dir(spark, "x")
    assert a != b and a.startswith(d)


def test_spread_only_narrow_scans(spark):
    target = spark.sparkContext.defaultParallelism
    narrow = spark.range(10).coalesce(1)
    assert session.spread(narrow).rdd.getNumPartitions() == target
    wide = spark.range(0, 1000, numPartitions=target * 2)
    assert session.spread(wide).rdd.getNumPartitions() == target * 2


def test_ensure_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    session.ensure_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
