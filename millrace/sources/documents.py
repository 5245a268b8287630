"""Stored document collections: MongoDB through its Spark connector, or Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def mongo_options(uri: str, database: str, collection: str, **extra) -> dict[str, str]:
    """Options of the MongoDB Spark connector (format ``mongodb``, version 10+)."""
    opts = {"connection.uri": uri, "database": database, "collection": collection}
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_mongo(spark: SparkSession, uri: str, database: str, collection: str) -> DataFrame:
    return spark.read.format("mongodb").options(**mongo_options(uri, database, collection)).load()


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """A document collection stored as Parquet; files written with different field sets
    merge into one nullable union schema."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def mongo_update_options(uri: str, database: str, collection: str, key: str = "_id") -> dict[str, str]:
    """Connector options for an unordered bulk write that, on a matching key, updates
    only the supplied fields (and inserts documents that do not exist)."""
    return mongo_options(uri, database, collection, operationType="update", ordered="false", upsertDocument="true",
                         idFieldList=key)


def write_mongo(df: DataFrame, options: dict[str, str], mode: str = "append") -> None:
    df.write.format("mongodb").mode(mode).options(**options).save()


def cassandra_options(keyspace: str, table: str, **extra) -> dict[str, str]:
    """Options of the Cassandra Spark connector; a write with a repeated primary key
    overwrites the stored row."""
    opts = {"keyspace": keyspace, "table": table}
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def write_cassandra(df: DataFrame, keyspace: str, table: str, mode: str = "append") -> None:
    df.write.format("org.apache.spark.sql.cassandra").mode(mode).options(**cassandra_options(keyspace, table)).save()
