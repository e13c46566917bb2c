"""Session settings the jobs rely on.

Jobs never change session settings themselves; they assume the settings below, which
:func:`build_session` applies and :func:`recommended_conf` lists for cluster launchers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Settings for the warehouse jobs; without ``shuffle_partitions`` the cluster's own number holds.

    * UTC session time zone: source timestamps carry no zone and are handled as
      ``timestamp_ntz``; UTC keeps any zoned intermediate from shifting them.
    * ANSI mode: money arithmetic must fail on overflow instead of turning to null.
    * AQE with skew-join splitting: one restaurant or courier may hold a large share of
      all rows, and dimension sides are only broadcast when AQE measures them small.
    * RocksDB state store: streams that keep a state for every key need not hold it in the heap.
    """
    partitions = {} if shuffle_partitions is None else {"spark.sql.shuffle.partitions": str(shuffle_partitions)}
    return partitions | {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
        "spark.sql.autoBroadcastJoinThreshold": "32MB",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(master: str = "local[*]", app: str = "larder", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :func:`recommended_conf` applied."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = recommended_conf(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for tables a job writes between stages.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). On a
    cluster this names shared storage, so written tables survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    return root.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage, survives the loss of executors, and gives Spark the true size of the
    table, so that it broadcasts it only when it is small. The folder is left to whatever
    expires that checkpoint folder.
    """
    path = f"{checkpoint_root(df.sparkSession)}/larder/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
