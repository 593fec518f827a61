"""Session settings and the shared work folder used by runs and streams."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings that the operators rely on: adaptive execution re-plans joins from runtime sizes
# (broadcast only below the measured threshold) and splits skewed join partitions, such as the
# hot posting's applications or scores.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "candor",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Outboxes, ledger appends and stream checkpoints live below it, so they survive the loss of any
    executor. There is deliberately no fallback to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; runs need a shared folder for their state")
    return root.rstrip("/")


# Version of the layout and meaning of everything written below the checkpoint folder. State
# written under another version is never reused.
STATE_VERSION = "7"


def work_dir(spark: SparkSession, purpose: str, *inputs: str) -> str:
    """A stable folder for one kind of work over one set of inputs.

    The same purpose and inputs always map to the same folder, which is what makes a retried run
    find its earlier outbox and ledger append.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/candor/v{STATE_VERSION}/{purpose}/{digest}"
