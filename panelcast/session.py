"""Spark session settings the jobs expect, and the shared working folder.

Jobs that store tables or models between steps put them under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by all executors and
survives the loss of any of them. Nothing is ever written to a machine-local
temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "panelcast", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs rely on (UTC session time zone,
    adaptive execution). Extra settings are passed as keyword arguments with
    dots replaced by double underscores, e.g. ``spark__sql__shuffle__partitions="64"``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    for k, v in conf.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that store tables need a folder shared by the cluster"
        )
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder name for one run of a job, under ``base`` or the shared
    checkpoint folder. The name is unique, so a run never touches the files of
    another run."""
    root = (base or shared_dir(spark)).rstrip("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root}/panelcast/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def source_store(spark: SparkSession, job: str, source_dir: str) -> str:
    """The shared folder in which a job keeps what it makes of the tables in
    ``source_dir``. The name depends on that folder alone, so later runs find
    and replace what earlier ones stored."""
    return f"{shared_dir(spark)}/panelcast/{job}/{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()[:16]}"
