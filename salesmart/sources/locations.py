"""Where a job keeps its staging, output and checkpoint folders.

On a cluster the shared folder is the one the session names in
``spark.checkpoint.dir`` (it must be visible to every executor). Only when the
session names none, as in a local test session, is a fresh local folder made
and registered as the checkpoint directory.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from dataclasses import dataclass

from pyspark.sql import SparkSession

WORK_DIR_CONF = "salesmart.work.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder of this session.

    Order: ``salesmart.work.dir``, then ``spark.checkpoint.dir``; if neither is
    set, a local session gets a new local folder, set as its checkpoint
    directory, and a cluster's session raises an error.
    """
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="salesmart-")
    spark.sparkContext.setCheckpointDir(local)
    return local


@dataclass(frozen=True)
class MartLocations:
    """Folders of one mart: staging, output, quarantine and stream state."""

    root: str

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def streams(self) -> str:
        return f"{self.root}/streams"

    @property
    def incremental(self) -> str:
        return f"{self.root}/incremental"


def mart_locations(spark: SparkSession, raw_dir: str, job: str = "mart") -> MartLocations:
    """Stable folders for ``job`` over the mart built from ``raw_dir``, under
    the shared folder.

    The same raw folder and job always map to the same folder, so a rerun
    replaces its earlier outputs instead of adding a copy, while different
    jobs never write into each other's folders.
    """
    source = raw_dir.rstrip("/") if "://" in raw_dir else os.path.abspath(raw_dir)
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return MartLocations(f"{shared_dir(spark)}/salesmart/mart-{key}/{job}")
