"""Session-level helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

T = TypeVar("T")

# Independent actions submitted side by side from the driver.
DEFAULT_PARALLEL_ACTIONS = 4

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    The value comes from the session (``spark.checkpoint.dir``). Only on a
    local master, where every executor shares this machine's disk, is an
    unset value replaced by a fresh temporary folder; on a cluster a job that
    needs the folder and finds the setting unset fails instead.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A local master runs every executor on this machine, so a local
        # folder is shared by all of them. A running session's setting can't
        # be changed, so the context keeps the folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="docmigrate-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the session's checkpoint folder with the SparkContext."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def run_concurrently(
    spark: SparkSession,
    actions: Mapping[str, Callable[[], T]],
    max_parallel: int = DEFAULT_PARALLEL_ACTIONS,
) -> dict[str, T]:
    """Run independent Spark actions from separate driver threads; results by name.

    Spark schedules jobs submitted from different threads side by side, so the
    small or straggling stages of one action leave no executor idle while
    another action has work. Each thread keeps the caller's local properties
    and tags (job group, scheduler pool). Every action runs to the end; the first
    failure, in the order given, is raised afterwards.
    """
    if not actions:
        return {}
    workers = max(1, min(max_parallel, len(actions)))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(inheritable_thread_target(spark)(fn)) for name, fn in actions.items()}
        errors = [f.exception() for f in futures.values()]
    first = next((e for e in errors if e is not None), None)
    if first is not None:
        raise first
    return {name: f.result() for name, f in futures.items()}
