"""Running independent actions side by side from the driver."""

from types import SimpleNamespace

import pytest

from docmigrate.session import checkpoint_root, run_concurrently


def test_results_are_returned_by_name(spark):
    actions = {
        "evens": lambda: spark.range(1000).where("id % 2 = 0").count(),
        "odds": lambda: spark.range(1000).where("id % 2 = 1").count(),
        "all": lambda: spark.range(1000).count(),
    }
    assert run_concurrently(spark, actions) == {"evens": 500, "odds": 500, "all": 1000}


def test_every_action_runs_before_the_first_failure_is_raised(spark):
    ran = []

    def fails():
        raise ValueError("first")

    def counts():
        ran.append(spark.range(10).count())
        return ran[-1]

    with pytest.raises(ValueError, match="first"):
        run_concurrently(spark, {"bad": fails, "good": counts}, max_parallel=1)
    assert ran == [10]


def test_threads_keep_the_callers_job_group(spark):
    sc = spark.sparkContext
    sc.setJobGroup("side-by-side", "actions submitted from threads")
    try:
        groups = run_concurrently(
            spark, {n: (lambda: sc.getLocalProperty("spark.jobGroup.id")) for n in ("a", "b")}
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert groups == {"a": "side-by-side", "b": "side-by-side"}


def test_no_actions_give_no_results(spark):
    assert run_concurrently(spark, {}) == {}


def session_without_checkpoint_folder(master):
    """Stands in for a session that names no folder, whatever the tests' own session names."""
    folders = []
    context = SimpleNamespace(
        master=master, setCheckpointDir=folders.append, getCheckpointDir=lambda: folders[-1] if folders else None
    )
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)


def test_a_local_session_gets_one_checkpoint_folder_and_a_cluster_none():
    local = session_without_checkpoint_folder("local[2]")
    assert checkpoint_root(local) == checkpoint_root(local)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session_without_checkpoint_folder("spark://host:7077"))
