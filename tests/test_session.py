from unittest.mock import Mock

import pytest

from skerry.plans.traffic import traffic_hourly_totals
from skerry.session import meanwhile, resolve_output_dir, get_work_dir


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_output_dir_defaults_to_unique_path_under_shared_work_dir():
    session = make_cluster_session("hdfs://shared/work/")
    first_dir = resolve_output_dir(session, None)
    second_dir = resolve_output_dir(session, None)
    assert first_dir != second_dir and first_dir.startswith(
        "hdfs://shared/work/skerry-"
    )
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs://shared/work/")


def test_cluster_does_not_fall_back_to_local_work_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_work_dir(make_cluster_session(None))


def test_job_leaves_session_config_unchanged(spark, landing):
    session = spark.newSession()
    session.conf.unset("spark.sql.files.openCostInBytes")
    conf_before = session.conf.getAll
    traffic_hourly_totals(session, landing.dir)
    assert session.conf.getAll == conf_before


def test_background_actions_run_and_propagate_errors_on_exit(spark):
    with pytest.raises(ZeroDivisionError), meanwhile(
        spark, spark.range(3).count, lambda: 1 / 0
    ) as (count_future, _):
        pass
    assert count_future.result() == 3
