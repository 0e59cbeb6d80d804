from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tablelift import MigrationError
from tablelift.workspace import (
    run_concurrently,
    materialized_briefly,
    get_shared_folder,
)


def make_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_shared_folder(make_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    )
    with pytest.raises(MigrationError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session("yarn", None))


@pytest.mark.parametrize(
    ("setting", "makes_its_own"), [(None, True), ("/shared", False)]
)
def test_local_session_sets_checkpoint_dir_only_when_unset(setting, makes_its_own):
    session = make_session("local[2]", setting)
    get_shared_folder(session)
    assert session.sparkContext.setCheckpointDir.called == makes_its_own


def test_materialization_writes_to_shared_dir_and_removes_only_its_temp_dir(spark):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    with materialized_briefly(spark.range(3)) as df:
        temp_dir = Path(urlparse(df.inputFiles()[0]).path).parents[1]
        assert temp_dir.is_relative_to(shared_dir) and df.count() == 3
    assert temp_dir.parent.exists() and not temp_dir.exists()


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 1, 2])
    assert sorted(results) == [3, 6]
