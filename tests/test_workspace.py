from unittest import mock

import pytest

from fechadia.jobs.checks import require_disjoint_paths
from fechadia.session import use_default_conf, session_setting
from fechadia.storage.filesystem import ScratchDirectory
from fechadia.storage.workspace import new_workspace_path, get_workspace_root


def make_session_without_shared_dir(master):
    session = mock.Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = None
    return session


def test_workspace_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_workspace_path(spark, "report")
    second_path = new_workspace_path(spark, "report")
    assert first_path != second_path
    assert spark.conf.get("spark.checkpoint.dir") in first_path


@pytest.mark.parametrize("master", ["yarn", "spark://cluster:7077"])
def test_cluster_requires_configured_checkpoint_dir(master):
    session = make_session_without_shared_dir(master)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_workspace_root(session)
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_local_mode_sets_default_checkpoint_dir():
    session = make_session_without_shared_dir("local[4]")
    get_workspace_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_scratch_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ScratchDirectory(spark, str(tmp_path))


def test_default_conf_respects_session_setting_and_is_unset_on_exit(spark):
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    with use_default_conf(spark, key, "16k"):
        assert spark.conf.get(key) == "16k"
    with session_setting(spark, key, "2m"), use_default_conf(spark, key, "16k"):
        assert spark.conf.get(key) == "2m"
    assert spark.conf.get(key, None) is None


@pytest.mark.parametrize(
    "pattern", ["g/*/*.txt", "g/*", "g/[a-c]/v.txt", "{g/a,h}/v.txt", "?"]
)
def test_rejects_output_path_overlapping_input_glob(spark, tmp_path, pattern):
    with pytest.raises(ValueError, match="writing"):
        require_disjoint_paths(spark, [f"{tmp_path}/{pattern}"], [f"{tmp_path}/g/a"])


@pytest.mark.parametrize(
    "pattern", ["g/*.txt", "g/[b-c]/v.txt", "{g/b,h}/v.txt", "g/ab"]
)
def test_accepts_output_path_disjoint_from_input_glob(spark, tmp_path, pattern):
    require_disjoint_paths(spark, [f"{tmp_path}/{pattern}"], [f"{tmp_path}/g/a"])
