from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from cohortscore.sources.storage import (
    get_shared_dir,
    staging_folder,
    configure_checkpoint_dir,
)


def mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_checkpoint_dir_uses_cluster_config():
    session = mock_session("yarn", "hdfs:///shared/")
    configure_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_session(master, None))


def test_local_session_creates_default_checkpoint_dir():
    session = mock_session("local[2]", None)
    get_shared_dir(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


def test_staging_removes_only_its_own_folder_and_only_on_success(spark, tmp_path):
    (tmp_path / "older").mkdir()
    with staging_folder(spark, str(tmp_path)) as completed_dir:
        Path(completed_dir, "part").touch()
    with pytest.raises(RuntimeError), staging_folder(
        spark, str(tmp_path)
    ) as failed_dir:
        raise RuntimeError
    assert set(tmp_path.iterdir()) == {tmp_path / "older", Path(failed_dir)}
