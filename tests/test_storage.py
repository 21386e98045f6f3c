"""Test scratch table locations and cleanup."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tidyroll import storage
from tidyroll.session import run_concurrently


def make_stub_session(master, shared_dir=None):
    """Return a mock SparkSession, since a real session cannot change its master."""
    spark = Mock()
    spark.conf.get.side_effect = {storage.CHECKPOINT_DIR_KEY: shared_dir}.get
    context = spark.sparkContext
    context.master, context.getCheckpointDir.return_value = master, None
    context.setCheckpointDir.side_effect = (
        lambda path: context.getCheckpointDir.configure_mock(return_value=path)
    )
    return spark


def test_scratch_folder_uses_configured_shared_dir():
    spark = make_stub_session("yarn", "hdfs:///shared/")
    first, second = (storage.scratch_folder(spark, "label") for _ in range(2))
    assert first.startswith("hdfs:///shared/tidyroll-") and first != second
    spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_raises_on_cluster_without_shared_dir(master):
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.scratch_folder(make_stub_session(master), "label")


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert storage.scratch_folder(make_stub_session("local[2]"), "label").startswith(
        str(tmp_path)
    )


def test_temporary_scratch_removes_only_its_own_tables(spark):
    def write_scratch_file(_):
        return Path(
            urlparse(storage.materialise(spark.range(1), "label").inputFiles()[0]).path
        )

    existing_file = write_scratch_file(None)
    with storage.temporary_scratch(spark):
        temp_files = list(run_concurrently(spark, write_scratch_file, range(2)))
        assert all(path.exists() for path in temp_files)
    assert existing_file.exists() and not any(path.exists() for path in temp_files)
    assert write_scratch_file(None).parents[1] == existing_file.parents[1]


def test_clear_scratch_preserves_other_contents_of_shared_dir(spark, tmp_path):
    session = Mock(
        wraps=spark,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
        conf=make_stub_session("local", str(tmp_path)).conf,
    )
    (tmp_path / "someone-elses").mkdir()
    scratch_file = Path(storage.scratch_folder(session, "label"), "file")
    storage.write_text(session, str(scratch_file), "text")
    assert scratch_file.read_text() == "text"
    storage.clear_scratch(session)
    assert [path.name for path in tmp_path.iterdir()] == ["someone-elses"]
