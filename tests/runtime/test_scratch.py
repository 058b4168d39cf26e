from types import SimpleNamespace

import pytest

from asklake.runtime import filesystem
from asklake.runtime.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_result,
    scratch_scope,
    get_shared_folder,
)


def test_intermediate_tables_are_written_to_checkpoint_folder(spark):
    materialized_df = materialize(spark.range(5))
    assert sorted(row.id for row in materialized_df.collect()) == [0, 1, 2, 3, 4]
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    files_before = materialize(spark.range(1)).inputFiles()
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(1)).inputFiles()
    files_after = materialize(spark.range(1)).inputFiles()
    files_exist = [
        filesystem.exists(spark, files[0])
        for files in (files_before, scoped_files, files_after)
    ]
    assert files_exist == [True, False, True]


def test_materialized_result_survives_intermediate_table_cleanup(spark):
    intermediate_files = []

    def build_result():
        intermediate_df = materialize(spark.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    assert materialize_result(spark, build_result).count() == 2
    assert not any(filesystem.exists(spark, file) for file in intermediate_files)


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError), filesystem.temporary_folder(
        spark, str(tmp_path)
    ):
        pass
    assert tmp_path.exists()


def test_cluster_requires_shared_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
