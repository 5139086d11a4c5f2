from pathlib import Path

import pytest

from feira.operators.parallelism import run_concurrently
from feira.session import SQL_DEFAULTS, configure_shuffle_partitions
from feira.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from feira.sources.tables import Shop
from feira.sources.versions import VersionedFolder, read_table, replace_table
from tests.support import list_scratch_tables


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_and_promotes_retained_tables_to_parent(spark):
    tables_before = list_scratch_tables(spark)
    with pytest.raises(InterruptedError), scratch_scope(spark):
        with scratch_scope(spark) as retain:
            (intermediate_df,) = run_concurrently(
                spark, lambda: materialize(spark.range(3))
            )
            result_df = retain(intermediate_df)
        assert (
            len(list_scratch_tables(spark) - tables_before) == 1
            and result_df.count() == 3
        )
        raise InterruptedError
    assert list_scratch_tables(spark) == tables_before


def test_reading_shop_tables_does_not_modify_session_config(spark, empty, configure):
    configure(SQL_DEFAULTS)
    for key in SQL_DEFAULTS:
        spark.conf.unset(key)
    conf_before = spark.conf.getAll
    assert Shop(spark, empty).orders.isEmpty() and spark.conf.getAll == conf_before


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(spark)


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    replace_table(spark.range(1), path)
    with pytest.raises(InterruptedError), VersionedFolder(
        spark, path
    ).publish() as version_dir:
        spark.range(2).write.parquet(version_dir)
        raise InterruptedError
    assert read_table(spark, path).count() == 1

    replace_table(spark.range(3), path)
    assert read_table(spark, path).count() == 3
    (previous_version_dir,) = VersionedFolder(spark, path).superseded()
    assert Path(previous_version_dir).is_dir()


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark, configure):
    partitions_key = "spark.sql.shuffle.partitions"
    configure({partitions_key: "5"})
    configure_shuffle_partitions(spark, 2**40)
    assert spark.conf.get(partitions_key) == "5"
    spark.conf.unset(partitions_key)
    configure_shuffle_partitions(spark, 2**40)
    assert spark.conf.get(partitions_key) == "16384"
