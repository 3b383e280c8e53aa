from __future__ import annotations

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from reeltide.schemas import GENRE, MOVIE_DAILY_STAT
from reeltide.session import CHECKPOINT_SETTING, new_work_folder, get_checkpoint_folder
from reeltide.sources.files import exists, staging
from reeltide.sources.folder import TableFolder
from reeltide.sources.stored import MissingPartitionError
from tests.builders import day, make_fact
from tests.compare import sorted_rows, list_data_files


def test_unwritten_table_is_empty_with_expected_schema(warehouse):
    facts = warehouse.facts()
    assert facts.dtypes == list(MOVIE_DAILY_STAT.columns.items())
    assert facts.isEmpty()


def test_import_does_not_overwrite_existing_rows(tables, warehouse):
    warehouse.import_tables(tables(genre=[(1, "Heist")]), [GENRE])
    with pytest.raises(FileExistsError, match="genre"):
        warehouse.import_tables(
            tables(genre=[(2, "Saga")], movie_daily_stat=[make_fact(1, 1)]),
            [MOVIE_DAILY_STAT, GENRE],
        )
    assert sorted_rows(warehouse.genres()) == [(1, "Heist")]
    assert warehouse.facts().isEmpty()


def test_upsert_rewrites_only_affected_partitions(tables, warehouse):
    warehouse.import_tables(
        tables(
            movie_daily_stat=[
                make_fact(1, 1, 5),
                make_fact(1, 2, 6),
                make_fact(2, 2, 7),
            ]
        ),
        [MOVIE_DAILY_STAT],
    )
    table = warehouse.table(MOVIE_DAILY_STAT)
    files_before = list_data_files(table.path)

    table.upsert(tables(movie_daily_stat=[make_fact(1, 2), make_fact(1, 3, 9)]).facts())

    assert sorted_rows(table.read()) == [
        make_fact(1, 1, 5),
        make_fact(1, 2),
        make_fact(1, 3, 9),
        make_fact(2, 2, 7),
    ]
    assert {
        path.parent.name for path in files_before & list_data_files(table.path)
    } == {f"snapshot_date={day(1)}"}
    assert sorted_rows(
        TableFolder(warehouse.spark, warehouse.root).facts()
    ) == sorted_rows(table.read())


@pytest.mark.parametrize("write", ["upsert", "overwrite"])
def test_task_failure_during_write_leaves_table_unchanged(
    spark, tables, warehouse, write
):
    warehouse.import_tables(tables(genre=[(1, "Heist")]), [GENRE])
    failing_df = spark.range(3).selectExpr(
        "id AS genre_id", "string(raise_error('lost task')) AS genre_name"
    )
    with pytest.raises(Exception, match="lost task"):
        getattr(warehouse.table(GENRE), write)(failing_df)
    assert sorted_rows(warehouse.genres()) == [(1, "Heist")]


def test_overwrite_clears_partitions_missing_from_source(tables, warehouse):
    warehouse.import_tables(
        tables(genre=[(1, "Heist")], movie_daily_stat=[make_fact(1, 1)]),
        [GENRE, MOVIE_DAILY_STAT],
    )
    source = tables(movie_daily_stat=[make_fact(2, 2)])
    for table in (GENRE, MOVIE_DAILY_STAT):
        warehouse.table(table).overwrite(source.read(table))
        assert sorted_rows(warehouse.read(table)) == sorted_rows(source.read(table))


@pytest.mark.parametrize(
    "table", [GENRE, MOVIE_DAILY_STAT], ids=lambda table: table.name
)
def test_missing_partition_is_recovered_from_staging_or_raises(
    tables, warehouse, tmp_path, table
):
    source = tables(
        genre=[(1, "Heist")], movie_daily_stat=[make_fact(1, 1), make_fact(1, 2)]
    )
    warehouse.import_tables(source, [table])
    partition = next(Path(warehouse.path(table)).glob("*=*"))
    # Simulate Spark crashing after deleting the old partition but before renaming the staged one.
    staged_partition = partition.parent / ".spark-staging-1" / partition.name
    staged_partition.parent.mkdir()
    partition.rename(staged_partition)
    assert sorted_rows(warehouse.read(table)) == sorted_rows(source.read(table))

    partition.rename(tmp_path / "elsewhere")
    with pytest.raises(MissingPartitionError):
        warehouse.read(table)
    with pytest.raises(MissingPartitionError):
        warehouse.table(table).append(source.read(table))


def test_staged_data_survives_source_overwrite_and_is_deleted_on_exit(
    spark, tables, warehouse
):
    warehouse.import_tables(tables(genre=[(1, "Heist")]), [GENRE])
    with staging(spark) as stage:
        staged_df = stage(warehouse.genres())
        warehouse.table(GENRE).overwrite(tables(genre=[(2, "Saga")]).genres())
        assert sorted_rows(staged_df) == [(1, "Heist")]
    assert not any(exists(spark, path) for path in staged_df.inputFiles())


def test_work_folders_are_unique_and_under_configured_checkpoint_folder(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in new_work_folder(spark)
    assert new_work_folder(spark) != new_work_folder(spark)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("master", "conf", "expected"),
    [
        ("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"}, "hdfs:///shared"),
        ("local[2]", {}, tempfile.gettempdir()),
    ],
)
def test_checkpoint_folder_uses_config_or_defaults_to_temp_in_local_mode(
    master, conf, expected
):
    folders = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    assert get_checkpoint_folder(
        SimpleNamespace(sparkContext=context, conf=conf)
    ).startswith(expected)
