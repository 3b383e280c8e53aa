from __future__ import annotations

import pytest
from reeltide.plans.index import sql_definition
from reeltide.schemas import GENRE, GENRE_RAW, MOVIE, MOVIE_GENRE, SILVER
from reeltide.streaming.charts import BiggestMoversStream, GenreTrendStream
from reeltide.streaming.monitors import (
    ENTRANT,
    LISTING_SESSION,
    EntrantStream,
    ListingSessionStream,
)
from reeltide.streaming.refresh import MOVIE_VERSION, RefreshStream
from tests.builders import (
    timestamp_at,
    day,
    make_fact,
    make_raw_genre_list,
    make_movie,
    make_raw_movie,
)
from tests.compare import sorted_rows, list_data_files
from tests.scans import count_rows_read


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(tables, inbox):
    """Return a function that writes rows to the landing folder and runs a job on all available input."""

    def land_and_run(job, *rows: tuple) -> None:
        job.feed.land(
            tables(**{job.feed.table.name: list(rows)}).read(job.feed.table), inbox
        )
        job.catch_up(inbox)

    return land_and_run


def test_running_stream_processes_new_files(tables, warehouse, inbox):
    job = ListingSessionStream(warehouse)
    job.feed.land(
        tables(movie_raw=[make_raw_movie(1, 1, timestamp_at(1))]).movie_raw(), inbox
    )
    query = job.start(inbox, processingTime="1 second")
    try:
        query.processAllAvailable()
        job.feed.land(
            tables(movie_raw=[make_raw_movie(2, 1, timestamp_at(2))]).movie_raw(), inbox
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_rows(job.result()) == [(1, timestamp_at(1), timestamp_at(2), 2)]


def test_retraction_does_not_reprocess_history_of_other_movies(
    spark, tables, warehouse
):
    job = RefreshStream(warehouse)
    historical_rows = [
        make_raw_movie(i, i % 20, timestamp_at(1 + i // 20)) for i in range(600)
    ]
    job.apply(tables(movie_raw=historical_rows).movie_raw(), 0)
    new_rows = [
        make_raw_movie(600, 0, timestamp_at(31), title=None),
        *(make_raw_movie(600 + i, i, timestamp_at(31)) for i in range(1, 20)),
    ]
    assert count_rows_read(
        spark, lambda: job.apply(tables(movie_raw=new_rows).movie_raw(), 1)
    ) < 7 * len(historical_rows)
    assert warehouse.facts().count() == 19 * 31


def test_restored_movie_backfill_excludes_duplicates_and_null_keys(tables, warehouse):
    # These rows are synthetic and intentionally invalid.
    untitled_row = make_raw_movie(1, 1, timestamp_at(1), title=None, popularity=5)
    valid_row = make_raw_movie(5, 1, timestamp_at(2))
    job = RefreshStream(warehouse)
    job.apply(
        tables(
            movie_raw=[
                untitled_row,
                untitled_row,
                make_raw_movie(2, 1, None),
                make_raw_movie(3, None, timestamp_at(1)),
            ]
        ).movie_raw(),
        0,
    )
    job.apply(
        tables(
            movie_raw=[make_raw_movie(4, None, timestamp_at(2)), valid_row, valid_row]
        ).movie_raw(),
        1,
    )
    assert (sorted_rows(warehouse.movies()), sorted_rows(warehouse.facts())) == (
        [make_movie(1)],
        [make_fact(1, 1, 5), make_fact(1, 2)],
    )


def test_rewrite_evaluates_input_once_and_clears_partitions_without_new_rows(
    spark, tables, warehouse
):
    table = warehouse.table(MOVIE)
    table.append(tables(movie=[make_movie(i) for i in range(100)]).movies())
    replacement_rows = [make_movie(7, "Kept")] * 100
    assert count_rows_read(
        spark,
        lambda: table.rewrite(
            tables(movie=replacement_rows).movies(), table.partitions()
        ),
    ) < 2 * len(replacement_rows)
    assert sorted_rows(table.read()) == replacement_rows


def test_rejected_payload_does_not_delete_movie_loaded_before_stream(
    tables, warehouse, deliver
):
    warehouse.import_tables(
        tables(movie=[make_movie(1)], movie_daily_stat=[make_fact(1, 1, 5)]), SILVER
    )
    deliver(
        RefreshStream(warehouse),
        make_raw_movie(1, 1, timestamp_at(2), title=None, popularity=6),
    )
    assert (sorted_rows(warehouse.movies()), sorted_rows(warehouse.facts())) == (
        [make_movie(1)],
        [make_fact(1, 1, 5), make_fact(1, 2, 6)],
    )


@pytest.mark.parametrize(
    ("make_job", "per_movie"),
    [
        (RefreshStream, [MOVIE, MOVIE_GENRE, MOVIE_VERSION]),
        (EntrantStream, [ENTRANT]),
        (ListingSessionStream, [LISTING_SESSION]),
    ],
)
def test_single_movie_batch_rewrites_at_most_one_file_per_table(
    tables, warehouse, deliver, make_job, per_movie
):
    warehouse.import_tables(
        tables(genre_raw=[make_raw_genre_list(1, timestamp_at(1), (1, "A"), (2, "B"))]),
        [GENRE_RAW],
    )
    job = make_job(warehouse)
    deliver(
        job, *(make_raw_movie(i, i, timestamp_at(2), genre_ids=[1]) for i in range(100))
    )
    files_before = [list_data_files(warehouse.path(table)) for table in per_movie]
    deliver(
        job,
        make_raw_movie(100, 7, timestamp_at(1)),
        make_raw_movie(101, 7, timestamp_at(3), title="Renamed", genre_ids=[2]),
    )
    for table, files in zip(per_movie, files_before):
        assert (
            len(files) > 10 and len(files - list_data_files(warehouse.path(table))) <= 1
        )


def test_stream_reloads_lookup_table_for_each_batch(tables, warehouse, deliver):
    warehouse.import_tables(tables(genre=[(1, "Hiest")]), [GENRE])
    job = GenreTrendStream(warehouse)
    deliver(job, make_raw_movie(1, 1, timestamp_at(1), genre_ids=[1]))
    warehouse.table(GENRE).upsert(tables(genre=[(1, "Heist")]).genres())
    deliver(job, make_raw_movie(2, 1, timestamp_at(2), genre_ids=[1]))
    assert sorted_rows(job.result().select("genre_name", "snapshot_date")) == [
        ("Heist", day(2)),
        ("Hiest", day(1)),
    ]


def test_biggest_movers_reads_only_current_and_previous_rank_partitions(
    warehouse, deliver
):
    job = BiggestMoversStream(warehouse)
    deliver(
        job,
        make_raw_movie(0, 1, timestamp_at(2)),
        *(make_raw_movie(i, 2, timestamp_at(i)) for i in range(1, 6)),
        make_raw_movie(9, 1, timestamp_at(9)),
    )
    scanned_partitions = {
        file.split("/")[-2] for file in job.redo([str(day(9))]).inputFiles()
    }
    assert scanned_partitions == {f"snapshot_date={day(2)}", f"snapshot_date={day(9)}"}


def test_update_can_remove_all_genre_aggregates(tables, warehouse, deliver):
    job = GenreTrendStream(warehouse, tables(genre=[(1, "Heist")]))
    deliver(job, make_raw_movie(1, 1, timestamp_at(1), popularity=5, genre_ids=[1]))
    assert sorted_rows(job.result()) == [("Heist", day(1), 5, 1)]
    deliver(job, make_raw_movie(2, 1, timestamp_at(1, 7), genre_ids=[]))
    assert job.result().isEmpty()


def test_late_arriving_row_updates_biggest_movers_for_later_date(warehouse, deliver):
    job = BiggestMoversStream(warehouse)
    deliver(
        job,
        make_raw_movie(1, 1, timestamp_at(1), popularity=5),
        make_raw_movie(2, 1, timestamp_at(9), popularity=5),
    )
    assert sorted_rows(job.result()) == [(day(9), 1, 1, 1, 0)]
    deliver(job, make_raw_movie(3, 2, timestamp_at(1), popularity=50))
    assert sorted_rows(job.result()) == [(day(9), 1, 1, 1, 1)]


def test_late_arriving_row_merges_sessions_only_within_session_gap(warehouse, deliver):
    job = ListingSessionStream(warehouse)
    deliver(
        job,
        make_raw_movie(1, 1, timestamp_at(1, 0)),
        make_raw_movie(2, 1, timestamp_at(4, 0)),
        make_raw_movie(3, 1, timestamp_at(5, 12, 1)),
    )
    assert job.result().count() == 3
    deliver(job, make_raw_movie(4, 1, timestamp_at(2, 12)))
    assert sorted_rows(job.result()) == [
        (1, timestamp_at(1, 0), timestamp_at(4, 0), 3),
        (1, timestamp_at(5, 12, 1), timestamp_at(5, 12, 1), 1),
    ]
