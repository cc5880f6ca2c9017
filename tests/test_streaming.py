"""Tests that streaming results match batch results despite out-of-order data, restarts and crashes."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stumpline import catalog
from stumpline.session import STATE_STORE_PROVIDER_KEY, settings
from stumpline.sources import schemas
from stumpline.sources.archive import Archive
from stumpline.sources.store import IncrementalTable
from stumpline.streaming import announcements, corrections, scores
from stumpline.streaming.match_files import MatchFileLoader, read_match_stream
from tests.support import assert_same_rows, make_delivery, collect_tuples, write_archive

STREAMING_QUERIES = {
    name: query
    for name, query in catalog.get_queries().items()
    if name.startswith("stream_")
}
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)
NOON = datetime(2024, 3, 31, 12)


class StreamHarness:
    """Appends rows to an archive table and resumes a streaming query from its checkpoint."""

    def __init__(self, spark, base_dir: Path, query, table_name: str = "ball_by_ball"):
        self.archive = base_dir / "archive"
        self._run = lambda: query(spark, str(self.archive), str(base_dir / "store"))
        self._table = table_name
        self._parts = 0

    def __call__(self, *rows: dict):
        if rows:
            self._parts += 1
            write_archive(self.archive, {self._table: rows}, f"part-{self._parts}")
        return self._run()


def crash_after_first_write(monkeypatch) -> None:
    original_add = IncrementalTable.add

    def add_and_crash(*args, **kwargs):
        original_add(*args, **kwargs)
        raise OSError("a crash made up for the test")

    monkeypatch.setattr(IncrementalTable, "add", add_and_crash)


@pytest.mark.parametrize(
    ("provider", "suffix"),
    [(None, ".changelog"), (HDFS_STATE_STORE_PROVIDER, ".delta")],
)
def test_state_store_defaults_to_rocksdb_unless_overridden(
    spark, tmp_path, provider, suffix
):
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
    with settings(spark, {STATE_STORE_PROVIDER_KEY: provider} if provider else {}):
        StreamHarness(spark, tmp_path, scores.stream_innings_totals_query)(
            make_delivery()
        )

    checkpoint_dir = tmp_path / "store" / "progress"
    assert (provider or "RocksDB") in (checkpoint_dir / "offsets" / "0").read_text()
    assert list(checkpoint_dir.rglob(f"*{suffix}"))


def test_late_delivery_merges_two_sessions(spark, tmp_path):
    def make_timestamp(minutes: float) -> datetime:
        return NOON + timedelta(minutes=minutes)

    harness = StreamHarness(spark, tmp_path, scores.stream_play_sessions_query)
    assert (
        harness(
            *(
                make_delivery(bowled_at=make_timestamp(minute))
                for minute in (0, 20, 30.001)
            )
        ).count()
        == 3
    )
    assert_same_rows(
        harness(make_delivery(bowled_at=make_timestamp(10), runs_scored=4)),
        [
            (1, make_timestamp(0), make_timestamp(20), 3, 4),
            (1, make_timestamp(30.001), make_timestamp(30.001), 1, 0),
        ],
    )


def test_late_rows_update_and_retract_milestone(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, announcements.stream_batter_milestones_query
    )
    initial_df = harness(
        make_delivery(over_id=5, runs_scored=46),
        make_delivery(over_id=6, runs_scored=4),
    )
    assert collect_tuples(initial_df) == [(1, 1, 1, 50, 6, 1, 50, 2)]
    assert collect_tuples(harness(make_delivery(over_id=2, runs_scored=6))) == [
        (1, 1, 1, 50, 5, 1, 52, 2)
    ]
    assert collect_tuples(harness(make_delivery(over_id=1, runs_scored=-7))) == []


def test_stale_upsert_does_not_undo_delete(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, corrections.stream_corrected_scores_query, "ball_corrections"
    )
    write_archive(
        harness.archive,
        {"ball_by_ball": [make_delivery(runs_scored=4), make_delivery(ball_id=2)] * 2},
    )
    delete = make_delivery(correction_id=1, issued_at=NOON, change_type="delete")
    stale_upsert = make_delivery(
        correction_id=2, issued_at=None, change_type="upsert", runs_scored=6
    )
    newer_upsert = make_delivery(
        correction_id=3, issued_at=NOON, change_type="upsert", runs_scored=1
    )

    assert (
        collect_tuples(harness(make_delivery(correction_id=9, change_type="query")))
        == []
    )
    assert collect_tuples(harness(delete)) == [(1, 1, 1, 8, 0)]
    assert collect_tuples(harness(stale_upsert, delete)) == [(1, 1, 1, 8, 0)]
    assert collect_tuples(harness(newer_upsert)) == [(1, 1, 1, 8, 1)]


def test_running_job_picks_up_new_files(spark, tmp_path):
    archive_dir = write_archive(
        tmp_path / "archive", {"ball_by_ball": [make_delivery(runs_scored=4)]}
    )
    job = scores.InningsTotals(spark, str(tmp_path / "store"))
    streaming_query = job.start(
        Archive(spark, archive_dir).stream("ball_by_ball"), "100 milliseconds"
    )
    try:
        streaming_query.processAllAvailable()
        # Write to a hidden file first so the stream never reads a partially written file.
        write_archive(
            Path(archive_dir),
            {"ball_by_ball": [make_delivery(over_id=2, runs_scored=2)]},
            ".new",
        )
        hidden_file = Path(archive_dir, "ball_by_ball.parquet", ".new.parquet")
        hidden_file.with_name("part-1.parquet").hardlink_to(hidden_file)
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert collect_tuples(job.result()) == [(1, 1, 2, 6, 3.0, 2)]


def test_match_files_are_loaded_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_load_file(file_name: str, *lines: str):
        (landing_dir / file_name).write_text(
            "\n".join([",".join(schemas.MATCH.names), *lines])
        )
        loader = MatchFileLoader(spark, str(tmp_path / "store"))
        loaded_df = loader.catch_up(read_match_stream(spark, str(landing_dir)))
        return loaded_df.select(
            "file_name", "match_id", "venue_name", "month", "toss_match_winner"
        )

    # All CSV lines, including the malformed one, are synthetic test data.
    valid_line = (
        '1,7,Owls,Foxes,2020-02-29,2020,"North, Upper",,,Owls,Owls,bat,runs,,,100,1'
    )
    write_and_load_file("day one.csv", valid_line, "", valid_line)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after_first_write(patch)
        write_and_load_file("b.csv", "2,M8,Owls,Foxes,3/14/2019")

    assert_same_rows(
        write_and_load_file("c+d.csv", "3,9"),
        [("day one.csv", 7, "North, Upper", 2, "Yes")] * 2
        + [("b.csv", None, None, None, "No"), ("c+d.csv", 9, None, None, "No")],
    )
