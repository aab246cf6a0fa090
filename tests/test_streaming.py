"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterspark.operators.relational import create_small_df
from meterspark.plans.backfill.end_to_end import stage_exports
from meterspark.presets import DAILY_CSV
from meterspark.schemas import TABLE_SCHEMAS
from meterspark.sources.tables import read_table
from meterspark.sources.targets import Draft, Target
from meterspark.streaming.loads import (
    stream_backfill,
    stream_prepare_uploads,
    stream_stage_readings,
)
from meterspark.streaming.monitoring import (
    stream_meter_alerts,
    stream_recording_sessions,
)
from meterspark.streaming.rollover import stream_hourly_rollover, stream_rollover_check
from meterspark.streaming.upserts import StreamOptions
from tests.support.tables import (
    START_TS,
    make_arrow_table,
    assert_tables_equal,
    run_sql_definition,
    collect_sorted,
    write_fleet,
)

STREAMED_TABLES = {
    stream_prepare_uploads: ["text_exports"],
    stream_stage_readings: ["readings"],
    stream_backfill: ["readings"],
    stream_hourly_rollover: ["short_term_stats"],
    stream_meter_alerts: ["short_term_stats"],
    stream_recording_sessions: ["hourly_stats"],
    stream_rollover_check: ["hourly_stats", "short_term_stats"],
}
ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


class IncrementalFleet:
    """A copy of a fleet whose streamed tables start empty and receive one Parquet file at a time."""

    def __init__(self, folder: Path, fleet: str, streamed_tables: list[str]):
        self.folder = str(folder)
        self.deliveries = 0
        for table in TABLE_SCHEMAS:
            if table in streamed_tables:
                (folder / f"{table}.parquet").mkdir()
            else:
                (folder / f"{table}.parquet").write_bytes(
                    Path(fleet, f"{table}.parquet").read_bytes()
                )

    def deliver(self, table, rows):
        self.deliveries += 1
        pq.write_table(rows, f"{self.folder}/{table}.parquet/{self.deliveries}.parquet")


def split_into_thirds(fleet, table):
    rows = pq.read_table(f"{fleet}/{table}.parquet")
    shuffled_indices = Random(table).sample(range(len(rows)), len(rows))
    return [rows.take(shuffled_indices[offset::3]) for offset in range(3)]


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_matches_batch_result_with_out_of_order_input_and_restart(
    spark, odd_fleet, tmp_path, target, job
):
    source = IncrementalFleet(tmp_path, odd_fleet, STREAMED_TABLES[job])
    for batch_slice in (slice(0, 2), slice(2, 3)):
        for table in STREAMED_TABLES[job]:
            for rows in split_into_thirds(odd_fleet, table)[batch_slice]:
                source.deliver(table, rows)
        result_df = job(spark, source.folder, target, options=ONE_FILE_PER_BATCH)
    assert_tables_equal(result_df, run_sql_definition(job.__name__, odd_fleet))


@pytest.mark.parametrize("after_commit", [False, True])
def test_writes_exactly_once_after_mid_batch_crash(
    spark, odd_fleet, tmp_path, target, monkeypatch, after_commit
):
    source = IncrementalFleet(tmp_path, odd_fleet, ["short_term_stats"])
    for rows in split_into_thirds(odd_fleet, "short_term_stats"):
        source.deliver("short_term_stats", rows)
    original_commit = Draft.commit

    def crash_in_second_batch(draft, **metadata):
        if metadata.get("batch_id") != 1 or after_commit:
            original_commit(draft, **metadata)
        if metadata.get("batch_id") == 1:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Draft, "commit", crash_in_second_batch)
        stream_hourly_rollover(spark, source.folder, target, ONE_FILE_PER_BATCH)
    assert_tables_equal(
        stream_hourly_rollover(spark, source.folder, target, ONE_FILE_PER_BATCH),
        run_sql_definition("stream_hourly_rollover", odd_fleet),
    )


def count_rows_on_disk(target):
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(target, "data").rglob("*.parquet")
    )


def test_load_rewrites_only_affected_sensor_and_can_supersede_published_rows(
    spark, odd_fleet, tmp_path, target
):
    source = IncrementalFleet(tmp_path, odd_fleet, ["readings"])

    def ingest_and_collect_sums(*readings):
        if readings:
            source.deliver(
                "readings",
                make_arrow_table(
                    "readings",
                    [
                        (ts, 6, "gas", resolution, ts, value, 1)
                        for resolution, ts, value in readings
                    ],
                ),
            )
        return collect_sorted(
            stream_backfill(spark, source.folder, target)
            .filter("site_id = 6")
            .select("start_ts", "sum")
        )

    assert ingest_and_collect_sums() == []
    initial_row_count = count_rows_on_disk(target)
    assert ingest_and_collect_sums(
        ("low", 100, 1), ("low", 200, 3), ("low", 300, 4)
    ) == [(200, 2), (300, 3)]
    # Three readings, rewritten when their small table is compacted; two new rows; one tombstone for the old rows.
    assert (
        initial_row_count > 500 and count_rows_on_disk(target) - initial_row_count == 9
    )
    assert ingest_and_collect_sums(("high", 50, 0)) == []


def test_small_batch_does_not_rewrite_existing_rows(spark, odd_fleet, tmp_path, target):
    source = IncrementalFleet(tmp_path, odd_fleet, ["readings"])
    row_counts = []
    for ids in (range(100, 20_000), range(20)):
        source.deliver(
            "readings",
            make_arrow_table(
                "readings", [(n, n % 50, "gas", "high", n % 10_000, n, 1) for n in ids]
            ),
        )
        result_df = stream_stage_readings(spark, source.folder, target)
        row_counts.append(count_rows_on_disk(target))
    assert row_counts == [10_000, 10_020]
    assert (
        result_df.count() == 10_000
        and result_df.filter("reading_id < 20").count() == 20
    )


def test_repeated_upserts_are_compacted_and_keep_latest_rows(spark, target):
    draft = Target(spark, target).draft()
    expected = {}
    for i in range(14):
        deleted_keys_df = create_small_df(spark, [(i * 5 % 7,)], "key int")
        draft.upsert(
            "table",
            create_small_df(spark, [(i % 7, i)], "key int, value int"),
            ["key"],
            deleted_keys_df,
        )
        expected.pop(i * 5 % 7, None)
        expected[i % 7] = i
        assert len(draft.parts("table")) <= 4
    assert dict(collect_sorted(draft.commit().read("table"))) == expected


def test_stream_reads_changes_published_in_place(spark, tmp_path, target):
    fleet = write_fleet(
        tmp_path / "my fleet, all",
        readings=[(n, 1, "gas", "high", n * 3600, n, 1) for n in (1, 2)],
        sensors=[(1, "gas", 6, 1.0, 25.0, 1000.0)],
        text_exports=[(1, 1, "series_csv", "gas_high_resolution.csv", "10800,7\n")],
    )
    assert collect_sorted(stream_backfill(spark, fleet, target).select("sum")) == [(1,)]
    stage_exports(spark, fleet, fleet, [DAILY_CSV])
    assert collect_sorted(stream_backfill(spark, fleet, target).select("sum")) == [
        (1,),
        (6,),
    ]

    overwrite_draft = Target(spark, fleet).draft()
    overwrite_draft.write("readings", overwrite_draft.read("readings"))
    overwrite_draft.commit()
    with pytest.raises(StreamingQueryException, match="readings was replaced"):
        stream_backfill(spark, fleet, target)


def test_rollover_upserts_into_hourly_table_with_stable_ids(spark, tmp_path):
    recorded = (5, 1, 6, START_TS, 1.0, 10.0, 1.0, None)
    source = IncrementalFleet(
        tmp_path,
        write_fleet(tmp_path / "fleet", hourly_stats=[recorded]),
        ["short_term_stats"],
    )

    def ingest_and_collect_hourly(*states):
        rows = [
            (minute, 1, 6, START_TS + 60 * minute, None, state, state - 9, None)
            for minute, state in states
        ]
        source.deliver("short_term_stats", make_arrow_table("short_term_stats", rows))
        stream_hourly_rollover(spark, source.folder, source.folder)
        return collect_sorted(read_table(spark, source.folder, "hourly_stats"))

    existing_row, inserted_row = ingest_and_collect_hourly((55, 10.0), (60, 11.0))
    assert existing_row == recorded and inserted_row[1:] == (
        1,
        6,
        START_TS + 3600,
        START_TS + 3600,
        11,
        2,
        None,
    )
    assert ingest_and_collect_hourly((65, 12.0)) == [
        recorded,
        (*inserted_row[:5], 12, 3, None),
    ]


def deliver_and_roll_over(spark, source, *sums):
    """Append five-minute rows built from (minute, sum) pairs, then run the hourly rollover in place."""
    rows = [
        (minute, 1, 6, START_TS + 60 * minute, None, total, total, None)
        for minute, total in sums
    ]
    source.deliver("short_term_stats", make_arrow_table("short_term_stats", rows))
    stream_hourly_rollover(spark, source.folder, source.folder)


def test_downstream_jobs_consume_rollover_inserts_and_updates(spark, tmp_path):
    recorded = (5, 1, 6, START_TS, 1.0, 10.0, 1.0, None)
    source = IncrementalFleet(
        tmp_path,
        write_fleet(tmp_path / "fleet", hourly_stats=[recorded]),
        ["short_term_stats"],
    )

    def ingest_and_collect_downstream(*sums):
        deliver_and_roll_over(spark, source, *sums)
        matches_df = stream_rollover_check(
            spark, source.folder, str(tmp_path / "checked")
        )
        sessions_df = stream_recording_sessions(
            spark, source.folder, str(tmp_path / "sessions")
        )
        return collect_sorted(
            matches_df.select("start_ts", "difference")
        ), collect_sorted(sessions_df.select("to_ts", "row_count"))

    assert ingest_and_collect_downstream((55, 1.5), (60, 2)) == (
        [(START_TS, -0.5)],
        [(START_TS + 3600, 2)],
    )
    # The second hour is updated while it is still unmatched in the join, and again after it has been matched.
    assert ingest_and_collect_downstream((115, 1.75)) == (
        [(START_TS, -0.5), (START_TS + 3600, 0)],
        [(START_TS + 3600, 2)],
    )
    assert ingest_and_collect_downstream((118, 1.5), (120, 4)) == (
        [(START_TS, -0.5), (START_TS + 3600, -0.25)],
        [(START_TS + 7200, 3)],
    )

    Target(spark, source.folder).roll_back(2)
    with pytest.raises(RuntimeError, match="hourly_stats was rolled back"):
        stream_rollover_check(spark, source.folder, str(tmp_path / "checked"))


def test_changes_since_release_are_detected_across_compaction(spark, target):
    def upsert(*rows):
        draft = Target(spark, target).draft()
        draft.upsert(
            "table", create_small_df(spark, rows, "key int, value int"), ["key"]
        )
        return draft.commit()

    first_release = upsert((1, 0), (2, 0))
    upsert((2, 1), (3, 1))
    latest_release = upsert((3, 2))
    assert len(latest_release.parts("table")) < 3
    assert collect_sorted(latest_release.changes_since(first_release, "table")) == [
        (2, 1, True),
        (3, 2, False),
    ]
    assert latest_release.changes_since(latest_release, "table").isEmpty()


def test_matched_rows_are_evicted_from_join_state(spark, odd_fleet, tmp_path, target):
    source = IncrementalFleet(tmp_path, odd_fleet, ["hourly_stats", "short_term_stats"])
    for table, timestamps in (
        ("hourly_stats", (0, 3600)),
        ("short_term_stats", (3300,)),
    ):
        source.deliver(
            table,
            make_arrow_table(
                table, [(ts, 1, 6, ts, None, None, ts, None) for ts in timestamps]
            ),
        )
        matches_df = stream_rollover_check(spark, source.folder, target)
    assert collect_sorted(matches_df) == [(1, 6, 0, 0, 3300, -3300, True)]
    assert collect_sorted(Target(spark, target).release().read("unmatched")) == [
        (1, 6, 3600, 3600, None)
    ]


def test_late_row_retracts_alert_on_another_day(spark, odd_fleet, tmp_path, target):
    source = IncrementalFleet(tmp_path, odd_fleet, ["short_term_stats"])

    def ingest_and_collect_alerts(*states):
        rows = [
            (day, 4, 6, START_TS + day * 86400, None, state, None, None)
            for day, state in states
        ]
        source.deliver("short_term_stats", make_arrow_table("short_term_stats", rows))
        return collect_sorted(
            stream_meter_alerts(spark, source.folder, target).select("delta", "kind")
        )

    assert ingest_and_collect_alerts((0, 100), (9, 1600)) == [(1500, "too_large")]
    assert ingest_and_collect_alerts((4, 900)) == []


def test_stream_rejects_tables_rolled_back_behind_checkpoint(
    spark, odd_fleet, tmp_path, target
):
    source = IncrementalFleet(tmp_path, odd_fleet, ["short_term_stats"])
    first_batch, second_batch, _ = split_into_thirds(odd_fleet, "short_term_stats")
    source.deliver("short_term_stats", first_batch)
    stream_hourly_rollover(spark, source.folder, target)
    Target(spark, target).roll_back(0)
    source.deliver("short_term_stats", second_batch)
    with pytest.raises(StreamingQueryException, match="out of step"):
        stream_hourly_rollover(spark, source.folder, target)


def test_quarantines_invalid_rows_and_records_skipped_files(spark, odd_fleet, tmp_path):
    stream_stage_readings(spark, odd_fleet, str(tmp_path / "loads"))
    reasons_df = (
        Target(spark, str(tmp_path / "loads"))
        .release()
        .read("quarantine")
        .select("reason")
        .distinct()
    )
    assert collect_sorted(reasons_df) == [
        ("missing_time",),
        ("missing_value",),
        ("out_of_range",),
    ]
    stream_prepare_uploads(spark, odd_fleet, str(tmp_path / "uploads"))
    skipped_df = (
        Target(spark, str(tmp_path / "uploads"))
        .release()
        .read("skipped_files")
        .select("file_id", "issue")
    )
    assert collect_sorted(skipped_df) == [
        (6, "wrong_extension"),
        (7, "wrong_structure"),
        (8, "empty"),
    ]
