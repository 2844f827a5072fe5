"""Test streaming jobs one micro-batch at a time: window boundaries, late data, watermarks and batch replay.

The malformed file contents are synthetic and the crashes are simulated.
"""

from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millwright.ingestion.loader import Loader
from millwright.schema.declaration import TableSpec
from millwright.schema.tables import AUDIT_LOG, FILE_ARRIVALS, ORDERS
from millwright.session import STATE_SETTINGS
from millwright.sources.files import FileStore
from millwright.streaming.audit import ArrivalAttempts, LoadErrorRates
from millwright.streaming.deduplication import deduplicate_stream
from millwright.streaming.notifications import (
    FirstArrivals,
    TriggerWindows,
    UploadBursts,
)
from millwright.streaming.queries import stream_first_arrival_per_window
from millwright.streaming.refresh import RefreshOnArrival
from millwright.streaming.replay import run_available_now
from tests.awkward import (
    PROCESSED_PREFIX,
    RAW_PREFIX,
    VALID_ORDER_JSON,
    STORE_URI,
    order_json,
)
from tests.support import (
    arrow_table,
    collect_dicts,
    read_stored_rows,
    collect_sorted_tuples,
    upload,
)

FILE = f"{RAW_PREFIX}ordens_servico/a.json"


def utc_timestamp(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, timezone.utc)


def make_notifications(*seconds: float, name: str = FILE) -> list[dict]:
    return [
        {"event_id": int(second), "name": name, "ts": utc_timestamp(second)}
        for second in seconds
    ]


def make_load_attempts(*seconds: float, status: str = "ERROR") -> list[dict]:
    return [
        {
            "run_ts": utc_timestamp(s),
            "table_name": "t",
            "source_file": STORE_URI + FILE,
            "status": status,
        }
        for s in seconds
    ]


class FileStreamSource:
    """A directory-backed streaming source that tests append to one Parquet file at a time."""

    def __init__(self, spark, source_dir: Path, spec: TableSpec):
        source_dir.mkdir()
        self.folder, self.spec = source_dir, spec
        self.stream = spark.readStream.schema(spec.schema).parquet(str(source_dir))

    def send(self, rows: list[dict]):
        pq.write_table(
            arrow_table(self.spec, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )
        return self.stream


@pytest.fixture
def arrivals(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "arrivals", FILE_ARRIVALS)


@pytest.fixture
def log(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "log", AUDIT_LOG)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_refresh_is_due_one_window_after_first_arrival(spark, arrivals, folder):
    job = TriggerWindows(spark, folder)
    run_available_now(
        job.writer(
            arrivals.send(
                make_notifications(10, 29, 30, 95)
                + make_notifications(61, name=f"{PROCESSED_PREFIX}a.json")
            )
        )
    )
    run_available_now(job.writer(arrivals.send(make_notifications(0))))
    assert collect_sorted_tuples(job.read(), "window_id", "due_ts", "arrivals") == [
        ("ingestion-0", utc_timestamp(30), 3),
        ("ingestion-1", utc_timestamp(60), 1),
        ("ingestion-3", utc_timestamp(125), 1),
    ]


@pytest.mark.parametrize(
    ("job_type", "count"),
    [(TriggerWindows, "arrivals"), (UploadBursts, "notifications")],
)
def test_batch_committed_before_crash_is_counted_exactly_once(
    spark, arrivals, folder, monkeypatch, job_type, count
):
    crashing_job = job_type(spark, folder)
    original_commit = crashing_job.table.commit

    def commit_and_crash(batch_id, changes):
        original_commit(batch_id, changes)
        raise RuntimeError("power cut")

    monkeypatch.setattr(crashing_job.table, "commit", commit_and_crash)
    with pytest.raises(Exception, match="power cut"):
        run_available_now(crashing_job.writer(arrivals.send(make_notifications(1, 2))))

    resumed_job = job_type(spark, folder)
    run_available_now(resumed_job.writer(arrivals.send(make_notifications(3))))
    assert collect_sorted_tuples(resumed_job.read(), count) == [(3,)]


def test_emits_one_raw_file_arrival_per_window(spark, data_dir):
    candidates = [
        {"window_id": f"ingestion-{int(row['ts'].timestamp() // 30)}", **row}
        for row in read_stored_rows(data_dir, FILE_ARRIVALS)
        if (row["name"] or "").startswith(RAW_PREFIX)
    ]
    emitted_rows = collect_dicts(stream_first_arrival_per_window(spark, data_dir))
    assert sorted(row["window_id"] for row in emitted_rows) == sorted(
        {row["window_id"] for row in candidates}
    )
    assert all(row in candidates for row in emitted_rows)


@pytest.mark.parametrize("lateness", [None, "1 hour"])
def test_first_arrival_is_emitted_immediately_and_only_once(
    spark, arrivals, folder, lateness
):
    job = FirstArrivals(spark, folder)
    run_available_now(job.writer(arrivals.send(make_notifications(40)), lateness))
    assert collect_sorted_tuples(job.read(), "event_id") == [(40,)]
    run_available_now(job.writer(arrivals.send(make_notifications(31, 5)), lateness))
    assert collect_sorted_tuples(job.read(), "event_id") == [(5,), (40,)]


def test_stream_is_partially_deduplicated_before_state_store(arrivals, folder):
    stream = arrivals.send(
        make_notifications(7) * 30_000
        + make_notifications(8, 9)
        + make_notifications(9, name=None) * 2
    )
    writer = deduplicate_stream(stream, stream.columns, "ts").writeStream.format("noop")
    query = writer.trigger(availableNow=True).start(checkpointLocation=folder)
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == 4
    assert state.customMetrics["numDroppedDuplicateRows"] < 10


def test_late_notification_merges_two_bursts(spark, arrivals, folder):
    job = UploadBursts(spark, folder)
    run_available_now(job.writer(arrivals.send(make_notifications(10, 70, 100.000001))))
    assert job.read().count() == 3
    run_available_now(job.writer(arrivals.send(make_notifications(40))))
    assert collect_sorted_tuples(job.read()) == [
        (utc_timestamp(10), utc_timestamp(70), 3, 3),
        (utc_timestamp(100.000001), utc_timestamp(100.000001), 1, 1),
    ]


def test_batch_rewrites_only_affected_bursts(spark, arrivals, folder):
    job = UploadBursts(spark, folder)
    run_available_now(
        job.writer(arrivals.send(make_notifications(*range(0, 10_000, 100))))
    )
    run_available_now(job.writer(arrivals.send(make_notifications(5, 9_950))))
    assert collect_sorted_tuples(job.table.changes(1), "burst_start", "sign") == [
        (utc_timestamp(0), -1),
        (utc_timestamp(0), 1),
        (utc_timestamp(9_950), 1),
    ]


def test_audit_streams_use_rocksdb_state_store_in_default_session(spark, tmp_path):
    session = spark.newSession()
    for setting in STATE_SETTINGS:
        session.conf.unset(setting)
    arrivals = FileStreamSource(session, tmp_path / "arrivals", FILE_ARRIVALS)
    log = FileStreamSource(session, tmp_path / "log", AUDIT_LOG)
    run_available_now(
        LoadErrorRates(session, str(tmp_path / "rates")).writer(
            log.send(make_load_attempts(5))
        )
    )
    run_available_now(
        ArrivalAttempts(session, str(tmp_path / "matches")).writer(
            arrivals.send(make_notifications(1)), log.stream
        )
    )
    for job_name in ("rates", "matches"):
        assert (
            "RocksDBStateStoreProvider"
            in (tmp_path / job_name / "checkpoint" / "offsets" / "0").read_text()
        )
    assert "HDFSBacked" in session.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


@pytest.mark.parametrize("lateness", [None, "1 day"])
def test_unmatched_arrival_is_retracted_once_load_attempt_matches(
    spark, arrivals, log, folder, lateness
):
    job = ArrivalAttempts(spark, folder)
    run_available_now(
        job.writer(
            arrivals.send(make_notifications(100)),
            log.send(make_load_attempts(99, 1_900.000001)),
            lateness,
        )
    )
    assert collect_sorted_tuples(job.read(), "event_id", "run_ts") == [(100, None)]
    run_available_now(
        job.writer(
            arrivals.send(make_notifications(100, 5_000)),
            log.send(make_load_attempts(100, 1_900, 1_900)),
            lateness,
        )
    )
    assert collect_sorted_tuples(job.read(), "event_id", "run_ts") == [
        (100, utc_timestamp(100)),
        (100, utc_timestamp(1_900)),
        (5_000, None),
    ]


@pytest.mark.parametrize(("lateness", "old_windows"), [(None, 4), ("1 hour", 0)])
def test_late_audit_rows_are_dropped_only_with_watermark(
    spark, log, folder, lateness, old_windows
):
    job = LoadErrorRates(spark, folder)
    run_available_now(job.writer(log.send(make_load_attempts(900_000)), lateness))
    run_available_now(
        job.writer(
            log.send(
                make_load_attempts(900_000, 9_000)
                + make_load_attempts(900_001, status="SUCCESS")
            ),
            lateness,
        )
    )
    assert (
        collect_sorted_tuples(job.read(), "attempts", "error_rate")
        == [(1, 1.0)] * old_windows + [(2, 0.5)] * 4
    )


def test_new_files_trigger_refresh_but_archived_files_do_not(
    spark, warehouse, tmp_path, folder
):
    def run_until_idle():
        job = RefreshOnArrival(
            Loader(FileStore(spark, str(tmp_path / "store")), warehouse),
            folder,
            keep_going=True,
        )
        run_available_now(job.writer())
        return job.last_report

    upload(tmp_path / "store", {"a.json": VALID_ORDER_JSON, "bad.json": "{"})
    assert run_until_idle().load.files_failed == 1
    assert run_until_idle() is None

    upload(tmp_path / "store", {"b.json": order_json(id="2")})
    load_result = run_until_idle().load.tables[ORDERS.name]
    assert (load_result.files_loaded, load_result.files_failed) == (1, 1)
    assert collect_sorted_tuples(
        warehouse.read("marts", "fct_facilities_custos"), "total_os"
    ) == [(2,)]


def test_polling_detects_reused_file_name_and_ignores_rejected_file(
    spark, warehouse, tmp_path, folder
):
    job = RefreshOnArrival(
        Loader(FileStore(spark, str(tmp_path / "store")), warehouse), folder
    )

    def poll_and_get_report():
        run_available_now(job.writer())
        return job.last_report

    upload(tmp_path / "store", {"a.json": VALID_ORDER_JSON, "bad.json": "{"})
    first_report = poll_and_get_report()
    assert first_report.load.files_failed == 1
    assert poll_and_get_report() is first_report

    upload(tmp_path / "store", {"a.json": order_json(id="2")})
    assert poll_and_get_report() is not first_report
    assert collect_sorted_tuples(job.loader.staging.read()[ORDERS.name], "id") == [
        (1,),
        (2,),
    ]


def test_only_notifications_for_watched_paths_trigger_refresh(
    spark, warehouse, tmp_path, arrivals, folder
):
    job = RefreshOnArrival(
        Loader(FileStore(spark, str(tmp_path / "store")), warehouse), folder
    )
    upload(tmp_path / "store", {"a.json": "{"})
    run_available_now(
        job.writer(
            arrivals.send(make_notifications(1, name=f"{PROCESSED_PREFIX}a.json"))
        )
    )
    assert job.last_report is None
    run_available_now(job.writer(arrivals.send(make_notifications(2))))
    assert job.last_report.load.files_failed == 1
    assert job.last_report.build is None
