"""Test the load job on a real filesystem: invalid file isolation, archiving, retries, crash recovery and large files.

The invalid file contents are synthetic test data.
"""

import json
import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millwright.ingestion.conform import NullPolicy
from millwright.ingestion.layout import LandingLayout
from millwright.ingestion.loader import Loader, backfill
from millwright.ingestion.staging import (
    RejectedFilesError,
    StagingArea,
    TableLoadSummary,
)
from millwright.periods import AS_OF_TIME
from millwright.plans.refresh import refresh
from millwright.schema.declaration import TableSpec
from millwright.schema.tables import LANDING_FILES, ORDERS
from millwright.sources import folders
from millwright.sources.files import FileStore, RestoredStore
from millwright.sources.scratch import get_checkpoint_dir
from millwright.sources.tables import create_small_dataframe
from millwright.sources.warehouse import Warehouse
from tests import brute_force, plant
from tests.awkward import (
    ACCEPTED_FILES,
    PROCESSED_PREFIX,
    RAW_PREFIX,
    REJECTED_FILES,
    VALID_ORDER_JSON,
    as_bytes,
    order_json,
)
from tests.support import (
    assert_same_rows,
    make_dataframe,
    landing_objects,
    collect_sorted_tuples,
    upload,
)

ORDER_FOLDER = f"{RAW_PREFIX}ordens_servico/"


@pytest.fixture
def loader(spark, warehouse, tmp_path):
    return Loader(FileStore(spark, str(tmp_path)), warehouse)


def list_files(root: Path) -> list[str]:
    return sorted(
        str(path.relative_to(root)) for path in root.rglob("*") if path.is_file()
    )


def staged_ids(loader: Loader) -> list[int]:
    return [
        order_id
        for (order_id,) in collect_sorted_tuples(
            loader.staging.read()[ORDERS.name], "id"
        )
    ]


def errors_by_name(report) -> dict[str, str | None]:
    return {
        row.source_file.partition(ORDER_FOLDER)[2]: row.error_message
        for row in report.audit.collect()
    }


def test_reference_loader_matches_accepted_and_rejected_cases():
    for name, content in (ACCEPTED_FILES | REJECTED_FILES).items():
        rows = brute_force.load({"name": name, "content": as_bytes(content)}, ORDERS)
        assert (rows is not None) == (name in ACCEPTED_FILES), name


def test_archives_accepted_files_and_retries_rejected_files(spark, loader, tmp_path):
    upload(
        tmp_path,
        {
            "unit 1/a.v2.JSON": VALID_ORDER_JSON,
            "bad.json": f"{VALID_ORDER_JSON}\n\n{order_json(id='7.5')}",
            "zero.json": "",
        },
    )
    report = loader.run(AS_OF_TIME)

    assert report.tables[ORDERS.name] == TableLoadSummary(
        files_loaded=1, files_failed=2, rows_loaded=1
    )
    assert errors_by_name(report) == {
        "unit 1/a.v2.JSON": None,
        "bad.json": "line 3: a value of the wrong type in id",
        "zero.json": "the file is blank",
    }
    assert list_files(tmp_path) == [
        f"{PROCESSED_PREFIX}ordens_servico/unit 1/a.v2_20260101T000000.JSON",
        f"{ORDER_FOLDER}bad.json",
        f"{ORDER_FOLDER}zero.json",
    ]
    with pytest.raises(RejectedFilesError, match="2 file"):
        report.raise_for_failures()

    upload(tmp_path, {"bad.json": order_json(id="7")})
    assert errors_by_name(loader.run()) == {
        "bad.json": None,
        "zero.json": "the file is blank",
    }
    assert staged_ids(loader) == [1, 7]
    assert loader.staging.log.read().count() == 5
    assert not list(Path(get_checkpoint_dir(spark)).glob("millwright/temporary-*"))


def test_writes_no_audit_rows_without_pending_files(loader):
    assert loader.run().audit.count() == 0
    assert loader.staging.log.read().count() == 0


def test_uncommitted_rows_are_never_visible(loader, tmp_path):
    upload(tmp_path, {"a.json": VALID_ORDER_JSON})
    loader.stage()
    assert staged_ids(loader) == []

    restarted_loader = Loader(loader.store, loader.warehouse)
    restarted_loader.run()
    assert staged_ids(restarted_loader) == [1]


def test_crash_before_archiving_does_not_reload_file(loader, tmp_path):
    upload(tmp_path, {"a.json": VALID_ORDER_JSON})
    loader.record(loader.stage(), AS_OF_TIME)

    assert loader.run(AS_OF_TIME).audit.count() == 0
    assert staged_ids(loader) == [1]
    assert list_files(tmp_path) == [
        f"{PROCESSED_PREFIX}ordens_servico/a_20260101T000000.json"
    ]


def test_committed_loads_are_republished_to_empty_catalog(spark, loader, tmp_path):
    upload(tmp_path, {"a.json": VALID_ORDER_JSON})
    loader.stage()
    loader.run()
    for table in (*loader.staging.tables.values(), loader.staging.log):
        spark.sql(f"DROP TABLE {table.name}")
    assert StagingArea(loader.warehouse).read()[ORDERS.name].count() == 1


def test_file_overwritten_during_load_is_ingested_on_next_run(loader, tmp_path):
    upload(tmp_path, {"a.json": VALID_ORDER_JSON})
    staged_load = loader.stage()
    upload(tmp_path, {"a.json": order_json(id="22")})
    loader.record(staged_load, AS_OF_TIME)
    loader.archive(staged_load, AS_OF_TIME)

    loader.run()
    assert staged_ids(loader) == [1, 22]


def test_loads_new_file_with_reused_name_and_older_mtime(loader, tmp_path):
    upload(tmp_path, {"a.json": VALID_ORDER_JSON})
    loader.run(AS_OF_TIME)
    upload(tmp_path, {"a.json": order_json(id="2")})
    os.utime(tmp_path / ORDER_FOLDER / "a.json", (1_000, 1_000))
    loader.run()
    assert staged_ids(loader) == [1, 2]


def test_rejects_staging_tables_from_different_warehouse_root(spark, tmp_path):
    for _ in range(2):
        StagingArea(Warehouse(spark, str(tmp_path / "first root"), "rooted_"), [ORDERS])
    with pytest.raises(ValueError, match="is stored at"):
        StagingArea(Warehouse(spark, str(tmp_path / "second"), "rooted_"), [ORDERS])


@pytest.mark.parametrize("archive", ["raw/", f"{ORDER_FOLDER}done/"])
def test_rejects_archive_path_inside_landing_directory(archive):
    with pytest.raises(ValueError, match="loaded again"):
        LandingLayout(archive=archive)


def test_archived_file_is_never_overwritten(loader, tmp_path):
    for order_id in ("1", "2"):
        upload(tmp_path, {"a.json": order_json(id=order_id)})
        loader.run(AS_OF_TIME)
    loader.run(AS_OF_TIME + timedelta(seconds=1))
    assert staged_ids(loader) == [1, 2]
    assert [
        json.loads((tmp_path / name).read_text())["id"] for name in list_files(tmp_path)
    ] == [1, 2]


def test_file_missing_after_listing_does_not_fail_other_reads(spark, tmp_path):
    upload(tmp_path, {"a.json": VALID_ORDER_JSON, "b.json": VALID_ORDER_JSON})
    store = FileStore(spark, str(tmp_path))
    listing_df = spark.createDataFrame(store.list().toArrow())
    os.rename(tmp_path / ORDER_FOLDER / "a.json", tmp_path / ORDER_FOLDER / "c.json")
    read_status_df = store.read(listing_df).selectExpr("name", "read_error IS NULL")
    assert collect_sorted_tuples(read_status_df) == [
        (f"{ORDER_FOLDER}a.json", False),
        (f"{ORDER_FOLDER}b.json", True),
    ]


@pytest.mark.parametrize("piece_bytes", [37, 1_000])
def test_chunked_reads_match_reference_loader(spark, warehouse, tmp_path, piece_bytes):
    escaped_records = [
        order_json(
            id=str(order_id), descricao_servico=json.dumps('é"},{\\' * (order_id % 9))
        )
        for order_id in range(60)
    ]
    short_name_files = {
        name: content
        for name, content in (ACCEPTED_FILES | REJECTED_FILES).items()
        if len(name) < 40
    }
    files = {
        name: content for name, content in short_name_files.items() if "/" not in name
    } | {
        "long.ndjson": " " * 2_000 + "\n" + "\r\n".join(escaped_records),
        "long array.json": "[" + " ,\n".join(escaped_records) + "]",
        "long array with a gap.json": "["
        + ",".join([*escaped_records, "", *escaped_records])
        + "]",
        "long array with a tail.json": "[" + ",".join(escaped_records) + ",]",
        "long with a bad end.json": "\n".join(
            [*escaped_records, order_json(status=None)]
        ),
    }
    upload(tmp_path, files)
    loader = Loader(FileStore(spark, str(tmp_path), piece_bytes), warehouse)
    expected = {
        name: brute_force.load({"name": name, "content": as_bytes(text)}, ORDERS)
        for name, text in files.items()
    }

    errors = errors_by_name(loader.run())
    assert {name for name, error in errors.items() if error} == {
        name for name, rows in expected.items() if rows is None
    }
    assert_same_rows(
        loader.staging.read()[ORDERS.name],
        [row for rows in expected.values() for row in rows or ()],
    )


@pytest.mark.parametrize("layout", ["[%s]", "%s"])
def test_large_file_is_split_across_partitions(spark, tmp_path, layout):
    upload(
        tmp_path,
        {
            "long.json": layout
            % ("\n" if layout == "%s" else ",").join([VALID_ORDER_JSON] * 2_000)
        },
    )
    store = FileStore(spark, str(tmp_path), piece_bytes=2_000)
    partitions_df = (
        store.read(store.list())
        .groupBy(F.spark_partition_id())
        .agg(F.max(F.length("content")).alias("longest"))
    )
    assert partitions_df.count() == spark.sparkContext.defaultParallelism
    assert all(
        partition.longest < 2_000 + 2 * len(VALID_ORDER_JSON)
        for partition in partitions_df.collect()
    )


def test_relaxed_policy_loads_nulls_and_reports_affected_columns(
    spark, warehouse, tmp_path
):
    upload(
        tmp_path,
        {
            "a.json": order_json(status=None, data_abertura='"soon"'),
            "b.json": order_json(id='"x"'),
        },
    )
    report = Loader(
        FileStore(spark, str(tmp_path)), warehouse, policy=NullPolicy.RELAXED
    ).run()
    assert report.tables[ORDERS.name] == TableLoadSummary(
        1, 1, 1, relaxed_columns=("data_abertura", "status")
    )


def test_backfill_with_rejected_file_raises_after_loading_valid_files(
    spark, warehouse, tmp_path
):
    upload(tmp_path, {"a.json": "{}", "b.json": "{"})
    with pytest.raises(RejectedFilesError):
        backfill(FileStore(spark, str(tmp_path)), warehouse)
    assert collect_sorted_tuples(StagingArea(warehouse).read()[ORDERS.name]) == [
        (None,) * 12
    ]


def test_loads_table_defined_by_schema_mapping(spark, warehouse, tmp_path):
    columns = {
        "name": {"primary_key": True, "nullable": 0.5},
        "position": {"dtype": "int"},
        "seen": {"dtype": "datetime"},
        "problem": {"dtype": "bool"},
        "due": {"dtype": "date", "nullable": 0.1},
    }
    layout = LandingLayout(
        tables=(TableSpec.from_mapping("sensors", {"columns": columns}),)
    )
    record = {
        "name": "s1",
        "position": "4",
        "seen": "2025-01-02T03:04:05",
        "problem": False,
    }
    upload(
        tmp_path,
        {"a.json": json.dumps(record), "b.json": json.dumps(record | {"name": None})},
        "sensors",
    )
    loader = Loader(FileStore(spark, str(tmp_path)), warehouse, layout)

    assert loader.run().files_failed == 1
    assert collect_sorted_tuples(loader.staging.read()["sensors"]) == [
        ("s1", 4, datetime(2025, 1, 2, 3, 4, 5), False, None)
    ]


def test_rejected_file_blocks_build_until_fixed(spark, loader, tmp_path):
    def get_mart_months():
        return {
            month
            for (month,) in collect_sorted_tuples(
                loader.warehouse.read("marts", "fct_facilities_custos"), "ano_mes"
            )
        }

    loader.staging.adopt(plant.staged(spark, with_orphan=False))
    assert refresh(loader).build is not None

    upload(tmp_path, {"good.json": order_json(id="10"), "bad.json": "["})
    assert refresh(loader).build is None
    assert 10 in staged_ids(loader)
    assert date(2025, 3, 1) not in get_mart_months()

    upload(tmp_path, {"bad.json": "[]"})
    assert not refresh(loader).build.failed_checks
    assert date(2025, 3, 1) in get_mart_months()


def test_restored_file_keeps_long_name_when_archived(spark, warehouse):
    stem = "part-00000-3f2b8c1e-7a4d-4e0b-9c55-0d6e1f2a3b4c-c000"
    objects = landing_objects(
        {f"{stem}.json": VALID_ORDER_JSON}, ORDER_FOLDER
    ) + landing_objects({"backup-10:30.json": VALID_ORDER_JSON}, "")
    store = RestoredStore.of(make_dataframe(spark, LANDING_FILES, objects))
    Loader(store, warehouse).run(AS_OF_TIME)
    assert collect_sorted_tuples(store.list(), "path") == [
        ("backup-10:30.json",),
        (f"{PROCESSED_PREFIX}ordens_servico/{stem}_20260101T000000.json",),
    ]


def test_parses_configured_date_formats_and_audits_source_uri(spark, loader, tmp_path):
    upload(
        tmp_path,
        {"a.json": order_json(data_abertura='"03/02/2024"', data_conclusao="20240305")},
    )
    assert loader.run().files_failed == 1

    lenient_loader = Loader(
        loader.store, loader.warehouse, date_formats=["MM/dd/yyyy", "yyyyMMdd"]
    )
    assert collect_sorted_tuples(lenient_loader.run().audit, "source_file") == [
        (f"file:{tmp_path}/{ORDER_FOLDER}a.json",)
    ]
    assert collect_sorted_tuples(
        lenient_loader.staging.read()[ORDERS.name], "data_abertura", "data_conclusao"
    ) == [(date(2024, 3, 2), None)]


def test_nested_directories_are_listed_in_parallel(spark, tmp_path):
    upload(
        tmp_path,
        {f"2025/{month}/{day}/a.json": "[]" for month in range(12) for day in range(9)},
    )
    listing_df = FileStore(spark, str(tmp_path)).list(task_entries=600)
    assert [
        name for (name,) in collect_sorted_tuples(listing_df, "name")
    ] == list_files(tmp_path)
    assert len(listing_df.inputFiles()) > 2


def test_loads_explicit_arrivals_and_retries_rejected_files_without_listing(
    spark, loader, tmp_path, monkeypatch
):
    upload(tmp_path, {"old.json": VALID_ORDER_JSON, "bad.json": "{"})
    loader.run()
    upload(
        tmp_path,
        {"new.json": order_json(id="2"), "unannounced.json": order_json(id="3")},
    )
    monkeypatch.delattr(FileStore, "list")
    monkeypatch.delattr(folders, "matching")

    arrival_rows = [
        (ORDER_FOLDER + name,)
        for name in ("new.json", "new.json", "gone.json", "../../x.json")
    ]
    assert errors_by_name(
        loader.run(arrivals=create_small_dataframe(spark, arrival_rows, "name string"))
    ).keys() == {"new.json", "bad.json"}
    assert staged_ids(loader) == [1, 2]


def test_attempts_since_excludes_loads_before_oldest_pending_upload(loader, tmp_path):
    upload(tmp_path, {"a.json": VALID_ORDER_JSON})
    loader.run()
    upload(tmp_path, {"b.json": VALID_ORDER_JSON})
    assert loader.staging.attempts_since(0).count() == 1
    assert (
        loader.staging.attempts_since(
            (tmp_path / ORDER_FOLDER / "b.json").stat().st_mtime_ns // 1_000
        ).count()
        == 0
    )
