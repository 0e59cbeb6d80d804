import shutil

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablelift import CommitError, SchemaError, load_tables, migrate
from tablelift.plans.post import rename_unit, set_leave_unit
from tablelift.plans.pre import purge_deprecated
from tablelift.schema import CAMPAIGNS, LEAVE_TYPES, REGISTRY, UNITS_OF_MEASURE
from tablelift.sources.export import write_export
from tablelift.sources.snapshots import Append, SnapshotStore, open_input
from tests.support import to_multiset, write_test_export


@pytest.fixture
def origin(spark, small_export):
    return open_input(spark, small_export, [UNITS_OF_MEASURE, LEAVE_TYPES, CAMPAIGNS])


@pytest.fixture
def store(spark, output):
    return SnapshotStore(spark, output)


def get_unit_name(snapshot):
    return snapshot.database[UNITS_OF_MEASURE].filter("id = 1").first()["name"]


def test_load_reports_missing_tables_and_schema_mismatches(spark, tmp_path):
    export_dir = write_test_export(
        tmp_path, {UNITS_OF_MEASURE: pa.table({"id": ["1"]})}
    )
    with pytest.raises(SchemaError, match="has no table hr_leave_type"):
        load_tables(spark, export_dir, LEAVE_TYPES)
    with pytest.raises(
        SchemaError, match="id is string, not bigint; uom_uom.name is missing"
    ):
        load_tables(spark, export_dir, UNITS_OF_MEASURE)


def test_load_preserves_extra_columns_and_widens_id_types(spark, tmp_path):
    units = pa.table(
        {"extra": [[1.5]], "name": ["Unit"], "id": pa.array([1], pa.int32())}
    )
    renamed_df = rename_unit(
        load_tables(spark, write_test_export(tmp_path, {UNITS_OF_MEASURE: units}))
    )[UNITS_OF_MEASURE]
    assert renamed_df.dtypes == [
        ("extra", "array<double>"),
        ("name", "string"),
        ("id", "bigint"),
    ]
    assert renamed_df.collect() == [([1.5], "PCE", 1)]


def test_snapshot_is_visible_only_after_commit_and_history_is_retained(store, origin):
    initial = store.start(origin)
    staged = store.stage(initial, rename_unit(initial.database), "rename")
    assert get_unit_name(store.read()) == "Unit"
    store.commit(staged)
    assert [get_unit_name(store.read(version)) for version in (0, 1, None)] == [
        "Unit",
        "PCE",
        "PCE",
    ]
    assert store.read().stored[LEAVE_TYPES] == origin.stored[LEAVE_TYPES]
    assert store.folder.entries("tables") == [UNITS_OF_MEASURE]


def test_committed_snapshot_cannot_be_overwritten(store, origin):
    initial = store.start(origin)
    conflicting = store.stage(initial, set_leave_unit(initial.database), "rival")
    store.publish(initial, rename_unit(initial.database), "winner")
    with pytest.raises(CommitError, match="exists already"):
        store.commit(conflicting)
    with pytest.raises(CommitError, match="exists already"):
        store.publish(initial, initial.database, "late")
    assert store.labels()[1:] == ["winner"]


def test_output_path_cannot_overlap_input(spark, small_export, origin):
    for output_path in (
        small_export,
        f"{small_export}/{UNITS_OF_MEASURE}.parquet/inside",
    ):
        with pytest.raises(CommitError, match="overlaps the input"):
            SnapshotStore(spark, output_path).start(origin)


def test_output_directory_can_be_moved(spark, store, origin, output):
    store.publish(store.start(origin), rename_unit(origin.database), "rename")
    assert (
        get_unit_name(SnapshotStore(spark, shutil.move(output, f"{output} 2")).read())
        == "PCE"
    )


def test_database_views_are_persisted_and_drop_cascades_to_them(store, origin):
    views = {
        "named": "SELECT * FROM {crm_tracking_campaign} WHERE name IS NOT NULL",
        "both": "SELECT id FROM {named} JOIN {uom_uom} USING (id)",
        "basic": "SELECT name FROM {uom_uom} WHERE id = 1",
    }
    store.publish(store.start(origin), origin.database.with_views(views), "declare")
    snapshot = store.read()
    assert to_multiset(snapshot.database["both"]) == to_multiset([(1,)])

    store.publish(
        snapshot, rename_unit(snapshot.database).drop([CAMPAIGNS, "absent"]), "drop"
    )
    db_after_drop = store.read().database
    assert to_multiset(db_after_drop["basic"]) == to_multiset([("PCE",)])
    for dropped_name in (CAMPAIGNS, "named", "both"):
        with pytest.raises(SchemaError, match=dropped_name):
            db_after_drop[dropped_name]
    with pytest.raises(SchemaError, match="named"):
        db_after_drop.with_views({"again": views["both"]})


def test_step_drops_dependent_views_defined_in_export(spark, small_export, tmp_path):
    views = {
        "kept": "FROM {ir_model_data}",
        "dependent": "FROM {crm_tracking_campaign}",
    }
    db_with_views = load_tables(spark, small_export, REGISTRY, CAMPAIGNS).with_views(
        views
    )
    source = str(tmp_path / "input")
    output = str(tmp_path / "output")
    write_export(db_with_views, source)
    assert load_tables(spark, source, "dependent")["dependent"].count() == 2
    assert list(migrate(spark, source, output, [purge_deprecated]).views) == ["kept"]


def test_unreferenced_tables_pass_through_without_being_read(
    spark, tmp_path, store, output
):
    source = write_test_export(tmp_path / "input", {UNITS_OF_MEASURE: [(1, "Unit")]})
    # Deliberately invalid test file: any attempt to read it as Parquet would fail.
    (tmp_path / "input" / "other.parquet").write_text("not Parquet")
    migrate(spark, source, output, [rename_unit])
    assert set(store.read().stored) == {UNITS_OF_MEASURE, "other"}


def test_appended_parts_are_compacted(spark, store, origin):
    latest = store.start(origin, {"log": spark.range(0).schema})
    assert store.read().database["log"].isEmpty()
    for i in range(10):
        batch_df = spark.range(1, numPartitions=1).select(
            F.lit(i).cast("bigint").alias("id")
        )
        latest = store.commit(
            store.stage(latest, latest.database, "add", {"log": Append(batch_df)})
        )
    assert to_multiset(store.read().database["log"]) == to_multiset(zip(range(10)))
    assert to_multiset(store.read(3).database["log"]) == to_multiset(zip(range(3)))
    assert len(latest.stored["log"].parts) <= 4
