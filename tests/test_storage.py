from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from crowdgauge import Inputs, Location, SettingsError, Warehouse
from crowdgauge.sources.files import ScratchDir, exists, materialize, shared_folder
from crowdgauge.sources.tables import write_table
from crowdgauge.streaming import sinks
from tests.support import assert_rows_equal, collect_sorted_rows, table

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def make_failing_df(spark):
    """Return a DataFrame whose last task fails after the others have written their output."""
    return spark.range(0, 4, 1, 4).selectExpr(
        "IF(id = 3, raise_error('stopped'), int(id)) AS n"
    )


def test_write_table_supports_replace_append_and_empty_modes(warehouse):
    target = warehouse.table("numbers")
    assert not target.exists()
    assert_rows_equal(write_table(table("n int", (1,)), target), [(1,)])
    assert_rows_equal(write_table(table("n int", (2,)), target, "append"), [(1,), (2,)])
    assert_rows_equal(write_table(target.read().filter("n = 2"), target), [(2,)])
    write_table(table("text string", ("x",)), target, "empty")
    assert target.read().columns == ["text"] and target.read().isEmpty()
    with pytest.raises(SettingsError, match="mode"):
        write_table(table("n int"), target, "merge")


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    target = warehouse.table("numbers")
    target.replace(table("n int", (7,)))
    with pytest.raises(PySparkException, match="stopped"):
        target.replace(make_failing_df(spark))
    assert_rows_equal(target.read(), [(7,)])


def test_date_partition_overwrite_is_atomic_and_preserves_other_partitions(
    spark, warehouse
):
    history = warehouse.history
    assert history.dates() == []
    history.replace_dates(
        table("event_date date, n int", (MONDAY, 1), (TUESDAY, 2), (TUESDAY, 3))
    )
    monday_files = history.read([MONDAY]).inputFiles()

    with pytest.raises(PySparkException, match="stopped"):
        history.replace_date(TUESDAY, make_failing_df(spark))
    assert collect_sorted_rows(history.read([TUESDAY]), "n") == [(2,), (3,)]

    history.replace_date(TUESDAY, table("n int, extra string", (4, "new")))
    assert_rows_equal(history.read(), [(MONDAY, 1, None), (TUESDAY, 4, "new")])
    history.replace_date(TUESDAY, table("n int"))
    assert_rows_equal(history.read(), [(MONDAY, 1)])
    assert history.read([MONDAY]).inputFiles() == monday_files


@pytest.mark.parametrize("name", ["../up", "a/b", "", "1st"])
def test_invalid_names_and_path_traversal_are_rejected(spark, warehouse, name):
    with pytest.raises(SettingsError):
        warehouse.table(name)
    with pytest.raises(SettingsError):
        Warehouse(spark, warehouse.location, name)


def test_intermediate_data_is_stored_in_shared_folder(spark):
    materialized_df = materialize(spark.range(3).withColumn("noise", F.rand()))
    shared_path = shared_folder(spark).removeprefix("file:")
    assert all(shared_path in path for path in materialized_df.inputFiles())

    discarded_dir = ScratchDir(spark)
    retained_dir = ScratchDir(spark)
    for scratch_dir in (discarded_dir, retained_dir):
        materialized_df.write.parquet(scratch_dir.path)
    discarded_dir.discard()
    assert not exists(spark, discarded_dir.path) and exists(spark, retained_dir.path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///x/"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:///x"


def test_inputs_support_tables_and_multiple_file_formats(spark, tmp_path):
    df = table("profile_id string, time bigint", ("a", 1))
    df.createOrReplaceTempView("visits")
    locations = {"view": Location(table="visits")}
    for file_format in ("csv", "json", "orc"):
        path = str(tmp_path / file_format)
        df.write.option("header", True).save(path, file_format)
        locations[file_format] = Location(
            None, path, file_format, df.schema.toDDL(), {"header": "true"}
        )
    inputs = Inputs(spark, locations=locations)
    for name in locations:
        assert_rows_equal(inputs[name], [("a", 1)])
    with pytest.raises(SettingsError, match="no location"):
        inputs.stream("elsewhere")


def test_upsert_handles_replays_uncommitted_batches_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 2)
    schema = "key string, n int"
    target = sinks.UpsertTable(spark, str(tmp_path), schema, ["key"])
    assert target.is_new() and target.read().isEmpty()

    target.upsert(table(schema, ("a", 1), ("b", 1)), 0)
    for _ in range(2):
        target.upsert(table(schema, ("b", 0), ("c", 2)), 1)
        target.compact(keep="n > 0")
        assert_rows_equal(target.read(), [("a", 1), ("c", 2)])
        assert_rows_equal(target.read(before=1), [("a", 1), ("b", 1)])

    target.upsert(table(schema, ("a", 3)), 2)
    assert_rows_equal(target.read(), [("a", 3), ("c", 2)])
    uncommitted_writer = table(schema, ("a", 99)).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(str(Path(tmp_path, "changes", "batch=3")))
    assert_rows_equal(target.read(), [("a", 3), ("c", 2)])
