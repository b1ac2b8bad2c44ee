"""Test the readers, writers, keyed table and shared workspace."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from hitcurve.concurrency import run_concurrently
from hitcurve.features.modelling_table import prepare
from hitcurve.sources.files import exists
from hitcurve.sources.keyed_table import KeyedTable
from hitcurve.sources.prepared import PREPARED, read_prepared, write_prepared
from hitcurve.sources.schemas import CHART_ENTRIES, DOUBLE, STRING, schema_of
from hitcurve.sources.tables import local_table, read_chart, write_table
from hitcurve.workspace import materialize, scratch, shared_folder
from tests import samples
from tests.comparison import assert_same_rows

PAIRS_SCHEMA = schema_of(key=STRING, value=DOUBLE)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "table"), ["key"], PAIRS_SCHEMA, compact_every=3
    )


def make_pairs_df(spark, *rows):
    return local_table(spark, rows, PAIRS_SCHEMA)


def test_read_chart_trims_column_names_and_rejects_missing_columns(spark, tmp_path):
    chart_df = samples.make_input_df(spark, [samples.make_entry(1)])
    chart_df.withColumnRenamed("title", " title ").withColumn(
        "extra", lit(1)
    ).write.parquet(f"{tmp_path}/padded")
    chart_df.drop("energy").write.parquet(f"{tmp_path}/short")
    assert read_chart(spark, f"{tmp_path}/padded").schema == CHART_ENTRIES
    with pytest.raises(ValueError, match="lacks the columns energy"):
        read_chart(spark, f"{tmp_path}/short")


def test_prepared_table_round_trips_edge_case_strings(spark, tmp_path):
    titles = [*samples.EDGE_CASE_TEXTS, None, "nul\0byte", "\0"]
    input_continents = ["Asia", "Europe", None]
    entries = [
        samples.make_entry(k, f"s{k}", title=title, continent=input_continents[k % 3])
        for k, title in enumerate(titles)
    ]
    prepared_df, continents = prepare(samples.make_input_df(spark, entries))
    assert prepared_df.count() == len(titles)
    for _ in range(2):
        write_prepared(prepared_df, continents, f"{tmp_path}/prepared")
    assert sorted(read_prepared(spark, f"{tmp_path}/prepared").collect()) == sorted(
        prepared_df.collect()
    )
    header = next(tmp_path.glob("prepared/*.csv")).read_text().splitlines()[0]
    assert header.split(",") == [*PREPARED.names, "continent_Asia", "continent_Europe"]


def test_read_prepared_rejects_unrelated_files(spark, tmp_path):
    (tmp_path / "other.csv").write_text("a,b\n1,2\n")
    with pytest.raises(ValueError, match="not a prepared table"):
        read_prepared(spark, str(tmp_path))


def test_write_table_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_upsert_replaces_rows_by_key_across_compactions(spark, table):
    assert table.read().collect() == []
    expected = {}
    for version, key in enumerate([None, "a", "", None, "a", "b"]):
        table.upsert(make_pairs_df(spark, (key, float(version))))
        expected[key] = float(version)
        assert_same_rows(table.read().collect(), list(expected.items()))
    assert table.version() == 5
    assert {Path(file).parents[1].name for file in table.read().inputFiles()} == {
        "0000000003-snapshot",
        "0000000004-changes",
        "0000000005-changes",
    }


def test_upsert_and_lookup_access_only_matching_partitions(spark, table):
    table = replace(table, partitioning="length(key)")
    table.upsert(
        make_pairs_df(
            spark, ("a", 0.0), ("b", 0.0), ("cc", 0.0), ("ddd", 0.0), (None, 0.0)
        )
    )
    initial_files = set(Path(table.path).rglob("*.parquet"))
    for value in (1.0, 2.0, 3.0):
        table.upsert(make_pairs_df(spark, ("a", value)))
    new_files = set(Path(table.path).rglob("*.parquet")) - initial_files
    assert {path.parent.name for path in new_files} == {"part=1"} and any(
        "snapshot" in str(path) for path in new_files
    )

    matched_df = table.lookup(
        make_pairs_df(spark, ("a", None), (None, None), ("absent", None))
    )
    assert {Path(file).parent.name for file in matched_df.inputFiles()} == {
        "part=0",
        "part=1",
    }
    assert_same_rows(matched_df.collect(), [("a", 3.0), (None, 0.0)])
    assert table.read().count() == 5
    with pytest.raises(ValueError, match="is partitioned by"):
        replace(table, partitioning="0").read()


def test_upsert_skips_already_committed_versions(spark, table):
    for version, value in [(0, 1.0), (1, 2.0), (1, 3.0), (0, 4.0)]:
        table.upsert(make_pairs_df(spark, ("a", value)), version)
    assert_same_rows(table.read().collect(), [("a", 2.0)])


def test_uncommitted_write_is_ignored_and_overwritten(spark, table):
    table.upsert(make_pairs_df(spark, ("a", 1.0)))
    with pytest.raises(PySparkException, match="lost executor"):
        table.upsert(
            table.read().withColumn(
                "value", raise_error(lit("lost executor")).cast("double")
            )
        )
    no_marker_writer = make_pairs_df(spark, ("half", 0.5)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{table.path}/0000000001-changes/part=0", mode="append")
    assert_same_rows(table.read().collect(), [("a", 1.0)])
    table.upsert(make_pairs_df(spark, ("b", 2.0)))
    assert_same_rows(table.read().collect(), [("a", 1.0), ("b", 2.0)])


def test_synchronize_writes_only_changed_rows(spark, table):
    table.upsert(
        make_pairs_df(
            spark,
            ("same", 0.3),
            (None, None),
            ("changed", 1.0),
            ("nulled", 1.0),
            ("gone", 1.0),
        )
    )
    source_rows = [
        ("same", 0.1 + 0.2),
        (None, None),
        ("changed", 2.0),
        ("nulled", None),
        ("new", 1.0),
    ]
    table.synchronize(make_pairs_df(spark, *source_rows))
    assert_same_rows(table.read().collect(), source_rows)
    changed_rows = spark.read.parquet(f"{table.path}/0000000001-changes").collect()
    assert {row.key for row in changed_rows} == {"changed", "nulled", "gone", "new"}


def test_materialize_writes_to_session_checkpoint_directory(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "probe").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_context_deletes_only_its_own_temporary_tables(spark):
    existing_df = materialize(spark.range(1), "earlier")
    with scratch(spark) as persist_result:
        (temp_df,) = run_concurrently(spark, lambda: materialize(existing_df, "step"))
        result_df = persist_result(temp_df, "result")
    assert existing_df.count() == result_df.count() == 1
    assert not any(exists(spark, path) for path in temp_df.inputFiles())


def test_shared_folder_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
