from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nullif,
    raise_error,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from nightbook.schemas import CHANNELS, CLEANING_INPUT_COLUMNS, MODEL_VERSIONS
from nightbook.sources import scratch
from nightbook.sources.binding import bind_by_name
from nightbook.sources.commits import CommitLog
from nightbook.sources.csv_files import export_csv, scan_csv, scan_csv_text
from nightbook.sources.files import StoragePath
from nightbook.sources.keyed_table import KeyedTable, refresh_derived_table
from nightbook.sources.model_store import ModelStore
from nightbook.sources.parquet import write_parquet
from nightbook.sources.tables import SOURCE_COLUMN_MAPPING, read_table
from nightbook.sources.workspace import Workspace
from tests import awkward
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_rows_equal,
    assert_tables_equal,
    count_broadcast_rows,
    make_df,
    collect_records,
    make_reservation,
    settings,
    count_shuffled_rows,
)

CHANGES_SCHEMA = "k int, v string, is_deleted boolean"


def inject_write_failure(df):
    """Return ``df`` with a filter that raises at execution time, so its write tasks fail."""
    message = concat(lit("stopped on purpose in task "), spark_partition_id())
    return df.repartition(2).filter(raise_error(message).isNull())


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        *awkward.EDGE_CASE_STRINGS,
        '"',
        '""',
        '\\"',
        "\\",
        "a\rb",
        "a\r\nb",
        "\n",
        "#x",
        ",",
    ]
    texts.append("x" * 40_000)
    texts += awkward.generate_mutations(
        "ab", [*'",\\ \t\r\n\x00#\ufeff\u2028', "\r\n", '""'], 5000
    )
    timestamp = datetime(2020, 4, 5, 2, 30)
    rows = [(text, n, Decimal("-0.10"), timestamp) for n, text in enumerate(texts)]
    df = make_df(
        spark, rows, "text string, n long, amount decimal(18,2), day timestamp_ntz"
    )
    export_csv(df.limit(1), str(tmp_path / "export"))
    export_csv(df, str(tmp_path / "export"))
    reloaded_df = scan_csv(spark, str(tmp_path / "export"), df.schema)
    assert_tables_equal(reloaded_df, df.withColumn("text", nullif("text", lit(""))))


def test_wide_csv_export_limits_records_per_file(spark, tmp_path):
    flags = [lit("x").alias(f"flag_{n}") for n in range(49)]
    export_csv(
        spark.range(210_000, numPartitions=1).select("id", *flags),
        str(tmp_path / "wide"),
    )
    lines_per_file = [
        path.read_text().splitlines()[1:] for path in (tmp_path / "wide").glob("*.csv")
    ]
    assert sorted(map(len, lines_per_file)) == [10_000, 200_000]
    ids = [int(line.partition(",")[0]) for lines in lines_per_file for line in lines]
    assert sorted(ids) == list(range(210_000))


def test_csv_columns_bind_by_name_or_by_position(spark, tmp_path):
    path = tmp_path / "channels.csv"
    path.write_text(
        "\N{BYTE ORDER MARK}channel,extra,channel_id,channel_code\r\nWeb,x,2.0,\r\n"
    )
    assert_rows_equal(
        bind_by_name(scan_csv_text(spark, str(path)), CHANNELS), [(2, None, "Web")]
    )
    with pytest.raises(ValueError, match="has 4 columns"):
        read_table(spark, tmp_path, "channels")
    path.write_text("channel,a,a\n2,W,Web\n")
    assert_rows_equal(read_table(spark, tmp_path, "channels"), [(2, "W", "Web")])


def test_scan_csv_infers_schema(spark, tmp_path):
    (tmp_path / "t.csv").write_text("n,text\n1,a\n")
    assert scan_csv(spark, str(tmp_path / "t.csv")).dtypes == [
        ("n", "int"),
        ("text", "string"),
    ]


def test_read_table_maps_source_system_column_names(spark, tmp_path):
    row = make_reservation(package_id=3, agency_id=4)
    source_headers = {
        name: header for header, name in SOURCE_COLUMN_MAPPING.items() if name in row
    }
    lines = [
        ["", *source_headers.values()],
        ["0", *(str(row[name]) for name in source_headers)],
    ]
    (tmp_path / "reservations.csv").write_text("\n".join(map(",".join, lines)))
    assert collect_records(
        read_table(spark, tmp_path, "reservations").select(*CLEANING_INPUT_COLUMNS)
    ) == [row]


def test_invalid_csv_input_raises_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="reservations.csv"):
        read_table(spark, tmp_path, "reservations")
    (tmp_path / "reservations.csv").write_text(",".join(CLEANING_INPUT_COLUMNS[:-1]))
    with pytest.raises(
        ValueError, match=r"lacks the required columns \['alt_children'\]"
    ):
        read_table(spark, tmp_path, "reservations")
    (tmp_path / "channels.csv").write_text("a,b,c\ntwo,W,Web\n")
    with pytest.raises(
        SparkRuntimeException, match="channel_id must be bigint, found: two"
    ):
        read_table(spark, tmp_path, "channels").collect()


@pytest.mark.parametrize(
    ("kind", "text"),
    [("long", "1.05.0"), ("long", "7.0abc.0"), ("decimal(18,2)", "1.239")],
)
def test_bind_by_name_rejects_invalid_numeric_strings(spark, kind, text):
    schema = StructType.fromDDL(f"n {kind}")
    valid_df = make_df(spark, [("-10.0",), ("007",), ("NaN",)], "n string")
    assert_rows_equal(bind_by_name(valid_df, schema), [(-10,), (7,), (None,)])
    with pytest.raises(SparkRuntimeException, match=f"found: {text}"):
        bind_by_name(make_df(spark, [(text,)], "n string"), schema).collect()


def test_single_line_csv_is_split_across_partitions(spark, tmp_path):
    lines = ["a,b,c", *(f'{n},W,"Web, ""direct"""' for n in range(20_000))]
    (tmp_path / "channels.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        split_df = read_table(spark, tmp_path, "channels", single_line_csv=True)
        assert split_df.select(spark_partition_id()).distinct().count() > 4
        assert_tables_equal(split_df, read_table(spark, tmp_path, "channels"))
    (tmp_path / "statuses.csv").write_text('a,b,c\n1,W,"two\n2"\n')
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        read_table(spark, tmp_path, "statuses", single_line_csv=True).select(
            "status"
        ).collect()


def test_parquet_input_is_bound_to_schema_and_validated_like_csv(spark, tmp_path):
    dimension_df = make_df(
        spark, [(2, "W", "Web")], "id int, channel string, name string"
    )
    for name in ("channels", "reservations"):
        dimension_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_tables_equal(
        read_table(spark, tmp_path, "channels"),
        make_df(spark, [(2, "W", "Web")], CHANNELS),
    )
    with pytest.raises(ValueError, match="lacks the required columns"):
        read_table(spark, tmp_path, "reservations")


def test_partially_written_table_is_treated_as_missing(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    workspace.write("numbers", spark.range(3))
    assert workspace.read("numbers").count() == 3
    with pytest.raises(Exception, match="stopped on purpose"):
        workspace.write("numbers", inject_write_failure(spark.range(3)))
    with pytest.raises(FileNotFoundError, match="no complete table numbers"):
        workspace.read("numbers")


def test_writers_refuse_to_overwrite_non_table_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for output_path in (tmp_path, tmp_path / "notes.txt"):
        for write in (write_parquet, export_csv):
            with pytest.raises(FileExistsError, match="will not be replaced"):
                write(spark.range(3), str(output_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_scratch_dirs_are_created_under_configured_checkpoint_dir(spark):
    first_dir = scratch.create_scratch_dir(spark)
    second_dir = scratch.create_scratch_dir(spark)
    assert first_dir.uri.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert first_dir != second_dir and first_dir.exists()


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(spark)


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(StoragePath(spark, str(tmp_path)))


@pytest.fixture
def models(spark):
    return make_df(spark, awkward.model_versions(), MODEL_VERSIONS)


def test_model_store_round_trips_models_and_loads_highest_version_by_default(
    store, models
):
    for version in (10, 2, 9):
        store.save(models.filter(col("model_version") == version), version=version)
    assert store.versions() == [2, 9, 10]
    assert collect_records(store.load()) == collect_records(
        models.filter("model_version = 10")
    )
    assert collect_records(store.load(2)) == collect_records(
        models.filter("model_version = 2")
    )
    assert store.save(models.limit(1)) == 11


def test_model_store_rejects_overwrites_and_unknown_versions(store, models):
    with pytest.raises(LookupError, match="No model is saved"):
        store.load()
    store.save_all(models)
    with pytest.raises(FileExistsError, match=r"\[9\]"):
        store.save(models.limit(1), version=9)
    with pytest.raises(LookupError, match="Unknown model version 3"):
        store.load(3)
    with pytest.raises(LookupError, match="without a scaler"):
        store.load_scaler()


def test_model_version_is_not_committed_when_scaler_write_fails(spark, store, models):
    store.save(models.limit(1))
    with pytest.raises(Exception, match="stopped on purpose"):
        store.save(models, scaler=inject_write_failure(spark.range(3)))
    assert store.versions() == [1]
    assert store.save(models.limit(2)) == 2
    assert store.load().count() == 2


@pytest.fixture
def table(spark, tmp_path):
    schema = StructType.fromDDL("k int, v string")
    return KeyedTable(
        StoragePath(spark, str(tmp_path)), schema, ["k"], max_change_sets=3
    )


def test_upserts_and_deletes_match_reference_dict_across_compaction(spark, table):
    batches = [
        {1: "a", 2: "b", 9: None},
        {2: "c", 3: "d"},
        {1: None},
        {1: "e", 3: None},
        {},
        {2: "f"},
    ]
    state, expected_by_version = {}, {0: []}
    for batch in batches:
        table.apply(
            make_df(
                spark, [(k, v, v is None) for k, v in batch.items()], CHANGES_SCHEMA
            )
        )
        state = {k: v for k, v in (state | batch).items() if v is not None}
        expected_by_version[table.version()] = sorted(state.items())
    assert table.version() == len(batches) + 1
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for version, rows in expected_by_version.items():
            assert_rows_equal(table.read(version), rows)
    assert_rows_equal(table.changed_keys(2, 6).distinct(), [(1,), (3,)])
    assert_rows_equal(
        table.read(3, only=make_df(spark, [(1,), (3,)], "k int")), [(3, "d")]
    )


def test_small_changes_do_not_rewrite_large_snapshot(spark, table, tmp_path):
    table.load(spark.range(20_000).selectExpr("int(id) AS k", "md5(string(id)) AS v"))
    initial_bytes = StoragePath(spark, str(tmp_path)).size()
    for change in [
        (0, None, True),
        (1, "a", False),
        (1, "b", False),
        (2, "c", False),
    ] * 2:
        table.apply(make_df(spark, [change], CHANGES_SCHEMA))
    assert table.version() > 9
    assert StoragePath(spark, str(tmp_path)).size() < 1.2 * initial_bytes
    assert_rows_equal(table.read().filter("k < 3"), [(1, "b"), (2, "c")])
    assert table.read().count() == 19_999


def test_key_lookup_prunes_snapshot_partitions(spark, table):
    table.load(spark.range(1000).selectExpr("int(id) AS k", "'old' AS v"))
    table.apply(make_df(spark, [(2, "new", False), (3, None, True)], CHANGES_SCHEMA))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        lookup_df = table.read(only=make_df(spark, [(1,)], "k long"))
        changed_df = table.changed_rows(1, 2)
        assert_rows_equal(lookup_df, [(1, "old")])
        assert_rows_equal(changed_df, [(2, "new")])
    dfs = (table.read(), lookup_df, changed_df)
    assert [sum("part=" in path for path in df.inputFiles()) for df in dfs] == [8, 1, 0]


def test_changes_across_all_partitions_shuffle_few_snapshot_rows(spark, table):
    table.load(spark.range(50_000).selectExpr("int(id) AS k", "'old' AS v"))
    changes_df = spark.range(0, 50_000, 100).selectExpr("int(id) AS k", "'new' AS v")
    with settings(spark, CLUSTER_LIKE_CONF):
        lookup_df = table.read(only=changes_df)
        assert sum("part=" in path for path in lookup_df.inputFiles()) == 8
        table.apply(changes_df)
        for df in (lookup_df, table.read()):
            assert 500 < count_shuffled_rows(df) < 1600
        assert_rows_equal(
            table.read().groupBy("v").count(), [("new", 500), ("old", 49_500)]
        )


def test_large_key_set_is_broadcast_only_as_compact_filter(spark, table):
    table.load(spark.range(300_000).selectExpr("int(id) AS k", "'old' AS v"))
    changes_df = spark.range(0, 300_000, 2).selectExpr("int(id) AS k", "'new' AS v")
    table.apply(changes_df)
    full_scan_df, lookup_df = (
        df.groupBy("v").count() for df in (table.read(), table.read(1, only=changes_df))
    )
    for counts_df in (full_scan_df, lookup_df):
        assert 0 < count_broadcast_rows(counts_df) < 15_000
    assert_rows_equal(full_scan_df, [("new", 150_000), ("old", 150_000)])
    assert_rows_equal(lookup_df, [("old", 150_000)])


def test_replace_does_not_broadcast_replacement_rows(spark, table, monkeypatch):
    applied_changes = []
    monkeypatch.setattr(table, "apply", applied_changes.append)
    replacement_df = spark.range(1000).selectExpr("int(id % 2) AS k", "'new' AS v")
    table.replace(spark.range(3).selectExpr("int(id) AS k"), replacement_df)
    assert count_broadcast_rows(applied_changes[0]) == 0
    assert_rows_equal(
        applied_changes[0].groupBy("is_deleted").count(), [(False, 1000), (True, 1)]
    )


def test_upsert_can_move_rows_between_partitions(spark, tmp_path):
    root = StoragePath(spark, str(tmp_path))
    schema = StructType.fromDDL("k int, v string")
    table = KeyedTable(root, schema, ["k"], max_change_sets=2, partition_by="v")
    table.load(make_df(spark, [(1, "a"), (2, "a"), (3, None)], CHANGES_SCHEMA))
    table.apply(make_df(spark, [(1, "b", False)], CHANGES_SCHEMA))
    assert_rows_equal(KeyedTable.open(root).read().filter("v = 'a'"), [(2, "a")])
    table.apply(make_df(spark, [(2, None, True)], CHANGES_SCHEMA))
    assert_rows_equal(KeyedTable.open(root).read(), [(1, "b"), (3, None)])
    assert_rows_equal(table.read(only=make_df(spark, [(3,)], "k int")), [(3, None)])


def test_derived_table_refreshes_only_changed_keys(spark, table, tmp_path):
    def refresh():
        def explode_letters(df):
            return df.selectExpr("k", "explode(split(v, '')) AS letter")

        return refresh_derived_table(
            table, StoragePath(spark, str(tmp_path / "letters")), ["k"], explode_letters
        )

    table.load(make_df(spark, [(1, "ab"), (2, "cd"), (3, "e")], CHANGES_SCHEMA))
    refresh()
    for changes in ([(1, "xyz", False)], [(1, "xx", False), (3, None, True)]):
        table.apply(make_df(spark, changes, CHANGES_SCHEMA))
        refresh()
    derived_table = refresh()
    assert_rows_equal(derived_table.read(), [(1, "x"), (1, "x"), (2, "c"), (2, "d")])
    assert derived_table.version() == 3
    assert_rows_equal(derived_table.changed_keys(1, 3).distinct(), [(1,), (3,)])


def test_scratch_scope_deletes_only_dirs_created_inside_it(spark):
    outer_dir = scratch.create_scratch_dir(spark)
    with pytest.raises(InterruptedError), scratch.scratch_scope(spark):
        with scratch.scratch_scope(spark):
            innermost_dir = scratch.create_scratch_dir(spark)
        inner_dir = scratch.create_scratch_dir(spark)
        assert inner_dir.exists() and not innermost_dir.exists()
        raise InterruptedError
    assert (
        outer_dir.exists()
        and not inner_dir.exists()
        and scratch.create_scratch_dir(spark).exists()
    )


def test_commit_log_tracks_latest_version(spark, tmp_path):
    log = CommitLog(StoragePath(spark, str(tmp_path)))
    for version in range(20):
        assert log.latest() == version
        log.append({"n": version})
    with pytest.raises(FileExistsError):
        log.commit(3, {})


def test_full_reload_reports_removed_keys_as_changed(spark, table):
    table.load(make_df(spark, [(1, "a")], CHANGES_SCHEMA), source="first")
    table.load(make_df(spark, [(2, "b")], CHANGES_SCHEMA), source="second")
    assert table.notes() == {"source": "second"}
    assert_rows_equal(table.changed_keys(1, 2), [(1,), (2,)])


def test_failed_upsert_leaves_table_unchanged_and_retry_is_idempotent(spark, table):
    table.load(make_df(spark, [(1, "a")], CHANGES_SCHEMA))
    changes_df = make_df(spark, [(1, "b", False)], CHANGES_SCHEMA)
    with pytest.raises(Exception, match="stopped on purpose"):
        table.apply(inject_write_failure(changes_df))
    assert_rows_equal(table.read(), [(1, "a")])
    table.apply(changes_df)
    table.apply(changes_df)
    assert_rows_equal(table.read(), [(1, "b")])
