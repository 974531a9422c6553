from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from nightbook.cluster import SHUFFLE_PARTITIONS_CONF
from nightbook.plans import bookings_sql, occupancy_sql, reports_sql, serving, streams
from nightbook.schemas import RESERVATIONS, SCORING_REQUESTS
from nightbook.sources.files import StoragePath
from nightbook.sources.keyed_table import KeyedTable
from nightbook.streaming.arrivals import read_reservations_stream
from nightbook.streaming.tables import live_daily_occupancy
from tests import awkward
from tests.support import assert_tables_equal, run_sql, write_parquet

BATCH_SQL_BY_STREAM = {
    "stream_enrich_bookings": bookings_sql.ENRICHED_BOOKINGS,
    "stream_daily_occupancy": occupancy_sql.DAILY_OCCUPANCY,
    "stream_channel_bookings": reports_sql.CHANNEL_BOOKINGS_BY_DAY,
}


def write_input_batches(base_dir, rows, schema, *batch_indices):
    for batch_index in batch_indices:
        write_parquet(
            base_dir / "inbox" / f"{batch_index}.parquet", rows[batch_index::3], schema
        )


def make_stream_job(spark, name, data_dir, base_dir):
    (base_dir / "inbox").mkdir()
    input_kwargs = {} if name == "stream_daily_occupancy" else {"data_dir": data_dir}
    path_kwargs = {"inbox": base_dir / "inbox", "output_dir": base_dir / "out"}
    return partial(
        getattr(streams, name), spark, **input_kwargs, **path_kwargs, files_per_batch=1
    )


@pytest.mark.parametrize("name", BATCH_SQL_BY_STREAM)
def test_stream_matches_batch_after_restarts_and_late_files(
    spark, awkward_dir, tmp_path, name
):
    run_job = make_stream_job(spark, name, awkward_dir, tmp_path)
    assert run_job().isEmpty()
    write_input_batches(tmp_path, awkward.reservations(), RESERVATIONS, 2)
    assert not run_job().isEmpty()
    write_input_batches(tmp_path, awkward.reservations(), RESERVATIONS, 0, 1)
    run_job()
    assert_tables_equal(run_job(), run_sql(awkward_dir, BATCH_SQL_BY_STREAM[name]))


def test_batch_replay_after_crash_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    run_job = make_stream_job(spark, "stream_daily_occupancy", awkward_dir, tmp_path)
    write_input_batches(tmp_path, awkward.reservations(), RESERVATIONS, 0, 1, 2)
    original_apply = KeyedTable.apply

    def apply_then_crash(table, changes):
        original_apply(table, changes)
        if table.version() == 2:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "apply", apply_then_crash)
        run_job()
    assert_tables_equal(run_job(), run_sql(awkward_dir, occupancy_sql.DAILY_OCCUPANCY))


def test_scoring_deduplicates_late_request_retries(spark, awkward_dir, tmp_path):
    run_job = make_stream_job(spark, "stream_score_requests", awkward_dir, tmp_path)
    requests = awkward.scoring_requests()
    write_input_batches(tmp_path, requests, SCORING_REQUESTS, 0, 1)
    run_job()
    write_input_batches(tmp_path, requests + requests[:1] * 300, SCORING_REQUESTS, 2)
    responses_df = run_job()
    assert_tables_equal(
        responses_df.drop("received_at"),
        serving.score_requests(spark, awkward_dir).distinct(),
    )
    assert {row[:2] for row in responses_df.collect()} == {row[:2] for row in requests}


@pytest.mark.parametrize(("asked", "used"), [(None, 5), (3, 3)])
def test_configures_rocksdb_and_state_partitions_without_changing_session_conf(
    spark, tmp_path, asked, used
):
    write_input_batches(tmp_path, awkward.reservations(), RESERVATIONS, 0)
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_CONF, 5)
    original_conf = session.conf.getAll
    reservations_stream = read_reservations_stream(session, tmp_path / "inbox")
    table = live_daily_occupancy(
        reservations_stream, StoragePath(session, str(tmp_path / "out"))
    )
    query = table.start(state_partitions=asked)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == used
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert session.conf.getAll == original_conf
