"""Batches that repeat, come out of order or are cut short by a stop."""

import pytest
from pyspark.errors import StreamingQueryException

from barriometer.plans import housing_store
from barriometer.plans.changes import open_store
from barriometer.plans.silver import Silver
from barriometer.sources.parquet import append_batch, read_table
from barriometer.sources.versions import iter_versions
from barriometer.streaming import bronze, feeds, housing
from tests.brute_force.feed import valid_changes
from tests.compare import assert_matches_brute_force, assert_same_rows, collect_rows


def test_batches_may_repeat_and_come_in_any_order(
    spark, smallest, tmp_path, monkeypatch
):
    tables = Silver(spark, smallest.folder)
    store = open_store(tables, str(tmp_path))
    feed = tables.table("housing_changes")
    late, early = (
        feed.where(f"(changed_at > '2024-07-01') IS {side}")
        for side in ("TRUE", "NOT TRUE")
    )
    store.merge(late)
    store.refresh_districts(tables.territory)
    store.merge(early)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(housing_store, "write_table", stop)
        store.refresh_districts(tables.territory)
    store.merge(late)
    store.refresh_districts(tables.territory)

    assert_matches_brute_force(
        "merge_housing_changes", smallest, collect_rows(store.homes())
    )
    figures = store.districts().select(
        "coddistrit", "population", "homes_before", "gained", "lost", "homes", "rate"
    )
    assert_matches_brute_force(
        "incremental_gold_housing", smallest, collect_rows(figures)
    )
    assert (
        store.quarantined().count()
        == feed.distinct().count() - len(valid_changes(smallest))
        > 0
    )
    first, _, again = (
        read_table(spark, batch.folder).count()
        for batch in iter_versions(spark, f"{tmp_path}/changes")
    )
    assert first == again


@pytest.mark.parametrize(
    "job",
    [
        bronze.stream_bronze_ingest,
        housing.stream_district_activity,
        housing.stream_housing_rates,
        housing.stream_access_alerts,
    ],
)
def test_a_stream_that_stops_after_writing_a_batch_does_not_count_it_twice(
    spark, smallest, tmp_path, monkeypatch, job
):
    start, seen = feeds.start, []

    def start_and_stop_once(stream, checkpoint, handle, every):
        def handle_and_stop(batch, label):
            handle(batch, label)
            seen.append(label)
            if len(seen) == 1:
                raise InterruptedError

        return start(stream, checkpoint, handle_and_stop, every)

    monkeypatch.setattr(feeds, "start", start_and_stop_once)
    with pytest.raises(StreamingQueryException):
        job(spark, smallest.folder, str(tmp_path), deliveries=2)
    assert_matches_brute_force(
        job.__name__,
        smallest,
        collect_rows(job(spark, smallest.folder, str(tmp_path), deliveries=2)),
    )
    assert seen == ["batch 0", "batch 0", "batch 1"]


def test_a_replay_picks_up_the_rows_that_its_table_has_gained(spark, tmp_path):
    def copy(batch, label):
        append_batch(batch, f"{tmp_path}/copy", label)

    for size in (4, 9, 9):
        table = spark.range(size).selectExpr(
            "id % 6 AS id", "timestamp_seconds(id % 6) AS at"
        )
        feed = feeds.replay_as_stream(table, "at", f"{tmp_path}/feed", deliveries=2)
        feeds.start(feed, f"{tmp_path}/checkpoint", copy, every=None).awaitTermination()
        assert_same_rows(
            collect_rows(read_table(spark, f"{tmp_path}/copy")), collect_rows(table)
        )
