"""Tests for the query plan and session properties needed to run at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count, spark_partition_id

from seatlake.concurrency import run_in_dependency_order
from seatlake.models import staging
from seatlake.models.full_refresh import build_lazy_models
from seatlake.operators.graph import shortest_paths
from seatlake.operators.joins import (
    broadcast_if_small,
    lookup,
    with_keys_in,
    with_stored_keys_in,
)
from seatlake.operators.ordered import with_row_number
from seatlake.operators.records import newest
from seatlake.plans.refresh import refresh
from seatlake.plans.scheduled import build_schedule, limit_runs_to_model
from seatlake.quality.checks import Relationship
from seatlake.session import (
    SHUFFLE_PARTITIONS_SETTING,
    configure,
    materialize,
    new_scratch_path,
    tune_shuffle_partitions,
)
from seatlake.sources.raw import read_raw
from seatlake.storage.layout import DAILY_PARTITIONING
from seatlake.storage.warehouse import open_warehouse
from tests.support import (
    assert_rows,
    parse_timestamp,
    get_final_plan,
    measure_shuffle_rows,
    write_inputs,
)

# Lower the thresholds so Spark plans for thousands of rows as it would for terabytes by default.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture
def skewed(spark, set_conf):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    set_conf(LARGE_SCALE_CONF)
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )


def test_lookup_uses_skew_join_with_deduplicated_reference(spark, skewed):
    reference_df = newest(
        spark.range(90_000).selectExpr(
            "id AS key", "id AS loaded_at", "id AS record_id"
        ),
        ["key"],
    )
    assert "skew=true" in get_final_plan(
        lookup(skewed, reference_df, "key").selectExpr("max(payload)", "max(record_id)")
    )


def test_null_join_keys_are_evenly_distributed_and_unmatched(spark, skewed, set_conf):
    set_conf({"spark.sql.adaptive.enabled": "false"})
    df = skewed.selectExpr("id", "nullif(key, 0) AS key")
    reference_df = skewed.selectExpr("id AS key", "payload")
    joined_df = lookup(df, reference_df, "key", spread_nulls_by="id").withColumn(
        "task", spark_partition_id()
    )
    task_counts = joined_df.groupBy("task").agg(count("*"), count("payload")).collect()
    assert max(row[1] for row in task_counts) < 1.2 * 90_000 / 32
    assert sum(row[2] for row in task_counts) == 60_000


@pytest.mark.parametrize("search", [with_keys_in, with_stored_keys_in])
def test_key_filter_pushes_down_range_without_shuffle(spark, skewed, search):
    plan = get_final_plan(search(materialize(skewed), spark.range(500, 510)))
    assert "GreaterThanOrEqual(id,500),LessThanOrEqual(id,509)" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("kind", ["bigint", "string"])
@pytest.mark.parametrize(
    ("wanted", "found"),
    [("id < 0", []), ("id = 0", [0]), ("id IN (0, 2, 4)", [0, 2, 4])],
)
def test_stored_key_filter_handles_empty_null_and_string_keys(
    spark, kind, wanted, found
):
    df = spark.range(6).selectExpr("id", f"CAST(nullif(id, 0) AS {kind}) AS key")
    keys_df = df.filter(wanted).select("key").distinct()
    assert_rows(
        with_stored_keys_in(df, keys_df).select("id"), [(row_id,) for row_id in found]
    )


def test_row_numbers_are_consecutive_for_tied_timestamps_across_partitions(
    spark, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).selectExpr("least(id, 100) AS second", "id")
    numbered_df = with_row_number(df.repartition(5), "place", ["second", "id"])
    assert_rows(
        numbered_df.select("id", "place"),
        [(row_id, row_id + 1) for row_id in range(3000)],
    )
    assert with_row_number(df.filter("id < 0"), "place", ["second", "id"]).isEmpty()


def test_skewed_date_partition_is_written_by_multiple_tasks(warehouse, skewed):
    df = skewed.selectExpr("*", "date_add(DATE '2025-01-01', int(key % 20)) AS day")
    version = warehouse.table("stock.seats").overwrite(
        df, DAILY_PARTITIONING.by_date("day", "id")
    )
    assert {part.slice: part.files for part in version.parts}["2025-01-01"] >= 8


def test_task_retries_do_not_duplicate_rows_or_statistics(spark, warehouse):
    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("machine lost")
            yield batch

    table = warehouse.table("stock.seats")
    version = table.overwrite(
        spark.range(0, 100_000, 1, 2).mapInArrow(fail_first_attempt, "id long")
    )
    assert (version.row_count, version.file_count, table.read().count()) == (
        100_000,
        2,
        100_000,
    )


def test_latest_orders_deduplicates_before_shuffle_and_prunes_columns(
    spark, sample_dir
):
    raw = read_raw(spark, sample_dir).loaded_before(parse_timestamp("2025-05-01"))
    plan = get_final_plan(
        staging.get_latest_orders(raw["raw_order"]).select("order_id", "price_eur")
    )
    assert re.search(r"(?s)Exchange.*WindowGroupLimit[^\n]*Partial", plan)
    assert "LessThan(loaded_at" in plan
    assert "seat_no" not in plan


def test_daily_run_shuffle_does_not_grow_with_history(spark, set_conf, tmp_path):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    *earlier_runs, daily_run = limit_runs_to_model(
        "fct_orders",
        build_schedule(
            [
                parse_timestamp("2025-05-01"),
                parse_timestamp("2025-05-03"),
                parse_timestamp("2025-05-05"),
            ]
        ),
    )

    def measure_daily_shuffle(num_old_orders):
        start_dates = ["2025-04-30", *["2025-01-10"] * (num_old_orders // 100)]
        trips = [
            (n, parse_timestamp("2025-01-01"), str(n), "Zu", "Ka", "5", start, None)
            for n, start in enumerate(start_dates)
        ]
        order_specs = [
            (parse_timestamp("2025-01-01"), 1 + n // 100) for n in range(num_old_orders)
        ] + [(parse_timestamp("2025-04-29"), 0)] * 500
        orders = [
            (n, loaded_at, str(n), "7", str(trip_id), "9.90", "1A", "Booked")
            for n, (loaded_at, trip_id) in enumerate(order_specs)
        ]
        raw = read_raw(
            spark,
            write_inputs(
                tmp_path / str(num_old_orders), raw_trip=trips, raw_order=orders
            ),
        )
        refresh(warehouse := open_warehouse(spark), raw, earlier_runs)
        return measure_shuffle_rows(spark, lambda: refresh(warehouse, raw, [daily_run]))

    assert 500 < measure_daily_shuffle(20_000) < 1.2 * measure_daily_shuffle(1_000)


def test_shortest_paths_uses_one_partition_for_small_graph(
    spark, set_conf, monkeypatch
):
    edges_df = spark.sql("VALUES (1, 2, 5), (2, 3, 5) AS edges(source, target, cost)")
    partition_counts = []
    repartition = type(edges_df).repartition
    monkeypatch.setattr(
        type(edges_df),
        "repartition",
        lambda df, n, key: partition_counts.append(n) or repartition(df, n, key),
    )
    set_conf({SHUFFLE_PARTITIONS_SETTING: "500"})
    assert shortest_paths(edges_df).count() == 3
    assert set(partition_counts) == {1}


def test_relationship_check_does_not_materialize_data(spark):
    tables = {"orders": spark.range(5), "trips": spark.range(3)}
    failing_df = Relationship("orders", "id", "trips").failing(tables.get)
    assert (failing_df.inputFiles(), failing_df.count()) == ([], 2)


def test_mart_uses_five_joins_without_forced_broadcast(spark, set_conf, sample_dir):
    set_conf(LARGE_SCALE_CONF)
    plan = get_final_plan(build_lazy_models(spark, sample_dir)["mart_orders"])
    assert (plan.count("FileScan"), plan.count("Join")) == (6, 5)
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_broadcasts_only_small_sets_of_fixed_width_ids(spark):
    ids_df = spark.range(10)
    strings_df = ids_df.selectExpr("string(id)")
    assert broadcast_if_small(ids_df, 10) is not ids_df
    assert broadcast_if_small(ids_df, 10, limit=9) is ids_df
    assert broadcast_if_small(strings_df, 10) is strings_df


def test_shuffle_partitions_scale_with_input_unless_set_by_user(spark):
    def tune_and_get_partitions(input_bytes):
        tune_shuffle_partitions(session, lambda: input_bytes)
        return int(session.conf.get(SHUFFLE_PARTITIONS_SETTING))

    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS_SETTING)
    assert (tune_and_get_partitions(1 << 40), tune_and_get_partitions(1)) == (
        65_536,
        spark.sparkContext.defaultParallelism,
    )
    session.conf.set(SHUFFLE_PARTITIONS_SETTING, 777)
    assert tune_and_get_partitions(1 << 40) == 777


def test_configure_preserves_user_override(spark):
    session = spark.newSession()
    threshold_key = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    session.conf.set(threshold_key, "1g")
    assert configure(session).conf.get(threshold_key) == "1g"


def test_materialize_writes_to_shared_scratch_directory(spark):
    scratch_dir = (
        new_scratch_path(spark, "step").rpartition("/")[0].removeprefix("file:")
    )
    assert all(scratch_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "step")


def test_failed_step_blocks_only_downstream_steps(spark):
    completed = []

    def run_step(step, _):
        if step == "b":
            raise KeyError(step)
        completed.append(step)

    with pytest.raises(KeyError):
        run_in_dependency_order(
            spark, {"a": [], "b": ["a"], "c": ["b"], "d": ["a", "outside"]}, run_step
        )
    assert completed == ["a", "d"]
