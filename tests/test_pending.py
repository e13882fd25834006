"""Merges that skip unchanged rows. All names are synthetic."""

import shutil

import pytest

from seatlake.models.definitions import MODELS
from seatlake.operators import joins
from seatlake.operators.incremental import TimeBounds, upsert, upsert_keeping_known
from seatlake.plans.pending import split_pending_rows
from seatlake.plans.refresh import RunConfig, refresh
from seatlake.plans.scheduled import build_schedule
from seatlake.sources.raw import read_raw
from seatlake.storage.layout import MONTHLY_PARTITIONING
from seatlake.storage.merge import merge_into
from seatlake.storage.warehouse import Warehouse
from tests.support import (
    assert_rows,
    parse_timestamp,
    measure_shuffle_bytes,
    write_inputs,
)

FIRST = parse_timestamp("2025-05-01")
SECOND = parse_timestamp("2025-05-03")
THIRD = parse_timestamp("2025-05-05")


@pytest.fixture(scope="module")
def two_runs(spark, tmp_path_factory):
    """Run two refreshes over January, February and April orders, renaming February's customer between runs."""
    base_dir = tmp_path_factory.mktemp("pending")
    loaded_at = parse_timestamp("2025-01-01")
    trip_starts = ["2025-01-10", "2025-02-10", "2025-04-30"]
    customers = [(loaded_at, "0", "Lo"), (loaded_at, "1", "Mi")]
    data_dir = write_inputs(
        base_dir / "data",
        raw_trip=[
            (n, loaded_at, str(n), "Zu", "Ka", "5", start, None)
            for n, start in enumerate(trip_starts)
        ],
        raw_order=[
            (n, loaded_at, str(n), str(n), str(n), "9.90", "1A", "Booked")
            for n in range(3)
        ],
        raw_customer=[
            (n, *customer, None, None, None)
            for n, customer in enumerate([*customers, (FIRST, "1", "Nu")])
        ],
    )
    raw = read_raw(spark, data_dir)
    root = base_dir / "warehouse"
    return (
        raw,
        root,
        refresh(
            Warehouse(spark, str(root), MONTHLY_PARTITIONING),
            raw,
            build_schedule([FIRST, SECOND]),
        ),
    )


@pytest.mark.parametrize(
    ("name", "months"), [("fct_orders", {"04"}), ("mart_orders", {"02", "04"})]
)
def test_unchanged_rows_in_lookback_are_counted_but_not_rewritten(
    two_runs, name, months
):
    first_version, second_version = (versions[name] for versions in two_runs[2])
    assert second_version.slices_changed_since(first_version) == {
        f"2025-{month}-01" for month in months
    }
    assert (
        second_version.inserted,
        second_version.updated,
        second_version.row_count,
    ) == (0, 3, 3)


@pytest.mark.parametrize(
    "event", ["nothing", "wider lookback", "backfill", "repair", "rollback", "expiry"]
)
def test_falls_back_to_full_window_merge_when_history_is_inconclusive(
    spark, two_runs, tmp_path, event
):
    raw, root, _ = two_runs
    warehouse = Warehouse(
        spark, str(shutil.copytree(root, tmp_path / "copy")), MONTHLY_PARTITIONING
    )
    model = MODELS["mart_orders"]
    mart = warehouse.table(model.table)
    customers = warehouse.table(MODELS["dim_customer"].table)
    bounds = {
        "wider lookback": TimeBounds(parse_timestamp("2025-04-01")),
        "backfill": TimeBounds(FIRST, THIRD),
    }.get(event, TimeBounds(FIRST))
    assert_rows(
        mart.read().select("order_id", "customer_name"),
        [(0, "Lo"), (1, "Nu"), (2, None)],
    )
    if event == "repair":
        merge_into(mart, mart.read().filter("order_id = 0"), ["order_id"])
    elif event == "rollback":
        mart.restore(1)
    elif event == "expiry":
        (part,) = customers.version().parts
        refresh(warehouse, raw, [RunConfig(THIRD).only(["dim_customer"])])
        shutil.rmtree(tmp_path / "copy/curated/dim_customer" / part.folder)
    upstream_versions = {
        name: warehouse.table(MODELS[name].table).version() for name in model.inputs
    }
    assert (
        split_pending_rows(warehouse, MODELS, model, upstream_versions, bounds) is None
    ) == (event != "nothing")


@pytest.mark.parametrize("combine", [upsert, upsert_keeping_known])
def test_large_upsert_does_not_shuffle_unchanged_or_inserted_rows(
    spark, set_conf, monkeypatch, combine
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_WORD_LIMIT", 5)
    target_df = spark.range(20_000).selectExpr(
        "id", "sha2(string(id), 256) AS payload", "1 AS stamp"
    )
    changes_df = spark.range(19_990, 40_000).selectExpr(
        "id", "sha2(string(-id), 256) AS payload", "2 AS stamp"
    )

    def upsert_and_verify():
        summary_df = combine(target_df, changes_df, ["id"]).selectExpr(
            "count(1)", "sum(stamp)", "min(length(payload))"
        )
        assert_rows(summary_df, [(40_000, 60_010, 64)])

    assert measure_shuffle_bytes(spark, upsert_and_verify) < 100_000
