"""Tests for bitmap-backed ID sets. Names and contact data are synthetic."""

import pytest

from seatlake.models.columns import STG_CUSTOMER
from seatlake.operators.id_sets import IdSet
from seatlake.plans.erasure import erase_dormant_pii
from seatlake.sources.raw import read_raw
from seatlake.storage.table import Table
from tests.support import assert_rows, parse_timestamp, get_final_plan, write_inputs

MEMBER_IDS = [None, -(1 << 63), -65, -1, 63, 64, 64, (1 << 63) - 1]
NON_MEMBER_IDS = [-64, -2, 0, 62, 65, 1 << 57, (1 << 63) - 64]


@pytest.mark.parametrize("limit", [100, 1])
def test_id_set_is_exact_and_broadcast_only_within_limit(spark, limit):
    def create_ids_df(ids):
        return spark.createDataFrame([(value,) for value in ids], "id long").coalesce(1)

    id_set = IdSet.of(create_ids_df(MEMBER_IDS), limit)
    df = create_ids_df(MEMBER_IDS + NON_MEMBER_IDS)
    assert_rows(
        id_set.flag(df, "id", "held"),
        [(value, value in MEMBER_IDS) for value in MEMBER_IDS + NON_MEMBER_IDS],
    )
    assert_rows(
        id_set.search(df, "id", "left_anti"), [(value,) for value in NON_MEMBER_IDS]
    )
    assert ("Broadcast" in get_final_plan(id_set.search(df, "id"))) == (limit == 100)


def test_erasure_broadcasts_active_customers_as_bitmaps(
    spark, warehouse, tmp_path, monkeypatch
):
    customers = [
        (n, parse_timestamp("2025-07-01"), str(n), "Lo", None, "lo@mail.test", "1")
        for n in range(6400)
    ]
    transforms_by_table = {}
    monkeypatch.setattr(
        Table,
        "erase",
        lambda table, clean: transforms_by_table.update({table.name: clean}) or [],
    )
    erase_dormant_pii(
        warehouse,
        read_raw(spark, write_inputs(tmp_path, raw_customer=customers)),
        parse_timestamp("2025-05-01"),
    )
    staged_df = spark.createDataFrame(
        [(n, None, "Lo", "lo@mail.test", "1") for n in (6399, 6400)], STG_CUSTOMER
    )
    erased_df = transforms_by_table["staging.stg_customer"](staged_df)
    assert_rows(
        erased_df.select("customer_id", "email"), [(6399, "lo@mail.test"), (6400, None)]
    )
    assert spark.read.parquet(*erased_df.inputFiles()).count() == 100
