"""Generic operators, tested against handwritten rows and brute-force reference implementations."""

from datetime import timedelta
from decimal import Decimal
from functools import cache
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql.functions import collect_list, lit, sort_array
from pyspark.sql.types import StructType

from seatlake.functions.times import EPOCH
from seatlake.operators import (
    compare,
    graph,
    intervals,
    ordered,
    records,
    schema,
    similarity,
)
from seatlake.operators.incremental import (
    TimeBounds,
    LoadWindow,
    upsert,
    upsert_keeping_known,
    within,
)
from seatlake.operators.joins import lookup
from tests.support import assert_rows, parse_timestamp, rows_of

JAN, FEB, MAR, APR = (parse_timestamp(f"2025-0{month}-01") for month in range(1, 5))


class TestLoadWindow:
    def test_lookback_is_relative_to_high_water_mark(self):
        assert LoadWindow(timedelta(days=31)).bounds(FEB) == TimeBounds(JAN)

    def test_loads_from_epoch_without_high_water_mark(self):
        assert LoadWindow(timedelta(days=3)).bounds(None) == TimeBounds(EPOCH)

    def test_backfill_requires_start_and_end(self):
        assert LoadWindow(timedelta(0), JAN, FEB).bounds(APR) == TimeBounds(JAN, FEB)
        assert LoadWindow(timedelta(0), JAN, None).bounds(APR) == TimeBounds(APR)
        assert LoadWindow(timedelta(0), None, FEB).bounds(APR) == TimeBounds(APR)

    def test_bounds_are_half_open_and_optionally_keep_nulls(self, spark):
        timestamps = ["2024-12-31 23:59:59.999999", "2025-01-01", "2025-02-01", None]
        df = spark.createDataFrame(
            enumerate(timestamps), "id int, ts string"
        ).selectExpr("id", "timestamp(ts) AS ts")
        assert_rows(within(df, "ts", TimeBounds(JAN, FEB)).select("id"), [(1,)])
        assert_rows(
            within(df, "ts", TimeBounds(JAN), keep_nulls=True).select("id"),
            [(1,), (2,), (3,)],
        )


class TestUpsert:
    @pytest.fixture
    def stored(self, spark):
        return spark.createDataFrame(
            [(1, "a", 1), (2, "b", 1), (None, "n", 1)],
            "id int, value string, stamp int",
        )

    @pytest.fixture
    def changes(self, spark, stored):
        return spark.createDataFrame(
            [(1, None, None), (3, "c", 2), (None, "", 2)], stored.schema
        )

    def test_replaces_whole_rows_with_null_safe_key_matching(self, stored, changes):
        assert_rows(
            upsert(stored, changes, ["id"]),
            [(1, None, None), (2, "b", 1), (3, "c", 2), (None, "", 2)],
        )

    def test_null_preserves_existing_value_but_empty_string_overwrites(
        self, stored, changes
    ):
        merged_df = upsert_keeping_known(stored, changes, ["id"], overwrite=["stamp"])
        assert_rows(
            merged_df, [(1, "a", None), (2, "b", 1), (3, "c", 2), (None, "", 2)]
        )


def test_lookup_does_not_match_null_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (0,), (None,)], "id int")
    names_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "id int, name string"
    )
    assert_rows(
        lookup(df, names_df, "id"), [(1, "one"), (1, "one"), (0, None), (None, None)]
    )


def test_deduplication_orders_by_load_time_then_record_id(spark):
    df = spark.createDataFrame(
        [(1, 1, 9, "a"), (1, 2, 3, "b"), (1, 2, 4, None), (1, 2, 4, None)],
        "id int, loaded_at int, record_id int, value string",
    )
    assert_rows(records.newest(df, ["id"]), [(1, 2, 4, None)])
    assert_rows(records.oldest(df, ["id"]), [(1, 1, 9, "a")])
    assert_rows(
        records.newest_known(
            records.tag_non_null_values(df, "id", ["value"]), "id"
        ).select("value.value"),
        [("b",)],
    )


def test_enforce_schema_reorders_columns_and_rejects_mismatches(spark):
    declared_schema = StructType.fromDDL("a int, b string")
    assert schema.enforce_schema(
        spark.sql("SELECT 'x' AS b, 1 AS a"), declared_schema, "t"
    ).columns == ["a", "b"]
    with pytest.raises(
        schema.SchemaMismatchError, match="added c; dropped b; retyped a"
    ):
        schema.enforce_schema(
            spark.sql("SELECT 1L AS a, 'x' AS c"), declared_schema, "t"
        )


class TestCompare:
    @pytest.fixture
    def sides(self, spark):
        a = spark.createDataFrame(
            [(1, None, 1), (2, "x", 1), (3, None, 1), (4, "a", 1)],
            "id int, v string, stamp int",
        )
        b = spark.createDataFrame(
            [(1, None, 2), (2, "X", 2), (3, "", 2), (5, "b", 2)], a.schema
        )
        return a, b.withColumn("further", lit(0))

    def test_row_diff(self, sides):
        only_a = [(2, "x", True, False), (3, None, True, False), (4, "a", True, False)]
        only_b = [(2, "X", False, True), (3, "", False, True), (5, "b", False, True)]
        assert_rows(compare.find_differing_rows(*sides, ["stamp"]), only_a + only_b)
        assert_rows(
            compare.summarize_row_diff(*sides, ["stamp"]),
            [(True, True, 1), (True, False, 3), (False, True, 3)],
        )

    def test_key_and_column_diffs(self, sides):
        assert_rows(compare.summarize_key_diff(*sides, "id", ["stamp"]), [(1, 2, 1, 1)])
        assert_rows(
            compare.summarize_column_diff(*sides, "id"),
            [("v", 0, 1, 1, 0, 1), ("stamp", 0, 0, 0, 0, 3)],
        )


def test_descending_ranks_count_greater_values_across_blocks(spark):
    rng = Random(1)
    amounts = [
        Decimal(rng.randint(-(10**exponent), 10**exponent)) / 100
        for exponent in (1, 3, 6, 20)
        for _ in range(60)
    ]
    rows = [
        (rng.choice(["a", "a", None]), amount)
        for amount in amounts + [Decimal(0)] * 100
    ]
    expected = {
        (group, x, 1 + sum(other_group == group and y > x for other_group, y in rows))
        for group, x in rows
    }
    df = spark.createDataFrame(
        [*rows, ("a", None)], "group string, amount decimal(28, 2)"
    )
    assert_rows(ordered.compute_descending_ranks(df, ["group"], "amount"), expected)


class TestIntervals:
    @pytest.fixture
    def spans(self):
        rng = Random(2)
        starts = [rng.randint(-3000, 3000) // 4 * 4 for _ in range(400)]
        return [
            (rng.choice("aab"), n, s, s + rng.choice([1, 4, 7, 8, 9, 64]))
            for n, s in enumerate(starts)
        ]

    def test_overlaps_match_brute_force_pairwise_comparison(self, spark, spans):
        spans += [
            ("a", 1000, -(10**11), 10**11),
            ("a", 1001, 0, 4),
            ("a", 1002, 0, 4),
            ("c", 1003, 0, 4),
        ]
        expected = [
            (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
            for a, b in combinations(spans, 2)
            if a[0] == b[0] and a[2] < b[3] and b[2] < a[3]
        ]
        df = spark.createDataFrame(spans, "key string, id long, start long, end long")
        assert_rows(intervals.find_overlapping_pairs(df, "key", "id"), expected)

    def test_coverage_matches_brute_force_point_count(self, spark, spans):
        expected = []
        for key in "ab":
            key_spans = [
                range(start, end) for group, _, start, end in spans if group == key
            ]
            points = sorted(set().union(*key_spans))
            max_gap = max(curr - prev - 1 for prev, curr in zip(points, points[1:]))
            blocks = {span.start // 10 for span in key_spans}
            expected.append(
                (
                    key,
                    len(key_spans),
                    len(blocks),
                    sum(map(len, key_spans)),
                    len(points),
                    max_gap,
                )
            )
        df = spark.createDataFrame(spans, "key string, id long, start long, end long")
        assert_rows(
            intervals.compute_interval_coverage(df, ["key"], block_size=10), expected
        )


def test_connected_components_of_long_chain_star_and_ring(spark):
    chain = Random(3).sample(range(300), 300)
    star = [(1000, spoke) for spoke in range(1001, 1200)]
    ring = [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), *star, *ring, (5000, 5000), (None, 1)],
        "a long, b long",
    )
    components_df = (
        graph.connected_components(edges_df)
        .groupBy("component")
        .agg(sort_array(collect_list("node")))
    )
    assert sorted(nodes for _, nodes in rows_of(components_df)) == [
        [-3, -2, -1],
        list(range(300)),
        list(range(1000, 1200)),
    ]


def test_shortest_paths_match_floyd_warshall(spark):
    rng = Random(4)
    nodes = range(16)
    unreachable = (float("inf"),) * 2
    edges = [
        (rng.choice(nodes), rng.choice(nodes), rng.choice([1, 2, 50]))
        for _ in range(40)
    ]
    distances = {(a, b): (1, cost) for a, b, cost in sorted(edges, reverse=True)}
    for via, a, b in product(nodes, repeat=3):
        candidate = map(
            sum,
            zip(
                distances.get((a, via), unreachable),
                distances.get((via, b), unreachable),
            ),
        )
        distances[a, b] = tuple(map(min, distances.get((a, b), unreachable), candidate))
    expected = [
        (a, b, *metrics)
        for (a, b), metrics in distances.items()
        if a != b and metrics != unreachable
    ]
    df = spark.createDataFrame(edges, "source int, target int, cost long")
    assert_rows(graph.shortest_paths(df), expected)


@cache
def edits(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.mark.parametrize("limit", [0, 1, 3])
def test_edit_distance_join_finds_all_pairs_within_limit(spark, limit):
    rng = Random(5)
    words = {
        (rng.choice("xy"), "".join(rng.choices("abé😀", k=rng.randrange(11))))
        for _ in range(200)
    }
    pairs = [
        (key, a, b, edits(a, b))
        for (key, a), (other_key, b) in product(words, words)
        if key == other_key
    ]
    left_df = spark.createDataFrame(
        [*words, ("x", None), (None, "ab")], "key string, typed string"
    )
    matches_df = similarity.join_within_edit_distance(
        left_df, left_df.toDF("key", "listed"), ["key"], "typed", "listed", limit
    )
    assert_rows(matches_df, [pair for pair in pairs if pair[3] <= limit])
