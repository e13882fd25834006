"""Detect hourly loads whose volume or error counts deviate from their feed's recent baseline."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_trunc,
    expr,
    lead,
    lit,
    timestamp_diff,
    to_date,
)

from seatlake.functions.parsing import is_unparseable
from seatlake.functions.times import explode_following_days, timestamp_literal
from seatlake.operators.incremental import get_high_water_mark
from seatlake.operators.joins import union_all
from seatlake.session import materialize
from seatlake.sources.raw import FEEDS, ORDER, Feed, RawTables, read_input, read_raw

BASELINE_DAYS = 14
MIN_BASELINE_LOADS = 12
# Volume varies by time of day, so each load is compared with loads from the same six-hour period.
PERIOD_HOURS = 6

# Thousands of loads are scored, so the threshold is high to limit false positives.
ALERT_THRESHOLD = 4.5

ERROR_METRICS = ("unreadable", "incomplete")

# The square root of a Poisson count has a standard deviation of about 1/2, regardless of its mean.
POISSON_SQRT_STDDEV = 0.5
# The interquartile range of a normal distribution, in standard deviations.
IQR_TO_STDDEV_RATIO = 1.349
# Expected relative drift in error rates, which outweighs sampling noise in large loads.
RATE_DRIFT = 0.1


def hourly_load_metrics(raw: RawTables, feeds: Mapping[str, Feed] = FEEDS) -> DataFrame:
    """Count total rows and rows with unparseable or missing values, per feed and load hour."""

    def flag_invalid_rows(table: str, feed: Feed) -> DataFrame:
        has_parse_error = reduce(
            or_, [is_unparseable(name, parser) for name, parser in feed.readers.items()]
        )
        return raw[table].select(
            lit(table).alias("table_name"),
            date_trunc("hour", "loaded_at").alias("load_hour"),
            has_parse_error.alias("unreadable"),
            expr(
                " OR ".join(f"coalesce(trim({name}), '') = ''" for name in feed.columns)
            ).alias("incomplete"),
        )

    error_counts = [count_if(name).alias(f"{name}_rows") for name in ERROR_METRICS]
    grouped = union_all(map(flag_invalid_rows, feeds, feeds.values())).groupBy(
        "table_name", "load_hour"
    )
    return grouped.agg(expr("count(1) AS row_count"), *error_counts)


def fill_missing_hours(
    metrics_df: DataFrame, until: datetime | None = None
) -> DataFrame:
    """Add a zero-count row for each hour a feed sent no data, with the gap length in `silent_hours`.

    Each feed is filled from its first load through `until`, which defaults to the latest load of any feed.
    """
    last_hour = date_trunc(
        "hour", timestamp_literal(until or get_high_water_mark(metrics_df, "load_hour"))
    )
    one_hour = expr("INTERVAL 1 HOUR")
    next_load_hour = coalesce(
        lead("load_hour").over(Window.partitionBy("table_name").orderBy("load_hour")),
        last_hour + one_hour,
    )
    gaps_df = metrics_df.withColumn(
        "silent_hours", timestamp_diff("HOUR", "load_hour", next_load_hour) - 1
    )
    missing_df = (
        gaps_df.filter("silent_hours > 0")
        .withColumn("step", expr("explode(sequence(1, silent_hours))"))
        .selectExpr(
            "table_name",
            "timestampadd(HOUR, step, load_hour) AS load_hour",
            "silent_hours",
        )
    )
    return union_all([metrics_df, missing_df]).fillna(
        0, ["row_count", "silent_hours", *[f"{name}_rows" for name in ERROR_METRICS]]
    )


def _gap_score_sql() -> str:
    """Return SQL that scores how unlikely a gap is, allowing for uncertainty in the feed's empty-hour rate.

    Given e empty hours out of N, the probability of n more is the product of (e + i) / (N + i) for i < n.
    """

    def log_product(start: str) -> str:
        return f"(({start} + silent_hours) * ln({start} + silent_hours) - ({start}) * ln({start}))"

    return f"sqrt(2 * ({log_product('past_loads + 1')} - {log_product('empty_loads + 0.5D')}))"


def score_loads(
    metrics_df: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    until: datetime | None = None,
) -> DataFrame:
    """Compute z-scores for `hourly_load_metrics`, including empty hours, against each feed's trailing baseline.

    Counts are square-root transformed, and the volume baseline uses quartiles so it is robust to
    outliers. Gaps are scored by how rarely the feed has had an empty hour, so outages are eventually
    detected even in low-volume feeds. Scores are null until a feed has enough history. `anomaly` lists
    the anomaly types detected.
    """
    hourly_df = fill_missing_hours(metrics_df, until)
    bucketed_df = hourly_df.withColumn(
        "period", expr(f"hour(load_hour) DIV {PERIOD_HOURS}")
    )
    baselines_df = (
        bucketed_df.withColumn(
            "day",
            explode_following_days(date_add(to_date("load_hour"), 1), BASELINE_DAYS),
        )
        .groupBy("table_name", "day", "period")
        .agg(
            expr("count(1) AS past_loads"),
            expr("count_if(row_count = 0) AS empty_loads"),
            expr("percentile(sqrt(row_count), array(0.25, 0.5, 0.75)) AS quartiles"),
            *[
                expr(f"try_divide(sum({name}_rows), sum(row_count)) AS {name}_rate")
                for name in ERROR_METRICS
            ],
        )
        .filter(col("past_loads") >= MIN_BASELINE_LOADS)
    )
    robust_stddev = f"greatest((quartiles[2] - quartiles[0]) / {IQR_TO_STDDEV_RATIO}, {POISSON_SQRT_STDDEV})"
    error_scores = [
        f"(sqrt({name}_rows + 1) - sqrt({name}_rate * row_count + 1))"
        f" / greatest(sqrt({name}_rate * row_count) * {RATE_DRIFT} / 2, {POISSON_SQRT_STDDEV}) AS {name}_score"
        for name in ERROR_METRICS
    ]
    anomaly_rules = {
        "surge": f"volume_score > {threshold}",
        "slump": f"row_count > 0 AND volume_score < -{threshold}",
        "outage": f"row_count = 0 AND greatest(-volume_score, silence_score) > {threshold}",
        **{name: f"{name}_score > {threshold}" for name in ERROR_METRICS},
    }
    labels_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in anomaly_rules.items()
    )
    return (
        bucketed_df.withColumn("day", to_date("load_hour"))
        .join(baselines_df, ["table_name", "day", "period"], "left")
        .selectExpr(
            *hourly_df.columns,
            "pow(quartiles[1], 2) AS usual_rows",
            f"(sqrt(row_count) - quartiles[1]) / {robust_stddev} AS volume_score",
            f"{_gap_score_sql()} AS silence_score",
            *error_scores,
        )
        .withColumn("anomaly", expr(f"nullif(concat_ws(',', {labels_sql}), '')"))
    )


def detect_load_anomalies(
    spark: SparkSession, data_dir: str, until: datetime | None = None
) -> DataFrame:
    """Score every hour of every raw feed and label any anomalies.

    Pass `until` to detect an ongoing outage that affects all feeds at once.
    """
    return score_loads(
        materialize(hourly_load_metrics(read_raw(spark, data_dir))), until=until
    )


def detect_partner_anomalies(
    spark: SparkSession, data_dir: str, until: datetime | None = None
) -> DataFrame:
    """Apply the same hourly anomaly scoring to the sales partner's order feed, which no model reads."""
    partner_raw = RawTables(
        lambda name: read_input(spark, data_dir, name, ORDER.schema)
    )
    return score_loads(
        materialize(hourly_load_metrics(partner_raw, {"partner_orders": ORDER})),
        until=until,
    )
