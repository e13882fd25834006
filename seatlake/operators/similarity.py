"""An exact edit-distance similarity join that avoids comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein


def join_within_edit_distance(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_column: str,
    right_column: str,
    max_distance: int,
) -> DataFrame:
    """Return the distinct pairs with equal `keys` and strings within `max_distance` edits, with their `distance`.

    If the right string is split into `max_distance` + 1 segments, at least one is unchanged after
    `max_distance` edits, and its offset shifts by a bounded amount. Joining on segments therefore yields
    candidate pairs, and the distance is computed only for those (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    num_segments = max_distance + 1
    offset = f"(_size * _piece div {num_segments})"
    width = f"(_size * (_piece + 1) div {num_segments} - {offset})"
    segments_df = right.selectExpr(
        "*",
        f"length({right_column}) AS _size",
        f"explode(sequence(0, {max_distance})) AS _piece",
    )
    segments_df = segments_df.selectExpr(
        "*", f"substring({right_column}, {offset} + 1, {width}) AS _text"
    )

    # At least one unchanged segment has no more edits than segments on each side of it, which bounds its shift.
    probe_structs = ", ".join(
        f"struct({length_diff} AS _growth, {segment} AS _piece, {shift} AS _shift)"
        for length_diff in range(-max_distance, max_distance + 1)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    )
    probes_df = (
        left.selectExpr("*", f"inline(array({probe_structs}))")
        .withColumn("_size", expr(f"length({left_column}) - _growth"))
        .filter("_size >= 0")
        .selectExpr(
            "*", f"substring({left_column}, {offset} + _shift + 1, {width}) AS _text"
        )
    )
    return (
        probes_df.join(segments_df, [*keys, "_size", "_piece", "_text"])
        .drop("_size", "_piece", "_text", "_growth", "_shift")
        .withColumn("distance", levenshtein(left_column, right_column, max_distance))
        .filter("distance >= 0")
        .distinct()
    )
