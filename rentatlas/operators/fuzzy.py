"""An exact edit-distance join that avoids a cross join.

If a string is split into k + 1 segments, k edits leave at least one segment intact and shift it by a bounded offset.
An equi-join on segments therefore finds every pair within k edits, with few false positives. See Li, Deng, Wang
and Feng, "Pass-Join: a partition-based method for similarity joins" (VLDB 2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentatlas.operators.joins import join_side_table

_SEGMENT_JOIN_KEY = ("_length", "_piece_no", "_piece")


def edit_distance_join(
    probe_df: DataFrame,
    probe_column: str,
    target_df: DataFrame,
    target_column: str,
    max_edits: int,
) -> DataFrame:
    """Join rows whose strings are within ``max_edits`` code point edits, adding the Levenshtein distance as ``edits``.

    A pair appears once per matching segment, so callers should aggregate the result. ``target_df`` is the
    smaller side, and the two DataFrames must not share any column names.
    """
    num_segments = max_edits + 1
    target_segments_df = target_df.withColumns(
        {
            "_length": F.length(target_column),
            "_piece_no": F.explode(F.lit(list(range(num_segments)))),
        }
    ).withColumn(
        "_piece", _extract_segment(target_column, num_segments, shift=F.lit(0))
    )

    # Edits before a segment shift its position; edits after it account for the remaining length difference.
    alignments = [
        F.struct(
            F.lit(length_diff).alias("_longer"),
            F.lit(segment_index).alias("_piece_no"),
            F.lit(shift).alias("_shift"),
        )
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_index in range(num_segments)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]
    probe_segments_df = (
        probe_df.select("*", F.inline(F.array(*alignments)))
        .withColumn("_length", F.length(probe_column) - F.col("_longer"))
        .where(
            (F.col("_length") >= 0)
            & (_segment_start(F.col("_piece_no"), num_segments) + F.col("_shift") >= 0)
        )
        .withColumn(
            "_piece", _extract_segment(probe_column, num_segments, F.col("_shift"))
        )
    )
    candidates_df = join_side_table(
        probe_segments_df, target_segments_df, _SEGMENT_JOIN_KEY
    ).select(*probe_df.columns, *target_df.columns)
    return candidates_df.withColumn(
        "edits", F.levenshtein(probe_column, target_column)
    ).where(F.col("edits") <= max_edits)


def _segment_start(segment_index: Column, num_segments: int) -> Column:
    return F.floor(F.col("_length") * segment_index / num_segments).cast("int")


def _extract_segment(text_column: str, num_segments: int, shift: Column) -> Column:
    start = _segment_start(F.col("_piece_no"), num_segments)
    end = _segment_start(F.col("_piece_no") + 1, num_segments)
    return F.substr(text_column, start + shift + 1, end - start)
