"""Generic DataFrame operators that know nothing about retail: keyed profiles, survivors,
context conflicts, interval overlaps and segments, checked broadcasts and global ranks."""

from tillflow.operators.intervals import asof_segments, in_segment, overlap_flags, overlap_pairs, point_segments
from tillflow.operators.joins import left_join_nullable_key
from tillflow.operators.profiles import conflicting_fields, rank_within, with_profile_stats
from tillflow.operators.ranking import global_row_number

__all__ = [
    "asof_segments", "in_segment", "overlap_flags", "overlap_pairs", "point_segments",
    "left_join_nullable_key",
    "conflicting_fields", "rank_within", "with_profile_stats", "global_row_number",
]
