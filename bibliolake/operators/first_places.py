"""Deduplicate by id, keeping the first record, without shuffling the full records.

Only ids and positions are shuffled to find each id's first occurrence. Those positions are then
encoded as a bitmap with one bit per line, which filters the records in their existing partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from bibliolake.operators.versions import drop_blank_ids
from bibliolake.runtime.scratch import stage_with_count

# Broadcast limit in 64-bit bitmap words (about 100 MB). Larger bitmaps use a shuffle join.
MAX_BROADCAST_WORDS = 1 << 21

_WORD = "shiftright(line_no, 6)"
_BIT = "int(line_no & 63)"


def get_first_unseen_records(
    records_df: DataFrame, seen_ids_df: DataFrame | None = None
) -> DataFrame:
    """Return the first record for each non-blank id that is not in ``seen_ids_df``.

    Records are ordered by ``shard`` and ``line_no``, which together must be unique. ``records_df`` is
    scanned twice, first for only those columns and ``id``, so it should be a materialised table.
    """
    first_positions_df = (
        drop_blank_ids(records_df)
        .groupBy("id")
        .agg(expr("min(struct(shard, line_no)) AS place"))
    )
    if seen_ids_df is not None:
        first_positions_df = first_positions_df.join(seen_ids_df, "id", "left_anti")
    bitmap_df, n_words = stage_with_count(
        first_positions_df.select("place.*")
        .groupBy(expr("shard AS marked_shard"), expr(f"{_WORD} AS marked_word"))
        .agg(expr(f"bit_or(shiftleft(1L, {_BIT})) AS marks"))
    )
    join_condition = (
        f"shard = marked_shard AND {_WORD} = marked_word AND bit_get(marks, {_BIT}) = 1"
    )
    bitmap_df = broadcast(bitmap_df) if n_words <= MAX_BROADCAST_WORDS else bitmap_df
    return records_df.join(bitmap_df, expr(join_condition), "left_semi")
