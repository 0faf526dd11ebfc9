"""Deduplicate records by id.

Deduplication uses an aggregate rather than a window: partial aggregation keeps one candidate per id
in each task before the shuffle, so even an id with millions of duplicates sends only one row per
input partition to its reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from bibliolake.functions.conversion import to_timestamp
from bibliolake.functions.text import struct_of
from bibliolake.model.entities import Entity, KeepPolicy

FILE_ORDER = "struct(file_path, line_no)"

# Sorts an id's records from oldest to latest: by update time, nulls first, then in file order.
REVISION = struct_of(
    {
        "updated_date": to_timestamp("updated_date"),
        "file_path": "file_path",
        "line_no": "line_no",
    }
)

# Number of 64-bit words in the bitmap of duplicate id hashes. This caps the broadcast size.
_BITMAP_WORDS = 1 << 20


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func: str, order_by: str
) -> DataFrame:
    value_columns = ", ".join(name for name in df.columns if name not in keys)
    deduplicated = df.groupBy(*keys).agg(
        expr(f"{agg_func}(struct({value_columns}), {order_by}) AS chosen")
    )
    return deduplicated.selectExpr(*keys, "chosen.*")


def min_row_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the smallest value of the SQL expression ``order_by`` for each key."""
    return _deduplicate_by_key(df, keys, "min_by", order_by)


def max_row_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the largest value of the SQL expression ``order_by`` for each key."""
    return _deduplicate_by_key(df, keys, "max_by", order_by)


def drop_blank_ids(records: DataFrame) -> DataFrame:
    """Drop records whose id is null or empty."""
    return records.where("id != ''")


def get_first_records(records: DataFrame) -> DataFrame:
    """Return the first record in file order for each id, regardless of update time."""
    return min_row_per_key(drop_blank_ids(records), ["id"], FILE_ORDER)


def get_latest_records(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``id``, ``revision`` and the SQL expressions ``columns`` for each id's latest record.

    The expressions are evaluated before the shuffle, so only their results are shuffled.
    """
    return max_row_per_key(_select_with_revision(records, columns), ["id"], "revision")


def get_latest_stored_records(records: DataFrame, *columns: str) -> DataFrame:
    """Like `get_latest_records`, but for a stored table of wide records with mostly unique ids.

    Records with a unique id skip the shuffle. Only records with duplicate ids are shuffled and
    compared, along with a few false positives whose hash maps to the same bit of the bitmap.
    """
    word_index = f"pmod(shiftright(id_hash, 6), {_BITMAP_WORDS})"
    bit_index = "int(id_hash & 63)"
    revisions = _select_with_revision(records, columns).selectExpr(
        "*", "xxhash64(id) AS id_hash"
    )
    bitmap = broadcast(
        revisions.groupBy("id_hash")
        .count()
        .where("count > 1")
        .groupBy(expr(f"{word_index} AS marked_word"))
        .agg(expr(f"bit_or(shiftleft(1L, {bit_index})) AS marks"))
    )
    in_bitmap = expr(f"{word_index} = marked_word AND bit_get(marks, {bit_index}) = 1")
    unique_records, possible_duplicates = (
        revisions.join(bitmap, in_bitmap, how).drop("id_hash")
        for how in ("left_anti", "left_semi")
    )
    return unique_records.unionByName(
        max_row_per_key(possible_duplicates, ["id"], "revision")
    )


def _select_with_revision(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    return drop_blank_ids(records).selectExpr("id", f"{REVISION} AS revision", *columns)


def kept_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Apply the entity's keep policy. Dropping a record also drops its child rows."""
    if entity.keep is KeepPolicy.FIRST:
        return get_first_records(records)
    return drop_blank_ids(records) if entity.keep is KeepPolicy.IDENTIFIED else records
