"""Column helpers that work on arbitrary input schemas without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# The `prefilter_by_keys` bitset has 2 ** _FILTER_WORD_BITS 64-bit words, regardless of key count.
_FILTER_WORD_BITS = 20


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def clean_text_col(name: str) -> Column:
    """Return a string column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any with the same name."""
    struct_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(struct_col, struct)
    fields = struct_df.schema[struct_col].dataType.names
    return struct_df.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def deterministic_uniform(seed: int, *keys: Column) -> Column:
    """Hash ``seed`` and ``keys`` to a uniform value in [0, 1) that is stable across retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Keep the rows of ``df`` whose join key ``on`` is in ``keys_df``, plus some false positives.

    ``df`` is not shuffled, so this cheaply reduces the data moved by a subsequent exact join. The
    keys are broadcast as a Bloom-style bitset of at most 2 ** 20 words. With more keys than bits,
    the filter saturates and passes nearly every row, which affects performance but not correctness.
    """
    key_hash = xxhash64(column(on))
    word_index = shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    index_col = unique_column_name(df, "place")
    bits_col = unique_column_name(df, "bits")
    bitset = keys_df.groupBy(word_index.alias(index_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    is_bit_set = (word_index == col(index_col)) & (
        col(bits_col).bitwiseAND(bit_mask) != 0
    )
    return df.join(broadcast(bitset), is_bit_set, "left_semi")
