"""Count all frequent phrases in a corpus exactly, by sorting suffixes that share leading words.

1. A first pass counts every word and samples phrases to detect *hot* (heavily skewed) ones.
2. Each word position starts a suffix of bounded length, truncated at punctuation or before a word
   known to be infrequent. Duplicate suffixes within a slice are merged into one weighted suffix.
3. Suffixes are bucketed by their first two words, which co-locates all occurrences of a phrase.
4. Each bucket is sorted by `multikey_sort`, which counts the frequent phrases and prunes the rest.

To avoid bucket skew, suffixes that start with a hot phrase are partitioned by one more word,
repeatedly if needed. The hot phrase's own count is aggregated from per-slice partial counts.

Only bounded-size tables are broadcast: a bitset of frequent words, a `WordCodec` for the most
common words, and the hashes of the hottest phrases. Hashes determine where a suffix is routed, but
are never used to test suffixes for equality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, xxhash64

from bibliolake.llm.arrays import (
    to_binary_array,
    to_list_array,
    slice_by_size,
    flatten_bytes,
    lengths_to_offsets,
    find_run_starts,
    find_runs,
    concat_ranges,
)
from bibliolake.llm.multikey_sort import find_frequent_prefixes
from bibliolake.llm.shorthand import WordCodec, split_word_codes
from bibliolake.llm.words import build_translation_table
from bibliolake.llm.workers import ship_library
from bibliolake.runtime.frames import get_target_parallelism
from bibliolake.runtime.scratch import stage, stage_measured

# Phrases never span these characters.
_SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_NORMALIZATION_TABLE = build_translation_table(b"\t").translate(
    bytes.maketrans(_SEGMENT_DELIMITERS, b"\n" * len(_SEGMENT_DELIMITERS))
)

# Target bucket size. Sorting the suffixes of this many words takes about 100 MB.
WORDS_PER_BUCKET = 1 << 20

# Sampling never affects the counts. A phrase is hot if it would fill a quarter of a bucket.
_SAMPLED_SHARE = 1 / 512
_LEAST_SAMPLED = 4
_HOT_SHARE = 0.25

# A hot phrase must also make up at least 1/N of the sample, which caps the hashes at 32 MB.
_MAX_HOT_PHRASES = 1 << 22

# 8 MB. False positives grow as the bitset fills, which costs time but does not affect the counts.
_WORD_FILTER_BITS = 1 << 26

# Minimum frequency (1/N) and maximum byte length for a word to get a short code: 32 MB at most.
_SHORTENED_WORDS, _SHORTENED_BYTES = 1 << 20, 32

_SPARK_HASH_SEED = 42
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PHRASE_STATS_SCHEMA = "lang string, phrase string, sampled bigint, count bigint"
_BUCKET_KEYS = ["lang", "n_leading", "is_hot", "bucket"]
_BLOCK_SCHEMA = (
    "lang string, n_leading bigint, is_hot boolean, bucket int,"
    " words binary, lengths binary, weights binary"
)
_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "phrase": pa.string(), "count": pa.int64()}
)


@dataclass(frozen=True)
class PhraseCounts:
    """Materialized counts (``lang``, ``phrase``, ``count``) and word totals (``lang``, ``n``)."""

    words: DataFrame
    phrases: DataFrame
    totals: DataFrame


def count_phrases(texts: DataFrame, min_count: int, max_words: int) -> PhraseCounts:
    """Count words and phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    ``texts`` must have non-null ``lang`` and ``text`` columns. It is scanned twice.
    """
    if min_count < 1 or not 2 <= max_words <= 255:
        raise ValueError("min_count must be positive, and max_words from 2 to 255")
    spark = texts.sparkSession
    ship_library(spark)
    stats_df, sample_metrics = stage_measured(
        texts.mapInArrow(
            lambda batches: _collect_phrase_stats(batches, max_words),
            _PHRASE_STATS_SCHEMA,
        )
        .groupBy("lang", "phrase", "sampled")
        .agg(F.sum("count").alias("count")),
        n="coalesce(sum(nvl2(sampled, count, 0)), 0)",
    )
    words = stats_df.where("phrase IS NOT NULL").drop("sampled")
    totals, word_metrics = stage_measured(
        words.groupBy("lang").agg(F.sum("count").alias("n")),
        largest="coalesce(max(n), 0)",
        total="coalesce(sum(n), 0)",
    )
    words = words.where(col("count") >= min_count)
    n_tasks = get_target_parallelism(spark)
    n_buckets = n_tasks * (word_metrics["largest"] // (n_tasks * WORDS_PER_BUCKET) + 1)
    hot_hashes = _find_hot_phrases(
        stats_df, sample_metrics["n"], _HOT_SHARE * word_metrics["largest"] / n_buckets
    )
    partitioner = spark.sparkContext.broadcast(
        SuffixPartitioner(
            _build_word_bitset(words),
            _build_word_codec(words, word_metrics["total"]),
            hot_hashes,
            n_buckets,
            max_words,
        )
    )

    def count_bucket(blocks):
        return _count_bucket(blocks, partitioner.value.shorthand, min_count)

    phrases = (
        texts.mapInArrow(
            lambda batches: partitioner.value.route(batches), _BLOCK_SCHEMA
        )
        .repartitionById(n_tasks, "bucket")
        .groupBy(*_BUCKET_KEYS)
        .applyInArrow(count_bucket, words.schema)
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= min_count)
    )
    return PhraseCounts(words, stage(phrases), totals)


def _find_hot_phrases(
    stats_df: DataFrame, n_sampled: int, min_hot_count: float
) -> np.ndarray:
    threshold = max(
        min_hot_count * _SAMPLED_SHARE, _LEAST_SAMPLED, n_sampled / _MAX_HOT_PHRASES
    )
    hashes = (
        stats_df.where(f"sampled IS NOT NULL AND count >= {threshold}")
        .select("sampled")
        .toArrow()
    )
    return np.sort(hashes["sampled"].to_numpy().view(np.uint64))


def _build_word_codec(words: DataFrame, n_words: int) -> WordCodec:
    top_words = (
        words.where(col("count") >= n_words / _SHORTENED_WORDS)
        .where(octet_length("phrase") <= _SHORTENED_BYTES)
        .groupBy("phrase", xxhash64("phrase").alias("hash"))
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    return WordCodec(top_words["phrase"], top_words["hash"].to_numpy().view(np.uint64))


def _build_word_bitset(words: DataFrame) -> np.ndarray:
    sparse_bits = (
        words.selectExpr(f"pmod(xxhash64(phrase), {_WORD_FILTER_BITS}) AS bit")
        .groupBy(expr("bit DIV 64 AS place"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bits = np.zeros(_WORD_FILTER_BITS // 64, np.int64)
    bits[sparse_bits["place"].to_numpy()] = sparse_bits["bits"].to_numpy()
    return bits.view(np.uint64)


class _TokenizedSlice:
    """Concatenated words of a slice of same-language texts, encoded as indices into ``spellings``."""

    def __init__(self, lang: str, texts: pa.Array):
        data, offsets = flatten_bytes(texts)
        data = np.insert(data, offsets[1:], ord("\n"))
        data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
        is_segment_end = data == ord("\n")
        boundaries = np.flatnonzero(
            np.diff(is_segment_end | (data == ord(" ")), prepend=True)
        )
        words_and_gaps = to_binary_array(data, np.append(boundaries, len(data)))
        encoded = words_and_gaps.take(
            np.arange(0, len(boundaries), 2)
        ).dictionary_encode()
        self.lang = lang
        self.spellings = encoded.dictionary
        self.codes = np.asarray(encoded.indices)
        self._pieces = np.searchsorted(np.flatnonzero(is_segment_end), boundaries[::2])
        vocabulary = self.spellings.to_numpy(zero_copy_only=False)
        hashes = (xxhash.xxh64_intdigest(word, _SPARK_HASH_SEED) for word in vocabulary)
        self.hashes = np.fromiter(hashes, np.uint64, len(vocabulary))

    def reach(self, vocabulary_mask: np.ndarray) -> np.ndarray:
        """Count the consecutive words in the mask from each position, within the same segment."""
        is_included = vocabulary_mask[self.codes]
        starts, lengths = find_runs(2 * self._pieces + is_included)
        return (
            np.repeat(starts + lengths, lengths) - np.arange(len(is_included))
        ) * is_included

    def extended(self, hashes: np.ndarray | int, places: np.ndarray) -> np.ndarray:
        """Return the phrase hashes after appending the words at positions ``places``."""
        mixed = (self.hashes[self.codes[places]] + hashes) * _HASH_MULTIPLIER
        return mixed ^ mixed >> np.uint64(32)

    def begun(self, places: np.ndarray) -> np.ndarray:
        """Return the hashes of the one-word phrases at positions ``places``, seeded by language."""
        return self.extended(xxhash.xxh64_intdigest(self.lang.encode()), places)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[_TokenizedSlice]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        codes = np.asarray(languages.indices)
        order = np.argsort(codes, kind="stable")
        for lang, start, size in zip(
            languages.dictionary.to_pylist(), *find_runs(codes[order])
        ):
            texts = batch["text"].take(order[start : start + size])
            for rows in slice_by_size(texts):
                yield _TokenizedSlice(lang, texts[rows])
        pa.default_memory_pool().release_unused()


def _collect_phrase_stats(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's word counts and the counts of phrase hashes at sampled positions."""
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for text in _slices(batches):
        suffix_lengths = text.reach(np.ones(len(text.spellings), bool))
        positions = np.flatnonzero(rng.random(len(suffix_lengths)) < _SAMPLED_SHARE)
        hashes, sampled_hashes = text.begun(positions), []
        for n_words in range(2, max_words + 1):
            is_long_enough = suffix_lengths[positions] >= n_words
            positions = positions[is_long_enough]
            sampled_hashes.append(
                hashes := text.extended(hashes[is_long_enough], positions + n_words - 1)
            )
        hashes, sample_counts = np.unique(
            np.concatenate(sampled_hashes), return_counts=True
        )
        vocabulary = text.spellings.cast(pa.string())
        for phrases, phrase_hashes, counts in (
            (
                vocabulary,
                pa.nulls(len(vocabulary), pa.int64()),
                np.bincount(text.codes),
            ),
            (pa.nulls(len(hashes), pa.string()), hashes.view(np.int64), sample_counts),
        ):
            langs = pa.repeat(text.lang, len(counts))
            yield pa.record_batch(
                {
                    "lang": langs,
                    "phrase": phrases,
                    "sampled": phrase_hashes,
                    "count": counts,
                }
            )


@dataclass(frozen=True)
class SuffixPartitioner:
    """Partitions texts into blocks, each holding one slice's weighted suffixes for one bucket."""

    word_bits: np.ndarray
    shorthand: WordCodec
    hot_phrases: np.ndarray
    n_buckets: int
    max_words: int

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId()
        for text in _slices(batches):
            bit = text.hashes % _WORD_FILTER_BITS
            may_be_frequent = (self.word_bits[bit // 64] >> bit % 64 & 1).astype(bool)
            suffix_lengths = np.minimum(text.reach(may_be_frequent), self.max_words)
            encoded_words = self.shorthand.shortened(text.spellings, text.hashes)
            build_blocks = partial(self._blocks, text, encoded_words)
            positions = np.arange(len(suffix_lengths))
            prefix_hashes = text.begun(positions)
            for n_leading in range(2, self.max_words + 1):
                is_long_enough = suffix_lengths[positions] >= n_leading
                positions = positions[is_long_enough]
                prefix_hashes = text.extended(
                    prefix_hashes[is_long_enough], positions + n_leading - 1
                )
                is_hot = self._is_hot(prefix_hashes)
                if len(cold_positions := positions[~is_hot]):
                    yield build_blocks(
                        n_leading,
                        False,
                        cold_positions,
                        suffix_lengths[cold_positions],
                        prefix_hashes[~is_hot],
                    )
                positions = positions[is_hot]
                prefix_hashes = prefix_hashes[is_hot]
                if len(positions):
                    lengths = np.full(len(positions), n_leading)
                    yield build_blocks(
                        n_leading, True, positions, lengths, prefix_hashes + salt
                    )

    def _is_hot(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hot_phrases):
            return np.zeros(len(hashes), bool)
        indices = np.searchsorted(self.hot_phrases, hashes)
        return self.hot_phrases.take(indices, mode="clip") == hashes

    def _blocks(
        self,
        text: _TokenizedSlice,
        encoded_words: pa.Array,
        n_leading: int,
        is_hot: bool,
        places: np.ndarray,
        lengths: np.ndarray,
        partition_keys: np.ndarray,
    ) -> pa.RecordBatch:
        unique_indices, weights = _deduplicate_suffixes(text.codes, places, lengths)
        buckets = (partition_keys[unique_indices] % self.n_buckets).astype(np.int32)
        order = np.argsort(buckets)
        unique_indices = unique_indices[order]
        weights = weights[order]
        buckets = buckets[order]
        places = places[unique_indices]
        lengths = lengths[unique_indices]
        bounds = np.append(find_run_starts(buckets), len(buckets))
        words, offsets = flatten_bytes(
            encoded_words.take(text.codes[concat_ranges(places, lengths)])
        )
        return pa.record_batch(
            {
                "lang": pa.repeat(text.lang, len(bounds) - 1),
                "n_leading": pa.repeat(n_leading, len(bounds) - 1),
                "is_hot": pa.repeat(is_hot, len(bounds) - 1),
                "bucket": buckets[bounds[:-1]],
                "words": _pack_binary(
                    words, offsets[lengths_to_offsets(lengths)[bounds]]
                ),
                "lengths": _pack_binary(lengths.astype(np.uint8), bounds),
                "weights": _pack_binary(weights.astype("<u4"), bounds),
            }
        )


def _deduplicate_suffixes(
    codes: np.ndarray, places: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an index into ``places`` and an occurrence count for each distinct suffix."""
    packed_suffixes = _pack_binary(
        codes[concat_ranges(places, lengths)], lengths_to_offsets(lengths)
    )
    suffix_ids = np.asarray(packed_suffixes.dictionary_encode().indices)
    weights = np.bincount(suffix_ids)
    unique_indices = np.empty(len(weights), np.int64)
    unique_indices[suffix_ids] = np.arange(len(suffix_ids))
    return unique_indices, weights


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(values, offsets * values.itemsize).cast(pa.binary())


def _count_bucket(blocks: pa.Table, codec: WordCodec, min_count: int) -> pa.Table:
    """Count the frequent phrases in one bucket, or return partial counts for a hot bucket."""
    lang, n_leading, is_hot, _ = (blocks[name][0].as_py() for name in _BUCKET_KEYS)
    lengths, weights = (
        flatten_bytes(blocks[name].combine_chunks())[0].view(dtype)
        for name, dtype in (("lengths", np.uint8), ("weights", "<u4"))
    )
    words = split_word_codes(blocks["words"].combine_chunks())
    symbols = np.asarray(words.dictionary_encode().indices)
    starts = lengths_to_offsets(lengths)[:-1]
    result_batches = []
    threshold = 1 if is_hot else min_count
    for n_words, phrase_starts, counts in find_frequent_prefixes(
        symbols, starts, lengths, weights, threshold
    ):
        if n_words >= n_leading:
            sizes = np.full(len(phrase_starts), n_words)
            decoded_words = codec.spelt(
                words.take(concat_ranges(phrase_starts, sizes))
            ).cast(pa.string())
            phrases = pc.binary_join(
                to_list_array(decoded_words, lengths_to_offsets(sizes)), " "
            )
            columns = [pa.repeat(lang, len(counts)), phrases, counts]
            result_batches.append(pa.record_batch(columns, schema=_COUNTS_SCHEMA))
    return pa.Table.from_batches(result_batches, _COUNTS_SCHEMA)
