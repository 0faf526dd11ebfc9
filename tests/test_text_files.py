"""Tests for when gzip files are read without a shuffle."""

from bibliolake.runtime import frames
from bibliolake.runtime.storage import Storage
from bibliolake.sources import text_files
from tests.support.builders import write_files
from tests.support.scale import measure_shuffle


def test_skips_shuffle_when_files_saturate_all_cores(spark, tmp_path, monkeypatch):
    n_files = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(text_files, "OVERSIZED_BYTES", 1)
    monkeypatch.setattr(frames, "shuffle_partitions", lambda _spark: 4 * n_files)
    input_dir = write_files(
        tmp_path, {f"{n}.gz": ["one", "two"] for n in range(n_files)}
    )
    labels = {
        file: (file.name,) for file in Storage(spark, input_dir).entries(input_dir)
    }
    lines_df = text_files.read_text_files(spark, labels, "name string")
    assert measure_shuffle(lines_df) == 0 and lines_df.count() == 2 * n_files
