"""The manifest of the files that a flat CSV export has published to its folder.

An export replaces files one at a time, so an interrupted run leaves a mix of two exports. To detect
this, one manifest entry is written before the first file is replaced, and another, with every
file's size and checksum, after the last.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from bibliolake.runtime.frames import create_literal_df
from bibliolake.runtime.journal import Journal
from bibliolake.runtime.storage import Storage
from bibliolake.sources.checksums import compute_file_checksums


class ExportManifest:
    """The export manifest of ``csv_dir``. It is empty for folders written by other tools."""

    def __init__(self, spark: SparkSession, csv_dir: str):
        self._csv_dir = csv_dir
        self._journal = Journal(spark, f"{csv_dir}/_manifest")

    def announce(self, file_names: Iterable[str]) -> None:
        """Record that the named files are about to be written."""
        self._journal.append({"is_finished": False, "files": dict.fromkeys(file_names)})

    def confirm(self, files: Mapping[str, Mapping[str, int]]) -> None:
        """Mark the export as finished and record each file's ``size`` and ``crc32``."""
        self._journal.append({"is_finished": True, "files": dict(files)})

    def files(self) -> dict[str, dict[str, int] | None]:
        """The files of the latest export by name; without details if it did not finish."""
        return (self._journal.latest() or {}).get("files", {})

    def refuse_unfinished(self) -> None:
        latest = self._journal.latest()
        if latest and not latest["is_finished"]:
            raise ValueError(
                f"the export into {self._csv_dir} did not finish; run it again"
            )


def verify_export(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Compare a flat export's folder with its manifest and return each mismatched ``file_name``.

    The ``problem`` is ``missing``, ``unlisted`` or ``altered``. Tasks checksum every file whose
    size matches the manifest, so this can also validate a copy of the folder on another store.
    """
    manifest = ExportManifest(spark, csv_dir)
    manifest.refuse_unfinished()
    if not (expected := manifest.files()):
        raise FileNotFoundError(f"{csv_dir} has no manifest of an export")
    entries = Storage(spark, csv_dir).entries(csv_dir)
    actual = {entry.name: entry for entry in entries if entry.name.endswith(".gz")}
    problems = dict.fromkeys(expected, "missing") | dict.fromkeys(actual, "unlisted")
    common_names = sorted(actual.keys() & expected.keys())
    problems |= dict.fromkeys(common_names, "altered")
    size_matches = [
        actual[name]
        for name in common_names
        if actual[name].size == expected[name]["size"]
    ]
    for file, crc32 in compute_file_checksums(spark, size_matches).items():
        if crc32 == expected[file.name]["crc32"]:
            del problems[file.name]
    return create_literal_df(
        spark, sorted(problems.items()), "file_name string, problem string"
    )
