"""WARC bundle round-trip tests using bibliolake and plain Zstandard. All pages are synthetic."""

import hashlib
import io
import shutil
import struct
from datetime import datetime, timezone

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from bibliolake.definitions import load_definition
from bibliolake.llm import warc
from bibliolake.llm.queries import archived_pages
from bibliolake.llm.seekable_zstd import (
    CorruptBundleError,
    SeekableReader,
    SeekableWriter,
)
from bibliolake.llm.warc import (
    fetch_pages,
    fetch_records,
    resolve_revisits,
    scan_bundles,
    write_warc,
)
from bibliolake.llm.warc_recovery import rebuild_index, find_unreadable_records
from bibliolake.runtime.frames import create_literal_df
from bibliolake.runtime.scratch import stage
from bibliolake.runtime.storage import Storage
from tests.llm.support import EDGE_CASE_TEXTS, random_words, add_conflicting_columns
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
)
from tests.support.scale import largest_task_share

FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"


def make_pages_df(spark, rows):
    return create_literal_df(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(2)


def make_pages_from_texts(spark, texts):
    return make_pages_df(
        spark, [(n, f"https://site.example/{n}", text) for n, text in enumerate(texts)]
    )


def build_warc_bundle(*records: bytes) -> tuple[bytes, list]:
    stream = io.BytesIO()
    writer = SeekableWriter(stream, frame_bytes=10)
    positions = list(map(writer.add, records))
    writer.finish()
    return stream.getvalue(), positions


def decompress_zstd(content: bytes) -> bytes:
    return (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )


def test_frames_contain_whole_records_and_are_listed_in_seek_table():
    content, positions = build_warc_bundle(b"aaaa", b"bbbb", b"c" * 30, b"d")
    assert positions == [(0, 0), (0, 4), (1, 0), (2, 0)]
    assert content[-9:] == struct.pack("<IBI", 3, 0x80, 0x8F92EAB1)
    assert content[-53:-45] == struct.pack("<II", 0x184D2A5E, 45)
    assert SeekableReader(pa.BufferReader(content)).frame(1) == b"c" * 30
    assert decompress_zstd(content) == b"aaaabbbb" + b"c" * 30 + b"d"


def test_rejects_truncated_and_corrupt_bundles():
    content, _ = build_warc_bundle(b"some text")
    for corrupted in (
        b"",
        content[:-1],
        content[1:],
        content.replace(b"some", b"same"),
    ):
        with pytest.raises(CorruptBundleError):
            SeekableReader(pa.BufferReader(corrupted)).frame(0)


def test_records_conform_to_warc_spec(spark, tmp_path):
    warc_date = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    html = "é" * 500
    index_df = write_warc(
        make_pages_from_texts(spark, [html] * 2), str(tmp_path), warc_date
    )
    text = "".join(
        decompress_zstd(path.read_bytes()).decode()
        for path in tmp_path.glob("bundles/*")
    )
    response, revisit = sorted(text.split("WARC/1.1\r\n")[1:])
    for record, payload in ((response, html), (revisit, "")):
        header, block = record.removesuffix("\r\n\r\n").split("\r\n\r\n", 1)
        assert header.endswith(f"\r\nContent-Length: {len(block.encode())}")
        assert "\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n" in header
        assert block.startswith("HTTP/1.1 200") and block.endswith(
            f": 1000\r\n\r\n{payload}"
        )
    response_id = index_df.where("page_id = 1").first().record_id
    assert response.startswith(
        f"WARC-Type: response\r\nWARC-Record-ID: <{response_id}>"
    )
    assert (
        f"\r\nWARC-Refers-To: <{response_id}>\r\n" in revisit
        and "WARC-Profile" in revisit
    )


def test_edge_case_and_large_pages_round_trip_via_index_and_scan(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        FAKE_WARC_RECORD,
        "x" * 999,
        "x" * 1000,
        "long " * 900_000,
    ] * 2
    pages_df = add_conflicting_columns(make_pages_from_texts(spark, texts))
    warc_dir = str(tmp_path / "a b%20[1]")
    index_df = write_warc(pages_df, warc_dir, frame_bytes=2000, bundle_bytes=500)
    assert (
        index_df.select("bundle").distinct().count() > 2
        and index_df.where("offset > 0").count()
    )
    half, expected = len(texts) // 2, []
    for n, payload in enumerate((text or "").encode() for text in texts):
        refers_to = n + half if n < half and len(payload) >= 1000 else None
        digests = hashlib.sha1(payload).hexdigest(), hashlib.md5(payload).hexdigest()
        expected.append((n, len(payload), *digests, refers_to))
    columns = "page_id", "payload_bytes", "payload_digest", "md5(payload)", "refers_to"
    for records_df in (
        fetch_records(index_df, warc_dir),
        scan_bundles(spark, warc_dir),
    ):
        assert_rows_equal(resolve_revisits(records_df).selectExpr(*columns), expected)


def test_handles_null_and_duplicate_ids_and_unsafe_urls(spark, tmp_path):
    keys = [
        (None, None),
        (7, "a"),
        (7, "b"),
        (7, "b"),
        (1, "é \r\nWARC-Type: x"),
        (2, ""),
    ]
    index_df = write_warc(
        make_pages_df(spark, [(*key, "x" * 1000) for key in keys]), str(tmp_path)
    )
    assert_rows_equal(
        fetch_records(index_df, str(tmp_path)).select("page_id", "url", "record_type"),
        [
            *[(7, "b", "response")] * 2,
            *[(None, None, "revisit"), (7, "a", "revisit"), (2, None, "revisit")],
            (1, "%C3%A9%20%0D%0AWARC-Type:%20x", "revisit"),
        ],
    )


def test_fetching_a_record_reads_only_its_frame(spark, tmp_path):
    texts = [" ".join(random_words(n, 200)) for n in range(40)]
    index_df = write_warc(
        make_pages_from_texts(spark, texts), str(tmp_path), frame_bytes=4000
    )
    for path in tmp_path.glob("bundles/*"):
        path.write_bytes(bytes(100) + path.read_bytes()[100:])
    intact_rows = collect_sorted_rows(
        fetch_records(index_df.where("frame > 0"), str(tmp_path)), "page_id", "payload"
    )
    assert intact_rows and all(
        payload.decode() == texts[n] for n, payload in intact_rows
    )
    with pytest.raises(PythonException, match="frame 0"):
        fetch_records(index_df, str(tmp_path)).collect()


def test_fetch_pages_resolves_revisit_when_response_is_filtered_out(spark, tmp_path):
    texts = ["a" * 1000, "b" * 1000, None, "small", "a" * 1000, "b" * 1000]
    warc_dir = str(tmp_path)
    pages_df = make_pages_from_texts(spark, texts)
    index_df = write_warc(
        pages_df.union(pages_df.where("page_id IN (0, 4)")), warc_dir, frame_bytes=100
    )
    fetched_df = fetch_pages(index_df.where("page_id != 4").repartition(5), warc_dir)
    expected = [(n, texts[n] or "", {0: 4, 1: 5}.get(n)) for n in (0, 0, 1, 2, 3, 5)]
    assert_rows_equal(
        fetched_df.selectExpr("page_id", "string(payload)", "refers_to"), expected
    )
    assert fetch_pages(index_df.where("false"), warc_dir).isEmpty()


def test_task_retry_does_not_publish_duplicate_bundles(spark, tmp_path, monkeypatch):
    original_store = warc.store
    monkeypatch.setattr(
        warc, "store", lambda df, path: df.count() and original_store(df, path)
    )
    write_warc(make_pages_from_texts(spark, ["one", "two", "three"]), str(tmp_path))
    assert collect_sorted_rows(scan_bundles(spark, str(tmp_path)), "page_id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["bundles", "index"]
    with pytest.raises(FileExistsError):
        write_warc(make_pages_from_texts(spark, ["again"]), str(tmp_path))


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, FAKE_WARC_RECORD, "x" * 1000] * 2]
)
def test_rebuilds_index_after_failed_publish(spark, tmp_path, monkeypatch, texts):
    warc_dir = str(tmp_path)
    original_publish = Storage.publish
    staged_rows = []

    def fail_on_index_publish(storage, staging_path, target):
        if target.endswith("/index"):
            staged_rows.extend(collect_sorted_rows(spark.read.parquet(staging_path)))
            raise OSError("stopped")
        original_publish(storage, staging_path, target)

    with pytest.raises(FileNotFoundError):
        rebuild_index(spark, warc_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Storage, "publish", fail_on_index_publish)
        write_warc(make_pages_from_texts(spark, texts), warc_dir, frame_bytes=2000)
    assert collect_sorted_rows(rebuild_index(spark, warc_dir)) == staged_rows and len(
        staged_rows
    ) == len(texts)
    assert find_unreadable_records(spark, warc_dir).isEmpty()
    with pytest.raises(FileExistsError):
        rebuild_index(spark, warc_dir)


def test_corruption_affects_only_damaged_records_and_their_revisits(spark, tmp_path):
    texts = [" ".join(random_words(n % 20, 400)) for n in range(40)]
    pages_df = (
        make_pages_from_texts(spark, texts).coalesce(1).sortWithinPartitions("page_id")
    )
    index_df = write_warc(
        pages_df, str(tmp_path / "a"), frame_bytes=100, bundle_bytes=3000
    )
    positions = {row.page_id: (row.bundle, row.frame) for row in index_df.collect()}
    missing, truncated, corrupted, *_ = dict.fromkeys(
        positions[n][0] for n in range(39, 19, -1)
    )
    warc_dir = shutil.copytree(
        tmp_path / "a", tmp_path / "b", ignore=shutil.ignore_patterns(missing)
    )
    for name, corrupt in {
        truncated: lambda b: b[:-1],
        corrupted: lambda b: bytes(9) + b[9:],
    }.items():
        (warc_dir / "bundles" / name).write_bytes(
            corrupt((warc_dir / "bundles" / name).read_bytes())
        )

    bundle_errors = {missing: "missing_bundle", truncated: "damaged_seek_table"}
    page_errors = {
        n: bundle_errors[bundle]
        for n, (bundle, _) in positions.items()
        if bundle in bundle_errors
    }
    page_errors |= {
        n: "damaged_frame"
        for n, position in positions.items()
        if position == (corrupted, 0)
    }
    expected_errors = {
        n - 20: "lost_response" for n in page_errors if n >= 20
    } | page_errors
    unreadable_df = find_unreadable_records(spark, str(warc_dir))
    assert_rows_equal(
        unreadable_df.select("page_id", "problem"), list(expected_errors.items())
    )
    readable_df = fetch_pages(
        index_df.join(unreadable_df, "record_id", "left_anti"), str(warc_dir)
    )
    expected_pages = [
        (n, text) for n, text in enumerate(texts) if n not in expected_errors
    ]
    assert_rows_equal(
        readable_df.selectExpr("page_id", "string(payload)"), expected_pages
    )
    assert expected_pages and len(set(expected_errors.values())) == 4


@pytest.mark.usefixtures("as_if_large", "shuffled_joins")
def test_skewed_payloads_are_written_and_resolved_across_tasks(spark, tmp_path):
    index_df = write_warc(
        make_pages_from_texts(spark, ["large" * 200, "small"] * 1500), str(tmp_path)
    )
    assert index_df.groupBy("bundle").count().selectExpr("max(count)").first()[0] < 1000
    records_df = resolve_revisits(stage(fetch_records(index_df, str(tmp_path))))
    revisits_df = records_df.where("refers_to = 2998")
    assert revisits_df.count() == 1499 and largest_task_share(revisits_df) < 0.5


def test_empty_input_produces_empty_archive(spark, tmp_path):
    index_df = write_warc(make_pages_from_texts(spark, []), str(tmp_path))
    assert fetch_records(index_df, str(tmp_path)).isEmpty()
    assert resolve_revisits(scan_bundles(spark, str(tmp_path))).isEmpty()


def test_archived_pages_matches_reference_sql_with_and_without_duplicates(
    spark, small_archive, tmp_path
):
    pages_df = spark.read.parquet(f"{small_archive}/pages.parquet")
    duplicated_pdf = pages_df.union(
        pages_df.selectExpr("-1 - page_id", "url", "html")
    ).toPandas()
    duplicated_pdf.to_parquet(tmp_path / "pages.parquet")
    for archive_dir in (small_archive, str(tmp_path)):
        assert_matches_sql(
            archived_pages(spark, archive_dir),
            archive_dir,
            load_definition("archived_pages"),
        )
