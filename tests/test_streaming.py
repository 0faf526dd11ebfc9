"""Tests for streaming queries over several micro-batches, with failures injected around commits.

Malformed lines are synthetic.
"""

import pytest
from pyspark.errors import StreamingQueryException

from bibliolake.model.entities import WORKS
from bibliolake.runtime.journal import Journal
from bibliolake.sources.archive import Archive
from bibliolake.streaming import ingest, live_tables
from tests.support.builders import data_file_path, write_files, write_lines
from tests.support.compare import assert_rows_equal, collect_sorted_rows

DAYS = ("2023-01-10", "2023-02-10", "2023-03-10")


@pytest.fixture
def run_in_three_batches(monkeypatch):
    """Fail the second batch just before its journal commit and the third just after, then retry."""
    original_record = Journal.record

    def fail_before_commit(*_args):
        raise OSError("stopped")

    def fail_after_commit(*args):
        original_record(*args)
        raise OSError("stopped")

    def run(start_query, write_batch):
        for batch_index, failure_stub in enumerate(
            [None, fail_before_commit, fail_after_commit]
        ):
            write_batch(batch_index)
            if failure_stub:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(Journal, "record", failure_stub)
                    start_query().awaitTermination()
            start_query().awaitTermination()

    return run


@pytest.fixture
def follow(spark, tmp_path, run_in_three_batches):
    """Run a stream over three batches of an entity's lines and return its output directory."""

    def run(start_query, entity: str, *batches) -> str:
        archive_dir = tmp_path / "archive"
        output_dir = str(tmp_path / "tables")

        def write_batch(batch_index: int) -> None:
            path = (
                archive_dir / f"{entity[:-1]}_lines.parquet" / f"{batch_index}.parquet"
            )
            write_lines(
                path, {data_file_path(entity, DAYS[batch_index]): batches[batch_index]}
            )

        run_in_three_batches(
            lambda: start_query(spark, str(archive_dir), output_dir), write_batch
        )
        return output_dir

    return run


def test_works_are_flattened_exactly_once(spark, follow):
    citing_work = {"id": "W1", "referenced_works": ["a", "b"]}
    output_dir = follow(
        ingest.start_works_flatten,
        "works",
        [citing_work],
        [citing_work, "{bad", ""],
        [{}],
    )
    counts_df = ingest.read_flattened_row_counts(spark, output_dir)
    assert collect_sorted_rows(
        counts_df, "table_name", "month(folder_date)", "n_rows"
    ) == [
        ("quarantine", 2, 1),
        *(("works", month, 1) for month in (1, 2, 3)),
        *(("works_referenced_works", month, 2) for month in (1, 2)),
    ]


def test_emits_only_first_record_per_id(spark, follow):
    def make_source(entity_id, name):
        return {"id": entity_id, "display_name": name}

    batches = (
        [make_source("S1", "a"), make_source("S1", "b")],
        [make_source("S1", "c"), make_source("s1", "d")],
        [{}],
    )
    output_dir = follow(ingest.start_first_seen, "sources", *batches)
    first_seen_df = ingest.read_first_seen_entities(spark, output_dir)
    assert collect_sorted_rows(first_seen_df, "entity_id", "display_name") == [
        ("S1", "a"),
        ("s1", "d"),
    ]


def test_stale_author_record_is_counted_but_does_not_overwrite(spark, follow):
    def make_author(name, updated_date):
        return {"id": "A1", "display_name": name, "updated_date": updated_date}

    batches = [make_author("old", None), {"id": "A2"}], [
        make_author("new", "2023-02-01")
    ] * 2
    late_batch = [make_author("late", "2023-01-01")]
    output_dir = follow(
        live_tables.start_author_upserts, "authors", *batches, late_batch
    )
    authors_df = live_tables.read_current_authors(spark, output_dir)
    assert collect_sorted_rows(
        authors_df, "author_id", "display_name", "n_records"
    ) == [
        ("A1", "new", 4),
        ("A2", None, 1),
    ]


def test_late_records_are_counted_by_event_date(spark, follow):
    january_record = {"updated_date": "2023-01-10T23:59:59-09:00"}
    output_dir = follow(
        live_tables.start_daily_updates,
        "works",
        [january_record],
        [{}],
        [january_record],
    )
    daily_df = live_tables.read_daily_updates(spark, output_dir)
    assert collect_sorted_rows(
        daily_df, "string(update_day)", "n_records", "n_late", "max_delay_days"
    ) == [("2023-01-10", 2, 1, 59)]


def test_updated_work_retracts_its_previous_contribution(spark, follow):
    def make_work(work_id, updated_date, source_id, cited_by_count):
        return {
            "id": work_id,
            "updated_date": updated_date,
            "primary_location": {"source": {"id": source_id}},
            "open_access": {"is_oa": bool(cited_by_count)},
            "cited_by_count": cited_by_count,
        }

    output_dir = follow(
        live_tables.start_source_totals,
        "works",
        [
            make_work("W1", "2023-01-01", "left", 5),
            make_work("W2", "2023-01-01", None, None),
        ],
        [
            make_work("W1", "2023-02-01", "joined", 7),
            make_work("W3", None, "joined", 0),
        ],
        [
            make_work("W1", "2023-01-15", "too late", 9),
            make_work("W2", "2023-03-01", None, 2),
        ],
    )
    totals_df = live_tables.read_source_totals(spark, output_dir)
    assert_rows_equal(totals_df, [("joined", 2, 1, 7), (None, 1, 1, 2)])


@pytest.mark.parametrize(
    ("start", "entity", "table", "expected"),
    [
        (ingest.start_first_seen, "sources", "first_seen", [("sources", "X2")]),
        (live_tables.start_source_totals, "works", "totals", [("S1", 1), ("S2", 2)]),
    ],
)
def test_batch_does_not_read_history_of_unrelated_ids(
    spark, tmp_path, start, entity, table, expected
):
    updated_bucket = spark.sql(
        f"SELECT pmod(hash('X0'), {live_tables.CONTRIBUTION_BUCKETS})"
    ).first()[0]
    archive_dir = tmp_path / "archive"
    tables_dir = tmp_path / "tables"
    for n, day in enumerate(DAYS):
        history_files = set(tables_dir.rglob("*.parquet")) - set(
            tables_dir.glob(f"*/*/bucket={updated_bucket}/*")
        )
        for path in history_files - set(tables_dir.glob(f"totals/step={n - 1}/*")):
            path.write_bytes(b"unreadable on purpose")
        records = [
            {"id": f"X{k}", "primary_location": {"source": {"id": f"S{n}"}}}
            for k in (0, n)
        ]
        path = archive_dir / f"{entity[:-1]}_lines.parquet" / f"{n}.parquet"
        write_lines(path, {data_file_path(entity, day): records})
        start(spark, str(archive_dir), str(tables_dir)).awaitTermination()
    output_df = spark.read.parquet(str(tables_dir / table / "step=2"))
    assert [row[:2] for row in collect_sorted_rows(output_df)] == expected


def test_source_totals_plan_has_no_python_udfs(spark, odd_archive, tmp_path, capsys):
    query = live_tables.start_source_totals(spark, odd_archive, str(tmp_path))
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "Scan" in plan and "Pandas" not in plan and "Python" not in plan


def test_archiving_stream_rejects_underscore_prefixed_file(spark, tmp_path):
    snapshot_dir = write_files(
        tmp_path / "snapshot", {data_file_path("works", name="_x"): ["{}"]}
    )
    with pytest.raises(ValueError, match="cannot read .*/_x.gz"):
        ingest.start_archiving(spark, snapshot_dir, str(tmp_path / "archive"), WORKS)


def test_streaming_deduplication_matches_batch_job(spark, odd_archive, tmp_path):
    ingest.start_first_seen(spark, odd_archive, str(tmp_path)).awaitTermination()
    first_seen_df = ingest.read_first_seen_entities(spark, str(tmp_path)).where(
        "entity = 'concepts'"
    )
    batch_rows = collect_sorted_rows(
        Archive(spark, odd_archive).table("concepts"), "id", "display_name"
    )
    assert collect_sorted_rows(first_seen_df, "entity_id", "display_name") == batch_rows


def test_new_snapshot_files_are_archived_exactly_once(spark, tmp_path):
    snapshot_dir = tmp_path / "snapshot"
    archive_dir = str(tmp_path / "archive")
    for day in (None, *DAYS[:2], None):
        if day:
            write_files(snapshot_dir, {data_file_path("works", day): ["", day]})
            for ignored_name in ("deep/x.gz", "x.gz.part", "manifest"):
                write_files(
                    snapshot_dir,
                    {f"data/works/updated_date={day}/{ignored_name}": ["stray"]},
                )
        ingest.start_archiving(
            spark, str(snapshot_dir), archive_dir, WORKS
        ).awaitTermination()
    lines_df = Archive(spark, archive_dir).lines(WORKS)
    assert_rows_equal(
        lines_df.selectExpr("file_path", "line_no", "string(folder_date)", "line"),
        [
            (data_file_path("works", d), n, d, text)
            for d in DAYS[:2]
            for n, text in ((1, ""), (2, d))
        ],
    )
