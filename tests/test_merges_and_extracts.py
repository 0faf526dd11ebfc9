"""Test id merges and country extracts against hand-written cases and plain Python. Ids are synthetic."""

import json
from collections import Counter, defaultdict
from datetime import date

import pytest

from bibliolake.model.layouts import LAYOUTS, FOREIGN_KEYS, Kind
from bibliolake.plans import replay
from bibliolake.plans.extracts import write_country_extracts
from bibliolake.runtime.frames import create_literal_df
from bibliolake.runtime.parallel import map_concurrently
from bibliolake.sinks.warehouse import Warehouse
from bibliolake.sources.archive import Archive
from bibliolake.updates.merges import apply_merges, resolve_merge_notices
from tests.support.builders import write_files
from tests.support.compare import assert_rows_equal, collect_sorted_rows

EARLY, LATE = date(2023, 8, 1), date(2023, 9, 1)


def make_notices_df(spark, entity, rows):
    schema = "entity string, id string, merged_into_id string, merge_date date"
    return create_literal_df(spark, [(entity, *row) for row in rows], schema)


@pytest.fixture(scope="module")
def tiny_tables(spark, tiny_archive) -> dict[str, list]:
    archive = Archive(spark, tiny_archive)
    return dict(
        zip(
            LAYOUTS,
            map_concurrently(
                spark, lambda name: archive.table(name).collect(), LAYOUTS
            ),
        )
    )


def test_merge_resolution_uses_latest_notice_and_resolves_only_acyclic_chains(spark):
    rows = [(f"c{n}", f"c{n + 1}", EARLY) for n in range(20)]
    rows += [("a", "x", LATE), ("a", "y", LATE), ("a", "z", EARLY), ("a", "zz", None)]
    rows += [
        ("gone", "x", EARLY),
        ("gone", "", LATE),
        ("b", "gone", None),
        ("", "x", LATE),
    ]
    rows += [
        ("self", "self", LATE),
        ("p", "q", LATE),
        ("q", "p", LATE),
        ("tail", "p", LATE),
    ]
    notices_df = make_notices_df(spark, "works", rows).union(
        make_notices_df(spark, "funders", rows)
    )
    resolutions_df = resolve_merge_notices(notices_df)
    expected = {
        "a": "y",
        "gone": None,
        "b": "gone",
        **{f"c{n}": "c20" for n in range(20)},
    }
    assert_rows_equal(
        resolutions_df.where("is_settled").select("id", "survivor"), expected.items()
    )
    assert collect_sorted_rows(resolutions_df.where("NOT is_settled"), "id") == [
        ("p",),
        ("q",),
        ("self",),
        ("tail",),
    ]


def test_interrupted_rewrite_loses_no_rows_and_preserves_other_json_keys(
    spark, namespace, monkeypatch
):
    warehouse = Warehouse(spark, namespace).create_tables(["publishers"])
    original_replace = Warehouse.replace
    json_template = (
        '{"up":{"id":"old"},"note":"\\"id\\":\\"old\\" }","id":"%s","n":1.50}'
    )
    parents = {
        "old": None,
        "a": "old",
        "b": json_template % "old",
        "c": "deleted",
        "d": "{old",
    }
    rows = [
        (publisher_id, *[None] * 4, parent, *[None] * 4)
        for publisher_id, parent in parents.items()
    ]
    warehouse.append(
        "publishers", create_literal_df(spark, rows, LAYOUTS["publishers"].schema)
    )
    notices_df = make_notices_df(
        spark, "publishers", [("old", 'n"ew', LATE), ("deleted", None, LATE)]
    )

    def truncate_and_fail(self, name, df):
        original_replace(self, name, df.limit(0))
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Warehouse, "replace", truncate_and_fail)
        apply_merges(spark, namespace, notices_df)
    assert apply_merges(spark, namespace, notices_df).changes.isEmpty()
    assert collect_sorted_rows(
        warehouse.table("publishers"), "id", "parent_publisher"
    ) == [
        ("a", 'n"ew'),
        ("b", json_template % 'n\\"ew'),
        ("c", "deleted"),
        ("d", "{old"),
    ]


def test_merge_changes_for_full_release_match_reference(
    spark, tiny_archive, tiny_tables
):
    def get_sort_key(notice):
        return notice.merge_date or date.min, notice.merged_into_id or ""

    def resolve_survivor(entity, old_id):
        """Return [survivor] for a merged id, [None] for a deleted id, or [] if it is not retired."""
        chain = [old_id]
        while (next_id := targets.get((entity, chain[-1]))) and len(chain) <= len(
            targets
        ):
            chain.append(next_id)
        if next_id or (entity, old_id) not in targets:
            return []
        return [chain[-1] if chain[1:] else None]

    notices = sorted(
        Archive(spark, tiny_archive).merged_ids().collect(), key=get_sort_key
    )
    targets = {
        (notice.entity, notice.id): notice.merged_into_id
        for notice in notices
        if notice.id
    }
    change_counts = Counter()
    post_merge_counts = Counter()
    for name, rows in tiny_tables.items():
        parent_column = LAYOUTS[name].parent_column
        for row in rows:
            if resolution := resolve_survivor(LAYOUTS[name].entity, row[parent_column]):
                change_counts[
                    name, parent_column, row[parent_column], "removed", resolution[0]
                ] += 1
                continue
            post_merge_counts[name, parent_column, row[parent_column]] += 1
            for column, entity in FOREIGN_KEYS.get(name, {}).items():
                ref_id = row[column]
                ref_id = (
                    json.loads(ref_id).get("id")
                    if ref_id and ref_id.startswith("{")
                    else ref_id
                )
                survivor = next(iter(resolve_survivor(entity, ref_id)), None)
                post_merge_counts[name, column, survivor or ref_id] += 1
                change_counts[name, column, ref_id, "redirected", survivor] += bool(
                    survivor
                )
    expected = [
        (
            *change,
            n_rows,
            post_merge_counts[(*change[:2], change[4])] if change[4] else 0,
        )
        for change, n_rows in (+change_counts).items()
    ]
    assert {row[3] for row in expected} == {"removed", "redirected"}
    assert_rows_equal(replay.apply_merged_ids(spark, tiny_archive), expected)


def test_country_extracts_for_full_snapshot_match_reference(
    spark, tiny_archive, tiny_tables
):
    country_by_institution = {
        row.id: row.country_code for row in tiny_tables["institutions"]
    }
    entity_countries = defaultdict(set)
    for row in tiny_tables["works_authorships"]:
        if row.work_id and country_by_institution.get(row.institution_id):
            entity_countries["works", row.work_id].add(
                country_by_institution[row.institution_id]
            )
    countries = set().union(*entity_countries.values())
    for name, rows in tiny_tables.items():
        for entity in ("authors", "institutions", "sources", "concepts"):
            if (
                name.startswith("works_")
                and f"{entity[:-1]}_id" in LAYOUTS[name].header
            ):
                for row in rows:
                    entity_countries[
                        entity, row[f"{entity[:-1]}_id"]
                    ] |= entity_countries["works", row.work_id]

    def compute_totals(country, layout):
        rows = [
            row
            for row in tiny_tables[layout.name]
            if country in entity_countries[layout.entity, row[0]]
        ]
        text_columns = [
            field.name for field in layout.fields if field.kind is Kind.TEXT
        ]
        text_chars = sum(
            len(row[column] or "") for row in rows for column in text_columns
        )
        return (
            country,
            layout.name,
            len(rows),
            len({row[0] for row in rows}),
            text_chars,
        )

    layouts = [layout for layout in LAYOUTS.values() if layout.entity != "publishers"]
    expected = [
        compute_totals(country, layout) for country in countries for layout in layouts
    ]
    assert_rows_equal(replay.split_warehouse_by_country(spark, tiny_archive), expected)
