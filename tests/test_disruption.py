"""Tests disruption scores against a Python reference. Works and their long ids are synthetic."""

import random

import pytest

from bibliolake.analytics.impact import citation_disruption
from tests.support.builders import write_entity_archive
from tests.support.compare import assert_rows_equal
from tests.support.scale import measure_shuffle


@pytest.mark.usefixtures("shuffled_joins")
def test_compares_reference_lists_without_shuffling_ids(spark, tmp_path):
    rng = random.Random(0)
    ids = [f"W{n:0500}" for n in range(100)]
    references = {
        work_id: set(rng.sample(ids, rng.randrange(20))) - {work_id} for work_id in ids
    }
    works = [
        {"id": work_id, "referenced_works": [*refs, "unknown"]}
        for work_id, refs in references.items()
    ]
    expected = []
    for work_id, refs in references.items():
        overlaps = [
            bool(refs & citing_refs)
            for citing_refs in references.values()
            if work_id in citing_refs
        ]
        if refs and overlaps:
            n_overlapping = overlaps.count(True)
            n_disjoint = overlaps.count(False)
            expected.append(
                (
                    work_id,
                    n_overlapping,
                    n_disjoint,
                    (n_disjoint - n_overlapping) / len(overlaps),
                )
            )
    scores_df = citation_disruption(spark, write_entity_archive(tmp_path, works=works))
    assert (
        0
        < measure_shuffle(scores_df, "dataSize")
        < 500 * sum(map(len, references.values()))
    )
    assert_rows_equal(scores_df, expected)
