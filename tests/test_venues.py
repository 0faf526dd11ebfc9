"""Tests for recommending sources to authors at scale. All IDs are synthetic."""

from bibliolake.learning.venues import suggest_sources
from bibliolake.runtime.scratch import stage
from tests.support.scale import count_node_output_rows


def test_broadcast_size_does_not_scale_with_authors_or_sources(spark):
    works_df = spark.range(3000).selectExpr(
        "concat('S', id % 1000) AS source_id",
        "array(concat('A', id)) AS author_ids",
        "array(concat('C', id % 3)) AS concept_ids",
    )
    suggestions_df = suggest_sources(stage(works_df), 5)
    assert len(suggestions_df.collect()) == 15_000
    assert count_node_output_rows(suggestions_df, "BroadcastExchange") < 100
