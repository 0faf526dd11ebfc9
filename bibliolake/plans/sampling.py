"""Build a small, reproducible sample of works with all their child rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bibliolake.functions.conversion import to_int
from bibliolake.model.entities import WORKS
from bibliolake.model.layouts import TableLayout
from bibliolake.operators.ranking import stratified_sample
from bibliolake.operators.records import parse_records
from bibliolake.operators.unnest import flatten_to_typed_rows
from bibliolake.operators.versions import get_latest_records
from bibliolake.quality.inventory import with_child_counts
from bibliolake.runtime.parallel import map_concurrently
from bibliolake.runtime.scratch import computed_once, create_scratch_dir, stage, store
from bibliolake.sources.archive import Archive


def sample_works_by_year(
    spark: SparkSession,
    archive_dir: str,
    one_in: int = 10,
    seed: int = 0,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the twelve works tables for a sample stratified by publication year.

    Samples one in every ``one_in`` works per year, rounded up. The selection is deterministic for
    the given ids and seed. Sampling uses only ids and years, and only the sampled lines are fully
    parsed. Returns the sampled works with their stratum size and their counts of stored authorships
    and references.
    """
    archive = Archive(spark, archive_dir)
    output_dir = output_dir or create_scratch_dir(spark, "sample")
    candidates_df = stage(
        get_latest_records(
            archive.records(WORKS, ["updated_date", "publication_year"]),
            f"{to_int('publication_year')} AS year",
        ).selectExpr("id", "year", "revision.file_path", "revision.line_no")
    )
    sample_df = stage(
        stratified_sample(candidates_df, "id", "year", one_in, seed).join(
            candidates_df, "id"
        )
    )
    lines_df = archive.lines(WORKS).join(
        sample_df, ["file_path", "line_no"], "left_semi"
    )
    with computed_once(
        parse_records(lines_df, WORKS), archive.size(WORKS) // one_in
    ) as records_df:

        def write_table(layout: TableLayout) -> tuple[str, DataFrame]:
            return layout.name, store(
                flatten_to_typed_rows(records_df, layout), f"{output_dir}/{layout.name}"
            )

        table_dfs = dict(map_concurrently(spark, write_table, WORKS.layouts))
    works_df = table_dfs["works"].join(sample_df, "id")
    report_df = works_df.selectExpr("id AS work_id", "publication_year", "stratum_size")
    return with_child_counts(report_df, table_dfs).drop("n_child_rows")
