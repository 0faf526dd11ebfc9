"""Reports on research output by institution, author, publisher, source and concept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliolake.analytics.corpus import Corpus
from bibliolake.functions.conversion import to_int
from bibliolake.functions.text import distinct_ids, coalesce_empty_array
from bibliolake.model.entities import AUTHORS, CONCEPTS, INSTITUTIONS, SOURCES
from bibliolake.operators.ranking import top_n_per_group
from bibliolake.operators.skew import lookup
from bibliolake.operators.versions import min_row_per_key
from bibliolake.runtime.frames import create_literal_df, union_all
from bibliolake.runtime.scratch import create_scratch_dir, stage, store


def institution_year_output(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count distinct works and authors per institution and year, matching the flattened tables.

    Equivalent to joining ``works`` and ``works_authorships``, which hold every version of a work:
    a work counts in each year reported by any version, with the authorships of all its versions.
    Both sides are deduplicated first, so multiple versions do not cause join fan-out.
    """
    records = Corpus(spark, archive_dir).work_versions(
        "publication_year", "affiliations"
    )
    versions = stage(records.drop("revision"))
    work_years = versions.select("work_id", "publication_year").distinct()
    authorships = versions.selectExpr("work_id", "inline(affiliations)")
    return (
        lookup(authorships.distinct(), work_years, "work_id", keys_like=authorships)
        .groupBy("institution_id", "publication_year")
        .agg(
            expr("count(DISTINCT work_id) AS n_works"),
            expr("count(DISTINCT author_id) AS n_authors"),
        )
    )


def get_work_countries(corpus: Corpus, works: DataFrame) -> DataFrame:
    """Return the sorted ``countries`` of each work's institutions, omitting works with none."""
    country_codes = corpus.texts(INSTITUTIONS, country="country_code").where(
        "country IS NOT NULL"
    )
    work_institutions = works.selectExpr(
        "work_id", "explode(institution_ids) AS institution_id"
    )
    return (
        lookup(work_institutions, country_codes, "institution_id")
        .groupBy("work_id")
        .agg(expr("sort_array(collect_set(country)) AS countries"))
    )


def work_summary_table(
    spark: SparkSession, archive_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write one denormalised row per work with its source, publisher, first author, countries."""
    corpus = Corpus(spark, archive_dir)
    fields = ("title", "publication_year", "oa_status", "source_id")
    works = stage(
        corpus.works(*fields, "author_ids", "institution_ids").selectExpr(
            "* EXCEPT (author_ids)",
            "bigint(size(author_ids)) AS n_authors",
            "get(author_ids, 0) AS first_author_id",
        )
    )
    sources = corpus.texts(SOURCES, source_name="display_name", publisher="publisher")
    authors = corpus.texts(AUTHORS, first_author_name="display_name")
    authors = authors.withColumnRenamed("author_id", "first_author_id")
    works_with_source = lookup(
        works.drop("institution_ids"), sources, "source_id", "left"
    )
    summary = (
        lookup(works_with_source, authors, "first_author_id", "left", keys_like=works)
        .join(get_work_countries(corpus, works), "work_id", "left")
        .selectExpr(
            "work_id",
            *fields,
            "source_name",
            "publisher",
            "n_authors",
            "first_author_id",
            "first_author_name",
            "array_join(countries, ',') AS countries",
        )
    )
    return store(
        summary, f"{output_dir or create_scratch_dir(spark, 'summary')}/work_summary"
    )


def open_access_rollup(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Roll up open access counts by publisher and year, by publisher, and overall.

    ``grain`` identifies the aggregation level. ``open_share`` excludes works with unknown status.
    """
    corpus = Corpus(spark, archive_dir)
    count_exprs = {
        "n_works": "count(*)",
        "n_known": "count(is_oa)",
        "n_open": "count_if(is_oa)",
        "n_gold": "count_if(oa_status = 'gold')",
        "n_green": "count_if(oa_status = 'green')",
    }
    counts_by_grain = (
        corpus.works("source_id", "publication_year", "is_oa", "oa_status")
        .groupBy("source_id", "publication_year")
        .agg(*(expr(f"{sql} AS {name}") for name, sql in count_exprs.items()))
        .join(corpus.texts(SOURCES, publisher="publisher"), "source_id", "left")
        .selectExpr(
            "stack(3, 'publisher_year', publisher, publication_year, 'publisher', publisher, NULL,"
            " 'all', NULL, NULL) AS (grain, publisher, publication_year)",
            *count_exprs,
        )
    )
    default_total_row = create_literal_df(spark, [("all",)], "grain string")
    return (
        union_all([counts_by_grain, default_total_row])
        .groupBy("grain", "publisher", "publication_year")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_exprs))
        .selectExpr("*", "try_divide(n_open, n_known) AS open_share")
    )


def institution_fractional_credit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute fractional work and citation credit per institution, so each work counts only once.

    Credit is split evenly among a work's authors, then among each author's institutions. Credit
    for unaffiliated authors is assigned to a null ``institution_id``.
    """
    works = Corpus(spark, archive_dir).works("cited_by_count", "affiliations")
    return (
        works.selectExpr(
            "work_id",
            "coalesce(cited_by_count, 0) AS n_citations",
            "size(array_distinct(affiliations.author_id)) AS n_authors",
            "affiliations",
        )
        .selectExpr("* EXCEPT (affiliations)", "inline(affiliations)")
        .groupBy("work_id", "n_citations", "n_authors", "author_id")
        .agg(expr("collect_list(institution_id) AS institutions"))
        .selectExpr(
            "work_id",
            "n_citations",
            "1D / n_authors / greatest(size(institutions), 1) AS share",
            "explode_outer(institutions) AS institution_id",
        )
        .groupBy("institution_id")
        .agg(
            expr("count(DISTINCT work_id) AS n_works"),
            expr("sum(share) AS credit"),
            expr("sum(share * n_citations) AS citation_credit"),
        )
    )


def top_works_per_concept(
    spark: SparkSession, archive_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top works per concept by reported citation count, breaking ties by smaller id."""
    corpus = Corpus(spark, archive_dir)
    work_concepts = (
        corpus.works("title", "cited_by_count", "concept_ids")
        .where("cited_by_count IS NOT NULL")
        .selectExpr("* EXCEPT (concept_ids)", "explode(concept_ids) AS concept_id")
    )
    return (
        top_n_per_group(
            work_concepts, ["concept_id"], "cited_by_count DESC, work_id", limit
        )
        .join(corpus.texts(CONCEPTS, concept_name="display_name"), "concept_id", "left")
        .selectExpr(
            "concept_id", "place", "concept_name", "work_id", "title", "cited_by_count"
        )
    )


def concept_subtree_output(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count works and citations per concept and year, including works of descendant concepts.

    A work counts once for each of its concepts and for each ancestor that those concepts list.
    """
    corpus = Corpus(spark, archive_dir)
    ancestors = corpus.entities(
        CONCEPTS, ["ancestors"], ancestor_ids=distinct_ids("ancestors.id")
    )
    work_columns = ("work_id", "publication_year", "cited_by_count")
    works = stage(corpus.works(*work_columns[1:], "concept_ids"))
    work_concepts = works.selectExpr(
        *work_columns, "explode(concept_ids) AS concept_id"
    )
    lineage_sql = f"array_prepend({coalesce_empty_array('ancestor_ids')}, concept_id)"
    return (
        lookup(work_concepts, ancestors, "concept_id", "left")
        .selectExpr(*work_columns, f"posexplode({lineage_sql}) AS (place, concept_id)")
        .groupBy(*work_columns, "concept_id")
        .agg(expr("min(place) = 0 AS is_direct"))
        .groupBy("concept_id", "publication_year")
        .agg(
            expr("count_if(is_direct) AS n_direct"),
            expr("count(*) AS n_works"),
            expr("coalesce(sum(cited_by_count), 0) AS n_citations"),
        )
    )


def author_affiliation_spells(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find runs of consecutive publication years per author and institution (gaps and islands)."""
    works = Corpus(spark, archive_dir).works("publication_year", "affiliations")
    row_number_sql = (
        "row_number() OVER (PARTITION BY author_id, institution_id ORDER BY year)"
    )
    return (
        works.selectExpr("publication_year AS year", "inline(affiliations)")
        .where("year IS NOT NULL AND institution_id IS NOT NULL")
        .groupBy("author_id", "institution_id", "year")
        .count()
        .selectExpr("*", f"bigint(year) - {row_number_sql} AS spell")
        .groupBy("author_id", "institution_id", "spell")
        .agg(
            expr("min(year) AS first_year"),
            expr("max(year) AS last_year"),
            expr("sum(count) AS n_works"),
        )
        .drop("spell")
    )


def source_yearly_growth(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return reported works per source and year, with growth, three-year sum and running total.

    Windows use range frames over calendar years, so a missing year is treated as a gap rather than
    skipped. Duplicate years are deduplicated by keeping the first entry.
    """
    sources = Corpus(spark, archive_dir).entities(
        SOURCES, ["counts_by_year"], counts="counts_by_year"
    )
    yearly_counts = (
        sources.selectExpr("source_id", "posexplode(counts) AS (place, entry)")
        .selectExpr(
            "source_id",
            "place",
            f"{to_int('entry.year')} AS year",
            f"{to_int('entry.works_count')} AS works_count",
        )
        .where("year IS NOT NULL")
    )

    def year_window_sql(frame: str) -> str:
        return f"OVER (PARTITION BY source_id ORDER BY bigint(year) RANGE {frame})"

    previous_count_sql = (
        f"max(works_count) {year_window_sql('BETWEEN 1 PRECEDING AND 1 PRECEDING')}"
    )
    return min_row_per_key(yearly_counts, ["source_id", "year"], "place").selectExpr(
        "source_id",
        "year",
        "works_count",
        f"{previous_count_sql} AS previous_count",
        f"try_divide(works_count, {previous_count_sql}) AS growth_ratio",
        f"sum(coalesce(works_count, 0)) {year_window_sql('2 PRECEDING')} AS three_year_sum",
        f"sum(coalesce(works_count, 0)) {year_window_sql('UNBOUNDED PRECEDING')} AS running_total",
    )
