"""Author disambiguation: resolve author ids and their name variants to persons.

Ids match deterministically if they share an ORCID, or share a name and differ only in case or
padding. Otherwise they need compatible name variants and more overlap in coauthors, institutions
and topics than expected by chance, with rarer features weighted higher. Ids that have different
ORCIDs or appear on the same work are never merged, even transitively. Author order is ignored.

Candidate pairs come from blocking. Each name block is split into sub-blocks (the ``circle``
column) of ids that share a coauthor, or a sufficiently rare institution and topic combination,
and all pairs within a sub-block are compared. A single shared coauthor can decide a match, so
author lists are never truncated. Most sub-blocks are singletons. These are filtered out as numeric
rows in tasks of bounded size, and only the remaining sub-blocks are materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from bibliolake.analytics.corpus import Corpus
from bibliolake.functions.names import name_words
from bibliolake.functions.text import distinct_ids, non_blank
from bibliolake.graph.components import connected_components
from bibliolake.model.entities import AUTHORS
from bibliolake.operators.pairs import TILE_SIZE, generate_member_pairs
from bibliolake.operators.skew import lookup
from bibliolake.runtime.frames import get_target_parallelism, union_all
from bibliolake.runtime.scratch import stage, stage_with_count, stage_measured

# Colleagues share topics far more often than coauthors, so topic evidence is down-weighted.
_TOPIC_WEIGHT = 0.5

# The match threshold is ln(name block size) plus _MARGIN, in natural log-odds. _INITIAL_MARGIN is
# added when either name has only an initial for its given name.
_MARGIN, _INITIAL_MARGIN = 3.0, 2.0

_AUTHOR_RANK_KEY = "struct(n_works, author_id)"

# Maximum number of sub-block membership rows to sort in one task.
_MEMBERS_PER_TASK = 1_000_000


def _build_mentions(corpus: Corpus, works: DataFrame) -> DataFrame:
    """Return one row of author attributes per authorship and per author record."""
    authorships = (
        works.selectExpr("work_id", "concept_ids", "explode(authorships) AS entry")
        .where("entry.author.id != ''")
        .selectExpr(
            "entry.author.id AS author_id",
            f"{non_blank('entry.author.display_name')} AS name",
            "work_id",
            f"{distinct_ids('entry.institutions.id')} AS institutions",
            "concept_ids AS topics",
        )
    )
    orcid = r"regexp_extract(concat_ws(' ', orcid, ids.orcid), r'(?:\d{4}-){3}\d{3}[\dX]', 0)"
    author_records = corpus.entities(
        AUTHORS,
        [
            "display_name",
            "display_name_alternatives",
            "orcid",
            "ids",
            "last_known_institution",
        ],
        name=non_blank("display_name"),
        other_names="from_json(display_name_alternatives, 'array<string>')",
        orcid=non_blank(orcid),
        institutions=distinct_ids("array(last_known_institution.id)"),
    )
    return union_all([authorships, author_records])


def _with_blocking_key(df: DataFrame, name: str) -> DataFrame:
    """Add ``block`` (first initial and family name) and ``given`` (null if only an initial)."""
    has_multiple_words = "size(parts) > 1"
    blocking_key = "left(parts[0], 1) || ' ' || element_at(parts, -1)"
    return df.selectExpr("*", f"{name_words(name)} AS parts").selectExpr(
        *df.columns,
        f"if({has_multiple_words}, {blocking_key}, NULL) AS block",
        f"if({has_multiple_words} AND length(get(parts, 0)) > 1, parts[0], NULL) AS given",
    )


def _build_author_profiles(mentions: DataFrame) -> DataFrame:
    """Return each id's most frequent name, work count, ORCID and normalised ``spelling`` key."""
    profiles = (
        mentions.groupBy("author_id", "name")
        .agg(expr("count(work_id) AS n_works"), expr("max(orcid) AS orcid"))
        .groupBy("author_id")
        .agg(
            expr(
                "max_by(name, (name IS NOT NULL, n_works, length(name), name)) AS name"
            ),
            expr("sum(n_works) AS n_works"),
            expr("max(orcid) AS orcid"),
        )
    )
    normalized_key = "lower(trim(author_id)) || block AS spelling"
    return _with_blocking_key(profiles, "name").selectExpr(
        *profiles.columns, normalized_key
    )


def _find_deterministic_links(profiles: DataFrame) -> DataFrame:
    match_keys = profiles.selectExpr(
        "author_id AS source", "explode(array_compact(array(orcid, spelling))) AS mark"
    )
    min_id_per_key = match_keys.groupBy("mark").agg(expr("min(source) AS target"))
    return lookup(match_keys, min_id_per_key, "mark").drop("mark")


def _build_block_members(name_variants: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per id and non-singleton name block, with surrogate key ``namesake``."""
    members = stage(
        _with_blocking_key(name_variants, "name_form")
        .where("block IS NOT NULL")
        .groupBy("author_id", "block")
        .agg(expr("sort_array(collect_set(given)) AS givens"))
        .join(profiles, "author_id")
        .selectExpr(
            "author_id", "block", "struct(n_works, author_id, givens, orcid) AS member"
        )
    )
    block_sizes = members.groupBy("block").count().where("count > 1")
    thresholds = block_sizes.selectExpr("block", f"ln(count) + {_MARGIN} AS needed")
    surrogate_key = "monotonically_increasing_id() AS namesake"
    return stage(lookup(members, thresholds, "block").selectExpr("*", surrogate_key))


def _weight_institutions_and_topics(mentions: DataFrame, n_ids: int) -> DataFrame:
    """Return each id's institutions and topics with an IDF match weight (``evidence``)."""
    unpivot_expr = (
        "stack(2, 'institution', institutions, 'topic', topics) AS (kind, ids)"
    )
    features = stage(
        mentions.selectExpr("author_id", unpivot_expr)
        .selectExpr("author_id", "kind", "explode(ids) AS trait")
        .distinct()
    )
    weight_expr = (
        f"ln({n_ids} / count(*)) * if(kind = 'topic', {_TOPIC_WEIGHT}, 1) AS evidence"
    )
    return lookup(
        features,
        features.groupBy("kind", "trait").agg(expr(weight_expr)),
        ["kind", "trait"],
    )


def _weight_coauthors(teams: DataFrame, n_ids: int) -> DataFrame:
    """Return each team member's match weight (``evidence``) and surrogate key (``coauthor``)."""
    return stage(
        teams.selectExpr(
            "size(author_ids) - 1 AS n_others", "explode(author_ids) AS author_id"
        )
        .groupBy("author_id")
        .agg(expr(f"greatest(ln({n_ids} / sum(n_others)), 0) AS evidence"))
        .selectExpr("*", "monotonically_increasing_id() AS coauthor")
    )


def _estimate_task_count(spark: SparkSession, n_members: int | None) -> int:
    return max(get_target_parallelism(spark), (n_members or 0) // _MEMBERS_PER_TASK + 1)


def _drop_singleton_blocks(members: DataFrame, n_tasks: int) -> DataFrame:
    """Return the distinct rows of each sub-block (``circle``) with more than one member."""
    window = "OVER (PARTITION BY circle)"
    return (
        members.repartition(n_tasks, "circle")
        .selectExpr(
            "*", f"min(namesake) {window} < max(namesake) {window} AS has_company"
        )
        .where("has_company")
        .drop("has_company")
        .distinct()
    )


def _explode_coauthors(
    teams: DataFrame,
    ids: DataFrame,
    surrogate_keys: DataFrame | None = None,
    with_self: bool = False,
) -> DataFrame:
    """Join each row of ``ids`` to every ``coauthor`` in each of its teams, one tile at a time.

    ``coauthor`` and ``own`` (the row's author) hold author ids, or ``surrogate_keys`` if given.
    """
    n_tiles = f"int(ceil(size(author_ids) / {TILE_SIZE})) AS n_tiles"
    exploded = teams.selectExpr(
        "team_id", n_tiles, "posexplode(author_ids) AS (seat, author_id)"
    )
    if surrogate_keys is None:
        exploded = exploded.withColumn("coauthor", col("author_id"))
    else:
        exploded = lookup(exploded, surrogate_keys.hint("merge"), "author_id")
    team_members, metrics = stage_measured(exploded, n_pairs="sum(2L * seat + 1)")
    join_keys = ["team_id", "tile"]
    n_tasks = _estimate_task_count(teams.sparkSession, metrics["n_pairs"])
    tiles = team_members.groupBy(
        "team_id", expr(f"int(seat DIV {TILE_SIZE}) AS tile")
    ).agg(expr("collect_list(coauthor) AS members"))
    coauthor_pairs = (
        lookup(team_members, ids.hint("merge"), "author_id")
        .selectExpr("*", "explode(sequence(0, n_tiles - 1)) AS tile")
        .repartition(n_tasks, *join_keys)
        .join(tiles.hint("merge"), join_keys)
        .selectExpr(*ids.columns, "coauthor AS own", "explode(members) AS coauthor")
    )
    return coauthor_pairs if with_self else coauthor_pairs.where("coauthor != own")


def _block_by_coauthor(
    block_members: DataFrame, teams: DataFrame, coauthors: DataFrame
) -> DataFrame:
    """Split name blocks by shared ``coauthor``. Teams are exploded one tile at a time.

    Each id also belongs to its own sub-block, to detect same-name ids that appear on one work.
    """
    ids = block_members.selectExpr("author_id", "xxhash64(block) AS block", "namesake")
    members = _explode_coauthors(
        teams, ids, coauthors.drop("evidence"), with_self=True
    ).selectExpr(
        "xxhash64(block, coauthor) AS circle",
        "coauthor",
        "namesake",
        "coauthor = own AS is_centre",
    )
    n_pairs = teams.selectExpr(
        "sum(bigint(size(author_ids)) * size(author_ids))"
    ).first()[0]
    return _drop_singleton_blocks(
        members, _estimate_task_count(teams.sparkSession, n_pairs)
    )


def _block_by_institution_topic(
    block_members: DataFrame, features: DataFrame
) -> DataFrame:
    """Split name blocks by institution and topic pairs whose total weight meets the threshold."""

    def collect_features(kind: str) -> str:
        return f"collect_list(struct(trait, evidence)) FILTER (WHERE kind = '{kind}') AS {kind}s"

    feature_lists, metrics = stage_measured(
        features.withColumn("trait", xxhash64("trait"))
        .groupBy("author_id")
        .agg(expr(collect_features("institution")), expr(collect_features("topic")))
        .join(block_members.drop("member").hint("merge"), "author_id"),
        n_pairs="sum(bigint(size(institutions)) * size(topics))",
    )
    passthrough_cols = "block", "needed", "namesake"
    members = (
        feature_lists.selectExpr(
            *passthrough_cols, "topics", "explode(institutions) AS place"
        )
        .selectExpr(*passthrough_cols, "place", "explode(topics) AS topic")
        .where("place.evidence + topic.evidence >= needed")
        .selectExpr("xxhash64(block, place.trait, topic.trait) AS circle", "namesake")
    )
    return _drop_singleton_blocks(
        members, _estimate_task_count(features.sparkSession, metrics["n_pairs"])
    )


def _generate_candidate_pairs(
    block_members: DataFrame, features: DataFrame, teams: DataFrame, n_ids: int
) -> DataFrame:
    """Pair each id with the more prolific compatible ids in its sub-blocks, excluding coauthors.

    Each pair has a match threshold (``needed``) and the weight (``evidence``) of its rarest shared
    coauthor, if any. Sub-block keys are hashed. A collision can only add an extra candidate pair,
    which is scored like any other.
    """
    coauthors = _weight_coauthors(teams, n_ids)
    sub_blocks = [
        _block_by_coauthor(block_members, teams, coauthors),
        _block_by_institution_topic(block_members, features),
    ]
    members = union_all(sub_blocks).selectExpr(
        "struct(circle, coauthor) AS group", "struct(namesake, is_centre) AS item"
    )
    pairs = stage(
        generate_member_pairs(stage(members)).selectExpr(
            "group.coauthor",
            "item_a.namesake AS namesake_a",
            "item_b.namesake AS namesake_b",
            "item_a.is_centre OR item_b.is_centre AS sign_together",
        )
    )
    candidates = (
        lookup(pairs, coauthors.drop("author_id"), "coauthor", "left")
        .groupBy("namesake_a", "namesake_b")
        .agg(
            expr("max(evidence) AS evidence"),
            expr("max(sign_together) AS sign_together"),
        )
        .where("sign_together IS NOT true")
    )
    for side in "ab":
        join_key = f"namesake_{side}"
        member_attrs = block_members.selectExpr(
            "namesake", "struct(block, needed, member)"
        ).toDF(join_key, side)
        candidates = lookup(
            candidates, member_attrs.hint("merge"), join_key, keys_like=pairs
        )
    given_names_match = "arrays_overlap(a.member.givens, b.member.givens)"
    return (
        candidates.where("a.block = b.block")
        .where(
            f"{given_names_match} OR size(a.member.givens) = 0 OR size(b.member.givens) = 0"
        )
        .where("(a.member.orcid = b.member.orcid) IS NOT false")
        .groupBy(
            expr("least(a.member, b.member).author_id AS source"),
            expr("greatest(a.member, b.member).author_id AS target"),
        )
        .agg(
            expr(
                f"min(a.needed + if({given_names_match}, 0, {_INITIAL_MARGIN})) AS needed"
            ),
            expr("max(evidence) AS evidence"),
        )
    )


def _find_probabilistic_links(candidates: DataFrame, features: DataFrame) -> DataFrame:
    """Link each id to its highest-scoring candidate that meets the match threshold.

    The score sums the highest shared weight of each feature type. At least two types must match.
    """
    pairs = candidates.drop("evidence")
    candidate_ids = pairs.selectExpr(
        "explode(array(source, target)) AS author_id"
    ).distinct()
    candidate_features = stage(
        lookup(features, candidate_ids.hint("merge"), "author_id", "left_semi")
    )
    target_features = candidate_features.selectExpr(
        "author_id AS target", "kind", "trait"
    )
    source_features = lookup(
        candidate_features.withColumnRenamed("author_id", "source"),
        pairs.hint("merge"),
        "source",
    )
    coauthor_matches = candidates.where("evidence IS NOT NULL").selectExpr(
        "*", "'coauthor' AS kind"
    )
    return (
        union_all(
            [
                source_features.join(
                    target_features.hint("merge"), target_features.columns, "left_semi"
                ),
                coauthor_matches,
            ]
        )
        .groupBy(*pairs.columns, "kind")
        .agg(expr("CAST(max(evidence) AS decimal(9, 6)) AS evidence"))
        .groupBy(*pairs.columns)
        .agg(expr("sum(evidence) AS evidence"), expr("count(*) AS n_kinds"))
        .where("n_kinds > 1 AND evidence >= needed")
        .groupBy("source")
        .agg(expr("max_by(target, (evidence, target)) AS target"))
    )


def _resolve_persons(
    profiles: DataFrame, mentions: DataFrame, links: DataFrame
) -> DataFrame:
    """Assign each id to a person, using its broadest cluster that has no conflicts.

    Clusters are tried in order: the id's connected component, the ids sharing its ORCID or
    ``spelling``, and the id alone. A conflict is two different ORCIDs, or two ids on one work.
    """
    components = connected_components(links).withColumnRenamed("node", "author_id")
    cluster_labels = "array('linked ' || component, coalesce('orcid ' || orcid, 'spelt ' || spelling))"
    candidate_clusters = stage(
        profiles.join(components, "author_id")
        .selectExpr(
            "author_id", "orcid", f"posexplode({cluster_labels}) AS (preference, label)"
        )
        .where("label IS NOT NULL")
    )
    orcid_checks = candidate_clusters.groupBy("label").agg(
        expr("min(orcid) != max(orcid) AS contradicts")
    )
    same_work_checks = (
        lookup(
            mentions.where("work_id IS NOT NULL").drop("orcid"),
            candidate_clusters,
            "author_id",
        )
        .groupBy("label", "work_id")
        .agg(expr("min(author_id) != max(author_id) AS contradicts"))
    )
    invalid_clusters = (
        union_all([orcid_checks, same_work_checks])
        .where("contradicts")
        .select("label")
        .distinct()
    )
    best_clusters = (
        lookup(candidate_clusters, invalid_clusters, "label", "left_anti")
        .groupBy("author_id")
        .agg(expr("min_by(label, preference) AS label"))
    )
    assignments = stage(
        profiles.join(best_clusters, "author_id", "left").selectExpr(
            "author_id",
            "name",
            "n_works",
            "coalesce(label, 'id ' || author_id) AS label",
        )
    )
    persons = assignments.groupBy("label").agg(
        expr("min(author_id) AS person_id"),
        expr(f"max_by(name, (name IS NOT NULL, {_AUTHOR_RANK_KEY})) AS person_name"),
        expr("count(*) AS n_author_ids"),
    )
    return lookup(assignments.select("author_id", "label"), persons, "label").drop(
        "label"
    )


def _get_distinct_teams(works: DataFrame) -> DataFrame:
    """Return each distinct set of two or more ``author_ids``, with a ``team_id``."""
    return (
        works.where("size(author_ids) > 1")
        .groupBy(expr("sort_array(author_ids) AS author_ids"))
        .agg(expr("min(work_id) AS team_id"))
    )


def disambiguate_authors(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per author id and name variant (``name_form``), with the resolved person.

    ``person_id`` is the person's minimum author id, ``person_name`` is the most frequent name of
    their most prolific id, and ``n_author_ids`` counts their ids. An id without a name has one row
    with a null ``name_form``.
    """
    corpus = Corpus(spark, archive_dir)
    works = stage(corpus.works("authorships", "author_ids", "concept_ids"))
    mentions = stage(_build_mentions(corpus, works))
    teams = stage(_get_distinct_teams(works))
    names_expr = distinct_ids("array_append(coalesce(other_names, array()), name)")
    name_variants = mentions.selectExpr(
        "author_id", f"explode({names_expr}) AS name_form"
    ).distinct()
    profiles, n_ids = stage_with_count(_build_author_profiles(mentions))
    features = stage(_weight_institutions_and_topics(mentions, n_ids))
    candidates = stage(
        _generate_candidate_pairs(
            _build_block_members(name_variants, profiles), features, teams, n_ids
        )
    )
    links = _find_deterministic_links(profiles).unionByName(
        _find_probabilistic_links(candidates, features)
    )
    return name_variants.join(
        _resolve_persons(profiles, mentions, links), "author_id", "right"
    )
