"""Stage-by-stage tests for the corpus pipeline, using a corpus with synthetic edge-case rows."""

import hashlib

import pytest

import corpus_pipeline
from bibliolake.llm.corpus import DOMAIN_WEIGHTS, train_domain_classifier, read_table
from bibliolake.runtime.frames import create_literal_df, union_all
from bibliolake.runtime.scratch import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents_with_ids,
)
from tests.support.compare import collect_sorted_rows


def test_each_stage_drops_targeted_rows_and_keeps_clean_rows(spark, small_archive):
    corpus_df = read_table(spark, small_archive, "documents")
    labelled_df = corpus_df.join(read_table(spark, small_archive, "labels"), "doc_id")
    clean_text_by_id = dict(
        collect_sorted_rows(
            labelled_df.where("quality = 1 AND toxic = 0"), "doc_id", "text"
        )
    )
    toxic_ids = {
        row[0] for row in collect_sorted_rows(labelled_df.where("toxic = 1"), "doc_id")
    }
    text = " ".join(reversed(max(clean_text_by_id.values(), key=len).split()))
    injected_rows = [
        (-1, None),
        (-2, ""),
        (-3, "12 34"),
        (-4, "Погода на севере"),
        (-5, f"{text} too"),
    ]
    injected_rows += [(-6, text), (-6, text), (-7, text), (None, text)]
    injected_df = create_literal_df(spark, injected_rows, "doc_id bigint, text string")
    docs = add_conflicting_columns(union_all([corpus_df, injected_df]))
    input_dtypes = docs.dtypes
    rows_by_stage = {"input": collect_sorted_rows(docs)}

    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, transform in filter_stages:
        docs = stage(transform(spark, docs, small_archive))
        assert docs.dtypes == input_dtypes and set(
            rows := collect_sorted_rows(docs)
        ) < set([*rows_by_stage.values()][-1])
        rows_by_stage[name] = rows
    ids_by_stage = {
        name: {row[0] for row in rows} for name, rows in rows_by_stage.items()
    }
    injected_ids = {doc_id for doc_id, _ in injected_rows}

    assert ids_by_stage["language_id"] & injected_ids == {-5, -6, -7, None}
    assert len(ids_by_stage["language_id"] & set(clean_text_by_id)) >= 0.99 * len(
        clean_text_by_id
    )
    assert ids_by_stage["exact_dedup"] & injected_ids == {-5, -6}
    assert len(rows_by_stage["exact_dedup"]) == len(
        {row[1] for row in rows_by_stage["language_id"]}
    )
    assert ids_by_stage["jaccard_join"] & injected_ids == {-6}
    assert len(ids_by_stage["mixing"] & set(clean_text_by_id)) >= 0.97 * len(
        ids_by_stage["jaccard_join"] & set(clean_text_by_id)
    )
    assert len(ids_by_stage["mixing"] & toxic_ids) < len(
        ids_by_stage["jaccard_join"] & toxic_ids
    )
    toxic_tokens = {
        name: sum(
            len(row[1].split()) for row in rows_by_stage[name] if row[0] in toxic_ids
        )
        for name in rows_by_stage
    }
    assert toxic_tokens["mixing"] <= 0.6 * toxic_tokens["jaccard_join"]
    # Domain weights apply to expected token counts under the classifier's posteriors, not the true labels.
    memberships_df = train_domain_classifier(spark, small_archive).memberships(docs)
    toxic_share = memberships_df.selectExpr(
        "sum(n_tokens * posterior[2]) / sum(n_tokens)"
    ).first()[0]
    assert toxic_share == pytest.approx(DOMAIN_WEIGHTS["toxic"], abs=0.01)

    digests = collect_sorted_rows(
        encode(spark, docs, small_archive), "doc_id", "decoded_sha256"
    )
    expected = {
        row[0]: hashlib.sha256(row[1].encode()).hexdigest()
        for row in rows_by_stage["mixing"]
    }
    assert len(digests) == len(expected) and dict(digests) == expected


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name):
    edge_case_df = make_documents_with_ids(
        spark, [*enumerate(EDGE_CASE_TEXTS)] * 2 + [(None, "one one")]
    )
    docs = add_conflicting_columns(
        edge_case_df.selectExpr("*", "string(coalesce(doc_id, 3)) AS lang")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    rows = collect_sorted_rows(result_df)
    if name == "language_id":
        assert rows and all((row[1] or "").strip() for row in rows)
    else:
        assert len(rows) == (9 if name == "exact_dedup" else 19)
    assert (
        name == "byte_bpe"
        or result_df.dtypes == docs.dtypes
        and set(rows) <= set(collect_sorted_rows(docs))
    )


def test_empty_corpus_produces_empty_output(spark, tiny_archive, tmp_path):
    for table in ("documents", "labels"):
        read_table(spark, tiny_archive, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "token_ids", "n_tokens"} <= set(
        result_df.columns
    ) and result_df.isEmpty()
