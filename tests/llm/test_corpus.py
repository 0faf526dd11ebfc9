"""Test models trained from a corpus directory. All texts and labels are synthetic."""

import math

import pytest

from bibliolake.llm.corpus import train_domain_classifier
from bibliolake.llm.domains import fit_domain_classifier
from bibliolake.runtime import scratch
from bibliolake.runtime.frames import create_literal_df
from tests.llm.support import make_documents_with_ids
from tests.support.compare import collect_sorted_rows
from tests.support.scale import measure_shuffle


def write_corpus(spark, corpus_dir, texts, labels) -> str:
    make_documents_with_ids(spark, texts).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    schema = "doc_id int, quality int, toxic int"
    create_literal_df(spark, labels, schema).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_domain_classifier_trains_on_all_labels(spark, tmp_path):
    ids_df = spark.range(35_000).toDF("doc_id")
    ids_df.selectExpr("*", "'text ' || doc_id AS text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = ids_df.selectExpr("*", "1 AS quality", "int(doc_id % 7 = 0) AS toxic")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    classifier = train_domain_classifier(spark, str(tmp_path))
    assert classifier.domains == ("clean", "toxic")
    assert classifier.log_priors == pytest.approx(
        [math.log(6 / 7), math.log(1 / 7)], rel=1e-12
    )


def test_training_shuffles_only_labelled_texts_and_only_once(
    spark, tmp_path, monkeypatch, shuffled_joins
):
    def spy_store(df, path):
        shuffle_bytes.append(measure_shuffle(df, "dataSize"))
        return original_store(df, path)

    texts = [(n, "wave surf " * 1000 + str(n)) for n in range(400)]
    corpus_dir = write_corpus(
        spark, tmp_path, texts, [(n, 1, n % 2) for n in range(100)]
    )
    shuffle_bytes, original_store = [], scratch.store
    monkeypatch.setattr(scratch, "store", spy_store)
    assert train_domain_classifier(spark, corpus_dir).log_priors == pytest.approx(
        [math.log(0.5)] * 2
    )
    assert 0 < sum(shuffle_bytes) < 1.25 * sum(len(text) for _, text in texts[:100])


def test_training_deduplicates_by_domain_and_text_regardless_of_id(spark, tmp_path):
    domains = {(1, 0): "clean", (0, 0): "low_quality", (1, 1): "toxic"}
    texts = [
        (n, f"{'hill rock' if n % 2 else 'wave surf'} {n}") for n in range(10, 400)
    ]
    texts += [(0, None), (1, None), (2, ""), (3, "twice"), (3, "twice"), (3, "same id")]
    texts += [(4, "copy"), (5, "copy"), (6, "copy"), (7, "undecided"), (None, "no id")]
    labels = [(n, 1, n % 2) for n in range(10, 300)] + [
        (n, 1, 0) for n in (0, 1, 2, 3, 3, 5, 6)
    ]
    labels += [(3, 0, 0), (6, 1, 1), (7, None, None), (8, 1, 1), (None, 1, 1)]
    examples = {
        (domains[quality, toxic], text)
        for doc_id, text in texts
        for labelled_id, quality, toxic in labels
        if doc_id is not None and doc_id == labelled_id and (quality, toxic) in domains
    }
    priors = [
        sum(domain == name for domain, _ in examples) / len(examples)
        for name in domains.values()
    ]
    expected = fit_domain_classifier(
        create_literal_df(spark, examples, "domain string, text string")
    )
    actual = train_domain_classifier(
        spark, write_corpus(spark, tmp_path, texts, labels)
    )
    assert actual.log_priors == pytest.approx(
        [math.log(prior) for prior in priors], rel=1e-12
    )
    assert actual.normalisers == pytest.approx(expected.normalisers, rel=1e-12)
    assert (
        collect_sorted_rows(actual.weights)
        == collect_sorted_rows(expected.weights)
        != []
    )
