"""Tests for domain posteriors on held-out labels and mixing rates against optimality conditions."""

import math
from collections import Counter

import numpy as np
import pytest

from bibliolake.llm.corpus import DOMAIN_WEIGHTS, read_table
from bibliolake.llm.domains import fit_domain_classifier
from bibliolake.llm.mixing import ConvergenceError, fit_mixture
from bibliolake.llm.queries import document_mixing_rates
from bibliolake.runtime.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_conflicting_columns,
    make_documents_with_ids,
)
from tests.support.compare import assert_rows_equal, collect_sorted_rows

MEMBERSHIP_SCHEMA = (
    "doc_id long, text_hash long, n_rows long, n_tokens long, posterior array<double>"
)
TRAINING_EXAMPLES = [
    (domain, f"{text} {n}")
    for n in range(200)
    for domain, text in (("sea", "wave surf"), ("land", "hill rock"), (None, "x"))
]


def memberships(spark, token_counts, posteriors):
    rows = [
        (n, n, 1, int(t), list(p))
        for n, (t, p) in enumerate(zip(token_counts, posteriors))
    ]
    return create_literal_df(spark, rows, MEMBERSHIP_SCHEMA).coalesce(2)


def collect_rates(mixture) -> np.ndarray:
    return np.array(
        [
            rate
            for _, rate in sorted(collect_sorted_rows(mixture.rates, "doc_id", "rate"))
        ]
    )


def fit_classifier(spark, rows):
    return fit_domain_classifier(
        create_literal_df(spark, rows, "domain string, text string")
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_classifier(spark, TRAINING_EXAMPLES)


def test_hard_memberships_converge_to_per_domain_rates_in_one_step(spark):
    memberships_df = memberships(spark, [30, 30, 10, 20], np.eye(3)[[0, 0, 1, 2]])
    mixture = fit_mixture(
        memberships_df, "abc", {"a": 1, "b": 1, "absent": 5}, max_rate=2
    )
    assert mixture.target_tokens == pytest.approx({"a": 20, "b": 20, "c": 0})
    assert collect_rates(mixture) == pytest.approx([1 / 3, 1 / 3, 2, 0])
    assert mixture.n_steps == 1


@pytest.mark.parametrize(("shares", "is_met"), [([5, 3, 2], True), ([98, 1, 1], False)])
def test_soft_memberships_meet_targets_or_minimize_error(spark, shares, is_met):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 900, 300)
    posteriors = rng.dirichlet([1, 2, 2], 300)
    memberships_df = memberships(spark, token_counts, posteriors)
    token_budget = float(token_counts.sum() / 4)
    mixture = fit_mixture(
        memberships_df, "abc", dict(zip("abc", shares)), token_budget, max_rate=4
    )
    rates = collect_rates(mixture)
    expected = (rates * token_counts) @ posteriors
    targets = token_budget * np.divide(shares, sum(shares))
    assert 0 <= rates.min() and rates.max() <= 4
    assert list(mixture.expected_tokens.values()) == pytest.approx(expected)
    assert (expected == pytest.approx(targets, rel=0.01)) == is_met
    gradient = posteriors @ ((expected - targets) / (token_counts @ posteriors))
    assert np.clip(rates - gradient, 0, 4) == pytest.approx(rates, abs=0.005)


@pytest.mark.parametrize("shares", [[5, 3, 2], [98, 1, 1]])
def test_expected_tokens_match_bounded_least_squares_coordinate_descent(spark, shares):
    rng = np.random.default_rng(1)
    token_counts = rng.integers(1, 900, 60)
    posteriors = rng.dirichlet([1, 2, 2], 60)
    token_budget = float(token_counts.sum() / 2)
    domain_tokens = token_counts[:, None] * posteriors
    targets = token_budget * np.divide(shares, sum(shares))
    scales = 1 / domain_tokens.sum(axis=0)
    rates = np.zeros(len(token_counts))
    for i in [*range(len(token_counts))] * 500:
        gradient = (rates @ domain_tokens - targets) * scales @ domain_tokens[i]
        rates[i] = np.clip(rates[i] - gradient / (domain_tokens[i] ** 2 @ scales), 0, 2)
    weights = dict(zip("abc", shares))
    mixture = fit_mixture(
        memberships(spark, token_counts, posteriors),
        "abc",
        weights,
        token_budget,
        max_rate=2,
    )
    assert list(mixture.expected_tokens.values()) == pytest.approx(
        rates @ domain_tokens, abs=token_budget / 200
    )


def test_raises_when_fit_does_not_converge(spark):
    memberships_df = memberships(
        spark, [10, 10, 10], [[0.9, 0.1], [0.5, 0.5], [0.2, 0.8]]
    )
    with pytest.raises(
        ConvergenceError, match="after 1 steps the targets are missed by"
    ):
        fit_mixture(memberships_df, "ab", {"a": 4, "b": 1}, max_steps=1)


def test_priors_weight_unrelated_long_and_short_texts_equally(spark):
    rng = np.random.default_rng(0)
    zipf = 1 / np.arange(1, 5001)
    rows = [
        (
            domain,
            " ".join(map(str, rng.choice(5000, n_words, p=zipf / zipf.sum()).tolist())),
        )
        for domain, n_words in (("long", 20_000), ("short", 30))
        for _ in range(200)
    ]
    assert np.exp(fit_classifier(spark, rows).log_priors) == pytest.approx([0.5, 0.5])


def test_posteriors_match_reference_naive_bayes(spark):
    def extract_features(text):
        words = set(text.split())
        return [
            math.ceil(10 * len(words) / len(text.split())),
            *words,
            *{(w[-1],) for w in words},
        ]

    def compute_likelihood_ratios(domain_counts):
        share, ratios, total_excess = (
            domain_counts.total() / global_counts.total(),
            {},
            0,
        )
        for feature, n in global_counts.items():
            residual = domain_counts[feature] - n * share
            excess = math.copysign(
                max(abs(residual) - 2 * math.sqrt(n * share + 1), 0), residual
            )
            ratios[feature], total_excess = (
                1 + excess / (n * share + 1),
                total_excess + excess,
            )
        return {
            feature: ratio / (1 + total_excess / domain_counts.total())
            for feature, ratio in ratios.items()
        }

    rng = np.random.default_rng(2)
    words = "wave surf salt hill rock moss sun rain".split()
    word_weights = {"land": [1, 1, 2, 5, 5, 4, 3, 3], "sea": [6, 5, 4, 1, 1, 1, 3, 3]}
    rows = [
        (domain, " ".join(rng.choice(words, 6, p=np.divide(word_weights[domain], 24))))
        for domain in ["land", "sea", "sea"] * 300
    ]
    texts = [
        {text for label, text in rows if label == domain} for domain in word_weights
    ]
    counts = [
        Counter(feature for text in domain_texts for feature in extract_features(text))
        for domain_texts in texts
    ]
    global_counts = sum(counts, Counter())
    test_texts = [text for _, text in rows[:30]]
    models = list(zip(map(len, texts), map(compute_likelihood_ratios, counts)))
    odds = [
        [n * math.prod(map(ratios.get, extract_features(text))) for n, ratios in models]
        for text in test_texts
    ]
    memberships_df = (
        fit_classifier(spark, rows)
        .memberships(make_documents_df(spark, test_texts))
        .orderBy("doc_id")
    )
    posteriors = np.array([row.posterior for row in memberships_df.collect()])
    assert posteriors == pytest.approx(odds / np.sum(odds, axis=1, keepdims=True))


def test_computes_posteriors_for_edge_case_and_duplicate_rows(spark, classifier):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "wave\tsurf\n" * 99_999)]
    rows += [(20, "hill"), (21, "hill"), (21, "hill")]
    memberships_df = classifier.memberships(
        add_conflicting_columns(make_documents_with_ids(spark, rows))
    )
    rows_by_id = {row.doc_id: row for row in memberships_df.collect()}
    assert classifier.domains == ("land", "sea")
    assert all(sum(row.posterior) == pytest.approx(1) for row in rows_by_id.values())
    assert (rows_by_id[0].n_tokens, rows_by_id[0].posterior) == (
        0,
        pytest.approx([0.5, 0.5]),
    )
    assert (
        rows_by_id[None].n_tokens == 2 * 99_999 and rows_by_id[None].posterior[1] > 0.99
    )
    assert rows_by_id[21].n_rows == 2 and rows_by_id[21].posterior == pytest.approx(
        rows_by_id[20].posterior
    )


def test_duplicate_training_examples_do_not_change_model(spark, classifier):
    model_with_duplicates = fit_classifier(
        spark, TRAINING_EXAMPLES + TRAINING_EXAMPLES[:1] * 999
    )
    assert model_with_duplicates.log_priors == classifier.log_priors
    assert collect_sorted_rows(model_with_duplicates.weights) == collect_sorted_rows(
        classifier.weights
    )


def test_resampling_follows_rates_and_is_independent_of_partitioning(spark, classifier):
    rows = [
        *enumerate(["wave surf"] * 900 + ["hill rock"] * 97),
        *[(None, "hill rock")] * 3,
    ]
    docs = add_conflicting_columns(make_documents_with_ids(spark, rows))
    weights = {"sea": 1, "land": 1}
    mixture = fit_mixture(
        classifier.memberships(docs), classifier.domains, weights, max_rate=3
    )
    resampled_df = mixture.resample(docs)
    counts = dict(resampled_df.groupBy("text").count().collect())
    assert (
        resampled_df.columns == docs.columns
        and resampled_df.where("doc_id IS NULL").count() == 9
    )
    assert counts == pytest.approx({"wave surf": 300, "hill rock": 300}, rel=0.15)
    assert collect_sorted_rows(
        mixture.resample(docs.repartition(5))
    ) == collect_sorted_rows(resampled_df)
    assert collect_sorted_rows(mixture.resample(docs, seed=1)) != collect_sorted_rows(
        resampled_df
    )


def test_resampling_is_noop_for_empty_labels_or_empty_input(spark, classifier):
    for model, texts in (
        (fit_classifier(spark, []), EDGE_CASE_TEXTS),
        (classifier, []),
    ):
        docs = make_documents_df(spark, texts)
        mixture = fit_mixture(model.memberships(docs), model.domains, {"sea": 1})
        assert_rows_equal(mixture.resample(docs), enumerate(texts))


def test_accuracy_on_held_out_labels(spark, small_archive):
    docs, labels = (
        read_table(spark, small_archive, name) for name in ("documents", "labels")
    )
    labelled_df = docs.join(labels, "doc_id").selectExpr(
        "*", "if(toxic = 1, 2, quality) AS domain"
    )
    model = fit_domain_classifier(labelled_df.where("doc_id % 4 > 0"))
    predictions_df = model.memberships(labelled_df.where("doc_id % 4 = 0")).join(
        labelled_df, "doc_id"
    )
    assert (
        predictions_df.selectExpr(
            "avg(int(posterior[domain] = array_max(posterior)))"
        ).first()[0]
        > 0.88
    )


def test_document_mixing_rates_achieve_domain_weights(spark, small_archive):
    rates_df = document_mixing_rates(spark, small_archive)
    share_exprs = [
        f"sum(rate * n_tokens * p_{name}) / sum(n_tokens)" for name in DOMAIN_WEIGHTS
    ]
    assert collect_sorted_rows(rates_df, *share_exprs) == [
        pytest.approx(tuple(DOMAIN_WEIGHTS.values()), abs=0.002)
    ]
    assert rates_df.count() == read_table(spark, small_archive, "documents").count()
