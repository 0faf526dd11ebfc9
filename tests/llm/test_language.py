"""Tests for language identification on held-out documents and synthetic sentences."""

import random
import zlib
from collections import Counter, defaultdict
from statistics import median_low

import pytest
import regex

from bibliolake.llm.corpus import filter_known_languages, read_table
from bibliolake.llm.language import (
    calibrate_scores,
    count_ngrams,
    fit_profiles,
    identify_languages,
    filter_by_language,
)
from bibliolake.llm.queries import document_languages
from bibliolake.runtime.frames import create_literal_df, union_all
from tests.llm.foreign import FOREIGN_PROSE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_sorted_rows

ENGLISH_TEXT = (
    "The weather in the north is often wet, and the people there think nothing of it."
)
GERMAN_TEXT = "Das Wetter im Norden ist häufig schlecht, und die Leute dort stören sich nicht daran."


def make_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        ("en", ENGLISH_TEXT),
        ("de", GERMAN_TEXT),
        ("de", None),
        (None, "ignored"),
        ("digits", "123"),
    ]
    return fit_profiles(make_labelled_df(spark, rows))


def test_counts_ngrams_per_padded_word():
    def decode_ngram(ngram):
        return "".join(chr(ngram >> shift & 0x1FFFFF) for shift in (42, 21, 0)).lstrip(
            "\0"
        )

    padded_words = [f" {word} " for word in ("abab", "é", "中文", "abab", "𐐨")]
    expected = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del expected[" "]
    ngrams, counts = count_ngrams("Abab, é 12 中文\nABAB 𐐀")
    assert dict(zip(map(decode_ngram, ngrams), counts)) == expected


def test_score_is_based_on_out_of_place_distance(spark):
    fitted_profiles = fit_profiles(
        make_labelled_df(spark, [("xx", "a a a b"), ("yy", "a a a b")]), size=4
    )
    # Both language profiles are "a", " a", "a " and " a ". The profile of "aa" is "a", " a", "a " and "aa".
    predictions_df = identify_languages(
        make_documents_df(spark, ["a", "aa", "z"]), fitted_profiles
    )
    expected = [(0, "xx", 1.0), (1, "xx", 0.75), (2, "xx", 0.0)]
    assert (
        collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score") == expected
    )


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + ́",
        "die Leute",
        "die Leute",
        "1 " * 500_000 + ENGLISH_TEXT,
    ]
    docs = add_conflicting_columns(make_documents_df(spark, texts)).selectExpr(
        "*", "'old' AS score"
    )
    predictions_df = identify_languages(docs, profiles)
    assert predictions_df.columns == [*docs.columns, "lang_pred"]
    _, languages, scores = zip(
        *sorted(collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score"))
    )
    assert [i for i, language in enumerate(languages) if language == "und"] == [
        0,
        1,
        2,
        9,
    ]
    assert languages[-3:] == ("de", "de", "en") and set(languages) == {
        "und",
        "de",
        "en",
    }
    assert all(0 <= score <= 1 for score in scores)


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, profiles):
    docs = add_conflicting_columns(
        make_documents_df(
            spark, [ENGLISH_TEXT, GERMAN_TEXT, "Погода на севере", None, "7"]
        )
    )
    assert filter_by_language(docs, profiles).columns == docs.columns
    assert collect_sorted_rows(filter_by_language(docs, profiles), "doc_id") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(
        filter_by_language(docs, profiles, languages=["de"]), "doc_id"
    ) == [(1,)]


def test_downsamples_only_languages_above_row_limit(spark):
    letters = [chr(0x4E00 + n) for n in range(308)]
    rows = [("small" if n < 8 else "large", letter) for n, letter in enumerate(letters)]
    fitted_profiles = fit_profiles(
        make_labelled_df(spark, rows), size=5000, rows_per_language=30
    )
    matched_df = identify_languages(
        make_documents_df(spark, letters), fitted_profiles
    ).where("score > 0")
    counts = dict(matched_df.groupBy("lang_pred").count().collect())
    assert counts["small"] == 8 and 15 <= counts["large"] <= 50


def test_fits_on_all_texts_by_default(spark):
    letters = [chr(0x4E00 + n) for n in range(60)]
    rows = [("large", text) for text in [*letters, *(f"a {n}" for n in range(40_000))]]
    predictions_df = identify_languages(
        make_documents_df(spark, letters), fit_profiles(make_labelled_df(spark, rows))
    )
    assert predictions_df.where("score > 0").count() == len(letters)


def test_calibration_uses_exact_median_of_distinct_texts(spark, profiles):
    rng = random.Random(0)
    texts = sorted(
        {" ".join(rng.choices(ENGLISH_TEXT.split(), k=40))[:100] for _ in range(8000)}
    )
    scored_df = identify_languages(make_documents_df(spark, texts), profiles).where(
        "lang_pred = 'en'"
    )
    rows = [("en", text) for text in [*texts, *texts[:1] * 500]]
    median = median_low(score for (score,) in collect_sorted_rows(scored_df, "score"))
    assert calibrate_scores(make_labelled_df(spark, rows), profiles) == {
        "en": [median] * 32
    }


def test_document_languages_match_reference_classifier(spark, tiny_archive):
    def build_profile(texts):
        words = [
            f" {w} "
            for text in texts
            for w in regex.findall(r"[\p{L}\p{M}]+", text.lower())
        ]
        ngrams = (
            w[i : i + n]
            for w in words
            for n in (1, 2, 3)
            for i in range(len(w) - n + 1)
        )
        counts = Counter(ngrams)
        ranked = sorted(
            set(counts) - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
        )
        return {ngram: rank for rank, ngram in enumerate(ranked[:400])}

    def predict_language(doc_profile):
        distance, lang = min(
            (
                sum(
                    min(abs(lang_profile.get(ngram, 800) - rank), 400)
                    for ngram, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, lang_profile in profiles_by_lang.items()
        )
        return (
            (lang, 1 - distance / (400 * len(doc_profile)))
            if doc_profile
            else ("und", 0.0)
        )

    docs = collect_sorted_rows(
        read_table(spark, tiny_archive, "documents"), "doc_id", "lang", "text"
    )
    training_texts = defaultdict(set)
    for doc_id, lang, text in docs:
        if zlib.crc32(str(doc_id).encode()) % 3 != 1:
            training_texts[lang].add(text)
    profiles_by_lang = {
        lang: build_profile(texts) for lang, texts in training_texts.items()
    }
    expected = [
        (doc_id, *predict_language(build_profile([text]))) for doc_id, _, text in docs
    ]
    assert_rows_equal(
        document_languages(spark, tiny_archive).drop("held_out"), expected
    )


def test_filter_drops_unseen_languages_in_known_script_and_keeps_corpus(
    spark, small_archive
):
    corpus_df = read_table(spark, small_archive, "documents")
    texts = [
        prose[:length] for prose in FOREIGN_PROSE for length in (60, 120, 250, None)
    ]
    foreign_df = make_documents_df(spark, texts).selectExpr(
        "-1 - doc_id AS doc_id", "text"
    )
    retained_ids = [
        row[0]
        for row in collect_sorted_rows(
            filter_known_languages(union_all([corpus_df, foreign_df])), "doc_id"
        )
    ]
    assert min(retained_ids) >= 0 and len(retained_ids) >= 0.99 * corpus_df.count()


@pytest.mark.parametrize("rows_per_language", [None, 10])
def test_duplicate_texts_do_not_skew_language_profile(spark, rows_per_language):
    # The duplicated text is synthetic gibberish.
    rows = [
        ("en", ENGLISH_TEXT),
        ("de", GERMAN_TEXT),
        *[("en", "zqx vkj wpf qzv jxk fwq")] * 500,
    ]
    fitted_profiles = fit_profiles(
        make_labelled_df(spark, rows), size=50, rows_per_language=rows_per_language
    )
    filtered_df = filter_by_language(
        make_documents_df(spark, [ENGLISH_TEXT, GERMAN_TEXT]),
        fitted_profiles,
        languages=["en"],
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(0,)]


def test_handles_empty_training_set_and_empty_input(spark, profiles):
    predictions_df = identify_languages(
        make_documents_df(spark, [ENGLISH_TEXT]),
        fit_profiles(make_labelled_df(spark, [])),
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0.0)]
    assert identify_languages(make_documents_df(spark, []), profiles).collect() == []


def test_accuracy_on_held_out_documents(spark, small_archive):
    docs = read_table(spark, small_archive, "documents")
    held_out_df = (
        document_languages(spark, small_archive).where("held_out").join(docs, "doc_id")
    )
    n_held_out, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert n_held_out == pytest.approx(docs.count() / 3, rel=0.15)
    assert accuracy >= 0.97
