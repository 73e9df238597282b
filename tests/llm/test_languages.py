"""Tests for language identification on synthetic languages with overlapping syllable sets."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnel_analytics.llm.languages import (
    generate_codewords,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    edge_case_documents,
    generate_prose,
)

SYLLABLE_POOL = [a + b for a in "bdgklmnst" for b in "aeiouäñ"]
LANGUAGES = {f"l{n}": random.Random(n).sample(SYLLABLE_POOL, 25) for n in range(9)}


def make_corpus(spark, seeds, num_words):
    langs = [lang for lang in LANGUAGES for _ in seeds]
    texts = [
        generate_prose(num_words, seed, LANGUAGES[lang])
        for lang in LANGUAGES
        for seed in seeds
    ]
    return documents(spark, texts, lang=langs), langs


@pytest.fixture(scope="module")
def model(spark):
    docs, _ = make_corpus(spark, range(30), 100)
    invalid_docs = documents(spark, [None, "no language"], lang=["l0", None])
    return fit_language_model(docs.union(invalid_docs), examples_per_language=20)


@pytest.mark.parametrize("count", [3, 4, 6, 7, 100])
def test_codewords_have_large_hamming_distance_and_no_constant_bits(count):
    codewords = generate_codewords(count)
    distances = (codewords[:, None] != codewords[None]).mean(2)[
        np.triu_indices(count, 1)
    ]
    assert distances.min() >= 0.25 and (abs(codewords.sum(0)) < count).all()


def test_identifies_language_of_held_out_texts(spark, model):
    docs, langs = make_corpus(spark, range(100, 130), 15)
    rows = collect_sorted_by_id(identify_languages(docs, model))
    assert [row["lang_pred"] for row in rows] == langs
    assert all(row["score"] > 0.9 and not row["ambiguous"] for row in rows)


def test_examples_with_null_ids_are_sampled_normally(spark):
    docs, langs = make_corpus(spark, range(200), 30)
    null_id_docs = docs.withColumn("doc_id", F.lit(None).cast("long"))
    model = fit_language_model(null_id_docs, examples_per_language=15)
    assert [
        row["lang_pred"]
        for row in collect_sorted_by_id(identify_languages(docs, model))
    ] == langs
    assert not np.array_equal(model.weights, fit_language_model(null_id_docs).weights)


def test_decoding_corrects_bit_errors(model):
    margins = 3.0 * model.code
    margins[:, :4] *= -1
    assert model.losses(margins).argmin(1).tolist() == list(range(9))


def test_tie_is_ambiguous_and_resolves_to_first_language(spark):
    docs = documents(spark, [generate_prose(50, 1)] * 2, lang=["b", "a"])
    row = collect_sorted_by_id(identify_languages(docs, fit_language_model(docs)))[0]
    assert (row["lang_pred"], row["score"], row["ambiguous"]) == ("a", 0.5, True)


def test_mixed_and_unknown_languages_are_ambiguous_even_in_long_texts(spark, model):
    fractions = [0.6, 0.7, 0.9, 1]
    texts = [
        generate_prose(round(3000 * fraction), 500, LANGUAGES["l1"])
        + generate_prose(round(3000 * (1 - fraction)), 501, LANGUAGES["l2"])
        for fraction in fractions
    ]
    unknown_text = generate_prose(3000, 502, "ра ди ко ну ше".split())
    *rows, unknown_row = collect_sorted_by_id(
        identify_languages(documents(spark, [*texts, unknown_text]), model)
    )
    assert [row["lang_pred"] for row in rows] == ["l1"] * 4
    assert [row["purity"] for row in rows] == pytest.approx(fractions, abs=0.06)
    assert [row["ambiguous"] for row in [*rows, unknown_row]] == [
        True,
        True,
        False,
        False,
        True,
    ]


def test_prediction_uses_full_text(spark, model):
    text = generate_prose(2000, 1, LANGUAGES["l1"]) + generate_prose(
        100_000, 2, LANGUAGES["l2"]
    )
    assert (
        collect_sorted_by_id(identify_languages(documents(spark, [text]), model))[0][
            "lang_pred"
        ]
        == "l2"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = collect_sorted_by_id(identify_languages(edge_case_documents(spark), model))
    assert [row["doc_id"] for row in rows if row["lang_pred"] == "und"] == [
        0,
        1,
        2,
        4,
        5,
    ]
    assert len(rows) == 11 and all(0 <= row["score"] <= 1 for row in rows)
    assert collect_sorted_by_id(identify_languages(documents(spark, []), model)) == []


@pytest.mark.parametrize(("known", "expected"), [(None, "und"), ("only", "only")])
def test_handles_fewer_than_two_training_languages(spark, known, expected):
    docs = documents(spark, ["some text"], lang=[known])
    assert (
        collect_sorted_by_id(identify_languages(docs, fit_language_model(docs)))[0][
            "lang_pred"
        ]
        == expected
    )
