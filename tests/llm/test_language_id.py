from itertools import pairwise, product

import numpy as np
import pytest

from lodgemart.llm.crf import forward_backward
from lodgemart.llm.language_id import fit_language_model, identify_languages
from lodgemart.llm.queries import document_languages, read_table
from tests.llm.corpus import SYLLABLES, make_documents_df, generate_text
from tests.support import make_df

LABELLED_TEXTS = [
    (generate_text(seed, 120, lang), lang)
    for seed, lang in enumerate(list(SYLLABLES) * 20)
]


def fit_model(rows, **options):
    return fit_language_model(make_df("text string, lang string", rows), **options)


def predict_languages(texts, model):
    return (
        identify_languages(make_documents_df(texts), model).orderBy("doc_id").collect()
    )


@pytest.fixture(scope="module")
def model():
    return fit_model(
        [*LABELLED_TEXTS, (None, "xx"), ("123", "yy"), (generate_text(1, 50), None)]
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 5, 2, 5])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, length in zip(np.cumsum(lengths) - lengths, lengths):
        positions, paths = start + np.arange(length), list(
            product(range(3), repeat=length)
        )
        path_scores = [
            scores[positions, path].sum()
            + sum(transitions[transition] for transition in pairwise(path))
            for path in paths
        ]
        path_weights = np.exp(path_scores)
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    actual = forward_backward(scores, lengths, transitions)
    np.testing.assert_allclose(actual[0], marginals)
    np.testing.assert_allclose(actual[1], transition_counts)


def test_model_skips_texts_without_letters_and_favours_self_transitions(model):
    assert model.languages == ["de", "en", "ru"]
    assert model.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_segments_code_switched_text_at_language_boundaries(model):
    parts = [
        generate_text(501, 30, "ru"),
        generate_text(502, 60, "de"),
        generate_text(503, 10, "ru"),
    ]
    (row,) = predict_languages([" 42 ".join(parts)], model)
    segments = [(row.text[span.start : span.end], span.lang) for span in row.lang_spans]
    assert segments == list(zip(parts, ["ru", "de", "ru"]))
    assert (row.lang_pred, row.score) == ("de", pytest.approx(0.6, abs=0.02))


def test_long_text_is_not_truncated_and_texts_without_letters_are_undetermined(model):
    long_text_row, single_letter_row, *no_letter_rows = predict_languages(
        [
            f"{generate_text(1, 20_000, 'en')} {generate_text(2, 40_000, 'de')}",
            "ß",
            None,
            "",
            "12 ?! \u0301 \U0001f600",
        ],
        model,
    )
    assert (long_text_row.lang_pred, long_text_row.score) == (
        "de",
        pytest.approx(2 / 3, abs=0.01),
    )
    assert single_letter_row.lang_pred == "de"
    assert [(row.lang_pred, row.score, row.lang_spans) for row in no_letter_rows] == [
        ("und", 0, [])
    ] * 3


def test_training_sample_is_independent_of_row_order_and_duplicates():
    reversed_with_duplicates = LABELLED_TEXTS[::-1] + LABELLED_TEXTS[:1] * 500
    assert (
        fit_model(reversed_with_duplicates, texts_per_language=4).weights
        == fit_model(LABELLED_TEXTS, texts_per_language=4).weights
    ).all()


def test_empty_model_predicts_undetermined_and_single_label_model_predicts_its_label():
    assert [
        row.lang_pred for row in predict_languages(["some words"], fit_model([]))
    ] == ["und"]
    assert [
        (row.lang_pred, row.score)
        for row in predict_languages(["some words"], fit_model([("a", "en")]))
    ] == [("en", 1)]


def test_held_out_accuracy_exceeds_98_percent(spark, medium_folder):
    docs_df = read_table(spark, medium_folder, "documents")
    held_out = (
        document_languages(spark, medium_folder)
        .filter("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(held_out) > 300
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.98
