import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import language
from tallyhouse.llm.jobs import language_predictions, read_table
from tallyhouse.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    sorted_records,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support.world import by_key


@pytest.fixture(scope="module")
def labelled(spark):
    """Build a mostly English training set in which a third of the rows are duplicates."""
    labels = ["en"] * 60 + ["de", "fr", "es"] * 12
    texts = [prose(n, 60, label) for n, label in enumerate(labels)]
    texts += [*texts[:1] * 48, None, "12", "abc"]
    labels += [*["en"] * 48, "xx", "yy", None]
    return table(spark, texts, lang=labels)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, max_rows=48)


def test_model_has_family_and_per_family_language_classifiers(model):
    assert model.families.classes.tolist() == ["germanic", "romance"]
    by_family = {
        name: classifier.classes.tolist()
        for name, classifier in model.languages.items()
    }
    assert by_family == {"germanic": ["de", "en"], "romance": ["es", "fr"]}


def test_predicts_language_of_unseen_texts_ignoring_labels(spark, model):
    expected = [*SYLLABLES] * 10
    texts = [prose(1_000 + n, 15, label) for n, label in enumerate(expected)]
    documents = with_conflicting_columns(
        table(spark, texts, lang=["de"] * 40), "lang_pred"
    )
    actual = sorted_records(identify_languages(documents, model))
    assert [row["lang_pred"] for row in actual] == expected
    assert all(0.5 < row["lang_score"] <= 1 for row in actual)


def test_four_language_family_has_six_pairwise_classifiers(labelled):
    model = fit_language_model(labelled, 48, dict.fromkeys(SYLLABLES, "all"))
    assert len(model.languages["all"].weights) == 6
    predictions = model(pa.array([prose(999, 30, label) for label in SYLLABLES]))
    assert predictions["lang_pred"].tolist() == list(SYLLABLES)


def test_held_out_accuracy_on_sample_data(spark, sample_source):
    documents = read_table(spark, sample_source)
    predictions = language_predictions(spark, sample_source).join(documents, "doc_id")
    held_out = predictions.filter("held_out").select("lang", "lang_pred").collect()
    assert len(held_out) > 200
    assert np.mean([label == predicted for label, predicted in held_out]) > 0.97


def test_long_text_is_scored_without_truncation(monkeypatch, model):
    texts = pa.array(["short", f"{prose(1, 2_000, 'de')} {prose(2, 20_000, 'fr')}"])
    baseline = model(texts)
    monkeypatch.setattr(language, "SLICE_BYTES", 5_000)
    assert baseline["lang_pred"][1] == "fr"
    assert model(texts)["lang_score"] == pytest.approx(baseline["lang_score"])


def test_model_is_independent_of_partitioning(labelled, model):
    refitted = fit_language_model(labelled.repartition(5), max_rows=48)
    assert np.array_equal(refitted.families.weights, model.families.weights)


def test_drops_only_texts_with_no_known_language(spark, model):
    mixed = f"{prose(1, 80, 'en')} {prose(2, 50, 'fr')}"
    texts = [None, "", "12 !", "日本語のテキストです", prose(3), prose(3), mixed]
    documents = with_conflicting_columns(table(spark, texts), "row", "lang_score")
    actual = sorted_records(identify_languages(documents, model))
    assert [(row["lang_pred"], row["lang_score"]) for row in actual[:3]] == [
        ("und", 0)
    ] * 3
    assert actual[3]["lang_pred"] in SYLLABLES

    filtered = drop_unidentified(documents, model)
    assert filtered.columns == documents.columns
    assert by_key(filtered, "doc_id", "lang_score") == dict.fromkeys([4, 5, 6], "stale")


@pytest.mark.parametrize("known", [["en"], ["en", "de"]])
def test_drops_unknown_languages_and_scripts_with_few_classes(spark, known):
    labels = known * 12
    training = table(
        spark, [prose(n, 60, label) for n, label in enumerate(labels)], lang=labels
    )
    known_texts = [prose(500, 60, label) for label in known]
    unknown_texts = [
        "日本語のテキストです",
        "это совсем другой язык",
        prose(1, lang="fr"),
        prose(2, lang="es"),
    ]
    documents = table(spark, [*known_texts, " ".join(known_texts), *unknown_texts])
    filtered = drop_unidentified(documents, fit_language_model(training))
    assert [row["text"] for row in sorted_records(filtered)] == [
        *known_texts,
        " ".join(known_texts),
    ]


def test_untrained_model_predicts_undetermined_and_keeps_alphabetic_text(spark):
    empty_df = table(spark, [], lang=[])
    model = fit_language_model(empty_df)
    documents = table(spark, ["words", "12"])
    assert identify_languages(empty_df, model).isEmpty()
    assert {
        row.lang_pred for row in identify_languages(documents, model).collect()
    } == {"und"}
    assert by_key(drop_unidentified(documents, model), "doc_id").keys() == {0}
