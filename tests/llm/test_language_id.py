import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    collect_by_id,
    create_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tidegate.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tidegate.llm.learning import stratified_sample

LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def labelled(spark):
    """Labelled documents skewed towards the first language, with some unusable for training."""
    langs = LANGUAGES * 60 + LANGUAGES[:1] * 400
    rows = [
        (i, generate_text(i, 40, lang), lang, "web", 0) for i, lang in enumerate(langs)
    ]
    rows += [
        (900, None, "zz", None, None),
        (901, "123", "zz", "web", 3),
        (902, "ka", None, "", 2),
    ]
    return with_conflicting_columns(table(spark, rows + rows[:3], DOCUMENTS_SCHEMA))


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_training_docs=200)


def test_related_languages_form_families(model):
    assert sorted(model.families) == [["aa", "ab"], ["ba", "bb"]]


def test_held_out_accuracy(spark, model):
    langs = LANGUAGES * 50
    texts = [
        generate_text(f"new {i}", 4 + i % 30, lang).title()
        for i, lang in enumerate(langs)
    ]
    result = collect_by_id(identify_languages(create_documents_df(spark, texts), model))
    assert sum(result[i].lang_pred == lang for i, lang in enumerate(langs)) >= 196
    assert all(0.4 < row.score <= 1 for row in result.values())


def test_handles_edge_case_rows(spark, model):
    mixed_text = f"{generate_text(0, 2000, 'aa')} {generate_text(1, 300_000, 'bb')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ..."),
        (4, mixed_text),
        (5, "完全に別の文字"),
    ]
    rows += [
        (None, generate_text(2, 20, "ab")),
        (6, generate_text(3, 20, "ba")),
        (6, generate_text(3, 20, "ba")),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result = collect_by_id(identify_languages(docs, model))
    assert {
        (result[doc_id].lang_pred, result[doc_id].score) for doc_id in (1, 2, 3)
    } == {("und", 0)}
    assert [result[doc_id].lang_pred for doc_id in (4, None, 6)] == ["bb", "ab", "ba"]
    filtered = filter_by_language_score(docs, model)
    assert filtered.columns == docs.columns
    assert [row.doc_id for row in filtered.orderBy("doc_id").collect()] == [
        None,
        4,
        6,
        6,
    ]


def test_uses_explicit_language_families(labelled):
    model = train_language_model(labelled, 80, families={"aa": "east", "ab": "east"})
    assert model.families == [["aa", "ab"], ["ba"], ["bb"]]


@pytest.mark.parametrize(("rows", "expected"), [("false", "und"), ("doc_id = 1", "ab")])
def test_handles_empty_or_minimal_training_data(spark, labelled, rows, expected):
    model = train_language_model(labelled.where(rows))
    assert (
        identify_languages(create_documents_df(spark, ["kato"]), model)
        .first()
        .lang_pred
        == expected
    )


def test_stratified_sample_is_bounded_and_balanced(labelled):
    sample = stratified_sample(
        labelled.where("doc_id < 900").select("doc_id", "lang"), "lang", 100
    )
    assert dict(sample.groupBy("lang").count().collect()) == dict.fromkeys(
        LANGUAGES, 25
    )
