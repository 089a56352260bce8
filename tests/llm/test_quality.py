from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    generate_text,
    table,
    with_conflicting_columns,
    generate_words,
)
from tidegate.llm.quality import CoTrainingConfig, co_train, score_quality
from tidegate.llm.quality_views import document_views
from tidegate.sources.storage import materialize

LABELS_SCHEMA = "doc_id long, quality int"
NUM_DOCS = 600


def is_high_quality(doc_id):
    return doc_id % 4 != 0


def make_corpus_rows():
    """Yield document rows, corrupting every fourth text in one of three ways."""
    corruptions = [
        lambda word: f"{word}$$$",
        lambda word: f"{word.upper()}!!",
        lambda word: "spam",
    ]
    for doc_id in range(NUM_DOCS):
        words = generate_words(doc_id, 30 + doc_id % 90)
        text = " ".join(
            words if is_high_quality(doc_id) else map(corruptions[doc_id % 3], words)
        )
        yield doc_id, text, "aa", f"site {doc_id % 7}", len(text)


def test_held_out_accuracy_and_edge_case_rows(spark):
    edge_case_rows = [
        (-1, None, None, None, None),
        (-2, " ", "aa", "site 1", 1),
        (-3, generate_text(0, 200_000), None, "site 1", 0),
        (None, generate_text(1, 60), None, None, None),
        *[(-4, generate_text(2, 60), "aa", "site 2", 0)] * 2,
    ]
    docs = with_conflicting_columns(
        table(spark, [*make_corpus_rows(), *edge_case_rows], DOCUMENTS_SCHEMA)
    )
    label_rows = [(doc_id, int(is_high_quality(doc_id))) for doc_id in range(80)]
    labels = table(
        spark,
        [*label_rows, *label_rows[:5], (81, None), (None, 1), (9999, 0), (-1, 1)],
        LABELS_SCHEMA,
    )
    scored = score_quality(
        docs, with_conflicting_columns(labels), training=CoTrainingConfig(2, 0.85)
    )
    result = collect_by_id(scored)
    assert scored.count() == NUM_DOCS + len(edge_case_rows)
    assert (
        sum(
            result[doc_id].kept != is_high_quality(doc_id)
            for doc_id in range(80, NUM_DOCS)
        )
        <= 5
    )
    assert all(0 <= row.score <= 1 for row in result.values())
    assert (result[-1].score, result[-2].score) == (0, 0)
    assert result[None].kept and result[-4].kept


def test_co_training_caps_pseudo_labels_per_view(spark):
    views = document_views(
        table(spark, make_corpus_rows(), DOCUMENTS_SCHEMA), ["source"]
    )
    views = materialize(
        views.selectExpr("*", "if(doc_id < 80, int(doc_id % 4 != 0), NULL) label")
    )
    model = co_train(
        views, CoTrainingConfig(rounds=2, confidence=0.85, max_pseudo_labels=100)
    )
    assert model.pseudo_labels == {"content": 100, "metadata": 100}


def test_handles_empty_labels_and_empty_corpus(spark):
    docs = table(spark, make_corpus_rows(), DOCUMENTS_SCHEMA)
    labels = table(spark, [], LABELS_SCHEMA)
    config = CoTrainingConfig(rounds=1)
    assert {
        row.score for row in score_quality(docs, labels, training=config).collect()
    } == {0.5}
    assert score_quality(docs.limit(0), labels, training=config).collect() == []
