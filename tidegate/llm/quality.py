"""Score document quality with co-training (Blum and Mitchell, COLT 1998).

One classifier uses content features and the other uses page metadata. In each round both score all
unlabelled documents, and each is refitted on the true labels plus the other's high-confidence
pseudo-labels. A holdout set is used to calibrate them and to weight them in the final score.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.llm.learning import Logistic, sigmoid, stratified_sample
from tidegate.llm.quality_views import VIEW_WIDTHS, document_views, view_matrix
from tidegate.llm.tasks import Batches, Columns, map_batches, map_slices
from tidegate.sources.storage import materialize, scratch_tables

_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Number of co-training rounds and limits on the training data collected to the driver.

    At most `max_labelled` true labels are used, and each round adds at most `max_pseudo_labels`,
    sampled from all predictions with a probability of at least `confidence`.
    """

    rounds: int = 3
    confidence: float = 0.95
    max_labelled: int = 6000
    max_pseudo_labels: int = 2000


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers, the model combining them, and their pseudo-label counts."""

    views: Mapping[str, Logistic]
    combination: Logistic
    pseudo_labels: Mapping[str, int]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = ("source", "lang"),
    training: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Predict the probability that each document's `label` is 1.

    `labels` has `doc_id` and a 0 or 1 in the `label` column. Null labels are ignored, and the
    minimum is used if a document has several. Returns one row per input row: `doc_id`, `score`,
    `content_score`, `metadata_score` and `kept` (`score >= 0.5`). A null or blank text scores 0.
    Null metadata values form their own category. With no labels, all other texts score 0.5.
    """
    valid_labels_df = (
        labels.select(
            F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")
        )
        .where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    with scratch_tables(docs.sparkSession) as store:
        views = store(
            document_views(docs, metadata).join(valid_labels_df, "doc_id", "left")
        )
        model = co_train(views.where("has_words"), training)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            logits = _view_logits(model.views, batch)
            has_words = batch["has_words"].to_numpy(zero_copy_only=False)
            scores = sigmoid([model.combination.logits(logits), *logits.T]) * has_words
            return batch["doc_id"], *scores

        schema = (
            "doc_id long, score double, content_score double, metadata_score double"
        )
        scored_df = map_slices(views, score_batch, schema, by="content")
        return materialize(scored_df.selectExpr("*", "score >= 0.5 AS kept"))


def co_train(views: DataFrame, training: CoTrainingConfig) -> QualityModel:
    """Train on `document_views` output with a `label` column that is null for unlabelled rows."""
    labelled_df = views.where("label IS NOT NULL").withColumn("pool", F.lit("labelled"))
    gold = stratified_sample(labelled_df, "pool", training.max_labelled).toArrow()
    gold = gold.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    is_holdout = np.arange(1, len(gold) + 1) % _CALIBRATION_STRIDE == 0
    train, holdout = gold.filter(~is_holdout), gold.filter(is_holdout)
    if len(holdout["label"].unique()) < 2:
        train = holdout = gold

    train_sets = {view: [train] for view in VIEW_WIDTHS}
    models = {
        view: _fit_view(view, tables, holdout) for view, tables in train_sets.items()
    }
    for round_no in range(training.rounds):
        confident_df = _select_pseudo_labels(
            views.where("label IS NULL"), models, training.confidence
        )
        # Include the round in the stratum name so that each round samples different documents.
        confident_df = confident_df.selectExpr(
            "*", f"concat(teacher, {round_no}) AS pool"
        )
        pseudo_labels = stratified_sample(
            confident_df, "pool", training.max_pseudo_labels
        ).toArrow()
        for view, tables in train_sets.items():
            tables.append(
                pseudo_labels.filter(pc.field("teacher") != view).sort_by("doc_id")
            )
        models = {
            view: _fit_view(view, tables, holdout)
            for view, tables in train_sets.items()
        }
    return QualityModel(
        models,
        Logistic.calibrate(_view_logits(models, holdout), holdout["label"].to_numpy()),
        {view: sum(map(len, tables[1:])) for view, tables in train_sets.items()},
    )


def _fit_view(
    view: str, train_tables: Sequence[pa.Table], holdout: pa.Table
) -> Logistic:
    base_model = Logistic.fit(
        np.vstack([view_matrix(table, view) for table in train_tables]),
        np.concatenate([table["label"].to_numpy() for table in train_tables]),
        ridge=0.1,
    )
    margins = base_model.logits(view_matrix(holdout, view))[:, None]
    platt = Logistic.calibrate(margins, holdout["label"].to_numpy())
    scale = float(platt.weights[0])
    return Logistic(base_model.weights * scale, base_model.bias * scale + platt.bias)


def _view_logits(
    models: Mapping[str, Logistic], rows: pa.Table | pa.RecordBatch
) -> np.ndarray:
    return np.column_stack(
        [models[view].logits(view_matrix(rows, view)) for view in VIEW_WIDTHS]
    )


def _select_pseudo_labels(
    unlabelled_df: DataFrame, models: Mapping[str, Logistic], confidence: float
) -> DataFrame:
    """Return one row per confident prediction, with its `label` and predicting view (`teacher`)."""

    def predict_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for teacher, logits in zip(VIEW_WIDTHS, _view_logits(models, batch).T):
                is_confident = sigmoid(np.abs(logits)) >= confidence
                predictions = (logits[is_confident] > 0).astype(np.int32)
                yield *batch.filter(is_confident).columns, [teacher] * len(
                    predictions
                ), predictions

    return map_batches(
        unlabelled_df.select("doc_id", *VIEW_WIDTHS),
        predict_batches,
        "doc_id long, content binary, metadata binary, teacher string, label int",
    )
