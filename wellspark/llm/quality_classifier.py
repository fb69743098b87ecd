"""A quality classifier that is co-trained on two views of a document (Blum and Mitchell, 1998).

One classifier uses content features. The other uses only metadata: source, language, size and layout. In each
round both score all unlabelled documents, and each is refitted with the other's high-confidence pseudo-labels.
Their calibrated log odds are then combined into one probability.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.batches import with_computed_columns
from wellspark.llm.columns import unpack_row
from wellspark.llm.logistic import LinearModel, fit_calibration, fit_logistic, sigmoid
from wellspark.llm.sampling import bounded_sample
from wellspark.workspace import scratch_tables

INPUT_COLUMNS = ("text", "lang", "source")
BUCKETS = 256
ORIGIN_BUCKETS = 64
# Feature vector layout: byte frequencies, trigram frequencies and lexical diversity, followed by metadata features.
VIEWS = CONTENT, METADATA = slice(0, 2 * BUCKETS + 1), slice(2 * BUCKETS + 1, None)
FOLDS = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Hyperparameters for co-training.

    Attributes:
        max_labelled: Maximum number of labelled documents to fit on. Larger sets are sampled.
        rounds: Number of rounds in which the views exchange pseudo-labels.
        labels_per_round: Increase in each view's pseudo-label quota per round.
        confidence: Minimum calibrated probability for a view to propose a pseudo-label.
        penalty: L2 regularisation strength.
    """

    max_labelled: int = 8_000
    rounds: int = 3
    labels_per_round: int = 300
    confidence: float = 0.95
    penalty: float = 0.02


class QualityModel(NamedTuple):
    """The calibrated classifier for each view, the model combining them, and pseudo-label counts per round and view."""

    views: Sequence[LinearModel]
    combination: LinearModel
    pseudo_labels: Sequence[tuple[int, ...]] = ()

    def view_log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return each view's log odds for one document."""
        return np.array(
            [classifier(features[view]) for classifier, view in zip(self.views, VIEWS)]
        )


class _Examples(NamedTuple):
    features: np.ndarray
    labels: np.ndarray


def extract_document_features(
    text: str | None, lang: str | None, source: str | None
) -> np.ndarray:
    """Return the content and metadata features of the full document as one vector."""
    text_bytes = (text or "").encode()
    words = text_bytes.split()
    lines = text_bytes.splitlines()
    byte_values = np.frombuffer(text_bytes, np.uint8)
    trigrams = (
        byte_values[2:]
        + byte_values[1:-1] * np.uint8(37)
        + byte_values[:-2] * np.uint8(101)
    )
    histograms = [
        np.sqrt(np.bincount(ngrams, minlength=BUCKETS) / max(len(ngrams), 1))
        for ngrams in (byte_values, trigrams)
    ]
    lexical_diversity = math.log(len(set(words)) + 2, len(words) + 2)

    origin_features = np.zeros(ORIGIN_BUCKETS)
    origin_features[
        [
            zlib.crc32(token.encode()) % ORIGIN_BUCKETS
            for token in (f"lang={lang}", f"source={source}")
        ]
    ] = 0.1
    layout_features = [
        math.log1p(len(text_bytes)) / 10,
        math.log1p(len(lines)) / 10,
        math.log1p(max(map(len, lines), default=0)) / 10,
        min(len(words) / max(len(text_bytes), 1) * 5, 1),
        min(len(zlib.compress(text_bytes, 1)) / max(len(text_bytes), 1), 1),
    ]
    return np.concatenate(
        [*histograms, [lexical_diversity], origin_features, layout_features],
        dtype=np.float16,
    )


def _featurize(df: DataFrame) -> DataFrame:
    return with_computed_columns(
        df,
        INPUT_COLUMNS,
        lambda *values: (extract_document_features(*values).tobytes(),),
        "features binary",
        keep_inputs=False,
    )


def _to_examples(rows: Sequence) -> _Examples:
    features = np.frombuffer(b"".join(row.features for row in rows), np.float16)
    num_features = len(extract_document_features(None, None, None))
    return _Examples(
        features.reshape(-1, num_features), np.array([row.good for row in rows], bool)
    )


def _fit(
    labelled: _Examples, pseudo_labelled: Sequence[_Examples], penalty: float
) -> QualityModel:
    """Fit each view on true labels and its pseudo-labels, then calibrate and combine on held-out true labels only."""
    folds = np.argsort(np.argsort(labelled.labels, kind="stable")) % FOLDS

    def fit_view(
        view: slice, pseudo_examples: _Examples, train_mask: np.ndarray
    ) -> LinearModel:
        features = np.vstack(
            [labelled.features[train_mask, view], pseudo_examples.features[:, view]]
        )
        return fit_logistic(
            features,
            np.append(labelled.labels[train_mask], pseudo_examples.labels),
            penalty,
        )

    classifiers, held_out_log_odds = [], []
    for view, pseudo_examples in zip(VIEWS, pseudo_labelled):
        models = [
            fit_view(view, pseudo_examples, folds != fold) for fold in range(FOLDS)
        ]
        held_out_scores = np.choose(
            folds, [model(labelled.features[:, view]) for model in models]
        )[:, None]
        calibration = fit_calibration(held_out_scores, labelled.labels)
        weights, intercept = (
            calibration.weights[0] * np.mean(params, axis=0) for params in zip(*models)
        )
        classifiers.append(LinearModel(weights, intercept + calibration.intercept))
        held_out_log_odds.append(calibration(held_out_scores))
    return QualityModel(
        classifiers,
        fit_calibration(np.column_stack(held_out_log_odds), labelled.labels),
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    model: QualityModel,
    quotas: dict[bool, int],
    confidence: float,
) -> list[_Examples]:
    """For each view, sample up to ``quotas[label]`` documents from all that the other view labels with high confidence.

    A view can be confidently wrong about defects its features miss, so labels the combined model rejects are excluded.
    """
    min_log_odds = math.log(confidence / (1 - confidence))

    def propose_labels(features: bytes) -> tuple:
        log_odds = model.view_log_odds(np.frombuffer(features, np.float16))
        is_good = bool(model.combination(log_odds) > 0)
        return (
            [
                (1 - view, is_good)
                for view, logit in enumerate(log_odds)
                if (logit if is_good else -logit) >= min_log_odds
            ],
        )

    proposals = with_computed_columns(
        unlabelled,
        ["features"],
        propose_labels,
        "offers array<struct<to_view: int, good: boolean>>",
    )
    candidates = proposals.select("draw", "features", F.inline("offers"))
    is_sampled = F.lit(False)
    for view, label, count in candidates.groupBy("to_view", "good").count().collect():
        is_sampled |= (
            (F.col("to_view") == view)
            & (F.col("good") == label)
            & (F.pmod("draw", F.lit(count)) < quotas[label])
        )
    samples = defaultdict(list)
    for row in sorted(candidates.filter(is_sampled).distinct().collect()):
        samples[row.to_view, row.good].append(row)
    return [
        _to_examples(
            [
                row
                for label, quota in quotas.items()
                for row in samples[view, label][:quota]
            ]
        )
        for view in range(len(VIEWS))
    ]


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train a model on ``docs``, where ``labels`` maps some ``doc_id`` values to a ``quality`` of 1 (good) or 0.

    Only fitting uses a sample; pseudo-labels are selected from all remaining documents. They are reselected each
    round in the class proportions of the true labels, so early mistakes can be corrected.

    Labels with nulls or no matching document are ignored, and conflicting labels resolve to the highest quality.
    If either class has fewer than two examples, training is skipped and the model scores every document 0.5.
    """
    sampled_labels = bounded_sample(
        labels.select("doc_id", "quality").dropna(), config.max_labelled
    )
    with scratch_tables(docs.sparkSession, "quality-features") as write_scratch:
        sampled_labels = write_scratch(
            sampled_labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("good"))
        )
        docs_with_labels = docs.select("doc_id", *INPUT_COLUMNS).join(
            F.broadcast(sampled_labels), "doc_id", "left"
        )
        featurized = write_scratch(
            _featurize(docs_with_labels).withColumn(
                "draw", F.xxhash64("doc_id", "features")
            )
        )
        deduplicated = (
            featurized.dropna(subset="good")
            .groupBy("doc_id", "good")
            .agg(F.min("features").alias("features"))
        )
        labelled = _to_examples(sorted(deduplicated.collect()))
        if min(labelled.labels.sum(), (~labelled.labels).sum()) < 2:
            zero_models = [
                LinearModel(np.zeros(labelled.features[:, view].shape[1]), 0.0)
                for view in VIEWS
            ]
            return QualityModel(zero_models, LinearModel(np.zeros(len(VIEWS)), 0.0))

        unlabelled = featurized.filter(F.isnull("good")).select("draw", "features")
        model, pseudo_label_counts = (
            _fit(labelled, [_to_examples([])] * len(VIEWS), config.penalty),
            [],
        )
        for round_number in range(1, config.rounds + 1):
            total_quota = round_number * config.labels_per_round
            quotas = {
                label: math.ceil(total_quota * (labelled.labels == label).mean())
                for label in (False, True)
            }
            pseudo_labelled = _select_pseudo_labels(
                unlabelled, model, quotas, config.confidence
            )
            pseudo_label_counts.append(
                tuple(len(examples.labels) for examples in pseudo_labelled)
            )
            model = _fit(labelled, pseudo_labelled, config.penalty)
    return model._replace(pseudo_labels=pseudo_label_counts)


def with_quality_scores(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the probabilities ``content_score``, ``metadata_score`` and ``quality_score``, and the ``kept`` flag.

    The threshold is inclusive. Null text is treated as empty, and blank text is scored but never kept. A null
    ``lang`` or ``source`` is treated as an ordinary category. Rows are scored independently, without a shuffle,
    so duplicate rows are preserved and empty input gives empty output.
    """

    def score_document(text: str | None, lang: str | None, source: str | None) -> tuple:
        log_odds = model.view_log_odds(extract_document_features(text, lang, source))
        *view_scores, combined_score = sigmoid(
            np.append(log_odds, model.combination(log_odds))
        ).tolist()
        return (
            *view_scores,
            combined_score,
            combined_score >= threshold and bool(text and not text.isspace()),
        )

    schema = "content_score double, metadata_score double, quality_score double, kept boolean"
    return with_computed_columns(docs, INPUT_COLUMNS, score_document, schema)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that :func:`with_quality_scores` flags as ``kept``, unchanged."""
    row_without_text = (
        F.struct("*").withField("text", F.lit(None).cast("string")).alias("row")
    )
    scored = with_quality_scores(
        docs.select(row_without_text, *INPUT_COLUMNS), model, threshold
    )
    return unpack_row(scored.filter("kept"), {"text": F.col("text")})
