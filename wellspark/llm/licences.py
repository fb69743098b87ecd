"""Detect licence notices with a trained paragraph classifier.

A multinomial logistic regression over unigrams and bigrams classifies each paragraph as a licence family or
``unknown``. The odds of ``unknown`` are calibrated on held-out examples. Each prediction is then verified by
comparing the paragraph with the templates of the predicted family.

The model is trained with Spark ML. Inference applies its weights as Spark expressions, in one pass with no shuffle.
"""

from collections import Counter
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.llm.columns import (
    nested_literal,
    let,
    extract_matches,
    ngrams,
    text_or_empty,
    array_sum,
    with_fixed,
)
from wellspark.llm.licence_templates import UNKNOWN, build_negative_examples, templates
from wellspark.llm.sampling import bounded_sample
from wellspark.models import UNLIMITED_ITERATIONS
from wellspark.workspace import scratch_tables

TOKEN_PATTERN = r"[a-z\p{L}\p{N}]+"
PARAGRAPH_BREAK = "\n"
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.75

MAX_BACKGROUND = 2_000
VARIANTS_PER_NOTICE = 6
HOLDOUT_MODULUS = 5
FIT_SETTINGS = {"standardization": False, "tol": 1e-4, "maxIter": UNLIMITED_ITERATIONS}


@dataclass(frozen=True)
class LicenceModel:
    """A trained licence classifier. Its size depends only on the templates.

    Attributes:
        vocabulary: Unigram and bigram features, in descending order of frequency.
        weights: Each feature's contribution to each family's log odds relative to ``unknown``.
        intercepts: Each family's log odds for a paragraph with no features.
        calibration: Slope and intercept that calibrate the log odds of any known family versus ``unknown``.
        templates: The bigrams of each template, grouped by family.
    """

    families: list[str]
    vocabulary: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[list[str]]]
    calibration: tuple[float, float] = (1.0, 0.0)


def _tokenize(text: Column) -> Column:
    return extract_matches(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")), TOKEN_PATTERN
    )


def _extract_ngrams(tokens: Column) -> Column:
    return let(tokens, lambda words: F.concat(words, ngrams(words, 2)))


def _similarity(terms: Column, candidates: Column) -> Column:
    """Return the highest fraction of any candidate template's bigrams found in ``terms``."""
    return F.array_max(
        F.transform(
            candidates,
            lambda bigrams: F.size(F.array_intersect(bigrams, terms)) / F.size(bigrams),
        )
    )


def _extract_features(model: LicenceModel, terms: Column) -> Column:
    return F.array_distinct(F.filter(terms, lambda term: term.isin(model.vocabulary)))


def _log_odds(model: LicenceModel, features: Column) -> Column:
    vocabulary = nested_literal(model.vocabulary, "array<string>")
    weights = nested_literal(model.weights, "array<array<double>>")

    def add_feature_weights(log_odds: Column, feature: Column) -> Column:
        return F.zip_with(
            log_odds,
            weights[F.array_position(vocabulary, feature) - 1],
            lambda a, b: a + b,
        )

    return F.aggregate(
        features, nested_literal(model.intercepts, "array<double>"), add_feature_weights
    )


def _log_sum_exp(values: Column) -> Column:
    return let(
        F.array_max(values),
        lambda v_max: v_max
        + F.ln(array_sum(F.transform(values, lambda v: F.exp(v - v_max)))),
    )


def _create_notices_df(
    spark: SparkSession, notices: list[tuple[str, str]]
) -> DataFrame:
    pairs_df = spark.range(1, numPartitions=1).select(
        F.explode(nested_literal(notices, "array<array<string>>")).alias("pair")
    )
    return pairs_df.select(
        F.col("pair")[0].alias("family"), _tokenize(F.col("pair")[1]).alias("tokens")
    )


def _sample_background(
    docs_df: DataFrame, limit: int, template_bigrams: list[list[str]]
) -> DataFrame:
    """Tokenize one paragraph per sampled document, excluding paragraphs that match a template."""
    paragraphs = F.split(text_or_empty(), PARAGRAPH_BREAK)
    paragraph = let(
        paragraphs,
        lambda candidates: candidates[F.pmod(F.hash("doc_id"), F.size(candidates))],
    )
    sample_df = bounded_sample(docs_df.select("doc_id", "text"), limit).select(
        _tokenize(paragraph).alias("tokens")
    )
    similarity = let(
        _extract_ngrams(F.col("tokens")),
        lambda terms: _similarity(
            terms, nested_literal(template_bigrams, "array<array<string>>")
        ),
    )
    return (
        with_fixed(sample_df, "likeness", similarity)
        .filter(F.col("likeness") < MIN_SIMILARITY)
        .select("tokens")
    )


def _build_training_examples(
    notices_df: DataFrame, background_df: DataFrame
) -> DataFrame:
    """Build examples from background paragraphs and from each notice, both alone and appended to several of them."""
    num_buckets = max(background_df.count(), 1)
    contexts_df = background_df.groupBy(
        F.pmod(F.xxhash64("tokens"), F.lit(num_buckets)).alias("slot")
    ).agg(F.min("tokens").alias("context"))
    bucket = F.when(
        F.col("variant") > 1,
        F.pmod(F.xxhash64("tokens", "variant"), F.lit(num_buckets)),
    )
    augmented_df = (
        notices_df.withColumn(
            "variant", F.explode(F.sequence(F.lit(1), F.lit(VARIANTS_PER_NOTICE)))
        )
        .withColumn("slot", bucket)
        .join(F.broadcast(contexts_df), "slot", "left")
        .select(
            "family",
            "variant",
            F.concat(F.coalesce("context", F.array()), "tokens").alias("tokens"),
        )
    )
    negatives_df = background_df.select(
        F.lit(UNKNOWN).alias("family"), F.lit(0).alias("variant"), "tokens"
    )
    is_holdout = (F.col("variant") != 1) & (
        F.pmod(F.xxhash64("variant", "tokens"), F.lit(HOLDOUT_MODULUS)) == 0
    )
    return augmented_df.union(negatives_df).select(
        "family",
        _extract_ngrams(F.col("tokens")).alias("grams"),
        is_holdout.alias("held_out"),
    )


def train_licence_model(
    docs_df: DataFrame, max_background: int = MAX_BACKGROUND
) -> LicenceModel:
    """Train the classifier on the templates, sampling up to ``max_background`` documents for negative examples."""
    spark = docs_df.sparkSession
    templates_df = _create_notices_df(spark, templates())
    template_rows = templates_df.select(
        "family", let(F.col("tokens"), lambda words: F.array_distinct(ngrams(words, 2)))
    ).collect()
    families = sorted({family for family, _ in template_rows})
    templates_by_family = [
        [template for label, template in template_rows if label == family]
        for family in families
    ]
    notices_df = templates_df.union(
        _create_notices_df(spark, build_negative_examples())
    )
    term_counts = Counter(
        term
        for (terms,) in notices_df.select(_extract_ngrams(F.col("tokens"))).collect()
        for term in terms
    )
    vocabulary = [term for term, _ in term_counts.most_common()]

    with scratch_tables(spark, "licence-examples") as materialize:
        background_df = materialize(
            _sample_background(
                docs_df, max_background, [template for _, template in template_rows]
            )
        )
        examples_df = materialize(
            _build_training_examples(notices_df, background_df).coalesce(1)
        )
        weights, intercepts = _fit(
            examples_df.filter(~F.col("held_out")), families, vocabulary
        )
        model = LicenceModel(
            families, vocabulary, weights, intercepts, templates_by_family
        )
        return replace(
            model, calibration=_fit_calibration(model, examples_df.filter("held_out"))
        )


def _fit(
    train_df: DataFrame, families: list[str], vocabulary: list[str]
) -> tuple[list[list[float]], list[float]]:
    """Fit the classifier and return its weights and intercepts relative to ``unknown`` (class 0)."""
    label = F.array_position(
        nested_literal(families, "array<string>"), F.col("family")
    ).cast("double")
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    lr = LogisticRegression(family="multinomial", regParam=1e-4, **FIT_SETTINGS)
    lr_model = lr.fit(vectorizer.transform(train_df.withColumn("label", label)))
    weights = lr_model.coefficientMatrix.toArray()
    intercepts = lr_model.interceptVector.toArray()
    return (weights[1:] - weights[0]).T.round(3).tolist(), (
        intercepts[1:] - intercepts[0]
    ).tolist()


def _fit_calibration(model: LicenceModel, holdout_df: DataFrame) -> tuple[float, float]:
    margin = let(
        _log_odds(model, _extract_features(model, F.col("grams"))), _log_sum_exp
    )
    margins_df = holdout_df.select(
        array_to_vector(F.array(margin)).alias("features"),
        (F.col("family") != UNKNOWN).cast("double").alias("label"),
    )
    lr_model = LogisticRegression(regParam=1e-3, **FIT_SETTINGS).fit(margins_df)
    return float(lr_model.coefficients[0]), lr_model.intercept


def _classify_paragraph(
    model: LicenceModel, paragraph: Column, paragraph_index: Column
) -> Column:
    """Return the prediction struct for a paragraph, or null if it is classified as ``unknown``."""
    slope, intercept = model.calibration

    def predict(features: Column, log_odds: Column, margin: Column) -> Column:
        best_index = F.array_position(log_odds, F.array_max(log_odds)) - 1
        known_probability = 1 / (1 + F.exp(-(slope * margin + intercept)))
        notice = F.struct(
            paragraph_index.alias("paragraph"),
            nested_literal(model.families, "array<string>")[best_index].alias("family"),
            (known_probability * F.exp(F.array_max(log_odds) - margin)).alias(
                "probability"
            ),
            _similarity(
                features,
                nested_literal(model.templates, "array<array<array<string>>>")[
                    best_index
                ],
            ).alias("similarity"),
        )
        return F.when(known_probability >= MIN_PROBABILITY, notice)

    return let(
        _extract_features(model, _extract_ngrams(_tokenize(paragraph))),
        lambda features: let(
            _log_odds(model, features),
            lambda log_odds: let(
                _log_sum_exp(log_odds),
                lambda margin: predict(features, log_odds, margin),
            ),
        ),
    )


def with_licences(
    docs_df: DataFrame, model: LicenceModel, paragraph_break: str = PARAGRAPH_BREAK
) -> DataFrame:
    """Classify each paragraph of ``text`` and add the ``notices``, ``licences`` and ``licence`` columns.

    ``notices`` lists the paragraphs that are more likely than not a known licence, each with its zero-based index,
    ``family``, calibrated ``probability`` and ``similarity`` to the family's closest template. ``licences`` is the
    sorted list of families verified by a template match. ``licence`` is the most probable of them, with ties broken
    by name, or ``unknown`` if there are none.

    Null or empty text has no notices. Rows are processed independently, so duplicate rows are preserved and empty
    input produces empty output.

    Args:
        paragraph_break: Paragraph delimiter regex. For hard-wrapped text, use one that matches only blank lines.
    """
    predictions = F.transform(
        F.split(text_or_empty(), paragraph_break),
        lambda text, index: _classify_paragraph(model, text, index),
    )
    verified_notices = F.filter(
        "notices", lambda notice: notice.similarity >= MIN_SIMILARITY
    )
    sort_keys = F.transform(
        verified_notices,
        lambda notice: F.struct(-notice.probability, notice.family.alias("family")),
    )
    return with_fixed(
        docs_df, "notices", F.filter(predictions, lambda notice: notice.isNotNull())
    ).withColumns(
        {
            "licences": F.sort_array(F.array_distinct(verified_notices.family)),
            "licence": F.coalesce(F.array_min(sort_keys).family, F.lit(UNKNOWN)),
        }
    )
