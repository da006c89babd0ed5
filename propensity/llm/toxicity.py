"""Toxicity detection with a convolutional classifier and per-language thresholds.

The classifier is trained on a size-limited sample of the labelled documents. Each document is then
scored within its partition, and thresholds are calibrated on held-out labels. No text is shuffled.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    min_by,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from propensity.llm.arrays import apply_blockwise
from propensity.llm.documents import row_key, sanitise_text
from propensity.llm.skew import salted_join
from propensity.llm.text_cnn import TextCnn, Training, fit_cnn
from propensity.sources.small_tables import create_small_table
from propensity.sources.storage import scratch_folder, stored

DEFAULT_PERCENT = 70

# Penalty, in misclassifications, per percentage point between a threshold and the default.
_ERRORS_PER_POINT = 0.1
_BLOCK_BYTES = 1 << 19


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on the training sample. Whole documents are sampled by a hash of the id."""

    documents: int = 8_000
    text_bytes: int = 24 << 20


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    training: Training = Training(),
) -> TextCnn:
    """Train the CNN on documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Other values and labels with no matching document are ignored; conflicting labels resolve to 1.
    If either class is missing, the model scores every text 0.5.
    """
    matched_labels = _valid_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    clean, toxic = (
        matched_labels.where(col("toxic") == label)
        .orderBy(*sort_keys)
        .limit(limits.documents)
        for label in (0, 1)
    )
    candidates = docs.select("doc_id", "text").join(
        broadcast(clean.union(toxic)), "doc_id"
    )

    with scratch_folder(docs.sparkSession, "toxicity-sample") as folder:
        candidates = stored(candidates.withColumn("text", sanitise_text()), folder)
        sizes = candidates.groupBy("toxic", *sort_keys).agg(
            F.sum(octet_length("text") + 1)
        )
        ids = _select_ids_within_budget(sorted(sizes.collect()), limits.text_bytes)
        sample_ids = broadcast(
            create_small_table(docs.sparkSession, zip(ids), "doc_id long")
        )
        sample = candidates.join(sample_ids, "doc_id", "left_semi").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return fit_cnn(sample["text"], sample["toxic"].to_numpy(), training)


def toxicity_score(text: Column | str, model: TextCnn) -> Column:
    """Return a score from 0 to 1 that depends only on the full text. Null is treated as empty.

    Long texts are processed in chunks without affecting the score, which limits task memory to a
    small multiple of the text size.
    """
    return apply_blockwise(model.score, sanitise_text(text), "double", _BLOCK_BYTES)


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    model: TextCnn,
    default_percent: int = DEFAULT_PERCENT,
) -> DataFrame:
    """Score all documents and flag those at or above their language's threshold as rejected.

    Returns ``doc_id``, ``lang``, ``score``, ``threshold``, ``rejected`` and ``row_key`` for each
    row; other columns are ignored. A null or missing ``lang`` and a null text are treated as empty
    strings. Rows with null or duplicate ids are scored normally, and empty input produces no rows.
    ``labels`` should be held out from the model's training data.
    """
    lang = coalesce("lang", lit("")) if "lang" in docs.columns else lit("")
    scores = docs.select(
        "doc_id",
        lang.alias("lang"),
        toxicity_score("text", model).alias("score"),
        row_key(),
    )
    scores = stored(scores)
    thresholds = stored(calibrate_thresholds(scores, labels, default_percent))
    return salted_join(scores, thresholds, "lang", "n_documents").select(
        "doc_id",
        "lang",
        "score",
        "threshold",
        (col("score") >= col("threshold")).alias("rejected"),
        "row_key",
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, default_percent: int = DEFAULT_PERCENT
) -> DataFrame:
    """Return the ``threshold`` (0.01 to 0.99) and ``n_documents`` for each ``lang``.

    The threshold minimises misclassifications on the language's labelled documents, plus a penalty
    of one error per ten percentage points from the default. Languages with few or no labels
    therefore keep the default. Ties go to the higher threshold.
    """
    histogram = (
        scores.select("doc_id", "lang", floor(100 * col("score")).alias("percent"))
        .join(_valid_labels(labels), "doc_id", "left")
        .groupBy("lang", "toxic", "percent")
        .count()
    )
    is_misclassified = (col("percent") >= col("candidate")) != (col("toxic") == 1)
    candidate_errors = (
        histogram.withColumn("candidate", explode(sequence(lit(1), lit(99))))
        .groupBy("lang", "candidate")
        .agg(
            zeroifnull(F.sum(when(is_misclassified, col("count")))).alias("n_wrong"),
            F.sum("count").alias("n_documents"),
        )
    )
    loss = col("n_wrong") + _ERRORS_PER_POINT * F.abs(
        col("candidate") - default_percent
    )
    return candidate_errors.groupBy("lang").agg(
        (min_by("candidate", struct(loss, -col("candidate"))) / 100).alias("threshold"),
        F.max("n_documents").alias("n_documents"),
    )


def _select_ids_within_budget(sizes: Iterable[Row], budget: int) -> Iterator[int]:
    """Yield ids of the ``(label, hash, doc_id, size)`` rows that fit the per-label byte budget."""
    used_bytes = Counter()
    for label, _, doc_id, size in sizes:
        if used_bytes[label] + size <= budget:
            used_bytes[label] += size
            yield doc_id


def _valid_labels(labels: DataFrame) -> DataFrame:
    int_labels = labels.select("doc_id", col("toxic").try_cast("int").alias("toxic"))
    valid = int_labels.where(isnotnull("doc_id") & col("toxic").isin(0, 1))
    return valid.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
