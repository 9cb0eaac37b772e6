"""Document quality scoring learned from pairwise preferences.

In the Bradley-Terry model, document A is preferred to B with probability sigmoid(merit_A - merit_B), where merit is a
latent score. Here it is linear in the text features and is fitted by minimising logistic loss on the feature
differences between winners and losers. Merits are only relative, so the pass threshold is set at a corpus quantile.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenmart.execution import checkpoint_df
from screenmart.llm.arrays import (
    flatten_bytes,
    numbered,
    parent_indices,
    split_words,
    segment_sums,
)
from screenmart.llm.corpus import document_id, checkpoint_with_row_ids
from screenmart.llm.repetition import repetition_measures
from screenmart.llm.tasks import Columns, apply_text_udf
from screenmart.operators.ordering import add_row_number

# The fraction of bytes in each character class is a feature. All remaining bytes form one additional class.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?",
    "#*$%&",
    "|<>=_/\\{}[]@",
)
_BYTE_TO_CLASS = np.array(
    [
        sum(
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(byte) in chars
        )
        for byte in range(256)
    ]
)
_MAX_NEWTON_STEPS = 200


def _compute_features(texts: pa.Array) -> Columns:
    """Compute language-agnostic features: character classes, word lengths, repetition and document length."""
    data, byte_offsets = flatten_bytes(texts)
    n_classes = len(_CHARACTER_CLASSES) + 1
    class_counts = np.bincount(
        parent_indices(byte_offsets) * n_classes + _BYTE_TO_CLASS[data],
        minlength=len(texts) * n_classes,
    )
    character_ratios = class_counts.reshape(-1, n_classes).T / np.maximum(
        np.diff(byte_offsets), 1
    )

    words, word_offsets = split_words(texts)
    lengths = pc.utf8_length(words).to_numpy()
    n_words = np.maximum(np.diff(word_offsets), 1)
    repeats_previous_word = (
        np.diff(parent_indices(word_offsets) << 32 | numbered(words)[0], prepend=-1)
        == 0
    )
    word_masks = (
        lengths == 1,
        (lengths == 2) | (lengths == 3),
        lengths > 20,
        repeats_previous_word,
    )
    word_ratios = [segment_sums(mask, word_offsets) / n_words for mask in word_masks]

    repetition = repetition_measures(texts, lengths=(2, 5, 10))
    repetition_ratios = [
        values for name, values in repetition.items() if name.endswith("_share")
    ]
    ratios = np.array([*character_ratios, *word_ratios, *repetition_ratios])
    features = np.vstack([ratios, np.sqrt(ratios), np.log(n_words), n_words**-0.5]).T
    return {
        "features": pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * features.shape[1], features.ravel()
        )
    }


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``features``, checkpointed to shared storage to avoid recomputation."""
    features = apply_text_udf(
        docs.sparkSession, _compute_features, "features array<float>"
    )["features"]
    return checkpoint_df(docs.select(document_id(), features.alias("features")))


def _minimise_logistic_loss(rows: np.ndarray, penalty: float) -> np.ndarray:
    """Find the w that minimises mean(log(1 + exp(-row @ w))) + penalty * |w|^2 / 2 using damped Newton steps."""

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, -rows @ w).mean() + penalty * (w @ w) / 2

    weights = np.zeros(rows.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, rows @ weights))
        gradient = penalty * weights - error_prob @ rows / len(rows)
        hessian = (rows.T * (error_prob * (1 - error_prob))) @ rows / len(
            rows
        ) + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    raise ArithmeticError(f"The ranking did not converge in {_MAX_NEWTON_STEPS} steps")


def fit_bradley_terry(
    winners: np.ndarray, losers: np.ndarray, penalty: float = 1e-2
) -> np.ndarray:
    """Fit feature weights to preference pairs, where ``winners[i]`` is preferred to ``losers[i]``."""
    differences = winners - losers
    scale = np.maximum(np.sqrt(np.mean(differences**2, axis=0)), 1e-2)
    return _minimise_logistic_loss(differences / scale, penalty) / scale


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model. A labelled document with merit below ``poor_below`` is more likely to be low quality."""

    weights: tuple[float, ...] = ()
    poor_below: float = -math.inf

    def merit(self, features: Column) -> Column:
        """Return the weighted sum of the features."""
        return sum(
            (features[index] * weight for index, weight in enumerate(self.weights)),
            F.lit(0.0),
        )


def _sample_labelled(
    features: DataFrame, labels: DataFrame, size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to ``size`` labelled documents by id hash and return their features and boolean quality labels."""
    votes = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(document_id())
        .agg(F.avg("quality").alias("vote"))
    )
    deduplicated = features.groupBy("doc_id").agg(F.min("features").alias("features"))
    labelled = deduplicated.join(votes.filter(F.col("vote") != 0.5), "doc_id")
    sample_key = F.pmod(
        F.xxhash64("doc_id", F.lit(seed)), F.lit(max(labelled.count(), 1))
    )
    sample = (
        labelled.filter(sample_key < size)
        .orderBy(sample_key, "doc_id", "features")
        .limit(size)
        .toArrow()
    )
    values = pc.list_flatten(sample["features"]).to_numpy().astype(np.float64)
    return values.reshape(max(len(sample), 1), -1), sample["vote"].to_numpy() > 0.5


def train_ranker(
    features: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    n_pairs: int = 50_000,
    seed: int = 0,
) -> Ranker:
    """Train a ranker on ``n_pairs`` random positive/negative pairs from at most ``max_labelled`` documents.

    ``labels`` has the columns ``doc_id`` and ``quality`` (1 or 0). Other labels, nulls and unknown ids are ignored.
    Multiple labels for a document are resolved by majority vote. If either class is missing, all merits are equal.
    Rows are deduplicated by id, keeping the minimum feature array, so that duplicates cannot dominate the sample.
    """
    sample, is_positive = _sample_labelled(features, labels, max_labelled, seed)
    if is_positive.all() or not is_positive.any():
        return Ranker()
    rng = np.random.default_rng(seed)
    weights = fit_bradley_terry(
        rng.choice(sample[is_positive], n_pairs),
        rng.choice(sample[~is_positive], n_pairs),
    )

    merits = sample @ weights
    design_matrix = np.column_stack([merits - merits.mean(), np.ones(len(merits))])
    slope, intercept = _minimise_logistic_loss(
        design_matrix * np.where(is_positive, 1, -1)[:, None], penalty=1e-4
    )
    return Ranker(
        tuple(weights.tolist()),
        float(merits.mean() - intercept / slope) if slope > 0 else -math.inf,
    )


def _exact_quantile(merits: DataFrame, rank: int) -> float:
    """Return the exact midpoint between the ``rank`` lowest merits and the rest, using a distributed sort."""
    boundary_rows = add_row_number(merits, ["merit", "row"], "rank").filter(
        F.col("rank").between(rank, rank + 1)
    )
    merit_by_rank = dict(boundary_rows.select("rank", "merit").collect())
    lower = merit_by_rank.get(rank)
    upper = merit_by_rank.get(rank + 1)
    if lower is None:
        return (upper or 0.0) - 1
    return lower + 1 if upper is None else (lower + upper) / 2


def score_quality(
    features: DataFrame,
    ranker: Ranker,
    reject_share: float | None = None,
    pass_score: float = 0.5,
) -> DataFrame:
    """Return each row's ``score`` from 0 to 1, with ``predicted`` set to 1 if it is at least ``pass_score``, else 0.

    The threshold is the ``reject_share`` quantile of all merits. It defaults to the fraction of the corpus that the
    ranker estimates to be low quality. Scores are a logistic transform of the merits, shifted so that the threshold
    maps to ``pass_score``. Rows tied at the threshold pass. Null and empty texts are scored normally, and duplicate
    rows are counted individually.
    """
    merits = checkpoint_with_row_ids(
        features.select("doc_id", ranker.merit(F.col("features")).alias("merit"))
    )
    n_rows, n_low_quality = merits.agg(
        F.count("*"), F.count_if(F.col("merit") < ranker.poor_below)
    ).first()
    threshold = _exact_quantile(
        merits, n_low_quality if reject_share is None else round(reject_share * n_rows)
    )
    score = pass_score / (
        pass_score + (1 - pass_score) * F.exp(threshold - F.col("merit"))
    )
    return merits.select(
        "doc_id",
        score.alias("score"),
        (score >= pass_score).cast("int").alias("predicted"),
    )
