"""Logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

Examples are hash-partitioned into shards. In each epoch, every shard starts from the global state
and updates it one example at a time, and Spark then averages the shards' deltas. Sharding and
ordering depend only on the examples, so reruns and task retries produce the same model.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, pmod

from camtally.functions.draws import DEFAULT_SEED, random_long
from camtally.llm.arrays import Ragged, concat_ranges, salt_hashes
from camtally.llm.blocks import BlockFunction, block_slices, map_texts
from camtally.llm.documents import DOC_ID, TEXT, sanitized_text
from camtally.llm.words import (
    GAP,
    LETTER,
    SYMBOL,
    CharClassifier,
    Words,
    letters_and_digits,
)
from camtally.operators.joins import Lookup
from camtally.sources.workspace import checkpoint

_EXAMPLES_PER_SHARD = 4000


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for features, learning rate `alpha / (beta + sqrt(n))`, regularization and sampling."""

    max_ngram: int = 2
    slots: int = 2**18
    alpha: float = 5.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.0
    epochs: int = 3
    max_examples: int = 50_000
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hashed feature slot. Slot 0 is the intercept."""

    weights: np.ndarray
    max_ngram: int

    def start_task(self) -> BlockFunction:
        """Return a function that scores a block of texts using sparse dot products."""
        featurize = _Featurizer(self.max_ngram, len(self.weights))

        def score(texts: pa.Array) -> pa.Array:
            slots, values = featurize(texts)
            margins = np.add.reduceat(
                self.weights[slots.values] * values, slots.offsets[:-1]
            )
            return pa.array(_logistic(margins))

        return score


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a model to predict `label_col` (0 or 1) in `labels` from texts joined on `doc_id`.

    At most `training.max_examples` labelled ids are sampled by hash. Null ids and labels are
    ignored. Duplicate ids become one example, with the mean label and the lexicographically
    smallest text. With no examples, the model scores every text 0.5.
    """
    sample_hash = random_long(training.seed, "examples", DOC_ID)
    sampled_labels = Lookup(
        labels.where(col(DOC_ID).isNotNull() & col(label_col).isNotNull())
        .groupBy(DOC_ID)
        .agg(avg(col(label_col).cast("double")).alias("target"))
        .orderBy(sample_hash, DOC_ID)
        .limit(training.max_examples),
        [DOC_ID],
    )
    num_shards = max(math.ceil(sampled_labels.rows.count() / _EXAMPLES_PER_SHARD), 1)
    examples = checkpoint(
        sampled_labels.attach_to_wide(
            docs.select(DOC_ID, sanitized_text().alias(TEXT)), "inner"
        )
        .groupBy(DOC_ID, "target")
        .agg(F.min(TEXT).alias(TEXT))
        .repartitionById(num_shards, pmod(sample_hash, lit(num_shards)).cast("int"))
        .sortWithinPartitions(sample_hash, DOC_ID)
        .select(TEXT, "target")
    )
    learner = FtrlLearner(training)
    for _ in range(training.epochs):
        deltas = examples.mapInArrow(
            partial(_train_shard, learner), "slot int, z float, n float"
        )
        learner.absorb(
            deltas.groupBy("slot")
            .agg(
                F.sum("z").alias("z"), F.sum("n").alias("n"), count("*").alias("shards")
            )
            .toArrow()
        )
    return QualityModel(learner.weights(slice(None)), training.max_ngram)


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability of label 1. Null and empty texts use only the intercept."""
    return docs.withColumn("score", map_texts(model.start_task, "double"))


class FtrlLearner:
    """Per-slot FTRL state: `z` sums gradients minus proximal terms, and `n` squared gradients."""

    def __init__(self, training: TrainingConfig):
        self.training = training
        self.z = np.zeros(training.slots)
        self.n = np.zeros(training.slots)

    def weights(self, slots: np.ndarray | slice) -> np.ndarray:
        """Return the closed-form weights that minimize the regularized FTRL objective so far."""
        config, z = self.training, self.z[slots]
        denominator = (config.beta + np.sqrt(self.n[slots])) / config.alpha + config.l2
        return (np.clip(z, -config.l1, config.l1) - z) / denominator

    def update(self, slots: np.ndarray, values: np.ndarray, target: float) -> None:
        """Update the state from one example. Its `slots` must be distinct."""
        weights, n = self.weights(slots), self.n[slots]
        gradient = (_logistic((weights * values).sum()) - target) * values
        new_n = n + gradient * gradient
        self.z[slots] += (
            gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.training.alpha * weights
        )
        self.n[slots] = new_n

    def absorb(self, deltas: pa.Table) -> None:
        """Apply the mean delta across shards. Relies on every non-empty shard reporting slot 0."""
        slots = deltas["slot"].to_numpy()
        num_shards = deltas["shards"].to_numpy().max(initial=1)
        self.z[slots] += deltas["z"].to_numpy() / num_shards
        self.n[slots] += deltas["n"].to_numpy() / num_shards


def _train_shard(
    common: FtrlLearner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    learner = FtrlLearner(common.training)
    learner.z[:], learner.n[:] = common.z, common.n
    featurize = _Featurizer(common.training.max_ngram, common.training.slots)
    is_updated = np.zeros(common.training.slots, bool)
    for batch in batches:
        for block in block_slices(batch[TEXT]):
            slots, values = featurize(batch[TEXT][block])
            values = Ragged(values, slots.offsets)
            for row, target in enumerate(batch["target"][block].to_pylist()):
                learner.update(slots[row], values[row], target)
            is_updated[slots.values] = True
    yield pa.record_batch(
        {
            "slot": np.flatnonzero(is_updated).astype(np.int32),
            "z": (learner.z - common.z)[is_updated].astype(np.float32),
            "n": (learner.n - common.n)[is_updated].astype(np.float32),
        }
    )


def _logistic(margins: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _classify_char(char: str) -> int:
    return GAP if char.isspace() else letters_and_digits(char) or SYMBOL


def _hash_words_masking_repeats(words: Words) -> Ragged:
    """Hash the words, using 0 for an alphabetic word that repeats one of the previous two.

    Repetition therefore gets dedicated n-gram features, regardless of which word is repeated.
    """
    hashes = words.hashes()
    keys = salt_hashes(hashes.values, hashes.owners())
    is_repeat = np.zeros(len(hashes.values), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= keys[lag:] == keys[:-lag]
    hashes.values[is_repeat & (words.classes == LETTER)] = 0
    return hashes


class _Featurizer:
    """Convert each text to a sparse feature vector of distinct slots and their values.

    Words are case-sensitive runs of letters, digits or symbols. Each value is the square root of
    the slot's relative frequency among the text's n-grams, so the norm is independent of length.
    """

    def __init__(self, max_ngram: int, slots: int):
        self._widths = range(1, max_ngram + 1)
        self._slots = slots
        self._alphabet = CharClassifier(_classify_char)

    def __call__(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        word_hashes = _hash_words_masking_repeats(self._alphabet.words(texts))
        ngrams_by_width = [word_hashes.windows(width) for width in self._widths]
        offsets = sum(ngrams.offsets for ngrams in ngrams_by_width) + np.arange(
            len(texts) + 1
        )
        all_slots = Ragged(np.zeros(offsets[-1], np.int32), offsets)
        write_offsets = offsets[:-1] + 1
        for ngrams in ngrams_by_width:
            all_slots.values[concat_ranges(write_offsets, ngrams.sizes())] = (
                1 + ngrams.values % np.uint64(self._slots - 1)
            )
            write_offsets = write_offsets + ngrams.sizes()

        slots, counts = all_slots.tallied()
        values = np.sqrt(
            counts / np.repeat(np.maximum(all_slots.sizes() - 1, 1), slots.sizes())
        )
        values[slots.offsets[:-1]] = 1.0
        return Ragged(slots.values.astype(np.intp), slots.offsets), values
