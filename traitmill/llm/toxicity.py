"""A toxicity classifier trained to be invariant to the identity group a text mentions.

The model is a logistic regression on unigrams, word stems and bigrams. Labelled data tends to
mention some groups mostly in abusive texts, which biases a plain model against their names. Each
labelled text is therefore paired with counterfactuals that swap its identity terms, and the squared
logit difference is penalised (counterfactual logit pairing; Garg et al., 2019).

The model is fitted on a bounded sample. Scoring is one pass over all texts, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from traitmill.llm.corpus import document_id, map_chunks, sanitized_text
from traitmill.llm.identities import IDENTITY_TERMS, generate_counterfactuals
from traitmill.llm.words import (
    RaggedArray,
    iter_chunks,
    distinct,
    mix64,
    find_first_indices,
    concat_ranges,
    rehash,
    split_words,
    string_hashes,
    replace_punctuation,
)
from traitmill.sources.tables import union_by_name

STEM_LENGTHS = (4, 6)
FEATURES_PER_WORD = 2 + len(STEM_LENGTHS)
# Length normalisation scale: texts with more words need more evidence for the same score.
TYPICAL_WORDS = 1000
# Long texts are also scored in sliding windows of this many words, with 50% overlap.
PART_WORDS = 2 * TYPICAL_WORDS
TRAINING_STEPS = 400


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Each class is sampled up to `rows_per_label` distinct texts and `bytes_per_label` bytes, and
    the two classes are weighted equally. A feature is selected if it occurs in at least two toxic
    texts, at `min_lift` times its non-toxic rate or more. `pairing` weights the counterfactual
    penalty, and `swaps` is the number of counterfactuals per text that contains identity terms.
    """

    rows_per_label: int = 5_000
    bytes_per_label: int = 16 << 20
    min_lift: float = 4.0
    sparsity: float = 2e-4
    shrinkage: float = 5e-5
    pairing: float = 1.0
    swaps: int = 3
    identity_terms: Sequence[str] = IDENTITY_TERMS


class DesignMatrix(NamedTuple):
    """A sparse matrix in COO format with `height` rows, one per text, and a column per feature."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, errors: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], width)


class ToxicityModel(NamedTuple):
    """Weights by feature hash. All are non-negative, so benign words cannot offset toxic ones."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum span score, so that length cannot dilute a toxic passage."""
        logits = [np.zeros(0)]
        for hashes in _extract_features(texts):
            text_indices, starts, ends = _scoring_spans(hashes)
            span_logits = _build_span_matrix(hashes, starts, ends, self.features).times(
                self.weights
            )
            max_logits = np.zeros(len(hashes.sizes))
            np.maximum.at(max_logits, text_indices, span_logits)
            logits.append(max_logits + self.bias)
        return _sigmoid(np.concatenate(logits))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the texts whose `doc_id` has a `toxic` label of 0 or 1.

    Sampling is by text hash, so it does not depend on partitioning or row order. Other labels and
    null ids are ignored, and texts are deduplicated per label. With no labels every score is 0.5;
    with a single class, every text is predicted to be in that class.
    """
    texts = docs.select("doc_id", sanitized_text()).withColumn("draw", xxhash64("text"))
    labelled = (
        texts.select("doc_id", "draw", octet_length("text").alias("bytes"))
        .join(labels.select("doc_id", col("toxic").cast("int")), "doc_id")
        .groupBy("toxic", "draw", "bytes")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    candidates = union_by_name(
        *[
            labelled.filter(col("toxic") == label)
            .orderBy("draw")
            .limit(config.rows_per_label)
            for label in (0, 1)
        ]
    )
    running_bytes = F.sum("bytes").over(Window.partitionBy("toxic").orderBy("draw"))
    eligible = candidates.filter(col("bytes") <= config.bytes_per_label).withColumn(
        "total", running_bytes
    )
    sample_ids = broadcast(eligible.filter(col("total") <= config.bytes_per_label))
    sample = (
        texts.join(sample_ids, ["doc_id", "draw"])
        .select("toxic", "draw", "text")
        .distinct()
    )
    sample = sample.toArrow().sort_by([("draw", "ascending"), ("toxic", "ascending")])
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1, config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and toxicity `score`, from 0 to 1.

    The score is the maximum over the full text and its sliding windows, and depends only on the
    text. Null and empty texts get the model's minimum score.
    """
    return map_chunks(
        docs.select(document_id(), sanitized_text()),
        lambda chunk: {"doc_id": chunk["doc_id"], "score": model.scores(chunk["text"])},
        "doc_id long, score double",
    )


def fit(
    texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Minimise the penalised logistic loss with Adam, constraining weights to be non-negative."""
    features = _select_features_by_lift(texts, is_toxic, config.min_lift)
    design_matrix = _build_design_matrix(texts, features)
    source_indices, counterfactual_matrix = _build_counterfactual_matrix(
        texts, features, config
    )
    sample_weights = 0.5 / np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        logits = design_matrix.times(weights)
        errors = sample_weights * (_sigmoid(logits + bias) - is_toxic)
        logit_diffs = counterfactual_matrix.times(weights) - logits[source_indices]
        pairing_grad = 2 * config.pairing * logit_diffs / max(len(logit_diffs), 1)
        logit_grad = errors - np.bincount(source_indices, pairing_grad, len(errors))
        grad = design_matrix.transposed_times(logit_grad, len(weights))
        grad = grad + counterfactual_matrix.transposed_times(pairing_grad, len(weights))
        return np.append(
            grad + config.sparsity + config.shrinkage * weights, errors.sum()
        )

    params, first_moment, second_moment = np.zeros((3, len(features) + 1))
    for step in range(TRAINING_STEPS):
        grad = compute_gradient(params[:-1], params[-1])
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        params -= (
            0.2
            * (1 - step / TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        params[:-1] = params[:-1].clip(min=0)
    nonzero_indices = np.flatnonzero(params[:-1])
    return ToxicityModel(
        features[nonzero_indices], params[nonzero_indices], float(params[-1])
    )


def _extract_features(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield the unigram, bigram and stem hashes of every word, one chunk at a time."""
    for chunk in iter_chunks([pa.record_batch({"text": texts})]):
        words, bounds = split_words(replace_punctuation(chunk["text"]))
        encoded = pc.dictionary_encode(words)
        vocabulary, word_ids = (
            pc.utf8_lower(encoded.dictionary),
            encoded.indices.to_numpy(),
        )
        word_hashes = string_hashes(vocabulary)[word_ids]
        prev_hashes = np.append(np.uint64(0), word_hashes)
        prev_hashes[bounds] = 0
        stem_hashes = [
            rehash(
                string_hashes(pc.utf8_slice_codeunits(vocabulary, 0, length)), length
            )[word_ids]
            for length in STEM_LENGTHS
        ]
        hashes = np.column_stack(
            [word_hashes, mix64(3 * prev_hashes[:-1] + word_hashes), *stem_hashes]
        )
        yield RaggedArray(hashes.reshape(-1), bounds * FEATURES_PER_WORD)


def _select_features_by_lift(
    texts: pa.Array, is_toxic: np.ndarray, min_lift: float
) -> np.ndarray:
    toxic_hashes = [
        distinct(hashes).values for hashes in _extract_features(texts.filter(is_toxic))
    ]
    toxic_hashes = np.concatenate([np.zeros(0, np.uint64), *toxic_hashes])
    features, toxic_counts = np.unique(toxic_hashes, return_counts=True)
    features = features[toxic_counts > 1]
    toxic_counts = toxic_counts[toxic_counts > 1]
    benign_counts = np.zeros(len(features))
    for hashes in _extract_features(texts.filter(~is_toxic)):
        seen = np.sort(distinct(hashes).values)
        benign_counts += np.searchsorted(seen, features, "right") - np.searchsorted(
            seen, features
        )
    return features[
        toxic_counts * (~is_toxic).sum()
        >= min_lift * (benign_counts + 1) * is_toxic.sum()
    ]


def _scoring_spans(hashes: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each full text and each window over a long text."""
    window_size = PART_WORDS * FEATURES_PER_WORD
    sizes = hashes.sizes
    window_counts = np.where(sizes > window_size, (sizes - 1) // (window_size // 2), 0)
    text_indices = np.arange(len(sizes))
    parents = np.repeat(text_indices, window_counts)
    offsets = np.minimum(
        concat_ranges(0, window_counts) * (window_size // 2),
        sizes[parents] - window_size,
    )
    starts = hashes.bounds[parents] + offsets
    return (
        np.append(text_indices, parents),
        np.append(hashes.bounds[:-1], starts),
        np.append(hashes.bounds[1:], starts + window_size),
    )


def _build_span_matrix(
    hashes: RaggedArray, starts: np.ndarray, ends: np.ndarray, features: np.ndarray
) -> DesignMatrix:
    """Build one row per span, with saturating term frequencies and length normalisation."""
    columns = find_first_indices(hashes.values, features)
    width = len(features) + 1
    matches = np.flatnonzero(columns >= 0)
    low = np.searchsorted(matches, starts)
    high = np.searchsorted(matches, ends)
    spans = np.repeat(np.arange(len(starts)), high - low)
    matches = matches[concat_ranges(low, high - low)]
    flat_indices, counts = np.unique(
        spans * width + columns[matches], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, width)
    length_norm = (1 + (ends - starts) / (FEATURES_PER_WORD * TYPICAL_WORDS)) ** -0.5
    return DesignMatrix(
        rows, columns, (2 - 1 / counts) * length_norm[rows], len(starts)
    )


def _build_design_matrix(texts: pa.Array, features: np.ndarray) -> DesignMatrix:
    """Build a design matrix with one row per full text."""
    blocks = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    num_rows = 0
    for hashes in _extract_features(texts):
        block = _build_span_matrix(
            hashes, hashes.bounds[:-1], hashes.bounds[1:], features
        )
        blocks.append((num_rows + block.rows, block.columns, block.values))
        num_rows += block.height
    return DesignMatrix(*map(np.concatenate, zip(*blocks, strict=True)), num_rows)


def _build_counterfactual_matrix(
    texts: pa.Array, features: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, DesignMatrix]:
    """Return the source text index of each counterfactual, and their design matrix."""
    source_indices, variants = [], []
    for index, text in enumerate(texts):
        for variant in generate_counterfactuals(
            text.as_py(), config.identity_terms, config.swaps
        ):
            source_indices.append(index)
            variants.append(variant)
    return np.array(source_indices, int), _build_design_matrix(
        pa.array(variants, pa.string()), features
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
