"""Score toxicity with a linear classifier trained by weak supervision."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    avg,
    broadcast,
    col,
    desc,
    get,
    isnotnull,
    isnull,
    transform,
    xxhash64,
)

from tillhouse.llm.batches import (
    Batches,
    Columns,
    expand_counts,
    list_offsets,
    to_list_array,
    map_batches,
    map_rows,
    slices,
)
from tillhouse.llm.frames import (
    bounded_sample,
    with_carried_columns,
    to_valid_utf8,
    extract_words,
    working_space,
)
from tillhouse.llm.label_model import LabelModel, fit_label_model, sigmoid
from tillhouse.llm.lexicons import find_terms, mine_terms, rate_per_hit, split_words
from tillhouse.llm.voters import LEXICONS, PATTERNS, LabelingFunctions
from tillhouse.operators.keyed import top_per_key
from tillhouse.sources.scratch import materialise

# Vote pattern counts are collected to the driver, and there can be 2**MAX_VOTERS patterns.
MAX_VOTERS = 20

_MINED_VOTERS = 5
_GRADIENT_DESCENT_STEPS = 1500
# L2 regularisation strengths for the shared weight and the per-term weights.
_SHARED_PENALTY, _OWN_PENALTY = 0.01, 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on term frequencies, with its labeling function names and label model."""

    terms: list[str]
    weights: np.ndarray
    bias: float
    voters: list[str]
    label_model: LabelModel

    def scores(self, texts: pa.Array) -> np.ndarray:
        text_idx, term_idx, term_freqs = _extract_features(texts, self.terms)
        return sigmoid(
            self.bias
            + np.bincount(text_idx, term_freqs * self.weights[term_idx], len(texts))
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the probability that each `text` is toxic as `score`, based on the text alone.

    Null and empty texts score the same as any text with no toxic terms. Duplicate rows are kept.
    """
    input_df = with_carried_columns(docs, keep, text=to_valid_utf8())
    return map_rows(
        input_df, lambda batch: [model.scores(batch["text"])], "score double"
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_rows: int = 10_000,
) -> ToxicityModel:
    """Train a toxicity model on `docs`.

    `labels` maps `doc_id` to `toxic` (0 or 1) for a few documents, and may be empty.

    1. Mine terms from the labelled texts and distribute them round-robin into extra lexicons.
    2. Apply all labeling functions to all documents and fit the label model on vote pattern counts.
    3. Mine terms again using the label model's posteriors, and fit the classifier to those targets.

    Steps 1 and 3 use at most `sample_rows` labelled and `sample_rows` unlabelled documents. Exact
    duplicates and most near-duplicates are dropped from that sample, so a heavily duplicated text
    does not make all its words look toxic. Null and conflicting labels are treated as missing. A
    model trained on no documents gives every text a low score.
    """
    with working_space(docs.sparkSession):
        texts = docs.select("doc_id", to_valid_utf8().alias("text"))
        label_sample = bounded_sample(_resolve_labels(labels), sample_rows, "doc_id")
        texts = texts.join(
            broadcast(materialise(label_sample, "labels")), "doc_id", "left"
        )
        unlabelled_sample = bounded_sample(
            texts.filter(isnull("label")), sample_rows, "doc_id", "text"
        )
        examples = _drop_near_duplicates(
            texts.filter(isnotnull("label")).union(unlabelled_sample)
        )
        examples = materialise(examples, "examples")

        mined_terms = mine_terms(examples.filter(isnotnull("label")))
        lexicon_indices = range(min(_MINED_VOTERS, len(mined_terms)))
        mined_lexicons = {
            f"mined_{i}": mined_terms[i::_MINED_VOTERS] for i in lexicon_indices
        }
        labeling_functions = LabelingFunctions({**lexicons, **mined_lexicons}, patterns)
        label_model = _train_label_model(texts, labeling_functions)

        training_df = materialise(
            _with_posteriors(examples, labeling_functions, label_model),
            "posterior-labels",
        )
        terms = list(
            dict.fromkeys([*mine_terms(training_df), *labeling_functions.terms])
        )
        return ToxicityModel(
            terms,
            *_fit_classifier(training_df, terms),
            labeling_functions.names,
            label_model,
        )


def _resolve_labels(labels: DataFrame) -> DataFrame:
    label = avg(col("toxic").cast("double")).alias("label")
    return labels.groupBy("doc_id").agg(label).filter(col("label").isin(0, 1))


def _drop_near_duplicates(texts: DataFrame) -> DataFrame:
    """Deduplicate texts by the MinHash of their word trigrams, preferring labelled rows."""
    words = col("words")
    trigram_hashes = transform(
        words, lambda _, i: xxhash64(*(get(words, i + k) for k in range(3)))
    )
    hashed_df = texts.withColumn("words", extract_words(col("text")))
    hashed_df = hashed_df.select(
        "text", "label", array_min(trigram_hashes).alias("lowest")
    )
    return top_per_key(hashed_df, ["lowest"], [desc("label"), xxhash64("text")]).drop(
        "lowest"
    )


def _train_label_model(
    texts: DataFrame, labeling_functions: LabelingFunctions
) -> LabelModel:
    if not 0 < len(labeling_functions.names) <= MAX_VOTERS:
        raise ValueError(f"there must be 1 to {MAX_VOTERS} voters, mined ones included")
    bit_positions = np.arange(len(labeling_functions.names))
    votes_df = map_rows(
        with_carried_columns(texts, ["label"], text=col("text")),
        lambda batch: [labeling_functions.vote(batch["text"]) @ (1 << bit_positions)],
        "votes long",
    )
    pattern_counts = votes_df.groupBy("votes", "label").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    vote_masks, labels, row_counts = (
        column.to_numpy() for column in pattern_counts.columns
    )
    return fit_label_model(vote_masks[:, None] >> bit_positions & 1, row_counts, labels)


def _with_posteriors(
    examples: DataFrame, labeling_functions: LabelingFunctions, label_model: LabelModel
) -> DataFrame:
    def label_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slices(batches, "text"):
            labels = batch["label"].to_numpy(zero_copy_only=False)
            posterior = label_model.posterior(labeling_functions.vote(batch["text"]))
            yield batch["text"], np.where(np.isnan(labels), posterior, labels)

    return map_batches(examples, label_partition, "text string, label double")


def _extract_features(
    texts: pa.Array, terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse term frequency matrix as text indices, term indices and values."""
    words = split_words(texts)
    hits = find_terms(words, terms)
    flat_idx, counts = np.unique(hits.text * len(terms) + hits.term, return_counts=True)
    text_idx, term_idx = np.divmod(flat_idx, max(len(terms), 1))
    return text_idx, term_idx, counts * rate_per_hit(words)[text_idx]


def _fit_classifier(
    training_df: DataFrame, terms: Sequence[str]
) -> tuple[np.ndarray, float]:
    def featurise_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slices(batches, "text"):
            text_idx, term_idx, term_freqs = _extract_features(batch["text"], terms)
            offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
            yield batch["label"], to_list_array(term_idx, offsets), to_list_array(
                term_freqs, offsets
            )

    schema = "label double, terms array<int>, rates array<double>"
    table = map_batches(training_df, featurise_partition, schema).toArrow()
    labels, term_lists, freq_lists = (
        column.combine_chunks() for column in table.columns
    )
    text_idx, _ = expand_counts(np.diff(list_offsets(term_lists)))
    return _fit_logistic_regression(
        labels.to_numpy(),
        text_idx,
        term_lists.flatten().to_numpy(),
        freq_lists.flatten().to_numpy(),
        len(terms),
    )


def _fit_logistic_regression(
    targets: np.ndarray,
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    values: np.ndarray,
    num_features: int,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias with RMSProp, given a sparse matrix and soft targets in [0, 1].

    Each weight is the sum of a shared and a per-term component, so rare terms shrink towards the
    typical weight.
    """
    if not len(targets):
        return np.zeros(num_features), -10.0
    parameters = np.zeros(num_features + 2)
    squared_grads = np.full(num_features + 2, 1e-12)
    penalties = np.array([0, _SHARED_PENALTY, *[_OWN_PENALTY] * num_features])
    for _ in range(_GRADIENT_DESCENT_STEPS):
        bias = parameters[0]
        weights = parameters[1] + parameters[2:]
        errors = (
            sigmoid(
                bias + np.bincount(row_idx, values * weights[col_idx], len(targets))
            )
            - targets
        )
        term_grads = np.bincount(col_idx, values * errors[row_idx], num_features)
        gradient = (
            np.concatenate([[errors.sum(), term_grads.sum()], term_grads])
            + penalties * parameters
        )
        squared_grads = 0.99 * squared_grads + gradient**2
        parameters -= 0.5 * gradient / np.sqrt(squared_grads + 1e-12)
    return parameters[1] + parameters[2:], float(parameters[0])
