"""Toxicity scoring with a chain of linear classifiers.

Each category has a logistic regression on word frequencies, style features and the predicted
probabilities of the preceding categories. Training uses out-of-fold probabilities, so later models
do not rely on them more than is justified on unseen text. Feature selection is part of fitting a
model and is repeated in every fold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    desc,
    explode,
    expr,
    greatest,
    lit,
    ln,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from lapsewatch.llm.blocks import Block, iter_blocks, lengths_to_offsets
from lapsewatch.llm.corpus import settle, select_texts, exclude_documents
from lapsewatch.llm.style import STYLE_TERM_COUNT, extract_style_terms
from lapsewatch.llm.words import TERM_COUNT, Words
from lapsewatch.operators.parallel import repartition_across_cores

# Word prefixes of these byte lengths are used as terms alongside whole words, to cover inflections.
STEM_LENGTHS = (4, 6)
ALL_TERMS = TERM_COUNT + STYLE_TERM_COUNT

_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChainSettings:
    """Hyperparameters for fitting a classifier chain.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their ids. Each
    model uses the ``max_terms`` terms most associated with its category, among those with a G
    statistic of at least ``min_evidence`` (10.83 is the 0.1% significance level). ``penalty`` is the
    L2 regularization strength.
    """

    max_examples: int = 20_000
    folds: int = 5
    max_terms: int = 512
    min_evidence: float = 10.83
    penalty: float = 0.005


class Features(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format, with ``count`` rows."""

    count: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, block: Block, wanted: np.ndarray) -> Features:
        """Extract features for the terms in the ``wanted`` mask, sorted by row.

        Word features are frequencies per hundred words, damped for short texts and high rates.
        Style features are binary.
        """
        words = Words.folded(block)
        rows, terms, counts = words.term_counts(STEM_LENGTHS)
        word_mask = wanted[terms]
        rates = 100 * counts[word_mask] / (words.per_row()[rows[word_mask]] + 100)
        style_rows, style_terms = extract_style_terms(block, words)
        style_mask = wanted[style_terms]

        rows = np.r_[rows[word_mask], style_rows[style_mask]]
        terms = np.r_[terms[word_mask], style_terms[style_mask]]
        values = np.r_[np.tanh(rates), np.ones(style_mask.sum())].astype(np.float32)
        order = np.argsort(rows, kind="stable")
        return cls(len(block), rows[order], terms[order], values[order])

    def design(self, terms: np.ndarray, previous_probs: np.ndarray) -> np.ndarray:
        """Build a design matrix from the sorted ``terms``, ``previous_probs`` and an intercept."""
        inputs = np.zeros(
            (self.count, len(terms) + previous_probs.shape[1] + 1), np.float32
        )
        mask = np.isin(self.terms, terms)
        inputs[self.rows[mask], np.searchsorted(terms, self.terms[mask])] = self.values[
            mask
        ]
        inputs[:, len(terms) : -1] = previous_probs
        inputs[:, -1] = 1
        return inputs


class CategoryModel(NamedTuple):
    """A category's model: ``weights`` for its ``terms``, preceding categories and the intercept."""

    category: str
    terms: np.ndarray
    weights: np.ndarray


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> list[CategoryModel]:
    """Fit one model per category, in order. ``categories`` names binary columns of ``labels``.

    Null labels are treated as unknown. Conflicting labels for a document resolve to 1, and labels
    with no matching document are ignored. A category with no positive examples is never predicted.
    """
    examples = _build_training_examples(docs, labels, categories, settings)
    selected_terms = _select_terms(examples, len(categories), settings)
    featurize = partial(
        _extract_features, wanted=_build_term_mask([*selected_terms.values()])
    )
    sample = examples.mapInArrow(featurize, _FEATURE_SCHEMA).toArrow().sort_by("doc_id")
    features = Features(
        sample.num_rows,
        pc.list_parent_indices(sample["terms"]).to_numpy(),
        pc.list_flatten(sample["terms"]).to_numpy(),
        pc.list_flatten(sample["values"]).to_numpy(),
    )
    fold_ids = sample["fold"].to_numpy()
    label_matrix = (
        pc.list_flatten(sample["labels"]).to_numpy().reshape(-1, len(categories))
    )

    chain = []
    oof_probs = np.zeros((features.count, len(categories)))
    for category_idx, (category, targets) in enumerate(
        zip(categories, label_matrix.T, strict=True)
    ):
        previous_probs = oof_probs[:, :category_idx]
        has_label = targets >= 0
        terms = selected_terms[category_idx, settings.folds]
        weights = _fit_logistic_regression(
            features.design(terms, previous_probs), targets, has_label, settings.penalty
        )
        chain.append(CategoryModel(category, terms, weights))
        for fold in range(settings.folds if category != categories[-1] else 0):
            inputs = features.design(selected_terms[category_idx, fold], previous_probs)
            held_out = fold_ids == fold
            weights = _fit_logistic_regression(
                inputs, targets, has_label & ~held_out, settings.penalty
            )
            oof_probs[held_out, category_idx] = _sigmoid(inputs[held_out] @ weights)
            del inputs
    return chain


def score_toxicity(docs: DataFrame, chain: Sequence[CategoryModel]) -> DataFrame:
    """Return each document's ``doc_id`` and a ``p_<category>`` probability for every category.

    Null or empty text scores like text with none of the selected terms. Rows with a null id are
    dropped, and duplicate rows count once. Long texts are not truncated, extra columns are ignored,
    and empty input produces empty output.
    """
    columns = ", ".join(f"`p_{model.category}` double" for model in chain)
    return select_texts(docs).mapInArrow(
        partial(_score_batches, chain=chain), f"doc_id bigint, {columns}"
    )


def drop_toxic(
    docs: DataFrame, chain: Sequence[CategoryModel], threshold: float = 0.5
) -> DataFrame:
    """Keep the documents whose probability for the chain's last category is below ``threshold``."""
    score = F.col(f"`p_{chain[-1].category}`")
    return exclude_documents(
        docs, score_toxicity(docs, chain).filter(score >= threshold)
    )


_FEATURE_SCHEMA = (
    "doc_id bigint, fold int, labels array<int>, terms array<int>, values array<float>"
)


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings,
) -> DataFrame:
    """Sample training texts with their ``labels`` (-1 if unknown). Duplicates share a ``fold``."""
    label_cols = [
        F.max(labels[name].cast("boolean")).cast("int") for name in categories
    ]
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(array(*(coalesce(col, lit(-1)) for col in label_cols)).alias("labels"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(settings.max_examples)
    )
    fold = pmod(xxhash64("text"), lit(settings.folds)).cast("int")
    examples = (
        select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("fold", fold)
    )
    return settle(repartition_across_cores(examples, "doc_id"))


def _select_terms(
    examples: DataFrame, n_categories: int, settings: ChainSettings
) -> dict[tuple[int, int], np.ndarray]:
    """Return the sorted terms selected for each model, keyed by (category index, held-out fold).

    The final models use fold number ``settings.folds``, which holds out no examples.
    """
    model_keys = [
        (category_idx, fold)
        for category_idx in range(n_categories)
        for fold in range(settings.folds + 1)
    ]

    def count_labels(category_idx: int, fold: int) -> Column:
        filter_prefix = f"fold != {fold} AND labels[{category_idx}]"
        counts = f"sum(IF({filter_prefix} = 1, count, 0)) AS yes, sum(IF({filter_prefix} = 0, count, 0)) AS no"
        return expr(f"struct({counts})")

    label_counts = array(*(count_labels(*key) for key in model_keys)).alias("tallies")
    totals = (
        examples.groupBy("fold", "labels").count().agg(label_counts).first().tallies
    )
    total_pos, total_neg = (
        lit([t[i] or 0 for t in totals])[F.col("model")] for i in (0, 1)
    )
    n_pos = F.col("tally.yes")
    n_neg = F.col("tally.no")
    rank = row_number().over(
        Window.partitionBy("model").orderBy(desc("evidence"), "term")
    )
    top_terms = (
        examples.mapInArrow(
            partial(_extract_features, wanted=np.ones(ALL_TERMS, bool)), _FEATURE_SCHEMA
        )
        .select("fold", "labels", explode("terms").alias("term"), lit(1).alias("count"))
        # Shuffle first: a term's rows (at most one per example) are smaller than its partial aggregates.
        .repartition("term")
        .groupBy("term")
        .agg(label_counts)
        .select("term", posexplode("tallies").alias("model", "tally"))
        .filter((n_pos > 1) & (n_pos * total_neg > n_neg * total_pos))
        .withColumn(
            "evidence", _g_statistic(n_pos, n_neg, total_pos - n_pos, total_neg - n_neg)
        )
        .filter(F.col("evidence") >= settings.min_evidence)
        .select("model", "term", rank.alias("place"))
        .filter(F.col("place") <= settings.max_terms)
        .toArrow()
    )
    model_ids = top_terms["model"].to_numpy()
    terms = top_terms["term"].to_numpy()
    return {
        key: np.sort(terms[model_ids == model_id])
        for model_id, key in enumerate(model_keys)
    }


def _g_statistic(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute the G-test statistic for independence in the contingency table [[a, b], [c, d]]."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * ln(greatest(count, lit(1))) for count in counts)

    margins = sum_xlogx(a + b, c + d, a + c, b + d)
    return 2 * (sum_xlogx(a, b, c, d, a + b + c + d) - margins)


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, train_mask: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit ridge logistic regression on ``train_mask`` rows by Newton's method with step halving."""
    weights = np.zeros(inputs.shape[1], np.float32)
    if not targets[train_mask].any():
        weights[-1] = -30
        return weights

    def loss(coefs: np.ndarray) -> float:
        logits = (inputs @ coefs).astype(np.float64)
        return (
            np.logaddexp(0, logits) - targets * logits
        ) @ train_mask + penalty / 2 * (coefs @ coefs)

    for _ in range(100):
        probs, current_loss = _sigmoid(inputs @ weights), loss(weights)
        gradient = (train_mask * (probs - targets)).astype(
            np.float32
        ) @ inputs + penalty * weights
        hessian = _weighted_gram(inputs, train_mask * probs * (1 - probs))
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        trials = (
            (weights - step / 2**n_halvings).astype(np.float32)
            for n_halvings in range(10)
        )
        next_weights = next(
            (trial for trial in trials if loss(trial) < current_loss - 1e-4), None
        )
        if next_weights is None:
            break
        weights = next_weights
    return weights


def _weighted_gram(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted Gram matrix in batches to avoid a full copy of ``inputs``."""
    sqrt_weights = np.sqrt(weights).astype(np.float32)[:, None]
    gram = np.zeros((inputs.shape[1], inputs.shape[1]))
    for i in range(0, len(inputs), _ROWS_PER_BATCH):
        scaled = inputs[i : i + _ROWS_PER_BATCH] * sqrt_weights[i : i + _ROWS_PER_BATCH]
        gram += scaled.T @ scaled
    return gram


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits.astype(np.float64)))


def _build_term_mask(term_lists: Sequence[np.ndarray]) -> np.ndarray:
    """Return a boolean mask of the terms that appear in any of ``term_lists``."""
    return np.bincount(np.concatenate(term_lists), minlength=ALL_TERMS) > 0


def _extract_features(
    batches: Iterator[pa.RecordBatch], wanted: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        features = Features.of(block, wanted)
        offsets = lengths_to_offsets(np.bincount(features.rows, minlength=len(block)))
        yield pa.record_batch(
            {name: block.rows[name] for name in ("doc_id", "fold", "labels")}
            | {
                "terms": pa.ListArray.from_arrays(
                    offsets, features.terms.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(offsets, features.values),
            }
        )


def _score_batches(
    batches: Iterator[pa.RecordBatch], chain: Sequence[CategoryModel]
) -> Iterator[pa.RecordBatch]:
    term_mask = _build_term_mask([model.terms for model in chain])
    for block in iter_blocks(batches):
        features = Features.of(block, term_mask)
        probs = np.zeros((len(block), len(chain)))
        for i, model in enumerate(chain):
            inputs = features.design(model.terms, probs[:, :i])
            # Avoid a matrix product, which would round a row's sum differently depending on the block.
            probs[:, i] = _sigmoid(
                (inputs * model.weights).sum(axis=1, dtype=np.float64)
            )
        columns = {f"p_{model.category}": probs[:, i] for i, model in enumerate(chain)}
        yield pa.record_batch({"doc_id": block.rows["doc_id"]} | columns)
