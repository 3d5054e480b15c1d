"""Language identification by lowest cross-entropy under per-language character models.

A tenth of the training texts is first held out to calibrate the confidence scores and the
cross-entropy rejection thresholds. The final models are then fitted on all texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    create_map,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.llm.blocks import (
    Block,
    iter_blocks,
    lengths_to_offsets,
    coalesce_batches,
    find_run_bounds,
)
from lapsewatch.llm.corpus import settle, select_texts
from lapsewatch.llm.kneser_ney import (
    ENTRY_KEYS,
    CharacterModel,
    merge_overflow_entries,
    get_entry_keys,
    estimate,
    extract_ngrams,
    compute_probabilities,
)

UNDETERMINED = "und"
CALIBRATION_ONE_IN = 10
TEMPERATURES = tuple(2 ** (step / 2) for step in range(-2, 13))

_BLOCK_BYTES = 2 * 1024 * 1024
_COUNTS_PER_BATCH = 1_000_000
_PREDICTION_SCHEMA = (
    "doc_id bigint, lang string, score double, cross_entropy double, accepted boolean"
)


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for the model ``order``, the in-memory n-gram limit and the rejection rate.

    Remaining n-grams are fetched by a join, so ``max_ngrams`` affects the cost but not the result.
    ``false_rejections`` is the fraction of known-language texts that may be rejected as outliers.
    """

    order: int = 4
    max_ngrams: int = 2_000_000
    false_rejections: float = 0.01


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language ``models``, with their cross-entropy rejection thresholds in ``limits``.

    ``overflow`` is the table of model entries that did not fit in memory, if any.
    """

    models: dict[str, CharacterModel]
    overflow: DataFrame | None = None
    temperature: float = 1.0
    limits: dict[str, float] = field(default_factory=dict)

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each non-empty text's bits per character under each model, and its length."""
        models = list(self.models.values())
        ngrams, lengths = extract_ngrams(texts, models[0].order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        surprisals = -np.log2(compute_probabilities(models, unique_ngrams))
        bits = [
            np.add.reduceat(surprisal.take(indices), starts) for surprisal in surprisals
        ]
        return np.column_stack(bits) / lengths[:, None], lengths


def fit_identifier(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageIdentifier:
    """Fit a model for each ``lang`` on all of its texts, ignoring rows with a null ``lang``."""
    # Split on the text hash so that duplicates cannot leak between the training and holdout sets.
    is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_ONE_IN)) == 0
    texts = select_texts(docs, "lang").where(col("lang").isNotNull())
    texts = texts.withColumn("held_back", is_holdout)
    schema = "lang string, held_back boolean, gram bigint, count bigint"
    counts = settle(
        texts.mapInArrow(partial(_count_ngrams, order=settings.order), schema)
        .groupBy("lang", "held_back", "gram")
        .agg(F.sum("count").alias("count"))
    )
    fit = partial(estimate, order=settings.order, max_ngrams=settings.max_ngrams)
    uncalibrated = LanguageIdentifier(*fit(counts.where("NOT held_back")))
    if not uncalibrated.models:
        return LanguageIdentifier(*fit(counts))
    holdout = texts.where("held_back").where(
        col("lang").isin(list(uncalibrated.models))
    )
    return LanguageIdentifier(
        *fit(counts), *_calibrate(uncalibrated, holdout, settings.false_rejections)
    )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Return each document's ``doc_id`` and the ``lang`` with the lowest ``cross_entropy``.

    ``score`` is the calibrated probability of that language among the known ones. The prediction is
    ``accepted`` unless the score is below ``min_score`` or the cross-entropy is abnormally high, as
    it is for noise and unknown languages. Ties go to the language that sorts first.

    A text that is null or has no letters is ``und`` with score 0, as is every text if no model was
    fitted. Rows with a null id are dropped, and duplicate rows count once. Long texts are not
    truncated, other columns are ignored, and empty input produces empty output.
    """
    return _score_texts(
        select_texts(docs),
        identifier,
        partial(_predict, min_score=min_score),
        _PREDICTION_SCHEMA,
    )


def _score_texts(
    texts: DataFrame, identifier: LanguageIdentifier, score_fn: Callable, schema: str
) -> DataFrame:
    """Apply ``score_fn`` to the texts, supplying all the model entries they require.

    If there is an overflow table, texts are hashed into buckets, each joined with its entries.
    """
    in_memory = replace(identifier, overflow=None)
    if identifier.overflow is None:
        return texts.mapInArrow(partial(score_fn, identifier=in_memory), schema)
    order = next(iter(in_memory.models.values())).order
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def get_required_keys(bucket: pa.Table) -> pa.Table:
        _, valid_texts = _select_texts_with_letters(
            Block.of(pa.concat_batches(bucket.to_batches()))
        )
        keys = get_entry_keys(extract_ngrams(valid_texts, order)[0], order)
        return pa.table(keys.assign(lot=bucket["lot"][0].as_py()))

    def score_bucket(bucket: pa.Table, entries: pa.Table) -> pa.Table:
        by_lang = entries.to_pandas().groupby("lang") if len(entries) else []
        merged = in_memory.models | {
            lang: merge_overflow_entries(in_memory.models[lang], group)
            for lang, group in by_lang
        }
        scored = score_fn(
            bucket.combine_chunks().to_batches(),
            identifier=replace(in_memory, models=merged),
        )
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in scored], arrow_schema
        )

    total_bytes = texts.selectExpr("sum(length(text) + 8L)").first()[0] or 0
    bucket_id = pmod(xxhash64("doc_id"), lit(total_bytes // _BLOCK_BYTES + 1))
    buckets = texts.withColumn("lot", bucket_id).groupBy("lot")
    keys = buckets.applyInArrow(
        get_required_keys, "size int, key bigint, is_context boolean, lot bigint"
    )
    entries = settle(keys.join(identifier.overflow.hint("merge"), ENTRY_KEYS))
    return buckets.cogroup(entries.groupBy("lot")).applyInArrow(score_bucket, schema)


def _calibrate(
    identifier: LanguageIdentifier, holdout: DataFrame, false_rejection_rate: float
) -> tuple[float, dict[str, float]]:
    """Return the temperature with the lowest holdout log loss, and per-language thresholds."""
    schema = "lang string, cross_entropy double, losses array<double>"
    scored = settle(_score_texts(holdout, identifier, _evaluate_temperatures, schema))
    losses = array(*(F.sum(col("losses")[i]) for i in range(len(TEMPERATURES))))
    lang_stats = scored.groupBy("lang").agg(avg("cross_entropy"), losses).collect()
    if not lang_stats:
        return 1.0, {}
    temperature = TEMPERATURES[
        np.sum([loss for _, _, loss in lang_stats], axis=0).argmin()
    ]
    # Low-resource languages have too few texts for their own quantile, so all share one factor.
    means = create_map(
        *(lit(value) for lang, mean, _ in lang_stats for value in (lang, mean))
    )
    ratio_to_mean = col("cross_entropy") / means[col("lang")]
    factor = scored.agg(
        percentile_approx(ratio_to_mean, 1 - false_rejection_rate)
    ).first()[0]
    return temperature, {lang: mean * factor for lang, mean, _ in lang_stats}


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    """Compute log posteriors, scaling by sqrt(length) because characters are highly correlated."""
    logits = -entropies * np.sqrt(lengths)[:, None] / temperature
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _select_texts_with_letters(block: Block) -> tuple[np.ndarray, list[str]]:
    """Return the indices and lowercased texts of the rows that contain a letter."""
    texts = [text.decode(errors="replace") for text in block.rows["text"].to_pylist()]
    rows = np.flatnonzero([any(map(str.isalpha, text)) for text in texts])
    return rows, [texts[row].lower() for row in rows]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    def iter_block_counts() -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, _BLOCK_BYTES):
            rows, texts = _select_texts_with_letters(block)
            groups: dict[tuple[str, bool], list[str]] = {}
            keys = zip(
                block.column("lang")[rows], block.column("held_back")[rows].tolist()
            )
            for key, text in zip(keys, texts):
                groups.setdefault(key, []).append(text)
            for (lang, is_holdout), group_texts in groups.items():
                ngrams = np.sort(extract_ngrams(group_texts, order)[0])
                bounds = find_run_bounds(ngrams)
                labels = [
                    pa.repeat(value, len(bounds) - 1) for value in (lang, is_holdout)
                ]
                columns = [*labels, ngrams[bounds[:-1]].view(np.int64), np.diff(bounds)]
                yield pa.record_batch(
                    columns, names=["lang", "held_back", "gram", "count"]
                )

    for batch in coalesce_batches(iter_block_counts(), _COUNTS_PER_BATCH):
        names = batch.column_names
        sums = (
            pa.table(batch)
            .group_by(names[:-1], use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from sums.select([*names[:-1], "count_sum"]).rename_columns(
            names
        ).to_batches()


def _evaluate_temperatures(
    batches: Iterator[pa.RecordBatch], identifier: LanguageIdentifier
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, _BLOCK_BYTES):
        rows, texts = _select_texts_with_letters(block)
        if not texts:
            continue
        langs = block.column("lang")[rows]
        label_mask = langs[:, None] == np.array(list(identifier.models), object)
        entropies, lengths = identifier.cross_entropies(texts)
        losses = [
            -_log_posteriors(entropies, lengths, t)[label_mask] for t in TEMPERATURES
        ]
        yield pa.record_batch(
            {
                "lang": langs,
                "cross_entropy": entropies[label_mask],
                "losses": list(np.transpose(losses)),
            }
        )


def _predict(
    batches: Iterator[pa.RecordBatch], identifier: LanguageIdentifier, min_score: float
) -> Iterator[pa.RecordBatch]:
    known_langs = np.array(list(identifier.models), object)
    limits = np.array([identifier.limits.get(lang, np.inf) for lang in known_langs])
    for block in iter_blocks(batches, _BLOCK_BYTES):
        langs = np.full(len(block), UNDETERMINED, object)
        accepted = np.zeros(len(block), bool)
        scores = np.zeros(len(block))
        min_entropies = np.full(len(block), np.nan)
        rows, texts = _select_texts_with_letters(block)
        if texts and identifier.models:
            entropies, lengths = identifier.cross_entropies(texts)
            best_idx = entropies.argmin(axis=1)
            log_probs = _log_posteriors(entropies, lengths, identifier.temperature)
            langs[rows], min_entropies[rows] = known_langs[best_idx], entropies.min(
                axis=1
            )
            scores[rows] = np.exp(log_probs.max(axis=1))
            accepted[rows] = (scores[rows] >= min_score) & (
                min_entropies[rows] <= limits[best_idx]
            )
        yield pa.record_batch(
            {
                "doc_id": block.rows["doc_id"],
                "lang": langs,
                "score": scores,
                "cross_entropy": pa.array(min_entropies, from_pandas=True),
                "accepted": accepted,
            }
        )
