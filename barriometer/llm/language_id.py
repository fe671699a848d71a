"""Word-based language identification with character n-gram backoff (Jauhiainen et al., "HeLI", 2016).

For a word seen in any language, each language's cost is the word's negative log frequency in that language. An
out-of-vocabulary word uses the mean cost of its known n-grams, at the highest order that has a match. The language with
the lowest total cost is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriometer.llm.kernels.arrays import (
    as_binary,
    map_chunks,
    to_bytes_and_offsets,
    sizes_to_offsets,
    row_indices,
    concat_ranges,
    text_chunks,
)
from barriometer.llm.kernels.words import split_lowercase_words
from barriometer.llm.tables import TEXT, TextLookup, join_lookup, columns
from barriometer.llm.workers import BroadcastModel
from barriometer.runtime import repartition_small_scan

UNDETERMINED = "und"

_WORD_SEPARATOR = r"[^\pL\pM]+"
_WHOLE_WORD_ORDER = 0
# An unseen feature counts as this fraction of one occurrence in the language with the most training text.
_UNSEEN_PSEUDOCOUNT = 0.1
# Words in a text are not independent, so cap the effective word count to avoid overconfidence on long texts.
_INDEPENDENT_WORDS = 8
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class _Features:
    """Whole words or n-grams of one order, with per-language log-likelihood ratios relative to an unseen feature."""

    spellings: pa.Array
    offsets: np.ndarray
    languages: np.ndarray
    savings: np.ndarray

    def add_savings(
        self, totals: np.ndarray, word_ids: np.ndarray, terms: pa.Array
    ) -> np.ndarray:
        """Add the mean log ratio of each word's known ``terms`` to ``totals``, and return the matched word ids."""
        feature_ids = pc.index_in(terms, self.spellings).fill_null(-1).to_numpy()
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        sizes = self.offsets[feature_ids + 1] - self.offsets[feature_ids]
        entries = concat_ranges(self.offsets[feature_ids], sizes)
        rows = np.repeat(word_ids, sizes)
        np.add.at(
            totals,
            (rows, self.languages[entries]),
            self.savings[entries] / np.bincount(word_ids)[rows],
        )
        return word_ids


@dataclass(frozen=True)
class LanguageModel:
    """The trained ``languages`` in alphabetical order, and ``features`` keyed by n-gram order (0 for whole words)."""

    languages: list[str]
    features: dict[int, _Features]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``lang_pred`` and ``score`` for each text."""
        words = split_lowercase_words(texts, _WORD_SEPARATOR)
        word_counts = np.diff(words.offsets)
        rows = row_indices(word_counts)
        totals = [
            np.bincount(rows, column[words.indices], len(texts))
            for column in self._savings(words.distinct).T
        ]
        logits = np.array(totals) * np.minimum(
            1, _INDEPENDENT_WORDS / np.maximum(word_counts, 1)
        )
        scores = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        is_identified = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(
            self.languages
        )
        label_ids = np.where(is_identified, logits.argmax(axis=0), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores * is_identified)], ["lang_pred", "score"]
        )

    def _savings(self, words: pa.Array) -> np.ndarray:
        totals = np.zeros((len(words), max(1, len(self.languages))), order="F")
        unscored = np.ones(len(words), bool)
        for order in sorted(
            self.features, key=lambda order: (order != _WHOLE_WORD_ORDER, -order)
        ):
            if not len(pending := np.flatnonzero(unscored)):
                break
            rows, terms = (
                (pending, words)
                if order == _WHOLE_WORD_ORDER
                else _ngrams(words.take(pending), order)
            )
            unscored[self.features[order].add_savings(totals, pending[rows], terms)] = (
                False
            )
        return totals


def train_language_model(
    labelled_docs: DataFrame, sample_chars: int = 12_000_000, max_order: int = 6
) -> LanguageModel:
    """Train a model on rows that have both ``text`` and ``lang``. The label ``und`` is treated as missing.

    The model is fitted on a hash-based sample of distinct texts with at most ``sample_chars`` characters in total,
    split evenly across languages. This bounds the size of the model, which is collected and broadcast.
    """
    docs = labelled_docs.selectExpr("string(lang) AS lang", f"{TEXT} AS text").where(
        f"lang != '{UNDETERMINED}'"
    )
    partial_counts = _sample_per_language(
        docs.where("text != ''"), sample_chars
    ).mapInArrow(
        lambda batches: _count(batches, max_order),
        "lang string, spelling string, n bigint, length bigint",
    )
    counts = (
        partial_counts.groupBy("length", "spelling", "lang")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("spelling")
    )
    languages = counts["lang"].unique().sort()
    tables = {
        order: counts.filter(pc.field("length") == order)
        for order in counts["length"].unique().to_pylist()
    }
    return LanguageModel(
        languages.to_pylist(),
        {order: _build_features(t, languages) for order, t in tables.items()},
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, based only on the full text, and ``score``, its probability among the trained languages.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty. Ties are
    broken alphabetically. Rows are scored independently, and existing columns with these two names are overwritten.
    """
    row = (
        F.col("row")
        .withField("lang_pred", F.col("verdict.lang_pred"))
        .withField("score", F.col("verdict.score"))
    )
    return _with_prediction(docs, model).select(row.alias("row")).select("row.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Drop rows that are predicted as ``und`` or score below ``min_score``, preserving all input columns."""
    is_identified = (F.col("verdict.lang_pred") != UNDETERMINED) & (
        F.col("verdict.score") >= min_score
    )
    return _with_prediction(docs, model).where(is_identified).select("row.*")


def _with_prediction(docs: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = BroadcastModel(
        docs.sparkSession, cloudpickle.loads, cloudpickle.dumps(model)
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return map_chunks(broadcast_model.get().predict, texts, _CHUNK_BYTES)

    # Mark the UDF nondeterministic so Spark evaluates it once per row, however often its result is referenced.
    return repartition_small_scan(docs).select(
        F.struct("*").alias("row"),
        predict_language.asNondeterministic()(F.expr(TEXT)).alias("verdict"),
    )


def _sample_per_language(docs: DataFrame, sample_chars: int) -> DataFrame:
    """Sample about twice each language's character quota (at least one text), then truncate to the quota."""
    docs = docs.selectExpr("*", f"pmod(xxhash64(text), {1 << 52}) / {1 << 52} AS draw")
    stats = TextLookup.of(
        docs.groupBy("lang").agg(
            *columns("sum(length(text)) AS chars", "min(draw) AS first_draw")
        )
    )
    quota = sample_chars // max(1, stats.rows)
    sampled = join_lookup(docs, stats, ["lang"]).where(
        f"draw * chars < {2 * quota} OR draw = first_draw"
    )
    window_spec = "PARTITION BY lang ORDER BY draw ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    remaining_quota = (
        f"{quota} - coalesce(sum(length(text)) OVER ({window_spec}), 0) AS room"
    )
    ranked = (
        sampled.select("lang", "draw", "text")
        .distinct()
        .selectExpr("*", remaining_quota)
    )
    return ranked.where("room > 0").selectExpr(
        "lang", "left(text, int(least(room, length(text)))) AS text"
    )


def _count(
    batches: Iterator[pa.RecordBatch], max_order: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-language word and n-gram counts for each chunk."""
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        words = split_lowercase_words(chunk["text"], _WORD_SEPARATOR)
        languages = chunk["lang"].take(row_indices(np.diff(words.offsets)))
        word_counts = _sum_feature_counts(
            languages,
            words.distinct.take(words.indices),
            np.ones(len(languages), np.int64),
            _WHOLE_WORD_ORDER,
        )
        yield from word_counts.to_batches()
        for order in range(1, max_order + 1):
            rows, ngrams = _ngrams(word_counts["spelling"].combine_chunks(), order)
            yield from _sum_feature_counts(
                word_counts["lang"].take(rows),
                ngrams,
                word_counts["n"].take(rows),
                order,
            ).to_batches()


def _sum_feature_counts(
    languages: pa.Array, terms: pa.Array, counts: pa.Array | np.ndarray, order: int
) -> pa.Table:
    table = pa.table({"lang": languages, "spelling": terms, "n": counts})
    sums = table.group_by(["lang", "spelling"], use_threads=False).aggregate(
        [("n", "sum")]
    )
    return sums.rename_columns({"n_sum": "n"}).append_column(
        "length", pa.array(np.full(len(sums), order))
    )


def _ngrams(words: pa.Array, order: int) -> tuple[np.ndarray, pa.Array]:
    """Pad each word with a space on both sides, and return the source word indices and character n-grams."""
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    data, _ = to_bytes_and_offsets(padded)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    sizes = pc.utf8_length(padded).to_numpy()
    counts = np.maximum(sizes - order + 1, 0)
    starts = concat_ranges(sizes_to_offsets(sizes)[:-1], counts)
    widths = char_offsets[starts + order] - char_offsets[starts]
    return row_indices(counts), as_binary(
        data[concat_ranges(char_offsets[starts], widths)], sizes_to_offsets(widths)
    ).view(pa.string())


def _build_features(counts: pa.Table, languages: pa.Array) -> _Features:
    """Convert counts, which must be sorted by ``spelling``, to log frequencies relative to an unseen feature."""
    terms = counts["spelling"].combine_chunks().dictionary_encode()
    language_ids = pc.index_in(counts["lang"], languages).to_numpy()
    occurrences = counts["n"].to_numpy()
    totals = np.bincount(language_ids, occurrences)
    log_ratios = np.log(occurrences / totals[language_ids]) - np.log(
        _UNSEEN_PSEUDOCOUNT / totals.max()
    )
    return _Features(
        terms.dictionary,
        sizes_to_offsets(np.bincount(terms.indices)),
        language_ids,
        log_ratios,
    )
