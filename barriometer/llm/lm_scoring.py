"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

A target n-gram model is trained on a target corpus, and a background model on all documents. Both use the same
vocabulary, order and smoothing, and the background counts are scaled to the size of the target so that smoothing has
the same weight in both.

Both models stay distributed. Texts are tokenised into blocks. Each block sends its distinct n-grams and their local
counts to the buckets that own them, and each bucket responds with the corpus-wide counts. An n-gram is therefore
shuffled once per block, regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barriometer.llm.kernels import ngram_counts
from barriometer.llm.kernels.ngram_counts import CORPORA, ModelParameters
from barriometer.llm.tables import TEXT, columns, materialize
from barriometer.runtime import parallelism, repartition_small_scan

_TOKENS_PER_BUCKET = 1_000_000
_BLOCK_SCHEMA = (
    "block bigint, target_tokens bigint, background_tokens bigint, "
    "documents array<struct<doc_id: bigint, target: boolean, background: boolean, length: bigint>>, "
    "words binary, tokens binary"
)
_RESPONSE_SCHEMA = (
    "n bigint, bucket bigint, block bigint, target binary, background binary"
)
_REQUEST_SCHEMA = f"{_RESPONSE_SCHEMA}, keys binary"
_VOCABULARY_SCHEMA = f"{_RESPONSE_SCHEMA}, ids binary, target_unknown bigint, background_unknown bigint, n_words bigint, last_id bigint"
_SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, target_loss double, background_loss double, score double"


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame | Column,
    order: int = 2,
    min_count: int = 2,
    smoothing: float = 100.0,
) -> DataFrame:
    """Return each document's mean per-token loss under both models, in bits, and their difference as ``score``.

    A lower score means a document is closer to ``target``, which is either a DataFrame of texts or a predicate on
    ``docs``. Tokens are lowercased runs of letters and digits, plus an end-of-text token. The vocabulary contains words
    that occur at least ``min_count`` times in the target; all others map to one unknown token. Each n-gram probability
    is smoothed towards the next lower order, with a prior weight of ``smoothing`` observations. Scoring is
    leave-one-out: a document's own counts are excluded so that neither model benefits from memorising it.

    A null or empty text has only the end-of-text token. Duplicate rows are counted and scored separately, null ids pass
    through, and other columns are ignored. With an empty target, both models are uniform and every score is 0.
    """
    if order < 1 or min_count < 1 or smoothing <= 0:
        raise ValueError(
            "The order, the least count and the smoothing must be positive."
        )
    is_target = target.eqNullSafe(True) if isinstance(target, Column) else F.lit(False)
    corpus = repartition_small_scan(
        docs.select(*columns("bigint(doc_id)", TEXT), is_target, F.lit(True))
    )
    if isinstance(target, DataFrame):
        corpus = corpus.union(target.selectExpr("bigint(NULL)", TEXT, "true", "false"))
    blocks = materialize(
        corpus.toDF("doc_id", "text", *CORPORA).mapInArrow(
            ngram_counts.tokenise, _BLOCK_SCHEMA
        )
    )
    token_counts = blocks.selectExpr(*_corpus_sums_sql("tokens")).first()
    num_buckets = max(
        parallelism(docs.sparkSession), -(-sum(token_counts) // _TOKENS_PER_BUCKET)
    )

    word_requests = blocks.mapInArrow(
        lambda batches: ngram_counts.build_word_requests(batches, num_buckets),
        _REQUEST_SCHEMA,
    )
    vocabulary = materialize(
        word_requests.groupBy("bucket").applyInArrow(
            lambda requests: ngram_counts.build_vocabulary(
                requests, num_buckets, min_count
            ),
            _VOCABULARY_SCHEMA,
        )
    )
    *unknown_counts, vocab_size, last_id = vocabulary.selectExpr(
        *_corpus_sums_sql("unknown"), "sum(n_words)", "max(last_id)"
    ).first()
    models = ModelParameters(
        order,
        smoothing,
        num_buckets,
        (vocab_size or 0) + 1,
        last_id or 0,
        tuple(token_counts),
        tuple(unknown_counts),
    )

    responses = vocabulary.select("n", "bucket", "block", "target", "background", "ids")
    if order > 1:
        ngram_requests = _apply_per_block(
            blocks, responses, models.ask_about_ngrams, _REQUEST_SCHEMA
        )
        ngram_responses = materialize(
            ngram_requests.groupBy("n", "bucket").applyInArrow(
                ngram_counts.count_ngrams, _RESPONSE_SCHEMA
            )
        )
        responses = responses.unionByName(ngram_responses, allowMissingColumns=True)
    return _apply_per_block(
        blocks.where("background_tokens > 0"), responses, models.score, _SCORE_SCHEMA
    )


def _corpus_sums_sql(suffix: str) -> list[str]:
    """Return SQL expressions that sum the target and background columns with the given suffix."""
    return [f"coalesce(sum({corpus}_{suffix}), 0)" for corpus in CORPORA]


def _apply_per_block(
    blocks: DataFrame, responses: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Cogroup blocks with their responses and apply ``func`` to each block."""
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def apply(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return func(block, block_responses) if len(block) else empty_table

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(apply, schema)
    )
