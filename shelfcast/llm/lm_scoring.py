"""Document scoring with a recurrent language model trained on the corpus itself.

Documents are tokenized into words, with ASCII letters lowercased, followed by an end token. The job
has four steps, none of which samples its input:

1. Count the training tokens.
2. Encode every document. The most frequent tokens get their own symbol in the network. Other words
   are hashed to a bucket (``family``) by their first two bytes, and their probability within the
   bucket is based on their count. This gives any text a valid probability, even with unseen words.
3. Train for one epoch, using one shard of the training documents per round. Tasks start each round
   from the same weights, and the resulting weights are averaged (McDonald et al., 2010).
4. Score every document with the network, without truncation.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
)

from shelfcast.llm.batches import (
    Batches,
    build_binary_column,
    flatten_binary_column,
    limit_arrow_batch_size,
    sizes_to_offsets,
    rebatch_by_size,
)
from shelfcast.llm.gru import END, Adam, Gru
from shelfcast.llm.rows import spread
from shelfcast.llm.words import WHITE_SPACE, split_into_words, text_or_empty
from shelfcast.sources.scratch import stage

SMOOTHING = 0.1

_NUM_WORD_BUCKETS = 31
_END_TOKEN = ""
_BATCH_BYTES = 8 * 1024 * 1024
_BATCHES_PER_COUNT = 4
_MAX_TRAINING_TASKS = 2048
_AVERAGING_TASKS = 16
_SYMBOL_TYPE = np.dtype("<u2")
_MODEL_SCHEMA = "tokens long, weights binary"
_ENCODED_SCHEMA = """doc_id long, held_out boolean, symbols binary, n_tokens long, n_known long,
    log_counts double, log_shares double, unlisted array<string>"""


@dataclass(frozen=True)
class ModelSettings:
    """Network dimensions and training hyperparameters.

    Counts for up to ``listed_words`` words are broadcast; the rest are looked up with a join.
    """

    symbols: int = 4096
    classes: int = 40
    embedding_size: int = 16
    hidden_size: int = 24
    window_steps: int = 16
    shares: int = 4
    learning_rate: float = 0.02
    listed_words: int = 2**18
    seed: int = 0


@dataclass(frozen=True)
class _Vocabulary:
    """The broadcast vocabulary and the smoothed total count of each bucket.

    ``listed`` holds the end token followed by the most frequent words, by descending count.
    """

    listed: pa.Table
    own_symbols: int
    family_masses: np.ndarray
    tokens: int
    distinct: int


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    settings: ModelSettings = ModelSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the documents where ``held_out`` is not true, then score all documents.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (from a unigram baseline with additive
    ``SMOOTHING``) and the network's ``score``. Both scores are log10 probabilities.

    Text that is null or has no words is encoded as just the end token. Ids may be null or
    duplicated, and duplicate rows are counted each time. Words with equal counts are ranked
    lexicographically. With no training documents, the network stays untrained. Empty input produces
    an empty result.
    """
    if not 1 <= settings.symbols <= np.iinfo(_SYMBOL_TYPE).max - _NUM_WORD_BUCKETS:
        raise ValueError("the symbols of the network must fit into 16 bits")
    texts = limit_arrow_batch_size(docs).select(
        col(id_column).cast("long").alias("doc_id"),
        coalesce(lit(held_out), lit(False)).alias("held_out"),
        text_or_empty(text_column).alias("text"),
    )
    texts = spread(texts)
    sc = docs.sparkSession.sparkContext
    train_texts = texts.filter("NOT held_out").select("text")
    counts = train_texts.mapInArrow(
        _count_batches, "word string, family byte, count long"
    )
    counts = stage(
        counts.groupBy("word", "family").agg(F.sum("count").alias("count")), "words"
    )
    vocabulary = _build_vocabulary(counts, settings)

    encode = partial(
        _encode_batches,
        listed=sc.broadcast(vocabulary.listed),
        own_symbols=vocabulary.own_symbols,
        family_masses=vocabulary.family_masses,
    )
    encoded = texts.mapInArrow(encode, _ENCODED_SCHEMA)
    encoded = stage(encoded.withColumn("row", monotonically_increasing_id()), "symbols")
    model = _train(
        encoded.filter("NOT held_out"), _init_model(vocabulary, settings), settings
    )

    scoring_input = encoded.drop("unlisted")
    schema = f"{scoring_input.drop('symbols').schema.toDDL()}, log_symbols double"
    scored = scoring_input.mapInArrow(partial(_score_batches, model=model), schema)
    log_total = math.log10(vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1))
    return scored.join(
        _compute_rare_word_corrections(encoded, counts), "row", "left"
    ).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known + coalesce(found, 0) AS n_known",
        f"{vocabulary.tokens}L AS train_tokens",
        f"log_counts + coalesce(gain, 0) - n_tokens * {log_total!r}D AS base_score",
        "log_symbols + log_shares + coalesce(gain, 0) AS score",
    )


def _hash_to_buckets(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_binary_column(words, np.uint8)
    data, starts, lengths = (
        np.append(data, np.zeros(2, np.uint8)),
        offsets[:-1],
        np.diff(offsets),
    )
    first_byte, second_byte = (
        np.where(lengths > i, data[starts + i], 0).astype(np.int32) for i in (0, 1)
    )
    return ((256 * first_byte + second_byte) % _NUM_WORD_BUCKETS).astype(np.int8)


def _count_batches(batches: Batches) -> Batches:
    for batch_group in batched(
        rebatch_by_size(batches, "text", _BATCH_BYTES), _BATCHES_PER_COUNT
    ):
        words = pa.chunked_array(
            split_into_words(batch["text"], WHITE_SPACE)[0] for batch in batch_group
        )
        words, counts = words.value_counts().flatten()
        words = pa.concat_arrays([words, pa.array([_END_TOKEN])])
        counts = np.append(counts, sum(map(len, batch_group)))
        yield pa.record_batch(
            {"word": words, "family": _hash_to_buckets(words), "count": counts}
        )


def _build_vocabulary(counts: DataFrame, settings: ModelSettings) -> _Vocabulary:
    # Use a histogram of word counts to find the frequency cutoff for the broadcast vocabulary.
    histogram = (
        counts.groupBy("count").agg(count("*").alias("words")).orderBy(desc("count"))
    )
    histogram = histogram.limit(settings.listed_words + 1).toArrow()
    exceeds_limit = np.cumsum(histogram["words"].to_numpy()) > settings.listed_words
    count_cutoff = int(histogram["count"].to_numpy()[exceeds_limit].max(initial=0))
    top_words = counts.filter(
        (col("count") > count_cutoff) | (col("word") == _END_TOKEN)
    )
    top_words = top_words.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    is_end = pc.field("word") == _END_TOKEN
    end_row = {
        "word": _END_TOKEN,
        "family": 0,
        "count": sum(top_words.filter(is_end)["count"].to_pylist()),
    }
    vocab_table = pa.concat_tables(
        [pa.Table.from_pylist([end_row], top_words.schema), top_words.filter(~is_end)]
    )

    token_counts, distinct_counts = np.zeros((2, _NUM_WORD_BUCKETS), np.int64)
    for bucket, *totals in (
        counts.groupBy("family").agg(F.sum("count"), count("*")).collect()
    ):
        token_counts[bucket], distinct_counts[bucket] = totals
    shortlist = vocab_table[: settings.symbols]
    shortlist_buckets = shortlist["family"].to_numpy()
    shortlist_counts = shortlist["count"].to_numpy()
    n_rare_tokens = token_counts - np.bincount(
        shortlist_buckets, shortlist_counts, _NUM_WORD_BUCKETS
    )
    n_rare_words = distinct_counts - np.bincount(
        shortlist_buckets, shortlist_counts > 0, _NUM_WORD_BUCKETS
    )
    bucket_masses = n_rare_tokens + SMOOTHING * (n_rare_words + 1)
    return _Vocabulary(
        vocab_table,
        len(shortlist),
        bucket_masses,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
    )


def _encode_batches(
    batches: Batches, listed: Broadcast, own_symbols: int, family_masses: np.ndarray
) -> Batches:
    """Encode each document as symbols and compute its count-based score terms.

    Words outside the broadcast vocabulary are treated as unseen until a later join corrects them.
    """
    known_words = listed.value["word"].combine_chunks()
    counts = np.append(listed.value["count"].to_numpy(), 0)
    log_counts = np.log10(counts + SMOOTHING)
    log_masses = np.log10(family_masses)
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        words, word_offsets = split_into_words(batch["text"], WHITE_SPACE)
        ranks = pc.index_in(words, known_words).fill_null(len(known_words)).to_numpy()
        is_unlisted = ranks == len(known_words)
        unlisted_offsets = sizes_to_offsets(is_unlisted)[word_offsets].astype(np.int32)
        buckets = _hash_to_buckets(words.filter(ranks >= own_symbols))

        ranks = np.insert(ranks, word_offsets[1:], END)
        offsets = word_offsets + np.arange(len(word_offsets))
        is_rare = ranks >= own_symbols
        token_log_counts = log_counts[ranks]
        log_shares = np.zeros(len(ranks))
        log_shares[is_rare] = token_log_counts[is_rare] - log_masses[buckets]
        symbols = ranks.astype(_SYMBOL_TYPE)
        symbols[is_rare] = buckets.astype(_SYMBOL_TYPE) + own_symbols
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "symbols": build_binary_column(symbols, offsets),
                "n_tokens": np.diff(offsets),
                "n_known": np.diff(word_offsets)
                - np.diff(unlisted_offsets)
                + (counts[END] > 0),
                "log_counts": np.add.reduceat(token_log_counts, offsets[:-1]),
                "log_shares": np.add.reduceat(log_shares, offsets[:-1]),
                "unlisted": pa.ListArray.from_arrays(
                    unlisted_offsets, words.filter(is_unlisted)
                ),
            }
        )


def _compute_rare_word_corrections(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """Count each row's unlisted words that were seen in training, and sum their score corrections.

    Frequent words are in the broadcast vocabulary, so they never reach this join.
    """
    words = encoded.select("row", explode("unlisted").alias("word")).join(
        counts, "word"
    )
    correction = F.sum(log10(1 + col("count") / SMOOTHING))
    return words.groupBy("row").agg(count("*").alias("found"), correction.alias("gain"))


def _init_model(vocabulary: _Vocabulary, settings: ModelSettings) -> Gru:
    """Initialize the network to match the unigram model. Frequent symbols get smaller classes."""
    shortlist_size = vocabulary.own_symbols
    frequencies = vocabulary.listed["count"].to_numpy()[:shortlist_size] + SMOOTHING
    cumulative_mass = np.cumsum(np.sqrt(frequencies))
    starts = np.searchsorted(
        cumulative_mass,
        cumulative_mass[-1] * np.arange(settings.classes) / settings.classes,
    )
    class_starts = np.concatenate(
        [np.unique(starts), shortlist_size + np.arange(_NUM_WORD_BUCKETS + 1)]
    )
    model = Gru(class_starts, settings.embedding_size, settings.hidden_size)
    model.start_from(
        np.concatenate([frequencies, vocabulary.family_masses]), settings.seed
    )
    return model


def _train(train_docs: DataFrame, model: Gru, settings: ModelSettings) -> Gru:
    for shard in range(settings.shares):
        learning_rate = settings.learning_rate * (1 - shard / settings.shares)
        train_partition = partial(
            _train_batches, model=model, rate=learning_rate, steps=settings.window_steps
        )
        partial_averages = (
            train_docs.filter(f"pmod(xxhash64(row), {settings.shares:d}) = {shard}")
            .select("symbols")
            .coalesce(_MAX_TRAINING_TASKS)
            .mapInArrow(train_partition, _MODEL_SCHEMA)
            .repartition(_AVERAGING_TASKS)
            .mapInArrow(_average_models, _MODEL_SCHEMA)
        )
        for average in _average_models(partial_averages.toArrow().to_batches()):
            model.weights = flatten_binary_column(average["weights"], np.float32)[
                0
            ].copy()
    return model


def _serialize_model(n_tokens: int, weights: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"tokens": [n_tokens], "weights": [weights.astype(np.float32).tobytes()]}
    )


def _train_batches(batches: Batches, model: Gru, rate: float, steps: int) -> Batches:
    optimizer, n_tokens = Adam(model.weights, rate), 0
    for batch in rebatch_by_size(batches, "symbols", _BATCH_BYTES):
        symbols, _ = flatten_binary_column(batch["symbols"], _SYMBOL_TYPE)
        n_tokens += len(symbols)
        for gradient in model.gradients(symbols, steps):
            optimizer.step(gradient)
    if n_tokens:
        yield _serialize_model(n_tokens, model.weights)


def _average_models(batches: Batches) -> Batches:
    """Yield the average of the input models, if any, weighted by their training token counts."""
    n_tokens, weighted_sum = 0, 0.0
    for batch in filter(len, batches):
        counts, (weights, _) = batch["tokens"].to_numpy(), flatten_binary_column(
            batch["weights"], np.float32
        )
        weighted_sum = weighted_sum + counts @ weights.reshape(len(batch), -1)
        n_tokens += int(counts.sum())
    if n_tokens:
        yield _serialize_model(n_tokens, weighted_sum / n_tokens)


def _score_batches(batches: Batches, model: Gru) -> Batches:
    for batch in rebatch_by_size(batches, "symbols", _BATCH_BYTES):
        log_probs = model.log_likelihoods(
            *flatten_binary_column(batch["symbols"], _SYMBOL_TYPE)
        ) / np.log(10)
        yield batch.drop_columns("symbols").append_column(
            "log_symbols", pa.array(log_probs)
        )
