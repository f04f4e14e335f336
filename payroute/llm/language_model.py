"""A hierarchical Pitman-Yor bigram model (Teh, 2006), fitted by Gibbs sampling on the whole corpus.

In the Chinese restaurant representation, each context word has a restaurant whose customers are the tokens
that follow it. Each of its tables is a customer of a shared parent restaurant, whose base distribution is
uniform over the vocabulary plus one unknown word. A token's probability is its predictive probability
averaged over several sampled seating arrangements.

Bigrams are sharded by a hash of both words and word totals by a hash of the word. Each sender pre-aggregates
by key and relays merge the partial results, so frequent words do not cause skew. Each Gibbs sweep alternates
between two steps: word shards sample the parent's table counts and each word's weights, then bigram shards
sample each bigram's table count independently given those weights. Words are identified by a 62-bit hash,
and the vocabulary is never pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, when, zeroifnull

from payroute.llm.arrays import distinct, lookup_indices, mix64, sum_by_group
from payroute.llm.blocks import (
    BLOCK_BYTES,
    ROW_BYTES,
    ROW_HASH,
    CorpusSize,
    count_blocks,
    partition_into_blocks,
    with_shuffle_cleanup,
    explode_copies,
)
from payroute.llm.parcels import (
    MESSAGE_SCHEMA,
    filter_by_topic,
    pack_varints,
    post,
    decode_messages,
    build_replies,
    unpack_varints,
)
from payroute.llm.relays import FAN_OUT, RelayNetwork, Topic
from payroute.llm.seating import MAX_TABULATED, sample_tables
from payroute.llm.text import Words, rebatch_by_bytes, utf8
from payroute.runtime import StagedTable, cached

# End-of-text token, also used as the context of the next text's first word.
END = 0
# Maximum number of frequent words given small ids, purely to reduce shuffle size. Other words use their hash.
N_SHORT_IDS = 2**20
LONG_ID = 1 << 62
# Short ids go to words that occur more than once per RAREST_SHORT_BYTES in a 1-in-SAMPLE_ONE_IN sample of texts.
SAMPLE_ONE_IN, RAREST_SHORT_BYTES = 8, 128 << 20
# Log weights are serialized as fixed-point integers: (log + offset) * steps.
LOG_OFFSET, LOG_STEPS = 64, 16_384

# Message topics and their record fields.
BIGRAMS = "bigrams"  # context, word, customers
REPEATED = "repeated"  # bigrams with two or more customers, plus their extra tables summed over the samples
SAMPLED = "sampled"  # final form of REPEATED: index among the repeated bigrams, summed extra tables
WORDS = "words"  # word, count, followers, contexts; per sample: its restaurant's tables, parent customers and tables
EXTRA_TABLES = "extra tables"  # word, tables beyond the first per bigram: as the context, and as the next word
WEIGHTS = "weights"  # reply to EXTRA_TABLES: the word's weight as the context and as the next word
TOTALS = "totals"  # tokens, distinct tokens, parent customers, parent tables

# Topics exchanged between shards during fitting. Relays sum their values by key.
BIGRAM_COUNTS = Topic(BIGRAMS, n_keys=2, n_values=1)
WORD_COUNTS = Topic(WORDS, n_values=3)
TABLE_COUNTS = Topic(EXTRA_TABLES, n_values=2, answer=WEIGHTS, n_answers=2)

SCORES_SCHEMA = "doc_id bigint, copies bigint, n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class PitmanYorConfig:
    """Hyperparameters of the context and parent restaurants, and the length of the Gibbs chain.

    Table counts for dishes with more than ``exact_up_to`` customers are sampled from a binomial approximation.
    None makes all sampling exact, in time quadratic in the largest customer count of any dish.
    """

    discount: float = 0.85
    strength: float = 10.0
    parent_discount: float = 0.5
    parent_strength: float = 10.0
    burn_in: int = 3
    n_samples: int = 3
    seed: int = 13
    exact_up_to: int | None = MAX_TABULATED

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if (
            min(self.strength, self.parent_strength, self.n_samples) <= 0
            or self.burn_in < 0
        ):
            raise ValueError(
                "strengths and n_samples must be positive, and burn_in must not be negative"
            )
        if self.exact_up_to is not None and self.exact_up_to < MAX_TABULATED:
            raise ValueError(f"exact_up_to must be None or at least {MAX_TABULATED}")

    def new_parent_table(
        self, n_tables: int | np.ndarray, n_words: int
    ) -> float | np.ndarray:
        """Return the weight of a new table for one word in a parent restaurant with ``n_tables`` tables."""
        return (self.parent_strength + self.parent_discount * n_tables) / (n_words + 1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: sharded counts and samples in shared storage, and parent customer and table totals per sample."""

    prior: PitmanYorConfig
    shards: DataFrame
    n_shards: int
    short_ids: Broadcast
    n_tokens: int
    n_words: int
    parent_totals: tuple[tuple[int, int], ...]

    def score(
        self,
        docs: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        fan_out: int = FAN_OUT,
        size: CorpusSize | None = None,
    ) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity`` for each row.

        Tokens are the ASCII-lowercased words plus an end token. ``score`` is the text's log10 probability;
        ``base_score`` is the same under an add-one smoothed unigram baseline. Null or blank texts contain only
        the end token, and long texts are never truncated. Duplicate rows and null ids are scored normally.
        Other columns are ignored, and empty input returns no rows. Pass ``size``, if known, to avoid an extra scan.
        """
        blocked_df, n_blocks = partition_into_blocks(docs, block_bytes, size)
        network = RelayNetwork.joining(max(n_blocks, self.n_shards), fan_out)
        scorer = _Scorer(
            self.prior,
            self.n_shards,
            network,
            self.n_tokens,
            self.n_words,
            self.parent_totals,
        )
        short_ids = self.short_ids

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, block_bytes):
                tokens = pack_varints(*_token_ids(batch, short_ids))
                yield from batch.drop_columns("text").append_column(
                    "tokens", tokens
                ).to_batches()

        def look_up_counts(requests_df: DataFrame) -> DataFrame:
            by_shard = requests_df.groupBy("address").cogroup(
                self.shards.groupBy("address")
            )
            return by_shard.applyInArrow(
                lambda key, requests, shard: scorer.answer(
                    key[0].as_py(), requests, shard
                ),
                MESSAGE_SCHEMA,
            )

        blocked_df = blocked_df.select("block", "doc_id", "copies", utf8())
        by_block = blocked_df.mapInArrow(
            encode_batches, "block bigint, doc_id bigint, copies bigint, tokens binary"
        ).groupBy("block")
        requests_df = by_block.applyInArrow(
            lambda key, texts: scorer.ask(key[0].as_py(), texts), MESSAGE_SCHEMA
        )
        with_replies = by_block.cogroup(
            network.exchange(requests_df, scorer.topics, look_up_counts).groupBy(
                "address"
            )
        )
        scores_df = with_replies.applyInArrow(
            lambda texts, replies: scorer.score(texts, replies), SCORES_SCHEMA
        )
        return explode_copies(scores_df).selectExpr(
            *(
                "doc_id",
                "n_tokens",
                "n_known",
                f"{self.n_tokens}L AS train_tokens",
                "base_score",
                "score",
            ),
            "pow(10, -score / n_tokens) AS perplexity",
        )


def fit_language_model(
    docs: DataFrame,
    prior: PitmanYorConfig = PitmanYorConfig(),
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row. The result is independent of row order and partitioning.

    Null and blank texts contribute only the end token, and duplicate rows are counted each time. With empty input,
    every token maps to the unknown word and has probability 1. Each task holds ``block_bytes`` of text or its
    bigrams, and receives messages from at most about ``fan_out`` tasks. The fan-out does not affect the model.
    """
    return _fit(
        docs,
        _collect_corpus_stats(docs, lit(True), block_bytes),
        prior,
        block_bytes,
        fan_out,
    )


def score_corpus(
    docs: DataFrame,
    training: Column,
    prior: PitmanYorConfig = PitmanYorConfig(),
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Fit a model on the rows where ``training`` is true (not false or null), then score all rows.

    Equivalent to fitting and scoring separately, but shares the sizing pass, so the texts are scanned only three times.
    """
    stats = _collect_corpus_stats(docs, training, block_bytes)
    model = _fit(docs.where(training), stats, prior, block_bytes, fan_out)
    return model.score(docs, block_bytes, fan_out, stats.size)


@dataclass(frozen=True)
class _CorpusStats:
    """Statistics from the first pass. ``short_ids`` holds the sorted hashes of frequent words and their ranks."""

    size: CorpusSize
    training_bytes: int
    short_ids: Broadcast


def _collect_corpus_stats(
    docs: DataFrame, training: Column, block_bytes: int
) -> _CorpusStats:
    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, block_bytes):
            words = _tokenize_lowercase(batch)
            sizes = batch.drop_columns("text")
            hashes = words.hashes().view(np.int64)
            yield pa.record_batch(
                [pa.repeat("word", len(hashes)), hashes, np.bincount(words.kinds)],
                sizes.schema,
            )
            yield from sizes.to_batches()

    is_sampled = training & expr(f"pmod({ROW_HASH}, {SAMPLE_ONE_IN}) = 0")
    tagged_df = docs.select(
        when(training, "training row").otherwise("other row").alias("kind"),
        expr(f"{ROW_HASH} AS hash"),
        expr(f"{ROW_BYTES} AS n"),
        when(is_sampled, col("text")).alias("text"),
    )
    tagged_df = with_shuffle_cleanup(tagged_df.select("kind", "hash", "n", utf8()))
    grouped_stats = tagged_df.mapInArrow(
        compute_partial_stats, "kind string, hash bigint, n bigint"
    ).groupBy("kind", "hash")
    with cached(
        grouped_stats.agg(expr("max(n) AS once"), expr("sum(n) AS in_all"))
    ) as stats_df:
        size = CorpusSize.of_distinct_rows(stats_df.where("kind != 'word'"))
        training_bytes = CorpusSize.of_distinct_rows(
            stats_df.where("kind = 'training row'")
        ).n_bytes
        # The frequency threshold scales with corpus size, which bounds the number of words to rank.
        candidates_df = stats_df.where(
            f"kind = 'word' AND in_all > {1 + training_bytes // SAMPLE_ONE_IN // RAREST_SHORT_BYTES}"
        )
        frequent_words = (
            candidates_df.orderBy(desc("in_all"), "hash")
            .limit(N_SHORT_IDS)
            .select("hash")
            .toArrow()
        )
    hashes = frequent_words["hash"].to_numpy().view(np.uint64)
    short_ids = docs.sparkSession.sparkContext.broadcast(
        (np.sort(hashes), np.argsort(hashes).astype(np.int32) + 1)
    )
    return _CorpusStats(size, training_bytes, short_ids)


def _fit(
    docs: DataFrame,
    stats: _CorpusStats,
    prior: PitmanYorConfig,
    block_bytes: int,
    fan_out: int,
) -> LanguageModel:
    spark = docs.sparkSession
    docs = with_shuffle_cleanup(docs.select("text"))
    short_ids = stats.short_ids
    n_shards = count_blocks(stats.training_bytes, block_bytes)
    network = RelayNetwork.joining(n_shards, fan_out)
    bigrams = StagedTable(
        _count_bigrams(docs, short_ids, n_shards, network, block_bytes)
    )

    state, totals, samples = bigrams, None, []
    for sweep_idx in range(1 + prior.burn_in + prior.n_samples):
        sweep = _GibbsSweep(prior, n_shards, network, sweep_idx, totals)
        previous_state = state
        state = StagedTable(sweep.run(state.rows))
        if previous_state is not bigrams:
            previous_state.discard()
        totals = _sum_totals(state.rows)
        if sweep.is_sample:
            samples.append(totals[2:])
    shards_df = bigrams.read(spark).union(
        state.read(spark).where(col("topic").isin(WORDS, SAMPLED))
    )
    return LanguageModel(
        prior, shards_df, n_shards, short_ids, *totals[:2], tuple(samples)
    )


def _tokenize_lowercase(docs: pa.Table) -> Words:
    return Words([text.lower() for text in docs["text"].to_pylist()])


def _token_ids(docs: pa.Table, short_ids: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
    words, (frequent_hashes, ranks) = _tokenize_lowercase(docs), short_ids.value
    hashes = words.hashes()
    ids = (hashes >> 2).view(np.int64) | LONG_ID
    if len(frequent_hashes):
        # Search in sorted order for better CPU cache locality.
        order = np.argsort(hashes)
        indices = np.searchsorted(frequent_hashes, hashes[order]) % len(frequent_hashes)
        is_frequent = frequent_hashes[indices] == hashes[order]
        ids[order[is_frequent]] = ranks[indices[is_frequent]]
    return np.insert(ids[words.kinds], words.bounds[1:], END), words.bounds + np.arange(
        len(words.bounds)
    )


def _encode_bigrams(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct words and each token's bigram, encoded as ``previous_index * len(words) + index``."""
    words, indices = distinct(tokens)
    return words, np.roll(indices, 1) * len(words) + indices


def _bigram_keys(contexts: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    return mix64(mix64(contexts) + next_words.view(np.uint64))


def _index_bigram_words(
    contexts: np.ndarray, next_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words in the bigrams, and the indices of each context and next word into them."""
    words, indices = distinct(np.concatenate([contexts, next_words]))
    return words, *np.split(indices, 2)


def _count_bigrams(
    docs: DataFrame,
    short_ids: Broadcast,
    n_shards: int,
    network: RelayNetwork,
    block_bytes: int,
) -> DataFrame:
    """Count bigrams, returning one message per shard."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # There are fewer partitions than nodes, so hash the partition id to balance the load across relays.
        sender = int(mix64(np.array([TaskContext.get().partitionId()]))[0]) % n_shards
        for batch in rebatch_by_bytes(batches, block_bytes):
            words, pairs = _encode_bigrams(_token_ids(batch, short_ids)[0])
            pairs, counts = np.unique(pairs, return_counts=True)
            contexts = words[pairs // len(words)]
            next_words = words[pairs % len(words)]
            shards = _bigram_keys(contexts, next_words) % n_shards
            yield from network.post(
                BIGRAM_COUNTS, sender, shards, contexts, next_words, counts
            ).to_batches()

    def merge_counts(key: tuple, messages: pa.Table) -> pa.Table:
        contexts, next_words, counts = decode_messages(messages, BIGRAMS, 3).fields
        words, contexts, next_words = _index_bigram_words(contexts, next_words)
        pairs, pair_indices = np.unique(
            contexts * len(words) + next_words, return_inverse=True
        )
        shard = key[0].as_py()
        counts = sum_by_group(pair_indices, counts, len(pairs))
        return post(
            BIGRAMS,
            shard,
            shard,
            words[pairs // len(words)],
            words[pairs % len(words)],
            counts,
        )

    counts_df = docs.select(utf8()).mapInArrow(count_partition, MESSAGE_SCHEMA)
    return network.exchange(
        counts_df,
        [BIGRAM_COUNTS],
        lambda df: df.groupBy("address").applyInArrow(merge_counts, MESSAGE_SCHEMA),
    )


def _sum_totals(state_df: DataFrame) -> tuple[int, int, int, int]:
    columns = ["tokens", "words", "customers", "tables"]

    def decode_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(decode_messages(pa.table(batch), TOTALS, 4).fields), columns
            )

    totals_df = state_df.where(col("topic") == TOTALS).mapInArrow(
        decode_totals, ", ".join(f"{name} bigint" for name in columns)
    )
    return tuple(totals_df.agg(*(zeroifnull(F.sum(name)) for name in columns)).first())


@dataclass(frozen=True)
class _GibbsSweep:
    """One iteration of the Gibbs sampler. Sampling is seeded per shard, so task retries are deterministic."""

    prior: PitmanYorConfig
    n_shards: int
    network: RelayNetwork
    number: int
    totals: tuple[int, int, int, int] | None

    @property
    def is_sample(self) -> bool:
        return self.number > self.prior.burn_in

    @property
    def is_last(self) -> bool:
        return self.number == self.prior.burn_in + self.prior.n_samples

    def run(self, state_df: DataFrame) -> DataFrame:
        """Return the next sampler state. Sweep 0 initializes the state from the bigram counts."""

        def update_parent(counts_df: DataFrame) -> DataFrame:
            messages_df = (
                counts_df.union(state_df.where(col("topic") == WORDS))
                if self.number
                else counts_df
            )
            by_word_shard = messages_df.groupBy("address")
            return by_word_shard.applyInArrow(
                lambda key, messages: self.seat_parent(key[0].as_py(), messages),
                MESSAGE_SCHEMA,
            )

        if self.number == 0:
            initial_df = state_df.mapInArrow(
                lambda batches: self.open_restaurants(batches), MESSAGE_SCHEMA
            )
            return self.network.exchange(
                initial_df, [WORD_COUNTS, TABLE_COUNTS], update_parent
            )
        by_shard = state_df.where(col("topic").isin(REPEATED, WEIGHTS)).groupBy(
            "address"
        )
        sampled_df = by_shard.applyInArrow(
            lambda key, messages: self.seat_contexts(key[0].as_py(), messages),
            MESSAGE_SCHEMA,
        )
        return self.network.exchange(sampled_df, [TABLE_COUNTS], update_parent)

    def open_restaurants(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Initialize each shard's word and table counts. Singleton bigrams always have one table and are not sampled."""
        for batch in batches:
            for row_idx, shard in enumerate(batch["address"].to_pylist()):
                bigrams = decode_messages(
                    pa.table(batch.slice(row_idx, 1)), BIGRAMS, 3
                ).fields
                words, contexts, next_words = _index_bigram_words(*bigrams[:2])
                counts = sum_by_group(next_words, bigrams[2], len(words))
                neighbour_counts = (
                    np.bincount(indices, minlength=len(words))
                    for indices in (contexts, next_words)
                )
                messages = self.network.post(
                    WORD_COUNTS,
                    shard,
                    self._shards_of(words),
                    words,
                    counts,
                    *neighbour_counts,
                )
                yield from messages.to_batches()

                repeated = bigrams[:, bigrams[2] > 1]
                yield from post(
                    REPEATED, shard, shard, *repeated, np.zeros_like(repeated[2])
                ).to_batches()
                initial_extra_tables = (
                    np.rint(repeated[2] ** self.prior.discount).astype(np.int64) - 1
                )
                yield from self._tally(
                    shard, *_index_bigram_words(*repeated[:2]), initial_extra_tables
                ).to_batches()

    def seat_contexts(self, shard: int, messages: pa.Table) -> pa.Table:
        """Sample the table count of each bigram in this shard, given the weights of its two words."""
        *bigrams, customers, extra_table_sums = decode_messages(
            messages, REPEATED, 4
        ).fields
        words, contexts, next_words = _index_bigram_words(*bigrams)
        word_indices, weights = self.network.replies(
            messages, TABLE_COUNTS, shard, self._shards_of(words)
        )
        word_log_weights = np.empty((2, len(words)))
        word_log_weights[:, word_indices] = weights / LOG_STEPS - LOG_OFFSET
        log_weights = (
            word_log_weights[0, contexts]
            + word_log_weights[1, next_words]
            - np.log(self.prior.parent_strength + self.totals[2])
        )
        rng = self._random(shard, 0)
        extra_tables = (
            sample_tables(
                customers, log_weights, self.prior.discount, rng, self.prior.exact_up_to
            )
            - 1
        )
        extra_table_sums = extra_table_sums + extra_tables * self.is_sample
        if self.is_last:
            shard_state = post(
                SAMPLED,
                shard,
                shard,
                np.flatnonzero(extra_table_sums),
                extra_table_sums[extra_table_sums > 0],
            )
        else:
            shard_state = post(
                REPEATED, shard, shard, *bigrams, customers, extra_table_sums
            )
        return pa.concat_tables(
            [shard_state, self._tally(shard, words, contexts, next_words, extra_tables)]
        )

    def seat_parent(self, shard: int, messages: pa.Table) -> pa.Table:
        """Sample the parent table counts of this shard's words, and their weights for the next sweep."""
        prior, rng = self.prior, self._random(shard, 1)
        keys, *fields = decode_messages(
            messages, WORDS, 4 + 3 * max(self.number - prior.burn_in - 1, 0)
        ).fields
        words, word_indices = distinct(keys)
        fields = [sum_by_group(word_indices, field, len(words)) for field in fields]
        requests = decode_messages(messages, EXTRA_TABLES, 3)
        requested_indices = np.searchsorted(words, requests.fields[0])
        context_tables = fields[1] + sum_by_group(
            requested_indices, requests.fields[1], len(words)
        )
        customers = fields[2] + sum_by_group(
            requested_indices, requests.fields[2], len(words)
        )

        new_table_weight = (
            prior.new_parent_table(self.totals[3], self.totals[1])
            if self.totals
            else 1.0
        )
        log_weights = np.full(len(words), np.log(new_table_weight))
        tables = sample_tables(
            customers, log_weights, prior.parent_discount, rng, prior.exact_up_to
        )
        sample = [context_tables, customers, tables] if self.is_sample else []
        totals = np.array(
            [[fields[0].sum()], [len(words)], [customers.sum()], [tables.sum()]]
        )

        # These two auxiliary gamma variables capture all dependence within and across restaurants.
        context_weights = prior.discount * rng.gamma(
            prior.strength / prior.discount + context_tables
        )
        next_word_weights = rng.gamma(
            customers - prior.parent_discount * tables + new_table_weight
        )
        weights = np.rint(
            (
                np.log(np.maximum([context_weights, next_word_weights], 1e-20))
                + LOG_OFFSET
            )
            * LOG_STEPS
        )
        pending_requests = np.arange(0 if self.is_last else len(requested_indices))
        return pa.concat_tables(
            [
                post(WORDS, shard, shard, words, *fields, *sample),
                post(TOTALS, shard, shard, *totals),
                build_replies(
                    WEIGHTS,
                    shard,
                    requests,
                    pending_requests,
                    *weights[:, requested_indices[pending_requests]],
                ),
                filter_by_topic(messages, SAMPLED if self.is_last else REPEATED),
            ]
        )

    def _tally(
        self,
        shard: int,
        words: np.ndarray,
        contexts: np.ndarray,
        next_words: np.ndarray,
        extra_tables: np.ndarray,
    ) -> pa.Table:
        sums = (
            sum_by_group(indices, extra_tables, len(words))
            for indices in (contexts, next_words)
        )
        return self.network.post(
            TABLE_COUNTS, shard, self._shards_of(words), words, *sums
        )

    def _shards_of(self, words: np.ndarray) -> np.ndarray:
        return mix64(words) % self.n_shards

    def _random(self, shard: int, level: int) -> np.random.Generator:
        return np.random.default_rng([self.prior.seed, self.number, level, shard])


@dataclass(frozen=True)
class _Scorer:
    """Scores a block of texts by looking up its distinct words and bigrams in the model shards."""

    prior: PitmanYorConfig
    n_shards: int
    network: RelayNetwork
    n_tokens: int
    n_words: int
    parent_totals: tuple[tuple[int, int], ...]

    @property
    def topics(self) -> tuple[Topic, Topic]:
        word_topic = Topic(WORDS, answer=WORDS, n_answers=1 + 3 * self.prior.n_samples)
        return word_topic, Topic(BIGRAMS, n_keys=2, answer=BIGRAMS, n_answers=2)

    def ask(self, block: int, texts: pa.Table) -> pa.Table:
        word_topic, bigram_topic = self.topics
        words, pairs = _encode_bigrams(unpack_varints(texts["tokens"])[0])
        contexts, next_words = (
            words[indices]
            for indices in divmod(np.unique(pairs, return_counts=True)[0], len(words))
        )
        word_requests = self.network.post(
            word_topic, block, mix64(words) % self.n_shards, words
        )
        shards = _bigram_keys(contexts, next_words) % self.n_shards
        return pa.concat_tables(
            [
                word_requests,
                self.network.post(bigram_topic, block, shards, contexts, next_words),
            ]
        )

    def answer(self, shard: int, messages: pa.Table, model: pa.Table) -> pa.Table:
        """Look up the requested words and bigrams in this shard. Keys not seen in training get no reply."""
        words, counts, _, _, *samples = decode_messages(
            model, WORDS, 4 + 3 * self.prior.n_samples
        ).fields
        requests = decode_messages(messages, WORDS, 1)
        matched, indices = lookup_indices(words, requests.fields[0])
        word_replies = build_replies(
            WORDS,
            shard,
            requests,
            matched,
            *(field[indices] for field in (counts, *samples)),
        )

        bigrams = decode_messages(model, BIGRAMS, 3).fields
        sampled = decode_messages(model, SAMPLED, 2).fields
        extra_tables = np.zeros_like(bigrams[2])
        extra_tables[np.flatnonzero(bigrams[2] > 1)[sampled[0]]] = sampled[1]
        requests = decode_messages(messages, BIGRAMS, 2)
        matched, indices = lookup_indices(
            _bigram_keys(*bigrams[:2]), _bigram_keys(*requests.fields)
        )
        bigram_replies = build_replies(
            BIGRAMS,
            shard,
            requests,
            matched,
            bigrams[2, indices],
            extra_tables[indices],
        )
        return pa.concat_tables([word_replies, bigram_replies])

    def score(self, texts: pa.Table, replies: pa.Table) -> pa.Table:
        prior, block, (word_topic, bigram_topic) = (
            self.prior,
            texts["block"][0].as_py(),
            self.topics,
        )
        tokens, offsets = unpack_varints(texts["tokens"])
        words, pairs = _encode_bigrams(tokens)
        pairs, pair_indices = np.unique(pairs, return_inverse=True)
        contexts, next_words = divmod(pairs, len(words))

        def decode_replies(topic: Topic, keys: np.ndarray) -> np.ndarray:
            values = np.zeros((topic.n_answers, len(keys)))
            matched, matched_values = self.network.replies(
                replies, topic, block, keys % self.n_shards
            )
            values[:, matched] = matched_values
            return values

        counts, *samples = decode_replies(word_topic, mix64(words))
        customers, extra_tables = decode_replies(
            bigram_topic, _bigram_keys(words[contexts], words[next_words])
        )
        weight = customers - prior.discount * (
            (customers > 0) + extra_tables / prior.n_samples
        )
        for sample_idx, (total_customers, total_tables) in enumerate(
            self.parent_totals
        ):
            context_tables, parent_customers, parent_tables = samples[
                3 * sample_idx : 3 * sample_idx + 3
            ]
            discounted_counts = parent_customers - prior.parent_discount * parent_tables
            parent_probs = discounted_counts + prior.new_parent_table(
                total_tables, self.n_words
            )
            parent_probs /= prior.parent_strength + total_customers
            weight += (
                (prior.strength + prior.discount * context_tables)[contexts]
                * parent_probs[next_words]
                / prior.n_samples
            )

        def sum_per_text(pair_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(pair_values[pair_indices], offsets[:-1])

        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "copies": texts["copies"],
                "n_tokens": np.diff(offsets),
                "n_known": sum_per_text((counts > 0).astype(np.int64)[next_words]),
                "base_score": sum_per_text(
                    np.log10((counts + 1) / (self.n_tokens + self.n_words + 1))[
                        next_words
                    ]
                ),
                "score": sum_per_text(
                    np.log10(weight / (prior.strength + counts[contexts]))
                ),
            }
        )
