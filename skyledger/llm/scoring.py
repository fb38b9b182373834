"""Text scoring with a hidden Markov model (HMM) language model.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. Each token
seen at least `MIN_SYMBOL_COUNT` times gets its own HMM symbol. All other tokens map to one shared
symbol, which therefore learns where out-of-vocabulary words occur. Its probability is divided among
them in proportion to their smoothed counts, with half a count reserved for unseen tokens. A
single-state model is thus equivalent to the unigram model used as the baseline.

Training token counts are exact. The vocabulary is unbounded, so it stays in a DataFrame sharded by
word hash. Texts are grouped into blocks, and each block looks up the counts and emission weights of
its distinct words in the shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.arrays import splitmix64, sizes_to_offsets, sort_with_indices
from skyledger.llm.batches import (
    Batches,
    to_binary_array,
    byte_sizes,
    flatten_bytes,
    rebatch_by_bytes,
    chunk_texts,
)
from skyledger.llm.exchange import (
    make_block_id,
    unpack_concatenated,
    cogroup_apply,
    pack_arrays,
    unpack_arrays,
    build_wave_filters,
)
from skyledger.llm.frames import checkpoint, checkpoint_wide, text_bytes
from skyledger.llm.hidden_markov import (
    SHARED_SYMBOL,
    MarkovChain,
    Hmm,
    baum_welch,
    to_symbol_ids,
    gather_weights,
)
from skyledger.llm.words import WHITESPACE_TABLE, split_words
from skyledger.sources.scratch import release

PSEUDO_COUNT = 0.5
MIN_SYMBOL_COUNT = 3
BYTES_AT_ONCE = 2**20
BLOCK_BYTES = 2**24
# Each pass shuffles a word once per block, so training uses fewer, larger blocks.
TRAINING_BLOCK_BYTES = 2**26
CARRIED_WORD_BYTES = 32

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END = b""

# A row holds either encoded texts of a block or, if `shard` is set, the block's words for that shard.
_BLOCKS = pa.schema(
    {
        "block": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        **dict.fromkeys(["lengths", "codes"], pa.binary()),
        "shard": pa.int64(),
        **dict.fromkeys(["letters", "sizes", "counts"], pa.binary()),
    }
)
# A row holds either a shard's vocabulary or, if `block` is set, the indices of that block's words in it.
_SHARDS = (
    "shard long, letters binary, sizes binary, counts binary, keys binary, amounts binary, "
    "tokens long, words long, amount double, block long, places binary"
)
_ANSWERS = "block long, shard long, counts binary, places binary, weights binary"
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class _CommonWords:
    """Frequent symbols shipped with the scoring tasks to avoid shard lookups."""

    words: pa.Array
    counts: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class TextModel:
    """A trained language model. `shards` stores all words, their counts and their weights."""

    shards: DataFrame
    shard_count: int
    train_tokens: int
    smoothed_total: float
    shared_amount: float
    common: _CommonWords
    chain: MarkovChain

    @property
    def vocabulary(self) -> DataFrame:
        """The full vocabulary, with columns `word` and `count`."""
        return self.shards.drop("weights").mapInArrow(
            _unpack_word_counts, "word binary, count long"
        )

    @property
    def hmm(self) -> Hmm:
        """The HMM over the common words, in order, followed by the shared symbol."""
        return self.chain.over([self.common.weights])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each input row.

        `score` is the log10 probability of the whole text, and `base_score` is the same under the
        unigram model. `n_known` counts the tokens seen in training. A null or empty text is scored
        as just the end token. Null and duplicate ids are preserved, and other columns are ignored.
        """
        input_df = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
        blocks = _build_encoded_blocks(
            input_df, self.shard_count, self.common.words, BLOCK_BYTES
        )
        texts = blocks.where(col("shard").isNull()).select(
            "block", "doc_ids", "lengths", "codes"
        )
        lookup_requests = blocks.dropna(subset="shard").select(
            "block", "shard", "letters", "sizes"
        )
        lookup_fn = partial(_look_up_words, len(self.chain.start))
        score_fn = partial(
            _score_block,
            self.chain,
            self.common,
            self.smoothed_total,
            self.shared_amount,
        )
        scored_dfs = []
        for wave_filter in build_wave_filters(texts):
            lookup_results = cogroup_apply(
                self.shards,
                lookup_requests.where(wave_filter),
                "shard",
                lookup_fn,
                _ANSWERS,
            )
            scored_dfs.append(
                checkpoint_wide(
                    cogroup_apply(
                        texts.where(wave_filter),
                        lookup_results,
                        "block",
                        score_fn,
                        _SCORES,
                    )
                )
            )
        release(blocks)
        return reduce(DataFrame.union, scored_dfs)


def fit_text_model(
    docs: DataFrame,
    states: int = 16,
    passes: int = 8,
    max_symbols: int = 8192,
    common_words: int = 2**18,
    segment_tokens: int = 512,
    seed: int = 0,
) -> TextModel:
    """Train a language model on every token in the `text` column, including duplicate rows.

    `max_symbols` and `common_words` do not affect scores: the smaller of the two caps the number of
    symbols shipped with the scoring tasks, and all others are looked up in the shards. Training
    restarts the Markov chain every `segment_tokens` tokens to bound memory use; scoring never does.
    With no training text, the only token is the unseen token and every score is 0.
    """
    common_limit = min(max_symbols, common_words)
    if not (states > 0 and segment_tokens > 0 and common_limit >= 0):
        raise ValueError(
            "need states, segment_tokens > 0 and max_symbols, common_words >= 0"
        )
    input_df = docs.select(
        lit(None).cast("long").alias("doc_id"), text_bytes().alias("text")
    )
    total_bytes = input_df.agg(zeroifnull(F.sum(length("text")))).first()[0]
    cores = docs.sparkSession.sparkContext.defaultParallelism
    shard_count = max(total_bytes // BLOCK_BYTES + 1, cores)
    # Blocks cannot span tasks, so coalesce small partitions, balancing them across the cores.
    input_df = input_df.coalesce(
        cores * (total_bytes // (cores * TRAINING_BLOCK_BYTES) + 1)
    )
    blocks = _build_encoded_blocks(
        input_df, shard_count, pa.array([], pa.binary()), TRAINING_BLOCK_BYTES
    )
    block_counts = blocks.dropna(subset="shard").select(
        "block", "shard", "letters", "sizes", "counts"
    )
    aggregated = checkpoint_wide(
        block_counts.groupBy("shard").applyInArrow(_build_shard_vocabulary, _SHARDS)
    )
    vocab = aggregated.where(col("block").isNull())
    sum_exprs = [zeroifnull(F.sum(name)) for name in ("tokens", "words", "amount")]
    train_tokens, vocab_size, symbol_total = vocab.agg(*sum_exprs).first()
    smoothed_total = train_tokens + PSEUDO_COUNT * (vocab_size + 1)

    sequences = blocks.where(col("shard").isNull()).select("block", "lengths", "codes")
    block_indices = aggregated.dropna(subset="block").select("block", "shard", "places")
    symbols = vocab.select("shard", "keys", "amounts")
    shared_amount = smoothed_total - symbol_total
    chain, weights = baum_welch(
        sequences,
        block_indices,
        symbols,
        shared_amount,
        states,
        passes,
        segment_tokens,
        seed,
    )
    release(blocks)
    vocab = vocab.select("shard", "letters", "sizes", "counts")
    shards = checkpoint(
        vocab.join(weights.select("shard", "weights").hint("merge"), "shard")
    )
    release(aggregated, weights)
    common = _select_common_words(shards, shard_count, common_limit, states)
    return TextModel(
        shards, shard_count, train_tokens, smoothed_total, shared_amount, common, chain
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = split_words(texts, WHITESPACE_TABLE)
    sizes = np.insert(words.sizes, words.per_text.cumsum(), len(_END))
    return to_binary_array(words.letters(), sizes), words.per_text + 1


def _keys(tokens: pa.Array) -> np.ndarray:
    words = split_words(tokens, WHITESPACE_TABLE)
    keys = np.zeros(len(tokens), np.uint64)
    keys[words.per_text > 0] = words.hashes()
    return keys


def _word_columns(words: pa.Array, counts: np.ndarray) -> dict[str, pa.Array]:
    data, offsets = flatten_bytes(words)
    return {
        "letters": pack_arrays([data], np.uint8),
        "sizes": pack_arrays([np.diff(offsets)], np.int32),
        "counts": pack_arrays([counts], np.int64),
    }


def _words(rows: pa.Table | pa.RecordBatch) -> pa.Array:
    return to_binary_array(
        unpack_concatenated(rows["letters"], np.uint8),
        unpack_concatenated(rows["sizes"], np.int32),
    )


def _build_encoded_blocks(
    df: DataFrame, shard_count: int, common_vocab: pa.Array, block_bytes: int
) -> DataFrame:
    """Dictionary-encode texts per block, numbering common words first, then the block's others by shard."""

    def encode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes, block_index = [], 0, 0
        for batch in rebatch_by_bytes(batches, "text", BYTES_AT_ONCE):
            tokens, lengths = _tokenize(batch["text"])
            # Copy the ids, since a slice would keep the whole batch of texts in memory.
            buffer.append(
                (
                    pa.concat_arrays([batch["doc_id"]]),
                    tokens.dictionary_encode(),
                    lengths,
                )
            )
            buffered_bytes += batch.nbytes
            if buffered_bytes >= block_bytes:
                yield from _encode_block(
                    make_block_id(block_index), buffer, shard_count, common_vocab
                )
                buffer = []
                buffered_bytes = 0
                block_index = block_index + 1
        if buffer:
            yield from _encode_block(
                make_block_id(block_index), buffer, shard_count, common_vocab
            )
            buffer.clear()
        pa.default_memory_pool().release_unused()

    return checkpoint_wide(df.mapInArrow(encode_partition, from_arrow_schema(_BLOCKS)))


def _encode_block(
    block: int, parts: list[tuple], shard_count: int, common_vocab: pa.Array
) -> Iterator[pa.RecordBatch]:
    dictionaries = [common_vocab, *(tokens.dictionary for _, tokens, _ in parts)]
    encoded = pa.chunked_array(dictionaries).dictionary_encode()
    indices = np.concatenate([chunk.indices for chunk in encoded.chunks])
    words = encoded.chunks[-1].dictionary[len(common_vocab) :]
    pa.default_memory_pool().release_unused()
    keys = np.concatenate(
        [_keys(words[:0]), *map(_keys, chunk_texts(words, BYTES_AT_ONCE))]
    )
    shards, order = sort_with_indices((splitmix64(keys) % shard_count).astype(np.int64))
    code_map = np.arange(len(common_vocab) + len(words), dtype=np.int32)
    code_map[len(common_vocab) + order] = len(common_vocab) + np.arange(len(words))
    _, *codes_by_part = np.split(
        code_map[indices], np.cumsum(list(map(len, dictionaries)))[:-1]
    )

    def make_row(**columns: pa.Array | list) -> pa.RecordBatch:
        null_columns = dict.fromkeys(_BLOCKS.names, [None])
        return pa.record_batch(
            {**null_columns, "block": [block], **columns}, schema=_BLOCKS
        )

    counts = np.zeros(len(code_map), np.int64)
    for (doc_ids, tokens, lengths), codes in zip(parts, codes_by_part):
        counts[codes] += np.bincount(tokens.indices)
        yield make_row(
            doc_ids=pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            lengths=pack_arrays([lengths], np.int64),
            codes=pack_arrays([codes.take(tokens.indices.to_numpy())], np.int32),
        )
    words = words.take(order)
    counts = counts[len(common_vocab) :]
    shard_ids, sizes = np.unique(shards, return_counts=True)
    for shard, (start, stop) in zip(shard_ids, pairwise(sizes_to_offsets(sizes))):
        yield make_row(
            shard=[shard], **_word_columns(words[start:stop], counts[start:stop])
        )


def _build_shard_vocabulary(counted: pa.Table) -> pa.Table:
    """Aggregate a shard's word counts and map each block's words to symbol indices.

    Words are sorted by descending count, so those with their own symbol come first.
    """
    encoded = _words(counted).dictionary_encode()
    indices = encoded.indices.to_numpy()
    counts = np.zeros(len(encoded.dictionary), np.int64)
    counts_by_block = unpack_arrays(counted["counts"], np.int64)
    np.add.at(counts, indices, np.concatenate(counts_by_block))
    order = np.argsort(-counts, kind="stable")
    words = encoded.dictionary.take(order)
    counts = counts[order]
    smoothed_counts = counts[counts >= MIN_SYMBOL_COUNT] + PSEUDO_COUNT
    symbol_indices = np.full(len(words), SHARED_SYMBOL)
    symbol_indices[order[: len(smoothed_counts)]] = np.arange(len(smoothed_counts))
    symbol_indices = np.split(
        symbol_indices[indices], np.cumsum(list(map(len, counts_by_block)))[:-1]
    )
    vocab_row = {
        "shard": counted["shard"][:1],
        **_word_columns(words, counts),
        "keys": pack_arrays([_keys(words[: len(smoothed_counts)])], np.uint64),
        "amounts": pack_arrays([smoothed_counts], float),
        "tokens": [counts.sum()],
        "words": [len(words)],
        "amount": [smoothed_counts.sum()],
    }
    block_indices = counted.select(["shard", "block"]).append_column(
        "places", pack_arrays(symbol_indices, np.int32)
    )
    return pa.concat_tables(
        [pa.table(vocab_row), block_indices], promote_options="default"
    )


def _unpack_word_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "letters", BYTES_AT_ONCE):
        yield pa.record_batch(
            {
                "word": _words(batch),
                "count": unpack_concatenated(batch["counts"], np.int64),
            }
        )


def _select_common_words(
    shards: DataFrame, shard_count: int, limit: int, states: int
) -> _CommonWords:
    """Collect up to `limit` short symbols from among the most frequent in each shard."""

    def select_top_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            words = _words(shard)
            counts = unpack_concatenated(shard["counts"], np.int64)
            is_eligible = (counts >= MIN_SYMBOL_COUNT) & (
                byte_sizes(words) <= CARRIED_WORD_BYTES
            )
            indices = np.flatnonzero(is_eligible)[: -(-limit // shard_count)]
            weights = gather_weights(shard, list(indices[:, None]), states)
            columns = [words.take(indices), counts[indices], weights]
            yield pa.record_batch(columns, ["word", "count", "weights"])

    table = shards.mapInArrow(
        select_top_words, "word binary, count long, weights binary"
    ).toArrow()
    table = table.sort_by([("count", "descending"), ("word", "ascending")])[:limit]
    weights = unpack_concatenated(table["weights"], np.float32)
    return _CommonWords(
        table["word"].combine_chunks(), table["count"].to_numpy(), weights
    )


def _look_up_words(states: int, shard: pa.Table, asked: pa.Table) -> pa.Table:
    counts = np.append(unpack_concatenated(shard["counts"], np.int64), 0)
    word_indices = (
        pc.index_in(_words(asked), _words(shard)).fill_null(len(counts) - 1).to_numpy()
    )
    offsets = sizes_to_offsets(
        np.array([len(sizes) for sizes in unpack_arrays(asked["sizes"], np.int32)], int)
    )
    word_indices = [word_indices[start:stop] for start, stop in pairwise(offsets)]
    symbol_indices = [
        np.where(counts[idx] >= MIN_SYMBOL_COUNT, idx, SHARED_SYMBOL)
        for idx in word_indices
    ]
    return pa.table(
        {
            "block": asked["block"],
            "shard": asked["shard"],
            "counts": pack_arrays([counts[idx] for idx in word_indices], np.int64),
            "places": pack_arrays(symbol_indices, np.int32),
            "weights": gather_weights(shard, symbol_indices, states),
        }
    )


def _score_block(
    chain: MarkovChain,
    common: _CommonWords,
    smoothed_total: float,
    shared_amount: float,
    texts: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    answers = answers.sort_by("shard")
    hmm = chain.over([common.weights, *unpack_arrays(answers["weights"], np.float32)])
    counts = np.append(common.counts, unpack_concatenated(answers["counts"], np.int64))
    symbol_indices = np.append(
        np.arange(len(common.words)), unpack_concatenated(answers["places"], np.int32)
    )
    codes = unpack_concatenated(texts["codes"], np.int32)
    lengths = unpack_concatenated(texts["lengths"], np.int64)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[codes], sizes_to_offsets(lengths)[:-1])

    smoothed_counts = counts + PSEUDO_COUNT
    rare_word_log_probs = sum_per_text(
        np.where(
            symbol_indices == SHARED_SYMBOL,
            np.log10(smoothed_counts / shared_amount),
            0,
        )
    )
    return pa.table(
        {
            "doc_id": pc.list_flatten(texts["doc_ids"]),
            "n_tokens": lengths,
            "n_known": sum_per_text(np.sign(counts)),
            "base_score": sum_per_text(np.log10(smoothed_counts / smoothed_total)),
            "score": hmm.log10_likelihoods(
                to_symbol_ids(symbol_indices)[codes], lengths
            )
            + rare_word_log_probs,
        }
    )
