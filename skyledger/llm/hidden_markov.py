"""Hidden Markov models of symbol sequences, trained with distributed Baum-Welch.

The forward-backward recursions are scaled as in Rabiner (1989). Each task vectorizes them over many
sequences sorted by descending length, so the sequences active at any step are a prefix of those
active at the previous step.

The vocabulary size is unbounded. Emission weights are kept in a sharded table, and each block of
sequences receives only the weights of the symbols it contains.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.llm.arrays import (
    expand_ranges,
    splitmix64,
    sizes_to_offsets,
    segment_ids,
    slice_by_size,
)
from skyledger.llm.batches import Batches
from skyledger.llm.exchange import (
    unpack_concatenated,
    cogroup_apply,
    pack_arrays,
    stream_blocks_with_responses,
    unpack_arrays,
    build_wave_filters,
)
from skyledger.llm.frames import checkpoint_wide
from skyledger.sources.scratch import release

SYMBOLS_PER_BATCH = 2**18
ROWS_PER_BATCH = 8
# Sentinel index for the one symbol that belongs to no shard.
SHARED_SYMBOL = -1

_CACHED_ROWS = 2048
# Start, transition and shared-symbol counts are aggregated under this extra shard id.
_CHAIN_SHARD = -1
_RESPONSES_SCHEMA = "block long, shard long, places binary, weights binary"
_COUNTS_SCHEMA = "shard long, places binary, counts binary"
_WEIGHTS_SCHEMA = "shard long, weights binary, mass binary"


@dataclass(frozen=True)
class Hmm:
    """HMM parameters: P(first state), P(next state | state) by row, P(symbol | state) by column."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each concatenated sequence, over all state paths."""
        order, active_counts = _sort_by_length_desc(lengths)
        starts = sizes_to_offsets(lengths)[order]
        log_probs = np.zeros(len(lengths))
        state_probs = self.start[None]
        ones = np.ones_like(self.start)
        for step, num_active in enumerate(active_counts.tolist()):
            forward = self.emissions.take(symbols[starts[:num_active] + step], axis=0)
            forward *= state_probs[:num_active]
            scale = forward @ ones
            log_probs[:num_active] += np.log10(scale)
            forward /= scale[:, None]
            state_probs = forward @ self.transitions
        return log_probs[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return expected start, transition and emission counts, stacked with a column per state."""
        return self.summed_counts([(symbols, lengths)])

    def summed_counts(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Sum `expected_counts` over (symbols, lengths) batches, loading one batch at a time."""
        states = len(self.start)
        emissions = self.emissions.astype(np.float32, copy=False)
        counts = np.zeros((1 + states + len(emissions), states))
        for symbols, lengths in batches:
            offsets = sizes_to_offsets(lengths)
            for chunk in slice_by_size(lengths, SYMBOLS_PER_BATCH):
                chunk_symbols = symbols[offsets[chunk.start] : offsets[chunk.stop]]
                self._add_counts(counts, emissions, chunk_symbols, lengths[chunk])
        return counts

    def _add_counts(
        self,
        counts: np.ndarray,
        emissions: np.ndarray,
        symbols: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        order, active_counts = _sort_by_length_desc(lengths)
        symbols_by_step = symbols[
            sizes_to_offsets(lengths)[order][expand_ranges(0, active_counts)]
            + segment_ids(active_counts)
        ]
        symbols_by_step = symbols_by_step.astype(np.intp)
        states = len(self.start)
        steps = [
            slice(*bounds)
            for bounds in pairwise(sizes_to_offsets(active_counts).tolist())
        ]
        transitions = self.transitions.astype(np.float32)
        ones = np.ones(states, np.float32)
        evidence = emissions.take(symbols_by_step, axis=0)

        posterior = np.empty_like(evidence)
        state_probs = self.start[None].astype(np.float32)
        for step in steps:
            step_evidence = evidence[step]
            state_probs = state_probs[: step.stop - step.start]
            step_evidence /= ((step_evidence * state_probs) @ ones)[:, None]
            state_probs = (
                np.multiply(step_evidence, state_probs, out=posterior[step])
                @ transitions
            )

        transition_sums = np.zeros((states, states))
        for next_step, prev_step in pairwise(reversed(steps)):
            next_evidence = evidence[next_step]
            active_rows = slice(prev_step.start, prev_step.start + len(next_evidence))
            transition_sums += posterior[active_rows].T @ next_evidence
            backward = next_evidence @ transitions.T
            posterior[active_rows] *= backward
            evidence[active_rows] *= backward

        counts[0] += posterior[steps[0]].sum(axis=0)
        counts[1 : 1 + states] += transition_sums * self.transitions
        _scatter_add(counts[1 + states :], symbols_by_step, posterior)


@dataclass(frozen=True)
class MarkovChain:
    """HMM parameters excluding the sharded emission weights.

    P(symbol | state) is the symbol's weight divided by the state's `mass`. `shared` holds the
    weights of the shared symbol.
    """

    start: np.ndarray
    transitions: np.ndarray
    shared: np.ndarray
    mass: np.ndarray

    def over(self, weights: list[np.ndarray]) -> Hmm:
        """Build an `Hmm` from flattened emission weights, appending the shared symbol last."""
        emissions = np.concatenate([*weights, self.shared]).reshape(-1, len(self.start))
        emissions /= self.mass
        return Hmm(self.start, self.transitions, emissions)


def baum_welch(
    sequences: DataFrame,
    links: DataFrame,
    symbols: DataFrame,
    shared_amount: float,
    states: int,
    passes: int,
    segment_length: int,
    seed: int = 0,
) -> tuple[MarkovChain, DataFrame]:
    """Train on checkpointed tables of packed arrays. Return the chain and `weights` per `shard`.

    - `sequences` has a `block` id and the `lengths` and `codes` of its non-empty sequences.
    - `links` maps each `block`'s codes, in shard order, to indices (`places`) within a `shard`.
    - `symbols` has each `shard`'s `amounts` and `keys`. The amounts are smoothed counts that are
      split across the states, so no symbol ever has zero probability. The keys seed the initial
      split.

    Every pass reads all sequences and restarts the chain every `segment_length` symbols.
    """
    rng = np.random.default_rng(seed)
    transitions = _init_transitions(states, rng)
    salts = rng.integers(2**63, size=states, dtype="u8")

    def init_weights(shard: pa.Table) -> pa.Table:
        return _build_shard_weights(
            shard,
            _lognormal_noise(unpack_concatenated(shard["keys"], np.uint64), salts),
        )

    def sum_counts(counts: pa.Table) -> pa.Table:
        return _merge_counts(counts, states)

    weights_df = checkpoint_wide(
        symbols.groupBy("shard").applyInArrow(init_weights, _WEIGHTS_SCHEMA)
    )
    chain = _build_chain(
        transitions,
        shared_amount * _lognormal_noise(np.ones(1, np.uint64), salts)[0],
        weights_df,
    )
    wave_filters = build_wave_filters(sequences, per_core=1)
    for _ in range(passes):
        e_step = partial(_compute_expected_counts, chain, segment_length)
        wave_dfs = []
        for wave_filter in wave_filters:
            responses_df = cogroup_apply(
                weights_df,
                links.filter(wave_filter),
                "shard",
                partial(_look_up_weights, states),
                _RESPONSES_SCHEMA,
            )
            counts_df = stream_blocks_with_responses(
                responses_df, sequences.filter(wave_filter), e_step, _COUNTS_SCHEMA
            )
            wave_dfs.append(
                checkpoint_wide(
                    counts_df.groupBy("shard").applyInArrow(sum_counts, _COUNTS_SCHEMA)
                )
            )
        counts_df = reduce(DataFrame.union, wave_dfs)
        is_symbol_shard = col("shard") != _CHAIN_SHARD
        chain_counts = _accumulate_counts(
            counts_df.filter(~is_symbol_shard).toArrow(), states + 2, states
        )
        # Smooth rare symbols with one pseudocount each, split by the overall state distribution.
        prior = _normalize(chain_counts[:-1].sum(axis=0) + 1, 0)
        release(weights_df)
        sides = symbols.drop("keys"), counts_df.filter(is_symbol_shard)
        weights_df = checkpoint_wide(
            cogroup_apply(
                *sides, "shard", partial(_reestimate_weights, prior), _WEIGHTS_SCHEMA
            )
        )
        release(*wave_dfs)
        shared = shared_amount * _normalize(chain_counts[-1] + prior, 0)
        chain = _build_chain(_normalize(chain_counts[:-1] + 0.1, 1), shared, weights_df)
    return chain, weights_df


def gather_weights(shard: pa.Table, indices: list[np.ndarray], states: int) -> pa.Array:
    """Return this shard's packed weights for each index array, skipping the shared symbol."""
    weights = unpack_concatenated(shard["weights"], np.float32).reshape(-1, states)
    return pack_arrays(
        [weights.take(idx[idx != SHARED_SYMBOL], axis=0) for idx in indices], np.float32
    )


def to_symbol_ids(indices: np.ndarray) -> np.ndarray:
    """Map shard indices to symbol ids in the `Hmm` built from their gathered weights."""
    is_sharded = indices != SHARED_SYMBOL
    return np.where(is_sharded, is_sharded.cumsum() - 1, is_sharded.sum()).astype(
        np.int32
    )


def _look_up_weights(states: int, shard: pa.Table, links: pa.Table) -> pa.Table:
    indices = unpack_arrays(links["places"], np.int32)
    return links.append_column("weights", gather_weights(shard, indices, states))


def _compute_expected_counts(
    chain: MarkovChain, segment_length: int, sides: Iterator[Batches]
) -> Batches:
    shards, indices, hmm = _build_block_model(chain, pa.Table.from_batches(next(sides)))
    symbols = to_symbol_ids(np.concatenate(indices))

    def split_into_segments(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        lengths = unpack_concatenated(table["lengths"], np.int64)
        num_segments = -(-lengths // segment_length)
        remaining = np.repeat(lengths, num_segments) - segment_length * expand_ranges(
            0, num_segments
        )
        return symbols.take(unpack_concatenated(table["codes"], np.int32)), np.minimum(
            remaining, segment_length
        )

    batches = map(pa.Table.from_batches, batched(next(sides), ROWS_PER_BATCH))
    counts = hmm.summed_counts(map(split_into_segments, batches))

    indices = [idx[idx != SHARED_SYMBOL] for idx in indices]
    split_points = np.cumsum([1 + len(chain.start), *map(len, indices)])
    transition_counts, *emission_counts, shared = np.split(counts, split_points)
    chain_entry = (
        _CHAIN_SHARD,
        np.arange(len(transition_counts) + 1),
        np.vstack([transition_counts, shared]),
    )
    for shard, idx, shard_counts in [
        *zip(shards, indices, emission_counts),
        chain_entry,
    ]:
        columns = [
            [shard],
            pack_arrays([idx], np.int32),
            pack_arrays([shard_counts], np.float32),
        ]
        yield pa.record_batch(columns, ["shard", "places", "counts"])


def _build_block_model(
    chain: MarkovChain, responses: pa.Table
) -> tuple[list[int], list[np.ndarray], Hmm]:
    """Return a block's shard ids, indices and HMM as copies, so that `responses` can be freed."""
    indices = [idx.copy() for idx in unpack_arrays(responses["places"], np.int32)]
    return (
        responses["shard"].to_pylist(),
        indices,
        chain.over(unpack_arrays(responses["weights"], "f4")),
    )


def _scatter_add(totals: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to `totals` at its index, in place. Indices may repeat."""
    # `add.at` is only fast on flat arrays, and a complex view lets it add two columns at once.
    view_dtype = complex if totals.shape[1] % 2 == 0 else float
    totals_view = totals.view(view_dtype)
    width = totals_view.shape[1]
    column_offsets = np.tile(np.arange(width), _CACHED_ROWS)
    for start in range(0, len(indices), _CACHED_ROWS):
        chunk = slice(start, start + _CACHED_ROWS)
        flat_indices = np.repeat(indices[chunk].astype(np.intp) * width, width)
        flat_indices += column_offsets[: len(flat_indices)]
        np.add.at(
            totals_view.ravel(),
            flat_indices,
            rows[chunk].astype(float).view(view_dtype).ravel(),
        )


def _accumulate_counts(table: pa.Table, size: int, states: int) -> np.ndarray:
    totals = np.zeros((size, states))
    for indices, counts in zip(
        unpack_arrays(table["places"], np.int32), unpack_arrays(table["counts"], "f4")
    ):
        _scatter_add(totals, indices, counts.reshape(-1, states))
    return totals


def _merge_counts(table: pa.Table, states: int) -> pa.Table:
    totals = _accumulate_counts(
        table,
        unpack_concatenated(table["places"], np.int32).max(initial=-1) + 1,
        states,
    )
    indices = np.flatnonzero(totals.any(axis=1))
    columns = [
        table["shard"][:1],
        pack_arrays([indices], np.int32),
        pack_arrays([totals[indices]], np.float32),
    ]
    return pa.table(columns, ["shard", "places", "counts"])


def _sort_by_length_desc(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sequence indices by descending length and the number of sequences active per step."""
    return (
        np.argsort(-lengths, kind="stable"),
        len(lengths) - np.bincount(lengths).cumsum()[:-1],
    )


def _init_transitions(states: int, rng: np.random.Generator) -> np.ndarray:
    # Sticky states can learn topics or languages, while short-lived ones can learn word classes.
    stickiness = 1 - np.geomspace(1, 0.01, states)[:, None]
    transitions = stickiness * np.eye(states) + (1 - stickiness) * rng.dirichlet(
        [1] * states, states
    )
    return np.vstack([np.full(states, 1 / states), transitions])


def _lognormal_noise(keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Return log-normal factors (Box-Muller) seeded by symbol key, independent of partitioning."""
    bits = splitmix64(splitmix64(keys)[:, None] ^ salts)
    radius = np.sqrt(-2 * np.log(((bits >> 32) + 1) / 2**32))
    return np.exp(0.5 * radius * np.cos(2 * np.pi * (bits & 0xFFFFFFFF) / 2**32))


def _reestimate_weights(
    prior: np.ndarray, shard: pa.Table, counts: pa.Table
) -> pa.Table:
    emission_counts = _accumulate_counts(
        counts, len(unpack_concatenated(shard["amounts"], float)), len(prior)
    )
    return _build_shard_weights(shard, _normalize(emission_counts + prior, 1))


def _build_shard_weights(shard: pa.Table, factors: np.ndarray) -> pa.Table:
    weights = (unpack_concatenated(shard["amounts"], float)[:, None] * factors).astype(
        np.float32
    )
    mass = weights.sum(axis=0, dtype=float)
    columns = [
        shard["shard"],
        pack_arrays([weights], np.float32),
        pack_arrays([mass], float),
    ]
    return pa.table(columns, ["shard", "weights", "mass"])


def _build_chain(
    transitions: np.ndarray, shared: np.ndarray, weights_df: DataFrame
) -> MarkovChain:
    masses = unpack_arrays(weights_df.select("mass").toArrow()["mass"], float)
    return MarkovChain(
        transitions[0], transitions[1:], shared.astype(np.float32), sum(masses, shared)
    )


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis, keepdims=True)
