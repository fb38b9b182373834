"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in its longest
context. If it was never seen there, the model escapes to the next shorter context, excluding the
bytes already ruled out. Escape probabilities use method C (Moffat, 1990). Counts are frozen after
training, and the predicted language is the one that encodes the text in the fewest bits.

Each tree node is packed into one integer: a leading 1 followed by its bytes, oldest first.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_distinct, desc, row_number

from skyledger.llm.arrays import sliding_uint64, sizes_to_offsets
from skyledger.llm.batches import Batches, chunk_texts
from skyledger.llm.frames import private_name, sample_per_class, text_bytes
from skyledger.llm.words import make_translation_table

UNDETERMINED = "und"
MAX_ORDER = 6
# Contexts of up to this many bytes are never pruned.
UNPRUNED_ORDER = 1
BYTES_AT_ONCE = 2**21
# Baseline cost for an unknown language. Text costs 2-3 bits per byte in its own language.
FOREIGN_BITS_PER_BYTE = 6

_LETTERS_ONLY = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalpha())
)


@dataclass(frozen=True)
class _ContextLevel:
    """Code lengths, in bits, of the observed bytes and escapes for all contexts of one length."""

    nodes: pd.Index
    byte_bits: np.ndarray
    contexts: pd.Index
    escape_bits: np.ndarray


class ContextTree:
    """Frozen PPM statistics for one language."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray, order: int):
        self._levels = []
        # The empty context falls back to a uniform distribution over all 256 bytes.
        lower_order_probs = None
        for depth in range(order + 1):
            at_depth = nodes >> 8 * (depth + 1) == 1
            context_idx, contexts = pd.factorize(nodes[at_depth] >> 8)
            num_distinct = np.bincount(context_idx)
            totals = np.bincount(context_idx, counts[at_depth]) + num_distinct
            if depth:
                parents = self._levels[-1].nodes.get_indexer(
                    _truncate_nodes(nodes[at_depth], depth)
                )
                excluded_mass = np.bincount(context_idx, lower_order_probs[parents])
            else:
                excluded_mass = num_distinct / 256
            # Exclusion scales all remaining probabilities in the shorter context by one factor.
            escape_probs = (
                num_distinct
                / totals
                / (1 - np.where(num_distinct < 256, excluded_mass, 0))
            )
            lower_order_probs = counts[at_depth] / totals[context_idx]
            bits = -np.log2(lower_order_probs), -np.log2(escape_probs)
            self._levels.append(
                _ContextLevel(
                    pd.Index(nodes[at_depth]), bits[0], pd.Index(contexts), bits[1]
                )
            )

    def code_lengths(self, nodes: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each node's last byte, given the preceding bytes."""
        bits, nodes = np.zeros(len(nodes)), nodes.copy()
        for depth, level in reversed(list(enumerate(self._levels))):
            pending = np.flatnonzero(nodes >> 8 * (depth + 1) == 1)
            match_idx = level.nodes.get_indexer(nodes[pending])
            bits[pending[match_idx >= 0]] += level.byte_bits[match_idx[match_idx >= 0]]
            pending = pending[match_idx < 0]
            match_idx = level.contexts.get_indexer(nodes[pending] >> 8)
            bits[pending[match_idx >= 0]] += level.escape_bits[
                match_idx[match_idx >= 0]
            ]
            nodes[pending] = _truncate_nodes(nodes[pending], depth)
        return bits + 8 * (nodes == 1)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one context tree per trained language, sorted by language name."""

    languages: Sequence[str]
    trees: Sequence[ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return bits per text (row) and language (column), with the unknown language last."""
        bits = np.zeros((len(texts), len(self.trees) + 1))
        for nodes, rows, starts in _iter_node_chunks(texts, self.order):
            inverse, unique_nodes = pd.factorize(nodes, size_hint=2**16)
            for column, tree in enumerate(self.trees):
                bits[rows, column] += np.add.reduceat(
                    tree.code_lengths(unique_nodes)[inverse], starts
                )
            bits[rows, -1] += FOREIGN_BITS_PER_BYTE * np.diff(starts, append=len(nodes))
        return bits

    def predict(self, docs_df: DataFrame) -> DataFrame:
        """Add `lang_pred`, the most likely trained language, and `lang_score`, its probability.

        The score is low if another trained language fits equally well, or if none fits. Null texts
        and texts without letters get `und` and 0, as do all texts if the model has no languages.
        Ties are broken by language name. Each prediction depends only on that row's text.
        """
        prediction_col = private_name("guess")
        output_cols = {
            "lang_pred": col(prediction_col)["lang"],
            "lang_score": col(prediction_col)["score"],
        }
        return (
            docs_df.withColumn(prediction_col, self._guess())
            .withColumns(output_cols)
            .drop(prediction_col)
        )

    def keep_identified(self, docs_df: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows scoring at least `min_score`, which must be positive. Adds no columns.

        A model with no languages can't score texts, so it keeps every row that contains a letter.
        """
        if not self.languages:
            return docs_df.where(col("text").rlike(r"\p{L}"))
        return docs_df.where(self._guess()["score"] >= min_score)

    def _guess(self) -> Column:
        def predict_batch(texts: pa.Array) -> pa.Array:
            labels = np.array([*self.languages, UNDETERMINED], object)
            best_idx = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            if self.languages:
                rows = np.flatnonzero([_has_letter(text.as_py()) for text in texts])
                bits = self.code_lengths(texts)[rows]
                likelihoods = np.exp2(bits.min(axis=1, keepdims=True) - bits)
                best_idx[rows] = bits[:, :-1].argmin(axis=1)
                scores[rows] = likelihoods[:, :-1].max(axis=1) / likelihoods.sum(axis=1)
            fields = [pa.array(labels[best_idx], pa.string()), scores]
            return pa.StructArray.from_arrays(fields, ["lang", "score"])

        return arrow_udf(predict_batch, "lang string, score double")(text_bytes())


def fit_language_model(
    labelled_df: DataFrame,
    order: int = 4,
    texts_per_language: int = 3000,
    max_nodes: int | None = None,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, using contexts of up to `order` bytes.

    Training samples about `texts_per_language` distinct, untruncated texts per language. Rows with
    no language or no letters are skipped. Case, digits and ASCII punctuation are ignored.

    The model contains every context in the sample and is serialized to every task. Set `max_nodes`
    to reduce its size: each language then keeps its most frequent nodes, up to an equal share of
    that budget, plus all its contexts of up to `UNPRUNED_ORDER` bytes.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    train_df = labelled_df.where(col("text").rlike(r"\p{L}"))
    train_df = train_df.select(
        col("lang").cast("string").alias("lang"), text_bytes().alias("text")
    )
    counts = (
        sample_per_class(train_df, "lang", "text", texts_per_language)
        .mapInArrow(
            partial(_count_nodes, order=order), "lang string, node long, count long"
        )
        .groupBy("lang", "node")
        .agg(F.sum("count").alias("count"))
    )
    if max_nodes is not None:
        num_languages = train_df.agg(count_distinct("lang")).first()[0]
        counts = _prune_nodes(counts, max_nodes // max(num_languages, 1))
    counts = counts.toArrow().sort_by("node").to_pandas(strings_to_categorical=True)
    trees = {
        language: ContextTree(
            group["node"].to_numpy(), group["count"].to_numpy(), order
        )
        for language, group in counts.groupby("lang", observed=True)
    }
    return LanguageModel(
        sorted(trees), [trees[language] for language in sorted(trees)], order
    )


def letters_of(text: bytes) -> bytes:
    """Normalize a text for encoding to its lowercased words, each followed by one space."""
    words = (
        text.decode(errors="replace").lower().encode().translate(_LETTERS_ONLY).split()
    )
    return b" ".join([*words, b""])


def _prune_nodes(counts: DataFrame, nodes_per_language: int) -> DataFrame:
    # A node is never more frequent than its parent, so the remaining nodes still form a tree.
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "node"))
    should_keep = (col("rank") <= nodes_per_language) | (
        col("node") < 1 << 8 * (UNPRUNED_ORDER + 2)
    )
    return counts.withColumn("rank", rank).where(should_keep).drop("rank")


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


def _truncate_nodes(nodes: np.ndarray, size: int) -> np.ndarray:
    """Truncate each node to its last `size` bytes."""
    return nodes & ((1 << 8 * size) - 1) | 1 << 8 * size


def _iter_node_chunks(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (nodes, text rows, start offsets) chunks, with a node for each byte and its context."""
    first_row = 0
    for chunk in chunk_texts(texts, BYTES_AT_ONCE):
        normalized = [letters_of(text) for text in chunk.to_pylist()]
        offsets = sizes_to_offsets(np.array([len(text) for text in normalized]))
        windows = sliding_uint64(
            np.frombuffer(b"".join([bytes(7), *normalized]), np.uint8)
        )
        for start in range(0, offsets[-1], BYTES_AT_ONCE):
            stop = min(start + BYTES_AT_ONCE, offsets[-1])
            nodes = _truncate_nodes(
                windows[start:stop].byteswap().view(np.int64), order + 1
            )
            for context_len in reversed(range(order)):
                prefix_idx = offsets[:-1] + context_len
                prefix_idx = (
                    prefix_idx[(start <= prefix_idx) & (prefix_idx < stop)] - start
                )
                nodes[prefix_idx] = _truncate_nodes(nodes[prefix_idx], context_len + 1)
            local_offsets = np.clip(offsets, start, stop) - start
            rows = np.flatnonzero(np.diff(local_offsets))
            yield nodes, first_row + rows, local_offsets[rows]
        first_row += len(chunk)


def _count_nodes(batches: Batches, order: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for code, language in enumerate(languages.dictionary):
            texts = batch["text"].filter(languages.indices.to_numpy() == code)
            for longest_nodes, _, _ in _iter_node_chunks(texts, order):
                nodes, counts = np.unique(longest_nodes, return_counts=True)
                for size in range(1, order + 2):
                    is_long_enough = nodes >= 1 << 8 * size
                    inverse, unique_nodes = pd.factorize(
                        _truncate_nodes(nodes[is_long_enough], size)
                    )
                    totals = np.bincount(inverse, counts[is_long_enough]).astype(
                        np.int64
                    )
                    labels = pa.repeat(language, len(unique_nodes))
                    yield pa.record_batch(
                        {"lang": labels, "node": unique_nodes, "count": totals}
                    )
