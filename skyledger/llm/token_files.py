"""A tokenised corpus stored as flat binary files that a training loop can memory-map.

The output directory contains one shard per range of documents, and a Parquet table `manifest` that
lists the shards:

    <name>.tokens    concatenated token ids, as unsigned integers of `token_bytes` bytes
    <name>.offsets   uint64: start offset of each document in the shard, then the end offset
    <name>.ids       int64: document ids; trailing documents without an entry have a null id

All values are little-endian. The manifest's `token_base` and `document_base` are prefix sums over
the shards and give each shard's global offset. Each task attempt writes to a unique file name and a
shard is only committed by the manifest, so readers never see partial output from a lost executor.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from skyledger.llm.arrays import sizes_to_offsets, slice_by_size
from skyledger.llm.batches import (
    Batches,
    to_binary_array,
    to_list_array,
    rebatch_by_bytes,
    chunk_texts,
)
from skyledger.llm.words import WHITESPACE_TABLE, Words, split_words
from skyledger.session import task_count
from skyledger.sources.filesystem import Location
from skyledger.sources.folders import write_parquet
from skyledger.sources.scratch import short_lived_shuffles

BYTES_AT_ONCE = 2**22
TOKENS_AT_ONCE = 2**20
DOCUMENTS_AT_ONCE = 2**16
REMEMBERED_WORDS = 2**20

_TOKENIZER_BYTES_AT_ONCE = 2**13
_KEEPING_CASE = bytes(
    translated if translated == ord(" ") else code
    for code, translated in enumerate(WHITESPACE_TABLE)
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and write the ids to a new folder, sorted by `doc_id`.

    `tokenizer_path` is a `tokenizers` JSON file on the driver. No special tokens, truncation or
    padding are applied. Set `by_word` for a tokenizer that discards whitespace and splits words at
    commas and full stops: each worker then caches token ids per word, which is several times
    faster.

    A null or empty text is encoded as just `eos_id`. Rows are not deduplicated; ties on `doc_id`
    are broken by a hash of the text, and null ids sort last. Other columns are ignored. Returns the
    manifest.
    """
    spark = docs.sparkSession
    tokenizer = _load_tokenizer(tokenizer_path, by_word)
    if not 0 <= eos_id < 2**32:
        raise ValueError("end_id must be an unsigned 32-bit number")
    output_dir = Location(spark, folder)
    if (output_dir / "manifest").exists():
        raise FileExistsError(folder)
    output_dir.make_folder()

    token_bytes = 2 if max(eos_id, *tokenizer.get_vocab().values()) < 2**16 else 4
    encoder_args = tokenizer.to_str(), np.dtype(f"<u{token_bytes}"), eos_id, by_word
    encoder_broadcast = spark.sparkContext.broadcast({"recipe": encoder_args})
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    input_df = docs.select(col("doc_id").cast("long"), text, xxhash64("text"))
    sort_keys = [asc_nulls_last("doc_id"), "variant", "lot"]
    shards = (
        input_df.toDF("doc_id", "text", "variant")
        # Salt the sort key so that duplicate rows, whose order is irrelevant, can span shards.
        .withColumn("lot", spark_partition_id())
        .repartitionByRange(task_count(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_write_shard, uri=output_dir.uri(), shared=encoder_broadcast),
            "shard int, name string, n_documents long, n_tokens long",
        )
    )
    # An unpartitioned window is safe here: there is one row per partition, whatever the corpus size.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = shards.withColumns(
        {
            "document_base": zeroifnull(F.sum("n_documents").over(preceding_shards)),
            "token_base": zeroifnull(F.sum("n_tokens").over(preceding_shards)),
            "token_bytes": lit(token_bytes),
        }
    )
    with short_lived_shuffles(spark):
        return write_parquet(manifest, (output_dir / "manifest").path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a tokenised corpus as `doc_id`, `start` (global offset), `n_tokens` and `token_ids`.

    `token_ids` is always packed as little-endian uint32, regardless of the token width on disk.
    """
    input_dir = Location(spark, folder)
    shards = spark.read.parquet((input_dir / "manifest").path).repartition(
        task_count(spark)
    )
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return shards.mapInArrow(partial(_read_shards, uri=input_dir.uri()), schema)


class _Encoder:
    """Encodes texts to token ids within a single Python worker."""

    def __init__(
        self, tokenizer_json: str, dtype: np.dtype, eos_id: int, by_word: bool
    ):
        # Spark allocates one core per task, so tokenizer threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._dtype = dtype
        self._end_id = eos_id
        self._by_word = by_word
        self._words = pa.array([], pa.binary())
        self._word_ids = self._tokenize(self._words)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[list(vocabulary.values())] = [
            token.endswith(suffix) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._by_word:
            words = _split_before_punctuation(split_words(texts, _KEEPING_CASE))
            id_lists = self._recall(words.strings())
            text_ends = words.per_text.cumsum()
        else:
            id_lists = self._tokenize(texts)
            text_ends = np.arange(1, len(texts) + 1)
        end_offsets = id_lists.offsets.to_numpy()[text_ends]
        token_ids = np.insert(id_lists.flatten().to_numpy(), end_offsets, self._end_id)
        return token_ids, np.diff(end_offsets, prepend=0) + 1

    def _recall(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        codes = pc.index_in(self._words, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[codes.drop_null().to_numpy()] = np.flatnonzero(codes.is_valid())
        is_miss = cache_indices < 0
        is_alpha = np.asarray(pc.utf8_is_alpha(encoded.dictionary.cast(pa.string())))
        alpha_misses = np.flatnonzero(is_miss & is_alpha)
        other_misses = np.flatnonzero(is_miss & ~is_alpha)
        new_words = encoded.dictionary.take(np.append(alpha_misses, other_misses))
        cache_indices[np.append(alpha_misses, other_misses)] = len(
            self._words
        ) + np.arange(len(new_words))
        alpha_ids = self._tokenize_together(new_words[: len(alpha_misses)])
        other_ids = self._tokenize(new_words[len(alpha_misses) :])
        word_ids = pa.concat_arrays([self._word_ids, *alpha_ids, other_ids])
        if (
            len(self._words) < REMEMBERED_WORDS
            and self._words.nbytes < 16 * REMEMBERED_WORDS
        ):
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices[encoded.indices.to_numpy()])

    def _tokenize_together(self, words: pa.Array) -> Iterator[pa.Array]:
        """Tokenize words as one joined string, at half the cost, if end-of-word tokens delimit them."""
        for chunk in chunk_texts(words, _TOKENIZER_BYTES_AT_ONCE):
            text = b" ".join(chunk.to_numpy(zero_copy_only=False))
            token_ids = self._tokenize(pa.array([text])).flatten().to_numpy()
            sizes = np.diff(np.flatnonzero(self._ends_word[token_ids]), prepend=-1)
            yield (
                to_list_array(token_ids, sizes)
                if len(sizes) == len(chunk)
                else self._tokenize(chunk)
            )

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        arrays = [to_list_array(np.empty(0, self._dtype), np.empty(0, int))]
        for chunk in chunk_texts(texts.cast(pa.string()), _TOKENIZER_BYTES_AT_ONCE):
            strings = chunk.to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            arrays.append(
                pa.array([encoding.ids for encoding in encodings], arrays[0].type)
            )
        return pa.concat_arrays(arrays)


def _split_before_punctuation(words: Words) -> Words:
    """Split words before a comma or full stop that follows a-z, to reduce word cardinality."""
    punctuation = np.flatnonzero((words.data == ord(",")) | (words.data == ord(".")))
    split_points = punctuation[
        (ord("a") <= words.data[punctuation - 1])
        & (words.data[punctuation - 1] <= ord("z"))
    ]
    word_indices = np.searchsorted(words.starts, split_points) - 1
    starts = np.insert(words.starts, word_indices + 1, split_points)
    ends = np.insert(words.starts + words.sizes, word_indices, split_points)
    splits_per_text = np.diff(
        np.searchsorted(word_indices, sizes_to_offsets(words.per_text))
    )
    return Words(words.data, starts, ends - starts, words.per_text + splits_per_text)


def _load_tokenizer(tokenizer_path: str, by_word: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    sample_text = " ".join([" It's  one\ttext,\n\nin 2 parts.Or so... ", *added_tokens])
    words = (
        _split_before_punctuation(split_words(pa.array([sample_text]), _KEEPING_CASE))
        .strings()
        .to_pylist()
    )
    if by_word and encode(sample_text) != [
        token for word in words for token in encode(word.decode())
    ]:
        raise ValueError(
            "by_word needs a tokenizer that drops white space and splits off stops"
        )
    return tokenizer


def _get_cached_encoder(shared: Broadcast) -> _Encoder:
    """Return the worker's encoder, cached in the broadcast value so it is reused across tasks."""
    if "encoder" not in shared.value:
        shared.value["encoder"] = _Encoder(*shared.value["recipe"])
    return shared.value["encoder"]


def _write_shard(
    batches: Batches, uri: str, shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    chunks = rebatch_by_bytes(batches, "text", BYTES_AT_ONCE)
    if (first_chunk := next(chunks, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    encoder = _get_cached_encoder(shared)
    name, (filesystem, folder) = (
        f"shard-{shard_id:06d}-{uuid4().hex}",
        fs.FileSystem.from_uri(uri),
    )
    n_documents = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{folder}/{name}.tokens") as token_file,
        filesystem.open_output_stream(f"{folder}/{name}.offsets") as offset_file,
        filesystem.open_output_stream(f"{folder}/{name}.ids") as id_file,
    ):
        offset_file.write(bytes(8))
        for chunk in chain([first_chunk], chunks):
            token_ids, sizes = encoder.encode(chunk["text"])
            token_file.write(token_ids.tobytes())
            offset_file.write((n_tokens + sizes.cumsum()).astype("<u8").tobytes())
            id_file.write(
                chunk["doc_id"].drop_null().to_numpy().astype("<i8").tobytes()
            )
            n_documents, n_tokens = n_documents + len(chunk), n_tokens + len(token_ids)
    manifest_entry = {
        "name": [name],
        "n_documents": [n_documents],
        "n_tokens": [n_tokens],
    }
    yield pa.record_batch({"shard": pa.array([shard_id], pa.int32()), **manifest_entry})


def _read_shards(batches: Batches, uri: str) -> Iterator[pa.RecordBatch]:
    filesystem, folder = fs.FileSystem.from_uri(uri)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        yield from _read_shard(filesystem, f"{folder}/{shard['name']}", shard)


def _read_shard(
    filesystem: fs.FileSystem, base_path: str, shard: dict
) -> Iterator[pa.RecordBatch]:
    n_documents = shard["n_documents"]
    token_bytes = shard["token_bytes"]
    with (
        _open_file(filesystem, f"{base_path}.tokens") as token_file,
        _open_file(filesystem, f"{base_path}.offsets") as offset_file,
        _open_file(filesystem, f"{base_path}.ids") as id_file,
    ):
        if (
            offset_file.size() != 8 * (n_documents + 1)
            or token_file.size() != token_bytes * shard["n_tokens"]
        ):
            raise OSError(f"{base_path} is not the size that the manifest gives")
        for batch_start in range(0, n_documents, DOCUMENTS_AT_ONCE):
            offsets = _read_array(
                offset_file, "<u8", batch_start, DOCUMENTS_AT_ONCE + 1
            ).astype(np.int64)
            non_null_ids = pa.array(
                _read_array(id_file, "<i8", batch_start, DOCUMENTS_AT_ONCE)
            )
            sizes = np.diff(offsets)
            doc_ids = pa.concat_arrays(
                [non_null_ids, pa.nulls(len(sizes) - len(non_null_ids), pa.int64())]
            )
            for doc_slice in slice_by_size(sizes, TOKENS_AT_ONCE):
                token_ids = _read_array(
                    token_file,
                    f"<u{token_bytes}",
                    offsets[doc_slice.start],
                    sizes[doc_slice].sum(),
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[doc_slice],
                        "start": shard["token_base"] + offsets[doc_slice],
                        "n_tokens": sizes[doc_slice],
                        "token_ids": to_binary_array(
                            token_ids.astype("<u4"), sizes[doc_slice]
                        ),
                    }
                )


def _open_file(filesystem: fs.FileSystem, path: str) -> pa.NativeFile:
    """Open a file for random access: memory-mapped if local, otherwise using range reads."""
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else filesystem.open_input_file(path)


def _read_array(
    file: pa.NativeFile, dtype: str, start_index: int, count: int
) -> np.ndarray:
    """Read up to `count` values starting at element `start_index`, stopping at end of file."""
    itemsize = np.dtype(dtype).itemsize
    byte_offset = file.seek(min(start_index * itemsize, file.size()))
    return np.frombuffer(
        file.read_buffer(min(count * itemsize, file.size() - byte_offset)), dtype
    )
