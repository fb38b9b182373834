"""Test that token files round-trip exactly and can be read directly by a training loop."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from skyledger.llm import token_files
from skyledger.llm.token_files import read_token_files, write_token_files
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    generate_text,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
TRICKY = [
    "It's e\u0301 \u0301x ΟΔΟΣ İ İİb",
    "a<|endoftext|>b <|ENDOFTEXT|>",
    "x\x1cy\x85z\v\f 's 'S",
    ".a,b.c...'s d'l.l it's, 1,5 Q. e.\u0301 ,",
]


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.mark.parametrize(
    ("name", "end_id", "width"), [(WORDS, 2, 2), (BYTES, 70_000, 4)]
)
def test_round_trip(spark, tmp_path, name, end_id, width):
    rng = random.Random(10)
    output_dir = tmp_path / "with space é"
    texts = [
        *EDGE_CASE_TEXTS,
        *TRICKY,
        generate_text(rng, 60_000),
        *(generate_text(rng, 20, "bb") for _ in range(80)),
    ]
    rows = list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    rows = [*sorted(rows + rows[-2:]), (None, "last"), (None, "last")]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False) for _, text in rows
    ]
    ids_per_doc = [[*encoding.ids, end_id] for encoding in encodings]
    starts = np.cumsum([0, *map(len, ids_per_doc)]).tolist()

    docs = with_conflicting_columns(
        make_documents_df(spark, rng.sample(rows, len(rows)))
    )
    manifest = write_token_files(
        docs, str(output_dir), get_tokenizer_path(name), end_id, name == WORDS
    )
    (output_dir / "shard-000000-lost-attempt.tokens").write_bytes(b"never committed")
    assert collect_sorted_rows(
        read_token_files(spark, str(output_dir)), "start", "doc_id", "token_ids"
    ) == [
        (start, doc_id, np.array(token_ids, "<u4").tobytes())
        for start, (doc_id, _), token_ids in zip(starts, rows, ids_per_doc)
    ]

    shards = manifest.collect()
    assert len(shards) > 1 and {shard.token_bytes for shard in shards} == {width}
    for shard in shards:
        tokens = np.memmap(output_dir / f"{shard.name}.tokens", f"<u{width}", "r")
        offsets = np.memmap(output_dir / f"{shard.name}.offsets", "<u8", "r")
        assert list(tokens[offsets[0] : offsets[1]]) == ids_per_doc[shard.document_base]
        assert shard.token_base == starts[shard.document_base]


def test_reads_remote_shards_in_bounded_batches(spark, tmp_path, monkeypatch):
    rng = random.Random(11)
    rows = [
        (doc_id if doc_id < 130 else None, generate_text(rng, doc_id % 9))
        for doc_id in range(200)
    ]
    manifest = write_token_files(
        make_documents_df(spark, rows), str(tmp_path), get_tokenizer_path(WORDS), 2
    )
    mmap_rows = (
        read_token_files(spark, str(tmp_path)).orderBy("start").toArrow().to_pylist()
    )

    monkeypatch.setattr(token_files, "DOCUMENTS_AT_ONCE", 7)
    monkeypatch.setattr(token_files, "TOKENS_AT_ONCE", 50)
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    batches = [
        batch
        for shard in manifest.orderBy("shard").collect()
        for batch in token_files._read_shard(remote_fs, shard.name, shard.asDict())
    ]
    assert [row for batch in batches for row in batch.to_pylist()] == mmap_rows
    assert all(
        len(batch) <= 7 and batch["n_tokens"].sum().as_py() <= 50 for batch in batches
    )


def test_rejects_overwriting_committed_output_and_detects_truncated_file(
    spark, tmp_path
):
    docs = make_documents_df(spark, [(1, "one text")])
    write_token_files(docs, str(tmp_path), get_tokenizer_path(WORDS), 2)
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), get_tokenizer_path(WORDS), 2)
    next(tmp_path.glob("*.tokens")).write_bytes(b"")
    with pytest.raises(Exception, match="not the size that the manifest gives"):
        read_token_files(spark, str(tmp_path)).collect()


def test_rejects_per_word_encoding_when_it_would_change_token_ids(spark, tmp_path):
    with pytest.raises(ValueError, match="drops white space"):
        write_token_files(
            make_documents_df(spark, []),
            str(tmp_path),
            get_tokenizer_path(BYTES),
            2,
            True,
        )


def test_heavily_duplicated_row_is_distributed_across_shards(spark, tmp_path):
    docs = spark.range(4000, numPartitions=16).selectExpr(
        "bigint(null) AS doc_id", "'a b' AS text"
    )
    manifest = write_token_files(docs, str(tmp_path), get_tokenizer_path(WORDS), 2)
    assert max(shard.n_documents for shard in manifest.collect()) <= 1000
    written_rows = collect_sorted_rows(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "n_tokens"
    )
    assert written_rows == [(3 * index, None, 3) for index in range(4000)]
