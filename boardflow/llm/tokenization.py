"""Byte-level BPE encoding and decoding with a given vocabulary. Neither requires a shuffle."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from boardflow.llm.merges import BpeMerger
from boardflow.llm.rows import bytes_or_empty, read_corpus_table, with_batch_results

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for this vocabulary. A token never spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Limit the vocabulary size because it is shipped to every task.
MAX_VOCABULARY = 1 << 20

# BPE merges run once per distinct piece in a batch, so larger batches save work.
_BATCH_BYTES = 4 << 20


class Tokenizer:
    """A byte-level BPE tokenizer defined by token ranks and a pre-tokenization pattern, without special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if (
            any(bytes([byte]) not in ranks for byte in range(256))
            or max(ranks.values()) >= MAX_VOCABULARY
        ):
            raise ValueError(
                f"a vocabulary has every single byte, and only ranks below {MAX_VOCABULARY}"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._pattern = regex.compile(pattern)
        self._merger = BpeMerger(ranks)

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a file with one base64 token and its rank per line. Defaults to `RANK_FILE` in $TOKENIZER_DIR."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
        entries = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Encode each UTF-8 text as token ids. Pieces already in the vocabulary skip the BPE merges."""
        split = [
            pa.array(
                self._pattern.findall(text.as_py().decode(errors="replace")),
                pa.binary(),
            )
            for text in texts
        ]
        pieces = pa.concat_arrays(split).dictionary_encode()
        vocab_ids = pc.index_in(pieces.dictionary, self._tokens)
        is_oov = vocab_ids.is_null().to_numpy(zero_copy_only=False)
        single_tokens = pa.FixedSizeListArray.from_arrays(
            vocab_ids.drop_null(), 1
        ).cast(pa.list_(pa.int32()))
        encodings = pa.concat_arrays(
            [single_tokens, self._merger.merge(pieces.dictionary.filter(is_oov))]
        )
        encoding_indices = (
            np.where(is_oov, len(single_tokens) + np.cumsum(is_oov), np.cumsum(~is_oov))
            - 1
        )
        by_piece = encodings.take(encoding_indices[pieces.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            by_piece.offsets.take(np.cumsum([0, *map(len, split)])), by_piece.values
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if the list is null or has an out-of-vocabulary id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0))).astype(
            np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize `text` without truncation and add `token_ids` and `n_tokens`, replacing columns of those names.

    Null text has no tokens, and invalid UTF-8 is replaced with U+FFFD. When pairs tie in rank, the leftmost is
    merged first. Rows are encoded independently regardless of their ids, and empty input returns an empty result.
    """

    def encode(texts: pa.BinaryArray) -> pa.StructArray:
        return pa.StructArray.from_arrays([tokenizer.encode(texts)], ["token_ids"])

    encoded = with_batch_results(
        docs,
        encode,
        "token_ids array<int>",
        bytes_or_empty("text"),
        batch_size=_BATCH_BYTES,
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def decode_tokens(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, which is null if the array is null or has an unknown id."""

    def decode(ids: pa.ListArray) -> pa.StructArray:
        return pa.StructArray.from_arrays([tokenizer.decode(ids)], ["decoded"])

    return with_batch_results(encoded, decode, "decoded binary", col("token_ids"))


def encode_with_digests(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize like `encode_texts`, adding SHA-256 digests of the ids (32-bit little-endian) and the decoded bytes.

    The ids are decoded in the same pass, because a second pass would double the Python workers per core.
    """

    def encode(texts: pa.BinaryArray) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        id_digests = [
            hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
            for row in ids
        ]
        text_digests = [
            hashlib.sha256(text).hexdigest()
            for text in tokenizer.decode(ids).to_pylist()
        ]
        return pa.StructArray.from_arrays(
            [ids, id_digests, text_digests],
            ["token_ids", "ids_sha256", "decoded_sha256"],
        )

    schema = "token_ids array<int>, ids_sha256 string, decoded_sha256 string"
    encoded = with_batch_results(
        docs, encode, schema, bytes_or_empty("text"), batch_size=_BATCH_BYTES
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoded = encode_with_digests(
        read_corpus_table(spark, data_dir, "documents"), Tokenizer.load(rank_file)
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
