"""Byte-level BPE: encode texts to token ids by merge ranks, and decode them."""

from __future__ import annotations

import os
import re
from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.perfect_hash import PerfectHash
from ledgerline.llm.words import text_slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO_WORDS = 700_000

# Pre-tokens never reach over the start of white space, so a text is split there first.
_WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


class ByteBpe:
    """An encoder for one vocabulary of byte strings and their merge ranks, which are the ids.

    A pre-token that is in the vocabulary as a whole is found by a minimal perfect
    hash. Any other one is merged from its bytes. The ids of up to ``MEMO_WORDS``
    words are remembered before the memo starts afresh.
    """

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self.ranks, self.split = ranks, regex.compile(split)
        self.whole = PerfectHash(list(ranks))
        self.id_at = [ranks[key] for key in self.whole.keys]
        self.bytes_of = [b""] * (max(ranks.values(), default=-1) + 1)
        for key, rank in ranks.items():
            self.bytes_of[rank] = key
        self.memo: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"memo": {}}

    def merge(self, word: bytes) -> list[int]:
        """Join neighbouring parts of a word, the lowest rank and then the leftmost first."""
        ranks, end = self.ranks, len(word)
        after, before = list(range(1, end + 2)), list(range(-1, end))
        joint = [ranks.get(word[k:k + 2], -1) for k in range(end - 1)] + [-1]
        waiting = [rank << 32 | k for k, rank in enumerate(joint) if rank >= 0]
        heapify(waiting)
        while waiting:
            rank, left = divmod(heappop(waiting), 1 << 32)
            if joint[left] != rank:
                continue
            right = after[left]
            joint[right] = joint[left] = -1
            following = after[left] = after[right]
            if following < end:
                before[following] = left
                joint[left] = rank = ranks.get(word[left:after[following]], -1)
                if rank >= 0:
                    heappush(waiting, rank << 32 | left)
            previous = before[left]
            if previous >= 0:
                joint[previous] = rank = ranks.get(word[previous:following], -1)
                if rank >= 0:
                    heappush(waiting, rank << 32 | previous)
        ids, left = [], 0
        while left < end:
            ids.append(ranks[word[left:after[left]]])
            left = after[left]
        return ids

    def _piece_ids(self, piece: str) -> bytes:
        data = piece.encode()
        place = self.whole.find(data)
        return array("I", self.merge(data) if place is None else [self.id_at[place]]).tobytes()

    def _word_ids(self, word: str) -> bytes:
        return b"".join([self.memo.get(piece) or self._piece_ids(piece) for piece in self.split.findall(word)])

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        words = _WORD.findall(text)
        try:
            return b"".join(map(self.memo.__getitem__, words))
        except KeyError:
            unknown = set(words).difference(self.memo)
        if len(self.memo) + len(unknown) > MEMO_WORDS:
            self.memo, unknown = {}, set(words)
        for word in unknown:
            self.memo[word] = self._word_ids(word)
        return b"".join(map(self.memo.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def load_encoder(ranks_file: str) -> ByteBpe:
    return ByteBpe(read_ranks(ranks_file))


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of lines with a base64 byte string and its rank."""
    with open(path, "rb") as file:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``ids``, each text's token ids as little-endian unsigned 32-bit numbers.

    Reads ``text`` and keeps all other columns; a column that is already named ``ids``
    is replaced. A null or empty text has no ids. The ids are those of a greedy merge
    of each pre-token by rank, without special tokens.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(load_encoder(ranks_file))
    docs = docs.drop("ids")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column("text")):
                own = batch.slice(start, stop - start)
                ids = [encoder.value.encode(text or "") for text in own.column("text").to_pylist()]
                yield pa.record_batch([*own.columns, pa.array(ids, pa.binary())], [*own.schema.names, "ids"])

    return docs.mapInArrow(encoded, docs.withColumn("ids", F.lit(b"")).schema)


def decode_ids(coded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ids in ``ids`` stand for; null ids have none."""
    encoder = coded.sparkSession.sparkContext.broadcast(load_encoder(ranks_file))
    coded = coded.drop("decoded")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column("ids")):
                own = batch.slice(start, stop - start)
                data = [encoder.value.decode(ids or b"") for ids in own.column("ids").to_pylist()]
                yield pa.record_batch([*own.columns, pa.array(data, pa.binary())], [*own.schema.names, "decoded"])

    return coded.mapInArrow(decoded, coded.withColumn("decoded", F.lit(b"")).schema)


def default_ranks_file(folder: str | None = None) -> str:
    """The English vocabulary in ``folder``, or else in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenized_documents(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Encode all documents, decode the ids again, and return digests of both."""
    ranks = default_ranks_file(tokenizer_folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(docs, ranks).drop("text"), ranks).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
