"""Write documents as Huffman-coded token ids, and read them back."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.huffman import MOST_BITS, Codebook, code_lengths
from ledgerline.llm.words import text_slices
from ledgerline.session import checkpoint_root

END_ID = 1
BLOCK_IDS = 1 << 17
MEMO_WORDS = 1_000_000
WORDS_AT_ONCE = 500
MARKS = b"!#$%&()*+,-./:;<=>?@"


class WordTokenizer:
    """Token ids of texts whose tokenizer drops white space, so that words are coded one by one.

    ``model`` is the content of a tokenizer file. The ids of up to ``MEMO_WORDS`` words are
    remembered before the memo starts afresh. If the tokenizer lower-cases letters and
    parts them from ``MARKS``, words of a-z skip its other steps.
    """

    def __init__(self, model: str) -> None:
        self.model = model
        self.memo: dict[bytes, bytes] | None = None

    def __getstate__(self) -> dict:
        return {"model": self.model, "memo": None}

    def _load(self) -> None:
        self.tokenizer, self.memo = Tokenizer.from_str(self.model), {}
        self.tokenizer.encode_special_tokens = True
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        marks = MARKS.decode()
        self.simple = (normalizer is not None and normalizer.normalize_str("AZaz") == "azaz" and splitter is not None
                       and [piece for piece, _ in splitter.pre_tokenize_str(f"az{marks}za")] == ["az", marks, "za"])

    def _learn(self, words: set[bytes]) -> None:
        """Add words to the memo; those that end in marks are put together from two parts."""
        parts = {}
        if self.simple:
            for word in words:
                stem = word.rstrip(MARKS)
                if len(stem) < len(word) and stem[-1:].isalpha():
                    parts[word] = stem, word[len(stem):]
            words = words.difference(parts).union(*parts.values()).difference(self.memo)
            model = self.tokenizer.model
            for word in filter(bytes.isalpha, words):
                self.memo[word] = array("H", [x.id for x in model.tokenize(word.decode())]).tobytes()
        others = list(words.difference(self.memo))
        for start in range(0, len(others), WORDS_AT_ONCE):
            some = others[start:start + WORDS_AT_ONCE]
            text = b" ".join(some).decode()
            coded = self.tokenizer.encode(text, add_special_tokens=False)
            ids = array("H", coded.ids).tobytes()
            gaps = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), dtype="<u4") == 0x20)
            cuts = (2 * np.searchsorted([begin for begin, _ in coded.offsets], gaps)).tolist()
            self.memo.update(zip(some, map(ids.__getitem__, map(slice, [0, *cuts], [*cuts, len(ids)])), strict=True))
        for word, (stem, marks) in parts.items():
            self.memo[word] = self.memo[stem] + self.memo[marks]

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Each text's ids as little-endian 16-bit numbers."""
        if self.memo is None:
            self._load()
        words = [((text or b"").lower() if self.simple else text or b"").split() for text in texts]
        unknown = set().union(*words).difference(self.memo)
        if len(self.memo) + len(unknown) > MEMO_WORDS:
            self.memo, unknown = {}, set().union(*words)
        self._learn(unknown)
        return [b"".join(map(self.memo.__getitem__, own)) for own in words]


def _tokenized(batches: Iterator[pa.RecordBatch], tokenizer) -> Iterator[pa.RecordBatch]:
    end = array("H", [END_ID]).tobytes()
    for batch in batches:
        texts = batch.column("text")
        for start, stop in text_slices(texts):
            coded = tokenizer.value.encode(texts.slice(start, stop - start).cast(pa.binary()).to_pylist())
            yield pa.record_batch([batch.column("doc_id").slice(start, stop - start),
                                   pa.array([ids + end for ids in coded], pa.binary())], ["doc_id", "ids"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, dtype=np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            counts += np.bincount(np.frombuffer(ids.as_buffer(), dtype="<u2"), minlength=1 << 16)
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["id", "uses"])


def _blocks(batches: Iterator[pa.RecordBatch], book) -> Iterator[pa.RecordBatch]:
    def block(part: int, first: int, docs: list[int], texts: list[np.ndarray]) -> pa.RecordBatch:
        packed, checkpoints = book.value.encode(np.concatenate(texts))
        values = {"part": part, "first_id": first, "doc_ids": docs, "sizes": list(map(len, texts)),
                  "checkpoints": checkpoints.tolist(), "codes": packed}
        return pa.RecordBatch.from_pylist([values], schema=_BLOCK)

    part, first, held, docs, texts = 0, 0, 0, [], []
    for batch in batches:
        for doc, ids, part in zip(batch.column("doc_id").to_pylist(), batch.column("ids"),
                                  batch.column("part").to_pylist(), strict=True):
            docs.append(doc)
            texts.append(np.frombuffer(ids.as_buffer(), dtype="<u2"))
            held += len(texts[-1])
            if held >= BLOCK_IDS:
                yield block(part, first, docs, texts)
                first, held, docs, texts = first + held, 0, [], []
    if docs:
        yield block(part, first, docs, texts)


_BLOCK = pa.schema([("part", pa.int32()), ("first_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("sizes", pa.list_(pa.int64())), ("checkpoints", pa.list_(pa.int64())), ("codes", pa.binary())])
_BLOCK_SQL = ("part int, first_id long, doc_ids array<long>, sizes array<long>, "
              "checkpoints array<long>, codes binary")


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode ``doc_id`` and ``text`` into Parquet files of coded blocks below ``path``.

    Each document's ids end with ``END_ID``; a null or empty text has only that one.
    Documents stand in ascending order of id, null first, across the parts and in
    them; rows that repeat an id all stay. Other columns are ignored. The tokenizer
    must drop white space and have fewer than 65,536 ids.

    ``tokens`` holds the plain ids, which are counted before they are coded,
    ``lengths`` the code length of each id, and ``blocks`` a row per block: its
    documents, their sizes, the codes, and checkpoints to start decoding from.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(WordTokenizer(file.read()))
    (docs.select("doc_id", "text").mapInArrow(lambda x: _tokenized(x, tokenizer), "doc_id long, ids binary")
     .write.option("compression", "zstd").parquet(f"{path}/tokens"))
    tokens = spark.read.parquet(f"{path}/tokens")

    uses = (tokens.select("ids").mapInArrow(_counted, "id long, uses long")
            .groupBy("id").agg(F.sum("uses").alias("uses")).toArrow())
    counts = np.zeros(1 << 16, dtype=np.int64)
    counts[np.asarray(uses["id"])] = np.asarray(uses["uses"])
    lengths = code_lengths(counts, MOST_BITS)
    spark.createDataFrame([(int(k), int(lengths[k])) for k in np.flatnonzero(lengths)],
                          "id int, bits int").coalesce(1).write.parquet(f"{path}/lengths")
    book = spark.sparkContext.broadcast(Codebook(lengths))
    (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
     .withColumn("part", F.spark_partition_id())
     .mapInArrow(lambda x: _blocks(x, book), _BLOCK_SQL).write.parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files of ``write_token_files``: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit numbers.
    """
    lengths = np.zeros(1 << 16, dtype=np.int64)
    stored = spark.read.parquet(f"{path}/lengths").toArrow()
    lengths[np.asarray(stored["id"])] = np.asarray(stored["bits"])
    book = spark.sparkContext.broadcast(Codebook(lengths))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                sizes = np.asarray(block["sizes"].values)
                ids = book.value.decode(block["codes"].as_py(), np.asarray(block["checkpoints"].values),
                                        int(sizes.sum())).astype("<u4").tobytes()
                ends = np.cumsum(sizes)
                starts = ends - sizes
                texts = [ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.record_batch([
                    pa.array(np.full(len(sizes), block["part"].as_py()), pa.int32()), block["doc_ids"].values,
                    pa.array(starts + block["first_id"].as_py()), pa.array(texts, pa.binary())],
                    ["part", "doc_id", "start", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks")
    total = F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(total.alias("total"))
             .select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")))
    return (blocks.mapInArrow(decoded, "part int, doc_id long, start long, ids binary")
            .join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "ids"))


def coded_documents(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write all documents' ids below the shared checkpoint folder and describe what the files hold."""
    path = f"{checkpoint_root(spark)}/token-files-{uuid4().hex}"
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), f"{folder}/word_bpe_49k.json", path)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
