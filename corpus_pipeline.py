"""Prepare a corpus for training: from raw documents to token ids, in five stages.

Each stage takes the session, the documents that the stage before has kept, and the
folder of the input tables. All but the last return the documents' own columns.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import default_ranks_file, encode_texts
from ledgerline.llm.languages import ADDED_COLUMNS, UNKNOWN, with_language
from ledgerline.llm.mixing import mix_documents
from ledgerline.llm.near_text import near_text_groups
from ledgerline.llm.secret_scan import find_secrets
from ledgerline.session import checkpoint_root


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without any letter, and name the language of those that lack one.

    If no document has a language to learn from, those without one stay so.
    """
    told = F.col("lang_pred") != UNKNOWN
    own = {name: f"_own_{name}" for name in ADDED_COLUMNS if name in docs.columns}
    return (with_language(docs.withColumnsRenamed(own)).where(told | F.col("text").rlike(r"\p{L}"))
            .withColumn("lang", F.coalesce("lang", F.when(told, F.col("lang_pred"))))
            .select(*[F.col(own.get(name, name)).alias(name) for name in docs.columns]))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the least id; null comes last.

    Rows are told apart by id and text, so an id may stand for several texts. Of rows
    equal in both, one stays. A hash stands for both, and a second one tells apart the few
    rows that share the first by chance: these stay, rather than one be taken for another.
    """
    keyed = docs.withColumns({"_row": F.xxhash64("doc_id", F.lit("/"), "text"),
                              "_second": F.xxhash64("text", F.lit("/"), "doc_id")})
    rows = (keyed.groupBy("_row").agg(F.first("doc_id").alias("_id"), F.count("*").alias("_times"),
                                      (F.min("_second") != F.max("_second")).alias("_shared")).checkpoint())
    groups = near_text_groups(keyed.select(F.col("_row").alias("doc_id"), "text"))
    members = (groups.select(F.col("doc_id").alias("_row"), "component_id").distinct().join(rows, "_row")
               .withColumn("_rank", F.struct(F.col("_id").isNull(), "_id", "_row")).checkpoint())
    least = members.groupBy("component_id").agg(F.min("_rank").alias("_least"))
    copies = members.join(least, "component_id").where((F.col("_rank") != F.col("_least")) & ~F.col("_shared")).select("_row")
    repeated = rows.where("_times > 1").select("_row")
    kept = keyed.join(copies, "_row", "left_anti")
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    once = kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row", "_second"])
    return kept.join(repeated, "_row", "left_anti").unionByName(once).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put a placeholder in the place of each secret; all rows stay, repeated and empty ones too.

    A null text stays null.
    """
    return (find_secrets(docs).withColumn("text", F.col("clean_text"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights.

    Null and empty texts have no words, so any number of them may stay. A null source is
    a source of its own.
    """
    return mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the texts as byte-level BPE ids; a null or empty text has none. All rows stay."""
    coded = encode_texts(docs.select("doc_id", "lang", "source", "text"), default_ranks_file())
    return coded.select("doc_id", "lang", "source", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids")


STAGES = [
    ("language ID", known_language),
    ("MinHash near-dedup", one_of_near_copies),
    ("secret scans", without_secrets),
    ("source mixing", mixed_sources),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored for the next one."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
