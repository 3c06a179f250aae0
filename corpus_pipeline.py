"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it keeps, with
the columns of ``docs``; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.decontaminate import is_contaminated, passage_finder
from loglens.llm.line_dedup import drop_repeated_lines
from loglens.llm.quality import quality_scorer
from loglens.llm.sentencepiece import Vocabulary, default_model, piece_encoder
from loglens.llm.simhash import near_duplicate_groups
from loglens.llm.storage import stored
from loglens.sources.tables import table_path


def _columns(docs: DataFrame) -> list[Column]:
    """All columns of ``docs``, also those with dots or backticks in their names."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in docs.columns]


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely of bad quality, as learned from the labelled ones.

    Each row is judged by its text alone, so repeated rows stay or go together; NULL counts as an empty text.
    """
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "quality")
    score = quality_scorer(docs, labels)
    return docs.where(score("text") >= 0.5)


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines of ten characters or more that an earlier document holds.

    A NULL text stays NULL; a document that loses all its lines stays with an empty text.
    """
    others = F.struct(*[c for c, name in zip(_columns(docs), docs.columns) if name != "text"]).alias("others")
    left = drop_repeated_lines(docs.select("doc_id", "text", others), min_chars=10)
    text = F.when(F.col("text").isNotNull(), F.array_join("lines_after", "\n"))
    changed = {"text": text, "n_chars": F.char_length(text).cast(docs.schema["n_chars"].dataType)}
    return left.select(*[changed[c].alias(c) if c in changed else F.col("others")[c].alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first row of every group whose SimHash fingerprints link up.

    That is the one with the smallest ``doc_id``, or without any if no row has one.  Rows
    are numbered for this, as several may share an id.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*_columns(docs)).alias("doc")), "numbered-documents")
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle=4, max_bits=4)
    place = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", F.xxhash64("doc.text").alias("text_hash"), "row")
    places = rows.select("row", place.alias("place")).join(groups.withColumnRenamed("doc_id", "row"), "row")
    first = places.groupBy("component_id").agg(F.min("place").alias("place")).select("place.row")
    return rows.join(first, "row", "left_semi").select("doc.*")


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in passages of benchmark items.

    NULL and empty texts hold no words and stay, as do repeated rows without such passages.
    """
    find = passage_finder(spark.read.parquet(table_path(data_dir, "benchmark")), window=13)
    return docs.where(~is_contaminated(find("text")))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The ids of every row's SentencePiece pieces, none for NULL and empty texts: ``(doc_id, piece_ids)``."""
    encode = piece_encoder(docs, Vocabulary(default_model()))
    return docs.select("doc_id", encode(F.col("text")).alias("piece_ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_lines_seen_before),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is stored before the next."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
