"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and reports ids, counts and digests of
what its operator does to a whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import bpe
from loglens.llm.decontaminate import is_contaminated, passage_finder
from loglens.llm.fill_in_middle import fill_in_middle, restore_order
from loglens.llm.line_dedup import drop_repeated_lines
from loglens.llm.neighbours import nearest_neighbours
from loglens.llm.ngram_model import perplexity
from loglens.llm.ngram_scores import score_corpus
from loglens.llm.quality import quality_scorer
from loglens.llm.sentencepiece import Vocabulary, default_model, piece_encoder
from loglens.llm.sharding import shard_documents
from loglens.llm.simhash import near_duplicate_groups
from loglens.llm.substring_dedup import drop_repeated_passages
from loglens.llm.warc import archive_pages
from loglens.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, the same in every run."""
    return F.crc32(doc_id.cast("string")) % folds


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 40 with near-equal bytes, and its place in it."""
    shards = shard_documents(_table(spark, data_dir, "documents"), leaves=40)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies inside passages of 13 words from the benchmark."""
    find = passage_finder(_table(spark, data_dir, "benchmark"), window=13)
    hits = _table(spark, data_dir, "documents").select("doc_id", find("text").alias("hit"))
    return hits.select(
        "doc_id",
        "hit.n_words",
        "hit.n_hit",
        F.size("hit.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit.items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("hit")).alias("contaminated"),
        "hit.spans",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, those dropped as repeats of an earlier one, and a digest of the rest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, min_chars=10).select(
        "doc_id",
        F.size("lines_before").cast("long").alias("n_lines"),
        (F.size("lines_before") - F.size("lines_after")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("lines_after", "\n"), 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels of three folds in four."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold(F.col("doc_id"), 4) == 2
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality")
    score = quality_scorer(docs.where(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the first document of its near-duplicate group."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, those inside 50-word passages of earlier documents, and a digest of the rest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    passages = drop_repeated_passages(docs, window=50).select("doc_id", "passages.*")
    return passages.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a language model learned from six folds in seven."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold(F.col("doc_id"), 7) == 2
    scored = score_corpus(docs.withColumn("held_out", held_out), learn=~F.col("held_out"), order=3)
    return scored.select(
        "doc_id", "held_out", "scores.n_tokens", "scores.n_known", "scores.train_tokens", "scores.base_score", "scores.score", perplexity(F.col("scores")).alias("perplexity")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its WARC record tells it: payload, digest, and the page it repeats."""
    return archive_pages(_table(spark, data_dir, "pages"), min_bytes=100)[1]


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one, by inner product."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives its text back."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    encode = piece_encoder(docs, Vocabulary(default_model()), check=True)
    encoded = docs.select("doc_id", encode(F.col("text")).alias("e"))
    return encoded.select("doc_id", "e.piece_ids", F.size("e.piece_ids").cast("long").alias("n_pieces"), "e.restored")


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut and written with its middle last, with digests of that and of the text got back from it."""
    docs = _table(spark, data_dir, "documents")
    cut = docs.select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("f")).select("doc_id", "f.*")
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_order(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of byte-pair tokens, with digests of their ids and of the decoded text."""
    vocabulary = bpe.Vocabulary(bpe.default_tokenizer())
    encode, decode = bpe.bpe_encoder(spark, vocabulary), bpe.bpe_decoder(spark, vocabulary)
    encoded = _table(spark, data_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )
