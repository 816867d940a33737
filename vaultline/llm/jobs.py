"""The operators applied to a folder of parquet tables; each job takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.embedding_pairs import similar_vectors
from vaultline.llm.exact_dedup import exact_duplicates
from vaultline.llm.language_id import identify_languages
from vaultline.llm.language_model import score_texts
from vaultline.llm.ngram_join import near_duplicates
from vaultline.llm.packing import pack
from vaultline.llm.pieces import piece_digests
from vaultline.llm.quality import classify_quality
from vaultline.llm.token_files import round_trip
from vaultline.llm.toxicity import classify_toxicity
from vaultline.llm.vector_codes import compress_vectors
from vaultline.llm.warc import archive_pages


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """Number of a document's fold, from the checksum of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document among near-duplicate texts."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every vector among those of cosine 0.95 or more."""
    return similar_vectors(_table(spark, data_dir, "embeddings"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the row that stays for its text."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out."""
    labels = _table(spark, data_dir, "labels")
    return classify_quality(_table(spark, data_dir, "documents"), labels, held_out=fold(3) == 1)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out."""
    labels = _table(spark, data_dir, "labels")
    return classify_toxicity(_table(spark, data_dir, "documents"), labels, held_out=fold(5) == 0)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length bucket and batch of every document."""
    return pack(_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return piece_digests(_table(spark, data_dir, "documents"))


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a language model of nine tenths of them."""
    return score_texts(_table(spark, data_dir, "documents"), held_out=fold(10) == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it was read back from the web archives written for the table."""
    return archive_pages(_table(spark, data_dir, "pages"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, size and checksum of every document's ids, as read back from the token files."""
    return round_trip(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out."""
    return identify_languages(_table(spark, data_dir, "documents"), held_out=fold(4) == 2)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding."""
    return compress_vectors(_table(spark, data_dir, "embeddings"))
