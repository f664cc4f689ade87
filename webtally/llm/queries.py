"""Queries that run each operator with its production settings on a folder of corpus tables.

Each query takes a SparkSession and a folder containing one `<name>.parquet` for each table in SCHEMAS that it reads.
Any indexes and files a query creates are written to `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.llm.decontamination import find_leaks
from webtally.llm.exact_dedup import DigestIndex
from webtally.llm.html_extraction import extract_main_text
from webtally.llm.language_id import LanguageTagger
from webtally.llm.licenses import scan_licenses
from webtally.llm.line_dedup import drop_duplicate_lines
from webtally.llm.near_dedup import cluster_near_duplicates
from webtally.llm.packing import pack, tokenize_into_pieces
from webtally.llm.token_files import TokenFiles
from webtally.llm.tokenization import Encoder
from webtally.session import make_scratch_path, repartition_if_small
from webtally.sources.exports import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate, ads and comments."""
    return extract_main_text(read_corpus_table(spark, folder, "pages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return cluster_near_duplicates(read_corpus_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to an exact-duplicate group by adding the corpus to a new digest index."""
    return DigestIndex.scratch(spark).add(read_corpus_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with the benchmark items it leaks."""
    return find_leaks(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    token_files = TokenFiles(spark, make_scratch_path(spark, "token-files"))
    token_files.write(
        read_corpus_table(spark, folder, "documents"),
        Encoder.load("byte_bpe_50k.json", end_id=0),
    )
    return _with_checksum(token_files.read())


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines from each document that are near-duplicates of an earlier line in the corpus."""
    return drop_duplicate_lines(read_corpus_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset of each document, or of each piece of a long document."""
    return build_packing_plan(read_corpus_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the licenses it mentions or quotes."""
    return scan_licenses(read_corpus_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` 25% of the corpus."""
    docs = read_corpus_table(spark, folder, "documents")
    prediction = train_corpus_tagger(docs).identify(spark, "text").alias("found")
    tagged = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", _is_held_out().alias("held_out"), prediction
    )
    return tagged.select("doc_id", "held_out", "found.*")


def train_corpus_tagger(docs: DataFrame) -> LanguageTagger:
    """Train a language tagger on the corpus labels, holding out 25% of the documents for evaluation."""
    return LanguageTagger.fit(docs.filter(~_is_held_out()))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack `docs`, replacing each piece's token ids with a checksum."""
    return pack(
        _with_checksum(
            tokenize_into_pieces(docs, Encoder.load("word_bpe_49k.json", end_id=1))
        )
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
