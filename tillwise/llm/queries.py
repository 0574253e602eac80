"""Named queries that run the corpus operators on the documents, pages and embeddings tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import bpe
from tillwise.llm.embeddings import cluster_similar_vectors
from tillwise.llm.extraction import extract_main_text, learn_weights
from tillwise.llm.language import identify_language, learn_languages
from tillwise.llm.licenses import scan_licenses
from tillwise.llm.minhash import near_duplicates
from tillwise.llm.packing import explode_segments, pack_documents
from tillwise.llm.quality import evaluate_documents
from tillwise.llm.token_files import read_token_files, write_token_files
from tillwise.llm.tokens import count_token_ids, tokenizer_path
from tillwise.llm.warc import PAGE_HEADER, read_warc, resolve_revisits, write_warc
from tillwise.sources.tables import read_table
from tillwise.sources.workspace import materialize, scratch_path


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and a hash of each result."""
    return bpe.round_trip(
        read_table(spark, folder, "documents"), tokenizer_path()
    ).select(
        "doc_id",
        count_token_ids().alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with 25% ``held_out`` from training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", held_out.eqNullSafe(True)
    )
    model = learn_languages(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at 80% word-bigram similarity and keep the first of each cluster."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, with duplicates as revisits, and read back the record metadata."""
    archive_path = scratch_path(spark)
    write_warc(read_table(spark, folder, "pages"), archive_path)
    page_id = F.try_element_at("headers", F.lit(PAGE_HEADER)).cast("long")
    records = read_warc(spark, archive_path).select(
        "record_type",
        "record_id",
        "refers_to",
        "payload_digest",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        page_id.alias("page_id"),
        page_id.alias("stored_as"),
    )
    inherited_cols = ["payload_bytes", "payload_digest", "stored_as"]
    return resolve_revisits(materialize(records), inherited_cols).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("stored_as")).alias(
            "refers_to"
        ),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document using the quality rules and the failure rate of its source."""
    evaluated_df = evaluate_documents(read_table(spark, folder, "documents"))
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    reason_cols = ["rule_failed", "host", "host_failure_rate", "host_rejected"]
    return evaluated_df.select(
        "doc_id", *signal_cols, "base_failed", "kept", *reason_cols
    )


def packed_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each segment."""
    sequences = pack_documents(read_table(spark, folder, "documents"), tokenizer_path())
    return explode_segments(sequences).drop("ids")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the licenses that it names or quotes."""
    scanned_df = scan_licenses(read_table(spark, folder, "documents"))
    base_cols = ["n_base", "first_word", "last_word", "base_labels"]
    return scanned_df.select("doc_id", "n_words", *base_cols, "labels", "score")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vectors with cosine similarity of at least 0.9 and keep the first of each cluster."""
    return cluster_similar_vectors(read_table(spark, folder, "embeddings"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with article markup."""
    pages = read_table(spark, folder, "pages")
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages, learn_weights(pages)).select(
        "page_id", "url", "text", n_chars
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write documents to token files, read them back, and return their offsets and checksums."""
    corpus_path = scratch_path(spark)
    write_token_files(
        read_table(spark, folder, "documents"), corpus_path, tokenizer_path(), end_id=2
    )
    return read_token_files(spark, corpus_path).select(
        "doc_id",
        "start",
        count_token_ids().alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
