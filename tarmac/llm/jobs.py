"""Corpus jobs over a folder of tables: each is a function of a session and that folder."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.alignment import align_documents, link_support
from tarmac.llm.byte_pairs import encode_documents
from tarmac.llm.exact_dedup import exact_duplicates
from tarmac.llm.importance import resample
from tarmac.llm.licenses import find_licenses
from tarmac.llm.mixing import mix_sizes
from tarmac.llm.near_dedup import near_duplicates
from tarmac.llm.repeats import cut_repeats
from tarmac.llm.secrets import find_secrets
from tarmac.llm.sketches import compare_versions
from tarmac.llm.tables import read_documents, stored
from tarmac.llm.token_counts import count_tokens
from tarmac.llm.toxicity import toxicity_scores
from tarmac.llm.warc import read_records, write_archives
from tarmac.sources.tables import read_table

TOKENS_PER_SAMPLE = 4096


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then report what the archives hold."""
    index, folder = write_archives(read_table(spark, data_dir, "pages"))
    return read_records(index, folder).drop("payload", "url").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds one training sample."""
    return count_tokens(read_documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"), TOKENS_PER_SAMPLE)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled ones."""
    return toxicity_scores(read_documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take of each document so that sources reach their shares."""
    return mix_sizes(read_documents(spark, data_dir))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    encoded = encode_documents(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), decoded=True)
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(read_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80% or more of their word pairs."""
    return near_duplicates(read_documents(spark, data_dir), words=2)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold passwords, keys and other parts of credentials."""
    return find_secrets(read_documents(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of documents and of edited versions, and how alike they are."""
    return compare_versions(read_documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices that documents carry."""
    return find_licenses(read_documents(spark, data_dir))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return resample(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), percent=10, most_words=1,
                    buckets=10_000, least_words=20, seed=2024)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes that an earlier one holds."""
    return cut_repeats(read_documents(spark, data_dir), length=50).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how common their links are."""
    aligned = stored(align_documents(
        read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
        .withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)))
        .drop("groups").withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    totals = ("n_links", "n_best", "count_sum")
    return aligned.drop("pairs", "times").join(link_support(aligned), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in totals),
        "groups_sha256")
