"""From raw documents to tokens: filter, deduplicate, mix and encode a corpus."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.byte_pairs import encode_documents
from tarmac.llm.exact_dedup import drop_exact_duplicates
from tarmac.llm.jobs import tokenizer_file
from tarmac.llm.mixing import mix_documents
from tarmac.llm.near_dedup import drop_near_duplicates
from tarmac.llm.tables import read_documents, stored
from tarmac.llm.toxicity import drop_toxic
from tarmac.sources.tables import read_table


def filter_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier fitted on the labelled ones takes for toxic."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that each source reaches its share of all words."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn each text into the token ids that a model is trained on."""
    return encode_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("filter_toxic", filter_toxic),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, each to what the one before kept."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
