"""Turn raw documents into packed training sequences.

Each stage takes the session, the documents that the stage before kept, and
the folder of tables, and returns documents for the next one; the last returns
pieces of sequences. :func:`run` writes every stage's result and reads it back,
so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.llm.exact_dedup import drop_exact_duplicates
from batchlens.llm.mixture import labelled_languages, repeat_to_targets
from batchlens.llm.near_duplicates import drop_near_duplicates
from batchlens.llm.packing import pack_sequences
from batchlens.llm.quality import drop_junk
from batchlens.llm.tokens import vocabulary
from batchlens.plans.outputs import new_output_dir, write_table
from batchlens.sources.tables import read_table

#: Weight of each language in the corpus to train on.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality scorer doesn't reject."""
    return drop_junk(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every set of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated until the languages reach their weights."""
    return repeat_to_targets(
        docs, labelled_languages(docs, read_table(spark, sf_dir, "labels")), LANGUAGE_WEIGHTS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of up to 2048 tokens."""
    return pack_sequences(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("mixture", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_output_dir(spark, f"corpus_{name}"))
    return docs
