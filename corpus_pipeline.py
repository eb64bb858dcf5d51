"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on the documents that the stage before it kept:

1. quality rules drop text that is not worth training on,
2. near-duplicate groups keep one document each,
3. documents that hold a benchmark item go,
4. personal data becomes surrogates,
5. what is left is tokenized and packed into sequences.

Stages 1 to 4 return the columns of the documents table. Every result is stored before the next
stage starts, so a stage that fails is all that a rerun repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.decontamination import drop_contaminated
from martforge.llm.packing import pack_documents
from martforge.llm.quality_rules import keep_good
from martforge.llm.queries import SURROGATE_KEY, read, word_tokenizer_file
from martforge.llm.simhash import keep_one_per_group
from martforge.llm.storage import stored
from martforge.llm.surrogates import replace_personal_data


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_per_group(docs, shingle=4, distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_contaminated(docs, read(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with surrogates for personal data; a column of text lengths follows the new texts."""
    others = [F.col(c) for c in docs.columns if c != "text"]
    done = replace_personal_data(docs.select("text", F.struct(*others).alias("others")), SURROGATE_KEY)
    columns = {c: F.col("others").getField(c) for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast("long")
    return done.select(*[column.alias(c) for c, column in columns.items()])


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 4096 token ids, a row per piece of a document."""
    return pack_documents(docs, word_tokenizer_file(), length=4096)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after another, over the documents table in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
