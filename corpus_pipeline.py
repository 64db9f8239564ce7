"""From raw documents to packed training sequences: the stages and their order.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables.
All but the last return rows with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import line_quality, minhash_forest, packing, pii, repeats
from shoplens.llm.common import table
from shoplens.session import run_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the line model, trained on the labelled ones, doesn't reject."""
    labelled = table(spark, folder, "documents")
    model = line_quality.fit(labelled, table(spark, folder, "labels").where(~line_quality.held_out()))
    return line_quality.keep_good(docs, model)


def different_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80 percent alike: the one with the smallest id."""
    copies = minhash_forest.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the strings of 50 bytes that an earlier one has; those of which nothing is left stay, with an empty text."""
    text, length = F.coalesce("kept", F.lit("")), docs.schema["n_chars"].dataType
    columns = [text.alias("text") if name == "text" else F.char_length(text).cast(length).alias("n_chars") if name == "n_chars"
               else F.col(f"row.{name}") for name in docs.columns]
    return repeats.remove_repeats(docs).select(columns).union(docs.where("doc_id is null"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return pii.redact_texts(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of tokenized documents with their places in sequences of 2048 tokens."""
    return packing.pack(docs, packing.byte_level())


STAGES = [
    ("quality", good_documents),
    ("near duplicates", different_documents),
    ("repeated strings", without_repeats),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written to the shared folder before the next reads it."""
    docs, out = table(spark, folder, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
