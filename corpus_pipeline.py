"""From raw documents to token ids: five filtering and rewriting stages.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of the
stored tables, and returns the documents it keeps with their columns; the last
one returns their token ids.  ``run`` stores each stage's result in the shared
work folder, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.llm.common import stored
from chronoledger.llm.decontamination import without_leaks
from chronoledger.llm.jaccard_join import one_of_each_group
from chronoledger.llm.pseudonyms import pseudonymize
from chronoledger.llm.sentence_pieces import encode_documents, read_model
from chronoledger.llm.toxicity import fit_examples, without_toxic
from chronoledger.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose nearest labelled examples are not mostly toxic."""
    return without_toxic(docs, fit_examples(docs, read_table(spark, root, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity of 0.8 or more."""
    return one_of_each_group(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_leaks(docs, read_table(spark, root, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with pseudonyms for personal data and secrets."""
    changed = pseudonymize(docs, kinds=None)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of all documents."""
    return encode_documents(docs, read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("pieces", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, one after another, over the stored documents."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, root), name.replace(" ", "-"))
    return docs
