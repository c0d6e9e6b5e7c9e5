"""From raw documents to balanced training shards, in five stages.

Every stage reads all that the one before kept and returns a table of documents; the last one
adds shard and slot.  Between stages the documents are written to the shared folder, so a rerun
after a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fluxcast.llm.decontaminate import drop_leaks
from fluxcast.llm.jaccard_join import keep_one_of_each_group
from fluxcast.llm.mixing import take_mixture
from fluxcast.llm.sharding import shard
from fluxcast.llm.tables import read, store
from fluxcast.llm.toxicity import drop_toxic, fit_labels, fit_toxicity

SHARDS = 40


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, does not reject as toxic."""
    return drop_toxic(docs, fit_toxicity(docs, read(spark, folder, "labels")))


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies."""
    return keep_one_of_each_group(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, read(spark, folder, "benchmark"))


def mix_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents taken so that good and poor text meet their target weights; none is repeated."""
    return take_mixture(docs, fit_labels(docs, read(spark, folder, "labels"), "quality"))


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard and slot, shards near equal in bytes."""
    return shard(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("benchmark decontamination", remove_benchmark),
    ("mixing", mix_quality),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, folder)
        if number < len(STAGES):
            docs = store(docs, "documents")
    return docs
