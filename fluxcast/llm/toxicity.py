"""Toxicity of whole texts, learnt from labelled documents by the subword classifier."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fluxcast.llm.shingles import text_blocks
from fluxcast.llm.subwords import Classifier, train
from fluxcast.llm.tables import read, set_aside

#: Labelled documents that a classifier is fitted on, at most; chosen by a hash of their id.
TRAINING_TEXTS = 6_000
#: Score from which on a text counts as toxic.
THRESHOLD = 0.7


def fit_labels(docs: DataFrame, labels: DataFrame, label: str, most: int = TRAINING_TEXTS, cut: float | None = None) -> Classifier:
    """A classifier for the 0/1 column ``label``, fitted on at most ``most`` labelled documents.

    One task fits the sample, whose size is bounded, so the driver only receives the weights.
    Labels that are null or whose document is missing are passed over; of contradicting labels
    the larger counts, and of documents with the same id the smallest text.  With ``cut``, scores are
    shifted so that of labelled texts not learnt from as many reach it as have label 1.
    """
    chosen = (labels.where(F.col(label).isin(0, 1)).join(docs.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))

    def fit(batches):
        table = pa.Table.from_batches(batches, pa.schema([("label", pa.int32()), ("text", pa.string())])).combine_chunks()
        texts = pa.concat_arrays(table["text"].chunks) if len(table) else pa.array([], pa.string())
        model = train(texts, table["label"].to_numpy().astype(np.int64), 2, cut=cut)
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    sample = rows.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id").select("label", "text")
    fitted = sample.mapInArrow(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else train(pa.array([], pa.string()), np.zeros(0, np.int64), 2)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Classifier:
    """A classifier for column ``toxic`` of ``labels`` whose scores are meant to be cut at ``THRESHOLD``."""
    return fit_labels(docs, labels, "toxic", cut=THRESHOLD)


def held_out(doc_id="doc_id"):
    """True for the third of all ids that no label is learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def score(docs: DataFrame, classifier: Classifier, name: str = "score") -> DataFrame:
    """``docs`` with column ``name``: the probability of label 1, from the whole text alone.

    A null or blank text gets the classifier's share of label 1.  A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    docs = docs.drop(name)

    def run(batches):
        for batch in text_blocks(batches, "text"):
            chance = shared.value.predict(batch["text"])[:, 1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], [*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def drop_toxic(docs: DataFrame, classifier: Classifier, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more; all columns stay as they are."""
    rows, restore = set_aside(docs, "text")
    return restore(score(rows, classifier).where(F.col("score") < threshold))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to measure it."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    classifier = fit_toxicity(docs, read(spark, folder, "labels").where(~held_out()))
    return score(docs, classifier).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
