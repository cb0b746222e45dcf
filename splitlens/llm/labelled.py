"""A bounded sample of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST_EXAMPLE = 32_768


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    doc_id: str = "doc_id", text: str = "text",
                    longest: int = LONGEST_EXAMPLE) -> DataFrame:
    """``label, text`` of at most ``per_class`` documents of each label 0 and 1.

    The rows with the smallest hash of their id are taken, so the sample is
    the same in every run; a document with both labels counts as 0. Only texts of up to ``longest`` bytes serve as
    examples, which bounds what the driver receives.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"))
    known = known.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    order = [F.xxhash64("doc_id"), "doc_id", "label"]
    chosen = known.where("label = 0").orderBy(*order).limit(per_class).unionByName(
        known.where("label = 1").orderBy(*order).limit(per_class)).groupBy("doc_id").agg(F.min("label").alias("label"))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where(F.octet_length("text") <= longest)
    # At most 2 * per_class short rows are sent to every task.
    return texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").limit(2 * per_class).select("label", "text")


def share_of_ones(labels: DataFrame, label: str) -> float:
    """Share of label 1 among all rows labelled 0 or 1, a half if there are none."""
    value = F.col(label).cast("int")
    share = labels.where(value.isin(0, 1)).agg(F.avg(value)).first()[0]
    return 0.5 if share is None else share
