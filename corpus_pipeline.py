"""From raw documents to packed training sequences.

Junk is dropped, one document of each group of near-duplicates stays, personal
data is masked, sources are brought to their target weights, and what is left
is packed into sequences. Every stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitlens.llm import jobs
from splitlens.llm.mixing import mix_sources
from splitlens.llm.near_dedup import without_near_duplicates
from splitlens.llm.packing import pack_documents
from splitlens.llm.pii import find_personal_data
from splitlens.llm.quality import judge_quality
from splitlens.runtime import materialize

MIXED_SHARE = 0.8  # of the tokens that reach the mixture; no document is used twice


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs, jobs.read(spark, data_dir, "labels"), docs.columns).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the kind of data in place of personal data."""
    found = find_personal_data(docs, docs.columns, mask=True).select("row.*", F.col("masked").alias("__masked"))
    new = {"text": F.col("__masked"), "n_chars": F.char_length("__masked").cast("long")}
    return found.select(*[new[c].alias(c) if c in new else f"`{c}`" for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the target mixture."""
    return mix_sources(docs, jobs.mixture_levels(), jobs.MIXTURE, MIXED_SHARE, epochs=1, carry=docs.columns).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in training sequences, with their token ids."""
    return pack_documents(docs, jobs.tokenizer("word_bpe_49k.json"))


STAGES = [("quality", keep_good), ("near_duplicates", keep_one_of_each), ("personal_data", mask_personal_data),
          ("mixture", mix), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = jobs.read(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
