"""The corpus operations as jobs over a folder of parquet tables.

Each function takes the session and the folder and returns the full result for
the whole table. Tokenizer files are read from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitlens.llm.mixing import mix_sources
from splitlens.llm.near_dedup import near_duplicates
from splitlens.llm.packing import pack_documents
from splitlens.llm.pii import KINDS, find_personal_data
from splitlens.llm.quality import MEASURES, judge_quality
from splitlens.llm.sharding import assign_shards
from splitlens.llm.substring_dedup import remove_repeats
from splitlens.llm.token_counts import count_tokens
from splitlens.llm.toxicity import score_toxicity
from splitlens.llm.vector_search import nearest


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in 4,096-token sequences."""
    pieces = pack_documents(read(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it is over 1,024 tokens."""
    return count_tokens(read(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of every document and whether it is kept."""
    found = judge_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return found.select("row.doc_id", *MEASURES, "base_failed", "kept", "quality")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document. A quarter of the documents, by their
    id's checksum, is held out: their labels are never learnt from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), ~held_out)
    return found.select("row.doc_id", "score", "predicted").select("doc_id", held_out.alias("held_out"), "score", "predicted")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how much the patterns find of each
    kind, a checksum of those spans, and all spans as ``kind:start:end``."""
    found = find_personal_data(read(spark, data_dir, "documents"))

    def listed(spans: str) -> Column:
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    base = "filter(spans, s -> s.by_pattern)"
    return found.select("row.doc_id", *[F.expr(f"size(filter(spans, s -> s.by_pattern AND s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of 35 words that occur
    elsewhere too, and a checksum of the words that are left."""
    found = remove_repeats(read(spark, data_dir, "documents"))
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, named by its smallest
    id, and whether the document is the one that stays."""
    return near_duplicates(read(spark, data_dir, "documents")).drop("node", "component")


# The weights of the default mixture. Sources belong to four domains by their
# name's checksum; paths without a weight here have weight 1.
MIXTURE = {"domain0": 2.0, **{f"domain{i}/en": 3.0 for i in range(4)}}


def mixture_levels() -> dict[str, Column]:
    domain = F.crc32(F.coalesce("source", F.lit("")).cast("binary")) % 4
    return {"domain": F.concat(F.lit("domain"), domain.cast("string")), "language": F.col("lang"), "origin": F.col("source")}


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training mixture as large as the corpus, once for
    each of up to two epochs that uses them."""
    found = mix_sources(read(spark, data_dir, "documents"), mixture_levels(), MIXTURE)
    return found.select("row.doc_id", "domain", "language", "origin", "tokens", "epoch")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every 20th vector."""
    return nearest(read(spark, data_dir, "embeddings"), F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard of 24 with about equal bytes, and a slot in it, for every document."""
    found = assign_shards(read(spark, data_dir, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
