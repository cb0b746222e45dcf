"""Token counts of every document from a two-tier lookup on the map side.

Tier one is a table of the corpus's frequent words and their token counts. It
has a fixed size and goes to every worker. Tier two is each worker's own cache,
which encodes a missed word once. The words never leave the task that read
them: the first pass sends on only one bounded summary of counts per
partition, and these are merged in a tree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.llm.encoding import WordEncoder
from splitlens.llm.words import text_slices

FREQUENT_WORDS = 8_192
SUMMARY_WORDS = 100_000
WORKER_WORDS = 300_000


def trimmed(counts: Counter, size: int) -> Counter:
    """The ``size`` most frequent words, ties in the order of the words."""
    if len(counts) <= size:
        return counts
    return Counter(dict(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:size]))


def frequent_words(docs: DataFrame, text: str = "text", size: int = FREQUENT_WORDS) -> list[str]:
    """About the ``size`` most frequent words of the whole corpus.

    Every partition counts all its words in a counter that is trimmed when it
    grows beyond ``SUMMARY_WORDS``. The choice of words affects only speed.
    """

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in text_slices(batches):
            for value in batch.column("text").to_pylist():
                counts.update((value or "").split(" "))
            if len(counts) > SUMMARY_WORDS:
                counts = trimmed(counts, SUMMARY_WORDS // 4)
        counts = trimmed(counts, size)
        yield pa.RecordBatch.from_pydict({"words": [list(counts)], "counts": [list(counts.values())]},
                                         schema=pa.schema([("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))]))

    parts = docs.select(F.col(text).alias("text")).mapInArrow(summary, "words array<string>, counts array<bigint>").rdd

    def add(kept: Counter, more) -> Counter:
        kept.update(more if isinstance(more, Counter) else dict(zip(more["words"], more["counts"])))
        return trimmed(kept, 2 * size)

    return list(trimmed(parts.treeAggregate(Counter(), add, add), size))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024, doc_id: str = "doc_id",
                 text: str = "text", table_size: int = FREQUENT_WORDS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``n_tokens`` equals the tokenizer's own count of the whole text, without
    added special tokens; special strings inside a text count as it reads
    them. Null and empty texts have 0 tokens. Repeated rows give repeated
    results, an empty table an empty one, and other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    encoder = WordEncoder(tokenizer_json)
    table = lengths(encoder, [w for w in frequent_words(docs, text, table_size) if splits_alone(w)])
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer_json, table = shared.value
        encoder, known = WordEncoder(tokenizer_json), dict(table)
        for batch in text_slices(batches):
            texts = [value or "" for value in batch.column("text").to_pylist()]
            split = [value.split(" ") for value in texts]
            missed = set().union(*split).difference(known)
            if len(known) > WORKER_WORDS:
                known, missed = dict(table), set().union(*split).difference(table)
            known.update(lengths(encoder, [w for w in missed if splits_alone(w)]))
            sizes = []
            for value, (head, *rest) in zip(texts, split):
                if head[-1:].isspace() or not known.keys() >= set(rest):
                    sizes.append(len(encoder.whole(value)))
                else:
                    sizes.append(sum(map(known.__getitem__, rest)) + (len(encoder.whole(head)) if head else 0))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(sizes, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(text).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint"
    return rows.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def lengths(encoder: WordEncoder, words: list[str]) -> dict[str, int]:
    """Token count of each word with a space before it."""
    return dict(zip(words, np.diff(encoder.encode(words)[1]).tolist())) if words else {}


def splits_alone(word: str) -> bool:
    """Whether the tokenizer always cuts before the space in front of ``word``
    and again after it: not so if white space meets that space."""
    return bool(word) and not word[0].isspace() and not word[-1].isspace()
