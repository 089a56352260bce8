"""Byte-pair encoding (BPE) and decoding of a corpus, using a lexicon of its frequent words.

Spark counts words across all documents. The most frequent are encoded once and compiled into a
transducer that every executor memory-maps. BPE merges then run only for words not in the lexicon.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.llm.documents import select_texts
from tidegate.llm.lexicon import MAX_WORD_BYTES, Lexicon, compile_lexicon
from tidegate.llm.ragged import Ragged
from tidegate.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_slices,
    distribute_file,
)
from tidegate.llm.vocabulary import BYTES_PER_BATCH, Vocabulary
from tidegate.sources.storage import scratch_tables

_ROWS_PER_BATCH = 256


def count_words(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each pre-tokenized `word` in the corpus, as bytes, with its `occurrences`."""
    pretokenizer = vocabulary.pretokenizer

    def count_batch(batch: pa.RecordBatch) -> Columns:
        word_indices, words = pretokenizer.split(batch["text"])
        return words, np.bincount(word_indices.values, minlength=len(words))

    partial_counts_df = map_slices(
        select_texts(docs_df),
        count_batch,
        "word binary, n long",
        max_bytes=BYTES_PER_BATCH,
    )
    return partial_counts_df.groupBy("word").agg(F.sum("n").alias("occurrences"))


def publish_lexicon(
    docs_df: DataFrame, vocabulary: Vocabulary, max_words: int = 100_000
) -> str:
    """Compile up to `max_words` of the most frequent words and distribute the file to executors.

    Returns the file name. The lexicon affects only encoding speed, never the token ids.
    """
    with scratch_tables(docs_df.sparkSession) as materialize:
        counts_df = materialize(
            count_words(docs_df, vocabulary).where(F.length("word") <= MAX_WORD_BYTES)
        )
        frequent_df = counts_df.where(
            F.col("occurrences") > _find_frequency_cutoff(counts_df, max_words)
        )
        words = frequent_df.select("word").toArrow()["word"].combine_chunks()
    token_ids = (ids.tolist() for ids in vocabulary.encode_words(words))
    compiled = compile_lexicon(dict(zip(words.to_pylist(), token_ids)))
    path = distribute_file(docs_df.sparkSession, ".lexicon", compiled)
    docs_df.sparkSession.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    lexicon: str | None = None,
    decoded: bool = False,
) -> DataFrame:
    """Encode each text in full, returning `doc_id` and `ids` per input row, including duplicates.

    Null text is treated as empty and has no ids. `lexicon` names a published lexicon; by default one
    is compiled from `docs_df`. If `decoded` is true, a `decoded` column holds the round-trip text.
    """
    lexicon_name = lexicon or publish_lexicon(docs_df, vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = vocabulary.encode(batch["text"], Lexicon(SparkFiles.get(lexicon_name)))
        return (
            batch["doc_id"],
            ids.to_lists(),
            *([vocabulary.decode(ids)] if decoded else []),
        )

    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return map_slices(
        select_texts(docs_df), encode_batch, schema, max_bytes=BYTES_PER_BATCH
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into rows of `doc_id` and `text`.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(offset, _ROWS_PER_BATCH)
                yield rows["doc_id"], vocabulary.decode(Ragged.from_lists(rows["ids"]))

    cleaned_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "array_compact(ids) AS ids"
    )
    return map_batches(cleaned_df, decode_batches, "doc_id long, text string")


def _find_frequency_cutoff(counts_df: DataFrame, max_words: int) -> int:
    """Find the frequency cutoff from a histogram to avoid a single-task top-k merge."""
    histogram_df = counts_df.groupBy("occurrences").count()
    for occurrences, n_words in histogram_df.orderBy(F.desc("occurrences")).take(
        max_words + 1
    ):
        max_words -= n_words
        if max_words < 0:
            return occurrences
    return 0
