"""Feature extraction for the two co-training views: text content and page metadata."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.llm.ngrams import ngram_profiles
from tidegate.llm.ragged import Ragged
from tidegate.llm.tasks import Columns, map_slices
from tidegate.llm.words import distinct, hash_shingles, split_words

_NGRAM_BITS = 9
_NGRAM_SCALE = 4
_SHINGLE_SIZES = (1, 2, 3)
_CATEGORY_BUCKETS = 64
# Byte classes whose frequencies are used as features: uppercase, digits, punctuation, markup.
_BYTE_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".,;:?'\"",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_SIZE_FEATURES = 5

# Number of features per view. Every feature is in [0, 1] and is quantised to one byte.
VIEW_WIDTHS = {
    "content": 2**_NGRAM_BITS + len(_SHINGLE_SIZES),
    "metadata": _CATEGORY_BUCKETS + len(_BYTE_CLASSES) + _NUM_SIZE_FEATURES,
}


def document_views(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Return `doc_id`, `has_words` and both feature views, a few hundred bytes per row.

    `content` holds byte trigram features and repetition ratios. `metadata` holds the hashed values
    of the given columns plus size and layout statistics; it has no lexical features.
    """

    def extract_views(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"]).hashes
        features = (
            _extract_content_features(batch["text"], words),
            _extract_metadata_features(batch, words),
        )
        quantised = (
            np.rint(255 * view.clip(0, 1)).astype(np.uint8) for view in features
        )
        packed = ([row.tobytes() for row in view] for view in quantised)
        return batch["doc_id"], words.lengths > 0, *packed

    buckets = (
        F.pmod(F.hash(F.lit(name), docs[name].cast("string")), F.lit(_CATEGORY_BUCKETS))
        for name in metadata
    )
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.array(*buckets).cast("array<int>").alias("categories"),
    )
    schema = "doc_id long, has_words boolean, content binary, metadata binary"
    return map_slices(input_df, extract_views, schema)


def view_matrix(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    """Decode one view of `document_views` rows into a feature matrix."""
    quantised = np.frombuffer(b"".join(rows[view].to_pylist()), np.uint8)
    return quantised.reshape(-1, VIEW_WIDTHS[view]) / np.float32(255)


def _extract_content_features(texts: pa.Array, words: Ragged) -> np.ndarray:
    shingles = (hash_shingles(words, size) for size in _SHINGLE_SIZES)
    repetition = [
        1 - distinct(hashes).lengths / np.maximum(hashes.lengths, 1)
        for hashes in shingles
    ]
    return np.column_stack(
        [_NGRAM_SCALE * ngram_profiles(texts, [3], _NGRAM_BITS), *repetition]
    )


def _extract_metadata_features(batch: pa.RecordBatch, words: Ragged) -> np.ndarray:
    buckets = Ragged.from_lists(batch["categories"])
    categories = np.zeros((len(batch), _CATEGORY_BUCKETS))
    categories[buckets.owners, buckets.values] = 1
    pages = Ragged.from_binary(batch["text"])
    sizes = np.maximum(pages.lengths, 1)
    histograms = np.array([np.bincount(page, minlength=256) for page in pages])
    compressed_sizes = np.array([pa.compress(page, "snappy").size for page in pages])
    line_counts = histograms[:, ord("\n")] + 1
    return np.column_stack(
        [
            categories,
            *(
                np.sqrt(histograms[:, list(byte_class)].sum(axis=1) / sizes)
                for byte_class in _BYTE_CLASSES
            ),
            np.log2(sizes) / 24,
            np.log2(line_counts) / 16,
            np.log2(1 + words.lengths / line_counts) / 16,
            2 * words.lengths / sizes,
            compressed_sizes / sizes,
        ]
    )
