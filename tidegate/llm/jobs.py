"""Jobs that run each operator on full input tables. Each takes `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.llm import bpe
from tidegate.llm.chat_format import format_conversations
from tidegate.llm.language_id import identify_languages, train_language_model
from tidegate.llm.line_dedup import dedup_lines
from tidegate.llm.max_score import quantize_vectors, top_k_search
from tidegate.llm.near_dedup import near_duplicate_groups
from tidegate.llm.nearest_neighbours import nearest_neighbours
from tidegate.llm.packing import pack_documents
from tidegate.llm.quality import score_quality
from tidegate.llm.substring_dedup import dedup_substrings
from tidegate.llm.vocabulary import Vocabulary
from tidegate.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1

_IS_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within two edits of an earlier line in the corpus.

    Lines shorter than 20 characters require an exact match.
    """
    return dedup_lines(read_corpus_table(spark, data_dir, "documents")).drop("original")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def top_integer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner products for each quantized embedding whose id is divisible by 50."""
    vectors = quantize_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), scale=256
    )
    return top_k_search(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=2
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return dedup_substrings(read_corpus_table(spark, data_dir, "documents")).drop(
        "original"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(f"NOT ({_IS_HELD_OUT})"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation turn as training text segments with loss flags."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on labelled and unlabelled documents."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = bpe.encode(
        docs, Vocabulary.load(WORD_TOKENIZER, tokenizer_dir), decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position and checksum of each document chunk in the packed sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load(PACKING_TOKENIZER, tokenizer_dir)
    return with_checksums(pack_documents(docs, vocabulary, END_OF_DOCUMENT)).drop("ids")


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed chunk."""
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


JOBS = (
    document_languages,
    document_quality,
    deduplicated_lines,
    near_duplicate_documents,
    deduplicated_passages,
    formatted_conversations,
    token_digests,
    packing_manifest,
    embedding_neighbours,
    top_integer_scores,
)
