"""Helpers for building small test corpora. All text is generated from syllables."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Four synthetic languages in two related pairs (aa/ab and ba/bb) with overlapping syllables.
SYLLABLES = {
    "aa": "ka to mi ru sen ya no ki".split(),
    "ab": "ka to mi ru sho ye nu ge".split(),
    "ba": "brö zel wach ung ter isch ße ly".split(),
    "bb": "brö zel wach ung oij eek aa vy".split(),
}


def generate_words(seed, count, lang="aa"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def generate_text(seed, count, lang="aa"):
    return " ".join(generate_words(seed, count, lang))


def table(spark, rows, schema, partitions=3):
    """Create a partitioned DataFrame via Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        partitions
    )


def create_documents_df(spark, texts, partitions=3):
    """Create a documents DataFrame from texts (numbered from 0) or (doc_id, text) pairs."""
    pairs = (
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    )
    rows = [(doc_id, text, "aa", "web", len(text or "")) for doc_id, text in pairs]
    return table(spark, rows, DOCUMENTS_SCHEMA, partitions)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    column_names = (
        "original kept key lines line_no spans text_hash content score lang_pred node group label"
        " ids queue position block rank previous before _block _salt a.b"
    )
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names.split()))


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
