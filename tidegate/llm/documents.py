"""Shared helpers for document operators.

A document is a row with a `doc_id` and a `text`. Any other columns are passed through in a struct
named `original` to avoid name collisions with an operator's own columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a string."""
    return docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def select_texts_with_id(docs_df: DataFrame) -> DataFrame:
    """Select the texts with a non-null `doc_id`, which other rows can reference."""
    return select_texts(docs_df).where("doc_id IS NOT NULL")


def nest_original_row(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and nest the full row in an `original` struct."""
    return docs_df.select(F.col("doc_id").cast("long"), F.struct("*").alias("original"))


def has_words(text: Column) -> Column:
    """Check whether `text` contains a non-whitespace character, returning false for null."""
    return F.coalesce(text.rlike(_NON_WHITESPACE_PATTERN), F.lit(False))


def apply_edits(edited_df: DataFrame) -> DataFrame:
    """Rebuild documents from the `original` struct and the edited `text`.

    Recomputes `n_chars`, if present, for changed text. Documents left blank by the edit are dropped;
    unchanged documents are kept even if they were already blank.
    """
    old_text = F.col("original.text").cast("string")
    new_text = F.col("text")
    updated_row = F.col("original").withField("text", new_text)
    schema = edited_df.schema["original"].dataType
    if "n_chars" in schema.names:
        updated_row = updated_row.withField(
            "n_chars", F.length(new_text).cast(schema["n_chars"].dataType)
        )
    # Use a generator instead of a filter, since predicate pushdown would recompute the edit.
    output_rows = F.when(old_text.eqNullSafe(new_text), F.array("original")).when(
        has_words(new_text), F.array(updated_row)
    )
    return edited_df.select(F.inline(output_rows))
