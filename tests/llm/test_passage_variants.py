from tests.llm.support import collect_by_id, create_documents_df, generate_words
from tests.support import measure_shuffle_write
from tidegate.llm.substring_dedup import dedup_substrings


def test_passage_variants_do_not_cause_quadratic_shuffle(spark):
    # Each pair of synthetic variants shares 40 of 46 shingles, one below the match threshold.
    passage = generate_words("template", 50)
    texts = [
        " ".join([*passage[:24], f"x{i}", f"y{i}", *passage[26:]]) for i in range(1500)
    ]
    near_duplicate = texts[700].replace("y700", "other")
    docs = create_documents_df(spark, [*texts, near_duplicate])
    result = {}
    shuffled_rows, _ = measure_shuffle_write(
        spark, lambda: result.update(collect_by_id(dedup_substrings(docs)))
    )
    assert [result[doc_id].text for doc_id in range(len(texts) + 1)] == [*texts, ""]
    assert shuffled_rows < 100 * len(texts)
