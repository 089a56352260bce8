import pytest

from tidegate.llm.learning import MAX_STRATA, stratified_sample


@pytest.mark.parametrize("doc_id", ["id", "bigint(NULL)"])
def test_samples_strata_equally_with_or_without_ids(spark, doc_id):
    df = spark.range(6000).selectExpr(
        f"{doc_id} AS doc_id", "string(id) AS text", "string(least(id % 10, 2)) AS lang"
    )
    sample = stratified_sample(df, "lang", 30)
    assert dict(sample.groupBy("lang").count().collect()) == {"0": 10, "1": 10, "2": 10}


def test_rejects_high_cardinality_label(spark):
    df = spark.range(MAX_STRATA + 1).selectExpr("id AS doc_id", "string(id) AS lang")
    with pytest.raises(ValueError, match="different values"):
        stratified_sample(df, "lang", 2000)
