"""Test corpus jobs on the sample tables against SQL, the reference tokenizer and held-out labels."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pandas as pd
import pytest

from tests.llm.test_bpe import both_tokenizers
from tests.support import side_by_side
from tidegate.llm import jobs
from tidegate.llm.quality import score_quality


def parametrize_jobs(*selected_jobs):
    return pytest.mark.parametrize("job", selected_jobs, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def runs(request, spark, sample_dir):
    with side_by_side(request, lambda job: job(spark, sample_dir).toArrow()) as futures:
        yield futures


@pytest.fixture(scope="module")
def docs(sample_dir):
    return pd.read_parquet(f"{sample_dir}/documents.parquet").set_index("doc_id")


@parametrize_jobs(jobs.document_languages)
def test_language_accuracy_on_held_out_documents(job, runs, docs):
    rows = runs[job].result().to_pandas().join(docs, "doc_id")
    assert rows.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in rows.doc_id
    ]
    assert len(rows) == len(docs)
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() > 0.98


@parametrize_jobs(jobs.token_digests)
def test_token_digests_match_reference_tokenizer(job, runs, docs):
    reference = both_tokenizers(jobs.WORD_TOKENIZER)[1]
    rows = runs[job].result().to_pandas()
    assert sorted(rows.doc_id) == sorted(docs.index)
    for doc_id, *digests in rows.itertuples(index=False):
        ids = reference.encode(docs.text[doc_id], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        assert digests == [
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        ]


@parametrize_jobs(jobs.packing_manifest)
def test_packing_manifest_covers_all_reference_tokens(job, runs, docs):
    reference = both_tokenizers(jobs.PACKING_TOKENIZER)[1]
    chunks = runs[job].result().to_pandas()
    ids = docs.text.map(
        lambda text: [*reference.encode(text, add_special_tokens=False).ids, 1]
    )
    assert chunks.groupby("doc_id").length.sum().to_dict() == ids.map(len).to_dict()
    assert set(chunks.groupby("sequence_id").length.sum().iloc[:-1]) == {2048}
    for chunk in chunks.itertuples():
        token_ids = np.array(ids[chunk.doc_id][chunk.start :][: chunk.length], "<u4")
        assert chunk.ids_crc32 == zlib.crc32(token_ids)


def test_quality_accuracy_on_held_out_documents(spark, sample_dir):
    labels = jobs.read_corpus_table(spark, sample_dir, "labels")
    corpus = jobs.read_corpus_table(spark, sample_dir, "documents")
    scored = score_quality(corpus, labels.where("doc_id % 2 = 0"))
    held_out = scored.join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    assert np.mean([row.kept == bool(row.quality) for row in held_out]) > 0.95
