"""The pipeline's stages on a small table with odd rows."""

import pytest

import corpus_pipeline
from tests.llm.test_text_operators import made_corpus


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    corpus = made_corpus(spark)
    corpus.select("doc_id", "toxic", "quality").write.parquet(str(tmp_path / "labels.parquet"))
    extra = [(5_000, None), (5_001, "aeiou " * 80 + "password=hunter22abc"), (5_001, "aeiou " * 80 + "password=hunter22abc")]
    docs = corpus.select("doc_id", "text").unionByName(spark.createDataFrame(extra, "doc_id long, text string"))
    docs = docs.selectExpr("*", "length(text) as n_chars", "'x' as score", "1 as clean")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    for name, rejected in (("quality", "doc_id % 7 = 0"), ("toxicity", "doc_id % 5 = 0")):
        kept = stages[name](spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert kept.filter(f"doc_id < 900 and {rejected}").count() < 12
        assert kept.filter(f"doc_id < 900 and not ({rejected})").count() > 0.97 * docs.filter(
            f"doc_id < 900 and not ({rejected})"
        ).count()
    kept = stages["near_duplicates"](spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and kept.filter("doc_id = 5001").count() == 1
    masked = stages["secrets"](spark, docs, str(tmp_path)).filter("doc_id >= 5000").orderBy("doc_id").collect()
    assert masked[0].text is None and masked[0].n_chars is None
    assert masked[1].text.endswith("aeiou [secret]") and masked[1].n_chars == len(masked[1].text)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 500


def test_distinct_documents_stay_whatever_their_ids(spark, tmp_path):
    texts = [" ".join(f"{word}{i}" for word in "abcdefghijkl") for i in range(6)]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[2]), (None, texts[2]), (None, texts[3]), (None, texts[3])]
    rows += [(3, texts[0]), (3, texts[4]), (None, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = dict(corpus_pipeline.STAGES)["near_duplicates"](spark, docs, str(tmp_path)).collect()
    ids = [1, 1, 2, None, 3, None]
    assert sorted((r.text, r.doc_id) for r in kept) == list(zip(texts, ids, strict=True))


@pytest.mark.parametrize("name", [n for n, _ in corpus_pipeline.STAGES])
def test_stages_accept_an_empty_table(spark, tmp_path, name):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)).count() == 0
