"""The corpus pipeline keeps clean documents and its stages take effect."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventlake.llm import jobs
from eventlake.session import checkpointed
from tests.conftest import tables


def words_of(docs):
    return docs.agg(F.sum(jobs.word_count(F.col("text")))).first()[0] or 0


def test_stages_reduce_the_corpus(spark):
    folder = tables("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, checkpointed(stage(spark, kept, folder))
        assert kept.columns == docs.columns
        assert 0 < words_of(kept) <= words_of(before), name
        if name != "source mixture":
            assert kept.count() <= before.count(), name
    # The mixture takes four fifths of the words, to within a word a source.
    assert abs(words_of(kept) - 0.8 * words_of(before)) <= kept.select("lang", "source").distinct().count() * 2
    result = corpus_pipeline.run(spark, folder)
    assert result.count() == kept.count()
    assert result.where("not lossless").count() == 0


def test_small_sources_are_read_more_than_once(spark):
    rows = [(i, "one two three four", "en" if i else "de", "web") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = corpus_pipeline.source_mixture(spark, docs, "")
    assert mixed.where("lang = 'de'").count() > 1
    assert abs(words_of(mixed) - 0.8 * 800) <= 2


def test_readings_of_a_document_differ_in_their_pieces(spark):
    text = " ".join(["international understanding of extraordinary circumstances"] * 20)
    docs = spark.createDataFrame([(1, text, "en", "web")] * 3, "doc_id long, text string, lang string, source string")
    encoded = corpus_pipeline.subword_pieces(spark, docs, "").collect()
    assert len({tuple(r.pieces) for r in encoded}) == 3
    assert all(r.lossless for r in encoded)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_on_odd_rows(spark, name, stage):
    """Made-up rows: nulls, blanks, repeats, one very long text and columns with clashing names; and no rows."""
    rng = random.Random(1)
    line = lambda: " ".join(rng.choice("the of and river stone green walks over under bright".split()) for _ in range(40))
    texts = [None, "", " \n", "one", *(line() for _ in range(20)), "\n".join(line() for _ in range(3000))]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else "web", None, "clash", "clash", 1)
            for i, t in enumerate(texts + texts[4:8])]
    schema = "doc_id long, text string, lang string, source string, n_chars long, key string, component string, n_words int"
    docs = spark.createDataFrame(rows, schema)
    result = stage(spark, docs, "")
    assert result.count() > 0
    assert stage(spark, docs.limit(0), "").count() == 0
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result.columns == docs.columns
