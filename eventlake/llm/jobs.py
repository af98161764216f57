"""Runnable jobs over the ``documents`` and ``labels`` tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import (exact_dedup, language, licenses, line_dedup, main_text, mixture, near_dedup, perplexity,
                           pieces, quality, token_files)
from eventlake.session import Lake
from eventlake.sources.tables import read_table


def perplexity_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality figures and the verdict of the language-model rules for every document."""
    docs = read_table(spark, sf_dir, "documents")
    scores = perplexity.judge(perplexity.score(docs, perplexity.fit(docs), ["doc_id", "lang"]))
    return scores.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "nats")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_dedup.near_groups(read_table(spark, sf_dir, "documents"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of identical texts of every document; the largest doc_id stays."""
    return exact_dedup.exact_groups(read_table(spark, sf_dir, "documents"))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line that repeats an earlier line of the corpus, and where that one is."""
    return line_dedup.repeated_lines(read_table(spark, sf_dir, "documents"))


def _held_out(parts: int, part: int) -> Column:
    """Whether the checksum of a document's number puts it in the part kept for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of two thirds of them."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where(~_held_out(3, 1))
    scores = quality.score(docs, quality.fit(docs, labels), ["doc_id"])
    return scores.select("doc_id", _held_out(3, 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = read_table(spark, sf_dir, "documents")
    found = language.identify(docs, language.fit(docs.where(~_held_out(4, 2))), ["doc_id"])
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "rejected")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences named or quoted in each document."""
    return licenses.scan(read_table(spark, sf_dir, "documents"), ["doc_id"])


def subword_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as SentencePiece ids with merge-dropout."""
    model = pieces.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode(read_table(spark, sf_dir, "documents"), model, ["doc_id"])


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null or blank text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]++"))


def document_levels() -> list[Column]:
    """The tree for mixing: long or short form, then language, then source."""
    return [F.when(F.length("text") >= 2000, "long").otherwise("short"), F.col("lang"), F.col("source")]


# Target shares: more long-form text than there is, and a fixed share for each language. Sources
# within a language follow their size.
FORM_SHARES = {"long": 0.7, "short": 0.3}
LANGUAGE_SHARES = {"en": 0.5, "de": 0.15, "fr": 0.15, "es": 0.1}
DOCUMENT_WEIGHTS = {(form,): share for form, share in FORM_SHARES.items()} | {
    (form, lang): share for form in FORM_SHARES for lang, share in LANGUAGE_SHARES.items()}


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents to read, and how often, for the target weights of their sources."""
    docs = read_table(spark, sf_dir, "documents")
    return mixture.mixed(docs, document_levels(), word_count(F.col("text")), weights=DOCUMENT_WEIGHTS)


def token_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as packed token ids and say where each lies in the files."""
    path = Lake(spark, sf_dir).path("tokens", "documents")
    token_files.write(read_table(spark, sf_dir, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.document_spans(token_files.read(spark, path))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract(read_table(spark, sf_dir, "pages"), ["page_id", "url"])
