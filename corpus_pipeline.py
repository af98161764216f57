"""From raw documents to training sequences: filter, deduplicate, mix and encode.

``STAGES`` lists the steps in order. Each takes the documents that the step
before it kept. ``run`` stores the result of every step, so a step reads plain
files and a run that broke off leaves the finished steps to look at.

Texts may be null, empty or of any length, and the table may be empty. Rows need a
``doc_id``; further columns pass through, whatever their names. Documents without words are
rejected by the quality rules.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm import line_dedup, mixture, near_dedup, perplexity, pieces
from eventlake.llm.jobs import DOCUMENT_WEIGHTS, document_levels, word_count
from eventlake.session import Lake
from eventlake.sinks.tables import replace_table
from eventlake.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the language-model rules reject."""
    scores = perplexity.judge(perplexity.score(docs, perplexity.fit(docs), ["doc_id", "lang"]))
    return docs.join(scores.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that stand in an earlier document or earlier in the same one."""
    left = line_dedup.without_lines(docs, line_dedup.repeated_lines(docs))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    groups = near_dedup.near_groups(docs)
    return docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents by the target weights of their sources.

    One that is read in several epochs stands there as often. The document that completes a
    source's budget ends where the budget does.
    """
    chosen = mixture.mixed(docs, document_levels(), word_count(F.col("text")), weights=DOCUMENT_WEIGHTS)
    taken = docs.join(chosen.select("doc_id", "n_tokens", "take_tokens"), "doc_id")
    # Each part is a word with the white space before it.
    parts = F.split("text", r"(?<=\S)(?=\s)")
    cut = F.col("take_tokens") < F.col("n_tokens")
    taken = taken.withColumn("text", F.when(cut, F.array_join(F.slice(parts, F.lit(1), F.col("take_tokens").cast("int")), ""))
                             .otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        taken = taken.withColumn("n_chars", F.when(cut, F.length("text")).otherwise(F.col("n_chars"))
                                 .cast(docs.schema["n_chars"].dataType))
    return taken.select(*docs.columns)


def subword_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids; each reading of a document gets its own segmentation."""
    model = pieces.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    reading = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.length("text").desc()))
    return pieces.encode(docs.withColumn("reading", reading), model, ["doc_id", "reading", "lang", "source"])


STAGES = [
    ("quality rules", quality_rules),
    ("repeated lines", repeated_lines),
    ("near duplicates", near_duplicates),
    ("source mixture", source_mixture),
    ("subword pieces", subword_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the stored result of the last."""
    docs = read_table(spark, sf_dir, "documents")
    lake = Lake(spark, sf_dir)
    for number, (name, stage) in enumerate(STAGES):
        docs = replace_table(stage(spark, docs, sf_dir), lake.path("corpus", f"{number}_{name.replace(' ', '_')}"))
    return docs
