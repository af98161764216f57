"""Quality rules with a character n-gram language model.

Spark counts the character n-grams of every text. From the counts an
interpolated modified Kneser-Ney model is made, kept as sorted arrays of n-gram
hashes with their log probabilities. Each document gets its perplexity (as nats
per word), and each language gets a band of accepted values around its median.
Text above the band is noise to the model, text below it is repetition or
boilerplate.

N-grams are hashed to ``2**hash_bits`` slots, so however large the corpus, an
array holds at most that many entries (32 MB each for 22 bits); this is what
bounds the broadcast model. All texts are counted whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.textarrays import SPACE, STEP, Chunk, Words, chunks
from eventlake.session import checkpointed, ship_package

BLOCK_BYTES = 1 << 21
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def gram_slots(chunk: Chunk, first: np.ndarray, length: int, hash_bits: int) -> np.ndarray:
    """Slot of the ``length`` characters from each given character on."""
    at = chunk.characters
    value = chunk.span_hash(at[first], at[first + length]) * np.uint64(0x9FB21C651E98DF25)
    return (value >> np.uint64(64 - hash_bits)).astype(np.int32)


def _parts(order: int) -> list[tuple[str, int, int]]:
    """Name, offset and length of what is kept of an n-gram: its endings and their contexts."""
    grams = [(f"gram_{k}", order - k, k) for k in range(1, order + 1)]
    return grams + [(f"context_{k}", order - k, k - 1) for k in range(2, order + 1)]


def own_counts(batches: Iterator[pa.RecordBatch], order: int, hash_bits: int) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs in the first column, with the slots of its endings and contexts.

    Besides one count per slot, only the n-grams that occur are held. Of several that
    share a slot, the last one in the first block of texts with any of them is kept.
    """
    parts = _parts(order)
    counts, known = np.zeros(1 << hash_bits, np.int64), np.zeros(1 << hash_bits, bool)
    kept = [[np.zeros(0, np.int32)] for _ in parts]
    for batch in batches:
        for block in chunks(batch.column(0), size=BLOCK_BYTES):
            fresh = []
            for chunk in chunks(batch.column(0)[block.rows]):
                first, _ = chunk.char_grams(order)
                slots = gram_slots(chunk, first, order, hash_bits)
                # Sorted together with their places; the last of equal slots stands for them.
                places = np.sort((slots.astype(np.int64) << 32) | np.arange(len(slots)))
                last = np.flatnonzero(np.diff(places >> 32, append=-1))
                found, where = places[last] >> 32, places[last] & 0xFFFFFFFF
                new = first[where[~known[found]]]
                fresh.append([gram_slots(chunk, new + offset, length, hash_bits) for _, offset, length in parts])
                counts[found] += np.diff(last, prepend=-1)
            columns = [np.concatenate(c)[::-1] for c in zip(*fresh)]
            slots, at = np.unique(columns[order - 1], return_index=True)
            known[slots] = True
            for own, column in zip(kept, columns):
                own.append(column[at])
    for i, own in enumerate(kept):
        kept[i] = np.concatenate(own)
    by_slot = np.argsort(kept[order - 1])
    for part in np.array_split(by_slot, len(by_slot) // 100_000 + 1):
        yield pa.RecordBatch.from_arrays([*(pa.array(column[part]) for column in kept), pa.array(counts[kept[order - 1][part]])],
                                         [*(name for name, _, _ in parts), "n"])


def count_grams(docs: DataFrame, text: str, order: int, hash_bits: int) -> DataFrame:
    """How often each n-gram occurs, with the slots of its endings and contexts.

    Every task adds up its own texts first, so what is shuffled are at most
    ``2**hash_bits`` rows a task.
    """
    names = [name for name, _, _ in _parts(order)]
    schema = ", ".join(f"{name} int" for name in names) + ", n long"
    own = docs.select(F.col(text)).mapInArrow(lambda batches: own_counts(batches, order, hash_bits), schema)
    top = f"gram_{order}"
    return own.groupBy(top).agg(*(F.min(name).alias(name) for name in names if name != top), F.sum("n").alias("n"))


@dataclass
class Model:
    """Log probabilities by n-gram and back-off weights by context, per length.

    Each entry is a pair of arrays: the sorted hashes and their values.
    """

    order: int
    hash_bits: int
    grams: dict[int, tuple[np.ndarray, np.ndarray]]
    weights: dict[int, tuple[np.ndarray, np.ndarray]]
    unseen: float

    def log_probability(self, chunk: Chunk, first: np.ndarray) -> np.ndarray:
        """Of the last character of each n-gram, given those before it."""
        out = np.zeros(len(first), np.float32)
        left = np.arange(len(first))
        for k in range(self.order, 0, -1):
            begin = first[left] + self.order - k
            value, known = _look_up(self.grams[k], gram_slots(chunk, begin, k, self.hash_bits))
            out[left[known]] += value[known]
            left, begin = left[~known], begin[~known]
            if not len(left):
                return out
            if k > 1:
                value, known = _look_up(self.weights[k], gram_slots(chunk, begin, k - 1, self.hash_bits))
                out[left[known]] += value[known]
        out[left] += self.unseen
        return out


def _look_up(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, values = table
    at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
    return values[at], hashes[at] == wanted


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more."""
    n = [max(int((counts == i).sum()), 1) for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0, *(i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3))], 0, [0, 0.95, 1.9, 2.85])


def make_model(table: pa.Table, order: int, hash_bits: int) -> Model:
    """Kneser-Ney probabilities from the counted n-grams.

    Shorter n-grams count the different characters seen before them, not their
    occurrences, so copies of a text don't make its wording more likely there.
    """
    columns = {name: table.column(name).to_numpy() for name in table.column_names}
    levels, totals = {}, {}
    for k in range(order, 0, -1):
        _, first, times = np.unique(columns[f"gram_{k}"], return_index=True, return_counts=True)
        counts = columns["n"][first] if k == order else times
        columns = {name: values[first] for name, values in columns.items()}
        levels[k] = (columns, counts)
    grams, weights = {}, {}
    size = len(levels[1][1]) + 1
    lower = np.full(size - 1, 1 / size)
    for k in range(1, order + 1):
        columns, counts = levels[k]
        discount = _discounts(counts)
        off = discount[np.minimum(counts, 3)]
        contexts, index = np.unique(columns[f"context_{k}"] if k > 1 else np.zeros(len(counts), np.int32),
                                    return_inverse=True)
        totals = np.bincount(index, weights=counts)
        left = np.bincount(index, weights=off) / totals
        if k > 1:
            lower = np.exp(_look_up(grams[k - 1], columns[f"gram_{k - 1}"])[0])
            weights[k] = (contexts, np.log(np.maximum(left, 1e-9)).astype(np.float32))
        else:
            unseen = float(np.log(max(left[0], 1e-9) / size))
        chance = (counts - off) / totals[index] + left[index] * lower
        grams[k] = (columns[f"gram_{k}"], np.log(np.maximum(chance, 1e-12)).astype(np.float32))
    return Model(order, hash_bits, grams, weights, unseen)


def fit(docs: DataFrame, text: str = "text", order: int = 4, hash_bits: int = 22) -> Model | None:
    """Model of all texts in ``docs``; None if no text has ``order`` characters."""
    ship_package(docs.sparkSession)
    table = count_grams(docs, text, order, hash_bits).toArrow()
    return make_model(table, order, hash_bits) if table.num_rows else None


def repeated_lines(chunk: Chunk, words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their document, per document."""
    start, end = chunk.spans(chunk.data == 10)
    has_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[has_word], end[has_word]
    doc, value = chunk.doc_of(start), chunk.span_hash(start, end)
    order = np.lexsort((value, doc))
    again = (doc[order][1:] == doc[order][:-1]) & (value[order][1:] == value[order][:-1])
    return np.bincount(doc[order][1:][again], minlength=chunk.size)


def repeated_words(chunk: Chunk, words: Words, size: int) -> np.ndarray:
    """Words inside word windows that occur twice or more in their document, per document."""
    first, value = words.windows(size)
    doc = words.doc[first]
    value = value + doc.astype(np.uint64) * STEP
    order = np.argsort(value)
    again = np.flatnonzero(value[order][1:] == value[order][:-1])
    begins = np.zeros(len(words.doc), bool)
    begins[first[order[again]]] = begins[first[order[again + 1]]] = True
    covered = begins.copy()
    for i in range(1, size):
        covered[i:] |= begins[: len(begins) - i]
    return np.bincount(words.doc[covered], minlength=chunk.size)


FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_grams"]


def score(docs: DataFrame, model: Model | None, keys: list[str], text: str = "text",
          window: int = 5) -> DataFrame:
    """``keys`` of every document with counts over its text and its nats per word.

    A null text counts as empty. ``nats`` is null for a text without a word or
    too short for one n-gram.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            parts = []
            for chunk in chunks(batch.column(0)):
                words = Words(chunk)
                inside = ~SPACE[chunk.data] & ((chunk.data & 0xC0) != 0x80)
                n_grams, nats = np.zeros(chunk.size, np.int64), np.full(chunk.size, np.nan)
                if model:
                    first, doc = chunk.char_grams(model.order)
                    n_grams = np.bincount(doc, minlength=chunk.size)
                    total = np.bincount(doc, weights=model.log_probability(chunk, first), minlength=chunk.size)
                    np.divide(-total, words.per_doc, out=nats, where=(n_grams > 0) & (words.per_doc > 0))
                parts.append([words.per_doc, chunk.per_doc(inside), chunk.per_doc(SYMBOLS[chunk.data]),
                              repeated_lines(chunk, words), repeated_words(chunk, words, window), n_grams, nats])
            if parts:
                columns = [np.concatenate(c) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[1:], *(pa.array(c.astype(np.int64)) for c in columns[:-1]),
                     pa.array(columns[-1], from_pandas=True)],
                    [*keys, *FIGURES, "nats"])

    own = docs.select(F.col(text).alias("_text"), *keys)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema.fields[1:]),
                        *(f"{name} long" for name in FIGURES), "nats double"])
    return own.mapInArrow(figures, schema)


def base_failed(min_words: int = 10, max_repeated: int = 20) -> Column:
    """Too few words, or more than ``max_repeated`` percent of them in repeated windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))


def judge(scores: DataFrame, language: str = "lang", lower: float = 4.0, upper: float = 4.0,
          slack: float = 0.01) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the rows of ``score``.

    The centre of a language's band is the median of its texts' nats per word.
    The mean over n words strays by a spread that shrinks with the root of n, so
    a text may lie ``lower`` or ``upper`` such spreads off the centre, plus
    ``slack`` of the centre for differences in subject. Texts with equal figures
    count once here: a text with many copies doesn't narrow the band of the rest.
    Rows without a language form a group of their own.
    """
    ship_package(scores.sparkSession)
    group = F.coalesce(F.col(language).cast("string"), F.lit(""))
    rows = checkpointed(scores.withColumn("base_failed", base_failed()).withColumn("_group", group))
    texts = (rows.where(~F.col("base_failed") & F.col("nats").isNotNull())
             .select("_group", "nats", "n_words").distinct())
    middle = lambda value: F.percentile_approx(value, 0.5, 10_000)
    centers = texts.groupBy("_group").agg(middle(F.col("nats")).alias("_center"))
    stray = F.abs(F.col("nats") - F.col("_center")) * F.sqrt("n_words")
    # Centres and bands have one row per language, small enough for every task.
    bands = (texts.join(F.broadcast(centers), "_group").groupBy("_group", "_center")
             .agg((1.4826 * middle(stray)).alias("_spread")))
    allowed = F.sqrt(F.col("_spread") ** 2 / F.greatest("n_words", F.lit(1)) + (slack * F.col("_center")) ** 2)
    off = F.col("nats") - F.col("_center")
    inside = off.between(-lower * allowed, upper * allowed)
    return (rows.join(F.broadcast(bands), "_group", "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
            .drop("_group", "_center", "_spread"))
