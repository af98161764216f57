"""Repeated lines across documents, exact or one word apart.

Two lines are near when one word was put in, left out or replaced. Near lines
are found through their deletion neighbourhood: every line is keyed by itself
and by each version of it with one word missing, and lines with an equal key
meet. Line hashes are built from running XOR sums over the words, so a line of
n words needs n steps and not n squared.

Near lines of n words, or of n and n + 1, have their first n // 2 words in common
or all those after them. Lines that share no such half with another line can't
have a near one and need no keys.
All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import checkpointed


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def normal_line(line: Column) -> Column:
    """Lower case, without spaces at the ends."""
    return F.lower(F.trim(line))


def _places(docs: DataFrame, key: str, text: str, min_words: int, min_chars: int) -> DataFrame:
    """Every line with ``min_chars`` characters or ``min_words`` words: where it is and what identifies it.

    ``head`` and ``tail`` are the hashes of its two halves. ``other`` is that of
    the one half that is a word shorter when the line is met by a shorter one.
    """
    lines = docs.select(F.col(key).alias("doc"), F.posexplode(_lines(F.col(text))).alias("line", "body"))
    lines = lines.withColumn("body", normal_line("body"))
    lines = lines.withColumn("n", F.length("body") - F.length(F.replace("body", F.lit(" "), F.lit(""))) + 1)
    part = lambda count: F.xxhash64(F.call_function("substring_index", "body", F.lit(" "), count))
    half = F.shiftright("n", 1)
    return (lines.where((F.length("body") >= min_chars) | (F.col("n") >= min_words))
            .select("doc", "line", "n", part(half).alias("head"), part(half - F.col("n")).alias("tail"),
                    part(F.when(F.col("n") % 2 == 0, half - 1).otherwise(-half)).alias("other")))


def _halves() -> Column:
    """The halves by which a line can meet one with as many words, one fewer or one more."""
    even = F.col("n") % 2 == 0
    first, last = F.when(even, F.col("other")).otherwise(F.col("head")), F.when(even, F.col("tail")).otherwise(F.col("other"))
    return F.array(F.xxhash64("head", "n", F.lit(0)), F.xxhash64("tail", "n", F.lit(1)),
                   F.xxhash64(first, F.col("n") - 1, F.lit(0)), F.xxhash64(last, F.col("n") - 1, F.lit(1)))


def _bodies(docs: DataFrame, places: DataFrame, key: str, text: str) -> DataFrame:
    """``places`` (doc, line, head, tail) with the words of the lines there."""
    wanted = places.groupBy("doc").agg(F.collect_set(F.struct("line", "head", "tail")).alias("_wanted"))
    own = docs.select(F.col(key).alias("doc"), F.col(text).alias("_text"))
    return (own.join(wanted, "doc")
            .select("doc", F.explode("_wanted").alias("at"), _lines(F.col("_text")).alias("_lines"))
            .select("doc", "at.*", "_lines")
            .select("doc", "line", "head", "tail", F.split(normal_line(F.col("_lines")[F.col("line")]), " ").alias("words")))


def _neighbourhood(bodies: DataFrame) -> DataFrame:
    """Keys of each line: itself (gap -1) and itself without the word at each gap.

    A line that shares its ``head`` with another can differ from it only after
    that half, and one that shares its ``tail`` only before it.
    """
    n = F.size("words")
    # Moved as whole lines: the words of a line are then together for the steps below.
    words = (bodies.repartition("doc", "line")
             .select("doc", "line", F.when(F.col("head"), F.shiftright(n - 1, 1)).otherwise(n).alias("after"),
                     F.when(F.col("tail"), F.shiftright(n, 1)).otherwise(0).alias("before"),
                     F.posexplode("words").alias("gap", "word")))
    ordered = Window.partitionBy("doc", "line").orderBy("gap")
    moved = F.xxhash64(F.col("gap") - 1, "word")  # as it would be with one word fewer before it
    through = lambda value, last: F.bit_xor(value).over(ordered.rowsBetween(Window.unboundedPreceding, last))
    before = F.coalesce(through(F.xxhash64("gap", "word"), -1), F.lit(0))
    after = F.bit_xor(moved).over(Window.partitionBy("doc", "line")).bitwiseXOR(through(moved, Window.currentRow))
    without = (words.select("doc", "line", "gap", "after", "before", before.bitwiseXOR(after).alias("variant"))
               .where((F.col("gap") >= F.col("after")) | (F.col("gap") < F.col("before"))).drop("after", "before"))
    whole = (words.groupBy("doc", "line").agg(F.bit_xor(F.xxhash64("gap", "word")).alias("variant"))
             .select("doc", "line", F.lit(-1).alias("gap"), "variant"))
    return without.unionByName(whole)


def within_one_word(a: Column, b: Column) -> Column:
    """Whether two word arrays differ by at most one word put in, left out or replaced."""
    same = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    first = F.when(same == 0, F.least(F.size(a), F.size(b)) + 1).otherwise(same).cast("int")
    rest = lambda words, skip: F.slice(words, first + skip, F.size(words) + 1)
    return (a == b) | (rest(a, 1) == rest(b, 1)) | (rest(a, 1) == rest(b, 0)) | (rest(a, 0) == rest(b, 1))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 8,
                   min_chars: int = 8) -> DataFrame:
    """Every line that repeats an earlier one: (key, line, keep_id, keep_line, edits).

    Lines are numbered from 0; earlier means a smaller key, then a smaller
    number. ``edits`` is 0 for equal lines and 1 for near ones. Equal lines count
    from ``min_chars`` characters on, so that scripts without spaces are treated
    alike; shorter ones, such as brackets and rules, belong to the form of a text.
    Near lines need ``min_words`` words, as one word changes too much of a shorter
    line. Null and empty texts have no such lines. Keys are taken as unique.
    """
    places = checkpointed(_places(docs, key, text, min_words, min_chars))
    at = F.struct("doc", "line")
    groups = checkpointed(places.groupBy("n", "head", "tail", "other")
                          .agg(F.min(at).alias("keep"), F.count("*").alias("copies")))
    equal = (places.join(groups.where("copies > 1").select("n", "head", "tail", "keep"), ["n", "head", "tail"])
             .where(at != F.col("keep")).select("doc", "line", "keep", F.lit(0).alias("edits")))

    halves = groups.where(F.col("n") >= min_words).select("keep", F.posexplode(_halves()).alias("side", "half"))
    shared = checkpointed(halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half"))
    near = (halves.join(shared, "half", "left_semi").groupBy("keep")
            .agg(F.bool_or(F.col("side") % 2 == 0).alias("head"), F.bool_or(F.col("side") % 2 == 1).alias("tail"))
            .select("keep.*", "head", "tail"))
    bodies = checkpointed(_bodies(docs, near, key, text))
    keys = checkpointed(_neighbourhood(bodies))
    # Replaced words: equal keys with the gap at the same place. Others: a whole line and one that has a word more.
    replaced = keys.where("gap >= 0").groupBy("variant", "gap").agg(
        F.min(at).alias("keep"), F.count("*").alias("n")).where("n > 1").drop("n")
    replaced = keys.join(replaced, ["variant", "gap"]).where(at != F.col("keep")).select("doc", "line", "keep")
    whole = keys.where("gap = -1").select("variant", at.alias("short"))
    longer = keys.where("gap >= 0").select("variant", at.alias("long")).join(whole, "variant")
    longer = longer.select(F.greatest("short", "long").alias("late"), F.least("short", "long").alias("keep"))
    found = (replaced.unionByName(longer.select("late.*", "keep"))
             .groupBy("doc", "line").agg(F.min("keep").alias("keep")))

    kept = bodies.select(F.struct("doc", "line").alias("keep"), F.col("words").alias("kept_words"))
    verified = (found.join(bodies.select("doc", "line", "words"), ["doc", "line"]).join(kept, "keep")
                .where(within_one_word(F.col("words"), F.col("kept_words")))
                .select("doc", "line", "keep", F.lit(1).alias("edits")))
    # Copies of a line follow the line that stands for them.
    verified = checkpointed(verified)
    copies = (equal.alias("e").join(verified.select(F.struct("doc", "line").alias("keep"), F.col("keep").alias("first")),
                                    "keep", "left")
              .select("doc", "line", F.coalesce("first", "keep").alias("keep"),
                      F.when(F.col("first").isNull(), 0).otherwise(1).alias("edits")))
    return copies.unionByName(verified).select(
        F.col("doc").alias(key), "line", F.col("keep.doc").alias("keep_id"), F.col("keep.line").alias("keep_line"), "edits")


def without_lines(docs: DataFrame, repeated: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the given lines (key, line); their other columns are unchanged.

    A document of which no word is left is dropped: all it said stands elsewhere.
    """
    gone = repeated.groupBy(F.col(key).alias("_key")).agg(F.collect_set("line").alias("_gone"))
    left = F.array_join(F.filter(_lines(F.col(text)), lambda _, i: ~F.array_contains("_gone", i)), "\n")
    out = docs.join(gone, F.col(key) == F.col("_key"), "left")
    return (out.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(left))
            .where(F.col("_gone").isNull() | (F.trim(F.translate(text, "\n\t", "  ")) != ""))
            .select(*docs.columns))
