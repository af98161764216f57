"""SentencePiece encoding with merge-dropout, and decoding.

A merge-type model joins neighbouring symbols, the best-ranked pair first. With
dropout, each candidate merge may be skipped. A keyed hash of the seed, the
document, the word's place in it and the place in the word decides this. So every
occurrence of a word draws anew, another seed gives other segmentations, and the
same seed gives the same ones, also after a lost task is run again. Every
segmentation decodes to the text.

The distinct words of a chunk are merged all at once, one step of each word's
agenda at a time. Occurrences that skip one of these merges are merged again on
their own; the others share the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.textarrays import STEP, Chunk, chunks, gathered, mixed
from eventlake.session import ship_package

SPACE_MARK = "▁"
NONE = np.int32(2**31 - 1)


@dataclass
class Pieces:
    """A merge-type SentencePiece vocabulary as arrays."""

    characters: np.ndarray  # piece of each code point, -1 if it has none
    pairs: np.ndarray  # sorted keys of the piece pairs that merge
    ranks: np.ndarray  # rank of each pair's merge
    merged: np.ndarray  # piece by rank
    first_byte: int  # piece of byte 0
    sizes: np.ndarray  # bytes of each piece
    bytes: np.ndarray  # all pieces' bytes in a row

    @classmethod
    def load(cls, path: str) -> Pieces:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.vocab_size())]
        plain = {name: i for i, name in enumerate(names)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        order = sorted(plain.values(), key=lambda i: (-model.get_score(i), i))
        rank = {piece: r for r, piece in enumerate(order)}
        pairs = {(plain[name[:i]] << 32) | plain[name[i:]]: rank[piece] for name, piece in plain.items()
                 for i in range(1, len(name)) if name[:i] in plain and name[i:] in plain}
        keys = np.array(sorted(pairs), np.int64)
        characters = np.full(0x110000, -1, np.int32)
        for name, piece in plain.items():
            if len(name) == 1:
                characters[ord(name)] = piece
        # The mark stands for a space. A mark in a text is spelt in bytes, so that it stays one.
        characters[32], characters[ord(SPACE_MARK)] = characters[ord(SPACE_MARK)], -1
        first_byte = names.index("<0x00>")
        text = [bytes([i - first_byte]) if model.is_byte(i) else name.replace(SPACE_MARK, " ").encode() if name in plain
                else b"" for i, name in enumerate(names)]
        return cls(characters, keys, np.array([pairs[k] for k in keys.tolist()], np.int32), np.array(order, np.int32),
                   first_byte, np.array([len(t) for t in text]), np.frombuffer(b"".join(text), np.uint8))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NONE)

    def merge(self, symbols: np.ndarray, word: np.ndarray, salt: np.ndarray | None = None, dropout: float = 0.0,
              seen: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all words, and the word of each.

        ``word`` numbers the word of each symbol in ascending order; ``salt`` is
        the hash key of each word. ``seen`` receives the word and the mark of
        every candidate merge.
        """
        place = np.arange(len(symbols), dtype=np.int64)
        place -= np.repeat(place[_begins(word)], np.diff(np.append(_begins(word), len(word))))

        def ranks(at):
            """Rank of the merge of each symbol with the next, NONE where there's none or it is skipped."""
            out = np.full(len(at), NONE)
            inner = at < len(symbols) - 1
            inner[inner] = word[at[inner]] == word[at[inner] + 1]
            own = at[inner]
            rank = self._rank(symbols[own], symbols[own + 1])
            if dropout or seen is not None:
                mark = place[own].astype(np.uint64) * STEP + rank.astype(np.uint64)
                if seen is not None:
                    seen.append((word[own][rank != NONE], mark[rank != NONE]))
                if dropout:
                    rank = np.where(_skipped(salt[word[own]] + mark, dropout), NONE, rank)
            out[inner] = rank
            return out

        rank = ranks(np.arange(len(symbols)))
        pieces, owners = [], []
        while len(symbols):
            begin = _begins(word)
            best = np.repeat(np.minimum.reduceat(rank, begin), np.diff(np.append(begin, len(word))))
            ready = best == NONE
            if ready.any():
                pieces.append(symbols[ready])
                owners.append(word[ready])
                symbols, word, place, rank, best = (x[~ready] for x in (symbols, word, place, rank, best))
            at = np.flatnonzero(rank == best)
            # Of equal merges that overlap, as in "aaa", the leftmost goes first.
            order = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))
            at = at[(order - run) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            at -= np.arange(len(at))
            symbols, word, place, rank = (x[left] for x in (symbols, word, place, rank))
            touched = np.zeros(len(symbols), bool)
            touched[at] = touched[np.maximum(at - 1, 0)] = True
            changed = np.flatnonzero(touched)
            rank[changed] = ranks(changed)
        if not pieces:
            return symbols, word
        word = np.concatenate(owners)
        order = np.argsort(word, kind="stable")
        return np.concatenate(pieces)[order], word[order]

    def encode(self, chunk: Chunk, salt: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all texts in a row, and how many each text has. ``salt`` is a hash key per text."""
        data = chunk.data
        starts = (data & 0xC0) != 0x80
        at = chunk.characters
        piece = self.characters[_code_points(data, at)]
        character = np.cumsum(starts) - 1
        spelt = piece[character] < 0
        symbol = np.where(spelt, self.first_byte + data.astype(np.int32), piece[character])
        is_symbol = starts | spelt
        before = np.concatenate([[0], np.cumsum(is_symbol)])

        # A word takes the spaces before it. The first of a text gets one more, as the model expects.
        space = data == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        filled = chunk.bounds[:-1][np.diff(chunk.bounds) > 0]
        begins[filled] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))
        opening = np.zeros(len(data) + 1, bool)
        opening[filled] = True
        opening = opening[start]
        doc = chunk.doc_of(start)
        key = mixed(chunk.span_hash(start, end) + opening.astype(np.uint64))
        _, index, which = np.unique(key, return_index=True, return_inverse=True)

        def spelt_out(index):
            """The symbols of the words at ``index``, and the word of each."""
            size = before[end[index]] - before[start[index]]
            symbols = symbol[is_symbol][gathered(before[start[index]], size)]
            word = np.repeat(np.arange(len(index)), size)
            extra = np.flatnonzero(opening[index])
            place = (np.cumsum(size) - size)[extra]
            return np.insert(symbols, place, self.characters[32]).astype(np.int32), np.insert(word, place, extra)

        seen = [] if dropout else None
        pieces, word = self.merge(*spelt_out(index), seen=seen)
        size = np.bincount(word, minlength=len(index))
        if seen:
            key = mixed(salt[doc] + (start - chunk.bounds[doc]).astype(np.uint64) * STEP)
            of, mark = (np.concatenate(x) for x in zip(*seen))
            order = np.argsort(of, kind="stable")
            count = np.bincount(of, minlength=len(index))
            marks = mark[order][gathered((np.cumsum(count) - count)[which], count[which])]
            owner = np.repeat(np.arange(len(which)), count[which])
            own = np.unique(owner[_skipped(key[owner] + marks, dropout)])
            if len(own):
                more, word = self.merge(*spelt_out(own), key[own], dropout)
                which[own] = len(index) + np.arange(len(own))
                pieces = np.concatenate([pieces, more])
                size = np.concatenate([size, np.bincount(word, minlength=len(own))])
        pieces = pieces[gathered((np.cumsum(size) - size)[which], size[which])]
        return pieces, np.bincount(doc, weights=size[which], minlength=chunk.size).astype(np.int64)

    def decode(self, pieces: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts in a row and the length of each."""
        size = self.sizes[pieces]
        begin = np.cumsum(self.sizes) - self.sizes
        text = self.bytes[gathered(begin[pieces], size)]
        total = np.concatenate([[0], np.cumsum(size)])
        bounds = np.concatenate([[0], np.cumsum(counts)])
        first = total[bounds[:-1]][counts > 0]  # the space that encoding put in front
        return np.delete(text, first), total[bounds[1:]] - total[bounds[:-1]] - (counts > 0)


def _skipped(key: np.ndarray, dropout: float) -> np.ndarray:
    return mixed(key) < np.uint64(int(dropout * (2**64 - 1)))


def _begins(word: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(word, prepend=-1))


def _code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Code point of each character; those that aren't valid UTF-8 read as the space mark, which is spelt in bytes."""
    size = np.diff(at)
    at = at[:-1]
    padded = np.append(data, np.zeros(3, np.uint8)).astype(np.int32)
    lead = padded[at]
    out = lead.copy()
    for length, mask, low, high in ((2, 0x1F, 0xC2, 0xE0), (3, 0x0F, 0xE0, 0xF0), (4, 0x07, 0xF0, 0xF5)):
        own = np.flatnonzero((size == length) & (lead >= low) & (lead < high))
        value = lead[own] & mask
        for i in range(1, length):
            value = (value << 6) | (padded[at[own] + i] & 0x3F)
        out[own] = np.minimum(value, 0x10FFFF)
        size[own] = 1
        lead[own] = 0
    out[(size != 1) | (lead >= 0x80)] = ord(SPACE_MARK)
    return out


def encode(docs: DataFrame, model: Pieces, keys: list[str], text: str = "text", dropout: float = 0.1,
           seed: int = 0) -> DataFrame:
    """``keys``, the pieces of each text, their number and whether they decode to it.

    ``dropout`` is the chance of a merge to be skipped; 0 gives the model's usual
    segmentation. Every occurrence of a word draws its own skips, which follow from
    the seed, the row's ``keys`` and the place in the text. Null and empty texts
    have no pieces.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            row = batch.column(1).to_numpy().view(np.uint64)
            for chunk in chunks(batch.column(0)):
                salt = mixed(row[chunk.rows] + np.uint64(seed % 2**32) * STEP)
                pieces, counts = model.encode(chunk, salt, dropout)
                back, sizes = model.decode(pieces, counts)
                right = sizes == np.diff(chunk.bounds)
                if right.all():
                    wrong = np.concatenate([[0], np.cumsum(back != chunk.data)])
                    right = wrong[chunk.bounds[1:]] == wrong[chunk.bounds[:-1]]
                bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(c[chunk.rows] for c in batch.columns[2:]), pa.ListArray.from_arrays(bounds, pieces),
                     pa.array(counts), pa.array(right)], [*keys, "pieces", "n_pieces", "lossless"])

    own = docs.select(F.col(text).alias("_text"), F.xxhash64(*(keys or [text])).alias("_row"), *keys)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema.fields[2:])
    return own.mapInArrow(run, f"{schema}, pieces array<int>, n_pieces bigint, lossless boolean".lstrip(", "))


def decode(encoded: DataFrame, model: Pieces, keys: list[str], pieces: str = "pieces") -> DataFrame:
    """``keys`` and the text of each row of pieces; a row without pieces is an empty text."""
    spark = encoded.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            counts = np.diff(lists.offsets.to_numpy()) * lists.is_valid().to_numpy(zero_copy_only=False)
            text, sizes = shared.value.decode(lists.flatten().to_numpy(), counts)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            texts = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(bounds), pa.py_buffer(text))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts.cast(pa.string())], [*keys, "text"])

    own = encoded.select(F.col(pieces).alias("_pieces"), *keys)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema.fields[1:])
    return own.mapInArrow(run, f"{schema}, text string")
