"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Pieces are range-sorted by length, longest first. In one bulk step all pieces of a length are matched
with the gaps that sequences still have: a sweep gives each run of equal gaps, smallest sufficient
gap first, the next pieces in rank order, and what is left opens new sequences. Then the gaps are
updated and the next length follows.

Equal pieces and equal gaps are interchangeable, so a step works on runs of them: the plan depends on
how many pieces have each length, and its size on the capacity, not on the data. Spark counts the
lengths, ranks the pieces within each length, and looks up every piece's place in the plan.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeboat.llm.ranks import ranked
from lifeboat.llm.staging import Staging
from lifeboat.llm.word_hashes import slices

CAPACITY = 2048
END = 0
TEXT_BYTES, PART_BYTES = 8 << 20, 1 << 17

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, narrow boolean, ids binary"


def plan_steps(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit for ``counts[length]`` pieces of each length, longest first.

    Returns runs (length, first_rank, last_rank, first_sequence, pieces_each, offset): pieces of that
    length with ranks first_rank to last_rank go to neighbouring sequences from first_sequence on,
    ``pieces_each`` to a sequence, the first of them at ``offset``.
    """
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, sequences), smallest gap first
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                gap, first, sequences = gaps.pop(at)
            else:
                gap, first = capacity, opened
                sequences = -(-left // (capacity // length))
                opened += sequences
            each = min(gap // length, left)
            used = min(sequences, left // each)
            placed = used * each
            runs.append((length, rank, rank + placed - 1, first, each, capacity - gap))
            if gap > each * length:
                insort(gaps, (gap - each * length, first, used))
            if sequences > used:
                insort(gaps, (gap, first + used, sequences - used))
            rank, left = rank + placed, left - placed
    return runs


def _byte_letters() -> np.ndarray:
    """Code of the letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on.

    Line feeds stay as they are.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    letters = np.array([b if b in printable else next(others) for b in range(256)], "<u4")
    letters[10] = 10
    return letters


def encode_lists(lists: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]) -> pa.ListArray:
    """The ids of each list's strings in a row; ``encode`` gets every distinct string once."""
    strings = lists.flatten().dictionary_encode()
    ids = encode(strings.dictionary).take(strings.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(lists.offsets), ids.values)


class WordEncoder:
    """Token ids of single words.

    Most words are Latin letters, perhaps with ASCII punctuation around them. Their letters and their
    punctuation go straight to the vocabulary's merges, which is several times faster than the tokenizer's
    full path. The latter takes all other words, and all words if the two differ on a few samples.
    """

    LETTERS, MARKS = "[A-Za-zÀ-ÖØ-öø-ÿ]", r"[!-/:-@\[-`{-~]"
    # An apostrophe before letters is no mark of its own: tokenizers keep endings such as 'll together.
    WORD = rf"^([!-&(-/:-@\[-`{{-~]*)({LETTERS}+)({MARKS}*)$"
    PART = f"^({LETTERS}+|{MARKS}+)$"

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        samples = pa.array(["Été,", "words", "A.", "größer", '("so")...', "--"])
        self.direct = True
        self.direct = self.encode(samples).to_pylist() == self._full(samples.to_pylist())

    def _full(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _merged(self, parts: list[str]) -> list[list[int]]:
        lines = np.frombuffer("\n".join(parts).lower().encode(), np.uint8)
        written = self.letters[lines].tobytes().decode("utf-32-le").split("\n")
        return [[t.id for t in self.model.tokenize(p)] for p in written]

    def _part_ids(self, parts: pa.Array) -> pa.ListArray:
        done = []
        for begin, stop in slices(parts, PART_BYTES):
            some = parts.slice(begin, stop - begin)
            plain = pc.and_(pc.match_substring_regex(some, self.PART), self.direct)
            merged = iter(self._merged(some.filter(plain).to_pylist()))
            rest = iter(self._full(some.filter(pc.invert(plain)).to_pylist()))
            done.append(pa.array([next(merged if p else rest) for p in plain.to_pylist()], pa.list_(pa.uint32())))
        return pa.concat_arrays(done)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word."""
        if not self.direct:
            return self._part_ids(words)
        parts = pc.ascii_trim_whitespace(pc.replace_substring_regex(words, self.WORD, r"\1 \2 \3"))
        return encode_lists(pc.ascii_split_whitespace(parts), self._part_ids)


def _stored(ids: bytes) -> tuple[bool, bytes]:
    """32-bit ids as they are stored: in 16 bits each when all of them fit."""
    numbers = np.frombuffer(ids, "<u4")
    narrow = bool(numbers.max() < 1 << 16)
    return narrow, numbers.astype("<u2").tobytes() if narrow else ids


def _tokenised(tokenizer_path: str, capacity: int, keep_ids: bool):
    """Tasks that turn texts into pieces of at most ``capacity`` ids.

    The tokenizer drops white space and never joins across it, so neighbouring texts of about TEXT_BYTES
    are taken together, each of their distinct words is encoded once, and the texts are put together from
    the ids of their words.
    """

    def run(batches):
        encoder, end = WordEncoder(tokenizer_path), np.uint32(END).tobytes()
        for batch in batches:
            for begin, stop in slices(batch["text"], TEXT_BYTES):
                texts = pc.fill_null(batch["text"].slice(begin, stop - begin), "")
                found = encode_lists(pc.ascii_split_whitespace(texts), encoder.encode)
                numbers, bounds = found.values.to_numpy(), found.offsets.to_pylist()
                rows = []
                for doc_id, first, last in zip(batch["doc_id"].slice(begin, stop - begin).to_pylist(), bounds, bounds[1:]):
                    ids = numbers[first:last].tobytes() + end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start : start + 4 * capacity]
                        narrow, kept = _stored(part) if keep_ids else (None, None)
                        rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part), narrow, kept))
                kinds = ("int64", "int32", "int64", "int64", "int64", "bool", "binary")
                names = [c.split()[0] for c in _PIECES.split(", ")]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Tokenise documents and pack them into as few sequences of ``capacity`` tokens as best fit finds.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``tokenizer_path`` names a tokenizer file that
    all executors can read, by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR. A document is
    its ids and one closing 0. Only longer documents are cut, into full pieces and a rest. Returns one
    row a piece: doc_id, piece, start (ids of the document before it), length, ids_crc32, sequence_id,
    offset (its place in the sequence, without gaps), and with ``keep_ids`` the ids as 32-bit integers.

    A null or empty text is one piece of length 1. Repeated rows are packed as further documents.
    An empty table gives an empty result.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    spark = docs.sparkSession
    staging = Staging(spark)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = staging.write(texts.mapInArrow(_tokenised(path, capacity, keep_ids), _PIECES).withColumn("row", F.monotonically_increasing_id()))
    counts = {r.length: r.pieces for r in pieces.groupBy("length").agg(F.count("*").alias("pieces")).collect()}
    runs = spark.createDataFrame(
        plan_steps(counts, capacity),
        "length_of long, first_rank long, last_rank long, first_sequence long, pieces_each long, offset_of long",
    )
    after = F.col("rank") - F.col("first_rank")
    placed = ranked(pieces.drop("ids", "narrow"), ["length"], ["doc_id", "piece", "ids_crc32"]).join(
        F.broadcast(runs), (F.col("length") == F.col("length_of")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    ).select(
        "row", "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(after / F.col("pieces_each"))).alias("sequence_id"),
        (F.col("offset_of") + after % F.col("pieces_each") * F.col("length")).alias("offset"),
    )
    if not keep_ids:
        return placed.drop("row")

    # Two bytes are four hexadecimal digits. Rows are widened one at a time: whole batches of ids would fill the memory.
    widened = F.unhex(F.regexp_replace(F.hex("ids"), "(.{4})", "$10000"))
    # The ids take part in this one exchange only.
    joined = placed.join(pieces.select("row", "narrow", "ids"), "row")
    return joined.withColumn("ids", F.when(F.col("narrow"), widened).otherwise(F.col("ids"))).drop("row", "narrow")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids) from pieces that were packed with ``keep_ids``; ids are 32-bit, little-endian."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    hexed = F.array_join(F.transform(parts, lambda x: F.hex(x["ids"])), "")
    return pieces.groupBy("sequence_id").agg(F.unhex(hexed).alias("ids"))
