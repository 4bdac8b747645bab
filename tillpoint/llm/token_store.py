"""Token ids in directly addressable codes.

An id is cut into chunks of eight bits.  Level 0 holds the lowest chunk of every id, and a bitmap says
which ids go on; level 1 holds the next chunk of just those, and so on.  A rank directory gives the
number of set bits before every 512th position, so one id is read with a few look-ups and without
decoding its neighbours.  Frequent ids are small in byte-pair vocabularies and take one chunk.

A stored table has one row per segment of whole documents in ascending ``doc_id`` order.  Its Parquet
files are written without compression, so the codes lie in them as they are.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.words import text_slices

_DIRECTORY_STEP = 512
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A space that white space or the end follows.  At all other spaces a byte-level BPE starts a new word.
_LOOSE_SPACE = re.compile(r" (?=\s|\Z)")
_WORD_BREAK = re.compile(r" (?=\S)")
#: A run of letters that another ASCII character ends, a line end between a word and a letter, or all up to one.
_LINE = rf"(?<=\S)\n(?=[{_LATIN}])"
_PART = re.compile(rf" ?[{_LATIN}]+(?![{_LATIN}])(?=[\0-\x7f]|\Z)|{_LINE}| ?(?:(?!{_LINE}).)+(?:{_LINE})?", re.DOTALL)
_LETTERS = re.compile(rf" ?[{_LATIN}]+")
_SEGMENT = ("doc_ids array<long>, lengths array<long>, n_ids long, "
            "levels array<struct<chunks: binary, more: binary, ranks: binary>>")


def encode_ids(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a sequence of ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        higher = rest >> 8
        more = higher > 0
        ranks = np.concatenate(([0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), _DIRECTORY_STEP),
                                                               dtype=np.uint32)) if len(more) else []))
        levels.append({"chunks": rest.astype(np.uint8).tobytes(),
                       "more": np.packbits(more, bitorder="little").tobytes(),
                       "ranks": ranks.astype("<u4").tobytes()})
        if not more.any():
            return levels
        rest = higher[more]


def decode_ids(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment, as little-endian unsigned 32-bit integers."""
    ids = np.zeros(0, "<u4")
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype("<u4")
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little")
        chunks[more.astype(bool)] |= ids << 8
        ids = chunks
    return ids


def id_at(levels: list[dict[str, bytes]], position: int) -> int:
    """The id at one position, read from single bytes and directory entries."""
    value, shift = 0, 0
    for level in levels:
        value |= level["chunks"][position] << shift
        shift += 8
        byte, bit = divmod(position, 8)
        if not level["more"][byte] >> bit & 1:
            return value
        block = position // _DIRECTORY_STEP
        since = int.from_bytes(level["more"][block * _DIRECTORY_STEP // 8:byte + 1], "little")
        before = since & ((1 << (position - block * _DIRECTORY_STEP)) - 1)
        position = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little") + before.bit_count()
    raise ValueError("the last level goes on")


class Memory(dict):
    """What ``compute`` gives for a key, kept for the keys used last: ``size`` of them at least, twice as many at most."""

    def __init__(self, compute: Callable[[str], bytes], size: int) -> None:
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class Encoder:
    """Text to ids with a byte-level BPE file that has no normaliser and cuts text into words as GPT-2 does.

    The ids of the last ``remembered`` words or more stay in memory, at about 200 bytes each.  A new run of letters
    goes to the tokenizer's model at once, which is several times faster than encoding it as a text.
    """

    def __init__(self, path: str, remembered: int = 500_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.names = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # The visible character that stands for each byte, as the library writes it.
        bytes_of = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.visible = {ord(c): bytes_of.pre_tokenize_str(c)[0][0][-1] for c in map(chr, range(128))}
        for c in map(chr, range(128, 256)):  # two bytes in UTF-8, whose second one is 0x80 to 0xBF
            first, second = bytes_of.pre_tokenize_str(c)[0][0]
            lead, follow = c.encode()
            self.visible[lead], self.visible[follow] = first, second
        self.space = self.visible[ord(" ")]
        self.after_space = Memory(self._after_space, remembered)
        self.parts = Memory(self._ids, remembered // 4)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, shown: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(shown)]).tobytes()

    def _ids(self, part: str) -> bytes:
        if not _LETTERS.fullmatch(part):
            return self._whole(part)
        return self._letters(part.encode().decode("latin-1").translate(self.visible))

    def _after_space(self, word: str) -> bytes:
        if word.isascii():
            if word.isalpha():
                return self._letters(self.space + word)
            if word[:-1].isalpha() and not word[-1].isspace():
                return self.after_space[word[:-1]] + self.parts[word[-1]]
        return self._joined(f" {word}")

    def _joined(self, text: str) -> bytes:
        parts = _PART.findall(text)
        if len(parts) == 1:
            return self._ids(text)
        return b"".join([self.after_space[p[1:]] if p[0] == " " and len(p) > 1 else self.parts[p] for p in parts])

    def _encode(self, text: str) -> bytes:
        if any(name in text for name in self.names):
            return self._whole(text)
        words = (_WORD_BREAK.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")) if text else [""]
        return self._joined(words[0]) + b"".join(map(self.after_space.__getitem__, words[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        return [self._encode(text) for text in texts]


@cache
def encoder(path: str) -> Encoder:
    """One encoder per Python worker, which keeps it for all its tasks."""
    return Encoder(path)


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, segment_ids: int = 1 << 20) -> None:
    """Encode every whole ``text`` of ``docs`` and write the segments to ``path``.

    ``end_id`` follows every document; a null text is an empty one.  Documents are sorted by ``doc_id``,
    nulls first, rows that repeat one by their text.  A segment takes whole documents up to about
    ``segment_ids`` ids.
    """
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, doc_ids, coded, size = encoder(tokenizer).encode, TaskContext.get().partitionId(), [], [], 0
        number = 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(coded), "<u4")
            return pa.RecordBatch.from_pylist([{
                "part": part, "number": number, "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in coded],
                "n_ids": len(ids), "levels": encode_ids(ids)}], schema=schema)

        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                whole = data.tobytes()
                texts = [whole[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encode(texts)):
                    doc_ids.append(doc_id)
                    coded.append(ids + end)
                    size += len(coded[-1]) // 4
                    if size >= segment_ids:
                        yield segment()
                        doc_ids, coded, size, number = [], [], 0, number + 1
        if coded:
            yield segment()

    level = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
    schema = pa.schema([("part", pa.int64()), ("number", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("levels", pa.list_(level))])
    order = ["doc_id", "text"]
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions(*order)
     .mapInArrow(segments, f"part long, number long, {_SEGMENT}")
     .write.option("compression", "none").parquet(path))


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a store with ``start``, the number of ids in all segments before."""
    stored = spark.read.parquet(path)
    # One short row per segment; the running sum over all parts has one row per written file.
    sizes = stored.select("part", "number", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    parts = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("part_start"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("number")) - F.col("n_ids")
    starts = sizes.withColumn("inside", inside).join(parts, "part").select(
        "part", "number", (F.col("part_start") + F.col("inside")).alias("start"))
    return stored.join(F.broadcast(starts), ["part", "number"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document, computed from its decoded ids."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = decode_ids(segment["levels"]).tobytes()
                bounds = np.concatenate(([0], np.cumsum(segment["lengths"]))).tolist()
                yield pa.record_batch({
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": pa.array([segment["start"] + x for x in bounds[:-1]], pa.int64()),
                    "n_tokens": pa.array(segment["lengths"], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(bounds, bounds[1:])],
                                          pa.int64())})

    return read_segments(spark, path).select("doc_ids", "lengths", "start", "levels").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
