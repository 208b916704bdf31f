"""Token ids in length-delimited binary records, with an offset index.

A file is a sequence of records. Each is framed as

    length of the data    unsigned 64-bit
    checksum of those 8 bytes
    data
    checksum of the data

in little-endian order. Checksums are CRC-32C, rotated right by 15 bits and
raised by 0xA282EAD8, so that a checksum stored within checked data does no
harm; this is the framing that TFRecord readers expect. The data of a record
are one document's token ids, two bytes each if the vocabulary has no more than
65,536 entries and four bytes otherwise.

Documents are written in the order of their ids, one file per range of ids. A
separate Parquet index holds every record's file and offset, so that records
can be read in any order without scanning.
"""

from __future__ import annotations

import os
import re
import string
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8
BLOCK = 512
# Words whose ids a worker remembers, about.
REMEMBERED = 800_000
# Bytes of text whose words are split, and words that are encoded, at a time.
SPLIT_BYTES = 4 << 20
JOINED = 20_000
# Stands between joined words; texts hardly ever have this control character.
MARK = "\x1f"
PUNCTUATION = string.punctuation.encode()
HEADER = "<QI"
INDEX = "doc_id long, part int, file string, offset long, n_bytes long, n_tokens long, tokens_before long"


def _after_zero_byte(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[crc & 0xFF] ^ (crc >> 8)


class Crc32c:
    """CRC-32C of whole blocks at a time.

    The checksum is linear: every byte adds a value that depends only on the
    byte and on how far it is from the end. ``places`` holds these for a block,
    ``shifts`` moves the checksum of what came before past one block.
    """

    def __init__(self) -> None:
        table = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            table = (table >> 1) ^ np.where(table & 1, np.uint32(POLYNOMIAL), np.uint32(0))
        self.places = np.empty((BLOCK, 256), np.uint32)
        self.places[-1] = table
        for i in range(BLOCK - 2, -1, -1):
            self.places[i] = _after_zero_byte(self.places[i + 1], table)
        moved = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * 8)[:, None]
        for _ in range(BLOCK):
            moved = _after_zero_byte(moved, table)
        self.shifts = moved.tolist()
        self.places = self.places.ravel()
        self.rows = np.arange(BLOCK) * 256

    def masked(self, data: bytes) -> int:
        """The masked checksum of ``data``."""
        size = max(len(data), 4)
        count = -(-size // BLOCK)
        padded = np.zeros(count * BLOCK, np.uint8)
        padded[len(padded) - len(data) :] = np.frombuffer(data, np.uint8)
        # Starting from all ones is the same as flipping the first four bytes.
        start = len(padded) - len(data)
        if len(data) >= 4:
            padded[start : start + 4] ^= 0xFF
            seed = 0
        else:
            seed = 0xFFFFFFFF >> (8 * len(data))
            padded[start:] ^= 0xFF
        crc = 0
        # Zeros in front add nothing.
        blocks = self.places.take(padded.reshape(count, BLOCK) + self.rows)
        for block in np.bitwise_xor.reduce(blocks, axis=1).tolist():
            for i in range(4):
                block ^= self.shifts[i][crc >> (8 * i) & 0xFF]
            crc = block
        crc ^= seed ^ 0xFFFFFFFF
        return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


class Encoder:
    """Encodes texts word by word, remembering the ids of words seen before.

    For tokenizers that drop white space, a text's ids are those of its words
    in order.
    """

    def __init__(self, tokenizer: str):
        # Spark already runs a task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.kind = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.width = array(self.kind).itemsize
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids[-1]
        small, large = self.tokenizer.encode_batch_fast(["a", "A"], add_special_tokens=False)
        self.ignores_case = small.ids == large.ids
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [token.content.encode() for token in added]
        self.splits = self._splits_punctuation()
        self.special = re.compile(b"|".join(map(re.escape, self.added)) or b"(?!)")
        self.letters = self._letters()
        self.lettered = re.compile(f"[{''.join(map(chr, self.letters))}]+" if self.letters else "(?!)")
        self.known: dict[bytes, bytes] = {b"": b""}

    def encode(self, texts: list[str | None], end: int) -> Iterator[bytes]:
        """The ids of every text and then the id ``end``, as bytes; a NULL text is empty."""
        last = array(self.kind, [end]).tobytes()
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        if self.ignores_case:  # fewer words to remember
            raw = [self._lower(text) for text in raw]
        for some in _slices(raw):
            split = [text.split() for text in some]
            if len(self.known) > REMEMBERED:
                self.known = {b"": b""}
            self._learn(set().union(*split).difference(self.known))
            for words in split:
                yield b"".join(map(self.known.__getitem__, words)) + last

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of new words, encoding only what is new in them."""
        ended = [word for word in words if word[-1] in PUNCTUATION]
        parts = [self._parts(word) for word in ended]
        new = words.difference(ended).union(chain.from_iterable(parts)).difference(self.known)
        tokenize, kind, known = self.tokenizer.model.tokenize, self.kind, self.known
        rest = []
        for word in new:
            text = word.decode("utf-8", "replace")
            if self.lettered.fullmatch(text):
                text = text if text.isascii() else text.translate(self.letters)
                known[word] = array(kind, [t.id for t in tokenize(text)]).tobytes()
            else:
                rest.append((word, text))
        for at in range(0, len(rest), JOINED):
            some, texts = zip(*rest[at : at + JOINED], strict=True)
            known.update(zip(some, self._ids(list(texts)), strict=True))
        known.update((word, known[a] + known[b]) for word, (a, b) in zip(ended, parts, strict=True))

    def _parts(self, word: bytes) -> tuple[bytes, bytes]:
        """A word and the punctuation after it; all in the first part unless they are encoded apart."""
        stem = word.rstrip(PUNCTUATION)
        if len(stem) == len(word) or not self.splits or not stem[-1:].isalnum() or self.special.search(word):
            return word, b""
        return stem, word[len(stem) :]

    def _letters(self) -> dict[int, str]:
        """Small Latin letters, each as it reaches the vocabulary's merges; none if words of them don't stay whole."""
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normal is None or split is None or not self.ignores_case:
            return {}
        found = {}
        for letter in filter(str.isalpha, map(chr, range(ord("a"), 0x250))):
            pieces = split.pre_tokenize_str(letter)
            if normal.normalize_str(letter) == letter and len(pieces) == 1:
                found[ord(letter)] = pieces[0][0]
        word = "".join(map(chr, found))
        whole = normal.normalize_str(word) == word and [p for p, _ in split.pre_tokenize_str(word)] == ["".join(found.values())]
        return found if whole and all(found.get(ord(c)) == c for c in string.ascii_lowercase) else {}

    def _splits_punctuation(self) -> bool:
        """Whether punctuation after a letter or digit always starts a new token."""
        split = self.tokenizer.pre_tokenizer
        marks = [a + b for a in string.punctuation for b in ("", *string.punctuation)]
        return split is not None and all(
            [piece for piece, _ in split.pre_tokenize_str(end + m)] == [end, *(p for p, _ in split.pre_tokenize_str(m))]
            for end in "a0"
            for m in marks
        )

    def _lower(self, text: bytes) -> bytes:
        """The text in lower case, unless that could make a special token of ordinary words."""
        lower = text.lower()
        return text if any(token in lower for token in self.added) else lower

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of every word. One joined text takes half the time of a text per word."""
        joined = self.tokenizer.encode_batch_fast([f" {MARK} ".join(words)], add_special_tokens=False)[0]
        ids = np.array(joined.ids, self.kind)
        cuts = np.flatnonzero(ids == self.mark)
        if len(cuts) != len(words) - 1:  # some word holds the mark
            found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
            return [array(self.kind, f.ids).tobytes() for f in found]
        data, width = ids.tobytes(), self.width
        starts, stops = [0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)]
        return [data[a * width : b * width] for a, b in zip(starts, stops, strict=True)]


def _slices(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in runs of about ``SPLIT_BYTES``."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size > SPLIT_BYTES:
            yield some
            some, size = [], 0
    yield some


@lru_cache(maxsize=1)
def checksums() -> Crc32c:
    """The worker's checksum tables."""
    return Crc32c()


@lru_cache(maxsize=1)
def encoder_for(tokenizer: str) -> Encoder:
    """The worker's encoder, whose words outlast a task."""
    return Encoder(tokenizer)


def write(docs: DataFrame, folder: str, tokenizer: str, end: int = 1) -> DataFrame:
    """Write the documents' token ids as records below ``folder`` and return their index.

    ``folder`` is new, and a path or URI that both Spark and Arrow reach from
    every machine; ``tokenizer`` is the tokenizer's JSON. Every text, also a
    NULL one, is followed by the id ``end``. A task writes under a name of its
    own and renames the finished file, so a repeated task leaves a whole file.

    The index, also kept as Parquet in ``folder``/index, has one row per
    document. ``tokens_before`` counts the ids of earlier documents, over all
    files. Documents without an id come first.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encoder, crc, offset, before, out = encoder_for(shared.value), checksums(), 0, 0, None
        files, base = FileSystem.from_uri(folder)
        name, draft = f"part-{part:05d}.records", f"{base}/draft-{uuid.uuid4().hex}"
        for batch in batches:
            if out is None:
                files.create_dir(base, recursive=True)
                out = files.open_output_stream(draft)
            rows = []
            doc_ids, texts = (c.to_pylist() for c in batch.columns)
            for doc, data in zip(doc_ids, encoder.encode(texts, end), strict=True):
                length = len(data).to_bytes(8, "little")
                frame = struct.pack(HEADER, len(data), crc.masked(length)) + data + crc.masked(data).to_bytes(4, "little")
                out.write(frame)
                count = len(data) // encoder.width
                rows.append((doc, part, name, offset, len(data), count, before))
                offset, before = offset + len(frame), before + count
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.string(), *[pa.int64()] * 4)
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.record_batch(columns, names=["doc_id", "part", "file", "offset", "n_bytes", "n_tokens", "tokens_before"])
        if out is not None:
            out.close()
            files.move(draft, f"{base}/{name}")

    order = ["doc_id", F.xxhash64("text")]
    narrow = docs.select(F.col("doc_id").cast("long"), "text")
    written = narrow.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, INDEX)
    written.write.parquet(f"{folder}/parts")
    parts = spark.read.schema(INDEX).parquet(f"{folder}/parts")
    # One row per file, so one task can add them up.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    starts = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))
    index = parts.join(F.broadcast(starts), "part").withColumn("tokens_before", F.col("tokens_before") + F.col("start"))
    index.drop("start").write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_at(folder: str, places: Iterable[tuple[str, int]], width: str) -> Iterator[np.ndarray]:
    """The token ids of the records at (file, offset), in the order asked for.

    Raises ``ValueError`` if a checksum does not match.
    """
    files, base = FileSystem.from_uri(folder)
    crc, name, source = checksums(), None, None
    for file, offset in places:
        if file != name:
            name, source = file, files.open_input_file(f"{base}/{file}")
        source.seek(offset)
        header = source.read(struct.calcsize(HEADER))
        size, check = struct.unpack(HEADER, header)
        if crc.masked(header[:8]) != check:
            raise ValueError(f"{file}: damaged length at {offset}")
        data = source.read(size + 4)
        if crc.masked(data[:size]) != int.from_bytes(data[size:], "little"):
            raise ValueError(f"{file}: damaged record at {offset}")
        yield np.frombuffer(data[:size], width)


def digests(index: DataFrame, folder: str) -> DataFrame:
    """Read every record of an index: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is the
    CRC-32 of the ids as unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, start, file, offset, n_bytes, count = (c.to_pylist() for c in batch.columns)
            if not doc:
                continue
            width = f"<u{n_bytes[0] // count[0]}"
            ids = list(read_at(folder, zip(file, offset, strict=True), width))
            sums = [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]
            columns = [doc, start, [len(x) for x in ids], sums]
            names = ["doc_id", "start", "n_tokens", "ids_crc32"]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)

    columns = index.select("doc_id", F.col("tokens_before").alias("start"), "file", "offset", "n_bytes", "n_tokens")
    return columns.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
