"""Remove passages that also start in an earlier document, byte for byte.

Every string of ``LEAST`` bytes (a window) is known by its anchor, the hash of
the piece inside it with the smallest one. Equal windows have equal anchors,
wherever they are, so only windows whose anchor several places share have to be
compared. Neighbouring windows mostly share an anchor and form one segment.

1. Documents are packed into compressed blocks of a few MB. All later steps
   work on whole blocks, with positions in the block's text.
2. Every block asks which of its anchors other blocks have too.
3. A block compares its own windows. Segments that other blocks may have, and
   that no earlier document of the block covers, go to where their anchor's
   others are. There each window is compared with all equal ones. Anchors with
   very many segments are dealt out by window, each sent once per block.
4. Marked bytes are cut out of the documents.

Windows are compared by 64-bit hashes, among those with the same anchor.
Documents without an id come last. They are not compared with each other, nor
are different texts that share an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.runtime import materialise
from postlens.sources.catalog import bucketed_table

LEAST = 50
PIECE = 20
NO_ID = (1 << 63) - 1
# Anchors that one task compares at a time, and bytes of text in a block, about.
ANCHORS = 1_000_000
SEGMENT_BYTES = 2 << 20
SLICE = 1 << 18
# Anchors with more segments than this are dealt out by window.
CROWD = 10_000
BLOCK = "ids binary, sizes binary, texts binary"
# Segments have text; single windows their hashes instead; spans found already neither.
MESSAGE = "task int, block long, ids binary, starts binary, sizes binary, texts binary, windows binary"


def _mix(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(31)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x


def _hashes(raw: bytes, length: int, starts: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each of ``starts``, by default every position that has as many."""
    count = len(raw) - length + 1
    words = np.ndarray(max(len(raw) - 7, 0), ">u8", raw, 0, (1,))
    out = np.zeros(count if starts is None else len(starts), np.uint64)
    for at in [*range(0, length - 8, 8), length - 8]:
        out += words[at : at + count] if starts is None else words[starts + at]
        out = _mix(out)
    return out


def _changes(raw: bytes, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the first window and of each that has another than the one before, and where they start."""
    least, width, pieces = _hashes(raw, PIECE), 1, LEAST - PIECE + 1
    while 2 * width <= pieces:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < pieces:
        least = np.minimum(least[: width - pieces], least[pieces - width :])
    starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    return least[starts], starts + offset


def segments(raw: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the anchor, the first window, how many, and the number of the text.

    ``raw`` joins texts, each with one more byte behind it, at ``ends``.
    """
    if len(raw) < LEAST:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    count = len(raw) - LEAST + 1
    # In slices, since every byte takes eight here.
    least, changes = zip(*(_changes(raw[at : at + SLICE + LEAST - 1], at) for at in range(0, count, SLICE)), strict=True)
    least, changes = np.concatenate(least), np.concatenate(changes)
    begins = np.concatenate(([0], ends[:-1] + 1))
    # Windows from here on would reach beyond their text.
    beyond = np.maximum(ends - LEAST + 1, begins)
    starts = np.unique(np.concatenate((begins, beyond, changes)))
    starts = starts[starts < count]
    counts = np.diff(starts, append=count)
    text = np.searchsorted(begins, starts, "right") - 1
    whole = starts < beyond[text]
    # The smallest hashes are all small. Mixed again, they are spread evenly.
    anchors = _mix(least[np.searchsorted(changes, starts[whole], "right") - 1])
    return anchors, starts[whole], counts[whole], text[whole]


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` of every run, one after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def _later(windows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether an equal window has a smaller id."""
    if not len(windows):
        return np.zeros(0, bool)
    order = np.argsort(windows)
    ordered = windows[order]
    heads = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    first = np.minimum.reduceat(ids[order], heads)
    later = np.empty(len(ids), bool)
    later[order] = ids[order] > np.repeat(first, np.diff(heads, append=len(ids)))
    return later


def _spans(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and size of what the windows at ascending ``starts`` cover."""
    first = np.flatnonzero(np.diff(starts, prepend=-LEAST - 1) > LEAST)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    return starts[first].astype(np.int32), (starts[last] + LEAST - starts[first]).astype(np.int32)


def _range(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges a hash is in."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _dealt(keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Per distinct key: the key and the bytes of its values of every column."""
    if not len(keys):
        return
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order], prepend=keys[order[0]] - 1))
    columns = [c[order] for c in columns]
    for key, a, b in zip(keys[order[cuts]].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(keys)], strict=True):
        yield key, *(c[a:b].tobytes() for c in columns)


def _joined(column: pa.ChunkedArray | list, kind: type) -> np.ndarray:
    values = column if isinstance(column, list) else column.to_pylist()
    return np.frombuffer(b"".join(v for v in values if v is not None), kind)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _schema(**fields: pa.DataType) -> pa.Schema:
    return pa.schema(list(fields.items()))


def _open(ids: pa.Scalar, sizes: pa.Scalar, texts: pa.Scalar) -> tuple[np.ndarray, np.ndarray, bytes]:
    """The ids of a block's documents, where their texts end, and the joined texts."""
    ends = np.cumsum(np.frombuffer(sizes.as_py(), np.int64) + 1) - 1
    raw = pa.decompress(texts.as_buffer(), int(ends[-1]) + 1, "zstd", asbytes=True)
    return np.frombuffer(ids.as_py(), np.int64), ends, raw


def pack(docs: DataFrame) -> DataFrame:
    """``block, ids, sizes, texts``: documents in blocks, their texts joined and compressed."""
    limit, schema = SEGMENT_BYTES, _schema(ids=pa.binary(), sizes=pa.binary(), texts=pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        texts: list[bytes] = []
        size = 0

        def flush() -> pa.RecordBatch:
            sizes = np.array([len(t) for t in texts], np.int64).tobytes()
            joined = pa.compress(b"\xff".join([*texts, b""]), "zstd", asbytes=True)
            return _batch([(np.array(ids, np.int64).tobytes(), sizes, joined)], schema)

        for batch in batches:
            for doc, raw in zip(*batch.columns, strict=True):
                ids.append(doc.as_py())
                texts.append(raw.as_py())
                size += len(texts[-1]) + 1
                if size > limit:
                    yield flush()
                    ids.clear()
                    texts.clear()
                    size = 0
        if ids:
            yield flush()

    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    # Written once, so that the blocks keep their numbers, and by number, so that joins leave them where they are.
    packed = docs.select(doc, raw).mapInArrow(run, BLOCK)
    return bucketed_table(packed.select(F.monotonically_increasing_id().alias("block"), "*"), "block", "postlens_blocks")


def shared_anchors(blocks: DataFrame, groups: int) -> DataFrame:
    """``block, anchors, crowded``: the block's anchors that other blocks have too, and those with very many segments.

    Anchors travel packed, in ``groups`` ranges, by their lower 32 bits. Two that
    agree there only cause a comparison in vain.
    """
    crowd = CROWD
    asked = _schema(part=pa.int32(), block=pa.int64(), anchors=pa.binary(), counts=pa.binary())
    told = _schema(block=pa.int64(), anchors=pa.binary(), crowded=pa.binary())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *packed in zip(*batch.columns, strict=True):
                _, ends, raw = _open(*packed)
                anchors, counts = np.unique(segments(raw, ends)[0], return_counts=True)
                dealt = _dealt(_range(anchors, groups), anchors.astype(np.uint32), counts.astype(np.uint32))
                yield _batch([(part, block.as_py(), *columns) for part, *columns in dealt], asked)

    def answer(table: pa.Table) -> pa.Table:
        anchors, counts = _joined(table["anchors"], np.uint32), _joined(table["counts"], np.uint32)
        sizes = [len(a) // 4 for a in table["anchors"].to_pylist()]
        blocks = np.repeat(table["block"].to_numpy(), sizes)
        order = np.argsort(anchors)
        heads = np.flatnonzero(np.diff(anchors[order].astype(np.int64), prepend=-1))
        uses = np.diff(heads, append=len(order))
        many = np.repeat(np.add.reduceat(counts[order], heads, dtype=np.int64) > crowd, uses)
        shared = np.repeat(uses > 1, uses)
        rows = [(block, a, b"") for block, a in _dealt(blocks[order[shared & ~many]], anchors[order[shared & ~many]])]
        rows += [(block, b"", a) for block, a in _dealt(blocks[order[shared & many]], anchors[order[shared & many]])]
        return pa.Table.from_batches([_batch(rows, told)])

    asks = blocks.select("block", "ids", "sizes", "texts").mapInArrow(ask, "part int, block long, anchors binary, counts binary")
    answers = asks.groupBy("part").applyInArrow(answer, "block long, anchors binary, crowded binary")
    return answers.groupBy("block").agg(F.collect_list("anchors").alias("anchors"), F.collect_list("crowded").alias("crowded"))


def shared_segments(blocks: DataFrame, anchors: DataFrame, tasks: int) -> DataFrame:
    """What each block has to say to ``tasks`` groups: segments, windows, and the spans it found by itself."""
    kinds = {"task": pa.int32(), "block": pa.int64()}
    schema = _schema(**kinds, **dict.fromkeys(("ids", "starts", "sizes", "texts", "windows"), pa.binary()))

    def messages(block: int, packed: list, few: list[bytes], many: list[bytes]) -> Iterator[tuple]:
        ids, ends, raw = _open(*packed)
        found, starts, counts, text = segments(raw, ends)
        low = found.astype(np.uint32)
        crowded = np.isin(low, _joined(many, np.uint32))
        shared = crowded | np.isin(low, _joined(few, np.uint32))
        _, number, uses = np.unique(found, return_inverse=True, return_counts=True)
        used = shared | (uses[number] > 1)
        found, starts, counts, crowded, shared = (c[used] for c in (found, starts, counts, crowded, shared))
        if not len(found):
            return
        owner, at = np.repeat(np.arange(len(found)), counts), _runs(starts, counts)
        windows, ids = _hashes(raw, LEAST, at), ids[text[used]]
        later = _later(windows, ids[owner])
        begin, size = _spans(at[later])
        yield block % tasks, block, None, begin.tobytes(), size.tobytes(), None, None

        single = crowded[owner] & ~later
        dealt = _dealt(_range(windows[single], tasks), ids[owner[single]], at[single].astype(np.int32), windows[single])
        for task, i, start, window in dealt:
            yield task, block, i, start, None, None, window
        fresh = np.add.reduceat(~later, np.cumsum(counts) - counts, dtype=np.int64) > 0
        sent = np.flatnonzero(shared & ~crowded & fresh)
        # In the order of their tasks, so that each one's text is a slice.
        sent = sent[np.argsort(_range(found[sent], tasks), kind="stable")]
        sizes = counts[sent] + LEAST - 1
        letters = np.frombuffer(raw, np.uint8)[_runs(starts[sent], sizes)].tobytes()
        done = 0
        columns = ids[sent], starts[sent].astype(np.int32), sizes.astype(np.int32)
        for task, i, start, size in _dealt(_range(found[sent], tasks), *columns):
            stop = done + int(np.frombuffer(size, np.int32).sum())
            yield task, block, i, start, size, pa.compress(letters[done:stop], "zstd", asbytes=True), None
            done = stop

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *packed, few, many in zip(*batch.columns, strict=True):
                yield _batch(list(messages(block.as_py(), packed, few.as_py() or [], many.as_py() or [])), schema)

    joined = blocks.join(anchors, "block", "left")
    return joined.select("block", "ids", "sizes", "texts", "anchors", "crowded").mapInArrow(run, MESSAGE)


def _compare(table: pa.Table) -> pa.Table:
    """``block, starts, sizes``: the spans found already, and those of windows that an earlier document also has."""
    rows = list(zip(*(table[c].to_pylist() for c in ("block", "ids", "starts", "sizes", "texts", "windows")), strict=True))
    spans = [(block, starts, sizes) for block, ids, starts, sizes, _, _ in rows if ids is None]
    texts = [r for r in rows if r[4] is not None]
    single = [r for r in rows if r[5] is not None]

    def column(rows: list[tuple], n: int, kind: type = np.int64) -> np.ndarray:
        return _joined([r[n] for r in rows], kind).astype(np.int64)

    def text(row: tuple) -> bytes:
        return pa.decompress(row[4], int(np.frombuffer(row[3], np.int32).sum()), "zstd", asbytes=True)

    def blocks(rows: list[tuple]) -> np.ndarray:
        return np.repeat(np.array([r[0] for r in rows], np.int64), [len(r[1]) // 8 for r in rows])

    sizes = column(texts, 3, np.int32)
    counts = sizes - LEAST + 1
    windows = _hashes(b"".join(map(text, texts)), LEAST, _runs(np.cumsum(sizes) - sizes, counts))
    windows = np.concatenate((windows, column(single, 5).view(np.uint64)))
    ids = np.concatenate((np.repeat(column(texts, 1), counts), column(single, 1)))
    later = _later(windows, ids)
    block = np.concatenate((np.repeat(blocks(texts), counts), blocks(single)))[later]
    at = np.concatenate((_runs(column(texts, 2, np.int32), counts), column(single, 2, np.int32)))[later]
    for number, starts in _dealt(block, at):
        begin, size = _spans(np.sort(np.frombuffer(starts, np.int64)))
        spans.append((number, begin.tobytes(), size.tobytes()))
    return pa.Table.from_batches([_batch(spans, _schema(block=pa.int64(), starts=pa.binary(), sizes=pa.binary()))])


def repeated_spans(blocks: DataFrame, size: int) -> DataFrame:
    """``block, starts, spans``: bytes in a window that also starts in a document with a smaller id.

    ``starts`` and ``spans`` list packed positions in the block's text and
    sizes, which may overlap. ``size`` is that of all texts.
    """
    anchors = shared_anchors(blocks, size // (16 * ANCHORS) + 1)
    found = shared_segments(blocks, anchors, size // (4 * SEGMENT_BYTES) + 1)
    spans = found.groupBy("task").applyInArrow(_compare, "block long, starts binary, sizes binary")
    return spans.groupBy("block").agg(F.collect_list("starts").alias("starts"), F.collect_list("sizes").alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every document.

    ``kept`` are the bytes that are left, joined; ``n_spans`` counts the
    maximal runs removed. A NULL text is empty.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = pack(docs)
    spans = materialise(repeated_spans(blocks, int(size)), "spans")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *packed, starts, spans in zip(*batch.columns, strict=True):
                ids, ends, raw = _open(*packed)
                begins = np.concatenate(([0], ends[:-1] + 1))
                starts, spans = (_joined(c.as_py() or [], np.int32).astype(np.int64) for c in (starts, spans))
                edges = np.bincount(starts, minlength=len(raw) + 1) - np.bincount(starts + spans, minlength=len(raw) + 1)
                gone = np.cumsum(edges[:-1]) > 0
                opened = np.flatnonzero(gone & ~np.concatenate(([False], gone[:-1])))
                runs = np.bincount(np.searchsorted(begins, opened, "right") - 1, minlength=len(ids))
                keep = ~gone
                keep[ends] = False
                stops = np.cumsum(keep)[ends]
                kept = np.frombuffer(raw, np.uint8)[keep]
                offsets = np.concatenate(([0], stops)).astype(np.int32)
                texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
                sizes = ends - begins
                numbers = pa.array(ids, mask=ids == NO_ID), *map(pa.array, (sizes, sizes - np.diff(offsets), runs))
                yield pa.record_batch([*numbers, texts], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    marked = blocks.join(spans, "block", "left")
    return marked.select("ids", "sizes", "texts", "starts", "spans").mapInArrow(run, schema)
