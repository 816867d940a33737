"""Files of compressed token ids, one range of documents each."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.id_coder import checksums, decode_blocks, encode_blocks, frequencies
from vaultline.llm.shared_files import memory_mapped, new_file
from vaultline.llm.token_ids import tokenizer_file, word_tokens
from vaultline.session import materialize, scratch_path

MAGIC = b"IDRANGE2"
#: Bytes of text whose ids go to one file, and ids after which a file begins a new segment.
FILE_BYTES, SEGMENT = 32_000_000, 2_000_000
#: Most ids in a block; small segments have smaller blocks, so that enough of them advance together.
BLOCK, SIDE_BY_SIDE = 4096, 2048


def pack_ids(ids: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> list[bytes]:
    """A segment's bytes: magic, sizes of header and data, header, and the words of the coded blocks.

    The compressed header holds the number of documents, ids, blocks and known ids and the block size; then, each as
    64-bit integers, document keys and sizes, known ids and their frequencies, and each block's words and checksum.
    """
    block = int(np.clip(len(ids) // SIDE_BY_SIDE, 64, BLOCK))
    known, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
    freq = frequencies(counts)
    words, used = encode_blocks(place, freq, block)
    numbers = [len(keys), len(ids), len(used), len(known), block], keys, sizes, known, freq, used, checksums(ids, block)
    header, data = zlib.compress(np.concatenate(numbers).astype("<i8").tobytes(), 1), words.astype("<u2").tobytes()
    return [MAGIC, len(header).to_bytes(8, "little"), len(data).to_bytes(8, "little"), header, data]


def unpack_ids(data: memoryview) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, document sizes and document keys of each segment; raises ``ValueError`` where a block is damaged."""
    while len(data):
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a file of token ids")
        start = 24 + int.from_bytes(data[8:16], "little")
        end = start + int.from_bytes(data[16:24], "little")
        header = np.frombuffer(zlib.decompress(data[24:start]), "<i8")
        docs, total, blocks, known, block = header[:5].tolist()
        keys, sizes, ids, freq, used, sums = np.split(header[5:], np.cumsum([docs, docs, known, known, blocks]))
        out = ids[decode_blocks(np.frombuffer(data[start:end], "<u2"), used, freq, block, total)].astype("<u4")
        if not np.array_equal(checksums(out, block), sums.astype(np.uint32)):
            raise ValueError("a block of token ids does not match its checksum")
        yield out, sizes, keys
        data = data[end:]


def file_writer(folder: str, model: bytes, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that writes its rows of ``id, text`` to one file, a segment at a time, and returns ``part, path, n_tokens``."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, sizes and keys of some documents at a time; a long document is not split."""
        encoder, parts, sizes, keys, waiting = word_tokens(model), [], [], [], 0
        close = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for start in range(0, len(batch), 100):
                encoded = encoder.of(batch.column(1).slice(start, 100).to_pylist())
                keys.append(batch.column(0).slice(start, 100).to_numpy())
                sizes += [len(ids) // 4 + 1 for ids in encoded]
                parts.append(close.join([*encoded, b""]))
                waiting += len(parts[-1]) // 4
                if waiting >= SEGMENT:
                    yield np.frombuffer(b"".join(parts), "<u4"), np.array(sizes), np.concatenate(keys)
                    parts, sizes, keys, waiting = [], [], [], 0
        if parts:
            yield np.frombuffer(b"".join(parts), "<u4"), np.array(sizes), np.concatenate(keys)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, first = TaskContext.get(), next(batches, None)
        if first is None:
            return
        system, path = new_file(folder, "ids")
        count, part = 0, context.partitionId() if context else 0
        with system.open_output_stream(path, compression=None) as out:
            for ids, sizes, keys in segments(chain([first], batches)):
                count += len(ids)
                for data in pack_ids(ids, sizes, keys):
                    out.write(data)
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([path]), pa.array([count], pa.int64())],
            names=["part", "path", "n_tokens"],
        )

    return write


def write_token_files(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer: str = "word_bpe_49k.json", tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """Encode every text, close it with ``end_id``, and write the ids to files in ascending order of ``id_col``.

    Returns ``part, path, n_tokens``, one row per file; parts ascend with the ids.  A task that runs twice leaves a
    file that no row names.  NULL counts as empty; rows with a NULL id are left out; rows with equal ids follow each
    other; other columns are ignored; an empty table gives no file.
    """
    data = tokenizer_file(tokenizer, tokenizer_dir)
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    ordered = rows.repartitionByRange(max(1, -(-size // FILE_BYTES)), "id").sortWithinPartitions("id")
    return materialize(ordered.mapInArrow(file_writer(folder, data, end_id), "part int, path string, n_tokens long"), "files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read files back: ``id, start`` (ids of all documents before it)``, n_tokens, ids_crc32`` of every document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for ids, sizes, keys in unpack_ids(memory_mapped(folder, path)):
                    ends, raw = np.cumsum(sizes), memoryview(ids).cast("B")
                    sums = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(before + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                        names=["id", "start", "n_tokens", "ids_crc32"],
                    )
                    before += len(ids)

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    count = max(1, files.count())
    return placed.repartition(count).mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long")


def round_trip(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the token files of a table to the shared scratch folder and list what they hold, per document."""
    folder = scratch_path(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, folder, id_col, text_col), folder).withColumnRenamed("id", id_col)
