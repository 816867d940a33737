"""SentencePiece encoding that keeps, for every piece, the bytes of the source text it stands for."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from vaultline.llm.token_ids import LONGEST_KEPT, tokenizer_file

SPACE = "▁".encode()
#: Words remembered by a worker.
WORDS_KEPT = 200_000


class CharacterMap:
    """A model's compiled normalisation rules: a double-array trie from source bytes to replacements.

    The data starts with the trie's size in bytes; its 32-bit units follow, then the replacements, each ended by a zero
    byte.  A unit holds a label (low 8 bits), a leaf flag (bit 8) and the offset of its children (from bit 10, shifted
    by 8 where bit 9 is set); a leaf unit holds the position of the replacement.
    """

    def __init__(self, data: bytes):
        size = int.from_bytes(data[:4], "little")
        self.units = np.frombuffer(data, "<u4", size // 4, 4).tolist() if data else []
        self.replacements = data[4 + size :]

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, int] | None:
        """Length of the longest rule that matches at ``at`` and the position of its replacement."""
        if not self.units:
            return None
        found, node = None, self._children(self.units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            if node >= len(self.units):
                break
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= self._children(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        return found

    @staticmethod
    def _children(unit: int) -> int:
        return unit >> 10 << (8 if unit & 0x200 else 0)

    def steps(self, text: bytes) -> Iterator[tuple[bytes, int, int]]:
        """Replacement and source span of each step through ``text``; what no rule matches goes by whole characters."""
        at = 0
        while at < len(text):
            if found := self.longest_prefix(text, at):
                end, start = at + found[0], found[1]
                yield self.replacements[start : self.replacements.index(b"\0", start)], at, end
            else:
                first = text[at]
                end = min(len(text), at + (1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4))
                yield text[at:end], at, end
            at = end


class PieceEncoder:
    """Ids and source spans of texts under a SentencePiece model."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules, self.map = spec.normalizer_spec, CharacterMap(spec.normalizer_spec.precompiled_charsmap)
        self.width = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in spec.pieces])
        self.known: dict[bytes, tuple[bytes, bytes]] = {}
        #: Where nothing is rewritten and no piece reaches from a word into the next, words can be encoded one by one, unless
        #: a text itself holds the sign for a space: pieces may join it to the spaces around it.
        self.by_word = (
            not self.map.units and self.rules.add_dummy_prefix and not self.rules.remove_extra_whitespaces
            and self.rules.escape_whitespaces and not any(re.search("[^▁]▁", p.piece) for p in spec.pieces)
            and not any(p.type == p.USER_DEFINED for p in spec.pieces) and spec.trainer_spec.byte_fallback
        )

    def encode(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of each text's pieces, and the first byte and the byte after the last of what each one stands for."""
        whole = {i: self._whole(text) for i, text in enumerate(texts) if not self.by_word or SPACE in text}
        if len(whole) == len(texts):
            return list(whole.values())
        split = [re.findall(b" *[^ ]+| +", b" " + t) if t and i not in whole else [] for i, t in enumerate(texts)]
        new = list(set().union(*split).difference(self.known))
        self._learn(new)
        out = []
        for i, words in enumerate(split):
            if i in whole:
                out.append(whole[i])
                continue
            found = [self.known[word] for word in words]
            ids = np.frombuffer(b"".join([f[0] for f in found]), "<i4")
            ends = np.frombuffer(b"".join([f[1] for f in found]), "<i4")
            begin = np.cumsum([-1, *map(len, words)])[:-1]
            ends = np.maximum(ends + np.repeat(begin, [len(f[0]) // 4 for f in found]), 0)
            out.append((ids, np.append(0, ends)[:-1], ends))
        full = len(self.known) > WORDS_KEPT  # words met early are the frequent ones, so those stay
        for word in new:
            if full or len(word) > LONGEST_KEPT:
                del self.known[word]
        return out

    def _learn(self, words: list[bytes]) -> None:
        """Encode words that start with a space; the library puts one in front by itself."""
        if not words:
            return
        blank = [self.library.piece_to_id("▁")]
        encoded = [ids or blank for ids in self.library.encode([w[1:].decode("utf-8", "replace") for w in words], num_threads=1)]
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        counts, starts = np.fromiter(map(len, encoded), np.int64), np.cumsum([0, *map(len, words)])[:-1]
        _, _, last = self.normalize(b"".join(words))  # with one more space in front
        ends = last[len(SPACE) - 1 + np.cumsum(self.width[ids])] - np.repeat(starts, counts)
        ids, ends, cuts = ids.tobytes(), ends.astype(np.int32).tobytes(), [0, *(4 * np.cumsum(counts)).tolist()]
        self.known.update((w, (ids[i:j], ends[i:j])) for w, i, j in zip(words, cuts, cuts[1:]))

    def _whole(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode a text in one piece and follow its normalisation step by step."""
        _, first, last = self.normalize(text)
        pieces = self.library.encode(text.decode("utf-8", "replace"), return_type="proto").pieces
        ids, starts, ends, at = [], [], [], 0
        for piece in pieces:
            width = 1 if self.library.is_byte(piece.id) else len(piece.piece.encode())
            ids.append(piece.id)
            starts.append(first[at])
            ends.append(last[at + width - 1])
            at += width
        return np.array(ids, "<i4"), np.array(starts, np.int64), np.array(ends, np.int64)

    def normalize(self, text: bytes) -> tuple[bytes, Sequence[int], Sequence[int]]:
        """The normalised text, and for each of its bytes the span of source bytes that it comes from.

        A character that stays as it is maps byte by byte; a rewritten one as a whole.
        """
        space = SPACE if self.rules.escape_whitespaces else b" "
        if not self.map.units and not self.rules.remove_extra_whitespaces:  # only spaces change
            front = space if text and self.rules.add_dummy_prefix else b""
            source = np.repeat(np.arange(len(text)), np.where(np.frombuffer(text, np.uint8) == 32, len(space), 1))
            none = np.zeros(len(front), np.int64)
            return front + text.replace(b" ", space), np.append(none, source), np.append(none, source + 1)
        out, first, last = bytearray(), [], []

        def put(data: bytes, start: int, end: int, same: bool) -> None:
            first.extend(range(start, end) if same else [start] * len(data))
            last.extend(range(start + 1, end + 1) if same else [end] * len(data))
            out.extend(data)

        trim, after_space = self.rules.remove_extra_whitespaces, True
        for data, start, end in self.map.steps(text):
            if trim and after_space:
                data = data.lstrip(b" ")
            if not data:
                continue
            if not out and self.rules.add_dummy_prefix:
                put(space, start, start, False)
            after_space = data.endswith(b" ")
            if b" " in data:
                for part in re.findall(b" |[^ ]+", data):
                    put(space if part == b" " else part, start, end, False)
            else:
                put(data, start, end, data == text[start:end])
        while trim and out.endswith(space):
            del out[-len(space) :], first[-len(space) :], last[-len(space) :]
        return bytes(out), first, last


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """The worker's encoder; kept from task to task."""
    return PieceEncoder(model)


def _encoded(batch: pa.RecordBatch, encoder: PieceEncoder, rows: int = 500) -> Iterator[tuple]:
    for start in range(0, len(batch), rows):
        yield from encoder.encode([t or b"" for t in batch.column(1).slice(start, rows).to_pylist()])


def _texts(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
    return rows, f"`{id_col}` {rows.schema[0].dataType.simpleString()}"


def encode_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str = "piece_bpe_32k.model",
                  tokenizer_dir: str | None = None) -> DataFrame:
    """``<id_col>, ids, starts, ends`` of every row: piece ids and the source bytes that each piece stands for.

    NULL and empty texts have no pieces.  Rows keep their number and order; other columns are ignored.
    """
    data = tokenizer_file(model, tokenizer_dir)
    rows, key = _texts(docs, id_col, text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                columns = [pa.array(list(c), pa.list_(pa.int32())) for c in zip(*_encoded(part, _encoder(data)))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=[id_col, "ids", "starts", "ends"])

    return rows.mapInArrow(encode, f"{key}, ids array<int>, starts array<int>, ends array<int>")


def piece_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str = "piece_bpe_32k.model",
                  tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text with begin and end ids, decode it again, and return digests of both.

    Returns ``<id_col>, n_tokens, ids_sha256`` (of the ids as little-endian 32-bit integers)``, decoded_sha256,
    covered_bytes`` (source bytes that the pieces stand for).  NULL counts as empty.
    """
    data = tokenizer_file(model, tokenizer_dir)
    rows, key = _texts(docs, id_col, text_col)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _encoder(data).library
        for batch in batches:
            found = []
            for ids, starts, ends in _encoded(batch, _encoder(data)):
                ids = np.concatenate([[library.bos_id()], ids, [library.eos_id()]]).astype("<u4")
                text = library.decode(ids.tolist())
                found.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest(),
                              int((ends - starts).sum())))
            columns = [pa.array(c) for c in zip(*found)] if found else [pa.array([], t) for t in
                       (pa.int64(), pa.string(), pa.string(), pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns], names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"]
            )

    return rows.mapInArrow(
        digest, f"{key}, n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long"
    )
