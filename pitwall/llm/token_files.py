"""Token ids of documents as flat binary files.

Each part of the corpus is three files: the ids of all its tokens as unsigned integers, the
64-bit offset at which each document begins, with one more for the end, and the 64-bit
document ids. Files are little-endian without headers, made for memory maps. A table lists the
parts with their first token's place in the whole corpus, a prefix sum of the parts' lengths.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitwall.llm.storage import saved
from pitwall.llm.text import chunks, text_bytes

#: A byte-level BPE tokenizer never joins what stands before such a space to what follows.
CUT = regex.compile(r"(?<=\S) (?=\S)")
WIDE_GAP = regex.compile(r"\s\s")
#: Encoded pieces that a worker remembers before it starts anew, and bytes of their texts and ids.
MOST_PIECES, MOST_BYTES = 1_000_000, 100 << 20
#: Bytes of text that are encoded at a time; a longer text is taken whole, by itself.
TEXT_BYTES = 1 << 20
NO_ID = -2**63


class PieceEncoder(dict):
    """A byte-level BPE tokenizer that encodes each distinct piece of text once: the ids of known
    pieces, as little-endian unsigned 32-bit integers.

    A piece that follows a cut is kept without the space of the cut, the first piece of a text with
    a space more. Texts with one of the tokenizer's special tokens in them are encoded whole.
    """

    most_pieces = MOST_PIECES

    def __init__(self, path: str):
        super().__init__()
        self.held = 0
        # Spark runs a task on every core already; threads of the tokenizer would only wait.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, added))) if added else None
        # Tokens are written with one character a byte.
        self.lengths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.lengths[i] = len(token)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, keys: set[str]) -> None:
        """Encode new pieces: those that begin with a cut and end in no space as one text, as
        tokens never reach over a cut."""
        inner = [k for k in keys if k and k[0] != " " and not k[-1].isspace()]
        ids = self._ids(" ".join(["", *inner]))
        ends = np.cumsum([len(k.encode()) + 1 for k in inner], dtype=np.int64)
        bytes_read = np.cumsum(self.lengths[ids])
        at = np.searchsorted(bytes_read, ends)
        if len(inner) and at[-1] < len(ids) and (bytes_read[at] == ends).all():
            data, stops = ids.tobytes(), (4 * at + 4).tolist()
            self.held += int(ends[-1]) + len(data)
            self.update(zip(inner, map(data.__getitem__, map(slice, [0, *stops], stops)), strict=True))
        for key in [k for k in keys if k not in self]:
            self[key] = ids = self._ids(key[1:] if key[:1] == " " else " " + key).tobytes()
            self.held += len(key) + len(ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of whole texts; their new pieces are encoded together."""
        if len(self) > self.most_pieces or self.held > MOST_BYTES:
            self.clear()
            self.held = 0
        ids, new = [], []
        for text in texts:
            if self.special and self.special.search(text):
                ids.append([self._ids(text).tobytes()])
                continue
            # Printable texts have no white space but single characters " ".
            wide = ("  " in text or not text.isprintable()) and WIDE_GAP.search(text)
            keys = CUT.split(text) if wide else text.split(" ")
            keys[0] = " " + keys[0]
            ids.append(own := [*map(self.get, keys)])
            if None in own:
                new += [(own, i, keys[i]) for i, known in enumerate(own) if known is None]
        if new:
            self._learn({key for _, _, key in new})
        for own, i, key in new:
            own[i] = self[key]
        return [b"".join(own) for own in ids]


@cache
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def runs_of_copies(docs: DataFrame) -> DataFrame:
    """doc_id, text and copies: rows that repeat the one before them are counted, not kept."""

    def same(column: pa.Array) -> np.ndarray:
        a, b = column[1:], column[:-1]
        return pc.or_(pc.equal(a, b).fill_null(False), pc.and_(a.is_null(), b.is_null())).to_numpy(zero_copy_only=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first = np.flatnonzero(np.concatenate([[True], ~(same(batch.column("doc_id")) & same(batch.column("text")))]))
                yield batch.take(pa.array(first)).append_column("copies", pa.array(np.diff(np.append(first, batch.num_rows))))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, text string, copies long")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, width: int = 4, copies: str | None = None) -> DataFrame:
    """Encode whole texts and write them in ascending doc_id order below ``folder``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file on every machine,
    ``end_id`` closes each document, ``width`` is the bytes of an id (2 or 4). A tokenizer with
    ids that need more is refused. ``copies`` names a column that says how often each document is
    written. Returns the table of parts: part, path, documents, tokens and base.

    NULL and empty texts have only the end id. Rows with equal doc_ids follow each other; NULL
    ids come first. Files of tasks that failed or ran twice are never listed.
    """
    if max(end_id, *_encoder(tokenizer).tokenizer.get_vocab().values()) >= 256 ** width:
        raise ValueError(f"the tokenizer has ids that do not fit into {width} bytes")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, encoder = None, _encoder(tokenizer)
        end, offsets, ids = np.array([end_id], "<u4").tobytes(), [0], []
        for batch in batches:
            if files is None and batch.num_rows:
                store, root = fs.FileSystem.from_uri(folder)
                store.create_dir(root, recursive=True)
                name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
                files = [store.open_output_stream(f"{root}/{name}.{kind}") for kind in ("tokens", "offsets", "ids")]
            for first, last in chunks(text_bytes(batch.column("text"))[1], TEXT_BYTES):
                part = batch.slice(first, last - first)
                times = part.column("copies").to_numpy()
                for data, n in zip(encoder.encode([t or "" for t in part.column("text").to_pylist()]), times.tolist(), strict=True):
                    tokens = np.frombuffer(data + end, "<u4").astype(f"<u{width}").tobytes()
                    for _ in range(n):
                        offsets.append(offsets[-1] + len(tokens) // width)
                        files[0].write(tokens)
                ids.append(np.repeat(part.column("doc_id").fill_null(NO_ID).to_numpy().astype("<i8"), times))
        if files:
            files[1].write(np.array(offsets, "<u8").tobytes())
            files[2].write(np.concatenate(ids).tobytes())
            for file in files:
                file.close()
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "path": f"{folder}/{name}",
                                               "documents": len(offsets) - 1, "tokens": offsets[-1]}])

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                          (F.col(copies).cast("long") if copies else F.lit(1).cast("long")).alias("copies"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.hash("text"))
    parts = saved(ordered.mapInArrow(write, "part long, path string, documents long, tokens long"), "token-parts")
    return parts.selectExpr("*", "sum(tokens) OVER (ORDER BY part) - tokens AS base")


def _mapped(path: str, kind: str) -> np.ndarray:
    store, name = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(name, kind, "r")
    with store.open_input_file(name) as file:
        return np.frombuffer(file.read_buffer(), kind)


def read_token_files(parts: DataFrame, width: int = 4) -> DataFrame:
    """Per document of the listed parts: doc_id, start (tokens of all documents before it),
    n_tokens and ids_crc32, the CRC of its ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                tokens = _mapped(part["path"] + ".tokens", f"<u{width}")
                offsets, ids = _mapped(part["path"] + ".offsets", "<u8"), _mapped(part["path"] + ".ids", "<i8")
                for i in range(0, len(ids), 10_000):
                    own = offsets[i:i + 10_001].astype(np.int64)
                    crcs = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(own[:-1], own[1:], strict=True)]
                    some = np.array(ids[i:i + 10_000])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(some, mask=some == NO_ID), pa.array(own[:-1] + part["base"]), pa.array(np.diff(own)),
                         pa.array(crcs, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return parts.repartition(parts.count() or 1, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
