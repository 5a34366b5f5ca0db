"""Pack tokenised documents into sequences of a fixed length, with as few sequences as possible.

Documents are tokenised where they are read; only the lengths of their pieces travel on. Each task
then packs its pieces, longest first, by best fit over a bounded number of open sequences.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import materialize

SEQUENCE = 2048
OPEN_SEQUENCES = 8192
#: Distinct words whose ids a task remembers before it starts anew.
REMEMBERED_WORDS = 600_000
PIECE = "piece int, start long, length long, ids_crc32 long"


#: Small Latin letters, then perhaps marks that the tokenizer always splits off.
PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-^`{-~]*)")


def byte_letters() -> dict[int, str]:
    """Byte-level tokenizers write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(256 + n) for n, b in enumerate(others)}


class WordEncoder:
    """Ids of whole texts from the ids of their words, for tokenizers that split at white space.

    Ids are little-endian unsigned 32-bit bytes. The tokenizer folds case, so words are remembered
    in ASCII small letters. Plain words go straight to its merge model, without the steps that
    would leave them as they are; all others go through the whole tokenizer.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.known: dict[bytes, bytes] = {}

    def _plain(self, word: bytes) -> bytes:
        found = self.known.get(word)
        if found is None:
            text = word.decode() if word.isascii() else word.decode("latin-1").translate(self.letters)
            found = self.known[word] = _bytes_of([t.id for t in self.model.tokenize(text)])
        return found

    def _learn(self, missing: set[bytes]) -> None:
        rest, plain_word, learn = [], PLAIN_WORD.fullmatch, self._plain
        for word in missing:
            if word.isalpha():
                learn(word)
            elif word[:-1].isalpha() and word[-1] in b",.":
                self.known[word] = learn(word[:-1]) + learn(word[-1:])
            elif plain := plain_word(word.decode().lower()):
                stem, marks = plain.groups()
                self.known[word] = learn(stem.encode()) + (learn(marks.encode()) if marks else b"")
            else:
                rest.append(word)
        for word, found in zip(rest, self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)):
            self.known[word] = _bytes_of(found.ids)

    def __call__(self, text: str) -> bytes:
        words = text.encode("utf-8", "replace").lower().split()
        missing = set(words).difference(self.known)
        if missing:
            if len(self.known) + len(missing) > REMEMBERED_WORDS:
                self.known.clear()
                missing = set(words)
            self._learn(missing)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_encoder(spec: str) -> WordEncoder:
    """The encoder of this Python process, which later tasks find with the words it has learnt."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(spec)


def _bytes_of(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Pieces of at most ``SEQUENCE`` ids of every document and the end id after it.

    The tokenizer file is read here and travels with the job. A null text counts as empty.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = json.dumps(json.load(f))
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(spec)
        for batch in batches:
            rows: list[tuple] = []
            for i in range(batch.num_rows):
                ids = encode(batch.column(1)[i].as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * SEQUENCE)):
                    piece = ids[at : at + 4 * SEQUENCE]
                    rows.append((i, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
            owner, *columns = zip(*rows) if rows else [()] * 5
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), *map(pa.array, columns, kinds)],
                names=["id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, f"id {kind}, {PIECE}")


class OpenSequences:
    """A bounded number of open sequences, found by free space through a bitset."""

    def __init__(self, size: int, most: int):
        self.size, self.most, self.open, self.made = size, most, 0, 0
        self.by_space: list[list[int]] = [[] for _ in range(size + 1)]
        self.spaces = 0  # bit s is set if a sequence with s free places is open

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece: the fullest sequence that holds it, else a new one."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            if self.open >= self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)  # the fullest closes
            space, number = self.size, self.made
            self.made += 1
        if space > length:
            self.by_space[space - length].append(number)
            self.spaces |= 1 << (space - length)
            self.open += 1
        return number, self.size - space

    def _take(self, space: int) -> int:
        number = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces &= ~(1 << space)
        self.open -= 1
        return number


def pack(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; each sequence is filled from 0 without gaps.

    The number of tasks follows from the number of tokens, so that a task's sequences can all stay
    open while it packs.
    """
    pieces = materialize(pieces)
    total = pieces.agg(F.sum("length")).first()[0] or 0
    tasks = 1 + total // (SEQUENCE * OPEN_SEQUENCES * 3 // 4)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        bins = OpenSequences(SEQUENCE, OPEN_SEQUENCES)
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + n for n, _ in placed], pa.int64()), pa.array([at for _, at in placed], pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"],
            )

    spread = pieces.repartition(int(tasks)).sortWithinPartitions(F.desc("length"), "id", "piece")
    kind = pieces.schema["id"].dataType.simpleString()
    return spread.mapInArrow(assign, f"id {kind}, {PIECE}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of every row of ``docs``: id, piece, range, checksum, sequence and offset.

    Other columns are ignored; an empty table gives no rows.
    """
    return pack(token_pieces(docs, tokenizer_path, id_col, text_col)).withColumnRenamed("id", id_col)
