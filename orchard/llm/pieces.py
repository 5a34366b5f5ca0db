"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them again.

The best split of a word is found by a Viterbi search over all new words of a batch at once: words
of equal length advance together, hashes of their substrings are looked up among the sorted piece
keys, and the best way to each place is kept as its last piece.

In a vocabulary of merges, a piece may follow another only if the merges, in their order, leave the
two apart. One way to each place passes that test, and it is the one that merging would find. So
ids equal those of the SentencePiece library, but for texts that hold the blank's own mark.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
#: Blanks belong to the word after them; a line break is a word.
WORD = re.compile(r" *[^ \n]+| +|\n")
BASE = np.uint64(0x9E3779B97F4A7C15)
REMEMBERED_BYTES, BATCH_CHARS, CHARS_AT_ONCE = 200_000_000, 1_000_000, 200_000
#: Longer words are cut where no piece holds both neighbours.
LONG_WORD = 24
#: Up to so many pairs are looked up one by one, as in a long word that stands alone.
FEW_PAIRS = 64
NEVER = np.iinfo(np.int64).max


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)


def _is_among(values: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value in the sorted ``listed``, and whether it is there."""
    at = np.minimum(np.searchsorted(listed, values), len(listed) - 1)
    return at, listed[at] == values


class Merges:
    """When each piece is made, from which two, and whether two neighbours stay apart."""

    def __init__(self, pieces: list[str], ranks: list[int]):
        """``ranks`` are the order of merges; a merge has to come after those of its parts."""
        rank, place = dict(zip(pieces, ranks)), {p: i for i, p in enumerate(pieces)}
        n = len(pieces)
        #: Characters, and the one place more for a character without a piece, are there from the start.
        self.made = np.full(n + 1, -1, np.int64)
        self.first, self.last = np.arange(n + 1), np.arange(n + 1)
        pairs = {}
        for piece in pieces:
            parts = self._last_two(piece, rank)
            if len(parts) == 2 and all(p in place for p in parts):
                i, left, right = place[piece], *(place[p] for p in parts)
                self.made[i], self.first[i], self.last[i] = rank[piece], left, right
                pairs[left * (n + 1) + right] = rank[piece]
        if (self.made[:n] <= np.maximum(self.made[self.first[:n]], self.made[self.last[:n]]))[self.made[:n] >= 0].any():
            raise ValueError("a merge of this vocabulary comes before those of its parts")
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_rank = np.array([pairs[k] for k in self.pairs.tolist()], np.int64)
        self._remembered = lru_cache(1 << 18)(lambda left, right: bool(self._undo(np.array([left]), np.array([right]))[0]))
        self.reachable = (self.made[:n] >= 0) | (np.array(list(map(len, pieces))) == 1)

    @staticmethod
    def _last_two(piece: str, rank: dict[str, int]) -> list[str]:
        """The parts left before the last merge of a piece."""
        parts = list(piece)
        while len(parts) > 2:
            ranks = [rank.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            i = ranks.index(min(ranks))
            if ranks[i] == NEVER:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the merges leave each piece of ``left`` apart from its neighbour in ``right``."""
        if len(left) > FEW_PAIRS:
            return self._undo(left, right)
        return np.fromiter(map(self._remembered, left.tolist(), right.tolist()), bool, len(left))

    def _undo(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``apart`` for many pairs at once.

        The merges of both are undone from the last to the first. At each step the two parts at the
        border would have merged if their own merge came before those that took them further; of
        equal merges the left one comes first.
        """
        free, live = np.ones(len(left), bool), np.arange(len(left))
        left_until, right_until = np.full(len(left), NEVER), np.full(len(left), NEVER)
        while live.size:
            at, listed = _is_among(left * len(self.made) + right, self.pairs)
            rank = np.where(listed, self.pair_rank[at], NEVER)
            merged = (rank < left_until) & (rank <= right_until)
            free[live[merged]] = False
            made_left, made_right = self.made[left], self.made[right]
            undo = made_left > made_right
            left, left_until = np.where(undo, self.last[left], left), np.where(undo, made_left, left_until)
            right, right_until = np.where(undo, right, self.first[right]), np.where(undo, right_until, made_right)
            more = ~merged & (np.maximum(made_left, made_right) >= 0)
            live, left, right, left_until, right_until = (x[more] for x in (live, left, right, left_until, right_until))
        return free


class PieceCoder:
    """A vocabulary's pieces, their scores or merges, and the words encoded so far."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        spm = SentencePieceProcessor(model_proto=model)
        n = spm.get_piece_size()
        self.bytes_of = [b""] * n
        self.byte_id = np.zeros(256, np.int32)
        own = []
        for i in range(n):
            piece = spm.id_to_piece(i)
            if spm.is_byte(i):
                self.byte_id[int(piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
            elif not (spm.is_control(i) or spm.is_unknown(i) or spm.is_unused(i)):
                own.append(i)
                self.bytes_of[i] = piece.replace(MARK, " ").encode()
        text, score = [spm.id_to_piece(i) for i in own], np.array([spm.get_score(i) for i in own])
        self.blanks = {len(t): i for t, i in zip(text, own) if not t.strip(MARK)}
        self.merges = None
        if (score == np.round(score)).all():  # the order of merges, not log probabilities
            blank = np.array([len(t) > 1 and not t.strip(MARK) for t in text])
            text, own, score = [t for t, b in zip(text, blank) if not b], np.array(own)[~blank].tolist(), score[~blank]
        keys = np.array([self._key(t) for t in text], np.uint64)
        order = np.argsort(keys)
        text, score = [text[i] for i in order], score[order]
        self.keys, self.ids, self.size = keys[order], np.array(own, np.int32)[order], np.array(list(map(len, text)))
        if (score == np.round(score)).all():
            self.merges = Merges(text, (-score).astype(np.int64).tolist())
            score = np.where(self.merges.reachable, 0.0, -np.inf)
        #: The last score is that of a character without a piece.
        self.score = np.append(score, 0.0 if self.merges else score.min() - 10)
        self.longest = int(self.size.max())
        both = {a + b for t in text for a, b in zip(t, t[1:])} | {MARK * 2}
        self.neighbours = np.unique(_codes("".join(both)).reshape(-1, 2) @ np.array([1 << 32, 1], np.uint64))
        self.known: dict[str, bytes] = {}
        self.remembered = 0

    @staticmethod
    def _key(piece: str) -> np.uint64:
        key = np.uint64(0)
        with np.errstate(over="ignore"):
            for c in _codes(piece):
                key = key * BASE + c + np.uint64(1)
        return key

    def _split(self, words: list[str]) -> np.ndarray:
        """Viterbi over words of one length: for each place and word the last piece of the best way there,
        as its place in the sorted keys, or their number for a character without a piece."""
        size, none = len(words[0]), len(self.keys)
        codes = _codes("".join(words)).reshape(-1, size)
        n = len(codes)
        longest = min(size, self.longest)
        sums, power = np.zeros((size + 1, n), np.uint64), np.uint64(1)
        ending = np.full((longest, size + 1, n), -1, np.int32)  # by length and end: the piece there, or -1
        with np.errstate(over="ignore"):
            for i in range(size):
                sums[i + 1] = sums[i] * BASE + codes[:, i] + np.uint64(1)
            for length in range(1, longest + 1):
                power *= BASE
                at, listed = _is_among(sums[length:] - sums[:-length] * power, self.keys)
                listed &= (self.size[at] == length) & (self.score[at] > -np.inf)
                ending[length - 1, length:] = np.where(listed, at, none if length == 1 else -1)
        best, last = np.zeros((size + 1, n)), np.full((size + 1, n), none, np.int32)
        every = np.arange(n)
        for end in range(1, size + 1):
            piece = ending[:end, end]
            k, word = np.nonzero(piece >= 0)
            start, found = end - 1 - k, piece[k, word]
            if self.merges:
                fits = self.merges.apart(last[start, word].astype(np.int64), found.astype(np.int64))
                k, word, start, found = k[fits], word[fits], start[fits], found[fits]
            score = np.full(piece.shape, -np.inf)
            score[k, word] = best[start, word] + self.score[found]
            chosen = score.argmax(0)
            best[end], last[end] = score[chosen, every], piece[chosen, every]
        return last

    def _blank_ids(self, n: int) -> list[int]:
        """Ids of ``n`` blanks, the longest pieces first, as blanks merge from the left."""
        ids = []
        while n:
            size = max(s for s in self.blanks if s <= n)
            ids.append(self.blanks[size])
            n -= size
        return ids

    def _learn(self, missing: set[str]) -> None:
        by_size = defaultdict(list)
        for word in missing:
            blanks = len(word) - len(word.lstrip(" ")) if self.merges else 0
            apart = max(blanks - 1, 0)  # blanks merge with each other after all else
            by_size[len(word) - apart].append((apart, word))
        sizes, ids = np.append(self.size, 1), np.append(self.ids, -1).astype("<i4")
        for size, words in by_size.items():
            step = max(CHARS_AT_ONCE // size, 1)
            for at in range(0, len(words), step):
                part = words[at : at + step]
                last = self._split([w[a:].replace(" ", MARK) for a, w in part])
                place, path = np.full(len(part), size), np.zeros(last.shape, bool)
                while (live := np.flatnonzero(place > 0)).size:
                    path[place[live], live] = True
                    place[live] -= sizes[last[place[live], live]]
                found, ends = ids[last.T[path.T]], np.nonzero(path.T)[1]
                stops, data = np.cumsum(path.sum(0)), found.tobytes()
                plain = ~(path & (last == len(self.ids))).any(0)
                for (apart, word), start, stop, listed in zip(part, [0, *stops.tolist()], stops.tolist(), plain.tolist()):
                    if listed and not apart:
                        self.known[word] = data[4 * start : 4 * stop]
                    else:
                        self.known[word] = self._with_bytes(word, apart, found[start:stop].tolist(), ends[start:stop].tolist())
                    self.remembered += 4 * len(word) + len(self.known[word]) + 200

    def _with_bytes(self, word: str, apart: int, found: list[int], ends: list[int]) -> bytes:
        """Ids of a word after its first ``apart`` blanks, with bytes for -1, and those blanks' ids before them."""
        if apart and found[0] == self.blanks[1]:
            found, ends, more = found[1:], ends[1:], 1
        else:
            more = 0
        ids = self._blank_ids(apart + more) if apart else []
        for i, end in zip(found, ends):
            ids.extend([i] if i >= 0 else self.byte_id[list(word[apart + end - 1].encode("utf-8", "replace"))].tolist())
        return np.array(ids, "<i4").tobytes()

    def _words(self, text: str) -> list[str]:
        """The words of a text; long ones, such as those of languages without blanks, in parts that no piece joins."""
        words = WORD.findall(text)
        if max(map(len, words), default=0) <= LONG_WORD:
            return words
        return [part for w in words for part in (self._parts(w) if len(w) > LONG_WORD else (w,))]

    def _parts(self, word: str) -> list[str]:
        codes = _codes(word.replace(" ", MARK))
        _, joined = _is_among(codes[:-1] << np.uint64(32) | codes[1:], self.neighbours)
        cuts = [0, *(np.flatnonzero(~joined) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. The text gets a leading blank, as the vocabulary expects, unless it is empty."""
        words = [[] if not t else self._words(" " + t) if MARK not in t else self._with_marks(t) for t in texts]
        if self.remembered > REMEMBERED_BYTES:
            self.known, self.remembered = {}, 0
        self.known[MARK] = self.byte_id[list(MARK.encode())].astype("<i4").tobytes()
        self._learn(set().union(*words).difference(self.known))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), "<i4") for w in words]

    def _with_marks(self, text: str) -> list[str]:
        """Words of a text that holds the blank's own mark, which can only be written as bytes."""
        parts = [self._words(p) for p in (" " + text).split(MARK)]
        return [w for k, p in enumerate(parts) for w in ([MARK] if k else []) + p]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the leading blank."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def piece_coder(model: bytes) -> PieceCoder:
    """The coder of this Python process; later tasks find it with the words it has learnt."""
    return PieceCoder(model)


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_pieces``, ``pieces`` and whether they decode to the text.

    A null text has null pieces, an empty one has none. Time and memory grow in proportion to a text's
    length. Other columns are ignored.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model)
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                texts, size = [], 0
                while at + len(texts) < batch.num_rows and size < BATCH_CHARS:
                    texts.append(batch.column(1)[at + len(texts)].as_py())
                    size += len(texts[-1] or "")
                found = coder.encode([t or "" for t in texts])
                lengths = np.array([len(x) for x in found])
                null = np.array([t is None for t in texts])
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), pa.array(np.concatenate(found)))
                same = [None if t is None else coder.decode(x) == t for t, x in zip(texts, found)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(lengths, pa.int64(), mask=null),
                     lists.take(pa.array(np.arange(len(texts)), mask=null)), pa.array(same, pa.bool_())],
                    names=["id", "n_pieces", "pieces", "round_trip"])
                at += len(texts)

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encoded, f"id {kind}, n_pieces long, pieces array<int>, round_trip boolean").withColumnRenamed("id", id_col)


def decode_pieces(rows: DataFrame, model_path: str, pieces_col: str = "pieces") -> DataFrame:
    """``rows`` with ``decoded``, the text of their pieces (null for null)."""
    with open(model_path, "rb") as f:
        model = f.read()

    @F.pandas_udf("string")
    def decoded(ids):
        coder = piece_coder(model)
        return ids.map(lambda x: None if x is None else coder.decode(np.asarray(x)))

    return rows.withColumn("decoded", decoded(F.col(pieces_col)))
