"""SentencePiece encoding and decoding with a streaming Viterbi search."""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: So many of the latest words, up to this length, are remembered, and as many before them.
REMEMBERED, LONGEST_WORD = 250_000, 40
_WORD = re.compile(r" *[^ \n]+| +|\n")


class Vocabulary(NamedTuple):
    """Pieces with a space where the model file has its mark for one, their scores, and byte ids."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    first_byte: int


def load(model_file: str) -> Vocabulary:
    """Read a model with byte fallback.

    Scores that count merges are turned into log frequencies by Zipf's law; control
    pieces and bytes are never matched in a text.
    """
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in ids]
    scores = [model.get_score(i) for i in ids]
    merges = all(float(s).is_integer() for s in scores)
    return Vocabulary(tuple("" if x else model.id_to_piece(i).replace("▁", " ") for i, x in zip(ids, special)),
                      tuple(-math.log(2 - s) if merges else s for s in scores), model.piece_to_id("<0x00>"))


class Codec:
    """Encodes and decodes texts; ``decode(encode(text))`` is the text, whatever it holds."""

    def __init__(self, vocabulary: Vocabulary):
        pieces = {p: (s, i) for i, (p, s) in enumerate(zip(vocabulary.pieces, vocabulary.scores)) if p}
        #: Every beginning of a piece; those that are no piece themselves have the id -1.
        self.find = {p[:k]: (0.0, -1) for p in pieces for k in range(1, len(p))} | pieces
        self.longest = max(map(len, pieces), default=1)
        self.first_byte = vocabulary.first_byte
        self.unknown = min(vocabulary.scores) - 10
        self.bytes = [p.encode() for p in vocabulary.pieces]
        self.bytes[self.first_byte:self.first_byte + 256] = [bytes([b]) for b in range(256)]
        # No piece runs on from one word into the next, so words can be searched one by one.
        self.apart = not any(" " in p.lstrip(" ") or "\n" in p for p in pieces)
        self.matches = ahocorasick.Automaton()
        for p, (s, i) in pieces.items():
            self.matches.add_word(p, (len(p), s, i))
        self.matches.make_automaton()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def stream(self, text: str) -> Iterator[int]:
        """Ids of the best path, passed on as soon as they are certain.

        Only the last ``longest`` positions can start a piece that is still to come.  Once
        the best paths to all of them share a boundary, everything before it is final.
        """
        find, length, unknown = self.find.get, len(text), self.unknown
        base, best, back = 0, [0.0], [(0, -1)]
        for start in range(length):
            here, at = best[start - base], start - base + 1
            if at == len(best):
                best.append(here + unknown)
                back.append((start, -1))
            elif here + unknown > best[at]:
                best[at], back[at] = here + unknown, (start, -1)
            end = start + 1
            while end <= length and (hit := find(text[start:end])):
                at = end - base
                if at == len(best):
                    best.append(-math.inf)
                    back.append((start, -1))
                if hit[1] >= 0 and here + hit[0] > best[at]:
                    best[at], back[at] = here + hit[0], (start, hit[1])
                end += 1
            if start + 1 < length and start - base < 4 * self.longest:
                continue
            live = {length} if start + 1 == length else {
                base + k for k in range(start + 1 - base, len(best)) if best[k] > -math.inf}
            while len(live) > 1 and max(live) > base:
                last = max(live)
                live.remove(last)
                live.add(back[last - base][0])
            sure = live.pop()
            path, at = [], sure
            while at > base:
                before, piece = back[at - base]
                path.append([piece] if piece >= 0 else [self.first_byte + b for b in text[before:at].encode()])
                at = before
            for ids in reversed(path):
                yield from ids
            best, back, base = best[sure - base:], back[sure - base:], sure

    def short(self, word: str) -> Iterable[int]:
        """Ids of the best path through a word that is held whole, as ``stream`` gives them."""
        # The score of the best path to each character; the last one, at -1, is that of the start.
        best, back = [-math.inf] * len(word) + [0.0], [None] * len(word)
        for end, match in self.matches.iter(word):
            length, score, _ = match
            score += best[end - length]
            if score > best[end]:
                best[end], back[end] = score, match
        at, ids = len(word) - 1, []
        while at >= 0:
            if back[at] is None:
                return self.stream(word)
            length, _, piece = back[at]
            ids.append(piece)
            at -= length
        return reversed(ids)

    def _new_word(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = array("i", (self.short if len(word) <= LONGEST_WORD else self.stream)(word)).tobytes()
        if len(word) <= LONGEST_WORD:
            if len(self.known) >= REMEMBERED:
                self.known, self.older = {}, self.known
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, which gets a space in front as every word has one."""
        if not text:
            return np.zeros(0, np.int32)
        if not self.apart:
            return np.fromiter(self.stream(" " + text), np.int32)
        words = _WORD.findall(" " + text)
        ids = list(map(self.known.get, words))
        if None in ids:
            ids = [self._new_word(w) if i is None else i for w, i in zip(words, ids)]
        return np.frombuffer(b"".join(ids), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="replace")[1:]


@lru_cache(maxsize=2)
def codec(vocabulary: Vocabulary) -> Codec:
    """One codec for each vocabulary and worker, which keeps the words it has seen."""
    return Codec(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, ids, n_tokens, restored`` of every row; ``restored`` tells that decoding gives the text back.

    Null and empty texts have no ids.  Repeated rows stay; of the other columns only those in
    ``keep`` are read, and follow the four.
    """
    def run(batches):
        own = codec(vocabulary)
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = [own.encode(t) for t in texts]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                     pa.array(np.diff(ends)), pa.array([own.decode(i) == t for i, t in zip(ids, texts)]),
                     *part.columns[2:]],
                    ["doc_id", "ids", "n_tokens", "restored", *keep])
    rows = docs.select(F.col("doc_id").cast("long"), "text", *keep)
    out = StructType.fromDDL("doc_id long, ids array<int>, n_tokens int, restored boolean")
    return rows.mapInArrow(run, StructType([*out.fields, *rows.schema.fields[2:]]))


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, text`` of encoded rows; null ids give an empty text."""
    def run(frames):
        own = codec(vocabulary)
        for f in frames:
            f["text"] = [own.decode(np.asarray(i, np.int32)) if i is not None else "" for i in f.pop("ids")]
            yield f
    return encoded.selectExpr("cast(doc_id as long) doc_id", "ids").mapInPandas(run, "doc_id long, text string")
