"""SentencePiece encoding and decoding of merge-type (BPE) models by backtracking.

Such a model starts from single characters and keeps merging the best-scored neighbours.  Its result is the one
way to cut a text into pieces in which every two adjacent pieces would stay apart if just the two of them were
merged anew.  So the encoder never merges a whole text: an Aho-Corasick automaton finds the longest piece at every
place, the encoder walks from piece to piece, takes a shorter one where two don't fit together, and steps back
where none is left.  A bitfield keeps the places from which no way leads on, so none is tried twice and the time
grows in proportion to the text.

No piece goes on past the end of a word, so each distinct word of a batch is encoded once.  Texts never leave
their row: the job needs no shuffle, and a lost task is simply run again.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from .batches import Ragged, list_array, map_batches, portions, split_words, sums_by_text
from .byte_bpe import NO_RANK, PairRanks

#: How pieces write a space.
SPACE = "▁"
#: White space before a word belongs to it.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words that a worker remembers, and the longest of them in characters.
REMEMBERED, REMEMBERED_CHARS = 200_000, 64
#: Pairs of adjacent pieces whose check a worker remembers.
REMEMBERED_PAIRS = 1 << 20
#: Checked pairs in order and their results; the last entry only ends the table.
NO_PAIRS = np.array([np.iinfo(np.int64).max]), np.array([False])


class LongestPieces:
    """An Aho-Corasick automaton as arrays, which reads many words at once, one character of each per step.

    It holds the pieces backwards and reads words from their end, so the longest match at a character is the longest
    piece that starts there.
    """

    def __init__(self, ids: dict[str, int]):
        backwards = {piece[::-1]: i for piece, i in ids.items()}
        states = {text: k for k, text in enumerate(sorted({p[:k] for p in backwards for k in range(len(p) + 1)}, key=len))}
        # Where a state has no step for a character, the longest other state that it ends with is tried.
        self._shorter = np.zeros(len(states), np.int64)
        self._piece = np.full(len(states), -1)
        for text, k in states.items():
            if text:
                self._shorter[k] = next(states[text[i:]] for i in range(1, len(text) + 1) if text[i:] in states)
                self._piece[k] = backwards.get(text, self._piece[self._shorter[k]])
        steps = np.array([(states[text[:-1]], ord(text[-1]), k) for text, k in states.items() if text], np.int64)
        self._steps = PairRanks(*steps.reshape(-1, 3).T)

    def find(self, codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The longest piece that starts at each character of the words ``codes[start:stop]``, or -1."""
        found = np.full(len(codes), -1)
        at, state = stops - 1, np.zeros(len(stops), np.int64)
        while len(at):
            following = self._steps.find(state, codes[at])
            lost = np.flatnonzero(following == NO_RANK)
            while len(lost):
                following[lost] = 0
                lost = lost[state[lost] > 0]
                state[lost] = self._shorter[state[lost]]
                following[lost] = self._steps.find(state[lost], codes[at[lost]])
                lost = lost[following[lost] == NO_RANK]
            found[at] = self._piece[following]
            left = at > starts
            at, state, starts = at[left] - 1, following[left], starts[left]
        return found


class PieceCoder:
    """Encodes texts to the ids of a model's pieces, and ids back to text.

    ``scores`` holds the score of every piece that text can form, ``ids`` their ids, and ``byte_ids`` the ids that
    stand for single bytes of characters which are no piece.
    """

    def __init__(self, scores: dict[str, float], ids: dict[str, int], byte_ids: list[int], size: int):
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("a piece goes on past the end of a word")
        self._scores, self._size, self._byte_ids = scores, size, np.array(byte_ids, np.int32)
        self._longest = LongestPieces(ids)
        # A character that is no piece counts as one with the id ``size`` + its code.
        self._texts = {i: piece for piece, i in ids.items()}
        self._characters = np.arange(size, size + 0x110000)
        for piece, i in ids.items():
            if len(piece) == 1:
                self._characters[ord(piece)] = i
        self._lengths = np.ones(size + 0x110000, np.int64)
        self._shorter = np.full(size + 0x110000, -1)
        for piece, i in ids.items():
            self._lengths[i] = len(piece)
            if len(piece) > 1:
                shorter = next((ids[piece[:k]] for k in range(len(piece) - 1, 0, -1) if piece[:k] in ids), None)
                self._shorter[i] = self._characters[ord(piece[0])] if shorter is None else shorter
        self._pairs, self._apart = NO_PAIRS
        self._known: dict[str, bytes] = {}
        tokens = [b""] * size
        for piece, i in ids.items():
            tokens[i] = piece.replace(SPACE, " ").encode()
        for byte, i in enumerate(byte_ids):
            tokens[i] = bytes([byte])
        self.tokens = Ragged(tokens)

    @staticmethod
    @lru_cache(maxsize=2)
    def from_file(path: str) -> PieceCoder:
        """The coder of a model file; the model must fall back to bytes and leave characters as they are."""
        model = SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        byte_ids = [i for i in numbers if model.is_byte(i)]
        if len(byte_ids) != 256 or model.normalize(" ﬁ  ") != f"{SPACE * 2}ﬁ{SPACE * 2}":
            raise ValueError(f"{path} changes characters or has no pieces for bytes")
        ids = {model.id_to_piece(i): i for i in numbers
               if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        return PieceCoder({piece: model.get_score(i) for piece, i in ids.items()}, ids, byte_ids, len(numbers))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each text has; NULL and empty texts have none."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        # Where white space is longer than one space, it may form pieces of its own.
        wide = pc.or_(pc.starts_with(texts, " "), pc.match_substring(texts, "  "))
        numbers, counts, words = split_words(pc.if_else(wide, "", texts))
        rows = np.flatnonzero(wide.to_numpy(zero_copy_only=False))
        starts = np.cumsum(counts) - counts
        numbers[starts[pc.equal(texts, "").to_numpy(zero_copy_only=False)]] = len(words)
        numbers[starts[rows]] = len(words) + 1 + np.arange(len(rows))
        whole = [WORD.findall(SPACE + text.as_py().replace(" ", SPACE)) for text in texts.take(pa.array(rows))]
        known = self._learn([SPACE + word for word in words], set().union(*whole))
        table = Ragged([*(known[SPACE + word] for word in words), b"",
                        *(b"".join(map(known.__getitem__, parts)) for parts in whole)], np.int32)
        return table.join(numbers), sums_by_text(table.lengths[numbers], counts)

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of one text's ids, without the space that encoding puts in front."""
        return self.tokens.join(ids)[1:].tobytes()

    def forget(self) -> None:
        """Free the memory for words that were met before."""
        self._known = {}

    def _learn(self, *groups: Iterable[str]) -> dict[str, bytes]:
        """The ids of at least the given words; short ones are remembered for the next batch."""
        if len(self._known) > REMEMBERED:
            self._known = {}
        if len(self._pairs) > REMEMBERED_PAIRS:
            self._pairs, self._apart = NO_PAIRS
        new = list({word for group in groups for word in group if word not in self._known})
        long = {word: self._encode_long(word) for word in new if len(word) > REMEMBERED_CHARS}
        new = [word for word in new if len(word) <= REMEMBERED_CHARS]
        self._known.update(zip(new, self._encode_words(new), strict=True))
        return self._known | long if long else self._known

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Walk through all words at once, in each step one piece onwards, one piece back or to a shorter piece."""
        ends = np.cumsum([len(word) for word in words], dtype=np.int64)
        start, stop = np.append(0, ends[:-1])[:len(ends)], ends
        longest = self._longest_pieces("".join(words), start, stop)
        chosen = np.full(len(longest), -1)  # the piece that ends with each character
        failed = np.zeros(len(longest), bool)
        at, before, piece = start, np.full(len(words), -1), longest[start]
        while len(at):
            end = at + self._lengths[piece]
            fits = ~failed[end - 1]
            fits[fits] = self._stay_apart(before[fits], piece[fits])
            chosen[end[fits] - 1] = piece[fits]
            shorter = self._shorter[piece]
            back = np.flatnonzero(~fits & (shorter < 0))
            before, at = np.where(fits, piece, before), np.where(fits, end, at)
            piece = np.where(fits, longest[np.minimum(at, len(longest) - 1)], shorter)
            if len(back):
                last = at[back] - 1
                piece[back], chosen[last], failed[last] = chosen[last], -1, True
                at[back] -= self._lengths[piece[back]]
                before[back] = np.where(at[back] > start[back], chosen[at[back] - 1], -1)
            left = at < stop
            if not left.all():
                at, before, piece, start, stop = (x[left] for x in (at, before, piece, start, stop))
        ends = np.append(0, np.cumsum(chosen >= 0))[np.append(0, ends)]
        return self._with_bytes(chosen[chosen >= 0], ends)

    def _encode_long(self, word: str) -> bytes:
        """The same walk through one long word."""
        starts = np.arange(0, len(word), REMEMBERED_CHARS)
        # A piece may go on into the next part, which puts its own longest pieces right as it is read later.
        longest = self._longest_pieces(word, starts, np.minimum(starts + REMEMBERED_CHARS + self._lengths.max(), len(word))).tolist()
        apart = lru_cache(REMEMBERED_PAIRS)(self._merge_apart)
        chosen, failed, before, at, piece = [], bytearray(len(word) + 1), -1, 0, longest[0]
        while at < len(word):
            end = at + int(self._lengths[piece])
            if not failed[end] and apart(before, piece):
                chosen.append(piece)
                before, at = piece, end
                piece = longest[at] if at < len(word) else -1
            elif self._shorter[piece] >= 0:
                piece = int(self._shorter[piece])
            else:
                failed[at] = True
                piece = chosen.pop()
                at -= int(self._lengths[piece])
                before = chosen[-1] if chosen else -1
        return self._with_bytes(np.array(chosen), np.array([0, len(chosen)]))[0]

    def _longest_pieces(self, text: str, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        longest = self._longest.find(codes, starts, stops)
        return np.where(longest < 0, self._characters[codes], longest)

    def _with_bytes(self, pieces: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The ids of each word, with bytes for the characters that are no piece."""
        other = pieces >= self._size
        codes = pieces[other] - self._size
        sizes = np.ones(len(pieces), np.int64)
        sizes[other] += (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        ids = np.repeat(pieces, sizes).astype(np.int32)
        ids[np.repeat(other, sizes)] = self._byte_ids[np.frombuffer("".join(map(chr, codes)).encode(), np.uint8)]
        data, ends = ids.tobytes(), (np.append(0, np.cumsum(sizes))[ends] * 4).tolist()
        return [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether pieces remain the same when the text of both is merged anew; ``left`` is -1 at the start."""
        pairs = (left + 1) << 32 | right
        at = np.searchsorted(self._pairs, pairs)
        new = self._pairs[at] != pairs
        if new.any():
            missing = np.unique(pairs[new])
            apart = [self._merge_apart((pair >> 32) - 1, pair & 0xFFFFFFFF) for pair in missing.tolist()]
            places = np.searchsorted(self._pairs, missing)
            self._pairs, self._apart = np.insert(self._pairs, places, missing), np.insert(self._apart, places, apart)
            at = np.searchsorted(self._pairs, pairs)
        return self._apart[at]

    def _merge_apart(self, left: int, right: int) -> bool:
        texts = [self._texts.get(i) or chr(i - self._size) for i in (left, right) if i >= 0]
        return self._merge("".join(texts)) == texts

    def _merge(self, text: str) -> list[str]:
        """Merge the characters of a short text: always the best-scored pair, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self._scores.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts


def encode_batches(batches: Iterable[pa.RecordBatch], model_path: str, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Each batch with its text column replaced by the list column ``piece_ids``."""
    coder = PieceCoder.from_file(model_path)
    for batch in portions(batches, text):
        kept = [n for n in batch.schema.names if n not in (text, "piece_ids")]
        yield pa.RecordBatch.from_arrays(
            [*(batch[n] for n in kept), list_array(*coder.encode(batch[text]))], [*kept, "piece_ids"])


def encode(documents: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``documents`` with ``piece_ids`` in place of the text; NULL and empty texts have no ids.

    A column that is already named ``piece_ids`` is replaced; rows that occur several times stay as they are.
    """
    kept = documents.drop("piece_ids")
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != text]
    return map_batches(kept, lambda batches: encode_batches(batches, model_path, text),
                       ", ".join([*schema, "piece_ids array<int>"]))


def _digests(batches: Iterable[pa.RecordBatch], model_path: str) -> Iterator[pa.RecordBatch]:
    coder = PieceCoder.from_file(model_path)
    decimal = Ragged([b"%d," % i for i in range(len(coder.tokens.lengths))])
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for batch in encode_batches(batches, model_path):
        rows = []
        for ids in batch["piece_ids"]:
            own = ids.values.to_numpy()
            rows.append((len(own), digest(decimal.join(own)[:-1].tobytes()), digest(coder.decode(own))))
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
             pa.array(columns[2], pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def round_trip_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document the number of piece ids and digests of the ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return map_batches(documents, lambda batches: _digests(batches, path),
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
