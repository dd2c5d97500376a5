"""Vocabulary of a SentencePiece model whose pieces come from pair merges.

Such a model joins neighbouring pieces in the order of their scores. Its result
can be found without replaying the merges: every prefix of a text has exactly
one last piece, and two neighbours are right if no merge across their border
would have come first. ``fits`` decides that for many pairs at once.
"""

from __future__ import annotations

import re

import numpy as np
import sentencepiece

FILTER_BITS = 1 << 22
NONE = -1    # no piece
START = -2   # the border before a word
OTHER = -3   # a character outside the vocabulary, written as bytes
WORD = re.compile(r" +[^ ]*")  # pieces never hold a space after another character


def words_of(text: str) -> list[str]:
    """The parts of a text that are encoded independently of each other."""
    return WORD.findall(" " + text.replace("▁", " ")) if text else []


class Pieces:
    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        if any(re.search("[^▁]▁", names[i]) for i in plain):
            raise ValueError("pieces that hold a space after another character are not supported")
        self.texts = [b""] * size
        ids = {names[i].replace("▁", " "): i for i in plain}
        for text, i in ids.items():
            self.texts[i] = text.encode()
        for b, i in enumerate(self.byte_ids):
            self.texts[i] = bytes([b])
        self.joined = np.frombuffer(b"".join(self.texts), np.uint8)
        self.sizes = np.array([len(text) for text in self.texts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        order = np.empty(size, np.int64)
        order[np.argsort([-model.get_score(i) for i in range(size)], kind="stable")] = np.arange(size)

        # How the model itself builds each piece: its two parts, and when.
        self.left, self.right, self.time = (np.full(size, NONE, np.int64) for _ in range(3))
        usable = []
        for text, i in ids.items():
            parts = [ids.get(c, NONE) for c in text]
            while len(parts) > 1:
                joined = [(order[k], at) for at in range(len(parts) - 1)
                          if (k := ids.get("".join(self.texts[p].decode() for p in parts[at:at + 2]), NONE)) != NONE
                          and NONE not in parts[at:at + 2]]
                if not joined:
                    break
                at = min(joined)[1]
                last = parts[at:at + 2]
                parts[at:at + 2] = [ids["".join(self.texts[p].decode() for p in last)]]
            if parts == [i]:
                usable.append(i)
                if len(text) > 1:
                    (self.left[i], self.right[i]), self.time[i] = last, order[i]
        self.usable = np.array(usable)

        pairs = sorted((ids[text[:at]] * size + ids[text[at:]], order[i]) for text, i in ids.items()
                       for at in range(1, len(text)) if text[:at] in ids and text[at:] in ids)
        self.size = size
        self.pairs, self.pair_time = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        self.maybe = np.zeros(FILTER_BITS, bool)
        self.maybe[self.pairs * 0x9E3779B1 % FILTER_BITS] = True

    def _merge_time(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * self.size + b
        found = np.full(len(key), np.iinfo(np.int64).max)
        at = np.flatnonzero(self.maybe[key * 0x9E3779B1 % FILTER_BITS])
        place = np.minimum(np.searchsorted(self.pairs, key[at]), len(self.pairs) - 1)
        true = self.pairs[place] == key[at]
        found[at[true]] = self.pair_time[place[true]]
        return found

    def fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether piece ``b`` can follow piece ``a`` (or a word's start).

        Looks back in time from the finished pieces to single characters: of
        the two neighbours at the border, the one built later is replaced by
        its part at the border. A merge across the border forbids the pair if
        it comes before both neighbours' own next merges; of equal merges, the
        left one comes first.
        """
        good = np.ones(len(a), bool)
        at = np.flatnonzero((a >= 0) & (b >= 0))
        a, b = a[at].astype(np.int64), b[at].astype(np.int64)
        next_a, next_b = (np.full(len(at), np.iinfo(np.int64).max - 1) for _ in range(2))
        while len(at):
            across = self._merge_time(a, b)
            wrong = (across < next_a) & (across <= next_b)
            good[at[wrong]] = False
            time_a, time_b = self.time[a], self.time[b]
            more = ~wrong & ((time_a >= 0) | (time_b >= 0))
            back_a = time_a > time_b
            next_a, next_b = np.where(back_a, time_a, next_a)[more], np.where(back_a, next_b, time_b)[more]
            a, b, at = np.where(back_a, self.right[a], a)[more], np.where(back_a, b, self.left[b])[more], at[more]
        return good

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts before it."""
        sizes = self.sizes[ids]
        place = np.arange(sizes.sum()) + np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes)
        return self.joined[place].tobytes().decode(errors="replace")[1:]
