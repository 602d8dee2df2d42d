"""Token ids of whole texts under a public tokenizer file.

The tokenizer drops white space and ends a token run at each change between
letters, digits and punctuation, so the ids of a text are those of its parts in
order.  Each task encodes every distinct part once and reads the rest from its
cache.
"""

from __future__ import annotations

import os

import numpy as np

from scholarflow.llm.bytetext import SPACE, Words

_LETTER, _DIGIT, _MARK, _OTHER = 1, 2, 3, 4
_KIND = np.full(256, _MARK, np.uint8)
_KIND[128:] = _OTHER
_KIND[48:58] = _DIGIT
_KIND[65:91] = _LETTER
_KIND[97:123] = _LETTER
_KIND[SPACE] = 0
#: The file's special tokens open with "<"; contractions hold an apostrophe.
_WHOLE = np.zeros(256, bool)
_WHOLE[[ord("<"), ord("'")]] = True


def part_breaks(data: np.ndarray) -> np.ndarray:
    """Where a word may be cut without changing its ids: places between ASCII
    letters, digits and punctuation, but in no word with "<" or an apostrophe."""
    kind = _KIND[data]
    cut = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0) & (kind[1:] < _OTHER) & (kind[:-1] < _OTHER)) + 1
    whole = np.flatnonzero(_WHOLE[data])
    if len(whole) and len(cut):
        blanks = np.flatnonzero(kind == 0)
        word_of = np.searchsorted(blanks, cut)
        cut = cut[~np.isin(word_of, np.searchsorted(blanks, whole))]
    return cut


class CachedEncoder:
    """Encodes slices of texts, keeping the ids of parts already seen.

    ``max_parts`` bounds the cache; when it is full it starts anew, which
    costs time but changes no id.
    """

    def __init__(self, tokenizer_path: str, max_parts: int = 1_500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.max_parts = max_parts
        vocabulary = self.tokenizer.get_vocab()
        self.ends_part = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_part[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._clear()

    def _clear(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.at = np.zeros(1 << 16, np.int64)  # where each part's ids begin; the next entry ends them

    def _append(self, ids: np.ndarray, lengths: np.ndarray, hashes: list[int]) -> None:
        n = len(self.known)
        used = int(self.at[n])
        while len(self.ids) < used + len(ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while len(self.at) < n + len(lengths) + 1:
            self.at = np.concatenate([self.at, np.zeros_like(self.at)])
        self.ids[used : used + len(ids)] = ids
        self.at[n + 1 : n + 1 + len(lengths)] = used + np.cumsum(lengths)
        self.known.update(zip(hashes, range(n, n + len(hashes))))

    def _learn(self, parts: list[str], hashes: list[int]) -> None:
        # A part of letters alone is one run, whose end its last id shows; many
        # such parts go through the tokenizer together.
        runs = [i for i, p in enumerate(parts) if p.isalpha() and p.lower().isalpha()]
        joined = [" ".join([parts[i] for i in runs[k : k + 64]]) for k in range(0, len(runs), 64)]
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.fromiter((i for e in encoded for i in e), np.uint32)
        ends = np.flatnonzero(self.ends_part[ids]) + 1
        if len(ends) == len(runs):
            self._append(ids, np.diff(ends, prepend=0), [hashes[i] for i in runs])
            alone = sorted(set(range(len(parts))) - set(runs))
        else:
            alone = list(range(len(parts)))
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast([parts[i] for i in alone], add_special_tokens=False)]
        self._append(np.fromiter((i for e in encoded for i in e), np.uint32), np.array([len(e) for e in encoded], np.int64), [hashes[i] for i in alone])

    def encode(self, data: np.ndarray, docs: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a slice of texts, each text followed by ``end_id``, and the
        texts' offsets in them."""
        words = Words(data, docs, part_breaks(data))
        hashes, first, part_of = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > self.max_parts:
            self._clear()
        keys = hashes.tolist()
        new = [k for k, h in enumerate(keys) if h not in self.known]
        if new:
            raw, places = words.data.tobytes(), first[new]
            spans = zip(words.starts[places].tolist(), words.ends[places].tolist())
            self._learn([raw[s:e].decode("utf-8", "replace") for s, e in spans], [keys[k] for k in new])
        known = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[part_of]
        starts, lengths = self.at[known], self.at[known + 1] - self.at[known]
        total = np.zeros(len(known) + 1, np.int64)
        np.cumsum(lengths, out=total[1:])
        ids = self.ids[np.repeat(starts - total[:-1], lengths) + np.arange(total[-1])]
        offsets = total[words.offsets]
        ids = np.insert(ids, offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))


_encoders: dict[str, CachedEncoder] = {}


def encoder(tokenizer_path: str) -> CachedEncoder:
    """This process's encoder for a file; it outlives a task, and so its cache."""
    if tokenizer_path not in _encoders:
        _encoders[tokenizer_path] = CachedEncoder(tokenizer_path)
    return _encoders[tokenizer_path]
