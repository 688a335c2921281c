"""Token ids of whole texts with a tokenizer file of the `tokenizers` library."""

from __future__ import annotations

import string
from functools import lru_cache
from itertools import islice
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Distinct words whose ids a worker remembers, about.
KNOWN_WORDS = 400_000
_WORD_END = "</w>"


def _joined(ids: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`ids` holds the ids of some strings, one after the other; `sizes` says how
    many each has. The same for the `chosen` strings."""
    size = sizes[chosen]
    ends = np.cumsum(size)
    at = np.repeat((np.cumsum(sizes) - sizes)[chosen] - ends + size, size)
    at += np.arange(len(at))
    return ids[at], size


class TextEncoder:
    """Ids of texts, the same as one call of the tokenizer on each text gives.

    A tokenizer that splits at white space gives a text the ids of its words in
    order, so each distinct word is encoded once. Most words are letters, with
    punctuation behind them at times, and are encoded as these two parts; where
    the file marks the last id of a word of letters, many are encoded in one
    call and cut apart at the marks. Whether the file behaves so is tried out
    first; if not, texts or words are encoded one by one.
    """

    def __init__(self, path: str):
        self.path = path
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}
        self.by_word = self._ids("a, b") == self._ids("a,") + self._ids("b")
        self.by_letters = self._ids("ab.,") == self._ids("ab") + self._ids(".,")
        self.by_lower_case = self._ids("Ab ÉA Ab") == self._ids("ab Éa ab")
        self.ends = np.zeros(max(self.tokenizer.get_vocab().values(), default=0) + 1, bool)
        self.ends[[i for w, i in self.tokenizer.get_vocab().items() if w.endswith(_WORD_END)]] = True

    def __reduce__(self):
        return shared_encoder, (self.path,)

    def _ids(self, text: str) -> bytes:
        found = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(found, "<u4").tobytes()

    def _letters(self, new: list[str]) -> dict[str, bytes]:
        """Ids of words that are letters only."""
        joined = self.tokenizer.encode_batch_fast([" ".join(new)], add_special_tokens=False)
        ids = np.array(joined[0].ids, "<u4")
        ends = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
        if len(ends) != len(new):  # a letter that is normalised to more than letters
            return {w: self._ids(w) for w in new}
        raw = ids.tobytes()
        return {w: raw[a:b] for w, a, b in zip(new, [0, *ends], ends)}

    def _parts(self, words: pa.LargeStringArray) -> pa.LargeStringArray:
        """Two strings for each word, whose ids together are those of the word: its
        letters and the punctuation behind them, or the word and an empty string."""
        cores = pc.ascii_rtrim(words, characters=string.punctuation)
        whole = pc.binary_length(words).to_numpy()
        letters = pc.and_not(pc.utf8_is_alpha(cores), pc.match_substring_regex(cores, _marked_letters()))
        letters = letters.to_numpy(zero_copy_only=False) & self.by_letters
        lengths = np.stack([np.where(letters, pc.binary_length(cores).to_numpy(), whole), whole], 1)
        lengths[:, 1] -= lengths[:, 0]
        cuts = pa.py_buffer(np.r_[0, np.cumsum(lengths)])
        # The words lie one after the other in a single buffer, so new limits cut them.
        text = pa.concat_arrays([words.slice(0, 0), words]).buffers()[2]
        parts = pa.LargeStringArray.from_buffers(2 * len(words), cuts, text)
        if not self.by_lower_case:
            return parts
        return pc.if_else(pa.array(np.repeat(letters, 2)), pc.ascii_lower(parts), parts)

    def _found(self, parts: list[str]) -> list[bytes]:
        """Ids of distinct strings, of which new ones are remembered."""
        found = list(map(self.known.get, parts))
        new = [k for k, own in enumerate(found) if own is None]
        letters = [parts[k] for k in new if parts[k].isalpha()]
        if len(self.known) > KNOWN_WORDS:
            # Frequent words were met first.
            self.known = dict(islice(self.known.items(), KNOWN_WORDS * 3 // 4))
        if letters:
            self.known.update(self._letters(letters))
        for k in new:
            if parts[k] not in self.known:
                self.known[parts[k]] = self._ids(parts[k])
            found[k] = self.known[parts[k]]
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for
        a null or empty text."""
        if not self.by_word:
            return [self._ids(t or "") for t in texts]
        split = pc.ascii_split_whitespace(pa.array([t or "" for t in texts], pa.large_string()))
        words = split.flatten().dictionary_encode()
        parts = self._parts(words.dictionary).dictionary_encode()
        found = self._found(parts.dictionary.to_pandas().tolist())
        # From the ids of distinct parts to those of distinct words, then of all words.
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, size = _joined(np.frombuffer(b"".join(found), "<u4"), sizes, parts.indices.to_numpy())
        ids, size = _joined(ids, size.reshape(-1, 2).sum(1), words.indices.to_numpy())
        raw = ids.tobytes()
        bounds = (4 * np.r_[0, np.cumsum(size)][split.offsets.to_numpy()]).tolist()
        return [raw[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=1)
def _marked_letters() -> str:
    """A pattern for letters that are normalised to a letter and a mark: the mark is
    encoded together with punctuation behind it."""
    letters = filter(str.isalpha, map(chr, range(0x80, 0x20000)))
    return "[" + "".join(c for c in letters if not normalize("NFC", c).lower().isalpha()) + "]"


@lru_cache(maxsize=2)
def shared_encoder(path: str) -> TextEncoder:
    """One encoder per process: the tasks that a Python worker runs one after
    the other load the file once and share the known words."""
    return TextEncoder(path)
