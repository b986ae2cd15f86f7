"""Array helpers that run inside tasks: words, their hashes and their token ids.

Texts arrive as UTF-8 bytes.  ``bytes.split()`` cuts at ASCII white space, so
a word is a longest run of other characters.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from tokenizers import Tokenizer

#: Entries after which a word cache starts again; bounds its memory.
CACHE_WORDS = 1_000_000
#: Visible ASCII and Latin letters, without the apostrophe of contractions and the
#: ``<`` of special tokens: such words are encoded in runs of letters and of others.
_PLAIN = re.compile("[!-&(-;=-~À-ÖØ-öø-ÿ]+").fullmatch
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
_RUNS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+|[^A-Za-zÀ-ÖØ-öø-ÿ]+").findall

#: Odd 64-bit multipliers of the rolling hash and of the final mixing.
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


def slices(batch: pa.RecordBatch, texts: int, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in runs of rows with about ``limit`` bytes of text each, so that
    memory follows the longest text and not the number of rows."""
    sizes = np.cumsum([0, *pc.fill_null(pc.binary_length(batch.column(texts)), 0).to_numpy(zero_copy_only=False)])
    cuts = np.flatnonzero(np.diff(sizes[:-1] // limit)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, the same in every process."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, block, size = np.zeros(n, np.uint64), 0, values, 1
    while True:
        power = np.uint64(pow(int(BASE), size, 2**64))
        if width & size:
            out = out * power + block[done:done + n]
            done += size
        if done == width:
            return mix(out)
        block = block[:-size] * power + block[size:]
        size *= 2


class TextTokenizer:
    """Token ids of whole texts by a vocabulary file of the tokenizers library.

    The vocabulary must be a BPE model that splits at white space and drops
    it, and splits between letters and other ASCII characters, as word-level
    BPE files do.  Then a text's ids are its words' ids in a row, and a word or
    part of a word that was met before needs no second encoding.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        # How the vocabulary spells each Latin letter, once normalised.
        spell, normal = self._tokenizer.pre_tokenizer.pre_tokenize_str, self._tokenizer.normalizer.normalize_str
        self._letters = {ord(x): spell(normal(x))[0][0] for x in map(chr, range(256)) if _LETTERS(x)}
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _ids_of_parts(self, parts: Iterable[str]) -> dict[str, bytes]:
        """The ids of parts of words, as bytes.  Runs of letters go to the model
        itself, which spares them the far slower normalising and splitting."""
        tokenize, found, others = self._tokenizer.model.tokenize, {}, []
        for part in parts:
            if _LETTERS(part):
                found[part] = array("I", [t.id for t in tokenize(part.translate(self._letters))]).tobytes()
            else:
                others.append(part)
        for part, encoded in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            found[part] = array("I", encoded.ids).tobytes()
        return found

    def _learn(self, fresh: pa.Array) -> None:
        """Put new words together from their parts."""
        words = [w.decode("utf-8", "replace") for w in fresh.cast(pa.binary()).to_numpy(zero_copy_only=False)]
        cut = [_RUNS(w) if _PLAIN(w) else [w] for w in words]
        known = self._ids_of_parts(set(chain.from_iterable(cut)))
        ids = [known[parts[0]] if len(parts) == 1 else b"".join([known[x] for x in parts]) for parts in cut]
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) // 4
        self._starts = np.concatenate([self._starts, self._starts[-1] + ends])
        self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(ids), np.uint32)])
        self._words = pa.concat_arrays([self._words, fresh])

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where each word stands among the known ones; new words are learned."""
        if len(self._words) > CACHE_WORDS:
            self._forget()
        at = pc.index_in(words, value_set=self._words)
        if at.null_count:
            new, before = at.is_null(), len(self._words)
            unknown = words.filter(new)
            fresh = unknown.unique()
            self._learn(fresh)
            at = pc.fill_null(at, 0).to_numpy().copy()
            at[new.to_numpy(zero_copy_only=False)] = pc.index_in(unknown, value_set=fresh).to_numpy() + before
            return at
        return at.to_numpy()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, UTF-8 in a binary array, in one array, each
        text followed by ``end_id``, and the position where each text's ids
        end.  A null text is an empty one."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, b"").cast(pa.string(), safe=False))
        at = self._places(words.flatten())
        starts, sizes = self._starts[at], self._starts[at + 1] - self._starts[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        offsets = words.offsets.to_numpy()
        of_texts = ends[offsets[1:] - offsets[0]]
        return np.insert(ids, of_texts, end_id), of_texts + np.arange(1, len(texts) + 1)


@lru_cache(maxsize=1)
def text_tokenizer(path: str) -> TextTokenizer:
    """The tokenizer of this process, which keeps the words it met in earlier tasks."""
    return TextTokenizer(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
