"""Byte-pair encoding by rank-synchronous merging of ragged arrays.

All pre-tokens of a slice lie end to end in one array of symbols. In each round, every pre-token
finds its pair of lowest rank and all of them merge at once; those without a pair leave the array.
The result equals that of the `tokenizers` library, which only normalises and pre-tokenises here.
"""

from __future__ import annotations

import json
import os
import re
import string
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from trailerlake.llm.batches import get_bytes_and_offsets, to_binary_array
from trailerlake.llm.characters import SPACE, CharacterTable

# Words repeat more within larger slices.
TOKENIZER_SLICE_BYTES = 2**21
_REMEMBERED_BYTES = 128 * 2**20
_BYTES_PER_ENTRY = 150
_NO_PAIR = np.iinfo(np.int32).max

# The first bytes of all white-space characters in UTF-8.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_ENDS_WORD = np.isin(np.arange(256), list(b'\n!"#$%&)*,.:;?'))
# A text with every kind of cut, on which a tokenizer file has to agree with its library.
_PROBE_TEXT = "It's a  test.\nOf cuts,\n\nlines \n and (words)?! No.1 x:y, 2024\u00a0\u00c9t\u00e9\n"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in `folder`, or else in the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files."
        )
    return os.path.join(folder, name)


class MergeTable:
    """The merges of a vocabulary as rows of (left, right, merged) ids, in the order of rank."""

    def __init__(self, merges: np.ndarray) -> None:
        left, right, self._merged = merges.astype(np.int32).reshape(-1, 3).T
        self._pairs = pd.Index(left.astype(np.int64) << 32 | right)

    def apply(
        self, symbols: np.ndarray, word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge symbols within their ascending word numbers; return the survivors and theirs."""
        finished = [(symbols[:0], word[:0])]
        ranks = self._ranks(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(starts, append=len(word))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            stays = lowest != _NO_PAIR
            finished.append((symbols[~stays], word[~stays]))

            at = _drop_overlapping_pairs(np.flatnonzero((ranks == lowest) & stays))
            symbols[at] = self._merged[ranks[at]]
            stays[at + 1] = False
            ranks[at] = ranks[at - 1] = -1
            symbols = symbols[stays]
            word = word[stays]
            ranks = ranks[stays]
            changed = np.flatnonzero(ranks < 0)
            ranks[changed] = self._ranks(symbols, word, changed)

        symbols, word = (np.concatenate(part) for part in zip(*finished))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _ranks(
        self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray
    ) -> np.ndarray:
        after = np.minimum(at + 1, len(symbols) - 1)
        ranks = self._pairs.get_indexer(
            symbols[at].astype(np.int64) << 32 | symbols[after]
        )
        is_pair = (ranks >= 0) & (after > at) & (word[at] == word[after])
        return np.where(is_pair, ranks, _NO_PAIR).astype(np.int32)


def _drop_overlapping_pairs(at: np.ndarray) -> np.ndarray:
    """Of pairs at consecutive positions, as in "aaaa", the first, the third and so on."""
    run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
    return at[(at - run_start) % 2 == 0]


class Vocabulary:
    """What tasks need of a byte-level BPE file in the JSON format of `tokenizers`.

    Texts are cut into words before they are pre-tokenised. A file whose pre-tokens run across such
    cuts is refused.
    """

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model, added = spec["model"], spec["added_tokens"]
        options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
            or any(model.get(option) for option in options)
            or any(token[flag] for token in added for flag in flags)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
        )
        self.inner = {token: ids[token] for token in ids if len(token) == 1}
        self.final = {token: ids[token + suffix] for token in self.inner}
        self.special = {token["content"]: token["id"] for token in added}
        self.size = max([*ids.values(), *self.special.values()]) + 1
        without_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self.splitting = json.dumps(spec | without_model)

        expected = (
            Tokenizer.from_file(path).encode(_PROBE_TEXT, add_special_tokens=False).ids
        )
        if ArrayTokenizer(self).encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected:
            raise ValueError(f"The pre-tokens of {path} run across word boundaries.")


class ArrayTokenizer:
    """Encodes slices of texts. Each different word is merged once and remembered for a while."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        splitting = Tokenizer.from_str(vocabulary.splitting)
        self._normalize = (
            splitting.normalizer.normalize_str if splitting.normalizer else str
        )
        self._split = splitting.pre_tokenizer.pre_tokenize_str
        self._before_word = self._split(self._normalize(" a"))[-1][0].removesuffix("a")
        self._merges = MergeTable(vocabulary.merges)
        self._inner = CharacterTable(vocabulary.inner.__getitem__)
        self._final = CharacterTable(vocabulary.final.__getitem__)
        self._special = vocabulary.special
        longest_first = sorted(self._special, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts end to end, and the offsets that separate the texts."""
        data, bounds = get_bytes_and_offsets(texts)
        cuts = _find_word_boundaries(data, bounds)
        words = to_binary_array(data, cuts).dictionary_encode()
        encoded = pa.array(
            self._recall(words.dictionary.to_pylist()), pa.large_binary()
        )
        ids, word_bounds = get_bytes_and_offsets(encoded.take(words.indices))
        return ids.view(np.int32), word_bounds[np.searchsorted(cuts, bounds)] // 4

    def _recall(self, words: list[bytes]) -> list[bytes]:
        if self._known_bytes > _REMEMBERED_BYTES:
            self._known, self._known_bytes = {}, 0
        if new := [word for word in words if word not in self._known]:
            encoded = self._encode_words(new)
            self._known.update(zip(new, encoded.to_pylist()))
            self._known_bytes += (
                sum(map(len, new)) + encoded.nbytes + _BYTES_PER_ENTRY * len(new)
            )
        return [self._known[word] for word in words]

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        """The ids of each stretch between two cuts, which may hold any number of pre-tokens."""
        pre_tokens, counts, special = [], [0], {}
        for word in words:
            if word[0] == SPACE and word[1:].isalpha() and word.islower():
                pre_tokens.append(self._before_word + word[1:].decode())
            else:
                for part in self._specials.split(word.decode()):
                    if part in self._special:
                        special[len(pre_tokens)] = self._special[part]
                        pre_tokens.append("?")
                    else:
                        pre_tokens += [
                            token for token, _ in self._split(self._normalize(part))
                        ]
            counts.append(len(pre_tokens))

        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        letters = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<i4")
        last = np.cumsum(lengths) - 1
        symbols = self._inner(letters)
        symbols[last] = self._final(letters[last])
        symbols[last[list(special)]] = list(special.values())

        owner = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        symbols, owner = self._merges.apply(symbols, owner)
        return to_binary_array(symbols, np.searchsorted(owner, counts))


def _find_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The text bounds, and the places in UTF-8 bytes where a pre-token is sure to start."""
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[bounds] = True
    at = np.flatnonzero(data[:-1] < ord("A"))
    before_word = at[~_MAY_START_SPACE[data[at + 1]] & ~is_cut[at + 1]]
    line_breaks = before_word[data[before_word] == ord("\n")]
    is_cut[before_word[data[before_word] == SPACE]] = True
    is_cut[line_breaks] = is_cut[line_breaks + 1] = True
    is_cut[at[_ENDS_WORD[data[at]] & _IS_LETTER[data[at - 1]]]] = True
    return np.flatnonzero(is_cut)
