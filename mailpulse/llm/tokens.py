"""Token ids of whole texts, as bytes, with every word encoded once per worker.

A byte-level BPE never merges across its pre-tokens, so the ids of a text are
the ids of its words in a row. Corpora repeat words far more often than they
invent them: ``TokenBytes`` maps each word to its encoded ids and asks the
tokenizers library only for words it has not seen. The result equals encoding
the text in one piece, about twice as fast. ``KnownWords`` does the same for
many texts at once and keeps its words in Arrow arrays, which is faster still.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

# How the byte-level pre-tokenizer of this family of vocabularies splits text.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A space with white space on both sides: there a plain split at spaces could part a run that is one token.
SPACE_IN_RUN = re.compile(r"\s (?:\s|$)")
WORD_START = re.compile(r" (?=\S)")
# The same run for Arrow's regular expressions, whose \s knows ASCII only; this finds all such runs and a few others.
RUN_OR_SIMILAR = r"[\s\pZ\pC] (?:[\s\pZ\pC]|$)"
# Words whose tokens could change, or not be told apart, between other words with single spaces.
NOT_JOINABLE = r"^$|^[\s\pZ\pC]|[\s\pZ\pC]$| "

ID_TYPE = np.dtype("<u4")
# How many new words go to the tokenizers library at once.
JOINED_WORDS = 10_000


def byte_level_spec(text: str) -> dict:
    """The settings of a tokenizer file, if it is a byte-level BPE without normalizer and prefix space."""
    spec = json.loads(text)
    splitter = spec.get("pre_tokenizer") or {}
    if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or spec.get("normalizer"):
        raise ValueError("expected a byte-level BPE without normalizer and prefix space")
    return spec


class AddedTokens:
    """The tokens that a tokenizer takes out of a text before it splits the rest, such as an end-of-text mark."""

    def __init__(self, spec: dict):
        tokens = spec.get("added_tokens") or []
        if any(t[flag] for t in tokens for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that take in what stands beside them are not supported")
        self.ids = {t["content"]: t["id"] for t in tokens}
        longest_first = sorted(self.ids, key=len, reverse=True)
        self._any = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if tokens else None

    def within(self, text: str) -> bool:
        return bool(self._any and self._any.search(text))

    def split(self, text: str) -> list[str]:
        """Plain text and added tokens in turn, plain text first and last."""
        return self._any.split(text) if self._any else [text]


def spaced_words(text: str) -> list[str]:
    """The text parted at single spaces so that no pre-token is cut; all but the first part had a space before them."""
    return WORD_START.split(text) if SPACE_IN_RUN.search(text) else text.split(" ")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_characters() -> dict[int, int]:
    """For every byte of UTF-8, the character that stands for it in a byte-level vocabulary."""
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    samples = [*range(0x800), *range(0x800, 0xD800, 64), *range(0xE000, 0x10000, 64), *range(0x10000, 0x110000, 0x10000)]
    table: dict[int, int] = {}
    for code in samples:
        char = chr(code)
        table.update(zip(char.encode(), map(ord, byte_level.pre_tokenize_str(char)[0][0])))
    return table


class TokenBytes(dict):
    """Maps a word to the ids of a space and that word, as little-endian 32-bit bytes.

    At most ``limit`` words are kept; a full table is emptied and fills again
    with the words then in use, so its memory is bounded whatever the corpus.
    """

    def __init__(self, path: str, limit: int):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            text = f.read()
        self.added = AddedTokens(byte_level_spec(text))
        self.tokenizer = Tokenizer.from_str(text)
        self._bpe = self.tokenizer.model.tokenize
        self._bytes = _byte_characters()
        self._limit = limit
        self._pieces: dict[str, bytes] = {}

    def _ids(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            mapped = piece.replace(" ", chr(self._bytes[32]))
        else:
            mapped = piece.encode().decode("latin-1").translate(self._bytes)
        return np.array([token.id for token in self._bpe(mapped)], ID_TYPE).tobytes()

    def _piece(self, piece: str) -> bytes:
        ids = self._ids(piece)
        if len(self._pieces) >= self._limit // 4:
            self._pieces.clear()
        self._pieces[piece] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        known = self._pieces
        return b"".join([known.get(p) or self._piece(p) for p in PRE_TOKEN.findall(text)])

    def __missing__(self, word: str) -> bytes:
        # letters after a space are one pre-token
        ids = self._ids(" " + word) if word.isascii() and word.isalpha() else self._encode(" " + word)
        if len(self) >= self._limit:
            self.clear()
        self[word] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        words = spaced_words(text)
        first = self._encode(words[0])
        return first + b"".join(map(self.__getitem__, words[1:]))

    def encode(self, text: str | None) -> bytes:
        """All ids of the whole text; nothing for a NULL or empty one. An added token in the text gets its own id."""
        parts = self.added.split(text or "")
        ids = [self._plain(part) if part else b"" for part in parts]
        ids[1::2] = [self.added.ids[token].to_bytes(4, "little") for token in parts[1::2]]
        return b"".join(ids)


class KnownWords:
    """Encodes many texts at once; all words that are new in them go to the tokenizers library together.

    When more than ``limit`` words are known, only those of the latest texts are kept.
    """

    def __init__(self, path: str, limit: int):
        self._single = TokenBytes(path, limit // 10)
        self._added = self._single.added
        # without added tokens, which unrelated words side by side could form
        self._plain = Tokenizer(self._single.tokenizer.model)
        self._plain.pre_tokenizer = self._single.tokenizer.pre_tokenizer
        space = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(" ")[0][0]
        vocabulary = self._plain.get_vocab()
        self._starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._starts_word[[i for token, i in vocabulary.items() if token.startswith(space)]] = True
        self._uneven = "|".join([RUN_OR_SIMILAR, *map(re.escape, self._added.ids)])
        self._limit = limit
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """The ids of a space and each word."""
        apart = pc.match_substring_regex(words, NOT_JOINABLE).to_numpy(zero_copy_only=False)
        joined = words.filter(pa.array(~apart))
        # the library takes over 100 bytes a token while it works
        groups = pa.ListArray.from_arrays([*range(0, len(joined), JOINED_WORDS), len(joined)], joined)
        ids = [np.zeros(0, ID_TYPE)]
        for text in pc.binary_join(groups, pa.scalar(" ", joined.type)):
            encoding = self._plain.encode_batch_fast([f" {text}"], add_special_tokens=False)[0]
            ids.append(np.array(encoding.ids, ID_TYPE))
        ids = np.concatenate(ids)
        ends = np.append(np.flatnonzero(self._starts_word[ids]), len(ids)).astype(np.int64) * ID_TYPE.itemsize
        found = pa.Array.from_buffers(pa.large_binary(), len(joined), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
        others = [self._single[word] for word in words.filter(pa.array(apart)).to_pylist()]
        place = np.where(apart, len(joined) + np.cumsum(apart), np.cumsum(~apart)) - 1
        return pa.concat_arrays([found, pa.array(others, pa.large_binary())]).take(pa.array(place))

    def _split(self, texts: pa.Array) -> pa.Array:
        """The spaced words of each text; a text with an added token stays whole."""
        if not pc.any(pc.match_substring_regex(texts, self._uneven)).as_py():
            return pc.split_pattern(texts, " ")
        words = [[text] if self._added.within(text) else spaced_words(text) for text in texts.to_pylist()]
        return pa.array(words, pa.list_(pa.large_string()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """For each text the bytes that ``TokenBytes.encode`` gives."""
        split = self._split(texts.cast(pa.large_string()).fill_null(""))
        words, ends = split.values, split.offsets.to_numpy()
        # the first word has no space before it
        first = np.zeros(len(words), bool)
        first[ends[:-1]] = True
        heads = [self._single.encode(head) for head in words.filter(pa.array(first)).to_pylist()]
        words = pc.replace_with_mask(words, pa.array(first), pa.scalar("", words.type))
        # known words are distinct and come first, so they keep their places
        table, known = pa.concat_arrays([self._words, words]).dictionary_encode(), len(self._words)
        place = table.indices.to_numpy()[known:].copy()
        self._words = table.dictionary
        self._ids = pa.concat_arrays([self._ids, self._encode_new(self._words[known:])])
        ids = pa.concat_arrays([self._ids, pa.array(heads, pa.large_binary())])
        if len(self._words) > self._limit:
            used = pa.array(np.unique(place))
            self._words, self._ids = self._words.take(used), self._ids.take(used)
        place[first] = len(ids) - len(heads) + np.arange(len(heads))
        _, offsets, data = ids.take(pa.array(place)).buffers()
        offsets = pa.py_buffer(np.frombuffer(offsets, np.int64)[ends])
        return pa.Array.from_buffers(pa.large_binary(), len(heads), [None, offsets, data])


@lru_cache(maxsize=1)
def known_words(path: str, limit: int) -> KnownWords:
    """The known words of this Python worker, kept from task to task."""
    return KnownWords(path, limit)


@lru_cache(maxsize=1)
def token_bytes(path: str, limit: int) -> TokenBytes:
    """The table of this Python worker, kept from task to task."""
    return TokenBytes(path, limit)
