"""Token ids of whole texts, encoded word by word with a cache.

Most running text repeats a modest set of words, so encoding each distinct word
once per worker is several times faster than encoding every text.  That is
exact for tokenizers that drop white space, which the encoder checks; others
encode whole texts.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Words cached per worker before the cache starts anew; about 80 MB.
CACHED_WORDS = 500_000
#: Lower-case Latin letters without combining marks, then ASCII punctuation
#: other than the apostrophe, which may begin a contraction.
_PLAIN_WORD = re.compile("([a-zß-öø-ÿ]*)([!-&(-/:-@\\[-`{-~]*)")
_PROBES = ("the", "tion", "über", "été", "!!", "...", "don't end, 7up \t x")


class TextEncoder:
    """Encodes UTF-8 texts to little-endian unsigned 32-bit token ids.

    ``path`` is a ``tokenizers`` JSON file.  No special tokens are added.  Their
    strings within a text become the special tokens, as the tokenizer has it, or
    are ordinary text with ``special_as_text``.
    """

    def __init__(self, path: str, special_as_text: bool = False) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = special_as_text
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added if not (special_as_text and token.special)]
        self._byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._words = _Words(self)
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._id_bytes = [number.to_bytes(4, "little") for number in range(self.vocabulary)]
        self._by_word = self._ids(_PROBES[-1]) == b"".join(map(self._ids, _PROBES[-1].split())) and self._ids(" \n") == b""
        # Tokens that are looked for after normalising cannot be found in the raw text.
        self._by_word = self._by_word and not any(token.normalized for token in added)
        self.plain_pieces = self._by_word and all(self._ids(x) == self._piece(x) for x in _PROBES[:-1])

    def _ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _piece(self, text: str) -> bytes:
        mapped = text if text.isascii() else self._byte_level.pre_tokenize_str(text)[0][0]
        return b"".join([self._id_bytes[token.id] for token in self._tokenizer.model.tokenize(mapped)])

    def encode(self, text: bytes) -> bytes:
        """The ids of one whole text."""
        if not self._by_word or any(token in text for token in self._added):
            return self._ids(text.decode())
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
        # Lower-casing first could change how a letter joins a combining mark.
        folded = text if b"\xcc" in text or b"\xcd" in text else text.lower()
        return b"".join(map(self._words.__getitem__, folded.split()))


class _Words(dict):
    def __init__(self, encoder: TextEncoder) -> None:
        super().__init__()
        self._encoder = encoder

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = self._encoder.plain_pieces and _PLAIN_WORD.fullmatch(text)
        if not plain:
            ids = self._encoder._ids(text)
        elif plain[1] and plain[2]:
            ids = self[plain[1].encode()] + self[plain[2].encode()]
        else:
            ids = self._encoder._piece(text)
        self[word] = ids
        return ids


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for ``path``, loaded once."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
