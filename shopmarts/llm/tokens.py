"""Token ids of whole texts, with repeated words encoded once per Python worker."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Unicode white space.  A text is cut before white space that follows a word, and between letters and
#: a mark; BPE tokenizers with a word-splitting pre-tokenizer never build a token across such a cut.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTER = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
_PIECE = re.compile(f"[{_WHITE}]*[{_LETTER}]+(?=[.,!?;:#$%&*()\"/<>|])|[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
#: Characters that some pattern libraries count as white space and others don't.
_DOUBTFUL = re.compile(r"[\x1c-\x1f\u180e\u200b\ufeff]")
#: A plain word with what may stand before it; most pieces are of this kind.
_PLAIN = re.compile(f"([ \n]?)([{_LETTER}]+)")
#: All letters of plain words, upward and downward.
_LETTERS = "".join(c for c in map(chr, range(256)) if re.match(f"[{_LETTER}]", c))
_LETTERS += _LETTERS[::-1]
#: Distinct pieces kept in memory; about 150 bytes each.
CACHED_PIECES = 300_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder(dict):
    """Maps text pieces to their ids as little-endian unsigned 32-bit integers, filled on demand."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = {ord(letter): "".join(self._split(letter)) for letter in _LETTERS}
        self.starts = {before: start for before in ("", " ", "\n") if (start := self._start(before))}

    def _split(self, text: str) -> list[str]:
        """The parts of ``text`` that the tokenizer hands to its model one by one."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [part for part, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _start(self, before: str) -> tuple[bytes, str] | None:
        """How a plain word after ``before`` begins: ids of their own, and what the model sees joined to the word.

        None if this tokenizer splits plain words or has added tokens made of letters.
        """
        *own, last = self._split(before + _LETTERS) or [""]
        letters = _LETTERS.translate(self.letters)
        added = self.tokenizer.get_added_tokens_decoder().values()
        if not last.endswith(letters) or any(_PLAIN.fullmatch(token.content) for token in added):
            return None
        return b"".join(map(self._part, own)), last.removesuffix(letters)

    def _part(self, part: str) -> bytes:
        return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(part)])

    def __missing__(self, piece: str) -> bytes:
        plain = _PLAIN.fullmatch(piece)
        if plain and (start := self.starts.get(plain[1])):
            # Normalizing and splitting take longer than the model itself, and do the same to every plain word.
            ids = start[0] + self._part(start[1] + plain[2].translate(self.letters))
        else:
            ids = self.whole(piece)
        self[piece] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        """The same ids as encoding the whole text at once gives."""
        if _DOUBTFUL.search(text):
            return self.whole(text)
        if len(self) > CACHED_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, _PIECE.findall(text)))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)
