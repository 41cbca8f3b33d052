"""Token counts of whole texts from a byte-pair tokenizer compiled to a finite-state transducer.

The transducer reads bytes; each transition says how many tokens it adds (or
takes back, where bytes join into one token).  After any prefix the last token
is determined by the tokens that end shortly before, so what has to be
remembered is finite; states and transitions are built when a text first needs
them.  Texts fall into pieces that are tokenized apart, and long pieces into
chunks.  Each chunk becomes a map from entry state to exit state and token
count, and these maps are composed by a prefix scan, so that all chunks of a
batch advance together however long a piece is.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from shopmarts.llm.text import Texts, slices, texts

#: Bytes read in one go; a longer piece is cut into chunks.
CHUNK = 64
#: States kept before the tables are built anew; a state takes 1.5 KB.
MAX_STATES = 1 << 15
#: Continuations up to which two tokens before a place are compared by what they allow.
MANY = 600
LETTER, NUMBER, OTHER, SPACE = range(4)
START = -1


def _byte_of_char() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for: visible Latin-1 characters for themselves, the rest from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Transducer:
    """Tables of a byte-level BPE tokenizer: ``step[state, byte]`` holds the next state and the tokens added."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or spec["normalizer"] or split.get("type") != "ByteLevel" or not split.get("use_regex") or split.get("add_prefix_space"):
            raise ValueError(f"{path} is no byte-level BPE tokenizer with the usual word pattern")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError(f"{path} has added tokens that take in their surroundings")
        added = sorted((t["content"].encode() for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, added))) if added else None
        self._read_merges(model["merges"])
        self.classes = np.full(0x110000, 255, np.uint8)
        self._classify(0)
        self._clear()

    def _read_merges(self, merges: list) -> None:
        to_byte = _byte_of_char()
        number = {bytes([b]): b for b in range(256)}
        #: For each token the ranks and tokens along its left and right edge, from the whole token down to a byte.
        self.parts: list[tuple[int, int] | None] = [None] * 256
        self.made = [-1] * 256
        self.rank: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(merges):
            a, b = (bytes(to_byte[c] for c in part) for part in (pair.split(" ") if isinstance(pair, str) else pair))
            x, y = number[a], number[b]
            self.rank.setdefault((x, y), rank)
            if a + b not in number:
                number[a + b] = len(self.parts)
                self.parts.append((x, y))
                self.made.append(rank)
        # A trie of all tokens: (node, byte) -> node, the token that ends at a node, and the tokens that go on from it.
        self.child: dict[int, int] = {}
        self.token, self.below = [START], [[]]
        for text, token in number.items():
            node = 0
            for byte in text:
                if node and len(self.below[node]) <= MANY:
                    self.below[node].append(token)
                node = self.child.setdefault(node << 8 | byte, len(self.token))
                if node == len(self.token):
                    self.token.append(START)
                    self.below.append([])
            self.token[node] = token
        #: Ranks of the merges that a token may begin.
        self.begins: dict[int, list[int]] = {}
        for (x, _), rank in sorted(self.rank.items(), key=lambda item: item[1]):
            self.begins.setdefault(x, []).append(rank)
        self.alike: dict[tuple, int] = {}
        self.stands_for: dict[int, int] = {}

    def _like(self, token: int) -> int:
        """One token for all that the same merges may join with what follows."""
        found = self.stands_for.get(token)
        if found is None:
            edge, x, until = [], token, len(self.rank)
            while x != START:
                if open_merges := bisect_left(self.begins.get(x, ()), until):
                    edge.append((x, open_merges))
                x, until = (self.parts[x][1], self.made[x]) if self.parts[x] else (START, 0)
            found = self.stands_for[token] = self.alike.setdefault(tuple(edge), token)
        return found

    def _before(self, before: int, node: int) -> int | None:
        """One token for all that allow the same tokens to go on from ``node``; None if none may."""
        below = self.below[node]
        if not below or before == START or len(below) > MANY:
            return before if below else None
        key = before << 32 | node
        found = self.useful.get(key, self)
        if found is self:
            allowed = tuple(token for token in below if self._stay_apart(before, token))
            found = self.useful[key] = self.allow.setdefault((node, allowed), before) if allowed else None
        return found

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether two tokens next to each other are left as they are: no merge across them comes before those that made them."""
        rank, never = self.rank, len(self.rank)
        x, x_until = a, never
        while x != START:
            y, y_until = b, never
            while y != START:
                if (merge := rank.get((x, y), never)) < x_until and merge <= y_until:
                    return False
                y, y_until = (self.parts[y][0], self.made[y]) if self.parts[y] else (START, 0)
            x, x_until = (self.parts[x][1], self.made[x]) if self.parts[x] else (START, 0)
        return True

    def _clear(self) -> None:
        self.useful: dict[int, int | None] = {}
        self.allow: dict[tuple, int] = {}
        self.states: dict[tuple, int] = {((0, START, 0),): 0}
        self.open: list[tuple] = [((0, START, 0),)]
        self.step = np.full((1024, 256), -1, np.int32)

    def _build(self, state: int, byte: int) -> None:
        """Add one transition.

        A state lists, for each place where a token may still be under way,
        the trie node reached, the token before that place and the tokens up to
        it less those up to now.  Exactly one of them ends a token that may
        stand after the one before it.
        """
        going, last, more = [], START, 0
        for node, before, less in self.open[state]:
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            token = self.token[node]
            if token != START and (before == START or self._stay_apart(before, token)):
                last, more = self._like(token), less + 1
            if (before := self._before(before, node)) is not None:
                going.append((node, before, less))
        key = (*((node, before, less - more) for node, before, less in going), (0, last, 0))
        to = self.states.get(key)
        if to is None:
            to = self.states[key] = len(self.open)
            self.open.append(key)
            if to == len(self.step):
                self.step = np.concatenate([self.step, np.full_like(self.step, -1)])
        self.step[state, byte] = to << 8 | (more + 128)

    def run(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read all spans of ``data`` side by side, each from its state; returns exit states and token counts."""
        order = np.argsort(start - end, kind="stable")
        at, state = start[order], state[order]
        alive = np.searchsorted(-(end - start)[order], -np.arange(1, (end - start).max(initial=0) + 1), "right")
        count = np.zeros(len(order), np.int64)
        for i, n in enumerate(alive):
            byte = data[at[:n] + i]
            found = self.step[state[:n], byte]
            while (missing := np.flatnonzero(found < 0)).size:
                for key in np.unique(state[missing].astype(np.int64) << 8 | byte[missing]).tolist():
                    self._build(key >> 8, key & 255)
                found[missing] = self.step[state[missing], byte[missing]]
            state[:n] = found >> 8
            count[:n] += (found & 255) - 128
        out_state, out_count = np.empty_like(state), np.empty_like(count)
        out_state[order], out_count[order] = state, count
        return out_state, out_count

    def count(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Tokens of each piece of ``data``."""
        if len(self.open) > MAX_STATES:
            self._clear()
        chunks = -(-(end - start) // CHUNK)
        if not (chunks > 1).any():
            return self.run(data, start, end, np.zeros(len(start), np.int64))[1]
        first = np.cumsum(chunks) - chunks
        piece = np.repeat(np.arange(len(start)), chunks)
        begin = start[piece] + (np.arange(len(piece)) - first[piece]) * CHUNK
        stop, goes_on = np.minimum(begin + CHUNK, end[piece]), np.append(piece[1:] == piece[:-1], False)
        # The map of each chunk, for every state in which it may be entered: first as if a piece began there,
        # then for the states in which the chunk before is left, until there is no new one.
        key = np.arange(len(piece), dtype=np.int64) << 32
        keys, left, counts = [], [], []
        known = np.empty(0, np.int64)
        while len(key):
            chunk = key >> 32
            state, count = self.run(data, begin[chunk], stop[chunk], key & 0xFFFFFFFF)
            keys.append(key)
            left.append(np.where(goes_on[chunk], (chunk + 1) << 32 | state, -1))
            counts.append(count)
            known = np.union1d(known, key)
            key = np.setdiff1d(left[-1][left[-1] >= 0], known)
        keys, left, counts = (np.concatenate(x) for x in (keys, left, counts))
        order = np.argsort(keys)
        keys, left, counts = keys[order], left[order], counts[order]
        # Compose neighbouring maps, twice as many chunks at a time.
        to = np.append(np.where(left >= 0, np.searchsorted(keys, left), len(keys)), len(keys))
        counts = np.append(counts, 0)
        while (to < len(keys)).any():
            counts, to = counts + counts[to], to[to]
        return counts[np.searchsorted(keys, first << 32)]

    # -- where pieces begin --------------------------------------------------
    def _classify(self, page: int) -> None:
        """Ask the tokenizer which characters of a page it holds for letters, numbers, others or white space."""
        codes = [c for c in range(page << 12, (page + 1) << 12) if not 0xD800 <= c < 0xE000]
        found = np.full(len(codes), SPACE, np.uint8)
        for kind, like in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
            # "a" and a character are one piece only if both are letters.
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str("".join(f"{like}{chr(c)}\n" for c in codes))
            begins = np.zeros(3 * len(codes) + 1, bool)
            begins[[a for _, (a, _) in pieces]] = True
            found[~begins[1:-1:3]] = kind
        self.classes[codes] = found

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Kind of the character that each byte belongs to."""
        kind = self.classes[:128][np.minimum(data, 127)]
        for size, low, mark in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
            lead = np.flatnonzero((data & (0xFF ^ mark)) == low)
            code = data[lead].astype(np.int64) & mark
            for i in range(1, size):
                code = code << 6 | (data[lead + i] & 0x3F)
            found = self.classes[code]
            for page in np.unique(code[found == 255] >> 12).tolist():
                self._classify(page)
            found = self.classes[code]
            for i in range(size):
                kind[lead + i] = found
        return kind

    def pieces(self, text: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte of each piece that is tokenized on its own, its end, and whether it is an added token."""
        data, n = text.data, len(text.data)
        edge, fixed = np.zeros(n + 1, bool), []
        edge[text.offsets] = True
        whole = data.tobytes()
        if self.special and self.special.search(whole):
            fixed = [m.span() for a, b in zip(text.offsets, text.offsets[1:]) for m in self.special.finditer(whole, a, b)]
            edge[[at for span in fixed for at in span]] = True
        kind = self._kinds(data)
        begins = edge.copy()
        begins[1:n] |= kind[1:] != kind[:-1]
        # White space before a word: its last character stands alone, or with the word if it is a blank.
        word = np.flatnonzero(begins[1:n] & ~edge[1:n] & (kind[:-1] == SPACE)) + 1
        blank = word - 1
        for _ in range(3):
            blank = blank - ((data[blank] & 0xC0) == 0x80)
        begins[blank] = True
        begins[word] = data[blank] != 32
        # English endings after an apostrophe that begins a piece.
        padded = np.append(data, np.zeros(3, np.uint8))
        mark = np.flatnonzero((data == 39) & begins[:n])
        mark = mark[~edge[mark + 1]]
        one, two = padded[mark + 1], padded[mark + 2]
        short = np.isin(one, list(b"stmd"))
        long = (((one == 114) | (one == 118)) & (two == 101) | (one == 108) & (two == 108)) & ~edge[np.minimum(mark + 2, n)]
        begins[mark[short | long] + 1] = False
        begins[mark[short] + 2] = True
        begins[mark[long] + 3] = True
        for a, b in fixed:
            begins[a + 1 : b] = False
        start = np.flatnonzero(begins[:n])
        added = np.isin(start, [a for a, _ in fixed])
        return start, np.append(start[1:], n), added

    def tokens(self, column: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        text = texts(column)
        start, end, added = self.pieces(text)
        n = np.ones(len(start), np.int64)
        n[~added] = self.count(text.data, start[~added], end[~added])
        total = np.concatenate([[0], np.cumsum(n)])
        return np.diff(total[np.searchsorted(start, text.offsets)])


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    return Transducer(path)


def token_count(text: Column | str, tokenizer: str) -> Column:
    """Number of tokens that the byte-level BPE tokenizer at path ``tokenizer`` makes of a text.

    Added tokens are recognised inside texts; none are put around them.  A
    null or empty text has none.
    """

    @F.arrow_udf(returnType=LongType())
    def counted(text: pa.Array) -> pa.Array:
        batch = pa.record_batch([text], names=["text"])
        counts = [transducer(tokenizer).tokens(part.column(0)) for part in slices(batch, "text")]
        return pa.array(np.concatenate([np.empty(0, np.int64), *counts]), pa.int64())

    return counted(text)


def with_token_counts(docs: DataFrame, tokenizer: str, limit: int, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, whether a text has more than ``limit`` tokens.

    A null text counts as empty; repeated rows are counted alike; columns of
    these names are replaced; an empty table stays empty.
    """
    counted = docs.withColumn("n_tokens", token_count(text, tokenizer))
    return counted.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "over_limit": F.col("n_tokens") > limit})
