"""A byte-pair tokenizer compiled, as text demands it, into a finite-state transducer.

The encoding of a word's prefix differs from that of the next longer prefix only near its end, so
a bounded piece of history decides how one more byte changes it.  That history is a state.  Each
transition carries the number of tokens it adds (merges make it negative at times), hence counting
the tokens of a word is one table look-up a byte.  States are made when a text first reaches them.

The tokenizer is given as the JSON text of a ``tokenizers`` file: byte-level BPE with an
end-of-word mark, lower case, words cut by letters, digits and other characters.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase, Sequence
from tokenizers.pre_tokenizers import Split

_END = "Ā"          # stands for the end-of-word mark; bytes are the characters below it
_NEVER = 1 << 60
_MOST_STATES = 200_000   # a bound on memory: beyond it the tables are built anew
_MOST_WORDS = 500_000

# White space as Unicode defines it; str.split() also cuts at the four separators 1C to 1F.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_NOT_SPACE = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


class _State:
    """A prefix's bounded history: ``tail`` is its longest end that some token continues; ``last``
    and ``lag`` hold, for each place in that end, the token that ends there and the number of
    tokens since."""

    __slots__ = ("tail", "last", "lag", "next", "final")

    def __init__(self, tail: str, last: tuple, lag: tuple):
        self.tail, self.last, self.lag = tail, last, lag
        self.next: dict[str, tuple[_State, int]] = {}
        self.final: dict[str, tuple[str, int]] = {}


class Transducer:
    """Token counts of words and texts."""

    def __init__(self, definition: str, pieces: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError("a BPE tokenizer with an end-of-word suffix is needed")
        mark = model["end_of_word_suffix"]
        byte_of = _byte_characters()

        def plain(token: str) -> str:
            end = token.endswith(mark)
            body = token[:-len(mark)] if end else token
            return "".join(byte_of[c] for c in body) + (_END if end else "")

        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {plain(t): i for t, i in model["vocab"].items() if t not in special}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {(plain(a), plain(b)): r for r, (a, b) in enumerate(pairs)}
        self.begun = {t[:k] for t in (t.rstrip(_END) for t in self.ids) for k in range(len(t))}
        self.special = special
        self.special_cut = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.pieces = re.compile(pieces)
        self.normalize = Sequence([NFC(), Lowercase()]).normalize_str
        self.counts: dict[str, int] = {}
        self._reset()

    def _reset(self) -> None:
        self.states: dict[tuple, _State] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self.start = self._state("", ("",), (0,))

    def _state(self, tail: str, last: tuple, lag: tuple) -> _State:
        key = (tail, last, lag)
        if key not in self.states:
            self.states[key] = _State(*key)
        return self.states[key]

    def _split(self, token: str) -> tuple[str, str] | None:
        """The two tokens whose merge makes this one from its symbols; none if merging ends elsewhere."""
        symbols, pair = list(token.rstrip(_END)), None
        if token.endswith(_END):
            symbols[-1] += _END
        while len(symbols) > 1:
            rank, i = min((self.rank.get(p, _NEVER), i) for i, p in enumerate(zip(symbols, symbols[1:])))
            if rank == _NEVER:
                return None
            pair = symbols[i], symbols[i + 1]
            symbols[i:i + 2] = [pair[0] + pair[1]]
        return pair or ("", "")

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stands at one end of the token while it is merged, from last to first, each with
        the rank of the merge that uses it up.  Empty for a token that merging never makes."""
        whole = token, side
        if whole not in self.edges:
            out, used = [], _NEVER
            while token:
                pair = self._split(token)
                if pair is None:
                    out = []
                    break
                out.append((token, used))
                used, token = self.rank.get(pair, _NEVER), pair[side]
            self.edges[whole] = out
        return self.edges[whole]

    def _stay_apart(self, a: str, b: str) -> bool:
        """Whether merging the symbols of a and b leaves exactly these two tokens: no merge across
        their border may come before the merges inside them that use up its parts."""
        if not a:
            return bool(self._edge(b, 0))
        if (a, b) not in self.fits:
            left, right = self._edge(a, 1), self._edge(b, 0)
            self.fits[a, b] = bool(left and right) and not any(
                (r := self.rank.get((x, y), _NEVER)) < x_used and r <= y_used
                for x, x_used in left for y, y_used in right)
        return self.fits[a, b]

    def _last_token(self, state: _State, byte: str, end: str) -> tuple[str, int]:
        """The token that ends the prefix grown by ``byte``, and the tokens added."""
        text = state.tail + byte
        for i in range(len(text)):
            token = text[i:] + end
            if token in self.ids and self._stay_apart(state.last[i], token):
                return token, 1 - state.lag[i]
        raise ValueError(f"no token ends in {text!r}")

    def _grow(self, state: _State, byte: str) -> tuple[_State, int]:
        token, added = self._last_token(state, byte, "")
        text, last = state.tail + byte, (*state.last, token)
        lag = (*(n + added for n in state.lag), 0)
        # Only where some token can go on past this byte does the history matter.
        open_at = [text[i:] in self.begun for i in range(len(text))] + [True]
        cut = open_at.index(True)
        state.next[byte] = out = self._state(
            text[cut:], tuple(x if o else "" for x, o in zip(last[cut:], open_at[cut:])),
            tuple(n if o else 0 for n, o in zip(lag[cut:], open_at[cut:]))), added
        return out

    def count_piece(self, piece: str) -> int:
        """Tokens of one piece, its bytes given as characters."""
        state, n = self.start, 0
        for byte in piece[:-1]:
            state, added = state.next.get(byte) or self._grow(state, byte)
            n += added
        if piece[-1] not in state.final:
            state.final[piece[-1]] = self._last_token(state, piece[-1], _END)
        return n + state.final[piece[-1]][1]

    def count_word(self, word: str) -> int:
        """Tokens of a text without white space; a special token's own text is one."""
        total = 0
        for part in self.special_cut.split(word) if self.special_cut and "<" in word else (word,):
            if part in self.special:
                total += 1
            elif part:
                lower = part.lower() if part.isascii() else self.normalize(part)
                for piece in (lower,) if lower.isalpha() else self.pieces.findall(lower):
                    total += self.count_piece(piece if piece.isascii() else piece.encode().decode("latin-1"))
        return total

    def count(self, text: str) -> int:
        """Tokens of a text."""
        known, get, total = self.counts, self.counts.get, 0
        for word in words(text):
            n = get(word)
            if n is None:
                if len(known) >= _MOST_WORDS:
                    known.clear()
                if len(self.states) >= _MOST_STATES:
                    self._reset()
                known[word] = n = self.count_word(word)
            total += n
        return total


def words(text: str) -> list[str]:
    """The text cut at Unicode white space, across which no token reaches."""
    if any(c in text for c in _SEPARATORS):
        return _NOT_SPACE.findall(text)
    return text.split()


def _byte_characters() -> dict[str, str]:
    """The printable stand-in of each byte in byte-level vocabularies, to the byte's own character."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): chr(b) for b in shown} | {chr(256 + i): chr(b) for i, b in enumerate(hidden)}


def read_tokenizer(path: str) -> tuple[str, str]:
    """What ``compiled`` needs, read on the driver: the file's text and the pattern of pieces.

    Letters and digits are spelt out in the pattern as the tokenizer library classes them, since
    its Unicode version is not Python's.
    """
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    splits = json.loads(definition)["pre_tokenizer"]["pretokenizers"]
    pattern = next(p["pattern"]["Regex"] for p in splits if p["type"] == "Split")
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind in (r"\p{L}", r"\p{N}"):
        found = Split(Regex(kind + "+"), "removed", invert=True).pre_tokenize_str(every)
        pattern = pattern.replace(kind, "".join(
            f"\\U{ord(run[0]):08x}-\\U{ord(run[-1]):08x}" for run, _ in found))
    pattern = pattern.replace(r"\s", " ")   # words hold no white space
    return definition, pattern


@lru_cache(maxsize=2)
def compiled(definition: str, pieces: str) -> Transducer:
    """One transducer a worker process and tokenizer, kept between batches."""
    return Transducer(definition, pieces)
