"""Byte-level token ids of whole texts, one piece of text at a time.

A byte-level tokenizer cuts a text before every run of white space, and no
token crosses such a cut. Pieces between cuts repeat a great deal, so each
worker remembers the ids of the pieces it met (a bounded number of them) and
asks the tokenizer only for new ones. The ids equal those of the whole text.
"""

from __future__ import annotations

import json
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Iterable, Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_CHARS = 4_000_000
#: letters, behind a space or not, that every version of Unicode knows as such
LETTERS = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02af\u0400-\u0481]+")


class PieceEncoder:
    """Encodes texts through ``encode_many``, remembering up to ``remember`` pieces.

    ``encode_many`` maps a list of strings to their id lists, one after another. ``special``
    are strings that the tokenizer takes as one token wherever they stand;
    texts holding one are encoded whole.
    """

    def __init__(
        self,
        encode_many: Callable[[list[str]], Iterable[list[int]]],
        special: tuple[str, ...] = (),
        remember: int = 1_500_000,
    ):
        self.encode_many = encode_many
        self.special = special
        self.remember = remember
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size > BATCH_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        if group:
            yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        # a line break starts a piece of its own; all other pieces follow a space
        cut = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " \n"), " ")
        starts, pieces = cut.offsets.to_numpy(), cut.values.dictionary_encode()
        met, heads = (a.to_numpy(zero_copy_only=False).tolist() for a in (pieces.dictionary, cut.values.take(cut.offsets[:-1])))
        if len(self.known) + len(met) > self.remember:
            # what this group shares with earlier ones recurs, the rest is mostly rare
            self.known = {p: self.known[p] for p in met if p in self.known}
        known = self.known
        # white space at the end of a piece belongs to the next one: such texts are encoded whole
        new = [p for p in met if p not in known and p and not p[-1].isspace()]
        # signs after the last letter or digit are tokens of their own
        words = {p: w for p in new if p[-1] in punctuation and (w := p.rstrip(punctuation)) and w[-1].isalnum()}
        stops = {p[len(w) :] for p, w in words.items()}
        unknown = {w for p in new if (w := words.get(p, p)) not in known}
        asked = [w if w[0] == "\n" else " " + w for w in unknown]
        ids = map(packed, self.encode_many([*asked, *stops, *heads]))
        known.update(zip(unknown, ids))
        made = dict(zip(stops, ids))
        known.update((p, known[w] + made[p[len(w) :]]) for p, w in words.items())

        alone = np.diff(starts) == 1
        even = [a or (h != "" and not h[-1].isspace()) for a, h in zip(alone.tolist(), heads)]
        first = [i if e and not any(s in t for s in self.special) else None for i, e, t in zip(ids, even, texts)]
        # every piece takes its ids by its number among those met, the head of a text those made for it
        number = pieces.indices.to_numpy().astype(np.int64)
        number[starts[:-1]] = np.arange(len(met), len(met) + len(texts))
        joined = pa.array([*map(known.get, met), *first], pa.large_binary()).take(pa.array(number))
        ends, data = np.frombuffer(joined.buffers()[1], np.int64)[starts].tolist(), joined.buffers()[2]
        out = [data[a:b].to_pybytes() for a, b in zip(ends, ends[1:])]
        whole = np.flatnonzero(np.add.reduceat(joined.is_null().to_numpy(zero_copy_only=False), starts[:-1], dtype=int)).tolist()
        for i, ids in zip(whole, self.encode_many([texts[i] for i in whole])):
            out[i] = packed(ids)
        return out


def packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def library_encoder(path: str, remember: int = 1_500_000) -> PieceEncoder:
    """An encoder on the tokenizers library for the byte-level tokenizer file at ``path``."""
    import os

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    with open(path, encoding="utf-8") as f:
        special = check_byte_level(json.load(f))
    model = tokenizer.model
    signs = "".join("\n" if b == 10 else sign for b, sign in sorted(byte_signs().items()))
    # an added token may stand within a word only if it has nothing but letters itself
    direct = not any(LETTERS.fullmatch(s.lstrip() or "a") for s in special)

    def encode_many(texts: list[str]) -> Iterator[list[int]]:
        """Letters alone are never cut, so they go to the tokenizer's model at once."""
        is_word = [direct and LETTERS.fullmatch(t) is not None for t in texts]
        words = "\n".join(t for t, w in zip(texts, is_word) if w).encode()
        merged = map(model.tokenize, charmap_decode(words, "strict", signs)[0].split("\n"))
        others = iter(tokenizer.encode_batch_fast([t for t, w in zip(texts, is_word) if not w], add_special_tokens=False))
        return ([token.id for token in next(merged)] if w else next(others).ids for w in is_word)

    return PieceEncoder(encode_many, special, remember)


def byte_signs() -> dict[int, str]:
    """The printable sign that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def check_byte_level(spec: dict) -> tuple[str, ...]:
    """The added tokens of a tokenizer file; an error if its pieces are not cut at white space."""
    pre = spec.get("pre_tokenizer") or {}
    if spec.get("normalizer") or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True):
        raise ValueError("expected a byte-level tokenizer without normalizer and added prefix space")
    return tuple(t["content"] for t in spec.get("added_tokens", []))
