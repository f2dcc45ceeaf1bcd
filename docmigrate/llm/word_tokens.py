"""Token ids of a lower-casing word BPE.

The tokenizer drops white space and never merges across words. Texts of plain
letters, digits and punctuation, nearly all, are cut into words by array
operations and merged by rank in one pass; the tokenizer itself takes the
others.
"""

from __future__ import annotations

import json

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Characters that are cut and merged together.
TOGETHER = 1 << 20
# These end a word and a text. Plain texts are lower-cased, so capitals are free.
WORD_END, TEXT_END = "A", "B"
# Apostrophes start contractions, and "<" special tokens: the tokenizer decides about them.
_MARKS = r"!-&(-/:;=-@\[-`{-~"
_PLAIN = regex.compile(rf"[A-Za-z0-9ß-öø-ÿÀ-ÖØ-Þ \n{_MARKS}]*")

# Kinds of bytes in plain texts: space, letter, digit, mark, end of a text.
_KIND = np.full(256, 3, dtype=np.uint8)
_KIND[[0x20, 0x0A]] = 0
_KIND[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 1
_KIND[list(b"0123456789")] = 2
_KIND[ord(TEXT_END)] = 4


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, for a vocabulary with word ends."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        suffix, vocabulary, byte = model["end_of_word_suffix"], model["vocab"], byte_letters()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

        def raw(token: str) -> bytes:
            ends = token.endswith(suffix) and token != suffix
            return bytes(byte[c] for c in token.removesuffix(suffix if ends else "")) + WORD_END.encode() * ends

        # Single bytes come first, then bytes that end a word, then the merges in their order.
        ranks = {bytes([b]): b for b in range(256)}
        ranks |= {bytes([b]) + WORD_END.encode(): 256 + b for b in range(256)}
        ranks |= {raw("".join(pair)): 512 + i for i, pair in enumerate(model["merges"])}
        pattern = f"[^{WORD_END}{TEXT_END}]+{WORD_END}|{TEXT_END}"
        self.merger = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        known = {raw(token): i for token, i in vocabulary.items()}
        self.ids = np.zeros(max(ranks.values()) + 1, dtype=self.dtype)
        self.ids[list(ranks.values())] = [known.get(token, 0) for token in ranks]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian integers of ``dtype``."""
        found: list[bytes] = [b""] * len(texts)
        group, length = [], 0
        for i, text in enumerate(texts):
            if not _PLAIN.fullmatch(text):
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                found[i] = np.array(ids, dtype=self.dtype).tobytes()
                continue
            group.append(i)
            length += len(text)
            if length >= TOGETHER:
                self._merge(texts, group, found)
                group, length = [], 0
        self._merge(texts, group, found)
        return found

    def _merge(self, texts: list[str], group: list[int], found: list[bytes]) -> None:
        if not group:
            return
        text = "".join([texts[i].lower() + TEXT_END for i in group])
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        kind = _KIND[data]
        ends = np.append((kind[:-1] != kind[1:]) | (kind[:-1] == 2), False) & (kind > 0) & (kind < 4)
        kept = np.nonzero(kind)[0]
        marked = np.insert(data[kept], np.nonzero(ends[kept])[0] + 1, ord(WORD_END))
        ranks = self.merger.encode_to_numpy(marked.tobytes().decode(), disallowed_special=())
        stops = np.nonzero(ranks == ord(TEXT_END))[0]
        ids, size = self.ids[ranks].tobytes(), self.dtype.itemsize
        for i, a, b in zip(group, [0, *(stops[:-1] + 1).tolist()], stops.tolist()):
            found[i] = ids[a * size : b * size]
