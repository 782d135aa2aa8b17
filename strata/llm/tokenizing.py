r"""Token ids of whole texts, encoded once per distinct word.

A byte-level tokenizer never joins characters across the start of a run of
white space, so the ids of a text are the ids of its pieces (white space and
the word after it) put one after another.  Corpora repeat most pieces, so each
task remembers the ids of those it has met, and encodes only new ones.

New pieces of a byte-level BPE vocabulary go through tiktoken, built from the
same definition, which is several times faster than tokenizers and gives the
same ids.  Pieces that hold an added token, and vocabularies of other kinds,
go through tokenizers itself.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

# Characters that the tokenizer's split pattern counts as white space.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
# Pieces that keep their ids when put one after another.
JOINED = re.compile(f"[{WHITE_SPACE}]+[^{WHITE_SPACE}]+")
# White space other than single spaces and line ends between words.
UNEVEN = re.compile(f"[{WHITE_SPACE}][{WHITE_SPACE}]|[{WHITE_SPACE}]$|(?![ \n])[{WHITE_SPACE}]")
# The split pattern of byte-level BPE tokenizers.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ID_BYTES = 4
# A task remembers the ids of so many pieces, and of none longer than this.
REMEMBERED_PIECES = 400_000
REMEMBERED_CHARS = 64


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer's JSON file; the folder defaults to TOKENIZER_DIR.

    Read on the driver and sent to the tasks with their code (a vocabulary
    takes one or two megabytes, whatever the corpus).
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens around them."""

    def __init__(self, definition: str):
        import tokenizers

        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parsed = json.loads(definition)
        self.added = [t["content"] for t in parsed["added_tokens"]]
        self.by_ranks = self._ranked(parsed)
        self.after_space: dict[str, bytes] = {}
        self.as_written: dict[str, bytes] = {}

    def _ranked(self, parsed: dict):
        """tiktoken's encoder for a plain byte-level BPE vocabulary, else None."""
        import tiktoken

        model, split = parsed["model"], parsed.get("pre_tokenizer") or {}
        plain = (
            parsed.get("normalizer") is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space") and model["type"] == "BPE"
            and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix",
                                               "end_of_word_suffix", "byte_fallback", "ignore_merges"))
        )
        if not plain:
            return None
        byte = _byte_of_char()
        added = set(self.added)
        ranks = {bytes(byte[c] for c in t): i for t, i in model["vocab"].items() if t not in added}
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
        order = [model["vocab"][t] for t in merged]
        if order != sorted(order) or len(ranks) != 256 + len(merged):
            return None
        self.token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, i in ranks.items():
            self.token_bytes[i] = len(token)
        return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _cut(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that each start with white space: encoded as one text, cut by their bytes."""
        ids = np.array(self.by_ranks.encode_ordinary("".join(pieces)), dtype="<u4")
        ends = np.cumsum([len(p.encode("utf-8", "replace")) for p in pieces])
        cuts = np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1
        data, bounds = ids.tobytes(), [0, *(cuts * ID_BYTES).tolist()]
        return [data[a:b] for a, b in zip(bounds, bounds[1:])]

    def _piecewise(self, text: str) -> bytes:
        """For any white space and added tokens."""
        pieces = PIECE.findall(text)
        new = set(pieces).difference(self.as_written)
        alone = {p for p in new if not JOINED.fullmatch(p) or any(t in p for t in self.added)}
        joined = list(new - alone)
        learned = {p: self._whole(p) for p in alone}
        if joined:
            learned.update(zip(joined, self._cut(joined)))
        ids = b"".join([learned[p] if p in learned else self.as_written[p] for p in pieces])
        self._remember(self.as_written, learned)
        return ids

    @staticmethod
    def _remember(known: dict[str, bytes], learned: dict[str, bytes]) -> None:
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        known.update((p, ids) for p, ids in learned.items() if len(p) <= REMEMBERED_CHARS)

    def encode(self, text: str | None) -> bytes:
        """Ids of one whole text; none for a null or empty text."""
        if not text:
            return b""
        if self.by_ranks is None:
            return self._whole(text)
        # The common case, words after single spaces and line ends, needs only the fastest string calls.
        known = self.after_space
        first, *words = text.replace("\n", " \n").split(" ")
        new = list(set(words).difference(known))
        learned: dict[str, bytes] = {}
        if new:
            pieces = [w if w[:1] == "\n" else f" {w}" for w in new]
            joined = "".join(pieces)
            if UNEVEN.search(joined) or any(t in joined for t in self.added):
                return self._piecewise(text)
            learned = dict(zip(new, self._cut(pieces)))
            if len(learned) + len(known) <= REMEMBERED_PIECES:
                known.update(learned)
                learned = {}
        start = self._piecewise(first)
        if not learned:
            return start + b"".join(map(known.__getitem__, words))
        ids = start + b"".join([learned[w] if w in learned else known[w] for w in words])
        known.clear()
        known.update(learned)
        return ids
