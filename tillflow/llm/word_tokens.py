"""Token ids of a byte-level BPE vocabulary with word ends, encoded at the speed of a rank file.

Such a vocabulary (a JSON file of the `tokenizers` library) marks the last token of each word. The
encoder here gives the mark a byte of its own: a line break, which no word contains. Merges then
work on plain bytes, in the order of the file. Texts with characters beyond common Latin ones, with
the vocabulary's special strings or with extremely long words are encoded by `tokenizers` itself.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Characters whose case and classes are the same in every version of Unicode, none of which combine.
COMMON = r"[\t-\r\x20-\x7e\xa1-\xac\xae-įı-ňŊ-ž‐-‟…€]*+"
END, LONGEST = "</w>", 2000


def _bytes_by_letter() -> dict[str, int]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts as the vocabulary's own library does, without added special tokens."""

    def __init__(self, path: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        of_letter = _bytes_by_letter()

        def spelled(token: str) -> bytes:
            ends = token.endswith(END) and token != END
            return bytes(of_letter[c] for c in token.removesuffix(END if ends else "")) + b"\n" * ends

        tokens = {spelled(t): i for t, i in vocabulary.items()}
        single = [bytes([b]) for b in range(256)]
        merged = sorted((t for t in tokens if len(t) > 1), key=tokens.__getitem__)
        self.ids = np.array([tokens[t] for t in single + merged], "<u4")
        self.encoder = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", special_tokens={},
                                         mergeable_ranks={t: i for i, t in enumerate(single + merged)})
        self.words, self.common = regex.compile(WORDS), regex.compile(COMMON)

    def encode(self, text: str) -> np.ndarray:
        """Little-endian unsigned 32-bit ids."""
        if "<|" not in text and self.common.fullmatch(text):
            words = self.words.findall(text.lower())
            if not words:
                return self.ids[:0]
            if max(map(len, words)) <= LONGEST:
                return self.ids[self.encoder.encode_to_numpy("\n".join(words) + "\n")]
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
