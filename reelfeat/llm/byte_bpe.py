"""Byte-level BPE encoding on executors, exactly as the ``tokenizers`` library does it.

A tokenizer file whose ids follow the order of its merges describes the same
encoding as a table of ranks, which ``tiktoken`` applies several times faster.
Other files, and the few texts for which the two differ, go to ``tokenizers``.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property

import numpy as np

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: ``tiktoken`` cannot split runs of white space much longer than this.
LONG_BLANK = re.compile(r"\s{100000}")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary, and its byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteBpe:
    """Encoder for one tokenizer definition (the text of its JSON file).

    ``token_bytes[i]`` has the bytes of token i, ``lengths[i]`` their number.
    """

    def __init__(self, definition: str):
        self.definition, parts = definition, json.loads(definition)
        added = {t["id"]: t["content"] for t in parts.get("added_tokens", [])}
        self.special = list(added.values())
        letters = _byte_letters()
        vocabulary = {i: t for t, i in parts["model"]["vocab"].items()} | added
        self.token_bytes = [b""] * (max(vocabulary, default=-1) + 1)
        for number, token in vocabulary.items():
            in_bytes = number not in added and all(c in letters for c in token)
            self.token_bytes[number] = (bytes(map(letters.__getitem__, token)) if in_bytes
                                        else token.encode())
        self.lengths = np.fromiter(map(len, self.token_bytes), np.int64, len(self.token_bytes))
        self.ranked = self._ranked(parts, set(added))

    @cached_property
    def models(self) -> list:
        """The library's own encoder, with special tokens as ordinary text and as themselves."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        made = [Tokenizer.from_str(self.definition) for _ in range(2)]
        for model in made:
            model.no_truncation()
            model.no_padding()
        made[0].encode_special_tokens = True
        return made

    def _ranked(self, parts: dict, added: set[int]):
        """The same encoding as ranks, or None if the file says more than ranks can."""
        import tiktoken

        model, split = parts["model"], parts.get("pre_tokenizer") or {}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
        plain = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                 and not split.get("add_prefix_space") and not parts.get("normalizer")
                 and not model.get("dropout") and not model.get("ignore_merges")
                 and all(model["vocab"].get("".join(m)) == 256 + i for i, m in enumerate(merges)))
        if not plain:
            return None
        ranks = {b: i for i, b in enumerate(self.token_bytes) if i not in added}
        return tiktoken.Encoding("ranked", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str, special: bool = True) -> list[int]:
        """Ids of one text; unless ``special``, strings of special tokens are ordinary text."""
        if (self.ranked is None or special and any(s in text for s in self.special)
                or len(text) >= 100_000 and LONG_BLANK.search(text)):
            return self.models[special].encode_batch_fast([text], add_special_tokens=False)[0].ids
        return self.ranked.encode_ordinary(text)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, those of special tokens included; unknown ids stand for nothing."""
        known = ids[ids < len(self.token_bytes)].tolist()
        return b"".join(map(self.token_bytes.__getitem__, known)).decode("utf-8", "replace")


_ENCODERS: dict[int, ByteBpe] = {}


def encoder(definition: str) -> ByteBpe:
    """The worker's encoder for a definition, made once."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = ByteBpe(definition)
    return _ENCODERS[key]
