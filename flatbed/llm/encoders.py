"""Token ids of texts under public vocabularies.

`tokenizer(path)` reads three kinds of files: `.json` (the tokenizers
library), `.model` (sentencepiece) and `.tiktoken` (byte-pair ranks). Special
strings inside a text are handled as the library does by default, nothing is
added before or after a text, and no text is cut.

A byte-level `.json` vocabulary whose merges stand in id order says the same
as a table of ranks, which tiktoken encodes several times faster to the same
ids; only texts that hold one of its added tokens go through tokenizers.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from functools import cached_property

import numpy as np
from pyspark.sql import SparkSession

from flatbed.llm.frames import broadcast_file

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as that pattern sees it, in runs so long that matching them would exhaust tiktoken's stack.
LONG_SPACE = 100_000
_LONG_SPACES = re.compile(rf"[\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]{{{LONG_SPACE},}}")


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in characters of byte-level vocabularies, and the byte each stands for."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a `.tiktoken` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def json_ranks(data: bytes) -> dict[bytes, int] | None:
    """The rank table that says the same as a tokenizers file, or None if none does."""
    spec = json.loads(data)
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (
        model.get("type") == "BPE"
        and before == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": before.get("trim_offsets"), "use_regex": True}
        and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and not any(spec.get(k) for k in ("normalizer", "post_processor", "truncation", "padding"))
    )
    if not plain:
        return None
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    ids = [model["vocab"][a + b] for a, b in merges]
    if ids != sorted(set(ids)):
        return None
    added = {t["content"] for t in spec["added_tokens"]}
    letters = byte_alphabet()
    return {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in added}


class Encoder:
    """Ids of texts under one vocabulary file; built once in each Python worker."""

    def __init__(self, data: bytes, kind: str):
        self.data, self.kind = data, kind
        self.added: list[str] = []
        ranks = None
        if kind == ".tiktoken":
            ranks = read_ranks(data)
        elif kind == ".json":
            ranks = json_ranks(data)
            self.added = [t["content"] for t in json.loads(data)["added_tokens"]]
        elif kind != ".model":
            raise ValueError(f"a vocabulary is a .json, .model or .tiktoken file, not {kind!r}")
        self.ranks = ranks
        if ranks is not None:
            import tiktoken

            self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
            self.unsplit = tiktoken.Encoding("unsplit", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def library(self):
        """The vocabulary in its own library."""
        if self.kind == ".model":
            import sentencepiece

            return sentencepiece.SentencePieceProcessor(model_proto=self.data)
        from tokenizers import Tokenizer

        return Tokenizer.from_buffer(self.data)

    def by_ranks(self, text: str) -> list[int]:
        """Ids under a rank table.

        White space is split before its last character if a word follows, so
        very long runs can be cut out and merged on their own.
        """
        ids, at = [], 0
        for run in _LONG_SPACES.finditer(text) if len(text) >= LONG_SPACE else ():
            ids += self.fast.encode_ordinary(text[at : run.start()])
            at = run.end() - (run.end() < len(text))
            ids += self.unsplit.encode_ordinary(text[run.start() : at])
        return ids + self.fast.encode_ordinary(text[at:])

    def packed(self, text: str) -> bytes:
        """Token ids of one text as little-endian unsigned 32-bit integers."""
        if self.ranks is not None and not any(t in text for t in self.added):
            return np.array(self.by_ranks(text), "<u4").tobytes()
        if self.kind == ".model":
            return np.array(self.library.encode(text, num_threads=1), "<u4").tobytes()
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    @cached_property
    def single_bytes(self) -> np.ndarray:
        """For each id of a rank table, whether its bytes are no whole characters."""
        out = np.zeros(max(self.ranks.values()) + 2 + len(self.added), bool)
        for token, i in self.ranks.items():
            try:
                token.decode()
            except UnicodeDecodeError:
                out[i] = True
        return out


_READY: dict[str, Encoder] = {}


class Tokenizer:
    """A vocabulary file that executors can use; `version` names its exact content."""

    def __init__(self, spark: SparkSession, path: str):
        self.kind = os.path.splitext(path)[1]
        self.sent = broadcast_file(spark, path)
        self.version = hashlib.sha256(self.sent.value).hexdigest()

    def __getstate__(self) -> dict:
        return {"kind": self.kind, "sent": self.sent, "version": self.version}

    def encoder(self) -> Encoder:
        """The encoder, from inside a task."""
        if self.version not in _READY:
            _READY[self.version] = Encoder(self.sent.value, self.kind)
        return _READY[self.version]


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
