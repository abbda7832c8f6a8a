"""Whole-text tokenisation with the tokenizers library, which sees each new word once.

A pre-tokeniser never joins characters across a single space between two
non-space characters, except that a byte-level one puts the space in front of the
next piece.  So a text is cut there, every piece is encoded once and remembered,
and the ids of a text are the remembered ids in order: the same as those of
encoding the text whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np

_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
MEMORY_BYTES = 200 << 20
#: New words are encoded in runs, each word followed by a mark that is a single id and never joins its neighbours.
MARKS = {"\n": "\n", "7": " 7 "}
RUN_WORDS = 1000
_encoders: dict[tuple[str, int], "WordEncoder"] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` or else in the folder TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give the tokenizer's folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class OddSpacing(Exception):
    """A word that cutting at every space would separate wrongly."""


class Pieces(dict):
    """Ids by word; looking up an unknown word notes it, with no ids until it is learned."""

    def __init__(self, before: str = "", strict: bool = True) -> None:
        self.before, self.strict, self.unknown = before, strict, []

    def __missing__(self, word: str) -> bytes:
        if self.strict and (not word or word[0].isspace() or word[-1].isspace()):
            raise OddSpacing
        self.unknown.append(word)
        self[word] = b""
        return b""


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids, remembering words up to a fixed size."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        #: Strings that are single ids wherever they stand; texts that hold one are encoded whole.
        self.controls = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.mark, self.mark_id = next(
            ((mark, ids[0]) for mark in MARKS if len(ids := self.tokenizer.encode(mark, add_special_tokens=False).ids) == 1),
            (None, None))
        self.forget()

    def forget(self) -> None:
        self.size = 0
        self.first, self.later, self.any = Pieces(), Pieces(" "), Pieces(strict=False)

    def encode_alone(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        for word, encoding in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            yield word, np.array(encoding.ids, "<u4").tobytes()

    def encode_runs(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Like ``encode_alone`` for words without white space at their ends, at less cost a word."""
        plain = [w for w in words if self.mark not in w] if self.mark else []
        runs = [plain[i:i + RUN_WORDS] for i in range(0, len(plain), RUN_WORDS)]
        texts = [MARKS[self.mark].join([*run, ""]) for run in runs]
        for run, encoding in zip(runs, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoding.ids, "<u4")
            ends = np.flatnonzero(ids == self.mark_id)
            if len(ends) != len(run):
                yield from self.encode_alone(run)
                continue
            data = ids.tobytes()
            for word, begin, end in zip(run, [0, *(ends[:-1] + 1).tolist()], ends.tolist()):
                yield word, data[4 * begin:4 * end]
        yield from self.encode_alone([w for w in words if not self.mark or self.mark in w])

    def learn(self) -> bool:
        """Encode the words noted as unknown; False if there were none."""
        learned = False
        for known in (self.first, self.later, self.any):
            words, known.unknown = [known.before + w for w in known.unknown], []
            for word, ids in (self.encode_runs if known.strict else self.encode_alone)(words):
                known[word[len(known.before):]] = ids
                self.size += len(word) + len(ids) + 180
            learned = learned or bool(words)
        return learned

    def look_up(self, text: str) -> bytes:
        if not text:
            return b""
        if any(control in text for control in self.controls):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        head, *words = text.split(" ")
        try:
            return self.first[head] + b"".join(map(self.later.__getitem__, words))
        except OddSpacing:
            head, *words = _SAFE_CUT.split(text)
            return self.any[head] + b"".join([self.any[" " + w] for w in words])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes."""
        if self.size > MEMORY_BYTES:
            self.forget()
        out = [self.look_up(t) for t in texts]
        return [self.look_up(t) for t in texts] if self.learn() else out


def encoder(path: str) -> WordEncoder:
    """This process's encoder for a vocabulary file; it lives as long as the Python worker."""
    key = (path, os.getpid())
    if key not in _encoders:
        _encoders[key] = WordEncoder(path)
    return _encoders[key]
