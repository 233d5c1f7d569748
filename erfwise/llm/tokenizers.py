"""Public tokenizers as encoders that also tell which bytes each token stands for."""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken

#: How a text is cut before byte pairs are merged: contractions, words, numbers, other signs, white space.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenizerFile(NamedTuple):
    """A tokenizer's file as it travels to the tasks, which need not reach the folder it lies in."""

    kind: str
    content: bytes


def read_tokenizer(path: str) -> TokenizerFile:
    """The file at ``path``: byte-level BPE (``.json``) or a SentencePiece model (``.model``)."""
    return TokenizerFile(Path(path).suffix, Path(path).read_bytes())


def _lengths(token_bytes: list[bytes]) -> np.ndarray:
    return np.array([len(b) for b in token_bytes], np.int64)


class ByteLevelEncoder:
    """Byte-level BPE.  Encodes a space and the text; strings of special tokens are plain text."""

    def __init__(self, content: bytes):
        parts = json.loads(content)
        special = {t["id"] for t in parts["added_tokens"] if t["special"]}
        # printable bytes stand for themselves, the others for the characters from 256 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in set(plain)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in parts["model"]["vocab"].items()
                 if i not in special}
        self.token_bytes = [b""] * (1 + max(parts["model"]["vocab"].values()))
        for token, i in ranks.items():
            self.token_bytes[i] = token
        self.lengths = _lengths(self.token_bytes)
        self._encoding = tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + t) for t in texts]


class PieceEncoder:
    """SentencePiece.  Encodes the text, before which the model puts a space itself."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.token_bytes = [
            bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self._model.id_to_piece, range(self._model.get_piece_size())))]
        self.lengths = _lengths(self.token_bytes)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def encoder(file: TokenizerFile) -> ByteLevelEncoder | PieceEncoder:
    """The encoder of a file, made once in each process."""
    return {".json": ByteLevelEncoder, ".model": PieceEncoder}[file.kind](file.content)
