"""Token ids of text pieces, remembered between texts.

A tokenizer's pre-tokens never cross certain borders (see the callers), so a text can be cut
there and every distinct piece encoded once.  Pieces repeat far more often than texts do, which
makes this several times faster than encoding each text as a whole, and a long text never has
to be encoded in one go.  A worker process keeps its encoders, and what they remember, for all
tasks that it runs.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterable

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Pieces that a worker remembers, just below where the table doubles its size.
MAX_REMEMBERED = 650_000
MAX_REMEMBERED_IDS = 340_000  # these take more memory each
BATCH_BYTES = 1 << 20
LAST_LATIN = "\u024f"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer without truncation or padding, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceLengths:
    """Numbers of tokens; unknown pieces are encoded in batches of bounded size."""

    def __init__(self, path: str):
        self._tokenizer = load_tokenizer(path)
        self._known: dict[str, int] = {}

    def count(self, texts: list[Iterable[str]]) -> list[int]:
        """Tokens of each text, given as a list of pieces."""
        if len(self._known) > MAX_REMEMBERED:
            self._known = {}
        batch, size = [], 0
        for piece in set().union(*texts).difference(self._known):
            batch.append(piece)
            size += len(piece)
            if size >= BATCH_BYTES:
                self._encode(batch)
                batch, size = [], 0
        self._encode(batch)
        return [sum(map(self._known.__getitem__, pieces)) for pieces in texts]

    def _encode(self, pieces: list[str]) -> None:
        encoded = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        self._known.update(zip(pieces, map(len, encoded), strict=True))


class PieceIds(dict[str, bytes]):
    """Maps a piece to its ids as 32-bit integers, encoding it on first use.

    For byte-level tokenizers that lower-case, drop white space and keep runs of letters apart
    from marks: a word's last full stop or comma is looked up by itself, and a word of Latin
    letters goes straight to the model, as its letters' bytes are all that the steps before make
    of it.
    """

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = load_tokenizer(path)
        self._model = self._tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._as_bytes = {code: as_bytes(chr(code))[0][0] for code in range(ord("a"), ord(LAST_LATIN) + 1)}

    def __missing__(self, piece: str) -> bytes:
        if len(self) > MAX_REMEMBERED_IDS:
            self.clear()
        word = piece.lower()
        if word.isalpha() and max(word) <= LAST_LATIN:
            found = array("i", [token.id for token in self._model.tokenize(word.translate(self._as_bytes))]).tobytes()
        elif word[-1:] in (".", ",") and word[-2:-1].isalpha():  # lower case may end in a mark that joins the next one
            found = self[piece[:-1]] + self[piece[-1]]
        else:
            found = array("i", self._tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        self[piece] = found
        return found


@functools.cache
def piece_lengths(path: str) -> PieceLengths:
    """The worker's counter for one vocabulary."""
    return PieceLengths(path)


@functools.cache
def piece_ids(path: str) -> PieceIds:
    """The worker's ids for one vocabulary."""
    return PieceIds(path)
