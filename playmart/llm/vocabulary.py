"""Public tokenizer vocabularies, read from rank files."""

from __future__ import annotations

import base64
import os

RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: per line a token in base64 and its
    rank. Without ``path``, ``RANK_FILE`` in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
