"""Reading the files of public tokenizers. They are read once and travel with the tasks."""

from __future__ import annotations

import os
from pathlib import Path

import sentencepiece

CONTINUATION_PREFIX = "##"
_WORD_START_PREFIX = "▁"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """The file ``name`` in ``folder``, by default in the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return Path(folder, name)


def read_word_pieces(path: str | Path) -> list[str]:
    """A word-piece vocabulary, in which pieces that continue a word start with ``##``.

    The file has one piece per line, or is a SentencePiece ``.model``. That marks the pieces that
    start a word instead; its control and byte pieces are left out.
    """
    if Path(path).suffix != ".model":
        return [
            line for line in Path(path).read_text(encoding="utf-8").split("\n") if line
        ]
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(n)
        for n in range(len(model))
        if not any(f(n) for f in special)
    ]
    return [
        (
            piece[1:]
            if piece.startswith(_WORD_START_PREFIX)
            else CONTINUATION_PREFIX + piece
        )
        for piece in pieces
        if piece.strip(_WORD_START_PREFIX)
    ]
