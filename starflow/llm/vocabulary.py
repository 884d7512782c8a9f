"""Vocabulary files for public tokenizers. They are read once, on the driver."""

import os
from dataclasses import dataclass

from sentencepiece import SentencePieceProcessor

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def get_tokenizer_path(filename: str) -> str:
    """Return a file's path under the directory in the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass the path of {filename}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class Pieces:
    """A SentencePiece vocabulary, with word-boundary markers replaced by plain spaces.

    ``ids`` and ``scores`` cover the regular text pieces. ``byte_ids`` holds the fallback piece id
    for each of the 256 byte values, or is empty if the model has no byte fallback.
    """

    size: int
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]

    @classmethod
    def load(cls, path: str | None = None) -> "Pieces":
        model = SentencePieceProcessor(
            model_file=path or get_tokenizer_path(PIECE_MODEL)
        )
        all_ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(piece_id).replace("▁", " "): piece_id
            for piece_id in all_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
        return cls(len(all_ids), ids, scores, list(filter(model.is_byte, all_ids)))
