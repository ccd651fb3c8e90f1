"""Load the vocabulary of a SentencePiece model file."""

import os
from dataclasses import dataclass

import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class Vocabulary:
    """The vocabulary of a SentencePiece model.

    Attributes:
        ids: Mapping from each normal piece's text, with plain spaces, to its id.
        scores: Score of each id. The merge with the higher score takes priority.
        byte_ids: Byte fallback id for each byte value, used for out-of-vocabulary characters.
        control_ids: Ids of the control tokens, which decode to no text.
    """

    ids: dict[str, int]
    scores: list[float]
    byte_ids: list[int]
    control_ids: list[int]
    unknown_id: int
    unknown_text: str
    begin_id: int
    end_id: int


def load_model(path: str | None = None) -> sentencepiece.SentencePieceProcessor:
    """Load the model at ``path``, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read the vocabulary of a model, which must have byte fallback and no multi-word pieces."""
    model = load_model(path)
    all_ids = range(model.get_piece_size())
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = (
        piece_id
        for piece_id in all_ids
        if not any(check(piece_id) for check in special_checks)
    )
    ids = {
        model.id_to_piece(piece_id).replace(SPACE, " "): piece_id
        for piece_id in normal_ids
    }
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)) or any(
        " " in text.lstrip(" ") for text in ids
    ):
        raise ValueError(
            "the model must have byte fallback and no piece that spans two words"
        )
    return Vocabulary(
        ids=ids,
        scores=model.get_score(list(all_ids)),
        byte_ids=byte_ids,
        control_ids=[piece_id for piece_id in all_ids if model.is_control(piece_id)],
        unknown_id=model.unk_id(),
        unknown_text=model.decode([model.unk_id()]),
        begin_id=model.bos_id(),
        end_id=model.eos_id(),
    )
