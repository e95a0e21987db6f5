"""Load the vocabulary from a pretrained SentencePiece model file."""

import os
from dataclasses import dataclass

import numpy as np

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# The character SentencePiece uses to represent a space.
WORD_BOUNDARY_MARKER = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary. ``pieces`` maps normal pieces to their token ids, which index ``log_scores``.

    ``byte_ids`` holds the ids of the 256 byte fallback tokens, or is empty if the model has no byte fallback. Apart
    from ``unknown_id``, any other id is a control token.
    """

    pieces: dict[str, int]
    log_scores: np.ndarray
    unknown_id: int
    byte_ids: tuple[int, ...] = ()


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read the vocabulary from ``path``, which defaults to ``DEFAULT_MODEL_FILE`` in the TOKENIZER_DIR directory.

    A unigram model's log probabilities are used unchanged. A BPE model stores only its merge order, so its log
    probabilities are estimated with Zipf's law: the piece of rank r has a probability proportional to 1 / r.
    """
    # Import lazily so that operators that need no vocabulary work without sentencepiece installed.
    import sentencepiece

    if not (path or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Pass the path of a model, or set TOKENIZER_DIR to the folder of {DEFAULT_MODEL_FILE}"
        )
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )
    ids = range(model.get_piece_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        token_id
        for token_id in ids
        if not any(check(token_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(token_id) for token_id in ids])
    if (scores == scores.round()).all():
        zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
        scores[normal_ids] = np.log(zipf_weights / zipf_weights.sum())
    byte_ids = tuple(token_id for token_id in ids if model.is_byte(token_id))
    return Vocabulary(
        {model.id_to_piece(token_id): token_id for token_id in normal_ids},
        scores,
        model.unk_id(),
        byte_ids,
    )
