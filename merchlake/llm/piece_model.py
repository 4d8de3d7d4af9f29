"""Parser for SentencePiece model files."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from pathlib import Path
from typing import NamedTuple

# Model type enum values in the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2


class PieceType(IntEnum):
    """Piece types defined by the SentencePiece protobuf schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary and its normaliser settings."""

    pieces: list[Piece]
    is_bpe: bool
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool
    unknown_surface: str


def read_piece_model(path: str) -> PieceModel:
    """Load a unigram or BPE model, raising ``ValueError`` if this library cannot reproduce its token ids."""
    # The integer keys are field numbers in the SentencePiece protobuf schema.
    model = _parse_proto_fields(Path(path).read_bytes())
    trainer_spec, normaliser_spec = (
        _parse_last_values(b"".join(model[field_number])) for field_number in (2, 3)
    )
    pieces = [
        Piece(
            entry[1].decode(),
            struct.unpack("<f", entry.get(2, bytes(4)))[0],
            PieceType(entry.get(3, PieceType.NORMAL)),
        )
        for entry in map(_parse_last_values, model[1])
    ]
    unsupported = {
        "word or character segmentation": trainer_spec.get(3, UNIGRAM)
        not in (UNIGRAM, BPE),
        "white space as a suffix": trainer_spec.get(24),
        "unescaped white space": not normaliser_spec.get(5, True),
        "a denormaliser": _parse_last_values(b"".join(model[5])).get(2),
        "user-defined or unused pieces": any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ),
    }
    if found := [feature for feature, is_used in unsupported.items() if is_used]:
        raise ValueError(f"{path} uses {', '.join(found)}, which is not supported")
    return PieceModel(
        pieces,
        is_bpe=trainer_spec.get(3) == BPE,
        character_map=normaliser_spec.get(2, b""),
        add_dummy_prefix=bool(normaliser_spec.get(3, True)),
        remove_extra_whitespaces=bool(normaliser_spec.get(4, True)),
        unknown_surface=trainer_spec[44].decode() if 44 in trainer_spec else " ⁇ ",
    )


def _parse_last_values(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_proto_fields(message).items()
    }


def _parse_proto_fields(message: bytes) -> defaultdict[int, list[int | bytes]]:
    """Parse a protobuf message into lists of values keyed by field number."""
    stream = BytesIO(message)
    fields = defaultdict(list)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        fields[field_number].append(
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
    return fields
