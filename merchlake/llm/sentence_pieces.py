"""SentencePiece encoding and decoding as column expressions that require no shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce

from merchlake.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    to_list_array,
    to_struct_array,
)
from merchlake.llm.columns import BatchFunction, apply_in_chunks, text_or_empty
from merchlake.llm.piece_model import PieceType, Piece, PieceModel, read_piece_model
from merchlake.llm.transducer import SPACE_MARK, Lexicon, Normaliser
from merchlake.llm.word_memo import CACHE_CHUNK_BYTES, WordCache


class PieceCodec:
    """Encoder and decoder for a SentencePiece model file.

    The model is compiled once into transducers that are shipped to the executors; their size depends on the vocabulary.
    The methods return column expressions that process each row in full and independently, so duplicate rows get
    identical results, other columns are unaffected, and empty input gives empty output.
    """

    def __init__(self, path: str) -> None:
        model = read_piece_model(path)
        self._normaliser = Normaliser(model)
        self._lexicon = Lexicon(model)
        self._decode = _build_decoder(model)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text to the same token ids as SentencePiece. Null or empty text gives an empty array."""
        return apply_in_chunks(
            text_or_empty(text), self._encoder, "array<int>", CACHE_CHUNK_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to normalised text by reverse lexicon lookup. A null or empty array gives an empty string.

        Control ids produce no output, and null or out-of-vocabulary ids decode to the unknown token's surface form.
        Invalid UTF-8 is replaced with U+FFFD. As in SentencePiece, a literal U+2581 decodes to a space.
        """
        decode = self._decode
        return apply_in_chunks(
            coalesce(ids, array()).cast("array<int>"), lambda: decode, "string"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` text, using one Python worker per task, not two."""

        def make_batch_function() -> BatchFunction:
            encode = self._encoder()
            return lambda texts: to_struct_array(
                ids=(ids := encode(texts)), decoded=self._decode(ids)
            )

        return apply_in_chunks(
            text_or_empty(text),
            make_batch_function,
            "ids array<int>, decoded string",
            CACHE_CHUNK_BYTES,
        )

    def _encoder(self) -> BatchFunction:
        cache = WordCache(self._lexicon.encode)

        def encode(texts: pa.Array) -> pa.Array:
            data, offsets = get_binary_buffers(self._normaliser.apply(texts))
            is_space = data == ord(" ")
            is_word_start = (
                is_space & ~np.roll(is_space, 1) & self._lexicon.words_are_independent
            )
            ids, id_offsets = get_binary_buffers(
                cache.encode(data, offsets, is_word_start)
            )
            return to_list_array(ids.view(np.int32), id_offsets // 4)

        return encode


def _build_decoder(model: PieceModel) -> BatchFunction:
    surfaces = [_piece_to_bytes(piece, model.unknown_surface) for piece in model.pieces]
    surfaces = pa.array([*surfaces, model.unknown_surface.encode()], pa.large_binary())
    prefix_pattern = (
        "^ +"
        if model.remove_extra_whitespaces
        else "^ " if model.add_dummy_prefix else None
    )

    def decode(sequences: pa.Array) -> pa.Array:
        ids = np.minimum(
            sequences.flatten().fill_null(-1).to_numpy().view(np.uint32),
            len(surfaces) - 1,
        )
        data, byte_offsets = get_binary_buffers(surfaces.take(ids))
        row_offsets = sequences.offsets.to_numpy()
        utf8_texts = to_binary_array(
            data, byte_offsets[row_offsets - row_offsets[0]]
        ).to_pylist()
        texts = pa.array(
            [text.decode(errors="replace") for text in utf8_texts], pa.string()
        )
        return (
            pc.replace_substring_regex(texts, prefix_pattern, "")
            if prefix_pattern
            else texts
        )

    return decode


def _piece_to_bytes(piece: Piece, unknown_surface: str) -> bytes:
    if piece.kind == PieceType.BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    return (
        {PieceType.CONTROL: "", PieceType.UNKNOWN: unknown_surface}
        .get(piece.kind, piece.text.replace(SPACE_MARK, " "))
        .encode()
    )
