"""Encoding and decoding with a SentencePiece model, as column functions that need no shuffle.

Each batch of texts is pre-tokenized into words, each with its leading space. Only distinct words
are segmented (see ``viterbi``), and their token ids are then copied to every occurrence. The ids
match the SentencePiece library's, with one exception that makes lossless models truly lossless: a
literal U+2581 in the input is encoded with byte fallback instead of being treated as a space.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8, size
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from spokehouse.functions import ColumnOrName
from spokehouse.llm import batches
from spokehouse.llm.corpus import drop_null_ids, to_utf8_or_empty
from spokehouse.llm.viterbi import Segmenter

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARKER = "▁"


class Tokenizer:
    """A unigram or BPE tokenizer. Loads DEFAULT_MODEL from TOKENIZER_DIR by default.

    The model file is read on the driver, and its vocabulary is broadcast to the executors.
    """

    def __init__(
        self, spark: SparkSession, model_path: str | Path | None = None
    ) -> None:
        path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        batches.limit_arrow_batch_size(spark)
        encoder, surfaces = _load(path.read_bytes())
        self._unknown_id = encoder.unknown_id
        self._prefix = encoder.prefix
        self._encoder = batches.broadcast_by_value(spark, encoder)
        self._surfaces = spark.sparkContext.broadcast(surfaces)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as token ids, without BOS or EOS. Null or empty text gives an empty array."""
        encoder = self._encoder

        @arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            return encoder.value.encode(texts)

        # Mark as nondeterministic so the optimiser does not rerun the UDF for each use of the ids.
        return encode_pieces.asNondeterministic()(text)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an array of token ids to text. A null array decodes to null.

        Control tokens are skipped, null or out-of-range ids decode as the unknown piece, and
        invalid UTF-8 bytes are replaced with U+FFFD.
        """
        surfaces = self._surfaces
        unknown_id = self._unknown_id
        prefix = self._prefix

        @arrow_udf("binary")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            flat_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
            flat_ids = np.where(
                (flat_ids >= 0) & (flat_ids < len(surfaces.value)), flat_ids, unknown_id
            )
            offsets = batches.sizes_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            joined = pc.binary_join(
                batches.to_list_array(offsets, surfaces.value.take(flat_ids)), b""
            )
            without_prefix = pc.binary_replace_slice(joined, 0, len(prefix), b"")
            texts = pc.if_else(pc.starts_with(joined, prefix), without_prefix, joined)
            return pc.if_else(id_lists.is_valid(), texts, None)

        return make_valid_utf8(decode_pieces(ids).cast("string"))

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the ``token_ids``, ``n_tokens`` and ``round_trip`` columns.

        ``round_trip`` is true if the ids decode back to the text. Duplicate rows are preserved.
        """
        text = to_utf8_or_empty("text")
        encoded = drop_null_ids(docs).withColumn("token_ids", self.encode(text))
        with_counts = encoded.withColumn("n_tokens", size("token_ids").cast("long"))
        return with_counts.withColumn("round_trip", self.decode("token_ids") == text)


class _Encoder:
    """The executor-side encoder. Its segmenter keeps cached state across batches."""

    def __init__(
        self,
        pieces: dict[str, tuple[int, float]],
        merges: bool,
        byte_ids: dict[int, int],
        unknown_id: int,
        prefix: str,
        normaliser: bytes | None,
    ) -> None:
        self.segmenter = Segmenter(pieces, merges)
        self.byte_ids = byte_ids
        self.unknown_id = unknown_id
        self.prefix, self.normaliser = prefix, normaliser
        # Split words between bytes that are never adjacent in any piece, e.g. before a space.
        self.parts = np.ones((256, 256), bool)
        self.parts[:, 0x80:0xC0] = False
        pairs = {
            pair for piece in map(str.encode, pieces) for pair in zip(piece, piece[1:])
        }
        for pair in pairs:
            self.parts[pair] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        words, offsets = self._marked_words(texts.fill_null(""))
        dict_encoded = words.dictionary_encode()
        order = pc.sort_indices(dict_encoded.dictionary).to_numpy()
        ids_per_distinct_word = self._spell_out(
            *self.segmenter.segment(dict_encoded.dictionary.take(order).to_pylist())
        )
        ids_per_word = ids_per_distinct_word.take(
            np.argsort(order)[dict_encoded.indices.to_numpy()]
        )
        ids = ids_per_word.values.to_numpy()
        offsets = ids_per_word.offsets.to_numpy()[offsets]
        if not self.byte_ids:
            # Collapse consecutive unknown characters into one token.
            keep_mask = (ids != self.unknown_id) | (
                batches.segment_lag(ids, offsets, 1, -1) != ids
            )
            ids = ids[keep_mask]
            offsets = batches.sizes_to_offsets(keep_mask)[offsets]
        return batches.to_list_array(offsets, ids)

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if self.normaliser:
            processor = SentencePieceProcessor(model_proto=self.normaliser)
            normalised = processor.normalize(texts.to_pylist())
            text_bytes = [
                text.replace(_SPACE_MARKER, " ").encode() for text in normalised
            ]
        else:
            prefix = self.prefix.encode()
            text_bytes = [
                text and prefix + text for text in texts.cast(pa.binary()).to_pylist()
            ]
        content = b"".join(text_bytes)
        text_offsets = batches.sizes_to_offsets(list(map(len, text_bytes)))
        byte_values = np.frombuffer(content, np.uint8)
        is_boundary = np.ones(len(byte_values) + 1, bool)
        is_boundary[1:-1] = self.parts.ravel()[
            byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        ]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = pa.py_buffer(starts), pa.py_buffer(content)
        return pa.StringArray.from_buffers(len(starts) - 1, *buffers), np.searchsorted(
            starts, text_offsets
        )

    def _spell_out(self, ids: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
        """Return each word's token ids, using byte fallback for unknown characters if available."""
        offsets = batches.sizes_to_offsets(sizes)
        is_unknown = ids < 0
        if not self.byte_ids:
            return batches.to_list_array(
                offsets, np.where(is_unknown, self.unknown_id, ids)
            )
        char_bytes = [chr(~code).encode() for code in ids[is_unknown].tolist()]
        widths = np.ones(len(ids), np.int64)
        widths[is_unknown] = list(map(len, char_bytes))
        ids = np.repeat(ids, widths)
        ids[ids < 0] = [self.byte_ids[byte] for byte in b"".join(char_bytes)]
        return batches.to_list_array(batches.sizes_to_offsets(widths)[offsets], ids)


def _load(model_bytes: bytes) -> tuple[_Encoder, pa.Array]:
    """Parse a serialised model into an encoder and the surface bytes of each token id."""
    model = ModelProto.FromString(model_bytes)
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    piece_types = ModelProto.SentencePiece
    if (
        trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or trainer_spec.treat_whitespace_as_suffix
        or any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in model.pieces
        )
    ):
        raise ValueError(
            "Only unigram and BPE models with leading marks and plain pieces are read"
        )

    pieces, byte_ids, surfaces = {}, {}, []
    for token_id, entry in enumerate(model.pieces):
        if entry.type == piece_types.NORMAL:
            piece_text = entry.piece.replace(_SPACE_MARKER, " ")
            pieces[piece_text] = (token_id, entry.score)
            surfaces.append(piece_text.encode())
        elif entry.type == piece_types.BYTE:
            surfaces.append(bytes.fromhex(entry.piece[3:-1]))
            byte_ids[surfaces[-1][0]] = token_id
        else:
            surfaces.append(
                trainer_spec.unk_surface.encode()
                if entry.type == piece_types.UNKNOWN
                else b""
            )
    needs_normalisation = (
        normalizer_spec.precompiled_charsmap or normalizer_spec.remove_extra_whitespaces
    )
    encoder = _Encoder(
        pieces,
        merges=trainer_spec.model_type == TrainerSpec.BPE,
        byte_ids=byte_ids,
        unknown_id=trainer_spec.unk_id,
        prefix=" " if normalizer_spec.add_dummy_prefix else "",
        normaliser=model_bytes if needs_normalisation else None,
    )
    return encoder, pa.array(surfaces, pa.binary())
