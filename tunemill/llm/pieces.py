"""Encode documents as SentencePiece ids and decode them back to text, without a shuffle."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.llm.piece_transducer import PieceModel, Transducer, parse_model
from tunemill.llm.tasks import map_texts

DEFAULT_MODEL = "piece_bpe_32k.model"

_MAX_CACHED_CHARACTERS = 5_000_000


def load_model(path: str | None = None) -> PieceModel:
    """Load a local `.model` file, defaulting to `DEFAULT_MODEL` in $TOKENIZER_DIR."""
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    return parse_model(model_path.read_bytes())


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add `token_ids` and a `round_trips` flag indicating whether they decode back to `text`.

    The ids match the SentencePiece library's, without BOS or EOS tokens. As in SentencePiece,
    U+2581 in the input is treated as a space and does not round-trip. Ties between paths are broken
    in favour of the longer last piece.

    Null or empty texts produce no ids. Long texts are encoded in linear time without truncation.
    Rows are processed independently, so duplicates are preserved and empty input gives empty
    output. Existing `token_ids` and `round_trips` columns are overwritten; all others pass through.
    """

    def build_encoder():
        transducer = Transducer(model)
        decode = _build_decoder(model)
        path_cache = _ShortestPathCache(transducer)

        def encode(texts: pa.Array) -> pa.Array:
            segments = transducer.segments(texts.to_pylist())
            dict_encoded = segments.values.dictionary_encode()
            paths = [
                path_cache[segment]
                for segment in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            ]
            segment_paths = pa.array(paths, pa.binary()).take(dict_encoded.indices)
            paths_by_text = pa.ListArray.from_arrays(segments.offsets, segment_paths)
            packed_ids = pc.binary_join(paths_by_text, b"").to_pylist()
            offsets = (
                np.cumsum([0, *map(len, packed_ids)]) // np.dtype(np.int32).itemsize
            )
            ids = pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(packed_ids), np.int32)
            )
            round_trips = pc.equal(decode(ids), texts.cast(pa.binary()))
            return pa.StructArray.from_arrays(
                [ids, round_trips], ["token_ids", "round_trips"]
            )

        return encode

    encoded = map_texts(
        "text", build_encoder, "token_ids array<int>, round_trips boolean"
    )
    return documents.withColumns(
        {name: encoded[name] for name in ("token_ids", "round_trips")}
    )


def decode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `token_ids` into the `text` column.

    A null list decodes to null and an empty list to an empty string. Control ids produce no text,
    null and out-of-vocabulary ids are treated as unknown, and invalid UTF-8 becomes U+FFFD.
    """
    decoded = F.arrow_udf(_build_decoder(model), "binary")("token_ids")
    return documents.withColumn("text", F.make_valid_utf8(decoded.cast("string")))


def _build_decoder(model: PieceModel) -> Callable[[pa.ListArray], pa.Array]:
    surfaces = pa.array(model.surfaces)
    unknown_id = model.unknown_id
    has_dummy_prefix = model.adds_space

    def decode(id_lists):
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, unknown_id)
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        )
        pieces = pa.ListArray.from_arrays(
            offsets, surfaces.take(ids), mask=id_lists.is_null()
        )
        decoded = pc.binary_join(pieces, b"")
        if not has_dummy_prefix:
            return decoded
        return pc.replace_substring_regex(decoded, "^ ", "", max_replacements=1)

    return decode


class _ShortestPathCache(dict):
    """Cache of shortest paths for recent segments. Words repeat, so the hit rate is high."""

    def __init__(self, transducer: Transducer):
        self.search = transducer.shortest_path
        self.room = _MAX_CACHED_CHARACTERS

    def __missing__(self, segment: str) -> bytes:
        if self.room < 0:
            self.clear()
            self.room = _MAX_CACHED_CHARACTERS
        self.room -= len(segment)
        path = self[segment] = self.search(segment)
        return path
