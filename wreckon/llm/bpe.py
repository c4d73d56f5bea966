"""Encode text to token ids and back, using byte-level BPE files in the ``tokenizers`` JSON format.

Text is preprocessed with the file's normalizer and pre-tokenizer, then encoded by ``backtracking``.
Ids are decoded through an offset table into the concatenated token bytes.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType
from tokenizers import Tokenizer

from wreckon.arrays import Batches, register_pickle_by_value
from wreckon.llm.backtracking import BacktrackingEncoder
from wreckon.llm.frames import get_unique_column_name
from wreckon.llm.memo import BoundedCache
from wreckon.llm.tasks import CHUNK_LENGTH, broadcast_model, pieces, text_or_empty
from wreckon.operators.columns import named

MAX_CACHED_FIELDS = 150_000
MAX_CACHED_WORDS = 450_000
SLICE_LENGTH = 1 << 20

_TOKEN_ID_DTYPE = np.dtype("<u4")

# Bytes that map to themselves in the byte-level alphabet; the rest map to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)
_BYTE_TO_CODE_POINT = {
    byte: code_point for code_point, byte in _CODE_POINT_TO_BYTE.items()
}

# The most common kind of field: Latin-1 letters with optional trailing punctuation.
_SIMPLE_FIELD_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@]*)")

# Even when tokens include spaces, a visible character followed by a space is always a word boundary.
_SPACED_FIELD_PATTERN = re.compile(rb".*?[!-~](?= )|.+", re.DOTALL)


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_pre_tokenizer = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_token_options = ("normalized", "lstrip", "rstrip", "single_word")
    if (
        model["type"] != "BPE"
        or last_pre_tokenizer.get("type") != "ByteLevel"
        or last_pre_tokenizer["add_prefix_space"]
        or (spec["decoder"] or last_pre_tokenizer)["type"] != "ByteLevel"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


def _split_simple_field(field: str) -> list[str] | None:
    """Pre-tokenize a simple field as a fast path for lowercasing tokenizers; return ``None`` for other fields."""
    if not (match := _SIMPLE_FIELD_PATTERN.fullmatch(field)):
        return None
    letters, punctuation = match[1].lower(), match[2]
    word = (
        letters
        if letters.isascii()
        else letters.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
    )
    return [word, punctuation] if punctuation else [word]


class Encoder:
    """Encodes text to token ids, packed as little-endian 32-bit integers.

    Text is split on whitespace into fields, which are pre-tokenized into words. Ids are cached at both levels.
    """

    def __init__(self, spec: dict):
        model = spec["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.words = BacktrackingEncoder(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        tokenizer = Tokenizer.from_str(
            json.dumps({**spec, "model": {**model, "vocab": {}, "merges": []}})
        )
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.drops_blanks = self._split("a \t\n\v\f\r b") == ["a", "b"]
        self.added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self.added, key=len, reverse=True))
        self.added_pattern = re.compile(b"(%b)" % (b"|".join(longest_first) or b"(?!)"))
        # Enable the simple-field fast path only if it matches the tokenizer on every character it accepts.
        simple_chars = [
            chr(code)
            for code in range(256)
            if _SIMPLE_FIELD_PATTERN.fullmatch(f"a{chr(code)}")
        ]
        probe = "".join(sorted(simple_chars, key=str.isalpha, reverse=True))
        self.splits_plainly = self._split(probe) == _split_simple_field(probe)
        self.field_ids = BoundedCache(self._encode_field, MAX_CACHED_FIELDS)
        self.word_ids = BoundedCache(self._encode_word, MAX_CACHED_WORDS)

    def _split(self, text: str) -> list[str]:
        normalized = (
            self.normalizer.normalize_str(text) if self.normalizer is not None else text
        )
        return [word for word, _ in self.splitter.pre_tokenize_str(normalized)]

    def _encode_word(self, word: str) -> bytes:
        return np.array(self.words.encode(word), _TOKEN_ID_DTYPE).tobytes()

    def _encode_field(self, field: bytes) -> bytes:
        text = field.decode(errors="replace")
        words = self.splits_plainly and _split_simple_field(text) or self._split(text)
        return b"".join([self.word_ids[word] for word in words])

    def _fields(self, text: bytes) -> Iterator[Iterable[bytes]]:
        """Split the text into fields and return them in bounded batches."""
        if self.drops_blanks:
            return map(bytes.split, pieces(text))
        return batched(
            map(re.Match.group, _SPACED_FIELD_PATTERN.finditer(text)), CHUNK_LENGTH
        )

    def encode(self, text: bytes) -> bytes:
        """Encode the text to packed ids. Added tokens, such as an end-of-text marker, are matched first."""
        ids = []
        for part in self.added_pattern.split(text):
            if part in self.added:
                ids.append(
                    self.added[part].to_bytes(_TOKEN_ID_DTYPE.itemsize, "little")
                )
            else:
                ids += (
                    b"".join(map(self.field_ids.__getitem__, fields))
                    for fields in self._fields(part)
                )
        return b"".join(ids)


class Decoder:
    """Decodes token ids using a buffer of concatenated token bytes and each token's start offset."""

    def __init__(self, spec: dict):
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        if spec["decoder"]:
            id_to_bytes = {
                token_id: token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
                for token_id, token in id_to_token.items()
            }
        else:
            id_to_bytes = {
                token_id: token.encode() for token_id, token in id_to_token.items()
            }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        self.spellings = b"".join(token_bytes)
        self.offsets = np.cumsum([0, *map(len, token_bytes)], dtype=np.int64)
        self.separator = b"" if spec["decoder"] else b" "

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text, skipping null and out-of-vocabulary ids."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.spellings)]
        vocabulary = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        )
        flat_ids = np.asarray(ids.flatten().fill_null(-1))
        unknown_indices = np.flatnonzero((flat_ids < 0) | (flat_ids >= len(vocabulary)))
        starts = np.asarray(ids.offsets) - ids.offsets[0].as_py()
        tokens = vocabulary.take(np.delete(flat_ids, unknown_indices))
        token_lists = pa.LargeListArray.from_arrays(
            starts - np.searchsorted(unknown_indices, starts), tokens
        )
        joined = pc.binary_join(
            token_lists, pa.scalar(self.separator, pa.large_binary())
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _unpack_ids(packed: list[bytes]) -> pa.ListArray:
    """Unpack binary ids into lists, ignoring trailing bytes that do not form a complete id."""
    id_lists = [
        np.frombuffer(ids, "<i4", len(ids) // _TOKEN_ID_DTYPE.itemsize)
        for ids in packed
    ]
    return pa.array(id_lists, pa.list_(pa.int32()))


def _convert_column(
    df: DataFrame,
    column: str,
    source: Column,
    result_ddl: str,
    convert: Callable[[pa.Array], list[pa.Array]],
) -> DataFrame:
    """Replace ``column`` with the ``result_ddl`` columns, computed by applying ``convert`` to ``source``.

    The output is larger than the input, so each batch is converted and yielded in slices.
    """
    result_schema = StructType.fromDDL(result_ddl)
    temp_column = get_unique_column_name(df, "_source")
    input_df = df.withColumn(temp_column, source).drop(column, *result_schema.names)

    def convert_batches(batches: Batches) -> Batches:
        for batch in batches:
            values = batch.column(temp_column)
            passthrough = batch.drop_columns(temp_column)
            lengths = (
                pc.list_value_length(values)
                if pa.types.is_list(values.type)
                else pc.binary_length(values)
            )
            _, starts, counts = np.unique(
                np.cumsum(lengths) // SLICE_LENGTH,
                return_index=True,
                return_counts=True,
            )
            for start, count in zip(starts, counts, strict=True):
                columns = [
                    *passthrough.slice(start, count).columns,
                    *convert(values.slice(start, count)),
                ]
                yield pa.record_batch(
                    columns, [*passthrough.column_names, *result_schema.names]
                )
        # Workers are reused, and Arrow's memory pool would otherwise retain these buffers across jobs.
        pa.default_memory_pool().release_unused()

    return input_df.mapInArrow(
        convert_batches,
        StructType([*input_df.drop(temp_column).schema, *result_schema]),
    )


class Codec:
    """Encodes and decodes DataFrames with a tokenizer file, without a shuffle.

    Output matches the ``tokenizers`` library with no special tokens added or skipped, and without
    truncation or padding. Each input row produces one output row, including duplicates. Null or empty
    text encodes to no ids, and null ids decode to an empty string. Empty input returns an empty
    DataFrame. Other columns pass through, unless a result column of the same name overwrites them.
    """

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        self.encoder = Encoder(spec)
        self.decoder = Decoder(spec)

    def encode(
        self,
        docs: DataFrame,
        text_column: str = "text",
        packed: bool = False,
        round_trip: bool = False,
    ) -> DataFrame:
        """Replace the text column with ``token_ids`` and ``n_tokens``.

        Ids are returned as an array or, if ``packed``, as binary little-endian 32-bit integers, the
        format used by training shards. ``round_trip`` also decodes them into a ``decoded`` column.
        """
        codec_broadcast = broadcast_model(
            docs.sparkSession, (self.encoder, self.decoder)
        )

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            encoder, decoder = codec_broadcast.value
            encoded = [encoder.encode(text) for text in texts.to_pylist()]
            ids = _unpack_ids(encoded)
            columns = [
                pa.array(encoded, pa.binary()) if packed else ids,
                ids.value_lengths().cast(pa.int64()),
            ]
            return [*columns, decoder.decode(ids)] if round_trip else columns

        result_ddl = (
            f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
        )
        source = text_or_empty(named(text_column)).cast("binary")
        return _convert_column(
            docs,
            text_column,
            source,
            f"{result_ddl}, decoded string" if round_trip else result_ddl,
            encode_batch,
        )

    def decode(self, encoded: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Replace the ids column (array or packed binary) with a ``decoded`` text column."""
        decoder_broadcast = broadcast_model(encoded.sparkSession, self.decoder)
        packed = isinstance(encoded.schema[ids_column].dataType, BinaryType)

        def decode_batch(ids: pa.Array) -> list[pa.Array]:
            return [
                decoder_broadcast.value.decode(
                    _unpack_ids(ids.to_pylist()) if packed else ids
                )
            ]

        source = F.coalesce(named(ids_column), F.lit(b"") if packed else F.array())
        return _convert_column(
            encoded, ids_column, source, "decoded string", decode_batch
        )


register_pickle_by_value(__name__)
