"""SentencePiece encoding and decoding, with large documents distributed across the cluster.

A document that fits in one chunk is encoded without a shuffle. Longer documents are split into
fixed-length chunks, even mid-word. Each chunk yields a max-plus transfer matrix from its entry
states to its exit states. A scan over a document's matrices, which doesn't need the text, picks
the state at every boundary. The chunks are then backtraced independently (``piece_lattice``).

Token ids match the ``sentencepiece`` library, which is used here only to normalize text.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from airstrata.llm.arrays import blocks, byte_lengths, unflatten_bytes, flatten_bytes
from airstrata.llm.piece_lattice import (
    SPACE,
    Chunk,
    PieceLattice,
    find_boundary_states,
    read_model,
)
from airstrata.llm.rows import (
    broadcast_object,
    checkpoint_and_free_shuffles,
    get_unused_column_name,
)

CHUNK_SIZE = 2**15

_VALUES_PER_BATCH = 2**20
_ENCODED_SCHEMA = (
    StructType()
    .add("token_ids", ArrayType(IntegerType()))
    .add("round_trips", "boolean")
)
_DECODED_SCHEMA = StructType().add("text", "string")
_CHUNK_SCHEMA = "text_hash string, number long, text string, start long, stop long"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame, model_file: str | Path, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``round_trips`` (whether decoding restores it).

    Supports unigram and BPE models. Texts longer than ``chunk_size`` bytes are split into chunks
    of ``chunk_size`` characters. Null text gives null ids, empty text gives an empty list, and
    duplicate rows get the same result. BPE has no ties; unigram ties are broken arbitrarily.
    Invalid UTF-8 bytes are read as U+FFFD, including in the round-trip check.
    """
    model_bytes = Path(model_file).read_bytes()
    lattice = broadcast_object(docs.sparkSession, PieceLattice(model_bytes))
    decoder = _Decoder(model_bytes)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = lattice.value.encode(
            [lattice.value.normalized(t or "") for t in texts.to_pylist()]
        )
        round_trips = pc.equal(decoder.decode(ids), texts).fill_null(True)
        masked_ids = pa.ListArray.from_arrays(
            ids.offsets, ids.values, mask=texts.is_null()
        )
        return [masked_ids, round_trips]

    docs = docs.drop(*_ENCODED_SCHEMA.names).withColumn(
        "text", F.make_valid_utf8("text")
    )
    is_large = F.coalesce(F.octet_length("text") > chunk_size, F.lit(False))
    passthrough_schema = docs.drop("text").schema
    small_encoded = _convert_in_batches(
        docs.filter(~is_large),
        "text",
        encode_batch,
        passthrough_schema,
        _ENCODED_SCHEMA,
    )

    join_key = get_unused_column_name(docs, "text_hash")
    large_docs = docs.filter(is_large).withColumn(join_key, F.sha2("text", 256))
    tokenized = _tokenize_distinct_texts(
        large_docs.select(F.col(join_key).alias("text_hash"), "text"),
        lattice,
        chunk_size,
    )
    round_trips = (F.sha2("text", 256) == F.col("text_hash")).alias("round_trips")
    checked = decode(tokenized, model_file).select(
        "text_hash", "token_ids", round_trips
    )
    large_encoded = large_docs.drop("text").join(
        checked, large_docs[join_key] == checked["text_hash"]
    )
    return small_encoded.union(
        large_encoded.drop(large_docs[join_key]).drop(checked["text_hash"])
    )


def decode(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Add a ``text`` column decoded from ``token_ids``.

    The original text is restored exactly, except for the model's normalization and the
    character U+2581, which decodes to a space. A null id list gives null. Control pieces are
    skipped, each invalid UTF-8 byte becomes U+FFFD, and null or out-of-vocabulary ids become
    the surface form of the model's unknown piece.
    """
    decoder = _Decoder(Path(model_file).read_bytes())
    df = df.drop("text")
    return _convert_in_batches(
        df, "token_ids", lambda ids: [decoder.decode(ids)], df.schema, _DECODED_SCHEMA
    )


def _convert_in_batches(
    df: DataFrame,
    input_col: str,
    convert: Callable[[pa.Array], list[pa.Array]],
    passthrough_schema: StructType,
    added_schema: StructType,
) -> DataFrame:
    """Return passthrough columns plus the converted ``input_col``, in batches smaller than a UDF's."""
    schema = StructType([*passthrough_schema, *added_schema])

    def convert_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(_value_lengths(batch[input_col]), _VALUES_PER_BATCH):
                sub_batch = batch[block]
                columns = [
                    *sub_batch.select(passthrough_schema.names).columns,
                    *convert(sub_batch[input_col]),
                ]
                yield pa.record_batch(columns, schema.names)

    return df.mapInArrow(convert_partition, schema)


def _value_lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return pc.list_value_length(values).fill_null(0).to_numpy()
    return byte_lengths(values)


def _tokenize_distinct_texts(
    texts: DataFrame, lattice: Broadcast, chunk_size: int
) -> DataFrame:
    """Return ``text_hash`` and ``token_ids`` for each distinct text."""

    def split_into_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_hash, text in zip(batch["text_hash"].to_pylist(), batch["text"]):
                text_chunks = lattice.value.chunks(
                    lattice.value.normalized(text.as_py()), chunk_size
                )
                rows = [
                    (text_hash, index, *chunk)
                    for index, chunk in enumerate(text_chunks)
                ]
                yield pa.record_batch(
                    list(zip(*rows)), ["text_hash", "number", *Chunk._fields]
                )

    @F.arrow_udf("array<array<double>>")
    def compute_transfer_matrix(structs: pa.Array) -> pa.Array:
        matrices = (
            lattice.value.transfer_matrix(Chunk(**struct.as_py())) for struct in structs
        )
        return pa.array(
            [matrix.tolist() for matrix in matrices], pa.list_(pa.list_(pa.float64()))
        )

    def select_boundary_states(doc_chunks: pa.Table) -> pa.Table:
        doc_chunks = doc_chunks.sort_by("number")
        states = find_boundary_states(
            [np.array(matrix.as_py()) for matrix in doc_chunks["matrix"]]
        )
        state_columns = {"entry": states[:-1], "exit": states[1:]}
        return pa.table({name: doc_chunks[name] for name in chunk_keys} | state_columns)

    def backtrace(structs: pa.Array) -> pa.Array:
        rows = (struct.as_py() for struct in structs)
        ids = [
            lattice.value.backtrace(Chunk(**r["chunk"]), r["entry"], r["exit"])
            for r in rows
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    chunk_keys = ["text_hash", "number"]
    chunk_struct = F.struct(*Chunk._fields).alias("chunk")
    chunks = checkpoint_and_free_shuffles(
        texts.mapInArrow(split_into_chunks, _CHUNK_SCHEMA).distinct()
    )
    boundary_states = (
        chunks.select(
            *chunk_keys, compute_transfer_matrix(chunk_struct).alias("matrix")
        )
        .groupBy("text_hash")
        .applyInArrow(
            select_boundary_states,
            "text_hash string, number long, entry long, exit long",
        )
    )
    chunk_token_ids = F.arrow_udf(backtrace, "array<int>")(
        F.struct(chunk_struct, "entry", "exit")
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("number", "ids")))
    return (
        chunks.join(boundary_states, chunk_keys)
        .select(*chunk_keys, chunk_token_ids.alias("ids"))
        .groupBy("text_hash")
        .agg(F.flatten(sorted_chunks["ids"]).alias("token_ids"))
    )


class _Decoder:
    """Vectorized decoder that looks up the bytes for a whole batch of token ids."""

    def __init__(self, model_bytes: bytes):
        model = read_model(model_bytes)

        def get_surface(piece) -> bytes:
            if piece.type == piece.BYTE:
                return bytes.fromhex(piece.piece[3:5])
            if piece.type == piece.UNKNOWN:
                return model.trainer_spec.unk_surface.encode()
            return (
                piece.piece.replace(SPACE, " ").encode()
                if piece.type == piece.NORMAL
                else b""
            )

        # Encoding prepends a space to each text, so the first piece is looked up without it.
        has_dummy_prefix = model.normalizer_spec.add_dummy_prefix
        initial_surfaces = [
            get_surface(p)[has_dummy_prefix and p.piece.startswith(SPACE) :]
            for p in model.pieces
        ]
        self._size = len(model.pieces)
        self._surfaces = pa.array(
            [*map(get_surface, model.pieces), *initial_surfaces], pa.large_binary()
        )
        self._is_visible = byte_lengths(self._surfaces) > 0
        self._unknown = next(
            i for i, p in enumerate(model.pieces) if p.type == p.UNKNOWN
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        list_offsets = np.append(0, np.cumsum(_value_lengths(id_lists)))
        visible_indices = np.append(
            np.flatnonzero(self._is_visible.take(ids)), len(ids)
        )
        first_visible = visible_indices[
            np.searchsorted(visible_indices, list_offsets[:-1])
        ]
        ids[first_visible[first_visible < list_offsets[1:]]] += self._size
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        texts = [
            _decode_utf8(content)
            for content in unflatten_bytes(data, byte_offsets[list_offsets]).to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", content.decode(errors="surrogateescape"))
