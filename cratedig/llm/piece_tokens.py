"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

Gives the ids of the ``sentencepiece`` library for BPE models with an identity
normalizer and byte fallback. The words of many texts are merged together as
flat arrays (see ``words.MergeTable``); characters outside the vocabulary
become one id per UTF-8 byte.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from cratedig.llm.words import MergeTable, WordMemo, text_slices

SPACE_MARK = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
PUNCTUATION = ".,!?\n"

# Smaller slices and memory of words than for counting, as ids and decoded texts take room too.
SLICE_CHARS = 500_000
MEMO_CHARS = 4_000_000

# The library decodes each byte that is not valid UTF-8 to one replacement character.
codecs.register_error("replace_each_byte", lambda e: ("�", e.start + 1))


class PieceVocabulary:
    """Pieces, merges and word boundaries of a SentencePiece BPE model."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(self.size)]
        plain = [i for i in range(self.size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        ids = {names[i]: i for i in plain}
        self.end_id = model.eos_id()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)

        # Characters that are no piece get a symbol of their own beyond the vocabulary.
        self.symbols = self.size + np.arange(0x110000, dtype=np.int32)
        for name, i in ids.items():
            if len(name) == 1:
                self.symbols[ord(name)] = i
        self.symbols[ord(" ")] = self.symbols[ord(SPACE_MARK)]
        self.table = self._merges(ids, {name: model.get_score(i) for name, i in ids.items()})
        self.words = self._word_pattern(ids)
        self.surface = [self._surface(model, i, name) for i, name in enumerate(names)]

    def _merges(self, ids: dict[str, int], scores: dict[str, float]) -> MergeTable:
        """Every way to join two symbols to a piece; pieces of higher score merge first."""
        ordered = sorted({-s for s in scores.values()})
        order = {s: rank for rank, s in enumerate(ordered)}
        rank = {name: order[-s] for name, s in scores.items()}
        long = [name for name in ids if len(name) > 1]
        tied = np.bincount([rank[name] for name in long], minlength=len(order)) > 1
        alone = {name for name in long if tied[rank[name]]}
        for name in long:
            parts = {name[i:j] for i in range(len(name)) for j in range(i + 2, len(name) + 1)} - {name}
            alone.update(p for p in parts if rank.get(p, -1) >= rank[name])
        symbol = lambda s: ids.get(s, int(self.symbols[ord(s)]) if len(s) == 1 else None)
        rows = [
            (left, right, rank[name], ids[name], name in alone)
            for name in long
            for cut in range(1, len(name))
            if (left := symbol(name[:cut])) is not None and (right := symbol(name[cut:])) is not None
        ]
        left, right, ranks, merged, single = map(np.array, zip(*rows))
        return MergeTable(left, right, ranks, merged, single)

    @staticmethod
    def _word_pattern(ids: dict[str, int]) -> re.Pattern:
        """Cuts texts only where no piece can reach across.

        That is before a space that follows another character, and between a
        Latin letter and those punctuation marks that no piece has after one.
        """
        if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", name) for name in ids):
            raise ValueError("a piece holds a space after another character, so words can't be encoded one by one")
        joined = {m[1] for name in ids for m in re.finditer(f"(?<=[{LATIN}])([{PUNCTUATION}])", name)}
        apart = "".join(c for c in PUNCTUATION if c not in joined)
        space = f" {SPACE_MARK}"
        return re.compile(f"[{space}]*[{LATIN}]+(?=[{space}{re.escape(apart)}]|\\Z)|[{space}]*[^{space}]+|[{space}]+")

    def _surface(self, model: SentencePieceProcessor, i: int, name: str) -> bytes:
        if model.is_byte(i):
            return bytes([int(name[3:5], 16)])
        if model.is_control(i):
            return b""
        return (" ⁇ " if model.is_unknown(i) else name.replace(SPACE_MARK, " ")).encode("utf-8")

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word and how many it has."""
        letters = self.symbols[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        symbols, lengths = self.table.merge(letters, np.fromiter(map(len, words), np.int64, len(words)))
        foreign = symbols >= self.size
        if not foreign.any():
            return symbols, lengths
        raw = [chr(c).encode("utf-8") for c in symbols[foreign] - self.size]
        size = np.ones(len(symbols), np.int64)
        size[foreign] = list(map(len, raw))
        ends = np.cumsum(size)
        spread = np.repeat(symbols, size)
        spread[np.repeat(foreign, size)] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return spread, np.diff(ends[np.cumsum(lengths) - 1], prepend=0)


class PieceCodec:
    """Encoder and decoder of one model with a memory of words."""

    def __init__(self, path: str):
        self.vocabulary = PieceVocabulary(path)
        self._memo = WordMemo(self.vocabulary.encode_words, MEMO_CHARS)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each closed by the end id, in one flat array, and each text's number of ids."""
        find = self.vocabulary.words.findall
        ids, lengths = self._memo.symbols([find(f" {t}") if t else [] for t in texts])
        return np.insert(ids, np.cumsum(lengths), self.vocabulary.end_id), lengths + 1

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the space that encoding puts in front."""
        surface = self.vocabulary.surface
        text = b"".join([surface[i] for i in ids]).decode("utf-8", "replace_each_byte")
        return text[text.startswith(" ") :]


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """The worker's codec for a model, kept with its memory of words between tasks."""
    return PieceCodec(path)


def decode_pieces(ids: Column, path: str) -> Column:
    """Texts of a column of id arrays; null stays null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = piece_codec(path)
        for batch in batches:
            yield pa.array([None if row is None else codec.decode(row) for row in batch.to_pylist()], pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Documents (doc_id, ids, decoded): encoded by the model with an end id, then decoded from the ids.

    Both happen in one worker, a few texts at a time. A null text gives the end
    id alone. Repeated rows are encoded one by one; columns other than
    ``doc_id`` and ``text`` are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(path)
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column("text").to_pylist(), SLICE_CHARS):
                ids, lengths = codec.encode(texts)
                ends = np.cumsum(lengths)
                decoded = [codec.decode(ids[end - n : end].tolist()) for end, n in zip(ends, lengths, strict=True)]
                lists = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(ids, pa.int32()))
                columns = [batch.column("doc_id").slice(done, len(texts)), lists, pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"])
                done += len(texts)

    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(encode, schema)


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_encode_documents(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Number of ids and digests of the ids and of the decoded text, per document."""
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path or default_model()).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
