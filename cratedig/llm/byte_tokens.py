"""Token counts and ids of byte-level BPE vocabularies (``tokenizers`` JSON files)."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cratedig.llm.words import MergeTable, WordMemo, text_slices

# White space as Unicode defines it; the pre-tokenizer splits on these characters.
SPACE = "\t-\r \x85\xa0  -     　"

# Latin letters, of which most words consist.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"

# Cuts only where the pre-tokenizer cuts too: a Latin word with the space before
# it, any other run without white space, and white space (without the last
# space, which belongs to the next word).
WORDS = re.compile(
    f" ?[{LATIN}]+(?=[{SPACE}.,!?]|\\Z)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
LATIN_WORD = re.compile(f" ?[{LATIN}]+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes, in
    order, for the characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class ByteVocabulary:
    """The merges of a byte-level BPE file, with its special strings."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]]
        left, right, merged = (np.array(x, np.int64) for x in zip(*((ids[a], ids[b], ids[a + b]) for a, b in pairs)))
        self.table = MergeTable(left, right, np.arange(len(pairs)), merged)
        self.byte_ids = np.array([ids[c] for c in byte_letters()], np.int32)
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of each word and how many it has, merging all pre-tokens of all words together.

        A Latin word is one pre-token. The library splits the others, as its
        tables tell which characters count as letters or numbers.
        """
        parts = [[w] if LATIN_WORD.fullmatch(w) else [w[a:b] for _, (a, b) in self.split(w)] for w in words]
        raw = [p.encode("utf-8") for ps in parts for p in ps]
        symbols = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        symbols, lengths = self.table.merge(symbols, np.fromiter(map(len, raw), np.int64, len(raw)))
        ends = np.cumsum([len(ps) for ps in parts])
        return symbols, np.diff(np.concatenate([[0], np.cumsum(lengths)])[ends], prepend=0)


@lru_cache(maxsize=2)
def _counter(path: str) -> tuple[ByteVocabulary, WordMemo]:
    vocabulary = ByteVocabulary(path)
    return vocabulary, WordMemo(vocabulary.merge_words)


def count_text_tokens(texts: list[str], path: str) -> np.ndarray:
    """Tokens of each text; a special string counts as one token and cuts the text around it."""
    vocabulary, memo = _counter(path)
    counts = []
    for some in text_slices(texts):
        words, marks = [], np.zeros(len(some), np.int64)
        for i, text in enumerate(some):
            if vocabulary.special and vocabulary.special.search(text):
                parts = vocabulary.special.split(text)
                marks[i] = len(parts) - 1
                words.append([w for part in parts for w in WORDS.findall(part)])
            else:
                words.append(WORDS.findall(text))
        counts.append(memo.counts(words) + marks)
    return np.concatenate(counts) if counts else np.empty(0, np.int64)


def token_count(text: Column, path: str) -> Column:
    """Number of tokens of a text column under the byte-level BPE file at ``path``.

    Null and empty texts have none. No begin, end or padding tokens are
    counted and nothing is truncated.
    """

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(count_text_tokens(batch.to_pylist(), path), pa.int64())

    return count(F.coalesce(text, F.lit("")))


def document_token_counts(docs: DataFrame, path: str, limit: int = 1024) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether it exceeds ``limit`` tokens.

    A null text counts as empty. Repeated rows are counted one by one; columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), token_count(text, path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


class ByteEncoder:
    """Token ids from the ``tokenizers`` library, each distinct word encoded once per worker."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = {b: c for b, c in enumerate(byte_letters())}
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._memo = WordMemo(self._encode_words)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        latin = [LATIN_WORD.fullmatch(w) is not None for w in words]
        # A Latin word is one pre-token, so the model alone gives its ids, from the letters of its bytes.
        letters = "\n".join(compress(words, latin)).encode("utf-8").decode("latin-1").translate(self._letters)
        spelled = iter(letters.split(self._letters[ord("\n")]))
        ids, lengths = [], []
        for word, one in zip(words, latin, strict=True):
            if one:
                found = [t.id for t in self._model.tokenize(next(spelled))]
            else:
                found = self._tokenizer.encode(word, add_special_tokens=False).ids
            ids += found
            lengths.append(len(found))
        return np.array(ids, np.int32), np.array(lengths, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one flat array, and each text's number of ids."""
        whole = {i for i, t in enumerate(texts) if any(s in t for s in self._special)}
        ids, lengths = self._memo.symbols([[] if i in whole else WORDS.findall(t) for i, t in enumerate(texts)])
        if not whole:
            return ids, lengths
        parts = np.split(ids, np.cumsum(lengths)[:-1])
        for i in whole:
            parts[i] = np.array(self._tokenizer.encode(texts[i], add_special_tokens=False).ids, np.int32)
        return np.concatenate(parts), np.array([len(p) for p in parts], np.int64)


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """The worker's encoder for a file, kept with its memory of words between tasks."""
    return ByteEncoder(path)


def default_vocabulary() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_document_token_counts(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    return document_token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), path or default_vocabulary())
