"""Token counts, ids and stored planes agree with the public tokenizer libraries."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cratedig.llm.byte_tokens import byte_encoder, count_text_tokens, document_token_counts
from cratedig.llm.id_planes import pack_block, read_id_planes, unpack_block, write_id_planes
from cratedig.llm.piece_tokens import decode_pieces, encode_documents, piece_codec

PARTS = ["a", "the", "é", " ", "  ", "\n", "\t", "\x1c", "\x85", "'s", "<|endoftext|>", "½", "ж", "日本", ".", "!!", "12", "😀",
         " ", "▁", "ing", "_", "a" * 40, "tatata", "ence", "///", "</s>"]


def mixed_texts(n=3000):
    draw = random.Random(7)
    return ["", "ab" * 2000, *("".join(draw.choices(PARTS, k=draw.randint(1, 25))) for _ in range(n))]


def test_byte_tokens_equal_the_library(byte_vocabulary):
    texts = mixed_texts()
    want = [e.ids for e in Tokenizer.from_file(byte_vocabulary).encode_batch(texts, add_special_tokens=False)]
    assert count_text_tokens(texts, byte_vocabulary).tolist() == [len(ids) for ids in want]
    ids, lengths = byte_encoder(byte_vocabulary).encode(texts)
    assert lengths.tolist() == [len(i) for i in want] and ids.tolist() == [i for one in want for i in one]


def test_pieces_equal_the_library(piece_model):
    texts, library, codec = mixed_texts(), SentencePieceProcessor(model_file=piece_model), piece_codec(piece_model)
    want = [ids + [library.eos_id()] for ids in library.encode(texts)]
    ids, lengths = codec.encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == want
    assert [codec.decode(i) for i in want] == library.decode(want)


def test_document_counts_and_pieces(docs, no_docs, byte_vocabulary, piece_model):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    counts = {r.doc_id: r for r in document_token_counts(docs, byte_vocabulary, limit=500).collect()}
    library = Tokenizer.from_file(byte_vocabulary)
    for doc_id, text in texts.items():
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert tuple(counts[doc_id]) == (doc_id, len(text.encode()), n, n > 500)
    model = SentencePieceProcessor(model_file=piece_model)
    for row in encode_documents(docs, piece_model).collect():
        assert row.ids == [*model.encode(texts[row.doc_id]), 2] and row.decoded == model.decode(row.ids)
    assert document_token_counts(no_docs, byte_vocabulary).count() == encode_documents(no_docs, piece_model).count() == 0


def test_blocks_round_trip():
    ids = np.random.default_rng(1).integers(0, 2**32, 1001, np.uint32)
    assert (unpack_block(pack_block(ids)) == ids).all() and len(unpack_block(pack_block(ids[:0]))) == 0


def test_planes_give_back_every_document(spark, docs, no_docs, byte_vocabulary, tmp_dir):
    twice = docs.union(docs.where("doc_id = 5"))
    write_id_planes(twice, os.path.join(tmp_dir, "planes"), byte_vocabulary)
    library, start = Tokenizer.from_file(byte_vocabulary), 0
    got = sorted(tuple(r)[:4] for r in read_id_planes(spark, os.path.join(tmp_dir, "planes")).collect())
    want = []
    for doc_id, text in sorted((r.doc_id, r.text or "") for r in twice.collect()):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert got == want
    write_id_planes(no_docs, os.path.join(tmp_dir, "none"), byte_vocabulary)
    assert read_id_planes(spark, os.path.join(tmp_dir, "none")).count() == 0


def test_every_character_before_a_contraction_counts_as_the_library_does(byte_vocabulary):
    texts = [f"{chr(c)}'ll" for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    tokenizer = Tokenizer.from_file(byte_vocabulary)
    for i in range(0, len(texts), 100_000):
        some = texts[i : i + 100_000]
        assert count_text_tokens(some, byte_vocabulary).tolist() == [len(e.ids) for e in tokenizer.encode_batch(some, add_special_tokens=False)]


def test_stored_ids_decode_to_the_same_texts(docs, piece_model):
    encoded = encode_documents(docs, piece_model)
    assert encoded.where(~decode_pieces(F.col("ids"), piece_model).eqNullSafe(F.col("decoded"))).count() == 0
