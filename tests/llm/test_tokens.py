"""Encoders against the tokenizers' own libraries, and packing and token files by round trip."""

import random
import zlib
from collections import defaultdict

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm.packing import closest_fill, pack_sequences, read_definition
from orderlake.llm.pieces import PieceBpe, decode_pieces, encode_pieces
from orderlake.llm.token_files import byte_encoder, read_token_files, with_checksums, write_token_files
from orderlake.llm.word_cache import WordBpe

ODD = list("aabbeerst1' \n\t \xa0é½\x1c\x85.▁ΩΣİK中́😀ß　\x00")


def odd_texts():
    random.seed(1)
    return ["".join(random.choices(ODD, k=random.randint(0, 50))) for _ in range(5000)] + ["a" * 3000, "ab" * 900, "", " ", "   ", "<s></s><0x0A>", "<|endoftext|>"]


def ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_word_and_byte_tokenizers(rows, tokenizers_dir):
    special = ["Ends <|endoftext|>here", "<|startoftext|> <|EndOfText|>\n<|endoftext|><|endoftext|", "x" + " " * 2_000_000 + "y"]
    texts = [*odd_texts(), *special, *(text or "" for _, text, *_ in rows)]
    words = WordBpe(read_definition("word_bpe_49k.json", tokenizers_dir))
    encode = byte_encoder(read_definition("byte_bpe_50k.json", tokenizers_dir))
    for name, own in (("word_bpe_49k.json", lambda text: ids(words.encode(text))), ("byte_bpe_50k.json", lambda text: encode(text).tolist())):
        library = Tokenizer.from_file(f"{tokenizers_dir}/{name}")
        for text, encoding in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
            assert own(text) == encoding.ids, repr(text[:80])


def test_pieces_match_the_library(tokenizers_dir):
    with open(f"{tokenizers_dir}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    own, library = PieceBpe(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = odd_texts()
    encoded = own.encode(texts)
    expected = library.encode(texts, add_bos=True, add_eos=True)
    assert [ids(e) for e in encoded] == expected
    assert own.decode(encoded) == library.decode(expected)
    random.seed(2)
    any_ids = [[random.choice([1, 2, *range(3, 259), *range(259, 900)]) for _ in range(random.randint(0, 12))] for _ in range(2000)]
    assert own.decode([np.array(i, "<u4").tobytes() for i in any_ids]) == library.decode(any_ids)


def test_piece_round_trip(docs, rows, no_docs, tokenizers_dir):
    with open(f"{tokenizers_dir}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    found = decode_pieces(encode_pieces(docs, model), model).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(((r.doc_id, r.text) for r in found), key=key) == sorted(((r[0], (r[1] or "").replace("▁", " ")) for r in rows), key=key)
    assert encode_pieces(no_docs, model).count() == 0


def test_closest_fill():
    random.seed(3)
    for _ in range(200):
        lengths, capacity = [random.randint(1, 40) for _ in range(9)], random.randint(1, 120)
        sums = {sum(n for i, n in enumerate(lengths) if pick >> i & 1) for pick in range(1 << 9)}
        chosen = closest_fill(lengths, capacity)
        assert len(set(chosen)) == len(chosen)
        assert sum(lengths[i] for i in chosen) == max(s for s in sums if s <= capacity)


def test_packed_sequences_hold_every_id_once(docs, rows, no_docs, tokenizers_dir):
    definition = read_definition("word_bpe_49k.json", tokenizers_dir)
    encode = WordBpe(definition).encode
    pieces = pack_sequences(docs.where("doc_id <> 4"), definition, capacity=512).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        texts[p.doc_id].append((p.start, p.length, bytes(p.ids), p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, text, *_ in rows:
        if doc_id not in (None, 4):
            expected = encode(text or "") + (2).to_bytes(4, "little")
            parts = sorted(texts[doc_id])
            assert b"".join(p[2] for p in parts) == expected
            assert [p[0] for p in parts] == np.cumsum([0, *(p[1] for p in parts)])[:-1].tolist()
            assert {p[3] for p in parts} == {len(expected) // 4}
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= 512 and total.bit_count() == 1
    assert pack_sequences(no_docs, definition).count() == 0


def test_token_files(spark, docs, rows, no_docs, tokenizers_dir, scratch):
    definition = read_definition("byte_bpe_50k.json", tokenizers_dir)
    write_token_files(docs, definition, f"{scratch}/tokens")
    tokens = read_token_files(spark, f"{scratch}/tokens")
    encode, start = byte_encoder(definition), 0
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    for row, (_, text, *_) in zip(tokens.orderBy("start").collect(), ordered, strict=True):
        expected = [*encode(text or "").tolist(), 0]
        assert (row.start, row.n_tokens, row.ids) == (start, len(expected), expected)
        start += len(expected)
    sums = {r.start: r.ids_crc32 for r in with_checksums(tokens).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in tokens.collect()}
    assert tokens.where(F.col("doc_id") == 7).count() == 1
    write_token_files(no_docs, definition, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0
