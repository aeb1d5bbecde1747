"""Token ids against the tokenizer itself, and limits that bind; all texts are made up."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np

from seatrace.llm import mixing, packing


def test_ids_equal_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["plain words,  two spaces\n\nand lines\t.", "before <|endoftext|>after<|endoftext|>", "<|endoftext|>", "<|endof text|>",
             "no break space it's 12", "Zürich ñandú 東京 🙂\r\n", " ", "<|endoftext", "|> next text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {i: [] for i in range(len(texts))}
    for p in sorted(packing.pack_documents(docs, with_ids=True).collect(), key=lambda p: (p.doc_id, p.start)):
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        found[p.doc_id] += p.ids
    assert found == {i: coder.encode(t, add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}


def test_every_limit_binds(spark):
    pick = np.random.default_rng(2)
    docs = spark.createDataFrame([(i, "word " * int(n), int(n) // 2 if i % 3 else None) for i, n in enumerate(pick.integers(1, 90, 300))],
                                 "doc_id long, text string, asked long").coalesce(1)
    pieces = packing.pack_documents(docs, max_tokens=128, max_segments=4, max_loss=80, prompt_tokens="asked").collect()
    asked = {r.doc_id: r.asked or 0 for r in docs.collect()}
    tokens, segments, loss = Counter(), Counter(), Counter()
    for p in pieces:
        tokens[p.sequence_id] += p.length
        segments[p.sequence_id] += 1
        loss[p.sequence_id] += max(0, p.start + p.length - max(p.start + 1, asked[p.doc_id]))
    assert (max(tokens.values()), max(segments.values()), max(loss.values())) == (128, 4, 80)
    assert sum(tokens.values()) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())


def test_mixing_keeps_columns_with_any_name(spark):
    docs = spark.createDataFrame([(1, "a b", None, 5, 6), (2, "c", "x", 7, 8)], "doc_id long, text string, source string, _plan int, `_copy.x` int")
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and set(mixed.collect()) <= set(docs.collect())
