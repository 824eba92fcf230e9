"""Token ids against the tokenizer, an exact cover of every document, and the number of sequences."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from legwise.llm import packing

from .tables import WORDS, documents, odd_documents


def check_cover(docs, size):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, size=size).toPandas()
    want = []
    for row in docs.select("doc_id", "text").collect():
        ids = np.array(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        first = len(ids) % size or size
        cuts = [0, *range(first, len(ids) + 1, size)] if len(ids) > size else [0, len(ids)]
        want += [(row.doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    got = [tuple(None if x != x else int(x) for x in r)
           for r in pieces[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False)]
    assert sorted(got, key=str) == sorted(want, key=str)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum()
        assert (sequence["offset"] == ends - sequence["length"]).all() and ends.iloc[-1] <= size
    return pieces["sequence_id"].nunique(), -(-pieces["length"].sum() // size)


def test_documents_are_covered_exactly(spark):
    texts = [" ".join(WORDS[:n % 17] * (n % 5)) for n in range(200)]
    texts += ["a <|endoftext|> b", "<|endoftext|>", " <|endoftext|><|endoftext|>é \n", "<|endoftext"]
    used, least = check_cover(documents(spark, texts), 64)
    assert used <= least + 2


def test_odd_rows(spark):
    check_cover(odd_documents(spark), 2048)
    assert packing.pack_documents(odd_documents(spark).limit(0)).count() == 0


def test_two_documents_replace_the_smallest_one_where_they_fit_better():
    plan = packing.plan_packing({6: 1, 3: 1, 2: 2}, 10)
    # 6 and 3 leave a gap of 1; the two of length 2 fill it instead of the 3.
    assert plan.n_sequences == 2
    assert plan.place(np.array([6, 2, 2]), np.array([0, 0, 1]))[0].tolist() == [0, 0, 0]
