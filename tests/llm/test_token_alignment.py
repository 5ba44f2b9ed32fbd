"""Token groups, links and corpus counts against a byte-by-byte comparison."""

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from knockwise.llm import queries, token_alignment

TEXTS = [
    "Tokenizers disagree: unbelievable, isn't it?  Two  spaces\n\nand\tlines.",
    " starts with a space",
    "Größe, año, élan, 漢字, 😀👩‍👩‍👧 and \x00 \x85 \xa0",
    "aaaaaaaaaaaaaaaaaaaaaaaa 1234567890 !!!!!!",
    "<|endoftext|> <s> </s> [INST] <0x41> are plain text",
    "a ▁ is not given back",
    "Tokenizers disagree: unbelievable, isn't it?",
    "x",
    " ",
    "",
    None,
    "long " * 4_000,
    "z" * 50_000,
]


@pytest.fixture(scope="module")
def tokenizers():
    library, pieces = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    folder = os.environ["TOKENIZER_DIR"]
    first = library.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    return first, pieces.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def spelt(tokenizers, text):
    """Ids and bytes of both tokenizers' tokens, or none."""
    if not text:
        return [], []
    first, second = tokenizers
    letters = token_alignment.byte_letters()
    found = first.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(letters[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
    pieces = zip(second.encode(text), second.encode(text, out_type=str))
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
        return [], []
    return a, b


def worked_out(a, b):
    """Groups and linked pairs of ids, found at every byte."""
    at_a, at_b = ([i for i, (_, t) in enumerate(side) for _ in t] for side in (a, b))
    links = Counter((a[i][0], b[j][0]) for i, j in set(zip(at_a, at_b)))
    groups, i, j = [], 0, 0
    for at in range(len(at_a)):
        last = at + 1 == len(at_a)
        if last or (at_a[at] != at_a[at + 1] and at_b[at] != at_b[at + 1]):
            groups.append(([t for t, _ in a[i : at_a[at] + 1]], [t for t, _ in b[j : at_b[at] + 1]]))
            i, j = at_a[at] + 1, at_b[at] + 1
    return groups, links


@pytest.mark.parametrize("common", [200_000, 3, 0.5])
def test_against_every_byte(spark, tokenizers, tmp_path, monkeypatch, common):
    """With few pairs, or none, common enough to be broadcast the figures stay the same."""
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    rows = [(i, t, None) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], 1), (None, "no id", 2)]
    spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.align_tokenizers(spark, str(tmp_path)).collect()
    expected = [(i, *spelt(tokenizers, t)) for i, t, _ in rows]
    assert sum(not a for _, a, _ in expected) == 3
    parts = [(i, len(a), len(b), *worked_out(a, b)) for i, a, b in expected]
    total = sum((links for *_, links in parts), Counter())
    highest = {}
    for (_, b), n in total.items():
        highest[b] = max(highest.get(b, 0), n)
    wanted = []
    for i, n_a, n_b, groups, links in parts:
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        best = sum(n for pair, n in links.items() if total[pair] == highest[pair[1]])
        wanted.append((i, n_a, n_b, len(groups), digest, links.total(), best, sum(n * total[p] for p, n in links.items())))
    assert sorted(map(tuple, found), key=repr) == sorted(wanted, key=repr)


def test_groups_and_links_are_whole(spark, tokenizers, docs):
    folder = os.environ["TOKENIZER_DIR"]
    pair = token_alignment.read_tokenizers(spark, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    aligned = token_alignment.align(docs, pair)
    assert aligned.count() == docs.count()
    rebuilt = aligned.where("id = 3").select(F.flatten("groups.a").alias("a"), F.flatten("groups.b").alias("b")).first()
    text = docs.where("doc_id = 3").first().text
    assert rebuilt.a == tokenizers[0].encode(" " + text, add_special_tokens=False).ids
    assert rebuilt.b == tokenizers[1].encode(text)


def test_no_documents(spark, empty_folder):
    assert queries.align_tokenizers(spark, empty_folder).count() == 0
