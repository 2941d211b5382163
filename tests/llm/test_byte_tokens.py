"""Byte-pair encoding and tokenizer alignment against the tokenizer libraries; all texts are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from mixlens.llm import byte_pairs, jobs, token_alignment, unit_memory
from mixlens.llm.common import stored

SCHEMA = "doc_id long, text string, id string, token_ids string, portion string"
SAMPLES = ["", None, " ", "The quick brown fox — “jumps”.\n\n\tIndented  twice", "<|endoftext|> <s></s> <0x41>", "a▁b",
           "日本語 漢字 😀😀  \n\n x", "\x00 a\x85b\xa0c", "ha " * 3000, "x" * 50_000, "it's they'll I'D", "0123456789 " * 9]


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    alphabets = ("ab", "aab ", "the n", "=-", "\n \t", "éèê漢字😀", "stand ", "09.,")
    return SAMPLES + ["".join(pick.choice(a) for _ in range(pick.randrange(80))) for a in alphabets for _ in range(40)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Also a repeated row, a null id and columns named like the operators' own."""
    rows = [(i, t, "a", "b", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None)], SCHEMA)


def test_ids_equal_the_library_and_decode(docs, texts):
    path = model("byte_bpe_50k.tiktoken")
    told = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={t: i for i, t in enumerate(byte_pairs.read_ranks(path))})
    rows = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, path), path).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == told.encode_ordinary(text) and bytes(r.decoded) == text.encode()
        assert r.n_tokens * 4 == len(r.token_ids)


def test_merges_follow_rank_and_place():
    tokens = [bytes([b]) for b in range(256)] + [b"aa", b"ab", b"aba", b"aaa"]
    told = tiktoken.Encoding("own", pat_str=".+", mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    words = ["aaaa", "aaaaa", "abab", "aab", "b", "aba", "aaabaaba"]
    ids, sizes = byte_pairs.MergeReplay(byte_pairs.Merges(tokens)).learn(words)
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == list(map(told.encode_ordinary, words))


def test_a_rank_file_with_gaps_is_refused(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="without gaps"):
        byte_pairs.read_ranks(str(tmp_path / "ranks"))


def test_memory_starts_anew_when_full():
    memory = unit_memory.UnitMemory(lambda units: (np.arange(len(units), dtype=np.int32), np.ones(len(units), np.int64)), 400)
    assert memory.encode([["a", "b", "a"], [], ["c"]])[0].tolist() == [0, 1, 0, 2]
    ids, ends = memory.encode([["c", "d"], ["c"]])
    assert ids.tolist() == [0, 1, 0] and ends.tolist() == [0, 2, 3] and len(memory.known) == 2


def merged(a, b, size_a, size_b):
    """Links and groups of two id lists, one pair after the other."""
    links, groups, i, j, end_a, end_b, start = [], [], 0, 0, 0, 0, (0, 0)
    while i < len(a):
        links.append((a[i], b[j]))
        after_a, after_b = end_a + size_a(a[i]), end_b + size_b(b[j])
        if after_a <= after_b:
            i, end_a = i + 1, after_a
        if after_b <= after_a:
            j, end_b = j + 1, after_b
        if after_a == after_b:
            groups.append("|".join(",".join(map(str, ids)) for ids in (a[start[0]:i], b[start[1]:j])))
            start = i, j
    return links, ";".join(groups)


@pytest.mark.parametrize("portion", [token_alignment.PORTION_BYTES, 2000])
def test_alignment_against_a_plain_merge(spark, docs, texts, monkeypatch, portion):
    monkeypatch.setattr(token_alignment, "PORTION_BYTES", portion)
    first = Tokenizer.from_file(model("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=model("piece_bpe_32k.model"))
    spelled = token_alignment.byte_level_tokens(model("byte_bpe_50k.json"))
    pieces = [b"." if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in range(32_000)]

    found, counts = {}, Counter()
    for i, text in [*enumerate(texts), (3, texts[3]), (None, "no id")]:
        a, b = [], []
        if text and "▁" not in text:  # a marker in the text itself comes back as a blank
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        links, groups = merged(a, b, lambda t: len(spelled[t]), lambda t: len(pieces[t]))
        counts.update(links)
        found[i] = len(a), len(b), links, groups
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))

    aligned = stored(token_alignment.align_documents(
        docs, model("byte_bpe_50k.json"), model("piece_bpe_32k.model"), with_groups=True), "test-aligned")
    assert all(r.groups == found[r.doc_id][3] for r in aligned.collect())
    pairs = token_alignment.pair_counts(aligned)
    assert {(r.a, r.b): (r.n, r.best) for r in pairs.collect()} == {k: (n, n == most[k[1]]) for k, n in counts.items()}
    rows = token_alignment.score_links(aligned, pairs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        n_a, n_b, links, groups = found[r.doc_id]
        assert (r.n_a, r.n_b, r.n_links, r.n_groups) == (n_a, n_b, len(links), groups.count("|"))
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert (r.n_best, r.count_sum) == (sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links))


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for job in (jobs.document_byte_tokens, jobs.tokenizer_alignment):
        assert job(spark, str(tmp_path)).collect() == []
