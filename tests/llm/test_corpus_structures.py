"""Trees over documents and conversations, and token streams, against plain versions in Python."""

import hashlib
import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arenalytics.llm.byte_pairs import MergeRules
from arenalytics.llm.manifest import build_manifest, folded_root, row_digest
from arenalytics.llm.prefix_trie import prefix_nodes
from arenalytics.llm.text_tokens import TextDecoder, _blocks, decode_ids, encode_texts


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Top digest, and each leaf's path as (before, after) for every level."""
    paths, below = [[] for _ in nodes], [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(low, min(low + 8, len(nodes))) for low in range(0, len(nodes), 8)]
        for run in runs:
            for n in run:
                for leaf in below[n]:
                    paths[leaf].append(("".join(nodes[run[0]:n]), "".join(nodes[n + 1:run[-1] + 1])))
        below = [[leaf for n in run for leaf in below[n]] for run in runs]
        nodes = [digest(*(nodes[n] for n in run)) for run in runs]
    return nodes[0], paths


def test_manifest_matches_plain_hash_trees(spark):
    sizes = {None: 1, "a": 4100, "b": 9, "é": 64}  # 4100 leaves are more than one block
    keys = [(group, n if n else None) for group, size in sizes.items() for n in range(size)]
    rows = spark.createDataFrame(keys, "lang string, doc_id long").repartition(5)
    leaves = rows.select("*", row_digest(F.col("lang"), F.col("doc_id")).alias("leaf"), F.lit(1).alias("size"), F.lit("x").alias("a.b"))
    found = build_manifest(leaves, "lang", "doc_id")
    assert found.columns == ["lang", "doc_id", "leaf", "size", "a.b", "subroot", "root", "before", "after"]

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"
    tops = {group: tree([digest(field(group), field(n or None)) for n in range(size)]) for group, size in sizes.items()}
    root, upper = tree([top for top, _ in tops.values()])
    expected = {(group, n or None): (top, root, *map(list, zip(*[*path, *above])))
                for (group, (top, paths)), above in zip(tops.items(), upper) for n, path in enumerate(paths)}
    assert {(r.lang, r.doc_id): (r.subroot, r.root, r.before, r.after) for r in found.collect()} == expected
    assert found.where(folded_root(F.col("leaf"), F.col("before"), F.col("after")) != F.col("root")).count() == 0


def test_manifest_of_none_one_and_repeated_rows(spark):
    leaves = spark.createDataFrame([("a", 1, digest("x"))], "lang string, doc_id long, leaf string")
    assert build_manifest(leaves.limit(0), "lang", "doc_id").collect() == []
    assert [tuple(r) for r in build_manifest(leaves, "lang", "doc_id").collect()] == [("a", 1, digest("x"), digest("x"), digest("x"), [], [])]
    twice = build_manifest(leaves.union(leaves), "lang", "doc_id").collect()
    assert {r.root for r in twice} == {digest(digest("x"), digest("x"))} and len(twice) == 2


def test_prefix_nodes_match_plain_counts_for_any_shards(spark):
    rng = np.random.default_rng(1)
    # Turns made up for this test.
    talks = {n: [("user" if d % 2 else "bot", "abé"[:int(rng.integers(1, 4))]) for d in range(int(rng.integers(0, 6)))] for n in range(300)}
    talks |= {n: [("user", "same"), (None, None)] for n in range(1000, 1400)} | {70_000: [("user", "same"), ("", "")]}
    schema = "conv_id long, turns array<struct<role:string,text:string>>, n int, first string"
    table = spark.createDataFrame([(n, turns or None, 1, "x") for n, turns in talks.items()] + [(None, [("a", "b")], 1, "x")], schema)
    members = defaultdict(list)
    for n, turns in talks.items():
        turns = [(role or "", text or "") for role, text in turns]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((n, depth == len(turns)))
    expected = set()
    for start, own in members.items():
        under = [p for p in members if p[:len(start)] == start]
        ends = ",".join(str(n) for n, ending in sorted(own) if ending)
        expected.add((min(own)[0], len(start), min(members[start[:-1]])[0] if start else None, len(own),
                      sum(len(p) == len(start) + 1 for p in under), sum(not any(q[:-1] == p for q in members if q) for p in under),
                      sum((len(members[p]) - 1) * len(p[-1][1]) for p in under if p), digest(ends)))
    for size in (2, 7, 10_000):
        found = prefix_nodes(table, size).collect()
        assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert prefix_nodes(table.limit(0)).count() == 0


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


TEXTS = [None, "", " \t\n ", "Hello, World's  naïve café!", "İstanbul Σας 中文測試 <|endoftext|>x<|startoftext|> a\x1cb\x85c éx",
         "😀👍🏽!! don't WE'LL 12345 ½ ²", "́́ ̈a ǅ ŉ ß ẞ K Å", "สวัสดีครับ مرحبا بالعالم", "x" * 9000, "thisisaverylongword" * 700]


def test_texts_are_encoded_and_decoded_as_by_the_library(spark):
    vocabulary = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(vocabulary)
    docs = spark.createDataFrame([(n, text, [n]) for n, text in enumerate(TEXTS)] + [(3, "again", [0])], "doc_id long, text string, ids array<int>")
    found = decode_ids(encode_texts(docs, vocabulary), vocabulary).collect()
    expected = [library.encode(text or "", add_special_tokens=False).ids for text in [*TEXTS, "again"]]
    assert sorted((r.doc_id, r.ids, r.text) for r in found) == sorted(
        (n, ids, library.decode(ids, skip_special_tokens=False)) for n, ids in zip([*range(len(TEXTS)), 3], expected))
    assert encode_texts(docs.limit(0), vocabulary).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_streamed_tokens_are_those_of_the_whole_word(name):
    rules = MergeRules(tokenizer_file(name))
    rng = np.random.default_rng(2)
    for letters in ("a", "ab", "etaoinshrdlu"):
        word = np.frombuffer("".join(rng.choice(list(letters), 6000)).encode(), np.uint8)
        symbols = rules.symbols(word, np.array([len(word)]))
        whole, _ = rules.merge(symbols.copy(), np.array([len(symbols)]))
        runs = list(rules.stream(symbols, 500))
        assert len(runs) > 3 and np.concatenate(runs).tolist() == whole.tolist()


def test_characters_cut_between_runs_of_ids_are_joined():
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    ids = Tokenizer.from_str(vocabulary).encode("日本語 é😀").ids
    decoder = TextDecoder(vocabulary)
    assert "".join(decoder.stream([n] for n in ids)) == "日本語 é😀"
    assert decoder.decode(np.array(ids[:1])) == "日" or "�" in decoder.decode(np.array(ids[:1]))


def test_little_text_is_encoded_at_a_time():
    texts = pa.RecordBatch.from_pydict({"text": [b"a" * 100_000] * 50 + [None]})
    blocks = list(_blocks([texts], "text", pc.binary_length))
    assert sum(block.num_rows for block in blocks) == 51 and max(block.num_rows for block in blocks) <= 20
