"""Text operators against brute force, round trips and libraries, on small made-up texts with odd rows."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import near_duplicates as near_duplicates_module
from ledgerline.llm import suffix_tree_lm
from ledgerline.llm.byte_pairs import decode_tokens, encode_text
from ledgerline.llm.decontamination import contamination, words_of
from ledgerline.llm.language_id import learn_prototypes, predict_language
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.suffix_tree_lm import END, SuffixTree, score_texts

RANDOM = random.Random(3)
WORDS = [f"w{i}" for i in range(400)]
ODD = [None, "", "  \n ", "one", "¡Über-maß! 3.14 #", "a" * 30_000, "x <|endoftext|> y", "tab\tand\x1funit wide 😀👍🏽", "same text twice", "same text twice"]


def sentence(n):
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


def table(spark, texts):
    """Texts with an extra column whose name an operator uses itself."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")


def test_token_ids_match_the_tokenizers_library_and_decode_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [*ODD, sentence(50), "don't  stop\n\n now ", "".join(map(chr, range(1, 500)))]
    encoded = table(spark, texts).withColumn("ids", encode_text(spark, F.col("text"), path))
    for row in encoded.withColumn("back", decode_tokens(spark, F.col("ids"), path)).collect():
        expected = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected
        assert row["back"] == (row["text"] or "")


def test_texts_are_encoded_once_where_their_tokens_are_kept_and_decoded(spark, capsys):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = table(spark, ODD).select("doc_id", encode_text(spark, F.col("text"), path).alias("ids"))
    encoded.withColumn("back", decode_tokens(spark, F.col("ids"), path)).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython [encode(") == 1 and "decode(encode(" not in plan


def test_benchmark_passages_match_brute_force(spark):
    items = [(1, sentence(30)), (2, sentence(13)), (3, "w1 w2 w3"), (4, None), (5, "!!"), (6, sentence(20))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [*ODD, *(sentence(200) for _ in range(20))]
    texts += [f"{sentence(40)} {items[0][1].upper()} {sentence(10)}", f"{sentence(5)}, w1; w2 w3", items[1][1], " ".join(items[5][1].split()[2:16])]
    for row in contamination(table(spark, texts), benchmark).collect():
        words, hit, found = words_of((row["text"] or "").encode()), set(), set()
        for item, text in items:
            own = words_of((text or "").encode())
            size = min(13, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1 if own else 0):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
        assert (row["found"]["n_words"], row["n_hit"], row["found"]["item_ids"]) == (len(words), len(hit), sorted(found))
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_languages_of_texts_kept_out_of_training(spark):
    letters = {"aa": "abcdefg ", "bb": "hijklmn ", "cc": "éüßøç абв "}
    rows = [(i, "".join(RANDOM.choices(letters[lang], k=120)), lang) for i, lang in enumerate([*letters] * 30)]
    labelled = spark.createDataFrame([*rows, (900, None, "aa"), (901, "abc", None)], "doc_id long, text string, lang string")
    prototypes = learn_prototypes(labelled.where("doc_id < 60 or doc_id >= 900"))
    found = labelled.union(spark.createDataFrame([(902, "123 !", "und")], labelled.schema)).withColumn("p", predict_language(F.col("text"), prototypes))
    for row in found.collect():
        assert 0 <= row["p"]["score"] <= 1
        assert row["p"]["language"] == ("und" if row["doc_id"] in (900, 902) else row["lang"] or "aa")
    assert learn_prototypes(labelled.limit(0)) == {}


def test_near_duplicate_classes_match_brute_force(spark):
    texts = list(ODD)
    for _ in range(12):
        base = sentence(60).split()
        for edits in range(5):
            copy = list(base)
            for place in RANDOM.sample(range(60), edits % 3):
                copy[place] = "edited"
            texts.append(" ".join(copy).title())
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    found = near_duplicates(table(spark, texts)).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in found) == [
        (i, len(sets[i]), parent[i], parent[i] == i) for i in range(len(texts))
    ]
    assert near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_near_duplicates_that_share_a_large_template_are_found(spark, monkeypatch):
    """Pairs at similarity 0.754 among documents at 0.67, in nodes that branch several times."""
    monkeypatch.setattr(near_duplicates_module, "SMALL_NODE", 120)
    template, texts = [f"t{i}" for i in range(84)], []
    for pair in range(200):
        shared = [f"s{pair}-{i}" for i in range(6)]
        texts += [" ".join([*template, *shared, *(f"o{pair}-{side}-{i}" for i in range(14))]) for side in range(2)]
    found = near_duplicates(table(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i in range(400)}


def test_suffix_tree_chances_sum_to_one_and_base_is_exact(spark):
    tree = SuffixTree([(0, 0, 97, 5), (0, 0, 98, 3), (1, 97, 98, 3), (2, 24930, 97, 2)])
    for context in (b"", b"a", b"ab", b"zzab"):
        assert sum(tree.chance(context, b) for b in range(256)) == pytest.approx(1)
    texts = [*ODD, *(sentence(80) for _ in range(40))]
    documents = table(spark, texts)
    tokens = [[*(t or "").encode().lower().split(), END] for t in texts]
    learnt = [t for i, own in enumerate(tokens) if i % 5 for t in own]
    for row in score_texts(documents, F.col("doc_id") % 5 != 0).collect():
        own = tokens[row["doc_id"]]
        base = sum(np.log10((learnt.count(t) + 0.5) / (len(learnt) + 0.5 * (len(set(learnt)) + 1))) for t in own)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(t in learnt for t in own), len(learnt))
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    assert zlib.crc32(b"1") == spark.range(1, 2).select(F.crc32(F.col("id").cast("string").cast("binary"))).first()[0]


def test_suffix_tree_keeps_every_context_with_enough_evidence(spark, monkeypatch):
    """Against the tree in memory; most windows are looked up by the join."""
    monkeypatch.setattr(suffix_tree_lm, "HEAD_WINDOWS", 50)
    texts = [*ODD, *(sentence(60) for _ in range(30)), *["xabcdef1 yabcdef2"] * 20]
    bodies = [b" ".join((t or "").encode().lower().split()) + END for t in texts]
    counts = {}
    for body in (b for i, b in enumerate(bodies) if i % 5):
        data = END * 7 + b" " + body
        for at in range(8, len(data)):
            for size in range(8):
                counts.setdefault(data[at - size : at], Counter())[data[at]] += 1

    def gain(context):
        own, shorter = counts[context], counts[context[1:]]
        return sum(n * np.log(n / own.total() / (shorter[b] / shorter.total())) for b, n in own.items())

    kept = [c for c in counts if not c or gain(c) >= 4.001]
    assert max(map(len, kept)) == 7
    tree = SuffixTree((len(c), int.from_bytes(c, "big"), b, n) for c in kept for b, n in counts[c].items())
    for row in score_texts(table(spark, texts), F.col("doc_id") % 5 != 0, least_gain=4.001).collect():
        data = END * 7 + b" " + bodies[row["doc_id"]]
        assert row["score"] == pytest.approx(sum(np.log10(tree.chance(data[at - 7 : at], data[at])) for at in range(8, len(data))))


def test_windows_travel_once_for_each_part_and_in_few_bytes():
    """Equal windows of all of a part's texts are asked for together; each takes far less than its eight bytes."""
    texts = [sentence(200).encode() for _ in range(400)]
    part = pa.RecordBatch.from_arrays([pa.array(texts), pa.array([i % 5 != 0 for i in range(400)])], ["text", "learnt"])
    windows, n = suffix_tree_lm._windows_of(part, 0, 1)
    bodies = [b" ".join(t.split()) + END for t in texts]
    assert len(set(windows.tolist())) == len(windows) and (np.diff(windows.astype(object)) > 0).all()
    assert n.sum() == sum(len(body) for i, body in enumerate(bodies) if i % 5)
    packed = suffix_tree_lm._pack(np.diff(windows, prepend=np.uint64(0)))
    assert len(packed) < 4 * len(windows)
    assert (np.cumsum(suffix_tree_lm._unpack(packed, len(windows)), dtype=np.uint64) == windows).all()


def test_window_groups_are_ranges_of_even_size_that_keep_heads_whole(monkeypatch):
    """Ascending windows need no other order to be asked for by group."""
    monkeypatch.setattr(suffix_tree_lm, "HEAD_WINDOWS", 500)
    bodies = [" ".join(sentence(300).split()).encode() + END for _ in range(20)]
    windows = np.sort(suffix_tree_lm._windows(bodies))
    ends, met = suffix_tree_lm._distinct(suffix_tree_lm._windows(bodies, 2).astype(np.uint64))
    starts = suffix_tree_lm.group_starts(ends, met)
    groups = np.searchsorted(starts, windows, "right")
    heads = windows >> np.uint64(40)
    assert len(starts) > 5 and (np.diff(starts.astype(object)) > 0).all()
    assert len(set(zip(heads.tolist(), groups.tolist()))) == len(set(heads.tolist()))
    assert np.bincount(groups).max() <= 500 + np.unique(heads, return_counts=True)[1].max() + len(bodies)
