"""Sharding, archives, URL verdicts, vector search and tool calls on small made-up rows."""

import hashlib
import json
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.sharding import shard_of, with_slots
from ledgerline.llm.tool_calls import link_tool_calls, plain_numbers, steps
from ledgerline.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls, train_url_model
from ledgerline.llm.vector_search import nearest_vectors
from ledgerline.llm.warc import read_archives, write_archives


def test_a_further_shard_only_takes_records_and_weights_count(spark):
    keys = spark.range(20_000).select("id", shard_of(F.col("id"), [1, 1, 2]).alias("shard"), shard_of(F.col("id"), [1, 1, 2, 1]).alias("grown"))
    assert keys.where("grown != shard and grown != 3").isEmpty()
    shares = {r["shard"]: r["count"] / 20_000 for r in keys.groupBy("shard").count().collect()}
    assert abs(shares[2] - 0.5) < 0.02 and abs(shares[0] - 0.25) < 0.02
    slots = with_slots(keys.union(keys.limit(5)), "shard", "id").groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("different"))
    assert all(r["n"] == r["last"] + 1 == r["different"] for r in slots.collect())


def test_archives_read_back_with_revisits(spark, tmp_path):
    pages = [(1, "http://a/\r\nX: 1", "same"), (2, None, "same"), (3, "http://b", None), (4, "http://c", "é" * 50_000), (5, "http://d", ""), (6, "u", "a\r\n\r\nb")]
    folder = f"file://{tmp_path}/archives"
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {int(r["record_id"]): r for r in read_archives(spark, folder).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6] and all(r["verified"] for r in found.values())
    assert {k: r["refers_to"] for k, r in found.items()} == {1: "2", 2: None, 3: "5", 4: None, 5: None, 6: None}
    for key, _, html in pages:
        assert found[key]["payload_bytes"] == len((html or "").encode())
        if found[key]["record_type"] == "response":
            assert hashlib.sha1(found[key]["payload"]).digest() == hashlib.sha1((html or "").encode()).digest()


def test_the_longest_rule_wins_and_the_model_judges_the_rest(spark):
    rules = [Rule(ALLOW, "org", "/"), Rule(BLOCK, "example.org", "/es/")]
    labelled = [(f"http://{w}{i}.net/{w}", b) for i in range(8) for w, b in (("casino", 1), ("library", 0))]
    model = train_url_model(spark.createDataFrame(labelled, "url string, blocked int"))
    urls = ["http://WWW.Example.org/es/1?q", "http://example.org/en", "http://badexample.org/es/", "http://casino77.com/x#y", "http://library.com", "http://org", None, "org/es/"]
    judged = [tuple(r) for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules, model).select("host", "path", "rule", "verdict").collect()]
    assert judged[0] == ("www.example.org", "/es/1", "example.org/es/", BLOCK)
    assert judged[1][2:] == ("org/", ALLOW) and judged[2][2:] == ("org/", ALLOW)
    assert judged[3] == ("casino77.com", "/x", None, BLOCK) and judged[4] == ("library.com", "", None, ALLOW)
    assert judged[5][2] is None and judged[6][:3] == judged[7][:3] == ("", "", None)


def test_neighbours_reach_the_recall_of_brute_force(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(3000, 16))
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9050, [0.0] * 16), (9100, [float("nan")] * 16), (9150, [None] * 16)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    got = {}
    for row in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(row["query_id"], []).append(row["vec_id"])
    hits = 0
    for query in range(0, 3000, 50):
        scores = (unit @ unit[query]).round(12)
        scores[query] = -2
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:5]) & set(got[query]))
    assert sorted(got) == list(range(0, 3000, 50)) and hits / 300 >= 0.9
    assert got[100] == [101, 102, 103, 104, 105]


def test_calls_are_linked_ordered_and_checked(spark):
    calls = [("c", f"k{i}", i, "add", json.dumps({"b": i, "a": "x"}), f"k{i - 1}" if i else None) for i in range(9)]
    calls += [("c", "loop1", 20, "add", "[1]", "loop2"), ("c", "loop2", 21, "other", "{", "loop1"), ("c", "free", 22, "add", '{"a": 1, "z": 2}', "gone")]
    calls += [("c", "unplaced", None, "add", "{}", None)]
    results = [("c", "k1", 30, "second"), ("c", "k1", 29, "first"), ("c", "lost", 31, "?"), ("c", "unplaced", 32, "!")]
    parameters = [("add", "a", "string", True), ("add", "b", "integer", True)]
    linked = link_tool_calls(
        spark.createDataFrame(calls, "conversation string, call_id string, position int, tool string, arguments string, after string"),
        spark.createDataFrame(results, "conversation string, call_id string, position int, content string"),
        spark.createDataFrame(parameters, "tool string, name string, type string, required boolean"),
    )
    rows = linked.collect()
    assert [r["result_position"] for r in rows if r["link"] == "further result"] == [30]
    found = {r["call_id"]: r for r in rows if r["link"] != "further result"}
    assert [found[f"k{i}"]["step"] for i in range(9)] == list(range(9))
    assert found["k1"]["message"] == '{"arguments":{"a":"x","b":1},"id":"k1","name":"add","result":"first"}'
    assert found["loop1"]["step"] is None and found["free"]["step"] == 0 and found["lost"]["link"] == "no call"
    assert found["k2"]["message"] == '{"arguments":{"a":"x","b":2},"id":"k2","name":"add","result":null}'
    assert found["unplaced"]["link"] == "linked" and found["unplaced"]["position"] is None
    assert found["free"]["faults"] == ["missing b", "not string a", "unknown z"]
    assert found["loop1"]["faults"] == ["not an object"] and found["loop2"]["faults"] == ["unknown tool"]


def slow_steps(waits):
    """The longest chain before every call, by going round until nothing changes; None in or behind a circle."""
    found = {call: 0 for call, before in waits.items() if not before & waits.keys()}
    while ready := [c for c in waits if c not in found and waits[c] & waits.keys() <= found.keys()]:
        found |= {c: 1 + max(found[b] for b in waits[c] & waits.keys()) for c in ready}
    return {call: found.get(call) for call in waits}


def test_calls_wait_for_several_others(spark):
    choose = random.Random(8)
    conversations = {"none": {"a": set()}, "circle": {"a": {"b", "c"}, "b": {"a"}, "c": set(), "d": {"a", "c"}, "e": {"c", "gone"}}, "self": {"a": {"a"}}}
    conversations["chain"] = {f"{i}": {f"{i - 1}"} for i in range(60)}
    for n in range(25):
        size = choose.randint(1, 14)
        ahead = 2 if n % 5 == 0 else 0  # some wait for later calls, which may close circles
        conversations[f"{n}"] = {f"{i}": {f"{choose.randrange(i + ahead)}" for _ in range(choose.randint(0, 3)) if i + ahead} for i in range(size)}
    rows = [(name, call, b) for name, waits in conversations.items() for call, before in waits.items() for b in before or {None}]
    found = {(r["conversation"], r["call_id"]): r["step"] for r in steps(spark.createDataFrame(rows, "conversation string, call_id string, after string")).collect()}
    assert found == {(name, call): step for name, waits in conversations.items() for call, step in slow_steps(waits).items()}


def test_equal_numbers_are_written_alike(spark):
    alike = {
        "100": ["100", "1e2", "100.0", "1.0E+2", "1000e-1", "0.1e3"],
        "-0.015": ["-0.015", "-1.5e-2", "-0.01500", "-15E-3"],
        "0": ["0", "0.0", "0e5"],
        "12345678901234567890123": ["12345678901234567890123", "1.2345678901234567890123e22"],
        "7": ["7", "7.000"],
    }
    rows = [(f'{{"s": "1e2, \\\\\\" 2.0", "n": [{n}, {{"1.0":{n} }},{n}]}}', plain) for plain, ways in alike.items() for n in ways]
    table = spark.createDataFrame(rows, "text string, plain string")
    for row in table.select("plain", F.to_json(F.parse_json(plain_numbers(F.col("text")))).alias("json")).collect():
        assert row["json"] == f'{{"n":[{row["plain"]},{{"1.0":{row["plain"]}}},{row["plain"]}],"s":"1e2, \\\\\\" 2.0"}}'
    huge = spark.createDataFrame([("[1e50]",), ("[10e49]",), (f"[1{'0' * 50}]",)], "text string")
    assert huge.select(F.to_json(F.parse_json(plain_numbers(F.col("text"))))).distinct().count() == 1
