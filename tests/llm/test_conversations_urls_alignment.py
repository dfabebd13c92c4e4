"""Conversation repair and tokenizer alignment against brute force, URL filters on held-out URLs."""

from collections import Counter
import hashlib
from itertools import accumulate
import os
import random

import pytest
from pyspark.sql import functions as F

from meterline.llm import alignment, conversations, urls

VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")
BYTE_LEVEL, PIECES = (os.path.join(VOCABULARIES, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SPACES = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """Least (cost, audit, lines) by trying every edit at every turn, for (role, text) turns."""
    following = {"": "su", "s": "u", "u": "a", "a": "u"}
    roles = {"u": "user", "a": "assistant"}
    seen, faults = set(), []
    for turn in turns:
        said = turn[1].strip(SPACES)
        faults.append("blank" if not said else "duplicate" if turn in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add(turn)
    best = {s: (0, "", ()) if s in ("", "a") else (99, "", ()) for s in following}

    def inserted(best):
        for _ in range(3):
            best = {s: min([best[s], *((c + 2, "I" + e, (roles[n] + ":", *t)) for n in following[s] if n != "s" for c, e, t in [best[n]])]) for s in following}
        return best

    best = inserted(best)
    for (role, text), fault in reversed(list(zip(turns, faults, strict=True))):
        more, now = int(fault == "truncated"), {}
        for state, allowed in following.items():
            ways = [(best[state][0] + 3, "D" + best[state][1], best[state][2])]
            if fault in (None, "truncated"):
                for n in allowed:
                    cost, edits, lines = best[n]
                    if role[:1] == n:
                        ways.append((cost + more, "K" + edits, (f"{role}:{text}", *lines)))
                    if n != "s":
                        ways.append((cost + more + 2, "R" + edits, (f"{roles[n]}:{text}", *lines)))
            now[state] = min(ways)
        best = inserted(now)
    return *best[""], Counter(faults)


@pytest.mark.parametrize("partitions", [1, 7])
def test_repairs_are_the_cheapest_whatever_the_partitions(spark, partitions):
    # Chat turns made up for this test; conversation 0 is long enough to be cut into several chunks.
    draw = random.Random(5)
    texts = ["Yes.", "No", "", " \n", "Why?", None, *(f"Reply {i}." for i in range(300))]
    rows = []
    for conv in [0] * 400 + [None] * 9 + [c for c in range(1, 60) for _ in range(c % 9)]:
        rows.append((conv, len(rows), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), draw.choice(texts), 1))
    rows.append((99, None, "user", "One.", 1))
    rows.append((99, 7, "assistant", "Two.", 1))
    rows.append((99, 7, "assistant", "Two.", 1))
    rows.append((99, 9, "user", "Three.", 1))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": str(partitions)}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        edits = conversations.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, chunk int"))
        if partitions > 1:
            assert edits.where("conv_id = 0").select("chunk").distinct().count() > 1
        found = {r["conv_id"]: r for r in conversations.repair_report(edits).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    grouped = {}
    for conv, _, role, text, _ in rows:
        grouped.setdefault(conv, []).append((role or "", text or ""))
    assert set(found) == set(grouped)
    for conv, turns in grouped.items():
        cost, audit, lines, faults = cheapest(turns)
        got = found[conv]
        assert (got["cost"], got["audit"]) == (cost, audit), conv
        assert got["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults[f] for f in ("blank", "duplicate", "truncated")]
        pairs = zip(turns, turns[1:], strict=False)
        assert got["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairs)
    assert found[99]["gaps"] == 1


def test_repair_of_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(conversations.repair(none)).collect() == []


def test_groups_and_links_match_brute_force(spark):
    import sentencepiece
    from tokenizers import Tokenizer

    texts = [None, "", " ", "one", "Don't <|endoftext|> <s> stop", "a  b\n\n c\t\x00", "▁ under", "Ünï 漢字 🙂 " * 40, "again " * 3000, "x" * 5000, "again and again", "again and again"]
    a, b = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    expected, links = [], []
    for text in texts:
        ids_a, ids_b, ends = [], [], [[], []]
        if text and b.decode(b.encode(text)) == text and "▁" not in text:
            # A byte-level token has one letter for each byte.
            ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            lengths = [len(a.id_to_token(i)) for i in ids_a], [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b]
            ends = [list(accumulate(n)) for n in lengths]
        where = {e: i for i, e in enumerate(ends[1])}
        cuts = [(i, where[e]) for i, e in enumerate(ends[0]) if e in where]
        groups, last = [], (-1, -1)
        for cut in cuts:
            groups.append(",".join(map(str, ids_a[last[0] + 1 : cut[0] + 1])) + "|" + ",".join(map(str, ids_b[last[1] + 1 : cut[1] + 1])))
            last = cut
        links.append([(ids_a[i], ids_b[j]) for i, j in cuts])
        expected.append([len(ids_a), len(ids_b), len(cuts), len(cuts), hashlib.sha256(";".join(groups).encode()).hexdigest() if ids_a else ""])
    counts = Counter(pair for own in links for pair in own)
    best = {}
    for (_, second), n in counts.items():
        best[second] = max(best.get(second, 0), n)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, a_ids int")
    found = alignment.alignment_report(docs, BYTE_LEVEL, PIECES).orderBy("doc_id").collect()
    for row, values, own in zip(found, expected, links, strict=True):
        assert [row[n] for n in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")] == values, texts[row["doc_id"]]
        assert row["count_sum"] == sum(counts[x] for x in own)
        assert row["n_best"] == sum(counts[x] == best[x[1]] for x in own)
    assert alignment.alignment_report(docs.limit(0), BYTE_LEVEL, PIECES).collect() == []
    lists = alignment.align(docs, BYTE_LEVEL, PIECES).where("doc_id = 3").first()
    assert lists["a_cuts"][-1] == len(lists["a_ids"]) and lists["b_cuts"][-1] == len(lists["b_ids"])


RULES = [urls.Rule("block", "net/"), urls.Rule("allow", "shop.net/en/"), urls.Rule("block", "shop.com/de/")]


def test_the_longest_rule_that_fits_decides(spark):
    given = {
        "http://A.Shop.NET/en/1?x=/de/": ("a.shop.net", "/en/1", "shop.net/en/", "allow"),
        "http://shop.net/EN/": ("shop.net", "/EN/", "net/", "block"),
        "http://myshop.com/de/": ("myshop.com", "/de/", None, "allow"),
        "x://shop.com/de/a://b#c": ("shop.com", "/de/a://b", "shop.com/de/", "block"),
        "http://shop.net": ("shop.net", "", None, "allow"),
        "http://shop.net?a/": ("shop.net", "", None, "allow"),
        "shop.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://b.net/" + "é/" * 50_000: ("b.net", "/" + "é/" * 50_000, "net/", "block"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(given)], "page_id long, url string, host string")
    found = urls.judge(pages, RULES, None).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == list(given.values())
    assert urls.fit(urls.judge(pages.limit(0), RULES, None)) is None


def test_unseen_urls_are_judged_like_similar_ones(spark):
    # Hosts and paths made up for this test.
    draw = random.Random(3)
    words = ["news", "garden", "city", "music", "book", "river"]
    rows = []
    for i in range(600):
        bad = i % 3 == 0
        host = f"{draw.choice(['casino', 'win-cash', 'pills'] if bad else words)}{draw.randint(1, 99)}.example.org"
        rows.append((i, f"http://{host}/{draw.choice(words)}/{draw.randint(1, 999)}", "block" if bad else "allow"))
    pages = spark.createDataFrame(rows, "page_id long, url string, label string")
    known = pages.where("page_id < 400").select(urls.host(F.col("url")).alias("host"), urls.path(F.col("url")).alias("path"), F.col("label").alias("verdict"))
    judged = urls.judge(pages.where("page_id >= 400").unionByName(spark.createDataFrame([(9999, None, "allow")], pages.schema)), [], urls.fit(known))
    right = judged.join(pages, "page_id").where("verdict = label").count()
    assert judged.count() == 201 and right >= 190
