"""Text operators against brute force, exact round trips and held-out rows, on small tables built here."""

from collections import Counter
import os
from pathlib import Path
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterline.llm import decontamination, html_text, jaccard_join, language, licences, line_quality, packing, pii, quality_rules, spans

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
WORD = r"[^\x20\x09-\x0D]+"
SYLLABLES = ["ba", "ko", "ri", "ten", "lu", "mo", "sa", "vi", "der", "na"]


def prose(seed, n):
    """Invented words; the same seed gives the same text."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n))


def documents(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, i, 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, node long, score double, batch string")


def edited(text, places):
    words = text.split()
    for p in places:
        words[p] = "changed"
    return " ".join(words)


BASE = prose(1, 120)
ODD = [None, "", " \n\t ", "one", "one two three", "One two THREE", BASE, BASE, edited(BASE, [3]), edited(BASE, [3, 90]), prose(2, 80) + " " + BASE[:400],
       prose(3, 60) + "\n" + prose(4, 70), prose(4, 70), "again " * 200, prose(5, 3000), "Ünï 漢字 🙂 " * 30]


def shingles(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else ({tuple(words)} if words else set())


def test_near_duplicate_groups_match_brute_force(spark):
    # Pages of one template with one word of their own: linked from 35 shingles on, unlinked below.
    pages = [edited(" ".join(BASE.split()[:n]), [n // 2]).replace("changed", f"page{i}") for n in (24, 37, 38, 39, 43) for i in range(6)]
    texts = ODD + pages + [edited(BASE, random.Random(i).sample(range(120), 2)) for i in range(40)] + [prose(i % 7, 30) + f" end{i}" for i in range(30)]
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicate_groups(documents(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_common_phrases_do_not_multiply_compared_pairs(spark, monkeypatch):
    # Made-up words; each phrase is in 40 documents that share nothing else, too few for the small sample to show.
    monkeypatch.setattr(jaccard_join, "SAMPLE_DOCUMENTS", 500)
    rng, compared, whole = random.Random(3), [], jaccard_join._similar

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return whole(pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_similar", counted)
    texts = []
    for i in range(8000):
        own = [f"w{rng.randrange(10**9)}" for _ in range(30)]
        texts.append(" ".join([*own[:15], f"phrase{i % 200} and so it goes", *own[15:]]))
    texts[7999] = texts[0] + " end"
    groups = jaccard_join.near_duplicate_groups(documents(spark, texts))
    assert {r["doc_id"] for r in groups.where("component_id = 0").collect()} == {0, 7999}
    assert sum(compared) < len(texts)


def test_sketches_never_differ_more_than_their_sets():
    draw = np.random.default_rng(8)
    for n, m, common in ((1, 1, 0), (70, 90, 60), (900, 1200, 850), (5000, 300, 299)):
        values = np.unique(draw.integers(0, 1 << 63, n + m, dtype=np.uint64))
        x, y = values[:n], values[n - common : n - common + m]
        apart = jaccard_join._apart(jaccard_join._sketch(x), jaccard_join._sketch(y))
        assert apart <= len(np.setxor1d(x, y)) and jaccard_join._apart(jaccard_join._sketch(x), jaccard_join._sketch(x)) == 0


def test_repeated_spans_match_brute_force(spark):
    first, kept = {}, []
    for i, text in enumerate(ODD):
        words = re.findall(WORD, text or "")
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone |= set(range(k, k + 50))
        kept.append((len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    docs = documents(spark, ODD)
    found = {r["doc_id"]: (r["n_removed"], r["kept"]) for r in spans.without_repeats(docs).collect()}
    assert found == dict(enumerate(kept)) and any(n for n, _ in kept)
    digests = spans.repeat_digests(docs).join(spans.without_repeats(docs).select("doc_id", "kept"), "doc_id")
    assert digests.where(F.col("kept_sha256") != F.sha2(F.col("kept").cast("binary"), 256)).count() == 0


def test_faster_encoding_gives_the_tokenizer_s_ids():
    from tokenizers import Tokenizer

    encode, tokenizer = packing._encoder(Path(TOKENIZER).read_text()), Tokenizer.from_file(TOKENIZER)
    assert encode.ranked
    characters = [chr(c) for c in range(0x11000) if not 0xD800 <= c < 0xE000]
    texts = [f"ab{c}Cd{c} {c}'s" for c in characters]
    texts += ["DON'T they'RE 12,5%...", "a<|endoftext|>b", "Σίσυφος ΟΔΟΣ", "J\u030c e\u0301", "\x85\xa0\x1c x\ty\r\n", "ab" * 3000, ""]
    expected = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [t for t, e in zip(texts, expected, strict=True) if encode(t) != e.ids] == []


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    pieces = packing.tokenized_pieces(documents(spark, ODD), TOKENIZER, tokens=256, with_ids=True)
    packed = packing.pack(pieces, packing.Room(256), batch=5)
    ids = {i: [] for i in range(len(ODD))}
    for r in packed.orderBy("doc_id", "piece").collect():
        assert r["start"] == len(ids[r["doc_id"]]) and r["length"] == len(r["ids"])
        ids[r["doc_id"]] += r["ids"]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(ODD)}
    sequences = packing.sequences(packed).collect()
    assert max(len(r["ids"]) for r in sequences) <= 256 and sum(len(r["ids"]) for r in sequences) == sum(map(len, ids.values()))


@pytest.mark.parametrize("by", ["norm", "dot"])
def test_best_fit_respects_every_capacity(by):
    lengths = np.random.default_rng(3).integers(1, 100, 400)
    room = packing.Room(100, documents=4, attention=7000, weights=(1.0, 0.2, 0.2), by=by)
    bins, offsets = packing.best_fit(lengths, room) if lengths.max() ** 2 <= 7000 else packing.best_fit(np.minimum(lengths, 80), room)
    lengths = np.minimum(lengths, 80) if lengths.max() ** 2 > 7000 else lengths
    for b in set(bins.tolist()):
        own = np.flatnonzero(bins == b)
        own = own[offsets[own].argsort()]
        assert lengths[own].sum() <= 100 and len(own) <= 4 and (lengths[own] ** 2).sum() <= 7000
        assert offsets[own].tolist() == (np.cumsum(lengths[own]) - lengths[own]).tolist()


def test_best_fit_fills_the_sequence_with_less_room_for_attention():
    # 70 + 20 and 50 + 40 leave the same room for tokens.
    assert packing.best_fit(np.array([70, 50, 40, 20, 10]), packing.Room(100))[0].tolist() == [0, 1, 1, 0, 0]


def test_personal_data_spans_and_redaction(spark):
    # Made-up addresses and numbers.
    text = "🙂 mail a.b@mail.example.com now, 10.0.0.256 or 10.0.0.25; card 4539 1488 0343 6467, 1234567890123456; call +1 (555) 010-9999. IBAN GB82 WEST 1234 5698 7654 32"
    docs = documents(spark, [text, None, "", "no data", "1-" * 3000 + "1", "a@b.c " * 600])
    found = pii.personal_data(docs).orderBy("doc_id").collect()
    cut = {k.name: [text[s["start"] : s["end"]] for s in found[0][k.name]] for k in pii.KINDS}
    assert cut == {"email": ["a.b@mail.example.com"], "ip": ["10.0.0.25"], "card": ["4539 1488 0343 6467"], "phone": ["+1 (555) 010-9999"],
                   "iban": ["GB82 WEST 1234 5698 7654 32"], "ssn": []}
    assert [(s["start"], s["end"]) for s in found[5]["email"]] == [(6 * i, 6 * i + 5) for i in range(600)]
    clean = pii.redacted(docs).orderBy("doc_id").collect()
    assert "<EMAIL>" in clean[0]["text"] and "<CARD>" in clean[0]["text"] and "6467" not in clean[0]["text"]
    assert clean[1]["text"] is None and clean[3]["text"] == "no data" and clean[0]["score"] == 0.5


def test_account_numbers_before_capitals_and_listed_security_numbers(spark):
    # Made-up and specimen numbers.
    numbers = [f"{100 + i}-45-6789" for i in range(12)]
    texts = ["ES91 2100 0418 4502 0005 1332 BIC CAIXESBB", "BE68 5390 0754 7034 EUR, DE89370400440532013000 and NO93 8601 1117 947 NOK", "Social security numbers: 123-45-6789, 987-65-4321",
             "SSN " + ", ".join(numbers), "Part " + ", ".join(numbers) + ". " + "x" * 50 + " ssn 123-45-6789" + "y " * 30 + "123-45-6780"]
    found = pii.personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    cut = [[text[s["start"] : s["end"]] for s in [*row["iban"], *row["ssn"]]] for text, row in zip(texts, found, strict=True)]
    assert cut == [["ES91 2100 0418 4502 0005 1332"], ["BE68 5390 0754 7034", "DE89370400440532013000", "NO93 8601 1117 947"], ["123-45-6789", "987-65-4321"], numbers, ["123-45-6789"]]
    clean = [r["text"] for r in pii.redacted(documents(spark, texts)).orderBy("doc_id").collect()]
    assert clean[0] == "<IBAN> BIC CAIXESBB" and clean[2] == "Social security numbers: <SSN>, <SSN>" and clean[3].count("<SSN>") == 12


def test_quality_rules_count_and_reject(spark):
    good = ".\n".join(prose(i, 30) for i in range(5)) + "."
    menu = "\n".join("Home | News | Shop | Contact | " + prose(i, 12) for i in range(9))
    found = {r["doc_id"]: r for r in quality_rules.quality_report(documents(spark, [good, menu, None, "", "a b c " * 40, good + "\n" + good])).collect()}
    assert [found[i]["kept"] for i in range(4)] == [True, False, False, False]
    assert found[4]["n_repeat_words"] == 120 and found[4]["base_failed"]
    assert found[5]["n_dup_lines"] == 5 and found[1]["n_symbols"] == 36 and found[0]["clean_text"] == good


def test_long_lines_with_any_end_of_a_sentence_are_kept(spark):
    words, others = prose(9, 80), prose(10, 80)
    open_end = f"{prose(1, 60)}. {words}"
    closed = [words + mark for mark in ("…", "»", "।", "؟", "۔", "”", "]")]
    inside = [f"{words}{mark}{others}" for mark in ("! ", ".) ", "。", "। ")]
    found = quality_rules.quality_report(documents(spark, [open_end, *closed, *inside, words, words + " •", words + " 3.5 a.b " + others])).orderBy("doc_id").collect()
    assert [r["kept"] for r in found] == [True] * 12 + [False] * 3 and found[0]["clean_text"] == open_end


def test_licences_by_ordered_sentences(spark):
    wrapped = "\n".join(re.findall(r".{1,60}(?:\s|$)", ". ".join(licences.SENTENCES[i] for i in ("mit-grant", "mit-notice", "as-is")) + "."))
    texts = [wrapped, "Text.\nLicensed under CC BY-NC 4.0.\nMore.", "A licence to print money.", None, "", "All rights reserved. Released under the MIT License."]
    found = [(r["licences"], r["use"]) for r in licences.licences(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found[:5] == [(["MIT"], "permissive"), (["CC-BY-NC-4.0"], "restricted"), ([], "none"), ([], "none"), ([], "none")]
    assert sorted(found[5][0]) == ["MIT", "proprietary"] and found[5][1] == "restricted"


APACHE = """Copyright 2020 A. Writer

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
BSD = """Copyright (c) 2020, A. Writer
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""


def test_notices_name_a_licence_and_mentions_do_not(spark):
    notices = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
        "Some words.\nThis project is licensed under the\nMIT License": "MIT",
        "// SPDX-License-Identifier: Apache-2.0\nint x = 1;": "Apache-2.0",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        GPL.replace("version 3", "version 2").replace("software:", "software;"): "GPL-2.0",
        GPL.replace("General Public", "Affero General Public"): "AGPL-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed": "MPL-2.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Released under Creative Commons Attribution-NonCommercial 4.0.": "CC-BY-NC-4.0",
    }
    mentions = ["The MIT License is short.", "Many tools choose to be licensed under the MIT License.", "We compared GPL-2.0 with the Apache License, Version 2.0.",
                "A licence, released under pressure, says little.", "This project is licensed under terms we cannot name."]
    texts = [*notices, *mentions]
    found = {r["doc_id"]: r["licences"] for r in licences.licences(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [[name] for name in notices.values()] + [[]] * len(mentions)


def test_licence_headers_as_files_carry_them(spark):
    comment = lambda text: "\n".join(f"# {line}".rstrip() for line in text.split("\n"))
    texts = [APACHE, comment(APACHE), GPL, comment(GPL), "Licensed under CC BY-NC 4.0\n" + MIT, MIT + "\nReleased under the MIT License\nmore", BSD]
    found = [(sorted(r["licences"]), r["use"]) for r in licences.licences(documents(spark, texts)).orderBy("doc_id").collect()]
    apache, gpl = (["Apache-2.0"], "permissive"), (["GPL-3.0"], "copyleft")
    assert found == [apache, apache, gpl, gpl, (["CC-BY-NC-4.0", "MIT"], "restricted"), (["MIT"], "permissive"), (["BSD-2-Clause"], "permissive")]


def test_language_on_texts_not_learned_from(spark):
    words = {"aa": ["the", "and", "with", "thing", "other"], "bb": ["der", "und", "nicht", "schön", "über"], "cc": ["que", "para", "años", "ción", "los"]}
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices(words[lang], k=draw.randint(5, 300))), lang) for i in range(300) for lang in [["aa", "bb", "cc"][i % 3]]]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "123 !", "aa"), (902, "", None)], "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id % 2 = 0"))
    found = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert all(found[i]["lang_pred"] == lang and 0 <= found[i]["score"] <= 1 for i, _, lang in rows)
    assert {found[i]["lang_pred"] for i in (900, 901, 902)} == {"und"}
    assert language.keep_identified(docs, model, 0.3).count() == 300
    assert language.identify(docs, language.fit(docs.where("false"))).where("lang_pred != 'und'").count() == 0


def test_documents_without_any_language_label_are_kept(spark):
    docs = documents(spark, ["some words", None, "", "123 !", "слова"]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 4]


def test_line_quality_on_texts_not_learned_from(spark):
    rows = [(i, "\n".join((prose(9 * i + k, 12) + ".") if i % 2 else "#%& ".join(prose(9 * i + k, 6).split()) for k in range(6)), i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None, 0), (901, "", 0)], "doc_id long, text string, quality int")
    model = line_quality.fit(docs.select("doc_id", "text"), docs.where("doc_id < 100").select("doc_id", "quality"))
    found = {r["doc_id"]: r["score"] for r in line_quality.score(docs, model).collect()}
    assert all((found[i] >= 0.7) == bool(quality) for i, _, quality in rows) and found[900] == found[901] < 0.7


def test_marginals_match_enumeration():
    import itertools

    scores, moves = np.array([0.3, -1.2, 2.0]), np.array([[0.5, -0.4], [0.1, 0.9]])
    weight = {y: np.exp(sum(s * v for s, v in zip(scores, y)) + moves[y[0], y[1]] + moves[y[1], y[2]]) for y in itertools.product((0, 1), repeat=3)}
    expected = [sum(w for y, w in weight.items() if y[i]) / sum(weight.values()) for i in range(3)]
    assert np.allclose(line_quality.marginals(scores, np.zeros(3, int), moves)[0], expected)


def test_main_text_leaves_out_furniture(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><header><h1>Site</h1></header><nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav>"
        "<div class='ad'>Buy now</div><article><header><h1>Big  news</h1></header><p>{}<br>x &amp; y</p><aside>More</aside><p>w<b>or</b>d &lt;3</p></article>"
        "<div class='comments'><p>First comment here</p></div><footer>&copy; us</footer></body></html>"
    )
    texts = [prose(i, 40) for i in range(30)]
    rows = [(i, "u", page.format(t)) for i, t in enumerate(texts)] + [(90, None, None), (91, "u", ""), (92, "u", "<p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract(pages, html_text.fit(pages)).collect()}
    assert found == {i: f"Big news\n{t} x & y\nword <3" for i, t in enumerate(texts)} | {90: "", 91: "", 92: ""}


@pytest.mark.parametrize("mark", ["article", "div"])
def test_main_text_keeps_links_lists_and_inner_blocks(mark):
    menu = "<nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav><div><ul><li><a>Shop</a></li><li><a>Jobs</a></li></ul></div>"
    plain = [f"<body>{menu}<article><p>{prose(i, 60)}</p></article><footer><div>us</div></footer></body>" for i in range(20)]
    learned = html_text.weights(sum((html_text.count_tokens(p) for p in plain), Counter()))
    lead, linked, items, inner, last = prose(31, 6), [prose(40 + i, 9) for i in range(20)], [prose(70 + i, 4) for i in range(5)], prose(32, 30), [prose(80 + i, 3) for i in range(5)]
    listed = lambda rows: "<ul>" + "".join(f"<li>{x}</li>" for x in rows) + "</ul>"
    advert = "<div class='ad'><div><ul>" + "<li><a>Buy</a></li>" * 9 + "</ul></div></div>"
    article = f"<p>{lead}</p>{advert}<p>" + " ".join(f"{x} <a href='/'>link</a>" for x in linked) + f"</p>{listed(items)}<div><div>{inner}</div></div>{listed(last)}"
    expected = [lead, " ".join(f"{x} link" for x in linked), *items, inner, *last]
    assert html_text.main_text(f"<body>{menu}<{mark}>{article}</{mark}><footer><div>us</div></footer></body>", learned).split("\n") == expected
    short = f"<p>{inner}</p>" + listed(["<a>one</a>"] * 5)
    assert html_text.main_text(f"<body>{menu}<article>{short}</article>{menu}</body>", learned).split("\n") == [inner, *["one"] * 5]


def test_benchmark_leaks_also_when_refilled(spark):
    item = "A train leaves the old station with 40 people, drives 12 km towards Berlin and stops near Anna, where 40 people step out."
    refilled = item.replace("40", "75").replace("12", "31").replace("Berlin", "Madrid").replace("km", "miles")
    crossed = item.replace("40", "75", 1)  # the same number twice in the item, but not here
    texts = [prose(1, 50) + ". " + item + " " + prose(2, 50), refilled, crossed, item.upper(), None, "", prose(3, 200)]
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.contaminated(documents(spark, texts), items).collect()}
    assert sorted(found) == [0, 1, 2, 3] and found[1]["n_refilled"] == 4 and {r["item_id"] for r in found.values()} == {7}
    assert found[2]["n_words"] == found[0]["n_words"] - 1


def test_benchmark_leaks_with_longer_names_and_items_of_slots(spark):
    item = "On the way from Berlin the old bus stops near Anna and then it turns to Madrid where all the people sing until Peter brings them some more tea"
    longer = item.replace("Berlin", "New York").replace("Anna", "Mary Ann Lee").replace("Madrid", "Los Angeles").replace("Peter", "Old Tom")
    numbers = "1 1 2 3 5 8 13 21 34 55 89 144"
    texts = [prose(1, 30) + ". " + longer + ". " + prose(2, 30), f"so {numbers} and on", "so 2 4 6 8 10 12 14 16 18 20 22 24", "Say: Blue whale!", "a whale, blue", "- - -"]
    items = spark.createDataFrame([(1, item), (2, numbers), (3, "blue whale"), (4, "-")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.contaminated(documents(spark, texts), items).collect()}
    assert sorted(found) == [(0, 1), (1, 2), (3, 3)]
    assert found[0, 1]["covered"] > 0.95 and found[0, 1]["first_word"] == 30 and found[1, 2]["covered"] == 1


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, []).withColumn("lang", F.lit("aa"))
    for result in (jaccard_join.near_duplicate_groups(docs), spans.repeat_digests(docs), packing.pack(packing.tokenized_pieces(docs, TOKENIZER)),
                   pii.personal_data(docs), quality_rules.quality_report(docs), licences.licences(docs), language.identify(docs, language.fit(docs))):
        assert result.count() == 0


@pytest.mark.parametrize(
    "wrapper",
    ['<form id="aspnetForm">{}</form>', '<div class="site-content has-sidebar">{}</div>', '<div class="layout no-sidebar">{}</div>', '<div data-id="menu-1">{}</div>', '<div id="page-menu">{}</div>'],
)
def test_main_text_survives_elements_around_the_whole_page(wrapper):
    learned = html_text.weights({("", True): 100, ("", False): 20})
    text = prose(12, 90)
    inner = f'<ul class="main-menu"><li>Home</li></ul><article><p>{text}</p></article><div class="related"><article><p>Read this too</p></article></div><div id="ad-1">Buy</div>'
    assert html_text.main_text(f"<body>{wrapper.format(inner)}</body>", learned) == text


def test_broken_tags_take_no_longer_than_their_length():
    learned = html_text.weights({})
    for broken in ('<a "', "<script ", "<!x ", "<a '\">", "</"):
        begun = time.monotonic()
        html_text.main_text(broken * (1_000_000 // len(broken)), learned)
        assert time.monotonic() - begun < 20, broken
    assert html_text.main_text("<article>1 < 2 and 3 <b>4</b> <a 'x>five</a></article>", learned) == "1 < 2 and 3 4 five"


def test_no_language_without_a_letter():
    model = language.fit_kernel_ridge([prose(i, 20) for i in range(8)], ["aa", "bb"] * 4)
    assert model.predict(["½ ²", "①", "12 _", ""])[0] == ["und"] * 4 and model.predict(["½ a"])[0] != ["und"]


@pytest.mark.parametrize("items", [[], [(1, None)], [(1, "Paris"), (2, "yes")]])
def test_short_or_missing_benchmark_items_remove_no_documents(spark, tmp_path, items):
    docs = documents(spark, ["They went to Paris, yes.", None, "", prose(1, 30)])
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.no_benchmarks(spark, docs, str(tmp_path)).count() == 4
