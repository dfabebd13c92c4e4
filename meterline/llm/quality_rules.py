"""Line-first cleaning: rules drop lines, and documents that lose too much text are rejected.

Everything is a column expression over whole texts, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Punctuation, quotes and brackets of any script that can close a line of running text.
LINE_END = r"[\p{Po}\p{Pe}\p{Pf}\p{Pi}&&[^#%&*@/\\·•†‡]]"
# Marks outside ASCII with Unicode's property Sentence_Terminal, and the Tibetan ones.
_SENTENCE_MARKS = (
    r"\u0589\u061D-\u061F\u06D4\u0700-\u0702\u07F9\u0837\u0839\u083D-\u083E\u0964-\u0965\u0F0D-\u0F0E\u104A-\u104B\u1362\u1367-\u1368"
    r"\u166E\u1735-\u1736\u17D4-\u17D5\u1803\u1809\u1944-\u1945\u1AA8-\u1AAB\u1B4E-\u1B4F\u1B5A-\u1B5B\u1B5E-\u1B5F\u1B7D-\u1B7F"
    r"\u1C3B-\u1C3C\u1C7E-\u1C7F\u203C-\u203D\u2047-\u2049\u2CF9-\u2CFB\u2E2E\u2E3C\u2E53-\u2E54\u2E60-\u2E61\u3002\uA4FF\uA60E-\uA60F"
    r"\uA6F3\uA6F7\uA876-\uA877\uA8CE-\uA8CF\uA92F\uA9C8-\uA9C9\uAA5D-\uAA5F\uAAF0-\uAAF1\uABEB\uFE12\uFE15-\uFE16\uFE52\uFE56-\uFE57"
    r"\uFF01\uFF0E\uFF1F\uFF61"
)
# Stops count before white space only, as they also stand in numbers and addresses. Thai and Lao write no marks.
SENTENCE_END = rf"""\S[.!?…]["'\p{{Pe}}\p{{Pf}}\p{{Pi}}]*\s|[{_SENTENCE_MARKS}\p{{IsThai}}\p{{IsLao}}]"""
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MOST_LOST = 0.5
# Phrases of page furniture, in lower case.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript", "lorem ipsum",
    "privacy policy", "read more", "sign up", "skip to content", "subscribe to our", "terms of use",
)


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def line_fails(line: Column) -> Column:
    """Whether a line is no running text: symbols, menus, shouting, boilerplate, or long lines without any end of a sentence."""
    length = F.length(line)
    symbols = _count(line, SYMBOLS + "{}[]~^_=")
    bars = _count(line, "|·›»>")
    shouting = (length > 40) & ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}")
    endless = (length > 200) & ~F.right(F.rtrim(line), F.lit(1)).rlike(LINE_END) & ~line.rlike(SENTENCE_END)
    phrases = F.lower(line).rlike("|".join(BOILERPLATE))
    return (symbols * 10 > length) | (bars >= 3) | shouting | endless | ((length < 200) & phrases)


def quality_report(docs: DataFrame, most_lost: float = MOST_LOST) -> DataFrame:
    """One row per document: counts, base_failed, the cleaned text, the share of text lost, and kept.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with
    a word, equal to an earlier one), n_repeat_words (words in three-word windows
    that occur twice or more). base_failed: too few words or too many repeated
    ones. kept: not base_failed, and the line rules took at most `most_lost` of the
    text. A null or empty text has no words and fails. Only doc_id and text are read.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    split = text.select("doc_id", "text", _words(F.col("text")).alias("words"), F.split("text", "\n").alias("lines"))
    last = F.size("words") - 3
    window = lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(3)))
    hashed = split.select(
        "doc_id", "text", "lines", F.size("words").cast("long").alias("n_words"),
        F.when(last >= 0, F.sort_array(F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(window(i).alias("hash"), i.alias("place"))))).alias("windows"),
    )
    equal = lambda i: F.get("windows", i)["hash"] == F.get("windows", i + 1)["hash"]
    twice = F.filter("windows", lambda w, i: F.coalesce(equal(i), F.lit(False)) | F.coalesce((i > 0) & equal(F.greatest(i, F.lit(1)) - 1), F.lit(False)))
    placed = hashed.select(
        "doc_id", "text", "n_words",
        F.filter("lines", lambda x: x.rlike(WORD)).alias("lines"),
        F.sort_array(F.transform(twice, lambda w: w["place"])).alias("places"),
    )
    covered = F.transform("places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - p, F.lit(3))))
    good = F.filter("lines", lambda x: ~line_fails(x))
    counted = placed.select(
        "doc_id", "n_words",
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda t, v: t + v), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.length(F.array_join("lines", "\n")).alias("whole"),
        F.array_join(good, "\n").alias("clean_text"),
    )
    lost = F.when(F.col("whole") > 0, 1 - F.length("clean_text") / F.col("whole")).otherwise(1.0)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumns({"lost": lost, "base_failed": failed}).withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= most_lost)).drop("whole")
