"""Main text of web pages by a maximum-scoring subsequence.

A page is a sequence of words and tags. Words score positive and tags negative;
how much is learned from pages that mark their article, as the log-ratio of each
tag's frequency inside and outside it. No tag weighs more than a word, so links,
lists and inner blocks do not cut an article even where the pages learned from had
none. One linear scan finds the contiguous region with the highest sum, and an
article that the page marks is taken to its ends. Menus, adverts, forms and other
furniture, known by their element or class, count for nothing and are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 2000
MARKS = {"article", "main"}
LEAST_TAG, LEAST_WORD = -0.02, 0.1
# Elements without running text, and words that name page furniture in a class, id or role.
FURNITURE = {"nav", "footer", "aside", "form", "script", "style", "noscript", "template", "svg", "iframe", "button", "select", "textarea", "head", "title", "dialog", "menu"}
FURNITURE_NAMES = re.compile(
    r"ads?|advert[a-z]*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|promoted|related|replies|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget"
)
# A class such as has-sidebar tells what a page has, not what the element is.
STATES = {"has", "have", "hide", "is", "no", "not", "show", "with", "without"}
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_NAME_PARTS = re.compile(r"[a-z]+")
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
SPACES = {"br", "img", "td", "th"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_TOKEN = r"""<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)(%s)>|<[!?/][^>]*>|[^<]+|<"""
# From a tag on whose quotes never close, tags end at any `>`; from one without that on, all is text.
_TOKENS = [re.compile(p, re.DOTALL | re.IGNORECASE) for p in (_TOKEN % r"""(?:[^>"']++|"[^"]*"|'[^']*')*+""", _TOKEN % "[^>]*+", r"(?!)()()()()|[^<]+|<")]


def _tokens(page: str) -> list[tuple[str, str, bool]]:
    """(tag name or empty, text or attributes, whether the tag closes) in page order; comments and scripts left out."""
    found, at = [], 0
    for pattern in _TOKENS:
        for match in pattern.finditer(page, at):
            name, at = match[3], match.end()
            if name:
                found.append((name.lower(), match[4], bool(match[2])))
            elif match[0][0] != "<" or match[0] == "<":
                found.append(("", match[0], False))
                if match[0] == "<" and pattern is not _TOKENS[-1] and (page[at : at + 1] in ("!", "?", "/") or page[at : at + 1].isalpha()):
                    found.pop()
                    at -= 1
                    break
        else:
            break
    return found


def _elements(tokens: list[tuple], wanted) -> list[tuple[int, int, str]]:
    """First token, last token and name of the closed elements for which wanted(name, attributes, inside an article) holds."""
    opened: dict[str, list[tuple[int, bool]]] = {}
    found, marks = [], 0
    for i, (name, value, closes) in enumerate(tokens):
        if not name or name in VOID:
            continue
        if not closes:
            opened.setdefault(name, []).append((i, wanted(name, value, marks > 0)))
        elif opened.get(name):
            start, hit = opened[name].pop()
            if hit:
                found.append((start, i, name))
        if name in MARKS:
            marks = max(0, marks + (-1 if closes else 1))
    return found


def _covered(count: int, elements: list[tuple[int, int, str]]) -> list[bool]:
    """Whether each of `count` tokens lies in one of the elements."""
    change = [0] * (count + 1)
    for start, end, _ in elements:
        change[start] += 1
        change[end + 1] -= 1
    return [depth > 0 for depth in accumulate(change[:-1])]


def _inside(tokens: list[tuple], wanted) -> list[bool]:
    """Whether each token lies in a closed element that is wanted."""
    return _covered(len(tokens), _elements(tokens, wanted))


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE or (name == "header" and not in_article):
        return True
    if "=" not in attributes or name in ("html", "body", *MARKS):
        return False
    for key, *values in _ATTRIBUTE.findall(attributes):
        if key.lower() in ("class", "id", "role"):
            for own in "".join(values).lower().split():
                parts = _NAME_PARTS.findall(own)
                if parts and parts[0] not in STATES and any(FURNITURE_NAMES.fullmatch(part) for part in parts):
                    return True
    return False


def _furniture(tokens: list[tuple], words: list[int]) -> list[bool]:
    """Whether each token lies in furniture.

    An element that only wraps the page is none, whatever its name: one around the
    longest marked article, if that has a quarter of the page's words, and a form
    around most words.
    """
    before = [0, *accumulate(words)]
    size = lambda element: before[element[1] + 1] - before[element[0]]
    article = max(_elements(tokens, lambda name, *_: name in MARKS), key=size, default=None)
    if article and size(article) * 4 < before[-1]:
        article = None

    def wraps(element: tuple[int, int, str]) -> bool:
        around = article is not None and element[0] < article[0] and article[1] < element[1]
        return around or (element[2] == "form" and size(element) * 2 > before[-1])

    return _covered(len(tokens), [e for e in _elements(tokens, _is_furniture) if not wraps(e)])


@dataclass
class Weights:
    word: float
    tags: dict[str, float]

    def of(self, name: str) -> float:
        return self.tags.get(name, -self.word)


def count_tokens(page: str) -> Counter:
    """How often each tag, and words (under the empty name), occur inside (True) and outside the marked article."""
    tokens = _tokens(page)
    found: Counter = Counter()
    for (name, value, _), inside in zip(tokens, _inside(tokens, lambda n, *_: n in MARKS), strict=True):
        if name not in MARKS:
            found[(name, inside)] += 1 if name else len(value.split())
    return found


def weights(counts: dict[tuple[str, bool], int]) -> Weights:
    """Log-ratios of the frequencies inside and outside; words stay positive, and tags negative but within a word's weight."""
    total = {side: sum(n for (_, s), n in counts.items() if s == side) + 1 for side in (True, False)}

    def ratio(name: str) -> float:
        shares = [(counts.get((name, side), 0) + 0.5) / total[side] for side in (True, False)]
        return math.log(shares[0] / shares[1])

    word = max(LEAST_WORD, ratio(""))
    tags = {name: min(LEAST_TAG, max(-word, ratio(name))) for name, _ in counts if name}
    return Weights(word, tags | dict.fromkeys(MARKS, LEAST_TAG))


def _whole_article(tokens: list[tuple], start: int, end: int) -> tuple[int, int]:
    """The region, extended to the ends of the marked articles that it begins and ends in."""
    inside = _inside(tokens, lambda n, *_: n == "article")
    while start and inside[start] and inside[start - 1] and tokens[start][::2] != ("article", False):
        start -= 1
    while end < len(tokens) and inside[end - 1] and inside[end] and tokens[end - 1][::2] != ("article", True):
        end += 1
    return start, end


def main_text(page: str, learned: Weights) -> str:
    """The text of the best region: one line per block, white space inside a block as one space."""
    tokens = _tokens(page)
    words = [0 if name else len(value.split()) for name, value, _ in tokens]
    furniture = _furniture(tokens, words)
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, (name, _, _) in enumerate(tokens):
        if furniture[i]:
            continue
        total += learned.of(name) if name else learned.word * words[i]
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)
    if best:
        region = _whole_article(tokens, *region)
    lines, parts = [], []
    for i in range(*region):
        name, value, _ = tokens[i]
        if name and name not in INLINE:
            if name in SPACES:
                parts.append(" ")
            elif parts:
                lines.append("".join(parts))
                parts = []
        elif not name and not furniture[i]:
            parts.append(html.unescape(value))
    lines.append("".join(parts))
    return "\n".join(line for line in (" ".join(x.split()) for x in lines) if line)


def fit(pages: DataFrame, sample: int = SAMPLE_PAGES) -> Weights:
    """Learn from about `sample` pages, drawn by a hash, that mark their article; without any, tags weigh alike."""
    marked = pages.select("page_id", "html").where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    buckets = max(1, marked.count() // sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: Counter = Counter()
            for page in batch.column("html").to_pylist():
                total.update(count_tokens(page))
            names, sides = zip(*total, strict=True) if total else ((), ())
            yield pa.record_batch([pa.array(names, pa.string()), pa.array(sides, pa.bool_()), pa.array(total.values(), pa.int64())], ["name", "inside", "n"])

    drawn = marked.where(F.pmod(F.xxhash64("page_id"), F.lit(buckets)) == 0).mapInArrow(count, "name string, inside boolean, n long")
    # Names outside the commonest thousand are rare misspellings; they weigh as unseen tags.
    rows = drawn.groupBy("name", "inside").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "name", "inside").limit(1000).collect()
    return weights({(r["name"], r["inside"]): r["n"] for r in rows})


def extract(pages: DataFrame, learned: Weights) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    A null or empty page, or one without words outside its furniture, has an empty
    text. Only page_id, url and html are read.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [main_text(page or "", learned) for page in part.column("html").to_pylist()]
                yield pa.record_batch(
                    [part.column("page_id"), part.column("url"), pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    return pages.select("page_id", "url", "html").mapInArrow(texts, "page_id long, url string, text string, n_chars long")
