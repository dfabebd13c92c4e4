"""URL filters: host and path rules, and a learned verdict for the URLs that no rule fits.

The learned part is a logistic regression on hashed character n-grams of host and
path, trained on a small table of URLs with known verdicts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.shared import stored

SAMPLE_URLS = 20_000
SLOTS = 1 << 16
GRAMS = (2, 3, 4)
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, below a path: `example.net/en/`."""

    verdict: str
    place: str

    def fits(self, host: Column, path: Column) -> Column:
        own, slash, rest = self.place.partition("/")
        return ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + rest)


def host(url: Column) -> Column:
    """What stands between the first `://` and the path, A-Z in lower case; empty for null and for no `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty for null and for no `://`."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def best_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """(place, verdict) of the longest rule that fits, the alphabetically first of equally long ones; null if none fits."""
    ordered = sorted(rules, key=lambda r: (-len(r.place), r.place))
    found = [F.when(r.fits(host, path), F.struct(F.lit(r.place).alias("place"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<place string, verdict string>")


def _features(frame: DataFrame) -> DataFrame:
    """Add the hashed n-grams that occur in host and path, each marked by the part it is from."""

    def grams(part: str) -> list[Column]:
        letters = F.split(F.concat(F.lit("^"), F.col(part), F.lit("$")), "")
        found = []
        for size in GRAMS:
            shifted = [F.slice(letters, n + 1, F.greatest(F.size(letters) - size + 1, F.lit(0))) for n in range(size)]
            joined = shifted[0]
            for after in shifted[1:]:
                joined = F.zip_with(joined, after, lambda x, y: F.concat(x, y))
            found.append(F.transform(joined, lambda gram: F.concat(F.lit(part), gram)))
        return found

    words = frame.withColumn("grams", F.concat(*grams("host"), *grams("path")))
    return HashingTF(numFeatures=SLOTS, binary=True, inputCol="grams", outputCol="features").transform(words).drop("grams")


def fit(labelled: DataFrame, sample: int = SAMPLE_URLS) -> LogisticRegressionModel | None:
    """Learn from host, path and verdict (`block` or `allow`) of about `sample` different URLs.

    URLs are drawn by a hash, and both verdicts weigh alike whatever their number.
    Returns None where one of the verdicts does not occur.
    """
    known = labelled.select("host", "path", (F.col("verdict") == "block").cast("double").alias("label")).dropna()
    count = known.agg(F.approx_count_distinct(F.struct("host", "path"))).first()[0]
    draw = F.pmod(F.xxhash64(F.lit("urls"), "host", "path"), F.lit(1 << 30)) / (1 << 30)
    drawn = stored(known.where(draw < min(1.0, sample / max(count, 1))).distinct().coalesce(8))
    sizes = {r["label"]: r["count"] for r in drawn.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    weight = F.when(F.col("label") == 1, 0.5 / sizes[1.0]).otherwise(0.5 / sizes[0.0]) * sum(sizes.values())
    learner = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=30, standardization=False)
    return learner.fit(_features(drawn.withColumn("weight", weight)))


def judge(urls: DataFrame, rules: Sequence[Rule], model: LogisticRegressionModel | None, key: str = "page_id") -> DataFrame:
    """The key, host, path, rule, verdict and score of every row's url; no other column is read.

    The longest rule that fits decides, and rule names it. Elsewhere rule is null and
    the model decides: `block` from a score (the probability of `block`) of 0.5 on.
    Null urls and those without `://` have an empty host and path and are judged as
    such. Without a model, the score is null and what no rule fits is allowed.
    Repeated rows are judged alike.
    """
    parts = urls.select(key, host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    if model is None:
        scored = parts.withColumn("score", F.lit(None).cast("double"))
    else:
        scored = model.transform(_features(parts)).withColumn("score", vector_to_array("probability")[1])
    ruled = scored.withColumn("found", best_rule(rules, F.col("host"), F.col("path")))
    learned = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return ruled.select(
        key, "host", "path", F.col("found.place").alias("rule"), F.coalesce("found.verdict", learned).alias("verdict"), "score"
    )
