"""Allow or block URLs by rules and, where none fits, by a logistic regression.

The model reads hashed character trigrams of the host and of the path, which are kept apart. It is trained
from a small labelled table of URLs.

The host is what stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased;
the path goes on from there to ``?`` or ``#``. Both are empty for a null URL and for one without ``://``;
such a URL fits no rule and is judged by the model's intercept alone.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
ALLOW, BLOCK = "allow", "block"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """``verdict`` for every URL on ``host`` or a subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def host_of(url: Column) -> Column:
    found = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or null; of equal ones the first."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _trigrams(text: Column, mark: str) -> Column:
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(framed) - 2, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(3))))


def _with_trigrams(urls: DataFrame, url: str) -> DataFrame:
    host, path = host_of(F.col(url)), path_of(F.col(url))
    return urls.withColumn("_trigrams", F.concat(_trigrams(host, "host "), _trigrams(path, "path ")))


def train_url_model(labelled: DataFrame, url: str = "url", blocked: str = "blocked", regularisation: float = 0.01) -> PipelineModel | None:
    """Fit the model to URLs labelled 1 (block) or 0 (allow); rows with a null are left out.

    Returns None, which allows every URL, if no row is left.
    """
    rows = labelled.select(F.col(url).alias("url"), F.col(blocked).cast("double").alias("label")).dropna()
    if rows.isEmpty():
        return None
    hashing = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="_trigrams", outputCol="_features")
    regression = LogisticRegression(featuresCol="_features", regParam=regularisation, probabilityCol="_chances", rawPredictionCol="_raw", predictionCol="_class")
    features = hashing.transform(_with_trigrams(rows, "url")).cache()
    model = PipelineModel([hashing, regression.fit(features)])
    features.unpersist()
    return model


def judge_urls(urls: DataFrame, rules: list[Rule], model: PipelineModel | None, url: str = "url", threshold: float = 0.5) -> DataFrame:
    """``urls`` with ``host``, ``path``, the ``rule`` that fits, ``block_chance`` and ``verdict``.

    The rule's verdict holds; where ``rule`` is null, a URL is blocked if the model gives it at least
    ``threshold``. Columns of these names are replaced.
    """
    scored = urls.withColumn("block_chance", F.lit(0.0))
    if model is not None:
        scored = model.transform(_with_trigrams(urls, url)).withColumn("block_chance", vector_to_array("_chances")[1])
    parts = scored.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))
    ruled = parts.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("block_chance") >= threshold, BLOCK).otherwise(ALLOW)
    judged = ruled.withColumn("rule", F.col("_rule.rule")).withColumn("verdict", F.coalesce("_rule.verdict", own))
    return judged.drop("_rule", "_trigrams", "_features", "_raw", "_chances", "_class")
