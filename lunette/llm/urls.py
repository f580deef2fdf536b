"""Which page URLs to keep: host and path rules first, a trained classifier for the rest."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A small labelled table to start from: names of sites to block and to allow. Each name occurs under several
#: top-level domains and paths, so that these carry no weight.
BLOCKED_SITES = (
    "online-casino", "casino-bonus", "royal-casino", "casino", "slots-win", "win-jackpot", "poker-room", "bets-today",
    "bets-live", "sports-bets", "best-odds-bets", "pills-online", "pills-shop", "discount-pills", "cheap-meds",
    "cheap-watches", "spam-mail", "spam-links", "link-farm", "content-farm", "ads-server", "ads-click", "track-ads",
    "click-track", "adult-video", "adult-chat", "adult", "x-videos", "hot-x", "free-money", "free-loans", "payday-loans")
ALLOWED_SITES = (
    "news", "daily-news", "library", "city-library", "university", "science", "weather", "museum", "history-museum",
    "recipes", "garden", "open-source", "docs", "wiki", "maths", "school", "forum", "travel-notes", "music", "theatre",
    "optics", "lenses", "health", "hospital", "parliament", "football", "railway", "bookshop", "photo-club", "poetry",
    "chess", "cinema", "gardening", "cooking", "physics", "chemistry", "languages", "theology", "mathematics", "atlas")
SITE_FORMS = ("https://{}.example.com/en/1204", "http://www.{}.example.org/fr/31.html", "https://{}.example.net/de/7/",
              "http://blog.{}.example.com/es/88?page=2", "https://m.{}.example.net/en/45.html", "http://{}.org/")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GRAM = 3
BUCKETS = 1 << 13


def url_host(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The text after the host up to ``?``, ``#`` or the end; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest ``host/path`` rule that fits a URL, else null.

    A rule fits its host and every subdomain when the path starts with the
    rule's path.
    """
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        at, _, start = rule.partition("/")
        fits = ((host == at) | F.endswith(host, F.lit(f".{at}"))) & F.startswith(path, F.lit(f"/{start}"))
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def _grams(text: Column, mark: str) -> Column:
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    last = F.greatest(F.length(framed) - GRAM + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(GRAM))))


def url_features(urls: DataFrame) -> DataFrame:
    """Add ``features``: hashed character n-grams of ``host`` and of ``path``."""
    terms = urls.withColumn("_terms", F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p")))
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="_terms", outputCol="features").transform(
        terms).drop("_terms")


def labelled_sites(spark: SparkSession) -> DataFrame:
    """The labelled table as ``host, path, blocked``."""
    names = [F.struct(F.lit(name).alias("site"), F.lit(blocked).alias("blocked"))
             for blocked, sites in ((1, BLOCKED_SITES), (0, ALLOWED_SITES)) for name in sites]
    rows = spark.range(1).select(F.inline(F.array(*names))).withColumn("form", F.explode(F.lit(list(SITE_FORMS))))
    url = F.replace("form", F.lit("{}"), F.col("site"))
    return rows.select(url_host(url).alias("host"), url_path(url).alias("path"), "blocked")


def train_url_filter(labelled: DataFrame, max_rows: int = 20_000) -> LogisticRegressionModel | None:
    """Fit the classifier on ``host, path, blocked`` (0 or 1); None unless both labels occur.

    Of more than ``max_rows`` distinct rows, those first by hash are taken.
    """
    rows = labelled.select("host", "path", F.col("blocked").cast("double").alias("label")).dropna().distinct()
    rows = url_features(rows.orderBy(F.xxhash64("host", "path"), "label").limit(max_rows))
    if rows.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(maxIter=30, regParam=0.001, standardization=False).fit(rows)


def judge_urls(pages: DataFrame, rules: dict[str, str], model: LogisticRegressionModel | None,
               threshold: float = 0.5) -> DataFrame:
    """Add ``host, path, rule, block_score, verdict`` to rows with a ``url``.

    A rule decides where one fits. Elsewhere the URL is blocked when the
    model's probability reaches ``threshold``; URLs without a host, and all
    where there is no model, are allowed.
    """
    parts = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}).withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), rules))
    if model is None:
        scored = parts.withColumn("block_score", F.lit(0.0))
    else:
        shown = model.copy({model.predictionCol: "", model.rawPredictionCol: "", model.probabilityCol: "_p"})
        scored = shown.transform(url_features(parts)).withColumn(
            "block_score", vector_to_array("_p")[1]).drop("_p", "features")
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    learned = F.when((F.col("host") != "") & (F.col("block_score") >= threshold), "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce(by_rule, learned))
