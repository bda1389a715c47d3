"""Allow or block URLs by host and path rules, and by boosted trees where no rule fits.

A rule such as ``example.net/en/`` fits its host and all subdomains where the path
starts with its path; the longest fitting rule decides.  For all other URLs a
gradient-boosted tree classifier judges the spelling: lengths, depth, share of
digits, entropy, parameters, hyphens, and how often URLs with the same top-level
domain are blocked.  It learns from labelled URLs; ``labelled_by_words`` gives such
labels from words that unwanted hosts are known for.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.text_blocks import settle
from loglens.sources.tables import read_table

#: Verdict, host and path of each rule.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
#: Words in the hosts of advertising, gambling, adult and link-farm sites.
UNWANTED_WORDS = ["adult", "ads", "bets", "casino", "pills", "porn", "spam", "viagra", "xxx"]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _longest_rule(rules: list[tuple[str, str, str]], host: Column, path: Column, value) -> Column:
    out = F.lit(None).cast("string")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        out = F.when(fits, value(verdict, name, start)).otherwise(out)
    return out


def _count(text: Column, part: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))).cast("double")


def lexical_features(url: Column) -> dict[str, Column]:
    """Numbers that describe the spelling of a URL; a null URL counts as empty."""
    url = F.coalesce(url, F.lit(""))
    host, size = host_of(url), F.greatest(F.length(url), F.lit(1))
    letters = F.array_distinct(F.split(url, ""))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.filter(letters, lambda c: c != ""), F.lit(0.0), lambda sum_, c: sum_ - share(c) * F.log2(share(c)))
    return {
        "length": F.length(url).cast("double"), "host_length": F.length(host).cast("double"),
        "depth": _count(path_of(url), "/"), "labels": _count(host, "."), "hyphens": _count(host, "-"),
        "digits": F.length(F.regexp_replace(url, r"[^0-9]", "")) / size,
        "host_digits": F.length(F.regexp_replace(host, r"[^0-9]", "")).cast("double"),
        "parameters": _count(url, "=") + _count(url, "&"), "entropy": entropy,
    }


def labelled_by_words(urls: DataFrame, words: list[str] = UNWANTED_WORDS) -> DataFrame:
    """``url`` and ``label``: 1 where a part of the host is one of ``words``, else 0."""
    return urls.select("url", host_of(F.col("url")).rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)").cast("int").alias("label")).where("url is not null")


def _suffix(url: Column) -> Column:
    return F.element_at(F.split(host_of(F.coalesce(url, F.lit(""))), r"\."), -1)


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str, str]] = RULES,
               sample: int = 20_000, trees: int = 20) -> DataFrame:
    """A verdict for each row of ``pages`` (page_id, url).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the rule
    that decided, or null) and ``verdict`` (allow or block).  ``labelled`` has
    ``url`` and ``label`` (1: block).  Repeated labels count once.  How often each
    top-level domain is blocked comes from all of them; at most ``sample``, in the
    order of a hash, train the classifier.  With labels of one kind only, that
    kind is the verdict; without any, URLs are allowed.  Null URLs and those
    without ``://`` have an empty host and path, which no rule fits.  Repeated
    pages are judged alike, each in its own row.
    """
    labelled = settle(labelled.where("label in (0, 1)").select("url", "label").distinct(), "labelled-urls")
    known = labelled.orderBy(F.xxhash64("url", F.lit(5)), "label").limit(sample).persist()
    kinds = [r.label for r in known.select("label").distinct().collect()]
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.select("page_id", "url").select(
        "page_id", "url", host.alias("host"), path.alias("path"),
        _longest_rule(rules, host, path, lambda verdict, name, start: F.lit(name + start)).alias("rule"),
        _longest_rule(rules, host, path, lambda verdict, name, start: F.lit(verdict)).alias("ruled"))
    if len(kinds) < 2:
        known.unpersist()
        method = F.lit("block" if kinds == [1] else "allow")
        return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", method).alias("verdict"))
    # Written first, so that Spark knows whether the table is small enough to broadcast.
    rates = settle(labelled.groupBy(_suffix(F.col("url")).alias("suffix")).agg(
        ((F.sum("label") + 1) / (F.count("*") + 10)).alias("known_rate")), "suffix-rates")
    columns = lexical_features(F.col("url")) | {"suffix_rate": F.coalesce("known_rate", F.lit(0.1))}
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features")

    def described(urls: DataFrame) -> DataFrame:
        return assembler.transform(urls.withColumn("suffix", _suffix(F.col("url"))).join(rates, "suffix", "left").withColumns(columns))

    model = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=4, stepSize=0.3, seed=1).fit(described(known))
    known.unpersist()
    scored = model.transform(described(judged))
    block = vector_to_array("probability")[1] >= 0.5
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.when(block, "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for all URLs of the ``pages`` table, learnt from its hosts with unwanted words."""
    pages = read_table(spark, data_dir, "pages", spread=False).select("page_id", "url")
    return judge_urls(pages, labelled_by_words(pages))
