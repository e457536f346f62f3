"""Allow or block pages by their address: hand-written rules, then a classifier of the words in host and path.

Host names join their words, so they are cut first into the words that are
likeliest by how often the pages use them.  A naive Bayes model then learns
from the addresses that the rules decide and judges the others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mfpulse.llm.tables import keep

#: (verdict, host and path); a rule holds for the host, all its subdomains, and all paths that begin like it.
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
LONGEST_WORD = 20
#: No part of a host name is longer; a longer run of letters is taken as one word.
LONGEST_LABEL = 63
#: Tokens are counted in this many buckets, which bounds the model however many tokens there are.
BUCKETS = 1 << 18


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z in lower case; empty without ``://`` or for null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, slash, start = rule.partition("/")
        here = ((host == site) | F.endswith(host, F.lit("." + site))) & F.startswith(path, F.lit(slash + start))
        fits = F.when(here, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def _letters(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))


def word_counts(texts: DataFrame, column: str) -> DataFrame:
    """How often each word of up to 20 letters stands in the texts, leaving out markup."""
    plain = F.regexp_replace(column, r"<[^>]*>", " ")
    return (texts.select(F.explode(_letters(plain)).alias("word")).where(F.char_length("word") <= LONGEST_WORD)
            .groupBy("word").agg(F.count("*").alias("n")))


def likeliest_words(label: str, known: dict[tuple[int, int], int], total: int) -> list[str]:
    """Cut a run of letters where the product of the words' frequencies is largest (Viterbi).

    ``known`` has the counts of the words by where they begin and end.  Any
    other stretch counts as rare, ten times rarer with each letter.
    """
    best, cut = [0.0], [0]
    for end in range(1, len(label) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            count = known.get((start, end))
            frequency = math.log(count) if count else math.log(10) * (start - end)
            options.append((best[start] + frequency - math.log(total + 1), start))
        score, start = max(options)
        best.append(score)
        cut.append(start)
    words, end = [], len(label)
    while end:
        words.append(label[cut[end]:end])
        end = cut[end]
    return words[::-1]


def _segments(labels: pa.Array, found: pa.Array, total: int) -> pa.Array:
    cuts = []
    for label, words in zip(labels.to_pylist(), found.to_pylist()):
        known = {(w["start"], w["start"] + w["length"]): w["n"] for w in words}
        cuts.append(likeliest_words(label, known, total))
    return pa.array(cuts, pa.list_(pa.string()))


def segment_labels(labels: DataFrame, words: DataFrame) -> DataFrame:
    """The words of each distinct ``label``, a run of letters.

    Every stretch of a label is looked up in the table of words, so neither has
    to fit into memory.
    """
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    length = F.char_length("label")
    short = labels.where(length <= LONGEST_LABEL)
    starts = short.select("label", F.explode(F.sequence(F.lit(0), length - 1)).alias("start"))
    stretches = starts.select("label", "start", F.explode(F.sequence(
        F.lit(1), F.least(F.lit(LONGEST_WORD), length - F.col("start")))).alias("length"))
    named = stretches.withColumn("word", F.substring("label", F.col("start") + 1, F.col("length")))
    found = named.join(words, "word").groupBy("label").agg(F.collect_list(F.struct("start", "length", "n")).alias("found"))
    cut = F.arrow_udf(lambda label, found: _segments(label, found, total), "array<string>")
    none = F.array().cast("array<struct<start:int,length:int,n:bigint>>")
    known = short.join(found, "label", "left").select(
        "label", cut("label", F.coalesce("found", none)).alias("words"))
    return known.unionByName(labels.where(length > LONGEST_LABEL).select("label", F.array("label").alias("words")))


def segment_hosts(hosts: DataFrame, words: DataFrame) -> DataFrame:
    """The words of each distinct ``host``, those of its labels one after another."""
    parts = hosts.select("host", F.posexplode(_letters(F.col("host"))).alias("place", "label"))
    segments = segment_labels(parts.select("label").distinct(), words)
    ordered = F.sort_array(F.collect_list(F.struct("place", "words")))
    return parts.join(segments, "label").groupBy("host").agg(
        F.flatten(F.transform(ordered, lambda p: p["words"])).alias("host_words"))


def _bucket(token: Column) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(BUCKETS)).cast("int")


def train(addresses: DataFrame) -> np.ndarray:
    """Learn how much each bucket of tokens speaks for blocking; the last number is that of any address.

    ``addresses`` has ``tokens`` and ``verdict``.  Multinomial naive Bayes with
    one added to every count.  Without addresses nothing speaks for blocking.
    """
    equal = addresses.groupBy("tokens", "verdict").agg(F.count("*").alias("pages"))
    rows = equal.select(F.explode(F.concat(F.array(F.lit(BUCKETS)), F.transform("tokens", _bucket))).alias("bucket"),
                        "verdict", "pages").groupBy("bucket").agg(
        F.sum(F.when(F.col("verdict") == "block", F.col("pages")).otherwise(0)).alias("block"),
        F.sum(F.when(F.col("verdict") == "allow", F.col("pages")).otherwise(0)).alias("allow")).toArrow()
    counts = np.ones((2, BUCKETS + 1))
    for side, name in enumerate(("block", "allow")):
        counts[side, rows["bucket"].to_numpy()] += rows[name].to_numpy()
    totals = counts[:, :-1].sum(axis=1)
    weights = np.log(counts[0] / counts[1])
    weights[:-1] -= math.log(totals[0] / totals[1])
    return weights


def _scores(buckets: pa.Array, weights: np.ndarray) -> pa.Array:
    """Log odds for blocking of each list of token buckets; null for null."""
    sizes = pc.fill_null(pc.list_value_length(buckets), 0).to_numpy()
    ends = np.cumsum(sizes)
    running = np.concatenate(([0.0], np.cumsum(weights[buckets.flatten().to_numpy()])))
    sums = weights[BUCKETS] + running[ends] - running[ends - sizes]
    return pa.array(sums, mask=buckets.is_null().to_numpy(zero_copy_only=False))


def judge_addresses(pages: DataFrame, rules: Sequence[tuple[str, str]] = SITE_RULES, id_column: str = "page_id",
                    url_column: str = "url", text_column: str = "html") -> DataFrame:
    """Allow or block every page: by the longest fitting rule, else by the words of its address.

    Returns per row ``page_id``, ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict`` and ``score`` (log odds for blocking; null where a rule
    decides).  A null address, or one without ``://``, has an empty host and
    path and is judged by the share of blocked addresses alone.  At even odds a
    page is allowed.  Repeated rows are judged alike; other columns are ignored.

    Words are cut once per distinct host.  ``rules`` are part of the query, so
    they are meant to be a list that people keep by hand.
    """
    url = F.col(url_column)
    parts = pages.select(F.col(id_column).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    addresses = parts.withColumn("fits", matching_rule(F.col("host"), F.col("path"), rules))
    hosts = keep(segment_hosts(addresses.select("host").distinct(), keep(word_counts(pages, text_column), "page-words")),
                 "host-words")
    tokens = F.concat(F.coalesce("host_words", F.array().cast("array<string>")), _letters(F.col("path")))
    known = addresses.join(hosts, "host", "left").withColumn("tokens", tokens)
    weights = train(known.where("fits is not null").select("tokens", "fits.verdict"))
    score = F.arrow_udf(lambda buckets: _scores(buckets, weights), "double")
    unruled = F.when(F.col("fits").isNull(), F.transform("tokens", _bucket))
    judged = known.withColumn("score", score(unruled))
    return judged.select("page_id", "host", "path", "fits.rule", F.coalesce(
        "fits.verdict", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, judged by its address."""
    return judge_addresses(spark.read.parquet(f"{data_dir}/pages.parquet"))
