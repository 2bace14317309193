"""Filtering URLs by given rules, and by association rules mined from the URLs they decide.

Every URL is a set of tokens: the names in its host, the folders of its path and the kinds
of its parameters.  FP-growth finds token combinations that are frequent among labelled
URLs.  Those that nearly always come with a block become rules, and apply to the URLs that no
given rule decides.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketledger.llm.tables import with_own_names, written

ALLOW, BLOCK = "allow", "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z in lower case, and the path; both empty for null or without ``://``."""
    at = F.instr(url, F.lit("://"))
    rest = F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def deciding_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits; null if none does.

    A rule fits its host and all subdomains, for paths that start with the rule's.
    """

    def fits(rule: str) -> Column:
        rule_host, slash, rule_path = rule.partition("/")
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)

    longest_first = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in longest_first), F.lit(None).cast("string"))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """The distinct tokens of a URL.  Numbers count as one token, whatever their value."""
    names = F.transform(F.split(host, r"\."), lambda name: F.concat(F.lit("host="), name))
    folders = F.transform(F.split(path, "/"), lambda name: F.concat(F.lit("path="), F.regexp_replace(F.lower(name), r"\d+", "#")))
    keys = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)")), lambda name: F.concat(F.lit("key="), F.lower(name)))
    tokens = F.concat(names, folders, F.coalesce(keys, F.array().cast("array<string>")))
    return F.array_sort(F.array_distinct(F.filter(tokens, lambda token: ~token.isin("host=", "path="))))


def _items_of(sets: DataFrame, items: DataFrame) -> DataFrame:
    """``sets`` with the distinct ``items`` of its ``tokens``; sets without any are left out."""
    found = sets.withColumn("token", F.explode("tokens")).join(items.select("token", "item"), "token")
    return found.groupBy(sets.columns).agg(F.collect_set("item").alias("items"))


def _fitting(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Pairs of a set of ``items`` and a rule whose items it holds, through an index of the rules.

    Each rule is listed under its rarest item only, so common items lead to few rules.
    """
    found = sets.withColumn("anchor", F.explode("items")).join(rules, "anchor")
    return found.where(F.size(F.array_except("antecedent", "items")) == 0)


def _shortest_sets(sets: DataFrame, means_block: Column, least: int) -> DataFrame:
    """Every set of two or more ``items`` that means a block, unless a part of it says the same.

    Sets grow by one item at a time.  Those that mean a block, or that fit just the URLs that a part of them fits,
    grow no further: with more items they would block nothing else.
    """
    counts = F.sum("n_rows").alias("n_rows"), F.sum("n_blocked").alias("n_blocked")
    sets = sets.groupBy(F.array_sort("items").alias("items")).agg(*counts)
    grown = sets.withColumn("antecedent", F.explode(F.transform("items", lambda item: F.array(item))))
    open_sets, found = written(grown.groupBy("antecedent").agg(*counts), "url-rules"), []
    while not open_sets.isEmpty():
        later = F.filter("items", lambda item: item > F.element_at("antecedent", -1))
        longer = F.explode(F.transform(later, lambda item: F.concat("antecedent", F.array(item))))
        grown = written(grown.join(open_sets.select("antecedent"), "antecedent").select("items", "n_rows", "n_blocked", longer.alias("antecedent")), "url-sets")
        counted = grown.groupBy("antecedent").agg(*counts).where(F.col("n_blocked") >= least)
        parts = counted.withColumn("part", F.explode(F.transform("antecedent", lambda item: F.array_remove("antecedent", item))))
        parts = parts.join(open_sets.select(F.col("antecedent").alias("part"), F.col("n_rows").alias("part_rows")), "part")
        parts = parts.groupBy("antecedent", "n_rows", "n_blocked").agg(F.count("*").alias("n_parts"), F.min("part_rows").alias("part_rows"))
        new = written(parts.where((F.col("n_parts") == F.size("antecedent")) & (F.col("n_rows") < F.col("part_rows"))), "url-rules")
        found.append(new.where(means_block).select("antecedent"))
        open_sets = new.where(~means_block)
    return reduce(DataFrame.unionByName, found)


def mine_block_rules(
    labelled: DataFrame, support: float = 0.005, confidence: float = 0.95, min_rows: int = 10, max_items: int = 12
) -> tuple[DataFrame, DataFrame]:
    """Sets of tokens that mean a block, and the items that they are made of.

    ``labelled`` has ``tokens`` and ``verdict``.  A rule holds for blocked rows that are at least the share
    ``support`` of all rows, and ``min_rows``.  Among all rows with its tokens, the share ``confidence`` is blocked.

    The number of frequent sets doubles with each token of a URL, so few tokens are mined together: one that
    means a block by itself is a rule already, and those that always occur together are one item.  Of a URL with more
    than ``max_items`` other items, FP-growth combines the rarest; where such URLs are blocked, sets with their common
    items are grown one item at a time.  Every rule is counted on whole URLs.

    Returns rules (``antecedent``, ``anchor``: its rarest item, ``n_rows``, ``n_blocked``) and items (``token``, ``item``).
    """
    sets = written(labelled.groupBy("tokens").agg(F.count("*").alias("n_rows"), F.count_if(F.col("verdict") == BLOCK).alias("n_blocked")), "url-sets")
    rows = sets.agg(F.sum("n_rows")).first()[0] or 0
    least = max(min_rows, math.ceil(support * rows))
    alone = F.col("n_blocked") >= confidence * F.col("n_rows")
    same_sets = F.bit_xor(F.xxhash64("tokens")).alias("first_mark"), F.bit_xor(F.xxhash64("tokens", F.lit(1))).alias("second_mark")
    tokens = sets.withColumn("token", F.explode("tokens")).groupBy("token").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_blocked").alias("n_blocked"), *same_sets)
    together = Window.partitionBy("first_mark", "second_mark", "n_rows", "n_blocked")
    items = written(tokens.where(F.col("n_blocked") >= least).select("token", F.min("token").over(together).alias("item"), "n_rows", "n_blocked"), "url-items")
    single = items.where(alone).select(F.array("item").alias("antecedent"), F.col("item").alias("anchor"), "n_rows", "n_blocked").distinct()

    rarity = items.where(~alone).select("item", F.col("n_rows").alias("item_rows")).distinct()
    blocked = _items_of(sets.where("n_blocked > 0"), items.where(~alone)).withColumn("item", F.explode("items")).join(rarity, "item")
    rarest = blocked.groupBy("tokens", "n_blocked").agg(F.slice(F.array_sort(F.collect_list(F.struct("item_rows", "item"))), 1, max_items)["item"].alias("items"))
    mined = written(rarest.where(F.size("items") > 1).select("items", F.explode(F.sequence(F.lit(1), "n_blocked"))).select("items"), "url-items")
    count = mined.count()
    if count < least:
        return single, items
    frequent = FPGrowth(itemsCol="items", minSupport=least / count).fit(mined).freqItemsets.where(F.size("items") > 1).select(F.array_sort("items").alias("antecedent"))
    if not blocked.groupBy("tokens").count().where(F.col("count") > max_items).isEmpty():
        frequent = frequent.unionByName(_shortest_sets(_items_of(sets, items.where(~alone)), alone, least)).distinct()
    anchored = frequent.withColumn("item", F.explode("antecedent")).join(rarity, "item").groupBy("antecedent").agg(F.min_by("item", F.struct("item_rows", "item")).alias("anchor"))
    counted = _fitting(_items_of(sets, items), written(anchored, "url-rules")).groupBy("antecedent", "anchor").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_blocked").alias("n_blocked"))
    return written(single.unionByName(counted.where(alone & (F.col("n_blocked") >= least))), "url-rules"), items


def filter_urls(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the given rule that decides, else null) and ``verdict``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  URLs that none of them decides
    are blocked if a mined rule fits, and allowed otherwise; so are null and broken URLs.  Repeated rows are all kept.
    Columns of ``pages`` that have one of the four names are replaced; all others stay.
    """
    own, names = with_own_names(pages)
    address = F.col(next(own_name for own_name, name in names.items() if name == url))
    host, path = host_and_path(address)
    given = F.create_map(*(F.lit(x) for rule in rules.items() for x in rule)) if rules else F.lit(None).cast("map<string,string>")
    judged = own.withColumns({"host": host, "path": path}).withColumn("rule", deciding_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("tokens", url_tokens(address, F.col("host"), F.col("path"))).withColumn("verdict", F.try_element_at(given, F.col("rule")))
    mined, items = mine_block_rules(judged.where("rule is not null").select("tokens", "verdict"))
    open_sets = _items_of(judged.where("rule is null").select("tokens").distinct(), items)
    blocked = written(_fitting(open_sets, mined).select("tokens").distinct(), "blocked-urls").withColumn("mined", F.lit(BLOCK))
    judged = judged.join(blocked, "tokens", "left").withColumn("verdict", F.coalesce("verdict", "mined", F.lit(ALLOW)))
    computed = ["host", "path", "rule", "verdict"]
    return judged.select(*(F.col(own_name).alias(name) for own_name, name in names.items() if name not in computed), *computed)
