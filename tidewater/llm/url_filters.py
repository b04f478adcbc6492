"""Verdicts on page addresses: rules on hosts and folders, then a list of blocked addresses.

The list may be long. Its canonical addresses are put into a Bloom filter of 64-bit
blocks, which is small enough for every task; only addresses that may be listed go on
to an exact join with the list, which removes the false hits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most so many blocks are broadcast, a few MB; a longer list only lets more false hits through.
MOST_BLOCKS = 1 << 17
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """``where`` is a host and the start of a path, like ``example.org/en/``; it covers subdomains."""

    where: str
    verdict: str


def host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, in ASCII lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """The path without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for addresses of the same page: no scheme, ``www.``, query, fragment or last slash."""
    return F.concat(F.regexp_replace(host(url), r"^www\.", ""), F.regexp_replace(path(url), r"/$", ""))


def fits(rule: Rule, host: Column, path: Column) -> Column:
    name, slash, rest = rule.where.partition("/")
    return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


def block_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """The Bloom filter of column ``address``: the set bits of each block."""
    return listed.groupBy(block_of(blocks).alias("block")).agg(F.bit_or(bits_of()).alias("bits"))


def block_of(blocks: int) -> Column:
    return F.expr(f"cast(xxhash64(address) & {blocks - 1} as int)")


def bits_of() -> Column:
    """Four of the 64 bits of a block, from the hash bits that don't choose the block."""
    return F.expr(" | ".join(f"(1L << cast(xxhash64(address) >>> {at} & 63 as int))" for at in (58, 52, 46, 40)))


def judge_addresses(pages: DataFrame, rules: Sequence[Rule], blocked: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    The longest rule that fits decides. Without one, a page is ``block`` if its canonical
    address is among those of column ``url`` in ``blocked``, else ``allow``. Nulls and
    texts without ``://`` have an empty host and path, fit no rule and are never listed.
    Columns that already have these names are replaced.
    """
    listed = blocked.select(canonical(F.col("url")).alias("address")).filter("address != ''").distinct()
    blocks = min(MOST_BLOCKS, max(64, 1 << (listed.count() // 4).bit_length()))
    bloom = F.broadcast(block_filter(listed, blocks))
    ranked = sorted(rules, key=lambda r: len(r.where), reverse=True)
    fitting = [F.when(fits(r, F.col("host"), F.col("path")), F.struct(
        F.lit(r.where).alias("where"), F.lit(r.verdict).alias("verdict"))) for r in ranked]
    found = F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<where:string,verdict:string>")
    kept = pages.drop("host", "path", "rule", "verdict")
    judged = (kept.withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
              .withColumns({"_rule": found, "address": canonical(F.col(url))})
              .withColumns({"_block": block_of(blocks), "_bits": bits_of()})
              .join(bloom, F.col("_block") == F.col("block"), "left"))
    maybe = F.coalesce(F.col("_rule").isNull() & (F.col("bits").bitwiseAND(F.col("_bits")) == F.col("_bits")), F.lit(False))
    judged = judged.withColumn("_maybe", maybe)
    exact = judged.filter("_maybe").join(listed.withColumn("_listed", F.lit(True)), "address", "left")
    rest = judged.filter("not _maybe").withColumn("_listed", F.lit(None).cast("boolean"))
    verdict = F.coalesce("_rule.verdict", F.when(F.col("_listed"), "block").otherwise("allow"))
    return exact.unionByName(rest).select(*kept.columns, "host", "path", F.col("_rule.where").alias("rule"),
                                          verdict.alias("verdict"))
