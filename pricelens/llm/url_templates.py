"""URL filtering by a tree of path templates for each host.

Written rules decide the URLs they fit. Those URLs are also the labelled sample for
the rest: per host, paths grow into a tree of templates level by level. A segment
that few pages of its parent share is a variable part (a number, a title) and
becomes a wildcard, and so does a frequent one whose labelled share of blocked
pages does not differ from its parent's beyond chance, which merges similar
branches. One whose share differs keeps its own branch, however rare it is, so that
its labels do not decide on unlabelled neighbours. Sections that many hosts have are told
apart on every host, with the labels of all of them.

A template is rejected when its share of blocked pages, smoothed towards that of the same
template on other hosts, is high. So hosts without any rule are judged by what the rules
say of their kind of section elsewhere. Hosts count alike there, whatever their size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.joins import lookup
from pricelens.llm.storage import Scratch

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
WILDCARD = "*"
LITERAL = r"/[^/*]"


@dataclass(frozen=True)
class Rule:
    """A verdict for the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


@dataclass(frozen=True)
class TemplateSettings:
    """An unlabelled segment is literal from ``share`` of its parent's pages on, a labelled
    one from ``deviation`` standard errors between its blocked share and its parent's on.
    A template with a smoothed blocked share of ``reject`` or more is blocked. What it is
    smoothed towards counts as ``prior`` further pages: its mean share over all hosts, to
    which that of all labelled pages adds ``prior_hosts``; or, for a template of wildcards
    only, the share of its host, to which that of all labelled pages adds ``prior`` pages."""

    share: float = 0.02
    deviation: float = 2.0
    prior: float = 10.0
    prior_hosts: float = 4.0
    reject: float = 0.8


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both are empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, URL, 1), UPPER, UPPER.lower()), F.regexp_extract(url, URL, 2)


def _blocked_share(blocked: Column, labelled: Column, towards: Column, prior: float) -> Column:
    return (blocked + towards * prior) / (labelled + prior)


def _told_apart(counts: DataFrame, parent: list[str], settings: TemplateSettings) -> DataFrame:
    """``counts`` of segments with the conditions ``frequent`` among the pages of their
    ``parent``, and ``apart`` from it in their labels."""
    parents = counts.groupBy(*parent).agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"), F.sum("m").alias("all_m"))
    expected = F.col("all_b") / F.col("all_m")
    # Half a page keeps the error of an all-blocked or all-allowed parent above zero.
    error = F.sqrt((expected * (1 - expected) + 0.5 / F.col("all_m")) / F.col("m"))
    frequent = F.col("n") >= F.col("all_n") * settings.share
    # Rare segments have few labels, so half a page is taken off what they differ by.
    chance = F.when(frequent, 0.0).otherwise(0.5 / F.col("m"))
    apart = F.abs(F.col("b") / F.col("m") - expected) - chance >= error * settings.deviation
    return counts.join(parents, parent).withColumns({"frequent": frequent, "apart": F.coalesce(apart, F.lit(False))})


def _templates(urls: DataFrame, levels: int, settings: TemplateSettings, scratch: Scratch) -> DataFrame:
    """``urls`` with the ``template`` of their first ``levels`` segments; each level is one
    count and one lookup of the level before it, which is written out so that no level is
    computed again."""
    urls = urls.withColumn("_parts", F.filter(F.split("path", "/"), lambda s: s != "")).withColumn("template", F.lit(""))
    for level in range(levels):
        urls = scratch.keep(urls.withColumn("_part", F.get("_parts", F.lit(level))))
        here = urls.filter(F.col("_part").isNotNull())
        counts = here.groupBy("host", "template", "_part").agg(
            F.count("*").alias("n"), F.sum("blocked").alias("b"), F.count("blocked").alias("m")
        )
        own = _told_apart(counts, ["host", "template"], settings).filter(
            (F.col("n") > 1) & (F.col("apart") | (F.col("frequent") & (F.col("m") == 0) & (F.col("all_m") > 0)))
        )
        everywhere = counts.groupBy("template", "_part").agg(F.sum("n").alias("n"), F.sum("b").alias("b"), F.sum("m").alias("m"))
        sections = _told_apart(everywhere, ["template"], settings).filter(
            F.col("frequent") & (F.col("apart") | (F.col("m") == 0))
        )
        place = ["host", "template", "_part"]
        shared = counts.join(sections.select("template", "_part"), ["template", "_part"], "left_semi")
        literal = scratch.keep(own.select(place).union(shared.select(place)).distinct().withColumn("_literal", F.lit(True)))
        step = F.when(F.col("_part").isNull(), "").otherwise(
            F.concat(F.lit("/"), F.when(F.col("_literal"), F.col("_part")).otherwise(WILDCARD))
        )
        urls = (
            lookup(urls, literal, place, how="left")
            .withColumn("template", F.concat("template", step))
            .drop("_literal", "_part")
        )
    return scratch.keep(urls.drop("_parts"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], settings: TemplateSettings = TemplateSettings()) -> DataFrame:
    """``(page_id, host, path, rule, verdict, template, blocked_share)`` of every page.

    The longest rule that fits decides (``rule`` names it); without one, ``rule`` is null
    and the template decides. ``pages`` needs ``page_id`` and ``url``; further columns
    are ignored. A null URL, or one without ``://``, has an empty host and path and is
    judged as the pages of the empty host. Without any labelled page nothing is blocked.

    Templates are as deep as the deepest path of a rule: labels depend on no later segment.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    ordered = sorted(rules, key=lambda r: -len(r.name))
    for column, value in (("rule", "name"), ("ruled", "verdict")):
        cases = [F.when(r.fits(F.col("host"), F.col("path")), getattr(r, value)) for r in ordered]
        urls = urls.withColumn(column, F.coalesce(*cases, F.lit(None).cast("string")))
    urls = urls.withColumn("blocked", (F.col("ruled") == "block").cast("int"))
    levels = max((len([part for part in r.path.split("/") if part]) for r in rules), default=0)
    scratch = Scratch(pages.sparkSession, "urls")
    urls = _templates(urls, levels, settings, scratch)
    sums = urls.groupBy("host", "template").agg(F.sum("blocked").alias("b"), F.count("blocked").alias("m"))
    hosts = sums.groupBy("host").agg(F.sum("b").alias("host_b"), F.sum("m").alias("host_m"))
    overall = hosts.agg(F.coalesce(F.sum("host_b") / F.sum("host_m"), F.lit(0.0)).alias("overall"))
    same = sums.filter("m > 0").groupBy("template").agg(F.sum(F.col("b") / F.col("m")).alias("pure"), F.count("*").alias("hosts"))
    zero = F.lit(0)
    by_host = _blocked_share(F.coalesce("host_b", zero), F.col("host_m"), F.col("overall"), settings.prior)
    elsewhere = _blocked_share(F.col("pure"), F.col("hosts"), F.col("overall"), settings.prior_hosts)
    towards = F.when(F.col("template").rlike(LITERAL), elsewhere)
    shares = (
        sums.join(hosts, "host")
        .join(same, "template", "left")
        .join(F.broadcast(overall))  # a single row
        .select("host", "template", _blocked_share(F.coalesce("b", zero), F.col("m"), F.coalesce(towards, by_host), settings.prior).alias("blocked_share"))
    )
    learned = F.when(F.col("blocked_share") >= settings.reject, "block").otherwise("allow")
    return lookup(urls, scratch.keep(shares), ["host", "template"]).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "template", "blocked_share"
    )
