"""Filtering captured URLs by block lists as they stood when each was fetched.

A list is a history of dated entries that add a domain or take it off again.
Each domain's entries become validity intervals, and a capture is joined as of
its fetch time with the entries of its host and of every domain above it.  A
capture is blocked when any of them was active; the longest such domain is
reported.

An interval starts at its entry and ends just before the domain's next one.  Of
entries with one domain and time, taking off wins.  Entries without domain or
time have no effect.  Captures without a readable host or fetch time are kept
and not blocked.  Captures may share a page_id or have none, and a repeated one comes back
as often as it was given.  Only DataFrame operations are used.  Captures meet entries in
an inner join on the domain, which can be split where one domain has very many
captures, and matches are combined per capture before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def clean_domain(name: Column) -> Column:
    """Lower case, without white space, a leading '*.' or dots at the ends."""
    return F.nullif(F.regexp_replace(F.lower(F.trim(name)), r"^(\*?\.)+|\.+$", ""), F.lit(""))


def url_host(url: Column) -> Column:
    """The host of an absolute URL, or null."""
    return clean_domain(F.regexp_extract(
        F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))


def domains_of(host: Column) -> Column:
    """The host and every domain above it, longest first."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """domain, valid_from, valid_to (null while it lasts) from entries with domain,
    listed (true adds, false takes off) and entered_at."""
    states = (entries.select(clean_domain(F.col("domain")).alias("domain"), "entered_at",
                             F.coalesce("listed", F.lit(False)).alias("listed"))
              .where("domain is not null and entered_at is not null")
              .groupBy("domain", "entered_at").agg(F.min("listed").alias("listed")))
    following = F.lead("entered_at").over(Window.partitionBy("domain").orderBy("entered_at"))
    return (states.withColumn("valid_to", following).where("listed")
            .select("domain", F.col("entered_at").alias("valid_from"), "valid_to"))


def listed_at_fetch(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Each capture (page_id, url, fetched_at) with host, blocked, and the domain and
    start of the entry that blocks it."""
    hosts = captures.select("page_id", "fetched_at", url_host(F.col("url")).alias("host"))
    tried = hosts.select("page_id", "fetched_at", "host", F.explode(domains_of(F.col("host"))).alias("name"))
    active = ((F.col("name") == F.col("domain")) & (F.col("fetched_at") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    found = (tried.join(validity_intervals(entries), active)
             .groupBy(F.col("page_id").alias("found_id"), F.col("fetched_at").alias("found_at"),
                      F.col("host").alias("found_host"))
             .agg(F.max(F.struct(F.length("domain").alias("length"), "domain", "valid_from"))
                  .alias("entry")))
    same = (F.col("page_id").eqNullSafe(F.col("found_id")) & (F.col("fetched_at") == F.col("found_at"))
            & (F.col("host") == F.col("found_host")))
    return hosts.join(found, same, "left").select(
        "page_id", "host", "fetched_at", F.col("entry").isNotNull().alias("blocked"),
        F.col("entry.domain").alias("blocked_by"), F.col("entry.valid_from").alias("listed_since"))
