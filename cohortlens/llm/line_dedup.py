"""Boilerplate lines of web sites, found by how many of a site's pages hold them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIDDEN = r"(?is)<!--.*?-->|<(script|style|noscript)\b.*?</\1\s*>"
_BREAK = (r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|"
          r"main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>")


def host_of(url: Column) -> Column:
    """Host name in lower case, without user and port; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def page_lines(html: Column) -> Column:
    """The visible lines of a page, in order, without outer spaces and empty lines."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, _HIDDEN, " "), _BREAK, "\n"), "<[^>]*>", "")
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\r\f\v"))), lambda line: line != "")


def drop_boilerplate_lines(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                           most_share: float = 0.2, parts: int = 32) -> DataFrame:
    """Drop the lines that two or more different pages of a site hold, if more than ``most_share`` of its pages do.

    Returns one row per page: ``page_id``, ``host``, ``n_lines``, ``n_dropped``
    and ``text``, the remaining lines.  A line counts once per page, however
    often it stands there.  Pages without a host belong to no site and keep all
    lines.  A null or empty page has no lines and an empty text.  Copies of a page
    add to the shares, but what stands on one page and its copies alone stays.

    Shares are counted with partial sums on (host, line), so neither a large
    site nor a line on all of its pages is gathered in one task.  The lines to
    drop are few for each site: their shares add up to the lines of a page.  Each
    site's list is repeated ``parts`` times, and its pages meet it in as many groups.
    """
    # Parsed twice: writing the lines for the second reading would take more disk than it saves time.
    rows = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"),
                        F.coalesce(page_lines(F.col(html_col)), F.array().cast("array<string>")).alias("lines"))
    sites = rows.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    common = (rows.where("host is not null").select("host", F.xxhash64("lines").alias("page"),
                                                  F.explode(F.array_distinct("lines")).alias("line"))
              .groupBy("host", "line").agg(F.count(F.lit(1)).alias("held_by"), F.min("page").alias("least"),
                                           F.max("page").alias("most"))
              .where("least < most").join(sites, "host")
              .where(F.col("held_by") > most_share * F.col("pages"))
              .groupBy("host").agg(F.collect_list("line").alias("common"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    left = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("common", line), F.lit(False)))
    part = F.pmod(F.xxhash64("page_id", "lines"), F.lit(parts)).cast("int")
    return rows.withColumn("part", part).join(common, ["host", "part"], "left").withColumn("left", left).select(
        "page_id", "host", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("left")).cast("long").alias("n_dropped"), F.array_join("left", "\n").alias("text"))
