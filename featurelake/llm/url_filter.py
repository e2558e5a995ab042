"""URL lists that change over time, applied to captures as of their fetch time.

List entries are dated: a pattern is listed on one day and may be delisted on
another. Each becomes an interval of validity, and every capture is judged by
the intervals that held when it was fetched, so late list changes never touch
earlier captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.llm.columns import packed, unpacked

AUTHORITY = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
PATH = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*/([^?#]*)"


def url_patterns(url: Column, depth: int | None = None) -> Column:
    """Every pattern that covers a URL: its host, parent domains and folders down to ``depth``.

    ``https://www.a.example/x/y?z`` is covered by ``www.a.example``,
    ``a.example``, ``example``, ``www.a.example/x`` and ``www.a.example/x/y``.
    Scheme, user, port, query and fragment play no part; hosts are lower case. A
    URL without a host is covered by none.
    """
    host = F.rtrim(F.lower(F.regexp_extract(url, AUTHORITY, 1)), F.lit("."))
    labels = F.split(host, r"\.")
    folders = F.filter(F.split(F.regexp_extract(url, PATH, 1), "/"), lambda x: x != "")
    if depth is not None:
        folders = F.slice(folders, 1, depth)
    domains = F.transform(labels, lambda _, k: F.array_join(F.slice(labels, k + 1, F.size(labels)), "."))
    below = F.transform(folders, lambda _, k: F.concat(
        host, F.lit("/"), F.array_join(F.slice(folders, F.lit(1), k + 1), "/")))
    return F.when(host != "", F.concat(domains, below)).otherwise(F.array().cast("array<string>"))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """When each pattern is listed: ``pattern``, ``since`` and ``until`` (not included; NULL: still).

    ``entries`` has ``pattern``, ``changed_at`` and ``listed`` (true where it is
    put on the list, false where it is taken off). A change holds until the next
    one of its pattern; of changes at the same time, listing wins. Without a
    time it holds from the beginning. Rows with a NULL pattern or state say nothing.
    Hosts become lower case, folders keep theirs; slashes at the end don't count.
    """
    listed = F.rtrim("pattern", F.lit("/"))
    host = F.substring_index(listed, "/", 1)
    pattern = F.concat(F.lower(host), F.substr(listed, F.length(host) + 1))
    changes = (entries.where("pattern IS NOT NULL AND listed IS NOT NULL")
               .select(pattern.alias("pattern"), "listed",
                       F.coalesce("changed_at", F.lit("0001-01-01").cast("timestamp")).alias("since"))
               .groupBy("pattern", "since").agg(F.max("listed").alias("listed")))
    in_order = Window.partitionBy("pattern").orderBy("since")
    return (changes.withColumn("until", F.lead("since").over(in_order)).where("listed")
            .select("pattern", "since", "until"))


def filter_urls(captures: DataFrame, entries: DataFrame, url_col: str = "url",
                time_col: str = "fetched_at") -> DataFrame:
    """Add ``blocked`` and ``blocked_by`` to every capture.

    ``blocked_by`` is the longest pattern listed at the capture's fetch time that
    covers its URL (of equally long ones the first by name), else NULL. Captures
    without a URL or time are not blocked. Each distinct URL and time is judged
    once, so a site that holds many captures costs no more than its addresses.
    Columns of these names are replaced; all others pass through.
    """
    rows = captures.select(packed(captures.columns).alias("row"), F.col(url_col).alias("url"),
                           F.col(time_col).alias("time"))
    # Stored first, so that the join below is a plain one of two known sizes: a small
    # list is broadcast, and the captures of a busy site can be split.
    listed = validity_intervals(entries).checkpoint()
    deepest = listed.agg(F.coalesce(F.max(F.size(F.split("pattern", "/")) - 1), F.lit(0))).first()[0]
    judged = rows.select("url", "time").where("url IS NOT NULL AND time IS NOT NULL").distinct()
    covered = judged.select("url", "time", F.explode(url_patterns(F.col("url"), deepest)).alias("pattern"))
    active = (covered.join(listed, "pattern")
              .where("since <= time AND (until IS NULL OR time < until)")
              .groupBy("url", "time")
              .agg(F.min(F.struct(-F.length("pattern"), "pattern")).getField("pattern").alias("by")))
    return rows.join(active, ["url", "time"], "left").select(unpacked(captures.columns, "row", {
        "blocked": F.col("by").isNotNull(), "blocked_by": F.col("by")}))
