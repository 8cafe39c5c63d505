"""Block lists that change over time, applied to each capture as they stood when it was fetched.

Dated changes of a list become intervals in which an entry is active. Each capture is joined
to the entries for its host, parent domains and path prefixes whose interval holds the fetch
time. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _host_and_folders(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path's parts as written, without scheme, user, port, query and fragment."""
    url = F.trim(F.coalesce(url, F.lit("")))
    site = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)", 1)
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?[^/?#]*([^?#]*)", 1)
    return F.lower(F.regexp_replace(site, r"\.+$", "")), F.array_remove(F.split(path, "/"), "")


def active_intervals(changes: DataFrame) -> DataFrame:
    """Rows (list, entry, valid_from, valid_to) from rows (list, entry, changed_at, active).

    Entries are hosts, or hosts with a path, written like URLs: the scheme, the case of the
    host and a slash at the end make no difference, the case of the path does. An interval
    ends where the next change of the entry begins; the last one has no end. Of changes at one
    time, a removal counts. Rows with a null or empty entry or without a time are left out.
    """
    host, folders = _host_and_folders(F.col("entry"))
    changes = (
        changes.where("changed_at is not null")
        .withColumn("entry", F.concat_ws("/", host, folders))
        .where("entry != ''")
        .groupBy("list", "entry", "changed_at")
        .agg(F.min(F.coalesce("active", F.lit(False))).alias("active"))
    )
    end = "lead(changed_at) over (partition by list, entry order by changed_at)"
    return changes.withColumn("valid_to", F.expr(end)).where("active").select("list", "entry", F.col("changed_at").alias("valid_from"), "valid_to")


def with_entry_keys(captures: DataFrame) -> DataFrame:
    """Add host, and keys: each list entry that would cover the URL.

    Keys are the host with and without leading labels, and the host with each path prefix that
    ends at a slash or at the path's end. Port, user, query and fragment don't count.
    """
    host, folders = _host_and_folders(F.col("url"))
    steps = lambda parts: F.when(F.size(parts) > 0, F.sequence(F.lit(1), F.size(parts))).otherwise(F.array().cast("array<int>"))
    return (
        captures.withColumn("host", host)
        .withColumn("labels", F.split("host", r"\."))
        .withColumn("folders", folders)
        .withColumn("parents", F.transform(steps(F.col("labels")), lambda i: F.array_join(F.slice("labels", i, F.size("labels")), ".")))
        .withColumn("paths", F.transform(steps(F.col("folders")), lambda i: F.concat_ws("/", "host", F.array_join(F.slice("folders", 1, i), "/"))))
        .withColumn("keys", F.array_distinct(F.concat("parents", "paths")))
        .drop("labels", "folders", "parents", "paths")
    )


def blocked_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Whether each capture (page_id, url, fetched_at) was on a list when it was fetched.

    Returns page_id, url, host, fetched_at, blocked, lists (sorted names) and entry (the longest
    that matched). Equal captures give one row. A null or empty URL, or a null fetch time,
    matches nothing.
    """
    keyed = with_entry_keys(captures.select("page_id", "url", "fetched_at"))
    asked = keyed.select("page_id", "url", "host", "fetched_at", F.explode_outer("keys").alias("key"))
    entries = active_intervals(changes)
    at_fetch = F.expr("key = entry and fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
    return (
        asked.join(entries, at_fetch, "left")
        .groupBy("page_id", "url", "host", "fetched_at")
        .agg(
            F.count("entry").alias("found"),
            F.array_sort(F.collect_set("list")).alias("lists"),
            F.max(F.struct(F.length("entry").alias("size"), "entry")).getField("entry").alias("entry"),
        )
        .select("page_id", "url", "host", "fetched_at", F.expr("found > 0").alias("blocked"), "lists", "entry")
    )
