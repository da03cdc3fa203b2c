"""URL filter: a blocked Bloom filter in front of an exact join with the listed URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.bloom import blocks_for, bloom_filter, may_contain

def canonical_host(url: Column) -> Column:
    """What follows the first "://" up to "/", "?", "#" or the end, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def canonical_path(url: Column) -> Column:
    """What follows the host up to "?", "#" or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, listed: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Judge each URL by the longest listed entry that covers it.

    ``listed`` has ``entry`` (host and path, without scheme) and ``verdict``. An entry
    covers its host and all subdomains. One that ends in "/" covers every path that
    starts with its path, any other covers that one path. Returns ``(id_col, host, path,
    rule, verdict)`` per input row; a null URL or one without "://" has an empty host and
    path, and gets ``default`` like every URL that no entry covers. Repeated entries count once
    (the smallest verdict), null entries are ignored.

    Each URL's possible entries (host suffixes times path folders, no deeper than the
    list goes) are tested in the filter inside the scan. Only different sets of possible
    hits meet the list in an exact join, which removes the false positives.
    """
    entries = (listed.where("entry is not null").groupBy("entry").agg(F.min("verdict").alias("verdict")))
    size = entries.agg(F.count("*").alias("n"),
                       F.max(F.expr("size(split(substring_index(entry, '/', 1), '[.]'))")).alias("labels"),
                       F.max(F.expr("size(split(entry, '/'))")).alias("folders")).first()
    blocks = blocks_for(size["n"])
    words = bloom_filter(entries, "entry", blocks).scalar()

    urls = pages.select(F.col(id_col), canonical_host(F.col(url_col)).alias("host"),
                        canonical_path(F.col(url_col)).alias("path"), words.alias("words"))
    labels, folders = size["labels"] or 1, size["folders"] or 1
    hosts = f"transform(sequence(1, {labels}), n -> substring_index(host, '.', -n))"
    paths = (f"array_union(array(path), transform(sequence(1, {folders}), "
             "n -> regexp_extract(path, concat('^(?:[^/]*/){', n, '}'), 0)))")
    possible = urls.select(id_col, "host", "path", F.expr(f"""
        if(host = '' or path = '', null, filter(array_distinct(flatten(transform({hosts},
           h -> transform(filter({paths}, p -> p != ''), p -> concat(h, p))))), k -> {may_contain('words', 'k', blocks)}))""").alias("possible"))
    possible = possible.withColumn("possible", F.expr("if(size(possible) > 0, possible, null)"))

    exact = (possible.where("possible is not null").select("possible").distinct()
             .select("possible", F.explode("possible").alias("entry"))
             .join(entries, "entry")
             .groupBy("possible")
             .agg(F.expr("max_by(struct(entry, verdict), struct(length(entry), entry))").alias("best")))
    return (possible.join(exact, "possible", "left")
            .select(id_col, "host", "path", F.col("best.entry").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
