"""Web archive revisits: gives a "not modified" record the page it refers to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.llm.components import written

#: Headers that a 304 response may bring up to date.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "vary")
#: Captures of one URL within so many seconds are put in order in one task.
BLOCK_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """The URL without scheme, ``www``, default port, fragment, tracking parameters and a final slash.

    The host is lower-cased and parameters are sorted, so spellings that fetch one page are equal.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "(?i)^https?://(www\\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, "^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.filter(F.split(F.regexp_extract(bare, "\\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike("(?i)^(utm_[a-z]+|ref|fbclid|gclid)="))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(""))


def latest_before(spark: SparkSession, revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """(record_id, source_id): every revisit's latest full response of the same URL at an earlier time.

    Both tables have (url, date, record_id). Each URL's time is cut into blocks. Within a block its
    captures are ordered; a revisit without an earlier response there takes the last one of the blocks
    before, which a second, short ordering over blocks carries on. So no task orders a whole URL.
    """
    block = F.expr(f"floor(unix_seconds(date) / {BLOCK_SECONDS})")
    full = responses.groupBy("url", "date").agg(F.max("record_id").alias("source_id")).withColumn("block", block)
    asked = revisits.withColumn("block", block)
    ends = full.groupBy("url", "block").agg(F.max_by("source_id", "date").alias("last"))
    marks = ends.union(asked.select("url", "block", F.lit(None).cast("string")).distinct()).groupBy("url", "block").agg(F.max("last").alias("last"))
    carried = written(spark, marks.selectExpr("url", "block", """last_value(last) ignore nulls over (
        partition by url order by block rows between unbounded preceding and 1 preceding) as carried"""), "revisits")
    events = full.select("url", "block", "date", "source_id", F.lit(None).cast("string").alias("record_id")).union(
        asked.select("url", "block", "date", F.lit(None).cast("string"), "record_id"))
    placed = events.selectExpr("url", "block", "record_id", """last_value(source_id) ignore nulls over (
        partition by url, block order by date range between unbounded preceding and interval 1 microsecond preceding) as near""")
    return placed.filter("record_id is not null").join(carried, ["url", "block"]).select(
        "record_id", F.coalesce("near", "carried").alias("source_id"))


def resolve_revisits(spark: SparkSession, records: DataFrame) -> DataFrame:
    """One row per revisit record, with the payload and headers that it stands for.

    ``records`` has (record_id string, type, url, date timestamp, headers map<string, string>, payload),
    with header names in lower case; type is ``response`` or ``revisit``. A revisit refers to the latest
    earlier response of its canonical URL. ``outcome`` is

    - ``match`` if the entity tags are equal (weak ones too), or, where one is missing, the
      modification times are;
    - ``unchecked`` if no validator is on both sides;
    - ``changed`` if the validators differ, and ``missing`` without an earlier response: payload and
      headers are null then.

    Headers are the response's, with those a 304 may change taken from the revisit. Of responses at
    the same time the largest record_id counts. Revisits without a URL or date are ``missing``; repeated
    record ids count once. Other columns are left out.
    """
    rows = records.select("record_id", "type", canonical_url(F.col("url")).alias("url"), "url", F.col("date").cast("timestamp").alias("date"),
                          "headers", "payload").toDF("record_id", "type", "url", "uri", "date", "headers", "payload")
    revisits = rows.filter("type = 'revisit'").drop("payload", "type").dropDuplicates(["record_id"])
    responses = rows.filter("type = 'response' and url is not null and date is not null")
    key = ["url", "date", "record_id"]
    found = written(spark, latest_before(spark, revisits.filter("url is not null and date is not null").select(*key), responses.select(*key)), "revisits")
    sources = responses.join(found.select(F.col("source_id").alias("record_id")).distinct(), "record_id", "left_semi").dropDuplicates(
        ["record_id"]).select(F.col("record_id").alias("source_id"), F.col("headers").alias("old"), F.col("payload"))
    tag = "regexp_replace({}['etag'], '^W/', '')"
    same = f"coalesce({tag.format('headers')} = {tag.format('old')}, headers['last-modified'] = old['last-modified'])"
    allowed = ", ".join(f"'{h}'" for h in PERMITTED)
    fresh = f"map_filter(coalesce(headers, map()), (k, v) -> k in ({allowed}))"
    return (revisits.join(found, "record_id", "left").join(written(spark, sources, "revisits"), "source_id", "left")
            .withColumn("outcome", F.expr(f"case when source_id is null then 'missing' when {same} then 'match' when not {same} then 'changed' else 'unchecked' end"))
            .selectExpr("record_id", "uri", "date", "outcome", "source_id",
                        f"if(outcome in ('match', 'unchecked'), map_concat(map_filter(coalesce(old, map()), (k, v) -> not map_contains_key({fresh}, k)), {fresh}), null) as headers",
                        "if(outcome in ('match', 'unchecked'), payload, null) as payload"))
