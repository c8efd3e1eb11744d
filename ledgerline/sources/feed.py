"""Feed pages: choosing the fetch that counts and turning bodies into records.

A feed page is one HTTP fetch of ``$limit`` records at some ``$offset``. The
same URL can be fetched several times: a failed attempt may precede the
successful one, and a successful page may be fetched again. For each URL only
the successful (200) attempt with the latest ``fetched_at`` counts.

Bodies are parsed with ``from_json`` into records of text values and exploded on the
executors, so no body ever passes through the driver and the parse is a narrow,
shuffle-free projection of the pages table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.workspace import written
from ledgerline.schema import FEED_RECORD_FIELDS, all_string_schema

OK_STATUS = 200

# Page columns that identify a fetch; small enough to shuffle freely.
PAGE_META = ("page_id", "feed_url", "fetched_at", "http_status")


#: Standard JSON only, and values of any length.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}


def _values(body: Column, value: str) -> Column:
    """The values of a body, each of type ``value``, as the only entry ``r`` of a map.

    The body is parsed as the inside of an array in an object, so that anything before or
    after a value, or a cut-off one, leaves NULL, several values or further entries.
    """
    return F.from_json(F.concat(F.lit('{"r": ['), body, F.lit("]}")), f"map<string,array<{value}>>", JSON_OPTIONS)


def _records(parsed: Column) -> Column:
    """The records of a body parsed as arrays of records; NULL unless it is one array of objects."""
    page = parsed["r"]
    whole = (F.size(parsed) == 1) & (F.size(page) == 1) & page[0].isNotNull()
    return F.when(whole & ~F.exists(page[0], lambda r: r.isNull()), page[0])


def _reason(body: Column) -> Column:
    """Why a body that is not one array of objects is broken."""

    def reason(texts: Column) -> Column:
        one = texts.isNotNull() & (F.size(texts) == 1) & (F.size(texts["r"]) == 1)
        return F.when(~one, "not_json").when(~body.rlike(r"^\s*\["), "not_array").otherwise("not_objects")

    return F.transform(F.array(_values(body, "string")), reason)[0]


def _last_values(record: Column) -> Column:
    """A record's map in which the last value of a repeated key holds."""
    keys = F.map_keys(record)
    last = F.filter(F.map_entries(record), lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), record).otherwise(F.map_from_entries(last))


def judged_page(body: Column, value: str = "string") -> Column:
    """A body's ``fault`` and its ``records``, maps from key to ``value``; one of them is NULL.

    ``not_json``: not one JSON value as a whole; ``not_array``: another value;
    ``not_objects``: an array that also holds something else. A sound body is parsed once, a
    broken one again for the reason. Of a repeated key the last value holds. Values may be
    of any length, but one nested over 1,000 deep makes a body ``not_json``.
    """

    def judged(records: Column) -> Column:
        fault = F.when(records.isNull(), _reason(body))
        return F.struct(fault.alias("fault"), F.transform(records, _last_values).alias("records"))

    records = F.transform(F.array(_values(body, f"array<map<string,{value}>>")), _records)
    return F.transform(records, judged)[0]


def judged_pages(pages: DataFrame, *keep: str, value: str = "string") -> DataFrame:
    """Columns ``keep`` of each page, its ``fault`` and ``records``.

    They come out of a generator, below which Spark pushes no filter that would parse again.
    """
    return pages.select(*keep, F.inline(F.array(judged_page(F.col("body"), value))))


def body_fault(body: Column) -> Column:
    """Why a body is not one JSON array of objects; NULL when it is."""
    return judged_page(body)["fault"]


def feed_body_failures(pages: DataFrame) -> DataFrame:
    """Quarantine report of fetches with status 200 whose body is broken.

    One row per such fetch with the ``reason`` and whether a later fetch of
    the URL with a sound body repaired it (``recovered``). Bodies stay in the
    scan; only ids, URLs and times are shuffled.
    """
    judged = judged_pages(successful_pages(pages), "page_id", "feed_url", "fetched_at").withColumnRenamed("fault", "reason")
    sound = judged.where(F.col("reason").isNull()).groupBy("feed_url").agg(F.max("fetched_at").alias("_last"))
    return judged.where(F.col("reason").isNotNull()).join(sound, "feed_url", "left").select(
        "page_id", "feed_url", "fetched_at", "reason",
        F.coalesce(F.col("_last") > F.col("fetched_at"), F.lit(False)).alias("recovered"),
    )


def body_records(body: Column, record: str) -> Column:
    """All records of a body, each of type ``record``, or an error that fails the job."""
    error = F.raise_error(F.lit("feed page body is not a JSON array of objects"))
    records = F.transform(F.array(_values(body, f"array<{record}>")), _records)
    # Bound to a lambda variable, the parsed page is checked and returned without a second parse.
    return F.transform(records, lambda found: F.when(found.isNotNull(), found).otherwise(error))[0]


def record_maps(pages: DataFrame) -> DataFrame:
    """Every record of the fetches that count, as a map ``record`` from key to text.

    A page that counts and is no array of objects fails the job. Each body is parsed once,
    so callers that read the records several times should write them first.
    """
    found = F.explode(body_records(F.col("body"), "map<string,string>")).alias("record")
    return latest_successful_pages(pages).select(found).select(_last_values(F.col("record")).alias("record"))


def successful_pages(pages: DataFrame) -> DataFrame:
    """All fetches with HTTP status 200, repeated fetches of a URL included."""
    return pages.where(F.col("http_status") == OK_STATUS)


def _newest_attempt(meta: DataFrame, *fields: str) -> DataFrame:
    """Per feed URL, the named fields of its attempt with the latest time.

    Ties on ``fetched_at`` go to the larger ``page_id``. The maximum of a
    struct is combined map-side, so a URL fetched very many times still
    moves as one partial row per task, never as one group in one task.
    """
    extra = [f for f in fields if f not in ("fetched_at", "page_id")]
    newest = F.max(F.struct("fetched_at", "page_id", *extra))
    picked = meta.groupBy("feed_url").agg(newest.alias("_newest"))
    return picked.select("feed_url", *[F.col(f"_newest.{f}").alias(f) for f in fields])


def replaced_page_ids(fetches: DataFrame) -> DataFrame:
    """Ids of successful fetches that a later one of the same URL replaces.

    Works on ``page_id``, ``feed_url`` and ``fetched_at`` only: the newest fetch per
    URL is an aggregate, and the other fetches are found with an anti join. The
    result is usually tiny (only re-fetched URLs), so adaptive execution can
    broadcast it when it is joined back to the bodies; when it is not small the
    join stays a shuffle join.
    """
    newest = _newest_attempt(fetches, "page_id")
    return fetches.select("page_id").join(newest.select("page_id"), "page_id", "left_anti")


def latest_successful_pages(pages: DataFrame) -> DataFrame:
    """Per feed URL, the successful fetch with the latest ``fetched_at``.

    The ids of replaced fetches are written first. Spark then knows their size before it plans
    the join, and shuffles the bodies only when the ids exceed its broadcast threshold.
    """
    ok = successful_pages(pages)
    replaced = written(replaced_page_ids(ok.select("page_id", "feed_url", "fetched_at")), "replaced-pages")
    return ok.join(replaced, "page_id", "left_anti")


def page_records(pages: DataFrame, fields=FEED_RECORD_FIELDS) -> DataFrame:
    """One row per record of each page, tagged with its fetch and position.

    Returns ``page_id``, ``record_index`` (0-based position in the body) and
    one string column per record field. Pages are taken as given; callers
    choose which fetches count.
    """
    record = all_string_schema(fields).simpleString()
    exploded = pages.select("page_id", F.posexplode(body_records(F.col("body"), record)).alias("record_index", "r"))
    return exploded.select(
        "page_id",
        F.col("record_index").cast("int").alias("record_index"),
        *[F.col("r")[f].alias(f) for f in fields],
    )


def parse_feed_pages(pages: DataFrame, fields=FEED_RECORD_FIELDS) -> DataFrame:
    """Records of every successful fetch, repeated fetches included."""
    return page_records(successful_pages(pages), fields)


def bronze_records(pages: DataFrame, fields=FEED_RECORD_FIELDS) -> DataFrame:
    """The raw bronze layer: the records of the fetch that counts for each URL.

    Failed attempts and superseded fetches add nothing; records repeated
    across different URLs stay repeated. Every column is text.
    """
    return page_records(latest_successful_pages(pages), fields).select(*fields)


def all_fields(records: DataFrame, known=()) -> tuple[str, ...]:
    """All keys of ``records``, a single column of maps: those in ``known`` first, in its order.

    What reaches the driver is the set of distinct keys, which is bounded by the feed's
    vocabulary, not by its size.
    """
    keys = records.select(F.explode(F.map_keys(records.columns[0])).alias("k")).distinct()
    found = {r["k"] for r in keys.collect()}
    return tuple(k for k in known if k in found) + tuple(sorted(found - set(known)))


def column_names(fields) -> list[str]:
    """A column name for each key, its own where possible.

    Column names are compared without case, so of ``region`` and ``Region`` the later one becomes
    ``Region_2``. An empty key becomes ``unnamed``.
    """
    names, taken = [], set()
    for field in fields:
        name, n = field or "unnamed", 1
        while name.lower() in taken or (n > 1 and name in fields):
            n += 1
            name = f"{field or 'unnamed'}_{n}"
        names.append(name)
        taken.add(name.lower())
    return names


def records_as_columns(records: DataFrame, fields) -> DataFrame:
    """One text column for each key in ``fields``, named by ``column_names``.

    Spark repeats ``record[key]`` wherever a column is used, although each lookup goes through
    the map's keys. ``element_at`` is looked up once.
    """
    return records.select(*[F.element_at(records.columns[0], F.lit(f)).alias(n) for f, n in zip(fields, column_names(fields))])


def feed_field_history(pages: DataFrame) -> DataFrame:
    """Every key that a changing feed sends, since when, until when and how it is filled.

    Records are those of each URL's latest sound fetch. One row per exact key, ``field``, with the
    first and last ``fetched_at`` of a page that has it, the ``records`` with it, those in which it
    is not null (``with_value``) and those in which it is a bare number (``as_number``). Values are
    parsed as VARIANT, which keeps numbers apart from texts.
    """
    sound = judged_pages(successful_pages(pages), "page_id", "feed_url", "fetched_at", value="variant").where("fault is null")
    newest = F.max_by("records", F.struct("fetched_at", "page_id"))
    sound = sound.groupBy("feed_url").agg(F.max("fetched_at").alias("fetched_at"), newest.alias("records"))
    values = sound.select("fetched_at", F.explode("records").alias("record")).select("fetched_at", F.explode("record").alias("field", "value"))
    filled = F.col("value").isNotNull() & ~F.is_variant_null("value")
    number = F.schema_of_variant("value").rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return values.groupBy("field").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.count("*").alias("records"),
        F.count_if(filled).alias("with_value"), F.count_if(filled & number).alias("as_number"),
    )


def feed_page_failures(pages: DataFrame) -> DataFrame:
    """Quarantine report of failed fetches, and whether each URL recovered.

    One row per fetch whose status is not 200. ``recovered`` is true when the
    same URL has a successful fetch with a later ``fetched_at``. Only the
    metadata columns are read, so bodies are never scanned.
    """
    meta = pages.select(*PAGE_META)
    last_ok = (
        meta.where(F.col("http_status") == OK_STATUS)
        .groupBy("feed_url")
        .agg(F.max("fetched_at").alias("_last_ok"))
    )
    failed = meta.where(F.col("http_status") != OK_STATUS)
    return failed.join(last_ok, "feed_url", "left").select(
        "page_id",
        "feed_url",
        "fetched_at",
        "http_status",
        F.coalesce(F.col("_last_ok") > F.col("fetched_at"), F.lit(False)).alias("recovered"),
    )


def unrecovered_urls(pages: DataFrame) -> DataFrame:
    """URLs whose latest attempt failed; a strict ingestion refuses to run on them."""
    newest = _newest_attempt(pages.select(*PAGE_META), "page_id", "fetched_at", "http_status")
    return newest.where(F.col("http_status") != OK_STATUS).select(
        "feed_url", "page_id", "fetched_at", "http_status"
    )


def required_fields_present(pages: DataFrame, fields) -> DataFrame:
    """For each named field, how many bronze records carry the key and a value."""
    return fields_present(record_maps(pages), fields)


def fields_present(records: DataFrame, fields) -> DataFrame:
    """For each named field, how many of ``records`` (maps) carry the key and a value.

    One partial-then-final aggregate with a single output row per field.
    """
    aggs = [F.count(F.lit(1)).alias("records")]
    for f in fields:
        aggs.append(F.sum(F.map_contains_key("record", f).cast("long")).alias(f"k_{f}"))
        aggs.append(F.count(F.col("record")[f]).alias(f"v_{f}"))
    totals = records.agg(*aggs)
    per_field = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.coalesce(F.col(f"k_{f}"), F.lit(0)).alias("with_key"),
                    F.col(f"v_{f}").alias("with_value"),
                )
                for f in fields
            ]
        )
    )
    return totals.select("records", per_field.alias("x")).select(
        "x.field", "records", "x.with_key", "x.with_value"
    )
