"""Jobs over the records the providers served: versions, cases, folders, fields and text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrelay.functions import json as J
from feedrelay.functions import records as R
from feedrelay.functions import time as TM
from feedrelay.operators import envelopes as E
from feedrelay.operators import history as H
from feedrelay.operators import ledger as L
from feedrelay.operators import records as RC

REQUIRED_FIELDS = ("Id", "NumeroProcesso", "Pasta", "Data")


def record_dedup(polls: DataFrame) -> DataFrame:
    """One row per record with its first copy, copy and poll counts, poll-time span and versions."""
    s = RC.first_served(polls)
    return s.select("feed", "item_key", F.col("first.poll_id").alias("first_poll_id"),
                    F.col("first.pos").alias("first_pos"), "copies", "polls", "first_polled_at",
                    "last_polled_at", F.col("variants").cast("long"))


def changed_records(polls: DataFrame) -> DataFrame:
    """Records served with two or more distinct contents, with their first and latest versions."""
    s = RC.first_served(polls).where(F.col("variants") >= 2)
    return s.select("feed", "item_key", F.col("variants").cast("long").alias("versions"),
                    F.col("first_copy.item").alias("first_item"), F.col("last_copy.item").alias("last_item"),
                    F.col("first_copy.polled_at").alias("first_polled_at"),
                    F.col("last_copy.polled_at").alias("last_polled_at"))


def record_latest_version(polls: DataFrame) -> DataFrame:
    """The latest served copy of every record, keyed by (feed, item_key)."""
    v = RC.latest_versions(polls, ["case_no", "folder", "item"])
    return v.select("feed", "item_key", "poll_id", "pos", "polled_at", "case_no", "folder", "item")


def history_copies(polls: DataFrame) -> DataFrame:
    """Every copy of every record with its content and a digest of it."""
    return RC.record_copies(polls).select(*RC.RECORD, "polled_at", "poll_id", "pos", "item", F.sha2("item", 256).alias("digest"))


def record_history(polls: DataFrame) -> DataFrame:
    """Every version of every record with the time it was in force."""
    return H.versions_of(history_copies(polls), partitions=RC.dealt_partitions(polls)).select(*H.HISTORY_COLUMNS)


def record_as_of(history: DataFrame, moment) -> DataFrame:
    """The version of each record that was in force at a moment (a timestamp column or literal)."""
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def case_timeline(polls: DataFrame, ledger: DataFrame) -> DataFrame:
    """Events of each court case: records served and corrected (each version, with its title), delivered
    and rejected (once each). A record belongs to the case that its latest version names. The records'
    JSON is read for case number and title before the shuffle, and only these travel."""
    copies = E.feed_union(polls, keep=("polled_at",), dedup=False, derive=RC.pick(["case_no", "descricao"])).where("item_key IS NOT NULL")
    copies = copies.select(*RC.RECORD, "polled_at", "poll_id", "pos", F.sha2("item", 256).alias("digest"), "case_no", "descricao")
    versions = H.versions_of(copies, carry=("case_no", "descricao"), partitions=RC.dealt_partitions(polls))
    # All copies of a version are equal, so the last version's case number is that of the latest copy.
    latest_first = Window.partitionBy(*RC.RECORD).orderBy(F.desc("version"))
    versions = versions.withColumn("case_key", R.case_key(F.first("case_no").over(latest_first))).where("case_key IS NOT NULL")
    served = versions.select("case_key", F.col("valid_from").alias("happened_at"), F.when(F.col("version") == 1, "served").otherwise("corrected").alias("event"),
                             *RC.RECORD, "version", F.col("descricao").alias("title"))
    firsts = ledger.groupBy(*RC.RECORD).agg(F.min(F.when(L.delivered(F.col("status")), F.col("sent_at"))).alias("delivered"),
                                            F.min(F.when(L.rejected(F.col("status")), F.col("sent_at"))).alias("rejected"))
    # A record has one version 1, so the join gives each ledger event once.
    sent = versions.where("version = 1").select("case_key", *RC.RECORD).join(firsts, RC.RECORD).select(
        "case_key", *RC.RECORD, F.explode(F.create_map(F.lit("delivered"), "delivered", F.lit("rejected"), "rejected")).alias("event", "happened_at"))
    sent = sent.where("happened_at IS NOT NULL").select("case_key", "happened_at", "event", *RC.RECORD, F.lit(None).cast("int").alias("version"), F.lit(None).cast("string").alias("title"))
    return served.unionByName(sent)


def _case_records(polls: DataFrame) -> DataFrame:
    v = RC.latest_versions(polls, ["case_no", "folder"])
    return v.withColumn("case_key", R.case_key(F.col("case_no"))).where(F.col("case_key").isNotNull())


def case_index_from(latest: DataFrame) -> DataFrame:
    """Aggregate latest record versions (with case_key) into one row per case."""
    return latest.groupBy("case_key").agg(
        F.count("*").alias("records"),
        F.count(F.when(F.col("feed") == "publication", 1)).alias("publications"),
        F.count(F.when(F.col("feed") == "distribution", 1)).alias("distributions"),
        F.countDistinct("folder").alias("folders"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
    )


def case_index(polls: DataFrame) -> DataFrame:
    """Per normalised case number: records, per-feed counts, folders and poll-time span."""
    return case_index_from(_case_records(polls))


def records_per_case_top(polls: DataFrame, k: int = 50) -> DataFrame:
    """The k cases with the most records, ties sharing a rank."""
    top = L.rank_with_ties(case_index(polls), "records", k)
    return top.select("case_key", "records", "rank")


def top_folders(polls: DataFrame, ledger: DataFrame, k: int = 10) -> DataFrame:
    """Per feed, the k folders with the most records (ties kept) and how many were delivered."""
    latest = RC.latest_versions(polls, ["folder"]).where(F.col("folder").isNotNull())
    done = L.delivered_records(ledger).withColumn("ok", F.lit(1))
    joined = latest.join(done, L.RECORD, "left")
    per_folder = joined.groupBy("feed", "folder").agg(
        F.count("*").alias("records"), F.count("ok").alias("delivered"))
    top = L.rank_with_ties(per_folder, "records", k, by=["feed"])
    return top.select("feed", "folder", "records", "delivered", "rank")


def record_date_parse(polls: DataFrame) -> DataFrame:
    """Document date of each record's latest version: raw text, form and parsed time."""
    v = RC.latest_versions(polls, ["data_raw", "data_type"])
    form, ts = R.document_date(F.col("data_raw"))
    form = F.when(F.col("data_type").isNull() | (F.col("data_type") == "null"), "missing").when(
        F.col("data_type") != "string", "invalid").otherwise(form)
    return v.select("feed", "item_key", F.col("data_raw").alias("raw"), form.alias("form"),
                    F.when(F.col("data_type") == "string", ts).alias("doc_time"))


def case_number_normalize(polls: DataFrame) -> DataFrame:
    """Case number of each record's latest version: raw, kind, digits and formatted form."""
    v = RC.latest_versions(polls, ["case_no"])
    raw = F.col("case_no")
    digits = R.case_digits(raw)
    return v.select("feed", "item_key", raw.alias("raw"), R.case_number_kind(raw).alias("kind"),
                    digits.alias("digits"), R.format_case_number(digits).alias("formatted"))


def record_text_search(polls: DataFrame, term: str = "audiencia") -> DataFrame:
    """Records whose title or text contain ``term``, ignoring case and accents."""
    from feedrelay.functions.text import fold_one
    folded_term = fold_one(term)
    v = RC.latest_versions(polls, ["descricao", "texto"])
    title = R.fold_text(F.coalesce(F.col("descricao"), F.lit("")))
    text = R.fold_text(F.coalesce(F.col("texto"), F.lit("")))
    v = v.select("feed", "item_key", title.alias("t"), text.alias("x"))
    needle = F.lit(folded_term)
    occurrences = ((F.length("x") - F.length(F.replace(F.col("x"), needle, F.lit("")))) / len(folded_term)).cast("int")
    out = v.select("feed", "item_key", F.col("t").contains(needle).alias("in_title"),
                   F.col("x").contains(needle).alias("in_text"), occurrences.alias("occurrences"))
    return out.where(F.col("in_title") | F.col("in_text"))


def _field_types(v, f):
    entries = F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))
    return F.transform(entries, lambda e: F.struct(e["key"].alias("field"), J.json_type(e["value"]).alias("json_type")))


def record_field_profile(polls: DataFrame) -> DataFrame:
    """Per feed and top-level field: how many object records hold it with each JSON type."""
    items = E.feed_union(polls, derive={"_fields": _field_types})
    objects = items.where(F.col("item").startswith("{"))
    per_feed = objects.groupBy("feed").agg(F.count("*").alias("_objs"))
    fields = objects.select("feed", F.explode("_fields").alias("e"))
    counts = fields.groupBy("feed", F.col("e.field").alias("field"), F.col("e.json_type").alias("json_type")).agg(
        F.count("*").alias("rows"))
    out = counts.join(per_feed, "feed")
    return out.select("feed", "field", "json_type", "rows", (F.col("rows") / F.col("_objs")).cast("double").alias("share"))


def record_schema_drift(polls: DataFrame) -> DataFrame:
    """Fields added or removed per feed from one week with records to the next (weeks start Monday)."""
    items = E.feed_union(polls, keep=("polled_at",), dedup=False, derive={"_fields": _field_types})
    objects = items.where(F.col("item").startswith("{"))
    weekly = objects.select("feed", TM.week_start(F.col("polled_at")).alias("week"),
                            F.explode("_fields.field").alias("field")).distinct()
    weeks = weekly.select("feed", "week").distinct()
    prev = weeks.withColumn("prev_week", F.lag("week").over(Window.partitionBy("feed").orderBy("week")))
    prev = prev.where(F.col("prev_week").isNotNull())
    cur = weekly.alias("c")
    before = weekly.select("feed", F.col("week").alias("prev_week"), "field")
    # Fields this week that the previous week lacked.
    added = prev.join(cur, ["feed", "week"]).join(before, ["feed", "prev_week", "field"], "left_anti") \
        .select("feed", "week", "field", F.lit("added").alias("change"))
    # Fields of the previous week missing this week.
    removed = prev.join(before, ["feed", "prev_week"]).join(cur, ["feed", "week", "field"], "left_anti") \
        .select("feed", "week", "field", F.lit("removed").alias("change"))
    return added.unionByName(removed)


def feed_volume_hourly(polls: DataFrame) -> DataFrame:
    """Per feed and poll hour: records served, distinct records and first serves."""
    items = E.feed_union(polls, keep=("polled_at",))
    hour = TM.hour_start(F.col("polled_at"))
    served = items.groupBy("feed", hour.alias("hour")).agg(
        F.count("*").alias("served"), F.countDistinct("item_key").alias("distinct_records"))
    firsts = items.where(F.col("item_key").isNotNull()).groupBy(*RC.RECORD).agg(
        F.min(F.struct("polled_at", "poll_id", "pos")).alias("f"))
    first_hours = firsts.groupBy("feed", TM.hour_start(F.col("f.polled_at")).alias("hour")).agg(
        F.count("*").alias("first_serves"))
    out = served.join(first_hours, ["feed", "hour"], "left")
    return out.select("feed", "hour", "served", "distinct_records",
                      F.coalesce("first_serves", F.lit(0)).cast("long").alias("first_serves"))


def approx_distinct_cases_daily(polls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cases and records per feed and poll day (HyperLogLog++, ~1% error)."""
    items = E.feed_union(polls, keep=("polled_at",), dedup=False, derive=RC.pick(["case_no"]))
    return items.groupBy("feed", F.to_date("polled_at").alias("day")).agg(
        F.approx_count_distinct(R.case_key(F.col("case_no")), rsd).cast("long").alias("cases_approx"),
        F.approx_count_distinct("item_key", rsd).cast("long").alias("records_approx"))


def distribution_parties(polls: DataFrame) -> DataFrame:
    """Per party name (trimmed, lower case): distinct records and cases naming it."""
    v = RC.latest_versions(polls.where(F.col("feed") == "distribution"), ["case_no", "partes"])
    names = v.select("item_key", R.case_key(F.col("case_no")).alias("case_key"),
                     F.explode("partes").alias("p"))
    names = names.select("item_key", "case_key", F.lower(J.trim_ws(F.col("p"))).alias("party")).where(F.col("party") != "")
    return names.groupBy("party").agg(F.countDistinct("item_key").alias("records"),
                                      F.countDistinct("case_key").alias("cases"))


def claim_value_by_court(polls: DataFrame) -> DataFrame:
    """Per court: distribution records, how many carry a claim value, total and largest value."""
    v = RC.latest_versions(polls.where(F.col("feed") == "distribution"), ["orgao", "valor_type", "valor_num", "valor_text"])
    value = F.when(F.col("valor_type") == "number", F.col("valor_num")).when(
        F.col("valor_text").rlike(r"^[0-9]+(\.[0-9]+)?$"), F.col("valor_text").try_cast("double"))
    v = v.select(F.col("orgao").alias("court"), value.alias("value"))
    return v.groupBy("court").agg(F.count("*").alias("records"), F.count("value").alias("valued"),
                                  F.sum("value").cast("double").alias("total_value"),
                                  F.max("value").cast("double").alias("max_value"))


def court_kind_volume(polls: DataFrame) -> DataFrame:
    """Publications per month of poll, court and folded document kind."""
    v = RC.latest_versions(polls.where(F.col("feed") == "publication"), ["orgao", "tipo"])
    return v.groupBy(TM.month_start(F.col("polled_at")).alias("month"), F.col("orgao").alias("court"),
                     R.fold_text(F.col("tipo")).alias("kind")).agg(F.count("*").alias("records"))


def _missing_fields(v, f):
    def present(key):
        val = J.field(v, key)
        t = J.variant_type(val)
        if key in ("Id", "Pasta"):
            return J.is_integer(val)
        return val.isNotNull() & (t != "VOID") & ~((t == "STRING") & (F.try_variant_get(val, "$", "string") == ""))
    names = [F.when(~F.coalesce(present(k), F.lit(False)), F.lit(k)) for k in REQUIRED_FIELDS]
    return F.concat_ws(", ", *names)


def record_validation_quarantine(polls: DataFrame) -> DataFrame:
    """Every record checked for Id, NumeroProcesso, Pasta and Data; valid or with its missing list."""
    items = E.feed_union(polls, derive={"missing": _missing_fields})
    return items.select("feed", "poll_id", "pos", "item_key", (F.col("missing") == "").alias("valid"), "missing")


def folder_case_components(polls: DataFrame) -> DataFrame:
    """Folders joined through shared cases into connected clusters: component (least folder),
    folders and cases in it."""
    from feedrelay.operators.graph import bipartite_components
    v = RC.latest_versions(polls, ["case_no", "folder"])
    edges = v.select("folder", R.case_key(F.col("case_no")).alias("case_key")).where(
        F.col("folder").isNotNull() & F.col("case_key").isNotNull()).distinct()
    comp = bipartite_components(edges, "folder", "case_key")
    sizes = comp.groupBy("component").agg(F.count("*").alias("folders_in_component"))
    cases = edges.join(comp, "folder").groupBy("component").agg(F.countDistinct("case_key").alias("cases_in_component"))
    return comp.join(sizes, "component").join(cases, "component").select(
        "folder", "component", "folders_in_component", "cases_in_component")


def near_duplicate_records(polls: DataFrame, threshold: float = 0.9, min_chars: int = 200) -> DataFrame:
    """Pairs of distinct records whose texts have shingle Jaccard >= threshold (exact value)."""
    from feedrelay.operators.similarity import similar_pairs
    v = RC.latest_versions(polls, ["texto"]).where(F.length("texto") >= min_chars)
    pairs = similar_pairs(v, ["feed", "item_key"], "texto", threshold)
    return pairs.select(F.col("feed_a"), F.col("item_key_a").alias("key_a"), F.col("feed_b"),
                        F.col("item_key_b").alias("key_b"), "jaccard")


def account_activity_summary(accounts: DataFrame, polls: DataFrame, ledger: DataFrame, archive: DataFrame,
                             pages: DataFrame) -> DataFrame:
    """One row per account: polls, records first served to it, how many delivered, stored replies
    and login pages."""
    poll_acct = polls.select("poll_id", "account_id").dropDuplicates(["poll_id"])
    per_poll = poll_acct.groupBy("account_id").agg(F.count("*").alias("polls"))
    firsts = record_dedup(polls).select(*L.RECORD, F.col("first_poll_id").alias("poll_id")).join(poll_acct, "poll_id")
    done = L.delivered_records(ledger).withColumn("ok", F.lit(1))
    recs = firsts.join(done, L.RECORD, "left").groupBy("account_id").agg(
        F.count("*").alias("records"), F.count("ok").alias("delivered"))
    replies = archive.groupBy("account_id").agg(F.count("*").alias("replies"))
    pg = pages.groupBy("account_id").agg(F.count("*").alias("pages"))
    acc = accounts.select("account_id", "feed").dropDuplicates(["account_id"])
    out = acc.join(per_poll, "account_id", "left").join(recs, "account_id", "left") \
        .join(replies, "account_id", "left").join(pg, "account_id", "left")
    return out.select("account_id", "feed", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                              for c in ("polls", "records", "delivered", "replies", "pages")])


def case_delivery_status(polls: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per case (digits of the case number of each record's latest version): its records and how
    many are delivered, rejected, unanswered or never attempted, so a case can be acknowledged
    or chased as a whole."""
    v = _case_records(polls).select(*L.RECORD, "case_key")
    st = L.record_state(ledger).select(*L.RECORD, L.state_label(F.col("delivered"), F.col("rejected")).alias("state"))
    j = v.join(st, L.RECORD, "left").withColumn("state", F.coalesce("state", F.lit("unattempted")))
    return j.groupBy("case_key").agg(
        F.count("*").alias("records"),
        *[F.count(F.when(F.col("state") == s, 1)).alias(s) for s in ("delivered", "rejected", "no_reply", "unattempted")])
