"""Find personal data in texts: by form, and by the words around it.

Mail addresses, IP addresses, card and phone numbers are found by their form.
They are the seeds of a bootstrap: the words next to them make patterns, and
patterns lead to other tokens that look like identifiers.  Patterns and tokens
form a graph, in which a pattern is as good as the tokens it leads to and a
token as good as the patterns that lead to it.  Tokens that end up with a high
score are personal data too, though no form gives them away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.sources.plays import read_table

#: Kinds in the order in which spans with the same start are listed.  The
#: patterns never go back over what they have read, so long runs cost no more
#: than their length.  \G lets a match begin where the one before it ended.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9]){13,}+",
    "phone": r"\+[0-9](?:[ ().-]*+[0-9]){9,}+",
}
#: A character that every match of a form has; texts without it are not searched.
SIGNS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
KINDS = list(FORMS)
#: Tokens that look like identifiers: at least four digits, with letters and signs between them.
TOKEN = r"(?<![A-Za-z0-9@._+-])(?:[A-Za-z@._+-]*+[0-9]){4}[A-Za-z0-9@._+-]*+"

IP_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, value) of all matches in order, in characters, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What lies before each match gives its place.
    gaps = F.slice(F.split(text, pattern, -1), 1, F.greatest(F.size(found), F.lit(0)))
    steps = F.zip_with(gaps, found, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + F.length(step["value"])
        span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def spans_by_form(text: Column) -> Column:
    """Array of (start, kind, end, value, before, after); ``kind`` is a place in :data:`KINDS`."""
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    lists = []
    for number, (kind, pattern) in enumerate(FORMS.items()):
        has = text.rlike("[0-9]") if SIGNS[kind] is None else F.contains(text, F.lit(SIGNS[kind]))
        found = F.filter(F.when(has, matches(text, pattern)).otherwise(none), lambda span: valid(kind, span["value"]))
        lists.append(F.transform(found, lambda span: _in_context(text, span, F.lit(number))))
    return F.array_sort(F.concat(*lists))


def _in_context(text: Column, span: Column, kind: Column) -> Column:
    before = F.substring(text, F.greatest(span["start"] - 39, F.lit(1)), F.least(span["start"], F.lit(40)))
    return F.struct(
        span["start"].alias("start"), kind.alias("kind"), span["end"].alias("end"), span["value"].alias("value"),
        before.alias("before"), F.substring(text, span["end"] + 1, F.lit(40)).alias("after"),
    )


def patterns(before: Column, after: Column) -> Column:
    """The words around a token that may stand for its meaning: the one or two before it, and that before it with that after it."""
    words = lambda text: F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda word: word != "")
    left, right = words(before), words(after)
    one, two, next_one = F.try_element_at(left, F.lit(-1)), F.try_element_at(left, F.lit(-2)), F.try_element_at(right, F.lit(1))
    return F.array_compact(F.array(one, F.concat(two, F.lit(" "), one), F.concat(one, F.lit(" _ "), next_one)))


def discover(found: DataFrame, rounds: int = 3, least: float = 0.7) -> DataFrame:
    """``(doc_id, kind, start, end)`` of identifiers that only their surroundings give away.

    ``found`` has doc_id, ``seeds`` and ``tokens`` as :func:`search` lists them.
    A pattern's score for a kind is the mean score of its different tokens, with
    one more token of score 0 to hold back rare patterns.  A token's score is
    the mean of its two best patterns, where a missing second one counts 0.
    """
    uses = found.select("doc_id", F.explode(F.concat("seeds", "tokens")).alias("t")).select(
        F.col("t.value").alias("value"), F.col("t.kind").alias("kind"), F.explode(patterns(F.col("t.before"), F.col("t.after"))).alias("pattern")
    )
    edges = uses.distinct().checkpoint()
    seeds = edges.where("kind >= 0").select("value", "kind").distinct().withColumn("score", F.lit(1.0))
    scores = seeds
    sizes = edges.groupBy("pattern").agg(F.count_distinct("value").alias("n"))
    unknown = edges.where("kind < 0").select("value", "pattern")
    best_first = Window.partitionBy("value", "kind").orderBy(F.desc("score"))
    for _ in range(rounds):
        known = edges.select("value", "pattern").distinct().join(scores, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("sum"))
        good = known.join(sizes, "pattern").select("pattern", "kind", (F.col("sum") / (F.col("n") + 1)).alias("score"))
        ranked = unknown.join(good, "pattern").withColumn("rank", F.row_number().over(best_first))
        two = ranked.where("rank <= 2").groupBy("value", "kind").agg((F.sum("score") / 2).alias("score"))
        scores = seeds.unionByName(two).checkpoint()
    best = scores.join(seeds.select("value"), "value", "left_anti").where(F.col("score") >= least).groupBy("value").agg(F.max(F.struct("score", -F.col("kind"))).alias("b"))
    tokens = found.select("doc_id", F.explode("tokens").alias("t")).select("doc_id", "t.start", "t.end", "t.value")
    return tokens.join(best.select("value", (-F.col("b.col2")).alias("kind")), "value").select("doc_id", "kind", "start", "end")


def search(docs: DataFrame) -> DataFrame:
    """doc_id with ``seeds`` (spans by form) and ``tokens`` (other tokens that look like identifiers, kind -1)."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    found = docs.select("doc_id", text.alias("text"), spans_by_form(text).alias("seeds"), F.when(text.rlike("[0-9]"), matches(text, TOKEN)).otherwise(none).alias("likely"))
    apart = lambda token: ~F.exists("seeds", lambda seed: (seed["start"] < token["end"]) & (token["start"] < seed["end"]))
    tokens = F.transform(F.filter("likely", apart), lambda token: _in_context(F.col("text"), token, F.lit(-1)))
    return found.select("doc_id", "seeds", tokens.alias("tokens"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*(F.lit(kind) for kind in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every text, with its place in characters, end exclusive.

    ``docs`` has doc_id and text; other columns are left out, and null texts
    are empty.  Returns doc_id, ``by_form`` and ``spans``: arrays of (start,
    kind, end), sorted; ``spans`` also has what :func:`discover` adds.  Rows
    that repeat a doc_id get each other's discoveries; rows without one get
    none.
    """
    found = search(docs).checkpoint()
    more = discover(found.where("size(seeds) > 0 or size(tokens) > 0")).where("doc_id is not null")
    more = more.groupBy("doc_id").agg(F.collect_set(F.struct("start", "kind", "end")).alias("more"))
    by_form = F.transform("seeds", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    both = found.select("doc_id", by_form.alias("by_form")).join(more, "doc_id", "left")
    return both.select("doc_id", "by_form", F.when(F.col("more").isNull(), F.col("by_form")).otherwise(F.array_sort(F.concat("by_form", "more"))).alias("spans"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document of a folder."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("by_form", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(number).alias(f"n_{kind}") for number, kind in enumerate(KINDS)), F.sha2(listed(F.col("by_form")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
