"""Finds personal data: fixed forms first, then identifiers that stand in like contexts.

E-mail addresses, IPv4 addresses, card numbers and phone numbers are found by
their form. They are the seeds of a bootstrap: the words before them become
patterns, and every identifier-like token of the corpus is an instance of the
pattern it follows. Patterns and instances score each other in turn: a
pattern is as good as the mean score of its distinct instances, and an
instance that is no seed is as good as its patterns together make it. In the
end, instances of patterns with enough seeds and a high score are added as
spans of their pattern's kind.

Long tokens of mixed letters and digits are secrets: spans of their own kind, and
seeds like the others, so that shorter secrets in like contexts are found too.

Missing and empty texts have no spans. Rows without an id are left out. Rows with
the same id are read as one document, whose equal spans count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.staging import staged

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
ROUNDS = 3
LEAST_SEEDS = 5                  # distinct seeds behind a pattern that may add spans
LEAST_SCORE = 0.9
LEAST_LENGTH = 6                 # characters of an added identifier

# Each form matches where the plain one would, in time linear in the text: a
# match starts where a run of its signs starts, or right after the last match.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_TOKEN = r"(?:(?<![A-Za-z0-9_@.%+-])|\G)[A-Za-z_.%+-]*+[0-9@][A-Za-z0-9_@.%+-]*+"
_FORMS = dict(zip((*KINDS, "token"), (_EMAIL, _IP, _CARD, _PHONE, _TOKEN)))
_RANDOM = r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_-]{32,}$"
_PART = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts twice."""
    def value(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(i % 2 == 0, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    return (F.when(kind == "ip", value.rlike(_PART))
            .when(kind == "card", F.when(n.between(16, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", n.between(8, 15)).otherwise(True))


def matches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, kind, start, end, value, before) per match of a form, in code points.

    ``before`` is the end of the text that leads up to the match. A text is
    split at the matches, and their places follow from the running lengths.
    """
    text = F.col("text")
    forms = []
    for kind, form in _FORMS.items():
        gaps = F.split(text, form, -1)
        parts = F.arrays_zip(
            F.transform(gaps, lambda g: F.struct(F.length(g).alias("n"), F.right(g, F.lit(32)).alias("tail"))).alias("gap"),
            F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("value"))
        there = text.contains("@") if kind == "email" else text.contains("+") if kind == "phone" else F.lit(True)
        forms.append(F.struct(F.lit(kind).alias("kind"), F.when(there, parts).alias("parts")))
    texts = docs.select(F.col(id_col).alias("id"), text_col if text_col == "text" else F.col(text_col).alias("text"))
    texts = texts.filter("id is not null").filter(text.rlike("[0-9@]"))
    found = (texts.select("id", F.monotonically_increasing_id().alias("row"), F.array(*forms).alias("forms"))
             .select("id", "row", F.explode("forms").alias("f"))
             .select("id", "row", "f.kind", F.posexplode("f.parts").alias("at", "p"))
             .select("id", "row", "kind", "at", F.col("p.value").alias("value"), F.col("p.gap.tail").alias("before"),
                     F.col("p.gap.n").alias("gap"))
             .filter("value is not null"))
    order = Window.partitionBy("id", "row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    size = F.length("value")
    end = F.sum(F.col("gap") + size).over(order)
    found = found.select("id", "kind", (end - size).alias("start"), end.alias("end"), "value", "before")
    secret = (F.col("kind") == "token") & F.col("value").rlike(_RANDOM)
    return (found.filter(_valid(F.col("kind"), F.col("value"))).distinct()
            .withColumn("kind", F.when(secret, SECRET).otherwise(F.col("kind"))))


def learned(found: DataFrame) -> DataFrame:
    """Spans (id, kind, start, end) that the seeds' contexts add to the given matches."""
    words = F.regexp_extract(F.lower("before"), r"(\S*\s*\S+\s*)$", 1)
    seeds = found.filter(F.col("kind") != "token").select(
        "id", F.col("kind").alias("seed"), F.col("start").alias("s"), F.col("end").alias("e"))
    tokens = found.filter((F.col("kind") == "token") & (F.length("value") >= LEAST_LENGTH))
    named = tokens.select("id", "start", "end", "value").join(
        seeds, (tokens.id == seeds.id) & (F.col("start") < F.col("e")) & (F.col("s") < F.col("end")), "left_semi")
    free = tokens.join(named.select("id", "start"), ["id", "start"], "left_anti")
    known = found.filter(F.col("kind") != "token").select(words.alias("pattern"), "value", "kind", F.lit(1.0).alias("score"))
    fresh = free.select(words.alias("pattern"), "value", F.lit(None).cast("string").alias("kind"), F.lit(0.0).alias("score"))
    links = staged(known.union(fresh).filter("pattern != ''").groupBy("pattern", "value")
                   .agg(F.max("kind").alias("kind"), F.max("score").alias("score")))
    for _ in range(ROUNDS):
        patterns = links.groupBy("pattern").agg(F.avg("score").alias("trust"), F.mode("kind").alias("named"),
                                                F.count("kind").alias("seeds"))
        doubt = F.sum(F.log1p(-F.least(F.col("trust"), F.lit(0.999))))
        values = (links.filter("kind is null").join(patterns.filter("seeds > 1"), "pattern")
                  .groupBy("value").agg((1 - F.exp(doubt)).alias("again")))
        links = links.join(values, "value", "left").select(
            "pattern", "value", "kind",
            F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.coalesce("again", F.lit(0.0))).alias("score"))
    good = patterns.filter((F.col("seeds") >= LEAST_SEEDS) & (F.col("trust") >= LEAST_SCORE)).select("pattern", "named")
    return (free.withColumn("pattern", words).join(good, "pattern")
            .select("id", F.col("named").alias("kind"), "start", "end"))


def spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, kind, start, end, base) per span; ``base`` spans match a fixed form."""
    found = staged(matches(docs, id_col, text_col))
    base = found.filter(F.col("kind") != "token").select("id", "kind", "start", "end", (F.col("kind") != SECRET).alias("base"))
    return base.union(learned(found).select("*", F.lit(False).alias("base")))


def summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: counts of base spans by kind, and all spans as 'kind:start:end', by kind and start."""
    kind = F.array_position(F.array(*map(F.lit, (*KINDS, SECRET))), F.col("kind"))
    each = spans(docs, id_col, text_col).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct(kind.alias("k"), "start", "end", "kind", "base"))).alias("all"))

    def listed(items: Column) -> Column:
        return F.array_join(F.transform(items, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(own, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    own = F.filter("all", lambda s: s["base"])
    each = each.select("id", listed(own).alias("base_spans"), listed(F.col("all")).alias("spans"), *map(count, KINDS))
    ids = docs.select(F.col(id_col).alias("doc_id"))
    return ids.join(each, ids.doc_id == each.id, "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in KINDS],
        F.coalesce("base_spans", F.lit("")).alias("base_spans"), F.coalesce("spans", F.lit("")).alias("spans"))
