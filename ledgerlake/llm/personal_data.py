"""Personal data in texts, and the words that would give it away after removal.

Addresses and numbers are found by pattern. Blanking them is not enough where
a word next to them occurs hardly anywhere else: whoever knows the corpus can
tell from the word whose address was there. The corpus shows how much each
nearby word tells about an address (pointwise mutual information, as a share
of the information in the address itself); words above a limit are spans too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.spans import SPAN_TYPE, Rule, apart, leading, listed, running, with_spans
from ledgerlake.llm.tables import filled, row_key, table
from ledgerlake.operators.joins import bounded_broadcast
from ledgerlake.session import stored


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double, 9 less if above 9."""
    def worth(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return value - F.when(value > 9, 9).otherwise(0)
    each = F.transform(F.split(F.reverse(number), ""), worth)
    return F.aggregate(each, F.lit(0), lambda total, x: total + x) % 10 == 0


def between(value: Column, least: int, most: int) -> Column:
    return (F.length(value) >= least) & (F.length(value) <= most)


PART = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# Possessive loops (++) match what plain ones would and need no stack on very long runs. The look-behinds skip
# starts inside a run whose own start has failed; \G admits one right after the last match.
RULES = [
    Rule("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True)),
    Rule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"\A{PART}(?:\.{PART}){{3}}\z")),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", lambda m: F.when(between(digits(m), 12, 19), luhn(digits(m))).otherwise(False)),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: between(digits(m), 9, 15)),
]
TERM = Rule("term", r"\p{L}++", lambda m: F.lit(True), F.lower)
TERM_RANK = len(RULES)
PRIOR_TEXTS = 0.5
PAGE = 1000  # characters


def near_terms(terms: Column, span: Column, reach: int) -> Column:
    """The words of an ordered list that stand, at least in part, within ``reach`` characters before or after a span."""
    first = leading(terms, lambda t: t["end"] <= span["start"] - reach)
    last = leading(terms, lambda t: t["start"] < span["end"] + reach)
    return F.transform(F.slice(terms, first + 1, last - first), lambda t: F.struct(
        t["start"].alias("start"), t["end"].alias("end"), t["value"].alias("term")))


def revealing(near: DataFrame, held: DataFrame, texts: DataFrame, n_texts: int, disclosure: float) -> DataFrame:
    """(entity, term) pairs where the term gives away at least that share of the entity's information.

    ``near`` has (entity, term, text_key), ``held`` has (entity, text_key).
    Exact copies of a text count once. Every pair is judged, also one seen a
    single time: the chance of the entity in a text with the term starts from
    its chance in any text, which weighs as much as ``PRIOR_TEXTS`` texts.
    """
    pairs = near.distinct().groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together"))
    pairs = stored(pairs, "pairs")
    terms = bounded_broadcast(pairs.select("term").distinct())
    words = texts.select("text").distinct().select(
        F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM.pattern), F.lit(0)))).alias("term"))
    with_term = stored(words.join(terms, "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("with_term")), "terms")
    with_entity = stored(held.distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity")), "entities")
    known = pairs.join(bounded_broadcast(with_term), "term").join(bounded_broadcast(with_entity), "entity")
    chance = F.col("with_entity") / F.lit(float(n_texts))
    given_term = (F.col("together") + PRIOR_TEXTS * chance) / (F.col("with_term") + PRIOR_TEXTS)
    own = -F.log(chance)
    return known.where((own > 0) & (F.log(given_term) + own >= disclosure * own)).select("entity", "term")


def scan_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", reach: int = 40,
                       disclosure: float = 0.9) -> DataFrame:
    """One row per document: ``doc_id``, ``base`` (spans by pattern) and ``spans`` (those and revealing words).

    A null text counts as empty; repeated rows are reported once each; other
    columns are ignored. Revealing words are reported only near the data they
    reveal, so a document without personal data has no spans.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("row_key"), filled(F.col(text)).alias("text"))
    found = with_spans(rows, "text", RULES).withColumn("base", F.concat(*(F.col(f"spans_{r.kind}") for r in RULES)))
    found = with_spans(found.withColumn("telling", F.when(F.size("base") > 0, F.col("text")).otherwise("")), "telling", [TERM])
    found = found.withColumn("terms", apart(F.col("spans_term"), F.col("base")))
    around = F.transform("base", lambda s: F.struct(
        F.xxhash64(s["kind"], s["value"]).alias("entity"), near_terms(F.col("terms"), s, reach).alias("terms")))
    found = stored(found.select("doc_id", "row_key", F.xxhash64("text").alias("text_key"), "base", around.alias("around")), "personal")

    near = (found.where(F.size("base") > 0).select("doc_id", "row_key", "text_key", F.explode("around").alias("x"))
            .select("doc_id", "row_key", "text_key", "x.entity", F.explode("x.terms").alias("t"))
            .select("doc_id", "row_key", "text_key", "entity", "t.term", "t.start", "t.end"))
    held = found.where(F.size("base") > 0).select(F.explode("around.entity").alias("entity"), "text_key")
    n_texts = found.select("text_key").distinct().count()
    pairs = bounded_broadcast(stored(revealing(near.select("entity", "term", "text_key"), held, rows, n_texts, disclosure), "revealing"))
    added = (near.join(pairs, ["entity", "term"]).groupBy("row_key", F.col("doc_id").alias("id"))
             .agg(F.collect_set(F.struct("start", F.lit(TERM_RANK).alias("rank"), "end", F.lit(TERM.kind).alias("kind"),
                                         F.col("term").alias("value"))).cast(SPAN_TYPE).alias("terms")))
    return (found.join(added, (found["row_key"] == added["row_key"]) & found["doc_id"].eqNullSafe(added["id"]), "left")
            .select("doc_id", "base", F.concat("base", F.coalesce("terms", F.array().cast(SPAN_TYPE))).alias("spans")))


def blanked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first counts.

    Text is taken from pages, as finding a position in a long text means reading all before it.
    """
    def between_spans(pages: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            first, last = (F.floor(at / PAGE).cast("int") for at in (start, end - 1))
            joined = F.array_join(F.slice(pages, first + 1, last - first + 1), "")
            return F.when(end > start, F.substring(joined, start % PAGE + 1, end - start)).otherwise("")

        ordered = F.sort_array(spans)
        seen = F.concat(F.array(F.lit(0)), running(F.transform(ordered, lambda s: s["end"]), F.greatest))
        pieces = F.zip_with(ordered, seen, lambda s, at: F.when(s.isNull(), part(at, F.length(text))).when(s["start"] < at, "")
                            .otherwise(F.concat(part(at, s["start"]), F.lit("["), s["kind"], F.lit("]"))))
        return F.array_join(pieces, "")
    return F.get(F.transform(F.array(F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{PAGE}}}+"), F.lit(0))), between_spans), F.lit(0))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind and all positions."""
    found = scan_personal_data(table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(r.kind) for r in RULES), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
