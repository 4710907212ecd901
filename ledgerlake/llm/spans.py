"""Finding patterns in texts with their positions, in SQL functions only.

Spark returns what a pattern matches but not where. The pieces between the
matches (``split``) and the matches themselves cover the text without a gap,
so adding up their lengths gives every start and end in code points.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


@dataclass(frozen=True)
class Rule:
    """A kind of span: what matches, which matches count, and which part of a match is its value.

    A match that doesn't count still uses up its characters.
    """

    kind: str
    pattern: str
    keep: Callable[[Column], Column]
    value: Callable[[Column], Column] = lambda match: match


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Every element joined with all before it, such as running sums.

    A prefix scan: each pass doubles how far back an element has looked, so n
    elements take n log n steps. Building the array one element at a time
    would copy it at every step.
    """
    def one_pass(seen: Column, back: Column) -> Column:
        joined = F.transform(seen, lambda x, i: F.when(i >= back, join(F.get(seen, i - back), x)).otherwise(x))
        return F.when(F.size(seen) > back, joined).otherwise(seen)
    return F.aggregate(F.array(*(F.lit(1 << k) for k in range(31))), values, one_pass)


def located(found: Column, text: Column, rule: Rule, rank: int) -> Column:
    """The counting matches among ``found``, the matches of the rule in ``text``, as spans."""
    gaps = F.transform(F.split(text, rule.pattern, -1), lambda gap: F.length(gap))
    ends = running(F.zip_with(found, gaps, lambda match, gap: F.coalesce(F.length(match), F.lit(0)) + gap), lambda a, b: a + b)
    placed = F.zip_with(found, ends, lambda match, end: F.struct(match.alias("match"), end.alias("end")))
    good = F.filter(placed, lambda x: x["match"].isNotNull() & rule.keep(x["match"]))
    spans = F.transform(good, lambda x: F.struct(
        (x["end"] - F.length(x["match"])).alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"),
        F.lit(rule.kind).alias("kind"), rule.value(x["match"]).alias("value")))
    return F.when(F.size(found) > 0, spans).otherwise(F.array()).cast(SPAN_TYPE)


def apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others, in order of their ends.

    Both are sorted into one list, in which each span stands behind all others
    that start before it ends. It is free if none of those reaches past its start.
    """
    none = F.lit(None).cast(SPAN_TYPE[len("array<"):-1])
    mark = lambda at, order, reach, span: F.struct(at.alias("at"), F.lit(order).alias("order"), reach.alias("reach"), span.alias("span"))
    marks = F.sort_array(F.concat(F.transform(others, lambda o: mark(o["start"], 1, o["end"], none)),
                                  F.transform(spans, lambda s: mark(s["end"], 0, F.lit(0), s))))
    reached = running(marks, lambda a, b: mark(b["at"], 0, F.greatest(a["reach"], b["reach"]), b["span"]))
    free = F.filter(reached, lambda x: x["span"].isNotNull() & (x["span"]["start"] >= x["reach"]))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), F.transform(free, lambda x: x["span"])).otherwise(spans)


def leading(spans: Column, holds: Callable[[Column], Column]) -> Column:
    """How many spans at the front of an ordered list fulfil a condition that no later one does, by halving."""
    def step(n: Column, more: Column) -> Column:
        fits = F.when(n + more <= F.size(spans), holds(F.get(spans, n + more - 1))).otherwise(False)
        return F.when(fits, n + more).otherwise(n)
    return F.aggregate(F.array(*(F.lit(1 << k) for k in reversed(range(31)))), F.lit(0), step)


def with_spans(df: DataFrame, text: str, rules: list[Rule]) -> DataFrame:
    """Add a column ``spans_<kind>`` for every rule. ``text`` must not hold nulls."""
    found = df.withColumns({f"found_{r.kind}": F.regexp_extract_all(text, F.lit(r.pattern), F.lit(0)) for r in rules})
    placed = found.withColumns({f"spans_{r.kind}": located(F.col(f"found_{r.kind}"), F.col(text), r, i)
                                for i, r in enumerate(rules)})
    return placed.drop(*(f"found_{r.kind}" for r in rules))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas, in order of start and then of the rules."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
