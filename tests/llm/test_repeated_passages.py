"""Repeated passages: the earliest place keeps them, offsets fit the original, and no sentence is lost."""

import random
import re
from collections import Counter

from ledgerlake.llm.repeated_passages import repeated_passages_job, without_repeats


def sentences(text):
    return [" ".join(re.findall(r"[^\W_]+", s.lower())) for s in re.split(r"[.!?\n]", text)]


def check_nothing_lost(before, after):
    """Every sentence that several places had, however long, still stands whole in one of them."""
    left = {s for text in after for s in sentences(text)}
    counts = Counter(s for text in before for s in sentences(text) if s)
    assert not [s for s, n in counts.items() if n > 1 and s not in left]


def test_all_documents(spark, sf001):
    rows = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    removed = {r.doc_id: r.removed for r in repeated_passages_job(spark, sf001).collect()}
    after = {i: "\n".join(t[a:b] for a, b in zip([0, *(x.end for x in removed.get(i, []))], [*(x.start for x in removed.get(i, [])), len(t)])) for i, t in rows.items()}
    check_nothing_lost(rows.values(), after.values())
    for i, spans in removed.items():
        for x in spans:  # enough words, and the first of them stands in the place that keeps it
            words, kept = (re.findall(r"[^\W_]+", t.lower()) for t in (rows[i][x.start:x.end], rows[x.first_doc_id][x.first_start:]))
            assert len(words) >= 15 and words[0] == kept[0] and (x.first_doc_id, x.first_start) < (i, x.start)
    # hardly any later text still holds 50 words of an earlier one: only where these are in the earliest copy of a longer sentence
    seen, left = set(), []
    for i in sorted(after):
        runs = {w for part in after[i].split("\n") for words in [re.findall(r"[^\W_]+", part.lower())] for w in zip(*(words[k:] for k in range(50)))}
        left += [i] if runs & seen else []
        seen |= runs
    assert len(left) <= 0.05 * len(removed), (left, len(removed))


def test_no_sentence_lost_between_passages(spark):
    draw = random.Random(8)
    some = lambda n: " ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(n))
    for size in (8, 40):
        texts = []
        for _ in range(10):  # the second text has a passage of the first, which ends within a sentence of the third
            passage, sentence = some(30) + ". " + some(30), some(size)
            half = " ".join(sentence.split()[:size // 2])
            texts += [f"{passage}. {half} {some(20)}.", f"{passage}. {sentence}. {some(9)}.", f"{some(12)}. {sentence}."]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        check_nothing_lost(texts, [r.text for r in without_repeats(docs).collect()])


def test_text_without_spaces(spark):
    draw = random.Random(2)
    passage = "".join(draw.choices([chr(c) for c in range(0x4e00, 0x4f00)], k=90)) + "。"
    docs = spark.createDataFrame([(1, "前" + passage), (2, passage + "後。"), (3, passage)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    assert got[1] == "前" + passage and got[3] == "" and passage in got[1] + got[2]


def test_passage_within_a_line(spark):
    passage = "Here are nine words that were copied from elsewhere. These nine words as well were copied from there."
    docs = spark.createDataFrame([(1, f"Start. {passage} End."), (2, f"Other words before it. {passage} And behind it.")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_repeats(docs).collect()} == {1: f"Start. {passage} End.", 2: "Other words before it. And behind it."}


def test_passage_without_sentence_marks(spark):
    words = random.Random(5)
    some = lambda n: " ".join("".join(words.choices("abcdefghijklmnop", k=6)) for _ in range(n))
    passage = some(60)
    docs = spark.createDataFrame([(i, f"{some(20 + i)} {passage} {some(30)}") for i in range(5)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    for i, text in ((r.doc_id, r.text) for r in docs.collect()):
        left = sum(w in got[i].split() for w in passage.split())
        assert left == 60 if i == 0 else left <= 20
        assert set(text.split()) - set(got[i].split()) <= set(passage.split())


def test_texts_without_repeats(spark):
    line = "one two three four five"
    rows = [(2, f"x\n{line}\ny"), (1, f"{line.upper()}!\n{line}"), (None, f"é\n{line}"), (3, None), (4, ""), (5, "a b\n" * 3000), (6, "z"), (6, "z"),
            (7, f"  {line} six seven eight. "), (8, line), (8, line)]
    docs = spark.createDataFrame([(i, t, "r", 7) for i, t in rows], "doc_id long, text string, removed string, start int")
    got = without_repeats(docs, least_words=3)
    assert got.columns == ["doc_id", "text", "start", "removed"]
    assert sorted((str(r.doc_id), r.text or "") for r in got.collect()) == sorted(
        [("2", "x\ny"), ("1", f"{line.upper()}!\n"), ("None", "é\n"), ("3", ""), ("4", ""), ("5", "a b\n"), ("6", "z"), ("6", "z"),
         ("7", f"  {line} six seven eight. "), ("8", ""), ("8", "")])
    kept = {str(r.doc_id): r.text for r in without_repeats(docs).collect()}
    assert kept["2"] == f"x\n{line}\ny" and kept["8"] == line  # too short for a passage
    assert without_repeats(docs.where("false")).count() == 0
