"""SimHash groups against brute force."""

import random
import re

import xxhash

from ledgerlake.llm.near_duplicates import close_pairs, near_duplicate_groups, near_duplicates_job, one_of_each


def simhash(text, width=3):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute(rows, max_bits=3):
    prints = {i: simhash(t) for i, t in rows}
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if label[j] < label[i] and (prints[i] ^ prints[j]).bit_count() <= max_bits:
                    label[i], changed = label[j], True
    return {i: (f"{prints[i]:016x}", label[i]) for i in prints}


def test_job_equals_brute_force(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates_job(spark, sf0001).collect()}
    assert got == brute(rows)


def test_odd_rows(spark):
    same = "one two three four five six seven"
    rows = [(5, None), (6, ""), (7, "\t \u00a0"), (3, same), (4, same.upper()), (9, "É a"), (None, same), (2, "a " * 70000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component long")
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert got == {5: 5, 6: 5, 7: 7, 3: 3, 4: 3, 9: 9, None: 3, 2: 2}
    kept = one_of_each(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 7, 9]
    assert one_of_each(docs.where("false")).count() == near_duplicate_groups(docs.where("false")).count() == 0


def test_all_pairs_within_the_distance(spark):
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for p in prints[:]:
        for flips in (1, 2, 3, 3, 4):
            prints.append(p ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for most in (0, 1, 3, 5):
        want = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) & (1 << 64) - 1).bit_count() <= most}
        assert {tuple(r) for r in close_pairs(frame, most).collect()} == want
