"""Line dedup, SimHash groups and benchmark leaks against brute-force versions."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from shelfwise.llm import decontaminate, line_dedup, simhash
from tests.llm.conftest import changed, frame, made_up_text


def shingles(text: str | None, width: int = 5) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def line_shingles(line: str) -> set:
    """A line of fewer than five words is one shingle."""
    return shingles(line, min(5, len(line.split())) or 1)


def plain_repeats(texts) -> set:
    seen, found = [], set()
    for doc, text in enumerate(texts, 1):
        for place, line in enumerate((text or "").split("\n")):
            own = line_shingles(line)
            if own and any(len(own & x) >= 0.8 * len(own | x) for x in seen):
                found.add((doc, place))
            if own:
                seen.append(own)
    return found


def test_repeated_lines_are_those_of_a_full_comparison(spark, docs, texts):
    found = line_dedup.repeated_lines(docs).collect()
    assert {(r.doc_id, r.line) for r in found} == plain_repeats(texts)
    for r in found:
        a, b = (line_shingles((texts[d - 1]).split("\n")[n]) for d, n in ((r.doc_id, r.line), (r.like_doc_id, r.like_line)))
        assert len(a & b) >= 0.8 * len(a | b)
        assert (r.like_doc_id, r.like_line) < (r.doc_id, r.line)


def test_repeated_lines_at_the_border_of_similarity(spark):
    rng = random.Random(1)
    base = [made_up_text(rng, n) for n in (9, 14, 25, 40, 60, 90) for _ in range(4)]
    texts = base + [changed(rng, t, n) for t in base for n in (1, 2, 3)] + [t + " and more" for t in base] + [t.upper() for t in base[:3]]
    common = made_up_text(rng, 40)
    texts += [common + " " + made_up_text(rng, n) for n in (4, 8, 10, 12, 60) for _ in range(15)]
    found = line_dedup.repeated_lines(frame(spark, texts))
    assert {(r.doc_id, r.line) for r in found.collect()} == plain_repeats(texts)


def test_lines_that_share_shingles_with_a_crowd(spark):
    rng = random.Random(3)
    passage = made_up_text(rng, 30)
    texts = [f"{made_up_text(rng, n)} {passage} {made_up_text(rng, 3)}" for n in (1, 2, 3, 9, 30) for _ in range(12)]
    texts += [changed(rng, t, n) for t in texts[::3] for n in (1, 2)] + texts[:5]
    for crowd in (1, 8):
        found = line_dedup.repeated_lines(frame(spark, texts), crowd=crowd)
        assert {(r.doc_id, r.line) for r in found.collect()} == plain_repeats(texts)


def test_shingles_of_only_two_lines_are_compared_once(spark, monkeypatch):
    compared, candidates = [], line_dedup._candidates

    def noted(later, earlier, share):
        compared.append((later.count(), earlier.count()))
        return candidates(later, earlier, share)

    monkeypatch.setattr(line_dedup, "_candidates", noted)
    halves = [[" ".join(f"{part}{i}x{n}" for n in range(40)) for part in "abc"] for i in range(10)]
    texts = [f"{a} {b}" for a, b, _ in halves] + [f"{a} {c}" for a, _, c in halves]
    assert line_dedup.repeated_lines(frame(spark, texts)).count() == 0
    assert min(compared[0]) > 0 and compared[1] == (0, 0)


def test_only_lines_with_equals_are_shuffled_with_their_shingles(spark, monkeypatch):
    tables, write = {}, line_dedup.written

    def noted(df, label):
        table = write(df, label)
        if label == "kinds":
            plan = df._jdf.queryExecution().optimizedPlan().toString()
            tables[label] = (plan.count("Union"), sorted((r.doc_id, r.line, r.n) for r in table.collect()))
        return table

    monkeypatch.setattr(line_dedup, "written", noted)
    texts = [" ".join(f"w{i}x{n}" for n in range(12)) for i in (1, 2, 1, 3, 1)]
    found = {(r.doc_id, r.line) for r in line_dedup.repeated_lines(frame(spark, texts)).collect()}
    assert found == {(3, 0), (5, 0)}
    assert tables["kinds"] == (1, [(1, 0, 3), (2, 0, 1), (4, 0, 1)])


def test_texts_that_lose_no_line_are_not_joined(spark):
    texts = [" ".join(f"w{i}x{n}" for n in range(12)) for i in range(40)] + [None, ""]
    kept = line_dedup.drop_repeated_lines(frame(spark, [*texts, texts[0]]))
    assert "Union" in kept._jdf.queryExecution().optimizedPlan().toString()
    assert {r.doc_id: (r.text, r.removed_lines, r.repeated_from) for r in kept.collect()} == {
        **{i: (text, 0, []) for i, text in enumerate(texts, 1)}, 43: ("", 1, [1])
    }


def test_odd_white_space_parts_words(spark):
    words = [f"word{n}" for n in range(12)]
    odd = " \t\x0b\x0c\r\x1c\x1f\x85\xa0\u2003\u3000"
    texts = [" ".join(words), "".join(w + c for w, c in zip(words, odd + " ", strict=True)), "\u3000\t", "\u3000\t"]
    found = {(r.doc_id, r.line) for r in line_dedup.repeated_lines(frame(spark, texts)).collect()}
    assert found == {(2, 0)} == plain_repeats(texts)


def test_lines_are_compared_by_spark_functions_alone(docs, monkeypatch):
    plans, write = [], line_dedup.written

    def noted(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, label)

    monkeypatch.setattr(line_dedup, "written", noted)
    line_dedup.drop_repeated_lines(docs)
    assert plans and not [p for p in plans if re.search("InArrow|InPandas|EvalPython", p)]


def test_short_lines_repeat_only_equal_ones(spark):
    texts = ["Read more\none two three four\n\nend", "read  MORE\none two three\n\none two three four five", "more read\none two three four\nend"]
    found = {(r.doc_id, r.line): (r.like_doc_id, r.like_line) for r in line_dedup.repeated_lines(frame(spark, texts)).collect()}
    assert found == {(2, 0): (1, 0), (3, 1): (1, 1), (3, 2): (1, 3)}


def test_dropping_lines_keeps_all_rows_and_columns(docs, texts):
    kept = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    gone = plain_repeats(texts)
    for doc, text in enumerate(texts, 1):
        lines = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if (doc, i) not in gone)
        assert kept[doc].text == lines and kept[doc].line == "extra"
    assert sum(r.removed_lines for r in kept.values()) == len(gone)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict, distance: int) -> dict:
    label = {d: d for d in prints}
    moved = True
    while moved:
        moved = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= distance:
                    label[a], moved = label[b], True
    return label


def test_simhash_groups(docs, texts):
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts, 1)}
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.bits % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == plain_components(prints, 2)


@pytest.mark.parametrize(("distance", "crowd"), [(1, 64), (2, 64), (2, 3), (3, 64), (3, 2), (4, 3)])
def test_fingerprint_links_connect_what_is_near(spark, distance, crowd):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    for v in sorted(values)[:40]:
        for _ in range(3):
            v ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, distance + 1)))
            values.add(v)
    prints = dict(enumerate(sorted(values), 1))
    rows = spark.createDataFrame([(n, v - 2**64 if v >> 63 else v) for n, v in prints.items()], "node long, bits long")
    label = simhash.connected_components(simhash.link_fingerprints(rows, distance, crowd=crowd))
    found = {n: n for n in prints} | {r.node: r.component for r in label.collect()}
    assert found == plain_components(prints, distance)


def test_leaks_are_those_of_a_full_comparison(spark):
    rng = random.Random(2)
    items = [made_up_text(rng, n) for n in (3, 5, 6, 12, 30, 30, 80)] + [None, "", " ", "One"]
    items.append(items[4])
    texts = [None, "", "one", made_up_text(rng, 400)]
    for item in items[:7]:
        texts += [f"{made_up_text(rng, 300)} {x} {made_up_text(rng, 200)}" for x in (item, item.upper(), changed(rng, item, 1), changed(rng, item, 2))]
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontaminate.contaminated(frame(spark, texts), rows).collect()}
    want = {}
    for n, item in enumerate(items):
        own = shingles(item, min(5, len((item or "").split())) or 1)
        for d, text in enumerate(texts, 1):
            share = len(own & shingles(text, len(next(iter(own))))) / len(own) if own else 0
            if share >= 0.8:
                want[d, n] = share
    assert found == pytest.approx(want)


def test_empty_tables(spark):
    empty = frame(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert decontaminate.contaminated(empty, items).count() == 0
