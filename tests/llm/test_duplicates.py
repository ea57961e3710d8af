"""Near-duplicates and repeated strings against brute force, on rows made for the tests."""

import hashlib
import random
import re
from itertools import combinations

import pytest
import xxhash

from lodestar.llm import decontaminate, simhash, substrings

SCHEMA = "doc_id long, text string, source string, fp string, bits int, root long"


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(count)]


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "x", 1, 2) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = words(1, 400)
    changed = base[:200] + ["changed"] + base[201:]
    return [" ".join(base), " ".join(base), " ".join(changed), " ".join(words(2, 300)), None, "", " \t\n",
            "One two", "one  TWO", "é ü", "x" * 50_000, " ".join(base).upper(), "\n".join(words(3, 30_000))]


def slow_fingerprint(text):
    parts = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    shingles = [" ".join(parts[i:i + 4]) for i in range(max(1, len(parts) - 3))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 2)  # several tiles for one bit count
    prints = [slow_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4) for a in prints]
    want = {(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    assert {tuple(r) for r in simhash.near_duplicates(table(spark, texts)).collect()} == want


def test_one_document_of_each_group_stays(spark, texts):
    kept = {r.doc_id for r in simhash.drop_near_duplicates(table(spark, texts)).collect()}
    assert {0, 3, 4, 7} <= kept and not kept & {1, 5, 6, 8, 11}


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = dict(simhash.connected_components(links).collect())
    assert roots == {i: 0 for i in range(1, 61)} | {101: 100}


def slow_removal(texts):
    size, seen = substrings.LENGTH, {}
    data = [(t or "").encode() for t in texts]
    for text in data:
        for at in range(len(text) - size + 1):
            seen[text[at:at + size]] = seen.get(text[at:at + size], 0) + 1
    for number, text in enumerate(data):
        gone = bytearray(len(text))
        for at in range(len(text) - size + 1):
            if seen[text[at:at + size]] > 1:
                gone[at:at + size] = b"\1" * size
        left = bytes(b for b, g in zip(text, gone) if not g)
        yield number, len(text), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(left).hexdigest()


@pytest.mark.parametrize("wide", [1000, 1])
def test_repeated_strings_equal_brute_force(spark, texts, monkeypatch, wide):
    monkeypatch.setattr(substrings, "WIDE", wide)
    passage = " ".join(words(9, 60))
    few = texts[:10] + ["ab" * 300, passage[:200], passage[:199]]
    few += [f"{' '.join(words(20 + i, 30))} {passage} {' '.join(words(50 + i, 30))}" for i in range(8)]
    left = substrings.remove_repeats(table(spark, few)).collect()
    got = {(r.doc_id, r.n_bytes, r.n_bytes - len(r.kept), r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in left}
    assert got == set(slow_removal(few))


def test_leaks_survive_changed_words_and_spare_clean_documents(spark):
    item = words(5, 30)
    changed = [w if i % 8 else "other" for i, w in enumerate(item)]
    docs = table(spark, [" ".join(words(6, 50) + item + words(7, 50)), " ".join(words(8, 20) + changed),
                         " ".join(item[10:]).upper() + "!", " ".join(words(6, 200)), None, "", " ".join(item[:8])])
    items = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, ""), (4, "a b c")],
                                  "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.benchmark_overlaps(docs, items).collect()}
    assert set(found) == {0, 1, 2}
    assert (found[0].at_word, found[0].n_equal, found[1].n_equal, found[2].at_word) == (50, 30, 26, -10)
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, items).collect()} == {3, 4, 5, 6}


@pytest.mark.parametrize("words, changed", [(16, 3), (14, 2), (13, 2), (10, 1)])
def test_masks_miss_no_overlap_with_few_changes(words, changed):
    spots = [{place + at for at in mask} for mask in decontaminate.MASKS
             for place in range(words - decontaminate.SPAN + 1)]
    for places in combinations(range(words), changed):
        assert any(spot.isdisjoint(places) for spot in spots)


@pytest.mark.parametrize("words", range(10, 17))
def test_masks_of_an_item_miss_no_overlap_that_counts(words):
    spots = [{place + at for at in mask} for span, mask in decontaminate.masks_of(words)
             for place in range(words - span + 1)]
    for places in combinations(range(words), int(words * (1 - decontaminate.EQUAL) + 1e-9)):
        assert any(spot.isdisjoint(places) for spot in spots)


def test_short_items_and_scripts_without_spaces_are_found(spark):
    ten = words(9, 10)
    texts = ["Who wrote the Iliad?", "yes", " ".join(ten), "水的沸点是多少度", "地球绕着太阳转一圈需要多少天的时间", "น้ำเดือดที่"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    changed = [w if i not in (3, 6) else "other" for i, w in enumerate(ten)]
    docs = table(spark, ["so: who wrote the iliad", "who wrote an iliad", "Yes.", "yesterday", " ".join(["x", *changed, "y"]),
                         "请问水的沸点是多少度？谢谢", "水的沸点", "问：地球绕着太阳转一周需要多少天的时间", "ว่าน้ำเดือดที่ร้อย"])
    found = {(r.doc_id, r.item_id): r for r in decontaminate.benchmark_overlaps(docs, items).collect()}
    assert set(found) == {(0, 0), (2, 1), (4, 2), (5, 3), (7, 4), (8, 5)}
    assert (found[0, 0].at_word, found[0, 0].n_equal, found[4, 2].n_equal) == (1, 4, 8)


def test_short_items_drop_only_documents_that_state_them(spark):
    items = spark.createDataFrame([(1, "yes"), (2, "Who wrote the Iliad?"), (3, "水的沸点是多少度")], "item_id long, text string")
    docs = table(spark, ["Well, yes, we know who wrote the Iliad and why.", "Yes!", "A quiz. Who wrote the iliad? Homer.",
                         "Say yes\nor no", "Is it? Yes. It is.", "你好。水的沸点是多少度？谢谢", None, ""])
    assert {r.doc_id for r in decontaminate.benchmark_overlaps(docs, items).collect()} == {0, 1, 2, 3, 4, 5}
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, items).collect()} == {0, 3, 4, 6, 7}


def test_repeated_rows_are_kept_once(spark):
    text = "one two three four five six seven"
    other = "another text of its own with some words"
    rows = [(1, text), (1, text), (2, text), (3, other), (3, text), (None, "no id"), (None, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in simhash.drop_near_duplicates(docs).collect()} == {(1, text), (3, other), (None, "no id")}
    assert simhash.drop_near_duplicates(docs).count() == 3


def test_rows_that_share_an_id_leak_apart(spark):
    item, clean = " ".join(words(5, 30)), " ".join(words(6, 30))
    docs = spark.createDataFrame([(1, item), (1, clean), (None, item), (None, clean), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = [tuple(r) for r in decontaminate.drop_leaks(docs, items).collect()]
    assert sorted(left, key=str) == sorted([(1, clean), (None, clean), (2, None)], key=str)


def test_empty_tables(spark):
    none = table(spark, ["x"]).where("false")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert simhash.near_duplicates(none).count() == 0
    assert substrings.remove_repeats(none).count() == 0
    assert decontaminate.benchmark_overlaps(none, items).count() == 0
