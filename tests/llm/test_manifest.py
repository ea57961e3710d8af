"""The manifest against a plain version that hashes whole levels, over several tiers of blocks."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lodestar.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels, at):
    found = []
    for level in levels[:-1]:
        found += level[at ^ 1:(at ^ 1) + 1]
        at //= 2
    return found


def plain(rows):
    """{(doc_id, leaf): (subroot, root, proof)} of (doc_id, source, lang, n_chars, text) rows."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0], h(*map(field, row))))
    names = sorted(trees, key=lambda v: (v is not None, (v or "").encode()))
    levels = {name: plain_levels([leaf for _, leaf in sorted(trees[name])]) for name in names}
    top = plain_levels([levels[name][-1][0] for name in names])
    return {(doc, leaf): (levels[name][-1][0], top[-1][0], h(*siblings(levels[name], i), *siblings(top, n)))
            for n, name in enumerate(names) for i, (doc, leaf) in enumerate(sorted(trees[name]))}


ODD = [(900, None, None, None, None), (901, "s", "", 0, ""), (902, "ü", "zz", 7, "é" * 70_000), (903, "s", None, 1, "x")]


@pytest.mark.parametrize("height", [1, 2, 10])
@pytest.mark.parametrize("count", [0, 1, 2, 5, 37])
def test_equals_the_plain_version(spark, monkeypatch, height, count):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    rows = [(i, "web", "en" if i % 3 else "fr", i, f"text {i}") for i in range(count)] + (ODD if count > 2 else [])
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    changed = F.when(F.col("doc_id") % 5 == 0, manifest.leaf_digest(n_chars=F.col("n_chars") + 1))
    got = manifest.manifest(docs.withColumn("leaf", F.lit(1)), changed).collect()
    assert {(r.doc_id, r.leaf): (r.subroot, r.root, r.proof_sha256) for r in got} == plain(rows)
    assert len(got) == len(rows)
    assert all(r.verified == (r.folded_root == r.root) == (r.doc_id % 5 > 0 or r.doc_id == 900) for r in got)


def test_log_places_follow_completion():
    for leaves in range(1, 40):
        for height in {(leaves - 1).bit_length(), 6}:
            log = manifest.build_log([str(i) for i in range(leaves)], height)
            places = [manifest.position(level, i, leaves) for level in range(height + 1) for i in range(-(-leaves >> level))]
            assert sorted(places) == list(range(len(log)))
            assert [log[manifest.position(0, i, leaves)] for i in range(leaves)] == [str(i) for i in range(leaves)]


def test_repeated_rows_are_leaves_side_by_side(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "x")] * 3, "doc_id long, source string, lang string, n_chars long, text string")
    assert [r.verified for r in manifest.manifest(docs).collect()] == [True] * 3
