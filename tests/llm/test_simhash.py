"""Fingerprints and groups against a comparison of all pairs."""

import random

import xxhash

from tripseq.llm import components, simhash


def fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, most=3):
    """Smallest id reachable, from a search over all pairs."""
    found = {i: i for i in prints}
    for start in sorted(prints):
        if found[start] == start:
            waiting = [start]
            while waiting:
                at = waiting.pop()
                near = [j for j in prints if found[j] > start and (prints[at] ^ prints[j]).bit_count() <= most]
                found.update(dict.fromkeys(near, start))
                waiting += near
    return found


def test_equals_a_comparison_of_all_pairs(documents, odd_docs, no_docs):
    for docs in (documents, odd_docs.where("doc_id IS NOT NULL")):
        prints = {r.doc_id: fingerprint(r.text) for r in docs.select("doc_id", "text").collect()}
        found = simhash.near_duplicates(docs).collect()
        assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
        assert {r.doc_id: r.component_id for r in found} == groups(prints)
    assert simhash.near_duplicates(no_docs).count() == 0


def test_dense_and_tiled_groups(spark, monkeypatch):
    """Many fingerprints in a small ball, in groups larger than a tile, beside loose ones."""
    monkeypatch.setattr(simhash, "TILE", 60)
    draw = random.Random(5)
    centres = [draw.getrandbits(64) for _ in range(3)]
    ball = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for c in centres for _ in range(150)}
    prints = dict(enumerate(sorted(ball | {draw.getrandbits(64) for _ in range(200)})))
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    links = simhash.close_links(spark.createDataFrame(rows, "node long, bits long"))
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert {i: found.get(i, i) for i in prints} == groups(prints)


def test_components_of_long_chains(spark):
    chain = [(i + 1, i) for i in range(200)] + [(1000, 1001), (1001, 1000), (7, 7), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {1001: 1000}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
