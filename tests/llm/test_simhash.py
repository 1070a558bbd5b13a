import random
import re

import xxhash
from cardsentry.llm import simhash as S
from cardsentry.llm.components import connected_components
from rows import ODD_TEXTS, documents, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_fingerprint(text):
    ws = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(ws[i:i + 3]) for i in range(len(ws) - 2)] or ([" ".join(ws)] if ws else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(nodes, linked):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_fingerprints_follow_the_definition():
    for text in [*ODD_TEXTS, "A b", "a B c", "x\x0by\x1cz\xa0w q", prose(1, 200)]:
        assert S.fingerprint(text) == brute_fingerprint(text)


def test_links_equal_all_pairs_within_three_bits(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(60):
        base = rng.getrandbits(64)
        for bits in range(6):
            values.add(base ^ sum(1 << b for b in rng.sample(range(64), bits)))
    values |= {0, 1, 7, 2**64 - 1}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    found = {tuple(sorted(r)) for r in S.near_links(spark.createDataFrame([(v,) for v in signed], "bits long")).collect()}
    near = {tuple(sorted((a, b))) for a in signed for b in signed if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert found == near


def test_groups_equal_brute_force(spark):
    base = prose(7, 400).split()
    texts = [*ODD_TEXTS, prose(8, 60), " ".join(base), prose(8, 60)]
    texts += [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in range(0, 400, 40)]
    prints = [brute_fingerprint(t) for t in texts]
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    low = brute_components(range(len(texts)), linked)
    docs = documents(spark, texts)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in S.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", low[i]) for i, p in enumerate(prints)}
    kept = S.drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(low.values()))
    assert S.near_duplicates(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays_whatever_the_ids(spark):
    texts = [prose(i, 80) for i in range(6)]
    ids = [None, None, 4, 4, None, 9]
    rows = [*zip(ids, texts, strict=True), (None, texts[5]), (7, texts[4]), (4, texts[2]), (None, texts[0])]
    kept = S.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(kept.collect(), key=lambda r: r.text) == sorted(
        zip([None, None, 4, 4, 7, 9], texts, strict=True), key=lambda r: r[1])


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 240)] + [(9, 9)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    rng.shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == brute_components(nodes, [(a, b) for a, b in links if a != b])
