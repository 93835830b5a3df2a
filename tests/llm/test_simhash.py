"""SimHash groups against a plain version; all texts are made up for the tests."""

import random
import re

import xxhash

from tally.llm import simhash
from tally.llm.stored_steps import StoredSteps


def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(keys, values, distance=4):
    group = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= distance:
                    group[i] = group[j] = min(group[i], group[j])
    return {key: keys[g] for key, g in zip(keys, group, strict=True)}


def some_text(rng, count):
    return ["".join(rng.choices("abcdefghÄß ", k=rng.randint(2, 7))) for _ in range(count)]


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    base = some_text(rng, 300)
    texts = [" ".join(base), "  ".join(base).upper().replace("Ä", "ä"), None, "", "\t\n", "one", "One two\x0bthree", "a b c d", "a b c d a b c d"]
    for changes in (1, 1, 2, 3, 5, 9, 20):
        edited = list(base)
        for place in rng.sample(range(300), changes):
            edited[place] = f"new{rng.random()}"
        texts.append(" ".join(edited))
    texts += [" ".join(some_text(rng, n)) for n in (3, 4, 5, 80, 80, 120_000)]
    rows = [(i * 3, t, "extra", 1) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, bits string, component int").repartition(3)
    found = {r.doc_id: r for r in simhash.near_copy_groups(frame).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert {k: r.fingerprint for k, r in found.items()} == {k[0]: f"{p:016x}" for k, p in zip(rows, prints, strict=True)}
    assert {k: r.component_id for k, r in found.items()} == plain_components([r[0] for r in rows], prints)


def test_families_chains_and_distances(spark, monkeypatch):
    """Dense families, chains of links and single fingerprints, dealt in very small parts."""
    monkeypatch.setattr(simhash, "DEALT_MEMBERS", 3)
    rng = random.Random(6)
    values = {0, 1, 2**64 - 1, 2**63}
    for centre in (rng.getrandbits(64) for _ in range(6)):
        for _ in range(25):
            flips = rng.sample(range(64), rng.randint(0, 6))
            values.add(centre ^ sum(1 << f for f in flips))
    chain = rng.getrandbits(64)
    for step in range(12):
        values.add(chain := chain ^ (0b1111 << 5 * step))
    values = sorted(v - 2**64 if v >> 63 else v for v in values)
    frame = spark.createDataFrame([(v,) for v in values], "bits bigint")
    linked = {r.node: r.component for r in simhash.linked_fingerprints(frame, StoredSteps(spark, "test")).collect()}
    expected = plain_components(values, [v % 2**64 for v in values])
    assert {v: linked.get(v, v) for v in values} == expected


def test_any_number_of_blocks_covers_the_distance():
    rng = random.Random(7)
    for blocks in range(5, 9):
        masks = simhash.block_masks(blocks)
        for _ in range(300):
            difference = sum(1 << f for f in rng.sample(range(64), 4))
            assert any(difference & mask % 2**64 == 0 for mask in masks)
    assert simhash.enough_blocks(0) == 5 and simhash.enough_blocks(10**6) == 6 and simhash.enough_blocks(10**12) == 8


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    frame = spark.createDataFrame([(4, "same words"), (4, "same words"), (None, "same words"), (None, "no id")], "doc_id bigint, text string")
    found = [(r.doc_id, r.component_id) for r in simhash.near_copy_groups(frame).collect()]
    assert sorted(found, key=str) == sorted([(4, 4), (4, 4), (None, 4), (None, None)], key=str)
    assert simhash.near_copy_groups(frame.limit(0)).count() == 0
