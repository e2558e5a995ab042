"""Near-duplicate texts and embeddings and nearest neighbours against brute force."""

import numpy as np
import pytest
import xxhash

from featurelake.llm import embeddings, neighbours, simhash
from featurelake.llm.groups import comparison_cells
from featurelake.operators.components import connected_components

DOCS = "doc_id long, text string, component_id string"
VECTORS = "vec_id long, embedding array<float>, label int, kept string"


def groups(ids, linked):
    """The smallest id reachable from each, by following all pairs."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + k]), 42) for i in range(len(words) - k + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (3, 2)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert {r.node: r.component for r in found.collect()} == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_documents_group_as_all_pairs_do(spark):
    random = np.random.default_rng(3)
    words = [f"word{k}" for k in range(400)]
    texts = [" ".join(random.choice(words, 300)) for _ in range(25)]
    for text in texts[:15]:  # near copies: one word changed here and there
        for _ in range(4):
            changed = text.split()
            changed[random.integers(300)] = "other"
            texts.append(" ".join(changed))
    texts += [None, "", " \n", "One two", "ONE two", "x " * 50_000, texts[0], texts[0]]
    rows = [(i * 3, t, "extra") for i, t in enumerate(texts)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    bits = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == bits
    root = groups(list(bits), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in found} == root
    assert len(set(root.values())) < len(root) - 20
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("part_rows", [2_048, 8])
def test_embeddings_link_as_all_pairs_do(spark, part_rows):
    random = np.random.default_rng(5)
    base = random.normal(size=(12, 32))
    vectors = [b + random.normal(size=32) * 0.12 for b in base for _ in range(6)]
    vectors += [vectors[0], vectors[0], base[1] * 5]
    rows = [(i, [float(x) for x in v], i % 2 if i < 12 else 1, "") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] * 32, [1.0, 2.0]]
    rows += [(1000 + i, v, 1, "") for i, v in enumerate(odd)] + [(2000, rows[20][1], None, "")]
    found = {r.vec_id: r for r in embeddings.near_duplicates(
        spark.createDataFrame(rows, VECTORS), part_rows=part_rows).collect()}
    unit = {i: np.float32(v) / np.linalg.norm(np.float32(v)) for i, v, _, _ in rows[:len(vectors)]}
    label = {i: k for i, _, k, _ in rows}

    def linked(a, b):
        return a != b and a in unit and b in unit and label[a] == label[b] and unit[a] @ unit[b] >= 0.93

    root = groups(list(found), linked)
    assert {i: r.component_id for i, r in found.items()} == root
    assert {i: r.n_links for i, r in found.items()} == {i: sum(linked(i, j) for j in found) for i in found}
    assert all(r.kept == (i == r.component_id) for i, r in found.items())
    assert embeddings.near_duplicates(spark.createDataFrame([], VECTORS)).count() == 0


def test_pairs_at_the_least_cosine_are_found_among_many_strangers(spark):
    random = np.random.default_rng(12)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    strangers = unit(random.normal(size=(4_000, 64)))
    aside = random.normal(size=(400, 64))
    aside = unit(aside - (aside * strangers[:400]).sum(axis=1, keepdims=True) * strangers[:400])
    cosine = random.uniform(0.9301, 0.94, (400, 1))  # just above the threshold
    near = strangers[:400] * cosine + aside * np.sqrt(1 - cosine**2)
    rows = [(i, v.tolist(), 1, "") for i, v in enumerate(np.concatenate([strangers, near]))]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, VECTORS)).where("n_links > 0").collect()
    linked = {r.vec_id: (r.n_links, r.component_id) for r in found}
    assert all(linked[i] == (1, i % 4_000) for i in linked)
    assert len(linked) >= 2 * 0.98 * 400


def test_partners_with_like_signs_match_all_pairs():
    random = np.random.default_rng(3)
    sizes = random.integers(2, 40, 60)
    signs = random.integers(0, 2**63, 12, dtype=np.uint64)[random.integers(0, 12, sizes.sum())]
    signs ^= np.uint64(1) << random.integers(0, 64, len(signs), dtype=np.uint64)
    part = np.where(np.repeat(np.arange(60) % 2, sizes), random.integers(0, 2, len(signs)), -1)
    cell = np.repeat(np.arange(60), sizes)
    expected = [any(cell[i] == cell[j] and i != j and (part[i] != part[j] or part[i] < 0)
                    and (int(signs[i]) ^ int(signs[j])).bit_count() <= 2 for j in range(len(signs)))
                for i in range(len(signs))]
    for at_once in (1 << 22, 50):
        assert embeddings.have_partner(signs, part, sizes, 2, at_once).tolist() == expected


@pytest.mark.parametrize("block_rows", [16_384, 150])
def test_nearest_neighbours_match_brute_force(spark, block_rows):
    random = np.random.default_rng(9)
    vectors = random.normal(size=(600, 24)).astype(np.float32)
    vectors[10] = vectors[20] = vectors[30]  # ties
    rows = [(i, v.tolist(), 0, "") for i, v in enumerate(vectors)] + [(900, None, 0, ""), (950, [0.0] * 24, 0, "")]
    table = spark.createDataFrame(rows, VECTORS)
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 10 = 0"), block_rows=block_rows)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 10):
        cosines = (unit @ unit[q]).round(12)
        cosines[q] = -2
        best = np.lexsort((np.arange(600), -cosines))[:5]
        hits += sum(got[q, k + 1][0] == b for k, b in enumerate(best))
        assert all(abs(got[q, k][1] - unit[q] @ unit[got[q, k][0]]) < 1e-9 for k in range(1, 6))
    assert hits >= 0.97 * 300 and len(got) == 300
    few = table.where("vec_id < 3")
    assert neighbours.nearest_neighbours(few, few).count() == 6
    assert neighbours.nearest_neighbours(table.where("false"), table).count() == 0


def test_estimates_from_packed_signs_keep_their_bounds():
    random = np.random.default_rng(5)
    query = random.normal(size=40)
    vectors = random.normal(size=(3_000, 40)) + random.uniform(0, 3, (3_000, 1)) * query
    codes = neighbours.Codes(*neighbours.sign_codes(neighbours.turned(vectors, 256, 1)))
    found, rounding = codes.estimates(neighbours.turned(query[None], 256, 1)[0])
    true = vectors @ query / np.linalg.norm(vectors, axis=1) / np.linalg.norm(query)
    off = np.abs(found - true) / np.sqrt(codes.error**2 * (1 - true**2) + rounding**2)
    assert len(codes.words) == 4 and (off < 2.5).mean() > 0.98


def test_copies_and_repeated_ids_among_neighbours(spark):
    random = np.random.default_rng(6)
    copied, other = ([float(x) for x in random.normal(size=8)] for _ in range(2))
    rows = [(i, copied, 0, "") for i in range(300)] + [(400, other, 0, ""), (400, copied, 0, ""), (401, [1.0, 2.0], 0, "")]
    table = spark.createDataFrame(rows, VECTORS)
    found = neighbours.nearest_neighbours(table, table.where("vec_id IN (2, 299, 400, 401)"), k=3).collect()
    got = {}
    for r in found:
        got.setdefault((r.query_id, r["rank"]), []).append((r.vec_id, round(r.score, 9)))
    assert [got[2, k] for k in (1, 2, 3)] == [[(0, 1.0)], [(1, 1.0)], [(3, 1.0)]]
    assert [got[299, k] for k in (1, 2, 3)] == [[(0, 1.0)], [(1, 1.0)], [(2, 1.0)]]
    assert {v for v, _ in got[400, 1]} == {0} and len(got[400, 1]) == 2
    assert (401, 1) not in got


def test_group_sizes_are_not_collected_for_a_broadcast(spark):
    """Exploded rows look small to Spark; their groups are as many as the rows."""
    rows = spark.range(100).selectExpr("id", "explode(sequence(0, 30)) AS place")
    cells = comparison_cells(rows, ["place"], [], "id", part_rows=40)
    assert "Broadcast" not in cells._jdf.queryExecution().executedPlan().toString()
    assert cells.count() == 31 * 6
