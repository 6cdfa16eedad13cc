"""Each operator against a brute-force version, on small rows made up here."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelfeat.llm import components, exact_dedup, fuse_filter, mixing, near_dedup, packing, \
    substring_dedup, top_k

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def words(text, lower=False):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return WORDS.findall(text)


@pytest.fixture(scope="module")
def passages(spark):
    """Made-up documents that share passages, near copies and exact copies."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    common = [rng.choice(vocabulary) for _ in range(45)]
    texts = []
    for i in range(60):
        text = [rng.choice(vocabulary) for _ in range(rng.randrange(1, 120))]
        if i % 4 == 0:
            text[10:10] = common[i % 7:]
        if i % 5 == 4:
            text = texts[i - 3].split(" ")
            for _ in range(rng.randrange(0, 6)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
        texts.append(" ".join(text))
    texts += ["a b a b " * 30, "a b a b " * 30]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def rows(frame):
    return [r.asDict() for r in frame.collect()]


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_packed_sequences_hold_every_text(odd_docs, no_docs):
    model = Tokenizer.from_file(tokenizer_path())
    pieces = packing.token_pieces(odd_docs, tokenizer_path(), capacity=64)
    found = rows(packing.pack(pieces, capacity=64))
    texts = {r["doc_id"]: r["text"] or "" for r in rows(odd_docs)}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for doc_id, text in texts.items():
        own = sorted(by_doc[doc_id], key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*model.encode(text, add_special_tokens=False).ids, 0]
        assert all(r["length"] == 64 for r in own[1:])
    for own in by_sequence.values():
        end = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 64
    assert packing.pack(packing.token_pieces(no_docs, tokenizer_path())).count() == 0


def test_plan_uses_every_piece_and_beats_best_fit():
    rng = np.random.default_rng(5)
    for _ in range(20):
        counts = np.bincount(rng.integers(1, 31, 40), minlength=31)
        plan = packing.plan_sequences(counts, 30)
        used = Counter()
        for filling, times in plan:
            assert sum(filling) <= 30 and times > 0
            for length in filling:
                used[length] += times
        assert used == Counter({i: int(n) for i, n in enumerate(counts) if n})
        total = sum(times for _, times in plan)
        assert packing.least_sequences(counts, 30) <= total
        assert total <= sum(times for _, times in packing.best_fit(counts, 30))
    # Best fit needs three sequences here, completion finds two.
    assert sum(t for _, t in packing.plan_sequences(np.bincount([6, 5, 5, 4, 4, 6], minlength=16), 15)) == 2


def test_plans_hold_sequences_of_many_pieces():
    # Best fit needs three sequences here; two take five pieces each.
    ten = np.bincount([500, 500, 400, 348, 300] * 2, minlength=2049)
    assert sum(t for _, t in packing.plan_sequences(ten, 2048)) == 2
    short = np.bincount(np.linspace(300, 500, 20_000).astype(int), minlength=2049)
    plan = packing.plan_sequences(short, 2048)
    assert sum(t for _, t in plan) <= 4_000 < sum(t for _, t in packing.best_fit(short, 2048))
    assert sum(np.bincount(f, minlength=2049) * t for f, t in plan).tolist() == short.tolist()


def test_planning_many_lengths_takes_little_memory(monkeypatch):
    counts = np.random.default_rng(3).integers(1, 200, 1025)
    counts[0] = 0
    tracemalloc.start()
    packing.plan_sequences(counts, 1024)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12_000_000
    some = [np.bincount(np.random.default_rng(k).integers(20, 101, 40), minlength=101) for k in range(20)]
    plans = [packing.plan_sequences(c, 100) for c in some]
    monkeypatch.setattr(packing, "OPEN_LEVELS", 1)  # fillings listed again give the same plans
    assert [packing.plan_sequences(c, 100) for c in some] == plans


def test_fillings_leave_out_only_dominated_ones():
    counts = np.bincount([9, 6, 5, 4, 3, 3, 2, 1], minlength=17)
    # 9 + 7: 6 + 1 and 5 + 2 and 4 + 3 are full; in the others one piece could replace several.
    assert [f for f in packing.fillings(counts, 9, 16) if f] == [(9, 6, 1), (9, 5, 2), (9, 4, 3)]


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, rng.normal(size=6).tolist()) for i in range(150)]
    vectors += [(150 + i, vectors[3][1]) for i in range(30)]
    vectors += [(200, None), (201, [1.0, None]), (202, [float("nan")]), (203, [float("inf")]),
                (204, []), (205, [0.5]), (3, vectors[3][1]), (None, [1.0])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors],
                                  "vec_id long, embedding array<double>, terms string")
    whole = top_k.whole_vectors(frame)
    usable = {i: [int(np.floor(64 * x)) for x in v] for i, v in vectors if i is not None
              and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    found = defaultdict(list)
    for r in sorted(rows(top_k.top_matches(whole.where("id % 20 = 0"), whole, 7)), key=lambda r: r["rank"]):
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    for q in (i for i in usable if i % 20 == 0):
        scores = [(-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q]
        assert found[q] == [(i, -s) for s, i in sorted(scores)[:7]]
    assert top_k.top_matches(whole.limit(0), whole.limit(0)).count() == 0


def test_shards_prune_without_losing_matches():
    rng = np.random.default_rng(1)
    terms = rng.integers(-50, 50, (6000, 8))
    terms[:5] *= 40
    query = terms[5:8]
    got = top_k.shard_best(np.arange(5, 8), query, np.arange(6000), terms, 4)
    for i in range(3):
        score = terms @ query[i]
        best = [j for j in np.lexsort((np.arange(6000), -score)) if j != i + 5][:4]
        assert got[2][got[0] == i].tolist() == best


def repeats_removed(docs):
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        own = words(text)
        gone = set()
        for i in range(len(own) - 19):
            window = tuple(own[i:i + 20])
            if window in seen:
                gone |= set(range(i, i + 20))
            seen.add(window)
        out[doc_id] = " ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone)
    return out


def test_repeated_passages_go(passages, odd_docs, no_docs):
    for docs in (passages, odd_docs):
        wanted = repeats_removed([(r["doc_id"], r["text"]) for r in rows(docs)])
        found = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"])
                 for r in rows(substring_dedup.remove_repeats(docs))}
        assert found == wanted
    assert any(gone for _, _, gone in wanted.values())
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_a_seed_of_many_documents_is_split(spark):
    """A passage that most documents share goes from all but the first, whatever else they hold."""
    passage = " ".join(f"p{i}" for i in range(30))
    docs = [(i, f"a{i} b{i} {passage} " + " ".join(f"c{i}x{j}" for j in range(i % 40))) for i in range(1500)]
    found = rows(substring_dedup.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")))
    assert {r["doc_id"]: r["n_removed"] for r in found} == {i: 30 * (i > 0) for i in range(1500)}
    table = spark.createDataFrame([(1, 5000), (2, 3)], "seed long, n long")
    spots = spark.range(5003).selectExpr("id AS doc_id", "0 AS start", "IF(id < 5000, 1L, 2L) AS seed")
    joined = substring_dedup.joined_by_key(spots, table, ["seed"])
    assert joined.columns == ["seed", "doc_id", "start", "n"]
    assert joined.count() == joined.distinct().count() == 5003


def similar_groups(docs):
    sets = {}
    for doc_id, text in docs:
        own = words(text, lower=True)
        sets[doc_id] = {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_copies_share_a_component(passages, odd_docs, no_docs):
    for docs in (passages, odd_docs):
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
                 for r in rows(near_dedup.near_duplicates(docs))}
        assert found == similar_groups([(r["doc_id"], r["text"]) for r in rows(docs)])
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_links_beyond_the_first_member_are_found(spark):
    """A bucket whose first member resembles nobody still links the others."""
    buckets = spark.createDataFrame([(1, i) for i in (1, 2, 3, 4)], "bucket long, doc_id long")
    joined = spark.createDataFrame([(2, 2), (3, 2)], "node long, component long")
    mixed = near_dedup.mixed_buckets(buckets, joined)
    leaders = spark.range(1, 5).selectExpr("id AS doc_id", "9L AS n_shingles", "1L AS low_a", "id AS low_b")
    assert {tuple(r) for r in near_dedup.open_pairs(mixed, leaders).collect()} == {
        (2, 1), (3, 1), (4, 1), (4, 2), (4, 3)}
    assert len({tuple(r) for r in near_dedup.centre_pairs(mixed).collect()}) in (2, 3)


def test_repeated_rows_hide_no_links(spark):
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(i, text) for i in [1] * 9000 + [2, 3, 4, 5, 6, 7]], "doc_id long, text string")
    alike = spark.range(1, 8).selectExpr("id AS node", "1L AS component")
    found = near_dedup.links_within(alike, alike.limit(0), docs, 0.8)
    assert {tuple(r) for r in found.collect()} == {(u, v) for u in range(1, 8) for v in range(1, u)}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = dict(components.connected_components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_later_edges_join_components(spark):
    known = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5), (8, 8), (9, 8)], "node long, component long")
    edges = spark.createDataFrame([(6, 2), (9, 0), (11, 12), (1, 2), (None, 8)], "u long, v long")
    assert dict(components.with_edges(known, edges).collect()) == {
        1: 1, 2: 1, 5: 1, 6: 1, 8: 0, 9: 0, 0: 0, 11: 11, 12: 11}
    assert sorted(components.with_edges(known, edges.limit(0)).collect()) == sorted(known.collect())


def test_fuse_filter_holds_every_key():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 7, 500, 20_000):
        keys = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
        made = fuse_filter.build(keys)
        assert fuse_filter.contains(made, keys).all()
        assert fuse_filter.contains(made, rng.integers(0, 1 << 63, 20_000, dtype=np.uint64)).mean() < 0.01


def test_exact_copies_keep_the_smallest_id(passages, odd_docs, no_docs):
    for docs in (passages, odd_docs):
        normal = {r["doc_id"]: re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "") for r in rows(docs)}
        found = rows(exact_dedup.deduplicate(*exact_dedup.halves(docs)))
        assert len(found) == len(normal)
        for r in found:
            group = [i for i, t in normal.items() if t == normal[r["doc_id"]]]
            assert (r["keep_id"], r["group_size"]) == (min(group), len(group))
            assert r["kept"] == (r["doc_id"] == min(group))
            assert r["text_sha256"] == hashlib.sha256(normal[r["doc_id"]].encode()).hexdigest()
        repeated = exact_dedup.distinct_documents(docs.unionByName(docs))
        assert repeated.columns == docs.columns and repeated.count() == len(set(normal.values()))
    assert exact_dedup.deduplicate(no_docs, no_docs).count() == 0


def test_mix_meets_its_targets(spark, odd_docs, no_docs):
    rng = random.Random(1)
    docs = [(i, "w " * rng.randrange(0, 60), rng.choice(["a", "b", "c", None])) for i in range(3000)]
    found = rows(mixing.mix(spark.createDataFrame(docs, "doc_id long, text string, source string")))
    assert len(found) == 3000
    taken, of = Counter(), {}
    for r in found:
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["copies"] * r["size"]
        of[r["source"]] = r["target"]
    assert sum(of.values()) == pytest.approx(1.5 * sum(len(words(t)) for _, t, _ in docs))
    assert all(abs(taken[s] - of[s]) <= 60 for s in of)
    again = mixing.mixed_copies(odd_docs)
    assert again.columns == odd_docs.columns and again.count() > 0
    assert mixing.mixed_copies(no_docs).count() == 0


def test_small_sources_meet_their_targets(spark, monkeypatch):
    """A few large documents among small ones, in one group and over several levels of groups."""
    rng = random.Random(3)
    docs = [(i, "w " * (rng.randrange(300, 900) if i % 10 == 0 else rng.randrange(1, 30)), str(i % 5))
            for i in range(400)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    for group_rows, most in ((1000, 3), (20, 450)):
        monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
        found = rows(mixing.mix(table))
        assert sorted(r["doc_id"] for r in found) == list(range(400))
        taken = Counter()
        for r in found:
            assert r["copies"] in (0, 1, 2)
            taken[r["source"], r["target"]] += r["copies"] * r["size"]
        assert all(abs(n - target) <= most for (_, target), n in taken.items())
        assert found == rows(mixing.mix(table.repartition(3)))


def test_targets_reshare_what_full_sources_leave():
    assert mixing.target_sizes([10, 100, 100]) == [20.0, 295 / 3, 590 / 3]
    assert mixing.target_sizes([]) == [] and mixing.target_sizes([0, 4]) == [0.0, 6.0]
