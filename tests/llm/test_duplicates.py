"""Exact and near duplicates and repeated passages against brute force."""

import hashlib
import random
import re
from collections import Counter

import duckdb
import pytest

from parcelspark.llm import exact_duplicates, near_duplicates, repeated_passages
from tests.conftest import sf_dir

SCHEMA = "doc_id long, text string, _key string, kept string"


def made_up_rows():
    """Made-up texts: empty, missing, very long, repeated and nearly equal ones."""
    random.seed(5)
    words = [f"w{i}" for i in range(400)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "One  TWO"), (6, "one\ttwo"), (6, "one\ttwo")]
    for base in range(10, 30):
        text = [random.choice(words) for _ in range(random.choice([12, 60, 300]))]
        for copy in range(4):
            changed = list(text)
            for _ in range(copy * len(text) // 100):
                changed[random.randrange(len(text))] = "changed"
            rows.append((base * 10 + copy, " ".join(changed)))
    rows += [(900, "word " * 30_000), (901, "word " * 30_000), (None, "one two"), (None, "without an id")]
    return [(i, t, "x", "y") for i, t in rows]


def test_exact_copies_match_sql(spark):
    root = sf_dir()
    found = exact_duplicates.run_exact_copies(spark, root).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS SELECT * FROM '{root}/documents.parquet'")
    assert sorted(map(tuple, found)) == sorted(connection.execute(exact_duplicates.EXACT_COPIES_SQL).fetchall())


def test_one_of_each_group_of_equal_texts_stays(spark):
    rows = made_up_rows()
    kept = exact_duplicates.drop_exact_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    normal = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        normal.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), doc_id)
    assert Counter(r["doc_id"] for r in kept) == Counter(normal.values())
    assert kept[0].asDict().keys() == {"doc_id", "text", "_key", "kept"}


def test_many_rows_are_split_by_hash(spark, monkeypatch):
    """The same results with filters for 16 rows each."""
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    one = exact_duplicates.exact_copies(docs).collect(), exact_duplicates.drop_exact_copies(docs).collect()
    monkeypatch.setattr(exact_duplicates, "MAX_SLOTS", exact_duplicates.MIN_SLOTS)
    monkeypatch.setattr(exact_duplicates, "SLOTS_PER_ROW", exact_duplicates.MIN_SLOTS // 16)
    assert len(exact_duplicates.hash_ranges(spark, docs.selectExpr("xxhash64(text) AS key"))) > 1
    many = exact_duplicates.exact_copies(docs).collect(), exact_duplicates.drop_exact_copies(docs).collect()
    for a, b in zip(one, many):
        assert sorted(a, key=str) == sorted(b, key=str)


def test_columns_with_clashing_names_stay(spark):
    """Made-up columns named like the operators' own."""
    names = ["_key", "_repeated", "_gone", "row", "key", "repeated", "sha", "quality", "site", "host", "kept"]
    docs = spark.createDataFrame([(i, t, *(f"{n}{i}" for n in names)) for i, t, *_ in made_up_rows()[:30]],
                                 ", ".join(["doc_id long", "text string", *(f"{n} string" for n in names)]))
    for drop in (exact_duplicates.drop_exact_copies, near_duplicates.drop_near_duplicates,
                 lambda d: repeated_passages.remove_repeated_passages(d, 5)):
        rows = drop(docs).collect()
        assert rows and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names)


def exact_components(rows):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    label = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (len(s), label[i]) for i, s in sets.items()}


def test_near_duplicates_match_all_pairs(spark):
    rows = [r for r in made_up_rows() if r[0] is not None]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = exact_components([r[:2] for r in rows])
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found) and len(found) == len(rows)


def test_links_that_a_star_misses_are_found(spark):
    """Made-up texts that share a long common passage; only some pairs are similar."""
    random.seed(9)
    common = [f"c{i}" for i in range(60)]
    rows = []
    for pair in range(60):
        own = [f"p{pair}_{i}" for i in range(45)]
        rows += [(2 * pair, " ".join(common + own)), (2 * pair + 1, " ".join(common + own[:40] + ["new"]))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == exact_components(rows)


def without_passages(rows, window):
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    counts = Counter(tuple(w[j:j + window]) for _, w in texts for j in range(len(w) - window + 1))
    result = []
    for doc_id, words in texts:
        gone = {k for j in range(len(words) - window + 1) if counts[tuple(words[j:j + window])] > 1
                for k in range(j, j + window)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        result.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(result, key=str)


@pytest.mark.parametrize("window", [5, 35, 60])
def test_repeated_passages_match_brute_force(spark, window):
    random.seed(window)
    rows = [(i % 70, " ".join(random.choice("ab") for _ in range(random.randint(0, 70)))) for i in range(80)]
    rows += [(500, None), (501, ""), (None, "x y " * 40), (None, "x y " * 40)]
    found = repeated_passages.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), window)
    assert sorted(map(tuple, found.collect()), key=str) == without_passages(rows, window)


def test_texts_without_repeated_passages(spark):
    rows = [(1, "a b c d e f  g"), (2, "x b c d e f y"), (3, "a  b"), (4, None)]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    assert sorted(map(tuple, found)) == [(1, "a g"), (2, "x y"), (3, "a  b"), (4, None)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates.exact_copies(docs).count() == 0
    assert exact_duplicates.drop_exact_copies(docs).count() == 0
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert repeated_passages.without_repeated_passages(docs).count() == 0
