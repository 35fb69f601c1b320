"""Search, fingerprints and collocations against plain versions over small corpora, odd rows included."""

import hashlib
import math
import re
from collections import Counter

import pytest
from corpus_rows import documents, sentences

from retailscope.llm import geometric_search, phrase_automata, queries, syncmers


@pytest.fixture(scope="module")
def tables(spark, work_dir):
    """A folder with documents and benchmark tables; both have repeated rows and rows without a text or an id."""
    folder = f"{work_dir}/search"
    rows = [(i, " ".join(sentences(i % 70, 40).split()[:5 + i % 35]) + f"\n{sentences(i, 60)}, {sentences(i, 9)}",
             ["en", "de", None][i % 3]) for i in range(400)]
    rows += [(400, None, "en"), (401, "", "en"), (402, "the", "en"), (402, "the", "en"), (None, "the or", None),
             (403, "a a a a. b", "xx"), (404, sentences(5, 9000), "de"), (405, "!" * 3000, "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr(
        "*", "1 as range", "text as phrase", "1 as copy").write.parquet(f"{folder}/documents.parquet")
    items = [(i, sentences(i, 8) + " The THE") for i in range(12)] + [(3, sentences(3, 8) + " The THE"), (20, None), (21, ""), (22, "?"), (23, "zzzz")]
    spark.createDataFrame(items, "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_search_matches_a_full_scoring(spark, tables, monkeypatch):
    monkeypatch.setattr(geometric_search, "SAMPLE", 0.5)
    terms = lambda text: [t.lower() if t.isascii() else "".join(c.lower() if c.isascii() else c for c in t)
                          for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    docs = [(r.doc_id, Counter(terms(r.text))) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    n_docs, length = sum(bool(d) for _, d in docs), sum(d.total() for _, d in docs)
    frequency = Counter(t for _, d in docs for t in d)
    expected = []
    for item, text in {(r.item_id, r.text) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()}:
        scores = []
        for doc_id, found in docs:
            damping = 75 + 25 * found.total() * n_docs // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
                                * (10**9 * found[t] // (1000 * found[t] + 12 * damping)) for t in terms(text)),
                           -1 if doc_id is None else doc_id))
        best = [s for s in sorted(scores) if s[0] < 0][:20]
        expected += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    found = queries.benchmark_search(spark, tables).collect()
    assert sorted((r.item_id, r.rank, -1 if r.doc_id is None else r.doc_id, r.score) for r in found) == sorted(expected)


def test_blocks_bound_the_scores_of_their_documents(spark, tables):
    rows = spark.read.parquet(f"{tables}/documents.parquet").where("text is not null").select("text").toArrow()
    texts = rows["text"].combine_chunks()
    asked = geometric_search.read_queries([sentences(i, 8) for i in range(12)])
    collection = geometric_search.Collection(400, 40_000, geometric_search.np.full(len(asked.vocabulary), 700))
    index = geometric_search.build_index(texts, asked.vocabulary, collection)
    term = int(geometric_search.np.diff(index.list_bounds).argmax())
    members, block, summary = geometric_search.similar_blocks(index, term)
    assert len(summary) > 5
    for document, of in zip(members, block):
        own = slice(index.bounds[document], index.bounds[document + 1])
        assert (summary[of, index.terms[own]] >= index.values[own]).all()


@pytest.mark.parametrize("range_bytes", [2_000, 1 << 30])
def test_collocations_match_plain_counts(spark, tables, range_bytes):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    counts = {}
    for row in docs.collect():
        f = counts.setdefault(row.lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if c.isascii() else c for c in row.text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            f[()] += len(words)
            f.update(tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    expected = []
    for lang, f in counts.items():
        frequent = [p for p in f if f[p] >= 3]
        covered = {p[a:b]: 0 for p in frequent for a in range(len(p)) for b in range(a + 1, len(p) + 1) if b - a < len(p) and f[p] >= f[p[a:b]]}
        scored = []
        for p in frequent:
            if len(p) > 1 and p not in covered:
                score, k = min((1000 * f[p] * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        expected += [(lang, rank, p.decode(), -a, l, r, f[()], -score)
                     for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:50], 1)]
    found = phrase_automata.find_collocations(docs, min_count=3, top=50, range_bytes=range_bytes).collect()
    assert len(expected) > 60 and sorted(map(tuple, found)) == sorted(expected)


def test_automata_survive_packing_and_union():
    texts = phrase_automata.pa.array([sentences(1, 300), "a b a b a b, a b"])
    whole = phrase_automata.count_windows(texts, 5)
    middle = len(whole.counts) // 2
    halves = [phrase_automata.unpacked(phrase_automata.packed(whole, *ends), 5) for ends in ((0, middle), (middle, len(whole.counts)))]
    again = phrase_automata.unite(halves[::-1])
    assert again.words.to_pylist() == whole.words.to_pylist()
    assert (again.windows == whole.windows).all() and (again.counts == whole.counts).all() and (again.shared == whole.shared).all()


@pytest.mark.parametrize("range_bytes", [3_000, 1 << 30])
def test_every_document_meets_the_next_one(spark, tables, range_bytes, monkeypatch):
    monkeypatch.setattr(syncmers.with_next_document, "__defaults__", ("doc_id", "text", range_bytes))
    rows = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    rows.sort(key=lambda r: -1 if r[0] is None else r[0])
    expected = []
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        expected.append((str(doc_id), len(text), hashlib.sha256(edited.encode()).hexdigest()))
    found = queries.document_fingerprints(spark, tables).collect()
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in found) == sorted(expected)
    texts = dict(rows)
    assert len({(texts[r.doc_id], r.fingerprint) for r in found}) == len({texts[r.doc_id] for r in found})
    long = [r for r in found if r.n_chars > 400 and r.doc_id != 405]
    assert all(0.3 < r.near_edited < 0.8 for r in long) and all(r.near_next < 0.3 for r in long)


def test_likeness_follows_shared_passages(spark):
    text = sentences(1, 400)
    words = text.split()
    pairs = [(text, text), (text, "new start " + text), (text, " ".join(words[:200] + ["changed"] + words[200:])),
             (text, " ".join(words[200:] + words[:200])), (text, sentences(2, 400)), ("", ""), (None, ""), ("a", "a"), ("a", "b"), ("", text)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string").select(
        "i", syncmers.fingerprint("a").alias("a"), syncmers.fingerprint("b").alias("b")).select("i", syncmers.likeness("a", "b").alias("near"))
    near = [r.near for r in rows.orderBy("i").collect()]
    assert near[0] == 1 and near[5:9] == [1, 1, 1, 0] and near[9] == 0
    assert min(near[1:4]) > 0.9 and near[4] < 0.05


def test_empty_tables_give_empty_results(spark):
    none = documents(spark).limit(0)
    assert phrase_automata.find_collocations(none).count() == 0
    assert syncmers.with_next_document(none).count() == 0
    items = spark.createDataFrame([(1, "one word")], "item_id long, text string")
    assert geometric_search.search_documents(none, items).count() == 0
    assert geometric_search.search_documents(documents(spark), items.limit(0)).count() == 0
