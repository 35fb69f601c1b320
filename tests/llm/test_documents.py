import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from corpus_rows import documents, sentences
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailscope.llm import (
    adaptive_quality, contextual_pii, lattice_scores, near_duplicates, pattern_packing, phrase_index,
    slot_sharding, token_counts, token_files)
from retailscope.llm.components import connected_components
from retailscope.llm.storage import stored

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def token_ids(path, text):
    return Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def split(text):
    return [w.decode() for w in text.encode().lower().split()]


def test_quality_counts_match_brute_force(docs, texts):
    found = adaptive_quality.judge_quality(docs).select("doc.doc_id", "m.*", "base_failed", "kept").collect()
    expected = []
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[j:j + 8]) for j in range(len(words) - 7))
        hit = {k for j in range(len(words) - 7) if windows[tuple(words[j:j + 8])] > 1 for k in range(j, j + 8)}
        expected.append((i, len(words), sum(map(len, words)), len(hit)))
    assert sorted((r.doc_id, r.n_words, r.word_chars, r.n_repeat_words) for r in found) == sorted(expected)
    assert not any(r.kept for r in found if r.base_failed)


def test_quality_rejects_symbols_and_keeps_clean_documents(spark):
    rows = [(i, sentences(i, 80), "en", "web") for i in range(60)]
    rows += [(100 + i, sentences(i, 80).replace(" ", "### "), "en", "web") for i in range(5)]
    kept = adaptive_quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in kept.collect()} == set(range(60))


def test_quality_measures_each_text_once_for_cutoffs_and_once_for_verdicts(docs, monkeypatch):
    plans = []
    plan = lambda table: table._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(adaptive_quality, "stored", lambda table, label: plans.append(plan(table)) or stored(table, label))
    plans.append(plan(adaptive_quality.keep_good_documents(docs)))
    assert [p.count("ArrowEvalPython") for p in plans if "ArrowEvalPython" in p] == [1, 1]


def test_quality_cutoffs_move_smoothly_with_the_size_of_a_source(spark):
    def highest_word_length(n):
        counts = F.struct(F.lit(100).alias("n_words"), F.when(F.col("id") < n, 900).otherwise(400).alias("word_chars"),
                          *(F.lit(0).alias(name) for name in ("n_symbols", "n_dup_lines", "n_repeat_words")))
        source = F.when(F.col("id") < n, "small").otherwise("large")
        measured = spark.range(1000).select(counts.alias("m"), F.lit("en").alias("lang"), source.alias("source"))
        cutoffs = adaptive_quality.rate_cutoffs(measured, spreads=6.0, min_documents=200)
        return cutoffs.where("of_source = 'small'").first().word_length_high

    below, at, above = map(highest_word_length, (199, 200, 400))
    assert 0 < at - below < 0.05 and above > at


def test_token_counts_match_the_library(docs, texts):
    found = docs.select("doc_id", token_counts.token_count(F.col("text"), BYTES).alias("n")).collect()
    assert sorted(map(tuple, found)) == sorted((i, len(token_ids(BYTES, t))) for i, t in texts)


def test_token_files_return_every_document(docs, texts):
    manifest = token_files.write_token_files(docs, BYTES, sequence_length=64)
    found = token_files.documents_in_files(manifest).orderBy("start").collect()
    start = 0
    for row in found:
        ids = np.array(token_ids(BYTES, dict(texts)[row.doc_id]) + [0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert [r.doc_id for r in found] == sorted(i for i, _ in texts)
    file = token_files.TokenFile(manifest.first().path)
    tokens, mask = file.sequence(0)
    assert len(tokens) == len(mask) == 64 and list(tokens) == list(file.tokens(0, 64))


def test_ids_of_large_vocabularies_are_stored_whole():
    assert token_files.id_type(1 << 16) is np.uint16
    ids = np.array([3, 70_000, 1 << 20], token_files.id_type((1 << 20) + 1))
    assert token_files.sequence_batch(ids, 2)["tokens"].to_pylist() == [[3, 70_000], [1 << 20, 0]]


def test_packing_fills_sequences_without_gaps(docs, texts):
    found = pattern_packing.pack_documents(docs, WORDS, capacity=128).toPandas()
    assert found["length"].sum() == sum(len(token_ids(WORDS, t)) + 1 for _, t in texts)
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *np.cumsum(sequence["length"])[:-1]]
        assert sequence["length"].sum() <= 128
    assert found["sequence_id"].nunique() <= 1.05 * found["length"].sum() / 128 + 2


def test_shards_are_even_and_numbered_without_gaps(docs):
    found = slot_sharding.shard_rows(docs.where("length(text) < 4000 or text is null"), shards=4).toPandas()
    for _, rows in found.groupby("shard"):
        assert sorted(rows["place"]) == list(range(len(rows)))
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 100


def test_sizes_and_checksums_of_sharded_rows(docs, texts):
    found = slot_sharding.shard_rows(docs, shards=3).select("doc_id", "size", "text_crc32").collect()
    assert sorted(map(tuple, found)) == sorted((i, len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in texts)


def test_a_stored_slot_map_is_edited_for_more_rows_and_shards(spark, tmp_path):
    folder = str(tmp_path / "map")
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"))
    first = slot_sharding.shard_rows(rows.where("doc_id < 25000"), 8, slots=512, folder=folder)
    before = {r.doc_id: r.shard for r in first.collect()}
    second = slot_sharding.shard_rows(rows, 9, slots=512, folder=folder)
    after = {r.doc_id: r.shard for r in second.collect()}
    moved = sum(before[i] != after[i] for i in before) / len(before)
    assert 1 / 9 - 0.02 < moved < 0.2  # a new map would move eight ninths
    sizes = [r[1] for r in second.groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 9 and max(sizes) - min(sizes) < 0.01 * sum(sizes) / 9
    assert (first.first().map_version, second.first().map_version) == (0, 1)
    stored = spark.read.parquet(f"{folder}/batch=000001")
    assert stored.where("shard <> previous_shard").count() < 0.2 * 512
    with pytest.raises(ValueError):
        slot_sharding.shard_rows(rows, 9, slots=256, folder=folder)


def test_rebalancing_moves_slots_only_where_needed():
    sizes = [10] * 40
    four = slot_sharding.rebalance([s % 4 for s in range(40)], sizes, 4)
    five = slot_sharding.rebalance(four, sizes, 5)
    assert four == [s % 4 for s in range(40)]
    assert sum(a != b for a, b in zip(four, five)) == 8


def test_near_duplicates_match_brute_force(docs, texts):
    sets = {i: {tuple(w[j:j + 2]) for j in range(max(1, len(w) - 1))} if (w := split(t)) else set() for i, t in texts}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.find_near_duplicates(docs).select("doc.doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == sorted((i, len(sets[i]), group[i]) for i, _ in texts)


@pytest.mark.parametrize("text", [sentences(1, 400), ""])
def test_shingles_of_a_large_batch_are_made_in_small_runs(monkeypatch, text):
    runs, whole = [], near_duplicates.shingle_sets
    monkeypatch.setattr(near_duplicates, "shingle_sets", lambda texts: runs.append(texts) or whole(texts))
    batch = pa.array([text] * 3000)
    for function in (near_duplicates.shingles, near_duplicates.sketches):
        runs.clear()
        assert len(function.func(batch)) == sum(map(len, runs)) == 3000
        assert max(map(len, runs)) <= 513 and max(len(run) * len(text) for run in runs) < 1 << 20


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_benchmark_passages_match_brute_force(spark, docs, texts):
    long_text = dict(texts)[10].split()
    items = [(1, " ".join(long_text[100:130]).upper().replace("É", "é")), (2, "One"), (3, None), (4, sentences(777, 30)), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = phrase_index.find_benchmark_passages(docs, benchmark).select("doc.doc_id", "n_hit", "items").collect()
    hits = {r.doc_id: (r.n_hit, r["items"]) for r in found if r.n_hit}
    assert hits[7] == hits[8] == (1, ["2"])
    assert hits[10][1] == ["1"] and hits[10][0] >= 30
    assert set(hits) == {7, 8, 10} and len(found) == len(texts)


def test_personal_data_is_found_by_form_and_masked(spark):
    # Addresses and numbers made up for this test.
    rows = [(1, "é mail a.b@mail.example.com, or 10.0.0.256 and 10.0.0.25"), (2, "card 4111 1111 1111 1111 not 4111111111111112"),
            (3, "call +1 (017) 555-7713."), (4, None), (5, ""), (6, "no data")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = contextual_pii.with_personal_data(docs).select("doc.doc_id", "spans").collect()
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found}
    assert spans == {1: [("email", 7, 27), ("ip", 47, 56)], 2: [("card", 5, 24)], 3: [("phone", 5, 22)], 4: [], 5: [], 6: []}
    masked = {r.doc_id: r.text for r in contextual_pii.mask_personal_data(docs).collect()}
    assert masked[1] == "é mail <email>, or 10.0.0.256 and <ip>"
    assert masked[2] == "card <card> not 4111111111111112" and masked[4] is None


def test_contexts_add_identifiers_of_unseen_form(spark):
    # Phone numbers made up for this test; the last lacks the plus sign that the fixed form needs.
    rows = [(i, f"please dial +1 555 010 {1000 + i} today") for i in range(12)]
    docs = spark.createDataFrame(rows + [(99, "please dial 1 555 010 2222 today")], "doc_id long, text string")
    found = contextual_pii.with_personal_data(docs).where("doc.doc_id = 99").first().spans
    assert [(s.kind, s.start, s.end, s.base) for s in found] == [("phone", 12, 26, False)]


def test_contexts_add_only_what_has_a_possible_form(spark):
    # Addresses and a long number made up for this test.
    rows = [(i, f"host 10.20.130.{i} is up") for i in range(100, 140)]
    docs = spark.createDataFrame(rows + [(98, "host 1234567890123456 is up"), (99, "host 10-0-100-250 is up")], "doc_id long, text string")
    found = {r.doc.doc_id: [(s.kind, s.match) for s in r.spans] for r in contextual_pii.with_personal_data(docs).where("doc.doc_id < 100").collect()}
    assert found == {98: [], 99: [("ip", "10-0-100-250")]}


def test_contexts_reach_other_shapes_kinds_and_patterns(spark):
    # Phone and card numbers made up for this test.
    texts = [f"Phone: +49 30 {1234500 + i}" for i in range(60)]
    texts += [f"Phone: 030 {7654300 + i} weekdays" for i in range(12)]
    texts += [f"Card: {number}" for number in ("4111 1111 1111 1111", "5500 0000 0000 0004", "6011000000000004", "4012888888881881")]
    first = len(texts)
    texts += ["Phone: 49 30 1234567", "Card: 378282246310005", "reach 0171 5550 123 weekdays", "49 30 1234500", "Card: 4111111111111112"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contextual_pii.with_personal_data(docs).where(F.col("doc.doc_id") >= first).orderBy("doc.doc_id").collect()
    assert [[(s.kind, s.match) for s in r.spans] for r in found] == [
        [("phone", "49 30 1234567")], [("card", "378282246310005")], [("phone", "0171 5550 123")], [("phone", "49 30 1234500")], []]
    masked = {r.doc_id: r.text for r in contextual_pii.mask_personal_data(docs).collect()}
    assert masked[first] == "Phone: <identifier>" and masked[first + 1] == "Card: <identifier>"


def test_lattice_sums_over_all_segmentations():
    counts = dict(enumerate(range(32000)))
    lattice = lattice_scores.Lattice(PIECES, counts)

    def every_way(text):
        return 1.0 if not text else sum(
            np.exp(lattice.pieces[text[:n]]) * every_way(text[n:]) for n in range(1, len(text) + 1) if text[:n] in lattice.pieces)

    assert lattice.score("thering") == pytest.approx(np.log10(every_way("▁thering")))


def test_scores_prefer_text_like_the_corpus(docs, texts):
    found = {r.doc_id: r for r in lattice_scores.score_documents(docs, PIECES).collect()}
    assert len(found) == len(dict(texts))
    assert found[5].n_tokens == found[6].n_tokens == 1
    held_out = [i for i, t in texts if zlib.crc32(str(i).encode()) % 7 == 2]
    assert sorted(i for i, r in found.items() if r.held_out) == sorted(set(held_out))
    assert found[1].score / found[1].n_tokens > found[12].score / found[12].n_tokens


def test_operators_accept_an_empty_table(docs):
    none = docs.limit(0)
    assert adaptive_quality.judge_quality(none).count() == 0
    assert near_duplicates.find_near_duplicates(none).count() == 0
    assert slot_sharding.shard_rows(none, shards=4).count() == 0
    assert pattern_packing.pack_documents(none, WORDS).count() == 0
    assert token_files.documents_in_files(token_files.write_token_files(none, BYTES)).count() == 0
    assert lattice_scores.score_documents(none, PIECES).count() == 0
    assert contextual_pii.with_personal_data(none).count() == 0
    assert phrase_index.find_benchmark_passages(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
