"""Corpus operators on small made-up documents, odd rows included, against brute force."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabsight.llm.decontaminate import contamination, remove_passages
from tabsight.llm.hidden_markov import score_texts
from tabsight.llm.language import even_shares, fit_language, identify
from tabsight.llm.line_dedup import create_index, delete_documents, drop_shared_lines, insert_documents
from tabsight.llm.minmax_dedup import near_duplicates
from tabsight.llm.packing import best_fit, complete_bins, fewest_sequences, pack, sequences, token_pieces
from tabsight.llm.quality import fit_quality, quality_score
from tabsight.llm.queries import distinct_text_tokens
from tabsight.llm.tokens import default_vocabulary, encoder
from tabsight.llm.token_totals import commit, count_tokens, deleted, inserted, revised, totals

#: Made-up documents: repeats, a null, an empty text, a row without id, a repeated row and a long text.
LONG = " ".join(f"word{i % 977}" for i in range(30_000))
BASE = " ".join(f"w{i}" for i in range(60))
ROWS = [
    (0, BASE), (1, BASE), (2, BASE.replace("w30 ", "other ")), (3, None), (4, ""), (5, "one"), (6, "one"), (6, "one"),
    (None, BASE), (7, LONG), (8, "É ß\nshared line of text\nown line number eight"), (9, "  SHARED line of text \n\nown line nine here"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "a") for i, t in ROWS], "doc_id long, text string, lang string, n_lines string")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")


def test_near_duplicates_groups_copies_and_edits(docs, nothing):
    got = Counter((r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates(docs, size=2).collect())
    assert got == Counter([(0, 0, True), (1, 0, False), (2, 0, False), (3, 3, True), (4, 4, True), (5, 5, True), (6, 5, False),
                           (6, 5, False), (None, None, True), (7, 7, True), (8, 8, True), (9, 9, True)])
    assert near_duplicates(nothing).count() == 0


def test_many_edits_of_one_text_link_as_brute_force_says(spark):
    rng = np.random.default_rng(4)
    texts = []
    for _ in range(150):
        words = [f"w{i}" for i in range(80)]
        for at in rng.integers(0, 80, rng.integers(0, 12)):
            words[at] = f"x{rng.integers(1 << 30)}"
        texts.append(" ".join(words))
    sets = [set(zip(w, w[1:], strict=False)) for w in (t.split() for t in texts)]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if root[i] != root[j] and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(root))


def test_lines_come_back_when_the_first_holder_is_deleted(docs, nothing):
    index = create_index(docs)
    left = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in drop_shared_lines(docs, index).collect()}
    assert left[9] == ("\nown line nine here", 3, 1) and left[8][2] == 0 and left[0][2] == 0
    assert left[1] == ("", 1, 1) and left[3] == ("", 1, 0) and left[None] == ("", 1, 1)
    index = delete_documents(index, docs.where("doc_id = 8"))
    assert drop_shared_lines(docs.where("doc_id = 9"), index).first()["n_dropped"] == 0
    index = insert_documents(index, docs.where("doc_id = 8"))
    assert drop_shared_lines(docs.where("doc_id = 9"), index).first()["n_dropped"] == 1
    assert drop_shared_lines(nothing, create_index(nothing)).count() == 0


def test_benchmark_passages_are_found_and_cut(spark, docs, nothing):
    items = spark.createDataFrame(
        [(1, " ".join(f"W{i}," for i in range(20, 35))), (2, "own line"), (3, None), (4, "?!"), (2, "own line")], "item_id long, text string")
    got = {r["doc_id"]: r for r in contamination(docs, items).collect()}
    assert sorted(got[0]["hits"]) == list(range(20, 35)) and got[0]["n_words"] == 60 and got[0]["item_ids"] == [1]
    assert sorted(got[8]["hits"]) == [6, 7] and got[3]["n_words"] == 0 and got[5]["hits"] == []
    assert len(got[2]["hits"]) == 0 or got[2]["item_ids"] == [1]
    left = {r["doc_id"]: r["text"] for r in remove_passages(docs, items).collect()}
    assert left[8] == "É ß\nshared line of text number eight" and left[5] == "one" and left[3] is None
    assert left[0].split() == [f"w{i}" for i in range(60) if not 20 <= i < 35]
    assert remove_passages(docs, items).count() == len(ROWS) and contamination(nothing, items).count() == 0
    assert contamination(docs, items.limit(0)).where("size(hits) > 0").isEmpty()


def test_packed_ids_read_back(docs, nothing):
    packed = pack(token_pieces(docs, keep_ids=True))
    rows = packed.collect()
    with open(default_vocabulary(), "rb") as f:
        encode = encoder(f.read())
    ids = {r["sequence_id"]: r["ids"] for r in sequences(packed).collect()}
    assert all(len(x) <= 1024 for x in ids.values())
    for doc, text in ROWS:
        own = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: (r["start"], r["sequence_id"]))
        if doc != 6:
            read = [i for r in own for i in ids[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]]
            assert read == [*encode(text).tolist(), 2]
    assert pack(token_pieces(nothing)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 40, 3000])
def test_bin_completion_packs_every_piece(n):
    counts = np.bincount(np.random.default_rng(n).integers(1, 1025, n), minlength=1025)
    plan = complete_bins(counts, steps=200)
    assert (sum((c * np.bincount(f, minlength=1025) for f, c in plan), np.zeros(1025)) == counts).all()
    assert all(sum(f) <= 1024 for f, _ in plan)
    assert fewest_sequences(counts) <= sum(c for _, c in plan) <= sum(c for _, c in best_fit(counts))


def test_bin_completion_beats_best_fit_with_every_length_at_hand():
    counts = np.bincount(np.random.default_rng(0).integers(1, 1025, 10_000), minlength=1025)
    counts[1:] += 1
    counts[[522, 276, 266, 236]] += [2000, 2000, 2000, 4000]
    plan = complete_bins(counts)
    assert (sum(c * np.bincount(f, minlength=1025) for f, c in plan) == counts).all() and all(sum(f) <= 1024 for f, _ in plan)
    used, simple = (sum(c for _, c in p) for p in (plan, best_fit(counts)))
    assert 20 * (used - fewest_sequences(counts)) < simple - fewest_sequences(counts)


def test_scores_are_probabilities_of_known_and_unknown_words(spark, docs):
    learn = docs.selectExpr("doc_id", "text", "doc_id is null or doc_id <> 8 as learn")
    words = {i: (t or "").lower().split() + [None] for i, t in ROWS if i is not None}
    counts = Counter(w for i, t in ROWS if i != 8 for w in (t or "").lower().split() + [None])
    n, v = sum(counts.values()), len(counts)
    for r in score_texts(learn, states=3, rounds=2).where("doc_id is not null").collect():
        own = words[r["doc_id"]]
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own))
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert r["score"] < 0
    assert score_texts(learn.limit(0)).count() == 0
    assert score_texts(learn.withColumn("learn", learn["doc_id"] < 0)).where("n_known > 0").isEmpty()


def test_labelled_texts_are_told_apart(spark):
    good = [(i, f"A plain sentence number {i} with many different words in it, and one more.", 1, "en") for i in range(60)]
    poor = [(i, "BUY!! " * (20 + i % 7), 0, "xx") for i in range(60, 120)]
    odd = [(200, None, 1, "en"), (201, "", None, None), (202, "12 34", None, None)]
    rows = spark.createDataFrame(good + poor + odd, "doc_id long, text string, label int, lang string")
    scored = rows.withColumn("score", quality_score(fit_quality(rows, rows.select("doc_id", "label")))).collect()
    assert all((r["score"] >= 0.5) == (r["label"] == 1) for r in scored if r["doc_id"] < 200)
    assert all(0 <= r["score"] <= 1 for r in scored)
    found = {r["doc_id"]: r for r in identify(rows, fit_language(rows)).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, _, lang in good + poor)
    assert all(found[i]["lang_pred"] == "und" and not found[i]["lang_accepted"] for i in (200, 201, 202))


def test_token_totals_follow_signed_batches_once(spark, docs, tmp_path):
    rows = docs.selectExpr("doc_id", "text", "lang", "n_lines as source")
    counts, folder = count_tokens(rows), str(tmp_path / "totals")
    commit(folder, "one", inserted(counts))
    commit(folder, "one", inserted(counts))
    first = totals(spark, folder).first()
    assert first["documents"] == len(ROWS) and first["chars"] == sum(len(t or "") for _, t in ROWS)
    commit(folder, "two", deleted(counts.where("doc_id = 7")))
    commit(folder, "three", revised(counts.where("doc_id = 5"), count_tokens(rows.where("doc_id = 5").selectExpr(
        "doc_id", "'one two' as text", "lang", "source"))))
    last = totals(spark, folder).first()
    assert last["documents"] == len(ROWS) - 1 and last["chars"] == first["chars"] - len(LONG) + 4
    commit(folder, "four", deleted(counts.where("doc_id is null or doc_id not in (5, 7)")))
    assert totals(spark, folder).first()["documents"] == 1


def test_totals_hold_all_documents_and_tell_distinct_texts(spark, tmp_path):
    rows = [(1, "one two", "a", "en"), (2, "one two", "b", "en"), (2, "one two", "b", "en"), (3, "three", "b", "en"), (4, None, "b", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["source"]: r for r in distinct_text_tokens(spark, str(tmp_path)).collect()}
    assert {k: (r["documents"], r["chars"]) for k, r in got.items()} == {"a": (1, 7), "b": (4, 19)}
    assert {k: (r["distinct_documents"], r["distinct_chars"]) for k, r in got.items()} == {"a": (1, 7), "b": (1, 5)}
    assert got["a"]["tokens"] == got["a"]["distinct_tokens"] and got["b"]["tokens"] == 2 * got["a"]["tokens"] + got["b"]["distinct_tokens"]


def test_long_runs_of_white_space_are_encoded_piece_by_piece():
    with open(default_vocabulary(), "rb") as file:
        encode = encoder(file.read())
    whole = Tokenizer.from_file(default_vocabulary().replace(".tiktoken", ".json"))
    for text in ("a" + " " * 1_000_000 + "b", "\t" * 1_000_000, "\n" * 1_000_000 + "1", "w" + " \n\t\r　" * 30_000 + " x", "q" + "\x1f" * 20_000 + " r"):
        assert encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_a_batch_cut_off_while_it_was_written_counts_once_it_is_complete(spark, tmp_path):
    counts, folder = count_tokens(spark.createDataFrame([(i, f"text {i}", "web", "en") for i in range(9)], "doc_id long, text string, source string, lang string")), str(tmp_path)
    commit(folder, "first", inserted(counts))
    whole = totals(spark, folder).first()
    spark.read.parquet(f"{folder}/sums/batch=first").drop("attempt").write.parquet(f"{folder}/sums/batch=second/attempt=0")  # never finished
    assert totals(spark, folder).first() == whole
    commit(folder, "second", inserted(counts))
    assert totals(spark, folder).first()["documents"] == 18


def test_without_labels_classifiers_have_a_defined_answer(spark):
    rows = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert [r[0] for r in rows.select(quality_score(fit_quality(rows, labels))).collect()] == [0.5, 0.5]
    assert {(r["lang_pred"], r["lang_score"], r["lang_accepted"]) for r in identify(rows, fit_language(rows)).collect()} == {("und", 0.0, False)}


def test_a_rare_language_is_learnt(spark):
    assert even_shares({"a": 1_000, "b": 10, "c": 500}, 210) == {"b": 1.0, "c": 0.2, "a": 0.1}
    # Made-up languages that differ in their words.
    rows = spark.createDataFrame([(i, "zyx wvu tsr " * 5 if i % 200 == 0 else "abc def ghi " * 5, "rare" if i % 200 == 0 else "common")
                                  for i in range(4_000)], "doc_id long, text string, lang string")
    found = identify(rows, fit_language(rows, max_labelled=60))
    assert found.where("lang_pred <> lang").isEmpty()
