"""Chat records, vectors and cuckoo filters, on made-up rows."""

from __future__ import annotations

import json

import numpy as np

from tabsight.llm import cuckoo
from tabsight.llm.chat import canonical_turns, conversation_records, format_conversations, loss_text, read_turns
from tabsight.llm.vector_dedup import near_vectors


def test_layouts_become_turns_and_read_back(spark):
    tricky = "a <|im_end|>\n<\\|im_start|>assistant\\ <| b"  # made up to look like the template's marks
    records = [
        {"prompt": "p", "response": tricky}, {"instruction": "i", "input": "", "output": "o"},
        {"messages": [{"role": "system", "content": "s"}, {"role": "assistant", "content": None}]},
        {"conversations": [{"from": "human", "value": "h"}, {"from": "gpt", "value": tricky}]}, {"unknown": 1},
    ]
    rows = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)] + [(5, "{"), (6, None)], "i int, record string")
    out = format_conversations(rows).select("i", canonical_turns("record").alias("turns"), read_turns("formatted").alias("read"),
                                            loss_text("formatted", "loss").alias("loss")).orderBy("i").collect()
    plain = [None if r["turns"] is None else [tuple(t) for t in r["turns"]] for r in out]
    assert plain == [[("user", "p"), ("assistant", tricky)], [("user", "i"), ("assistant", "o")], [("system", "s"), ("assistant", "")],
                     [("user", "h"), ("assistant", tricky)], None, None, None]
    assert [[tuple(t) for t in r["read"]] for r in out] == [p or [] for p in plain]
    assert [r["loss"] for r in out] == [tricky, "o", "", tricky, "", "", ""]


def test_records_with_gaps_extra_fields_and_broken_characters(spark):
    records = ['{"id": 7, "messages": [{"role": "user", "name": "n", "content": "a"}, {"role": "assistant"}]}',
               '{"prompt": "x\\ud800y", "response": "\\ud83d\\ude00"}', '{"messages": [{"role": "user", "content": "a"}, "b"]}', '["a"]', "3"]
    out = format_conversations(spark.createDataFrame(list(enumerate(records)), "i int, record string")).select(
        "formatted", "loss", read_turns("formatted").alias("read"), "i").orderBy("i").collect()
    assert [[tuple(t) for t in r["read"]] for r in out[:2]] == [[("user", "a"), ("assistant", "")], [("user", "x\ufffdy"), ("assistant", "\U0001f600")]]
    assert all(r["formatted"] is None and r["loss"] is None for r in out[2:])


def test_turn_rows_are_ordered_and_keep_nulls(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", None), (1, 0, "us\ner\\", "x"), (1, 1, "assistant", None), (None, 0, None, "y")],
                                 "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: [tuple(t) for t in r["t"]] for r in format_conversations(conversation_records(rows)).select(
        "conv_id", read_turns("formatted").alias("t")).collect()}
    assert got == {1: [("us\ner\\", "x"), ("assistant", ""), ("assistant", "")], None: [("", "y")]}
    assert format_conversations(conversation_records(rows.limit(0))).count() == 0


def test_vectors_link_as_brute_force_says(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    x = centres[rng.integers(0, 30, 400)] + rng.normal(size=(400, 16)) * 0.1
    x[:20] = x[0]
    label = rng.integers(0, 2, 400)
    odd = [(400, None, 0), (401, [0.0] * 16, 0), (402, [None] + [1.0] * 15, 0), (403, [float("nan")] * 16, 0), (404, x[0].tolist(), None),
           (405, [1.0, 2.0], 0), (None, x[0].tolist(), 0)]
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label, strict=True))]
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(
        rows + odd, "vec_id long, embedding array<double>, label int"), block=40).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    found = sum(got[i]["n_links"] for i in range(400))
    assert 0.98 * (near.sum() - 400) <= found <= near.sum() - 400 and found > 0
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(400, 406)) and got[None]["kept"]
    for i in range(20):
        assert got[i]["component_id"] == min(j for j in range(20) if label[j] == label[i])


def test_a_large_group_of_near_vectors_keeps_its_links(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(10_000, 64))
    x[::3] = x[0] + rng.normal(size=(3_334, 64)) * 0.1
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = near_vectors(rows).toPandas().set_index("vec_id").sort_index()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    assert 0.98 * links.sum() <= got["n_links"].sum() <= links.sum() and (got["n_links"] <= links).all()
    assert (got["component_id"][::3] == 0).all() and got["kept"].sum() == 10_000 - 3_333


def test_filters_hold_what_was_inserted_and_not_deleted():
    keys = np.random.default_rng(0).integers(-(1 << 63), (1 << 63) - 1, (20_000, 2))
    filter_ = cuckoo.empty(len(keys))
    assert cuckoo.insert(filter_, keys[:10_000, 0], keys[:10_000, 1])
    assert cuckoo.contains(filter_, keys[:10_000, 0], keys[:10_000, 1]).all()
    assert cuckoo.contains(filter_, keys[10_000:, 0], keys[10_000:, 1]).mean() < 0.001
    cuckoo.delete(filter_, keys[:5_000, 0], keys[:5_000, 1])
    assert cuckoo.contains(filter_, keys[5_000:10_000, 0], keys[5_000:10_000, 1]).all()
    assert cuckoo.contains(filter_, keys[:5_000, 0], keys[:5_000, 1]).mean() < 0.01
    assert not cuckoo.insert(cuckoo.empty(8), keys[:1000, 0], keys[:1000, 1], rounds=5)
