"""Corpus operators against plain Python versions on small rows.  All texts are made up."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoptide.llm import chat, graph, linededup, mixing, neardup, neighbours, packing, quality, toxicity, warc
from shoptide.llm.words import hash_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "a", "x y z", "é b\n\nc  d", "<|endoftext|> it's", "w " * 3000]


def _docs(spark, texts, source=None):
    rows = [(i, text, source(i) if source else "s", len(text or ""), "kept") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING, n_chars LONG, size STRING")


def _prose(count, length, seed=1, vocabulary=400):
    chance = random.Random(seed)
    words = ["".join(chance.choices("abcdefgh", k=chance.randint(2, 7))) for _ in range(vocabulary)]
    return [" ".join(chance.choices(words, k=length)) for _ in range(count)]


def test_words_are_found_and_told_apart():
    texts = ODD + _prose(20, 50) + ["Ab aB", "y" * 5_000_000 + " z"]
    found = hash_words(pa.array(texts), fold_case=True)
    seen = {}
    for i, text in enumerate(texts):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        hashes = found.hashes[found.bounds[i]:found.bounds[i + 1]].tolist()
        assert len(words) == len(hashes)
        assert all(seen.setdefault(w, h) == h for w, h in zip(words, hashes, strict=True))
    assert len(set(seen.values())) == len(seen)


def test_chat_examples_round_trip(spark):
    turns = [(1, 0, "user", "hi <|end|>\n<|turn|>assistant\nno"), (1, 1, "assistant", "\x10" + "1 <|"), (1, 2, "user", None),
             (1, 3, "assistant", "second"), (2, 0, None, "alone"), (None, 0, "assistant", "")]
    rows = chat.reply_examples(spark.createDataFrame(turns, "conv_id LONG, turn LONG, role STRING, text STRING"))
    got = rows.select("conv_id", "example", "whole", chat.trainable_text().alias("reply"), chat.parse_turns(F.col("text")).alias("turns")).collect()
    by = {(r.conv_id, r.example): r for r in got}
    assert set(by) == {(1, 2), (1, 4), (2, 1), (None, 1)}
    assert by[1, 2].reply == turns[1][3] and by[1, 4].reply == "second" and by[2, 1].reply == ""
    assert [tuple(t) for t in by[1, 4].turns] == [(r or "", t or "") for _, _, r, t in turns[:4]]
    assert len(by[1, 2].turns) == 2 and by[1, 4].whole and not by[1, 2].whole


def test_packing_loses_no_token(spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    texts = ODD + _prose(20, 60)
    pieces = packing.pack(_docs(spark, texts).repartition(3), os.path.join(folder, "byte_bpe_50k.tiktoken"), length=64)
    rows = pieces.collect()
    for i, text in enumerate(texts):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in mine), dtype="<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    full = packing.sequences(pieces).orderBy("sequence_id").collect()
    assert [len(r.ids) for r in full[:-1]] == [256] * (len(full) - 1)
    assert packing.pack(_docs(spark, texts).limit(0), os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


def test_mix_meets_its_targets(spark):
    docs = _docs(spark, ODD + _prose(60, 90), source=lambda i: [None, "a", "b", "c", "d"][i % 5 if i < 30 else 1])
    sizes, taken = mixing.plan_mix(docs, block=16, shard_blocks=8)
    size = {r.doc_id: r for r in sizes.collect()}
    assert {i: r["size"] for i, r in size.items()} == {r.doc_id: len(WORD.findall(r.text or "")) for r in docs.collect()}
    words = {r.doc_id: r.n for r in taken.groupBy("doc_id").agg(F.sum("n_words").alias("n")).collect()}
    assert all(n <= 2 * size[i]["size"] for i, n in words.items())
    source = {r.doc_id: r.source for r in docs.collect()}
    for name in set(source.values()):
        own = [i for i in source if source[i] == name]
        assert abs(sum(words.get(i, 0) for i in own) - size[own[0]].target) <= 1
    mixed = mixing.mix(docs, block=16, shard_blocks=8)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(words.values())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_archive_is_found_through_its_index(spark, tmp_path):
    pages = [(1, "http://b.example.org/x?q=1", "same"), (2, "http://a.example.org", "same"), (3, None, None), (4, "http://[bad", "ü\r\n\r\nz"),
             (5, "http://b.example.org/x?q=1", ""), (6, "", "same")]
    table = spark.createDataFrame(pages, "page_id LONG, url STRING, html STRING")
    root = str(tmp_path)
    directory = warc.write_index(warc.write_archive(table, root), root, block_lines=2)
    got = {r.page_id: r for r in warc.read_records(warc.find_captures(table, directory, root), root).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("response", None), 5: ("revisit", 3), 6: ("revisit", 1)}
    for page_id, _, html in pages:
        body = (html or "").encode()
        assert got[page_id].digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert got[page_id].record_type == "revisit" or got[page_id].payload == body


def test_line_labels_follow_the_likeliest_path():
    measured = quality.measure(pa.array(["one two\n### ||| ###\nthree", "a b c", "", None]))
    chance = np.random.default_rng(3)
    model = quality.LineModel(chance.normal(size=sum(quality.SIZES)), chance.normal(size=(2, 2)))
    gain = model.emissions[measured.ranges].sum(axis=1)

    def value(path):
        return sum(gain[i] for i, s in enumerate(path) if s) + sum(model.steps[a, b] for a, b in zip(path, path[1:], strict=False))

    best = max(((a, b, c) for a in (0, 1) for b in (0, 1) for c in (0, 1)), key=value)
    assert quality.label_lines(measured, model)[:3].tolist() == list(best)


def test_quality_keeps_prose_and_drops_junk(spark):
    good = ["\n".join(_prose(4, 30, seed)) for seed in range(60)]
    junk = ["\n".join(" ".join(w + "###" for w in line.split()) for line in _prose(4, 30, 100 + seed)) for seed in range(60)]
    model = quality.fit_line_model(pa.array(good[:40] + junk[:40]), np.array([0] * 40 + [1] * 40))
    verdicts = quality.judge_texts(_docs(spark, good[40:] + junk[40:] + ODD), model).orderBy("doc_id").collect()
    assert [r.kept for r in verdicts[:40]] == [True] * 20 + [False] * 20
    assert not any(r.kept for r in verdicts[40:])


def test_near_duplicates_match_brute_force(spark):
    chance = random.Random(5)
    texts = _prose(25, 80)
    for text in texts[:15]:
        for changes in (0, 1, 2, 6):
            words = text.split()
            for place in chance.sample(range(len(words)), changes):
                words[place] = "changed"
            texts.append(" ".join(words))
    texts += [*ODD, "A b", "a B"]
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in neardup.group_near_duplicates(_docs(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == list(map(len, sets))


def test_large_buckets_miss_no_link(spark):
    """Pairs and a chain in one bucket, where most members are alike to one other only."""
    rows = [(7, i, i) for i in range(700)]
    near = lambda a, b: F.abs(a - b) == 1
    confirm = lambda pairs: pairs.where("a % 2 = 0 or a >= 690")
    got = {r.node: r.component for r in graph.linked_groups(spark.createDataFrame(rows, "bucket LONG, id LONG, sketch LONG"), near, confirm).collect()}
    assert got == {i: i - 1 for i in range(1, 690, 2)} | {i: 690 for i in range(691, 700)}


def test_repeated_lines_leave_their_first_occurrence(spark):
    line = " ".join(_prose(1, 150)[0].split())
    near = line.replace(line.split()[70], line.split()[70] + "s", 1)
    texts = [f"{line}\nshort one", f"new words here that nobody repeats\n  {line.upper()}", f"{near}\nshort one", None, ""]
    got = [r.text for r in linededup.drop_repeated_lines(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert got[0] == texts[0] and got[1] == "new words here that nobody repeats" and got[3:] == [None, ""]
    assert got[2] == ""


def test_edits_count_up_to_the_stated_share(spark):
    """All lines are made up."""
    texts = ["alpha beta gamma delta omega", "alpha beta other delta omega", "from 12:30 to 14:45 on 03.05.2021", "from 11:20 to 14:55 on 04.05.2021",
             "quick brwn foxes jump there", "quick brown foxes jmp there", "a b c d e f g h i j", "a x c d e f y h i j", "v w x y z", "v w 1 2 z"]
    found = {r.doc_id for r in linededup.repeated_lines(_docs(spark, texts)).collect()}
    assert found == {1, 3, 5, 7}


def test_short_and_unspaced_lines_are_repeats(spark):
    """All lines are made up."""
    texts = ["menu\n\n\u4eca\u65e5\u306f\u5929\u6c17\u304c\u3044\u3044\u3067\u3059\u306d", "Menu\r\n\n\u4eca\u65e5\u306f\u5929\u6c17\u304c\u3044\u3044\u3067\u3059\u3088", "one\ttwo", "one two", "menus"]
    found = {r.doc_id: r.places for r in linededup.repeated_lines(_docs(spark, texts)).collect()}
    assert found == {1: [0, 2], 3: [0]}


def test_lines_with_changed_words_are_repeats(spark):
    chance = random.Random(4)
    texts = []
    for length in (12, 22, 41, 61, 101):
        for line in _prose(12, length, seed=length, vocabulary=5000):
            words = line.split()
            for place in chance.sample(range(length), length // 10):
                words[place] = f"new{len(texts)}"
            texts += [line, " ".join(words)]
    found = {r.doc_id for r in linededup.repeated_lines(_docs(spark, texts)).collect()}
    assert found == set(range(1, len(texts), 2))


def test_lines_with_another_number_are_repeats(spark):
    """All lines are made up."""
    texts = ["printed on page 12 of this old book", "Printed on page 13 of this old book", "12 14 15 16 17", "22 24 25 26 27", "printed on page"]
    found = {r.doc_id: r.places for r in linededup.repeated_lines(_docs(spark, texts)).collect()}
    assert found == {1: [0]}


def test_short_lines_with_one_common_word_do_not_meet(spark):
    """All lines are made up."""
    names = [a + b for a in "bcdfg" for b in "aeiouy"]  # digits would be read alike
    lines = [[f"{letter}{name}" for letter in "klmn"] for name in names[:5]]
    texts = [" ".join([*words[:i], "the", *words[i:]]) for i, words in enumerate(lines)] + ["the kba lba mba other"]
    rows = linededup._sketches(linededup._lines(_docs(spark, texts)), 5).select("line_id", F.explode("keys").alias("bucket"))
    met = rows.groupBy("bucket").agg(F.countDistinct("line_id").alias("n")).where("n > 1").collect()
    assert met and max(r.n for r in met) == 2


def test_short_lines_with_letters_changed_in_all_words_but_one_are_repeats(spark):
    """All lines are made up."""
    texts = ["garden window market yellow bridge", "gardon windaw market yellaw bridgo"]
    assert [r.doc_id for r in linededup.repeated_lines(_docs(spark, texts)).collect()] == [1]


def test_disguised_words_are_restored(spark):
    """The insult is made up."""
    clean = _prose(200, 40)
    toxic = [f"{text} blorgit" for text in clean[:60]]
    docs = _docs(spark, clean + toxic)
    labels = spark.createDataFrame([(i, int(i >= 200)) for i in range(260)], "doc_id LONG, toxic INT")
    model = toxicity.train_toxicity(docs, labels)
    new = _prose(1, 40, seed=9, vocabulary=50)[0]
    texts = [new, f"{new} bl0rgit", f"{new} b l o r g i t", f"{new} blorgiiiit", f"{new}\nbl0rgit\t{new}", None, ""]
    scores = [r.score for r in toxicity.score_toxicity(_docs(spark, texts), model).orderBy("doc_id").collect()]
    assert max(scores[0], *scores[5:]) < 0.3 < min(scores[1:5])


def test_neighbours_match_brute_force(spark):
    chance = np.random.default_rng(2)
    vectors = chance.normal(size=(600, 8)).astype(np.float32).round(3)
    vectors[300:320] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8), (603, [None] * 8)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "id LONG, vector ARRAY<FLOAT>"), F.col("id") % 100 == 0, cell=100).collect()
    wide = vectors.astype(float)
    hits = 0
    for query in range(0, 600, 100):
        far = np.sqrt(((wide - wide[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(600), far)) if i != query][:10]
        mine = sorted((r.rank, r.id, r.distance) for r in got if r["query"] == query)
        assert [r[0] for r in mine] == list(range(1, 11)) and all(d == pytest.approx(far[i]) for _, i, d in mine)
        hits += len({r[1] for r in mine} & set(best))
    assert hits >= 54 and {r["query"] for r in got} == set(range(0, 600, 100))
