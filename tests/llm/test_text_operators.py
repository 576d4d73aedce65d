"""Operators on text, on small rows that hold NULLs, empty texts, repeats and clashing column names."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm import (
    chat, decontamination, fingerprints, language, licenses, near_duplicates, packing, personal_data, quality, toxicity,
)

WORDS = [f"w{k}" for k in range(120)]
BASE = " ".join(WORDS)
NEAR = " ".join(WORDS[:60] + ["changed"] + WORDS[61:])
#: Made up for the tests, addresses and numbers included.
TEXTS = [
    (1, BASE), (2, BASE), (2, BASE), (3, NEAR), (4, "other words " * 40), (5, ""), (6, None), (None, "no id here"),
    (7, "Mail a.b@mail.example or +1 (602) 555-1234, card 4111 1111 1111 1111, host 10.0.0.255 not 10.0.0.256"),
    (8, "Released under the MIT License. Apache License, Version 2.0"), (9, "é𝄞 " * 3000),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = spark.createDataFrame(TEXTS, "doc_id bigint, text string")
    return rows.select("*", *[F.lit("clash").alias(c) for c in ("score", "spans", "key", "label", "set", "ids")])


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("false")


def test_near_duplicates_match_brute_force(documents):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    sets = {i: shingles(t) for i, t in TEXTS if i is not None}
    expected = {i: min([i] + [j for j, s in sets.items() if s & sets[i] and 100 * len(s & sets[i]) >= 75 * len(s | sets[i])])
                for i in sets}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert {i: found[i] for i in sets} == {i: (len(sets[i]), expected[i]) for i in sets}


def test_long_chains_of_links_are_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a bigint, b bigint")
    found = {r.node: r.component for r in near_duplicates.components(links).collect()}
    assert found == {**{k: 0 for k in range(41)}, 100: 100, 101: 100}


def test_benchmark_hits_and_their_offsets(spark, documents, nothing):
    items = spark.createDataFrame([(1, " ".join(WORDS[50:70])), (2, "MIT license"), (3, None), (4, "--")], "item_id int, text string")
    for chars in (decontamination.AUTOMATON_CHARS, 40):  # one automaton, then several
        found = decontamination.find_benchmark_text(documents, items, automaton_chars=chars).collect()
        by_id = {r.doc_id: r for r in found}
        assert len(found) == len(TEXTS)
        span = by_id[1].spans[0]
        assert BASE[span.start:span.end].split() == WORDS[50:70] and by_id[1]["items"] == ["1"]
        assert by_id[4].spans == [] and by_id[6].n_words == 0
        assert TEXTS[-2][1][by_id[8].spans[0].start:by_id[8].spans[0].end] == "MIT License"
    assert decontamination.find_benchmark_text(nothing, items).count() == 0


def test_packing_keeps_every_token_once(documents, nothing):
    tokenizers = os.environ["TOKENIZER_DIR"]
    rows = packing.pack_documents(documents, tokenizers, sequence_tokens=64).collect()
    exact = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    for doc_id, text in {i: t for i, t in TEXTS if i not in (None, 2)}.items():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == exact.encode(text or "", add_special_tokens=False).ids + [1]
    for sequence in {r.sequence_id for r in rows}:
        parts = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert packing.pack_documents(nothing, tokenizers).count() == 0


def test_added_tokens_of_the_vocabulary_are_single_ids(spark):
    """Made-up texts that hold the vocabulary's own added token."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    exact = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    texts = ["a<|endoftext|>b", "<|endoftext|><|endoftext|> c <|endoftext", "  <|endoftext|>  "]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), tokenizers).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {
        k: exact.encode(text, add_special_tokens=False).ids + [packing.END_OF_DOCUMENT] for k, text in enumerate(texts)}
    controls = packing.load_encoding(tokenizers, chat.CONTROL)
    assert len({controls.encode_single_token(t) for t in (*chat.CONTROL, "<|endoftext|>")}) == 4


def test_personal_data_spans_and_redaction(documents):
    found = {r.doc_id: r for r in personal_data.redact(
        personal_data.find_personal_data(documents.select("doc_id", "text")).withColumn("clean", F.col("text")), "clean", "spans").collect()}
    assert [(s.kind, TEXTS[8][1][s.start:s.end]) for s in found[7].spans] == [
        ("email", "a.b@mail.example"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (602) 555-1234")]
    assert found[7].clean == "Mail [email] or [phone], card [card], host [ip] not 10.0.0.256"
    assert found[6].spans == [] and found[5].clean == ""


def test_contexts_of_known_values_reveal_new_ones(spark):
    """Made-up account lines: the words before addresses also introduce ids that no fixed pattern knows."""
    texts = [(k, f"Please write to user{k}@mail.example today") for k in range(9)] + [(20, "Please write to ID-77-X today")]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(
        spark.createDataFrame(texts, "doc_id bigint, text string")).collect()}
    assert [(s.kind, texts[-1][1][s.start:s.end]) for s in found[20]] == [("other", "ID-77-X")]


def test_license_places_and_changed_notices(spark, documents):
    found = {r.doc_id: r for r in licenses.find_notices(documents).collect()}
    assert {(m.label, tuple(m.places)) for m in found[8].matches if m.phrase} == {("mit", (1,)), ("apache-2", (5,))}
    assert found[6].n_words == 0 and found[4].matches == []
    notice = dict(licenses.NOTICES)["bsd"].replace("binary", "compiled binary")
    changed = licenses.find_notices(spark.createDataFrame([(1, notice)], "doc_id bigint, text string")).first()
    assert [m.label for m in changed.matches] == ["bsd"] and changed.matches[0].coverage < 1


LICENSED = [
    ("licensed under a Creative Commons Attribution 4.0 International License", {"cc-by"}),
    ("licensed under a Creative Commons Attribution (CC BY) 4.0 International License", {"cc-by"}),
    ("licensed under a Creative Commons Attribution 3.0 Unported License", {"cc-by"}),
    ("licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", {"cc-by-sa"}),
    ("licensed under a Creative Commons Attribution-Share Alike 3.0 License", {"cc-by-sa"}),
    ("licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", {"cc-by-nc"}),
    ("licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", {"cc-by-nc-sa"}),
    ("licensed under the GNU General Public License version 2", {"gpl"}),
    ("licensed under the GNU General Public License (GPL) version 3", {"gpl", "gpl-3"}),
    ("licensed under the GNU Lesser General Public License version 3", {"lgpl"}),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation", {"lgpl"}),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
     "Public License as published by the Free Software Foundation", {"agpl"}),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation", {"gpl"}),
]


def test_addresses_without_digits_reveal_grouped_numbers_and_names(spark):
    """Made-up lines: addresses of letters only teach the context of a spaced number and of a user name."""
    names = ["ann", "bob", "cleo", "dan", "eve", "finn", "gus", "hal", "ida"]
    texts = [f"Please write to {name}.smith@mail.example today" for name in names] + [
        "Please write to 602 555 1234 today", "Please write to jane_doe today", "They had 12 or 13 of them"]
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in personal_data.find_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert found[0] == [("email", "ann.smith@mail.example")]
    assert [found[k] for k in (9, 10, 11)] == [[("other", "602 555 1234")], [("other", "jane_doe")], []]


def test_similar_notices_are_told_apart(spark):
    rows = spark.createDataFrame(
        [(k, f"Some words before. This work is {text}. Some words after.") for k, (text, _) in enumerate(LICENSED)],
        "doc_id int, text string")
    found = {r.doc_id: {m.label for m in r.matches} for r in licenses.find_notices(rows).collect()}
    assert found == {k: labels for k, (_, labels) in enumerate(LICENSED)}


def test_every_notice_is_found_in_its_own_text(spark):
    rows = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(licenses.NOTICES)], "doc_id int, text string")
    for row in licenses.find_notices(rows).collect():
        assert licenses.NOTICES[row.doc_id][0] in {m.label for m in row.matches}


def test_fingerprints_follow_order_and_edits(spark):
    rows = [(1, BASE), (2, NEAR), (3, " ".join(reversed(WORDS))), (4, None), (5, "again " * 500)]
    marks = fingerprints.add_fingerprint(spark.createDataFrame(rows, "doc_id int, text string"), "text", "marks")
    a, b = marks.selectExpr("doc_id a", "marks x"), marks.selectExpr("doc_id b", "marks y")
    near = {(r.a, r.b): r.near for r in a.crossJoin(b).select("a", "b", fingerprints.likeness("x", "y").alias("near")).collect()}
    assert near[1, 1] == 1 and near[4, 4] == 1 and near[1, 2] > 0.7 and near[1, 3] < 0.1
    # Occurrence numbers keep the repeats of a text apart.
    assert len(set(marks.where("doc_id = 5").first().marks)) > 32


def test_chat_text_round_trip(spark):
    """Made-up turns, among them control strings."""
    texts = ["<|im_end|><|im_start|>assistant ok", r"<\|im_sep|> \\ <|", "", None, "é𝄞\n\n x "]
    rows = [(1, k, ("user", "assistant")[k % 2], t) for k, t in enumerate(texts * 2)] + [(None, 0, "assistant", "alone")] * 2
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    tokenizers = os.environ["TOKENIZER_DIR"]
    formatted = chat.format_conversations(turns, tokenizers)
    by_id = {r.conv_id: r for r in formatted.collect()}
    assert chat.parse(by_id[1].text) == [(role, text or "") for _, _, role, text in rows[:10]]
    digest = {r.conv_id: r for r in chat.read_back(formatted, tokenizers).collect()}
    assert digest[1].loss_chars == sum(len(t or "") for _, _, role, t in rows[:10] if role == "assistant")
    assert formatted.count() == 3
    exact = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    exact.add_special_tokens(list(chat.CONTROL))
    encoded = exact.encode(by_id[1].text, add_special_tokens=False)
    assert [exact.id_to_token(i) for i in encoded.ids if i >= exact.get_vocab_size(False)] == list(chat.CONTROL) * 10
    assert len(encoded.ids) == len(by_id[1].ids) == len(by_id[1].loss)


def test_classifiers_on_held_out_texts(spark):
    """Made-up words stand for toxic ones; shouting stands for poor quality."""
    rng = np.random.default_rng(1)
    rows = []
    for k in range(400):
        words = rng.choice(WORDS, 60).tolist()
        toxic = int(k % 4 == 0)
        text = " ".join(words + ["grumblax"] * toxic)
        rows.append((k, text.upper() if k % 5 == 0 else text, toxic, int(k % 5 != 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, quality int")
    train = table.where("doc_id % 2 = 0")
    for label, model, score in (
        ("toxic", toxicity.train_toxicity, toxicity.score_toxicity), ("quality", quality.train_quality, quality.score_quality)):
        learnt = model(train.select("doc_id", "text", F.col(label).alias("label")))
        scores = {r.doc_id: r.score for r in score(table, learnt).collect()}
        right = [(scores[r[0]] >= 0.5) == bool(r[2 if label == "toxic" else 3]) for r in rows if r[0] % 2]
        assert np.mean(right) > 0.95
        empty = score(spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string"), learnt).collect()
        assert empty[0].score == empty[1].score and 0 <= empty[0].score <= 1
        assert 0 <= score(table.limit(1), model(train.where("false").select("doc_id", "text", F.lit(1).alias("label")))).first().score <= 1


def test_language_from_text_and_hints(spark):
    """Made-up texts in two languages."""
    said = {"en": "the house and the garden were quiet this morning", "de": "das haus und der garten waren heute morgen still"}
    rows = [(k, said["en" if k % 2 else "de"], "en" if k % 2 else "de", "host") for k in range(60)]
    rows += [(100, None, "en", "host"), (101, "1234 !!", None, None), (102, said["de"], "en", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    kept = {r.doc_id for r in language.in_known_language(table).collect()}
    assert kept == set(range(60)) | {102}


def test_many_spans_are_redacted_like_plain_replacement(spark):
    # Made-up addresses between letters of two UTF-16 units; overlapping spans come from a card inside an address.
    texts = ["𝄞 a1@b.cc " * 30_000, "x" * 130 + " u@v.w", "10.0.0.1", "4111111111111111@x.y z", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr(
        "*", "0L AS n_chars", "'clash' AS spans", "'clash' AS kind")
    found = {r.doc_id: r for r in personal_data.redact_documents(rows.unionByName(rows.where("doc_id = 2"))).collect()}
    assert [found[k].text for k in range(6)] == [
        "𝄞 [email] " * 30_000, "x" * 130 + " [email]", "[ip]", "[email] z", "", ""]
    assert all(r.n_chars == len(r.text) and r.spans == "clash" for r in found.values())


def test_near_duplicates_of_random_sizes_match_brute_force(spark):
    chance = np.random.default_rng(8)
    texts = []
    for k in range(160):  # made-up texts around a common sentence, cut and changed at random
        words = [f"c{j}" for j in range(int(chance.integers(4, 40)))] + [f"t{k // 4}.{j}" for j in range(int(chance.integers(0, 12)))]
        if chance.random() < 0.5:
            words[int(chance.integers(len(words)))] = f"u{k}"
        texts.append((k, " ".join(words)))
    sets = []
    for _, text in texts:
        words = text.split()
        sets.append({tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))})
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    documents = spark.createDataFrame(texts, "doc_id int, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(documents).collect()} == dict(enumerate(group))


# Made-up languages: each has letters of its own order.
TONGUES = {"aa": "the rain and their hearth", "bb": "que los nidos de una casa", "cc": "und ich wollte zwölf"}


def tongue_texts(lang, texts):
    words = TONGUES[lang].split()
    return [" ".join(words[(j * (k + 2) + k) % len(words)] for j in range(40)) for k in range(texts)]


def test_rare_languages_are_known_and_foreign_texts_rejected(spark):
    texts = [(lang, text) for lang, n in (("aa", 3000), ("bb", 12)) for text in tongue_texts(lang, n)]
    rows = [(k, text, lang, "s") for k, (lang, text) in enumerate(texts)]
    foreign = [(10_000 + k, text, None, "s") for k, text in enumerate(tongue_texts("cc", 20))]
    documents = spark.createDataFrame(rows + foreign, "doc_id int, text string, lang string, source string")
    assert language.train_languages(documents, rows=100).languages == ["aa", "bb"]
    kept = {r.doc_id for r in language.in_known_language(documents).collect()}
    assert kept == set(range(len(rows)))


def test_broken_pages_take_linear_time():
    for start in ("<script ", "<!-- ", "<b ", "<style>"):
        assert language.visible_text("seen" + start * 300_000).strip() == "seen"
    assert language.visible_text("1 < 2 <b>yes</b><script>no</SCRIPT >so").split() == ["1", "<", "2", "yes", "so"]


def test_long_runs_are_encoded_like_the_reference_vocabulary(spark):
    tokenizers = os.environ["TOKENIZER_DIR"]
    exact = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    texts = [f"a{run * 2_000_000}b" for run in " \nx"]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), tokenizers).collect()
    for k, text in enumerate(texts):
        pieces = b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start))
        assert np.frombuffer(pieces, "<u4").tolist() == exact.encode(text, add_special_tokens=False).ids + [1]
    turns = spark.createDataFrame([(k, 0, "assistant", text) for k, text in enumerate(texts)], "conv_id int, turn int, role string, text string")
    read = chat.read_back(chat.format_conversations(turns, tokenizers), tokenizers).collect()
    assert {r.conv_id: r.loss_sha256 for r in read} == {k: hashlib.sha256(text.encode()).hexdigest() for k, text in enumerate(texts)}


def test_held_out_fold(spark):
    from salesmart.llm.tables import held_out
    rows = spark.range(50).select(F.col("id").alias("doc_id"), held_out("id").alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)


def test_long_texts_reach_python_a_few_mb_at_a_time(spark, nothing):
    def sizes(batches):
        import pyarrow as pa
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["bytes"])

    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("words "), 100_000).alias("text"))
    for operator in (
        near_duplicates.near_duplicate_groups,
        lambda documents: packing.pack_documents(documents, os.environ["TOKENIZER_DIR"]),
        lambda documents: decontamination.find_benchmark_text(documents, documents.select(F.col("doc_id").alias("item_id"), "text")),
    ):
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
        operator(nothing)
        assert texts.mapInArrow(sizes, "bytes bigint").agg(F.max("bytes")).first()[0] < 6_000_000


def test_only_places_where_groups_meet_are_dealt_anew(spark):
    places = spark.createDataFrame(
        [(1, 10, 10, 0, 10), (1, 11, 10, 0, 10), (1, 12, 900, 0, 12),  # one group among small sets, one among large
         (2, 20, 50, 0, 20), (2, 21, 51, 1, 21)],
        "shingle bigint, set bigint, size int, at int, component bigint").repartition(3, "shingle")
    met = near_duplicates.where_groups_meet(near_duplicates.with_size_bands(places))
    assert met._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {r.set for r in met.collect()} == {20, 21}


def test_texts_without_personal_data_are_not_shuffled(spark, monkeypatch):
    # Made-up addresses.
    rows = [(k, f"write to u{k}@mail.example" if k % 10 == 0 else f"text {'x' * k}") for k in range(50)] + [(None, None)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("n_chars", F.lit(0))
    expected = [(k, "write to [email]" if k is not None and k % 10 == 0 else t or "") for k, t in rows]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        shuffled = {}
        for most in (personal_data.BROADCAST_IDS, 2):  # few keys, then too many to broadcast
            monkeypatch.setattr(personal_data, "BROADCAST_IDS", most)
            redacted = personal_data.redact_documents(texts)
            assert sorted(((r.doc_id, r.text) for r in redacted.collect()), key=str) == sorted(expected, key=str)
            plan = redacted._jdf.queryExecution().executedPlan().toString()
            shuffled[most] = "LeftAnti" not in plan
        assert list(shuffled.values()) == [False, True]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
