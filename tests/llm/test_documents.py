"""Document operators on small rows against plain Python; texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_good_texts, keep_one_of_each_group, mix, run, with_row_ids
from omicsweave.llm import mixing, token_ids
from omicsweave.llm.licenses import NAMES, scan_licenses
from omicsweave.llm.minhash_dedup import near_duplicates
from omicsweave.llm.mixing import mix_sources, source_targets
from omicsweave.llm.packing import pack_documents, plan_sequences
from omicsweave.llm.personal_data import find_personal_data, redact_personal_data
from omicsweave.llm.quality import score_documents
from omicsweave.llm.token_counts import token_counts
from omicsweave.llm.token_files import read_token_files, write_token_files
from omicsweave.llm.token_ids import read_tokenizer
from omicsweave.session import work_dir

# The columns of documents and some whose names the operators use themselves.
SCHEMA = "doc_id long, text string, source string, n long, component long, score double, length string, size long"

LONG = " ".join(f"w{i}" for i in range(30_000))
ODD_TEXTS = [
    None, "", " \n\t", "one", "don't it's <|endoftext|> x<|startoftext|>", "Größe éa  m² ½ 12 3　x", "中文 字符。 ΣΑΣ İ",
    "same words in a row here", "same words in a row here", "a" * 3000, LONG,
]


def table(spark, texts, sources=None, ids=None):
    ids = ids if ids is not None else range(len(texts))
    sources = sources or ["s"] * len(texts)
    return spark.createDataFrame([(i, t, s, 1, 2, 0.5, "x", 3) for i, t, s in zip(ids, texts, sources)], SCHEMA).repartition(3)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=lambda r: tuple((v is None, v) for v in r))


def test_token_files_round_trip(spark):
    tokenizer_json = read_tokenizer(None, "byte_bpe_50k.json")
    tokenizer, want, start = Tokenizer.from_str(tokenizer_json), [], 0
    for doc_id, text in enumerate(ODD_TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    folder = work_dir(spark, "token-test")
    manifest = write_token_files(table(spark, ODD_TEXTS), folder, tokenizer_json, 2, 50_257)
    assert rows(read_token_files(manifest, folder), "doc_id", "start", "n_tokens", "ids_crc32") == want


def test_token_counts_equal_the_library(spark):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        tokenizer_json = read_tokenizer(None, name)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        want = []
        for doc_id, text in enumerate(ODD_TEXTS):
            n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
            want.append((doc_id, len((text or "").encode()), n, n > 5))
        assert rows(token_counts(table(spark, ODD_TEXTS), tokenizer_json, 5), "doc_id", "n_bytes", "n_tokens", "over_limit") == want


def test_packing_holds_every_piece_once_without_gaps(spark):
    tokenizer_json = read_tokenizer(None, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    packed = pack_documents(table(spark, ODD_TEXTS), tokenizer_json, capacity=64).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in packed:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        pieces[row["doc_id"]].append((row["piece"], row["start"], row["length"]))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64
    for doc_id, text in enumerate(ODD_TEXTS):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert sorted(pieces[doc_id]) == [(i, i * 64, min(64, n - i * 64)) for i in range(-(-n // 64))]


@pytest.mark.parametrize("low, high", [(1, 100), (30, 55), (1, 12)])
def test_plans_use_nearly_as_few_sequences_as_possible(low, high):
    lengths = np.random.default_rng(low).integers(low, high + 1, 5000)
    histogram = dict(zip(*(values.tolist() for values in np.unique(lengths, return_counts=True))))
    placed, sequences = defaultdict(int), 0
    for times, held in plan_sequences(histogram, 100):
        assert sum(held) <= 100
        sequences += times
        for length in held:
            placed[length] += times
    assert placed == histogram
    # Half of the lengths from 30 to 55 fit only in pairs.
    assert sequences <= 1.01 * max(lengths.sum() / 100, (lengths > 50).sum()) + 1 or (low == 30 and sequences <= 2500)


def test_mix_meets_targets_and_repeats(spark):
    sizes = spark.createDataFrame([("b", 100), ("a", 10), (None, 90)], "source string, source_size long")
    targets = {row["source"]: row["target"] for row in source_targets(sizes, (5, 2, 1), 3).collect()}
    assert targets == {"a": 30.0, "b": pytest.approx(340 / 3), None: pytest.approx(170 / 3)}
    rng = np.random.default_rng(4)
    texts = ["w " * n for n in rng.integers(0, 60, 1500)] + [None]
    sources = ["a", "b", None] * 500 + ["b"]
    first = mix_sources(table(spark, texts, sources))
    got = first.groupBy("source").agg({"taken": "sum", "target": "max", "size": "sum"}).collect()
    assert all(abs(r["sum(taken)"] - r["max(target)"]) <= 2 for r in got)
    assert first.where("taken > 3 * size").isEmpty() and first.count() == len(texts)
    again = mix_sources(table(spark, texts, sources).repartition(7))
    assert rows(first, "doc_id", "taken") == rows(again, "doc_id", "taken")


def test_mix_is_as_close_for_large_sources(spark, monkeypatch):
    """Sources of one and of many groups meet their targets alike, with some documents far longer than others."""
    monkeypatch.setattr(mixing, "GROUP_ROWS", 60)
    rng = np.random.default_rng(6)
    sizes = np.where(rng.random(2500) < 0.02, 3000, rng.integers(1, 60, 2500))
    sources = ["a"] * 50 + ["b"] * 450 + ["c"] * 2000
    mixed = mix_sources(table(spark, ["w " * int(n) for n in sizes], sources))
    got = mixed.groupBy("source").agg({"taken": "sum", "target": "max"}).collect()
    assert len(got) == 3 and all(abs(r["sum(taken)"] - r["max(target)"]) <= 10 for r in got)


def test_mixing_stage_decides_every_row(spark):
    """Rows without an id and rows that share one enter the mix as often as they were chosen."""
    texts = [f"text {'w ' * (i % 9)}{i}" for i in range(300)]
    ids = [None if i % 3 == 0 else i // 2 for i in range(300)]
    docs = table(spark, texts, ["a", "b"] * 150, ids)
    chosen = mix_sources(with_row_ids(docs).select(F.col("row_id").alias("doc_id"), "doc.source", "doc.text")).agg(F.sum("copies")).first()[0]
    mixed = mix(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.count() == chosen
    words = {row["source"]: row["n"] for row in mixed.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    total = sum(len(text.split()) for text in texts)
    assert abs(words["a"] - total * 5 / 7) <= 3 and abs(words["b"] - total * 2 / 7) <= 3
    assert mixed.where("doc_id is null").count() > 50


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    rng = np.random.default_rng(7)
    made = [" ".join("".join(rng.choice(list("abcdefg"), 4)) for _ in range(60)) for _ in range(80)]
    texts = [*made, *made[:10], *[text.replace(" ", "!! ") for text in made[:40]], None, "mail ann.b@mail.example.org " + made[3][:99]]
    docs = table(spark, texts, ["a", "b"] * 66)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 90)) for i in range(130)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = run(spark, str(tmp_path)).collect()
    used = {row["doc_id"] for row in packed}
    # Copies and texts of low quality are gone; at most one sequence more than full ones would need.
    assert len(used & set(range(80))) > 60 and not used & set(range(80, 130))
    held = Counter()
    for row in packed:
        held[row["sequence_id"]] += row["length"]
    assert max(held.values()) <= 2048 and len(held) <= -(-sum(held.values()) // 2048) + 1


def test_long_stretches_are_not_kept(monkeypatch):
    monkeypatch.setattr(token_ids, "MAX_KEPT_CHARACTERS", 100)
    tokenizer_json = read_tokenizer(None, "word_bpe_49k.json")
    encoder, tokenizer = token_ids.WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    texts = ["x" * 70 + " a1 " + "x" * 70, "one two", "three " * 30, "four-five " + "y1" * 200]
    for text in texts * 2:
        ids, ends = encoder.encode([text, None], 7)
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == [*want, 7, 7] and ends.tolist() == [len(want) + 1, len(want) + 2]
        assert all(len(unit) <= 64 for unit in encoder)


def test_words_used_often_are_encoded_once_however_many_others_come(monkeypatch):
    monkeypatch.setattr(token_ids, "MAX_KEPT_CHARACTERS", 2000)
    met = Counter()

    class Recorder(token_ids.WordEncoder):
        def __missing__(self, unit):
            met[unit] += 1
            return super().__missing__(unit)

    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        tokenizer_json = read_tokenizer(None, name)
        encoder, tokenizer = Recorder(tokenizer_json), Tokenizer.from_str(tokenizer_json)
        met.clear()
        for i in range(100):
            # Made-up words: two that every text repeats and ten of its own.
            own = [f"{a}{b}new" for a, b in zip("abcdefghij", [chr(97 + i % 26) * (i // 26 + 1)] * 10)]
            text = " ".join([" often again" * 5, *own, "often again"])
            assert encoder.encode([text], 7)[0].tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 7]
        assert sum(met.values()) > 1000 and encoder.characters < 2500
        assert [n for unit, n in met.items() if unit.strip() in ("often", "again")] == [1, 1]


def test_case_and_white_space_leave_ids_as_the_library_gives_them():
    # Made-up strings of characters that change, combine or split in special ways.
    parts = [
        *"aBÀÉßÿµ×ÞİΣςẞKJTW1½²", "\u0301", "\u030c", "\u0308", "'S", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "!", "-", ".", "中",
        *"\t\n\v\f\r \x85\xa0\u1680\u2000\u2009\u200a\u200b\u2028\u2029\u202f\u205f\u3000\x1c\x1f", "  ", "The", "ÉTÉ",
    ]
    draw = np.random.default_rng(5)
    latin = [part for part in parts if max(map(ord, part)) < 256]
    texts = ["".join(draw.choice(some, 12)) for some in (parts, latin) for _ in range(2000)]
    tokenizer_json = read_tokenizer(None, "word_bpe_49k.json")
    encoder, tokenizer = token_ids.WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    for text in texts:
        assert encoder.encode([text], 7)[0].tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 7], repr(text)
    encoder = token_ids.WordEncoder(tokenizer_json)
    encoder.encode(["Été\nété ÉTÉ the\tThe THE"], 7)
    assert sorted(encoder) == ["the", "été"]


def test_personal_data_spans_and_redaction(spark):
    # Invented addresses and numbers; the card passes its checksum, the second one does not.
    texts = [
        "write to ann.b@mail.example.org or 10.0.0.255, not 10.0.0.256; card 4111 1111 1111 1111, 4111 1111 1111 1112",
        "call +1 (555) 010-9999. IBAN GB82 WEST 1234 5698 7654 32; ssn 123-45-6789; part 123-45-6789 of nothing at all that matters",
        "é😀 a@b.c_d@e.f", "9" * 50_000, None, "", "clean text",
    ]
    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ]

    def holds(kind, found):
        digits = [int(d) for d in re.sub("[^0-9]", "", found)]
        doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        checks = {"ip": lambda: all(int(p) < 256 for p in found.split(".")), "phone": lambda: 9 <= len(digits) <= 15}
        return checks.get(kind, lambda: kind == "email" or (13 <= len(digits) <= 19 and doubled % 10 == 0))()

    want = []
    for doc_id, text in enumerate(texts):
        spans = [f"{k}:{m.start()}:{m.end()}" for k, p in patterns for m in re.finditer(p, text or "") if holds(k, m.group())]
        want.append((doc_id, hashlib.sha256(",".join(spans).encode()).hexdigest()))
    found = find_personal_data(table(spark, texts))
    assert rows(found, "doc_id", "base_sha256") == want
    spans = dict(rows(found, "doc_id", "spans"))
    assert "iban:" in spans[1] and spans[1].count("national_id:") == 1 and spans[6] == ""
    clean = dict(rows(redact_personal_data(table(spark, texts)), "doc_id", "text"))
    assert clean[0] == "write to [email] or [ip], not 10.0.0.256; card [card], 4111 1111 1111 1112"
    assert clean[4] is None and clean[6] == "clean text"


def test_members_of_a_list_share_its_context(spark):
    # Invented numbers.
    texts = [
        "SSN: 123-45-6789, 987-65-4321\n111-22-3333 and 222-33-4444; part 333-44-5555, 444-55-6666", "123-45-6789, 987-65-4321",
        "123-45-6789, ssn 987-65-4321", "ssn " + "123-45-6789, " * 3000,
    ]
    found = dict(rows(find_personal_data(table(spark, texts)), "doc_id", "findings"))
    places = {doc_id: [(s["start"], s["score"]) for s in spans if s["kind"] == "national_id"] for doc_id, spans in found.items()}
    assert places[0] == [(5, 0.6), (18, 0.6), (30, 0.6), (46, 0.6)]
    assert places[1] == [] and places[2] == [(17, 0.6)] and len(places[3]) == 3000
    clean = dict(rows(redact_personal_data(table(spark, texts)), "doc_id", "text"))
    assert clean[0] == "SSN: [national_id], [national_id]\n[national_id] and [national_id]; part 333-44-5555, 444-55-6666"
    assert clean[1] == texts[1]


def test_license_phrases_and_labels(spark):
    texts = [
        "Licensed under the GNU General Public License, version 3.", "MIT\nLicense! mit-license", "permit license", None, "",
        "SPDX-License-Identifier: Apache-2.0", "no statement",
    ]
    got = rows(scan_licenses(table(spark, texts)), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    assert got == [
        (0, 9, 1, 4, 4, "gpl", "gpl,gpl-3.0"), (1, 4, 2, 0, 2, "mit", "mit"), (2, 2, 0, None, None, "", ""), (3, 0, 0, None, None, "", ""),
        (4, 0, 0, None, None, "", ""), (5, 6, 0, None, None, "", "apache-2.0"), (6, 2, 0, None, None, "", ""),
    ]


def test_creative_commons_licenses_by_short_and_full_name(spark):
    texts = {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
        "Licensed under CC BY.": "cc-by-4.0",
        "released under a CC-BY-SA v3.0 license": "cc-by-sa-3.0",
        "License: CC BY-NC-ND 2.5": "cc-by-nc-nd-2.5",
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0": "cc-by-nc-sa-4.0",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa-4.0",
        "the Creative Commons Attribution License, version 3.0": "cc-by-3.0",
        "license terms are sent cc by mail": "",
    }
    assert [labels for _, labels in rows(scan_licenses(table(spark, list(texts))), "doc_id", "labels")] == list(texts.values())


def test_license_statements_without_the_word_license(spark):
    texts = ["Released under GPLv3", "Distributed\nunder the terms of Apache 2.0", "buried under the snow"]
    assert rows(scan_licenses(table(spark, texts)), "doc_id", "labels", "score") == [(0, "gpl-3.0", 0.95), (1, "apache-2.0", 0.95), (2, "", 0.0)]


def test_license_identifiers_lists_and_texts(spark):
    texts = {
        "License: MPL-2.0": "mpl-2.0",
        "Licensed under MPL 2.0": "mpl-2.0",
        "License: OFL-1.1": "ofl-1.1",
        "Licensed under the BSD license": "bsd",
        "Licensed under the 3-Clause BSD License": "bsd-3-clause",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided": "bsd",
        "licensed under MIT and Apache 2.0": "apache-2.0,mit",
        "SPDX-License-Identifier: (MIT OR Apache-2.0 OR BSD-3-Clause)": "apache-2.0,bsd-3-clause,mit",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License": "gpl,gpl-2.0",
        "GNU Lesser General Public License as published by the Free Software Foundation, version 3": "gpl,lgpl-3.0",
        "he published under python 2": "",
        "licensed under MIT and ruby red": "mit",
        "released under the Ruby license": "ruby",
        "MIT and Apache 2.0 were under review": "",
    }
    assert dict(zip(texts, (labels for _, labels in rows(scan_licenses(table(spark, list(texts))), "doc_id", "labels")))) == texts


def test_license_phrases_equal_a_plain_search(spark):
    rng = np.random.default_rng(8)
    words = ["mit", "license", "apache", "general", "public", "General", "x", "\u00e9"]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choice(words, rng.integers(0, 40))) for _ in range(300)]
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    want = []
    for i, text in enumerate(texts):
        told = re.findall(r"[^\W_]+", text.lower())
        found = [(at, label) for label, p in phrases.items() for at in range(len(told)) if told[at : at + len(p)] == p]
        places = [at for at, _ in found]
        want.append((i, len(told), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))))
    assert rows(scan_licenses(table(spark, texts)), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == want


def spellings(pattern):
    """All texts that a pattern of literals, optional parts and groups of alternatives matches."""
    group = re.search(r"\(\?:([^()]*)\)(\??)|([^()])\?", pattern)
    if not group:
        return {pattern}
    choices = group[1].split("|") if group[3] is None else [group[3], ""]
    # Optional characters inside a group are resolved once the group itself is.
    return {text for choice in [*choices, *[""] * bool(group[2])] for text in spellings(pattern[: group.start()] + choice + pattern[group.end() :])}


def test_license_keywords_stand_in_every_spelling(spark):
    for label, keyword, name in (line.split(" | ") for line in NAMES):
        assert all(keyword in text for text in spellings(name)), (label, name)
    texts = ["GNU Library General Public License version 2", "Expat License"]
    assert rows(scan_licenses(table(spark, texts)), "doc_id", "labels") == [(0, "gpl,lgpl-2.1"), (1, "mit")]


def test_quality_on_held_out_documents(spark):
    rng = np.random.default_rng(1)
    texts = []
    for i in range(400):
        words = ["".join(rng.choice(list("abcdefg"), 4)) for _ in range(40)]
        texts.append(" ".join(words) if i % 3 else "!! ".join(words))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scored = score_documents(table(spark, [*texts, None, ""]), labels)
    tested = [r for r in scored.where("held_out").collect() if r["doc_id"] < 400]
    assert len(tested) > 50 and np.mean([r["predicted"] == (r["doc_id"] % 3 > 0) for r in tested]) > 0.95
    assert scored.where("score is null or score < 0 or score > 1").isEmpty()


def test_texts_that_cannot_be_judged_stay(spark, tmp_path):
    texts = [f"bad words {i}" for i in range(40)] + [None, "", " \n"]
    for name, labels, want in (("bad", [(i, 0) for i in range(40)], [40, 41, 42]), ("none", [], list(range(43)))):
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / name / "labels.parquet"))
        kept = keep_good_texts(spark, table(spark, texts), str(tmp_path / name))
        assert rows(kept, "doc_id") == [(i,) for i in want]


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = [f"t{i}" for i in range(60)]
    texts = [None, "", "two words", "Two  WORDS", "two other words", " ".join(base)]
    for edits in [0, 1, 1, 2, 2, 3, 3, 4, 5, 9] * 12:
        words = list(base)
        for place in rng.integers(0, 60, edits):
            words[place] = f"e{rng.integers(1 << 30)}"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    want = [(i, len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]
    assert rows(near_duplicates(table(spark, texts)), "doc_id", "n_shingles", "component_id", "kept") == want


def test_rows_that_share_an_id_but_not_a_text(spark):
    a, b = "one text of some words here", "another text that has nothing in common"
    docs = table(spark, [a, a, b, b, "alone", None, a], ids=[3, 5, 5, 8, 9, 9, None])
    groups = rows(near_duplicates(docs), "doc_id", "component_id", "kept")
    assert groups == [(3, 3, True), (5, 3, False), (5, 3, False), (8, 3, False), (9, 9, True), (9, 9, True), (None, None, True)]
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert rows(kept, "doc_id", "text") == [(3, a), (5, b), (9, "alone"), (9, None), (None, a)]


def test_operators_accept_empty_tables_and_missing_ids(spark):
    tokenizer_json = read_tokenizer(None, "word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, quality int")

    def files(docs):
        folder = work_dir(spark, "token-test")
        return read_token_files(write_token_files(docs, folder, tokenizer_json, 2, 50_257), folder)

    operators = [
        near_duplicates, mix_sources, find_personal_data, scan_licenses, files, lambda docs: score_documents(docs, labels),
        lambda docs: token_counts(docs, tokenizer_json, 9), lambda docs: pack_documents(docs, tokenizer_json),
    ]
    odd = table(spark, ["a b", "a b", None], ["s", None, "s"], [None, None, 7])
    for operator in operators:
        assert operator(table(spark, ["x"]).limit(0)).collect() == []
        assert sorted(str(r["doc_id"]) for r in operator(odd).collect()) == ["7", "None", "None"]
