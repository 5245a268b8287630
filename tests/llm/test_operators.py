"""The text-corpus operators against plain versions, on rows made up for the tests."""

from __future__ import annotations

import base64
import gzip
import math
import os
import random
import re
import time
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace import session
from millrace.llm import chat, extraction, fingerprints, jaccard, language, licenses, mixing, packing, quality, secret_scan, topics

SCHEMA = "doc_id long, text string, size long, component string, n_words string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 7)))
    shared = [word() for _ in range(60)]
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "One", 5: "two words", 6: "a b a b a b a b a b"}
    base = [word() for _ in range(150)]
    for i in range(10, 60):
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(150)] = word()
        out[i] = " ".join(copy)
    for i in range(60, 110):
        out[i] = " ".join([word() for _ in range(rng.randint(3, 120))] + shared)
    out[110] = " ".join(word() for _ in range(30_000))
    out[111] = out[110]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, v, 7, "x", "y") for k, v in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_similar_groups_equal_all_pairs(docs, texts, nothing):
    sets = {k: shingles(v) for k, v in texts.items()}
    group = {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    groups = jaccard.similar_groups(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in groups.collect()} == {k: (len(sets[k]), group[k]) for k in sets}
    assert {r.doc_id for r in jaccard.keep_one(docs, groups).collect()} == set(group.values())
    assert jaccard.similar_groups(nothing).count() == 0


def test_common_passages_and_many_edits_equal_all_pairs(spark):
    """One passage in many unlike texts, and copies of one text with few to many edits, some of them
    shared, of which many are alike to few others only."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abdeilnorst") for _ in range(5))
    passage, base, edits = [word() for _ in range(60)], [word() for _ in range(130)], [[word(), word()] for _ in range(12)]
    texts = {i: " ".join([*(word() for _ in range(rng.randint(0, 25))), *passage, *(word() for _ in range(rng.randint(0, 6)))]) for i in range(80)}
    for i in range(80, 260):
        copy = list(base)
        for _ in range(rng.randint(0, 7)):
            at = rng.randrange(0, 120, 10)
            copy[at:at + 2] = edits[at // 10] if rng.random() < 0.6 else [word(), word()]
        texts[i] = " ".join(copy)
    sets = {k: shingles(v) for k, v in texts.items()}
    group = {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = jaccard.similar_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == group and 20 < len(set(group.values())) < 240


def test_unlike_texts_with_one_id_are_kept(spark):
    text = lambda start: " ".join(f"w{i}" for i in range(start, start + 40))
    rows = [(None, text(0)), (None, text(100)), (5, text(200)), (5, text(300)), (5, text(300)), (7, text(100) + " "), (8, text(300) + " more"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in jaccard.keep_one(docs, jaccard.similar_groups(docs)).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[5], rows[2], rows[3], rows[7]], key=str)


def test_measurements_and_policies(docs, texts):
    rows = quality.ledger(docs)
    for r in rows.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert bool(r.failures & 1) == (len(words) < 50)
    lost = {r.rule: (r.failing, r.rejected_by_it_alone) for r in quality.ablation(rows, "base").collect()}
    assert lost["repeated_words"] == (1, 0) and lost["few_words"][0] >= 7


def test_fingerprints_follow_order(spark):
    words = [f"w{i}" for i in range(400)]
    cases = [words, words, words[:300] + [f"x{i}" for i in range(100)], words[200:] + words[:200], words[::-1], []]
    df = spark.createDataFrame([(i, " ".join(c)) for i, c in enumerate(cases)], "i int, text string").withColumn("f", fingerprints.fingerprint(F.col("text")))
    first = df.where("i = 0").select(F.col("f").alias("first"))
    near = [r[0] for r in df.join(F.broadcast(first)).orderBy("i").select(fingerprints.likeness(F.col("f"), F.col("first"))).collect()]
    assert near[0] == near[1] == 1 and 0.3 < near[2] < 0.9 and 0.3 < near[3] < 1 and near[4] < 0.1 and near[5] == 0


def test_chat_survives_marks_in_texts(spark):
    # Chat turns made up for the test; most hold the format's own marks.
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", r"<\/s> and <s>"), (None, None), ("tool ]x", r"[\\/TURN] ["), ("system", "[SYS] "), ("assistant", "<")]
    rows = spark.createDataFrame([(1, i, r, t, "z") for i, (r, t) in enumerate(turns)], "conv_id int, turn int, role string, text string, turns string")
    formatted = chat.format_conversations(rows)
    back = formatted.select(chat.parse(F.col("formatted")).alias("t")).first().t
    assert [(t.role, t.text) for t in back] == [(r or "", t or "") for r, t in turns]
    assert chat.read_back(formatted).first().loss_chars == len(r"<\/s> and <s>") + 1


def test_secrets_inside_encodings():
    # Credentials made up for the test.
    plain = "password: hunter2hunter2"
    packed = base64.b64encode(gzip.compress(plain.encode())).decode()
    twice = base64.b64encode(f"see {packed}".encode()).decode()
    for text in (f"x {packed} y", f"x {twice} y", "x password%3Dhunter2hunter2 y", r"x password\x3Dhunter2hunter2 y"):
        found = secret_scan.scan(text)
        assert [(f[0], f[3]) for f in found] == [("assign", True)] and text[found[0][1]:found[0][2]] in text[2:-2]
        assert "[secret]" in secret_scan.redact(text) and not secret_scan.scan(secret_scan.redact(text))
    assert secret_scan.scan("token=short") == secret_scan.scan(None) == [] and secret_scan.redact("clean") == "clean"


def test_secrets_behind_odd_bytes_and_members(monkeypatch):
    # Credentials made up for the test.
    secret = b"password: hunter2hunter2"
    monkeypatch.setattr(secret_scan, "PIECE", 100)
    for data in (b"\xc2\xa0" + secret, b"\xef\xbb\xbf" + secret, b"\x0c" + secret, b"\xe9 " + secret, gzip.compress(b"hello") + gzip.compress(secret),
                 gzip.compress(b"some words\n" * 50 + secret), gzip.compress(b"ab\n" * 31 + base64.b64encode(gzip.compress(secret)))):
        code = base64.b64encode(data).decode()
        assert secret_scan.scan(f"x {code} y") == [("assign", 2, 2 + len(code), True)]


def test_secrets_in_wrapped_base64():
    # Credentials made up for the test.
    words = random.Random(5)
    filler = " ".join(str(words.random()) for _ in range(30))
    text = f"{filler}\npassword: hunter2hunter2\n{filler}".encode()
    for data, width in ((gzip.compress(text), 76), (text, 64), (b"-" * 40 + b"password: hunter2hunter2", 64)):
        code = base64.b64encode(data).decode()
        for end in ("\n", "\r\n", "\n  "):
            wrapped = end.join(code[i:i + width] for i in range(0, len(code), width))
            for before in ("x ", "see internationalization\n"):
                redacted = secret_scan.redact(f"{before}{wrapped}\n\ny")
                assert "[secret]" in redacted and wrapped not in redacted and not secret_scan.scan(redacted)


def test_secrets_behind_paths_and_names():
    # Credentials made up for the test.
    for secret in (b"password: hunter2hunter2", gzip.compress(b"password: hunter2hunter2"), zlib.compress(b"password: hunter2hunter2")):
        code = base64.b64encode(secret).decode()
        for before in ("https://h.example/path/", "https://h.example/a/bc/def/", "data-", "my_key_", "/", "x-y/"):
            text = f"see {before}{code} there"
            [(kind, start, end, encoded)] = secret_scan.scan(text)
            assert kind == "assign" and encoded and text[start:end].endswith(code) and start >= 4
            assert not secret_scan.scan(secret_scan.redact(text))
        wrapped = f"data-{code[:20]}\n{code[20:]}"
        assert len(code) > 40 or secret_scan.scan(wrapped) == [("assign", 5, len(wrapped), True)]
    assert secret_scan.scan("see https://h.example/some/long/path/to-a_page/with/many-parts") == []


def test_page_text():
    page = ("<title>t</title><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use it</div><article><h1>Head</h1><p>One &amp; <b>two</b>"
            "<p>Short.<script>x='</p>'</script><div id=comments><p>me too</div></article><footer>(c)</footer>")
    assert extraction.main_text(page) == "Head\nOne & two\nShort."
    prose = "The cat and the dog are in the house and it is not for the birds that have come to see it. " * 3
    assert extraction.main_text(f"<div><a href=/>a link list of pages</a></div><div>{prose}</div><div>So it ends.</div>") == prose.strip() + "\nSo it ends."
    assert extraction.main_text(None) == extraction.main_text("") == ""


def test_pages_with_broken_tags_and_telling_classes():
    start = time.perf_counter()
    assert extraction.main_text("<article><p>Whole text.</p><a " + "\"\" ''" * 1000) == "Whole text."
    assert time.perf_counter() - start < 1
    assert extraction.main_text("<article><p title=\"open>It goes on.</p><p>To the end.</p></article>") == "It goes on.\nTo the end."
    prose = "The cat and the dog are in the house and it is not for the birds that have come to see it. " * 3
    for body in ("search-page has-sidebar", "page menu"):
        assert extraction.main_text(f"<body class='{body}'><article><p>{prose}</p></article></body>") == prose.strip()
    assert extraction.main_text("<article><p>See the <a class='related'>second essay</a> for more.</p></article>") == "See the second essay for more."


def test_licenses_by_digest(spark, nothing):
    mit = (licenses.TEXTS / "MIT.txt").read_text()
    rows = [(1, "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace(",", "")), (2, "Some text\nReleased under the MIT Licence"), (3, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.license, r.n_notices) for r in licenses.scan(df, licenses.known_licenses(spark)).collect()}
    assert found[1][0] == "MIT" and found[2] == (None, 1) and found[3] == (None, 0)
    assert licenses.scan(nothing, licenses.known_licenses(spark)).count() == 0


def test_sections_named_like_furniture():
    prose = "Others have looked at the same question and found that it is hard to answer. " * 4
    page = (f"<article><h2 id='search'>Search</h2><p>We look.</p><section id='related-work'><h2>Related work</h2><p>{prose}</p></section>"
            f"<section id='social-history'><p>{prose}</p><p>So it was.</p></section><div class='share'><a href=/>Share it</a></div>"
            f"<div class='related'>{'<p><a href=/>Another page that is linked here</a></p>' * 9}</div><div class='ad'>{prose}</div></article>")
    assert extraction.main_text(page).split("\n") == ["Search", "We look.", "Related work", prose.strip(), prose.strip(), "So it was."]


def test_pages_in_other_languages():
    polish = ["Kot i pies mieszkają razem w starym domu nad rzeką, gdzie latem kwitną jabłonie.", "Zimą rzeka zamarza, więc dzieci jeżdżą na łyżwach aż do zmroku i wracają głodne. " * 3]
    page = "<nav><a href=/>Start</a></nav><div><h1>Dom</h1>" + "".join(f"<p>{text}</p>" for text in polish) + "</div><footer>(c)</footer>"
    assert extraction.main_text(page).split("\n")[-2:] == [text.strip() for text in polish]


def test_full_license_texts(spark):
    text = lambda name: (licenses.TEXTS / f"{name}.txt").read_text()
    apache = text("Apache-2.0_full")
    cases = [
        ("MIT", "MIT License\n\nCopyright (c) 2020 Somebody\n\n" + text("MIT")),
        ("MIT", "The MIT License (MIT)\n\n" + text("MIT")),
        ("Apache-2.0", apache),
        ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 Somebody")),
        ("Apache-2.0", apache[:apache.index("   APPENDIX")]),
        ("GPL-3.0", text("GPL-3.0")), ("GPL-2.0", text("GPL-2.0")), ("LGPL-2.1", text("LGPL-2.1")), ("MPL-2.0", text("MPL-2.0")),
        ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, Somebody\nAll rights reserved.\n\n" + text("BSD-3-Clause").replace("the author nor", "Somebody nor")),
        ("BSD-2-Clause", text("BSD-2-Clause")), (None, "MIT License"),
    ]
    df = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r.license for r in licenses.scan(df, licenses.known_licenses(spark)).collect()}
    assert [found[i] for i in range(len(cases))] == [name for name, _ in cases]


def test_languages(spark, nothing):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the house and the garden with the tree", "en"), ("das Haus und der Garten mit dem Baum", "de")] * 5)]
    profiles = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "the tree and the house"), (2, "der Baum und das Haus"), (3, None), (4, "123 !")], "doc_id long, text string")
    assert [r.lang_pred for r in language.identify(asked, profiles).orderBy("doc_id").collect()] == ["en", "de", "und", "und"]
    assert language.learn(nothing.withColumn("lang", F.lit("en"))) == {}


def test_workers_get_long_texts_a_few_megabytes_at_a_time(spark):
    language.learn(spark.createDataFrame([("a", "en")], "text string, lang string"))
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"]) for batch in batches)
    texts = spark.range(0, 200, 1, 1).select(F.repeat(F.lit("a"), 100_000).alias("text"))
    found = [row[0] for row in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 20_000_000 and max(found) < 2 * session.BATCH_BYTES


def test_profiles_count_every_labelled_document(spark):
    # Random letters in place of texts.
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(list("abcdefghij "), 30)) for _ in range(1300)]
    rows = [(i, text, "xx") for i, text in enumerate(texts)] + [(9999, "zz zz", None)]
    total = {}
    for text in texts:
        for gram, n in zip(*(found.tolist() for found in language.ngrams(text))):
            total[gram] = total.get(gram, 0) + n
    best = sorted(total, key=lambda gram: (-total[gram], gram))[:language.PROFILE_SIZE]
    assert language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string")) == {"xx": best}


def test_overlapping_sources_meet_their_quotas(spark):
    flow = mixing.route({("a",): 10, ("a", "b"): 10, ("b",): 2}, {"a": 10, "b": 12}, 2)
    assert flow["a", "b"]["b"] == 10 and flow["a",]["a"] == 10 and flow["b",]["b"] == 2
    sized = spark.range(6000).select(F.col("id").alias("doc_id"), (F.col("id") % 17).alias("size"), F.when(F.col("id") % 3 > 0, "a").alias("source"))
    plan = lambda: mixing.plan(sized, F.array("source"), lambda s: {k: 1.3 * v for k, v in s.items()}, 2, seed=5)
    taken = plan().take(sized, F.array("source"))
    for r in taken.groupBy("source").agg(F.sum("size").alias("all"), F.sum(F.expr("size * copies")).alias("taken"), F.max("copies").alias("most")).collect():
        assert abs(r.taken - 1.3 * r["all"]) < 20 and r.most == 2
    assert taken.exceptAll(plan().take(sized, F.array("source"))).count() == 0


def test_packing_holds_every_id_once(docs, texts, nothing):
    from tokenizers import Tokenizer

    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    tokenizer = Tokenizer.from_str(definition)
    pieces = packing.pack(docs, definition, end_id=1, window=256).toPandas()
    for doc_id, rows in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(rows["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
    sizes = pieces.groupby("sequence_id")["length"].sum()
    assert (sizes == 256).sum() >= len(sizes) - 1 and set(pieces["doc_id"]) == set(texts)
    assert packing.pack(nothing, definition, end_id=1).count() == 0


def test_words_are_tokenized_in_pieces():
    # Made-up texts with contractions, accents, special tokens and odd white space.
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    words = packing.WordTokenizer(definition)
    texts = ["", " ", "Don't, DON'T", "a<|endoftext|>b <|ENDOFTEXT|>", "Été, ÉTÉ! 3×4÷5", "x1y22 \t z\r\n\nA\u030a \u0130 \u6f22\u5b57", "'", "(one)two--three"]
    expected = [found.ids for found in words.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode([text.encode() for text in texts])] == expected
    words.known.clear()
    words.encode([b"Tree, tree. (TREE) tree"])
    assert set(words.known) - {""} == {"tree", ",", ".", "(", ")"}


def test_topics_of_a_table_count_every_document(spark):
    # Random numbers in place of token ids; more documents than one task or batch holds.
    rng = np.random.default_rng(4)
    texts = [rng.integers(0, 900, 40).astype("<u2") for _ in range(3000)]
    table = spark.createDataFrame([(text.tobytes(),) for text in texts], "ids binary").repartition(7)
    learnt = topics.Topics(texts[:64], 900, lambda measure: packing.total(table, "<u2", measure), 3000)
    held = np.bincount(np.concatenate([np.unique(text) for text in texts]), minlength=900)
    assert np.allclose(learnt.weights, np.log(3001 / (held + 1)))
    assert np.array_equal(learnt.centres, topics.Topics(texts, 900).centres)


def test_shards_of_bounded_size_follow_content():
    assert packing.deal({5: 4, 1: 3, 2: 3, 9: 25, 11: 2}, 10) == [(1, 0, 1), (2, 0, 1), (5, 0, 1), (9, 1, 3), (11, 4, 1)]
    rng = np.random.default_rng(1)
    # Four subjects with 200 words each, and 50 words that all documents use.
    subject = rng.integers(0, 4, 800)
    texts = [np.concatenate([rng.integers(0, 50, 60), 50 + 200 * s + rng.integers(0, 200, 60)]) for s in subject]
    learnt = topics.Topics([np.unique(text) for text in texts[:400]], 1000)
    cells = learnt.cells(texts) // topics.MARKS
    assert all(np.bincount(subject[cells == c]).max() > 0.9 * (cells == c).sum() for c in np.unique(cells))
    copies = learnt.cells([texts[0], texts[1], texts[0]])
    assert copies[0] == copies[2] and len(topics.Topics([], 10).cells([np.array([1])])) == 1
    # All terms of the seed count, so the scores are those of a plain BM25 sum.
    index, docs = packing.Index(texts[:80]), texts[:80]
    mean = sum(map(len, docs)) / len(docs)
    for other in range(80):
        score = 0.0
        for term in set(docs[3].tolist()):
            held, count = sum(term in doc for doc in docs), int((docs[other] == term).sum())
            score += max(0.0, math.log((80 - held + 0.5) / (held + 0.5))) * count * 2.2 / (count + 1.2 * (0.25 + 0.75 * len(docs[other]) / mean))
        assert math.isclose(index.scores(3)[other], score, abs_tol=1e-9)
