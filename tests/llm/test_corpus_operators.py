"""Corpus operators against brute force, exact round trips and held-out labels, on small texts made for the tests."""

from __future__ import annotations

import collections
import glob
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logtally.llm import contamination, jobs, packing, quality, repeats, tokens, toxicity, transcripts, url_rules, warc
from logtally.plans import workspace

NAMES = "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper kapok larch maple nutmeg oak pine".split()


def text_of(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(f"{pick.choice(NAMES)}{pick.randint(0, 99)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = text_of(1, 300)
    near = base.split()
    near[150] = "changed"
    shared = text_of(2, 90)
    odd = [None, "", " \n\t ", "one", "One", "two words", "   x", "a  b\n\n c <|endoftext|> d"]
    return [base, base, " ".join(near), text_of(3, 40) + " " + shared, shared + "\n" + text_of(4, 60), text_of(5, 4000), "ab " * 400, *odd]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i if i != 8 else None, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("sorted_runs", [repeats.SORTED_RUNS, 1])
def test_repeats_match_brute_force(documents, texts, sorted_runs, monkeypatch):
    monkeypatch.setattr(repeats, "SORTED_RUNS", sorted_runs)
    raw = [(t or "").encode() for t in texts]
    starts = collections.Counter(t[i : i + 400] for t in raw for i in range(len(t) - 399))
    got = {r["doc_id"]: r for r in repeats.remove_repeats(documents).collect()}
    for i, text in enumerate(raw):
        gone = bytearray(len(text))
        for k in range(len(text) - 399):
            if starts[text[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        spans = len(re.findall(b"\1+", bytes(gone)))
        kept = hashlib.sha256(bytes(c for c, g in zip(text, gone, strict=True) if not g)).hexdigest()
        row = got[i if i != 8 else None]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], row["kept_sha256"], row["row"]) == (len(text), sum(gone), spans, kept, "clash")


def test_pipeline_removes_repeated_passages_of_over_50_words(spark):
    # Made-up passages of short words, far below 400 bytes; the one of 50 words may stay.
    passage, allowed = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 51), ("b", 50)))
    long_word = "x1y2z3" * 80
    texts = [f"{text_of(20, 60)} {passage} end {allowed} one", f"{passage.replace(' ', '  ')}\n{text_of(21, 60)} {allowed} two", f" {passage} ", f"p {long_word}\tq", f"r\n{long_word} s", None]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r["doc_id"]: r for r in corpus_pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert {i: words_of(r["text"]) for i, r in got.items()} == {
        0: words_of(f"{text_of(20, 60)} end {allowed} one"), 1: words_of(f"{text_of(21, 60)} {allowed} two"), 3: ["p", "q"], 4: ["r", "s"],
    }
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())


def test_repeated_passages_below_400_bytes_leave_the_passage_free_text_only(spark, tmp_path):
    # Made-up passages of short words, far below 400 bytes; the one of 50 words may stay.
    passage, allowed = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 51), ("b", 50)))
    copied = text_of(22, 80)
    texts = [f"{text_of(20, 60)} {passage} end {allowed} one", f"{text_of(21, 60)}\n{passage}\n{allowed} two", f"x {copied} y", f"z {copied} w", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in jobs.repeated_passages(spark, str(tmp_path)).collect()}
    assert [words_of(got[i]["text_without_passages"]) for i in range(4)] == [words_of(f"{text_of(20, 60)} end {allowed} one"), words_of(f"{text_of(21, 60)} {allowed} two"), ["xy"], ["zw"]]
    assert [got[i]["text"] for i in (0, 1)] == texts[:2] and got[4]["text_without_passages"] is None
    assert [(got[i]["n_removed"], got[i]["n_spans"]) for i in range(5)] == [(0, 0)] * 2 + [(len(copied) + 2, 1)] * 2 + [(0, 0)]
    for r in got.values():
        assert r["kept_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()


def test_tokens_and_packing_match_whole_text_encoding(documents, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    words, pieces = (os.path.join(folder, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    library = Tokenizer.from_file(words)
    counted = {r["doc_id"]: r["n_tokens"] for r in tokens.token_counts(documents, words).collect()}
    assert counted == {i if i != 8 else None: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    library, rows = Tokenizer.from_file(pieces), packing.pack_documents(documents, pieces).collect()
    placed, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        placed[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 2], 0
        for r in sorted(placed[i if i != 8 else None], key=lambda r: r["piece"]):
            part = ids[at : at + r["length"]]
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))
            at += r["length"]
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024


def test_words_are_encoded_as_in_their_text():
    from tokenizers import Tokenizer

    pick = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "B", "é", "é", " ", "　", " ", "<|endoftext|>", "<", "1", "'s", "語", "\U0001f600", "\x1c", "\x85", "́", "\r\n"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        library, own = Tokenizer.from_file(path), tokens.WordEncoder(path)
        texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(4000)]
        ids, offsets = own.ids(pa.array(texts))
        for i, text in enumerate(texts):
            assert ids[offsets[i] : offsets[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing_uses_as_few_sequences_as_placing_each_piece():
    pick = random.Random(1)
    for _ in range(200):
        capacity = pick.choice([1, 5, 10, 37, 64])
        lengths = [pick.randint(1, capacity) for _ in range(pick.randint(0, 80))]
        bins: list[int] = []
        for x in sorted(lengths, reverse=True):
            fitting = [i for i, room in enumerate(bins) if room >= x]
            if fitting:
                bins[min(fitting, key=bins.__getitem__)] -= x
            else:
                bins.append(capacity - x)
        counts = collections.Counter(lengths)
        plan = sorted(packing.best_fit_decreasing(counts, capacity), key=lambda p: (p.length, p.first_rank))
        used = set()
        for length, count in counts.items():
            for rank in range(count):
                placement = [p for p in plan if p.length == length and p.first_rank <= rank][-1]
                used.add(placement.first_sequence + (rank - placement.first_rank) // placement.per_sequence)
        assert len(used) == len(bins)


def test_archives_round_trip(spark, scratch):
    # Made-up pages; one payload imitates a record's header.
    big, trap = "<p>" + "x" * 1200, "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n" + "é" * 600
    rows = [(1, "http://a/1\r\nX: y", big), (5, "http://a/5", big), (3, None, big), (4, "http://a", trap), (6, "u", "small"), (7, "u", "small"), (8, "u", None)]
    path = os.path.join(scratch, "archive")
    archive = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r["page_id"]: r for r in warc.read_archives(spark, path, archive).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items() if r["refers_to"]} == {1: ("revisit", 5), 3: ("revisit", 5)}
    assert {i: r["payload"] for i, r in got.items() if r["record_type"] == "response"} == {5: big, 4: trap, 6: "small", 7: "small", 8: ""}


def test_url_rules(spark):
    rules = [url_rules.ListedRule("net", "/", "block"), url_rules.ListedRule("example.net", "/en/", "allow")]
    urls = ["https://A.Example.NET/en/1?q=/x", "http://example.net/de", "http://notexample.org/en/", "http://x.net", None, "no scheme", "http://bad.org/win/9", "http://bad.org/other/9"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([("http://bad.org/win/1", True), ("http://bad.org/a/1", False), ("http://ok.org/win/2", False)] * 9, "url string, bad boolean")
    got = sorted(map(tuple, url_rules.judge_urls(pages, rules, url_rules.mine_token_rules(labelled)).drop("confidence").collect()))
    assert [r[1:] for r in got] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de", "net/", "block"), ("notexample.org", "/en/", None, "allow"),
        ("x.net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("bad.org", "/win/9", None, "block"), ("bad.org", "/other/9", None, "allow"),
    ]


def test_quality_measures(documents, texts):
    for r in quality.text_measures(documents).collect():
        text = texts[8 if r["doc_id"] is None else r["doc_id"]] or ""
        words, lines = words_of(text), [x for x in text.split("\n") if words_of(x)]
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected


def test_quality_tells_senseless_order_and_unknown_beginnings(spark):
    # Made-up texts: sense is that each word has four possible successors; junk has the same words, or the same endings, at random.
    pick, rows = random.Random(8), []
    for i in range(900):
        at, words = pick.randrange(40), []
        for _ in range(80):
            at = (7 * at + pick.randrange(4)) % 40 if i < 200 else pick.randrange(40)
            words.append(f"{'zq' if i >= 800 else 'wo'}{at}ing")
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    judged = quality.judge_quality(quality.text_measures(docs), docs.where("doc_id < 100")).where("not base_failed").collect()
    assert {r["doc_id"] for r in judged} >= set(range(200, 900)) and len(judged) > 800
    assert all(r["kept"] == (r["doc_id"] < 200) for r in judged)


def test_quality_stores_no_copy_of_the_documents_and_splits_them_once(spark, documents):
    stored = lambda: set(glob.glob(f"{workspace.shared_dir(spark)}/logtally/*"))
    before = stored()
    kept = quality.judge_quality(quality.text_measures(documents), documents.select("doc_id")).where("kept")
    assert 0 < kept.count() < documents.count()
    assert stored() == before
    scoring = kept.select("doc_id", "text")._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum(line.count(r"split(coalesce(text") for line in scoring if not line.lstrip().startswith(":")) == 1


def test_benchmark_leaks(spark, documents):
    items = [(1, text_of(9, 30) + ". " + text_of(10, 8) + "."), (2, text_of(11, 40)), (3, None), (4, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaked = spark.createDataFrame([(100, text_of(12, 500) + " " + items[0][1].upper() + " " + text_of(13, 30), "x"), (101, items[1][1][:150], "x")], documents.schema)
    found = contamination.benchmark_leaks(documents.unionByName(leaked), benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["overlap"]) for r in found] == [(100, 1, 1.0)]
    assert contamination.without_leaks(documents.unionByName(leaked), benchmark).count() == documents.count() + 1


def test_roles_of_long_transcripts_are_those_of_decoding_them_whole(spark, monkeypatch):
    # Made-up transcripts: answers far longer than a block, and one short transcript.
    monkeypatch.setattr(transcripts, "BLOCK", 40)
    turns = [("user", 3), ("assistant", 250), ("user", 70), ("assistant", 130), ("user", 1)]
    rows = []
    for transcript, parts in ((None, turns), (1, turns[::-1]), (2, turns[:1])):
        spoken = [(role, k == 0) for role, n in parts for k in range(n)]
        rows += [(transcript, i, f"{role}: hello" if begins else "so it goes", role, begins) for i, (role, begins) in enumerate(spoken)]
    lines = spark.createDataFrame(rows, "transcript long, line long, text string, role string, begins boolean")
    found = transcripts.recover_roles(lines.drop("role", "begins"), transcripts.fit_roles(lines)).collect()
    assert {(r["transcript"], r["line"]): (r["role"], r["begins"]) for r in found} == {r[:2]: r[3:] for r in rows} and len(found) == len(rows)


def test_borders_of_blocks_lie_on_the_most_likely_path():
    pick = np.random.default_rng(4)
    model = transcripts.RoleModel(*(np.log(pick.dirichlet(np.ones(n), size)) for n, size in ((6, None), (6, 6), (20, 6))))
    for size in (1, 7, 50):
        features = pick.integers(0, 20, 333)
        blocks = [features[i : i + size] for i in range(0, 333, size)]
        ends = transcripts.border_states(np.stack([transcripts.block_scores(model, x, i == 0) for i, x in enumerate(blocks)]))
        parts = [transcripts.viterbi(model, x, ends[i - 1] if i else None, ends[i]) for i, x in enumerate(blocks)]
        assert np.concatenate(parts).tolist() == transcripts.viterbi(model, features).tolist()


def test_toxicity_finds_what_only_a_pair_tells(spark):
    # Made-up labels: a text is toxic only if it holds both of two words.
    pick, rows = random.Random(5), []
    for i in range(1600):
        words = [*text_of(100 + i, 30).split(), *(w for w in ("grumble", "outsider") if pick.random() < 0.5)]
        rows.append((i, " ".join(words), int({"grumble", "outsider"} <= set(words))))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_on_documents(table, table.where("doc_id < 1200"))
    scored = toxicity.toxicity_scores(table, model).join(table, "doc_id").where("doc_id >= 1200")
    assert scored.where(F.col("toxic") == (F.col("score") >= 0.5).cast("int")).count() > 0.9 * 400
