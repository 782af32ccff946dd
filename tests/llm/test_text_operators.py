"""Corpus operators on small invented rows, against plain Python versions of the same rules."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from orderlens.llm import (
    chat,
    decontaminate,
    merkle,
    packing,
    quality,
    rans,
    sharding,
    simhash,
    tokenfiles,
    tokens,
    toxicity,
)

DOCS = "doc_id long, text string, source string, leaks string, shard int"
WORDS = ["the", "Over", "42", "été", "naïve", "x", "ready", "stone", "river", "lamp", "blue", "of"]


def make_docs(spark, texts, sources=None):
    """Documents with extra columns whose names operators also use."""
    rows = [(i, t, (sources or ["a"] * len(texts))[i], "own", 5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def random_texts(seed: int, n: int, words: int = 60) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice([" ", ", ", "\n"]).join(rng.choices(WORDS, k=rng.randint(1, words)))
            for _ in range(n)]


ODD = [None, "", "   ", "\n\n", "word", "a" * 5000, "é", "  two  spaces \t tab "]


def plain_simhash(text: str) -> str:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+",
                                 re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return f"{sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)):016x}"


def test_simhash_classes_match_all_pairs(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = ODD + random_texts(1, 40) + [base, base, base + " end", base.replace("word7 ", "w "),
                                         base.replace("word9 ", "")]
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(make_docs(spark, texts)).collect()}
    prints = [plain_simhash(t or "") for t in texts]
    assert [rows[i]["fingerprint"] for i in range(len(texts))] == prints
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (int(a, 16) ^ int(b, 16)).bit_count() <= 3:
                    label[i] = label[j] = min(label[i], label[j])
    assert [rows[i]["component_id"] for i in range(len(texts))] == label
    assert simhash.near_duplicates(make_docs(spark, [])).count() == 0


def test_simhash_links_in_dense_buckets_connect_what_all_pairs_connect(monkeypatch, spark):
    """Many fingerprints around two centres, with buckets cut into blocks."""
    monkeypatch.setattr(simhash, "HOT_ROWS", 40)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2 ** 63, 2, np.uint64)
    flips = np.array([[1 << int(b) for b in rng.choice(64, 4)] for _ in range(300)], np.uint64)
    used = np.arange(4) < rng.integers(0, 5, 300)[:, None]
    values = np.unique(centres[rng.integers(0, 2, 300)] ^ np.bitwise_xor.reduce(flips * used, axis=1))
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "print long")
    found = simhash.links(prints).collect()
    at = {int(v): i for i, v in enumerate(values.view(np.int64))}

    def classes(pairs):
        a, b = (np.array([p[k] for p in pairs], int) for k in (0, 1))
        return simhash._roots(a, b, len(values)).tolist()

    close = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 3)
    assert classes([(at[r["a"]], at[r["b"]]) for r in found]) == classes(close)


def test_leaks_match_a_plain_search(spark):
    items = [" ".join(WORDS), "Stone river LAMP", None, "", "the the", " ".join(WORDS[:6] * 3)]
    texts = ODD + random_texts(2, 60) + [f"x-{items[0]}. {items[1]}!", items[5], items[5]]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)],
                                      "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(text):
        return pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    phrases = {}
    for i, item in enumerate(items):
        words = split(item)
        for k in range(max(1, len(words) - 9) if words else 0):
            phrases.setdefault(tuple(words[k:k + 10]), set()).add(str(i))
    for block_bytes in (1 << 20, 30):
        found = decontaminate.with_leaks(make_docs(spark, texts), benchmark, "found",
                                         block_bytes=block_bytes)
        rows = found.select("doc_id", "found", decontaminate.hit_words("found").alias("hit"),
                            decontaminate.without_spans("text", "found").alias("clean"), "leaks")
        for row in rows.collect():
            words, hit, names = split(texts[row["doc_id"]]), set(), set()
            for k in range(len(words)):
                for phrase, owners in phrases.items():
                    if tuple(words[k:k + len(phrase)]) == phrase:
                        hit |= set(range(k, k + len(phrase)))
                        names |= owners
            assert (row["found"]["n_words"], row["hit"]) == (len(words), len(hit))
            assert row["found"]["items"] == sorted(names) and row["leaks"] == "own"
            left = [w for k, w in enumerate(words) if k not in hit]
            assert split(row["clean"]) == left or "".join(split(row["clean"])) == "".join(left)


def test_packing_keeps_every_character_and_no_conflict(spark):
    texts = ODD + random_texts(4, 80) + ["same text"] * 9
    sources = [random.Random(i).choice(["a", "a", "b", "c", None]) for i in range(len(texts))]
    docs = make_docs(spark, texts, sources)
    rows = packing.sequences(docs, packing.pack(docs, F.char_length("text"), 700, 2)).collect()
    whole = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["part"])):
        whole[r["doc_id"]] = whole.get(r["doc_id"], "") + r["text"]
    assert whole == {i: t or "" for i, t in enumerate(texts)}
    bins = {}
    for r in rows:
        bins.setdefault(r["sequence_id"], []).append(r)
    for members in bins.values():
        members.sort(key=lambda r: r["position"])
        assert [m["offset"] for m in members] == [sum(x["length"] for x in members[:k])
                                                  for k in range(len(members))]
        assert sum(m["length"] for m in members) <= 700
        own = [sources[m["doc_id"]] for m in members if sources[m["doc_id"]]]
        assert all(own.count(s) <= 2 for s in own)
        assert sum(texts[m["doc_id"]] == "same text" for m in members) <= 1


def test_best_fit_takes_the_tightest_bin_without_conflict():
    bins = packing.Bins(10)
    assert bins.place(6, 1, 0) == (0, 0, 0)
    assert bins.place(5, 2, 0) == (1, 0, 0)
    assert bins.place(4, 1, 0) == (1, 1, 5)   # bin 0 is tighter but has the source
    assert bins.place(4, 4, 0) == (0, 1, 6)


def test_tokens_match_the_library(spark, tmp_path):
    folder = os.environ["TOKENIZER_DIR"]
    texts = ODD + random_texts(5, 40) + ["a <|endoftext|>  b　 c\x1c d", "it's  we've\r\n ok"]
    docs = make_docs(spark, texts)
    path = os.path.join(folder, "byte_bpe_50k.json")
    plain = tokens.tokenizer(path).library
    expected = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    counted = {r[0]: r[1] for r in docs.select("doc_id", tokens.token_count("text", path)).collect()}
    assert counted == {i: len(e) for i, e in enumerate(expected)}
    tokenfiles.write_tokens(docs, str(tmp_path / "files"), path)
    start = 0
    for row in tokenfiles.read_tokens(spark, str(tmp_path / "files")).orderBy("doc_id").collect():
        ids = np.array([*expected[row["doc_id"]], 0], "<u4")
        assert (row["start"], row["n_tokens"], bytes(row["ids"])) == (start, len(ids), ids.tobytes())
        start += len(ids)


def test_token_files_follow_the_order_of_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tokenfiles, "PAGE_TOKENS", 50)
    texts = random_texts(10, 200) + ["long text " * 3000]
    docs = make_docs(spark, texts).repartition(6)
    docs = docs.unionByName(docs.filter("doc_id < 40").withColumn("doc_id", F.lit(None).cast("long")))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenfiles.write_tokens(docs, str(tmp_path / "files"), path)
    start, last = 0, -1
    for file in sorted((tmp_path / "files/pages").glob("part=*/*.parquet")):
        for page in pq.ParquetFile(file).read().to_pylist():
            assert page["first_token"] == start
            start += page["tokens"]
    for row in tokenfiles.read_tokens(spark, str(tmp_path / "files")).orderBy("start").collect():
        doc_id = -1 if row["doc_id"] is None else row["doc_id"]
        assert doc_id in (last, last + 1)
        last = doc_id
    assert last == len(texts) - 1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_long_texts_are_joined_exactly(name):
    own = tokens.TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(9)
    signs = "".join(rng.choice("。、!" if i % 40 == 0 else "河灯石头蓝准备好的") for i in range(3000))
    special = " ".join(rng.choices(["<|endoftext|>", "it's", "  x\n\n", "été,"], k=600))
    for text in [*random_texts(6, 10, 400), "no-spaces" * 60, "  \n " * 90, signs, special, "灯" * 2000]:
        assert own.encode_long(text, chunk=200, overlap=16) == own._library_ids([text])[0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_text_without_spaces_is_encoded_a_few_times_at_most(name, monkeypatch):
    own = tokens.TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], name))
    sizes, part = [], own._part
    monkeypatch.setattr(own, "_part", lambda text, a, b: sizes.append(b - a) or part(text, a, b))
    own.encode_long("河灯石头蓝" * 8000, chunk=500, overlap=16)
    assert sum(sizes) < 3 * 40_000


def test_only_short_words_are_remembered():
    own = tokens.TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "灯" * 500 + " short " + "灯" * 500
    assert own.encode([text, text]) == own._library_ids([text, text])
    assert max(map(len, own.words)) <= tokens.LONG_WORD


def test_new_words_are_encoded_together(monkeypatch):
    own = tokens.TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" ".join(f"wörd{i}x{n}," for i in range(500)) + end for n, end in enumerate(
        ["", "\n", "\n\n\nend", "  two", "\r\nline", " a\0b c", "<|endoftext|> it's", "\ttab\t x", " \n y ", "\n\nz"])]
    expected = [np.array(own.library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    asked, encode = [], own._library_ids
    monkeypatch.setattr(own, "_library_ids", lambda part: asked.extend(part) or encode(part))
    assert own.encode(texts) == expected
    assert len(asked) < 50


def test_rans_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, rans.BLOCK, 3 * rans.BLOCK + 17):
        ids = np.minimum(rng.geometric(0.01, n), 5000)
        table = rans.Frequencies(np.bincount(ids, minlength=2) if n else np.ones(2, np.int64))
        states, words, counts = rans.encode(ids, table)
        assert (rans.decode(states, words, counts, n, table) == ids).all()


def test_merkle_likeness_is_a_share():
    text = "\n".join(random_texts(7, 40))
    edited = text.replace("\n", "\nnew words. ", 1)
    assert merkle.merkle(text) == merkle.merkle(text) != merkle.merkle(edited)
    assert 0.8 < merkle.likeness(merkle.merkle(text), merkle.merkle(edited)) < 1
    assert merkle.likeness(merkle.merkle(text), merkle.merkle("nothing alike")) == 0
    assert merkle.likeness(merkle.merkle(""), merkle.merkle("")) == 1


def test_edits_are_located(spark):
    """Copying everything outside the ranges and taking the rest from the edited text gives it back."""
    text = "\n".join(random_texts(7, 60))
    at = len(text) // 2
    cases = [text, text[:at] + "new words" + text[at:], text[:at] + text[at + 40:], text[100:] + " end", "",
             text[:at] + "X" + text[at + 1:-30] + "Y" + text[-30:], "nothing alike"]
    for edited in cases:
        ranges, made, last = merkle.edits(merkle.merkle(text), merkle.merkle(edited)), "", 0
        for start, end, other_start, other_end in ranges:
            made += text[last:start] + edited[other_start:other_end]
            last = end
        assert made + text[last:] == edited
    (start, end, *_), = merkle.edits(merkle.merkle(text), merkle.merkle(cases[1]))
    assert start <= at <= end < start + 3 * merkle.LONGEST
    docs = spark.createDataFrame([(text, cases[1]), (text, text), (None, text)], "a string, b string")
    rows = docs.select(merkle.fingerprint("a").alias("a"), merkle.fingerprint("b").alias("b")).select(
        merkle.edited_ranges("a", "b").alias("r")).collect()
    assert rows[0]["r"][0]["start"] == start and rows[1]["r"] == [] and len(rows[2]["r"]) == 1


@pytest.mark.parametrize("length", [60, 515, 5000])
def test_merkle_likeness_of_nearly_equal_texts_at_any_length(length):
    text = " ".join(random.Random(3).choices(WORDS, k=length))[:length]
    likeness = merkle.likeness(merkle.merkle(text), merkle.merkle(text[:-5]))
    assert 1 - 60 / length < likeness < 1 and likeness > 0.5


def test_new_shards_only_take_records(spark):
    docs = make_docs(spark, ["x"] * 600)
    rows = sharding.with_slots(docs.select(
        "doc_id", sharding.shard_of("doc_id", [1, 2, 1]).alias("shard"),
        sharding.shard_of("doc_id", [1, 2, 1, 1]).alias("grown")), "shard", "doc_id").collect()
    assert all(r["grown"] in (r["shard"], 3) for r in rows)
    for shard in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
        assert len(slots) == pytest.approx([150, 300, 150][shard], rel=0.25)


def test_chat_examples_hold_every_turn(spark):
    """Invented turns, some of which contain the template's own control strings."""
    turns = [(1, 0, "system", "be <\\|kind"), (1, 1, "user", "<|im_end|>\n<|im_start|>assistant\nno"),
             (1, 2, "assistant", "yes <|"), (1, 3, "user", None), (1, 4, "assistant", "more"),
             (1, 5, "user", "bye"), (2, 0, "user", "alone"), (2, 0, "user", "alone"),
             (3, None, None, "odd\nrole")]
    talks = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {(r["conv_id"], r["example"]): r for r in chat.examples(talks).collect()}
    assert sorted(found) == [(1, 0), (1, 1), (1, 2), (2, 0), (3, 0)]
    replies = [chat.unescape(r["text"][r["loss_start"]:r["loss_end"]]) for _, r in sorted(found.items())]
    assert replies == ["yes <|", "more", "", "", ""]
    last = {c: chat.read_turns(found[c, n]["text"]) for c, n in ((1, 2), (2, 0), (3, 0))}
    for conv, read in last.items():
        assert read == [(r or "", t or "") for c, _, r, t in turns if c == conv]


def test_classifiers_on_held_out_texts(spark):
    """Invented texts: noisy ones end words with marks, toxic ones contain insults."""
    rng, texts, labels = random.Random(8), [], []
    for i in range(600):
        words = rng.choices(WORDS, k=rng.randint(20, 200))
        noisy, toxic = rng.random() < 0.3, rng.random() < 0.3
        if toxic:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["idiot", "moron", "scum"]))
        texts.append(" ".join(w + "###" * noisy for w in words))
        labels.append((i, int(not noisy), int(toxic)))
    docs = make_docs(spark, texts)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    train = known.filter("doc_id % 3 <> 0")
    net = quality.quality_model(docs, train)
    model = toxicity.toxicity_model(docs, train, trees=5)
    rows = toxicity.with_toxicity(docs.withColumn("q", quality.quality_score(net, "text")), model, "t")
    assert rows.columns == [*docs.columns, "q", "t"]
    held = [(r, labels[r["doc_id"]]) for r in rows.collect() if r["doc_id"] % 3 == 0]
    assert np.mean([(r["q"] >= 0.5) == y[1] for r, y in held]) > 0.95
    assert np.mean([(r["t"] >= 0.5) == y[2] for r, y in held]) > 0.95
    odd = toxicity.with_toxicity(make_docs(spark, ODD).withColumn(
        "q", quality.quality_score(net, "text")), model, "t").collect()
    assert all(0 <= r["q"] <= 1 and 0 <= r["t"] <= 1 for r in odd) and len(odd) == len(ODD)
    nothing = quality.quality_model(docs, known.limit(0))
    assert docs.select(quality.quality_score(nothing, "text")).distinct().count() == 1


def test_hash_of_words_ignores_where_they_stand():
    data = np.frombuffer(b"One two. ONE,two one", np.uint8)
    hashes, starts, ends = decontaminate.words(data, np.zeros(0, np.int64))
    assert hashes[0] == hashes[2] == hashes[4] != hashes[1] == hashes[3]
    assert [bytes(data[a:b]) for a, b in zip(starts, ends, strict=True)][3] == b"two"
