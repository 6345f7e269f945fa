"""The corpus operations against brute force, round trips and held-out labels, on small texts made up here.

The rows hold nulls, empty and blank texts, copies, near copies, a shared passage and extra
columns whose names clash with those that the operations use inside.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from exposure_engine.llm import bpe, exact_copies, fingerprints, huffman, mixing, near_copies, passages, quality, sharding, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, node string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def _texts() -> list:
    r = random.Random(4)
    words = ["".join(r.choice("abcdeé") for _ in range(r.randrange(1, 7))) for _ in range(300)]
    passage = " ".join(r.choice(words) for _ in range(60))
    texts = [None, "", " \n ", "one", "One", "two words", " ".join(words * 20)]
    for i in range(40):
        text = " ".join(r.choice(words) for _ in range(r.randrange(1, 200)))
        texts.append(f"{text} {passage} end" if i % 4 == 0 else text)
        if i % 5 == 0:
            cut = texts[-1].split(" ")
            texts += [texts[-1].upper(), " ".join([*cut[:-2], "changed"])]
    return texts


TEXTS = dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "x", "y", "z") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs):
    first, cut = {}, {i: WORD.findall(t or "") for i, t in TEXTS.items()}
    for i, w in cut.items():
        for at in range(len(w) - 12):
            first.setdefault(tuple(w[at : at + 13]), i)
    for r in passages.repeated_spans(docs).collect():
        w = cut[r["doc_id"]]
        gone = {j for at in range(len(w) - 12) if first[tuple(w[at : at + 13])] < r["doc_id"] for j in range(at, at + 13)}
        assert (r["n_words"], r["n_removed"]) == (len(w), len(gone))
        assert r["kept_text"] == " ".join(x for j, x in enumerate(w) if j not in gone)
        for s in r["spans"]:  # a span's source holds the same words
            assert w[s["start"] : s["start"] + s["words"]] == cut[s["source"]][s["source_start"] : s["source_start"] + s["words"]]


def test_near_copies(docs):
    sets = {}
    for i, t in TEXTS.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[a : a + 5]) for a in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copy_groups(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_near_copies_of_few_words(spark):
    texts = [" ".join(f"{n}x{i}w{j}" for j in range(n + more)) for n in range(5, 14) for i in range(5) for more in (0, 1)]
    got = {r["doc_id"]: r["component_id"] for r in near_copies.near_copy_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i in range(0, len(texts), 2):
        n = len(texts[i].split()) - 4  # shingles, all of which the next text has besides one more
        assert (got[i], got[i + 1]) == (i, i if 4 * n >= 3 * (n + 1) else i + 1)


def test_near_copies_with_repeated_and_missing_keys(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(1, a), (2, a + " end"), (2, b), (3, c), (3, d), (4, d + " end"), (None, c + " end"), (None, "on its own"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_copies.near_copy_groups(docs).collect())
    assert got == Counter([(1, 36, 1), (2, 37, 1), (2, 36, 2), (3, 36, 3), (3, 36, 3), (4, 37, 3), (None, 37, 3), (None, 1, None), (None, 0, None)])
    kept = near_copies.drop_near_copies(docs).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (2, b), (3, c), (3, d), (None, "on its own"), (None, None)])


def test_exact_copies(docs):
    groups = {}
    for i, t in TEXTS.items():
        groups.setdefault((t or "").encode().lower(), []).append(i)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_copies.copy_groups(docs).collect()}
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {max(g) for g in groups.values()}


def test_token_ids_and_files(spark, docs, tmp_path):
    library, at = Tokenizer.from_file(BPE), 0
    own = {r["doc_id"]: r for r in bpe.encoding_digests(docs, BPE).collect()}
    lengths = huffman.corpus_files(docs, BPE, 2, str(tmp_path / "files"))
    filed = {r["doc_id"]: tuple(r)[1:] for r in huffman.document_checksums(spark.read.parquet(str(tmp_path / "files")), lengths).collect()}
    for i, t in TEXTS.items():
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert own[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert own[i]["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
        assert filed[i] == (at, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4").tobytes()))
        at += len(ids) + 1


def test_texts_are_tokenized_where_they_are_read(spark, docs):
    encoded = huffman.tokenized(docs, BPE, 2, 50257).select("key", "ids")
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "rangepartitioning" not in plan
    library = Tokenizer.from_file(BPE)
    assert {r["key"]: np.frombuffer(r["ids"], "<u2").tolist() for r in encoded.collect()} == {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in TEXTS.items()}


def test_small_batches_are_encoded_together():
    batches = [pa.record_batch([[i], ["x" * n]], ["key", "text"]) for i, n in enumerate([3, 4, 0, 50, 1])]
    got = [b.column(0).to_pylist() for b in bpe.gathered(iter(batches), 1, 40)]
    assert [k for keys in got for k in keys] == [0, 1, 2, 3, 4] and len(got) < 5


def test_pieces_have_the_ids_of_whole_texts():
    # made-up mixtures of white space, marks, scripts and pieces of a special token
    r, bits = random.Random(5), [" ", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "a", "Thing", ",", "'s", "12", "é", "\u0301", "漢字", "<|endoftext|>", "<|endo", "\x00", "\x85", "Ġ"]
    texts = ["", *("".join(r.choices(bits, k=r.randrange(12))) for _ in range(3000))]
    with open(BPE, encoding="utf-8") as f:
        codec = bpe.BytePairCodec(f.read(), pieces=100, words=100)
    library = Tokenizer.from_file(BPE)
    assert [np.frombuffer(i, "<u4").tolist() for i in codec.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_code_lengths_are_limited_and_full():
    counts = np.array([0, *(1 << i for i in range(30)), 0])
    lengths = huffman.code_lengths(counts)
    assert lengths.max() == huffman.LONGEST and lengths[0] == lengths[-1] == 0
    assert sum(2.0 ** -int(n) for n in lengths if n) == 1


def test_codes_of_a_large_vocabulary():
    ids = np.random.default_rng(1).permutation(np.arange(140_000, dtype=np.uint32))
    lengths = huffman.code_lengths(np.bincount(ids))
    codec = huffman.Codec(lengths)
    assert (codec.decode(*codec.encode(ids), len(ids)) == ids).all() and lengths.max() == 18


def test_token_files_hold_documents_in_order(spark, docs, tmp_path):
    huffman.corpus_files(docs, BPE, 2, str(tmp_path / "files"))
    files = sorted((tmp_path / "files").glob("part-*"))
    keys = [key for f in files for row in spark.read.parquet(str(f)).orderBy("first").collect() for key in row["keys"]]
    assert keys == sorted(TEXTS)


def test_shards(docs):
    rows = sharding.shard_documents(docs, 4).collect()
    of, slots = {}, {}
    for r in rows:
        of.setdefault(TEXTS[r["doc_id"]] or "", set()).add(r["shard"])
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["size"] == len((TEXTS[r["doc_id"]] or "").encode()) + 1
    assert len(rows) == len(TEXTS) and all(len(s) == 1 for s in of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.best_fit_decreasing([("a", 6), ("b", 5), ("c", 4), ("d", 3)], 9) == [["a", "d"], ["b", "c"]]


def test_mix(docs):
    rows = mixing.draw_mix(docs, (3, 1, 2), 1.5, 2.0).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t in TEXTS.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes and all(r["times"] <= 2 for r in rows)
    targets = {(r["source_size"], r["target"]) for r in rows}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * sum(sizes.values()))
    assert {tuple(r) for r in rows} == {tuple(r) for r in mixing.draw_mix(docs, (3, 1, 2), 1.5, 2.0).collect()}


def test_fingerprints(docs):
    order = sorted(TEXTS, reverse=True)
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(docs).collect()}
    for i, j in zip(order, [*order[1:], order[0]]):
        a, b = TEXTS[i] or "", TEXTS[j] or ""
        n = len(a) // 3
        assert got[i]["edited_sha256"] == hashlib.sha256((a[: len(a) - n] + b[:n]).encode()).hexdigest()
        assert (got[i]["fingerprint"] == got[j]["fingerprint"]) == (a == b) or a.split() == b.split()
    assert got[0]["fingerprint"] == got[1]["fingerprint"]


def test_fingerprints_weigh_repeated_words(spark):
    texts = [" ".join([f"rest{i}"] * (40 * i) + [f"w{i}x{j}" for j in range(200)]) for i in range(1, 21)]
    got = {r["doc_id"]: r["near_edited"] for r in fingerprints.fingerprint_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        n = len(text) // 3
        a, b = (Counter(zip(w, [*w[1:], None])) for w in (text.split(" "), (text[: len(text) - n] + texts[i - 1][:n]).split(" ")))
        assert got[i] == pytest.approx((a & b).total() / (a | b).total(), abs=0.25)  # four standard deviations of 64 draws


def test_classifiers_tell_held_out_texts(spark):
    r = random.Random(2)
    words = ["".join(r.choice("aeinorst") for _ in range(r.randrange(2, 8))) for _ in range(400)]

    def rows(n):
        for i in range(n):
            text = [r.choice(words) for _ in range(40)]
            toxic, bad = i % 4 == 0, i % 3 == 0
            if toxic:
                text[5] = r.choice(["blockhead", "blockxhead", "bloc-khead", "dimwit", "dimmwit"])  # made-up insults, some misspelt
            yield " ".join(w.upper() + "!!" if bad and w in words else w for w in text), int(toxic), int(not bad)

    learn, held = list(rows(400)), [*rows(100), (None, 0, 1)]
    for module, score, column in ((toxicity, toxicity.with_toxicity, 1), (quality, quality.with_quality, 2)):
        model = module.fit_sample(spark.createDataFrame([(x[0], x[column]) for x in learn], "text string, label int"))
        scored = score(spark.createDataFrame([(x[0], x[column]) for x in held], "text string, label int"), model).collect()
        assert all(0 <= s["score"] <= 1 for s in scored)
        assert sum((s["score"] >= 0.5) == s["label"] for s in scored if s["text"]) >= 95
        # a column named score is replaced
        again = score(spark.createDataFrame([(x[0], "old") for x in held], "text string, score string"), model)
        assert again.columns == ["text", "score"] and [s["score"] for s in again.collect()] == [s["score"] for s in scored]
    model = toxicity.fit_sample(spark.createDataFrame([(x[0], x[1]) for x in learn], "text string, label int"))
    plain, joined = (
        [s["score"] for s in toxicity.with_toxicity(spark.createDataFrame([((x[0] or "").replace(" ", blank),) for x in held], "text string"), model).collect()]
        for blank in (" ", ", ")
    )
    assert plain == joined  # punctuation between words changes nothing


def test_empty_tables(nothing):
    for made in (passages.repeated_spans(nothing), near_copies.near_copy_groups(nothing), exact_copies.copy_groups(nothing), bpe.encoding_digests(nothing, BPE),
                 sharding.shard_documents(nothing, 4), mixing.draw_mix(nothing, (1,), 1.0, 2.0), fingerprints.fingerprint_edits(nothing)):
        assert made.count() == 0
