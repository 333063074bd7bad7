"""Text operators against brute force on small invented documents."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from chartlens.llm import bpe, halves, key_index, language, line_dedup, packing, simhash, substrings, token_store, toxicity
from chartlens.llm.components import components
from chartlens.llm.word_ids import load_tokenizer, vocabulary_path

SCHEMA = "doc_id long, text string, note string, n_words string"


def _passages(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    words = ["ta", "ro", "mi", "the", "Éa", "ku,", "zo.", "né", "12"]
    return [" ".join(rng.choice(words) + rng.choice(words) for _ in range(20)) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    """Invented texts with copies, shared passages, odd white space, null and empty texts, and one long text."""
    p = _passages(1, 12)
    texts = {
        1: "\n".join(p[:5]), 2: "\n".join(p[:5]), 3: "\n".join([p[6], *p[1:4], p[7]]), 4: None, 5: "", 6: " \t\n ",
        7: p[8] + "  " + p[0], 8: p[8].replace(" ", "\n"), 9: "one two", 10: "ONE\x0btwo", 11: "\n".join([p[9]] * 9),
        12: " ".join(_passages(2, 300)), 13: "don't <|endoftext|> stop now", 14: "x" * 3000 + "'s", 15: p[6] + " " + p[6],
    }
    return texts, spark.createDataFrame([(i, t, "n", None) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows, one id with two texts, and rows without an id."""
    p = _passages(3, 3)
    rows = [(1, p[0], None, "a"), (1, p[0], None, "a"), (1, p[1], None, None), (None, p[0], "n", None), (None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_halves_join_to_the_whole_encoding():
    tokenizer = load_tokenizer(vocabulary_path())
    rng = random.Random(5)
    pieces = [*"abcdefghijklmnopqrstuvwxyz", "the", "ing", "é", "漢字", "!!", "..", "7", "😀", "QU", "'s", "é"]
    for _ in range(400):
        some = rng.sample(pieces, rng.choice([1, 3, 20]))
        text = "".join(rng.choice(some) for _ in range(rng.randint(0, 200)))
        assert halves.encode_halves(tokenizer, text, rng.choice([8, 32])) == tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_and_decoded_text_equal_the_library(documents, empty):
    texts, df = documents
    tokenizer = load_tokenizer(vocabulary_path())
    for row in bpe.encode_and_decode(df, vocabulary_path()).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(empty, vocabulary_path()).count() == 0


def test_store_gives_back_every_document(spark, documents, odd, empty, tmp_path):
    texts, df = documents
    tokenizer = load_tokenizer(vocabulary_path())
    store = token_store.write_store(df, str(tmp_path / "a"), vocabulary_path())
    found = {r.doc_id: r for r in token_store.read_ids(token_store.find(df, store), store).collect()}
    start = 0
    for key, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(found[key].ids, "<u4").tolist() == ids
        assert found[key].start == start
        start += len(ids)
    assert token_store.find(spark.createDataFrame([(99,)], "doc_id long"), store).count() == 0
    store = token_store.write_store(odd, str(tmp_path / "b"), vocabulary_path())
    assert token_store.find(odd, store).count() == 3
    keyless = token_store.read_ids(token_store.without_key(spark, store), store)
    assert keyless.count() == odd.filter("doc_id IS NULL").count() > 0
    store = token_store.write_store(empty, str(tmp_path / "c"), vocabulary_path())
    assert token_store.find(df, store).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64))
    hashed = key_index.PerfectHash.build(keys)
    assert sorted(hashed.find(keys).tolist()) == list(range(len(keys)))


def test_a_lookup_reads_as_little_from_a_large_index_as_from_a_small_one():
    class Counted:
        def __init__(self, data):
            self.data, self.read = data, 0

        def read_at(self, size, offset):
            self.read += size
            return self.data[offset : offset + size]

    most = {}
    for n in (2000, 200_000):
        keys = np.sort(np.concatenate([np.arange(n, dtype=np.uint64) * np.uint64(7), [np.uint64(7)]]))
        rows = np.zeros(len(keys), key_index.ROW)
        rows["start"] = np.arange(len(keys))
        data = key_index.index_bytes(keys, rows)
        for key in (0, 7, 700, 7 * n - 7):
            source = Counted(data)
            which, found = key_index.look_up(source, np.array([key], np.uint64))
            assert found["start"].tolist() == np.flatnonzero(keys == key).tolist() and set(which.tolist()) == {0}
            most[n] = max(most.get(n, 0), source.read)
        asked = np.arange(0, 7 * n, 350, dtype=np.uint64) + np.uint64(1)
        assert len(key_index.look_up(Counted(data), asked)[0]) == 0
        which, found = key_index.look_up(Counted(data), asked - np.uint64(1))
        assert keys[found["start"]].tolist() == (asked - np.uint64(1))[which].tolist() and len(which) == len(asked)
    assert most[200_000] < most[2000] + 200 < 1000


@pytest.mark.parametrize("seed", range(6))
def test_bins_are_gapless_and_never_too_full(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, 101, 500) if seed % 2 else np.minimum(100, rng.geometric(0.03, 500))
    counts = dict(zip(*(x.tolist() for x in np.unique(sizes, return_counts=True)), strict=True))
    bins: dict[int, list[tuple[int, int]]] = {}
    for size, first, last, first_bin, per_bin, offset in packing.plan_bins(counts, 100):
        for i in range(last - first):
            bins.setdefault(first_bin + i // per_bin, []).append((offset + i % per_bin * size, size))
    assert sorted(s for items in bins.values() for _, s in items) == sorted(sizes.tolist())
    for items in bins.values():
        items.sort()
        assert items[0][0] == 0 and sum(items[-1]) <= 100
        assert all(a + size == b for (a, size), (b, _) in pairwise(items))
    large = sum(3 * s > 100 for s in sizes)
    assert len(bins) <= max(1.1 * sizes.sum() / 100 + 1, large)


def test_packed_documents_are_whole(documents, odd, empty):
    texts, df = documents
    rows = packing.pack_documents(df, vocabulary_path()).collect()
    tokenizer = load_tokenizer(vocabulary_path())
    lengths = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    assert {i: sum(r.length for r in rows if r.doc_id == i) for i in texts} == lengths
    assert packing.pack_documents(odd, vocabulary_path()).count() == 5
    assert packing.pack_documents(empty, vocabulary_path()).count() == 0


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_few_fingerprints_are_compared_and_no_close_pair_is_missed():
    rng = np.random.default_rng(5)
    left = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2, 3000), dtype=np.uint64)
    right = np.concatenate([left ^ flips[0] ^ flips[1], left[:500] ^ flips[0, :500], left[:9], rng.integers(0, 2**64, 2000, dtype=np.uint64)])
    for max_bits in (0, 1, 2, 5):
        blocks = list(simhash.candidates(left, right, max_bits))
        pairs = {(a, b) for rows, others in blocks for a, b in zip(*np.nonzero(np.bitwise_count(left[rows, None] ^ right[others]) <= max_bits), strict=True)
                 for a, b in [(rows[a], others[b])]}
        assert pairs == set(zip(*np.nonzero(np.bitwise_count(left[:, None] ^ right) <= max_bits), strict=True))
        assert sum(len(rows) * len(others) for rows, others in blocks) < len(left) * len(right) / 5
    assert len(list(simhash.candidates(left[:3], right[:3], 70))) == 71
    assert not [x for x in simhash.candidates(left[:0], right, 2)]


def test_fingerprint_groups_equal_brute_force(documents, odd, empty, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 3)
    texts, df = documents
    marks = {i: _fingerprint(t) for i, t in texts.items()}
    group = dict.fromkeys(marks, 0) | {i: i for i in marks}
    for _ in marks:
        group = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 2) for i in marks}
    found = simhash.near_duplicates(df).collect()
    assert {r.doc_id: (r.fp % 2**64, r.component_id) for r in found} == {i: (marks[i], group[i]) for i in marks}
    assert simhash.near_duplicates(odd).count() == 5
    assert simhash.near_duplicates(empty).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(8, 30)} or found == (
        {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 30)})


@pytest.mark.parametrize("common_share", [0.001, 0.0])
def test_repeated_passages_equal_brute_force(documents, odd, empty, monkeypatch, common_share):
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 5000)
    monkeypatch.setattr(substrings, "COMMON_SHARE", common_share)
    texts, df = documents
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    rows = substrings.remove_repeats(df).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = words[row.doc_id]
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < row.doc_id for j in range(13)}
        assert (row.n_words, row.n_removed, row.note) == (len(own), len(gone), "n")
        assert (row.text or "").encode() == b" ".join(w for k, w in enumerate(own) if k not in gone)
    assert substrings.remove_repeats(odd).count() == 5
    assert substrings.remove_repeats(empty).count() == 0
    unchanged = {r.doc_id: r.text for r in substrings.remove_repeats(df, keep_layout=True).collect() if not r.n_removed}
    assert unchanged == {i: texts[i] for i in unchanged}


def test_common_minimisers_are_counted_over_all_documents(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    # Invented documents: every tenth holds the passage, though never one whose id has an even hash.
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", f"IF(id % 10 = 0 AND pmod(xxhash64(id), 2) = 1, '{passage}', concat_ws(' ', transform(sequence(1, 13), x -> concat(id, 'x', x)))) AS text")
    common, n_bytes = substrings._common_minimisers(docs, 13)
    assert len(common) == 1
    assert n_bytes == docs.selectExpr("sum(length(text) + 1)").first()[0]


def test_later_runs_of_lines_go(documents, odd, empty):
    texts, df = documents
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_lines(df).collect()}
    assert rows[1].text == texts[1]
    assert rows[2].lines_removed == 5 and rows[2].text == ""
    first, *_, last = texts[3].split("\n")
    assert rows[3].text == f"{first}\n{last}"
    assert rows[11].lines_removed == 8 and rows[11].text == texts[11].split("\n")[0]
    assert rows[4].text is None and rows[12].text == texts[12]
    assert line_dedup.remove_repeated_lines(odd).count() == 5
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_one_long_line_goes_and_runs_equal_brute_force(spark):
    rng = random.Random(4)
    lines = ["a", "b c", "d e f", "g h i j", "k l m n o", "p q r s t u v w", "漢" * 30]
    texts = {i: [rng.choice(lines) for _ in range(rng.randint(1, 7))] for i in range(40)} | {40: lines[5:6], 41: lines[6:]}
    df = spark.createDataFrame([(i, "\n".join(t), None, None) for i, t in texts.items()], SCHEMA)
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_lines(df).collect()}
    words = {line: len(line.split()) for line in lines} | {lines[6]: 11}
    seen = set()
    for i, text in texts.items():
        gone = set()
        runs = [(a, b) for a in range(len(text)) for b in range(a + 1, len(text) + 1)]
        for a, b in runs:
            before = {tuple(text[c : c + b - a]) for c in range(a - (b - a) + 1)}
            if (b - a >= 3 or sum(words[x] for x in text[a:b]) >= 8) and tuple(text[a:b]) in seen | before:
                gone |= set(range(a, b))
        seen |= {tuple(text[a:b]) for a, b in runs}
        assert (rows[i].lines_removed, rows[i].text) == (len(gone), "\n".join(x for k, x in enumerate(text) if k not in gone))
    assert rows[40].text == rows[41].text == ""


@pytest.mark.parametrize("size", [1, 3, 5])
def test_equal_runs_hold_the_same_shortest_runs(size):
    rng = random.Random(size)
    some = [b"a b", b"c d e", b"f g h i j", b"k l m n o p q r s"]
    run, found = [some[3], *rng.choices(some, k=size)], []
    for before in (0, 4, 9):
        lines = [*rng.choices(some, k=before), *run, *rng.choices(some, k=5)]
        inside = [(a - before, n) for a, n in line_dedup.shortest_runs(lines, 8) if before <= a and a + n <= before + len(run)]
        assert {a + k for a, n in inside for k in range(n)} == set(range(len(run)))
        found.append(inside)
    assert found[0] == found[1] == found[2]


def test_languages_of_unseen_and_mixed_texts(spark, monkeypatch):
    rng = random.Random(2)
    parts = {"aa": ["tion", "the", "ing", "sh"], "bb": ["über", "sch", "ung", "keit"]}

    def text(lang: str, n: int) -> str:
        return " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(n))

    rows = [(i, text(lang, 60), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, text("aa", 30)), (2, text("bb", 30)), (3, text("aa", 10) + " " + text("bb", 50)), (4, None), (5, " 12 !?"), (6, "")]
    df = spark.createDataFrame(asked, "doc_id long, text string")
    found = {r.doc_id: r.f for r in df.select("doc_id", language.identify(model)("text").alias("f")).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["aa", "bb", "bb", "und", "und", "und"]
    assert 0.7 < found[3].score < 0.95 and found[1].score > 0.95 and found[4].score == 0
    monkeypatch.setattr(language, "SLICE_BYTES", 200)
    names, scores = language.identify_batch(model, pa.array([t for _, t in asked]))
    assert names.tolist() == [found[i].lang_pred for i in range(1, 7)]
    assert np.allclose(scores, [found[i].score for i in range(1, 7)], atol=1e-6)


def test_word_probabilities_equal_enumeration():
    rng = np.random.default_rng(3)
    lengths = np.array([3, 1, 0, 4])
    emitted, moves = rng.random((8, 2)) + 0.1, rng.random((2, 2)) + 0.1
    chains = language.Chains(lengths)
    placed = np.empty_like(emitted)
    placed[chains.at] = emitted
    found = chains.marginals(placed, moves)[0][chains.at]
    start = 0
    for n in lengths.tolist():
        expected = np.zeros((n, 2))
        for path in np.ndindex(*(2,) * n):
            weight = np.prod([emitted[start + i, k] for i, k in enumerate(path)]) * np.prod([moves[a, b] for a, b in pairwise(path)])
            for i, k in enumerate(path):
                expected[i, k] += weight
        if n:
            assert np.allclose(found[start : start + n], expected / expected.sum(axis=1, keepdims=True))
        start += n


def test_severity_of_held_out_texts(spark):
    rng = random.Random(4)
    # Invented insults.
    insults = ["grobnik", "zlurf", "wexhead"]
    rows, labels = [], []
    for i in range(400):
        n = rng.choice([1, 3, 8]) if i % 4 == 0 else 0
        words = [rng.choice(["ta", "ro", "mi", "ku"]) + rng.choice(["la", "ne"]) for _ in range(80)] + rng.choices(insults, k=n)
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        if i < 200:
            labels.append((i, int(n > 0)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert (np.diff(model.thresholds) > 0).all()
    found = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert sum(found[i].toxic == (i % 4 == 0) for i in range(200, 400)) >= 196
    few, many = ([found[i].severity for i, t in rows if i >= 200 and sum(t.count(w) for w in insults) == n] for n in (1, 8))
    assert np.mean(few) + 0.5 < np.mean(many)
    assert found[900].severity == found[901].severity == 0
    nothing = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert not any(r.toxic for r in toxicity.score(docs, nothing).collect())
