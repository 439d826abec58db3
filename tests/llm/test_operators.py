"""Corpus operators against plain Python on small invented rows, odd ones included."""

from __future__ import annotations

import gzip
import hashlib
import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from emporium.llm import (
    copies, decontamination, language_model, lines, near_duplicates, packing, quality, repeats, sharding, toxicity, warc,
)
from emporium.llm.components import connected_components
from emporium.llm.native import text_key

SCHEMA = "doc_id long, text string, source string, n_lines string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, edited copies, shared lines, NULL, empty, blank and long ones."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(400)]

    def text(n):
        return "\n".join(" ".join(draw.choices(words, k=12)) for _ in range(n))

    base, shared = text(8), "Shared LINE of words "
    texts = [None, "", "  \n ", "one", "É É", text(300), base, base, base.replace("a", "b", 2), base + " tail"]
    texts += [text(5) + "\n" + shared + "\n" + text(2) for _ in range(15)] + [text(9) + base[100:600] for _ in range(3)]
    return [(i, t, None if i % 5 == 0 else "host", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates_match_all_pairs(documents, rows):
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = near_duplicates.near_duplicates(documents, words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), label[i]) for i in sets}


def test_alike_groups_match_all_pairs():
    draw = np.random.default_rng(4)
    base = np.arange(200, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[draw.random(200) < 0.89], draw.integers(300, 9000, 4, np.uint64)])) for _ in range(60)]
    label = list(range(60))
    for _ in range(60):
        for a in range(60):
            for b in range(a):
                both = len(np.intersect1d(sets[a], sets[b]))
                if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    label[a] = label[b] = min(label[a], label[b])
    assert near_duplicates.alike_groups(sets, 80).tolist() == label and 1 < len(set(label)) < 60


def test_blocks_meet_where_a_group_is_hardly_alike(spark, monkeypatch):
    """Edited copies of one text, each pair close to the threshold, dealt into many small blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 7)
    draw = random.Random(8)
    base = [f"w{i}" for i in range(300)]
    texts = [[w if draw.random() < 0.965 else f"x{draw.random()}" for w in base] for _ in range(80)]
    sets, label = [set(zip(t, t[1:])) for t in texts], list(range(80))
    for _ in range(80):
        for a in range(80):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if 100 * both >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(frame, words=2).collect()}
    assert got == dict(enumerate(label)) and 1 < len(set(label)) < 80


def test_sketches_estimate_similarity():
    a, b = np.arange(900, dtype=np.uint64), np.arange(100, 1000, dtype=np.uint64)
    one, other, none = near_duplicates.similarity_sketches([a, b, a[:0]], 400)
    assert abs((one == other).mean() - 0.8) < 0.08 and (none == near_duplicates.EMPTY).all()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}


def test_warc_round_trip_and_salvage(spark, scratch_dir):
    pages = [(1, "http://a/ b", "x" * 200), (2, None, "x" * 200), (3, "u", None), (4, "u", "é"), (5, "u", "é")]
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/w", "2024-01-01T00:00:00Z")
    got = {r.record_id: r for r in warc.resolve_revisits(warc.read_archives(spark, f"{scratch_dir}/w")).collect()}
    assert {k: (v.record_type, v.refers_to) for k, v in got.items() if k.endswith(("1", "2"))} == {
        "urn:x-page:1": ("response", None), "urn:x-page:2": ("revisit", "urn:x-page:1")}
    assert all(got[f"urn:x-page:{i}"].payload_digest == hashlib.sha256((h or "").encode()).hexdigest() for i, _, h in pages)
    records = [warc._record(i, "u", f"page {i}", None, hashlib.sha256(f"page {i}".encode()).hexdigest(), "d") for i in range(4)]
    records[1] = records[1].replace(b"page 1", b"pXge 1")  # damaged for the test
    found = list(warc.salvage(b"junk" + b"".join(records)))
    assert [r and r.payload for _, _, r in found] == [None, b"page 0", None, b"page 2", b"page 3"]
    assert sum(length for _, length, _ in found) == 4 + sum(map(len, records))


def test_warc_keeps_pages_with_very_long_urls_and_other_columns(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "u" * (2 << 20), "x", 7)], "page_id long, url string, html string, original int")
    warc.write_pages(pages, f"{scratch_dir}/w", "2024-01-01T00:00:00Z")
    assert [(r.problem, len(r.target_uri)) for r in warc.read_archives(spark, f"{scratch_dir}/w").collect()] == [(None, 2 << 20)]


def test_documents_without_an_id_are_kept_once(spark):
    text = " ".join(f"w{i}" for i in range(60))
    other = " ".join(f"v{i}" for i in range(60))
    rows = [(None, text), (5, text + " end"), (None, other), (None, other), (None, None), (6, None), (None, "")]
    got = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(5, text + " end"), (None, other), (None, None), (6, None), (None, "")], key=repr)


def test_salvage_inside_one_gzip_member():
    """Records are invented and damaged for the test."""
    draw = random.Random(5)
    pages = [f"page {i} " + "".join(draw.choices("abcdefgh", k=60_000)) for i in range(6)]
    records = [warc._record(i, "u", p, None, hashlib.sha256(p.encode()).hexdigest(), "d") for i, p in enumerate(pages)]

    def found(data):
        return [r and r.payload[:6].decode() for _, _, r in warc.salvage(data)]

    damaged = [*records[:2], records[2].replace(b"page 2", b"pXge 2"), *records[3:]]
    whole = ["page 0", "page 1", None, "page 3", "page 4", "page 5"]
    assert found(gzip.compress(b"".join(damaged))) == whole
    gap = next(x for x in warc.salvage(gzip.compress(b"".join(damaged))) if x[2] is None)
    assert gap[:2] == (0, len(records[2]))
    packed = gzip.compress(b"".join(records))
    assert found(packed[: len(packed) * 3 // 4]) == ["page 0", "page 1", "page 2", "page 3", None]
    wrong_sum = packed[:-8] + bytes(4) + packed[-4:]
    every = [f"page {i}" for i in range(6)]
    assert found(wrong_sum + packed) == [*every, None, *every]  # the gap is the end of the first member
    middle = len(packed) * 3 // 5  # in page 3
    broken = packed[:middle] + b"\xff" * 300 + packed[middle + 300 :]
    assert found(broken + packed)[:3] == ["page 0", "page 1", "page 2"] and found(broken + packed)[-6:] == every
    bare = gzip.compress(records[0].replace(b"WARC-Payload-Digest", b"X-Other"))
    assert found(bare) == ["page 0"] and found(bare[:-8] + bytes(4) + bare[-4:]) == [None]


def test_shards_are_even_and_gapless(documents, rows):
    got = sharding.shuffle_into_shards(documents, shards=4, seed=5).collect()
    by = {s: sorted(r.slot for r in got if r.shard == s) for s in range(4)}
    assert sorted(r.doc_id for r in got) == [r[0] for r in rows]
    assert all(slots == list(range(len(slots))) for slots in by.values())
    assert max(map(len, by.values())) - min(map(len, by.values())) <= 1


@pytest.mark.parametrize("good, bad, draws", [(7, 5, 6), (3, 40, 20), (60, 2, 61), (0, 5, 3), (5, 0, 5), (400, 600, 300)])
def test_large_draws_follow_the_exact_distribution(good, bad, draws):
    random_ = np.random.default_rng(4)
    got = np.bincount([sharding.hypergeometric(random_, good, bad, draws) for _ in range(20_000)], minlength=draws + 1) / 20_000
    exact = np.array([math.comb(good, k) * math.comb(bad, draws - k) / math.comb(good + bad, draws) for k in range(draws + 1)])
    assert np.abs(got - exact).max() < 0.02 and (got[exact == 0] == 0).all()


def test_matrix_beyond_a_billion_rows():
    sizes = [10**6 + i for i in range(2_000)]
    matrix = sharding.communication_matrix(sizes, shards=8, seed=1)
    assert matrix.sum(axis=1).tolist() == sizes and np.ptp(matrix.sum(axis=0)) <= 1
    # The spread of a draw of a million rows, with 8 equal shards.
    assert 300 < (matrix[:1_000] - 10**6 / 8).std() < 360


def test_packing_places_every_piece_once(spark):
    draw = random.Random(1)
    lengths = [draw.randint(1, 64) for _ in range(500)] + [64] * 5
    got = packing.pack_pieces(spark.createDataFrame(enumerate(lengths), "i long, length long"), capacity=64).collect()
    filled = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert sorted(r.i for r in got) == list(range(len(lengths)))
    assert max(filled.values()) <= 64 and sum(lengths) >= 0.97 * 64 * len(filled)


def test_words_keep_separator_characters(scratch_dir):
    """Ids of a text are those that the tokenizer gives to it as a whole."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    spaces = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2003\u2028\u2029\u202f\u205f\u3000"
    texts = [f"ab{c}cd" for c in f"{spaces}\x1c\x1d\x1e\x1f"] + ["a\x1c b", "\x1f", ""]
    tokenizer = Tokenizer(models.BPE({c: i for i, c in enumerate("abcd\x1c\x1d\x1e\x1f")}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(r"\s+"), "removed")
    tokenizer.save(f"{scratch_dir}/letters.json")
    got = packing.WordTokenizer(f"{scratch_dir}/letters.json", "<u2").encode(texts)
    assert [np.frombuffer(ids, "<u2").tolist() for ids in got] == [tokenizer.encode(t).ids for t in texts]


def test_new_words_are_encoded_together(scratch_dir):
    """Also beside a word that holds the mark between them, and with the same ids as whole texts."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.BPE({c: i for i, c in enumerate("abcd\0")}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(r"\s+"), "removed")
    tokenizer.save(f"{scratch_dir}/letters.json")
    words = ["".join(letters) for letters in itertools.product("abcd", repeat=4)]
    encoder, calls = packing.WordTokenizer(f"{scratch_dir}/letters.json", "<u4"), []
    ids_of = encoder._ids
    encoder._ids = lambda text: calls.append(text) or ids_of(text)
    for text, most in ((" ".join(words), 2), ("ab\0 \0 x ba", 5)):
        calls.clear()
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == tokenizer.encode(text).ids
        assert len(calls) <= most


def test_language_model_counts_and_gain(documents, rows):
    got = {r.doc_id: r for r in language_model.score_documents(documents, documents["doc_id"] % 3 != 0).collect()}
    tokens = {i: [*(text or "").encode().lower().split(), 0] for i, text, *_ in rows}
    counts = Counter(t for i in tokens if i % 3 for t in tokens[i])
    total, kinds = sum(counts.values()), len(counts)
    for i, found in got.items():
        base = sum(np.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in tokens[i])
        assert found.base_score == pytest.approx(base) and found.n_known == sum(counts[t] > 0 for t in tokens[i])


def test_language_model_learns_which_word_follows_which(spark):
    """All these made-up words end alike, so only the words themselves tell the usual order."""
    words = [f"{letter * 3}ing" for letter in "bcdfghjklm"]
    texts = [" ".join((words[i % 10 :] + words[: i % 10]) * 6) for i in range(200)]
    texts += [" ".join(words * 6), " ".join(words[::-1] * 6)]
    documents = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score_documents(documents, documents["doc_id"] < 200).collect()}
    assert scores[200] > scores[201] + 10


def test_word_probabilities_add_up_to_one():
    """Over all parts of all classes, whatever the weights of the words before."""
    draw = np.random.default_rng(3)
    leaves = np.arange(2**language_model.LEVELS)
    hashes = (leaves % 2**language_model.PART_LEVELS).astype(np.uint64) << np.uint64(64 - language_model.PART_LEVELS)
    odds = tuple(language_model.branch_odds(draw.random(shape)) for shape in ((1, language_model.CLASSES + 1), len(leaves)))
    weights, total = draw.normal(size=2**16).astype(np.float32), np.ones(len(leaves))
    found = hashes, leaves >> language_model.PART_LEVELS, np.arange(len(leaves) + 1)  # each a text by itself
    for here, _, upper, score in language_model.branches(found, np.zeros(len(leaves), int), odds, weights):
        total[here] /= 1 + np.exp(score * (1 - 2 * upper))
    assert total.sum() == pytest.approx(1, abs=1e-5)


def test_repeated_strings_match_brute_force(documents, rows):
    size = 120
    data = {i: (text or "").encode() for i, text, *_ in rows}
    seen = Counter(d[k : k + size] for d in data.values() for k in range(len(d) - size + 1))
    for r in repeats.remove_repeats(documents, size).collect():
        d = data[r.doc_id]
        gone = {p for k in range(len(d) - size + 1) if seen[d[k : k + size]] > 1 for p in range(k, k + size)}
        assert bytes(r.kept) == bytes(b for p, b in enumerate(d) if p not in gone), r.doc_id


def test_few_single_windows_are_compared(spark, monkeypatch):
    """Only those near the ends of a repeated passage, not all that share a part of one."""
    draw, size, listed = random.Random(5), 400, []
    made_up = ["".join(draw.choices("abcdefgh ", k=3_000)) for _ in range(40)]
    passage = "".join(draw.choices("abcdefgh ", k=900))
    texts = [t[:999] + chr(65 + i) + passage + chr(65 + i) + t[999:] for i, t in enumerate(made_up[:20])]
    texts += [t + chr(65 + i) + passage[:390] for i, t in enumerate(made_up[20:])]
    windows = repeats._windows

    def counted(*args):
        found = windows(*args).localCheckpoint()
        listed.append(found.count())
        return found

    monkeypatch.setattr(repeats, "_windows", counted)
    got = repeats.remove_repeats(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), size).collect()
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in got} == {
        i: [(1_000, 1_900)] if i < 20 else [] for i in range(40)
    }
    assert sum(listed) < 2_500, listed


def test_toxicity_finds_altered_insults():
    draw = random.Random(2)
    words = ["".join(draw.choices("aeioulmnrst", k=draw.randint(2, 8))) for _ in range(800)]
    clean = [" ".join(draw.choices(words, k=40)) for _ in range(300)]
    bad = [f"{t} {draw.choice(['zogwump', 'krixbag'])} {t[:50]}" for t in clean[:100]]  # invented insults
    model = toxicity.fit_toxicity(clean[100:] + bad, [0] * 200 + [1] * 100)
    altered = ("zogxwump", "k r i x b a g", "z.o.g.w.u.m.p", "z-o-g-w-u-m-p", "k*r*i*x*b*a*g!")
    assert min(model.scores([f"{clean[i]} {word}".encode() for i, word in enumerate(altered)])) > 0.3
    assert max(model.scores([t.encode() for t in (clean[5], "", f"{clean[6]} e.g. a-b-c")])) < 0.3


def test_scores_settle_where_evidence_tells_all_texts_apart():
    x = np.array([[3.0, 1.0], [2.5, 1.0], [-3.0, 1.0], [-2.0, 1.0]])
    p = 1 / (1 + np.exp(-x @ toxicity._fit_scale(x, np.array([1.0, 1.0, 0.0, 0.0]))))
    assert p[:2].min() > 0.9 and p[2:].max() < 0.1


def test_quality_measures(documents):
    text = "a b c d a b c\nx # $\nx # $\n"
    row = quality.text_measures(documents.limit(1).selectExpr("doc_id", f"'{text}' AS text".replace("\n", "\\n"))).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (13, 13, 4, 1, 12)
    assert quality.apply_quality_rules(documents).columns == documents.columns


@pytest.mark.parametrize("template_lines", [5, 20, 60])
def test_template_of_a_host_is_boilerplate(spark, template_lines):
    """However long the template is; copies of one text and another host's few pages are none."""
    draw = random.Random(6)

    def text(n):
        return "\n".join(" ".join(f"w{draw.randrange(10**6)}" for _ in range(12)) for _ in range(n))

    template, copied = text(template_lines), text(8)
    texts = [(f"{template}\n{text(1)}", "site") for _ in range(30)] + [(copied, "site")] * 30
    texts += [(f"{template}\n{text(1)}", "other") for _ in range(20)]
    frame = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in quality.judge_documents(frame, quality.boilerplate_lines(frame)).collect()}
    assert [got[i].n_removed_words for i in range(80)] == [12 * template_lines] * 30 + [0] * 50
    assert [got[i].kept for i in range(80)] == [False] * 30 + [True] * 50


def test_benchmark_words(spark, documents, rows):
    benchmark = spark.createDataFrame([(1, " ".join(rows[5][1].split()[40:55])), (2, "ONE"), (3, None)], "item_id int, text string")
    got = {r.doc_id: r for r in decontamination.find_benchmark_words(documents, benchmark).collect()}
    assert got[5].hits == list(range(40, 55)) and got[5].items == ["1"]
    assert got[3].items == ["2"] and got[0].n_words == 0 and not got[6].hits
    cut = decontamination.remove_benchmark_text(documents, benchmark, whole_documents=False).where("doc_id = 5").first().text
    assert cut.split() == rows[5][1].split()[:40] + rows[5][1].split()[55:]


def test_shared_lines_go_everywhere(documents, rows):
    got = {r.doc_id: r for r in lines.remove_shared_lines(documents, min_documents=10).collect()}
    for i, text, *_ in rows:
        kept = [line for line in (text or "").split("\n") if line.strip().lower() != "shared line of words"]
        assert (got[i].text or "") == "\n".join(kept) and got[i].n_lines == (text or "").count("\n") + 1


@pytest.mark.parametrize("find_copies", [near_duplicates.near_duplicates, copies.near_copy_groups])
def test_near_copies_count_once_for_shared_lines(spark, find_copies):
    """A passage of several lines in unrelated documents goes, the lines of edited copies stay."""
    draw = random.Random(9)

    def text(n):
        return "\n".join(" ".join(f"w{draw.randrange(10**6)}" for _ in range(12)) for _ in range(n))

    passage, copied = text(4), text(20)
    own = [text(8) for _ in range(12)]
    texts = [f"{t}\n{passage}" for t in own] + [f"{copied}\nedit {i}" for i in range(30)]
    frame = spark.createDataFrame([(i, t, "site") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    groups = find_copies(frame)
    got = {r.doc_id: r.text for r in lines.remove_shared_lines(frame, min_documents=10, copies=groups).collect()}
    assert got == dict(enumerate(own + texts[12:]))
    kept = {r.doc_id: r.text for r in quality.apply_quality_rules(frame, copies=groups).collect()}
    assert kept == dict(enumerate(texts))


def test_near_copy_groups(spark, documents, rows):
    """Edited copies meet, unrelated and short texts stay alone, repeated rows and odd texts do no harm."""
    draw = random.Random(12)
    bases = [[f"w{draw.randrange(10**5)}" for _ in range(n)] for n in (30, 300, 4000)]
    texts = [(k, " ".join(w if draw.random() < 0.995 else "edit" for w in base)) for k, base in enumerate(bases) for _ in range(12)]
    texts += [(None, " ".join(f"x{draw.randrange(10**5)}" for _ in range(60))) for _ in range(20)] + [(None, "a b"), (None, "")] * 2
    frame = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)] + [(99, None)], "doc_id long, text string")
    groups = {r.text_hash: r.group for r in copies.near_copy_groups(frame).collect()}
    keys = {r.doc_id: r.key for r in frame.select("doc_id", text_key("text").alias("key")).collect()}
    found = [groups.get(keys[i], keys[i]) for i in range(len(texts))]
    for k in (1, 2):
        assert len({g for g, (base, _) in zip(found, texts) if base == k}) == 1
    assert not {g for g, (base, _) in zip(found, texts) if base is None} & {g for g, (base, _) in zip(found, texts) if base is not None}
    assert len({g for g, (base, _) in zip(found[36:56], texts[36:56])}) == 20
    assert copies.near_copy_groups(documents.limit(0)).count() == 0


def test_empty_table(documents):
    none = documents.limit(0)
    for frame in (
        near_duplicates.near_duplicates(none), sharding.shuffle_into_shards(none), repeats.remove_repeats(none),
        lines.remove_shared_lines(none), quality.apply_quality_rules(none),
        packing.pack_pieces(none.selectExpr("doc_id", "1L AS length")),
    ):
        assert frame.count() == 0
