"""Corpus operators on small made-up texts, against plain versions of what they compute."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import (fingerprints, language_model, mixing, ngram_join, packing, personal_data,
                        quality, secrets, storage, token_counts, vector_links)

SCHEMA = "doc_id long, text string, source string, score string, copies int, spans string"
ODD = [None, "", " \t\n ", "one", "One  one\tONE", "naïve café \U0001f600 end", "x" * 5000 + " tail"]


def _documents(spark, texts, sources=("a", "b", None)):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i, t, sources[i % len(sources)], "own", 7, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _words(text):
    return (text or "").encode().lower().split()


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, near copies and odd texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéou", k=rng.randint(1, 7))) for _ in range(300)]
    plain = [" ".join(rng.choices(vocabulary, k=rng.randint(3, 120))) for _ in range(60)]
    near = []
    for text in plain[:15]:
        for _ in range(3):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            near.append(" ".join(words))
    return ODD + plain + near + plain[:5] * 4


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_ngram_groups_match_all_pairs(spark, texts, n, percent):
    sets = []
    for text in texts:
        words = _words(text)
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n
                    else {tuple(words)} - {()})
    group = list(range(len(texts)))
    for b, right in enumerate(sets):
        for a, left in enumerate(sets[:b]):
            if right and left and 100 * len(left & right) >= percent * len(left | right):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r[0]: (r[1], r[2]) for r in
           ngram_join.similar_groups(_documents(spark, texts), n, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_parities_bound_the_difference_of_two_sets():
    rng = np.random.default_rng(5)
    for size, other in ((0, 3), (5, 5), (900, 1000), (1000, 1030), (4000, 5000)):
        codes = rng.integers(0, 1 << 63, 3 * 5000, dtype=np.uint64)
        for shared in (0, min(size, other) // 2, min(size, other)):
            x, y = codes[:size], codes[size - shared:size - shared + other]
            apart = size + other - 2 * shared
            least = ngram_join.least_difference(ngram_join.parities(x), ngram_join.parities(y))
            assert apart / 3 <= least <= apart


def test_ngram_join_sends_no_texts_of_pairs_that_differ_much(spark):
    """Long made-up texts that share their rarest part, but little else."""
    rng = random.Random(8)
    own = [[str(rng.randrange(10**6)) for _ in range(900)] for _ in range(3)]
    texts = [" ".join(own[0]), " ".join(own[0][:500] + own[1][500:]), " ".join(own[0][:890] + own[2][890:])]
    documents = _documents(spark, texts).selectExpr("doc_id id", "cast(text as binary) text")
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "a long, b long")
    assert [tuple(r) for r in ngram_join._close(pairs, documents, 5, 80).collect()] == [(0, 2)]


def test_mixing_joins_what_is_known_of_a_source_once(spark, monkeypatch):
    plans = []

    def stored(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return storage.stored(df, name)

    monkeypatch.setattr(mixing, "stored", stored)
    shares = spark.range(600).selectExpr("if(id % 3 = 0, null, string(id % 3)) source", "id",
                                         "1 + id * id % 997 size", "0.1 + id % 8 / 10 p")
    assert mixing.round_shares(shares).count() == 600
    assert sum(plan.count("Join ") for plan in plans) <= 6


def test_packing_keeps_every_token(spark, texts, vocabulary_file):
    tokenizer = Tokenizer.from_file(vocabulary_file)
    rows = packing.pack_documents(_documents(spark, [*texts, "a b <|endoftext|> c"]), vocabulary_file,
                                  64).collect()
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    assert len(pieces) == len(rows)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own = [pieces[i, k] for k in range(-(-len(ids) // 64))]
        assert sum(r["length"] for r in own) == len(ids)
        assert all(r["length"] == 64 for r in own[1:])
        for r in own:
            part = ids[r["start"]:r["start"] + r["length"]]
            assert len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"]
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64
    assert len(filled) <= 1.05 * math.ceil(sum(r["length"] for r in rows) / 64) + 1


def test_search_improves_on_best_fit():
    counts = {6: 2, 5: 1, 4: 2, 3: 3, 2: 1}  # 36 tokens fill three sequences of 12
    steps = packing.plan_packing(counts, 12)
    used = Counter()
    for filling, times in steps:
        assert sum(filling) <= 12
        for size in filling:
            used[size] += times
    assert used == Counter(counts) and sum(t for _, t in steps) == 3


@pytest.mark.parametrize("counts,capacity,fewest", [
    ({206: 1000, 204: 1000}, 1024, 417),  # 2 x 206 + 3 x 204 = 1024
    ({9: 60, 7: 30}, 75, 10),  # 6 x 9 + 3 x 7 = 75
])
def test_short_pieces_fill_sequences_together(counts, capacity, fewest):
    steps = packing.plan_packing(counts, capacity)
    used = Counter()
    for filling, times in steps:
        assert sum(filling) <= capacity
        for size in filling:
            used[size] += times
    assert used == Counter(counts) and sum(t for _, t in steps) == fewest


def test_personal_data_keeps_the_fixed_patterns(spark):
    # Made-up contact data; the card number is a public test number.
    lines = ["mail ann.b@x.example.org now", "at 10.0.255.1 or 10.0.256.1", "4111 1111 1111 1111 and "
             "4111 1111 1111 1112", "+49 (30) 123-4567", "a@b@c.de", "1" * 6000 + ".2.3.4", None, ""]
    documents = _documents(spark, lines)
    spans = personal_data.personal_spans(documents)
    got = {r["doc_id"]: [(s["kind"], lines[r["doc_id"]][s["start"]:s["end"]]) for s in r["spans"]
                         if s["fixed"]] for r in spans.collect()}
    assert got == {0: [("email", "ann.b@x.example.org")], 1: [("ip", "10.0.255.1")],
                   2: [("card", "4111 1111 1111 1111")], 3: [("phone", "+49 (30) 123-4567")],
                   4: [("email", "b@c.de")], 5: [], 6: [], 7: []}
    hidden = personal_data.redact(documents, spans)
    assert hidden.columns == documents.columns
    after = {r["doc_id"]: r["text"] for r in hidden.collect()}
    assert after[0] == "mail <EMAIL> now" and after[6] is None and after[7] == ""


def test_labelers_are_weighed_by_how_they_agree():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.4
    votes = np.stack([np.where(rng.random(4000) < right, truth, ~truth) * 2 - 1
                      for right in (0.95, 0.9, 0.85, 0.5)], axis=1)
    likely = personal_data.estimate_labels(votes, np.ones(4000))
    assert ((likely > 0.5) == truth).mean() > 0.94


def test_language_model_counts_and_gain(spark, texts):
    rows = {r["doc_id"]: r for r in
            language_model.score_texts(_documents(spark, texts), block_bytes=4000).collect()}
    tokens = {i: [*_words(t), None] for i, t in enumerate(texts)}
    learned = Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    total = sum(learned.values())
    for i, words in tokens.items():
        base = sum(math.log10((learned[w] + 0.1) / (total + 0.1 * (len(learned) + 1))) for w in words)
        r = rows[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            len(words), sum(learned[w] > 0 for w in words), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] <= 0
    held = [r for r in rows.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    texts = ["w " * rng.choice([1, 5, 20, 90, 400]) for _ in range(600)] + [None, ""]
    documents = _documents(spark, texts, ("a", "a", "a", "a", "b", None))
    rows = mixing.mix_sources(documents).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(documents.coalesce(1)).collect()))
    sizes = Counter()
    for r in rows:
        assert r["size"] == len(_words(texts[r["doc_id"]])) and 0 <= r["copies"] <= 3
        sizes[r["target"], r["source_size"]] += r["size"] * r["copies"]
    assert sum(t for t, _ in sizes) == pytest.approx(sum(s for _, s in sizes))
    assert all(abs(taken - target) <= 100 for (target, _), taken in sizes.items())


def test_rows_without_an_id_are_mixed_one_by_one(spark):
    rows = [(None, f"{i} " + "w " * (i % 7), "ab"[i % 2]) for i in range(200)] + [(None, "x y", "a")] * 50
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    mixed = mixing.mix_sources(documents).collect()
    assert sorted(r["size"] for r in mixed) == sorted(len(_words(t)) for _, t, _ in rows)
    assert sum({r["target"]: r["source_size"] for r in mixed}.values()) == sum(len(_words(t)) for _, t, _ in rows)
    taken = corpus_pipeline.mix_to_target_weights(spark, documents, "").collect()
    assert len(taken) == sum(r["copies"] for r in mixed)
    for source in "ab":
        target = next(r["target"] for r in mixed if r["source_size"] == sum(
            len(_words(t)) for _, t, s in rows if s == source))
        assert abs(sum(len(_words(r["text"])) for r in taken if r["source"] == source) - target) <= 10


def test_quality_is_learned_from_labels(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abdeilnorst", k=rng.randint(2, 8)))
    texts = [" ".join(word() + ("***" if i % 3 == 0 else "") for _ in range(rng.randint(5, 60)))
             for i in range(600)] + [None, ""]
    documents = _documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(400)] + [(601, None)],
                                   "doc_id long, quality int")
    scored = quality.quality_scores(documents, quality.fit_quality_model(documents, labels))
    scores = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 3 != 0) for i in range(400, 600)) >= 190
    untrained = quality.quality_scores(documents, quality.fit_quality_model(documents, labels.limit(0)))
    assert {r["score"] for r in untrained.collect()} == {0.5}


def test_fingerprints_estimate_weighted_similarity(spark, texts):
    pairs = [(i, a, b) for i, (a, b) in enumerate(zip(texts, [*texts[1:], None]))]
    pairs += [(1000 + i, a, a) for i, a in enumerate(texts)]
    codes = fingerprints.fingerprints(spark.createDataFrame(pairs, "id long, a string, b string"), "id",
                                      ["a", "b"])
    got = {r["id"]: r["near"] for r in
           codes.select("id", fingerprints.likeness("a", "b").alias("near")).collect()}
    errors = []
    for i, a, b in pairs:
        x, y = (Counter((t or "").encode().split()) for t in (a, b))
        if i >= 1000:
            assert got[i] == 1
        elif x and y:
            errors.append(got[i] - (x & y).total() / (x | y).total())
    assert np.sqrt(np.mean(np.square(errors))) < 0.5 / fingerprints.SAMPLES ** 0.5


def test_totals_follow_changes_once(spark, scratch, vocabulary_file):
    documents = _documents(spark, ["a b c", "a b", None, ""])
    counted = token_counts.count_tokens(documents.withColumn("lang", F.lit("en")), vocabulary_file)
    totals = token_counts.TokenTotals(spark, scratch + "/totals")
    assert totals.totals().count() == 0
    arrived = token_counts.changes(counted, 1, "v1")
    assert totals.apply("one", arrived) and not totals.apply("one", arrived)
    deleted = token_counts.changes(counted.where("doc_id = 1"), -1, "v1")
    assert token_counts.TokenTotals(spark, scratch + "/totals").apply("two", deleted)
    got = {r["source"]: (r["documents"], r["tokens"]) for r in totals.totals().collect()}
    assert got == {"a": (2, 3), None: (1, 0)}


def test_secrets_are_told_from_long_words(spark):
    # Made-up keys, derived from a hash.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    texts = [f'set token = "{key(i)}" here' if i % 2 else f"the {'thandering' * 3} of it" for i in range(80)]
    found = secrets.find_candidates(_documents(spark, [*texts, None, "", "short"]))
    rows = found.collect()
    assert len(rows) == 80
    assert all(texts[r["doc_id"]][r["start"]:].startswith(r["value"]) for r in rows)
    labelled = found.where("doc_id < 50").withColumn("label", (F.col("doc_id") % 2).cast("int"))
    scored = secrets.score_findings(found, secrets.train_filter(labelled)).collect()
    assert all((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in scored)
    one_kind = secrets.score_findings(found, secrets.train_filter(labelled.where("label = 0")))
    assert {r["score"] for r in one_kind.collect()} == {0.0}


def test_assigned_values_of_any_form_are_candidates(spark):
    # Made-up credentials.
    given = {'password = "Tr0ub4dor&3"': "Tr0ub4dor&3", "db_password=p@ss.w0rd!x$1": "p@ss.w0rd!x$1",
             "{'api_key': 'k3y'}": "k3y", "SECRET_PROD: a.b-c~9, then": "a.b-c~9",
             "pwd = 'two words'": "two words", 'token => "q\\"9"': 'q\\"9',
             "a_long_name_of_the_password=h4nter": "h4nter", "x" * 20_000 + " passwd=z9": "z9",
             "api_key=" + "Ab3+" * 8 + "==": "Ab3+" * 8 + "=="}
    found = secrets.find_candidates(_documents(spark, [f"é {t} end" for t in given])).collect()
    texts = [f"é {t} end" for t in given]
    assert all(texts[r["doc_id"]][r["start"]:].startswith(r["value"]) for r in found)
    for i, value in enumerate(given.values()):
        own = [r for r in found if r["doc_id"] == i]
        assert value in [r["value"] for r in own]
        assert [r["n"] for r in sorted(own, key=lambda r: r["start"])] == list(range(len(own)))


def test_vector_links_match_all_cosines(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 16))
    near = base[:40] + rng.normal(size=(40, 16)) * 0.15
    vectors = np.vstack([base, near, near[:10], base[:1] * 2]).astype(np.float32).tolist()
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], []]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    got = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = {r["vec_id"]: r for r in got.collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    group = np.arange(len(vectors))
    for _ in range(20):
        group = np.array([min([group[i], *group[links[i]]]) for i in range(len(group))])
    assert [got[i]["n_links"] for i in range(len(vectors))] == links.sum(axis=1).tolist()
    assert [got[i]["component_id"] for i in range(len(vectors))] == group.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(len(vectors), len(rows)))


def test_long_near_copies_are_linked(spark):
    """Sets on both sides of the size at which signatures change, near enough and not."""
    rng = random.Random(6)
    texts = []
    for length, changes in ((1001, 6), (1001, 60), (4000, 60), (4000, 300)):
        words = [str(rng.randrange(10 ** 6)) for _ in range(length)]
        other = words[:-4]
        for at in rng.sample(range(len(other)), changes):
            other[at] = "changed"
        texts += [" ".join(words), " ".join(other)]
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in map(str.split, texts)]
    got = {r["doc_id"]: r["component_id"] for r in
           ngram_join.similar_groups(_documents(spark, texts), n=3, percent=90).collect()}
    near = [100 * len(x & y) >= 90 * len(x | y) for x, y in zip(sets[::2], sets[1::2])]
    assert near == [True, False, True, False]
    assert got == {i: i - 1 if i % 2 and near[i // 2] else i for i in range(len(texts))}


def test_vector_links_across_many_lists(spark, monkeypatch):
    """Neighbours on either side of a border between lists count once for each of them."""
    monkeypatch.setattr(vector_links, "LIST_LENGTH", 40)
    rng = np.random.default_rng(8)
    base = rng.normal(size=(250, 24))
    vectors = np.repeat(base, 4, axis=0) + rng.normal(size=(1000, 24)) * 0.25
    vectors = np.vstack([vectors, vectors[:30]]).astype(np.float32)
    rows = list(enumerate(vectors.tolist()))
    got = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = {r["vec_id"]: r["n_links"] for r in got.collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert links.sum() > 1000
    assert [got[i] for i in range(len(vectors))] == links.tolist()


def test_empty_tables_give_empty_results(spark, vocabulary_file, scratch):
    none = _documents(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    spans = personal_data.personal_spans(none)
    for result in (ngram_join.similar_groups(none), packing.pack_documents(none, vocabulary_file), spans,
                   personal_data.redact(none, spans), language_model.score_texts(none),
                   mixing.mix_sources(none), vector_links.link_vectors(vectors),
                   quality.quality_scores(none, quality.fit_quality_model(none, labels)),
                   fingerprints.fingerprints(none, "doc_id", ["text"]), secrets.find_candidates(none)):
        assert result.count() == 0


def test_repeated_rows_and_missing_ids(spark, vocabulary_file):
    # Made-up contact data and a made-up key; three rows repeat one document, two have no id.
    text = f"write to ann.b@x.example.org {'k3y' * 9} or {'w0rd' * 6} again"
    rows = [(1, text, "a")] * 3 + [(2, "one two three", "a"), (None, text, "b"), (None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(2)
    ids = sorted(str(r[0]) for r in rows)

    def returned(result):
        return sorted(str(r["doc_id"]) for r in result.collect())

    assert returned(ngram_join.similar_groups(documents)) == ids
    assert returned(language_model.score_texts(documents)) == ids
    spans = personal_data.personal_spans(documents)
    assert returned(spans) == ids
    hidden = personal_data.redact(documents, spans)
    assert returned(hidden) == ids and hidden.where("text like '%ann.b@%'").count() == 0
    assert returned(mixing.mix_sources(documents)) == ids
    found = secrets.find_candidates(documents).collect()
    assert len(found) == 8 and all(text[r["start"]:].startswith(r["value"]) for r in found)
    packed = packing.pack_documents(documents, vocabulary_file)
    assert returned(packed) == ids
    vectors = [(1, [1.0, 0.0])] * 2 + [(2, [1.0, 0.1]), (None, [1.0, 0.0]), (None, None)]
    links = vector_links.link_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    assert sorted(map(str, ([r["vec_id"], r["n_links"], r["component_id"]] for r in links.collect()))) == [
        "[1, 2, 1]", "[1, 2, 1]", "[2, 2, 1]", "[None, 0, None]", "[None, 0, None]"]
