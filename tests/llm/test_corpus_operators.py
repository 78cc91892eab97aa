"""Corpus operators against brute-force versions, round trips and held-out accuracy; all texts are made up for the tests."""

import os
import random
import re
import zlib
from math import log10

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tillwise.llm import decontamination, language, lm, packing, privacy, simhash, toxicity, vectors

TEXTS = "doc_id long, text string, source string, fingerprint string"
SPACE = "[^\\x20\\x09-\\x0D]+"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def corpus(spark, texts):
    """Documents with an extra column whose name clashes with a result's."""
    return spark.createDataFrame([(i, t, "s", "x") for i, t in texts], TEXTS)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(1)
    words = ["alpha", "Beta,", "gamma", "l'été", "naïve", "42", "x-ray", "<|endoftext|>", "ОК", "it's", "##"]
    long = " ".join(rng.choice(words) for _ in range(9000))
    return [(1, None), (2, ""), (3, " \t\n"), (4, long), (5, long), (6, "one"), (7, "It's  a Test…  é"), (8, "one"), (None, "two words")]


def test_packing_keeps_every_token_once(spark, odd_texts):
    rows = packing.pack_documents(corpus(spark, odd_texts)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc_id, text in odd_texts:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 4096


def test_packing_patterns_leave_little_padding():
    rng = np.random.default_rng(3)
    lengths, counts = np.unique(np.minimum(4096, rng.lognormal(6, 1.2, 20_000).astype(int) + 1), return_counts=True)
    runs = packing.packing_patterns(dict(zip(lengths.tolist(), counts.tolist())), 4096)
    assert (runs["sequences"] * runs["times"]).groupby(runs["length"]).sum().tolist() == counts.tolist()
    assert (lengths * counts).sum() / (4096 * (runs["first"] + runs["sequences"]).max()) > 0.99


def naive_fingerprint(text):
    words = re.findall(SPACE, lower(text))
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_the_definition(spark, odd_texts):
    rows = simhash.near_duplicate_groups(corpus(spark, odd_texts)).collect()
    assert sorted((r.doc_id or 0, r.fingerprint) for r in rows) == sorted((i or 0, f"{naive_fingerprint(t):016x}") for i, t in odd_texts)
    component = {r.doc_id: r.component_id for r in rows}
    assert component[3] == 1 and component[5] == 4 and component[8] == 6 and component[None] is None


@pytest.mark.parametrize("distance", [0, 2])
def test_links_equal_those_of_all_pairs(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for _ in range(170):  # chains and clusters of near values
        prints.add(rng.choice(sorted(prints)) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    prints = sorted(prints)
    nodes = spark.createDataFrame([(i, simhash.signed(p)) for i, p in enumerate(prints)], "node long, fp long")
    found = dict(simhash.linked_groups(simhash.near_links(nodes, distance)).collect())
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= distance:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert [found.get(i, i) for i in range(len(prints))] == group


def test_long_chains_are_one_group(spark):
    links = spark.range(1, 14).selectExpr("id as node", "id - 1 as hub")
    assert {r.component for r in simhash.linked_groups(links).collect()} == {0}


def test_benchmark_hits_match_a_plain_search(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("ab cd ef gh é1".split())
    passage = [word() for _ in range(14)]
    items = [(1, " ".join(passage)), (2, "Short item"), (None, None), (3, "..."), (4, " ".join(passage[:10]))]
    texts = [(1, None), (2, ""), (3, "x " + ", ".join(passage).upper().replace("É", "é") + " y"), (4, "a short-item, SHORT ITEM"), (5, "none")]
    texts += [(i, " ".join(word() for _ in range(400))) for i in range(6, 20)]
    split = lambda t: re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", lower(t))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = {r.doc_id: r.benchmark_hits for r in decontamination.find_contamination(corpus(spark, texts), benchmark, limit=40).collect()}
    for doc_id, text in texts:
        words, hit, found = split(text), set(), set()
        for item, item_text in items:
            own = split(item_text)
            size = min(10, len(own))
            for window in [own[i:i + size] for i in range(len(own) - size + 1)] if own else []:
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == window:
                        hit |= set(range(at, at + size))
                        found.add(str(item))
        got = rows[doc_id]
        assert (got.n_words, got.n_hit, got["items"]) == (len(words), len(hit), sorted(found))
    clean = decontamination.remove_contamination(corpus(spark, [(1, "Keep this text. A short item! And this; more words follow.")]), benchmark)
    assert clean.first().text == "Keep this text. A ! And this; more words follow."


def test_languages_of_mixed_and_held_out_texts(spark):
    rng = random.Random(2)
    sounds = {"aa": "tho rin wes", "bb": "uxé quo ñar", "cc": "щик ово при"}
    speak = lambda lang, n: " ".join("".join(rng.choices(sounds[lang].split(), k=rng.randint(1, 3))) for _ in range(n))
    rows = [(i, speak(lang, 20), lang) for i in range(60) for lang in [rng.choice(list(sounds))]]
    rows += [(100, None, "aa"), (101, "12 ...", "aa"), (102, speak("aa", 30) + " " + speak("bb", 12), None), (103, "漢字", None)]
    found = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:60])
    assert found[100].lang_pred == found[101].lang_pred == "und" and found[103].lang_pred in sounds
    assert found[102].span_langs == ["aa", "bb"] and found[102].span_words == [30, 12]
    nothing = language.identify_languages(spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string")).first()
    assert nothing.lang_pred == "und"


def test_toxicity_learns_pairs_of_terms(spark):
    """Neither word alone is toxic, both together are: no sum of word weights can tell."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(900):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        words = [rng.choice("red green blue tree house".split()) for _ in range(12)] + ["insultword"] * a + ["groupword"] * b
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(a and b)))
    docs = corpus(spark, rows + [(1000, None), (1001, "")])
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    held_out = [(i, y) for i, y in labels if scored[i].held_out]
    assert len(held_out) > 200 and sum(scored[i].predicted == y for i, y in held_out) / len(held_out) > 0.95
    assert 0 <= scored[1000].score == scored[1001].score <= 1
    unlabelled = toxicity.score_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert unlabelled.where("predicted = 1").count() == 0


def test_toxicity_decides_alike_on_small_and_large_inputs(spark):
    """Two of five texts with the word murky are toxic, which is no reason to flag them, however many texts there are."""
    texts = [("murky", 1)] * 32 + [("insultword", 1)] * 18 + [("murky", 0)] * 48 + [("green", 0)] * 352
    decisions = []
    for copies in (1, 10):
        rows = [(i, f"{word} tree house", toxic) for i, (word, toxic) in enumerate(texts * copies)]
        labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int")
        machine = toxicity.fit_toxicity(corpus(spark, [r[:2] for r in rows]), labels, sample_rows=400)
        probes = corpus(spark, enumerate(["murky tree house", "insultword tree house", "green tree house"]))
        decisions.append([r.score > 0.7 for r in probes.orderBy("doc_id").select(toxicity.toxicity_column("text", machine).alias("score")).collect()])
    assert decisions == [[False, True, False]] * 2


def test_text_scores_match_their_definition(spark, odd_texts):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(60)]
    texts = odd_texts[:8] + [(i, " ".join(words[min(59, int(rng.expovariate(0.1)))] for _ in range(30)) + f" only{i}") for i in range(10, 60)]
    rows = lm.score_texts(corpus(spark, texts), own_classes=8, endings=4, known_words=20).collect()
    tokens = {i: [*re.findall(SPACE, lower(t)), None] for i, t in texts}
    counts = {}
    for i, _ in texts:
        if zlib.crc32(str(i).encode()) % 7 != 2:
            for t in tokens[i]:
                counts[t] = counts.get(t, 0) + 1
    n, kinds = sum(counts.values()), len(counts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), n)
        assert r.base_score == pytest.approx(sum(log10((counts.get(t, 0) + 1) / (n + kinds + 1)) for t in own))
        assert r.score < 0


def test_neural_model_is_normalised_and_learns_successions():
    successions = np.full((6, 6), 1.0)
    successions[np.arange(6), (np.arange(6) + 1) % 6] = 200
    table = lm.train_log_bilinear(successions)
    assert np.allclose((10**table).sum(axis=1), 1)
    assert (table.argmax(axis=1) == (np.arange(6) + 1) % 6).all()


def test_nearest_vectors_equal_a_full_search(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in rng.normal(0, 0.3, 8).astype(np.float32)]) for i in range(400)]
    rows += [(i, rows[50][1]) for i in range(400, 500)]  # a third of equal vectors
    odd = [(500, None), (501, [1.0, None] * 4), (502, [float("nan")] * 8), (503, [float("inf")] * 8), (None, rows[0][1]), (550, [0.0] * 8)]
    found = vectors.nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), block_rows=150, block_queries=4)
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found.collect())
    values = {i: [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v] for i, v in rows + odd[-1:]}
    wanted = []
    for q in (i for i in values if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(values[q], v)), i) for i, v in values.items() if i != q)[:5]
        wanted += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == sorted(wanted)
    assert found.count() == len(wanted) and sorted(r.score for r in found.select("score").collect()) == sorted(w[3] for w in wanted)


def test_repeated_vectors_lose_no_neighbours(spark):
    rows = [(i, [i / 8, 0.5]) for i in range(1, 8)]
    rows += [(50, [1.0, 0.0])] * 3 + [(7, [7 / 8, 0.5])] * 2  # repeated rows count once
    rows += [(100, [-1.0, 0.0]), (100, [0.0, -1.0])]  # two vectors of one id are two queries
    found = vectors.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=3).collect()
    assert sorted((r.rank, r.vec_id) for r in found if r.query_id == 50) == [(1, 7), (2, 6), (3, 5)]
    assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == 100) == [
        (1, 1, -32 * 256), (1, 50, 0), (2, 1, -128 * 256), (2, 2, -64 * 256), (3, 2, -128 * 256), (3, 3, -96 * 256)]


def test_surrogates_keep_format_distinctness_and_reference(spark):
    # invented people, numbers and addresses
    text = ("Ms. Anna Torvald (anna.torvald7@mail.example.com) called +1 (017) 555-7713 from 97.51.17.173. "
            "Torvald paid with 4111 1111 1111 1111; order 1234567890123456 is no card. ANNA.TORVALD7@mail.example.com")
    new, = (r.text for r in privacy.replace_personal_data(corpus(spark, [(1, text)]), "k").collect())
    for value in ("Torvald", "torvald7", "555-7713", "97.51.17.173", "4111 1111 1111 1111"):
        assert value not in new
    assert "order 1234567890123456 is no card" in new
    match = re.fullmatch(r"Ms\. (\w+) (\w+) \((\S+)@\S+\.com\) called \+1 \(\d{3}\) \d{3}-\d{4} from [\d.]+\. (\w+) paid with ([\d ]{19}); .* (\S+)@\S+", new)
    assert match[1] in privacy.GIVEN["f", "Latin"] and match[2] == match[4] and match[3] == match[6].lower()
    assert privacy.sums_to_ten(match[5].replace(" ", ""))
    key = b"k" * 32
    phones = {privacy.surrogate("phone", f"555-{i:03}-{j:04}", key) for i in range(10) for j in range(1000)}
    assert len(phones) == 10_000
    clean = [(1, None), (2, ""), (3, "version 1.2.3, 20 May"), (4, "x" * 100_000)]
    assert sorted(r.text or "" for r in privacy.replace_personal_data(corpus(spark, clean), "k").collect()) == sorted(t or "" for _, t in clean)


@pytest.mark.parametrize("number", [  # all invented
    "+15551234567", "+1 (017) 555-7713", "+49 30 12345678", "+33 1 23 45 67 89", "+44 20 7946 0958", "+44 (0)20 7946 0958", "+34 612 345 678",
    "+4915112345678", "0049 30 12345678", "+352 123 456", "(017) 555-7713", "555-123-4567", "01 23 45 67 89", "01.23.45.67.89", "0123456789",
    "030 12345678", "030/12345678", "(030) 123456", "0171 1234567", "0171-1234567", "01711234567", "020 7946 0958", "07700 900123",
    "612 345 678", "912 34 56 78", "91 234 56 78"])
def test_phone_numbers_of_all_layouts_are_found(number):
    assert [e[2:] for e in privacy.find_entities(f"Call {number}, or 2024.")] == [("phone", number)]
    assert [e.value for e in privacy.find_entities(f"({number}) 12")] == [number]
    new = privacy.surrogate("phone", number, b"k")
    assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", number) and new[-6:] != number[-6:]


def test_other_numbers_are_no_phone_numbers():
    for text in ("05.06.2023 14:30", "2024-01-05 10:11:12", "1 234 567 890", "3.14159265358", "612.345.678", "12,345,678.90", "1990-2024", "ISBN 978-3-16-148410-0"):
        assert not privacy.find_entities(text), text
    assert privacy.identity("phone", "+49 (30) 123-456") == privacy.identity("phone", "0049 30 123456")
    same = [privacy.identity("phone", privacy.surrogate("phone", n, b"k")) for n in ("+49 30 123456", "0049 30123456", "+4930123456")]
    assert len(set(same)) == 1 and same[0].startswith("+49")


def test_values_that_collide_get_other_surrogates(spark):
    # invented names and addresses; so many short names that some are respelled as themselves or as another
    names = {a.upper() + b for a in privacy.ALPHABETS[2] for b in privacy.ALPHABETS[1] + privacy.ALPHABETS[2]} | {"Lin", "Sun", "Man", "Peter", "Paul"}
    others = ["10.0.0.1", "10.0.0.2", "李雷@例子.com", "韩梅@例子.com", "a@b.com"]
    texts = [f"Mr {n}" for n in sorted(names)] + others + ["Mr Li met Mr Lin at 10.0.0.01"]
    rows = privacy.replace_personal_data(corpus(spark, enumerate(texts)), "k").collect()
    new = {texts[r.doc_id]: r.text for r in rows}
    assert len(rows) == len(new) == len(set(new.values())) and all(old != text for old, text in new.items())
    assert not set("李雷韩梅") & set("".join(new.values()))
    assert new[texts[-1]] == f"{new['Mr Li']} met {new['Mr Lin']} at {new['10.0.0.1']}"
    assert any(len(new[f"Mr {n}"]) > len(n) + 3 for n in names if n not in privacy.LIST_OF)  # some had to be settled


def test_empty_tables_give_empty_results(spark):
    docs = corpus(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (packing.pack_documents(docs), simhash.near_duplicate_groups(docs), toxicity.score_toxicity(docs, labels),
                   decontamination.contamination_report(docs, benchmark), lm.score_texts(docs), privacy.replace_personal_data(docs, "k"),
                   vectors.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert result.count() == 0
