"""Scores, tokens and fingerprints against plain Python, tiktoken and held-out rows."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import functions as F

from civicpulse.llm import bpe, byte_text, language, perplexity, quality, simhash, text_rules, toxicity

ODD = [None, "", " \n", "a", "é x\x1cy  z", "\n\nx\nx\n \n \n", "same " * 40, "#*$%&|<> a", "a b c d e f g h " * 3, "😀 漢字 'll 12",
       "one two three four " * 5_000]


def _counts(text):
    words, lines, repeated = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set(), set()
    again = 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in lines
            lines.add(line)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    for i in range(len(words) - 7):
        if windows[tuple(words[i : i + 8])] > 1:
            repeated.update(range(i, i + 8))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated)


def test_counts_equal_a_plain_count():
    parts = [text_rules.text_counts(b) for b in byte_text.text_blocks(pa.array(ODD), most=50)]
    found = list(zip(*(np.concatenate([p[name] for p in parts]).tolist() for name in text_rules.COUNTS)))
    assert found == [_counts(text) for text in ODD]


def test_probabilities_after_any_context_sum_to_one(spark):
    texts = ["".join(np.random.default_rng(i).choice(list("abc d\u0436\u6f22"), 40)) for i in range(30)]
    rows = perplexity.train_model(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    sums, seen = Counter(), Counter()
    for key, log in rows:
        sums[key >> 21] += np.exp(log)
        seen[key >> 21] += 1
    # Contexts that the texts continue in every way leave nothing over.
    full = [c for c in sums if seen[c] == len({k & (1 << 21) - 1 for k, _ in rows})]
    assert full and all(abs(sums[c] - 1) < 1e-5 for c in full) and max(sums.values()) < 1 + 1e-5


def test_characters_are_folded_in_every_script():
    block = next(byte_text.text_blocks(pa.array(["Aé1\n", None, "Ж漢😀z"])))
    found, edges = perplexity.characters(block)
    assert "".join(map(chr, found)) == "aé0 ж漢😀z" and edges.tolist() == [0, 4, 4, 8]


def _words(random, letters, count, length):
    return ["".join(random.choice(letters, random.integers(1, length))) for _ in range(count)]


def test_random_letters_are_rejected_in_any_script_and_prose_is_kept(spark):
    # Made-up prose: sentences of a small vocabulary; the noise draws the same letters at random.
    random, rows = np.random.default_rng(7), []
    for language, first, letters, length in (("ru", 0x430, 32, 9), ("zh", 0x4E00, 600, 4), ("en", 0x61, 26, 9)):
        letters = [chr(first + i) for i in range(letters)]
        vocabulary = _words(random, letters, 400, length)
        rows += [(" ".join(random.choice(vocabulary, 150)), language, True) for _ in range(250)]
        rows += [(" ".join(_words(random, letters, 150, length)), language, False) for _ in range(10)]
    docs = spark.createDataFrame(rows, "text string, lang string, found boolean")
    kept = [{tuple(r["doc"]) for r in text_rules.apply_rules(docs, most_sent=most).where("found.kept").select("doc").collect()}
            for most in (10**9, 0)]
    assert kept[0] == kept[1]
    assert sum(r[2] for r in kept[0]) >= 740 and not any(not r[2] for r in kept[0])


def test_rules_reject_noise_and_keep_plain_text(spark):
    random = np.random.default_rng(3)
    syllables = "ba de li mo nu ra se ti vo ka".split()
    plain = [" ".join("".join(random.choice(syllables, 3)) for _ in range(80)) for _ in range(300)]
    noise = [" ".join("".join(random.choice(list("qxzwj%#|"), 6)) for _ in range(80)) for _ in range(6)]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate([*plain, *noise, *ODD])], "doc_id long, text string, lang string")
    kept = {r[0] for r in text_rules.apply_rules(docs).where("found.kept").select("doc.doc_id").collect()}
    assert len(kept & set(range(300))) >= 297 and not kept & set(range(300, 306)) and 306 not in kept


def test_copies_and_small_languages_dont_narrow_the_band(spark):
    random = np.random.default_rng(3)
    syllables = "ba de li mo nu ra se ti vo ka".split()
    plain = [" ".join("".join(random.choice(syllables, 3)) for _ in range(80)) for _ in range(200)]
    rows = [(t, "xx") for t in [*plain, *plain[:1] * 300]] + [(t, f"x{n}") for n in (19, 20, 21, 99, 100) for t in plain[:n]]
    docs = spark.createDataFrame([*rows, (plain[0], None)], "text string, lang string")
    assert text_rules.apply_rules(docs).where("not found.kept").isEmpty()


def test_token_ids_equal_those_of_merging(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokenizer = bpe.BpeTokenizer(spark, ranks)
    texts = [*ODD, "aaaa" * 3_000, "<|endoftext|> unhappiness  \n\n x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", tokenizer.encoded("text"))
    for number, ids, text in docs.select("doc_id", "ids", tokenizer.decoded("ids")).collect():
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(texts[number] or "")
        assert bytes(text).decode() == (texts[number] or "")
    assert docs.where(tokenizer.round_trip("text")["ids"] != F.col("ids")).isEmpty()


def _fingerprint(text):
    words = [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))]
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_a_full_comparison(spark):
    random = np.random.default_rng(5)
    texts = [" ".join(random.choice(list("abcdefgh"), 200)) for _ in range(30)]
    texts += [t + " end" for t in texts[:20]] + [t[:-2] for t in texts[:20]] + ODD + texts[:3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("component", F.lit("x"))
    found = {r["doc_id"]: (r["print"] % (1 << 64), r["component"]) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = [_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert found == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group))}
    assert len(set(group)) < len(set(prints))


def test_common_bands_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 16)
    prints = [(1 << a | 1 << b) for a in range(20) for b in range(a)]
    rows = spark.createDataFrame(list(enumerate(prints)), "id long, print long")
    linked = {x for r in simhash.fingerprint_links(rows).collect() for x in (r["a"], r["b"])}
    assert linked == set(range(len(prints)))


def _labelled(spark, good, bad):
    rows = [(i, text, label) for i, (text, label) in enumerate([(t, 1) for t in good] + [(t, 0) for t in bad])]
    return spark.createDataFrame([*rows, (-1, None, 1), (-2, "", 0), (-3, "text", None)], "doc_id long, text string, label int")


def test_quality_model_tells_held_out_texts_apart(spark):
    random = np.random.default_rng(9)
    words = "sun moon tree river stone bird cloud rain".split()
    good = [" ".join(random.choice(words, 30)) for _ in range(120)]
    bad = [" ".join(f"{w}%%%" for w in random.choice(words, 30)) for _ in range(60)] + [f"{random.choice(words)} " * 30 for _ in range(60)]
    rows = _labelled(spark, good, bad)
    model = quality.train_quality_model(rows.where("doc_id % 3 != 0"))
    scores = rows.where("doc_id % 3 = 0 and doc_id >= 0").select("label", quality.quality_probability(rows, model)).collect()
    assert all((score > 0.5) == (label == 1) for label, score in scores)
    assert all(0 <= r[0] <= 1 for r in rows.select(quality.quality_probability(rows, model)).collect())


def test_later_links_of_the_chain_see_earlier_probabilities():
    random = np.random.default_rng(2)
    first = random.integers(0, 2, 400)
    examples = [np.array([10 + f]) for f in first]
    model = toxicity.fit_chain(examples, np.column_stack([first, first]).astype(float), ["a", "b"], bits=8)
    assert np.abs(model.links[1].weights[256:266]).max() > 0
    blocks = iter([(np.array([10, 11]), np.array([0, 1]), 3)])
    found = toxicity.chain_probabilities(blocks, model)
    assert found.shape == (3, 2) and found[0].max() < 0.5 < found[1].min()


def test_languages_of_held_out_texts(spark):
    random = np.random.default_rng(4)
    # Invented languages: each has syllables of its own.
    syllables = {"en": "the ing wh", "de": "sch ung ei", "fr": "eau oi ou", "es": "ción ar os"}
    rows = [(i, " ".join("".join(random.choice(syllables[lang].split(), 2)) for _ in range(40)), lang)
            for i, lang in enumerate(list(syllables) * 60)]
    docs = spark.createDataFrame([*rows, (-1, None, "en"), (-2, "12 %", "de"), (-3, "the", None)], "doc_id long, text string, lang string")
    model = language.train_language_model(docs.where("doc_id % 3 != 0"))
    found = docs.select("doc_id", "lang", language.predicted_language(docs, model).alias("p")).collect()
    assert all(r["p"]["language"] == r["lang"] for r in found if r["doc_id"] >= 0)
    assert {r["p"]["language"] for r in found if r["doc_id"] in (-1, -2)} == {"und"}
    assert language.train_language_model(docs.limit(0)) is None


def test_the_rarest_of_many_languages_is_learned(spark):
    # Made-up languages, each with a few syllables of its own.
    random = np.random.default_rng(4)
    letters, rows = list("abcdefghijklmnopqrstuvwxyz"), []
    for number in range(250):
        syllables = ["".join(random.choice(letters, 3)) for _ in range(12)]
        for copy in range(4 if number == 249 else 6):
            rows.append((len(rows), " ".join("".join(random.choice(syllables, 2)) for _ in range(60)), f"made-up {number}", copy == 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, held_out boolean")
    model = language.train_language_model(docs.where("not held_out"))
    found = docs.where("held_out").select("lang", language.predicted_language(docs, model)["language"].alias("p")).collect()
    wrong = [r["lang"] for r in found if r["lang"] != r["p"]]
    assert len(wrong) <= 5 and "made-up 249" not in wrong


def test_quality_rules_take_one_python_worker_a_task(spark):
    docs = spark.createDataFrame([(1, "en", "one two three " * 9)], "doc_id long, lang string, text string")
    plan = text_rules.apply_rules(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
