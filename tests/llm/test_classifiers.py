"""Language, quality and toxicity: accuracy on texts kept out of training, and odd rows."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adlog.llm import boosted_trees, language, quality, toxicity
from adlog.llm.frames import FILTER_BITS, fold
from adlog.llm.text import word_codes, words
from adlog.sources.workspace import WorkTables

# Made-up syllables, different for each invented language.
SYLLABLES = {"aa": ["the", "an", "ou", "sh", "er"], "bb": ["que", "eau", "ré", "oi", "le"], "cc": ["und", "sch", "ich", "ö", "ß"]}
INSULTS = ["grubbel", "snorkface"]  # made up for the test


def made_up_text(draw, lang, words):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts with language, quality (bad ones repeat a word) and toxicity (toxic ones insult)."""
    draw, rows = random.Random(4), []
    for doc in range(600):
        lang = draw.choice(list(SYLLABLES))
        text = made_up_text(draw, lang, draw.randint(5, 120))
        good, toxic = int(draw.random() < 0.8), int(draw.random() < 0.3)
        if not good:
            text = " ".join(text.split()[:3] * 20)
        if toxic:
            text = text.replace(" ", f" {draw.choice(INSULTS)} ", 2)
        rows.append((doc, text, lang, good, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int").cache()


@pytest.fixture
def odd(spark):
    rows = [(None, "the an", 1, "x", 2.0), (1, None, 2, "y", 1.0), (2, "", 3, None, 0.0), (3, "12 !? \n", 4, "", 0.0), (3, "queeau " * 50_000, 5, "", 0.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, `a.b` int, others string, Score double")


def test_language_of_unseen_texts(labelled, odd):
    codes = language.fit(labelled.where(fold(5) != 0))
    unseen = language.with_language(labelled.where(fold(5) == 0), codes)
    assert unseen.where("lang = lang_pred").count() >= 0.95 * unseen.count() > 0
    got = language.with_language(odd, codes)
    assert got.columns == ["doc_id", "text", "a.b", "others", "lang_pred", "score", "ambiguous"]
    assert {r["a.b"]: r.lang_pred for r in got.collect()} == {1: "aa", 2: "und", 3: "und", 4: "und", 5: "bb"}
    assert language.with_language(odd, language.fit(labelled.limit(0))).where("lang_pred != 'und'").count() == 0
    assert language.with_language(odd.limit(0), codes).count() == 0


def test_codewords_differ_in_enough_bits():
    for count in (2, 3, 5, 6, 20):
        words = language.codewords(count)
        apart = (words.shape[1] - words @ words.T) / 2 + np.eye(count) * 99
        assert apart.min() >= (1 if count == 2 else 2)
        assert (np.abs(words.sum(0)) < count).all()


def test_quality_of_unseen_texts(labelled, odd):
    trees = quality.fit(labelled, labelled.where(fold(5) != 0).select("doc_id", F.col("quality").alias("label")))
    unseen = quality.with_quality(labelled.where(fold(5) == 0), trees)
    assert unseen.where("(score >= 0.5) = (quality = 1)").count() >= 0.95 * unseen.count() > 0
    got = quality.with_quality(odd, trees)
    assert got.columns == ["doc_id", "text", "a.b", "others", "score"]
    assert got.where("score between 0 and 1").count() == 5
    none = quality.fit(labelled, labelled.limit(0).select("doc_id", F.lit(1).alias("label")))
    assert {r.score for r in quality.with_quality(odd, none).collect()} == {0.5}


def test_flat_trees_walk_like_a_single_row_does():
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(500, 4))
    trees = boosted_trees.fit(rows, (rows[:, 0] * rows[:, 1] > 0).astype(float))
    for row, score in zip(rows[:50], trees.scores(rows[:50]), strict=True):
        total = trees.base
        for feature, threshold, leaf in zip(trees.feature, trees.threshold, trees.leaf, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + 1 + int(row[feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        assert abs(1 / (1 + np.exp(-total)) - score) < 1e-9


def test_toxicity_of_unseen_texts(labelled, odd):
    labels = labelled.select("doc_id", "toxic")
    model = toxicity.fit(labelled.drop("toxic"), labels.where(fold(3) != 1))
    unseen = toxicity.with_toxicity(labelled.where(fold(3) == 1), model)
    assert unseen.where("(score >= 0.7) = (toxic = 1)").count() >= 0.95 * unseen.count() > 0
    assert toxicity.with_toxicity(odd, model).where("score < 0.7").count() == 5
    nothing = toxicity.fit(labelled.drop("toxic"), labels.limit(0))
    assert toxicity.with_toxicity(odd, nothing).where("score between 0 and 1").count() == 5


def test_rare_insults_are_found(spark):
    """400 insults, two in each toxic text: each is rare, and together they are in all toxic texts."""
    draw, rows = random.Random(8), []
    insults = [f"vex{i}or" for i in range(400)]  # made up for the test
    for doc in range(6000):
        words, toxic = made_up_text(draw, "aa", draw.randint(20, 60)).split(), int(draw.random() < 0.33)
        for insult in draw.sample(insults, 2) if toxic else ():
            words.insert(draw.randint(0, len(words)), insult)
        rows.append((doc, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id >= 1500").select("doc_id", "toxic"))
    unseen = toxicity.with_toxicity(docs.where("doc_id < 1500"), model).select("toxic", (F.col("score") >= 0.7).alias("found")).collect()
    toxic, clean = ([r.found for r in unseen if r.toxic == kind] for kind in (1, 0))
    assert np.mean(toxic) >= 0.95
    assert np.mean(clean) <= 0.01


def test_ratios_are_those_of_two_kneser_ney_models(spark):
    draw = random.Random(9)
    texts = [(" ".join(draw.choices("abcde" if i % 3 else "bcdef", k=12)), int(i % 3 == 0)) for i in range(40)]
    table = spark.createDataFrame(texts, "text string, toxic int").repartition(4)
    work = WorkTables(spark, "test-counts")
    letters = {int(word_codes(words(pa.array([x])), lower=True)[0]) >> 24: x for x in "abcdef"} | {1: "", None: None}
    got = {(letters[r.before], letters[r.word]): r.ratio for r in toxicity._ratios(table, work).collect()}

    pairs = {kind: Counter(p for text, toxic in texts if toxic == kind for p in set(pairwise(["", *text.split()]))) for kind in (1, 0)}

    def chance(kind, before, word):
        own, d = pairs[kind], toxicity.DISCOUNT
        every = pairs[0] | pairs[1]
        if before is None:
            uses, total = sum(w == word for _, w in own), len(own)
            lower, others = sum(w == word for _, w in every) / len(every), len({w for _, w in own})
        else:
            uses, total = own[before, word], sum(n for (b, _), n in own.items() if b == before)
            lower, others = chance(kind, None, word), sum(b == before for b, _ in own)
        return max(uses - d, 0) / total + min(1, d * others / total) * lower if total else lower

    ratio = lambda before, word: np.log(chance(1, before, word) / chance(0, before, word))
    for word in "abcdef":
        assert abs(got[None, word] - ratio(None, word)) < 1e-9
        for before in ["", *"abcdef"]:  # pairs that no text has, too
            assert abs(got[None, word] + got[before, None] + got.get((before, word), 0) - ratio(before, word)) < 1e-9


def test_every_word_counts_for_the_likelihood(spark, monkeypatch):
    """Sums are the same whether tasks hold all ratios, a few or none."""
    texts = [(i, " ".join(random.Random(i).choices("abcde" if i % 3 else "bcdef", k=12)), int(i % 3 == 0)) for i in range(80)]
    docs, found = spark.createDataFrame(texts, "doc_id long, text string, toxic int"), []
    for frequent in (0, 5, 1000):
        monkeypatch.setattr(toxicity, "FREQUENT", frequent)
        model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
        rows = docs.select(F.col("doc_id").alias("key"), "text")
        found.append({r.key: r.likelihood for r in toxicity._sums(rows, model.ratios, model.known, model.frequent).collect()})
    assert all(abs(one[key] - found[0][key]) < 1e-6 for one in found for key in found[0])
    assert np.mean([found[0][i] for i, _, toxic in texts if toxic]) > 0 > np.mean([found[0][i] for i, _, toxic in texts if not toxic])


def test_scores_do_not_depend_on_parts_and_groups(spark, monkeypatch):
    """Texts scored in parts get the scores of texts scored at once, copies, null and empty texts included."""
    texts = [(i, " ".join(random.Random(i).choices("abcde" if i % 3 else "bcdef", k=12)), int(i % 3 == 0)) for i in range(80)]
    docs = spark.createDataFrame([*texts, *texts[:5], (80, None, 0), (81, "", 0), (None, "a b c", 0)], "doc_id long, text string, toxic int")
    monkeypatch.setattr(toxicity, "FREQUENT", 5)
    model, found = toxicity.fit(docs.select("doc_id", "text"), spark.createDataFrame(texts, docs.schema).select("doc_id", "toxic")), []
    for parts, groups in ((1, 1), (3, 7)):
        monkeypatch.setattr(toxicity, "PARTS", parts)
        monkeypatch.setattr(toxicity, "LEAST_GROUPS", groups)
        found.append(sorted(((r.doc_id or 0, r.text or "", r.score) for r in toxicity.with_toxicity(docs, model).collect())))
    assert len(found[0]) == len(found[1]) == 88
    assert all(one[:2] == other[:2] and abs(one[2] - other[2]) < 1e-9 for one, other in zip(*found, strict=True))


def test_texts_send_few_bytes_for_each_code():
    """What texts send to look their word pairs up must stay small, even if all of them are looked up, and spread over all groups."""
    draw = np.random.default_rng(3)
    texts = pa.array([" ".join(f"w{i}" for i in draw.integers(0, 10**6, 2000)) for _ in range(50)])
    nothing = toxicity.Frequent(np.zeros(0, np.uint64), np.zeros(0, np.float32), np.zeros(0, np.float32))
    every = np.full(FILTER_BITS // 8, 255, np.uint8)
    batch = pa.RecordBatch.from_arrays([pa.array(range(50)), texts], ["key", "text"])
    sent = list(toxicity._evidence(every, nothing, 32)([batch]))
    groups = Counter()
    for b in sent:
        if b.column("codes").null_count == 0:
            groups.update(dict(zip(b.column("group").to_pylist(), map(sum, b.column("sizes").to_pylist()), strict=True)))
    codes = groups.total()
    assert codes == 3 * 50 * 2000
    assert len(groups) == 32 and max(groups.values()) < 1.2 * codes / 32
    assert sum(b.nbytes for b in sent) < 8 * codes


def test_language_does_not_depend_on_neighbouring_texts():
    texts = ["no", "", "x", "le chat", "no", "é"]
    kinds, offsets = language._triples(pa.array(texts))
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert kinds[start:end].tolist() == language._triples(pa.array([text]))[0].tolist()
