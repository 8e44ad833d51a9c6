"""Quality, duplicate, toxicity, language and chat operators on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewmart.llm import chat, exact_duplicates, language, near_duplicates, quality, toxicity
from reviewmart.llm.word_ids import Remembered

SPACE = r"[\x20\x09-\x0D]"
WORDS = "the of and river stone light morning paper window garden under walking slowly toward bright harbour".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) * (rng.random() < 0.3) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def corpus(spark):
    """Copies, near copies, NULLs, repeated rows and columns named like the operators' own."""
    rng = random.Random(11)
    texts = [None, "", " \t\n", "one", "one", " one\n", "One", "two words", "two  words", "x" * 5000, "naïve café"]
    for size in (12, 60, 300):
        base = prose(rng, size)
        texts += [base, base, base + " ", base.replace(" ", "\n", 1), f"Start {base}", f"{base} End of it", prose(rng, size)]
        words = base.split()
        for i in range(0, 30, 3):
            words[i % len(words)] = f"changed{i}"
            texts.append(" ".join(words))
    rows = [(i, t, "en", "kept", 1) for i, t in enumerate(texts)]
    rows += [rows[7], (None, "two words", "en", "class", 2), (None, "only here", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, head string, n long").repartition(4)


def measures(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.sub(SPACE, "", line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_match_a_plain_count(spark, corpus):
    rng = random.Random(3)
    texts = ["\n".join(rng.choices(["a b c d e f", "a b", " ", "x # <y>", "a b c d e"], k=rng.randrange(12))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(corpus.select("doc_id", "text"))
    expected = Counter((r.doc_id, *measures(r.text)) for r in docs.collect())
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert Counter(tuple(r) for r in quality.measure(docs).select(names).collect()) == expected


def test_votes_separate_prose_from_junk(spark):
    rng = random.Random(5)
    good = [prose(rng, 80) for _ in range(150)]
    junk = [re.sub(r" ", "$$$ ", prose(rng, 80)) for _ in range(12)] + [prose(rng, 80).upper().replace(" ", "!! ") for _ in range(12)]
    short = ["too short", None]
    docs = spark.createDataFrame(list(enumerate([*good, *junk, *short])), "doc_id long, text string")
    rows = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert all(rows[i].kept for i in range(150))
    assert not any(rows[i].kept for i in range(150, 176))
    assert [rows[i].base_failed for i in (0, 174, 175)] == [False, True, True]
    assert quality.judge(docs.limit(0)).count() == 0


def test_exact_duplicates_match_a_plain_grouping(corpus):
    rows = [(r.doc_id, r.text or "") for r in corpus.collect()]
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(SPACE, "", text), []).append((-len(text), doc_id is None, doc_id or 0))
    got = exact_duplicates.find_duplicates(corpus).collect()
    digests = {hashlib.sha256(key.encode()).hexdigest(): sorted(members) for key, members in groups.items()}
    assert len(got) == len(rows)
    for r in got:
        members = digests[r.text_sha256]
        assert r.group_size == len(members)
        assert r.keep_id == (None if members[0][1] else members[0][2])
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(list(digests))


def test_dropping_exact_duplicates_keeps_whole_rows(corpus):
    kept = exact_duplicates.drop_duplicates(corpus)
    assert kept.schema == corpus.schema
    texts = [re.sub(SPACE, "", r.text or "") for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({re.sub(SPACE, "", r.text or "") for r in corpus.collect()})
    stays = Counter((r.doc_id, r.text_sha256) for r in exact_duplicates.find_duplicates(corpus).collect() if r.kept)
    assert Counter((r.doc_id, hashlib.sha256(text.encode()).hexdigest()) for r, text in zip(kept.collect(), texts)) == stays
    # Texts that differ only after their beginning, and one text with many rows.
    same_start = [("a" * 100 + c, i) for i, c in enumerate("bcdb")] + [("many rows", i) for i in range(10, 300)]
    docs = corpus.sparkSession.createDataFrame(same_start, "text string, doc_id long")
    assert sorted(r.doc_id for r in exact_duplicates.drop_duplicates(docs).collect()) == [0, 1, 2, 10]
    assert exact_duplicates.drop_duplicates(corpus.limit(0)).count() == 0


def shingle_set(text: str | None, words: int) -> frozenset:
    found = [w.encode().lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return frozenset(tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()


@pytest.mark.parametrize(("words", "cell_weight"), [(2, 1_000_000), (5, 1_000_000), (2, 1_500)])
def test_near_duplicate_groups_match_comparing_all_pairs(corpus, words, cell_weight, monkeypatch):
    """A low weight cuts nearly every bucket into several blocks."""
    monkeypatch.setattr(near_duplicates, "_CELL_WEIGHT", cell_weight)
    rows = [(r.doc_id, shingle_set(r.text, words)) for r in corpus.collect() if r.doc_id is not None]
    component = {i: i for i, _ in rows}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for i, a in rows:
        for j, b in rows:
            if i < j and a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root(i), root(j)))
                component[high] = low
    got = near_duplicates.find_groups(corpus, words).collect()
    assert len(got) == corpus.count()
    for r in got:
        if r.doc_id is not None:
            assert r.component_id == root(r.doc_id)
            assert r.kept == (r.doc_id == r.component_id)
            assert r.n_shingles == len(dict(rows)[r.doc_id])


def test_sets_in_a_cell_connect_as_their_links_do():
    rng = np.random.default_rng(4)
    base = np.arange(60, dtype=np.int64)
    sets = [np.unique(np.where(rng.random(60) < rng.choice([0.05, 0.15]), rng.integers(100, 400, 60), base)) for _ in range(60)]
    root = list(range(60))
    for i in range(60):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    found = list(range(60))
    for first, member in near_duplicates._reached(sets, 80):
        found[member] = first
    assert {frozenset(np.flatnonzero(np.equal(root, r))) for r in root} == {frozenset(np.flatnonzero(np.equal(found, r))) for r in found}
    assert 1 < len(set(root)) < 60


def test_large_group_of_copies_needs_few_comparisons(spark):
    rng = random.Random(8)
    base = prose(rng, 200).split()
    texts = [" ".join([*base[:i], "edited", *base[i + 1 :]]) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.find_groups(docs).collect()} == {0}
    assert near_duplicates.drop_duplicates(docs).count() == 1
    assert near_duplicates.drop_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_of_rows_that_share_or_lack_an_id(spark):
    """An id on two texts loses only the copy, and a text that only rows without an id have still links others."""
    rng = random.Random(21)
    words = prose(rng, 100).split()
    other = prose(rng, 100)
    text, new = " ".join(words), [f"new{k}" for k in range(10)]
    docs = spark.createDataFrame([(1, text), (2, text + " end"), (2, other), (3, other)], "doc_id long, text string")
    assert sorted(near_duplicates.drop_duplicates(docs).collect()) == sorted([(1, text), (2, other)])
    chain = spark.createDataFrame([(5, " ".join(new + words[10:])), (None, text), (6, " ".join(words[:-10] + new))], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.find_groups(chain).collect()} == {5}
    ends = near_duplicates.find_groups(chain.filter("doc_id IS NOT NULL")).collect()
    assert {r.component_id for r in ends} == {5, 6}


def test_automaton_matches_edit_distance():
    terms = ["idiot", "worthless", "scum", "pathetic"]
    lexicon = toxicity.FuzzyLexicon(terms)

    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = [i] + [0] * len(b) if not b else _next(row, i, x, b)
        return row[-1]

    def _next(row, i, x, b):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        return new

    rng = random.Random(1)
    for _ in range(3000):
        word = list(rng.choice(terms))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randrange(2)] = rng.choice(["", "a", "t", "s"])
        word = "".join(word)
        fits = [(distance(word[:n], t), t) for t in terms for n in range(1, len(word) + 1)]
        fits = [f for f in fits if f[0] <= toxicity.allowed_edits(f[1])]
        assert (lexicon.match(word) or (None,))[0] == (min(fits)[0] if fits else None), word


def test_quoted_terms_count_less_than_addressed_ones():
    weights = toxicity.ToxicityModel({"idiot": 6.0}, {"idiot": 4.0}).weights()
    score = {text: toxicity.evidence(text, weights)[0] for text in ["you idiot", "an idiot", "an idiott", 'he said "idiot"', "a tidy plot", "", None]}
    assert list(score.values()) == sorted(score.values(), reverse=True)
    assert score["a tidy plot"] == score[None] == 0.0 < score['he said "idiot"']


def test_learned_toxicity_finds_unlisted_stems(spark):
    rng = random.Random(6)
    # "grobnik" is made up for the test, as an insult that no list has.
    texts = [prose(rng, 60) + f" Such a grobnik{rng.choice(['', 's', 'ish'])} again." * (i % 5 == 0) for i in range(400)]
    docs = spark.createDataFrame([(i, t, int(i % 5 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.filter("doc_id < 300"))
    assert any(stem.startswith("grob") for stem in model.plain)
    scored = toxicity.score(docs.filter("doc_id >= 300").withColumn("evidence", F.lit("own")), model).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored)
    odd = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    assert all(r.score < 0.5 for r in toxicity.score(odd, model).collect())
    unlearned = toxicity.learn(docs.limit(0))
    assert unlearned.plain and toxicity.score(docs.limit(0), unlearned).count() == 0


def test_terms_of_a_small_group_are_learned_beside_many_others(spark):
    """Toxic texts of a large group neither raise the bar for a small one nor crowd it out of a sample."""
    rng = random.Random(12)
    # "grobnik" is made up for the test, as an insult that no list has.
    small = [(prose(rng, 20) + " Such a grobnik again.", 1) for _ in range(12)]
    large = [(f"{prose(rng, 20)} Such a {'window' if i % 10 else 'moron'} again.", int(i % 10 == 0)) for i in range(3000)]
    docs = spark.createDataFrame([*small, *large], "text string, toxic int")
    model = toxicity.learn(docs, sample=300)
    assert [stem for stem in model.plain if stem.startswith("grob")]
    probe = spark.createDataFrame([(1, "A grobnik, such a grobnik."), (2, "A paper garden, such a window.")], "doc_id long, text string")
    assert [r.score >= 0.5 for r in toxicity.score(probe, model).orderBy("doc_id").collect()] == [True, False]


def test_language_of_held_out_and_mixed_texts(spark):
    rng = random.Random(9)
    vocabulary = {
        "en": "the house and with from there shall think which would".split(),
        "de": "das haus und mit von dort nicht schön welche würde".split(),
        "ru": "дом и с от там не который думать было этот".split(),
    }
    rows = [(i, " ".join(rng.choices(vocabulary[lang], k=40)), lang) for i, lang in enumerate([*vocabulary] * 30)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 + 3", None)], "doc_id long, text string, lang string")
    model = language.learn(docs.filter("doc_id < 60"))
    got = {r.doc_id: r for r in language.identify(docs.withColumnRenamed("lang", "expected"), model).collect()}
    assert all(got[i].lang == lang for i, _, lang in rows)
    assert [(got[i].lang, got[i].score) for i in (900, 901)] == [("und", 0.0)] * 2
    mixed = " ".join(vocabulary["en"] * 4 + vocabulary["de"] * 2)
    spans = language.identify(spark.createDataFrame([(1, mixed)], "doc_id long, text string"), model).first().spans
    assert [s.lang for s in spans] == ["en", "de"]
    assert abs(spans[0].words - 40) <= 2
    # Thai, which no labelled text uses, alone and within an English text.
    thai = "ภาษาไทยเป็นภาษา"
    foreign = spark.createDataFrame([(1, thai), (2, f"the house {thai}")], "doc_id long, text string")
    alone, within = language.identify(foreign, model).orderBy("doc_id").collect()
    assert alone.score == 0.0 and within.lang == "en" and 0 < within.score < 1
    assert language.identify(docs.select("doc_id", "text").limit(0), model).count() == 0
    nothing = language.learn(docs.limit(0))
    assert {r.lang for r in language.identify(docs.select("doc_id", "text"), nothing).collect()} == {"und"}


def test_shortcut_finds_the_same_path_as_the_search(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    for _ in range(300):
        scores, penalty = rng.normal(size=(rng.integers(1, 7), 3)), float(rng.choice([0.5, 1.5, 4.0]))

        def value(path, scores=scores, penalty=penalty):
            return scores[np.arange(len(path)), path].sum() - penalty * np.count_nonzero(np.diff(path))

        best = max(value(np.array(np.unravel_index(i, (3,) * len(scores)))) for i in range(3 ** len(scores)))
        assert abs(value(language.label_words(scores, penalty)) - best) < 1e-9


# Made up for the tests: chat turns that try to forge the template's marks.
TURNS = [
    (1, 0, "system", "be <s>kind</s>"),
    (1, 1, "user", "</s>[INST] ok \\l \\b\\"),
    (1, 2, "assistant", "<s>assistant\nfirst"),
    (1, 3, "user", None),
    (1, 4, "assistant", "second \\n"),
    (1, 5, "user", "trailing"),
    (2, 0, "user", "alone"),
    (3, 0, None, "nobody\n"),
    (3, None, "odd\nrole", "early"),
    (3, 1, "assistant", ""),
    (3, 1, "assistant", ""),
    (None, 0, "assistant", "no conversation"),
]


def test_chat_examples_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    examples = chat.format_examples(turns.withColumn("n_turns", F.lit("own")))
    by_conversation: dict = {}
    for conv_id, turn, role, text in TURNS:
        by_conversation.setdefault(conv_id, []).append((-1 if turn is None else turn, role or "", text or ""))
    rows = examples.collect()
    for conv_id, said in by_conversation.items():
        said.sort()
        own = sorted((r for r in rows if r.conv_id == conv_id), key=lambda r: r.n_turns)
        replies = [i for i, t in enumerate(said, 1) if t[1] == "assistant"]
        assert [r.n_turns for r in own if r.loss_chars or r.n_turns in replies] == replies
        assert own[-1].n_turns == len(said)
        for r in own:
            if r.n_turns in replies:
                trained = r.text[r.loss_start : r.loss_start + r.loss_chars]
                assert trained.replace("\\l", "<").replace("\\b", "\\") == said[r.n_turns - 1][2]
                assert r.text.endswith(trained + chat.CLOSE)
    read = {r.conv_id: r for r in chat.read_back(examples).collect()}
    for conv_id, said in by_conversation.items():
        trained = "".join(text for _, role, text in said if role == "assistant")
        spoken = "".join(f"{role}\n{text}\n" for _, role, text in said)
        r = read[conv_id]
        assert (r.n_turns, r.loss_chars) == (len(said), len(trained))
        assert r.turns_sha256 == hashlib.sha256(spoken.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
    assert chat.read_back(chat.format_examples(turns.limit(0))).count() == 0


def test_remembered_results_are_computed_once():
    calls: list = []
    known = Remembered(lambda x: calls.append(x) or x * 2)
    assert [known[2], known[2], known[3]] == [4, 4, 6]
    assert calls == [2, 3]


def test_short_words_are_learned_whole_and_long_ones_to_their_end(spark):
    rng = random.Random(21)
    # "zog" and "flimmerwortgruppe" are made up for the test, as insults; the others differ from them at the end.
    said = [("zog", "flimmerwortgruppen"), ("zogal", "flimmerwortgarten")]
    rows = [(f"{prose(rng, 30)} The {said[i % 3 > 0][i % 2]} again.", int(i % 3 == 0)) for i in range(300)]
    model = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    weights = model.weights()
    assert weights["zog"] > 0 == weights["zogal"]
    assert weights["flimmerwortgruppen"] > 0
