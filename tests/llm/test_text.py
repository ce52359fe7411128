"""Text operators against brute-force versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import bpe, chat, language, near_duplicates, personal_data
from tarmac.llm.worker_memory import releasing_memory

WORDS = ["alpha", "beta", "Gamma", "delta", "eps", "zeta", "eta", "theta", "iota", "kappa", "mu", "nu"]


def _text(rng, length):
    return " ".join(rng.choice(WORDS) for _ in range(length))


def _shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def _components(texts, words):
    """Least id reachable by links, comparing every pair."""
    sets = {i: _shingles(t, words) for i, t in texts.items()}
    label = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if label[b] < label[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("block_texts", [256, 6])
def test_near_duplicates_equal_comparing_all_pairs(spark, monkeypatch, block_texts):
    """Small blocks make families span several of them."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    rng = random.Random(3)
    texts = {0: None, 1: "", 2: " \n", 3: "one two", 4: "ONE\ttwo", 5: "one", 6: "x " * 5000}
    for family in range(3):
        words = _text(rng, 120).split()
        for copy in range(14):
            changed = list(words)
            for at in rng.sample(range(120), rng.choice([0, 1, 2, 3, 5])):
                changed[at] = f"w{rng.randrange(9)}"
            texts[10 + 20 * family + copy] = " ".join(changed)
    df = spark.createDataFrame(list(texts.items()), "id long, text string")
    rows = near_duplicates.near_duplicates(df, words=4).collect()
    assert {r.id: r.component_id for r in rows} == _components(texts, 4)
    assert all(r.n_shingles == len(_shingles(texts[r.id], 4)) for r in rows)
    assert all(r.kept == (r.id == r.component_id) for r in rows)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (9, "A b c d e f")]
    df = spark.createDataFrame(rows, "id long, text string")
    found = sorted((r.id or 0, r.component_id, r.kept) for r in near_duplicates.near_duplicates(df).collect())
    assert found == [(0, None, True), (7, 7, True), (7, 7, True), (9, 7, False)]
    assert near_duplicates.near_duplicates(df.limit(0)).count() == 0


def test_sketches_fill_every_bin_and_estimate_similarity():
    rng = np.random.default_rng(1)
    shared = rng.integers(1, 2 ** 62, 900).astype(np.uint64)
    sets = [np.unique(np.append(shared, rng.integers(1, 2 ** 62, 100).astype(np.uint64))) for _ in range(2)]
    bins = near_duplicates.sketch([*sets, sets[0][:1]])
    assert (bins != near_duplicates._EMPTY).all()
    assert abs((bins[0] == bins[1]).mean() - 900 / 1100) < 0.08


ODD_TEXTS = ["", None, "aaaa aaaaaaa", "it's We'LL ΣΑΣ İstanbul", "<|endoftext|>x<|ENDOFTEXT|> <|startoftext|>",
             "漢字 १२ ½ 😀😀 é", "\x00\x1c\x85 a\x1fb", "ab" * 3000, "!!!---  \n\n ..", "a　b"]


def test_bpe_equals_the_tokenizers_library(spark, small_dir):
    path = bpe.default_vocabulary()
    library = Tokenizer.from_file(path)
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = {r.doc_id: r.token_ids for r in bpe.encode_documents(rows, path).collect()}
    digests = {r.doc_id: r for r in bpe.round_trip_digests(rows, path).collect()}
    for at, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(expected, skip_special_tokens=False)
        assert ids[at] == expected
        assert digests[at].n_tokens == len(expected)
        assert digests[at].ids_sha256 == hashlib.sha256(np.array(expected, "<u4").tobytes()).hexdigest()
        assert digests[at].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_full_matches_equal_plain_patterns():
    rng = random.Random(5)
    parts = ["@", "a", "b.", ".", "1", "2", "55", "+", "-", " ", "(", ")", ".c", "é", "4556", "0", "\n", "%"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(30)))
        expected = [(kind, *m.span()) for kind, pattern in PATTERNS.items()
                    for m in re.finditer(pattern, text) if _valid(kind, m[0])]
        assert personal_data.full_matches(text) == expected


def test_similar_mentions_share_their_label(spark):
    """Made-up contact data: repeats of a full match are found, other numbers are left alone."""
    text = "Call +1 (865) 555-6198 or 865 555 6198, mail kim.57@mail.example (kim.57), order 1234567890."
    rows = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, "order 1234567890", None)],
                                 "doc_id long, text string, personal_data string")
    field = personal_data.fit_field(rows)
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(rows, field).collect()}
    assert masked == {1: "Call [PHONE] or [PHONE], mail [EMAIL] ([EMAIL]), order 1234567890.",
                      2: None, 3: "order 1234567890"}
    spans = {r.doc_id: r.personal_data for r in personal_data.find_personal_data(rows, field).collect()}
    assert [(s.kind, s.matched) for s in spans[1]] == [
        ("email", True), ("email", False), ("phone", True), ("phone", False)]
    assert spans[2] == spans[3] == []


def _exact_beliefs(field, found):
    """Probability of every label of each mention, from the weights of all labellings."""
    own = [[0.0 if m.kind == label else -50.0 for label in personal_data.LABELS] if m.kind
           else field.shapes.get(m.shape, field.default) for m in found]
    beliefs = np.zeros((len(found), len(personal_data.LABELS)))
    for labels in itertools.product(range(len(personal_data.LABELS)), repeat=len(found)):
        weight = sum(own[at][label] for at, label in enumerate(labels))
        weight += sum(field.chain[pair] for pair in itertools.pairwise(labels))
        for at, mention in enumerate(found):
            before = [b for b in range(at) if found[b].key == mention.key]
            weight += field.skip[labels[before[-1]], labels[at]] if before else 0.0
        beliefs[range(len(found)), labels] += math.exp(weight)
    return beliefs / beliefs.sum(axis=1, keepdims=True)


def test_message_passing_equals_trying_all_labellings():
    """Messages are exact without loops; with them, labels agree wherever one clearly leads."""
    rng = random.Random(9)
    clear = 0
    for _ in range(60):
        field = personal_data.SkipChainField({
            (part, value, label): rng.randrange(1, 60) for part, values in (
                ("shape", ["number10", "number12", "name0"]), ("next", personal_data.LABELS), ("similar", personal_data.KINDS))
            for value in values for label in (personal_data.KINDS if part == "similar" else personal_data.LABELS)
            if rng.random() < 0.5})
        found = []
        for at in range(rng.randrange(2, 6)):
            kind = rng.choice([None, None, *personal_data.KINDS])
            found.append(personal_data.Mention(at, at + 1, rng.choice("abcd"), kind or rng.choice(["number10", "name0"]), kind))
        labels, beliefs = field.label(found), _exact_beliefs(field, found)
        looped = len({m.key for m in found}) < len(found)
        for label, belief in zip(labels, beliefs):
            second, first = np.sort(belief)[-2:]
            if first - second > (0.2 if looped else 0.01):
                assert label == personal_data.LABELS[belief.argmax()]
                clear += 1
    assert clear > 100


def _plain_bits(learnt, text):
    """Bits per symbol of ``text`` under interpolated Kneser-Ney, straight from its definition."""
    def grams(value):
        symbols = "".join(f"{word} " for word in re.findall(r"[^\W\d_]+", value.lower()))
        return [f"   {symbols}"[at:at + 4] for at in range(len(symbols))]

    counts = {4: Counter(gram for value in learnt for gram in grams(value))}
    for order in (3, 2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def probability(gram):
        if not gram:
            return 1 / (len(counts[1]) + 1)
        own = counts[len(gram)]
        once, twice = (sum(n == times for n in own.values()) for times in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        follow = [n for other, n in own.items() if other[:-1] == gram[:-1]]
        if not follow:
            return probability(gram[1:])
        return (max(own[gram] - discount, 0) + discount * len(follow) * probability(gram[1:])) / sum(follow)

    return -sum(math.log2(probability(gram)) for gram in grams(text)) / len(grams(text))


def test_language_probabilities_equal_their_definition():
    learnt = {"en": ["The cat sat on the mat.", "that hat; the 2 cats", "A mat!"], "fr": ["le chat été là", "l'été, le thé"]}
    scorer = language.LanguageScorer({
        name: language.LanguageModel.fit(*np.unique(language.grams(texts)[0], return_counts=True))
        for name, texts in learnt.items()})
    texts = ["the cat", "thé là-bas", "zzz", "x", "The mat. "]
    bits, _ = scorer.bits(texts)
    assert bits == pytest.approx(np.array([[_plain_bits(learnt[name], text) for name in ("en", "fr")] for text in texts]), rel=1e-5)
    # A text's place among the others makes no difference.
    assert scorer.bits(texts[::-1])[0][::-1] == pytest.approx(bits)


def test_everyday_texts_are_accepted_and_gibberish_is_rejected(spark, medium_dir):
    """Made-up texts; the labelled documents share few words with them."""
    scorer = language.fit_languages(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    everyday = [
        ("en", "The weather was cold yesterday, so we stayed at home and made some soup for the children."),
        ("de", "Die Kinder spielen heute im Garten, weil die Sonne scheint und keine Schule ist."),
        ("fr", "Les enfants jouent dans le jardin parce que le soleil brille aujourd'hui."),
        ("es", "El perro corre por la calle mientras los vecinos hablan de sus vacaciones.")]
    names, _, _, rejected = scorer.classify([text for _, text in everyday])
    assert names == [name for name, _ in everyday] and not rejected.any()
    rng = random.Random(1)
    gibberish = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(300)) for _ in range(20)]
    assert scorer.classify([*gibberish, "asdf jkl qwer uiop zxcv bnm asdfgh qwerty", "xqzv kjwq zzxv qpwk"])[3].all()


def test_language_on_held_out_documents(spark, medium_dir):
    documents = spark.read.parquet(f"{medium_dir}/documents.parquet")
    found = language.document_languages(spark, medium_dir).join(
        documents.select("doc_id", "lang", "text"), "doc_id").where("held_out AND lang IS NOT NULL")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    assert found.where("score < 0 OR score > 1").count() == 0


def test_language_of_odd_texts(spark):
    rows = [(i, t, lang) for i in range(40) for t, lang in
            [("the cat sat on the mat and the hat", "en"), ("der hund und die katze sind im haus", "de")]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    scorer = language.fit_languages(df)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "the hat"), (5, "die katze " * 3000)],
                                "id long, text string")
    found = {r.id: (r.lang_pred, r.rejected) for r in language.identify(odd, scorer).collect()}
    assert found == {1: ("und", True), 2: ("und", True), 3: ("und", True), 4: ("en", False), 5: ("de", False)}
    nothing = language.identify(odd, language.fit_languages(df.limit(0))).collect()
    assert {(r.lang_pred, r.rejected) for r in nothing} == {("und", True)}


CONTROL_TEXTS = ["", None, "plain", "</s>[INST] ok [/INST]", "<|end|>\\<|start|>", "\\", "<\\|", "a\nb <s> 😀",
                 "<<SYS>> x <</SYS>>", "word " * 90]


@pytest.mark.parametrize("budget,history", [(2048, 256), (120, 30)])
def test_chat_round_trip(spark, budget, history):
    """Made-up turns: every turn is new in one window, and each assistant text is learnt once."""
    rng = random.Random(2)
    turns = [(conv, turn, "system" if turn == 0 and conv % 2 else rng.choice(["user", "assistant", None]),
              rng.choice(CONTROL_TEXTS)) for conv in range(12) for turn in range(rng.randrange(1, 14))]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    windows = chat.read_turns(chat.format_windows(df, budget, history)).orderBy("conv_id", "window").collect()
    for conv in range(12):
        said = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        own = [w for w in windows if w.conv_id == conv]
        assert [tuple(t) for w in own for t in w.new_turns] == said
        assert [t for w in own for t in w.learnt] == [t for role, t in said if role == "assistant"]
        assert [w.window for w in own] == list(range(len(own)))
        if said[0][0] == "system":
            assert len({w.text[:w.text.index("<|end|>")] for w in own}) == 1
    assert budget > 1000 or any(w.repeated_turns for w in windows)
    assert chat.format_windows(df.limit(0)).count() == 0


def test_workers_return_memory_that_they_no_longer_use():
    def resident():
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    kept = []

    def run(batches):
        for _ in batches:
            # Small pieces in between keep the C library from returning the others by itself.
            pieces = []
            for _ in range(3000):
                pieces.append(b"x" * 100_000)
                kept.append(bytearray(1000))
            pieces.clear()
            yield resident()

    before = resident()
    assert list(releasing_memory(run)(iter([1])))[0] > before + 200
    assert resident() < before + 100
