import random

import numpy as np

from kindred.llm import language

WORDS = {"xa": ["lorem", "amet", "dolor", "sit"], "xb": ["kvik", "øre", "bjarn", "tusk"], "xc": ["ñam", "quito", "zol", "pera"]}


def text_in(lang, n, rng):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(WORDS[lang]) for _ in range(n)).capitalize() + "."


def test_phrases_equal_a_search_in_the_sample():
    rng = random.Random(3)
    sample, symbols = np.array([rng.randrange(2, 5) for _ in range(300)]), 6
    table = language.suffix_automaton(sample, symbols)
    held = bytes(sample.tolist())
    texts = [[rng.randrange(2, 6) for _ in range(n)] for n in (1, 2, 40, 500)]
    for codes in texts:
        phrases, i = 0, 0
        while i < len(codes):
            end = i + 1
            while end < len(codes) and bytes(codes[i:end + 1]) in held:
                end += 1
            phrases, i = phrases + 1, end
        got = language.count_phrases(np.array(codes, np.uint8), np.array([len(codes)]), table)
        assert got.tolist() == [phrases]


def test_held_out_texts(documents):
    rng = random.Random(1)
    rows = [(i, text_in(lang, 40, rng), lang, "s") for i, lang in enumerate(list(WORDS) * 40)]
    model = language.learn_languages(documents(rows[:60]))
    got = language.identify(documents(rows[60:]), model)
    assert got.where("lang_pred = lang and score > 0 and score <= 1").count() == 60
    upper = documents([(1, text_in("xb", 900, rng).upper(), None, "s")])
    assert language.identify(upper, model).first().lang_pred == "xb"


def test_odd_rows(odd_documents):
    model = language.learn_languages(odd_documents)
    got = {r.doc_id: r.lang_pred for r in language.identify(odd_documents, model).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "en", 5: "en", 6: "und"}
    nothing = language.learn_languages(odd_documents.limit(0))
    assert language.identify(odd_documents, nothing).where("lang_pred = 'und'").count() == 7
