"""Spelling variants against brute force."""

import collections
import random
import re

import pytest

from postflow.llm import spelling


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(texts, min_length=5, min_count=3):
    lower = {i: i + 32 for i in range(65, 91)}
    words = collections.Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= min_length and n >= min_count}
    near = {w: [o for o in words if _one_edit(w, o)] for w in words}
    best = {w: min(near[w], key=lambda o: (-words[o], o), default=None) for w in words}
    form = {w: b if b and words[b] >= 2 * words[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def _texts():
    """Misspelled words in made-up counts, so that forms chain and tie."""
    chance = random.Random(7)
    letters = "abcdeÀé÷"
    found = []
    for _ in range(60):
        word = "".join(chance.choice(letters) for _ in range(chance.randint(5, 8)))
        for times in (40, 18, 8, 3):
            found += [word] * times
            at, new = chance.randrange(len(word)), chance.choice(letters)
            word = chance.choice([word[:at] + word[at + 1 :], word[:at] + new + word[at:], word[:at] + new + word[at + 1 :]])
    chance.shuffle(found)
    texts = [" ".join(found[i : i + 50]).upper() if i % 100 else ", ".join(found[i : i + 50]) for i in range(0, len(found), 50)]
    return [*texts, None, "", "日本語", "x" * 100_000, *["y" * 50_000] * 3, "y" * 50_000 + " abcd" * 9]


@pytest.mark.parametrize("box", [20_000, 20])
def test_variants_equal_brute_force(spark, monkeypatch, box):
    # Small boxes make words of one length spread over many tasks.
    monkeypatch.setattr(spelling, "BOX_WORDS", box)
    monkeypatch.setattr(spelling, "SAMPLED", 10)
    texts = _texts()
    rows = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(rows).collect()}
    expected = _expected(texts)
    assert found == expected
    assert any(e[0] and e[0] != e[1] for e in expected.values())


def test_no_texts_have_no_words(spark):
    rows = spark.createDataFrame([(None,)], "text string")
    assert spelling.spelling_variants(rows).count() == 0
    assert spelling.spelling_variants(rows.limit(0)).count() == 0
