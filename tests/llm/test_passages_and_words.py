"""Repeated passages, fill-in-the-middle and spelling variants against plain Python, on made-up rows with odd values."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlake.llm import infilling, repeats, spelling

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def passage(seed, n):
    """Words made up for a test, from a small vocabulary so that short runs repeat."""
    drawn = random.Random(seed)
    return [f"w{drawn.randrange(40)}" for _ in range(n)]


SHARED, SHORT = passage(1, 60), passage(2, 34)
TEXTS = [
    None, "", " \n\t ", "word",
    " ".join(passage(3, 50) + SHARED + passage(4, 20)),      # a passage between different words
    "\n".join(SHARED + passage(5, 90)),                      # the same at a start, with other white space
    " ".join(passage(6, 10) + SHARED[:40]),                  # a part of it at an end
    " ".join(passage(7, 40) + SHORT + passage(8, 40)), " ".join(SHORT + passage(9, 40)),  # one word too short
    " ".join(passage(10, 80)), " ".join(passage(10, 80)),    # whole copies
    " ".join(passage(11, 45) + passage(12, 30) + passage(11, 45)),  # twice in one text
    "same " * 300, "same " * 40, "é日 😀 " * 50,
    " ".join(passage(13, 5000) + SHARED), " ".join(passage(13, 100)),
]


def documents(spark, texts=TEXTS):
    rows = [(i if i != 3 else None, text, "extra", 7) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n int").repartition(3)


def test_repeated_passages_equal_a_plain_search(spark):
    found = {r["doc_id"]: r for r in repeats.without_repeats(documents(spark)).collect()}
    split = [WORD.findall(text or "") for text in TEXTS]
    windows = Counter(tuple(w[k:k + 35]) for w in split for k in range(len(w) - 34))
    assert len(found) == len(TEXTS)
    for i, held in enumerate(split):
        gone = {k + j for k in range(len(held) - 34) if windows[tuple(held[k:k + 35])] > 1 for j in range(35)}
        row = found[i if i != 3 else None]
        assert row["n_words"] == len(held)
        assert row["kept"] == " ".join(word for k, word in enumerate(held) if k not in gone)
        assert {k for r in row["repeats"] for k in range(r["first_word"], r["end_word"])} == gone
        assert all(a["end_word"] < b["first_word"] for a, b in zip(row["repeats"], row["repeats"][1:]))


def test_every_window_has_a_seed_that_depends_on_it_alone():
    codes = np.random.default_rng(1).integers(0, 9, 400).astype(np.uint64)
    codes[200:240] = codes[20:60]
    seeds, _, first, windows = repeats.window_seeds(codes)
    assert first[0] == 0 and (first[1:] == (first + windows)[:-1]).all() and windows.sum() == 366
    by_window = np.repeat(seeds, windows)
    assert (by_window[20:26] == by_window[200:206]).all()


def test_cuts_in_characters_equal_slices_and_restore_the_text(spark, monkeypatch):
    monkeypatch.setattr(infilling, "BLOCK_BYTES", 8)
    texts = [*TEXTS, *(f"text {i} é日😀 " * i for i in range(40)), "holds a <S> mark"]
    cut = infilling.fill_in_middle(documents(spark, texts))
    rows = cut.withColumn("back", infilling.restored(cut["output"], cut["form"])).collect()
    forms = Counter(r["form"] for r in rows)
    assert len(rows) == len(texts) and min(forms[f] for f in ("plain", "psm", "spm")) > 2
    for r in rows:
        text = (texts[r["doc_id"] if r["doc_id"] is not None else 3]) or ""
        digest = hashlib.sha256(f"1:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()
        a, b = sorted(int(digest[i:i + 8], 16) % (len(text) + 1) for i in (0, 8))
        expected = {"plain": text, "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}",
                    "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}[r["form"]]
        assert (r["n"], r["output"], r["back"]) == (len(text), expected, text)
        assert (r["prefix_chars"], r["middle_chars"]) == ((None, None) if r["form"] == "plain" else (a, b - a))


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_tree_finds_every_word(monkeypatch, block):
    monkeypatch.setattr(infilling, "BLOCK_BYTES", block)
    text = " é one\ttwo 日本  three😀 four\n"
    tree = infilling.BlockTree(np.frombuffer(text.encode(), np.uint8), "words")
    starts = [m.start() for m in WORD.finditer(text)]
    expected = [0, *starts[1:], len(text)]
    assert tree.units == len(starts)
    assert [tree.cut(i) for i in range(len(starts) + 1)] == [(len(text[:at].encode()), at) for at in expected]


def test_spelling_variants_equal_all_pairs(spark):
    drawn = random.Random(5)
    base = ["harbour", "harbor", "ferryman", "ferrymen", "listen", "silent", "lantern", "éclairs", "Éclairs", "aaaaaa", "bottles"]
    words = {w: 5 ** drawn.randrange(1, 5) for w in base} | {"harbur": 5, "harbr": 90, "lanternn": 30, "lantenn": 5,
                                                             "lanxern": 6, "aaaaaaa": 4, "bottle": 9, "battles": 5}
    texts = [f"{w}, {w.upper() if w.isascii() else w}" for w, n in words.items() for _ in range(n // 2)]
    texts += [w for w, n in words.items() if n % 2] + [None, "", "12 short"]
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(documents(spark, texts)).collect()}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    counts = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    near_ones = {w: [v for v in counts if near(v, w)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near_ones.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= 5 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    assert form and found == {w: (form.get(w), root(w), n, len(near_ones[w]), counts.get(form.get(w)))
                              for w, n in counts.items()}


def test_chains_of_forms_end_at_the_last(spark):
    chain = [("lanterns", 5), ("lanternz", 25), ("lanternzz", 125), ("lantarnzz", 625)]
    rows = [(" ".join([word] * 5),) for word, n in chain for _ in range(n // 5)]
    found = {r["word"]: r["root"] for r in spelling.spelling_variants(spark.createDataFrame(rows, "text string")).collect()}
    assert found == {word: "lantarnzz" for word, _ in chain}


def test_empty_tables(spark):
    empty = documents(spark).where("false")
    for result in (repeats.without_repeats(empty), infilling.fill_in_middle(empty), spelling.spelling_variants(empty)):
        assert result.collect() == []
