"""Near copies and repeated passages against comparisons of all pairs."""

import re

import numpy as np
import pytest

from layerworks.llm import repeated_passages, similarity_join
from layerworks.llm.components import components
from layerworks.llm.words import SPACED_LOWER, Words, mix
from tests.llm.odd_texts import documents, edited, frame, prose


def family():
    """A hot group of near copies, some of which link only through others."""
    base = prose(50, 150)
    return documents() + [(1000 + i, edited(base, [(i * 7 + k * 31) % 150 for k in range(i % 5)])) for i in range(60)]


def sets_of(rows):
    out = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(5, len(words))
        out[doc] = {tuple(words[j : j + size]) for j in range(len(words) - size + 1)} if size else set()
    return out


@pytest.mark.parametrize("block", [1 << 22, 1500])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    rows = family()
    sets = sets_of(rows)
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_join.similar_documents(frame(spark, rows)).collect()}
    assert got == {d: (len(sets[d]), group[d]) for d in sets}


def test_tasks_stay_small_in_a_cluster_of_many_groups(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK", 1000)
    sets = [(i, 40, [i % 7, *range(100 * i + 100, 100 * i + 139)], 1, i % 8, i) for i in range(200)]
    members = spark.createDataFrame(sets, "class bigint, size bigint, grams array<bigint>, cluster bigint, block int, grp bigint")
    met = similarity_join._meetings(members, members).collect()
    tasks = {}
    for r in met:
        tasks.setdefault((r["part"], r["block"]), {True: set(), False: set()})[r["asks"]].add(r["class"])
    assert max(40 * len(t[asks]) for t in tasks.values() for asks in t) <= 2 * 1000
    together = {(a, b) for t in tasks.values() for a in t[True] for b in t[False]}
    assert {(a, b) for a in range(200) for b in range(200) if a % 7 == b % 7} <= together


def test_one_document_of_each_group_stays(spark):
    docs = frame(spark, [*documents(), (None, "no id"), (None, "no id")])
    kept = similarity_join.keep_one_of_each(docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns and ids.count(None) == 2
    assert {0, 1, 2, 3, 7} <= set(ids) and not {4, 6, 8, 9, 10} & set(ids)
    assert similarity_join.keep_one_of_each(docs.limit(0)).count() == 0


def test_rows_sharing_an_id_are_judged_by_their_text(spark):
    base = prose(50, 150)
    rows = [(1, base), (2, edited(base, [3])), (2, prose(51, 150)), (2, None), (3, prose(52, 150)), (3, prose(52, 150))]
    kept = similarity_join.keep_one_of_each(frame(spark, rows)).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], *rows[2:]], key=str)


def test_components_of_a_chain_a_star_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(i, 200 + (i - 199) % 9) for i in range(200, 209)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges + [(5, 5), (None, 3)], "a bigint, b bigint")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 130)} | {i: 200 for i in range(201, 209)}


def test_passages_of_sixty_words_are_found_inside_other_text(spark):
    rows = documents()[:7]
    for p in range(12):
        passage = prose(70 + p, 60)
        rows += [(100 + 10 * p + k, f"{prose(900 + 10 * p + k, 80)} {passage} {prose(2000 + 10 * p + k, 50)}") for k in range(3)]
    rows += [(5000 + k, prose(5000 + k, 200)) for k in range(20)]
    docs = frame(spark, rows)
    found = repeated_passages.repeated_passages(docs).collect()
    assert {r["doc_id"] for r in found} == {100 + 10 * p + k for p in range(12) for k in range(3)}
    text = dict(rows)
    for r in found:
        part = text[r["doc_id"]][r["start"] : r["end"]].split()
        assert part == text[r["doc_id"]].split()[r["first_word"] : r["first_word"] + r["n_words"]]
        assert r["doc_id"] % 10 > 0 or not r["removed"]
    cut = {r["doc_id"]: r["text"] for r in repeated_passages.cut_repeats(docs).collect()}
    assert all(cut[d] == t if d % 10 == 0 or d > 4999 or d < 100 else len(cut[d]) < len(t) for d, t in rows)


def test_edited_passages_are_found_inside_long_lines(spark):
    rows = []
    for p in range(40):
        passage = prose(3000 + p, 60)
        for k, text in enumerate((passage, edited(passage, [5 + (p * 7) % 50]))):
            rows.append((2 * p + k, f"{prose(4000 + 2 * p + k, 70)} {text} {prose(5000 + 2 * p + k, 70)}"))
    rows += [(1000 + p, prose(6000 + p, 200)) for p in range(40)]
    found = repeated_passages.repeated_passages(frame(spark, rows)).where("removed").collect()
    assert all(r["doc_id"] % 2 and r["doc_id"] < 80 for r in found)
    assert all(68 <= r["first_word"] and r["first_word"] + r["n_words"] <= 132 for r in found)
    assert len({r["doc_id"] for r in found}) >= 36
    assert sum(r["n_words"] for r in found) >= 0.65 * 40 * 60


def test_paragraphs_do_not_depend_on_the_texts_beside():
    def spans(texts, wanted):
        words = Words([t.encode() for t in texts], SPACED_LOWER)
        first, last = words.first[wanted], words.first[wanted + 1]
        return [(s - first, e - first, *more) for s, e, *more in zip(*map(np.ndarray.tolist, repeated_passages.paragraphs(words))) if first <= s < last]

    texts = [prose(seed, 3 + seed % 40) for seed in range(300)]
    for i in range(1, len(texts) - 1):
        alone = spans([texts[i]], 0)
        assert spans(texts[i - 1 : i + 2], 1) == spans(["", texts[i], texts[0]], 1) == alone


def test_edited_paragraphs_are_found_between_other_ones(spark):
    rows = []
    for p in range(30):
        paragraph = prose(100 + p, 60)
        wrapped = edited(paragraph, [34]).split(" ")
        rows += [
            (10 * p, f"{prose(1000 + p, 40)}\n{paragraph}\n{prose(2000 + p, 30)}"),
            (10 * p + 1, f"{prose(3000 + p, 25)}\n{edited(paragraph, [30])}\n{prose(4000 + p, 50)}"),
            (10 * p + 2, f"{prose(5000 + p, 25)}\n\n" + "\n".join(" ".join(wrapped[i : i + 12]) for i in range(0, 60, 12)) + f"\n\n{prose(6000 + p, 9)}"),
        ]
    docs = frame(spark, rows)
    cut = {r["doc_id"]: r["text"].split() for r in repeated_passages.cut_repeats(docs).collect()}
    whole = 0
    for doc, text in rows:
        first, last = (text.split("\n")[i].split() for i in (0, -1))
        # A similar piece may reach a few words into what stands beside the paragraph.
        assert cut[doc][: len(first) - 4] == first[:-4] and cut[doc][4 - len(last) :] == last[4:]
        assert doc % 10 or cut[doc] == text.split()
        whole += doc % 10 > 0 and len(cut[doc]) <= len(first) + len(last) + 20
    assert whole >= 58


def test_near_copies_are_found_behind_others_that_share_a_phrase(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "RECALL", 0.5)
    assert repeated_passages.bands_for(repeated_passages.SIMILARITY, repeated_passages.RECALL) == 1

    def key(phrase):
        words = Words([phrase.encode()], SPACED_LOWER)
        grams = repeated_passages._grams(words, np.array([repeated_passages.LINE]))[0][1:]
        return int(mix(grams + np.uint64(7919))[0])

    phrase = min((prose(seed, 5) for seed in range(20000)), key=key)
    rows = [(i, f"{prose(100 + i, 30)} {phrase} {prose(200 + i, 30)}") for i in range(5)]
    rows += [(10 + i, edited(text, [12])) for i, text in rows[1:]]
    found = repeated_passages.repeated_paragraphs(frame(spark, rows)).where("words = 65").collect()
    groups = {}
    for r in found:
        groups.setdefault(r["component"], set()).add(r["doc"])
    assert sorted(map(sorted, groups.values())) == [[i, 10 + i] for i in range(1, 5)]


def test_bands_reach_the_wanted_recall():
    n = repeated_passages.bands_for(0.8, 0.99)
    assert 1 - 0.2**n >= 0.99 > 1 - 0.2 ** (n - 1)
