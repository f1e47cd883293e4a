"""Classifiers by held-out accuracy, surrogates, archive records and source mixing by their promises."""

import base64
import gzip
import hashlib
import re
import unicodedata
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from layerworks.llm import archives, mixing, personal_data, quality_model, quality_rules
from layerworks.llm.features import learnable
from tests.llm.odd_texts import documents, frame, prose


@pytest.fixture(scope="module")
def labelled(spark):
    """Every third text shouts; those are the bad ones."""
    rows = [(i, prose(i, 80).upper().replace(" ", "!! ") if i % 3 == 0 else prose(i, 80)) for i in range(100, 500)]
    labels = [(i, 0 if i % 3 == 0 else 1) for i, _ in rows] + [(3, None), (99999, 1)]
    return frame(spark, rows + documents()), spark.createDataFrame(labels, "doc_id bigint, quality int")


def test_scores_separate_held_out_texts(labelled):
    docs, labels = labelled
    got = quality_model.score_documents(docs, labels)
    assert got.count() == docs.count() and got.where("score is null or score < 0 or score > 1").count() == 0
    held = got.where("held_out").join(labels, "doc_id").where("quality is not null")
    assert held.where("predicted = quality").count() >= 0.97 * held.count() > 0


def test_rules_keep_good_held_out_texts(labelled):
    docs, labels = labelled
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    held = docs.where("doc_id >= 100").where(~learnable()).select("doc_id")
    good = held.where("doc_id % 3 <> 0").count()
    right = kept.join(held, "doc_id")
    assert right.where("doc_id % 3 <> 0").count() >= 0.97 * good and right.where("doc_id % 3 = 0").count() <= 2


def test_surrogates_keep_form_distinctness_and_coreference(spark):
    # People and numbers below are made up for the test.
    people = [f"{n}.{i}@mail{i % 3}.example.org" for i, n in enumerate(["ann", "bob", "eve", "zoë"] * 20)]
    rows = [(i, f"Write to {p} or +1 (555) 010-{1000 + i}; card 4111 1111 1111 1111, host 10.0.{i}.7.") for i, p in enumerate(people)]
    rows += [(500, "Mrs. Ivanova met Mr. Smith. Mr. Smith left."), (501, None), (502, "nothing here 12")]
    out = {r["doc_id"]: r for r in personal_data.replace_personal_data(frame(spark, rows), "key").collect()}
    assert len(out) == len(rows) and out[501]["text"] is None and out[502]["text"] == "nothing here 12"
    seen = set()
    shape = lambda s: re.sub("[a-zà-ÿ]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", s)))
    for i, p in enumerate(people):
        text = out[i]["text"]
        assert p not in text and out[i]["n_replaced"] == 4
        assert shape(text.split(" host ")[0][8:]) == shape(rows[i][1].split(" host ")[0][8:])
        seen.add(text.split()[2])
        card = re.search(r"card ([\d ]+),", text)[1]
        digits = [int(d) for d in card if d != " "][::-1]
        assert sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0
        assert all(int(o) < 256 for o in text.split("host ")[1].rstrip(".").split("."))
    assert len(seen) == len(set(people))
    assert len({re.search(r"card ([\d ]+),", out[i]["text"])[1] for i in range(80)}) == 1
    names = re.findall(r"M\w+\. \w+", out[500]["text"])
    assert names[1] == names[2] != "Mr. Smith" and re.fullmatch(r"Mrs\. [A-Z][a-z]{5}a", names[0])


def test_surrogates_replace_letters_of_every_script(spark):
    # People below are made up for the test.
    names = ["Παπαδοπουλος", "Սարգսյան", "Łukaszewicz"]
    mails = ["γιωργος", "محمود", "王小明", "김철수", "दिनश", "ａｂｃ"]
    rows = [(i, f"Dr {n} came.") for i, n in enumerate(names)] + [(10 + i, f"Write to {m}@example.org now") for i, m in enumerate(mails)]
    out = {r["doc_id"]: r["text"] for r in personal_data.replace_personal_data(frame(spark, rows), "key").collect()}
    script = lambda c: (unicodedata.name(c).split()[0].split("-")[0], unicodedata.category(c))
    for doc, text in rows:
        old, new = (t.split()[1 if doc < 10 else 2].split("@")[0] for t in (text, out[doc]))
        assert old != new and list(map(script, old)) == list(map(script, new)), (old, new)
        assert sum(a == b for a, b in zip(old, new)) <= len(old) / 2


def test_names_without_title_get_the_surrogates_of_titled_ones(spark):
    # People below are made up for the test.
    rows = [(1, "Dr Anna Keller said so. Then Keller added more, and Anna left the Kellerei. Prof. Keller stayed."), (2, "Keller is a word here; Mr. Braun is not.")]
    out = {r["doc_id"]: r for r in personal_data.replace_personal_data(frame(spark, rows), "key").collect()}
    found = re.fullmatch(r"Dr (\w+) (\w+) said so. Then (\w+) added more, and (\w+) left the Kellerei. Prof. (\w+) stayed.", out[1]["text"])
    assert found[1] == found[4] != "Anna" and found[2] == found[3] == found[5] != "Keller"
    assert out[1]["n_replaced"] == 4 and out[2]["n_replaced"] == 1 and out[2]["text"].startswith("Keller is a word here; Mr. ")


def test_archives_hold_linked_records(spark, scratch_dir):
    page = '<html lang="en"><title>A &amp; B</title><script>x("</p>")</script><p>One<b>two</b></p><a href="/x?a=1&amp;b=2">go</a></html>'
    pages = spark.createDataFrame([(1, "http://a.example/", page), (2, None, None), (3, "http://b.example/", "")], "page_id bigint, url string, html string")
    responses = archives.responses_of(pages, "2024-05-01T00:00:00Z")
    path = f"{scratch_dir}/warc"
    archives.write_archive(archives.derive_records(responses), path)
    raw = b"".join(gzip.decompress(f.read_bytes()) for f in sorted(Path(path).glob("part-*")))
    records = []
    while raw:
        head, rest = raw.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        assert head.startswith(b"WARC/1.1") and rest[size : size + 4] == b"\r\n\r\n"
        assert fields["WARC-Block-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(rest[:size]).digest()).decode()
        records.append((fields, rest[:size].decode()))
        raw = rest[size + 4 :]
    ids = {r["record_id"] for r in responses.collect()}
    assert Counter(f["WARC-Type"] for f, _ in records) == {"metadata": 3, "conversion": 3}
    assert {f["WARC-Refers-To"] for f, _ in records} == ids and len({f["WARC-Record-ID"] for f, _ in records}) == 6
    mine = {f["WARC-Type"]: body for f, body in records if f.get("WARC-Target-URI") == "http://a.example/"}
    assert mine["conversion"] == "Onetwo\ngo"
    assert "title: A & B\r\n" in mine["metadata"] and "outlink: /x?a=1&b=2\r\n" in mine["metadata"]


def test_mixing_meets_budgets_by_whole_and_partial_passes(spark):
    rows = [(i, "w " * (5 + i % 7), "big" if i % 10 else ("small" if i % 20 else "tiny" if i % 40 else None)) for i in range(2000)]
    docs = spark.createDataFrame([*rows, (9999, None, "big"), (9998, "", "empty")], "doc_id bigint, text string, source string")
    mix = mixing.Mix(entropy=0.9, max_repeats=6, blocks=16)
    out = mixing.mix_sources(docs, mix)
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.sum(mixing.word_count(F.col("text"))).alias("words"))
    budgets = {r["source"]: r for r in mixing.source_budgets(sizes, mix).collect()}
    words = {r["source"]: r["words"] for r in sizes.collect()}
    assert abs(sum(b["weight"] for b in budgets.values()) - 1) < 1e-9
    used = {
        r["source"]: r
        for r in out.groupBy(F.coalesce("source", F.lit("")).alias("source"))
        .agg(F.sum(mixing.word_count(F.col("text"))).alias("words"), F.max("epoch").alias("last"))
        .collect()
    }
    for source, b in budgets.items():
        wanted = b["passes"] * words[source] + b["rest"]
        assert wanted <= used[source]["words"] < wanted + 12 and wanted <= 6.01 * words[source]
    assert used["empty"]["last"] == 0 and budgets["small"]["weight"] > words["small"] / sum(words.values())
    whole = out.where("epoch = 0 and source = 'small'").select("doc_id")
    assert whole.count() == whole.distinct().count() == docs.where("source = 'small'").count()
    assert mixing.mix_sources(docs.limit(0)).count() == 0
