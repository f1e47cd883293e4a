"""Text scans against plain versions that look at one text at a time."""

import hashlib
import re
from collections import Counter, defaultdict

from layerworks.llm import decontamination, licenses, quality_rules, secret_scan
from tests.llm.odd_texts import documents, frame, prose

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def test_contamination_equals_window_by_window_search(spark):
    long_item, short_item = prose(11, 40), "only four words here"
    rows = documents() + [
        (100, prose(12, 30) + ". " + long_item.upper() + "! " + prose(13, 9)),
        (101, " ".join(long_item.split()[5:14])),
        (102, " ".join(long_item.split()[5:15])),
        (103, f"{short_item} {short_item}, and {short_item}"),
        (104, long_item + " " + long_item),
    ]
    items = [(1, long_item), (2, short_item), (3, None), (4, ""), (10, long_item), (None, prose(2, 12))]
    got = decontamination.contamination_report(frame(spark, rows), spark.createDataFrame(items, "item_id bigint, text string"))
    windows = defaultdict(set)
    for item, text in items:
        words = ALNUM.findall(lower(text))
        size = min(10, len(words))
        for j in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[j : j + size])].add(item)
    want = {}
    for doc, text in rows:
        words, hit, found = ALNUM.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for j in range(len(words) - size + 1):
                if tuple(words[j : j + size]) in windows:
                    hit |= set(range(j, j + size))
                    found |= windows[tuple(words[j : j + size])]
        ids = sorted(str(i) for i in found if i is not None)
        want[doc] = (len(words), len(hit), len(ids), sha(ids), bool(hit))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want


def test_no_benchmark_and_no_documents(spark):
    docs = frame(spark)
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.contamination_report(docs, none).where("contaminated").count() == 0
    assert decontamination.contamination_report(docs.limit(0), none).count() == 0
    assert decontamination.remove_contaminated(docs, none).columns == docs.columns


def test_quality_measures_equal_word_by_word_counts(spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    got = {r["doc_id"]: r for r in quality_rules.quality_report(frame(spark), none).collect()}
    for doc, text in documents():
        text = text or ""
        words = SPACED.findall(text)
        windows = Counter(tuple(words[j : j + 3]) for j in range(len(words) - 2))
        repeated = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        row = got[doc]
        assert tuple(row)[1:8] == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(repeated), failed, not failed,
        )


def test_licences_equal_phrase_search(spark):
    rows = documents() + [
        (200, "Under the GNU\n General-Public license; see MIT License. mit license"),
        (201, "SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND Apache-2.0 WITH LLVM-exception\nx"),
        (202, "SPDX-License-Identifier: MIT OR"),
        (203, "submit license cc byte"),
    ]
    got = {r["doc_id"]: r for r in licenses.license_report(frame(spark, rows)).collect()}
    for doc, text in rows:
        words = ALNUM.findall(lower(text))
        places, labels = [], set()
        for phrase, label in licenses.NOTICES.items():
            size = len(phrase.split())
            at = [j for j in range(len(words)) if words[j : j + size] == phrase.split()]
            places += at
            labels |= {label} if at else set()
        row = got[doc]
        assert tuple(row)[1:6] == (
            len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)),
        )
        assert 0 <= row["score"] <= 1
    assert got[201]["labels"] == "apache,gpl,mit" and got[201]["score"] == 0.9
    assert got[202]["labels"] == "mit"


def test_expressions_bind_with_before_and_before_or():
    assert licenses.postfix("A OR B AND C WITH D") == ["A", "B", "C", "D", "with", "and", "or"]
    assert licenses.postfix("(A OR B) AND C") == ["A", "B", "or", "C", "and"]
    assert licenses.postfix(")(") == [] and licenses.postfix("A B") == ["A"]


def test_long_expressions_are_read_to_the_end_of_their_line():
    choices = " AND ".join(["(MIT OR Apache-2.0)"] * 60)
    found = licenses.scan_text(f"// SPDX-License-Identifier: {choices} AND AGPL-3.0-only\nAND ISC".encode())
    assert found["labels"] == "agpl,apache,mit" and found["score"] == licenses.OPENNESS["agpl"]
    one_line = "SPDX-License-Identifier: MIT */ x(); /* SPDX-License-Identifier: GPL-2.0-only */"
    assert licenses.scan_text(one_line.encode())["labels"] == "gpl,mit"


def test_secrets_equal_pattern_search(spark):
    # Credentials below are made up for the test.
    key, digest = "AKIA" + "ABCD1234EFGH5678", hashlib.sha1(b"made up").hexdigest()
    rows = documents() + [
        (300, f"é😀 password = 'hunter22hunter' and {key}. {digest}"),
        (301, f"API_KEY:{digest} token: short secret=abcdefgh"),
        (302, "AKIA123 " + "0123456789" * 3 + " " + "internationalization-and-more-words"),
        (303, (digest + " ") * 50),
    ]
    assign = re.compile(r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    got = {r["doc_id"]: r for r in secret_scan.secrets_report(frame(spark, rows)).collect()}
    for doc, text in rows:
        text = text or ""
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        row = got[doc]
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(f[1] == k for f in found) for k in range(3)]
        assert row["base_sha256"] == sha(f"{secret_scan.KINDS[k]}:{a}:{z}" for a, k, z in sorted(found))
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(frame(spark, rows)).collect()}
    assert digest not in masked[300] and key not in masked[300] and masked[300].startswith("é😀 ")
    assert all(masked[doc] == text for doc, text in documents())


def test_random_tokens_pass_and_patterned_ones_do_not(spark):
    digests = [hashlib.sha256(str(i).encode()).hexdigest()[:40] for i in range(200)]
    patterned = ["a1" * 20, "0000000000111111111122222222223333333333a", "deadbeef" * 5]
    rows = spark.createDataFrame([(t,) for t in digests + patterned], "token string")
    value = {r[0]: r[1] for r in rows.select("token", secret_scan.randomness(rows["token"])).collect()}
    assert sum(value[t] < 0.05 for t in digests) < 20
    assert all(value[t] < 1e-4 for t in patterned)


def test_only_rows_with_benchmark_text_are_removed(spark):
    passage = prose(11, 40)
    clean = [(None, prose(21, 60)), (None, None), (5, prose(22, 60)), (5, ""), (6, prose(23, 8))]
    dirty = [(None, f"{prose(24, 20)} {passage}"), (5, passage), (7, passage), (7, passage)]
    docs = frame(spark, clean + dirty)
    items = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    kept = decontamination.remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.select("doc_id", "text").collect()), key=str) == sorted(clean, key=str)
