"""The reports over whole tables, compared column by column with plain Python over the same rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest
import xxhash

from mailpulse.llm import queries
from support import data_dir

FOLDERS = ["sf0.001", "odd"]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def table(spark, folder, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{data_dir(folder)}/{name}.parquet").select(*columns).collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_contaminated_documents(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    def windows(w):
        return {tuple(w[i : i + 13]) for i in range(max(len(w) - 12, 1))} if w else set()

    holders = {}
    for item, text in table(spark, folder, "benchmark", "item_id", "text"):
        for window in windows(words(text)):
            holders.setdefault(window, set()).add(item)
    sizes = {len(w) for w in holders}
    expected = Counter()
    for doc, text in table(spark, folder, "documents", "doc_id", "text"):
        w, hit, items = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if found := holders.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        expected[doc, len(w), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(w)] += 1
    found = queries.contaminated_documents(spark, data_dir(folder)).drop("passages").collect()
    assert Counter(map(tuple, found)) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_near_duplicate_groups(spark, folder):
    prints = {}
    for doc, text in table(spark, folder, "documents", "doc_id", "text"):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        shingles = [" ".join(w[i : i + 4]) for i in range(max(len(w) - 3, 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    expected = {}
    for doc in sorted(prints):
        if doc in expected:
            continue
        queue = [doc]
        expected[doc] = doc
        while queue:
            at = prints[queue.pop()]
            near = [d for d, p in prints.items() if d not in expected and (p ^ at).bit_count() <= 4]
            expected.update(dict.fromkeys(near, doc))
            queue += near
    rows = queries.near_duplicate_groups(spark, data_dir(folder)).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, rows)) == [(d, f"{prints[d]:016x}", expected[d]) for d in sorted(prints)]


def test_document_languages(spark):
    stored = dict(table(spark, "sf0.01", "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, data_dir("sf0.01")).collect()
    assert sorted(r.doc_id for r in rows) == sorted(stored)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    judged = [r.lang_pred == stored[r.doc_id] for r in rows if r.held_out and stored[r.doc_id] and r.lang_pred != "und"]
    assert len(judged) > 100 and sum(judged) >= 0.95 * len(judged)


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_texts(spark, folder):
    pages = dict(table(spark, folder, "pages", "page_id", "url"))
    rows = queries.page_texts(spark, data_dir(folder)).collect()
    assert sorted(r.page_id for r in rows) == sorted(pages)
    for r in rows:
        assert r.url == pages[r.page_id] and r.n_chars == len(r.text)
        assert all(line and line == " ".join(line.split()) for line in r.text.split("\n")) or not r.text
