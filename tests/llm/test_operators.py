"""Each operator against a plain computation of the same result, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from mailpulse.llm import language_id, line_quality, simhash
from mailpulse.llm.chat import chat_texts
from mailpulse.llm.decontamination import benchmark_overlap
from mailpulse.llm.html_text import extract_text, main_text
from mailpulse.llm.license_templates import TEMPLATES
from mailpulse.llm.licenses import LicenseMatcher, license_notices
from mailpulse.llm.packing import pack, token_pieces
from mailpulse.llm.revisits import canonical_url, resolve_revisits
from mailpulse.llm.simhash import near_duplicates
from mailpulse.llm.token_files import decode, encode, read_token_files, write_token_files
from mailpulse.llm.tokens import KnownWords, TokenBytes, default_tokenizer
from pyspark.sql import functions as F

WORDS = "the old mill stands near a quiet river where children play and birds sing each bright morning Über çà 42".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", ",", ".", "\n"]) for _ in range(n))


# made up for the tests, odd ones first
TEXTS = [
    None, "", "   ", "\n\n", "word", "two words", "a  b   c\t d \n e", "x<|endoftext|>y", "a <|endoftext|> b<|endoftext|><|endoftext|>", "éé ñ 日本語 🙂   nbsp",
    "UPPER lower UPPER lower UPPER lower UPPER lower", "same line\nsame line\nsame line \n\nsame line",
    *(prose(i, 5 + 17 * i) for i in range(12)), prose(3, 5 + 17 * 3), prose(3, 5 + 17 * 3) + " more", prose(99, 30_000),
]


@pytest.fixture(scope="module")
def documents(spark):
    """One row per text, with further columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 5 == 0 else "en", None, 0, "mine", 7) for i, t in enumerate(TEXTS)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, quality string, length int"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="module")
def no_documents(documents):
    return documents.where("false")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


# tokens, packing, token files


def test_cached_ids_equal_whole_text_ids(tokenizer):
    draw = random.Random(1)
    odd = ["".join(draw.choice(" \n\ta'sé1.,<|> \x1f½") for _ in range(25)) for _ in range(3000)]
    table = TokenBytes(default_tokenizer(), limit=50)
    for text in [*TEXTS[:-1], *odd]:
        assert table.encode(text) == np.array(token_ids(tokenizer, text), "<u4").tobytes(), repr(text)


def test_packing_places_every_piece_once(documents, tokenizer):
    rows = pack(token_pieces(documents, default_tokenizer(), capacity=256, words_kept=1000), capacity=256).collect()
    expected = {}
    for i, text in enumerate(TEXTS):
        ids = [*token_ids(tokenizer, text), 0]
        first = len(ids) % 256 or 256
        cuts = [0, *range(first, len(ids), 256), len(ids)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected[i, piece] = (a, b - a, crc(ids[a:b]))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected and len(rows) == len(expected)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and sum(places[-1]) <= 256
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 1


def test_packing_nothing_gives_nothing(no_documents):
    assert pack(token_pieces(no_documents, default_tokenizer())).count() == 0


def test_packing_refuses_lengths_that_do_not_fit(spark):
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 300)], "doc_id int, length int"), 256)


def test_word_aligned_coding_round_trip():
    draw = np.random.default_rng(0)
    for n in [0, 1, 127, 128, 129, *draw.integers(1, 900, 60)]:
        wide = draw.integers(0, 64, n).astype(np.uint64)
        ids = draw.integers(1 << 62, 1 << 63, n).astype(np.uint64) * np.uint64(2) >> wide
        words, blocks, large = encode(ids)
        assert (decode(words, blocks, large, n) == ids).all() if n else not len(words)


@pytest.mark.parametrize("frame_ids", [100, 1 << 18])
def test_token_files_round_trip(spark, scratch_dir, documents, tokenizer, frame_ids):
    path = os.path.join(scratch_dir, f"tokens-{frame_ids}")
    write_token_files(documents, path, default_tokenizer(), frame_ids=frame_ids)
    rows = sorted(read_token_files(spark, path, with_ids=True).collect())
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    start = 0
    for r, text in zip(rows, TEXTS):
        ids = [*token_ids(tokenizer, text), 2]
        assert (r.start, r.n_tokens, r.ids_crc32, r.ids) == (start, len(ids), crc(ids), ids)
        start += len(ids)


def test_many_texts_encode_like_each_whole_text():
    whole, table = TokenBytes(default_tokenizer(), limit=50).tokenizer, KnownWords(default_tokenizer(), limit=20)
    # made-up texts, with white space and marks where splitting at spaces would go wrong
    texts = [
        "the cat's 12 words, the cat", None, "", " ", "a  b \n c", "a\u3000 b\x85 ", "x\n \ny", "caf\u00e9 <|endoftext|> the", "<| endoftext |>",
        " ".join(f"new{i}." for i in range(60)),
    ]
    for part in (texts, texts[:1], texts[-1:], [], texts[::-1]):
        got = [np.frombuffer(ids, "<u4").tolist() for ids in table.encode(pa.array(part, pa.string())).to_pylist()]
        assert got == [whole.encode(text or "", add_special_tokens=False).ids for text in part]


def test_new_words_of_many_texts_are_encoded_together():
    table, calls = KnownWords(default_tokenizer(), limit=5000), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            calls.append(texts)
            return plain.encode_batch_fast(texts, **options)

    plain, table._plain = table._plain, Counted()
    texts = pa.array([f"some word{i} and other{i}." for i in range(1000)])
    assert table.encode(texts).equals(table.encode(texts)) and len(calls) == 1


def test_token_files_of_nothing(spark, scratch_dir, no_documents):
    path = os.path.join(scratch_dir, "tokens-none")
    write_token_files(no_documents, path, default_tokenizer())
    assert read_token_files(spark, path).count() == 0


# near-duplicates


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, documents):
    draw = random.Random(2)
    long = prose(1, 400).split(" ")
    edited = [" ".join(w if draw.random() > 0.004 else "changed" for w in long) for _ in range(150)]
    more = spark.createDataFrame([(1000 - i, t) for i, t in enumerate(edited + edited[:20])], "doc_id bigint, text string")
    rows = near_duplicates(documents.select("doc_id", "text").unionByName(more)).collect()
    texts = dict(enumerate(TEXTS)) | {1000 - i: t for i, t in enumerate(edited + edited[:20])}
    prints = {i: plain_simhash(t) for i, t in texts.items()}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == prints and len(rows) == len(texts)
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i in texts:
            least = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4)
            if least < group[i]:
                group[i], changed = least, True
    assert {r.doc_id: r.component_id for r in rows} == group
    assert 1 < len(set(group[i] for i in group if i > 500)) < 150


def test_links_stay_few_and_shares_join_the_same_groups(spark, monkeypatch):
    draw = random.Random(5)
    values = {sum(1 << draw.randrange(16) for _ in range(4)) for _ in range(3000)}  # one template, small edits
    prints = np.array(sorted(values), np.uint64)
    prints = prints[np.argsort(simhash.gray_rank(prints))]
    most, plain = [], simhash.forest
    monkeypatch.setattr(simhash, "forest", lambda n, a, b: most.append(len(a)) or plain(n, a, b))
    index = simhash.GrayIndex(np.zeros(len(prints), np.int64), prints)
    index.links(4, np.arange(len(prints)), block=100)
    assert max(most) < 20 * len(prints)
    nodes = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints)], "id bigint, fingerprint bigint")
    whole, shared = (
        plain(len(prints), *np.array(simhash.near_links(nodes, 4, n).collect()).T) for n in (100_000, 100)
    )
    assert (whole == shared).all()


def test_near_duplicates_of_nothing(no_documents):
    assert near_duplicates(no_documents).count() == 0


# benchmark decontamination


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block_chars", [1_000_000, 300])
def test_overlap_equals_window_search(spark, documents, block_chars):
    items = [(1, TEXTS[15]), (2, TEXTS[14][:150]), (3, "Two, WORDS!"), (4, None), (5, "..."), (3, "two words"), (6, prose(55, 40)),
             (10, "quiet river"), (None, "bright morning")]
    benchmark = spark.createDataFrame([(*i, "x") for i in items], "item_id bigint, text string, lang string")
    rows = benchmark_overlap(documents, benchmark, block_chars=block_chars).collect()
    assert len(rows) == len(TEXTS)
    windows = [(i, w[a : a + 13]) for i, t in items for w in [plain_words(t)] for a in range(max(1, len(w) - 12)) if w]
    for r in rows:
        if r.doc_id == len(TEXTS) - 1:
            continue  # too long to search window by window
        words, hit, found = plain_words(TEXTS[r.doc_id]), set(), set()
        for item, window in windows:
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item)
        assert (r.n_words, r.n_hit) == (len(words), len(hit)), r.doc_id
        assert r["items"] == sorted(str(i) for i in found if i is not None)
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
        marked = {w for p in r.passages for w in range(p.first_word, p.last_word + 1)}
        assert marked == hit
        for p in r.passages:
            assert plain_words(TEXTS[r.doc_id][p.start : p.end]) == words[p.first_word : p.last_word + 1]


def test_empty_benchmark_marks_nothing(spark, documents, no_documents):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert benchmark_overlap(documents, nothing).where("contaminated OR n_hit > 0").count() == 0
    assert benchmark_overlap(no_documents, nothing).count() == 0


# quality rules


def test_counts_equal_plain_counts(documents):
    field = line_quality.fit([])
    for r in line_quality.line_quality(documents, field).collect():
        text, q = TEXTS[r.doc_id] or "", r.quality
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in range(i, i + 3)}
        lines = text.split("\n")
        again = [i for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i]] if len(lines) < 500 else None
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert q.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert again is None or q.n_dup_lines == len(again)
        assert q.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert q.kept == (not q.base_failed)  # an untrained field takes every line for content
        assert r.length == 7 and r.lang == (None if r.doc_id % 5 == 0 else "en")


def test_viterbi_finds_the_best_labelling():
    draw = np.random.default_rng(3)
    for _ in range(40):
        field = line_quality.LineField(draw.normal(size=line_quality.N_FEATURES), draw.normal(size=(2, 2)))
        x = draw.normal(size=(draw.integers(1, 8), line_quality.N_FEATURES))

        def score(labels):
            return (x @ field.feature)[np.array(labels, bool)].sum() + sum(field.step[a, b] for a, b in zip(labels, labels[1:]))

        every = [[i >> b & 1 for b in range(len(x))] for i in range(1 << len(x))]
        assert score(field.boilerplate(x).astype(int).tolist()) == pytest.approx(max(map(score, every)))


def table(spark, name, size="sf0.01"):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], size, f"{name}.parquet"))


def test_trained_field_tells_quality_on_unseen_documents(spark):
    documents, labels = table(spark, "documents"), table(spark, "labels")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    field = line_quality.train(documents.where(~unseen), labels)
    judged = line_quality.line_quality(documents.where(unseen).withColumnRenamed("source", "quality"), field)
    rated = labels.withColumnRenamed("quality", "good")
    rows = judged.join(rated, "doc_id").where("NOT quality.base_failed AND good IS NOT NULL").collect()
    assert sum(r.quality.kept for r in rows if r.good) >= 0.98 * sum(r.good for r in rows)
    assert sum(r.quality.kept for r in rows if not r.good) <= 0.2 * sum(not r.good for r in rows)


def test_border_between_article_and_boilerplate(spark):
    documents, labels = table(spark, "documents"), table(spark, "labels")
    field = line_quality.train(documents, labels)
    rows = documents.join(labels, "doc_id").where("quality IS NOT NULL AND text IS NOT NULL").orderBy("doc_id").collect()
    good, bad = ([r.text for r in rows if r.quality == q and 4 <= len(line_quality.describe(r.text)[2]) <= 30] for q in (1, 0))
    assert min(len(good), len(bad)) > 10
    near = 0
    for article, junk in zip(good, bad):
        lines = len(line_quality.describe(article)[2])
        marked = field.boilerplate(line_quality.describe(f"{article}\n{junk}")[1])
        right = np.arange(len(marked)) >= lines
        near += (marked != right).sum() <= 1 and 0 < marked.mean() < 1
    assert near >= 0.8 * min(len(good), len(bad))


def test_training_describes_only_the_sample(spark, monkeypatch):
    documents = spark.createDataFrame([(i, f"word {i}") for i in range(300)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id bigint, quality int")
    described = spark.sparkContext.accumulator(0)
    plain = line_quality.describe
    monkeypatch.setattr(line_quality, "describe", lambda text: described.add(1) or plain(text))
    line_quality.train(documents, labels)
    assert described.value <= 10


# language


def test_languages_of_held_out_documents(spark):
    documents = table(spark, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train(documents, ~held_out)
    rows = language_id.identify_language(documents.where(held_out), model).where("lang IS NOT NULL").collect()
    assert len(rows) > 100 and sum(r.lang == r.language.lang for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.language.score <= 1 for r in rows)


def test_language_of_odd_texts(documents, no_documents):
    one = language_id.train(documents, F.lit(True))  # only English is known
    found = {r.doc_id: r.language for r in language_id.identify_language(documents, one).collect()}
    assert [found[i].lang for i in range(5)] == ["und", "und", "und", "und", "en"]
    none = language_id.train(no_documents, F.lit(True))
    assert {r.language.lang for r in language_id.identify_language(documents, none).collect()} == {"und"}


def test_number_signs_are_no_letters():
    model = language_id.fit(np.zeros((2, language_id.N_GRAMS)), ["de", "en"])
    assert [model.predict(t)["lang"] for t in ("½ ² ① 42 _", None, "")] == ["und"] * 3
    assert model.predict("ª")["lang"] != "und"


def test_documents_stay_when_none_names_its_language(spark, documents):
    kept = corpus_pipeline.keep_known_language(spark, documents.withColumn("lang", F.lit(None).cast("string")), "")
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(TEXTS) if t and re.search(r"[^\W\d_]", t)}


def test_codewords_are_far_apart():
    for n in range(2, 20):
        code = language_id.codewords(n)
        apart = min((a != b).sum() for i, a in enumerate(code) for b in code[:i])
        assert apart >= (1 if n < 4 else 4)


# pages


PAGES = {
    "plain": (
        '<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy, now, here!</div>'
        "<article><h1>Head &amp; line</h1><p>First, a  paragraph<br>of text.<p>Second one.</article><footer>&copy; me</footer>",
        "Head & line\nFirst, a paragraph of text.\nSecond one.",
    ),
    "divs": (
        "<body><div id=top><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></div><div id=c><h2>Story</h2><p>It was long, cold and "
        "dark, and nobody came along the road that night.</p><p>Then it ended, at last, with the rise of the sun.</p><p>Good.</p></div>"
        "<div class='user-comments'><p>Great story, really, thanks a lot, it was good, so good, very good!</p></div></body>",
        "Story\nIt was long, cold and dark, and nobody came along the road that night.\n"
        "Then it ended, at last, with the rise of the sun.\nGood.",
    ),
    "wrapped": (
        "<body class='has-sidebar'><div class='with-sidebar'><main><h1>A</h1><section><p>Text one, two.</p></section><section><h2>B</h2>"
        "<ul><li>x</li><li>y</li></ul><table><tr><td>1<td>2</table></section><aside>Note</aside><form>Mail <input></form></main>"
        "<div id='sidebar'><p>Many, many, many other words, all of them off the point, in a long side column.</p></div></div>",
        "A\nText one, two.\nB\nx\ny\n1\n2",
    ),
    "one form": (
        "<body><form id=aspnetForm action=.><input type=hidden><div id=menu><a href=a>One</a></div><div><h2>Story</h2><p>It rained, and "
        "then it snowed.</p><select><option>Red</select><p>Good.</p></div><button>Send</button></form></body>",
        "Story\nIt rained, and then it snowed.\nGood.",
    ),
    "form around article": ("<form><article><h1>A</h1><p>Text one, two.</p></article></form>", "A\nText one, two."),
    "sidebar layout": (
        "<header><h1>Site</h1></header><div class='content with-sidebar'><h2>Story</h2><p>It rained, and then it snowed.</p></div>",
        "Story\nIt rained, and then it snowed.",
    ),
    "long discussion": (
        "<div class='page sidebar-right'><div><h2>Story</h2><p>It rained, and then it snowed.</p></div><div class=sidebar><p>About me.</p>"
        "</div><div id=comments><p>Great story, really, thanks a lot, it was good, so good, very good!</p></div></div>",
        "Story\nIt rained, and then it snowed.",
    ),
    "two parts": (
        "<div><a href=a>One</a> <a href=b>Two</a></div><div>" + "<p>It rained, and then it snowed, and then, at last, it cleared.</p>" * 6
        + "</div><div><p>The end.</p></div><ul><li>A last note</ul>",
        "It rained, and then it snowed, and then, at last, it cleared.\n" * 6 + "The end.\nA last note",
    ),
    "odd markup": (
        "<!DOCTYPE html><![foo bar]><![><!-- no --><article><![CDATA[x]]><p a='1>2' b=\"c>d\" e=f>One, two.<? no ?><!no></ no><p>Three</p </article><![ x",
        "One, two.\nThree",
    ),
    "never ends": ("<article><p>One, two.<p>Three.<a href='x", "One, two.\nThree."),
    "sections named by their headings": (
        "<article><h1>A</h1><p>One, two.</p><section id=related-work><h2>Related work</h2><p>Three.</p></section><section id='search-trees'>"
        "<p>Four.</p></section><div class=social-history><p>Five.</p></div><section id=discussion><h2>5. Discussion</h2><p>Six.</p></section>"
        "<div class='social-media-links'><p><a href=x>Share</a></div><div class=related-posts><p>More, more.</p></div>"
        "<section id=comments><h2>Comments</h2><p>Nice, really.</p></section><div id=search-all><a href=y>Find</a></div></article>",
        "A\nOne, two.\nRelated work\nThree.\nFour.\nFive.\n5. Discussion\nSix.",
    ),
    "none": ("<html><body><script>var a = '<p>no</p>';</script><nav><a href=x>y</a></nav></body></html>", ""),
    "text": ("just text, no tags", "just text, no tags"),
    "null": (None, ""),
    "empty": ("", ""),
}


def test_main_text_of_pages(spark):
    for name, (html, text) in PAGES.items():
        assert main_text(html) == text, name
    rows = [(i, html, "clash") for i, (html, _) in enumerate(PAGES.values())]
    pages = extract_text(spark.createDataFrame(rows, "page_id int, html string, text string"))
    assert [r.text for r in pages.orderBy("page_id").collect()] == [text for _, text in PAGES.values()]
    assert extract_text(pages.where("false")).count() == 0


def test_broken_markup_never_fails():
    draw = random.Random(2)
    bits = ["<", ">", "<!", "<![", "<!--", "-->", "</", "<p ", "<div class='", "'", '"', "=", "/", "a", " ", "&amp", "&#x", ";", "<table><td>", "<b>",
            "</b>", "<script>", "</script>", "<li>", "</div>", "?", "text, text. ", "\0", "\ud7ff", "<article>", "<h1>"]
    for _ in range(3000):
        main_text("".join(draw.choices(bits, k=draw.randrange(40))))
    started = time.process_time()
    for bit in ("<a ", "<p x='", "<div>", "<!--", "</", "<b>a"):
        main_text(bit * (1_000_000 // len(bit)))
    assert time.process_time() - started < 60  # linear: some seconds; square: hours


# revisits


def test_canonical_urls(spark):
    same = ["http://www.Example.org/a/?b=2&a=1#x", "https://example.org:443/a?a=1&utm_source=z&b=2", " example.org/a?b=2&a=1&"]
    other = ["http://example.org/A?a=1&b=2", "http://example.org", None]
    rows = spark.createDataFrame([(u,) for u in same + other], "u string").select(canonical_url(F.col("u"))).collect()
    assert [r[0] for r in rows] == ["example.org/a?a=1&b=2"] * 3 + ["example.org/A?a=1&b=2", "example.org", None]


def test_revisits_take_the_latest_earlier_response(spark):
    draw, rows = random.Random(4), []
    for i in range(600):  # made-up captures; one URL holds most of them
        url = draw.choice(["http://a.example/x"] * 6 + ["http://b.example/", None, "http://c.example/?q=1"])
        tag = draw.choice(["1", "1", "1", "2", None])
        rows.append((i, url, draw.choice([None, *range(200)]), draw.choice([200, 304, 304, 304, 404]),
                     {"ETag": tag, "X-Id": str(i), "Content-Length": str(i)} if draw.random() < 0.95 else None))
    captures = spark.createDataFrame(rows, "record_id bigint, url string, s bigint, status int, headers map<string,string>")
    captures = captures.withColumn("captured_at", F.timestamp_seconds("s"))
    found = {r.record_id: r for r in resolve_revisits(captures).collect()}
    assert set(found) == {r[0] for r in rows if r[3] == 304}
    for i, url, at, status, headers in rows:
        if status != 304:
            continue
        earlier = [r for r in rows if r[3] == 200 and None not in (url, at, r[2]) and r[1] == url and r[2] < at]
        last = max(earlier, key=lambda r: (r[2], r[0]), default=None)
        tag = (headers or {}).get("ETag")
        state = "no_response" if not last else "resolved" if tag in (None, (last[4] or {}).get("ETag")) else "changed"
        assert found[i].resolution == state, i
        assert found[i].response_id == (last[0] if state == "resolved" else None)
        if state == "resolved" and headers and last[4]:
            assert found[i].headers["x-id"] == str(i) and found[i].headers["content-length"] == str(last[0])
    assert resolve_revisits(captures.where("false")).count() == 0


# chat


def test_snapshots_of_conversations_go(spark):
    full = [("user", "Hi"), ("assistant", "Hello <|im_end|>"), ("user", None), (None, "ok")]  # made-up turns
    chats = {1: full[:1], 2: full[:3], 3: full, 4: full, 5: full[:2] + [("user", "other")], 6: full[1:], 7: [("user", "Hi!")]}
    rows = [(c, 10 * i, role, text, "x") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rows += [rows[0], (8, None, "user", "no number", "x"), (8, 1, "user", "first", "x"), (None, 0, "user", "no id", "x")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, place string")
    found = {r.conv_id: r for r in chat_texts(table).collect()}
    assert set(found) == {3, 5, 6, 7, 8} and found[3].n_turns == 4
    assert found[3].text == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello < |im_end|><|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n<|im_start|>unknown\nok<|im_end|>\n"
    )
    assert found[8].text.index("first") < found[8].text.index("no number")
    parts = sorted((r.conv_id, r.part, r.text) for r in chat_texts(table, turns_per_text=3).collect())
    assert "".join(t for c, _, t in parts if c == 3) == found[3].text and sum(c == 3 for c, _, _ in parts) == 2
    assert chat_texts(table.where("false")).count() == 0


# licences


def test_license_notices(spark):
    texts = [
        "Some prose.\nLicensed under the Apache License, version 2.0\nmore prose about a license", "the license of the old mill", None, "",
        "Permission to use, copy, modify, and/or distribute this\nsoftware for any purpose with or without fee is\nhereby granted, provided "
        "that the above copyright notice\nand this permission notice appear in all copies.\nReleased under the MIT licence.\nReleased under the MIT License",
    ]
    rows = license_notices(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, licenses int"))
    found = {r.doc_id: [(x.license, x.first_line, x.last_line) for x in r.licenses] for r in rows.collect()}
    assert found == {0: [("Apache-2.0", 1, 1)], 1: [], 2: [], 3: [], 4: [("ISC", 0, 3), ("MIT", 5, 5)]}
    assert license_notices(rows.where("false")).count() == 0


def test_license_notices_inside_lines():
    matcher = LicenseMatcher(TEMPLATES, 0.8)

    def found(text):
        return [(x["license"], x["dice"], x["first_line"], x["last_line"]) for x in matcher.scan(text)]

    # notices made up for the test
    assert found("Copyright (c) 2024 Example Corp. Released under the MIT License.") == [("MIT", 1.0, 0, 0)]
    assert found("Code: released under the MIT License. Text: licensed under CC BY 4.0, pictures not.") == [
        ("MIT", 1.0, 0, 0), ("CC-BY-4.0", 1.0, 0, 0)
    ]
    assert found("It was released under the MIT licence, they say.") == []
    for name, texts in TEMPLATES.items():
        for text in texts:
            assert found(f"{prose(1, 300)} {text} {prose(2, 300)}".replace("\n", " ")) == [(name, 1.0, 0, 0)]
    assert len(found("Released under the MIT License. " * 3000)) == 3000




BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
    "are met:\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n"
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution.\n"
)


def gnu(kind, version):
    return (
        f"This library is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published "
        f"by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
    )


@pytest.mark.parametrize("text, names", [
    (BSD_CONDITIONS, ["BSD-2-Clause"]),
    (BSD_CONDITIONS + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
     "derived from this software without specific prior written permission.", ["BSD-3-Clause"]),
    (gnu("General", "2"), ["GPL-2.0"]), (gnu("General", "3"), ["GPL-3.0"]), (gnu("Lesser General", "2.1"), ["LGPL-2.1"]),
    (gnu("Lesser General", "3"), ["LGPL-3.0"]), (gnu("Affero General", "3"), ["AGPL-3.0"]), (gnu("General", "9"), []),
    ("Licensed under CC BY-SA 3.0", ["CC-BY-SA-3.0"]), ("Licensed under CC BY-SA 4.0", ["CC-BY-SA-4.0"]), ("Licensed under CC BY 4.0", ["CC-BY-4.0"]),
])
def test_versions_of_a_licence_are_told_apart(text, names):
    assert [x["license"] for x in LicenseMatcher(TEMPLATES, 0.8).scan(text)] == names
