"""Personal data, secrets, packing, mixing, quality, page texts and neighbours on small made-up rows."""

import base64
import math
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamepulse.llm import credentials, main_text, mixing, packing, personal_data, quality
from gamepulse.llm.neighbours import nearest_neighbours
from gamepulse.llm import spans as S
from gamepulse.llm.spans import rendered


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def digits(s):
    return re.sub("[^0-9]", "", s)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15)}
SECRET = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16)}


def brute_spans(text, kinds):
    found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, (pattern, valid)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text or "") if valid(m)]
    return ",".join(s for _, _, s in sorted(found))


def noisy_texts(seed):
    """Made-up addresses, numbers and keys, whole, cut and run together; none is real."""
    rng = random.Random(seed)
    bits = ["a.b@c.d-e.com", "@", ".", "x@y", "1.2.3.4", "256.1.1.1", "0010.2.3.004", "4111 1111 1111 1111", "4111-1111-1111-1112",
            "4111111111111111", "+1 (337) 555-7349", "+", "12", " ", "  ", "-", "é", "😀", "\n", "password = ", "Api_Key:'", "token\"='",
            "abcdef012345", "AKIAABCDEFGHIJ1234", "deadbeefdeadbeef", "z", "0" * 25, "=", "secret"]
    return ["".join(rng.choice(bits) for _ in range(rng.randrange(1, 14))) for _ in range(700)]


@pytest.mark.parametrize("find, kinds", [(personal_data.personal_data, PERSONAL), (credentials.secrets, SECRET)])
def test_patterned_spans_match_plain_regular_expressions(documents, find, kinds):
    texts = [*noisy_texts(1), None, "", "a" * 50_000 + "@b.c " + "1" * 50_000]
    rows = find(documents(list(enumerate(texts)))).select("doc_id", rendered(F.col("base")).alias("base")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.base == brute_spans(texts[r.doc_id], kinds), repr(texts[r.doc_id][:300])


def test_words_that_reveal_a_value_are_marked_everywhere(documents):
    # Zorblax and the address are made up.
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    filler = lambda: " ".join(word() for _ in range(40))
    rows = [(i, f"{filler()} Zorblax the zorb@example.com the {filler()}") for i in range(5)]
    rows += [(10 + i, f"{filler()} the {filler()}") for i in range(60)] + [(99, "Zorblax!"), (None, "Zorblax"), (100, None)]
    found = personal_data.sanitized(personal_data.personal_data(documents(rows)))
    clean = {r.doc_id: r.clean_text for r in found.collect()}
    assert clean[99] == "[word]!" and clean[100] == "" and clean[None] == "Zorblax"
    assert "Zorblax" not in clean[0] and "[email]" in clean[0] and " the " in clean[0]
    assert clean[12] == dict(rows)[12]


def test_a_name_far_from_its_address_is_marked_within_the_given_distance(documents):
    # Zorblax and the address are made up.
    rng = random.Random(8)
    filler = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(60))
    rows = [(i, f"Zorblax {filler()} zorb@example.com") for i in range(5)] + [(9, "Zorblax!")]
    clean = personal_data.sanitized(personal_data.personal_data(documents(rows), near=400)).where("doc_id = 9").first().clean_text
    assert clean in ("!", "[word]!")


def test_random_strings_are_secrets_and_words_are_not(documents):
    # Made-up keys.
    rows = [(1, "key Zx81kQp0vTn47LmB2sYw9 end"), (2, "Donaudampfschifffahrtsgesellschaftskapitän internationalization-of-words"),
            (3, "123e4567-e89b-12d3-a456-426614174000"), (4, "zzzzzzzzzzzzzzzzzzzzzzzzzzzzz1B"), (5, None)]
    found = {r.doc_id: (r.spans, r.clean_text) for r in credentials.redacted(credentials.secrets(documents(rows)))
             .select("doc_id", rendered(F.col("spans")).alias("spans"), "clean_text").collect()}
    assert found == {1: ("entropy:4:25", "key [secret] end"), **{i: ("", t or "") for i, t in rows[1:]}}


def test_random_letters_are_secrets_and_joined_words_are_not(documents):
    # Made-up keys.
    rows = [(1, "key qZXvTRbnKWmLpcGJdHsFyU end"), (2, "numberOfItemsInTheShoppingCart ABSOLUTELY_NO_WARRANTY_GIVEN"),
            (3, "src/TheParser/unexpected_tokens2/Main"), (4, "key qZXvTRbnKW-mLpcGJdHsFyU")]
    found = {r.doc_id: r.spans for r in credentials.secrets(documents(rows)).select("doc_id", rendered(F.col("spans")).alias("spans")).collect()}
    assert found == {1: "entropy:4:26", 2: "", 3: "", 4: "entropy:4:27"}


def test_window_entropy_equals_direct_counts(spark):
    rng = random.Random(3)
    values = ["".join(rng.choice("abcdeF123") for _ in range(rng.randrange(20, 60))) for _ in range(50)]

    def direct(v):
        return max(-sum(w.count(c) / 20 * math.log2(w.count(c) / 20) for c in set(w)) for w in (v[i:i + 20] for i in range(len(v) - 19)))

    for r in spark.createDataFrame([(v,) for v in values], "v string").select("v", credentials.window_entropy(F.col("v")).alias("h")).collect():
        assert r.h == pytest.approx(direct(r.v))


def test_pieces_rebuild_documents_and_fill_sequences(documents, tmp_path):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["the", "Straße", "été", "12", "\n\n", "x!"]) for _ in range(rng.randrange(1, 300)))) for i in range(120)]
    rows += [(500, None), (501, ""), (502, "long text " * 4000), (None, "no id"),
             (503, "one<|endoftext|> two <|endoftext|><|endoftext")]
    pieces = packing.tokenized_pieces(documents(rows), os.path.join(folder, "byte_bpe_50k.tiktoken"), 256, with_ids=True)
    packed = packing.packed(pieces, 256)
    found, texts = packed.collect(), dict(rows)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows}
    built, bins = {}, {}
    for r in sorted(found, key=lambda r: r.piece):
        part = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(built.setdefault(r.doc_id, [])) and r.length == len(part) and r.ids_crc32 == zlib.crc32(r.ids)
        built[r.doc_id] += part
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert built == ids and set(texts) == set(built)
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(bins) <= sum(map(len, ids.values())) / 256 * 1.05 + 4
    assert packing.sequences(packed).count() == len(bins)
    assert packing.packed(packing.tokenized_pieces(documents([]), os.path.join(folder, "byte_bpe_50k.tiktoken"))).count() == 0


def test_the_fullest_sequence_closes_first():
    open_ones = packing.OpenSequences(10, 2)
    assert [open_ones.place(n) for n in (6, 7, 5, 4, 3, 5)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 5), (3, 0)]


def test_poisson_steps_and_target_shares(documents):
    assert np.diff([0, *mixing.poisson_steps(2.5)])[:4] == pytest.approx([math.exp(-2.5) * 2.5 ** k / math.factorial(k) for k in range(4)])
    rows = [(i, "x" * 10, "big" if i % 4 else "small") for i in range(8000)] + [(9000, "y", None), (9001, None, "none"), (9002, "z", "off")]
    docs = documents(rows).withColumn("rate_source", F.lit(1))
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 1}, seed=5)
    assert set(docs.columns) | {"copy"} == set(mixed.columns)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(4000, rel=0.06) and counts["small"] == pytest.approx(4000, rel=0.06) and len(counts) == 2
    again = mixing.mix_sources(docs.repartition(7), {"big": 1, "small": 1}, seed=5)
    assert sorted(map(tuple, again.select("doc_id", "copy").collect())) == sorted(map(tuple, mixed.select("doc_id", "copy").collect()))
    assert mixing.mix_sources(documents([(1, None)])).count() >= 0 and mixing.mix_sources(documents([])).count() == 0


def test_quality_is_learned_without_bad_labels(spark, documents):
    rng = random.Random(6)
    good = lambda: " ".join(rng.choice(["river", "walks", "green", "house", "and", "quietly", "sings", "under"]) + str(rng.choice(["", "s"])) for _ in range(40))
    rows = [(i, good() if i % 4 else " ".join(["BUY|$$ NOW!!"] * 30)) for i in range(900)] + [(9000, None), (9001, "")]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 900, 2)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.keep_good_documents(documents(rows), labels).collect()} - {9000, 9001}
    assert len(kept ^ {i for i in range(900) if i % 4}) <= 18
    assert quality.keep_good_documents(documents([]), labels).count() == 0


def test_quality_of_every_document(spark, documents, tmp_path):
    rng = random.Random(8)
    good = lambda: " ".join(rng.choice(["river", "walks", "green", "house", "and", "quietly", "sings", "under"]) for _ in range(rng.randrange(30, 50)))
    rows = [(i, good() if i % 4 else " ".join(["BUY|$$ NOW!!"] * rng.randrange(5, 40))) for i in range(1200)] + [(9000, None), (9001, "")]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 1200, 2)], "doc_id long, quality int, toxic int")
    for name, chosen in (("some", rows), ("none", [])):
        documents(chosen).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    found = {r.doc_id: r for r in quality.scored_documents(spark, f"{tmp_path}/some").collect()}
    assert len(found) == len(rows) and quality.scored_documents(spark, f"{tmp_path}/none").count() == 0
    for doc, row in found.items():
        assert row.held_out == (zlib.crc32(str(doc).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    unseen = [r for doc, r in found.items() if r.held_out and doc < 1200]
    assert np.mean([r.predicted == (r.doc_id % 4 > 0) for r in unseen]) >= 0.97


def test_prior_counts_every_unlabelled_document(documents):
    texts = [" ".join(["word", "A1!"][: 1 + i % 2] * (i % 30)) for i in range(500)] + [None, ""]
    k = len(quality.MEASURES)
    model = quality.QualityModel(np.zeros(k), np.ones(k), np.linspace(-1, 1, 3 * k), 0.0, 0.5)
    scores = model.inputs(quality.text_measures([(t or "").encode() for t in texts])) @ model.weights
    cuts = np.quantile(scores, [0, 0.2, 0.2, 0.7, 1])
    at_least, n = quality.counts_from(documents(list(enumerate(texts))).repartition(5).select("text"), model, cuts)
    assert n == len(texts) and list(at_least) == [(scores >= c).sum() for c in cuts]
    # Half of the unlabelled rows are like the positives; the others score far below.
    positive = np.linspace(1, 2, 4000)
    mixed = np.concatenate([positive, positive - 9])
    cuts = np.quantile(positive, np.linspace(0, 0.9, 91))
    assert quality.estimated_prior(np.array([(mixed >= c).sum() for c in cuts]), positive, len(mixed), cuts) == pytest.approx(0.5, abs=0.02)


def test_page_text_without_furniture():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Top</header><nav><ul><li>Menu<li>b</ul></nav>
      <div class="ad-slot">Buy</div><article><header><h1>Head&amp;line</h1></header><p>One <b>two\n three.<br>four<p>Five</p><ul><li>six<li>seven</ul>
      <form>Name</form><script>var t="</p>";</script><section id="comments"><p>First!</p></section></article><footer>&copy;</footer></body></html>"""
    assert main_text.main_text(page) == "Head&line\nOne two three. four\nFive\nsix\nseven"
    assert main_text.main_text("") == "" and main_text.main_text("plain <i>text</i>") == "plain text"


def test_recurring_subtrees_of_a_site_are_removed(spark):
    box = "<div><p>Read our daily letter</p></div>"
    rows = [(i, f"https://A.example/{i}", f"<body>{box}<p>Story {i} has its own long words</p><p>Shared {i % 9}</p></body>") for i in range(30)]
    rows += [(100 + i, f"https://b.example/{i}", f"<body>{box}<p>Same story at many addresses</p></body>") for i in range(30)]
    rows += [(200, None, f"<body>{box}</body>"), (201, "https://a.example/x", None)]
    texts = {r.page_id: r.text for r in main_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[3] == "Story 3 has its own long words\nShared 3"
    assert texts[105] == "Read our daily letter\nSame story at many addresses" and texts[200] == "Read our daily letter" and texts[201] == ""


def test_a_template_longer_than_the_articles_is_removed(spark):
    legal = "<div><p>" + "All of these terms apply to every visitor of this site. " * 5 + "</p></div>"
    rows = [(i, f"https://c.example/{i}", f"<body>{legal}<p>Story {i} has its own words</p></body>") for i in range(30)]
    rows += [(100 + i, f"https://d.example/{i}", f"<body><p>Same story at many addresses</p><p>Read {i} times</p></body>") for i in range(30)]
    texts = {r.page_id: r.text for r in main_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[3] == "Story 3 has its own words" and texts[104] == "Same story at many addresses\nRead 4 times"


def test_neighbours_match_all_distances(spark):
    rng = np.random.default_rng(7)
    vectors = {i: rng.normal(size=8).round(1).astype(np.float32) for i in range(1500)}
    for i in range(0, 300, 7):
        vectors[i] = vectors[i + 1]
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(2000, None), (2010, [0.0] * 8), (2020, [float("nan")] * 8), (2030, [None] * 8), (2040, [1.0] * 3)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 10 == 0, 5).collect()
    assert len(found) == 150 * 5
    matrix = np.stack(list(vectors.values())).astype(float)
    for q in range(0, 1500, 10):
        d = np.sqrt(((matrix - matrix[q]) ** 2).sum(1))
        wanted = sorted((x, i) for i, x in enumerate(d) if i != q)[:5]
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [g[1] for g in got] == [i for _, i in wanted] and [g[2] for g in got] == pytest.approx([x for x, _ in wanted])


def test_long_strings_and_many_values_take_seconds(documents):
    # Made-up keys and addresses.
    rng = random.Random(9)
    text = "".join(rng.choice("abcdefghijkLMNOPQRSTUV0123456789") for _ in range(1_000_000))
    started = time.monotonic()
    assert credentials.secrets(documents([(1, text)])).select(S.count(F.col("spans"), "entropy")).first()[0] == 1
    addresses = " ".join(f"a{i}@b.com" for i in range(50_000))
    found = documents([(1, addresses)]).select(personal_data.patterned(F.col("text")).alias("s")).select(F.size("s"), F.element_at("s", -1)["end"]).first()
    assert tuple(found) == (50_000, len(addresses)) and time.monotonic() - started < 120


def test_long_white_space_has_the_ids_of_the_reference_tokenizer():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        encoder = packing.ByteLevelEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})
    texts = [f"a{space * n}{end}" for space in (" ", "\n", " \n", "\u3000") for n in (1000, 5003) for end in ("", "b", "!", "  c")]
    for text in [*texts, " " * 1_000_000, "x" + " " * 1_000_000 + "y<|endoftext|>"]:
        assert encoder.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


STORY = "<p>The river rose by night and the whole town came to look at it.</p><p>By noon it had gone.</p>"
TOLD = "The river rose by night and the whole town came to look at it.\nBy noon it had gone."


@pytest.mark.parametrize("page", [
    f'<div class="layout has-sidebar">{STORY}</div>', f'<div class="elementor-widget-text-editor">{STORY}</div>',
    f'<div class="sidebar-layout"><article>{STORY}</article></div>', f'<div class="sidebar">Links</div><main class="menu">{STORY}</main>',
    f'{STORY}<div class="related"><article>Teaser of another story</article></div>',
    f'<article>{STORY}<section class="comments"><article class="comment">First!</article></section></article>'])
def test_articles_are_kept_whatever_surrounds_them(page):
    assert main_text.main_text(page) == TOLD


def test_a_marked_teaser_is_not_taken_for_the_story():
    assert main_text.main_text(f"<article>More</article>{STORY}") == f"More\n{TOLD}"


def test_sites_without_telling_names_are_cleaned(spark):
    frame = "<div class='x1'><p>Home</p><p>Prices</p></div>{}<div class='x2'><p>All offers end soon</p><div>Call us</div></div>"
    rows = [(i, f"https://e.example/{i}", frame.format(f"<div><p>Report {i} on the harvest</p><p>It was number {i * 7}</p></div>")) for i in range(20)]
    texts = {r.page_id: r.text for r in main_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(texts[i] == f"Report {i} on the harvest\nIt was number {i * 7}" for i in range(20))
    assert main_text.extracted(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("tag", ["div", "span", "ul", "blockquote", "b", "table"])
def test_deeply_nested_pages_finish(tag):
    started = time.monotonic()
    page = f"<{tag}>" * 50_000 + "deep" + f"</{tag}>" * 50_000
    assert main_text.main_text(page, frozenset([1])) == "deep" and time.monotonic() - started < 20
