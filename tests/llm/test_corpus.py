"""Corpus operators against brute-force versions, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from ladderflow.llm import bpe, decontamination, html_text, jaccard_join, passages, personal_data, quality, secret_scan, substring_dedup, url_filter
from ladderflow.llm.components import components

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, source string, n_chars long, row string"


def _rows() -> list[tuple]:
    """Copies, near copies, shared passages, odd texts, and a column whose name the operators use inside."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(60, 200))) for _ in range(25)]
    shared = " ".join(rng.choice(words) for _ in range(70))
    texts += [texts[0], texts[0], texts[1] + " More", texts[2].replace("a", "A", 3), f"{texts[3]} {shared}", f"{shared}\n{texts[4]}", f"{shared} {shared}"]
    texts += [None, "", " \n\t", "one", "One", "é ü \U0001f600", "x" * 50_000, "word " * 3000]
    return [(i, text, "site", len(text or ""), "extra") for i, text in enumerate(texts)] + [(0, texts[0], "site", 1, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


def _words(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def _covered(window: int) -> dict[int, list[bool]]:
    """Words inside windows whose words start at another place too."""
    places: dict[tuple, int] = {}
    rows = [(row[0], _words(row[1])) for row in _rows()]
    for _, words in rows:
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            places[key] = places.get(key, 0) + 1
    out = {}
    for doc, words in rows:
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if places[tuple(words[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        out[doc] = gone
    return out


def test_encoding_equals_the_public_library_and_decodes_again(docs):
    ranks = bpe.read_ranks()
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode_texts(docs, ranks)
    assert encoded.columns == ["doc_id", "source", "n_chars", "row", "token_ids"]
    texts = {row[0]: row[1] or "" for row in _rows()}
    for row in bpe.decode_tokens(encoded, ranks).collect():
        assert row.token_ids == library.encode_ordinary(texts[row.doc_id])
        assert row.decoded == texts[row.doc_id]


def test_long_pieces_are_emitted_after_a_bounded_lookahead(monkeypatch):
    monkeypatch.setattr(bpe, "LOOKAHEAD", 64)
    ranks = bpe.read_ranks()
    library = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    transducer = bpe.Transducer(ranks)
    settled, held = transducer._settled, []
    monkeypatch.setattr(transducer, "_settled", lambda state, ended: held.append(len(ended)) or settled(state, ended))
    rng = random.Random(8)
    pieces = [c * 20_000 for c in ("a", "=", " ", "ab", "哈")] + ["".join(rng.choices(letters, k=5_000)) for letters in ("ab", "aeinst", "-=", "é哈a")]
    for piece in pieces:
        assert transducer.encode(piece.encode()) == library.encode_ordinary(piece)
    assert max(held) <= 4 * 64 + max(map(len, ranks))


def test_decoder_holds_back_incomplete_characters():
    decoder = bpe.StreamDecoder({0: b"\xc3", 1: b"\xa9"})
    assert (decoder.feed([0]), decoder.feed([1]), decoder.feed([0]), decoder.finish()) == ("", "é", "", "�")


def test_substring_dedup_equals_brute_force(docs):
    want = _covered(35)
    texts = {row[0]: row[1] for row in _rows()}
    rows = substring_dedup.remove_repeats(docs).collect()
    assert len(rows) == len(_rows())
    for row in rows:
        kept = " ".join(word for word, gone in zip(_words(texts[row.doc_id]), want[row.doc_id]) if not gone)
        assert (row.n_removed, row.kept, row.kept_sha256) == (sum(want[row.doc_id]), kept, hashlib.sha256(kept.encode()).hexdigest())


def test_difference_cover_reaches_every_shift():
    period = range(substring_dedup.PERIOD)
    assert {(a - b) % substring_dedup.PERIOD for a in substring_dedup.COVER for b in substring_dedup.COVER} == set(period)


def test_repeated_passages_equal_brute_force(docs):
    want = {doc: sum(gone) for doc, gone in _covered(50).items() if any(gone)}
    assert {row.doc_id: row.n_repeated for row in passages.repeated_passages(docs).collect()} == want


def test_passages_among_many_near_copies_are_all_found(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(100)]
    texts = [[word if rng.random() > 0.05 else f"new{rng.randrange(10**9)}" for word in base] for _ in range(400)]
    starts: dict[tuple, int] = {}
    for words in texts:
        for i in range(51):
            starts[tuple(words[i : i + 50])] = starts.get(tuple(words[i : i + 50]), 0) + 1
    want = {}
    for doc, words in enumerate(texts):
        if found := {at for i in range(51) if starts[tuple(words[i : i + 50])] > 1 for at in range(i, i + 50)}:
            want[doc] = len(found)
    rows = spark.createDataFrame([(doc, " ".join(words)) for doc, words in enumerate(texts)], "doc_id long, text string")
    assert {row.doc_id: row.n_repeated for row in passages.repeated_passages(rows).collect()} == want


def test_similar_documents_equal_brute_force(docs):
    sets = {}
    for doc, text, *_ in _rows():
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(5, len(words))
        sets[doc] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in jaccard_join.similar_documents(docs).collect()}
    assert got == {doc: (len(sets[doc]), group[doc]) for doc in sets}
    kept = jaccard_join.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(doc for doc in sets if group[doc] == doc)


def test_similar_documents_outside_of_any_family_are_linked(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SMALLEST", 0)  # no families form, so only the pairs across them are left
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[:100]), " ".join([*words[:98], "x", "y"]), " ".join(words[100:])]
    found = jaccard_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted((row.doc_id, row.component_id) for row in found.collect()) == [(0, 0), (1, 0), (2, 2)]


def test_edited_copies_of_one_text_are_not_paired_one_by_one(spark, monkeypatch):
    rng = random.Random(3)
    texts = []
    for doc in range(40):  # about 0.65 alike, so that none of them link
        words = [f"w{i}" for i in range(1000)]
        for n, at in enumerate(rng.sample(range(1000), 23)):
            words[at] = f"edit{doc}-{n}"
        texts.append((doc, " ".join(words)))
    pairs, stored = [], jaccard_join.stored

    def counted(df, name):
        written = stored(df, name)
        if name == "across":
            pairs.append(written.count())
        return written

    monkeypatch.setattr(jaccard_join, "stored", counted)
    found = jaccard_join.similar_documents(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(row.component_id for row in found.collect()) == list(range(40))
    assert pairs[0] <= len(texts)


def test_copies_in_different_families_are_not_linked_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SMALLEST", 0)  # each document is a family of its own
    words = " ".join(f"w{i}" for i in range(300))
    texts = [(doc, f"{words} edit{doc}") for doc in range(60)]
    links, connected = [], jaccard_join.components

    def counted(found):
        links.append(found.distinct().count())
        return connected(found)

    monkeypatch.setattr(jaccard_join, "components", counted)
    found = jaccard_join.similar_documents(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {row.component_id for row in found.collect()} == {0}
    assert max(links) < 4 * len(texts)


def test_comparing_shared_shingles_in_steps_gives_the_same_links(monkeypatch):
    pack = jaccard_join.zstandard.ZstdCompressor().compress
    texts = [(row[0], row[1].encode()) for row in _rows()[:32]]
    table = jaccard_join.pa.table({"row": [doc for doc, _ in texts], "packed": [pack(text) for _, text in texts]})
    whole = jaccard_join._linked_in_family(table)
    monkeypatch.setattr(jaccard_join, "SHARED_AT_ONCE", 100)
    assert len(whole) and jaccard_join._linked_in_family(table).equals(whole)


def test_size_bands_cover_every_possible_pair():
    for small in range(1, 400):
        bands = dict(jaccard_join._bands(small))
        for large in range(small, small * 5 // 4 + 1):
            most = (small + large) // 9
            most -= (small + large - most) % 2
            assert any(bands.get(band) == n and n >= most for band, n in jaccard_join._bands(large))


def test_components_of_a_chain_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100), (None, 3), (7, 7)]
    got = {row.node: row.component for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100}


def test_quality_rejects_short_and_repetitive_texts_but_keeps_copies(docs):
    kept = {row.doc_id for row in quality.quality_verdicts(docs).where("kept").collect()}
    repetitive = {31, 39}  # one passage twice, and one word throughout
    assert kept == {row[0] for row in _rows() if len(_words(row[1])) >= 50} - repetitive


def test_boilerplate_lines_go_and_depleted_documents_with_them(spark):
    notice = "accept all cookies to go on reading this page " * 12
    rows = [(i, f"{notice}\n" + " ".join(f"w{i}x{j}" for j in range(60 if i % 2 else 3)), "site") for i in range(60)]
    cleaned = quality.clean_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all("cookies" not in row.text for row in cleaned)


def test_boilerplate_is_counted_by_different_documents(spark):
    text = lambda name: " ".join(f"{name}x{chr(97 + j // 26)}{chr(97 + j % 26)}" for j in range(60))
    name = lambda i: chr(97 + i // 26) + chr(97 + i % 26)
    menu = ["home and news", "all our shops", "write to us"]
    rows = [[*menu, text(name(i))] if i % 2 else [text(name(i)), *menu] for i in range(24)]
    rows += [[*menu, text("copied"), text("again")]] * 100
    parts = [text(f"part{name(i)}") for i in range(20)]
    rows += [[*parts[: i % 20], text(f"new{name(i)}"), *parts[i % 20 + 1 :]] for i in range(60)]
    docs = spark.createDataFrame([(i, "\n".join(row), "site") for i, row in enumerate(rows)], "doc_id long, text string, source string")
    cleaned = {row.doc_id: row.text.split("\n") for row in quality.clean_documents(docs).collect()}
    assert cleaned == {i: [line for line in row if line not in menu] for i, row in enumerate(rows)}


def test_benchmark_passages_and_short_items(spark, docs):
    texts = {row[0]: row[1] for row in _rows()}
    items = [(1, " ".join(_words(texts[5])[10:25])), (2, "ONE"), (3, None), (4, "")]
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    hits = {row.doc_id: (row.n_hit, row.n_items) for row in found if row.contaminated}
    assert hits == {5: (15, 1), 35: (1, 1), 36: (1, 1)}


def _plain_matches(item, text, window):
    """(word in the item, word in the text, words) of the longest runs that both hold, found by trying all places."""
    size = min(window, len(item))
    same = lambda i, j: 0 <= i < len(item) and 0 <= j < len(text) and item[i] == text[j]
    found = []
    for i in range(len(item)):
        for j in range(len(text)):
            if same(i, j) and not same(i - 1, j - 1):
                n = next(n for n in range(len(item) + 1) if not same(i + n, j + n))
                found += [(i, j, n)] if n >= size else []
    return found


def test_benchmark_matches_equal_a_plain_search():
    rng = random.Random(5)
    # Few different words, so that texts and items repeat themselves a lot; "z" stands in no item.
    make = lambda words, most: [rng.choice(words) for _ in range(rng.randrange(most))]
    for _ in range(150):
        items = [make("ab" if rng.random() < 0.5 else "abc", 14) for _ in range(4)]
        texts = [make("ab" if rng.random() < 0.5 else "abcz", 40) for _ in range(3)]
        search = decontamination.Passages([(i, " ".join(item).encode()) for i, item in enumerate(items)], window=4).search
        counts, found = search([" ".join(text).encode() for text in texts])
        assert counts == [len(text) for text in texts]
        for text, matches in zip(texts, found):
            assert sorted(matches) == sorted((i, *match) for i, item in enumerate(items) if item for match in _plain_matches(item, text, 4))


def test_a_word_repeated_thousands_of_times_gives_one_match_for_each_diagonal():
    _, found = decontamination.Passages([(1, b"a " * 4000)]).search([b"a " * 20000])
    assert len(found[0]) == 4000 + 20000 - 1 - 2 * 9
    assert max(n for *_, n in found[0]) == 4000


def test_large_benchmarks_are_searched_with_one_table_in_memory(spark, docs, monkeypatch):
    texts = {row[0]: row[1] for row in _rows()}
    items = spark.createDataFrame([(i, " ".join(_words(texts[i % 20])[i : i + 15])) for i in range(40)], "item_id long, text string")
    found = lambda: sorted((row.doc_id, row.n_words, sorted(row.matches)) for row in decontamination.find_passages(docs, items).collect())
    whole, tables, broadcast = found(), [], spark.sparkContext.broadcast
    monkeypatch.setattr(decontamination, "TABLE_WORDS", 200)
    monkeypatch.setattr(spark.sparkContext, "broadcast", lambda value: tables.append(broadcast(value)) or tables[-1])
    assert found() == whole
    assert [os.path.exists(table._path) for table in tables] == [False] * 3 + [True]


def test_personal_data_and_secrets(spark):
    # All addresses, numbers and credentials here are made up.
    text = "ü a.b@mail.example.org, 10.0.0.1 or 300.1.1.1, 4111 1111 1111 1111, +1 (555) 555-0100"
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(s.kind, text[s.start : s.end]) for s in row[0].base] == [
        ("email", "a.b@mail.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100"),
    ]
    assert row[1].spans == []
    secret = 'x token = "abcd1234efgh" and aB3dE6gH9jK2mN5pQ8sT1vW4 but 123e4567-e89b-12d3-a456-426614174000'
    masked = secret_scan.mask_secrets(spark.createDataFrame([(1, secret)], "doc_id long, text string")).first().text
    assert masked == 'x [secret]" and [secret] but 123e4567-e89b-12d3-a456-426614174000'


def test_candidates_are_judged_by_their_surroundings(spark):
    # All names, numbers and addresses are made up. Each template occurs with other numbers; the last of each list only once.
    rng = random.Random(5)
    personal = ["Call Mary at {}.", "My phone is {}, John", "Reach Peter in Boston: {}", "mobile {} (ask for Susan)", "tel. {}", "You can phone Linda on {}"]
    other = ["order no. {}", "part {}, 12 pieces", "Invoice {}", "see item {} in the table", "serial {}", "ticket {} of version 3"]
    number = lambda: f"{rng.choice((212, 303, 415, 617))}-{rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}"
    rows, want = [], {}
    for templates, is_personal in ((personal, True), (other, False)):
        for i, template in enumerate(templates):
            for _ in range(1 if i == len(templates) - 1 else 40):
                want[len(rows)] = is_personal
                rows.append((len(rows), template.format(number())))
    mail = "a" * 60 + " at gmail [dot] com"
    rows.append((len(rows), f"Write to Anna, {mail}"))
    found = {row.doc_id: row.spans for row in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [rows[-1][1][s.start : s.end] for s in found.pop(len(rows) - 1)] == [mail]
    assert {doc for doc, spans in found.items() if bool(spans) != want[doc]} == set()


def test_random_strings_of_every_alphabet_are_found(spark):
    # All of these credentials are random and made up.
    rng = random.Random(3)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    alphabets = ["0123456789abcdef", upper + "234567", lower + digits, lower + upper + digits]
    token = lambda alphabet: "".join(rng.choices(alphabet, k=20)) + "7"
    rows = [(i, " ".join(token(alphabet) for _ in range(200))) for i, alphabet in enumerate(alphabets)]
    rows.append((4, " ".join("key-" + token(lower + digits) for _ in range(200))))
    rows.append((5, "how-to-install-python-3-on-ubuntu user_profile_image_v2_final src/main/java/com/example2/Foo internationalization2go"))
    found = {row.doc_id: len(row.spans) for row in secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found.pop(5) == 0
    assert min(found.values()) >= 190


def test_very_long_strings_and_very_many_matches(spark):
    # The string and the numbers are random and made up.
    rng = random.Random(4)
    secret = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=20_000))
    numbers = [f"10.0.{rng.randrange(256)}.{rng.randrange(256)}" for _ in range(20_000)]
    row = secret_scan.secret_spans(spark.createDataFrame([(1, f"data {secret} ")], "doc_id long, text string")).first()
    assert row.spans == "random:5:20005"
    text = "; ".join(numbers)
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [text[s.start : s.end] for s in row.base] == numbers


def test_parities_that_documents_can_spare_leave_one_in_common():
    # Sets at the limit of similarity, most of whose items are also in very many others.
    rng = np.random.default_rng(6)
    common = rng.integers(0, 1 << 63, 400, np.uint64)
    for size in (9, 60, 130, 500, 900):
        for _ in range(30):
            base = np.concatenate([rng.choice(common, size * 2 // 3 if size < 600 else 400, replace=False), rng.integers(0, 1 << 63, size, np.uint64)])[:size]
            changed = size // 9
            one = np.unique(base)
            two = np.unique(np.concatenate([base[changed:], rng.integers(0, 1 << 63, changed, np.uint64)]))
            short = lambda items: [jaccard_join.repeats.shortened(parities, 64) for parities, _ in jaccard_join.bucket_parities(items)]
            known, often = np.unique(np.concatenate(short(one) + short(two) + short(common[:size])), return_counts=True)
            found = [jaccard_join._rare_shared(items, known, often.astype(np.int8), 64) for items in (one, two)]
            assert len(np.intersect1d(*found))


def test_reliability_estimates_follow_agreeing_labelers():
    _, _, chances = personal_data.estimate_reliability([((1, 1, 0), 50), ((-1, -1, 0), 50), ((1, 1, -1), 5)])
    assert chances[0] > 0.9 > 0.1 > chances[1]


def test_urls_follow_their_aliases(spark):
    canonical = '<link rel="canonical" href="https://bad.example.org/es/1">'
    rows = [(1, "https://bad.example.org/es/1?x", ""), (2, "http://mirror.example.net/a", canonical), (3, "http://other.example.net/", None), (4, None, None)]
    got = {row.page_id: row.verdict for row in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow"}


def _verdicts(spark, pages: list[tuple]) -> list[str]:
    rows = spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    return [row.verdict for row in url_filter.judge_urls(rows).orderBy("page_id").collect()]


def test_relative_targets_are_resolved_against_the_page_or_its_base(spark):
    refresh = '<meta http-equiv="refresh" content="0; url={}">'.format
    pages = [
        ("http://example.com/de/1", ""),
        ("http://example.com/en/1", refresh("../de/1")),
        ("http://example.com/en/2", '<base href="/de/"><link rel=canonical href=1>'),
        ("http://example.com/en/3", refresh("1.html")),
        ("http://example.com/en/4", refresh("5")),
        ("http://[example.com/en/6", refresh("7")),
    ]
    assert _verdicts(spark, pages) == ["block"] * 4 + ["allow"] * 2
    assert url_filter.resolved("http://example.com/en/1?a", "", "?p=2&amp;q=1") == "http://example.com/en/1?p=2&q=1"


def test_pages_of_one_script_are_told_apart_by_their_parameters(spark):
    script = "http://example.com/index.php"
    canonical = "<link rel=canonical href=http://example.com/de/1>"
    pages = [(f"{script}?id=1&lang=en", canonical), (f"{script}?lang=en&utm_source=x&id=1#top", ""), (f"{script}?id=2&lang=en", ""), (script, "")]
    assert _verdicts(spark, pages) == ["block", "block", "allow", "allow"]


def test_main_text_of_broken_markup():
    page = '<nav>menu</nav><!-- x --><div class="ad">buy</div><article><h1>T &amp; t</h1><p><b>one<br><p>two \n 2<aside>no</aside><script>"</p>"</script></article><footer>f'
    assert [text for text, _ in html_text.text_blocks(page)] == ["T & t", "one", "two 2"]
    assert html_text.text_blocks("") == []


def _text(page: str) -> str:
    return "\n".join(text for text, _ in html_text.text_blocks(page))


def test_names_that_only_mention_other_elements_hide_nothing():
    body = "<p>the story</p>"
    for opening in ('<div class="site-content with-sidebar">', '<div id="page" class="has-sidebar">', '<article class="post comments-open">', "<div class=menu>"):
        assert _text(opening + body) == "the story"
    for name in ("sidebar", "left-out cookie-banner", "ad-box", "comment-list", "site-footer", "share_buttons"):
        assert _text(f"{body}<div class='{name}'><div>other</div>things</div><p>goes on") == "the story\ngoes on"


def test_hidden_elements_end_where_they_should():
    assert _text('<p>story<ul><li class="comment"><div>reader says</div>more<ul><li>reply</ul></li><li>kept</ul>') == "story\nkept"
    assert _text('story <span class="share">a<span>b</span>LEAK</span> ends') == "story ends"
    assert _text("<table><tr><td class=ad>buy<td>kept</table><p class=promo>now<p>last") == "kept\nlast"


def test_stray_quotes_stay_in_their_tag():
    assert _text('<p class="a"">one</p><p title=\'x\' ">two</p><a href="x>y">three</a>') == "one\ntwo\nthree"


def test_deeply_nested_pages_need_room_in_proportion_to_their_length(spark):
    page = "<div>x" * 20_000
    parsed = html_text.parse_page(page)
    assert len(parsed.blocks) == len(parsed.parents) == 20_000
    assert _main_texts(spark, [page]) == ["\n".join("x" * 20_000)]


def test_templates_go_from_pages_with_little_other_text(spark):
    notice = "<div>" + "we use cookies on this site " * 20 + "</div>"
    assert _main_texts(spark, [f"{notice}<p>story {i}</p>" for i in range(200)]) == [f"story {i}" for i in range(200)]


def _main_texts(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"http://site.example.org/{i}", page) for i, page in enumerate(pages)]
    return [row.text for row in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_copies_of_an_article_keep_its_containers(spark):
    page = lambda name: f"<article><div class=content><p>{name} begins</p><ul><li>{name} ends</ul></div><div>join us</div></article>"
    got = _main_texts(spark, [page("copied")] * 8 + [page(f"story {i}") for i in range(6)])
    assert got == ["copied begins\ncopied ends"] * 8 + [f"story {i} begins\nstory {i} ends" for i in range(6)]


def test_templates_of_a_few_pages_go_on_a_large_host_too(spark):
    got = _main_texts(spark, [f"<p>story {i}</p>" + "<div>our summer sale</div>" * (i < 5) for i in range(200)])
    assert got == [f"story {i}" for i in range(200)]


def test_highest_window_entropy(spark):
    value = secret_scan.highest_entropy(secret_scan.F.col("v")).alias("bits")
    rows = spark.createDataFrame([("ab" * 15,), ("abcdefghijklmnopqrst" + "a" * 20,)], "v string").select(value).collect()
    assert np.allclose([row.bits for row in rows], [1.0, np.log2(20)])
