"""Nulls, empty and long texts, repeated rows, clashing column names and empty tables. All texts are made up."""

import os
from collections import Counter

import pytest

from lakeshore.llm import chat, html_text, mixing, packing, pattern_packing, pii, piecewise, quality, shards, simhash, source_terms, value_codes, vector_search

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash long, size long, fp long, slot long, ticket long, findings string"
TEXTS = [(1, "one two three four", "a"), (1, "one two three four", "a"), (2, None, "a"), (3, "", None), (4, "  ", "b"), (None, "no id here at all", "b"),
         (5, "write to ann@example.com or +1 (555) 123-4567 😀 10.0.0.1", None), (6, "long " * 300_000, "b")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, None, s, None, *[7] * 5, "x") for i, t, s in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, None), (None, 1), (6, 5)], "doc_id long, quality int")


PER_ROW = [piecewise.fingerprint_documents, simhash.near_duplicates, pii.find_personal_data, shards.shard_documents, mixing.mix_sources]


@pytest.mark.parametrize("operator", PER_ROW, ids=lambda f: f.__name__)
def test_every_row_has_a_result(documents, operator):
    assert operator(documents).count() == len(TEXTS)
    assert operator(documents.limit(0)).count() == 0


def test_quality_of_odd_rows(documents, labels):
    rows = quality.score_quality(documents, labels).collect()
    assert len(rows) == len(TEXTS) and all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in quality.score_quality(documents, labels.limit(0)).collect()} == {0.5}
    assert quality.good_documents(documents, labels.limit(0)).count() == len(TEXTS)


def test_packing_of_odd_rows(documents):
    rows = packing.pack_documents(documents).collect()
    assert {r.doc_id for r in rows} == {i for i, _, _ in TEXTS} and sum(r.length for r in rows if r.doc_id == 6) == 300_001
    assert sum(r.start == 0 for r in rows) == len(TEXTS) and packing.pack_documents(documents.limit(0)).count() == 0


def test_ids_around_control_characters():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), encoding="utf-8") as f:
        vocabulary = f.read()
    whole, by_word = Tokenizer.from_str(vocabulary), packing.WordIds(vocabulary)
    for c in map(chr, [*range(0x21), *range(0x7F, 0xA1), 0x1680, *range(0x2000, 0x2030), 0x205F, 0x3000, 0xFEFF]):
        for text in (f"of{c}ce the", f"of {c} the{c}", f"{c}{c}of\x1c{c}the"):
            assert by_word(text) == b"".join(i.to_bytes(4, "little") for i in whole.encode(text, add_special_tokens=False).ids), repr(text)


def test_stages_keep_columns(documents):
    kept = simhash.without_near_duplicates(documents)
    assert kept.columns == documents.columns and sorted(r.doc_id or 0 for r in kept.select("doc_id").collect()) == [0, 1, 2, 5, 6]
    hidden = pii.redact(documents)
    assert hidden.columns == documents.columns
    assert hidden.where("doc_id = 5").first().text == "write to [EMAIL] or [PHONE] 😀 [IP]"
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns and mixed.where("trim(text) = '' or text is null").count() == 0


def test_checksums(spark):
    text = "IBAN GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32; id 123-45-6789; ssn 123-45-6789; card 4111 1111 1111 1111"
    found = pii.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().findings
    assert [(f.kind, text[f.start:f.end]) for f in found if f.kind == "iban"] == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert ("card", "4111 1111 1111 1111") in [(f.kind, text[f.start:f.end]) for f in found]


def test_account_numbers_before_other_words(spark):
    # Made-up text around the example numbers of the standard.
    gb, de = "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00"
    texts = [f"{gb} BIC", f"{gb} 2024-05-01", f"{gb} {de}", f"BE12 3456 {de}", f"{gb.replace(' ', '')} {gb} X"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [[texts[r.doc_id][f.start:f.end] for f in r.findings if f.kind == "iban"] for r in pii.find_personal_data(documents).orderBy("doc_id").collect()]
    assert found == [[gb], [gb], [gb, de], [de], [gb.replace(" ", ""), gb]]
    hidden = [r.text for r in pii.redact(documents).orderBy("doc_id").collect()]
    assert hidden == ["[IBAN] BIC", "[IBAN] 2024-05-01", "[IBAN] [IBAN]", "BE12 3456 [IBAN]", "[IBAN] [IBAN] X"]


def test_lists_of_national_numbers(spark):
    # Made-up numbers.
    numbers = [f"{i}-45-6789" for i in range(123, 153)]
    texts = ["SSN: " + ", ".join(numbers[:3]), "SSN\n" + "\n".join(numbers), "Parts " + ", ".join(numbers), f"{numbers[0]}, {numbers[1]} (SSN)", f"{numbers[0]}, {numbers[1]}; " + "x" * 50]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [[texts[r.doc_id][f.start:f.end] for f in r.findings if f.kind == "national_id"] for r in pii.find_personal_data(documents).orderBy("doc_id").collect()]
    assert found == [numbers[:3], numbers, [], numbers[:2], []]
    hidden = [r.text for r in pii.redact(documents).orderBy("doc_id").collect()]
    assert [h.count("[NATIONAL_ID]") for h in hidden] == [3, 30, 0, 2, 0] and hidden[2] == texts[2]


def test_vectors(spark):
    rows = [(0, [1.0, 0.5]), (1, [1.0, None]), (2, None), (3, [float("nan"), 1.0]), (4, [1.0, 0.5]), (5, [0.5]), (5, [0.5]), (None, [9.0, 9.0]), (6, [-1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in vector_search.nearest_by_score(vectors).orderBy("rank").collect()]
    assert got == [(0, 1, 4, 256 * 256 + 128 * 128), (0, 2, 5, 256 * 128), (0, 3, 6, -256 * 256)]
    assert vector_search.nearest_by_score(vectors.limit(0)).count() == 0


def test_dialogues(spark):
    rows = [(1, 1, "ann", "hi"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (1, 3, None, "?"), (None, 1, "cy", "alone"), (2, 1, "system", "rules"), (3, 600, "ann", "late"), (3, 1, "bob", "early")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = lambda rows: sorted((r.conv_id or 0, r.part, r.perspective, r.n_turns) for r in rows.collect())
    assert found(chat.rotate_perspectives(turns)) == [(0, 0, "cy", 1), (1, 0, "ann", 3), (1, 0, "bob", 3), (3, 0, "ann", 2), (3, 0, "bob", 2)]
    assert found(chat.rotate_perspectives(turns, turns_per_part=512))[-2:] == [(3, 0, "bob", 1), (3, 1, "ann", 1)]


def test_long_dialogues_and_unnumbered_turns(spark):
    # Made-up turns.
    rows = [(1, n, ("ann", "bob", "cy")[n % 3] if n < 1_999 else "dee", f"turn {n}") for n in range(2_000)] + [(2, None, "ann", "yes"), (2, None, "ann", "yes"), (2, 1, "bob", "well?")]
    got = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.perspective, r.n_turns) for r in got) == [(1, "ann", 2_000), (1, "bob", 2_000), (1, "cy", 2_000), (1, "dee", 2_000), (2, "ann", 3), (2, "bob", 3)]
    for r in got:
        said = [m.content for m in r.messages if m.role == "assistant"]
        assert [r.rendered[s.start:s.end] for s in r.loss_spans] == [f"{text}<|im_end|>\n" for text in said]
    assert [m.content for r in got if r.conv_id == 2 for m in r.messages] == ["well?", "yes", "yes"] * 2


def test_texts_with_very_many_findings(spark):
    # Made-up addresses.
    text = " ".join(f"user{i}@example.com" for i in range(100_000))
    [row] = pii.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert len(row.findings) == 100_000 and all(text[f.start:f.end] == f"user{i}@example.com" for i, f in enumerate(row.findings))


def test_pages():
    assert [html_text.main_text(h) for h in (None, "", "<p>a <b>b", "<nav>x</nav>")] == ["", "", "a b", ""]
    assert html_text.main_text("<div>" * 5_000 + "deep") == "deep"


def test_pages_with_articles_beside_the_story():
    story = "".join(f"<p>{'Plain words of the story go on for a while. ' * 6}part {i}</p>" for i in range(5))
    teaser = "<article><a href='/x'>Teaser</a></article>"
    alone = html_text.main_text(f"<div>{story}</div>")
    assert alone.endswith("part 4") and html_text.main_text(f"<div><div>{story}</div>{teaser}</div>") == alone
    assert html_text.main_text(f"<div><article>{story}</article><article>{story}</article></div>") == f"{alone} {alone}"


def test_pages_with_telling_names():
    story = "".join(f"<p>{'Plain words of the story go on for a while. ' * 6}part {i}</p>" for i in range(5))
    alone = html_text.main_text(f"<div>{story}</div>")
    assert html_text.main_text(f'<div class="layout sidebar-right">{story}</div>') == alone
    assert html_text.main_text(f'<article><div class="article-header"><h1>Title</h1><p>Lede</p></div>{story}</article>') == f"Title Lede {alone}"
    assert html_text.main_text(f'<div>{story}<div class="share"><a href="/s">Share</a></div></div>') == alone
    links = '<a href="/hidden/places">a</a> <a title="a hidden gem">b</a> <a href="/p?id=menu">c</a>'
    assert html_text.main_text(f"<article>{story}<p>{links}</p></article>") == f"{alone} a b c"


def test_pattern_packing_of_odd_rows(documents):
    rows = pattern_packing.pack_by_patterns(documents).collect()
    assert sum(r.piece == 0 for r in rows) == len(TEXTS) and {r.doc_id for r in rows} == {i for i, _, _ in TEXTS}
    assert sorted(r.length for r in rows if r.doc_id == 6)[1:] == [1024] * (sum(r.doc_id == 6 for r in rows) - 1)
    assert pattern_packing.pack_by_patterns(documents.limit(0)).count() == 0


def test_tokens_of_odd_texts(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" " * 5_000, "a" * 5_000, "\n\n x  \t y\r\n", "\x1cof\x1c\x85ce\xa0", "end<|endoftext|> of text", "'s I'll DON'T", "e\u0301 \u00e9 \u4e2d\u6587 \U0001f600"]
    got = pattern_packing.tokenized_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), window=1 << 20).collect()
    assert {r.doc_id: r.length for r in got} == {i: len(whole.encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}


@pytest.mark.parametrize("histogram", [{}, {1: 1}, {1024: 3}, {512: 5}, {600: 10, 424: 10}, {1: 5_000, 1023: 7}, {n: n % 7 for n in range(1, 1025)}, {300: 10 ** 12, 424: 10 ** 12}], ids=str)
def test_plans_place_every_piece_once(histogram):
    runs, numbers, room = pattern_packing.plan_sequences(histogram), Counter(), {}
    for r in sorted(runs, key=lambda r: (r.length, r.first)):
        assert r.first == numbers[r.length] and r.offset + r.each * r.length <= 1024
        numbers[r.length] = r.last + 1
        for sequence in {r.sequence, r.sequence + (r.last - r.first) // r.each}:
            room[sequence] = room.get(sequence, 0) + min(r.each, r.last - r.first + 1) * r.length
    assert +numbers == +Counter(histogram) and all(x <= 1024 for x in room.values())


def test_codes_of_odd_vectors(spark):
    rows = [(3, [1.0, 0.5], 1), (1, [1.0, None], 1), (2, None, 1), (4, [float("nan"), 1.0], None), (3, [1.0, 0.5], None), (5, [0.5], None), (None, [-0.001, 9.0], 2)]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, code string, values int")
    found, books = value_codes.compress_vectors(vectors, parts=2, entries=2)
    # Both entries start as the same vector, so all parts go to the first: 256, 256, 128, -1 and 128, 128, 0, 2304. It moves to
    # their mean, and the second entry then gets the parts nearer to its old place.
    assert books.tolist() == [[[63], [256]], [[2304], [85]]]
    assert sum(r.error for r in found.collect()) == 64 ** 2 + 65 ** 2 + 2 * 43 ** 2 + 85 ** 2
    assert sorted((r.vec_id or 0, r.label or 0) for r in found.collect()) == [(0, 2), (3, 0), (3, 1), (5, 0)]
    exact, _ = value_codes.compress_vectors(vectors, parts=16, entries=4)
    assert {r.error for r in exact.collect()} == {0}
    none, books = value_codes.compress_vectors(vectors.limit(0))
    assert none.count() == 0 and books.size == 0


def test_divergence_of_odd_rows(spark):
    from test_whole_tables import plain_divergence

    rows = [("en", "a", "The cat. the CAT"), ("en", "a", "The cat. the CAT"), ("en", None, "cat the \u00c9t\u00e9"), ("en", "b", None), (None, None, "cat"), (None, "a", ""), ("de", "x", "1 2 3"),
            ("fr", "a", "mot " * 400_000), *[("fr", s, "mot juste") for s in "abc"]]
    documents = spark.createDataFrame([(*r, "x", 1, 1) for r in rows], "lang string, source string, text string, term string, n int, block int")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in source_terms.compare_sources(documents).select(columns).collect()]
    assert sorted(got) == sorted(plain_divergence(rows))
    assert source_terms.compare_sources(documents.limit(0)).count() == 0
    # Stripes that are written out after each document merge to the same sums.
    whole, often = (source_terms.term_stripes(documents.na.fill(""), most).groupBy("lang", "term", "source").sum("documents", "n") for most in (10 ** 6, 0))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, often.collect()))


def test_shares_of_large_counts():
    import numpy as np

    count, total = np.array([0, 7, 3 * 10 ** 14]), np.array([10 ** 15, 10 ** 12, 9 * 10 ** 14])
    assert source_terms.share(count, total, 5).tolist() == [1 + 10 ** 9 * (int(c) + 1) // (int(t) + 5) for c, t in zip(count, total)]


@pytest.mark.parametrize("tag", ['<p class="a"">', "<p class='a''>", '<p class="a" ">', "<p title=it's>", '<p data-x = "1>2" \' class=b>'])
def test_pages_with_stray_quotes(tag):
    story = "".join(f"{tag}{'Plain words of the story go on for a while. ' * 6}part {i}</p>" for i in range(5))
    text = html_text.main_text(f'<div><h1>Title</h1>{story}</div><div class="menu">Menu</div>')
    assert text.startswith("Title Plain") and text.count("part") == 5 and text.endswith("part 4")


@pytest.mark.parametrize("around", ['<div class="comments">{}</div>', '<section id="comment-list">{}</section>', '<div class="sidebar">{}</div>', '<div id="right-sidebar"><div>{}</div></div>', '<div class="advert">{}</div>'])
@pytest.mark.parametrize("page", ["<article>{story}</article>{around}", "<div>{story}{around}</div>", "<div>{around}<div>{story}</div></div>", '<div class="layout sidebar-right"><article>{story}</article>{around}</div>'])
def test_long_parts_beside_the_story(page, around):
    story = "<h1>Title</h1>" + "".join(f"<p>{'Plain words of the story go on for a while. ' * 6}part {i}</p>" for i in range(5))
    other = "".join(f"<p>{'What others say about it is even longer than that. ' * 9}</p>" for i in range(9))
    text = html_text.main_text(page.format(story=story, around=around.format(other)))
    assert text.startswith("Title Plain") and text.endswith("part 4") and "others" not in text
