"""Text operators against brute force and exact round trips, on rows made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from thermocell.llm import (
    decontamination,
    language_id,
    line_dedup,
    packing,
    quality,
    repeated_spans,
    simhash,
    token_counts,
    url_filter,
)

ODD = [
    None,
    "",
    " ",
    "\n\n",
    "It's  two  spaces\tand a tab\n\n\nthree lines ",
    "special <|endoftext|> inside",
    "Éclair ΣΑΣ 中文 😀 x́ a b \x1c c",
    "word " * 3000,
    "word " * 3000,
]


def documents(spark, texts, **more):
    """doc_id, text and a clashing extra column."""
    rows = [(i, t, "extra", *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, n_tokens string{''.join(f', {c} string' for c in more)}")


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def words(seed, n, size=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(size)}x" for _ in range(n))


def test_token_counts_are_the_librarys(spark):
    path, own = tokenizer("byte_bpe_50k.json")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(documents(spark, ODD), path).collect()}
    assert got == {
        i: (len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(ODD)
    }


def test_packing_holds_every_id_once(spark, tmp_path):
    path, own = tokenizer("word_bpe_49k.json")
    texts = ODD + [words(i, 20 * i) for i in range(60)]
    packing.token_pieces(documents(spark, texts), path).write.parquet(f"{tmp_path}/pieces")
    rows = packing.pack(spark.read.parquet(f"{tmp_path}/pieces")).collect()
    found, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += np.frombuffer(r.ids, dtype="<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == {i: own.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE


@pytest.mark.parametrize("together", [None, 2, 3])
@pytest.mark.parametrize("distance", [2, 4])
def test_simhash_links_reach_what_brute_force_reaches(spark, distance, together):
    rng = random.Random(distance)
    prints = {0}
    for _ in range(30):
        near = rng.getrandbits(64)
        for _ in range(20):  # drifting away, so that some are linked only by way of others
            prints.add(near)
            near ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, distance + 1)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    nodes = simhash.connected_components(simhash.fingerprint_links(frame, distance, together)).collect()
    low = {p: p for p in signed}
    changed = True
    while changed:
        changed = False
        for a in signed:
            best = min(low[b] for b in signed if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= distance)
            changed |= best < low[a]
            low[a] = min(low[a], best)
    got = dict.fromkeys(signed) | {r.node: r.component for r in nodes}
    assert {p: p if c is None else c for p, c in got.items()} == low


@pytest.mark.parametrize("together", [1, 2, 3])
def test_any_few_bits_leave_a_piece_with_one_at_most(together):
    for distance in (2, 3, 4, 5):
        parts = simhash.pieces(distance, together)
        count = max(len({seg for p in parts for seg in p.segments}), 1)
        order = sorted({seg for p in parts for seg in p.segments})
        for spread in itertools.combinations_with_replacement(range(count), distance):
            assert any(sum(order[i] in p.segments for i in spread) <= 1 for p in parts)


def test_chance_meetings_stay_few_at_any_size():
    assert simhash.segments_together(250_000, 4) == 1
    for prints in (10**6, 10**8, 10**9):
        parts = simhash.pieces(4, simhash.segments_together(prints, 4))
        assert sum(p.width * prints / 2 ** (p.width - 1) for p in parts) < 400


def test_near_duplicates_of_odd_texts(spark):
    rows = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents(spark, ODD), 4, 4).collect()}
    assert [rows[i] for i in (0, 1, 2, 3)] == [0] * 4  # no words
    assert rows[7] == rows[8] == 7


def test_leaks_are_found_despite_changed_words(spark):
    item = words("item", 40, 10**6)
    changed = item.split()
    changed[3] = changed[9] = changed[20] = "other"
    texts = [None, "", words(1, 500), f"{words(2, 50)} {item.upper()}, {words(3, 50)}", " ".join(changed), item]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short one")], "item_id long, text string")
    docs = documents(spark, texts)
    assert {(r.doc_id, r.item_id) for r in decontamination.leaked_passages(docs, bench).collect()} == {(3, 7), (4, 7), (5, 7)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, bench).collect()} == {0, 1, 2}
    assert decontamination.leaked_passages(docs, bench.limit(0)).count() == 0


def test_repeated_spans_against_every_string(spark):
    long = words("long", 40)
    texts = [None, "", "a" * 49, "a" * 120, "a" * 80, long, f"x{long[10:150]}y{long[100:]}", f"é{long}", words(5, 60), long]
    rows = repeated_spans.without_repeated_spans(documents(spark, texts)).collect()
    seen: set[bytes] = set()
    got = {r.doc_id: r.kept for r in rows}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = {p + k for p, s in enumerate(strings) if s in seen for k in range(50)}
        assert bytes(got[i]) == bytes(b for p, b in enumerate(data) if p not in gone), i
        seen.update(strings)


def test_regions_are_compared_string_by_string(spark):
    shared = bytes(range(60))
    rows = [(1, 7, 100, b"x" + shared), (2, 7, 200, shared + b"y"), (3, 8, 300, shared)]
    regions = spark.createDataFrame(rows, "doc_id long, anchor long, start long, region binary")
    got = {(r.doc_id, r.start) for r in repeated_spans._met_strings(regions).collect()}
    assert got == {(2, 200 + i) for i in range(11)}  # another anchor never holds equal strings


def test_lines_of_many_sites_go_and_copies_stay(spark):
    bodies = [words(i, 30) for i in range(8)]
    texts = [f"{b}\nAll rights reserved.\n" for b in bodies] + ["All rights reserved.", "Hi\nAll rights reserved.", None, ""]
    copied = f"{words(50, 30)}\n{words(51, 20)}"
    docs = documents(
        spark, texts + [copied] * 7, source=[f"site{i % 6}" for i in range(8)] + ["site0", "site1", None, None, *map("copy{}".format, range(7))]
    )
    got = {r.doc_id: r.text for r in line_dedup.without_shared_lines(docs).collect()}
    assert got == dict(enumerate([f"{b}\n" for b in bodies] + ["", "Hi", None, ""] + [copied] * 7))


def test_language_by_words_and_letter_groups(spark):
    texts = ["the house and the garden", "das haus und der garten"] * 5 + [None, "12 34", "gardens", "hausgarten"]
    docs = documents(spark, texts, lang=["en", "de"] * 5 + [None] * 4)
    model = language_id.fit(docs)
    got = {r.doc_id: r.lang_pred for r in language_id.predict_languages(docs, model).collect()}
    assert [got[i] for i in range(14)] == ["en", "de"] * 5 + ["und", "und", "en", "de"]


def test_quality_keeps_usual_text(spark):
    texts = [words(i, 200) for i in range(30)] + ["%$ &&& #|# " * 100, None, words(99, 150)]
    labels = spark.createDataFrame([(i, 1) for i in range(30)] + [(30, 0)], "doc_id long, quality int")
    docs = documents(spark, texts, lang=["en"] * 31 + [None] * 2)
    kept = quality.accepted_documents(docs, labels)
    assert {r.doc_id for r in kept.collect()} == {*range(30), 32} and kept.columns == docs.columns


def test_quality_rejects_repeated_words(spark):
    texts = [words(i, 200) for i in range(30)] + [f"{words(98, 40)} {'w7x, ' * 60}{'w8x ' * 60}", f"w7x w7x {words(99, 20)}"]
    labels = spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int")
    rows = quality.judge(documents(spark, texts, lang=["en"] * 32), labels).collect()
    assert {r.doc_id for r in rows if not r.accepted} == {30}


def test_quality_learns_toxic_words(spark):
    # "grolk" is an insult made up for this test.
    texts = [words(i, 200) + (" You Grolk!" if i % 5 == 0 else "") for i in range(100)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(90)], "doc_id long, quality int, toxic int")
    docs = documents(spark, texts, lang=["en"] * 100)
    assert quality.trusted_ids(labels).count() == 72
    rows = quality.judge(docs, labels).collect()
    assert {r.doc_id for r in rows if not r.accepted} == set(range(0, 100, 5))


def test_url_rules_then_host_list(spark):
    urls = {
        "https://A.B.net/x?y#z": ("a.b.net", "/x", "net/", "block"),
        "http://www.example.net/en/1": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://casino-win.site.org/fr/1": ("casino-win.site.org", "/fr/1", "org/fr/", "allow"),
        "http://m.casino-win.site.org/de": ("m.casino-win.site.org", "/de", None, "block"),
        "http://notnet": ("notnet", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judge_urls(pages, url_filter.F.col("key").startswith("casino")).collect()
    assert {r.page_id: tuple(r)[1:] for r in rows} == dict(enumerate(urls.values()))


def test_crc_of_ids_is_unsigned(spark):
    rows = packing.pack_documents(documents(spark, ["", "a b"])).collect()
    end = np.array([1], dtype="<u4").tobytes()
    assert next(r.ids_crc32 for r in rows if r.doc_id == 0) == zlib.crc32(end)


def test_a_shared_line_goes_even_if_it_is_the_longest(spark):
    notice = "This made-up notice about cookies is longer than all that the pages around it say."
    texts = [f"page {i} is short\n{notice}" for i in range(200)]
    docs = documents(spark, texts, source=[f"site{i % 40}" for i in range(200)])
    docs = docs.selectExpr("*", "doc_id + 1 as doc", "'kept' as places", "1 as row", "2 as shared")
    rows = line_dedup.without_shared_lines(docs).collect()
    assert {r.doc_id: r.text for r in rows} == {i: f"page {i} is short" for i in range(200)}
    assert all((r.doc, r.places, r.row, r.shared) == (r.doc_id + 1, "kept", 1, 2) for r in rows)
    assert line_dedup.without_shared_lines(docs.limit(0)).count() == 0


def test_shared_lines_against_plain_counts(spark):
    rng = random.Random(8)
    common = [f"common line {i}" for i in range(40)]
    rows = [(f"own {i}\n" + "\n".join(rng.sample(common, rng.randint(0, 4))), f"site{rng.randint(0, 9)}") for i in range(150)]
    sites = {}
    for text, source in rows:
        for line in text.split("\n"):
            sites.setdefault(line.strip(), set()).add(source)
    docs = documents(spark, [t for t, _ in rows], source=[s for _, s in rows])
    got = {r.doc_id: r.text for r in line_dedup.without_shared_lines(docs).collect()}
    assert got == {
        i: "\n".join(x for x in t.split("\n") if not x.strip() or len(sites[x.strip()]) < line_dedup.SITES)
        for i, (t, _) in enumerate(rows)
    }


def test_short_benchmark_items(spark):
    items = ["alpha", "beta gamma", "one two three four five", "a b c d e f", " ".join(f"i{n}" for n in range(10))]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = ["an Alpha male", "beta, gamma!", "one two three four six", "so one two three four five", "a x c d e f", "a x c d y f"]
    long = items[4].split()
    for changed in ((0, 9), (3, 6), (4, 5), (1, 4, 7)):
        texts.append(" ".join("other" if i in changed else w for i, w in enumerate(long)))
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_passages(documents(spark, texts), bench).collect()}
    assert found == {(0, 0), (1, 1), (3, 2), (4, 3), (6, 4), (7, 4), (8, 4)}


def test_number_signs_are_no_letters(spark):
    model = language_id.fit(documents(spark, ["the house"], lang=["en"]))
    rows = language_id.predict_languages(documents(spark, ["\u00bd", "\u2461 7", "\u00e9", ""]), model).collect()
    assert [r.lang_pred for r in sorted(rows)] == ["und", "und", "en", "und"]


def test_long_host_lists_are_exact_for_every_host(spark):
    hosts = spark.range(30_000).selectExpr("concat('h', id, '.example.org') as key", "id % 3 = 0 as listed")
    cascades = url_filter.build_cascades(hosts, most=4_000)
    assert len(cascades) == 3 and min(map(len, cascades)) > 2
    assert hosts.where(url_filter.is_listed(url_filter.F.col("key"), cascades) != url_filter.F.col("listed")).count() == 0
