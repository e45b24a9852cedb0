"""Corpus operators against brute-force versions, on rows made up for the tests.

All texts, pages and personal data below are invented.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import (
    decontaminate,
    html_text,
    minhash,
    near_passages,
    packing,
    pii,
    quality,
    repeats,
    sharding,
    warc,
)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars int, kept boolean, score double, row string"


def made_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(["ka", "lo", "mi", "ten", "ru", "sol"]) for _ in range(rng.randint(1, 4))) for _ in range(count)]


def documents(spark, texts: dict[int | None, str | None] | list[tuple]):
    """Documents with extra columns whose names the operators use for results themselves."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, None, f"s{n % 3}", None, None, None, "x") for n, (i, t) in enumerate(rows)], DOCS)


ODD = {1: None, 2: "", 3: " \n\t ", 4: "one two", 5: " ".join(made_words(30_000, 5)), 6: "same words here", 7: "same words here"}


def word_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered.update(range(i, i + 5))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_match_brute_force(spark):
    loop = " ".join(["a b c d e f g"] * 9 + ["x"] * 8)
    texts = ODD | {8: loop, 9: "l1 #$\nl1 #$\n\n\nl2 é\nl1 #$", 10: " ".join(made_words(40, 1)) + " a b c d e q a b c d e"}
    docs = documents(spark, texts)
    got = {r["doc_id"]: r for r in quality.score_documents(docs, docs.where("doc_id = 5").select("doc_id")).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        r = got[i]
        measured = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert measured == word_measures(text)
        failed = measured[0] < 10 or 100 * measured[4] > 20 * measured[0]
        assert r["base_failed"] == failed and not (failed and r["kept"])


def test_quality_score_tells_noise_from_trusted_text(spark):
    good = {i: " ".join(made_words(80, i)) + "." for i in range(60)}
    noise = {i: " ".join(w.upper() + "###" for w in made_words(80, i)) for i in range(100, 120)}
    docs = documents(spark, good | noise)
    verdicts = quality.score_documents(docs, docs.where("doc_id < 30").select("doc_id"), carry=True)
    kept = {r["doc_id"] for r in verdicts.where("kept").collect()}
    assert kept == set(good)
    assert verdicts.select("row.*").columns == docs.columns


def test_ordinary_prose_with_a_few_insults_is_rejected(spark):
    # The insulting texts are made up for the test: ordinary words, two in a hundred replaced.
    clean = {i: " ".join(made_words(100, i)) for i in range(300)}
    toxic = {}
    for i in range(300, 350):
        words = made_words(100, i)
        words[20], words[70] = ("idiot", "moron") if i % 2 else ("moron", "scum")
        toxic[i] = " ".join(words)
    docs = documents(spark, clean | toxic)
    kept = {r["doc_id"] for r in quality.score_documents(docs, docs.where("doc_id < 150").select("doc_id")).where("kept").collect()}
    assert not kept & set(toxic) and len(kept) >= 0.98 * len(clean)


def test_shards_are_contiguous_and_balanced(spark):
    texts = [(i % 90, "é" * (i * 37 % 400)) for i in range(200)] + [(None, None)] * 3
    got = sharding.shard_documents(documents(spark, texts), 8).collect()
    assert len(got) == 203
    sizes, slots = Counter(), {}
    for r in got:
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 801
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == want


def test_equal_texts_share_a_shard_unless_they_are_too_many(spark):
    # 2,000 groups of four equal texts, and one text that fills more than a shard.
    texts = [(i, f"text {i % 2000:04d} " + "x" * 90) for i in range(8000)] + [(9000 + i, "many " + "y" * 95) for i in range(3000)]
    rows = sharding.shard_documents(documents(spark, texts), 8).collect()
    text_of, where, sizes = dict(texts), {}, Counter()
    for r in rows:
        where.setdefault(text_of[r["doc_id"]], set()).add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert len(rows) == len(texts) and len(sizes) == 8
    assert {len(shards) for text, shards in where.items() if text[0] == "t"} == {1}
    assert len(where["many " + "y" * 95]) >= 3
    assert max(sizes.values()) - min(sizes.values()) <= 8 * 101


def test_shards_without_rows(spark):
    assert sharding.shard_documents(documents(spark, {}), 8).count() == 0


def test_packing_places_every_word_without_conflicts(spark):
    rng = random.Random(2)
    rows = [(i, rng.randint(0, 250), rng.choice(["hot", f"s{i % 9}", None]), rng.choice(["c1", f"c{i}"])) for i in range(400)]
    rows += [(None, 5, None, None), (7, None, "s", "c")]
    frame = spark.createDataFrame(rows, "doc_id bigint, length int, source string, cluster string")
    got = packing.pack(frame, capacity=100, group_rows=150).collect()
    assert sum(r["length"] for r in got) == sum(r[1] or 0 for r in rows)
    info, bins = {r[0]: r for r in rows[:400]}, {}
    for r in got:
        if r["bin_id"] >= 0:
            bins.setdefault(r["bin_id"], []).append(r)
    for members in bins.values():
        members.sort(key=lambda r: r["position"])
        ends = [r["position"] + r["length"] for r in members]
        assert ends[-1] <= 100 and [r["position"] for r in members] == [0, *ends[:-1]]
        for column in (2, 3):
            values = [info[r["doc_id"]][column] for r in members if r["doc_id"] is not None]
            values = [v for v in values if v is not None]
            assert len(values) == len(set(values))


def test_best_fit_takes_the_tightest_compatible_bin():
    one, two, three, none = np.uint64(1), np.uint64(2), np.uint64(4), np.uint64(0)
    lengths = np.array([70, 60, 30])
    bins, positions = packing.best_fit(lengths, np.array([one, two, one]), np.array([none] * 3), 100)
    assert bins.tolist() == [0, 1, 1] and positions.tolist() == [0, 0, 60]
    bins, _ = packing.best_fit(lengths, np.array([one, two, three]), np.array([none] * 3), 100)
    assert bins.tolist() == [0, 1, 0]


def test_near_duplicates_match_exact_weighted_similarity(spark):
    texts: dict[int | None, str | None] = dict(ODD)
    for family in range(12):
        words = made_words(200, 50 + family)
        for copy in range(4):
            edited = list(words)
            for k in range(copy):
                edited[20 + 60 * k] = f"new{family}x{copy}x{k}"
            texts[100 + family * 10 + copy] = " ".join(edited)
    got = {r["doc_id"]: r["class_id"] for r in minhash.near_duplicates(documents(spark, texts)).collect()}
    assert set(got) == set(texts)
    assert got[1] == got[2] == 1 and got[3] == 3 and got[6] == got[7] == 6
    for i in range(100, 220):
        if i in texts:
            assert got[i] == i // 10 * 10


def test_copies_that_only_resemble_their_original_are_one_class(spark):
    rng, words = random.Random(8), made_words(300, 8)
    texts = {500: " ".join(words)}
    for copy in range(150):
        edited = list(words)
        for k in range(4):  # About 0.87 similar to the original, and 0.76 to each other.
            edited[rng.randrange(75 * k + 5, 75 * k + 70)] = rng.choice(words)
        texts[copy] = " ".join(edited)
    got = {r["doc_id"]: r["class_id"] for r in minhash.near_duplicates(documents(spark, texts)).collect()}
    assert set(got) == set(texts) and set(got.values()) == {0}


def test_samples_agree_as_often_as_texts_are_similar():
    rng = np.random.default_rng(1)
    shingles = rng.integers(0, 2**63, 300).astype(np.uint64)
    levels, rate = minhash._gamma_levels(), []
    for trial in range(40):
        base = shingles + np.uint64(trial)
        text = np.r_[np.zeros(200, int), np.ones(200, int)]
        weight = np.ones(400, np.float32)
        both = minhash.weighted_samples(text, np.r_[base[:200], base[100:300]], weight, 2, levels)
        rate.append((both[0] == both[1]).mean())
    assert abs(np.mean(rate) - 100 / 300) < 0.04


def test_edited_test_items_are_found_and_others_are_not(spark):
    items = {i: " ".join(made_words(40, 900 + i)) for i in range(6)}
    texts = {i: " ".join(made_words(300, 300 + i)) for i in range(30)}
    want = set()
    for i in range(6):
        words = items[i].split()
        for k in range(0, 40, 7):
            words[k] = "changed"
        texts[i] = texts[i][:500] + " " + " ".join(words if i % 2 else items[i].upper().split()) + " " + texts[i][500:]
        want.add((i, i))
    benchmark = spark.createDataFrame([*items.items(), (50, None), (51, "too short"), (0, items[0])], "item_id bigint, text string")
    found = decontaminate.contaminated(documents(spark, texts | {90: None, 91: ""}), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("step", [4, 5, 6])
def test_items_with_many_words_replaced_are_found(spark, step):
    items = {i: " ".join(made_words(40, 900 + i)) for i in range(6)}
    texts = {i: " ".join(made_words(300, 300 + i)) for i in range(12)}
    for i, item in items.items():
        words = [f"changed{i}x{k}" if k % step == 0 else w for k, w in enumerate(item.split())]
        texts[i] += " " + " ".join(words) + " " + texts[i + 6]
    texts[11] += " " + items[0]  # An unedited copy elsewhere makes the seeds that survive no rarer.
    benchmark = spark.createDataFrame([*items.items()], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(documents(spark, texts), benchmark).collect()}
    assert found == {(i, i) for i in range(6)} | {(11, 0)}


def test_frequent_seeds_do_not_hide_an_edited_item(spark):
    # Made up: every document repeats the common phrases of the item, one holds the item with every 5th word replaced.
    common, rare = made_words(30, 1), made_words(40, 2)
    item = " ".join(common[:15] + rare + common[15:])
    edited = " ".join("changed" if k % 5 == 0 else w for k, w in enumerate(item.split()))
    texts = {i: " ".join([*common[:15], *made_words(80, 50 + i), *common[15:]] * 3) for i in range(20)}
    texts[7] += " " + edited
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    assert [r["doc_id"] for r in decontaminate.contaminated(documents(spark, texts), benchmark).collect()] == [7]
    assert decontaminate.contaminated(documents(spark, {}), benchmark).count() == 0
    assert decontaminate.contaminated(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_base_spans_match_the_plain_patterns():
    def plain(text: str) -> list[tuple[str, int, int]]:
        spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
        for kind, pattern, low, high in (("card", r"[0-9]([\x20-]?[0-9])+", 16, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 8, 15)):
            for m in re.finditer(pattern, text):
                digits = re.sub(r"\D", "", m[0])
                doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
                if low <= len(digits) <= high and (kind == "phone" or sum(d - 9 * (d > 9) for d in doubled) % 10 == 0):
                    spans.append((kind, *m.span()))
        return spans

    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choice("a17.@- +(2é50") for _ in range(rng.randint(0, 60)))
        assert pii.base_spans(text) == plain(text)


def test_trees_tell_held_out_examples_apart():
    model, thresholds = pii.trained_model()
    examples, labels = pii.training_examples(2000, seed=321)
    scores = model.predict(np.array([pii._features(*e) for e in examples]))
    chosen = np.array([s >= thresholds[e[0]] for s, e in zip(scores, examples, strict=True)])
    truth = np.array(labels, bool)
    assert truth[chosen].mean() > 0.97 and chosen[truth].mean() > 0.9


def test_personal_data_is_listed_and_redacted(spark):
    text = 'é write to a.b@mail.example.com, token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" from 10.0.0.1'
    docs = documents(spark, ODD | {20: text})
    got = {r["doc_id"]: r for r in pii.personal_data(docs).collect()}
    assert got[20]["spans"].startswith("email:11:31,ip:") and "secret:" in got[20]["spans"]
    base = ",".join(s for s in got[20]["spans"].split(",") if s.split(":")[0] in pii.BASE_KINDS)
    assert got[20]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
    assert got[1]["spans"] == "" and len(got) == len(ODD) + 1
    clean = {r["doc_id"]: r["text"] for r in pii.redact(docs).collect()}
    assert clean[20] == 'é write to [EMAIL], token = "[SECRET]" from [IP]' and clean[1] is None and clean[4] == "one two"


def test_archives_give_back_every_page(spark):
    big = "ü" * 900
    rows = [(1, "u1", big), (2, None, big), (2**60 + 1, "a\nb", big), (4, "u", None), (5, "u", "s"), (6, "u", "s"), (None, "u", "n"), (-3, "u", big + "x")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, file string")
    got = {r["page_id"]: r for r in warc.archive_and_read(pages).collect()}
    assert len(got) == len(rows)
    for page_id, _, page in rows:
        payload, r = (page or "").encode(), got[page_id]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        copy = page == big and page_id != 2**60 + 1
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2**60 + 1) if copy else ("response", None))


def test_rows_of_one_page_id_keep_their_own_payloads(spark):
    from ledgerline.session import new_folder

    shared, own = "a" * 2000, "b" * 2000
    pages = spark.createDataFrame([(1, "u", shared), (1, "v", own), (2, "w", shared)], "page_id bigint, url string, html string")
    got = warc.read_records(warc.write_archives(pages, new_folder(spark, "archives"))).collect()
    stored = {r["url"]: r["payload"] and bytes(r["payload"]).decode() for r in got}
    assert len(got) == 3 and stored == {"u": None, "v": own, "w": shared}


def test_selected_records_come_with_their_payload(spark):
    from ledgerline.session import new_folder

    pages = spark.createDataFrame([(i, f"u{i}", f"<p>{i}</p>") for i in range(50)], "page_id bigint, url string, html string")
    index = warc.write_archives(pages, new_folder(spark, "archives"))
    some = warc.read_records(index.where("page_id % 7 = 3")).collect()
    assert {r["page_id"]: bytes(r["payload"]).decode() for r in some} == {i: f"<p>{i}</p>" for i in range(3, 50, 7)}


def test_repeated_passages_match_brute_force(spark):
    shared = made_words(70, 1)
    texts = [(i, " ".join(made_words(120, 10 + i) + (shared if i % 3 == 0 else []) + made_words(60, 40 + i))) for i in range(12)]
    texts += [(20, texts[1][1]), (21, " ".join(shared[:49])), (22, " ".join(["again", "and"] * 40)), (23, None), (24, ""), (None, texts[2][1])]
    counts: Counter = Counter()
    words = {i: (t or "").split() for i, t in texts if i is not None}
    for w in words.values():
        counts.update(tuple(w[k : k + 50]) for k in range(len(w) - 49))
    want = {}
    for i, w in words.items():
        inside = {n for k in range(len(w) - 49) if counts[tuple(w[k : k + 50])] > 1 for n in range(k, k + 50)}
        if inside:
            want[i] = inside
    got: dict[int, set[int]] = {}
    first = {}
    for r in repeats.repeated_passages(documents(spark, texts)).collect():
        got.setdefault(r["doc_id"], set()).update(range(r["start"], r["end"]))
        first.setdefault(r["doc_id"], {}).update(dict.fromkeys(range(r["start"], r["end"]), r["first"]))
    assert got == want
    assert all(first[0].values()) and all(first[1].values()) and not any(first[20].values())
    assert not any(first[3][n] for n in range(120, 190))  # Every word of the shared passage.


def test_deleting_later_stretches_keeps_one_copy_of_each_passage(spark):
    one, two, three = (made_words(60, seed) for seed in (201, 202, 203))
    rows = {
        1: made_words(30, 211) + one, 5: one + two, 9: two + made_words(30, 212),
        10: made_words(30, 213) + three, 11: made_words(80, 214) + three + made_words(80, 215),
    }
    rows[12] = rows[11]
    left = {i: list(words) for i, words in rows.items()}
    for r in repeats.repeated_passages(documents(spark, {i: " ".join(w) for i, w in rows.items()})).collect():
        if not r["first"]:
            left[r["doc_id"]][r["start"] : r["end"]] = ["-"] * (r["end"] - r["start"])
    remaining = " ".join(" ".join(words) for words in left.values())
    for passage in (one, two, three, rows[11][:80], rows[11][140:]):
        assert remaining.count(" ".join(passage)) == 1


def test_edited_passages_are_paired(spark):
    shared = made_words(90, 3)
    edited = shared[:45] + ["different"] + shared[46:]
    texts = {i: " ".join(made_words(150, 70 + i)) for i in range(10)}
    texts[2] += " " + " ".join(shared)
    texts[7] = " ".join(edited) + " " + texts[7]
    texts |= {30: texts[4], 31: None, 32: ""}
    texts[40], texts[41] = (" ".join([*made_words(80, seed), *["again"] * 70]) for seed in (90, 91))
    found = {(r["doc_id"], r["other_doc_id"]): r for r in near_passages.near_passages(documents(spark, texts)).collect()}
    assert set(found) == {(2, 7), (4, 30), (40, 41)}
    assert found[2, 7]["start"] >= 145 and found[2, 7]["similarity"] >= 0.8 and found[4, 30]["similarity"] == 1


def test_labeller_finds_articles_of_held_out_pages():
    features, labels = html_text.labelled_pages(120, seed=77)
    scores = html_text.trained_labeller().predict(features)
    right = np.concatenate([(s >= 0.5) == (y > 0) for s, y in zip(scores, labels, strict=True)])
    assert right.mean() > 0.96


def test_page_text_is_decoded_and_joined_by_blocks(spark):
    article = "".join(f"<p>Some  words&nbsp;of\n text &amp; more, number {k}.</p>" for k in range(6))
    page = f"<html><head><title>T</title><script>if (a<b) x('<p>');</script></head><body><nav><a href='/'>Home</a></nav><article>{article}</article><footer>&copy; us</footer></body></html>"
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<div" * 50), (None, "u", page)]
    got = {r["page_id"]: r for r in html_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    want = "\n\n".join(f"Some words of text & more, number {k}." for k in range(6))
    assert got[1]["text"] == got[None]["text"] == want and got[1]["n_chars"] == len(want)
    assert got[2]["text"] == got[3]["text"] == "" and got[2]["n_chars"] == 0


OPERATORS = {
    "quality": lambda d: quality.score_documents(d, d.select("doc_id")),
    "shards": lambda d: sharding.shard_documents(d, 8),
    "near duplicates": minhash.near_duplicates,
    "personal data": pii.personal_data,
    "repeated passages": repeats.repeated_passages,
    "near passages": near_passages.near_passages,
    "packing": lambda d: packing.pack(d.selectExpr("doc_id", "length(text) AS length", "source", "text AS cluster")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_empty_results(spark, name):
    assert OPERATORS[name](documents(spark, {})).count() == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_repeated_rows_and_missing_ids_do_not_crash(spark, name):
    rows = [*ODD.items(), *ODD.items(), (None, None), (None, "text without an id")]
    OPERATORS[name](documents(spark, rows)).collect()


def test_nesting_hides_no_part_of_a_page(spark):
    prose = " ".join(f"{' '.join(made_words(14, i)).capitalize()}." for i in range(3))
    deep, closed = "<div>" * 80, "</div>" * 80
    page = (
        f"<html><body><article><p>{prose}</p><p>{prose}</p></article>"
        f"<footer>{deep}<p>&copy; all rights reserved by somebody</p>{closed}</footer>"
        f"<section class='comments'>{deep}<p class='comment'>{prose}</p>{closed}</section></body></html>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, "u", "<div>" * 30_000 + "x" + "</p>" * 30_000)], "page_id bigint, url string, html string")
    assert {r.page_id: r.text for r in html_text.extract_text(pages).collect()}[1] == f"{prose}\n\n{prose}"


@pytest.mark.parametrize("length", [20, 257, 400, 5000])
def test_long_secrets_are_found_whole(spark, length):
    rng = random.Random(length)
    secret = "".join(rng.choice("ABCDEFGHJKMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz0123456789") for _ in range(length))  # made up
    found = pii.redact(documents(spark, {1: f"the token = '{secret}' is here"})).first()["text"]
    assert found == "the token = '[SECRET]' is here"
