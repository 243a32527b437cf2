"""Small cases with known answers for the text operators, odd rows included."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from retcast.llm import (chat_format, contamination, line_frequency, packing, page_text, quality_ranking, secret_scan,
                         shards, simhash, surrogates)
from retcast.llm.text_stats import form_counts

DOCS = "doc_id long, text string, source string"
WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi") for b in ("nar", "tis", "vo", "gu") for c in ("", "n", "ra", "s")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


# ---- sharding

def test_slots_are_gapless_and_growth_moves_rows_only_into_the_new_shard(spark):
    rows = [(i, f"t{i % 7}", i % 3) for i in range(2000)] + [(None, None, 1)] * 3 + [(5, "t5", 2)] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int")  # `shard` clashes and is replaced
    out = shards.assign_shards(df, "doc_id", [1, 1, 2, 0]).collect()
    assert len(out) == len(rows)
    size = Counter(r.shard for r in out)
    assert set(size) == {0, 1, 2} and size[2] > 1.6 * size[0]
    for s in size:
        assert sorted(r.slot for r in out if r.shard == s) == list(range(size[s]))
    keys = spark.range(3000)
    pair = keys.select(shards.rendezvous_shard(F.col("id"), [1] * 8).alias("a"),
                       shards.rendezvous_shard(F.col("id"), [1] * 9).alias("b")).collect()
    moved = [r for r in pair if r.a != r.b]
    assert all(r.b == 8 for r in moved) and 0.07 < len(moved) / 3000 < 0.15
    assert shards.assign_shards(df.limit(0), "doc_id", [1]).count() == 0


# ---- form counts and line frequency

def test_form_counts_match_a_plain_count(spark):
    texts = [None, "", " \n\t", "a", "a b c d e a b c d e f", "x y\nx y\n\nx  y\n#|<&", "w " * 300, prose(1, 400),
             " é ü\x0bß\r\nA!", prose(2, 30) + "\n" + prose(2, 30)]
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.c for r in df.select("doc_id", form_counts(F.col("text")).alias("c")).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if seen[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_lines_of_many_documents_go_and_depleted_documents_with_them(spark):
    menu = "Home  News 12 contact us today"
    rows = [(i, f"{menu.upper() if i % 2 else menu}\n{prose(i, 40)}", "a") for i in range(30)]
    rows += [(100, f"{menu}\nrest", "a"), (101, menu, "b"), (102, None, None), (103, "", "a")]
    rows += [(200 + i, prose(999, 30), "a") for i in range(40)]  # exact copies count as one document
    docs = spark.createDataFrame(rows, DOCS)
    kept = {r.doc_id: r.text for r in line_frequency.clean_documents(docs).collect()}
    assert 100 not in kept and kept[101] == menu and kept[102] is None and kept[103] == ""
    assert all(kept[i] == prose(i, 40) for i in range(30))
    assert all(kept[200 + i] == prose(999, 30) for i in range(40))


def test_small_and_large_hosts_lose_lines_of_the_same_share(spark):
    rows = [(1000 * size + i, ("home news contact\n" if i % 10 == 0 else "") + prose(1000 * size + i, 30), f"host{size}")
            for size in (50, 500) for i in range(size)]
    rows += [(i, f"seen by chance\n{prose(i, 30)}", "host50") for i in range(2)]
    found = line_frequency.frequent_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r.n_documents for r in found) == [5, 50]


def test_copies_do_not_raise_the_limit_of_their_host(spark):
    rows = [(i, ("home news contact\n" if i < 4 else "") + prose(i, 30), "s") for i in range(100)]
    rows += [(1000 + i, prose(999, 30), "s") for i in range(900)]
    found = line_frequency.frequent_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert [r.n_documents for r in found] == [4]


# ---- quality

def test_quality_learns_from_every_label(spark):
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    rows = quality_ranking.with_features(docs, ["doc_id"])
    assert quality_ranking.labelled_documents(rows, labels, "quality").count() == 25_000


def test_exact_quantile_interpolates(spark):
    values = spark.range(5_001).select((F.col("id") * 2.0).alias("v"))
    assert quality_ranking.exact_quantile(values, 0.25) == 2500.0
    assert quality_ranking.exact_quantile(values.where("v < 4"), 0.5) == 1.0


def test_quality_separates_held_out_documents(spark):
    def text(i: int) -> str:
        return prose(i, 60) if i % 3 else " ".join(w + "###" for w in prose(i, 60).split())

    docs = spark.createDataFrame([(i, text(i), "s") for i in range(400)] + [(1000, None, None), (1001, "", "s")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(3, None), (5000, 1)],
                                   "doc_id long, quality int")
    model = quality_ranking.fit_quality(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", model.score(F.col("text")).alias("s")).collect()}
    assert all((scores[i] >= quality_ranking.CUT_SCORE) == bool(i % 3) for i in range(200, 400))
    assert 0 <= scores[1000] <= 1 and scores[1000] == scores[1001]
    unlabelled = quality_ranking.fit_quality(docs, labels.limit(0))
    assert docs.where(unlabelled.score(F.col("text")) == 0.5).count() == 402


# ---- chats

def test_chats_come_back_from_the_formatted_text(spark):
    # Made-up turns; some consist of control strings or pieces of them.
    hostile = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "a<", "<\\", "|", "", None, "é\n\n<|", "x" * 70000]
    rows = [(c, t, ["user", "assistant", None, "to\\ol\n<|"][(c + t) % 4], hostile[(3 * c + t) % len(hostile)])
            for c in range(12) for t in range(c % 5 + 1)]
    rows += [(None, 1, "user", "a"), (None, 0, "assistant", "b"), (3, 0, "user", "again")]
    out = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(out) == 13
    for r in out:
        turns = sorted(((t, ro or "", x or "") for c, t, ro, x in rows if c == r.conv_id))
        data = r.formatted.encode()
        assert sorted(chat_format.read_turns(data)) == sorted((a.encode(), b.encode()) for _, a, b in turns)
        assert r.n_turns == len(turns)
        learned = [chat_format.unescape(data[s.begin:s.end]).decode() for s in r.loss_spans]
        assert learned == [x for _, ro, x in turns if ro == "assistant"]


# ---- near duplicates

def test_fingerprint_is_the_majority_over_shingle_hashes():
    for text in ("", "One", "a b c d", prose(3, 90).upper(), "é à b c d e f"):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 4) % (1 << 64) == want


@pytest.mark.parametrize("segments", [1, 2, 3, 4, 5, 7])
def test_some_table_finds_every_near_pair(segments):
    rng = random.Random(segments)
    for _ in range(500):
        difference = sum(1 << b for b in rng.sample(range(64), 4))
        assert any((difference >> shift & ((1 << width) - 1)).bit_count() <= radius
                   for shift, width, radius in simhash.segment_tables(segments, 4))


@pytest.mark.parametrize("bucket_rows", [20_000, 5])
def test_groups_equal_a_comparison_of_all_pairs(spark, bucket_rows):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        words = prose(i % 12, 120).split()
        if i % 5:
            words[rng.randrange(len(words))] = "changed"
        rows.append((1000 - i, " ".join(words), "s"))
    rows += [(2000, None, None), (2001, "", "s"), (5, prose(77, 80), "s"), (5, prose(77, 80), "s")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS), bucket_rows=bucket_rows).collect()
    ids, prints = [r.doc_id for r in got], np.array([r.fingerprint for r in got], np.int64).view(np.uint64)
    group = list(ids)
    for _ in range(len(ids)):
        new = [min(group[j] for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= 4)) for p in prints]
        if new == group:
            break
        group = new
    assert [r.component_id for r in got] == group and len(got) == len(rows)


# ---- benchmark passages

def test_passages_are_found_despite_edits_and_case(spark):
    items = [prose(500 + i, 25) for i in range(4)]
    edited = list(items[1])
    for at in (10, 60, 110):
        edited[at] = "#"
    rows = [(1, f"{prose(1, 50)} {items[0]} {prose(2, 50)}", "s"), (2, prose(3, 20) + "".join(edited), "s"),
            (3, items[2].upper().replace(" ", "\n"), "s"), (4, prose(4, 400), "s"), (5, None, None), (6, "", "s"),
            (7, items[3][:len(items[3]) // 2], "s")]
    docs = spark.createDataFrame(rows, DOCS)
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, "short")], "item_id long, text string")
    for block_chars in (10 ** 6, 200):
        found = contamination.benchmark_passages(docs, bench, block_chars=block_chars).collect()
        assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 0, 0), (2, 1, 3), (3, 2, 0)]
    spans = {r.doc_id: (r.begin, r.end) for r in found}
    assert rows[0][1][slice(*spans[1])] == items[0]
    assert contamination.benchmark_passages(docs, bench.limit(0)).count() == 0


# ---- packing

def test_pieces_restore_the_documents_and_fill_sequences(spark):
    texts = [prose(i, 5 + 7 * (i % 60)) for i in range(150)] + [None, "", prose(7, 9000), "a<|endoftext|>b"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    rows = packing.pack_documents(docs, limit=512).collect()
    with open(packing.default_ranks(), "rb") as f:
        encoding = packing.load_encoding(f.read())
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4")
        assert ids[-1] == 0 and encoding.decode(ids[:-1].tolist()) == (text or "")
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert all(r.length == 512 for r in pieces[1:])
    for s in {(r.sequence_id) for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 512


def test_best_fit_takes_the_tightest_sequence_and_closes_the_fullest():
    seq = packing.OpenSequences(10, 2, 0)
    assert [seq.place(n) for n in (4, 7)] == [(0, 0), (1, 0)]
    assert seq.place(3) == (1, 7)  # three places are left in 1, six in 0
    assert seq.place(8) == (2, 0) and seq.place(9) == (3, 0)  # sequence 2 was the fullest and closed
    assert seq.place(2) == (0, 4)


# ---- personal data

def test_surrogates_are_consistent_distinct_and_keep_the_format(spark):
    # All persons and numbers are made up.
    text = "Mr. John Smith wrote to Frau Weber: call +1 (017) 555-7713, mail j.s@mail.com, 10.2.3.4, 4111 1111 1111 1111. Smith!"
    people = [(10 + i, f"Mr. {a}{b}{c} lives at mail{i}@host.example.") for i, (a, b, c) in enumerate(
        (a, b, c) for a in ("Bar", "Kel", "Lom", "Mir", "Nov", "Pet", "Ras", "Sol", "Tar", "Vin", "Wes", "Zor")
        for b in ("ab", "ek", "il", "om", "un", "as", "et", "ir", "ol", "uv") for c in ("son", "sen", "er", "in", "ak", "ov"))]
    docs = spark.createDataFrame([(1, text), (2, "J.S@mail.com"), (3, None), (4, ""), (5, "nothing 12 here"), *people],
                                 "doc_id long, text string")
    out = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    new = out[1].text
    for original in ("John", "Smith", "Weber", "555-7713", "j.s@mail.com", "10.2.3.4", "4111"):
        assert original not in new
    surname = re.match(r"Mr\. (\w+) (\w+) wrote", new)[2]
    assert new.endswith(f" {surname}!") and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}, mail", new)
    assert out[2].text.lower() in new and out[3].text is None and out[4].text == ""
    assert out[5].text == "nothing 12 here" and out[5].replaced == []
    card = re.search(r"\d{4}( \d{4}){3}", new)[0].replace(" ", "")
    assert surrogates._luhn(card) == 0
    names = {out[i].text.split()[1] for i, _ in people}
    assert len(names) == len(people)
    assert all(new[s.begin:s.end] for s in out[1].replaced)


def test_originals_that_share_a_surrogate_are_separated(spark):
    key = b"k" * 32
    found = spark.createDataFrame([(f"name:{'mf'[i % 2]}", "".join(WORDS[i // 64 % 64] + WORDS[i % 64]) + f"{'x' * (i // 4096)}")
                                   for i in range(4096)], "kind string, original string")
    again = {r.original: r.attempt for r in surrogates._attempts(found, key).collect()}
    originals = {r.original for r in found.select("original").distinct().collect()}
    forms = [surrogates.surrogate(key, "name:", o, again.get(o, 0)) for o in originals]
    assert again and len(set(forms)) == len(originals)


def test_shown_phone_numbers_are_distinct_and_nobody_elses(spark):
    # All numbers are made up; short ones make equal surrogates likely.
    phones = [f"+1 555 {i:03}" for i in range(0, 1000, 2)] + [f"+1 {a} {i:03}" for a in range(200, 205) for i in range(500)]
    docs = spark.createDataFrame([*enumerate(phones), (9000, "+1-555-000 or +1555000")], "doc_id long, text string")
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    one_person = {re.sub(r"\D", "", x) for x in [out[0], *out.pop(9000).split(" or ")]}
    assert len(one_person) == 1
    assert len(set(out.values())) == len(phones) and not set(out.values()) & set(phones)
    assert all(re.fullmatch(r"\+1 \d{3} \d{3}", x) for x in out.values())


def test_one_surrogate_per_name_whatever_the_form_of_address(spark):
    # All persons are made up.
    docs = spark.createDataFrame([(1, "Mr Smith called."), (2, "Dr Smith called."), (3, "Mr Smith and Dr Jones."), (4, "Frau Weber")],
                                 "doc_id long, text string")
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    smith = out[1].split()[1]
    assert smith != "Smith" and out[2] == f"Dr {smith} called." and out[3].startswith(f"Mr {smith} and Dr ")


def test_mail_addresses_are_found_in_linear_time():
    # All addresses are made up.
    text = "a@b.com.x@y.org, ..j.s+1@mail.example.com. @no.org no@host 4111111111111111@mail.org +12345"
    assert [text[b:e] for b, e, _, _ in surrogates.entities(text)] == [
        "a@b.com", "x@y.org", "j.s+1@mail.example.com", "4111111111111111@mail.org"]
    begin = time.perf_counter()
    assert [e[3] for e in surrogates.entities("x" * 1_000_000 + " me@mail.org " + "a1" * 500_000)] == ["me@mail.org"]
    assert time.perf_counter() - begin < 5


def test_numbers_never_run_out():
    # A made-up number whose own length leaves few surrogates gets more digits in further attempts.
    later = surrogates.surrogate(b"k" * 32, "phone", "+1555000", 2 * surrogates.ATTEMPTS_PER_LENGTH)
    assert len(later) == len("+1555000") + 2 and len(surrogates.in_format(later, "phone", "+1 555 000")) == len("+1 555 000") + 2


# ---- pages and secrets

def test_main_text_of_pages(spark):
    trees = page_text.fit_element_trees(spark)
    rng = random.Random(123)
    right = 0
    for _ in range(150):
        html = page_text.training_page(rng)
        page = page_text.parse_page(html, labelled=True)
        want = "\n\n".join(t for e, t in page.texts if page.elements[e].marked == 1)
        right += page_text.main_texts([re.sub(r' data-main="."', "", html)], trees)[0] == want
    assert right >= 120
    # A made-up page with unclosed tags, references and a cut end.
    html = ("<html><head><title>no</title></head><body><nav><ul><li><a href='/'>Home</a><li><a>News</a></ul></nav>"
            "<article><h1>A &amp; B</h1><p><b>First  line.<br>goes on<p>Second &lt;one&gt; has a few more words.</article>"
            "<footer>&copy; someone</footer><script>if (1 < 2) { x = '<p>no</p>' }</script")
    pages = spark.createDataFrame([(1, html, "old"), (2, None, "old"), (3, "", "old")], "page_id long, html string, text string")
    out = {r.page_id: r.text for r in page_text.extract_pages(pages, trees=trees).collect()}
    assert out == {1: "A & B\n\nFirst line. goes on\n\nSecond <one> has a few more words.", 2: "", 3: ""}


def test_secrets_are_found_and_look_alikes_are_not(spark):
    forest = secret_scan.fit_secret_forest(secret_scan.labelled_findings(spark, 3000))
    held_out = secret_scan.labelled_findings(spark, 4000).offset(3000).withColumn("secrets", F.lit(1))
    judged = secret_scan.scan_secrets(held_out, forest, path="path")
    wrong = judged.where((F.size("secrets") > 0) != (F.col("label") == 1)).count()
    assert wrong < 0.03 * 1000
    # The token is made up.
    token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
    docs = spark.createDataFrame([(1, f'so token = "{token}"### end', "s"), (2, None, None), (3, "", "s"),
                                  (4, f"see commit {token} for it", "s")], DOCS)
    out = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs, forest).collect()}
    assert out == {1: 'so token = "[SECRET]"### end', 2: None, 3: "", 4: f"see commit {token} for it"}
