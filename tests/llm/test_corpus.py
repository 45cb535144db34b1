"""Corpus operators against brute force, round trips and held-out accuracy, on small rows made up here."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from medlake.llm import pseudonyms, repeated_lines
from medlake.llm.components import connected_components, pairs_still_apart
from medlake.llm.decontamination import contamination, without_contaminated
from medlake.llm.html_blocks import blocks_of
from medlake.llm.main_text import main_texts
from medlake.llm.mixing import mixed, mixed_copies, source_targets
from medlake.llm.near_duplicates import near_duplicates, without_near_duplicates
from medlake.llm.quality import of_good_quality, quality_scores
from medlake.llm.repeated_lines import without_repeated_lines
from medlake.llm.search import terms_of, top_documents
from medlake.llm.token_files import _latin_parts, read_token_files, write_token_files
from medlake.llm.toxicity import toxicity_features, toxicity_scores

COLUMNS = "doc_id long, text string, source string, n long"


def words(rng: random.Random, n: int, kinds: int = 400) -> list[str]:
    return [f"w{chr(97 + rng.randrange(26))}{rng.randrange(kinds)}x" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with copies, near copies, a shared line, null, empty, very long and repeated rows."""
    rng = random.Random(7)
    rows: list[tuple] = []
    for base in range(12):
        text = words(rng, rng.choice([6, 12, 40, 150, 500]))
        for copy in range(rng.choice([1, 2, 5])):
            edited = list(text)
            for _ in range(copy * len(text) // 60):
                edited[rng.randrange(len(text))] = f"new{rng.randrange(99)}"
            rows.append((len(rows) * 10, " ".join(edited), f"s{base % 3}", copy))
    rows += [(9000, None, None, None), (9001, "", "s0", 1), (9002, " \t\n", "s0", 1), (9003, "Only TWO", "s1", 1), (9004, "only two", None, 1)]
    rows += [(9005, " ".join(words(rng, 30_000)), "s1", 1), (None, "a b c d e f", "s1", 1), rows[0], rows[0]]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


def rows_of(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()), key=repr)


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_members_that_share_too_little_meet_nobody(spark):
    rows = [(1, 1, 100, 100, 1), (1, 2, 100, 95, 1), (1, 3, 100, 88, 3), (1, 4, 100, 89, 4), (1, 5, 70, 70, 5), (2, 6, 9, 9, 6), (2, 7, 9, 9, 6)]
    labelled = spark.createDataFrame(rows, "band long, member long, n_member int, most_shared int, component long")
    # 88 of 100 in common are a similarity of 0.786, 89 one of 0.802
    assert {tuple(r) for r in pairs_still_apart(labelled, 80).collect()} == {(4, 1), (4, 2)}


def assert_groups_equal_brute_force(docs):
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    sets = {}
    for doc_id, text in docs.select("doc_id", "text").collect():
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[doc_id] = {tuple(own[i : i + 4]) for i in range(max(1, len(own) - 3))} if own else set()
    group = {doc_id: doc_id for doc_id in sets if doc_id is not None}
    for _ in group:
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[b]:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    result = near_duplicates(docs).collect()
    assert len(result) == docs.count()
    for row in result:
        assert row.n_shingles == len(sets[row.doc_id])
        assert row.component_id == group.get(row.doc_id) and row.kept == (row.doc_id == row.component_id)


def test_near_duplicates_equal_brute_force(docs):
    assert_groups_equal_brute_force(docs)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("doc_id = 9005").count() == 1


def test_copies_around_the_threshold_keep_every_link(spark):
    """Made-up copies of one text with a few edits each, some at the same places, so that many are similar to some copies only."""
    rng = random.Random(11)
    text, rows = words(rng, 120), []
    for doc_id in rng.sample(range(1000), 90):
        edited = list(text)
        for _ in range(rng.choice([1, 2, 3, 4])):
            place = rng.choice([rng.randrange(120), 10 * rng.randrange(12)])
            edited[place] = f"new{rng.choice([0, doc_id])}"
        rows.append((doc_id, " ".join(edited[rng.choice([0, 0, 9]) :])))
    rows.append((rows[0][0], rows[0][1] + " more"))  # a repeated doc_id with another text
    assert_groups_equal_brute_force(spark.createDataFrame(rows[:-1], "doc_id long, text string"))
    assert near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).count() == 91


def test_contamination_marks_windows_short_items_and_overlaps(spark):
    item = [f"q{i}" for i in range(12)]
    benchmark = spark.createDataFrame([(2, " ".join(item)), (10, "Short Item"), (3, None), (4, "")], "item_id long, text string")
    texts = [" ".join(["x", *item, "y"]).upper(), "a short, item. b", " ".join(item[:9]), None, "", " ".join(item[1:11] + item[:10])]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(0, texts[0], 5)], "doc_id long, text string, items int")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(docs, benchmark).collect()}
    assert found == {0: (14, 12, ["2"]), 1: (4, 2, ["10"]), 2: (9, 0, []), 3: (0, 0, []), 4: (0, 0, []), 5: (20, 20, ["2"])}
    assert {r.doc_id for r in without_contaminated(docs, benchmark).collect()} == {2, 3, 4}
    assert contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_contamination_of_long_texts_equals_brute_force(spark):
    """Made-up texts longer than the pieces that are searched at once, with passages across their edges."""
    rng = random.Random(2)
    items = {i: words(rng, n) for i, n in enumerate([30, 14, 10, 3, 1])}
    texts = {}
    for doc_id in range(6):
        text = words(rng, rng.choice([499, 1000, 2600]))
        for edge in range(495, len(text), 500):
            item = rng.choice(list(items.values()))
            text[edge : edge + len(item)] = item
        texts[doc_id] = text
    expected = {}
    for doc_id, text in texts.items():
        hit, found = set(), set()
        for item_id, item in items.items():
            length = min(10, len(item))
            windows = {tuple(item[i : i + length]) for i in range(len(item) - length + 1)}
            for start in range(len(text) - length + 1):
                if tuple(text[start : start + length]) in windows:
                    hit.update(range(start, start + length))
                    found.add(str(item_id))
        expected[doc_id] = (len(text), len(hit), sorted(found))
    frame = lambda rows, name: spark.createDataFrame([(i, " ".join(t)) for i, t in rows.items()], f"{name} long, text string")
    result = contamination(frame(texts, "doc_id"), frame(items, "item_id")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in result} == expected


def test_source_targets_settle_like_resharing_by_hand(spark):
    sizes = {"a": 1000, "b": 10, "c": 500, "d": 0, None: 40}
    weights = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2], strict=True))
    targets, open_ones, left = {}, set(sizes), float(sum(sizes.values()))
    while True:
        shares = {s: left * weights[s] / sum(weights[o] for o in open_ones) for s in open_ones}
        over = {s for s in open_ones if shares[s] > 3 * sizes[s]}
        if not over:
            targets |= shares
            break
        targets |= {s: 3.0 * sizes[s] for s in over}
        left, open_ones = left - sum(3.0 * sizes[s] for s in over), open_ones - over
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in found} == pytest.approx(targets)


def test_mix_comes_near_its_targets_and_repeats(spark, docs):
    rng = random.Random(3)
    rows = [(i, " ".join(words(rng, rng.randrange(1, 60))), rng.choice("aaabcd")) for i in range(3000)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sums = mixed_copies(many).groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("w"), F.max("copies").alias("m"))
    assert all(abs(r.w - r.t) < 0.02 * r.t and r.m <= 3 for r in sums.collect())
    assert rows_of(mixed_copies(docs)) == rows_of(mixed_copies(docs.repartition(5)))
    assert mixed_copies(docs).count() == docs.count() and mixed(docs).columns == docs.columns
    assert mixed(docs.limit(0)).count() == 0


def test_token_files_read_back_what_was_encoded(spark, docs, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = docs.union(spark.createDataFrame([(5, "it's\x1cÀ é 12.5%  END", None, None)], COLUMNS))
    write_token_files(odd, f"file://{tmp_path}/tokens", path)
    encode = tokenizers.Tokenizer.from_file(path).encode
    expected, start = [], 0
    texts = sorted(odd.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    for doc_id, text in texts:
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = read_token_files(spark, f"file://{tmp_path}/tokens").orderBy("start").collect()
    assert [tuple(row) for row in found] == expected


def test_words_that_differ_in_case_and_punctuation_are_cut_alike():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cut, whole = _latin_parts(path), tokenizers.Tokenizer.from_file(path)
    assert cut("Dose,") == ["dose", ","] and cut("(DOSE)") == ["(", "dose", ")"]
    assert cut("x<|endoftext|>") is None and cut("доза") is None and cut("a\x1fb") is None
    for word in ["it's", "I'LLs", "12.5%", "Größe!", "É_é", "½µg", "'RE''", ""]:
        ids = [token.id for part in cut(word) for token in whole.model.tokenize(part)]
        assert ids == whole.encode(word, add_special_tokens=False).ids, word


def test_models_find_held_out_labels(spark):
    """Texts are made up: bad ones repeat a word, toxic ones hold an insult or an invented word."""
    rng = random.Random(5)
    rows, labels = [(5000, None), (5001, ""), (None, "a b")], []
    for i in range(600):
        bad, toxic = i % 5 == 0, i % 7 < 2
        text = ["same"] * 40 if bad else words(rng, 40)
        if toxic:
            text[rng.randrange(40)] = rng.choice(["idiot", "grumpfel"])
        rows.append((i, " ".join(text)))
        labels.append((i, int(not bad), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for scores, column in ((quality_scores, "quality"), (toxicity_scores, "toxic")):
        result = scores(docs, marks)
        held = result.where("held_out").join(marks, "doc_id")
        assert held.where(F.col("predicted") == F.col(column)).count() >= 0.95 * held.count() > 50
        assert result.count() == 603 and result.where("score < 0 OR score > 1 OR score IS NULL").count() == 0
        assert scores(docs, marks.limit(0)).select("score").distinct().count() == 1
    assert of_good_quality(docs, marks).columns == docs.columns


def test_insults_are_recognised_with_any_signs_for_letters():
    """Made-up insults; a name, a price and a file type with signs or digits at their ends are none."""
    texts = ["m0r0n", "1d10t", "p4th3tic", "$tupid", "dumba$$", "st00pid", "mp3", "@you", "$100", "10"]
    rows = toxicity_features({})(pd.Series([f"{text} indeed" for text in texts]))
    assert rows[:, 0].tolist() == [1] * 5 + [0] * 5 and rows[:, 9].tolist() == [0.5] * 6 + [0] * 4


def test_page_text_leaves_out_what_is_not_the_article(spark):
    """Pages made up from two templates; one page of the first host keeps its text elsewhere."""
    page = (
        '<html><head><title>no</title></head><body><header>Top</header><div class="sidebar">Side side side side</div>'
        '<div class="post-{n}"><h1>Head &amp; {n}</h1><p>One  <b>bold</b>\n line<br>more<p>Two &lt;p&gt;</div>'
        '<script>var t="</p><p>x";</script><div id="comments"><p>I disagree at great length, again and again and again</p></div><!-- <p>z -->'
        "<form>Mail</form><footer>End</footer></body></html>"
    )
    rows = [(n, "http://a.example/x", page.format(n=n)) for n in range(3)]
    rows += [(3, "http://a.example/y", "<table><tr><td>Only cell"), (4, None, None), (5, "u", ""), (6, "b", "plain < text")]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{n: f"Head & {n}\nOne bold line more\nTwo <p>" for n in range(3)}, 3: "Only cell", 4: "", 5: "", 6: "plain < text"}


@pytest.mark.parametrize("wrapper", ["form", 'div class="content-sidebar-wrap"', 'div id="no-sidebar"', 'section class="comments-open"', 'form><div class="has-header"'])
def test_page_text_inside_a_marked_wrapper(wrapper):
    """A made-up page; comments longer than the article stay out although the wrapper is read."""
    parts = '<div class="menu">Menu menu</div><div class="post"><h1>Title</h1><p>The article has a few words of its own.</p></div>'
    page = f'<body><div>Logo</div><{wrapper}>{parts}<div id="comments"><p>{"I disagree at length. " * 8}</p></div><aside>Side</aside></div></form></section>'
    assert [block.text for block in blocks_of(page)[0]] == ["Logo", "Title", "The article has a few words of its own."]


def test_page_text_after_an_open_head_and_an_empty_svg():
    pages = ["<html><head><title>no</title><meta charset=utf-8><body><p>Text", "<head><style>p {}</style><p>Text", '<p><svg class="a>b"/>Text</p><svg><text>no</text></svg>']
    assert [[block.text for block in blocks_of(page)[0]] for page in pages] == [["Text"]] * 3


def test_pseudonyms_keep_format_and_stay_apart():
    """The values are made up; the card and account numbers are published test numbers."""
    key = b"k"
    assert len({tuple(pseudonyms.permute([a, b, c], [3, 5, 4], key)) for a in range(3) for b in range(5) for c in range(4)}) == 60
    new = pseudonyms.pseudonym("card", "4111 1111 1111 1111", key)
    assert re.fullmatch(r"(\d{4} ){3}\d{4}", new) and pseudonyms._luhn(new) and new != "4111 1111 1111 1111"
    assert pseudonyms.pseudonym("iban", pseudonyms.pseudonym("iban", "GB82WEST12345698765432", key), key)
    text, kinds = pseudonyms._replaced("On 2024-02-29 mail a.b@c.example or 10.0.0.1; not 31.02.2020, 4111111111111112 or 1.2.3.999", key)
    assert dict(kinds) == {"date": 1, "email": 1, "ip": 1} and text.endswith("not 31.02.2020, 4111111111111112 or 1.2.3.999")
    assert pseudonyms._replaced(None, key) == (None, Counter()) and pseudonyms._replaced("", key) == ("", Counter())


@pytest.mark.parametrize(("kind", "value", "form"), [
    ("date", "12/31/1999", r"(0\d|1[0-2])/(1[3-9]|[23]\d)/\d{4}"), ("phone", "555.123.4567", r"\d{3}\.\d{3}\.\d{4}"),
    ("phone", "(555) 123.4567", r"\(\d{3}\) \d{3}\.\d{4}"), ("secret", "DEADBEEF0123456789ABCDEF01234567", r"[0-9A-F]{32}"),
])
def test_pseudonyms_of_american_dates_dotted_phones_and_capital_secrets(kind, value, form):
    """The values are made up."""
    text, kinds = pseudonyms._replaced(f"see {value}.", b"k")
    assert dict(kinds) == {kind: 1} and re.fullmatch(f"see {form}\\.", text) and value not in text
    assert pseudonyms._replaced("02/30/1999, 1.555.123.4567 and 555.123.4567.8", b"k")[1] == Counter()


def test_search_equals_scoring_every_document(docs):
    plain = {r.doc_id: Counter(terms_of(r.text)) for r in docs.select("doc_id", "text").collect() if r.doc_id is not None}
    lengths = {i: sum(c.values()) for i, c in plain.items()}
    mean, n = sum(lengths.values()) / len(plain), len(plain)
    frequency = Counter(term for c in plain.values() for term in c)
    found = top_documents(docs, docs, 3).collect()
    for query, own in plain.items():
        scores = []
        for other, c in plain.items():
            parts = [
                times * math.log(1 + (n - frequency[t] + 0.5) / (frequency[t] + 0.5)) * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * lengths[other] / mean))
                for t, times in own.items() if t in c
            ]
            if parts and other != query:
                scores.append(sum(parts))
        got = sorted((r.score for r in found if r.query_id == query), reverse=True)
        assert got == pytest.approx(sorted(scores, reverse=True)[:3])


def test_repeated_lines_keep_one_occurrence(spark):
    rng = random.Random(1)
    line = words(rng, 60)
    letters = lambda ws: " ".join(re.sub(r"\d", lambda d: chr(97 + int(d.group())), w) for w in ws)
    first, near = letters(line), letters([*line[:30], "other", *line[31:]])
    own = letters(words(rng, 20))
    rows = [(1, f"{own}\n{first}"), (2, f"{near}\nshort\nshort"), (3, first.upper() + "!"), (4, None), (5, ""), (None, first)]
    found = {r.doc_id: (r.text, r.n_dropped) for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (f"{own}\n{first}", 0), 2: ("short", 2), 3: ("", 1), 4: (None, 0), 5: ("", 0), None: (first, 0)}


def edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edited_lines_are_found_like_by_brute_force(spark):
    """Invented lines with words replaced, left out and put in, around the similarity at which lines are linked."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(300)]
    word = lambda: vocabulary[int(300 * rng.random() ** 3)]
    lines = []
    for n in [5, 6, 9, 10, 14, 16, 17, 19, 20, 21, 24, 25, 30, 45, 80] * 4:
        line = [word() for _ in range(n)]
        lines.append(line)
        for share in (0.1, 0.2, 0.2, 0.25):
            edited = list(line)
            for _ in range(int(n * share)):
                at = rng.randrange(len(edited))
                edited[at : at + rng.choice([0, 1, 1, 1])] = [word()] * rng.choice([0, 1, 1, 1])
            lines.append(edited)
    rng.shuffle(lines)
    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            longer = max(len(a), len(b))
            if min(len(a), len(b)) >= 5 and min(len(a), len(b)) * 5 >= longer * 4 and edits(a, b) * 5 <= longer and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    dropped = {r.doc_id for r in without_repeated_lines(docs).where("n_dropped = 1").collect()}
    assert dropped == {i for i, g in enumerate(group) if g != i} and len(dropped) > 100


def test_short_lines_and_lines_without_blanks_repeat_too(spark):
    """Invented lines; the second Chinese one has one character of ten changed, the Hindi words differ in a vowel sign only."""
    rows = [
        (1, "All rights reserved.\n今天我们去公园散步吧\n\n12\nकी"), (2, "ALL rights  reserved\n今天我们去公园跑步吧\n\n12\nका"),
        (3, "All rights waived\n今天我们去公园散步吧。"),
    ]
    found = {r.doc_id: (r.text, r.n_dropped) for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("\n12\nका", 2), 3: ("All rights waived", 1)}


def test_words_of_all_documents_are_counted(spark):
    docs = spark.range(40_001).select(F.lit("word").alias("text"), F.xxhash64("id").alias("text_hash"))
    assert repeated_lines._word_counts(docs) == {"word": 40_001}


def test_words_are_cut_alike_in_all_scripts():
    """Every letter of Latin-1 and some beyond it, each between signs that are no letters."""
    letters = [chr(i) for i in range(0x250) if chr(i).isalpha()]
    for text in ("1".join(letters[:40]), "²".join(letters[:110]), "_".join(letters), "Straße№5 ÀÉ\x85x¼y"):
        assert repeated_lines._words(text) == repeated_lines._LETTERS.findall(text.lower())


def test_rare_words_have_smaller_codes():
    """Codes rank by count first, and frequent words keep theirs whatever other words a line has."""
    hashes = repeated_lines._hashes(["often", "seldom", "never", "never"])
    known = np.sort(hashes[:2])
    count = np.array([9 if h == hashes[0] else 2 for h in known] + [0], dtype="uint64")
    codes = repeated_lines._codes(hashes, known, count)
    assert (codes >> np.uint64(40)).tolist() == [9, 2, 0, 0] and codes[2] == codes[3]
