"""Text operators against brute force on small rows; all texts are made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnlens.llm import (
    components, decontamination, html_text, language_id, line_quality, packing, quality_rules, repeats, simhash, token_counts, toxicity,
)
from churnlens.llm.common import stored
from churnlens.llm.components import connected_components
from churnlens.session import checkpointed

RANDOM = random.Random(3)
SYLLABLES = "an the er ion st re hou ble wh ti ed ing".split()


def prose(words: int) -> str:
    made = ["".join(RANDOM.choices(SYLLABLES, k=RANDOM.randint(1, 4))) for _ in range(words)]
    return re.sub(r"(\w+ \w+ \w+ \w+ \w+) ", r"\1. ", " ".join(made)) + "."


LONG = prose(3000)
ODD = [None, "", " \n\t ", "a", "word", LONG, LONG, "naïve café 漢字 😀 it's", "x" * 5000, "a  b   c \n \n d ",
       "before<|endoftext|>after <|startoftext|>", "same line\nsame line\nother\nsame line", "tail  "]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with repeated and null ids, and columns named like the operators' results."""
    ids = [*range(len(ODD) - 2), 3, None]
    rows = [(i, text, "en", 1.5, 7) for i, text in zip(ids, ODD)]
    return stored(spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, length long"), "docs")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_tokenizer_library(docs):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(docs, path).collect():
        assert row["n_tokens"] == len(library.encode(row["text"] or "", add_special_tokens=False).ids)
        assert row["n_bytes"] == len((row["text"] or "").encode())


def test_packing_places_every_token_once(docs):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path).collect()
    windows = {}
    for row in rows:
        assert len(row["ids"]) == 4 * row["length"]
        windows.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for pieces in windows.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.WINDOW
    for text in set(ODD):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        pieces = Counter(np.array(ids[s:s + 2048], "<u4").tobytes() for s in range(0, len(ids), 2048))
        assert not pieces - Counter(bytes(r["ids"]) for r in rows)


def test_window_plan_uses_up_any_histogram():
    for histogram in ({1: 1000}, {256: 3, 255: 2, 1: 1}, {c: RANDOM.randint(0, 500) for c in range(1, 257)}, {}):
        used = Counter()
        for pattern, number in packing.plan_windows(histogram, 256):
            assert sum(c * n for c, n in pattern.items()) <= 256
            for c, n in pattern.items():
                used[c] += n * number
        assert used == Counter({c: n for c, n in histogram.items() if n})


def test_window_plan_pads_little_where_short_pieces_are_common():
    histogram = {c: 2_000_000 // (c + 60) ** 2 for c in range(1, 257)}
    windows = sum(number for _, number in packing.plan_windows(histogram, 256))
    assert windows <= 1.01 * sum(c * n for c, n in histogram.items()) / 256 + 1


def test_rule_counts_equal_brute_force(docs):
    for row in quality_rules.judge(stored(quality_rules.count_signals(docs), "signals")).collect():
        text = row["text"] or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        triples = list(zip(words, words[1:], words[2:]))
        seen = Counter(triples)
        covered = {i + k for i, t in enumerate(triples) if seen[t] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(covered))
        assert (row["n_dup_lines"], row["word_chars"]) == (len(lines) - len(set(lines)), sum(map(len, words)))
        assert row["kept"] == (text == LONG)


def test_sentences_end_in_the_marks_of_their_script(spark):
    texts = ["यह एक वाक्य है। यह दूसरा है।", "これは文です。次の文です。", "یہ جملہ ہے۔ کیا؟", "One. Two?"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r["n_stops"] for r in quality_rules.count_signals(docs).collect()] == [2, 2, 2, 2]


def test_unspaced_prose_is_accused_by_one_rule_at_most(spark):
    prose = "这座桥在冬天之前必须修好，否则村里的人就没有办法过河了。大家都同意这个计划，明天早上开始工作。\n"
    docs = quality_rules.count_signals(spark.createDataFrame([(prose * 60,)], "text string"))
    found = docs.select(*[vote.alias(rule) for rule, vote in quality_rules.votes().items()]).first().asDict()
    assert [rule for rule, vote in found.items() if vote < 0 and not rule.startswith("new")] == ["word_length"]


def probability_of_good(model: dict, pattern: tuple[int, ...]) -> float:
    odds = np.log(model["good"] / (1 - model["good"]))
    odds += sum(np.log(share[vote][1] / share[vote][0]) for share, vote in zip(model["shares"], pattern))
    return 1 / (1 + np.exp(-odds))


@pytest.mark.parametrize("alone", [10, 100, 333])
@pytest.mark.parametrize("junk", [0, 20, 80])
def test_several_rules_reject_a_document_but_not_one_alone(alone, junk):
    clean, accused, bad = (1,) * 7, (1, 1, 1, 1, 1, -1, 1), (-1, -1, -1, 1, 1, 1, 1)
    model = quality_rules.estimate_accuracies({clean: 1000 - alone - junk, accused: alone, bad: junk})
    assert probability_of_good(model, clean) > 0.9 and probability_of_good(model, accused) > 0.5
    assert probability_of_good(model, bad) < 0.1
    # The false-alarm rate is learnt: it is the share of good documents that the rule accuses.
    assert model["shares"][5][-1][1] == pytest.approx(alone / (1000 - junk), rel=0.2)


def test_near_duplicate_groups_equal_all_pairs(spark):
    base = RANDOM.getrandbits(64)
    prints = {base ^ (1 << i) ^ (1 << j) for i in range(20) for j in range(20)}  # one crowded group
    prints |= {RANDOM.getrandbits(64) for _ in range(300)}
    prints |= {p ^ 5 for p in list(prints)[:100]}
    rows = [(i, simhash.signed(p)) for i, p in enumerate(sorted(prints))] + [(None, simhash.signed(base)), (0, simhash.signed(min(prints)))]
    table = stored(spark.createDataFrame(rows, "doc_id long, fingerprint long"), "prints")
    result = simhash.near_duplicates(table, 2).collect()
    values = np.array(sorted(prints), "u8")
    group = np.arange(len(values))
    for _ in range(20):
        group = np.array([group[np.bitwise_count(values ^ v) <= 2].min() for v in values])
    expected = dict(enumerate(group.tolist()))
    assert len(result) == len(rows)
    assert all(r["component_id"] == expected[r["doc_id"]] for r in result if r["doc_id"] is not None)
    assert sum(r["is_first"] for r in result) == len(set(expected.values()))


def test_near_duplicate_search_gathers_no_table_on_the_driver(spark, monkeypatch):
    plans = []

    def watched(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpointed(df)

    monkeypatch.setattr(simhash, "checkpointed", watched)
    monkeypatch.setattr(components, "checkpointed", watched)
    numbers = random.Random(5)
    base = numbers.getrandbits(64)
    prints = [base ^ (1 << i) for i in range(60)] + [numbers.getrandbits(64) for _ in range(40)]
    table = stored(spark.createDataFrame([(i, simhash.signed(p)) for i, p in enumerate(prints)], "doc_id long, fingerprint long"), "prints")
    result = simhash.near_duplicates(table, 2)
    plans.append(result._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("BroadcastExchange" in plan for plan in plans)
    assert len({r["component_id"] for r in result.collect()}) == 41


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {i: 0 for i in range(1, 61)} | {101: 100}


def test_repeats_equal_brute_force(spark):
    shared = prose(60)
    texts = [shared, prose(40) + shared + prose(30), shared[10:150] + prose(20), "é" * 120, "é" * 90, "ab " * 300, None, "",
             shared[:99], shared[5:104], prose(5) + LONG[100:900], LONG, LONG]
    compare_with_brute_force(spark, texts)


def test_surroundings_of_one_anchor_are_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BATCH", 10)
    sizes, deal = [], repeats.deal_anchors

    def watched(rows):
        dealt = deal(rows)
        sizes.extend(r["count"] for r in dealt.groupBy("anchor", "part").count().collect())
        return dealt

    monkeypatch.setattr(repeats, "deal_anchors", watched)
    shared, ends = prose(60), [prose(20) for _ in range(8)]
    compare_with_brute_force(spark, [prose(20) + RANDOM.choice(ends) + shared + RANDOM.choice(ends) + prose(20) for _ in range(80)])
    assert max(sizes) < 30


def compare_with_brute_force(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    got = {r["doc_id"]: (bytes(r["kept"]), r["spans"]) for r in repeats.remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    seen = set()
    for i, text in rows:
        data, gone = (text or "").encode(), set()
        for start in range(len(data) - 99):
            window = data[start:start + 100]
            if window in seen:
                gone.update(range(start, start + 100))
            seen.add(window)
        runs = sum(p - 1 not in gone for p in gone)
        assert got[i] == (bytes(b for p, b in enumerate(data) if p not in gone), runs), i


def test_edited_benchmark_items_are_found(spark):
    item, other = prose(40), prose(40)
    words = item.split()
    edited = " ".join(w for i, w in enumerate(words) if i % 9).upper()
    texts = [f"{prose(300)} {item} {prose(50)}", f"{prose(80)} {edited}", prose(400), None, "", " ".join(words[:12])]
    docs = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "docs")
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "two words")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontamination.find_leaks(docs, items).collect()}
    assert set(found) == {(0, 1), (1, 1)}
    assert found[0, 1] == 1 and 0.6 < found[1, 1] < 1


def test_items_with_every_fifth_word_changed_are_found(spark):
    items = [prose(40) for _ in range(20)]
    edited = [" ".join("changed" if i % 5 == 4 else w for i, w in enumerate(item.split())) for item in items]
    docs = stored(spark.createDataFrame([(i, f"{prose(100)} {e} {prose(100)}") for i, e in enumerate(edited)],
                                        "doc_id long, text string"), "docs")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(20)}


def test_arithmetic_unspaced_and_short_items_are_found(spark):
    story = "Ann has 12 apples and buys 7 more at the market, then gives 5 to Ben. How many apples are left?"
    items = ["12 + 7 = 19", "水在多少度沸腾", "น้ำเดือดที่กี่องศา", "zygote", story]
    texts = [f"{prose(30)} {item} {prose(30)}" for item in items]
    texts += [f"{prose(30)} 12 + 8 = 20 {prose(30)}", story.replace("12", "31").replace("7", "9").replace("5", "8"),
              story.replace("market", "shop").replace("more", "others")]
    docs = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "docs")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(5)} | {(7, 4)}


def test_article_text_without_menus_and_comments():
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a>Home</a><a>More</a></nav>"
            "<div class='cookie notice'>We use cookies, a lot of them, really.</div><article><h1>Fish &amp; chips</h1>"
            f"<p>One,&nbsp;<b>two</b>\n three.<p>{LONG[:300]}</article><section id=comments><p>{LONG[300:700]}</p></section>"
            "<footer>&copy; us</footer>")
    expected = "Fish & chips\nOne, two three.\n" + " ".join(LONG[:300].split())
    assert html_text.extract_text(page) == expected
    assert html_text.extract_text("") == html_text.extract_text("<nav>x</nav>") == ""


def test_names_of_headings_and_parts_of_names_do_not_drop_article_text():
    page = ("<body><nav><a>Home</a></nav><article><div class='entry-header'><h1>Title</h1></div>"
            f"<h2 id='related-work'>Work</h2><p>{LONG[:400]}</p><section id='notice-period'><h2 id=social>Notice</h2>"
            f"<p class='share'>{LONG[400:800]}</p></section></article><div class='ad'>Buy now.</div>")
    lines = html_text.extract_text(page).split("\n")
    assert lines == ["Title", "Work", LONG[:400].strip(), "Notice", LONG[400:800].strip()]


def test_lead_and_closing_sections_beside_the_body_stay():
    lead, body, end = LONG[:200].strip(), [LONG[i:i + 900].strip() for i in range(200, 5600, 900)], LONG[6000:6200].strip()
    page = (f"<body><nav><a>Home</a></nav><div><p>{lead}</p></div><div><h2>Part</h2>{''.join(f'<p>{p}</p>' for p in body)}</div>"
            f"<div><p>{end}</p></div><footer>us</footer>")
    assert html_text.extract_text(page).split("\n") == [lead, "Part", *body, end]


def test_language_falls_back_to_letters(spark):
    rows = [(i, "der die das nicht schule", "de") for i in range(20)] + [(i, "the house with that", "en") for i in range(20)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    scorer = language_id.LanguageScorer(model)
    assert [scorer.predict(t)[0] for t in ("die schulen", "houses", "123 !", "")] == ["de", "en", "und", "und"]


def test_empty_tables(spark):
    docs = stored(spark.createDataFrame([], "doc_id long, text string, lang string"), "docs")
    assert language_id.identify(docs, language_id.fit_languages(docs)).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
    assert packing.pack_documents(docs, vocabulary("byte_bpe_50k.json")).count() == 0
    assert quality_rules.fit_rules(quality_rules.count_signals(docs))["good"] == 0.5
    assert simhash.near_duplicates(stored(simhash.add_fingerprints(docs, 3), "prints"), 2).count() == 0


def test_toxic_words_are_learnt(spark):
    rows = [(f"{prose(30)} {'nasty' if i % 8 == 0 else ''} {prose(30)}", int(i % 8 == 0)) for i in range(800)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    texts = [(1, f"{prose(50)} nasty."), (2, prose(50)), (3, None)]
    scored = toxicity.score_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()
    assert [r["predicted"] for r in scored] == [1, 0, scored[2]["predicted"]]


def test_chain_marginals_equal_enumeration():
    good, moves = np.array([[0.3, -1.2, 2.0]]), np.array([[0.5, -0.4], [-0.2, 0.9]])
    weights = {}
    for states in np.ndindex(2, 2, 2):
        weights[states] = np.exp(sum(s * g for s, g in zip(states, good[0])) + sum(moves[a, b] for a, b in zip(states, states[1:])))
    total = sum(weights.values())
    marginal, _ = line_quality.chain_marginals(good, np.array([3]), moves)
    for place in range(3):
        assert marginal[0, place] == pytest.approx(sum(w for s, w in weights.items() if s[place]) / total)


def test_packing_encodes_long_white_space():
    path = vocabulary("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), packing.TokenIds(path)
    for text in (" " * 2_000_000, "a" + "\n" * 1_000_000 + "b", "x " + " " * 20_000 + "word" + "\t" * 15_000 + " y"):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_encodes_batches_like_single_texts():
    path = vocabulary("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), packing.TokenIds(path)
    parts = [" ", "  ", "\n", "\t", "\u3000", "\xa0", "\u2009", "\x1c", "a", "word", "it's", "'s", "12",
             "é", "漢字", "«", ".", "<|endoftext|>", "<|"]
    mixed = ["".join(RANDOM.choices(parts, k=RANDOM.randint(0, 12))) for _ in range(2000)]
    for texts in ([], ["", ""], ["end  ", "start", " b", ""], [" " * 20_000 + "a" + "\n" * 20_000, " b"], mixed, [t or "" for t in ODD]):
        expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in own.encode_all(texts)] == expected


def test_packing_encodes_repeated_words_once(monkeypatch):
    encoded, encode = [], packing.TokenIds._encode
    monkeypatch.setattr(packing.TokenIds, "_encode", lambda self, text, *rest: encoded.append(text) or encode(self, text, *rest))
    own = packing.TokenIds(vocabulary("byte_bpe_50k.json"))
    text = "def made_up():\n    return  1\n" + prose(300)
    own.encode_all([text] * 50)
    assert sum(map(len, encoded)) < 2 * len(text)


def test_short_words_are_left_to_the_library(monkeypatch):
    from churnlens.llm import token_counts

    def merge(*_):
        raise AssertionError("merged in Python")

    monkeypatch.setattr(token_counts, "merged_length", merge)
    tokens = token_counts.TokenCounter(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    text = "Some made-up wordlings, unseen  before; and 12345!"
    assert tokens.count(text) == len(tokens.library.encode(text, add_special_tokens=False))
