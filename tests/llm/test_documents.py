"""Corpus operators against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from caseflow.llm import byte_pair, decontamination, language, line_dedup, quality_classifier, quality_rules, sharding, shingle_join, surrogates
from caseflow.sources.storage import shared_folder

WORD, BLANKS = re.compile(r"[^\x20\x09-\x0D]+"), " \t\n\x0b\f\r"
SMALL = {i: i + 32 for i in range(65, 91)}
LINE = "A line that is long enough to be counted as shared text"
SENTENCE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty"
TEXTS = [
    None, "", "  \n\t", "word", "ß é Ü", SENTENCE, SENTENCE.upper(), SENTENCE + " more", SENTENCE.replace("ten", "10"),
    f"{LINE}\nown\n{LINE}", f" {LINE.upper()} \nx", f"{LINE}\r\n\n", LINE, f"a\n{LINE}", f"b\n{LINE}\nc\nc", "same text here now ok " * 400,
    "x" * 100_000, "do re mi fa so la ti " * 3 + "end",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(3).cache()


@pytest.fixture(scope="module")
def none(documents):
    return documents.where("doc_id < 0")


def test_counts_match_a_plain_loop(documents):
    for row in quality_rules.judged(documents).collect():
        text = row.text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        covered = {k for i, window in enumerate(windows) if seen[window] > 1 for k in range(i, i + 5)}
        q = row.quality
        assert (q.n_words, q.word_chars, q.n_dup_lines, q.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert q.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (q.base_failed and q.kept)
    assert quality_rules.passing(documents).columns == documents.columns


def test_stop_words_count_only_in_languages_of_the_list(spark):
    russian = " ".join(f"слово{chr(1072 + i % 32)}{chr(1072 + i // 2)}" for i in range(40))
    greek = russian.translate({code: 0x3B1 + code % 17 for code in range(1072, 1104)})
    polish = " ".join(f"kwiat{chr(97 + i % 26)}{chr(97 + i // 2)}" for i in range(40))
    rows = [(russian, "ru"), (russian, None), (greek, None), (polish, "pl"), (polish + " się nie", None), (polish, None), (polish, "en"), (polish, "de-AT")]
    judged = quality_rules.judged(spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string"))
    failed = [row.quality.failed for row in sorted(judged.collect(), key=lambda row: row.doc_id)]
    assert failed == [[]] * 5 + [["stop_word_share"]] * 3
    assert quality_rules.passing(judged.select("doc_id", "text")).count() == 4


def test_shards_are_contiguous_and_even(documents, none):
    rows = sorted(sharding.balanced_shards(documents.union(documents), 4).collect(), key=lambda row: (row.shard, row.slot))
    assert len(rows) == 2 * len(TEXTS)
    assert [row.doc_id for row in rows] == sorted(row.doc_id for row in rows)
    for shard in {row.shard for row in rows}:
        assert [row.slot for row in rows if row.shard == shard] == list(range(sum(row.shard == shard for row in rows)))
    assert sharding.balanced_shards(none).count() == 0


def test_shared_lines_stay_in_the_last_document(documents, none):
    holders = defaultdict(set)
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            holders[line.strip(BLANKS).translate(SMALL)].add(i)

    def kept(i, line):
        key = line.strip(BLANKS).translate(SMALL)
        return len(key) < 40 or len(holders[key]) < 5 or max(holders[key]) == i

    for row in line_dedup.without_shared_lines(documents).collect():
        lines = (TEXTS[row.doc_id] or "").split("\n")
        rest = [line for line in lines if kept(row.doc_id, line)]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(rest), len(lines), len(lines) - len(rest))
    assert line_dedup.without_shared_lines(none).count() == 0


def test_texts_are_split_once_to_find_shared_lines(documents):
    """Counting the lines and finding those to drop read the same stored hashes."""
    plan = line_dedup.dropped_lines(documents)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "split(" not in plan


def test_links_match_all_pairs(spark, none):
    rng = np.random.default_rng(5)
    base = [" ".join(f"w{k}" for k in rng.integers(0, 400, size)) for size in (6, 12, 40, 90, 260) for _ in range(6)]
    texts = list(TEXTS)
    for text in base:
        for edits in (0, 1, 2, 4, 8):
            words = text.split()
            for at in rng.integers(0, len(words), edits):
                words[at] = "changed"
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(SMALL))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for i, own in enumerate(sets):
        for k in range(i):
            if own and 100 * len(own & sets[k]) >= 80 * len(own | sets[k]) and label[i] != label[k]:
                low, high = sorted((label[i], label[k]))
                label = [low if x == high else x for x in label]
    rows = shingle_join.linked_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == {i: (len(own), label[i]) for i, own in enumerate(sets)}
    assert shingle_join.linked_documents(none).count() == 0


def test_grouping_near_copies_leaves_only_its_result(spark, documents):
    """Intermediate tables do not stay on disk."""
    folder = shared_folder(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    found = shingle_join.linked_documents(documents)
    assert len(set(os.listdir(folder)) - before) == 2
    assert found.count() == len(TEXTS)


def test_short_hashes_lose_no_similar_pair(spark):
    """A set of 3,000 shingles has many hashes that share their first 16 bits."""
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(words), " ".join(words[:2500]), " ".join(words[:2100]), " ".join(words[::-1])]
    sets = shingle_join.shingles_of(spark.createDataFrame([(text,) for text in texts], "text string"))
    ids = [row.set for row in sets.select("set").collect()]
    pairs = spark.createDataFrame([(a, b) for a in ids for b in ids if a < b], "a long, b long")
    exact, brief = ({tuple(row) for row in shingle_join.similar(pairs, sets, short).collect()} for short in (False, True))
    assert len(exact) == 2 and exact == brief


def test_sets_are_compared_with_one_centre_first(spark, monkeypatch):
    """Copies of one text take one comparison each before the search, not one for each centre they meet."""
    compared = []
    joined = shingle_join._joined
    monkeypatch.setattr(shingle_join, "_joined", lambda pairs, *rest: compared.append(pairs.count()) or joined(pairs, *rest))
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(0, 200, 10)]
    found = shingle_join.linked_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {row.component_id for row in found.collect()} == {0}
    assert compared[0] < len(texts)


def test_near_copies_join_before_the_search_despite_a_common_passage(spark, monkeypatch):
    """Unlike texts that share a passage with all copies do not take the place of a copy as their centre."""
    compared = []
    joined = shingle_join._joined
    monkeypatch.setattr(shingle_join, "_joined", lambda pairs, *rest: compared.append(pairs.count()) or joined(pairs, *rest))
    passage, words = [f"p{i}" for i in range(80)], [f"w{i}" for i in range(160)]
    copies = [" ".join([*passage, *words[:i], "changed", *words[i + 1 :]]) for i in range(0, 160, 8)]
    unlike = [" ".join([*passage, *(f"u{k}x{i}" for i in range(160))]) for k in range(300)]
    found = shingle_join.linked_documents(spark.createDataFrame(list(enumerate(copies + unlike)), "doc_id long, text string"))
    groups = {row.doc_id: row.component_id for row in found.collect()}
    assert groups == {i: 0 if i < len(copies) else i for i in range(len(copies + unlike))}
    assert sum(compared) <= 2 * len(copies)


def test_wanted_texts(spark, documents):
    wanted = spark.createDataFrame([(3,), (5,), (99,)], "doc_id long")
    assert {tuple(row) for row in shingle_join.texts_of(documents, wanted).collect()} == {(3, TEXTS[3]), (5, TEXTS[5])}


def test_unlike_texts_under_one_id_all_stay(spark):
    other, third = SENTENCE.replace("e", "o"), SENTENCE.replace("e", "u")
    rows = [(1, SENTENCE), (2, SENTENCE.upper()), (2, other), (2, third), (2, third), (3, other), (4, ""), (4, None), (4, third + " more"), (None, "x")]
    kept = shingle_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter((row.doc_id, row.text or "") for row in kept) == Counter([(1, SENTENCE), (2, other), (2, third), (4, ""), (None, "x")])


def test_the_tree_finds_all_pairs_within_the_bound():
    points = np.random.default_rng(1).poisson(3, (300, shingle_join.GROUPS)).astype("<u2")
    points[::7] = points[0] + (np.arange(shingle_join.GROUPS) % 9 == 0)
    sizes = points.sum(axis=1, dtype=np.int64)
    expected = {(i, k) for i in range(300) for k in range(300) if 9 * np.minimum(points[i], points[k]).sum() >= 4 * (sizes[i] + sizes[k])}
    assert set(map(tuple, shingle_join.tree_pairs(points, points).tolist())) == expected


def test_token_ids_equal_the_library_and_decode_back(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_pair.SPLIT_PATTERN, mergeable_ranks=byte_pair.read_ranks(path), special_tokens={})
    for row in byte_pair.decode_documents(byte_pair.encode_documents(documents, path), path).collect():
        text = TEXTS[row.doc_id] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_items_are_found_with_other_values_if_these_are_consistent(spark):
    item = "If Carl buys 5 apples at the old market in town today, how many of these can Dora then sell to Carl"
    texts = [
        "Now: " + item, item.replace("Carl", "Zoe").replace("5", "12"), item.replace("to Carl", "to Emil"), "nothing of the kind is in here at all", None, "",
    ]
    found = decontamination.find_leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string"),
    ).collect()
    assert {(row.doc_id, row.item_id): row.changed_values for row in found} == {(0, 7): 0, (1, 7): 2}


def leaked(texts, items):
    index = decontamination.index_items(list(range(len(items))), pa.array(items, pa.string()))
    return {(row, number): share for row, number, share, _ in decontamination.leaks(pa.array(texts, pa.string()), index)}


def test_short_numeric_and_recased_copies_of_items_are_found():
    items = [
        "What is the capital city of Australia?", "What is 12 + 7 * 3 - 5 + 40 / 8 - 6 * 2 + 9",
        "Then Carl met Dora and Emil near Bonn while Élodie saw Иван and Olga in Rome with Paul", None, "",
    ]
    texts = [f"Before. {text} After" for item in items[:3] for text in (item, item.lower(), item.upper())] + ["What is the capital city", None]
    assert leaked(texts, items) == {(3 * number + k, number): 1.0 for number in range(3) for k in range(3)}
    assert leaked(texts, [None, ""]) == leaked([], items) == leaked([None, ""], items) == {}


def test_items_that_repeat_a_phrase_are_found():
    phrase = "A train leaves the station and travels at a constant speed of {} km for {} hours. "
    item = phrase.format(50, 2) + phrase.format(60, 3) + phrase.format(70, 4) + "How far do all of them go?"
    other = phrase.format(51, 5) + phrase.format(61, 6) + phrase.format(71, 7) + "How far do all of them go?"
    assert leaked(["Exercise one. " + item, other, item + " " + item, "a b " * 50], [item, "a b " * 20]) == {(0, 0): 1.0, (1, 0): 1.0, (2, 0): 1.0, (3, 1): 1.0}


def test_a_shared_opening_is_no_leak():
    dice = np.random.default_rng(0)
    opening = "Please read the following passage with care and then answer the question that comes after it in one word only: "
    items = [opening + " ".join(f"w{i}" for i in dice.integers(0, 10**6, 30)) for _ in range(300)]
    family = [f"A baker sells {i} loaves for {i + 3} coins and buys {2 * i} bags of flour, how much is left at night" for i in range(5, 9)]
    texts = [opening * 40, "So: " + items[7], family[0].replace("5", "99"), items[8][: len(opening) + 20]]
    found = leaked(texts, items + family)
    assert {pair for pair in found if pair[0] != 2} == {(1, 7)} and (2, 300) in found


def test_items_are_found_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 150)
    items = [f"number {i} is asked about the {i}th river that runs through the town of Q{i} near the sea" for i in range(12)]
    texts = [f"x {items[i]} y" if i < 12 else "clean text without any question at all in it" for i in range(14)]
    documents = spark.createDataFrame([(i, text, "c") for i, text in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(documents, benchmark).where("changed_values = 0").collect()
    assert {(row.doc_id, row.item_id) for row in found} >= {(i, i) for i in range(12)}
    assert [row.doc_id for row in decontamination.without_leaks(documents, benchmark).sort("doc_id").collect()] == [12, 13]


def test_surrogates_keep_form_and_identity(spark):
    # Made-up personal data.
    texts = ["Mail anna.b@mail.example.com or ANNA.B@mail.example.com", "+1 (555) 123-4567, +1 555 123-4567", "Mrs Anna Schmidt at 10.0.0.1", "year 2024", None, ""]
    rows = {row.doc_id: row for row in surrogates.pseudonymised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()}
    one, two = re.findall(r"\S+@\S+", rows[0].text)
    assert one.lower() == two.lower() != "anna.b@mail.example.com"
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}, \+1 \d{3} \d{3}-\d{4}", rows[1].text)
    first, second = (re.sub(r"\D", "", part) for part in rows[1].text.split(","))
    assert first == second != "15551234567"
    assert rows[2].text.split()[1] in surrogates.GIVEN_NAMES["latin", "f"]
    assert [rows[i].text for i in (3, 4, 5)] == texts[3:]


def test_surrogates_of_capital_secrets_phone_groupings_and_bare_names(spark):
    # Made-up personal data and secrets.
    secret = "0123456789abcdef" * 2
    phones = ["+15551234567", "+1 555 123-4567", "+49 30 12345678", "+33 6 12 34 56 78", "+41 44 123 45 67", "+7 912 345-67-89"]
    texts = [
        f"{secret} {secret.upper()} {secret[:16]}{secret[16:].upper()}", " / ".join(phones),
        "Anna Schmidt came. Mrs Anna Schmidt and Mr Jonas Weber spoke. Schmidt said that Anna, not Weber or Schmidtke, paid.", "Schmidt stays here",
    ]
    rows = {row.doc_id: row for row in surrogates.pseudonymised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()}
    small, capital, mixed = rows[0].text.split(" ")
    assert re.fullmatch("[0-9a-f]{32}", small) and small != secret
    assert capital == small.upper() and mixed.lower() == small
    made = rows[1].text.split(" / ")
    assert [re.sub(r"\d", "0", phone) for phone in made] == [re.sub(r"\d", "0", phone) for phone in phones]
    assert not set(made) & set(phones)
    assert re.sub(r"\D", "", made[0]) == re.sub(r"\D", "", made[1])
    given, family, other = re.search(r"Mrs (\w+) (\w+) and Mr \w+ (\w+) spoke", rows[2].text).groups()
    assert rows[2].text.startswith(f"{given} {family} came. ")
    assert rows[2].text.endswith(f" {family} said that {given}, not {other} or Schmidtke, paid.")
    assert "Schmidt" != family and rows[2].n_entities == 6
    assert rows[3].text == texts[3]


def test_taken_surrogates_are_drawn_again(spark):
    entities = spark.range(60).select(F.lit("phone").alias("kind"), F.format_string("%02d", "id").alias("canonical"), F.format_string("%02d", "id").alias("entity"))
    with pytest.raises(ValueError, match="more entities"):
        surrogates.reissued(entities, "key")


def pseudonymised(spark, texts):
    rows = surrogates.pseudonymised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()
    return [row.text for row in sorted(rows)], [row.n_entities for row in sorted(rows)]


def test_a_person_keeps_the_family_name(spark):
    # Made-up names.
    (text, other, *_), counts = pseudonymised(spark, ["Mrs Anna Schmidt came. Then Mrs Schmidt left with Dr. Schmidt", "Mr Bo Schmidt", None, ""])
    given, family = re.match(r"Mrs (\w+) (\w+) came", text).groups()
    assert text == f"Mrs {given} {family} came. Then Mrs {family} left with Dr. {family}" and family != "Schmidt"
    assert other.endswith(family) and counts == [3, 1, 0, 0]


def test_thousands_of_short_names_stay_distinct(spark):
    names = [f"Mr {chr(65 + i % 26)}{chr(97 + i // 26)}" for i in range(500)]
    made, _ = pseudonymised(spark, names)
    assert len({name.lower() for name in made}) == 500 and not set(made) & set(names)


def test_plain_numbers_stay(spark):
    texts = ["1200 1300 1400", "2020-2021-2022", "at 1719830400000 ms", "order 1234567890123456", "100 200 300 400", "4539 1488 0343 6467"]
    made, counts = pseudonymised(spark, texts)
    assert made[:5] == texts[:5] and counts == [0, 0, 0, 0, 0, 1]
    assert made[5] != texts[5] and re.fullmatch(r"(\d{4} ){3}\d{4}", made[5])


def test_languages_of_mixed_texts(spark):
    german, english = "der hund und die katze sind nicht hier ", "the dog and the cat are not in here "
    known = spark.createDataFrame([(german * 5, "de"), (english * 5, "en"), (None, "de"), ("x", None)], "text string, lang string")
    texts = [german * 3, english * 3, german * 4 + english * 8, None, "12 !?", ""]
    rows = language.label_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), language.fit(known)).collect()
    assert [row.lang for row in sorted(rows)] == ["de", "en", "en", "und", "und", "und"]
    assert [span.lang for span in sorted(rows)[2].spans] == ["de", "en"]


def test_samples_and_the_prior_count_each_copy(spark, monkeypatch):
    texts = ["the same text again and again"] * 100 + [f"text number {i} of its own, with {i * i} words" for i in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    monkeypatch.setattr(quality_classifier, "UNLABELLED", 90)
    sample = quality_classifier.sampled(rows, rows.where("doc_id < 150"), 0).collect()
    drawn = [row.text for row in sample if row.unlabelled]
    assert 60 <= len(drawn) <= 120 and 15 <= drawn.count(texts[0]) <= 45
    assert sum(row.trusted for row in sample) == 150
    model = quality_classifier.Model(np.linspace(-9, 9, quality_classifier.PAIRS).astype(np.float32), 0.0, 0.5)
    scores = model.score(quality_classifier.features(pa.array(texts)))
    cuts = np.quantile(scores, [0.1, 0.5, 0.9]) + 1e-7
    assert np.allclose(quality_classifier.shares_above(rows, model, cuts), [(scores >= cut).mean() for cut in cuts])


def test_two_languages_can_beat_the_one_that_leads_overall():
    scores = np.array([[0, 14, -100], [0, -100, 14]], np.float32)
    assert language.best_labels(scores).tolist() == [1, 2]
    assert not language.never_switches(scores, np.array([0, 2]), np.array([0])).any()
    assert language.never_switches(scores / 2, np.array([0, 2]), np.array([0])).all()
