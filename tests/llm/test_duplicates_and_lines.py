"""Near-duplicates, boilerplate lines, benchmark leaks and quality rules against plain versions."""

import random
from collections import Counter

import pytest

from roomreel.llm.decontamination import find_leaks
from roomreel.llm.line_dedup import drop_boilerplate
from roomreel.llm.near_duplicates import near_duplicates
from roomreel.llm.quality_rules import estimate_votes, judge_quality
from tests.llm.corpus import SCHEMA, WORDS, clashing, frame, odd_texts, sentence, shingles


def plain_groups(rows):
    sets, root = {i: shingles(t) for i, t in rows if i is not None}, {}
    for i in sorted(sets):
        root.setdefault(i, i)
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if j < i and both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    rows = []
    for group in range(12):  # copies of copies, so that groups are chains as well as stars
        words = sentence(rng, rng.randint(4, 120)).split()
        for _ in range(rng.randint(1, 8)):
            rows.append((len(rows) + 1, " ".join(words)))
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = "new" + str(rng.random())
    rows += [(100 + i, t) for i, t in odd_texts() if i is not None]
    got = near_duplicates(spark, frame(spark, rows)).collect()
    expected = plain_groups(rows)
    assert len(got) == len(rows)
    assert all((r.n_shingles, r.component_id, r.kept) == expected[r.doc_id] for r in got)


def test_texts_that_share_a_passage_are_not_linked(spark):
    rng = random.Random(2)
    passage = sentence(rng, 60)
    rows = [(i, passage + " " + sentence(rng, 25)) for i in range(1, 40)]
    assert all(r.kept for r in near_duplicates(spark, frame(spark, rows)).collect())


def test_near_duplicates_of_rows_without_id_and_of_nothing(spark):
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (None, None)]
    got = near_duplicates(spark, clashing(spark, rows)).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in got) == {(None, None, True): 2, (1, 1, True): 1}
    assert near_duplicates(spark, frame(spark, [])).collect() == []
    with pytest.raises(ValueError):
        near_duplicates(spark, frame(spark, rows), percent=50)


def test_site_lines_go_and_copied_pages_keep_their_text(spark):
    rows = [(i, f"Home | About\nown text {i}\n\nshared by two {i // 2}", "en", "a", None) for i in range(30)]
    rows += [(100 + i, "a page copied often\nword for word", "en", "a", None) for i in range(30)]
    rows += [(200, "Home | About\nelsewhere", "en", "b", None), (201, None, "en", None, None)]
    got = {r.doc_id: r.text for r in drop_boilerplate(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i] == f"own text {i}\n\nshared by two {i // 2}" for i in range(30))
    assert all(got[100 + i] == "a page copied often\nword for word" for i in range(30))
    assert got[200] == "Home | About\nelsewhere" and got[201] is None and len(got) == len(rows)


@pytest.mark.parametrize("pages, on_pages, goes", [(4, 4, True), (50, 2, False), (50, 7, True), (400, 7, False),
                                                   (400, 40, True)])
def test_share_of_pages_decides_on_sites_of_every_size(spark, pages, on_pages, goes):
    rows = [(i, f"own text {i}" + "\nHome | About" * (i < on_pages), "en", "a", None) for i in range(pages)]
    got = [r.text for r in drop_boilerplate(spark, spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sum("Home" in text for text in got) == (0 if goes else on_pages)


@pytest.mark.parametrize("others", [270, 20, 3])
def test_slightly_edited_copies_of_a_page_keep_their_text(spark, others):
    rng = random.Random(9)
    article = [sentence(rng, 12) for _ in range(20)]
    texts = [[*article[:i % 20], f"edited line {i}", *article[i % 20 + 1:]] for i in range(30)]
    texts += [[sentence(rng, 12) for _ in range(3)] for _ in range(others)]
    rows = [(i, "\n".join(["Home | About", *lines]), "en", "a", None) for i, lines in enumerate(texts)]
    got = {r.doc_id: r.text for r in drop_boilerplate(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: "\n".join(lines) for i, lines in enumerate(texts)}


def test_line_dedup_keeps_rows_and_columns(spark):
    docs = clashing(spark, odd_texts())
    got = drop_boilerplate(spark, docs)
    assert got.columns == docs.columns and sorted(map(str, got.collect())) == sorted(map(str, docs.collect()))
    assert drop_boilerplate(spark, docs.limit(0)).collect() == []


def test_leaks_are_found_whole_and_in_part(spark):
    rng = random.Random(3)
    items = [(i, sentence(rng, rng.choice([3, 5, 12, 40, 90]))) for i in range(30)] + [(30, None), (None, "a b")]
    rows = []
    for i, text in items[:30]:
        words = text.split()
        cut = " ".join(words[: max(1, int(len(words) * rng.choice([0.6, 0.85, 1])))])
        rows.append((i, f"{sentence(rng, 2000)} {cut} {sentence(rng, 10)}"))
        rows.append((100 + i, text.upper()))
    rows += [(500 + (i or 0), t) for i, t in odd_texts()]
    expected = set()
    for d, t in rows:
        for i, item in items:
            wanted = shingles(item)
            if i is not None and wanted and 100 * len(wanted & shingles(t)) >= 75 * len(wanted):
                expected.add((d, i))
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = find_leaks(spark, clashing(spark, rows), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected) > 30
    assert find_leaks(spark, frame(spark, []), bench).collect() == []


def plain_signals(text):
    text = text or ""
    words, covered = WORDS.findall(text), set()
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(runs)
    for i, run in enumerate(runs):
        if counts[run] > 1:
            covered.update(range(i, i + 5))
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered))


def test_quality_signals_and_verdicts(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 80)) for i in range(60)]
    rows += [(100 + i, "### " .join(sentence(rng, 60).split())) for i in range(8)]
    rows += [(200 + i, "buy now and save money today " * 20) for i in range(5)]
    rows += [(300, "a b c d e f a b c d e g a b c d e"), (301, "x\nx\n\n x\nx")]
    rows += [(400 + (i or 0), t) for i, t in odd_texts()]
    got = judge_quality(spark, frame(spark, rows), ["doc_id", "text"]).collect()
    assert len(got) == len(rows)
    for r in got:
        s = r.signals
        assert (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words) == plain_signals(r.text)
        assert r.base_failed == (s.n_words < 10 or 100 * s.n_repeat_words > 20 * s.n_words)
    kept = {r.doc_id for r in got if r.kept}
    assert set(range(60)) <= kept and not kept & {*range(100, 108), *range(200, 205)}
    assert judge_quality(spark, frame(spark, [])).collect() == []


@pytest.mark.parametrize("alphabet", ["абвгдежзиклмнопрстуя", "αβγδεηικλμνοπρστυως", "abdeghijklmnoprstuåäö"])
def test_prose_of_a_rare_language_is_judged_like_the_rest(spark, alphabet):
    rng = random.Random(12)
    word = lambda: "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 9)))
    prose = [" ".join(word() for _ in range(90)) for _ in range(30)]
    rows = [(i, sentence(rng, 80)) for i in range(300)] + list(enumerate(prose, 1000))
    rows += [(2000 + i, "$$$ ".join(text.upper().split())) for i, text in enumerate(prose)]
    rows += [(3000 + i, "### ".join(sentence(rng, 60).split())) for i in range(30)]
    kept = {r.doc_id for r in judge_quality(spark, frame(spark, rows), ["doc_id"]).where("kept").collect()}
    assert kept == {*range(300), *range(1000, 1030)}


def test_votes_of_a_reliable_rule_weigh_more():
    # Rule 0 votes bad where others do; rule 5 votes bad at random.
    patterns = {"gggggg": 900, "gggggb": 100, "bbbggg": 80, "bbbggb": 9, "bbgggg": 20}
    share, chances = estimate_votes(patterns)
    odds = [c["b"][0] / c["b"][1] for c in chances]
    assert 0.85 < share < 0.95 and odds[0] > 20 > 3 > odds[5]
