"""Operators on texts against brute-force versions. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from pricestar.llm import bpe, decontaminate, near_duplicates, pieces, quality_rules, repeated_passages, token_counts

SPACE_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return SPACE_WORDS.findall(text or "")


@pytest.fixture(scope="module")
def texts():
    """Passages shared between texts, edited copies, repeats within a text, odd and missing texts."""
    r = random.Random(3)
    base = [[r.choice(["a", "The", "été", f"w{r.randrange(60)}", "x#"]) for _ in range(260)] for _ in range(5)]
    rows = []
    for i in range(150):
        start = r.randrange(150)
        text = r.choice(base)[start : start + r.randrange(5, 110)] + r.choice(base)[: r.randrange(90)]
        if r.random() < 0.4:
            text[r.randrange(len(text))] = f"new{i}"
        if r.random() < 0.1:
            text = (text[:2] * 80)[: r.randrange(40, 160)]
        rows.append((i, r.choice([" ", "\n", " \t"]).join(text) + r.choice(["", "\n"])))
    odd = [None, "", " \n ", "one", "İΣ ß 中文 <|endoftext|> A\x85b", "y" * 3000, rows[0][1], rows[0][1]]
    return rows + [(1000 + k, text) for k, text in enumerate(odd)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, text, "other", 1) for i, text in texts], "doc_id long, text string, n_words string, window int").repartition(4)


def test_encoding_equals_the_library_and_decodes(documents, texts):
    vocabulary = bpe.read_vocabulary()
    library = Tokenizer.from_str(vocabulary)
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(documents, vocabulary), vocabulary).collect()}
    for i, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].token_ids == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_token_counts_are_those_of_the_likeliest_segmentation(documents, texts):
    vocabulary = pieces.read_vocabulary()
    known = pieces.loaded(vocabulary)
    scores = token_counts.piece_scores(known)
    numbers = {known.model.id_to_piece(i).replace("▁", " ").encode(): i for i in range(3, known.size) if not known.is_byte[i]}

    def count(word):
        data = b" " + word.encode()
        best = [(0.0, 0)]
        for end in range(1, len(data) + 1):
            found = [(s, numbers[data[s:end]]) for s in range(end) if data[s:end] in numbers]
            found += [] if data[end - 1 : end] in numbers else [(end - 1, 3)]
            best.append(max((best[s][0] + scores[n], best[s][1] - 1) for s, n in found))
        return -best[-1][1]

    long = "https://example.org/a/long/path?with=values Donaudampfschifffahrtsgesellschaft 语言之间没有空格所以一个词可以很长很长很长"
    documents = documents.select("doc_id", "text").union(documents.sparkSession.createDataFrame([(2000, long)], "doc_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(documents, vocabulary).collect()}
    assert got == {i: (len(words(text)), sum(n * count(w) for w, n in Counter(words(text)).items())) for i, text in [*texts, (2000, long)]}


def test_quality_measures(documents, texts):
    got = {r.doc_id: r for r in quality_rules.assess(documents).collect()}
    for i, text in texts:
        found, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
        windows = [tuple(found[k : k + 3]) for k in range(len(found) - 2)]
        count = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if count[window] > 1 for j in range(3)}
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(found) < 50 or 100 * len(repeated) > 50 * len(found)) and not (row.base_failed and row.kept)


def test_each_rule_rejects_alone(spark):
    """Made-up texts that break one rule each, and two at its limit."""
    plain = " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60))
    broken = {
        "symbols": plain + " #" * 30, "capitals": plain.upper(), "exclamations": plain + "!" * 40, "word_length": plain + " " + "y" * 3000,
        "duplicate_lines": plain + "\nso\nso" * 4, "few_words": plain[:200], "repeated_windows": plain + " a b c" * 40,
    }
    documents = spark.createDataFrame([(name, text) for name, text in broken.items()] + [("good", plain), ("limit", plain + "\nso" * 4)], "doc_id string, text string")
    rules = quality_rules.BASE_RULES | quality_rules.RULES
    for name in rules:
        kept = {r.doc_id for r in documents.where(quality_rules.verdict([name], rules)).collect()}
        assert name not in kept and {"good", "limit"} <= kept
    assert {r.doc_id for r in quality_rules.keep_good(documents).collect()} == {"good", "limit"}
    assert {r.doc_id for r in quality_rules.assess(documents).where("kept").collect()} == {"good", "limit"}


def test_a_costly_rule_that_rejects_little_runs_last(spark):
    """Made-up texts: half of them are short, and one in a hundred repeats itself."""
    r = random.Random(1)
    texts = [" ".join(f"w{r.randrange(10**6)}" for _ in range(20 if k % 2 else 1500)) for k in range(200)] + ["a b c " * 500] * 2
    rules = {name: quality_rules.BASE_RULES[name] for name in ("repeated_windows", "few_words")}
    assert quality_rules.rule_order(spark.createDataFrame([(t,) for t in texts], "text string"), rules) == ["few_words", "repeated_windows"]


@pytest.mark.parametrize("cell", [near_duplicates.CELL_SHINGLES, 300])
def test_near_duplicate_groups(documents, texts, monkeypatch, cell):
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", cell)
    sets = {}
    for i, text in texts:
        found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.groups(documents).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_benchmark_windows(spark, documents, texts):
    items = [(1, " ".join(words(texts[3][1])[5:30])), (2, "W1, a"), (3, None), (10, texts[3][1]), (4, "!!"), (5, "not there")]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item, text in items:
        found = split(text)
        for k in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[k : k + 10]), set()).add(item)
    got = {r.doc_id: r for r in decontaminate.contamination_report(documents, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in texts:
        found, hit, where = split(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(found) - len(window) + 1):
                if tuple(found[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    where |= ids
        digest = hashlib.sha256(",".join(sorted(map(str, where))).encode()).hexdigest()
        assert tuple(got[i]) == (i, len(found), len(hit), len(where), digest, bool(hit))


def test_repeated_rows_are_contaminated_too(spark):
    item = " ".join(f"w{k}" for k in range(12))
    rows = [(1, f"a {item} b")] * 2 + [(2, "a b")] * 2
    report = decontaminate.contamination_report(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted((r.doc_id, r.n_hit, r.contaminated) for r in report.collect()) == [(1, 12, True)] * 2 + [(2, 0, False)] * 2


def test_passages_with_changed_words_are_near(spark):
    item = [f"w{k}" for k in range(40)]
    changed = ["new" if k % 10 == 4 else word for k, word in enumerate(item)]
    inserted = [w for k, word in enumerate(item) for w in ([word, "new"] if k % 8 == 4 else [word])]
    left_out = [word for k, word in enumerate(item) if k % 10 != 4]
    far = [w for word in item for w in (word, "new")]
    texts = [item, changed, inserted, left_out, far, item[:8], item[::-1], ["x", "y"], ["x", "new", "y"]]
    documents = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "x y")], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.near_passages(documents, benchmark).collect()} == {0, 1, 2, 3, 7}
    assert {r.doc_id for r in decontaminate.drop_contaminated(documents, benchmark).collect()} == {4, 5, 6, 8}
    clashing = documents.selectExpr("*", "1 AS found", "2 AS found_doc_id_text")
    assert {tuple(r)[2:] for r in decontaminate.drop_contaminated(clashing, benchmark).collect()} == {(1, 2)}
    assert {r.doc_id for r in decontaminate.contamination_report(documents, benchmark).where("contaminated").collect()} == {0, 7}


def test_repeated_passages(documents, texts):
    seen, want = {}, {}
    for i, text in sorted(texts):
        found = words(text)
        windows = [tuple(found[k : k + 50]) for k in range(len(found) - 49)]
        gone = {k + j for k, window in enumerate(windows) if window in seen for j in range(50)}
        seen |= dict.fromkeys(windows)
        want[i] = [word for k, word in enumerate(found) if k not in gone]
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(documents).collect()}
    assert {i: words(r.text) for i, r in got.items()} == want
    assert all(got[i].n_words - got[i].n_removed == len(kept) for i, kept in want.items())
    assert got[1000].text is None


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    vocabulary = pieces.read_vocabulary()
    for found in (bpe.encode(none, bpe.read_vocabulary()), token_counts.count_tokens(none, vocabulary), quality_rules.assess(none), near_duplicates.groups(none),
                  repeated_passages.remove_repeats(none), decontaminate.contamination_report(none, spark.createDataFrame([], "item_id long, text string"))):
        assert found.count() == 0


def test_groups_in_one_family_that_share_a_passage(spark, monkeypatch):
    """Made-up texts of many groups that all quote one passage: most aren't linked with the family's most typical text."""
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", 400)
    monkeypatch.setattr(near_duplicates, "LEAST_COMMON", 1)  # documents are listed under all their values, so that the passage joins them
    quoted = " ".join(f"q{k}" for k in range(30))
    rows = [(100 * group + copy, f"{quoted} " + " ".join(f"w{group}x{k}" for k in range(90)) + f" end{copy}") for group in range(12) for copy in range(1, 4)]
    got = near_duplicates.groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(doc_id, doc_id // 100 * 100 + 1) for doc_id, _ in rows}
