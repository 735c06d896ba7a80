"""Corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm import (
    bpe_lexicon,
    exact_copies,
    fingerprints,
    language_id,
    line_chunks,
    near_copies,
    personal_data,
    quality_ranking,
    source_mix,
    url_rules,
)
from ledgerloom.llm.shared_files import share_files

R = random.Random(5)
VOCABULARY = ["lorem", "ipsum", "dolor", "sit", "amet", "elit", "sed", "nunc", "Été", "漢字", "quis", "orci", "urna", "Ut"]


def prose(n):
    return " ".join(R.choice(VOCABULARY) + str(R.randrange(40)) for _ in range(n))


# Made-up documents: nulls, blanks, very long texts, repeated rows and ids, and a column whose name an operator adds.
LONG = prose(20_000)
COPY = prose(60)
ROWS = [
    (1, None, "a"), (2, "", "b"), (3, "   \n", None), (4, COPY, "a"), (5, COPY.upper(), "a"), (6, COPY, "b"), (6, COPY, "b"),
    (None, "x", None), (8, LONG, "c"), (9, "9" * 50_000, "c"), (10, "One word", "a"), (10, "Another text", "a"),
    *((20 + i, prose(R.randrange(1, 80)), R.choice("abcd")) for i in range(40)),
]
SCHEMA = "doc_id bigint, text string, source string, start string, hash string, row string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "kept", "kept", "kept") for r in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = (int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits)))
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def exact_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15
            ):
                out.append((m.start(), list(PATTERNS).index(kind), m.end(), kind))
    return sorted(out)


def test_personal_data_spans_match_the_plain_patterns(spark):
    # Invented contact data and random strings over the characters that matter.
    fixed = ["a@b.c+d@e.f é1.2.3.4.5.6.7.8", "4111 1111-1111 1111", "+1 (504) 555-2652 ", 'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"', None, ""]
    texts = fixed + ["".join(R.choice("é a1234567890..@@+-() ") for _ in range(R.randrange(90))) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.personal for r in personal_data.find_personal_data(df).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in got[i] if s.kind != "secret"] == exact_spans(text), text
    assert [s.kind for s in got[3]] == ["secret"]


def test_secrets_of_many_forms_are_found(spark):
    # Keys, passwords, account numbers and harmless ids, all made up for this test.
    digits, letters = "0123456789", "abcdefghijkmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789"
    some = lambda n, of=letters: "".join(R.choice(of) for _ in range(n - 2)) + "k7"
    number = lambda n: "".join(R.choice(digits) for _ in range(n))
    secrets = [
        lambda: ('api_key = "', "sk_live_" + some(24)), lambda: ("password: ", some(10)), lambda: ("AWS_SECRET_KEY=", f"{some(20)}/{some(19)}"),
        lambda: ('token = "', some(40, "0123456789abcdef")[:-2] + "a7"), lambda: ("account ", "DE" + number(20)), lambda: ("auth: ", "ghp_" + some(36)),
    ]
    harmless = [
        lambda: ("order ", "0" + number(14)), lambda: ("commit ", some(40, "0123456789abcdef")[:-2] + "a7"), lambda: ("see ", "holiday_picture_" + number(3)),
        lambda: ("item #", "0" * 12 + number(9)), lambda: ("version ", "build" + number(12)),
    ]
    made = [(i, *R.choice(secrets if i % 2 else harmless)()) for i in range(1000)]
    texts = spark.createDataFrame([(i, f"people walk {before}{value} past it", "old") for i, before, value in made], "doc_id int, text string, personal string")
    got = {r.doc_id: [(s.start, s.end) for s in r.personal if s.kind == "secret"] for r in personal_data.find_personal_data(texts).collect()}
    right = {i for i, before, value in made if i % 2 and (start := 12 + len(before), start + len(value)) in got[i]}
    assert len(right) >= 0.95 * 500
    assert sum(bool(got[i]) for i in range(0, 1000, 2)) <= 0.05 * 500
    assert personal_data.find_personal_data(texts.select("text")).columns == ["personal"]


def test_label_estimates_follow_reliable_voters():
    votes = {(1, 1, 0): 50, (-1, -1, 0): 50, (1, 1, 1): 10, (-1, -1, 1): 10, (1, 0, -1): 5}
    p = personal_data.estimate_labels(votes)
    assert p[1, 1, 1] > 0.9 > 0.1 > p[-1, -1, 1]


def test_every_operator_takes_odd_rows_and_empty_tables(docs, none):
    labels = docs.select("doc_id", F.lit(1).alias("label"))
    operators = {
        "personal": lambda d: personal_data.find_personal_data(d),
        "mix": lambda d: source_mix.taken_words(*source_mix.mix_sources(d)),
        "quality": lambda d: quality_ranking.rank_documents(d, labels),
        "next": lambda d: fingerprints.with_next(fingerprints.add_fingerprint(d), "doc_id", ["text"], "next"),
        "bpe": lambda d: bpe_lexicon.encode_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
        "urls": lambda d: url_rules.judge_urls(d, [("net", "/", "block")], url="text"),
        "language": lambda d: language_id.identify_languages(d, declared="source", host="start", suffix="hash"),
        "lines": lambda d: line_chunks.remove_repeated_chunks(d),
        "copies": lambda d: exact_copies.find_copies(d),
        "near": lambda d: near_copies.group_near_copies(d),
    }
    for name, operator in operators.items():
        assert operator(docs).count() == len(ROWS), name
        assert operator(none).count() == 0, name


def test_mix_meets_targets(docs):
    got = source_mix.taken_words(*source_mix.mix_sources(docs, block_words=16)).collect()
    by_source = defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        by_source[r.source, r.target] += r.taken
    assert all(abs(target - taken) <= 1 for (_, target), taken in by_source.items())
    assert abs(sum(r.size for r in got) - sum(r.taken for r in got)) <= len(by_source)


def test_targets_equal_repeated_resharing(spark):
    """Share by weight, fix every source that would exceed its limit, and share the rest again."""
    for _ in range(4):
        sizes = {f"s{i}": R.choice([1, 5, 40, 1000]) for i in range(7)}
        weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))}
        want, free, left = {}, set(sizes), sum(sizes.values())
        while over := {s for s in free if left * weight[s] / sum(weight[f] for f in free) > 3 * sizes[s]}:
            want |= {s: 3 * sizes[s] for s in over}
            free, left = free - over, left - sum(3 * sizes[s] for s in over)
        want |= {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        got = source_mix.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size bigint")).collect()
        assert {r.source: r.target for r in got} == pytest.approx(want)


def test_mixed_documents_are_interleaved(spark):
    rows = [(i, prose(100), "en", "ab"[i >= 300], 0) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    mixed = [r.source for r in corpus_pipeline.mix_to_target_weights(spark, docs, "").collect()]
    share = mixed.count("a") / len(mixed)
    assert abs(len(mixed) - 600) < 30 and abs(share - 5 / 7) < 0.05
    assert all(abs(mixed[i : i + 60].count("a") - 60 * share) <= 12 for i in range(0, len(mixed) - 60, 20))


def test_schedule_is_even(spark):
    targets = spark.createDataFrame([(0, "a", 3000, 6000.0), (1, "b", 9000, 3000.0)], "source_no int, source string, source_size bigint, target double")
    slots = source_mix.schedule(targets, 10).orderBy("slot").collect()
    for end in range(90, len(slots), 90):
        assert abs(sum(r.source_no == 0 for r in slots[:end]) - end * 2 / 3) <= 6


def test_quality_ranking_learns_a_planted_preference(spark):
    rows = [(i, prose(40) if i % 2 else ("$$$ ### " * 20)) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    labels = df.filter("doc_id < 100").select("doc_id", (F.col("doc_id") % 2).alias("label"))
    got = quality_ranking.rank_documents(df, labels).filter("doc_id >= 100").collect()
    assert all(r.predicted == r.doc_id % 2 and 0 <= r.score <= 1 for r in got)


def test_quality_ranking_compares_every_good_text_with_every_bad_one(spark):
    """Scores equal those of a fit over all pairs, with the exact quantile of all labelled texts as threshold."""
    texts = [prose(R.randrange(5, 40)) + " 7!" * R.randrange(12) for _ in range(240)]
    good = np.array([int(R.random() < 1 / (1 + 2 ** (t.count("!") - 6))) for t in texts])
    x = np.array([quality_ranking.text_features(t) for t in texts])
    apart = (x[good == 1][:, None] - x[good == 0][None]).reshape(-1, x.shape[1])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-apart @ w))
        slope = apart.T @ (1 - p) / len(apart) - 1e-3 * w
        w += np.linalg.solve((apart * (p * (1 - p))[:, None]).T @ apart / len(apart) + 1e-3 * np.eye(len(w)), slope)
    worth = x @ w
    want = 1 / (1 + np.exp(-(worth - np.quantile(worth, (good == 0).mean()) + np.log(0.7 / 0.3))))
    rows = spark.createDataFrame([(i, t, int(g)) for i, (t, g) in enumerate(zip(texts, good, strict=True))], "doc_id int, text string, label int")
    got = quality_ranking.rank_documents(rows, rows).orderBy("doc_id").collect()
    assert [r.score for r in got] == pytest.approx(want.tolist(), abs=0.005)


def test_next_rows_and_edited_texts(docs):
    got = fingerprints.with_next(docs, "doc_id", ["text"], "next").collect()
    order = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    want = Counter((a[0], a[1], b[1]) for a, b in zip(order, order[1:] + order[:1], strict=True))
    assert Counter((r.doc_id, r.text, r.next.text) for r in got) == want


def test_sketches_estimate_resemblance_and_merge(spark):
    words = prose(3000).split()
    a, b = " ".join(words[:2000]), " ".join(words[1000:])
    df = spark.createDataFrame([(a, b)], "a string, b string")
    df = fingerprints.add_fingerprint(fingerprints.add_fingerprint(df, "a", "x", 512), "b", "y", 512)
    r = df.select(
        fingerprints.resemblance(F.col("x"), F.col("y"), 512).alias("alike"), fingerprints.containment(F.col("x"), F.col("y"), 512).alias("inside"),
        fingerprints.distinct_shingles(F.col("x"), 512).alias("n"),
    ).first()
    assert abs(r.alike - 1 / 3) < 0.08 and abs(r.inside - 0.5) < 0.12 and abs(r.n - 2000) < 300


def test_encoding_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        merger = bpe_lexicon.Merger(f.read())
    frequent = ["the", "then", "thens", "zens", "été", "lorem", "ipsum"]
    lexicon = bpe_lexicon.Lexicon.compile({w.encode(): merger.encode(w) for w in frequent})
    keys = [*sorted(w.encode() for w in frequent), b"th", b"x", b""]
    assert lexicon.find(keys).tolist() == [0, 1, 2, 3, 4, 5, 6, -1, -1, -1]
    letters = "ab'sSTd<|endoftext|> \x1c\x85\xa0\t\nΣσçé́İ漢字१२½😀!!.,TheE0"
    texts = [None, "", "a<|endoftext|>b", "ΟΔΟΣ ΑΣ", LONG, "9" * 5000, *("".join(R.choice(letters) for _ in range(50)) for _ in range(500))]
    encoder = bpe_lexicon.Encoder(merger, lexicon, most_bytes=20_000)  # forgets its words several times
    coded = [found for at in range(0, len(texts), 50) for found in encoder.encode(texts[at : at + 50])]
    for text, (ids, decoded) in zip(texts, coded, strict=True):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert (ids, decoded) == (struct.pack(f"<{len(want)}I", *want), library.decode(want, skip_special_tokens=False)), text


def test_frequent_words_are_counted_in_lower_case(spark, monkeypatch):
    """Runs that differ only in case are one before they are shuffled. Also with missing, empty and repeated texts."""
    counted, keep = [], bpe_lexicon.write_and_read
    monkeypatch.setattr(bpe_lexicon, "write_and_read", lambda df, job: counted.append(df) or keep(df, job))
    texts = [None, "", "  ", "Été ÉTÉ, it's", "THE the\tThe, twice", "THE the\tThe, twice", "ΟΔΟΣ οδος"]
    got = bpe_lexicon.frequent_words(spark.createDataFrame([(t,) for t in texts], "text string"))
    seen = Counter(w for t in texts for run in (t or "").split() for w in bpe_lexicon.WORDS.findall(run.lower()))
    assert sorted(got) == sorted(w for w, n in seen.items() if n > 1)
    runs = counted[0]._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [run")[1]
    assert "lower(" in runs


def test_encoder_is_kept_from_task_to_task(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()

    def save(prefix):
        bpe_lexicon.Lexicon.compile({}).save(prefix)
        with open(f"{prefix}.json", "w", encoding="utf-8") as out:
            out.write(vocabulary)

    name = share_files(spark, save)
    assert bpe_lexicon._encoder(name) is bpe_lexicon._encoder(name)


def test_url_rules_longest_wins(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow")]
    cases = {
        "http://A.example.net/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/#t": ("example.net", "/de/", "net/", "block"),
        "http://net": ("net", "", None, "allow"),
        "http://cheap-pills.org/": ("cheap-pills.org", "/", None, "block"),
        "http://notexample.net.org/en/": ("notexample.net.org", "/en/", None, "allow"),
        "http://*pills/": ("*pills", "/", None, "allow"), "http://pills": ("pills", "", None, "block"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    got = url_rules.judge_urls(spark.createDataFrame([(u,) for u in cases], "url string"), rules).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == cases


def test_languages_from_text_and_declaration(spark):
    words = {"x": ["the", "and", "with", "this"], "y": ["der", "und", "nicht", "für"]}
    rows = [(i, " ".join(R.choice(words["xy"[i % 2]]) for _ in range(30)), "xy"[i % 2] if i % 9 else None, f"h{i % 2}.org") for i in range(200)]
    rows += [(900, "12 34", "x", "h0.org"), (901, " ".join(words["y"] * 5), "x", "h1.org")]
    df = spark.createDataFrame(rows, "doc_id int, text string, lang string, host string")
    got = {r.doc_id: r for r in language_id.identify_languages(df, host="host").collect()}
    assert all(got[i].language == "xy"[i % 2] and got[i].accepted for i in range(200))
    assert not got[900].accepted and got[901].language == "y"


def test_text_in_no_declared_language_goes(spark):
    # Made-up rows: words of two declared languages, other scripts without a declaration, and random letters under a wrong one.
    words = {
        "en": "the and with this that from have they which their would there about other people because through between".split(),
        "de": "der und nicht für eine auch werden sich über zwischen können müssen durch andere menschen weil haben wurde".split(),
    }
    rows = [(i, " ".join(R.choice(words[lang]) for _ in range(R.randrange(1, 60))), lang) for i in range(600) for lang in [("en", "de")[i % 2]]]
    noise = lambda: " ".join("".join(R.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(7)) for _ in range(20))
    foreign = ["Все люди рождаются свободными и равными в своём достоинстве и правах", "すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である", noise(), noise()]
    rows += [(1000 + i, text, (None, None, "en", "en")[i]) for i, text in enumerate(foreign)]
    got = language_id.identify_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()
    assert {r.doc_id for r in got if not r.accepted} == {1000, 1001, 1002, 1003}


def test_repeated_passages_go_once(spark):
    passage = "\n".join(prose(8) for _ in range(30))
    own = ["\n".join(prose(8) for _ in range(R.randrange(1, 9))) for _ in range(20)]
    rows = [(i, f"{t}\n{passage}\n{t[::-1]}") for i, t in enumerate(own)] + [(50, own[0][::-1]), (51, None), (52, "single\nonce")]
    got = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got[0].text == rows[0][1] and got[51].text is None and got[52].text == "single\nonce"
    lines = set(passage.split("\n"))
    for i, text in enumerate(own[1:], 1):
        left = got[i].text.split("\n")
        assert sum(x in lines for x in left) <= 20 and set(text.split("\n")) <= set(left)


def test_short_repeated_passages_go_whole(spark):
    sizes = [(1, 50), (2, 27), (3, 27), (4, 27), (5, 27), (6, 27), (2, 3)] * 10  # (lines, words in each)
    passages = ["\n".join(prose(words) for _ in range(count)) for count, words in sizes]
    rows = [(2 * i + k, f"{prose(9)}\n\n{p}\n{prose(9)}") for i, p in enumerate(passages) for k in (0, 1)]
    got = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id int, text string"), least_words=1).collect()}
    for i, p in enumerate(passages):
        assert (got[2 * i].text, got[2 * i].removed_chunks) == (rows[2 * i][1], 0)
        assert (got[2 * i + 1].text, got[2 * i + 1].removed_chunks) == (rows[2 * i + 1][1].replace(f"{p}\n", ""), 1)


def test_repeats_within_and_of_whole_texts(spark):
    long = prose(60)
    texts = ["a\na\na\na", f"\n{long}", f"x\n\n{long}\ny", "b\n\nc\n", "b\n\nc\n", "c\nb"]
    got = line_chunks.remove_repeated_chunks(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), least_words=1).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["a\na", f"\n{long}", "x\n\ny", "b\n\nc\n", "", "c\nb"]


def test_short_common_lines_stay(spark):
    ends = ["    }\n}", "Yes.\nNo.", "\n".join(prose(5) for _ in range(3)), "\n".join(prose(5) for _ in range(4))]
    texts = [f"{prose(30)}\n{end}\n{prose(30)}" for end in ends for _ in range(3)]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id int, text string, gone string, removed_chunks int")
    got = line_chunks.remove_repeated_chunks(df).orderBy("doc_id").collect()
    assert all(r.gone == "x" for r in got) and sorted(got[0].asDict()) == ["doc_id", "gone", "removed_chunks", "text"]
    want = texts[:10] + [t.replace(f"{ends[3]}\n", "") for t in texts[10:]]
    assert [r.text for r in got] == want and [r.removed_chunks for r in got] == [0] * 10 + [1] * 2


@pytest.mark.parametrize("bucket_keys", [1, 4096])
def test_exact_copies(docs, bucket_keys):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups = defaultdict(list)
    for i, text, _ in ROWS:
        groups[lower(text)].append(i)
    got = exact_copies.find_copies(docs, bucket_keys=bucket_keys).collect()
    newest = {k: max((i for i in v if i is not None), default=None) for k, v in groups.items()}
    want = Counter((i, newest[lower(t)], len(groups[lower(t)]), hashlib.sha256(lower(t).encode()).hexdigest()) for i, t, _ in ROWS)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_near_copies_share_a_class(spark):
    base = [prose(150) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(base)]
    for i, t in enumerate(base[:6]):
        for k in range(25):  # a group of copies, each with a few words of its own
            words = t.split()
            for _ in range(k % 4):
                words[R.randrange(len(words))] = f"own{i}x{k}"
            rows.append((100 + i * 100 + k, " ".join(words)))
    grams = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows}
    got = {r.doc_id: r.class_id for r in near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    linked = lost = 0
    for a in grams:
        for b in grams:
            if a < b:
                alike = len(grams[a] & grams[b]) / len(grams[a] | grams[b])
                linked += alike >= 0.8
                lost += alike >= 0.8 and got[a] != got[b]
                assert got[a] != got[b] or alike > 0.3
    assert linked > 1000 and lost <= 0.01 * linked


@pytest.mark.parametrize("together", [16, 512])
def test_every_link_counts(spark, monkeypatch, together):
    monkeypatch.setattr(near_copies, "COMPARED_TEXTS", together)
    texts = [prose(60)]
    for size, edits in ((90, 1), (60, 3), (3, 2)):  # groups of different texts, each with a few words of its own
        base = prose(200).split()
        for k in range(size):
            own = {R.randrange(200): f"own{k}" for _ in range(edits)}
            texts.append(" ".join(own.get(i, w) for i, w in enumerate(base)))
    grams = [{tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    want = {i: sum(len(a & b) / len(a | b) >= 0.8 for b in grams) - 1 for i, a in enumerate(grams)}
    got = near_copies.group_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: r.n_links for r in got} == want and max(want.values()) == 89


def test_chosen_bands_reach_the_recall():
    bands, rows = near_copies.choose_bands(0.8, 0.995)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.995 and bands * rows <= near_copies.MOST_HASHES


def test_pipeline_stages_keep_columns(spark, docs):
    import corpus_pipeline

    frame = docs.select("doc_id", "text", F.lit("x").alias("lang"), "source", F.length("text").cast("bigint").alias("n_chars"))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, frame, "")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.columns == frame.columns, name
            frame = corpus_pipeline.write_and_read(out, "test")
    assert 30 < out.count() < 3 * len(ROWS)
