"""Quality rules, secrets, URL rules and pseudonyms. All personal data, credentials
and addresses here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

from keyedflow.llm import pseudonyms, quality, secret_scan, url_rules


def test_quality_counts(docs, rows, nothing):
    def expected(text: str) -> tuple:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    found = quality.judge(docs).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in found} == {r[0]: expected(r[1] or "") for r in rows}
    assert quality.judge(nothing).count() == 0


def test_outliers_among_peers_are_rejected(spark):
    """Every document of one source has a symbol for each word, which is usual
    there; in the other source a single one has them."""
    plain = lambda i: " ".join(f"w{i}x{k}" for k in range(30))
    rows = [(i, plain(i), "en", "prose", 0) for i in range(150)] + [(200, plain(200).replace(" ", " # "), "en", "prose", 0)]
    rows += [(1000 + i, plain(i).replace(" ", " # "), "en", "tables", 0) for i in range(150)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))
    assert [r["doc_id"] for r in judged.where("not kept").collect()] == [200]


def test_limits_hold_with_many_junk_documents(spark):
    """Two fifths of a source have three symbols for each word; others repeat menu
    lines between unique ones or have words of one letter."""
    plain = lambda i: "\n".join(" ".join(f"w{i}x{k}y{n}" for k in range(6)) for n in range(10))
    junk = lambda i: plain(i).replace(" ", " ### ")
    menu = "\n".join(f"home\n{line}" for line in plain(900).split("\n"))
    letters = " ".join("abcdefghijklmnopqrstuvwxyz")
    texts = {i: junk(i) if i % 5 < 2 else plain(i) for i in range(300)} | {900: menu, 901: letters}
    rows = [(i, t, "en", "web", 0) for i, t in texts.items()]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))
    assert {r["doc_id"] for r in judged.where("kept").collect()} == {i for i in range(300) if i % 5 >= 2}


def test_secrets(spark, nothing):
    hexa, random_key = hashlib.sha1(b"1").hexdigest(), "xK9vQ2mZ7pL4wR8tY3nB6cJ1"
    texts = {
        1: f'é\U0001f511 API-key, api_key = "{hexa}" and password: short',
        2: "AKIA" + "Q7" * 8 + " AKIAQ7 token=secret:abcdefghijklmnop",
        3: f"value {random_key} of internationalisation_settings_manager",
        4: None,
        5: "",
    }
    others = {100 + i: f"the configuration{w}Repository_{w}handler and token={hashlib.md5(w.encode()).hexdigest()}" for i, w in enumerate(["order", "customer", "invoice", "payment", "account", "delivery"] * 9)}
    rows = spark.createDataFrame([*texts.items(), *others.items()], "doc_id long, text string")
    found = {r["doc_id"]: r for r in secret_scan.scan(rows).collect()}
    spans = lambda d: [(s["kind"], texts[d][s["start"] : s["end"]]) for s in found[d]["spans"]]
    assert spans(1) == [("assign", f'api_key = "{hexa}'), ("hex", hexa)]
    assert spans(2) == [("access", "AKIA" + "Q7" * 8)]
    assert [texts[3][s["start"] : s["end"]] for s in found[3]["model_spans"]] == [random_key]
    assert not found[4]["spans"] and not found[5]["spans"] and not found[100]["model_spans"]
    assert secret_scan.scan(nothing).count() == 0


def test_ordinary_strings_with_digits(spark):
    """The same strings are judged alike in a small and a large table. The key is made up."""
    key = "xK9vQ2mZ7pL4wR8tY3nB6cJ1"
    plain = ["archive/2024/01/15/annual-report", "customer_name_2024", "550e8400-e29b-41d4-a716-446655440000", "invoice_2023-11-30_final"]
    words = ["order", "customer", "invoice", "payment", "account", "delivery", "archive", "report"]
    for n in (50, 5_000):
        rows = [(i, f"the {words[i % 8]}_{words[i // 8 % 8]}_handler token={hashlib.md5(b'%d' % i).hexdigest()}") for i in range(n)]
        rows += [(10_000 + i, x) for i, x in enumerate([*plain, key])]
        found = secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).where("size(model_spans) > 0")
        assert [r["doc_id"] for r in found.collect()] == [10_000 + len(plain)]


def test_url_rules(spark, nothing):
    urls = {
        1: "https://A.Example.ORG/es/1?x#y", 2: "http://example.org/en/12", 3: "http://example.org/en/2", 4: "http://x.com/de/",
        5: "http://x.com/fr", 6: None, 7: "no address", 8: "http://notexample.net", 9: "ftp://org?/es/",
    }
    rows = [*urls.items()] + [(100 + i, f"http://win{i % 3}.casino-farm.net/en/{i}") for i in range(60)]
    rows += [(200, "http://quiet-farm.net/en/1")] + [(300 + i, f"http://site{i}.net/en/{i}") for i in range(60)]
    found = {r["page_id"]: r for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert {i: found[i]["rule"] for i in urls} == {
        1: "example.org/es/", 2: "example.org/en/1", 3: "org/", 4: "com/de/", 5: None, 6: None, 7: None, 8: None, 9: None,
    }
    assert (found[1]["host"], found[1]["path"], found[1]["verdict"]) == ("a.example.org", "/es/1", "block")
    assert found[9]["host"] == "org" and found[7]["host"] == found[6]["path"] == ""
    assert found[100]["verdict"] == "block" and found[300]["verdict"] == found[6]["verdict"] == "allow"
    assert url_rules.judge_urls(nothing.selectExpr("doc_id page_id", "text url")).count() == 0


def test_rare_unwanted_pages_among_many(spark):
    """A single unwanted page is blocked, and so is a page that shares the words of 30 others."""
    urls = {1: "http://one-casino.net/en/1", 2: "http://lucky.net/en/1", 3: "http://blue.net/win/1", 4: "http://blue.net/en/1", 5: "http://red.net/win/1"}
    rows = [*urls.items()] + [(100 + i, f"http://lucky-casino.net/en/{i}") for i in range(30)]
    rows += [(200 + i, f"http://blue-casino.net/win/{i}") for i in range(30)]
    rows += [(1000 + i, f"http://{('blue', 'red')[i % 2]}.net/{('en', 'win')[i % 2]}/{i}") for i in range(70_000)]
    found = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert [found[i] for i in urls] == ["block", "block", "block", "allow", "allow"]
    assert all(found[i] == "block" for i in [*range(100, 130), *range(200, 230)]) and found[1000] == found[1001] == "allow"


def test_many_shared_path_parts(spark):
    """Blocked and allowed pages share a path of 40 parts, each page but for one of them. Only with
    the word of another part does the path mean a blocked page."""
    parts = [f"part{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40)]
    path = lambda i: "/".join(p for k, p in enumerate(parts) if k != i % 50)
    rows = [(i, f"http://a{i}-casino.net/{path(i)}/prize") for i in range(60)]
    rows += [(100 + i, f"http://b{i}.net/{path(i)}/other") for i in range(60)] + [(200 + i, f"http://b{i}.net/prize") for i in range(60)]
    rows += [(300, f"http://c.net/{path(41)}/prize"), (301, f"http://c.net/{path(41)}/other")]
    found = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert {i for i, verdict in found.items() if verdict == "block"} == {*range(60), 300}


def test_rules_among_many_path_parts(spark):
    """Two words mean a blocked page only together, on addresses that have 24 other parts in ever new choices."""
    parts = [f"part{chr(97 + i)}" for i in range(26)]
    path = lambda i: "/".join(p for k, p in enumerate(parts) if k not in (i % 26, i * 7 % 26))
    rows = [(i, f"http://a{i}-casino.net/apple/{path(i)}/zebra") for i in range(52)]
    rows += [(100 + i, f"http://b{i}.net/{('apple', 'zebra')[i // 26 % 2]}/{path(i)}") for i in range(104)]
    rows += [(300, "http://c.net/apple/zebra"), (301, "http://c.net/apple/parta"), (302, "http://c.net/zebra/partz/parta")]
    found = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert {i for i, verdict in found.items() if verdict == "block"} == {*range(52), 300}


def test_mined_rules_equal_all_combinations(spark):
    """Every combination of words, counted one by one."""
    rng = random.Random(3)
    pages = [(sorted(rng.sample("abcdefg", rng.randint(1, 6))), rng.random()) for _ in range(400)]
    pages = [(words, {"a", "c"} <= {*words} or {"b", "d", "e"} <= {*words} or chance < 0.05) for words, chance in pages]
    rules = []
    for n in range(1, 8):
        for words in map(set, itertools.combinations("abcdefg", n)):
            labels = [blocked for held, blocked in pages if words <= {*held}]
            if sum(labels) >= 10 and sum(labels) >= 0.95 * len(labels) and not any(rule <= words for rule in rules):
                rules.append(words)
    found = url_rules.mine_rules(spark.createDataFrame(pages, "words array<string>, blocked boolean")).collect()
    assert sorted(sorted(r["words"]) for r in found) == sorted(map(sorted, rules)) and len(rules) > 1


def test_labelled_pages(spark):
    """Labels from a table: they block their own pages and those like them."""
    rows = [(i, f"http://lucky{i % 2}.net/win/{i}") for i in range(40)] + [(100 + i, f"http://calm.net/en/{i}") for i in range(40)]
    labels = spark.createDataFrame([(i, i < 100) for i, _ in rows if i % 100 < 30] + [(105, True), (None, True), (106, None)], "page_id long, blocked boolean")
    found = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), labels=labels).collect()}
    assert {i for i, verdict in found.items() if verdict == "block"} == {*range(40), 105}


def luhn(digits: str) -> bool:
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark, nothing):
    card, text = "4539 1488 0343 6467", "Card {c}, born 1984-02-29, call +1 (201) 555-0199 or ann.b@mail.example, from 10.0.0.1. {c}! No card: 4539148803436468"
    rows = [(1, text.format(c=card)), (2, f"again {card}"), (3, None), (4, ""), (5, "version 1.2.3.4.5, 2024-13-45")]
    hidden = pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "key")
    found = {r["doc_id"]: (r["text"], r["n_replaced"]) for r in hidden.collect()}
    form = r"Card (\d{4} \d{4} \d{4} \d{4}), born (\d{4}-\d\d-\d\d), call \+1 \(\d{3}\) \d{3}-\d{4} or \w+@mail\.invalid, from (\d+\.){3}\d+\. \1! No card: 4539148803436468"
    match = re.fullmatch(form, found[1][0])
    assert match and found[1][1] == 6 and match[1] != card and luhn(match[1].replace(" ", "")) and match[2] != "1984-02-29"
    assert found[2][0] == f"again {match[1]}"
    assert found[3] == (None, 0) and found[4] == ("", 0) and found[5] == (rows[4][1], 0)
    assert pseudonyms.pseudonymize(nothing, "key").count() == 0


def test_card_numbers_beside_other_digits(spark):
    """A card number made up for the test, with expiry date, security code and other numbers."""
    card = "4539148803436467"
    spaced = "4539 1488 0343 6467"
    forms = [
        f"{card} 12/27", f"{spaced} 123", f"12 {card}", f"4000 {spaced} 12 27", f"123456 {spaced}", f"{spaced.replace(' ', '-')}-123",
        f"{spaced} 4916338506082832", f"{spaced} 1990 1991 1992 1993", f"{card}\n{card} 99",
    ]
    rows = spark.createDataFrame([*enumerate(forms)], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymize(rows, "key").collect()}
    hidden = found[0].split()[0]
    assert luhn(hidden) and hidden != card
    for i, form in enumerate(forms):
        in_groups = lambda sep: sep.join(hidden[k : k + 4] for k in range(0, 16, 4))
        expected = form.replace(card, hidden).replace(spaced, in_groups(" ")).replace(spaced.replace(" ", "-"), in_groups("-"))
        assert found[i] == expected or i == 6 and found[i].startswith(in_groups(" ")) and "4916338506082832" not in found[i]


def test_forms_of_phone_numbers_and_dates(spark):
    """Phone numbers and dates made up for the test, in the forms of several countries."""
    forms = [
        "(212) 555-0123", "212-555-0123", "+1 212 555 0123", "+33 6 12 34 56 78", "06 12 34 56 78", "+442079460958", "020 7946 0958",
        "02/29/1984", "29.02.1984", "29/02/1984", "2/9/1984", "1984/02/29", "1984-02-29T10:00", "1984-02-29",
    ]
    rows = spark.createDataFrame([(i, f"At {x}, or so.") for i, x in enumerate(forms)] + [(99, "31.02.1984, 1.2.3, 10-12 and 212 555")], "doc_id long, text string")
    found = {r["doc_id"]: (r["text"][3:-8], r["n_replaced"]) for r in pseudonyms.pseudonymize(rows, "key").collect()}
    for i, form in enumerate(forms):
        hidden, n = found[i]
        assert n == 1 and hidden != form, form
        assert i == 10 or re.sub(r"\d", "0", hidden) == re.sub(r"\d", "0", form)
    digits = lambda i: re.sub(r"\D", "", found[i][0])
    assert digits(0) == digits(1) == digits(2)[1:] and found[3][0].startswith("+33 ") and found[12][0].endswith("T10:00")
    year, month, day = found[13][0].split("-")
    assert found[7][0] == f"{month}/{day}/{year}" and found[8][0] == f"{day}.{month}.{year}" and found[11][0] == f"{year}/{month}/{day}"
    assert int(found[9][0][:2]) > 12 and found[12][0][:10] == found[13][0] and found[99][1] == 0


def test_pseudonyms_by_hand(spark):
    """Phone numbers and network addresses, made up for the test, against the Feistel network in plain Python."""

    def permuted(value: int, left: int, right: int, kind: str) -> int:
        def mixed(half: int, round_: int, size: int) -> int:
            text = f"key|{kind}|{left}|{right}|{round_}|{half}"
            return int(hashlib.sha256(text.encode()).hexdigest()[:15], 16) % size

        l, r = divmod(value, right)
        for n in range(1, pseudonyms.ROUNDS + 1):
            r = (r + mixed(l, n, right)) % right
            l = (l + mixed(r, n + pseudonyms.ROUNDS, left)) % left
        return l * right + r

    phones = [f"+1 201555{n:04d}" for n in range(40)]
    addresses = [(10 << 24) + 977 * n for n in range(40)]
    dotted = lambda n: ".".join(str(n >> s & 255) for s in (24, 16, 8, 0))
    rows = [(i, f"{p} {dotted(a)}") for i, (p, a) in enumerate(zip(phones, addresses))]
    for row in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect():
        digits, address = phones[row["doc_id"]][3:], addresses[row["doc_id"]]
        phone = f"{permuted(int(digits), 10**5, 10**5, 'phone'):010d}"
        assert row["text"] == f"+1 {phone} {dotted(permuted(address, 1 << 16, 1 << 16, 'address'))}"


def test_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F

    sizes = [F.lit(n).cast("bigint") for n in (29, 31)]
    found = spark.range(29 * 31).select(pseudonyms.permuted(F.col("id"), *sizes, "test", "key")).collect()
    assert sorted(r[0] for r in found) == list(range(29 * 31))
