import hashlib
import re

from llm_cases import ODD_TEXTS, saved

from docfacts.llm import personal


def luhn(s):
    d = [int(c) for c in s if c.isdigit()][::-1]
    return sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(d)) % 10 == 0


def n_digits(s):
    return sum(c in "0123456789" for c in s)


KINDS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= n_digits(s) <= 19 and luhn(s)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= n_digits(s) <= 15),
]


def by_hand(text):
    spans = [(m.start(), k, m.end(), kind) for k, (kind, pattern, good) in enumerate(KINDS)
             for m in re.finditer(pattern, text or "") if good(m[0])]
    return sorted(spans)


def check(texts, rows):
    for r in rows:
        want = by_hand(texts[r.doc_id])
        listed = [f"{kind}:{a}:{b}" for a, _, b, kind in want]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(x[3] == k[0] for x in want) for k in KINDS]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [x for x in r.spans.split(",") if x.split(":")[0] in ("email", "ip", "card", "phone")] == listed


def test_base_kinds_match_plain_patterns(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = personal.personal_data(spark, sf001).collect()
    assert len(rows) == len(texts) and sum(r.n_card for r in rows) > 0
    check(texts, rows)


def test_odd_texts(spark, tmp_path):
    # Made-up addresses and numbers, some deliberately broken.
    texts = [*[t for t in ODD_TEXTS if t is None or len(t) < 1000], "\U0001f600 a@b.c%x@d.e a@b..c @ x@y", "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.255.0",
             "4111 1111-1111 1111 and 4111  1111 1111 1111", "+1 (555) 010-9999 +12 +1--2 +123456789012345678",
             "+1 555 010 9999@x.y.z", "a.b@c-d.e-f.g, 12 3 4 5", "a@b.c " * 1500]
    check(texts, personal.personal_data(spark, saved(spark, tmp_path, list(enumerate(texts)))).collect())


def test_long_runs_take_linear_time(spark, tmp_path):
    texts = ["x" * 1_000_000, "1" * 1_000_000, "1 " * 500_000, "+1" + "(" * 500_000, "1." * 500_000]
    rows = personal.personal_data(spark, saved(spark, tmp_path, list(enumerate(texts)))).collect()
    assert [r.n_email + r.n_card for r in rows] == [0] * 5


def test_checksum_and_context_kinds(spark, tmp_path):
    # Public example account number; the second has one digit changed.
    texts = ["bank GB82 WEST 1234 5698 7654 32 end", "bank GB82 WEST 1234 5698 7654 33 end",
             "her ssn is 123-45-6789", "part 123-45-6789"]
    rows = {r.doc_id: r.spans for r in personal.personal_data(
        spark, saved(spark, tmp_path, list(enumerate(texts)))).collect()}
    assert "iban:5:32" in rows[0] and "iban" not in rows[1]
    assert rows[2] == "national_id:11:22" and rows[3] == ""


def test_words_after_an_account_number(spark, tmp_path):
    # Public example account numbers.
    numbers = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947",
               "DE89370400440532013000"]
    texts = [f"to {n}{after}" for n in numbers for after in (" EUR", " BIC", " 2024", ".", "")]
    rows = personal.personal_data(spark, saved(spark, tmp_path, list(enumerate(texts)))).collect()
    assert all(f"iban:3:{3 + len(numbers[r.doc_id // 5])}" in r.spans.split(",") for r in rows) and len(rows) == 25


def test_every_id_of_a_list_is_found(spark, tmp_path):
    # Made-up numbers.
    ids = [f"{100 + i}-45-6789" for i in range(12)]
    texts = ["ssn " + ", ".join(ids), "ssn 123-45-6789 and 234-56-7890", "part " + ", ".join(ids), "ssn 123-45-6789, then 234-56-7890"]
    rows = {r.doc_id: r.spans for r in personal.personal_data(
        spark, saved(spark, tmp_path, list(enumerate(texts)))).collect()}
    assert [rows[i].count("national_id") for i in range(4)] == [12, 2, 0, 2]


def test_a_text_with_very_many_numbers(spark, tmp_path):
    # Made-up numbers; those that pass the checksum count as cards.
    numbers = [str(4000000000000000 + i * 7919) for i in range(100_000)]
    folder = saved(spark, tmp_path, [(1, " x ".join(numbers))])
    assert personal.personal_data(spark, folder).first().n_card == sum(map(luhn, numbers))
